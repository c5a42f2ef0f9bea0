"""Streaming jobs for raw invoice lines that include a ``batch_id``.

A batch may be split across any number of micro-batches, in any order, without affecting the results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    char_length,
    col,
    count,
    lit,
    sha2,
    struct,
    substring_index,
    to_json,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import mean_price
from tillroll.operators.aggregates import aggregate_quantities
from tillroll.operators.validation import (
    check_lines,
    is_valid_id,
    build_line_entries,
    pack_entries,
    unpack_entries,
    get_valid_lines,
)
from tillroll.plans import ledger
from tillroll.plans.line_tables import write_lines
from tillroll.plans.running_tables import upsert_aggregates, upsert_totals
from tillroll.sources.store import ConflictError, Store, Transaction
from tillroll.streaming.runner import start_store_stream, with_trigger_and_checkpoint
from tillroll.tables import (
    AUDIT,
    CATALOGUE,
    CATALOGUE_PRICE_TYPE,
    FIELDS,
    HISTORY,
    LINE_COLUMNS,
    LINE_PRICE_TYPE,
    TOTALS,
    Table,
)

DISTINCT_LINES = Table("distinct_lines", LINE_COLUMNS, FIELDS)
VERDICT_COUNTS = Table(
    "verdict_counts",
    {"batch_id": "bigint", "verdict": "string", "line_count": "bigint"},
    ("batch_id", "verdict"),
    combiners={"line_count": F.sum},
)

# The exact catalogue and its two intermediate aggregate tables.
_BATCH_ITEM_COLUMNS = {
    "batch_id": "bigint",
    "stock_code": "string",
    "description": "string",
}
BATCH_PRICES = Table(
    "batch_prices",
    _BATCH_ITEM_COLUMNS | {"unit_price": LINE_PRICE_TYPE},
    ("batch_id", "stock_code", "unit_price"),
    partition="batch_id",
    combiners={"description": F.max},
)
BATCH_ITEMS = Table(
    "batch_items",
    _BATCH_ITEM_COLUMNS | {"price_sum": "decimal(22,4)", "instances": "bigint"},
    ("batch_id", "stock_code"),
    partition="batch_id",
)
EXACT_CATALOGUE = Table("exact_catalogue", CATALOGUE.columns, CATALOGUE.key)

ALERT_COLUMNS = {
    "batch_id": "bigint",
    **{
        name: LINE_COLUMNS[name]
        for name in (
            "invoice_no",
            "customer_id",
            "stock_code",
            "invoice_date",
            "unit_price",
        )
    },
    "catalogue_price": CATALOGUE_PRICE_TYPE,
    "alert": "string",
}


def _with_digest(lines: DataFrame, *scope_cols: Column | str) -> DataFrame:
    """Add a ``digest`` column that hashes ``scope_cols`` and the typed fields, for use as a deduplication key."""
    return lines.withColumn(
        "digest", unhex(sha2(to_json(struct(*scope_cols, *FIELDS)), 224))
    )


def _deduplicate_by_digest(lines: DataFrame) -> DataFrame:
    """Deduplicate the stream on ``digest``. The state store holds only the digests."""
    return lines.dropDuplicates(["digest"]).drop("digest")


def keep_totals(
    store: Store, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Load lines into the history, audit log and running totals, deduplicating valid lines within each batch.

    Batches are recorded as open in the ledger until ``close_batch`` merges them into the catalogue.
    Lines from a batch that was already closed or loaded in full are skipped, like any other redelivery.
    """
    initial_snapshot = store.snapshot()
    checked_df = check_lines(
        lines.filter(
            ~col("batch_id").isin(ledger.get_applied_batches(initial_snapshot))
        )
    )
    valid_df = get_valid_lines(checked_df, "batch_id", "accepted")
    rejected_df = build_line_entries(checked_df.filter("not accepted"))
    # Include the last cleared version in the digest so a withdrawn batch's lines are not dropped as duplicates on reload.
    hashed_df = _with_digest(
        valid_df,
        "batch_id",
        ledger.last_cleared_version(initial_snapshot).alias("emptied_in"),
    )
    entries_df = unpack_entries(
        _deduplicate_by_digest(pack_entries(hashed_df))
    ).unionByName(rejected_df, allowMissingColumns=True)

    def process_micro_batch(txn: Transaction, micro_batch_df: DataFrame) -> None:
        written = write_lines(txn, micro_batch_df)
        written.attach_to(txn)
        upsert_totals(
            txn,
            aggregate_quantities(written.read(HISTORY)).withColumnRenamed(
                "line_count", "entries"
            ),
        )
        for batch_id in {*written.folders[HISTORY], *written.folders[AUDIT]} - set(
            ledger.get_open_batches(txn)
        ):
            if ledger.get_batch_entries(txn).get(batch_id) != ledger.get_batch_entries(
                initial_snapshot
            ).get(batch_id):
                raise ConflictError(
                    f"Another job changed batch {batch_id} while the stream ran. Start it again."
                )
            ledger.record_batch_status(
                txn,
                batch_id,
                ledger.OPEN,
                tables=[TOTALS.name, HISTORY.name, AUDIT.name],
            )

    return start_store_stream(
        store, "totals", entries_df, process_micro_batch, interval
    )


def maintain_distinct_lines(
    store: Store, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each valid line to ``DISTINCT_LINES``, regardless of its batch or age."""
    deduplicated_df = _deduplicate_by_digest(
        _with_digest(get_valid_lines(check_lines(lines)))
    )
    return start_store_stream(
        store,
        DISTINCT_LINES.name,
        deduplicated_df,
        lambda txn, df: txn.append(DISTINCT_LINES, df),
        interval,
    )


def maintain_exact_catalogue(
    store: Store, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``EXACT_CATALOGUE``, whose prices are rounded once rather than after every batch.

    An item's price is the mean over the distinct prices from each batch. Its description is the longest
    of the per-batch ``max(description)`` values, with ties broken by the lowest ``batch_id``.
    """

    def process_micro_batch(txn: Transaction, valid_df: DataFrame) -> None:
        prices_df = valid_df.select(*BATCH_PRICES.columns).distinct()
        affected_batches = upsert_aggregates(txn, BATCH_PRICES, prices_df)
        by_batch_item = txn.read(BATCH_PRICES, affected_batches).groupBy(
            *BATCH_ITEMS.key
        )
        batch_items_df = by_batch_item.agg(
            F.max("description").alias("description"),
            F.sum("unit_price").alias("price_sum"),
            count("*").alias("instances"),
        )
        txn.replace(BATCH_ITEMS, batch_items_df, affected_batches)

        longest_description = F.min(
            struct(-char_length("description"), "batch_id", "description")
        )["description"]
        by_item = txn.read(BATCH_ITEMS).groupBy("stock_code")
        catalogue_df = by_item.agg(
            longest_description.alias("description"),
            mean_price(F.sum("price_sum"), F.sum("instances")).alias("unit_price"),
            F.sum("instances").alias("instances"),
        )
        txn.replace(EXACT_CATALOGUE, catalogue_df)

    return start_store_stream(
        store,
        EXACT_CATALOGUE.name,
        get_valid_lines(check_lines(lines), "batch_id"),
        process_micro_batch,
        interval,
    )


def monitor_rejects(
    store: Store, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append rejected lines to the audit log, and count lines in ``VERDICT_COUNTS`` as valid or by first reject reason."""
    first_reject_reason = substring_index("reject_reasons", ",", 1)

    def process_micro_batch(txn: Transaction, micro_batch_df: DataFrame) -> None:
        written = write_lines(
            txn, build_line_entries(check_lines(micro_batch_df)), [AUDIT]
        )
        written.attach_to(txn)
        # Derive the valid count as total minus rejected to avoid validating the lines twice.
        reject_counts_df = (
            written.read(AUDIT)
            .groupBy("batch_id", first_reject_reason.alias("verdict"))
            .count()
        )
        counts_df = reject_counts_df.union(
            reject_counts_df.selectExpr("batch_id", "'valid'", "-count")
        ).union(micro_batch_df.groupBy("batch_id", lit("valid")).count())
        totals_df = VERDICT_COUNTS.combined(txn.read(VERDICT_COUNTS).union(counts_df))
        txn.replace(VERDICT_COUNTS, totals_df.filter("line_count > 0"))

    return start_store_stream(
        store, VERDICT_COUNTS.name, lines, process_micro_batch, interval
    )


def detect_price_alerts(
    lines: DataFrame, catalogue: DataFrame, factor: int = 2
) -> DataFrame:
    """Return valid lines with an unknown item or a price more than ``factor`` times above or below the catalogue price.

    There are only 99,000 possible valid stock codes, so their prices can be broadcast regardless of
    catalogue size. The lines are never shuffled or sorted, and task memory does not grow with the line count.
    """
    price = col("unit_price")
    catalogue_price = col("catalogue_price")
    price_alert = when(price > catalogue_price * factor, "high").when(
        price * factor < catalogue_price, "low"
    )
    alert = when(catalogue_price.isNull(), "unknown_item").otherwise(price_alert)
    prices_df = catalogue.filter(is_valid_id("stock_code")).select(
        "stock_code", price.alias("catalogue_price")
    )
    return (
        get_valid_lines(check_lines(lines), "batch_id")
        .join(broadcast(prices_df), "stock_code", "left")
        .withColumn("alert", alert)
        .filter("alert is not null")
        .select(*ALERT_COLUMNS)
    )


def log_price_alerts(
    path: str, lines: DataFrame, catalogue: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append alerts to the Parquet table at ``path``. Spark's file sink provides exactly-once writes."""
    writer = detect_price_alerts(lines, catalogue).writeStream.format("parquet")
    return with_trigger_and_checkpoint(writer, f"{path}/_progress", interval).start(
        path
    )
