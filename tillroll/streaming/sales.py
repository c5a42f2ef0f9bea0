"""Streaming jobs for typed history and audit rows. Late or out-of-order arrival does not affect the results."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    floor,
    isnull,
    lit,
    make_dt_interval,
    unix_date,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.calendar import invoice_day, slot_start
from tillroll.functions.lines import is_cancellation, is_sale
from tillroll.functions.money import revenue_sum
from tillroll.operators.merge import upsert
from tillroll.plans.running_tables import merge_partitions
from tillroll.sources.store import Store, Transaction, partition_label
from tillroll.streaming.runner import start_store_stream
from tillroll.tables import REVENUE_TYPE, Table

# The stored data layout depends on these two values, so they must not change for an existing store.
SESSION_GAP_MINUTES = 30
PURCHASE_LOOKBACK_DAYS = 30

_SPAN_COLUMNS = {"first_at": "timestamp_ntz", "last_at": "timestamp_ntz"}
_CUSTOMER_ITEM_COLUMNS = {"customer_id": "string", "stock_code": "string"}

HOURLY_REVENUE = Table(
    "hourly_revenue",
    {
        "country": "string",
        "hour_start": "timestamp_ntz",
        "line_count": "bigint",
        "quantity_sum": "bigint",
        "revenue": REVENUE_TYPE,
    },
    ("country", "hour_start"),
    partition="trunc(cast(hour_start as date), 'month')",
)
# Sessions are split at month boundaries so that a late row rewrites only its own month's partition.
SESSION_PIECES = Table(
    "session_pieces",
    {
        "customer_id": "string",
        **_SPAN_COLUMNS,
        "line_count": "bigint",
        "revenue": REVENUE_TYPE,
    },
    ("customer_id", "first_at"),
    partition="trunc(cast(first_at as date), 'month')",
)
_EVENT_COLUMNS = _CUSTOMER_ITEM_COLUMNS | {"invoice_date": "timestamp_ntz"}
# One partition holds all cancellations; the other holds the cancellation timestamps matched to a purchase.
CANCELLATION_LOG = Table(
    "cancellation_log",
    {"cancellation_id": "bigint", **_EVENT_COLUMNS, "kind": "string"},
    partition="kind",
)


def maintain_hourly_revenue(
    store: Store, history_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``HOURLY_REVENUE``. Spark keeps one state row per country and hour and emits only updated rows."""
    hourly_df = (
        history_df.groupBy("country", window("invoice_date", "1 hour"))
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("quantity_sum"),
            revenue_sum().alias("revenue"),
        )
        .withColumn("hour_start", col("window.start"))
        .select(*HOURLY_REVENUE.columns)
    )
    upsert_hourly_revenue = partial(
        upsert, key=HOURLY_REVENUE.key, rule=lambda old, new: new
    )

    def process_micro_batch(txn: Transaction, updates_df: DataFrame) -> None:
        merge_partitions(txn, HOURLY_REVENUE, updates_df, upsert_hourly_revenue)

    return start_store_stream(
        store, HOURLY_REVENUE.name, hourly_df, process_micro_batch, interval
    )


def _merge_session_spans(spans_df: DataFrame, *partition_cols: Column) -> DataFrame:
    """Merge each customer's time spans that overlap or are at most ``SESSION_GAP_MINUTES`` apart."""
    customer_window = Window.partitionBy("customer_id", *partition_cols).orderBy(
        "first_at", "last_at"
    )
    max_previous_end = F.max("last_at").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("first_at") <= max_previous_end + make_dt_interval(
        mins=lit(SESSION_GAP_MINUTES)
    )
    return (
        spans_df.withColumn(
            "opens_at", when(is_same_session, None).otherwise(col("first_at"))
        )
        .withColumn("first_at", F.max("opens_at").over(customer_window))
        .groupBy("customer_id", *partition_cols, "first_at")
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("line_count").alias("line_count"),
            revenue_sum("revenue").alias("revenue"),
        )
        .select(*SESSION_PIECES.columns)
    )


def maintain_sessions(
    store: Store, history_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the partial purchase sessions that ``read_sessions`` merges.

    Rows at most one session gap apart always share a session, so they are pre-aggregated into time buckets of that size.
    This limits skew: each customer contributes at most 48 rows per day to a window partition.
    """

    def merge_sessions(existing_df: DataFrame, buckets_df: DataFrame) -> DataFrame:
        return _merge_session_spans(
            existing_df.unionByName(buckets_df).withColumn(
                "month", partition_label(SESSION_PIECES)
            ),
            col("month"),
        )

    def process_micro_batch(txn: Transaction, micro_batch_df: DataFrame) -> None:
        buckets_df = micro_batch_df.groupBy(
            "customer_id", slot_start(col("invoice_date"), SESSION_GAP_MINUTES)
        ).agg(
            F.min("invoice_date").alias("first_at"),
            F.max("invoice_date").alias("last_at"),
            count("*").alias("line_count"),
            revenue_sum().alias("revenue"),
        )
        merge_partitions(
            txn,
            SESSION_PIECES,
            buckets_df.select(*SESSION_PIECES.columns),
            merge_sessions,
        )

    return start_store_stream(
        store, SESSION_PIECES.name, history_df, process_micro_batch, interval
    )


def read_sessions(store: Store) -> DataFrame:
    """Return all sessions so far. A customer starts a new session after more than ``SESSION_GAP_MINUTES`` of inactivity."""
    return _merge_session_spans(store.read(SESSION_PIECES))


def check_cancellations(
    store: Store,
    audit_df: DataFrame,
    history_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the log used by ``read_cancellation_checks``. A purchase that arrives after its cancellation still matches.

    Event time is bucketed into periods of ``PURCHASE_LOOKBACK_DAYS``. A cancellation's lookback window spans the end
    of the previous period and the start of its own, so only the previous period's last purchase and the current
    period's first purchase matter. Spark keeps those two timestamps and the distinct cancellation timestamps
    in state per customer, item and period, and emits the rows updated by each micro-batch.
    """
    event_time = col("invoice_date")
    period = floor(unix_date(invoice_day()) / PURCHASE_LOOKBACK_DAYS)
    cancellations_df = audit_df.filter(is_cancellation()).dropna(
        subset=list(_EVENT_COLUMNS)
    )
    current_period_sale_time, previous_period_sale_time = (
        when(col("periods_ahead") == offset, event_time) for offset in (0, 1)
    )
    sales_df = history_df.filter(is_sale()).withColumn(
        "periods_ahead", explode(lit([0, 1]))
    )
    lookback_start = event_time - make_dt_interval(days=lit(PURCHASE_LOOKBACK_DAYS))
    matched_df = (
        sales_df.unionByName(cancellations_df, allowMissingColumns=True)
        .groupBy(
            *_CUSTOMER_ITEM_COLUMNS,
            (period + zeroifnull("periods_ahead")).alias("period")
        )
        .agg(
            F.min(current_period_sale_time).alias("first_at"),
            F.max(previous_period_sale_time).alias("last_before"),
            collect_set(when(isnull("periods_ahead"), event_time)).alias(
                "cancelled_at"
            ),
        )
        .withColumn("invoice_date", explode("cancelled_at"))
        .filter(
            (col("first_at") <= event_time) | (col("last_before") >= lookback_start)
        )
    )
    log_df = cancellations_df.selectExpr(
        "id as cancellation_id", *_EVENT_COLUMNS, "'cancelled' as kind"
    ).unionByName(
        matched_df.selectExpr(*_EVENT_COLUMNS, "'covered' as kind"),
        allowMissingColumns=True,
    )

    def process_micro_batch(txn: Transaction, micro_batch_df: DataFrame) -> None:
        txn.append(CANCELLATION_LOG, micro_batch_df)

    return start_store_stream(
        store, CANCELLATION_LOG.name, log_df, process_micro_batch, interval
    )


def read_cancellation_checks(store: Store) -> DataFrame:
    """Return each cancellation so far and whether the customer bought the item in the preceding ``PURCHASE_LOOKBACK_DAYS``."""
    snapshot = store.snapshot()
    matched_df = (
        snapshot.read(CANCELLATION_LOG, ["covered"])
        .selectExpr(*_EVENT_COLUMNS, "true as covered")
        .distinct()
    )
    checks_df = snapshot.read(CANCELLATION_LOG, ["cancelled"]).join(
        matched_df, list(_EVENT_COLUMNS), "left"
    )
    return checks_df.select("cancellation_id", *_EVENT_COLUMNS, "covered").fillna(
        {"covered": False}
    )
