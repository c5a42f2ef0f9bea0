"""Dashboard export of running totals with each item's description and price."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tillroll.operators.merge import make_sum_rule, blend_items, upsert
from tillroll.plans.staging import get_mergeable_items, get_mergeable_totals
from tillroll.sources.archive import read_in_small_splits
from tillroll.sources.csv_files import GZIP, publish_export_version, read_latest_export
from tillroll.sources.store import Store
from tillroll.tables import CATALOGUE, EXPORT, TOTALS

CHANGE_COLUMNS = EXPORT.columns | {"change_kind": "string"}


def build_export_rows(totals: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one export row for each total whose item is in the catalogue.

    No join hint is used. Spark broadcasts the catalogue if its measured size is small enough, and
    otherwise shuffles both sides and splits skewed partitions.
    """
    return totals.join(catalogue, "stock_code").select(*EXPORT.columns)


def publish_export(store: Store, path: str, compressed: bool = False) -> DataFrame:
    """Replace the CSV export at ``path`` from a single store snapshot and return the rows as written.

    Previous versions remain on disk, so jobs that export often should set ``compressed`` to write ``.csv.gz``.
    """
    snapshot = store.snapshot()
    catalogue = snapshot.read(CATALOGUE)
    if compressed:
        export_df = build_export_rows(read_in_small_splits(snapshot, TOTALS), catalogue)
        # Sort by item so that repeated descriptions and prices compress well.
        publish_export_version(
            export_df.sortWithinPartitions("stock_code"), path, **GZIP
        )
    else:
        publish_export_version(
            build_export_rows(snapshot.read(TOTALS), catalogue), path
        )
    return read_latest_export(store.spark, path, EXPORT.columns)


def get_changed_export_rows(
    totals: DataFrame,
    staged_totals: DataFrame,
    catalogue: DataFrame,
    staged_items: DataFrame,
) -> DataFrame:
    """Return the export rows that merging both staging tables would add or change.

    A total that is not staged can still appear if its item is new or has changed.
    """
    merged_totals = upsert(
        totals,
        get_mergeable_totals(staged_totals),
        TOTALS.key,
        make_sum_rule("quantity_sum"),
    )
    merged_items = upsert(
        catalogue, get_mergeable_items(staged_items), CATALOGUE.key, blend_items
    )
    is_added = (col("total.action") == "inserted") | (col("item.action") == "inserted")
    is_changed = expr(
        "quantity_sum != total.old.quantity_sum or description != item.old.description"
        " or unit_price != item.old.unit_price"
    )
    return (
        merged_totals.alias("total")
        .join(merged_items.alias("item"), "stock_code")
        .filter(is_added | is_changed)
        .select(
            *EXPORT.columns,
            when(is_added, "added").otherwise("changed").alias("change_kind")
        )
    )
