"""Data quality queries that run against a table archive."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import aggregates
from tillroll.operators.validation import (
    check_lines,
    get_clean_lines,
    rejected_lines,
    get_valid_lines,
)
from tillroll.quality import arrivals, contributions, integrity, profiling, rejects
from tillroll.sources.archive import read_table, read_tables
from tillroll.tables import (
    AUDIT,
    CATALOGUE,
    FIELDS,
    HISTORY,
    INVOICE_LINES,
    STAGED_ITEMS,
    STAGED_TOTALS,
    TOTALS,
    UPLOADS,
)

log = logging.getLogger(__name__)


def _read_checked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_lines(read_table(spark, data_dir, INVOICE_LINES))


def _read_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_clean_lines(_read_checked_lines(spark, data_dir), "batch_id")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per field in each incoming batch."""
    return profiling.count_missing_values(read_table(spark, data_dir, INVOICE_LINES))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each field's type per batch and flag schema drift."""
    return profiling.profile_column_types(read_table(spark, data_dir, INVOICE_LINES))


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming values that exceed the column limits of the database history and audit tables."""
    return profiling.find_out_of_bounds_values(
        read_table(spark, data_dir, INVOICE_LINES)
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent invoices, items, customers and countries in the raw input."""
    return profiling.find_heavy_hitters(read_table(spark, data_dir, INVOICE_LINES))


def line_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every incoming line with typed fields (null where invalid) and its validation result."""
    return _read_checked_lines(spark, data_dir).select(
        "batch_id", *FIELDS, "accepted", "reject_reasons"
    )


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines with typed fields, deduplicated within each batch."""
    return _read_clean_lines(spark, data_dir)


def audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected lines with their raw values and the fields that failed validation."""
    return rejected_lines(_read_checked_lines(spark, data_dir), "batch_id")


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines each rule rejects per batch, and those that would pass without it."""
    return rejects.build_rule_report(_read_checked_lines(spark, data_dir))


def lenient_rule_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise lines that fail strict validation but pass lenient validation."""
    return rejects.build_leniency_report(read_table(spark, data_dir, INVOICE_LINES))


def audit_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair lines rejected only for an alternative date format or a missing description."""
    return rejects.find_recoverable_lines(
        _read_checked_lines(spark, data_dir), read_table(spark, data_dir, CATALOGUE)
    )


def audit_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to 25 audit rows per country for manual review."""
    return rejects.sample_by_country(read_table(spark, data_dir, AUDIT))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates among the valid lines."""
    return contributions.find_duplicate_lines(
        get_valid_lines(_read_checked_lines(spark, data_dir), "batch_id")
    )


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's valid lines that belong to earlier months, and report how late they are."""
    return arrivals.profile_late_arrivals(
        get_valid_lines(_read_checked_lines(spark, data_dir), "batch_id")
    )


def resent_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find till uploads that duplicate an earlier upload under a new id."""
    return arrivals.find_duplicate_files(read_table(spark, data_dir, UPLOADS))


def quantity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the quantity of clean lines by customer, item and country, treating the input as one batch."""
    return aggregates.aggregate_quantities(
        get_clean_lines(_read_checked_lines(spark, data_dir))
    ).drop("line_count")


def stock_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each item per batch."""
    return aggregates.summarise_items(
        get_valid_lines(_read_checked_lines(spark, data_dir), "batch_id"), "batch_id"
    )


def distinct_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distinct prices that contribute to each item's mean price."""
    return contributions.summarise_item_prices(_read_clean_lines(spark, data_dir))


def totals_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-batch change feed for the running totals."""
    return contributions.build_change_feed(
        _read_clean_lines(spark, data_dir), read_table(spark, data_dir, TOTALS)
    )


def catalogue_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between the catalogue's final running price and the mean price charged."""
    return contributions.compute_price_drift(_read_clean_lines(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the totals, staged totals, history and audit tables."""
    return integrity.count_rows(
        read_tables(spark, data_dir, TOTALS, STAGED_TOTALS, HISTORY, AUDIT)
    )


def history_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the schemas of the history and audit tables and return the first 15 rows of each."""
    tables = read_tables(spark, data_dir, HISTORY, AUDIT)
    log.info("%s", integrity.describe_columns(tables))
    return integrity.preview_tables(tables, 15)


def running_tables_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10 rows each of the totals, the catalogue and their staging tables."""
    return integrity.preview_tables(
        read_tables(spark, data_dir, TOTALS, STAGED_TOTALS, CATALOGUE, STAGED_ITEMS), 10
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged keys that would violate the primary key constraints of the target tables."""
    return integrity.find_key_violations(
        read_tables(spark, data_dir, STAGED_TOTALS, STAGED_ITEMS)
    )


def staged_totals_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each staged quantity to the running total it would be added to."""
    return integrity.compare_staged_to_stored(
        TOTALS, *read_tables(spark, data_dir, TOTALS, STAGED_TOTALS).values()
    )


def staged_items_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each staged item to the catalogue row it would be merged with."""
    return integrity.compare_staged_to_stored(
        CATALOGUE, *read_tables(spark, data_dir, CATALOGUE, STAGED_ITEMS).values()
    )


def totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose running totals do not match the history."""
    return integrity.reconcile_totals_with_history(
        *read_tables(spark, data_dir, TOTALS, HISTORY).values()
    )


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map country name variants in the running totals to their most common spelling."""
    return integrity.find_country_variants(read_table(spark, data_dir, TOTALS))


def export_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find totals dropped from the export because their item is missing from the catalogue."""
    return integrity.find_orphaned_totals(
        *read_tables(spark, data_dir, TOTALS, CATALOGUE, STAGED_ITEMS).values()
    )
