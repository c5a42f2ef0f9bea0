"""Analysis and recovery of lines that fail validation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    find_in_set,
    isnull,
    least,
    lit,
    nullif,
    row_number,
    when,
    xxhash64,
)

from tillroll.functions.parsing import (
    has_invoice_date_layout,
    is_missing,
    parse_other_date,
)
from tillroll.operators.validation import (
    LENIENT,
    STRICT,
    check_lines,
    has_required_fields,
    raw_field,
    rejected_lines,
)
from tillroll.tables import FIELDS


def build_rule_report(checked_lines: DataFrame) -> DataFrame:
    """Count, per batch and field, the lines that fail the field's rule and those that fail only that rule.

    Lines are pre-aggregated by their combination of reject reasons, of which there are at most 256.
    """
    reason_counts = checked_lines.groupBy("batch_id", "reject_reasons").count()
    reasons = col("reject_reasons")
    column_name = col("column_name")
    conditions = {
        "rejected_lines": reasons != "",
        "failed_lines": find_in_set(column_name, reasons) > 0,
        "only_failed_lines": reasons == column_name,
    }
    counts = [
        F.sum(when(cond, col("count")).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    ]
    return (
        reason_counts.withColumn("column_name", explode(lit(list(FIELDS))))
        .groupBy("batch_id", "column_name")
        .agg(F.sum("count").alias("line_count"), *counts)
        .withColumn("failed_share", col("failed_lines") / col("line_count"))
    )


def build_leniency_report(lines: DataFrame) -> DataFrame:
    """Count lines that pass only lenient validation and sum their quantity, by batch and strict reject reason."""
    rejected = rejected_lines(check_lines(lines, STRICT), "batch_id").withColumnRenamed(
        "reject_reasons", "reasons"
    )
    return (
        check_lines(rejected, LENIENT)
        .filter("accepted")
        .groupBy("batch_id", col("reasons").alias("reject_reasons"))
        .agg(count("*").alias("line_count"), F.sum("quantity").alias("quantity_sum"))
    )


def find_recoverable_lines(checked_lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return rejected lines that pass validation after repair, with typed fields.

    Dates are reparsed in an alternative format, and missing descriptions are filled from the catalogue.
    """
    descriptions = catalogue.select(
        "stock_code", col("description").alias("known_description")
    )
    unrepairable_fields = [
        name for name in FIELDS if name not in ("invoice_date", "description")
    ]
    # This predicate reads only raw strings, so Spark pushes it down and parses few lines.
    has_repairable_error = is_missing(
        raw_field("description")
    ) | ~has_invoice_date_layout(raw_field("invoice_date"))
    return (
        checked_lines.filter(has_repairable_error)
        .dropna(subset=unrepairable_fields)
        .join(descriptions, "stock_code", "left")
        .withColumns(
            {
                "date_repaired": isnull("invoice_date"),
                "description_repaired": isnull("description"),
                "invoice_date": coalesce(
                    "invoice_date", parse_other_date(raw_field("invoice_date"))
                ),
                "description": coalesce(
                    "description", nullif("known_description", lit(""))
                ),
            }
        )
        .filter(has_required_fields())
        .select("batch_id", *FIELDS, "date_repaired", "description_repaired")
    )


def sample_by_country(
    audit: DataFrame, sample_size: int = 25, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``sample_size`` audit rows per country, with sampling weights.

    Rows are sampled uniformly by taking the lowest id hashes, so the result is independent of input order.
    Spark applies the limit within each task before the shuffle, which keeps large countries cheap.
    """
    hash_window = Window.partitionBy("country").orderBy(xxhash64("id", lit(seed)), "id")
    sample = audit.withColumn("draw", row_number().over(hash_window)).filter(
        col("draw") <= sample_size
    )
    strata = audit.groupBy(col("country").alias("stratum")).agg(
        count("*").alias("stratum_rows")
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(sample_size))
    return sample.join(strata, col("country").eqNullSafe(col("stratum"))).select(
        "id",
        "country",
        "invoice_no",
        "stock_code",
        "stratum_rows",
        weight.alias("weight"),
    )
