"""Profiling of raw invoice lines before loading. Each profile scans the data once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lag,
    lit,
    octet_length,
    regexp_extract,
    stack,
    when,
)

from tillroll.functions import parsing
from tillroll.tables import FIELDS

# Ordered narrowest to widest. A column is inferred as the widest type any of its values requires.
INFERRED_TYPES = ("int", "bigint", "double", "string")
# Column length limits, in characters, of the database history and audit tables.
MAX_WIDTHS = {
    "invoice_no": 20,
    "stock_code": 20,
    "description": 150,
    "customer_id": 20,
    "country": 30,
}
KEY_FIELDS = ("invoice_no", "stock_code", "customer_id", "country")


def count_missing_values(lines: DataFrame) -> DataFrame:
    """Count the lines in each batch and the null or empty values in each field."""
    missing_counts = [
        count_if(parsing.is_missing(col(name))).alias(f"missing_{name}")
        for name in FIELDS
    ]
    return lines.groupBy("batch_id").agg(
        count("*").alias("line_count"), *missing_counts
    )


def _narrowest_type(text: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type that fits the value, or null if it is missing."""
    index_of = INFERRED_TYPES.index
    int_value = regexp_extract(text, r"-?\d+", 0).try_cast("bigint")
    type_by_range = (
        when(int_value.between(-(2**31), 2**31 - 1), index_of("int"))
        .when(int_value.isNotNull(), index_of("bigint"))
        .otherwise(index_of("double"))
    )
    # Digits, signs, the decimal point and padding all sort before ":", so most non-numeric text skips the regexes.
    return (
        when(text >= ":", index_of("string"))
        .when(text.rlike(r"\A\d{1,9}\z"), index_of("int"))
        .when(
            parsing.is_number(text),
            when(parsing.is_digits(text), type_by_range).otherwise(index_of("double")),
        )
        .when(text != "", index_of("string"))
    )


def profile_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each field per batch, and flag changes from the previous batch."""
    max_types = lines.groupBy("batch_id").agg(
        *(F.max(_narrowest_type(col(name))).alias(name) for name in FIELDS)
    )
    inferred_type = coalesce(get(lit(list(INFERRED_TYPES)), "widest"), lit("string"))
    previous_type = lag("inferred_type").over(
        Window.partitionBy("column_name").orderBy("batch_id")
    )
    return (
        max_types.unpivot("batch_id", list(FIELDS), "column_name", "widest")
        .select("batch_id", "column_name", inferred_type.alias("inferred_type"))
        .withColumn(
            "changed", coalesce(previous_type != col("inferred_type"), lit(False))
        )
    )


def find_out_of_bounds_values(lines: DataFrame) -> DataFrame:
    """Find values that would fail a database write: overlong strings and out-of-range numbers."""
    quantity = col("quantity")
    price = col("unit_price")
    # Only long numbers or those with an exponent can overflow, so skip parsing the rest.
    check_quantity = (octet_length(quantity) >= 10) & parsing.is_integer(quantity)
    check_price = (
        (octet_length(price) >= 7) | price.contains("e") | price.contains("E")
    ) & parsing.is_number(price)
    violations = {
        name: when(
            (octet_length(name) > width) & (char_length(name) > width), "too_long"
        )
        for name, width in MAX_WIDTHS.items()
    }
    violations["quantity"] = when(
        check_quantity & parsing.parse_integer(quantity).isNull(), "out_of_range"
    )
    violations["unit_price"] = when(
        check_price & parsing.parse_price(price).isNull(), "out_of_range"
    )
    exprs = [
        expr
        for name, violation in violations.items()
        for expr in (lit(name), col(name), violation)
    ]
    return (
        lines.select(
            "batch_id",
            stack(lit(len(violations)), *exprs).alias(
                "column_name", "raw_value", "problem"
            ),
        )
        .filter("problem is not null")
        .groupBy("batch_id", "column_name", "raw_value", "problem")
        .agg(count("*").alias("line_count"))
    )


def find_heavy_hitters(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find frequent key values, counting null as a value.

    The result includes every value on at least ``min_share`` of the lines, and none below half that.

    Each task keeps a fixed-size frequent-items sketch, so no input rows are shuffled. With
    ``20 / min_share`` counters the error is under a fifth of ``min_share``, which leaves a margin
    on both sides of the ``0.75 * min_share`` threshold.
    """
    threshold = 0.75 * min_share
    sketch_size = int(20 / min_share)
    top_k = [
        F.expr(f"approx_top_k({name}, {int(2 / min_share)}, {sketch_size})").alias(name)
        for name in KEY_FIELDS
    ]
    return (
        lines.agg(count("*").alias("line_count"), *top_k)
        .unpivot("line_count", list(KEY_FIELDS), "column_name", "top")
        .select(
            "line_count",
            "column_name",
            inline("top").alias("raw_value", "line_estimate"),
        )
        .filter(col("line_estimate") >= col("line_count") * threshold)
        .drop("line_count")
    )
