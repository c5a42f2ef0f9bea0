"""Reports on price and description variation that the catalogue's single row per item does not capture."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lead,
    ln,
    regr_slope,
    row_number,
    struct,
    when,
)

from tillroll.functions.calendar import invoice_day
from tillroll.functions.lines import is_purchase
from tillroll.functions.money import safe_divide
from tillroll.functions.text import normalise_text
from tillroll.operators.ranking import compute_lower_medians
from tillroll.runtime import materialize


def compute_price_periods(history: DataFrame) -> DataFrame:
    """Group each item's consecutive selling days with the same modal price into validity periods.

    Ties for the mode go to the lowest price. The window functions run over one row per item and day.
    """
    item_window = Window.partitionBy("stock_code").orderBy("valid_from")
    period_starts = (
        history.groupBy("stock_code", invoice_day().alias("valid_from"), "unit_price")
        .count()
        .groupBy("stock_code", "valid_from")
        .agg(
            F.min(struct(-col("count"), "unit_price"))["unit_price"].alias("unit_price")
        )
        .withColumns(
            {
                "position": row_number().over(item_window),
                "end": count("*").over(Window.partitionBy("stock_code")) + 1,
                "previous_price": lag("unit_price").over(item_window),
            }
        )
        .filter("unit_price is distinct from previous_price")
    )
    return period_starts.select(
        "stock_code",
        "valid_from",
        lead("valid_from").over(item_window).alias("valid_to"),
        "unit_price",
        (coalesce(lead("position").over(item_window), "end") - col("position")).alias(
            "selling_days"
        ),
    )


def find_price_outliers(
    history: DataFrame, factor: int = 3, min_lines: int = 3
) -> DataFrame:
    """Find lines priced more than ``factor`` times above or below their item's exact median.

    The medians are materialized first so that Spark knows their size and can broadcast them
    instead of shuffling the history.
    """
    medians = compute_lower_medians(
        history, "stock_code", "unit_price"
    ).withColumnRenamed("median", "median_price")
    price = col("unit_price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        history.join(
            materialize(medians.filter((col("row_count") >= min_lines) & (median > 0))),
            "stock_code",
        )
        .select(
            "id",
            "stock_code",
            "unit_price",
            "median_price",
            direction.alias("direction"),
        )
        .filter("direction is not null")
    )


def estimate_price_elasticities(
    history: DataFrame, min_lines: int = 10, min_prices: int = 3
) -> DataFrame:
    """Estimate each item's price elasticity as the least-squares slope of log quantity on log price."""
    slope = regr_slope(ln("quantity"), ln("unit_price"))
    return (
        history.filter(is_purchase())
        .groupBy("stock_code")
        .agg(
            count("*").alias("line_count"),
            count_distinct("unit_price").alias("price_count"),
            when(F.min("quantity") == F.max("quantity"), 0.0)
            .otherwise(slope)
            .alias("elasticity"),
            safe_divide(F.sum("unit_price"), count("*")).alias("mean_price"),
        )
        .filter((col("line_count") >= min_lines) & (col("price_count") >= min_prices))
    )


def find_inconsistent_descriptions(
    history: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Find items with multiple normalised descriptions, and compare the most common one with the catalogue."""
    most_common = F.min(struct(-col("lines"), "text"))["text"]
    items = (
        history.groupBy("stock_code", "description")
        .count()
        .groupBy("stock_code", normalise_text(col("description")).alias("text"))
        .agg(F.sum("count").alias("lines"))
        .groupBy("stock_code")
        .agg(
            count("*").alias("variant_count"),
            most_common.alias("usual_description"),
            (F.max("lines") / F.sum("lines")).alias("usual_share"),
        )
        .filter("variant_count > 1")
    )
    is_match = normalise_text(col("description")) == col("usual_description")
    return items.join(catalogue, "stock_code", "left").select(
        *items.columns, is_match.alias("catalogue_agrees")
    )
