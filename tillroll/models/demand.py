"""Forecast weekly demand per item.

Sales of most items are too sparse for a per-item model. A single regression across all items learns
weights for an item's average sales over the last month, the last quarter and the full history. Sales are
measured as lines per week times the item's geometric mean quantity per line, which is robust to bulk orders.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_add,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    ln,
    posexplode,
    when,
)

from tillroll.models.holdout import Holdout
from tillroll.models.linear import fit_linear
from tillroll.runtime import materialize

HORIZON_WEEKS = 4
_AVERAGE_WINDOW_DAYS = (28, 91)
# Weight, in lines, of the prior that shrinks an item's mean line quantity towards the global mean.
_PRIOR_LINES = 2


def forecast_demand(
    history: DataFrame, held_out_days: int = 7 * HORIZON_WEEKS, bulk_factor: float = 20
) -> DataFrame:
    """Return weekly forecast and actual quantities from the start of the holdout, for items purchased before it.

    Quantities are not clipped. Training examples above ``bulk_factor`` times their baseline demand are downweighted.
    """
    holdout = Holdout(history, held_out_days)
    cutoff = col("cut")
    prior_log_quantity = holdout.earlier.agg(avg(ln("quantity"))).first()[0] or 0.0
    day_offset = col("day") - cutoff
    history_days = holdout.span + cutoff
    horizon = when(cutoff < 0, least(-cutoff, lit(7 * HORIZON_WEEKS)))

    def sum_days(metric: str, start_day: Column | int, end_day: Column | int) -> Column:
        return F.sum(
            when(day_offset.between(start_day, end_day), col(metric)).otherwise(0)
        )

    line_count, log_quantity_sum = (
        sum_days(metric, -history_days, -1) for metric in ("lines", "log_quantity")
    )
    mean_quantity = exp(
        (log_quantity_sum + _PRIOR_LINES * prior_log_quantity)
        / (line_count + _PRIOR_LINES)
    )
    windows = [
        *(least(history_days, lit(days)) for days in _AVERAGE_WINDOW_DAYS),
        history_days,
    ]
    snapshots = materialize(
        holdout.purchases.groupBy("stock_code", "day")
        .agg(
            expr("count(*) lines"),
            expr("sum(quantity) quantity"),
            expr("sum(ln(quantity)) log_quantity"),
        )
        .withColumn(
            "cut",
            explode(lit([0, *holdout.training_cuts(3, widest_step=7 * HORIZON_WEEKS)])),
        )
        .filter(history_days > 0)
        .groupBy("stock_code", "cut")
        .agg(
            line_count.alias("earlier_lines"),
            array(
                *(
                    7 * mean_quantity * sum_days("lines", -days, -1) / days
                    for days in windows
                )
            ).alias("averages"),
            (7 * sum_days("quantity", 0, horizon - 1) / horizon).alias("label"),
            array(
                *(
                    sum_days("quantity", 7 * week, 7 * week + 6)
                    for week in range(HORIZON_WEEKS)
                )
            ).alias("actual"),
        )
        .filter("earlier_lines > 0")
    )

    features = [col("averages")[i] for i in range(len(windows))]
    label = col("label")
    # As with count data, the variance grows with the mean.
    baseline = features[-1] + 1
    weight = 1 / baseline / greatest(label / (bulk_factor * baseline), lit(1.0)) ** 2
    estimator = LinearRegression(fitIntercept=False, regParam=1e-3, weightCol="weight")
    forecast = fit_linear(
        estimator,
        snapshots.filter(cutoff < 0).withColumn("weight", weight),
        features,
        label,
    )
    weeks_ahead = snapshots.filter(cutoff == 0).select(
        "*", posexplode("actual").alias("ahead", "actual_quantity")
    )
    return weeks_ahead.select(
        "stock_code",
        date_add(holdout.first_day, col("ahead") * 7).alias("week_start"),
        "actual_quantity",
        greatest(forecast, lit(0.0)).alias("forecast_quantity"),
    )
