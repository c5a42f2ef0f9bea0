"""Predict each customer's churn and spend over the next 90 days.

Training features are point-in-time customer snapshots at several earlier cutoffs. Labels cover the
following 90 days, or as many as are available, and that horizon is also a feature. The models then
score the snapshot at the start of the holdout period, using the full horizon.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    explode,
    expm1,
    expr,
    greatest,
    least,
    lit,
    ln,
    log1p,
    sqrt,
    when,
)

from tillroll.functions.money import revenue_sum
from tillroll.models.holdout import Holdout
from tillroll.models.linear import fit_linear
from tillroll.runtime import materialize

HORIZON_DAYS = 90


class CustomerForecaster:
    """Forecasts churn and spend for every customer with a purchase before the holdout period."""

    def __init__(self, history: DataFrame, held_out_days: int = HORIZON_DAYS):
        holdout = Holdout(history, held_out_days)
        cutoff = col("cut")
        day_offset = col("day") - cutoff
        revenue = col("revenue")
        history_days = holdout.span + cutoff
        is_before_cutoff = day_offset < 0
        is_recent = day_offset.between(-HORIZON_DAYS, -1)
        horizon = when(cutoff < 0, least(-cutoff, lit(HORIZON_DAYS))).otherwise(
            HORIZON_DAYS
        )
        # A customer may have joined on any day before their first purchase, so estimate tenure from the midpoint.
        tenure_days = (F.max(when(is_before_cutoff, -day_offset)) + history_days) / 2
        snapshots = materialize(
            holdout.purchases.groupBy("customer_id", "day")
            .agg(revenue_sum().alias("revenue"))
            .withColumn(
                "cut", explode(lit([0, *holdout.training_cuts(6, widest_step=30)]))
            )
            .filter(history_days > 0)
            .groupBy("customer_id", "cut")
            .agg(
                F.min(when(is_before_cutoff, -day_offset)).alias("recency_days"),
                (count_if(is_before_cutoff) / tenure_days).alias("pace"),
                (count_if(is_recent) / least(history_days, lit(HORIZON_DAYS))).alias(
                    "recent_pace"
                ),
                avg(when(is_before_cutoff, revenue.cast("double"))).alias(
                    "spend_per_day"
                ),
                revenue_sum(when(is_recent, revenue)).alias("previous_revenue"),
                revenue_sum(when(day_offset.between(0, horizon - 1), revenue)).alias(
                    "actual_revenue"
                ),
            )
            .filter("recency_days is not null")
            .withColumns({"horizon": horizon, "churned": col("actual_revenue") == 0})
        )
        self._training = snapshots.filter(cutoff < 0)
        self._current = snapshots.filter(cutoff == 0)

    def churn(self) -> DataFrame:
        """Return each customer's probability of making no purchase, with the actual outcome in the holdout period."""
        probability = self._churn_probability().alias("churn_probability")
        return self._current.select(
            "customer_id", "recency_days", "churned", probability
        )

    def spend(self) -> DataFrame:
        """Return each customer's actual and predicted spend (purchase probability times spend given a purchase)."""
        predicted = ((1 - self._churn_probability()) * self._spend_if_buying()).alias(
            "predicted_revenue"
        )
        return self._current.select(
            "customer_id", "previous_revenue", "actual_revenue", predicted
        )

    def _churn_probability(self) -> Column:
        features = ln("horizon"), sqrt("recency_days"), ln("pace")
        estimator = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4)
        return 1 / (
            1 + exp(-fit_linear(estimator, self._training, features, col("churned")))
        )

    def _spend_if_buying(self) -> Column:
        features = (
            log1p("spend_per_day"),
            expr("log1p(horizon * pace)"),
            expr("log1p(horizon * recent_pace)"),
        )
        buyers = self._training.filter("not churned")
        log_spend = fit_linear(
            LinearRegression(regParam=0.05), buyers, features, log1p("actual_revenue")
        )
        return greatest(expm1(log_spend), lit(0.0))
