"""Time-based train/test split of the purchase history."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, datediff, lit, unix_date

from tillroll.functions.calendar import invoice_day
from tillroll.functions.lines import is_purchase


class Holdout:
    """Holds out the last ``days`` calendar days of a history. With 0 days, forecasts start after the history ends.

    ``purchases`` has a ``day`` column with the offset from ``first_day``, the start of the holdout
    period. Models must train only on rows where it is negative.
    """

    def __init__(self, history: DataFrame, days: int):
        latest_day = history.agg(unix_date(F.max(invoice_day()))).first()[0] or 0
        self.first_day = date_from_unix_date(lit(latest_day - days + 1))
        self.purchases = history.filter(is_purchase()).withColumn(
            "day", datediff(invoice_day(), self.first_day)
        )

    @property
    def earlier(self) -> DataFrame:
        """The purchases before the holdout period."""
        return self.purchases.filter("day < 0")

    @cached_property
    def span(self) -> int:
        """The number of days from the first purchase to the start of the holdout period."""
        return -(self.earlier.agg(F.min("day")).first()[0] or 0)

    def training_cuts(self, count: int, widest_step: int) -> list[int]:
        """Return up to ``count`` evenly spaced training cutoffs as negative day offsets.

        The step shrinks for a short history, so that each cutoff has days before and after it.
        """
        step = min(widest_step, self.span / (count + 2))
        return sorted({-max(1, round(step * i)) for i in range(1, count + 1)})
