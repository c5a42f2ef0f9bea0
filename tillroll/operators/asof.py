"""An as-of join that handles skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, last, struct

from tillroll.runtime import materialize


def asof_join(
    left: DataFrame, events: DataFrame, key: Sequence[str], time_col: str
) -> DataFrame:
    """Join each ``left`` row to the latest event for its key at or before its time, as the struct ``latest``.

    ``events`` must be unique by key and time. ``latest`` is null if no event matches or the left
    row's key or time is null.

    Both sides are unioned into one sorted timeline to avoid a range join. The timeline is partitioned
    by key and day, and a second window over one row per day forward-fills the last event across days.
    ``events`` is read once and ``left`` twice.
    """
    join_keys = [*key, time_col]
    event = struct(
        time_col, *(name for name in events.columns if name not in join_keys)
    )
    lookup_keys = left.select(*join_keys).dropna().distinct()
    timeline = materialize(
        events.select(*join_keys, event.alias("event"))
        .dropna(subset=time_col)
        .unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("day", col(time_col).cast("date"))
    )

    prior_days_window = (
        Window.partitionBy(*key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_of_day_events = (
        timeline.groupBy(*key, "day")
        .agg(F.max("event").alias("closing"))
        .select(
            *key,
            "day",
            last("closing", ignorenulls=True).over(prior_days_window).alias("opening")
        )
    )

    intraday_window = Window.partitionBy(*key, "day").orderBy(time_col, isnull("event"))
    latest_events = (
        timeline.withColumn(
            "today", last("event", ignorenulls=True).over(intraday_window)
        )
        .filter("event is null")
        .join(start_of_day_events, [*key, "day"])
        .select(*join_keys, coalesce("today", "opening").alias("latest"))
    )
    return left.join(latest_events, join_keys, "left")
