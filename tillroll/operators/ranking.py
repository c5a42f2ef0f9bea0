"""Exact ranks, running sums and medians that never sort a whole table or group in one task."""

import decimal
from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    spark_partition_id,
)

from tillroll.runtime import materialize


def compute_running_sums(
    df: DataFrame, order_cols: Sequence[Column | str], **amounts: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Add an inclusive running sum for each amount, and return the DataFrame and the grand totals.

    ``order_cols`` must not have ties. Rows are range-partitioned, and each partition's sums are offset by
    the totals of the preceding partitions. Only one row per partition is collected and broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_cols).withColumn("range", spark_partition_id())
    )
    offset_cols = {name: f"{name}_start" for name in amounts}
    subtotals = partitioned.groupBy("range").agg(
        *(
            F.sum(amounts[name]).alias(offset_col)
            for name, offset_col in offset_cols.items()
        )
    )
    subtotals = subtotals.toArrow().sort_by("range")

    totals = dict.fromkeys(amounts, 0)
    offsets = subtotals.to_pylist()
    with decimal.localcontext(prec=decimal.MAX_PREC):
        for offset in offsets:
            for name, offset_col in offset_cols.items():
                offset[offset_col], totals[name] = (
                    totals[name],
                    totals[name] + offset[offset_col],
                )
    offsets = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(offsets, subtotals.schema)
    )

    window = (
        Window.partitionBy("range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = [
        (col(offset_col) + F.sum(amounts[name]).over(window)).alias(name)
        for name, offset_col in offset_cols.items()
    ]
    return (
        partitioned.join(broadcast(offsets), "range").select(*df.columns, *sums),
        totals,
    )


def compute_lower_medians(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the ``row_count`` and lower ``median`` of a decimal column for each key.

    Counts each distinct value, finds the integer band that contains the median, then finds the
    median within that band. The decimal type's precision and scale therefore bound both windows.
    """
    counts = (
        df.filter(f"{key} is not null and {value_col} is not null")
        .groupBy(key, value_col)
        .count()
    )
    # Non-nullable keys stop the join below from adding a filter to one side, so both sides reuse one scan.
    counts = counts.withColumn("band", coalesce(floor(value_col), lit(0)))
    key_window = Window.partitionBy(key)
    median_bands = (
        counts.groupBy(key, "band")
        .agg(F.sum("count").alias("band_rows"))
        .withColumn("row_count", F.sum("band_rows").over(key_window))
        .withColumn(
            "rows_below",
            F.sum("band_rows").over(key_window.orderBy("band")) - col("band_rows"),
        )
        .filter(
            "2 * rows_below < row_count and 2 * (rows_below + band_rows) >= row_count"
        )
    )
    position = col("rows_below") + F.sum("count").over(
        Window.partitionBy(key).orderBy(value_col)
    )
    return (
        counts.join(median_bands, [key, "band"])
        .withColumn("position", position)
        .filter("2 * (position - count) < row_count and 2 * position >= row_count")
        .select(key, "row_count", col(value_col).alias("median"))
    )
