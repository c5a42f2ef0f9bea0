"""Global ranks and prefix sums computed from the totals of range partitions."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    row_number,
    spark_partition_id,
    struct,
    to_json,
)

from tillroll.llm.columns import typed_literal, count_below
from tillroll.llm.lineage import get_shuffle_partitions


class PrefixSums:
    """Range partition boundaries over ``sort_columns``, with the sum of ``amount`` for each range.

    Only one row per shuffle partition is collected: its maximum key, row count and sum. A row's range
    depends only on its key, so the ranges can be computed from a narrow projection of a wide table,
    and partition assignment is deterministic across task retries.
    """

    def __init__(self, rows: DataFrame, sort_columns: Sequence[str], amount: str):
        self._order, self._amount = sort_columns, amount
        sort_key = struct(*sort_columns)
        totals_df = (
            rows.repartitionByRange(
                get_shuffle_partitions(rows.sparkSession), *sort_columns
            )
            .groupBy(spark_partition_id())
            .agg(
                to_json(F.max(sort_key)).alias("last"),
                count("*").alias("rows"),
                F.sum(amount).alias("amount"),
            )
        )
        partition_stats = sorted(totals_df.collect())
        bounds_type = f"array<{rows.select(*sort_columns).schema.simpleString()}>"
        self._limits = typed_literal(
            [json.loads(stats.last) for stats in partition_stats[:-1]], bounds_type
        )
        self._rows_before = list(
            accumulate((stats.rows for stats in partition_stats), initial=0)
        )
        self._amounts_before = list(
            accumulate((stats.amount for stats in partition_stats), initial=0)
        )
        self._partitions = max(len(partition_stats), 1)
        self.total: int = self._amounts_before[-1]

    def attach(
        self, rows: DataFrame, rank_column: str, prefix_sum_column: str
    ) -> DataFrame:
        """Add a zero-based global rank and an exclusive prefix sum to the rows the ranges were computed from."""

        def get_range_offset(offsets: list[int]) -> Column:
            return typed_literal(offsets, "array<bigint>")[col("key_range")]

        ranged_df = rows.withColumn(
            "key_range", count_below(self._limits, struct(*self._order))
        )
        window = (
            Window.partitionBy("key_range")
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        amount = col(self._amount)
        return ranged_df.repartitionById(self._partitions, "key_range").select(
            *rows.columns,
            (get_range_offset(self._rows_before) + row_number().over(window) - 1).alias(
                rank_column
            ),
            (
                get_range_offset(self._amounts_before)
                + F.sum(amount).over(window)
                - amount
            ).alias(prefix_sum_column),
        )
