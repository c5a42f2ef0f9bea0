"""Exact item co-occurrence counts across groups (baskets, customers), without exploding groups into pairs.

The item-by-item count matrix is partitioned into tiles of bounded size, and each group is sent
to a tile as two short arrays. Tasks accumulate counts in place and emit only aggregated cells.
This spreads a very large group across all tiles, and a hot tile across as many tasks as it needs.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from tillroll.operators import tile_counts
from tillroll.runtime import materialize, materialize_with_metrics

# Pickle the counting module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tile_counts)

_CELLS_SCHEMA = "item int, other int, shared bigint"
# Approximate cost of shuffling one group to its tiles, measured in counter increments.
_GROUP_OVERHEAD = 200


@dataclass(frozen=True)
class TaskLimits:
    """Per-task limits on the average tile width (in items) and the number of counter increments."""

    max_width: int = 2500
    min_width: int = 256
    increments: int = 500_000_000


class Cooccurrence:
    """Co-occurrence counts over the distinct ``stock_code`` values in each group of ``rows``.

    Set size is bounded by the number of distinct items, regardless of a group's row count. ``item_sets``
    stores the sets as arrays of item indices. ``items`` maps each ``stock_code`` to its index ``item``
    and the number of ``groups`` containing it. Items in fewer than ``least_rows`` rows are excluded,
    but their groups are still counted.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_key: Sequence[str],
        least_rows: int = 1,
        task_size: TaskLimits = TaskLimits(),
    ):
        item_index = self._number_items(rows, least_rows, task_size)
        self.item_sets, metrics = materialize_with_metrics(
            rows.join(item_index, "stock_code", "left")
            .groupBy(*group_key)
            .agg(collect_set("item").alias("items"))
            .select(xxhash64(*group_key).alias("salt"), "items"),
            groups=count("*"),
            increments=F.sum(F.pow(size("items"), 2) / 2 + _GROUP_OVERHEAD),
        )
        self.group_count: int = metrics["groups"]
        item_counts = (
            self.item_sets.select(explode("items").alias("item"))
            .groupBy("item")
            .count()
        )
        self.items = materialize(
            item_counts.withColumnRenamed("count", "groups").join(item_index, "item")
        )
        self._tiles = math.comb(self._blocks + 1, 2)
        self._shards = math.ceil(
            (metrics["increments"] or 1) / (self._tiles * task_size.increments)
        )

    def _number_items(
        self, rows: DataFrame, least_rows: int, task_size: TaskLimits
    ) -> DataFrame:
        """Hash-partition stock codes into blocks and index them in sorted order within each block."""
        codes, metrics = materialize_with_metrics(
            rows.groupBy("stock_code").count().filter(col("count") >= least_rows),
            items=count("*"),
        )
        # Use enough blocks for nearly one tile per core, subject to the tile width limits.
        blocks_for_cores = (
            math.isqrt(8 * rows.sparkSession.sparkContext.defaultParallelism + 1) - 1
        ) // 2
        target_blocks = min(blocks_for_cores, metrics["items"] // task_size.min_width)
        self._blocks = max(
            1, target_blocks, math.ceil(metrics["items"] / task_size.max_width)
        )

        block = pmod(F.hash("stock_code"), lit(self._blocks))
        position = (
            row_number().over(Window.partitionBy(block).orderBy("stock_code")) - 1
        )
        codes, metrics = materialize_with_metrics(
            codes.select("stock_code", (position * self._blocks + block).alias("item")),
            highest=F.max("item"),
        )
        self._width = (metrics["highest"] or 0) // self._blocks + 1
        return codes

    def pair_counts(self, least: int = 1) -> DataFrame:
        """Return ordered pairs (``item``, ``other``) whose co-occurrence count ``shared`` is ``least`` or more.

        The result is materialized. Otherwise Spark would estimate its size from the groups and broadcast it.
        """
        if self._shards == 1:
            return materialize(
                self._count(self._by_tile(), tile_counts.frequent_cells, least=least)
            )
        return materialize(
            self._count(
                self._by_tile(self._shards), tile_counts.frequent_cells, least=1
            )
            .groupBy("item", "other")
            .agg(F.sum("shared").alias("shared"))
            .filter(col("shared") >= least)
        )

    def closest(self, top: int, least: int = 1) -> DataFrame:
        """Return each item's ``top`` nearest neighbours by cosine similarity, with stock codes and ``rank``.

        Tiles are not sharded here, so each task has final counts and emits only its top candidates. Tasks
        stream their groups. This is intended for a bounded number of groups, such as customers.
        """
        candidates = self._count(
            self._by_tile(one_sided=True),
            tile_counts.closest_cells,
            least=least,
            top=top,
        )
        score = col("shared") * col("shared") / col("other_groups")
        rank = row_number().over(
            Window.partitionBy("item").orderBy(score.desc(), "other_code")
        )
        return (
            self.labelled(materialize(candidates))
            .withColumn("rank", rank)
            .filter(col("rank") <= top)
        )

    def labelled(self, pairs: DataFrame) -> DataFrame:
        """Add ``stock_code`` and ``groups`` for ``item``, and ``other_code`` and ``other_groups`` for ``other``."""
        others = self.items.withColumnsRenamed(
            {"item": "other", "stock_code": "other_code", "groups": "other_groups"}
        )
        return pairs.join(self.items, "item").join(others, "other")

    def _by_tile(self, num_shards: int = 1, one_sided: bool = False) -> DataFrame:
        """Repartition by tile and shard. ``one_sided`` includes groups with items in only one of a tile's blocks."""
        items_by_block = transform(
            sequence(lit(0), lit(self._blocks - 1)),
            lambda block: F.filter("items", lambda item: item % self._blocks == block),
        )
        has_left = size("left") > 0
        has_right = size("right") > 0
        tile_id = expr("right_block * (right_block + 1) div 2 + left_block")
        return (
            self.item_sets.select("salt", items_by_block.alias("parts"))
            .select("*", posexplode("parts").alias("right_block", "right"))
            .select(
                "*",
                posexplode(F.slice("parts", 1, col("right_block") + 1)).alias(
                    "left_block", "left"
                ),
            )
            .filter(has_left | has_right if one_sided else has_left & has_right)
            .withColumn(
                "task",
                (tile_id * num_shards + pmod("salt", lit(num_shards))).cast("int"),
            )
            .select("task", "left_block", "right_block", "left", "right")
            .repartitionById(self._tiles * num_shards, "task")
        )

    def _count(self, tiled_df: DataFrame, map_func, **options: int) -> DataFrame:
        return tiled_df.mapInArrow(
            partial(map_func, blocks=self._blocks, width=self._width, **options),
            _CELLS_SCHEMA,
        )
