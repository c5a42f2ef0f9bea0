"""Partition documents into contiguous shards balanced by byte size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, struct, xxhash64

from tillroll.llm.columns import typed_literal, text_or_empty
from tillroll.llm.lineage import scratch_tables
from tillroll.llm.prefix_sums import PrefixSums

_SORT_COLUMNS = ("doc_id", "text_hash")


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    row_overhead: int = 8,
    carry: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return each ``document`` with its ``size``, zero-based ``shard`` and zero-based ``slot`` in that shard.

    Documents are sorted by ``doc_id``, and their cumulative byte range is split evenly. Each document
    is assigned to the shard containing its midpoint, so shard sizes deviate from the mean by at most
    the largest document's size. No step requires a whole shard in one task. ``document`` is a struct
    of the ``carry`` columns, and the text is only shuffled if it is one of them.

    The size is the text's UTF-8 byte length (0 if null) plus ``row_overhead``. Null ids sort first,
    ties are broken by text hash, and duplicate rows each get their own slot. A text larger than a
    shard is not split and may leave some shards empty. Empty input returns no rows.
    """
    if num_shards < 1 or row_overhead < 1:
        raise ValueError("shards and row_overhead must be at least 1.")
    size = octet_length(text_or_empty()).cast("long") + row_overhead
    document = struct(*carry).alias("document")
    sized_docs_df = docs.select(
        document, "doc_id", xxhash64("text").alias("text_hash"), size.alias("size")
    )

    def add_shard_column(df: DataFrame, prefix_sums: PrefixSums) -> DataFrame:
        shard = expr(
            f"cast(2 * bytes_before + size as decimal(20)) * {num_shards} div {max(2 * prefix_sums.total, 1)}"
        )
        return prefix_sums.attach(df, "rank", "bytes_before").withColumn(
            "shard", shard.cast("int")
        )

    with scratch_tables(docs.sparkSession) as checkpoint:
        sizes_df = checkpoint(sized_docs_df.drop("document"))
        prefix_sums = PrefixSums(sizes_df, _SORT_COLUMNS, "size")
        first_ranks = dict(
            add_shard_column(sizes_df, prefix_sums)
            .groupBy("shard")
            .agg(F.min("rank"))
            .collect()
        )
    first_rank = typed_literal(
        [first_ranks.get(shard) for shard in range(num_shards)], "array<bigint>"
    )[col("shard")]
    return add_shard_column(sized_docs_df, prefix_sums).select(
        "document", "size", "shard", (col("rank") - first_rank).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write each ``document`` and its ``slot`` to a new Parquet dataset partitioned by ``shard``."""
    sharded_df = assign_shards(docs, num_shards).select("shard", "slot", "document")
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
