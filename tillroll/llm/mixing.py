"""Mixing sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its shuffled documents, repeated for a few epochs. A document's virtual
finish time is its queue's inclusive cumulative token count, divided by the source's target. Sorting
by finish time interleaves the sources in proportion to their targets throughout the stream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    md5,
    sequence,
    size,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from tillroll.llm.columns import document_struct, words
from tillroll.llm.lineage import CheckpointFn, scratch_tables, materialise
from tillroll.llm.prefix_sums import PrefixSums

_SOURCE_ORDER = ("unnamed", "source")


def round_robin_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted by code point with the null source last."""
    return lit([float(weight) for weight in weights])[
        (col("source_rank") % len(weights)).cast("int")
    ]


def build_mix_schedule(
    docs: DataFrame, weight: Column, budget: float, max_epochs: int, seed: int = 0
) -> DataFrame:
    """Return one row per document and epoch, with its ``position`` in the stream and an ``in_mix`` flag.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank``. A total of ``budget``
    times the corpus word count is allocated to sources by weight. Each ``target`` is capped at ``max_epochs``
    times its ``source_size``, and the excess is redistributed. The stream ends with the last whole document
    within the budget. Rows also have ``doc_id``, ``size``, ``epoch``, ``finish_time``, a digest of
    the input row (``row_key``) and a number that distinguishes duplicate rows (``row_number``).

    Null sources and null ids are treated as ordinary values. Duplicate rows are queued consecutively,
    and ties in finish time are broken by source order. Documents without words and sources without a
    positive weight are never in the mix. Texts are never truncated. Other columns only distinguish rows,
    and empty input gives empty output. The result is deterministic for a given input and seed.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1."
        )
    doc_sizes = docs.select(
        "doc_id",
        "source",
        isnull("source").alias("unnamed"),
        size(words(col("text"))).cast("long").alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        _row_key(),
    )
    with scratch_tables(docs.sparkSession) as checkpoint:
        doc_sizes = checkpoint(doc_sizes)
        sources, word_budget = _compute_source_targets(
            doc_sizes, weight, budget, max_epochs, checkpoint
        )
        # Concatenate all queues in one global order so that a large source spans many range partitions.
        queue_sums = PrefixSums(doc_sizes, (*_SOURCE_ORDER, "draw", "row_key"), "size")
        queued_docs = queue_sums.attach(
            doc_sizes, "row_number", "queued_before"
        ).withColumnRenamed("source", "queue")
        cumulative_words = expr(
            "epoch * source_size + queued_before - source_start + size"
        )
        scheduled_docs = materialise(
            queued_docs.join(sources, col("queue").eqNullSafe(col("source")))
            .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
            .withColumn("finish_time", try_divide(cumulative_words, "target"))
            .withColumn("offered", expr("if(target > 0, size, 0)"))
            .drop("queue", "unnamed", "draw", "queued_before", "source_start")
        )
    stream = PrefixSums(
        scheduled_docs, ("finish_time", "row_number", "epoch"), "offered"
    ).attach(scheduled_docs, "position", "before")
    in_mix = (col("offered") > 0) & (col("before") + col("offered") <= word_budget)
    return stream.withColumn("in_mix", in_mix).drop("offered", "before")


def mix_sources(
    docs: DataFrame, weight: Column, budget: float, max_epochs: int, seed: int = 0
) -> DataFrame:
    """Return the ``document``, ``epoch`` and ``position`` of each occurrence selected by ``build_mix_schedule``.

    The schedule is computed from document sizes, so the texts are shuffled only once, at the end.
    """
    schedule = build_mix_schedule(docs, weight, budget, max_epochs, seed).filter(
        "in_mix"
    )
    distinct_docs = docs.select(_row_key(), document_struct()).dropDuplicates(
        ["row_key"]
    )
    return distinct_docs.join(schedule, "row_key").select(
        "document", "epoch", "position"
    )


def _row_key() -> Column:
    return unhex(md5(to_json(struct("*")))).alias("row_key")


def _compute_source_targets(
    doc_sizes: DataFrame,
    weight: Column,
    budget: float,
    max_epochs: int,
    checkpoint: CheckpointFn,
) -> tuple[DataFrame, float]:
    """Return each source's size, target and cumulative start offset, along with the total budget in words."""
    sources = checkpoint(
        doc_sizes.groupBy(*_SOURCE_ORDER).agg(F.sum("size").alias("source_size"))
    )
    prefix_sums = PrefixSums(sources, _SOURCE_ORDER, "source_size")
    ranked_sources = prefix_sums.attach(sources, "source_rank", "source_start")
    sources = checkpoint(
        ranked_sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )
    word_budget = budget * prefix_sums.total
    source_cap = (max_epochs * col("source_size")).cast("double")

    # Water-filling: raise the words per unit of weight until no further source reaches its cap.
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= source_cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, source_cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_words_per_weight = (
            (word_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            target = least(col("weight") * words_per_weight, source_cap).alias("target")
            return (
                sources.select("source", "source_size", "source_start", target),
                word_budget,
            )
        words_per_weight = next_words_per_weight
