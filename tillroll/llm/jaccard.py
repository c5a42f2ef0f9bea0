"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings (Rong et al., 2013).

Under any global ordering of shingles, the prefixes of two similar sets share a shingle. Each ordering
is therefore a filter with no false negatives, and a pair must pass all of them before verification:

1. Hash ordering prunes whole texts (``shingles.py``).
2. Rarest-first ordering generates candidate pairs, using prefix and positional filtering.
3. Extra orderings, which permute shingles of similar frequency, each filter the candidates again.

Identical texts are deduplicated before the join. To find components, each text is first compared with
one pivot per prefix shingle, which connects a cluster of near duplicates without enumerating its pairs.
Only texts that are still in different components are then compared pairwise.

Counts are materialised before they are joined back, because only then can Spark split a skewed key.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillroll.llm.columns import document_key, indices, text_or_empty, document_struct
from tillroll.llm.lineage import CheckpointFn, scratch_tables, materialise
from tillroll.llm.shingles import SimilarityConfig, count_prefix_matches, with_shingles
from tillroll.operators.graph import connected_components

_EXTRA_ORDERINGS = 2
_TEXTS_PER_CELL = 512


def jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    ``text_id`` is the smallest id with the same text, and represents the row in ``jaccard_pairs``.
    ``is_first`` marks the earliest document of a component, and ``doc_key`` identifies the row.

    Only A-Z is lower-cased. A text shorter than a shingle becomes a single shingle, and long texts are
    not truncated. A text that is null or has no words matches nothing, not even its duplicates. Null
    ids sort last, so ``component_id`` is null only if every id in the component is. Equal ids are ordered
    by a hash of the text, and duplicate rows get the same result. Other columns are ignored, and empty
    input gives empty output.
    """
    with scratch_tables(docs.sparkSession) as checkpoint:
        texts = _distinct_texts(docs, similarity, checkpoint)
        sets = _build_ordered_sets(texts, similarity, checkpoint)
        members = texts.drop("shingles").join(
            _find_components(sets, similarity, checkpoint), "node", "left"
        )
        members = members.withColumn("root", coalesce("root", "node"))
        representatives = checkpoint(
            members.groupBy("root").agg(F.min("first").alias("lead"))
        )
        text_components = materialise(
            members.join(representatives, "root").select(
                "digest", "size", "first", "lead"
            )
        )

    def get_canonical_doc(column: str) -> Column:
        return when(col("size") > 0, col(column)).otherwise(col("own"))

    doc_components = _add_text_hashes(docs).join(text_components, "digest")
    return doc_components.select(
        "own.doc_id",
        col("size").alias("n_shingles"),
        get_canonical_doc("lead")["doc_id"].alias("component_id"),
        get_canonical_doc("first")["doc_id"].alias("text_id"),
        (get_canonical_doc("lead")["doc_key"] == col("own.doc_key")).alias("is_first"),
        "own.doc_key",
    )


def jaccard_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return similar pairs of distinct texts: ``text_id``, a later ``other_text_id``, ``n_common`` and ``n_union``.

    Input is handled as in ``jaccard_components``. A cluster of n near duplicates has about n^2/2 pairs,
    so prefer components unless the pairs themselves are needed.
    """
    with scratch_tables(docs.sparkSession) as checkpoint:
        texts = _distinct_texts(docs, similarity, checkpoint)
        sets = _build_ordered_sets(texts, similarity, checkpoint)
        candidates = _get_cross_component_pairs(
            _build_postings(sets).withColumn("root", col("node")),
            similarity,
            checkpoint,
        )
        first_docs = texts.select("node", "first")
        pairs = (
            _verify_pairs(candidates, sets, similarity)
            .join(first_docs, "node")
            .join(_add_other_prefix(first_docs), "other_node")
        )
        return materialise(
            pairs.select(
                least("first", "other_first")["doc_id"].alias("text_id"),
                greatest("first", "other_first")["doc_id"].alias("other_text_id"),
                "n_common",
                "n_union",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the earliest document of each component found by ``jaccard_components``, with all its columns.

    Rows are deduplicated by id and text. Documents without words form singleton components and are kept.
    """
    first_docs = jaccard_components(docs, similarity).filter("is_first")
    retained_docs = docs.select(document_key(), document_struct()).join(
        first_docs, "doc_key", "semi"
    )
    canonical_doc = min_by("document", to_json(col("document").dropFields("text")))
    return (
        retained_docs.groupBy("doc_key")
        .agg(canonical_doc.alias("document"))
        .select("document.*")
    )


def _add_text_hashes(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    doc_ref = struct(document_key(), col("doc_id").cast("long").alias("doc_id"))
    hashes = xxhash64(text).alias("text_hash"), unhex(md5(text)).alias("digest")
    return docs.select(doc_ref.alias("own"), text.alias("text"), *hashes)


def _distinct_texts(
    docs: DataFrame, similarity: SimilarityConfig, checkpoint: CheckpointFn
) -> DataFrame:
    """Return one ``node`` per distinct text, with its ``digest``, ``first`` document, ``size`` and ``shingles``."""
    hashed_docs = _add_text_hashes(docs)
    match_counts = checkpoint(count_prefix_matches(hashed_docs, similarity))
    first_docs = (
        hashed_docs.groupBy("text_hash", "digest")
        .agg(F.min("own").alias("first"))
        .join(match_counts, "text_hash", "left")
    )
    # Shuffle by document so that duplicates of one text do not skew a single task.
    texts = (
        hashed_docs.select(col("own").alias("first"), "text")
        .join(first_docs, "first")
        .dropDuplicates(["first"])
    )
    sets = with_shingles(texts.drop("text_hash"), similarity)
    return checkpoint(sets.withColumn("node", monotonically_increasing_id()))


def _build_ordered_sets(
    texts: DataFrame, similarity: SimilarityConfig, checkpoint: CheckpointFn
) -> DataFrame:
    """Return each ``node`` with its ``shared`` shingles, rarest first, and its prefixes under the extra orderings.

    Shingles unique to one text sort first in every ordering. They cannot match, so they are omitted
    and only shorten the prefixes. Texts whose prefixes contain only unique shingles are dropped.
    """
    entries = texts.select("node", "size", explode("shingles").alias("shingle"))
    frequencies = checkpoint(entries.groupBy("shingle").count().filter("count > 1"))
    sets = (
        entries.join(frequencies, "shingle")
        .repartition("node")
        .groupBy("node", "size")
        .agg(collect_list(array("count", "shingle")).alias("entries"))
        .withColumn(
            "prefix_length",
            expr(
                f"int(size(entries) - (size * {similarity.percent} + 99) div 100 + 1)"
            ),
        )
        .filter("prefix_length > 0")
    )

    def build_prefix(ordering: int) -> Column:
        def sort_key(entry: Column) -> Column:
            return array(
                floor(log(4.0, entry[0])), xxhash64(lit(ordering), entry[1]), entry[1]
            )

        prefix_keys = F.slice(
            sort_array(transform("entries", sort_key)), 1, col("prefix_length")
        )
        return transform(prefix_keys, lambda key: key[2]).alias(f"prefix_{ordering}")

    shared_shingles = transform(sort_array("entries"), lambda entry: entry[1]).alias(
        "shared"
    )
    return checkpoint(
        sets.select(
            "node",
            "size",
            "prefix_length",
            shared_shingles,
            *map(build_prefix, range(_EXTRA_ORDERINGS)),
        )
    )


def _build_postings(sets: DataFrame) -> DataFrame:
    """Return one row per prefix ``shingle`` of each set, with the length of the suffix starting there (``rest``)."""
    prefix = posexplode(F.slice("shared", 1, col("prefix_length"))).alias(
        "place", "shingle"
    )
    postings = sets.withColumn("shared_count", size("shared")).select(
        "node", "size", "shared_count", prefix
    )
    return postings.select(
        "shingle", "node", "size", expr("shared_count - place as rest")
    )


def _add_other_prefix(rows: DataFrame, *keep: str) -> DataFrame:
    return rows.toDF(
        *(name if name in keep else f"other_{name}" for name in rows.columns)
    )


def _meets_threshold(overlap: Column, similarity: SimilarityConfig) -> Column:
    return 100 * overlap >= similarity.percent * (
        col("size") + col("other_size") - overlap
    )


def _get_candidate_pairs(
    posting_pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct pairs that could meet the threshold if the joined shingle is the first they share."""
    candidates = posting_pairs.filter(
        _meets_threshold(least("rest", "other_rest").cast("long"), similarity)
    )
    return candidates.selectExpr(
        "least(node, other_node) as node", "greatest(node, other_node) as other_node"
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that pass the extra prefix filters and meet the threshold, with ``n_common`` and ``n_union``."""

    def count_overlap(column: str) -> Column:
        return size(array_intersect(column, f"other_{column}")).cast("long")

    prefixes_overlap = reduce(
        operator.and_,
        (
            count_overlap(f"prefix_{ordering}") > 0
            for ordering in range(_EXTRA_ORDERINGS)
        ),
    )
    return (
        pairs.join(sets, "node")
        .join(_add_other_prefix(sets), "other_node")
        .withColumn(
            "n_common", explode(array(when(prefixes_overlap, count_overlap("shared"))))
        )
        .filter(_meets_threshold(col("n_common"), similarity))
        .select(
            "node",
            "other_node",
            "n_common",
            expr("size + other_size - n_common as n_union"),
        )
    )


def _find_components(
    sets: DataFrame, similarity: SimilarityConfig, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a lower-numbered node."""

    def build_edges(pairs: DataFrame) -> DataFrame:
        return _verify_pairs(pairs, sets, similarity).select(
            "node", col("other_node").alias("other")
        )

    # The pivot is the text with the most common and fewest rare shingles, as it is the likeliest to match the others.
    postings = _build_postings(sets)
    pivot = F.max(struct("rest", (-col("size")).alias("brevity"), "node", "size"))
    pivots = (
        postings.groupBy("shingle")
        .agg(pivot.alias("leader"))
        .select("shingle", "leader.*")
        .drop("brevity")
    )
    pivot_pairs = checkpoint(
        postings.join(
            _add_other_prefix(checkpoint(pivots), "shingle"), "shingle"
        ).filter("node != other_node")
    )
    roots = connected_components(
        build_edges(_get_candidate_pairs(pivot_pairs, similarity))
    )

    labelled_postings = pivot_pairs.select(*postings.columns).join(
        roots, "node", "left"
    )
    extra_edges = checkpoint(
        build_edges(
            _get_cross_component_pairs(
                checkpoint(
                    labelled_postings.withColumn("root", coalesce("root", "node"))
                ),
                similarity,
                checkpoint,
            )
        )
    )
    return (
        roots
        if extra_edges.isEmpty()
        else connected_components(extra_edges.union(roots))
    )


def _get_cross_component_pairs(
    postings: DataFrame, similarity: SimilarityConfig, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the candidate pairs among postings with the same shingle but a different ``root``.

    Each shingle's largest component appears on only one side of the join. Postings of frequent
    shingles are salted into cells, which spreads the join across tasks.
    """
    num_cells = ceil(F.sum("count") / _TEXTS_PER_CELL).cast("int").alias("cells")
    cross_component_shingles = (
        postings.groupBy("shingle", "root")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "root"))["root"].alias("largest"),
            num_cells,
            count("*").alias("groups"),
        )
        .filter("groups > 1")
    )
    postings = checkpoint(
        postings.join(checkpoint(cross_component_shingles), "shingle")
    )
    replicated = postings.filter("root != largest").withColumn(
        "cell", explode(indices(col("cells")))
    )
    salted = _add_other_prefix(
        postings.withColumn("cell", pmod(F.hash("node"), "cells")), "shingle", "cell"
    )
    posting_pairs = replicated.join(salted, ["shingle", "cell"]).filter(
        "other_root = largest or root < other_root"
    )
    return _get_candidate_pairs(posting_pairs, similarity)
