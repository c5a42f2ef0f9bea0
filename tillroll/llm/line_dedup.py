"""Corpus-wide removal of lines that are exact or near duplicates of an earlier line.

Near duplicates are found by a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007): two lines
within d edits become equal when at most d words are deleted from each. All such variants are
hashed and joined on the hash, and the edit distance of each match is verified.

Three optimisations keep the join small without losing matches. Identical lines are deduplicated first.
A line that shares no segment with another cannot have a near duplicate, so it needs no variants. Among
lines that produce a variant by deleting at the same positions, only the earliest is a candidate, since it
is as close to any third line as the rest. A million instances of a template thus cause no pair explosion.

Short lines often differ by one word by chance. To avoid these false positives, each line's variants are
restricted up front instead of filtering pairs later, so a variant's earliest line still represents the rest.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    first,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    split,
    struct,
    transform,
    when,
)

from tillroll.llm.columns import bind_once, document_key, indices, document_struct
from tillroll.llm.line_variants import (
    deletion_variants,
    describe_lines,
    hash_line_words,
    verified_lines,
)
from tillroll.llm.lineage import CheckpointFn, scratch_tables, materialise
from tillroll.llm.lookup import filter_duplicate_keys, join_edits, join_requests

_LINES_SCHEMA = (
    "doc_key struct<id:long,hash:long>, number int, digest binary, segments array<long>"
)


def dedupe_lines(
    docs: DataFrame, max_edits: int = 1, min_near_words: int = 6
) -> DataFrame:
    """Return each ``document`` with its deduplicated ``text`` and the zero-based numbers of its removed lines.

    Lines are split on line feeds and compared as word sequences. ``exact_lines`` equal an earlier
    line. ``near_lines`` are within ``max_edits`` word insertions, deletions or substitutions of an earlier
    line, even if that line is also removed. Lines are ordered by ``doc_id``, then line number. Lines without
    words are always kept. All others are compared, and a line of n words has about n to the power
    ``max_edits`` variants.

    To avoid chance matches, if a line under ``min_near_words`` keeps k words, the edited words may contain
    at most k / ``min_near_words`` of its characters. Multi-word lines also match if a single character of
    one word is inserted, deleted or replaced. Lines with no word in common never match.

    A null text stays null, and a text with every line removed becomes empty. Long lines are not
    truncated. Null ids sort last, and equal ids are ordered by a hash of the text. Rows with the same
    id and text count as one document, and each gets the same result. Empty input gives empty output.
    """
    if not 0 <= max_edits < min_near_words:
        raise ValueError("max_edits must be from 0 to below min_near_words.")
    texts = docs.select(document_key(), "text")
    describe = partial(describe_lines, max_edits=max_edits)
    with scratch_tables(docs.sparkSession) as checkpoint:
        lines = checkpoint(texts.mapInArrow(describe, _LINES_SCHEMA)).withColumn(
            "place", struct("doc_key", "number")
        )
        agg_exprs = (
            F.min("place").alias("first"),
            count("*").alias("copies"),
            first("segments").alias("segments"),
        )
        distinct_lines = checkpoint(lines.groupBy("digest").agg(*agg_exprs))
        repeated_lines = distinct_lines.filter("copies > 1").select("digest", "first")
        exact_duplicates = (
            lines.join(repeated_lines, "digest")
            .filter("place != first")
            .select("doc_key", "number")
        )
        near_duplicates = _find_near_duplicate_lines(
            texts,
            _find_candidate_lines(distinct_lines, checkpoint),
            max_edits,
            min_near_words,
            checkpoint,
        )
        removed_lines = materialise(
            exact_duplicates.withColumn("exact", lit(True))
            .unionByName(near_duplicates.withColumn("exact", lit(False)))
            .groupBy("doc_key")
            .agg(
                expr(
                    "sort_array(collect_list(number) filter (where exact)) as exact_lines"
                ),
                expr(
                    "sort_array(collect_list(number) filter (where not exact)) as near_lines"
                ),
            )
        )

    def rebuild_text(all_lines: Column) -> Column:
        retained_numbers = array_except(
            indices(size(all_lines)), concat("exact_lines", "near_lines")
        )
        return concat_ws(
            "\n",
            transform(retained_numbers, lambda line_number: all_lines[line_number]),
        )

    text = col("document.text")
    deduped_text = when(isnull("exact_lines"), text).otherwise(
        bind_once(split(text, "\n"), rebuild_text)
    )
    removed_line_cols = (
        coalesce(name, array().cast("array<int>")).alias(name)
        for name in ("exact_lines", "near_lines")
    )
    keyed_docs = docs.select(document_key(), document_struct())
    return join_edits(keyed_docs, removed_lines).select(
        "document", deduped_text.alias("text"), *removed_line_cols
    )


def _find_candidate_lines(
    distinct_lines: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the first location of each line that shares a segment with another, with a ``line`` id in corpus order."""
    segments = distinct_lines.select("first", explode("segments").alias("segment"))
    locations = (
        filter_duplicate_keys(segments, "segment", checkpoint)
        .select("first.*")
        .distinct()
    )
    return checkpoint(
        locations.sort("doc_key", "number").withColumn(
            "line", monotonically_increasing_id()
        )
    )


def _find_near_duplicate_lines(
    texts: DataFrame,
    locations: DataFrame,
    max_edits: int,
    min_near_words: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return the locations of candidate lines that are within ``max_edits`` of an earlier candidate."""

    def extract_lines(all_lines: Column) -> Column:
        return transform(
            "wanted",
            lambda location: location.withField("text", all_lines[location["number"]]),
        )

    candidate_lines = join_requests(texts, locations).select(
        inline(bind_once(split("text", "\n"), extract_lines))
    )
    hash_lines = partial(hash_line_words, min_near_words=min_near_words)
    lines = checkpoint(
        candidate_lines.mapInArrow(
            hash_lines, "line long, words binary, short_text binary"
        )
    )

    generate_variants = partial(
        deletion_variants, max_edits=max_edits, min_near_words=min_near_words
    )
    variants = checkpoint(
        lines.hint("rebalance").mapInArrow(
            generate_variants, "line long, variant long, gaps array<long>"
        )
    )
    variants = checkpoint(filter_duplicate_keys(variants, "variant", checkpoint))
    earliest_lines = variants.groupBy("variant", col("gaps").alias("earlier_gaps")).agg(
        F.min("line").alias("earlier")
    )
    candidates = (
        variants.join(checkpoint(earliest_lines), "variant")
        .filter(
            (col("earlier") < col("line"))
            & (size(array_union("gaps", "earlier_gaps")) <= max_edits)
        )
        .groupBy("line")
        .agg(F.min("earlier").alias("earlier"))
    )
    line_words = lines.select("line", "words")
    pairs = candidates.join(line_words, "line").join(
        line_words.toDF("earlier", "earlier_words"), "earlier"
    )
    near_duplicates = pairs.mapInArrow(
        partial(verified_lines, max_edits=max_edits), "line long"
    )
    return locations.join(near_duplicates, "line").select("doc_key", "number")
