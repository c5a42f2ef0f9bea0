"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the table directory.
All stages but the last preserve the input schema, regardless of column names.
Empty input produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, size, when

from tillroll.llm.columns import WORD_PATTERN
from tillroll.llm.jaccard import drop_near_duplicates
from tillroll.llm.line_dedup import dedupe_lines
from tillroll.llm.lineage import scratch_tables, materialise
from tillroll.llm.mixing import mix_sources
from tillroll.llm.packing import pack_pieces
from tillroll.llm.quality import fit_references, evaluate_quality
from tillroll.llm.queries import (
    SEQUENCE_TOKENS,
    read_documents,
    training_mix_config,
    tokenize_for_training,
)


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules. Null and empty texts are dropped; other nulls and duplicates are allowed."""
    return (
        evaluate_quality(docs, fit_references(docs)).filter("kept").select("document.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that duplicate an earlier line and recompute ``n_chars`` for the affected documents.

    Documents that lose all their words, such as later copies of a text, are dropped. Documents with no
    lines removed pass through unchanged, even if the text is null or empty. Rows with the same id and
    text get the same result, and null ids sort last.
    """
    is_unchanged = size("exact_lines") + size("near_lines") == 0
    updated_doc = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    deduped_df = dedupe_lines(docs).filter(
        is_unchanged | col("text").rlike(WORD_PATTERN)
    )
    return deduped_df.select(
        inline(array(when(is_unchanged, col("document")).otherwise(updated_doc)))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the lowest id (nulls last) per near-duplicate group. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the training mix. Null counts as a separate source; texts with no words are dropped."""
    return mix_sources(docs, **training_mix_config()).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into pieces of token ``ids`` and assign them to sequences. Null text yields only the end token."""
    return pack_pieces(tokenize_for_training(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Each result is written to Parquet and read back."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with scratch_tables(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir))
