"""Queries that run the corpus operators with production settings on a directory of ``documents`` and ``pages``."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    isnull,
    length,
    lit,
    octet_length,
    raise_error,
    sha2,
    size,
    substring_index,
    when,
)

from tillroll.llm.columns import text_or_empty
from tillroll.llm.jaccard import jaccard_components
from tillroll.llm.language import identify_languages, train_language_model
from tillroll.llm.line_dedup import dedupe_lines
from tillroll.llm.mixing import round_robin_weights, build_mix_schedule
from tillroll.llm.packing import pack_pieces
from tillroll.llm.quality import fit_references, evaluate_quality
from tillroll.llm.repeats import remove_repeats
from tillroll.llm.sharding import assign_shards
from tillroll.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tillroll.llm.warc import read_warc, write_warc
from tillroll.runtime import create_work_folder

SEQUENCE_TOKENS = 2048
NUM_SHARDS = 24


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def training_mix_config() -> dict[str, Any]:
    """Return the mix settings: round-robin source weights 5, 2 and 1, a 150% word budget and at most two epochs."""
    return {"weight": round_robin_weights(5, 2, 1), "budget": 1.5, "max_epochs": 2}


def tokenize_for_training(docs: DataFrame) -> DataFrame:
    """Tokenize each document, append end-of-document token 0 and split it into pieces that fit a sequence."""
    return tokenize_into_pieces(
        docs,
        resolve_tokenizer_path("word_bpe_49k.json"),
        SEQUENCE_TOKENS,
        end_id=0,
        by_word=True,
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances to the nearest language and quality flags."""
    docs = read_documents(spark, data_dir)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    distance_columns = "nearest_lang", "class_distance", "word_distance"
    quality_df = evaluate_quality(docs, fit_references(docs))
    return quality_df.select(
        "document.doc_id", *count_columns, "base_failed", "kept", *distance_columns
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that differ from an earlier line by at most one word."""
    return dedupe_lines(read_documents(spark, data_dir)).select(
        "document.doc_id", "text", "exact_lines", "near_lines"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component, at 75% shingle Jaccard similarity."""
    return jaccard_components(read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "text_id"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC with deduplicated payloads and read the records back. Corrupt records fail the query."""
    archive_dir = (create_work_folder(spark, "warc") / "archives").path
    write_warc(spark.read.parquet(f"{data_dir}/pages.parquet"), archive_dir)
    headers = col("headers")
    record_type = when(isnull("problem"), headers["warc-type"]).otherwise(
        raise_error(col("problem"))
    )
    content_length = col("http_headers")["content-length"].cast("long")
    return read_warc(spark, archive_dir).select(
        headers["warc-page-id"].cast("long").alias("page_id"),
        when(record_type == "revisit", content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        record_type.alias("record_type"),
        headers["warc-refers-to-page-id"].cast("long").alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's target."""
    schedule_df = build_mix_schedule(
        read_documents(spark, data_dir), **training_mix_config()
    )
    words_in_mix = expr("sum(if(in_mix, size, 0)) as taken")
    return (
        schedule_df.groupBy("row_number", "doc_id", "size", "source_size", "target")
        .agg(words_in_mix)
        .drop("row_number")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of five folds held out."""
    docs = read_documents(spark, data_dir)
    fold = crc32(col("doc_id").cast("string")) % 5
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(fold != 0))
    )
    return predictions_df.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal counts and a digest of the remainder."""
    n_bytes = coalesce(octet_length("document.text"), lit(0)).cast("long")
    return remove_repeats(read_documents(spark, data_dir)).select(
        "document.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into sequences of at most 2,048 tokens and return each piece's position."""
    pieces_df = tokenize_for_training(read_documents(spark, data_dir))
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 contiguous shards balanced by byte size."""
    passthrough_columns = "doc_id", crc32(text_or_empty()).alias("text_crc32")
    return assign_shards(
        read_documents(spark, data_dir), NUM_SHARDS, carry=passthrough_columns
    ).select(
        "document.doc_id",
        "size",
        "document.text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
