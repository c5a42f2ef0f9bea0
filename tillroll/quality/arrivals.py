"""Detect late-arriving lines and duplicate file uploads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct

from tillroll.functions.calendar import invoice_month, minutes_between, months_between


def profile_late_arrivals(valid_df: DataFrame) -> DataFrame:
    """Count each batch's valid lines by months late, relative to the batch's most frequent invoice month.

    This shows how long monthly aggregates keep changing. Ties for most frequent month go to the later month.
    """
    batch_window = Window.partitionBy("batch_id")
    batch_month = F.max(struct("line_count", "month")).over(batch_window)["month"]
    return (
        valid_df.groupBy("batch_id", invoice_month().alias("month"))
        .agg(count("*").alias("line_count"))
        .withColumn("batch_month", batch_month)
        .select(
            "batch_id",
            "batch_month",
            months_between(col("month"), col("batch_month")).alias("months_late"),
            "line_count",
            (col("line_count") / F.sum("line_count").over(batch_window)).alias(
                "line_share"
            ),
        )
    )


def find_duplicate_files(uploads_df: DataFrame) -> DataFrame:
    """Return uploads whose content is identical to an earlier upload. Empty files are ignored.

    Duplicates are double-counted if loaded in different batches. Content is hashed with SHA-256 before the shuffle.
    """
    hashed_df = uploads_df.filter("content != ''").withColumn(
        "content", sha2("content", 256)
    )
    first_uploads_df = hashed_df.groupBy("content").agg(
        F.min(struct("received_at", "file_id")).alias("first")
    )
    return (
        hashed_df.join(first_uploads_df, "content")
        .filter("file_id != first.file_id")
        .select(
            "file_id",
            "file_name",
            col("first.file_id").alias("first_file_id"),
            minutes_between(col("first.received_at"), col("received_at")).alias(
                "minutes_later"
            ),
        )
    )
