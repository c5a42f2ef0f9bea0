"""Write invoice lines to the history, audit and malformed-record quarantine tables in a single pass."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    when,
)

from tillroll.functions.parsing import is_missing
from tillroll.sources.files import Folder
from tillroll.sources.parquet import read_parquet, write_parquet
from tillroll.sources.store import Transaction
from tillroll.tables import (
    AUDIT,
    FIELDS,
    HISTORY,
    MALFORMED_RECORDS,
    TYPED_FIELDS,
    Table,
)


@dataclass(frozen=True)
class WrittenLines:
    """Files of lines with assigned ids, by table and batch. They are not part of a table until attached."""

    spark: SparkSession
    folders: dict[Table, dict[int, Folder]]

    def read(self, table: Table) -> DataFrame:
        paths = [folder.path for folder in self.folders.get(table, {}).values()]
        return read_parquet(self.spark, table.stored_columns, *paths)

    def attach_to(self, change: Transaction) -> None:
        for table, batch_folders in self.folders.items():
            for batch_id, folder in batch_folders.items():
                change.attach(table, folder, batch_id)

    def counts(self) -> dict[int, Counter]:
        """Return ``history_rows``, ``audit_rows``, ``malformed_rows`` and ``missing_<field>`` counts per batch."""
        # Country is the only field that can be missing from an accepted line, and only under lenient rules.
        accepted = self.read(HISTORY).groupBy("batch_id")
        accepted = accepted.agg(
            expr("count(*) as history_rows"),
            expr("count_if(country is null) missing_country"),
        )
        raw_cols = {
            name: F.col(f"raw_{name}" if name in TYPED_FIELDS else name)
            for name in FIELDS
        }
        missing_counts = [
            count_if(is_missing(col)).alias(f"missing_{name}")
            for name, col in raw_cols.items()
        ]
        rejected = (
            self.read(AUDIT)
            .groupBy("batch_id")
            .agg(expr("count(*) as audit_rows"), *missing_counts)
        )
        metrics_df = accepted.unionByName(rejected, allowMissingColumns=True)
        if self.folders.get(MALFORMED_RECORDS):
            malformed = (
                self.read(MALFORMED_RECORDS)
                .groupBy("batch_id")
                .agg(expr("count(*) as malformed_rows"))
            )
            metrics_df = metrics_df.unionByName(malformed, allowMissingColumns=True)

        counts = defaultdict(Counter)
        for row in metrics_df.fillna(0).collect():
            metrics = row.asDict()
            counts[metrics.pop("batch_id")].update(metrics)
        return dict(counts)


def write_lines(
    change: Transaction, entries: DataFrame, tables: Sequence[Table] = (HISTORY, AUDIT)
) -> WrittenLines:
    """Write the rows from ``build_line_entries`` that belong in ``tables``, using ids reserved by ``change``.

    New ids are greater than all existing ids but not consecutive, because each task uses its own range.
    Malformed records are always written, regardless of ``tables``.
    """
    target_col = when(F.col("accepted"), HISTORY.name)
    if "record" in entries.columns:
        target_col = target_col.when(isnotnull("record"), MALFORMED_RECORDS.name)
    target_tables = (*tables, MALFORMED_RECORDS)
    last_id = max(_get_last_id(change, table) for table in tables)
    output_df = (
        entries.withColumn("target", target_col.otherwise(AUDIT.name))
        .filter(F.col("target").isin([table.name for table in target_tables]))
        .withColumns(
            {
                "id": monotonically_increasing_id() + lit(last_id + 1),
                "batch": F.col("batch_id"),
            }
        )
        .drop("accepted")
    )
    folder = change.new_folder("lines")
    metrics = write_parquet(
        output_df,
        folder.path,
        "target",
        "batch",
        compression="zstd",
        last_id=F.max("id"),
    )

    for table in tables:
        change.notes[_last_id_key(table)] = (
            last_id if metrics["last_id"] is None else metrics["last_id"]
        )
    folders = {
        table: (folder / f"target={table.name}").numbered_partitions("batch")
        for table in target_tables
    }
    return WrittenLines(change.spark, folders)


def invalidate_last_id(change: Transaction, table: Table) -> None:
    """Force the next write to recompute the table's max id. Call after inserting rows that already have ids."""
    change.notes.pop(_last_id_key(table), None)


def _last_id_key(table: Table) -> str:
    return f"last_id:{table.name}"


def _get_last_id(change: Transaction, table: Table) -> int:
    if _last_id_key(table) in change.notes:
        return change.notes[_last_id_key(table)]
    return (
        (change.read(table).agg(F.max("id")).first()[0] or 0)
        if change.partitions(table)
        else 0
    )
