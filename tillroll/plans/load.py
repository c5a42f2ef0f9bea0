"""Load batches of invoice lines into a store.

A load has two phases. The staging phase reads the input once, for any number of batches, and writes
each batch's clean lines, rejected lines and summaries to files not yet attached to a table. The apply
phase commits one batch in a single transaction: it merges the summaries into the running tables,
appends the lines to the line tables and records the batch in the ledger. Each batch is therefore
applied atomically and exactly once, even if it is redelivered or a run is interrupted.
"""

import logging
from collections import Counter
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillroll.operators import validation
from tillroll.operators.validation import STRICT, CleaningRules
from tillroll.plans import ledger
from tillroll.plans.line_tables import WrittenLines, write_lines
from tillroll.plans.summaries import RUNNING_CATALOGUE, RUNNING_TOTALS, Summary
from tillroll.runtime import cached, run_concurrently
from tillroll.sources.csv_files import (
    read_extract,
    read_uploads,
    read_uploads_by_header,
)
from tillroll.sources.files import Folder
from tillroll.sources.parquet import write_parquet
from tillroll.sources.splits import with_small_shuffle_partitions
from tillroll.sources.store import Store, as_stored
from tillroll.tables import (
    AUDIT,
    FIELDS,
    HISTORY,
    MALFORMED_RECORDS,
    REFUSED_FILES,
    Table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadPlan:
    """The cleaning rules a load applies and the tables it maintains."""

    rules: CleaningRules = STRICT
    line_tables: tuple[Table, ...] = (HISTORY, AUDIT)
    summaries: tuple[Summary, ...] = (RUNNING_TOTALS, RUNNING_CATALOGUE)

    @property
    def table_names(self) -> list[str]:
        return sorted(
            table.name
            for table in (
                *self.line_tables,
                *(summary.table for summary in self.summaries),
            )
        )


FULL_LOAD = LoadPlan()


@dataclass(frozen=True)
class StagedBatches:
    """Batches that are ready to be applied: their files by table and batch, and their line counts by batch."""

    plan: LoadPlan
    folders: dict[Table, dict[int, Folder]] = field(default_factory=dict)
    counts: dict[int, Counter] = field(default_factory=dict)

    @property
    def batch_ids(self) -> list[int]:
        return sorted(
            {
                batch_id
                for batch_folders in self.folders.values()
                for batch_id in batch_folders
            }
        )


@dataclass(frozen=True)
class LoadReport:
    """The result of a load. ``counts`` holds metrics such as ``history_rows``, ``audit_rows``, ``missing_<field>``."""

    batch_id: int
    status: str
    counts: Counter = field(default_factory=Counter)


def load_extract(
    store: Store,
    batch_id: int,
    path: str,
    plan: LoadPlan = FULL_LOAD,
    multiline: bool = False,
) -> LoadReport:
    """Load a CSV file or a folder of CSV files as one batch. Malformed records are quarantined."""
    return load_batch(store, batch_id, read_extract(store.spark, path, multiline), plan)


def load_batch(
    store: Store, batch_id: int, raw_df: DataFrame, plan: LoadPlan = FULL_LOAD
) -> LoadReport:
    """Load raw lines as one batch, skipping it if the ledger marks it as already applied."""
    if ledger.is_applied(store.snapshot(), batch_id):
        return LoadReport(batch_id, ledger.SKIPPED)
    return apply_batch(
        store, stage_batches(store, _with_batch_id(raw_df, batch_id), plan), batch_id
    )


def load_uploads(
    store: Store, batch_id: int, path: str, plan: LoadPlan = FULL_LOAD
) -> LoadReport:
    """Load a folder of untrusted CSV files as one batch, tolerating malformed headers and records."""
    return load_batch(store, batch_id, read_uploads(store.spark, path), plan)


def load_uploads_by_header(
    store: Store, batch_id: int, *paths: str, plan: LoadPlan = FULL_LOAD
) -> LoadReport:
    """Load folders of CSV files with differing schemas as one batch, recording unusable files in ``REFUSED_FILES``."""
    if ledger.is_applied(store.snapshot(), batch_id):
        return LoadReport(batch_id, ledger.SKIPPED)
    with cached(
        _with_batch_id(read_uploads_by_header(store.spark, *paths), batch_id)
    ) as records_df:
        staged = stage_batches(store, records_df.filter("not refused"), plan)
        if refused_count := records_df.filter("refused").count():
            staged.folders[REFUSED_FILES] = _write_by_batch(
                store, REFUSED_FILES, records_df.filter("refused")
            )
            staged.counts.setdefault(batch_id, Counter())[
                "refused_files"
            ] = refused_count
    return apply_batch(store, staged, batch_id)


def load_batches(
    store: Store, raw_df: DataFrame, plan: LoadPlan = FULL_LOAD
) -> list[LoadReport]:
    """Load raw lines in ascending ``batch_id`` order. To resume an interrupted run, call again with the same input."""
    staged = stage_batches(store, raw_df, plan)
    return [apply_batch(store, staged, batch_id) for batch_id in staged.batch_ids]


def stage_batches(
    store: Store, raw_df: DataFrame, plan: LoadPlan = FULL_LOAD
) -> StagedBatches:
    """Stage raw lines that have a ``batch_id``, running every step that is independent of batch order.

    Batches that are already applied are not read. No table is modified.
    """
    pending_df = raw_df.filter(
        ~col("batch_id").isin(ledger.get_applied_batches(store.snapshot()))
    )
    malformed_cols = MALFORMED_RECORDS.columns if "record" in raw_df.columns else ()
    checked_df = validation.check_lines(
        pending_df.select("batch_id", *FIELDS, *malformed_cols), plan.rules
    )
    clean_df = validation.get_clean_lines(checked_df, "batch_id", rules=plan.rules)
    staged, jobs = StagedBatches(plan), []

    if plan.line_tables:
        written_lines = _stage_lines(store, checked_df, plan)
        staged.folders.update(written_lines.folders)
        jobs.append(lambda: staged.counts.update(written_lines.counts()))
        if HISTORY in plan.line_tables:
            clean_df = with_small_shuffle_partitions(written_lines.read(HISTORY))

    def stage_summary(summary: Summary) -> None:
        staged.folders[summary.staging] = _write_by_batch(
            store, summary.staging, summary.summarise(clean_df)
        )

    run_concurrently(
        store.spark,
        [*(partial(stage_summary, summary) for summary in plan.summaries), *jobs],
    )
    return staged


def apply_batch(store: Store, staged: StagedBatches, batch_id: int) -> LoadReport:
    """Commit one staged batch on top of the store's latest version, skipping it if already applied.

    The batch's summaries overwrite the previous batch's in the staging tables. An empty batch
    leaves the running tables, the history and the audit log unchanged.
    """
    folders = {
        table: batches[batch_id]
        for table, batches in staged.folders.items()
        if batch_id in batches
    }
    counts = Counter(staged.counts.get(batch_id))
    with store.transaction() as txn:
        if ledger.is_applied(txn, batch_id):
            return LoadReport(batch_id, ledger.SKIPPED)
        if batch_id in ledger.get_open_batches(txn):
            raise ValueError(
                f"A stream has loaded lines of batch {batch_id}. Close the batch, or withdraw it first."
            )

        merge_jobs = []
        for summary in staged.plan.summaries:
            txn.clear(summary.staging)
            if summary.staging in folders:
                txn.attach(summary.staging, folders.pop(summary.staging), batch_id)
                merge_jobs.append(
                    partial(
                        summary.merge,
                        txn,
                        txn.read(summary.staging, lineage=True),
                        batch_id,
                    )
                )
        for metrics in run_concurrently(store.spark, merge_jobs):
            counts.update(metrics)

        for table, folder in folders.items():
            txn.attach(table, folder, batch_id)
        ledger.record_batch_status(
            txn, batch_id, ledger.APPLIED, tables=staged.plan.table_names, counts=counts
        )
    log.info("Loaded batch %s: %s", batch_id, dict(counts))
    return LoadReport(batch_id, ledger.APPLIED, counts)


def close_batch(store: Store, batch_id: int) -> LoadReport:
    """Finalise a streamed batch, leaving the store in the same state as a regular batch load would.

    The catalogue merge is deferred until this point because mean item prices require the complete batch.
    """
    with store.transaction() as txn:
        if batch_id not in ledger.get_open_batches(txn):
            raise ValueError(f"Batch {batch_id} is not open.")
        clean_df = txn.read(HISTORY, [batch_id], lineage=True)

        def stage_summary(summary: Summary) -> None:
            txn.clear(summary.staging)
            txn.append(summary.staging, summary.summarise(clean_df), batch_id)

        run_concurrently(
            store.spark,
            [partial(stage_summary, summary) for summary in FULL_LOAD.summaries],
        )
        RUNNING_CATALOGUE.merge(txn, txn.read(RUNNING_CATALOGUE.staging), batch_id)
        ledger.record_batch_status(
            txn, batch_id, ledger.APPLIED, tables=FULL_LOAD.table_names
        )
    return LoadReport(batch_id, ledger.APPLIED)


def _with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch_id", lit(batch_id).cast("bigint"))


def _stage_lines(store: Store, checked_df: DataFrame, plan: LoadPlan) -> WrittenLines:
    """Write the lines to unattached files. The transaction commits only the id reservation."""
    entries_df = validation.build_line_entries(checked_df)
    if plan.rules.drop_repeats and HISTORY in plan.line_tables:
        selected_df = (
            entries_df if AUDIT in plan.line_tables else entries_df.filter("accepted")
        )
        entries_df = validation.deduplicate_accepted_entries(selected_df)
    with store.transaction() as txn:
        return write_lines(txn, entries_df, plan.line_tables)


def _write_by_batch(store: Store, table: Table, rows: DataFrame) -> dict[int, Folder]:
    folder = store.new_folder(table.name)
    write_parquet(as_stored(table, rows, "batch_id as batch"), folder.path, "batch")
    return folder.numbered_partitions("batch")
