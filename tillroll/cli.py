"""Command-line interface. Each command is a function whose docstring is its help text."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.operators.validation import RULE_SETS
from tillroll.plans import database, ledger, maintenance
from tillroll.plans.export import publish_export
from tillroll.plans.load import (
    FULL_LOAD,
    LoadPlan,
    close_batch,
    load_extract,
    load_uploads,
    load_uploads_by_header,
)
from tillroll.plans.summaries import OPTIONAL_SUMMARIES
from tillroll.quality import integrity, profiling
from tillroll.queries import QUERIES
from tillroll.session import build_session
from tillroll.sources.archive import read_tables
from tillroll.sources.csv_files import read_extract
from tillroll.sources.database import Database
from tillroll.sources.store import ConflictError, Store, is_store
from tillroll.streaming.lines import keep_totals
from tillroll.streaming.runner import read_csv_line_stream
from tillroll.tables import FIELDS, LEDGER_TABLES, QUARANTINE_TABLES

Arguments = argparse.Namespace


def preview(spark: SparkSession, args: Arguments) -> None:
    """Show the first lines of a CSV extract, with each column's inferred type and missing value count."""
    lines = read_extract(spark, args.path, args.multiline).select(*FIELDS)
    lines.show(10, truncate=False)
    batch = lines.withColumn("batch_id", lit(0))
    profiling.profile_column_types(batch).select("column_name", "inferred_type").show()
    profiling.count_missing_values(batch).drop("batch_id").show(vertical=True)


def load(spark: SparkSession, args: Arguments) -> None:
    """Clean a CSV extract and merge it into the store as one batch. An already recorded batch is skipped."""
    store = Store(spark, args.store)
    optional_summaries = (
        summary for name, summary in OPTIONAL_SUMMARIES.items() if name in args.keep
    )
    plan = LoadPlan(
        RULE_SETS[args.rules], summaries=(*FULL_LOAD.summaries, *optional_summaries)
    )
    if args.untrusted:
        report = load_uploads(store, args.batch_id, args.path, plan)
    elif args.by_header:
        report = load_uploads_by_header(store, args.batch_id, args.path, plan=plan)
    else:
        report = load_extract(store, args.batch_id, args.path, plan, args.multiline)
    print(f"batch {report.batch_id}: {report.status}")
    for name, count in sorted(report.counts.items()):
        print(f"  {name}: {count}")
    if args.export:
        publish_export(store, args.export)


def follow(spark: SparkSession, args: Arguments) -> None:
    """Stream CSV files, with a batch ID on each line, into the history, audit log and totals as they arrive."""
    lines = read_csv_line_stream(spark, args.path, args.multiline)
    keep_totals(Store(spark, args.store), lines, args.interval).awaitTermination()


def close(spark: SparkSession, args: Arguments) -> None:
    """Close a streamed batch: merge its items into the catalogue and stop accepting its lines."""
    store = _open_existing_store(spark, args)
    close_batch(store, args.batch_id)
    if args.export:
        publish_export(store, args.export)


def export(spark: SparkSession, args: Arguments) -> None:
    """Write the running totals, with each item's description and price, as CSV."""
    publish_export(_open_existing_store(spark, args), args.path)


def status(spark: SparkSession, args: Arguments) -> None:
    """List the store's batches and table row counts."""
    snapshot = _open_existing_store(spark, args).snapshot()
    print(f"version {snapshot.version}")
    for batch_id, entry in sorted(ledger.get_batch_entries(snapshot).items()):
        print(f"batch {batch_id}: {entry['status']} in version {entry['version']}")
    integrity.count_rows(
        {table: snapshot.read(table) for table in LEDGER_TABLES}
    ).show()


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a Spark SQL query on the store's tables, at the latest or an earlier version."""
    snapshot = _open_existing_store(spark, args).snapshot(args.version)
    for table in (
        *LEDGER_TABLES,
        *QUARANTINE_TABLES,
        *(summary.table for summary in OPTIONAL_SUMMARIES.values()),
    ):
        snapshot.read(table, lineage=True).createOrReplaceTempView(table.name)
    _write_or_show(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named check, report or model on a store or on a folder of Parquet tables."""
    _write_or_show(QUERIES[args.name](spark, args.path), args)


def withdraw(spark: SparkSession, args: Arguments) -> None:
    """Roll back a batch that was loaded into the store."""
    maintenance.roll_back_batch(_open_existing_store(spark, args), args.batch_id)


def remove_repeats(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate the history and subtract the removed quantities from the totals."""
    _write_or_show(
        maintenance.deduplicate_history(_open_existing_store(spark, args)), args
    )


def rebuild_totals(spark: SparkSession, args: Arguments) -> None:
    """Recompute the running totals from the history."""
    maintenance.rebuild_totals(_open_existing_store(spark, args), RULE_SETS[args.rules])


def reset(spark: SparkSession, args: Arguments) -> None:
    """Truncate the totals, history and audit log, keeping the catalogue."""
    maintenance.reset(_open_existing_store(spark, args))


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small folders that streaming writes create in the history and the audit log."""
    maintenance.compact(_open_existing_store(spark, args))


def unused(spark: SparkSession, args: Arguments) -> None:
    """List the data folders that none of the latest versions references. Nothing is deleted."""
    for folder in _open_existing_store(spark, args).unused_folders(args.versions):
        print(folder)


def import_tables(spark: SparkSession, args: Arguments) -> None:
    """Create a store from a folder with the six ledger tables as Parquet."""
    maintenance.copy_tables(
        _create_store(spark, args), read_tables(spark, args.path, *LEDGER_TABLES)
    )


def import_database(spark: SparkSession, args: Arguments) -> None:
    """Create a store from the six ledger tables of the session's database."""
    database.import_tables(Database.from_settings(spark), _create_store(spark, args))


def publish(spark: SparkSession, args: Arguments) -> None:
    """Sync the store to the session's database."""
    database.publish_store(
        _open_existing_store(spark, args), Database.from_settings(spark), args.overwrite
    )


def _open_existing_store(spark: SparkSession, args: Arguments) -> Store:
    """Open the store or raise. Treating a mistyped path as an empty store would let its export blank the dashboard."""
    if not is_store(spark, args.store):
        raise ValueError(f"There is no store at {args.store}.")
    return Store(spark, args.store)


def _create_store(spark: SparkSession, args: Arguments) -> Store:
    if is_store(spark, args.store):
        raise ValueError(f"There is a store at {args.store} already.")
    return Store(spark, args.store)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


_ARGUMENTS = {
    "store": {"help": "the store's folder"},
    "batch_id": {
        "type": int,
        "help": "the number under which the ledger knows the batch",
    },
    "path": {"help": "a file or folder that all executors can reach"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "the query's text"},
    "--rules": {
        "choices": sorted(RULE_SETS),
        "default": "strict",
        "help": "the cleaning rules (default: strict)",
    },
    "--keep": {
        "choices": sorted(OPTIONAL_SUMMARIES),
        "nargs": "+",
        "default": [],
        "help": "further tables to keep",
    },
    "--untrusted": {
        "action": "store_true",
        "help": "take every line after the first as eight fields",
    },
    "--by-header": {
        "action": "store_true",
        "help": "read each file by its own header, and list unusable ones",
    },
    "--multiline": {
        "action": "store_true",
        "help": "allow line breaks in quoted fields",
    },
    "--export": {"metavar": "PATH", "help": "write the export there afterwards"},
    "--interval": {
        "help": "keep watching at an interval such as '1 minute' (default: catch up and stop)"
    },
    "--version": {
        "type": int,
        "help": "the version of the store to read (default: the latest)",
    },
    "--versions": {
        "type": int,
        "default": 10,
        "help": "how many versions must stay readable (default: 10)",
    },
    "--overwrite": {
        "action": "store_true",
        "help": "replace rows that did not come from this store",
    },
    "--output": {
        "metavar": "PATH",
        "help": "write the whole result to a new Parquet folder",
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "how many rows to show otherwise (default: 20)",
    },
}
_OUTPUT_OPTIONS = ("--output", "--rows")
_COMMANDS: dict[Callable[[SparkSession, Arguments], None], tuple[str, ...]] = {
    preview: ("path", "--multiline"),
    load: (
        "store",
        "batch_id",
        "path",
        "--rules",
        "--keep",
        "--untrusted",
        "--by-header",
        "--multiline",
        "--export",
    ),
    follow: ("store", "path", "--multiline", "--interval"),
    close: ("store", "batch_id", "--export"),
    export: ("store", "path"),
    status: ("store",),
    sql: ("store", "statement", "--version", *_OUTPUT_OPTIONS),
    query: ("name", "path", *_OUTPUT_OPTIONS),
    withdraw: ("store", "batch_id"),
    remove_repeats: ("store", *_OUTPUT_OPTIONS),
    rebuild_totals: ("store", "--rules"),
    reset: ("store",),
    compact: ("store",),
    unused: ("store", "--versions"),
    import_tables: ("store", "path"),
    import_database: ("store",),
    publish: ("store", "--overwrite"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillroll", description="Load and analyse a retail invoice ledger on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillroll.quality").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        args.run(spark, args)
    except (AnalysisException, ConflictError, ValueError) as error:
        raise SystemExit(f"tillroll: {error}") from error
