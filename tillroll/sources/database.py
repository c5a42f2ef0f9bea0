"""Read and write relational database tables over JDBC.

Existing tables keep their own column names: ``CustomerID`` and ``customerid`` both
map to ``customer_id``.
"""

import logging
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillroll.runtime import run_concurrently, is_local, create_work_folder
from tillroll.tables import Table

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.tillroll.jdbc"
_NO_DATABASE_MESSAGE = (
    f"Set {SETTINGS_PREFIX}.url to a database that all executors can reach."
)
_MAX_UPLOAD_ATTEMPTS = 3
# Key columns need a type the database can compare and index. Other strings use its unbounded text type.
_STRING_KEY_TYPE = "VARCHAR(1000)"


@dataclass(frozen=True)
class Database:
    """A database and its JDBC connection settings. ``connections`` limits the read or write tasks per table.

    Unless ``may_overwrite`` is set, jobs that load the ledger tables refuse to overwrite or duplicate existing rows.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    may_overwrite: bool = False

    @classmethod
    def from_settings(
        cls, spark: SparkSession, fallback_to_embedded: bool = False
    ) -> "Database":
        """Configure a database from ``spark.tillroll.jdbc.url``, ``.user``, ``.password`` and ``.connections``.

        ``.overwrite`` sets ``may_overwrite``. With ``fallback_to_embedded``, a session with no URL configured
        gets a temporary embedded database instead.
        """
        settings = {
            name: value
            for name in ("url", "user", "password", "connections", "overwrite")
            if (value := spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None))
        }
        if "url" in settings:
            url = settings.pop("url")
            connections = int(settings.pop("connections", cls.connections))
            may_overwrite = settings.pop("overwrite", "").lower() == "true"
            return cls(spark, url, settings, connections, may_overwrite)
        if fallback_to_embedded:
            return cls.embedded(spark)
        raise ValueError(_NO_DATABASE_MESSAGE)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create a Derby database inside the Spark process. It opens no port, so remote executors cannot use it."""
        folder_uri = (
            urlparse(create_work_folder(spark, "database").uri)
            if is_local(spark)
            else None
        )
        if folder_uri is None or folder_uri.scheme != "file":
            raise ValueError(_NO_DATABASE_MESSAGE)
        path = unquote(folder_uri.path)
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{path}/derby.log"
        )
        database = cls(spark, f"jdbc:derby:{path}/ledger;create=true", connections=2)
        # The first connection creates the database, and must not race with others.
        database.execute()
        return database

    def execute(self, *sql_statements: str) -> None:
        """Run SQL statements that return no rows, in one transaction."""
        with self._connection() as connection:
            statement = connection.createStatement()
            for sql in sql_statements:
                statement.executeUpdate(sql)

    def query(self, sql: str, predicates: Sequence[str] | None = None) -> DataFrame:
        """Return the result of a query, with one partition per predicate."""
        properties = self.properties | {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
        }
        return self.spark.read.jdbc(
            self.url, f"({sql}) answer", predicates=predicates, properties=properties
        )

    def columns(self, table: Table) -> dict[str, str]:
        """Map each column to its quoted name in the database. Return an empty dict if the table does not exist."""
        db_columns = {
            _normalise_name(db_column): f'"{db_column}"'
            for db_column in self._generated(table)
        }
        if not db_columns:
            return {}
        if missing_columns := [
            name for name in table.columns if _normalise_name(name) not in db_columns
        ]:
            raise ValueError(
                f"The database's {table.name} has no column for {', '.join(missing_columns)}."
            )
        return {name: db_columns[_normalise_name(name)] for name in table.columns}

    def has_rows(self, table: Table) -> bool:
        if not self.columns(table):
            return False
        with self._connection() as connection:
            statement = connection.createStatement()
            statement.setMaxRows(1)
            return statement.executeQuery(f"SELECT 1 FROM {table.name}").next()

    def read(self, table: Table) -> DataFrame:
        """Read a full table in parallel with its declared schema, range-partitioned on the first key column."""
        if not (columns := self.columns(table)):
            raise LookupError(f"The database has no table {table.name}.")
        key = table.key[0]
        if table.columns[key] == "string":
            predicates = self.code_ranges(key)
        else:
            bounds_query = f"SELECT MIN({columns[key]}) AS low, MAX({columns[key]}) AS high FROM {table.name}"
            low, high = self.query(bounds_query).first()
            predicates = _build_range_predicates(
                key,
                [] if low is None else [str(bound) for bound in self._split(low, high)],
            )
        select_list = ", ".join(
            f'{db_column} AS "{name}"' for name, db_column in columns.items()
        )
        return cast_to_schema(
            table, self.query(f"SELECT {select_list} FROM {table.name}", predicates)
        )

    def code_ranges(self, column: str) -> list[str]:
        """Build predicates that partition five-digit codes evenly. Any other value matches exactly one predicate."""
        return _build_range_predicates(
            column, [f"'{bound}'" for bound in self._split(10_000, 99_999)]
        )

    def write(
        self,
        replace: Mapping[Table, DataFrame] | None = None,
        append: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        """Atomically overwrite some tables and append to others. Missing tables are created.

        Spark tasks commit independently, and a retried task may insert duplicates. Rows are therefore
        loaded into staging tables, validated by row count, and moved to the targets in one transaction.
        Auto-increment ids are still generated by the database, since the store's ids may not fit the table.
        """
        replace, append = replace or {}, append or {}
        tables = {**replace, **append}
        staging_tables: dict[Table, str] = {}

        def stage_table(table: Table) -> None:
            df = cast_to_schema(table, tables[table])
            staging_table = f"{table.name}_{uuid.uuid4().hex[:12]}"
            self._writer(df.limit(0), table, staging_table).save()
            staging_tables[table] = staging_table
            self._fill(df, table, staging_table)

        try:
            run_concurrently(
                self.spark, [partial(stage_table, table) for table in tables]
            )
            self.execute(
                *(
                    sql
                    for table in tables
                    for sql in self._handover(
                        staging_tables[table], table, table in replace
                    )
                )
            )
        except BaseException:
            self.execute(
                *(
                    f"DROP TABLE {staging_table}"
                    for staging_table in staging_tables.values()
                )
            )
            raise

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _generated(self, table: Table) -> dict[str, bool]:
        """Map each column of the database table to whether it is auto-increment."""
        auto_increment_by_column = {}
        with self._connection() as connection:
            metadata = connection.getMetaData()
            table_name = (
                table.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.name
            )
            result_set = metadata.getColumns(
                connection.getCatalog(), connection.getSchema(), table_name, None
            )
            while result_set.next():
                auto_increment_by_column[result_set.getString("COLUMN_NAME")] = (
                    result_set.getString("IS_AUTOINCREMENT") == "YES"
                )
        return auto_increment_by_column

    def _handover(self, staging_table: str, table: Table, replace: bool) -> list[str]:
        """Build SQL to copy a staging table into its target and drop it, or to rename it if the target is missing."""
        if not (columns := self.columns(table)):
            rename_clause = (
                f"RENAME TABLE {staging_table}"
                if self._is_derby
                else f"ALTER TABLE {staging_table} RENAME"
            )
            return [
                f"{rename_clause} TO {table.name}",
                # The index supports range-partitioned reads and the export join.
                f'CREATE INDEX {table.name}_lookup ON {table.name} ("{table.key[0]}")',
            ]
        generated_columns = {
            f'"{db_column}"'
            for db_column, is_generated in self._generated(table).items()
            if is_generated
        }
        columns = {
            name: db_column
            for name, db_column in columns.items()
            if db_column not in generated_columns
        }
        select_list = ", ".join(f'"{name}"' for name in columns)
        return [
            *([f"DELETE FROM {table.name}"] if replace else []),
            f"INSERT INTO {table.name} ({', '.join(columns.values())}) SELECT {select_list} FROM {staging_table}",
            f"DROP TABLE {staging_table}",
        ]

    def _fill(self, df: DataFrame, table: Table, staging_table: str) -> None:
        if self._is_derby:
            # Derby does not support NaN or Infinity. Such prices are unusable anyway, so write them as null.
            double_columns = [
                name
                for name, data_type in table.columns.items()
                if data_type == "double"
            ]
            df = df.withColumns(
                {
                    name: when(F.abs(name) < math.inf, col(name))
                    for name in double_columns
                }
            )
        expected_count = df.count()
        for _ in range(_MAX_UPLOAD_ATTEMPTS):
            self._writer(df, table, staging_table).mode("append").save()
            actual_count = self.query(
                f"SELECT COUNT(*) AS arrived FROM {staging_table}"
            ).first()[0]
            if actual_count == expected_count:
                return
            log.warning(
                "%s received %s rows instead of %s.",
                staging_table,
                actual_count,
                expected_count,
            )
            self.execute(f"DELETE FROM {staging_table}")
        raise RuntimeError(
            f"Could not upload exactly {expected_count} rows for {table.name}."
        )

    def _writer(self, df: DataFrame, table: Table, table_name: str) -> DataFrameWriter:
        options = {
            "url": self.url,
            "dbtable": table_name,
            "numPartitions": self.connections,
            "batchsize": 10_000,
        }
        if string_keys := [
            column for column in ("customer_id", "stock_code") if column in table.key
        ]:
            options["createTableColumnTypes"] = ", ".join(
                f"{column} {_STRING_KEY_TYPE}" for column in string_keys
            )
        return df.write.format("jdbc").options(**options, **self.properties)

    def _split(self, low: int, high: int) -> list[int]:
        return sorted(
            {
                low + (high - low) * index // self.connections
                for index in range(1, self.connections)
            }
        )

    @contextmanager
    def _connection(self) -> Iterator:
        """Yield a JDBC connection, committing on success and rolling back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def cast_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Cast to the table's schema in Spark, because databases differ on whether casts round or truncate."""
    return df.select(
        *(
            col(name).cast(data_type).alias(name)
            for name, data_type in table.columns.items()
        )
    )


def _normalise_name(name: str) -> str:
    return name.replace("_", "").lower()


def _build_range_predicates(column: str, bounds: Sequence[str]) -> list[str]:
    """Build range predicates from ascending bounds. The outer ranges are unbounded, and the first includes nulls."""
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f'"{column}" >= {low} AND "{column}" < {high}' for low, high in pairwise(bounds)
    ]
    return [
        f'"{column}" < {bounds[0]} OR "{column}" IS NULL',
        *inner_predicates,
        f'"{column}" >= {bounds[-1]}',
    ]
