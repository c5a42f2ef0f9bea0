"""Read extracts and uploads, and write exports, as CSV files with headers."""

import csv
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    first,
    from_csv,
    get,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.functions.parsing import parse_text
from tillroll.runtime import materialize
from tillroll.sources.files import Folder
from tillroll.sources.splits import read_with_packed_splits, read_with_small_splits
from tillroll.tables import FIELDS, RAW_LINE_COLUMNS, to_ddl

# Field names as they appear in an extract's header.
FIELD_HEADERS = tuple(
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country".split(
        ","
    )
)
# Writer options for ``.csv.gz`` files. Readers infer the codec from the file extension.
GZIP = {"compression": "gzip", "zlib.compress.level": "FOUR"}

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark also reads a quoted empty field as null, unless nullValue is set to a string that never occurs.
_NULL_SENTINEL = "\uffff<null>\uffff"
# With a delimiter and quote character that never occur, the CSV reader returns whole lines but still validates headers.
_WHOLE_LINE_OPTIONS = {"sep": "\uffff<separator>\uffff", "quote": "\r", "escape": "\r"}
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_HEADER_ALIASES = {"batch": "batchid"}
_EXPORT_VERSION_PATTERN = re.compile(r"edition-(\d+)")
# Above this many directories, Spark runs a parallel listing job that sends every file's metadata to the driver.
_FOLDERS_PER_SCAN = 32

_Reader = DataFrameReader | DataStreamReader


def read_options(multiline: bool) -> dict[str, object]:
    """Return reader options that treat only unquoted empty fields as null.

    ``multiline`` allows line breaks inside quoted fields, at the cost of making each file
    unsplittable.
    """
    return _DIALECT | {
        "header": True,
        "nullValue": _NULL_SENTINEL,
        "multiLine": multiline,
    }


def read_csv(
    spark: SparkSession, path: str, columns: dict[str, str], multiline: bool = False
) -> DataFrame:
    """Read files written by ``write_csv`` with the given columns. A header mismatch fails the job."""
    return (
        spark.read.schema(to_ddl(columns))
        .options(**read_options(multiline), enforceSchema=False)
        .csv(path)
    )


def write_csv(
    rows: DataFrame, path: str, *partition_by: str, **options: object
) -> None:
    """Write a new directory of CSV files, one or more per task, that round-trip when read with ``multiline``."""
    rows.write.options(**_DIALECT, header=True, lineSep="\n", **options).partitionBy(
        *partition_by
    ).csv(path)


@dataclass(frozen=True)
class Header:
    """The header line shared by a set of CSV files. ``CustomerID`` and ``customer id`` both match ``customer_id``."""

    line: str

    @classmethod
    def found_at(
        cls, spark: SparkSession, path: str, default_columns: Sequence[str]
    ) -> "Header":
        """Read the header from one of the files at or below ``path``, falling back to ``default_columns``."""
        first_row = (
            spark.read.text(path, recursiveFileLookup=True)
            .filter("trim(value) != ''")
            .first()
        )
        return cls(first_row.value if first_row else ",".join(default_columns))

    @property
    def names(self) -> list[str]:
        return next(csv.reader([self.line]))

    def read(
        self, reader: _Reader, path: str, columns: Sequence[str], multiline: bool
    ) -> DataFrame:
        """Read the given columns as strings, matched by header name. A header mismatch fails the job.

        A record is malformed if its field count differs from the header's. ``file_name`` and
        ``record`` (the raw text) are non-null only for malformed records. With ``multiline``, only Spark's
        parser can find record boundaries, and it fails the job on a record with more than 20,480 fields.
        """
        fields = [
            col(f"field_{self._place_of(column)}").alias(column) for column in columns
        ]
        # With column pruning, the parser can neither count a record's fields nor validate the full header.
        validation_options = {"enforceSchema": False, "columnPruning": False}
        reader = reader.options(
            **read_options(multiline), **validation_options, recursiveFileLookup=True
        )
        records = (
            self._parsed_records(reader, path)
            if multiline
            else self._split_lines(reader, path)
        )
        return records.select(
            *fields,
            when(isnotnull("record"), col("file_name")).alias("file_name"),
            "record",
        )

    @property
    def _fields(self) -> list[str]:
        return [f"field_{index}" for index in range(len(self.names))]

    def _parsed_records(self, reader: _Reader, path: str) -> DataFrame:
        rows = reader.schema(_string_schema([*self.names, "_record"])).csv(
            path, columnNameOfCorruptRecord="_record"
        )
        return rows.select("*", "_metadata.file_name").toDF(
            *self._fields, "record", "file_name"
        )

    def _split_lines(self, reader: _Reader, path: str) -> DataFrame:
        rows = (
            reader.schema(_string_schema([self.line]))
            .options(**_WHOLE_LINE_OPTIONS)
            .csv(path)
        )
        line, parts = col("line"), col("parts")
        fields = (
            _unquote(get(parts, index)).alias(name)
            for index, name in enumerate(self._fields)
        )
        malformed_record = when(~array_size(parts).eqNullSafe(len(self.names)), line)
        return (
            rows.select("*", "_metadata.file_name")
            .toDF("line", "file_name")
            .withColumn("parts", explode(array(_split_raw_fields(line))))
            .select(*fields, malformed_record.alias("record"), "file_name")
        )

    def _place_of(self, column: str) -> int:
        indices = [
            index
            for index, name in enumerate(self.names)
            if _normalise_header_name(name) == _normalise_header_name(column)
        ]
        if len(indices) != 1:
            raise ValueError(f"The header {self.line} must name {column} exactly once.")
        return indices[0]


def read_extract(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read invoice lines as strings using ``Header.read``. The cleaning rules assign types, so none are inferred."""
    header = Header.found_at(spark, path, FIELDS)

    def read(session: SparkSession) -> DataFrame:
        return header.read(session.read, path, FIELDS, multiline)

    return read_with_small_splits(spark, read) if multiline else read(spark)


def read_uploads(spark: SparkSession, *paths: str) -> DataFrame:
    """Read all records from untrusted files in ``paths``, with their ``file_name``. Bad content never fails the job.

    Each file's first line is always treated as its header, and every other non-empty line as a
    record. A header with exactly the eight expected fields determines that file's column order. A record
    without exactly eight fields is ``malformed``: its fields are null and ``record`` holds the raw text.
    Empty fields are null.
    """
    line = col("line")
    malformed = col("malformed")
    # ``from_csv`` treats U+FFFF as the end of a record, regardless of its options.
    fallback_struct = struct(
        *(
            _split(line)[index].alias(name)
            for index, name in enumerate(RAW_LINE_COLUMNS)
        )
    )
    csv_struct = from_csv(line, to_ddl(RAW_LINE_COLUMNS), _DIALECT)
    parsed = when(
        ~malformed, when(line.contains("\uffff"), fallback_struct).otherwise(csv_struct)
    )
    has_valid_header = ~col("header.refused") & (col("header.width") == len(FIELDS))
    field_indices = when(has_valid_header, col("header.places")).otherwise(
        lit(list(range(len(FIELDS))))
    )
    values_in_file_order = array(*(f"parsed.{name}" for name in FIELDS))
    fields = [
        parse_text(values_in_file_order[field_indices[index]]).alias(name)
        for index, name in enumerate(FIELDS)
    ]
    return (
        _read_lines_with_header(spark, paths)
        .filter("not is_header")
        .withColumn(
            "malformed", ~array_size(_split_raw_fields(line)).eqNullSafe(len(FIELDS))
        )
        # The explode ensures each record is parsed once, rather than once per field referenced in a filter.
        .withColumn("parsed", explode(array(parsed)))
        .select(
            "file_name", *fields, "malformed", when(malformed, line).alias("record")
        )
    )


def read_uploads_by_header(spark: SparkSession, *paths: str) -> DataFrame:
    """Like ``read_uploads``, but allow extra columns. Each record must have as many fields as its header.

    A header must contain each of ``FIELD_HEADERS`` exactly once, ignoring ASCII case. Otherwise the file yields
    a single row flagged ``refused``, with missing column names in ``lacking`` and duplicates in ``repeated``.
    """
    values = col("values")
    is_rejected = col("header.refused")
    is_valid = array_size(values).eqNullSafe(col("header.width")) & ~is_rejected
    fields = (
        when(is_valid, parse_text(values[col("header.places")[index]]))
        for index in range(len(FIELDS))
    )
    return (
        _read_lines_with_header(spark, paths)
        .filter(col("is_header") == is_rejected)
        .withColumn("values", explode(array(_split(col("line")))))
        .select(
            "file_name",
            *(field.alias(name) for field, name in zip(fields, FIELDS)),
            when(~is_valid, col("line")).alias("record"),
            *(f"header.{name}" for name in ("refused", "lacking", "repeated")),
        )
    )


def _read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read every ``line`` of the files in ``paths``, with its source file and position in that file.

    A scan holds its full file listing on the driver, so large sets of directories are scanned in batches.
    Each batch is compacted into a few Parquet files under the session's shared root.
    """
    if len(paths) > _FOLDERS_PER_SCAN:
        batch_dfs = (
            _read_numbered_lines(spark, batch_paths)
            for batch_paths in batched(paths, _FOLDERS_PER_SCAN)
        )
        num_partitions = 2 * spark.sparkContext.defaultParallelism
        return reduce(
            DataFrame.union,
            (materialize(batch_df.coalesce(num_partitions)) for batch_df in batch_dfs),
        )

    def read(session: SparkSession) -> DataFrame:
        return session.read.text(
            list(paths), lineSep="\n", recursiveFileLookup=True
        ).select(
            *(
                f"_metadata.{name}"
                for name in ("file_path", "file_name", "file_block_start")
            ),
            monotonically_increasing_id().alias("position"),
            # Lines are split on LF only, so strip the trailing CR left by CRLF line endings.
            regexp_replace("value", r"\r\z", "").alias("line"),
        )

    return read_with_packed_splits(spark, read)


def _read_lines_with_header(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each file's first ``line`` (flagged ``is_header``) and other non-empty lines, with ``header`` metadata."""
    file_window = Window.partitionBy("file_path").orderBy(
        "file_block_start", "position"
    )
    required_names = lit(list(FIELD_HEADERS))
    header_names = col("names")

    def ascii_lower(text: Column) -> Column:
        return translate(text, string.ascii_uppercase, string.ascii_lowercase)

    def count_occurrences(name: Column) -> Column:
        return size(header_names) - size(array_remove(header_names, ascii_lower(name)))

    header = struct(
        size(header_names).alias("width"),
        transform(
            required_names,
            lambda name: (array_position(header_names, ascii_lower(name)) - 1).cast(
                "int"
            ),
        ).alias("places"),
        exists(required_names, lambda name: count_occurrences(name) != 1).alias(
            "refused"
        ),
        concat_ws(
            ",", F.filter(required_names, lambda name: count_occurrences(name) == 0)
        ).alias("lacking"),
        concat_ws(
            ",", F.filter(required_names, lambda name: count_occurrences(name) > 1)
        ).alias("repeated"),
    )
    return (
        _read_numbered_lines(spark, paths)
        .withColumn("is_header", row_number().over(file_window) == 1)
        .withColumn(
            "names",
            when(col("is_header"), coalesce(_split(ascii_lower(col("line"))), array())),
        )
        .withColumn("header", first(when(col("is_header"), header)).over(file_window))
        .filter("is_header or line != ''")
    )


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _split(line: Column) -> Column:
    """Split a record into any number of unquoted fields. Return null if its quoting is malformed."""
    return transform(_split_raw_fields(line), _unquote)


def _split_raw_fields(line: Column) -> Column:
    """Like ``_split``, but preserve each field's raw text, including quotes."""
    regex_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_FIELD_PATTERN})")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), regex_fields
    )


def _unquote(field: Column) -> Column:
    """Unquote and unescape a raw field. Only an unquoted empty field becomes null."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def _normalise_header_name(name: str) -> str:
    normalised = re.sub("[^a-z0-9]", "", name.lower())
    return _HEADER_ALIASES.get(normalised, normalised)


def publish_export_version(rows: DataFrame, path: str, **options: object) -> str:
    """Replace the export at ``path`` by writing a new version, and return that version's directory.

    Readers use the latest complete version, so they never see a missing or partially written export.
    """
    folder = Folder(rows.sparkSession, path)
    version_folder = (
        folder / f"edition-{max(_list_export_versions(folder), default=0) + 1:06d}"
    )
    write_csv(rows, version_folder.path, **options)
    version_folder.publish_text("_COMPLETE", "")
    return version_folder.path


def read_latest_export(
    spark: SparkSession, path: str, columns: dict[str, str]
) -> DataFrame:
    """Read the latest complete export written to ``path`` by ``publish_export_version``."""
    version_folders = _list_export_versions(Folder(spark, path))
    for version in sorted(version_folders, reverse=True):
        if version_folders[version].has("_COMPLETE"):
            return read_csv(
                spark, version_folders[version].path, columns, multiline=True
            )
    raise FileNotFoundError(f"No complete export under {path}.")


def _list_export_versions(folder: Folder) -> dict[int, Folder]:
    return {
        int(match[1]): folder / name
        for name in folder.names()
        if (match := _EXPORT_VERSION_PATTERN.fullmatch(name))
    }
