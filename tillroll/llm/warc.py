"""Read and write directories of WARC archives."""

import io
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.batches import SLICE_BYTES, slice_batches
from tillroll.llm.lineage import materialise
from tillroll.llm.warc_records import (
    encode_record,
    gzip_member,
    labelled_digest,
    read_records,
)
from tillroll.sources.files import Folder

_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def read_warc(spark: SparkSession, path: str, fetch_bytes: int = 64 << 20) -> DataFrame:
    """Recursively read the ``.warc.gz`` files at ``path``, one row per record. Files are not split across tasks.

    Each row has the ``file``, the ``offset`` of the record's gzip member, its ``headers`` and
    ``http_headers`` keyed by lowercase name, and its ``payload``. ``problem`` is null if the framing and
    digests are valid, and describes the error otherwise. An empty file or directory yields no rows.

    Files of up to ``fetch_bytes`` are loaded through Spark's file systems. Larger files are
    streamed through PyArrow's, so memory usage does not depend on their size.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True
    )
    small_files = files.where(col("length") <= fetch_bytes).select("path", "content")
    large_files = files.where(col("length") > fetch_bytes).select(
        "path", lit(None).cast("binary")
    )
    return small_files.union(large_files).mapInArrow(
        _parse_files, from_arrow_schema(_RECORDS_SCHEMA)
    )


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    records_per_file: int = 10_000,
) -> None:
    """Write a new directory of archives with one record per row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a
    response record and the others become revisit records. Ids are stored in the ``WARC-Page-ID`` and
    ``WARC-Refers-To-Page-ID`` headers. A revisit's HTTP headers report the full payload length.

    Null html becomes an empty payload, and payloads are never truncated. A null url becomes
    ``about:blank``, and characters that are invalid in a header are percent-encoded. A null id has no
    header and sorts below all others. Rows tied for the largest id are all written as responses. Other
    columns are ignored, and empty input produces an archive with no records.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    page = struct("page_id", coalesce("url", lit("about:blank")).alias("url"))
    captures = pages.select(
        page.alias("page"),
        payload.alias("text"),
        unhex(sha2(payload, 256)).alias("digest"),
    )
    originals = (
        captures.where(length("text") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )

    def encode_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            members = (
                _encode_page(row["page"], row["original"], row["text"], warc_date)
                for row in batch.to_pylist()
            )
            yield pa.record_batch(
                [pa.array(map(_strip_trailing_zero, members), pa.binary())], ["member"]
            )

    # Spark can split a skewed digest partition only if the other side of the join is a plain table scan.
    members = captures.join(materialise(originals), "digest", "left").select(
        "page", "original", "text"
    )
    members = members.mapInArrow(encode_pages, "member binary").select(
        col("member").cast("string")
    )
    # The text writer leaves bytes unchanged and commits each task's files exactly once, on any file system.
    members.write.option("maxRecordsPerFile", records_per_file).text(
        path, compression="none", lineSep="\0"
    )
    output_dir = Folder(pages.sparkSession, path)
    for name in output_dir.names():
        if name.endswith(".txt"):
            (output_dir / name).move_to(
                output_dir / (name.removesuffix(".txt") + _SUFFIX)
            )


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which the text writer restores as its line separator.

    A member ends with the most significant byte of its uncompressed size. That byte is nonzero at
    16 MiB and above, so an empty member is appended first in that case.
    """
    return (member if member.endswith(b"\0") else member + gzip_member(b""))[:-1]


def _encode_page(
    page: dict[str, Any],
    original: dict[str, Any] | None,
    payload: bytes,
    warc_date: str,
) -> bytes:
    digest = labelled_digest(payload)

    def encode_url(capture: dict[str, Any]) -> str:
        return quote(capture["url"], safe=string.punctuation)

    def build_record_id(capture: dict[str, Any]) -> str:
        name = f"{capture['url']} {capture['page_id']} {warc_date} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": encode_url(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == page["page_id"]:
        return encode_record(headers, head + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": encode_url(original),
        "WARC-Refers-To-Date": warc_date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return encode_record(headers | revisit_headers, head)


def _open_archive(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    file_system, file_path = FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )
    return file_system.open_input_stream(
        file_path, compression=None, buffer_size=SLICE_BYTES
    )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with _open_archive(path, content.as_py()) as stream:
                for record in read_records(stream):
                    rows.append({"file": path} | vars(record))
                    buffered_bytes += len(record.payload or b"")
                    if buffered_bytes >= SLICE_BYTES or len(rows) >= 1000:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                        rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
