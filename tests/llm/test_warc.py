import gzip
import hashlib
import io
import random
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, fail_first_attempt
from tillroll.llm.queries import archived_pages
from tillroll.llm.warc import read_warc, write_warc
from tillroll.llm.warc_records import encode_record, labelled_digest, read_records

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# The pages, URLs and corrupt records below are synthetic test data.
WARC_LIKE_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00\x1f\x8b𝄞"
EDGE_CASE_PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (7, "http://b.example/ä b\r\nWARC-Type: forged", "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "http://d.example/", WARC_LIKE_PAYLOAD),
    (4, "http://d.example/", WARC_LIKE_PAYLOAD),
    (None, None, "alone"),
    (5, "http://e.example/", random.Random(1).randbytes(200_000).hex()),
]


def make_pages_table(rows):
    table = pa.Table.from_pylist(
        [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
    )
    for name in ("page", "text", "digest", "original"):
        table = table.append_column(name, pa.array([1] * len(rows), pa.int32()))
    return table


def response(payload):
    headers = {
        "Content-Type": "application/http",
        "WARC-Payload-Digest": labelled_digest(payload),
    }
    return encode_record(
        {"WARC-Type": "response"} | headers, b"HTTP/1.1 200 OK\r\n\r\n" + payload
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_round_trip(spark, tmp_path, rows):
    pq.write_table(make_pages_table(rows), tmp_path / "pages.parquet")
    assert_matches_sql(archived_pages(spark, str(tmp_path)), tmp_path, "archived_pages")


def test_sample_data_matches_sql(spark, sample_dir):
    assert_matches_sql(archived_pages(spark, sample_dir), sample_dir, "archived_pages")


def test_each_record_is_written_once_as_gzip_member_despite_task_retries(
    spark, tmp_path
):
    output_dir = tmp_path / "my archives"
    large_page = (6, "http://f.example/", "x" * (17 << 20))
    pages_df = spark.createDataFrame(make_pages_table([large_page, *EDGE_CASE_PAGES]))
    write_warc(
        fail_first_attempt(pages_df),
        str(output_dir),
        min_revisit_bytes=1,
        records_per_file=3,
    )
    rows = read_warc(spark, str(output_dir)).sort("file", "offset").collect()
    assert (
        rows
        == read_warc(spark, str(output_dir), fetch_bytes=0)
        .sort("file", "offset")
        .collect()
    )
    assert len(rows) == 1 + len(EDGE_CASE_PAGES) and not any(
        row.problem for row in rows
    )
    for row in rows:
        content = (output_dir / Path(row.file).name).read_bytes()
        record = zlib.decompressobj(31).decompress(content[row.offset :])
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            row.payload + b"\r\n\r\n"
        )
        assert record in gzip.decompress(content)

    records_by_id = {row.headers["warc-record-id"]: row for row in rows}
    revisits = [row for row in rows if row.headers["warc-type"] == "revisit"]
    assert {row.headers.get("warc-page-id") for row in revisits} == {"1", None}
    assert all(
        records_by_id[row.headers["warc-refers-to"]].payload == b"<p>same</p>"
        for row in revisits
    )
    assert max(len(row.payload) for row in rows) == 17 << 20


@pytest.mark.parametrize(
    ("sound", "damaged", "problem"),
    [
        (b"second", b"sekond", "wrong block digest"),
        (b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A", "wrong payload digest"),
        (b"Block-Digest: sha1", b"Block-Digest: odd", "unknown block digest"),
        (b"second", b"second and more", "wrong Content-Length"),
        (b"second", b"s", "wrong Content-Length"),
        (b"Content-Length", b"Size", "no Content-Length"),
        (b"WARC/1.1", b"HTTP/1.1", "no WARC header"),
    ],
)
def test_reports_corrupt_record_and_continues_reading(sound, damaged, problem):
    corrupt_member = gzip.compress(
        gzip.decompress(response(b"second")).replace(sound, damaged)
    )
    records = list(
        read_records(
            io.BytesIO(response(b"first") + corrupt_member + response(b"third"))
        )
    )
    assert [record.problem for record in records] == [None, problem, None]
    assert records[2].payload == b"third"


@pytest.mark.parametrize(
    "tail", [response(b"second")[:-5], b"no gzip at all"], ids=["cut off", "foreign"]
)
def test_reports_invalid_gzip_at_end_of_file(tail):
    valid_record, corrupt_record = read_records(io.BytesIO(response(b"first") + tail))
    assert valid_record.problem is None
    assert corrupt_record.offset == len(
        response(b"first")
    ) and corrupt_record.problem.startswith("unreadable")


@pytest.mark.parametrize("read_bytes", [1, 7, 16 << 10])
def test_recovers_after_gzip_member_truncated_or_corrupted_at_any_offset(
    monkeypatch, read_bytes
):
    monkeypatch.setattr("tillroll.llm.warc_records._READ_BYTES", read_bytes)
    first, second, third, fourth = map(
        response, (b"first", b"second", b"third", b"fourth")
    )
    for offset in range(1, len(second)):
        for corrupt_member in (
            second[:offset],
            second[:offset] + bytes([second[offset] ^ 0xFF]) + second[offset + 1 :],
        ):
            records = list(
                read_records(io.BytesIO(first + corrupt_member + third + fourth))
            )
            valid_offsets = {
                record.payload: record.offset
                for record in records
                if not record.problem
            }
            # Corrupting the gzip header's timestamp leaves the record valid.
            assert valid_offsets.pop(b"second", None) or records[1].problem
            assert valid_offsets == {
                b"first": 0,
                b"third": len(first + corrupt_member),
                b"fourth": len(first + corrupt_member + third),
            }


def test_reads_third_party_records_one_byte_at_a_time():
    class SingleByteStream(io.BytesIO):
        def read(self, size):
            return super().read(1)

    digest = hashlib.sha256(b"abc").hexdigest()
    header = f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Block-Digest: SHA-256:{digest}\r\ncontent-length:3"
    raw_record = f"{header}\r\n\r\nabc\r\n\r\n"
    records = list(
        read_records(SingleByteStream(gzip.compress(raw_record.encode()) * 2))
    )
    assert [
        (record.headers["warc-type"], record.payload, record.problem)
        for record in records
    ] == [("resource", b"abc", None)] * 2
