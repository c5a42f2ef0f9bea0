"""Tests for reading and writing CSV. The malformed files are synthetic test data."""

import csv
from itertools import product
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader

from tests.awkward_rows import CSV_HEADER, CSV_RECORD, TEXTS
from tests.support import to_multiset, make_df, session_settings, tuples
from tillroll.sources import csv_files
from tillroll.streaming.runner import read_csv_line_stream
from tillroll.tables import FIELDS

TWO_STRING_COLUMNS = {"left": "string", "right": "string"}


def test_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        None,
        *TEXTS,
        *map("".join, product('",\\\n\r a', repeat=3)),
        "\x00",
        "a\x00",
        "\x85",
        "\u2028",
    ]
    rows = [pair for text in texts for pair in [(text, "x"), ("x", text), (text, text)]]
    csv_files.write_csv(make_df(spark, TWO_STRING_COLUMNS, rows), str(tmp_path / "out"))
    assert tuples(
        csv_files.read_csv(
            spark, str(tmp_path / "out"), TWO_STRING_COLUMNS, multiline=True
        )
    ) == to_multiset(*rows)


def test_export_is_readable_by_standard_csv_parser(spark, tmp_path):
    rows = [(text, "x") for text in TEXTS]
    csv_files.publish_export_version(
        make_df(spark, TWO_STRING_COLUMNS, rows), str(tmp_path)
    )
    actual = []
    for path in tmp_path.glob("edition-*/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == list(TWO_STRING_COLUMNS)
        actual += map(tuple, records)
    assert to_multiset(*actual) == to_multiset(*rows)


def test_reads_latest_complete_export(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        csv_files.read_latest_export(spark, str(tmp_path), TWO_STRING_COLUMNS)
    for text in ("old", "new"):
        csv_files.publish_export_version(
            make_df(spark, TWO_STRING_COLUMNS, [(text, text)]), str(tmp_path)
        )
    (tmp_path / "edition-000003").mkdir()
    assert tuples(
        csv_files.read_latest_export(spark, str(tmp_path), TWO_STRING_COLUMNS)
    ) == to_multiset(("new", "new"))

    csv_files.publish_export_version(
        make_df(spark, TWO_STRING_COLUMNS, []), str(tmp_path)
    )
    assert csv_files.read_latest_export(
        spark, str(tmp_path), TWO_STRING_COLUMNS
    ).isEmpty()


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_extract_with_bom_and_lf_or_crlf(spark, tmp_path, line_end, multiline):
    (tmp_path / "extract.csv").write_bytes(
        line_end.join(["\ufeff" + CSV_HEADER, CSV_RECORD, CSV_RECORD, ""]).encode()
    )
    assert tuples(csv_files.read_extract(spark, str(tmp_path), multiline)) == {
        (*CSV_RECORD.split(","), None, None): 2
    }


def reverse_fields(record):
    return ",".join(record.split(",")[::-1])


def test_extract_columns_are_resolved_by_name(spark, tmp_path):
    header = reverse_fields(CSV_HEADER).replace("CustomerID", "customer id")
    (tmp_path / "extract.csv").write_text(
        f"Till No.,{header}\n7,{reverse_fields(CSV_RECORD)}\n"
    )
    assert tuples(csv_files.read_extract(spark, str(tmp_path)), *FIELDS) == to_multiset(
        tuple(CSV_RECORD.split(","))
    )


@pytest.mark.parametrize(
    "header", [CSV_HEADER.replace("CustomerID", "Client"), CSV_HEADER + ",customer_id"]
)
def test_rejects_header_with_missing_or_duplicate_column(spark, tmp_path, header):
    (tmp_path / "extract.csv").write_text(f"{header}\n{CSV_RECORD}\n")
    with pytest.raises(ValueError, match="must name customer_id exactly once"):
        csv_files.read_extract(spark, str(tmp_path))


def test_mismatched_headers_fail_for_extracts_but_not_uploads(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{CSV_HEADER}\n{CSV_RECORD}\n")
    (tmp_path / "b.csv").write_text(
        f"{reverse_fields(CSV_HEADER)}\n{reverse_fields(CSV_RECORD)}\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_extract(spark, str(tmp_path)).collect()
    assert tuples(csv_files.read_uploads(spark, str(tmp_path)), *FIELDS) == {
        tuple(CSV_RECORD.split(",")): 2
    }


def test_extract_quarantines_malformed_records_of_any_width(spark, tmp_path):
    wide_record = "," * 21_000
    malformed_records = [
        wide_record,
        f'"a"b{wide_record}',
        f'"{wide_record}',
        CSV_RECORD + ",",
        "too,few",
    ]
    raw_to_parsed = {
        f'"{wide_record}"': wide_record,
        '""': "",
        "": None,
        '" a,""b"" \\"': ' a,"b" \\',
        '7" \uffff\ufffe': '7" \uffff\ufffe',
    }
    valid_records = [CSV_RECORD.replace("OAK TRAY", field) for field in raw_to_parsed]
    header = ",".join(f'"{name}"' for name in CSV_HEADER.split(","))
    (tmp_path / "extract.csv").write_bytes(
        "\n".join([header, *malformed_records, "", *valid_records]).encode()
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        rows = tuples(
            csv_files.read_extract(spark, str(tmp_path)),
            "description",
            "file_name",
            "record",
        )
    assert to_multiset(*(row[1:] for row in rows.elements() if row[2])) == to_multiset(
        *(("extract.csv", line) for line in malformed_records)
    )
    assert to_multiset(*(row for row in rows.elements() if not row[2])) == to_multiset(
        *((text, None, None) for text in raw_to_parsed.values())
    )


def test_wide_record_does_not_fail_stream(spark, tmp_path):
    wide_record = "7" + "," * 21_000
    collected_rows = []
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "till.csv").write_text(
        f"Batch,{CSV_HEADER}\n{wide_record}\n7,{CSV_RECORD}\n"
    )
    stream_df = read_csv_line_stream(spark, str(tmp_path / "inbox")).select(
        "batch_id", "description", "record"
    )
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.foreachBatch(
        lambda batch_df, _: collected_rows.extend(map(tuple, batch_df.collect()))
    ).start().awaitTermination()
    assert collected_rows == [(7, None, wide_record), (7, "OAK TRAY", None)]


@pytest.mark.parametrize(
    "read",
    [csv_files.read_extract, csv_files.read_uploads, csv_files.read_uploads_by_header],
)
def test_unicode_noncharacter_does_not_terminate_record(spark, tmp_path, read):
    record = CSV_RECORD.replace("Norland", "Nor\uffffland")
    (tmp_path / "till.csv").write_bytes(f"{CSV_HEADER}\n{record}\n".encode())
    assert tuples(read(spark, str(tmp_path)), *FIELDS) == to_multiset(
        tuple(record.split(","))
    )


def test_reads_every_upload_line_across_input_splits(spark, tmp_path):
    malformed_records = [
        "," * 21_000,
        "\x1a",
        "\x00",
        CSV_RECORD.replace("Norland", "Korea, Republic of"),
        '1,"2,3,4,5,6,7,8',
    ]
    edge_case_records = [
        "\x00" + CSV_RECORD,
        "#" + CSV_RECORD,
        CSV_RECORD.replace("OAK ", "OAK\r"),
        CSV_RECORD.replace("OAK TRAY", '"' * 50_000),
    ]
    (tmp_path / "till.csv").write_bytes(
        "\n".join(["", CSV_RECORD, *malformed_records, *edge_case_records]).encode()
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        rows = tuples(
            csv_files.read_uploads(spark, str(tmp_path)),
            "invoice_no",
            "description",
            "record",
        )
    assert rows == to_multiset(
        *((None, None, record) for record in malformed_records),
        *((f"{prefix}600001", "OAK TRAY", None) for prefix in ("", "\x00", "#")),
        *(("600001", description, None) for description in ("OAK\rTRAY", '"' * 24_999)),
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_uploads_flag_records_with_wrong_field_count(spark, tmp_path, line_end):
    records = [
        "\ufeff" + CSV_HEADER,
        CSV_RECORD,
        "",
        "too,few",
        CSV_RECORD + ",",
        '1,2," a,""b"" \\",,"",6,7,""',
        CSV_HEADER,
        "#x",
    ]
    (tmp_path / "till.csv").write_bytes(line_end.join(records).encode())
    uploads_df = csv_files.read_uploads(spark, str(tmp_path))
    assert tuples(
        uploads_df,
        "file_name",
        "description",
        "invoice_date",
        "country",
        "malformed",
        "record",
    ) == to_multiset(
        ("till.csv", "OAK TRAY", "05-01-2024 08:26", "Norland", False, None),
        ("till.csv", ' a,"b" \\', None, None, False, None),
        ("till.csv", "Description", "InvoiceDate", "Country", False, None),
        *(
            ("till.csv", None, None, None, True, record)
            for record in ("too,few", CSV_RECORD + ",", "#x")
        ),
    )


def test_scans_directories_in_batches_with_per_file_headers(spark, tmp_path):
    upload_dirs = [tmp_path / str(i) for i in range(70)]
    for i, upload_dir in enumerate(upload_dirs):
        upload_dir.mkdir()
        records = [
            ",".join(text.split(",")[:: (-1) ** i])
            for text in (CSV_HEADER, CSV_RECORD, "cut,off")
        ]
        (upload_dir / f"{i}.csv").write_text("\n".join(records))
    with mock.patch.object(
        DataFrameReader, "text", autospec=True, side_effect=DataFrameReader.text
    ) as read_spy:
        uploads_df = csv_files.read_uploads(spark, *map(str, upload_dirs))
    assert [len(call.args[1]) for call in read_spy.call_args_list] == [32, 32, 6]
    expected = product(range(70), [("600001", False), (None, True)])
    assert tuples(uploads_df, "file_name", "invoice_no", "malformed") == to_multiset(
        *((f"{n}.csv", *row) for n, row in expected)
    )


def test_reads_many_small_uploads_in_one_partition(spark, tmp_path):
    for i in range(200):
        (tmp_path / f"{i}.csv").write_text(f"{CSV_HEADER}\n{CSV_RECORD}\n")
    with session_settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "4m",
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        lines_df = csv_files._read_numbered_lines(spark, [str(tmp_path)])
        assert tuples(lines_df.selectExpr("spark_partition_id()")) == {(0,): 400}
        assert tuples(csv_files.read_uploads(spark, str(tmp_path)), *FIELDS) == {
            tuple(CSV_RECORD.split(",")): 200
        }
