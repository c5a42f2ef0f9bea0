import pytest

from tests.awkward_rows import CSV_HEADER, CSV_RECORD
from tests.support import to_multiset, tuples
from tillroll.cli import build_parser
from tillroll.sources.csv_files import read_latest_export
from tillroll.tables import EXPORT


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""

    def run_command(*argv):
        args = build_parser().parse_args([str(arg) for arg in argv])
        args.run(spark, args)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def extract(tmp_path):
    path = tmp_path / "extract.csv"
    path.write_text(
        "\n".join([CSV_HEADER, CSV_RECORD, CSV_RECORD, CSV_RECORD.replace("10001", "")])
    )
    return path


def test_preview(run, extract):
    output = run("preview", extract).replace(" ", "")
    assert "|OAKTRAY|" in output
    assert "|unit_price|double|" in output
    assert "missing_customer_id|1" in output


def test_load_export_query_and_withdraw(spark, run, extract, tmp_path):
    store_dir = tmp_path / "store"
    export_dir = tmp_path / "export"
    assert "history_rows: 2" in run(
        "load", store_dir, 1, extract, "--rules", "lenient", "--export", export_dir
    )
    assert tuples(
        read_latest_export(spark, str(export_dir), EXPORT.columns), "quantity_sum"
    ) == to_multiset((12,))
    assert "batch 1: skipped" in run("load", store_dir, 1, extract)

    assert "|customer_id " in run(
        "sql", store_dir, "select reject_reasons from retail_audit limit 15"
    )
    run("query", "country_summary", store_dir, "--output", tmp_path / "countries")
    countries_df = spark.read.parquet(str(tmp_path / "countries"))
    assert tuples(countries_df, "country", "total_value") == to_multiset(
        ("Norland", "30.600")
    )

    run("withdraw", store_dir, 1)
    assert "batch 1: withdrawn" in run("status", store_dir)
    assert "/data/lines-" in run("unused", store_dir, "--versions", 1)


def test_rejects_invalid_directories(run, extract, tmp_path):
    with pytest.raises(ValueError, match="no store at"):
        run("export", tmp_path / "store", tmp_path / "export")
    run("load", tmp_path / "store", 1, extract)
    with pytest.raises(ValueError, match="keeps no raw input"):
        run("query", "clean_rows", tmp_path / "store")
    with pytest.raises(ValueError, match="already"):
        run("import-tables", tmp_path / "store", tmp_path)
