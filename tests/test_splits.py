import gzip
from pathlib import Path

import pytest

from tests.support import (
    line,
    make_lines_df,
    count_lines_per_task,
    session_settings,
    tuples,
)
from tillroll.operators import validation
from tillroll.quality import queries as quality
from tillroll.queries import QUERIES
from tillroll.sources import csv_files, replay
from tillroll.sources.splits import read_with_small_splits
from tillroll.streaming import queries as streaming
from tillroll.tables import FIELDS

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize(
    ("name", "module", "step"),
    [
        ("stream_price_alerts", streaming, "as_arrivals"),
        ("clean_rows", quality, "check_lines"),
        ("batch_rollback", validation, "check_lines"),
        ("load_redelivered_batches", validation, "check_lines"),
    ],
)
def test_each_task_reads_at_most_one_small_input_split(
    spark, tmp_path, name, module, step
):
    assert count_lines_per_task(spark, tmp_path, QUERIES[name], module, step) == [
        2,
        2,
        2,
    ]


@pytest.mark.parametrize(("chosen", "used"), [("1g", 8 << 20), ("1m", 1 << 20)])
def test_read_with_small_splits_preserves_session_state(spark, chosen, used):
    def read(session):
        assert int(session.conf.get(MAX_PARTITION_BYTES_KEY)) == used
        assert session.conf.get("spark.sql.session.timeZone") == "Pacific/Chatham"
        return session.range(3)

    with session_settings(
        spark,
        {
            MAX_PARTITION_BYTES_KEY: chosen,
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    ):
        df = read_with_small_splits(spark, read)
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == chosen
    assert df.sparkSession is spark
    assert df.count() == 3
    assert not spark.sql("SHOW VIEWS IN global_temp LIKE 'tillroll_*'").collect()


def test_extract_replay_limits_rows_per_gzip_file_and_files_per_partition(
    spark, monkeypatch
):
    monkeypatch.setattr(replay, "_LARGE_FILE_ROWS", 10)
    lines_df = make_lines_df(
        spark, *(line(description=f'TRAY,\n"{number}"') for number in range(60))
    ).coalesce(1)
    settings = {
        "spark.sql.files.openCostInBytes": "4m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with session_settings(spark, settings), replay.as_extract(lines_df) as path:
        assert [
            gzip.decompress(file.read_bytes()).count(b"TRAY")
            for file in Path(path).glob("*.csv.gz")
        ] == [10] * 6
        extract_df = csv_files.read_extract(spark, path, multiline=True)
        assert (
            list(tuples(extract_df.selectExpr("spark_partition_id()")).values())
            == [20] * 3
        )
        assert tuples(extract_df, *FIELDS) == tuples(lines_df, *FIELDS)
