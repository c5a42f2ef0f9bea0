import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward_rows import build_edge_case_rows
from tests.support import make_arrow_table
from tillroll.session import build_session
from tillroll.tables import INPUT_TABLES, LEDGER_TABLES

ARCHIVE_TABLES = (*LEDGER_TABLES, *INPUT_TABLES)


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose local timestamps that get converted through the session time zone.
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "Europe/London",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def archive(data_root, tmp_path_factory):
    """Return a directory of tables at the smallest scale factor, with the edge-case rows appended."""
    archive_dir = tmp_path_factory.mktemp("archive")
    edge_case_rows = build_edge_case_rows()
    for table in ARCHIVE_TABLES:
        base_table = pq.read_table(data_root / "sf0.001" / f"{table.name}.parquet")
        edge_case_table = make_arrow_table(
            table.columns, edge_case_rows.get(table, [])
        ).cast(base_table.schema)
        pq.write_table(
            pa.concat_tables([base_table, edge_case_table]),
            archive_dir / f"{table.name}.parquet",
        )
    return str(archive_dir)


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("empty")
    for table in ARCHIVE_TABLES:
        pq.write_table(
            make_arrow_table(table.columns, []), archive_dir / f"{table.name}.parquet"
        )
    return str(archive_dir)
