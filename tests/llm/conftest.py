import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_documents_table


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def folder_of(tmp_path):
    """Provide a function that writes rows to a temporary ``documents`` table and returns its directory."""

    def write_documents(rows):
        pq.write_table(make_documents_table(rows), tmp_path / "documents.parquet")
        return str(tmp_path)

    return write_documents
