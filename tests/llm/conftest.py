import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir):
    """Provide a function that reads columns of a corpus table as tuples, sorted by the first column."""

    def read_rows(table_name, *columns):
        table = pq.read_table(
            f"{corpus_dir}/{table_name}.parquet", columns=list(columns)
        ).sort_by(columns[0])
        return [tuple(row.values()) for row in table.to_pylist()]

    return read_rows


@pytest.fixture
def no_broadcasts(monkeypatch):
    monkeypatch.setattr("telegrid.workspace.BROADCAST_BYTES", 0)
