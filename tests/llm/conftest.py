import pyarrow.parquet as pq
import pytest

from airtally.llm.session import configure_session


@pytest.fixture(scope="session")
def spark(spark):
    configure_session(spark)
    return spark


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return the sample documents as (doc_id, text) tuples."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
