import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from airtally.queries.registry import QUERIES
from airtally.runtime import build_session
from airtally.sources.warehouse import Warehouse
from tests.awkward_data import write_edge_case_data


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose any dependence on the session time zone.
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("airtally-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of all input tables, populated with nulls, duplicates, ties and malformed lines."""
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_data(data_dir)
    return data_dir


@pytest.fixture(scope="session")
def run_ahead(spark):
    """Run a parametrized test's queries concurrently, since a single small query leaves most cores idle.

    `run_ahead(request, data_dir)` returns the result of the query named by the test's `name` parameter.
    """
    futures = {}

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    def get_result(request, data_dir):
        for item in request.session.items:
            if (
                item.function is request.function
                and (key := (item.callspec.params["name"], data_dir)) not in futures
            ):
                futures[key] = pool.submit(run_query, *key)
        return futures[request.node.callspec.params["name"], data_dir].result()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield get_result
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def source(spark, tmp_path):
    """Return an empty warehouse for test input."""
    return Warehouse(spark, str(tmp_path / "source"))


@pytest.fixture
def target(spark, tmp_path):
    """Return an empty warehouse for test output, with a space in its path."""
    return Warehouse(spark, str(tmp_path / "the target"))
