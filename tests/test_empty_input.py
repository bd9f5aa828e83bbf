"""Every job must handle empty input tables, which occur in a newly launched market."""

import pytest

from airtally.queries.registry import QUERIES
from airtally.sources import catalog
from tests.support import write_input

INPUTS = (
    *catalog.EVENT_TABLES,
    catalog.SNAPSHOTS,
    catalog.SNAPSHOT_LINES,
    catalog.FEED_LINES,
)
INPUTS += (
    catalog.RECHARGE_STAGE,
    catalog.PACK_STAGE,
    catalog.DAILY_SNAPSHOTS,
    catalog.TOKENS,
    catalog.CALENDAR,
)
EMPTY_INPUT_ROW_COUNTS = {
    "week_calendar_refresh": 1,
    "staging_quality_check": 13,
    "feature_profile": 39,
    "feature_predictive_power": 39,
    "feature_correlations": 351,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for spec in INPUTS:
        write_input(data_dir, spec, "")
    return data_dir


@pytest.mark.parametrize("name", QUERIES)
def test_on_empty_tables(run_ahead, request, empty_dir, name):
    assert run_ahead(request, empty_dir).num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
