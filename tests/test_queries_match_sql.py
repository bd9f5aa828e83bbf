"""Check that every query expressible in SQL returns exactly the result of its reference SQL."""

import pytest

from airtally.queries import sql
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_sample_data(run_ahead, request, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    assert_same_rows(
        run_ahead(request, data_dir), run_sql(data_dir, sql.get_statement(name))
    )


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_edge_case_data(run_ahead, request, awkward_dir, name):
    expected = run_sql(awkward_dir, sql.get_statement(name))
    assert expected.num_rows > 0
    assert_same_rows(run_ahead(request, awkward_dir), expected)
