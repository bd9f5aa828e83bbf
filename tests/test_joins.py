import pytest

from airtally.operators.joins import join_group_summary, full_outer_join
from tests.support import assert_rows, frame


def test_outer_join_matches_null_keys(spark):
    dfs = [
        frame(spark, "key INT, a INT", "1 10\n- 20"),
        frame(spark, "key INT, b BOOLEAN", "- false\n2 -"),
    ]
    assert_rows(full_outer_join(dfs, ["key"]), "1 10 -\n- 20 false\n2 - -")


@pytest.mark.parametrize("max_broadcast_rows", [3, 2])
def test_group_summary_matches_each_row_once_with_broadcast_or_salted_join(
    spark, capsys, max_broadcast_rows
):
    df = frame(spark, "market INT, n INT", "1 1\n1 1\n1 2\n- 3")
    summary_df = frame(spark, "market INT, total INT", "1 4\n- 3\n2 0")
    joined_df = join_group_summary(df, summary_df, ["market"], max_broadcast_rows)
    assert_rows(joined_df, "1 1 4\n1 1 4\n1 2 4\n- 3 3")
    joined_df.explain()
    assert ("salt" in capsys.readouterr().out) == (max_broadcast_rows < 3)
