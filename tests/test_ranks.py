import random

import pytest
from pyspark.sql.functions import desc

from airtally.operators.ranks import (
    value_counts,
    with_row_number,
    with_cumulative_counts,
)
from tests.support import frame, collect_sorted_rows

SCHEMA = "market INT, value DOUBLE, id BIGINT"


@pytest.fixture
def rows():
    rng = random.Random(5)
    values = (
        [0.0] * 30
        + [-1e300, 1e300, 1e-300, -2.5]
        + [1 + step * 1e-7 for step in range(20)]
    )
    values += [rng.lognormvariate(0, 3) * rng.choice([-1, 1]) for _ in range(40)]
    return [
        (rng.choice([1, 1, 2, None]), rng.choice(values), row_id)
        for row_id in range(600)
    ]


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_rows_below_counts_smaller_values_within_group(spark, rows, many_partitions):
    ranked = collect_sorted_rows(
        with_cumulative_counts(
            value_counts(frame(spark, SCHEMA, rows), ["market"]), ["market"]
        )
    )
    assert len(ranked) == len({row[:2] for row in rows})
    for market, value, count, rows_below, group_size in ranked:
        group = [row[1] for row in rows if row[0] == market]
        assert (count, rows_below, group_size) == (
            group.count(value),
            sum(other < value for other in group),
            len(group),
        )


def test_row_numbers_continue_across_partitions(spark, rows, many_partitions):
    numbered = collect_sorted_rows(
        with_row_number(frame(spark, SCHEMA, rows), ["market"], [desc("value"), "id"])
    )
    assert len(numbered) == len(rows)
    for market, value, row_id, row_number, group_size in numbered:
        group = sorted((-row[1], row[2]) for row in rows if row[0] == market)
        assert (row_number, group_size) == (
            group.index((-value, row_id)) + 1,
            len(group),
        )
