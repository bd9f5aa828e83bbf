import random
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from airtally.sources.keyed_table import build_changeset
from airtally.sources.spec import TableSpec
from tests.support import assert_rows, frame, collect_sorted_rows

PARTITIONED_SPEC = TableSpec(
    "sliced", "day DATE, market INT, n BIGINT", ("day", "market")
)
KEYED_SPEC = TableSpec("keyed", "market INT, n BIGINT", key=("market",))
FIRST, SECOND, THIRD = (date(2024, 4, day) for day in (1, 2, 3))


def inject_failure(df):
    return df.selectExpr(
        "* EXCEPT (n)", "if(rand() < 2, raise_error('made-up failure'), n) AS n"
    )


@pytest.fixture
def table(spark, target):
    table = target.table(PARTITIONED_SPEC)
    table.overwrite(
        frame(
            spark,
            PARTITIONED_SPEC.schema,
            "2024-04-01 1 10\n2024-04-01 - 11\n2024-04-02 1 20",
        )
    )
    return table


def test_partition_overwrite_clears_subpartitions_and_preserves_other_partitions(
    spark, table
):
    other_files = table.read_slices([SECOND]).inputFiles()
    table.replace_slice(frame(spark, "market INT, n BIGINT", "2 12"), FIRST)
    assert_rows(table.read(), "2024-04-01 2 12\n2024-04-02 1 20")
    assert table.read_slices([SECOND]).inputFiles() == other_files


def test_partition_overwrite_clears_partitions_without_new_rows(spark, table):
    table.replace_slices(
        frame(spark, PARTITIONED_SPEC.schema, "2024-04-03 1 30"), [FIRST, THIRD]
    )
    assert_rows(table.read(), "2024-04-02 1 20\n2024-04-03 1 30")
    table.replace_slices(PARTITIONED_SPEC.empty(spark), [SECOND, THIRD])
    assert table.read().isEmpty()


def test_failed_partition_overwrite_preserves_existing_rows(spark, table):
    rows_before = collect_sorted_rows(table.read())
    with pytest.raises(Exception, match="made-up failure"):
        table.replace_slice(
            inject_failure(frame(spark, "market INT, n BIGINT", "1 12")), FIRST
        )
    assert collect_sorted_rows(table.read()) == rows_before


def test_partition_overwrite_rejects_unpartitioned_table(spark, target):
    table = target.table(PARTITIONED_SPEC)
    df = frame(spark, PARTITIONED_SPEC.schema, "2024-04-01 1 10")
    df.write.parquet(table.path)
    with pytest.raises(ValueError, match="not stored in slices"):
        table.replace_slice(df, SECOND)
    assert_rows(table.read(), "2024-04-01 1 10")


def test_read_raises_on_missing_table(target):
    table = target.table(PARTITIONED_SPEC)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        table.read()
    assert table.read_or_empty().isEmpty()
    assert table.read_slices([FIRST]).dtypes == [
        ("day", "date"),
        ("market", "int"),
        ("n", "bigint"),
    ]


def test_append_new_skips_existing_keys(spark, target):
    table = target.table(KEYED_SPEC)
    table.append_new(frame(spark, KEYED_SPEC.schema, "1 10\n- 20"))
    table.append_new(frame(spark, KEYED_SPEC.schema, "1 11\n- 21\n2 30"))
    assert_rows(table.read(), "1 10\n- 20\n2 30")


@pytest.mark.parametrize(("part", "parts"), [(None, 1), ("zeroifnull(market) % 3", 3)])
def test_keyed_table_matches_dict_semantics_across_compactions(
    spark, target, part, parts
):
    table = replace(target.keyed_table(replace(KEYED_SPEC, part=part)), max_folders=3)
    rng, expected, keys = random.Random(3), {}, [None, *range(6)]
    for version in range(8):
        old_rows, new_rows = (
            [(key, version) for key in rng.sample(keys, count)] for count in (2, 3)
        )
        previous_state = dict(expected)
        expected = {
            key: n for key, n in expected.items() if key not in dict(old_rows)
        } | dict(new_rows)
        table.upsert(
            build_changeset(
                frame(spark, KEYED_SPEC.schema, old_rows),
                frame(spark, KEYED_SPEC.schema, new_rows),
            )
        )
        assert sorted(collect_sorted_rows(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
        assert dict(collect_sorted_rows(table.read(before=version))) == previous_state
    assert (
        len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) <= 3 * parts
    )


def test_compaction_does_not_rewrite_other_partitions(spark, target):
    table = replace(
        target.keyed_table(replace(KEYED_SPEC, part="market")), max_folders=2
    )
    table.upsert(frame(spark, KEYED_SPEC.schema, "1 10\n2 20"))
    unaffected_files = table.read(parts=[1]).inputFiles()
    for n in range(21, 24):
        table.upsert(frame(spark, KEYED_SPEC.schema, f"2 {n}"))
    assert table.read(parts=[1]).inputFiles() == unaffected_files
    assert_rows(table.read(parts=[2, 3]), "2 23")


def test_failed_upsert_is_not_visible_and_can_be_retried(spark, target):
    table = target.keyed_table(KEYED_SPEC)
    table.upsert(frame(spark, KEYED_SPEC.schema, "1 10\n- 20"))
    changes_df = frame(spark, KEYED_SPEC.schema, "- 21")
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(inject_failure(changes_df))
    assert_rows(table.read(), "1 10\n- 20")
    table.upsert(changes_df)
    assert_rows(table.read(), "1 10\n- 21")
    assert_rows(table.read(narrow=lambda df: df.filter("market IS NULL")), "- 21")


def test_upsert_rejects_stale_version_after_checkpoint_loss(spark, target):
    table = target.keyed_table(KEYED_SPEC)
    df = frame(spark, KEYED_SPEC.schema, "1 10")
    table.upsert(df, version=3)
    with pytest.raises(ValueError, match="is at version 3"):
        table.upsert(df, version=0)
