from datetime import date

import pytest

from airtally.cli import build_parser, main
from airtally.periods import Period
from airtally.sources import catalog
from tests.support import assert_rows, write_input


def test_options_match_query_parameters():
    parse = build_parser().parse_args
    weekly_args = parse(["weekly_job", "--data-dir", "in", "--output-dir", "out"])
    assert (weekly_args.run_date, weekly_args.cutoff) == (date.today(), None)
    rhythm_args = parse(
        ["recharge_rhythm", "--data-dir", "in", "--observed", "2025-01-01..2025-03-31"]
    )
    assert rhythm_args.observed == Period(date(2025, 1, 1), date(2025, 3, 31))


def test_example_dates_are_not_used_as_defaults(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["weekend_payers", "--data-dir", "in"])
    assert "--cutoff" in capsys.readouterr().err


def test_job_writes_table_and_saves_result(spark, source, target, tmp_path):
    write_input(source.root, catalog.SNAPSHOTS, "1 A - - true 2025-01-03")
    path_args = [
        "--data-dir",
        source.root,
        "--output-dir",
        target.root,
        "--save",
        str(tmp_path / "result"),
    ]
    assert main(["active_population", "--cutoff", "2025-01-05", *path_args]) == 0
    assert_rows(spark.read.parquet(str(tmp_path / "result")), "A 2025-01-05")
    assert_rows(
        spark.read.parquet(f"{target.root}/single_market/population.parquet"),
        "A 2025-01-05",
    )


def test_load_records_run_metadata_and_enforces_require_files(spark, target, tmp_path):
    command = [
        "daily_snapshot_job",
        "--data-dir",
        target.root,
        "--output-dir",
        target.root,
        "--inbox",
        str(tmp_path),
    ]
    command += ["--run-date", "2025-01-05", "--require-files"]
    command += ["--run-id", "nightly-7", "--run-time", "2025-01-05T03:00"]
    assert main(command) == 1
    (tmp_path / "prepaid_20250103.csv").write_text("1,A,MASS,1,true\n")
    assert main(command) == 0
    assert_rows(
        target.read(catalog.LOAD_AUDIT, "run_id", "run_stamp"),
        "nightly-7 05-Jan-2025-03:00:00",
    )
