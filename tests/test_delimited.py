"""Test delimited line parsing. All input lines, including the corrupted ones, are synthetic."""

import csv
import io
import random
from decimal import Decimal

from airtally.sources.delimited import FileLayout, parse_lines
from airtally.sources.feeds import SNAPSHOT_LAYOUT, TOPUP_FEED
from tests.support import frame, collect_sorted_rows


def parse(spark, layout, lines, required=None):
    lines_df = frame(spark, "line_text STRING", [(line,) for line in lines])
    return parse_lines(
        lines_df.selectExpr("*", f"{layout.as_sql} AS layout"), layout.schema, required
    )


def test_round_trips_standard_csv_writer_output(spark):
    rng = random.Random(1)
    fields_by_line = {}
    for _ in range(400):
        lengths = rng.choices(range(5), k=rng.randint(2, 4))
        fields = [
            "".join(rng.choices('a,"" \\é\u2028', k=length)) for length in lengths
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
        fields_by_line[buffer.getvalue()] = fields
    layout = FileLayout("x STRING, y STRING, z STRING")
    parsed_rows = collect_sorted_rows(
        parse(spark, layout, fields_by_line), "line_text", "cause", "x", "y", "z"
    )
    assert len(parsed_rows) == len(fields_by_line)
    for line, cause, *fields in parsed_rows:
        assert cause == (None if len(fields_by_line[line]) == 3 else "field_count")
        assert fields == [field or None for field in [*fields_by_line[line], ""][:3]]


def test_preserves_text_and_parses_empty_fields_as_null(spark):
    long_text = 'a "b", ' * 20_000
    lines = [
        '01,007 ,"PLAN ""ORO"", 2",-0.5,TRUE',
        ',,"",,',
        '"2",5"5,"' + long_text.replace('"', '""') + '",3,fAlSe',
    ]
    assert collect_sorted_rows(
        parse(spark, SNAPSHOT_LAYOUT, lines),
        *SNAPSHOT_LAYOUT.header.split(","),
        "outcome",
    ) == [
        (None, None, None, None, None, "valid"),
        (1, "007 ", 'PLAN "ORO", 2', Decimal("-0.50"), True, "valid"),
        (2, '5"5', long_text, Decimal(3), False, "valid"),
    ]


def test_assigns_outcome_and_cause_to_each_line(spark):
    valid_fields = [
        "7",
        "1",
        "555",
        "2024-02-29",
        "9999999999999999.99",
        "2024-03-10 02:30:00",
    ]
    invalid_values = {
        "event_id": ["9223372036854775808", "+7", "7.0", " 7", "-"],
        "lnofbsn_id": ["2147483648", "1e3", "٣"],
        "day_key": ["2023-02-29", "2024-2-9", "2024-02-29T", "0000-01-01"],
        "amount": ["1.234", "1.", ".5", "1e2", '"1,000"', "10000000000000000", "NaN"],
        "event_ts": [
            "2024-03-10",
            "2024-03-10T02:30:00",
            "2024-03-10 24:00:00",
            "2024-03-10 02:30:00.5",
        ],
    }
    columns = TOPUP_FEED.layout.header.split(",")
    expected = {
        ",".join(
            value if name == invalid_column else field
            for name, field in zip(columns, valid_fields)
        ): ("malformed", invalid_column)
        for invalid_column, values in invalid_values.items()
        for value in values
    }
    expected |= {
        ",".join(valid_fields): ("valid", None),
        "": ("skipped", None),
        TOPUP_FEED.layout.header: ("skipped", None),
        TOPUP_FEED.layout.header.upper(): ("malformed", "event_id"),
        " ": ("malformed", "field_count"),
        "x,x,x,x,x": ("malformed", "field_count"),
        ",".join([*valid_fields, ""]): ("malformed", "field_count"),
        ",,,,,": ("incomplete", "event_id"),
        ",,,x,x,": ("malformed", "day_key"),
    }
    parsed_df = parse(spark, TOPUP_FEED.layout, expected, required="event_id")
    parsed_rows = collect_sorted_rows(
        parsed_df, "line_text", "outcome", "cause", "rejected_text"
    )
    assert {
        line: (outcome, cause) for line, outcome, cause, _ in parsed_rows
    } == expected
    assert all(
        rejected_text == (line if cause else None)
        for line, _, cause, rejected_text in parsed_rows
    )
