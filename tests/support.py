"""Helpers for building small test tables from text and for comparing results."""

import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from airtally.sources.spec import parse_column_types

_TYPES = {
    "INT": (pa.int32(), int),
    "BIGINT": (pa.int64(), int),
    "DOUBLE": (pa.float64(), float),
    "DECIMAL(18,2)": (pa.decimal128(18, 2), Decimal),
    "STRING": (pa.string(), str),
    "BOOLEAN": (pa.bool_(), lambda text: text == "true"),
    "DATE": (pa.date32(), date.fromisoformat),
    "TIMESTAMP_NTZ": (pa.timestamp("us"), datetime.fromisoformat),
}


def parse_rows(schema, text):
    """Parse text into tuples, with one row per line, values separated by spaces and `-` for null."""
    parsers = [
        _TYPES[data_type.upper()][1]
        for data_type in parse_column_types(schema).values()
    ]
    return [
        tuple(
            None if token == "-" else parse(token)
            for parse, token in zip(parsers, line.split(), strict=True)
        )
        for line in text.strip().splitlines()
    ]


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples, or from text in the `parse_rows` format."""
    arrow_schema = pa.schema(
        [
            (name, _TYPES[data_type][0])
            for name, data_type in parse_column_types(schema).items()
        ]
    )
    tuples = parse_rows(schema, rows) if isinstance(rows, str) else rows
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in tuples],
        arrow_schema,
    )


def frame(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_input(directory, spec, rows):
    """Write an input table as a single Parquet file."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(spec.schema, rows), f"{directory}/{spec.name}.parquet"
    )


def run_sql(data_dir, statement):
    """Run DuckDB SQL with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(statement))


def collect_sorted_rows(result, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples.

    Float columns come last in the sort key, so rounding errors cannot reorder the rows.
    """
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns or table.column_names)
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def assert_same_rows(actual, expected):
    """Assert that two results have the same column names, types and rows, ignoring order."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    columns = actual.column_names
    for got, wanted in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected, *columns)
    ):
        assert all(
            map(_close, got, wanted)
        ), f"columns {columns}\n    got {got}\n wanted {wanted}"
    assert actual.num_rows == expected.num_rows


def assert_rows(df, expected_text):
    """Assert that a DataFrame contains exactly the rows in `expected_text`."""
    schema = ", ".join(f"{name} {data_type.upper()}" for name, data_type in df.dtypes)
    assert_same_rows(df, make_arrow_table(schema, expected_text))


def _close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def fail(*args, **kwargs):
    """Raise an error to simulate a failing step."""
    raise RuntimeError("made-up failure")
