"""Strict parsing of delivered CSV lines.

Spark's CSV reader is too lenient: it accepts `1e3` and `"1,000"` as amounts, drops a third decimal place and skips
only a file's first header. It also does not report which field was invalid. Files are therefore read as text, and each
line is split, validated and cast to its declared schema with built-in expressions.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airtally.sources.catalog import MONEY_TYPE
from airtally.sources.spec import parse_column_types

# Parse outcomes for a line.
VALID = "valid"
SKIPPED = "skipped"
MALFORMED = "malformed"
INCOMPLETE = "incomplete"

# The header may be repeated anywhere in a file.
IS_DATA_LINE = "line_text NOT IN ('', layout.header)"
IS_VALID = f"outcome = '{VALID}'"
IS_REJECTED = f"outcome IN ('{MALFORMED}', '{INCOMPLETE}')"

WRONG_FIELD_COUNT = "field_count"

# Required format for each data type. The subsequent cast rejects overflows and invalid calendar dates.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "INT": "-?[0-9]+",
    "BIGINT": "-?[0-9]+",
    MONEY_TYPE: "-?[0-9]+(?:[.][0-9]{1,2})?",
    "BOOLEAN": "(?i:true|false)",
    "DATE": _DATE_PATTERN,
    "TIMESTAMP_NTZ": _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# Possessive quantifiers let lines of any length match without backtracking or recursion.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'
_SPLIT_FIELDS_SQL = f"""if(
    contains(line_text, '"'), regexp_extract_all(line_text || ',', '({_QUOTED_FIELD_PATTERN}|[^,]*+),'), split(line_text, ',')
)"""


@dataclass(frozen=True)
class FileLayout:
    """The schema of a CSV file, as a DDL string."""

    schema: str

    @property
    def header(self) -> str:
        return ",".join(parse_column_types(self.schema))

    @property
    def as_sql(self) -> str:
        """SQL expression for the `layout` column: a struct of the header line and the field names."""
        return (
            f"struct('{self.header}' AS header, split('{self.header}', ',') AS names)"
        )


def parse_lines(
    lines_df: DataFrame, schema: str, required: str | None = None
) -> DataFrame:
    """Parse `line_text` into typed columns and add the validation result to every row.

    `outcome` is `VALID`, `SKIPPED`, `MALFORMED` or `INCOMPLETE`. For rejected lines, `cause` is `field_count` or the
    header name of the first field that fails type validation or is required but empty, and `rejected_text` holds the
    raw line. Empty fields become null. Quotes are treated as literal text unless they enclose a whole field.

    Args:
        lines_df: Raw lines with their file's `layout`, so that a single pass can parse files whose schemas differ
            only in field names or in missing trailing fields.
        schema: DDL schema of the fields, matched by position.
        required: A field that must be non-null for the line to be loaded.
    """
    types = parse_column_types(schema)
    type_error_cases = " ".join(
        f"WHEN {name} IS NULL AND {name}_text != '' THEN get(names, {i})"
        for i, name in enumerate(types)
    )
    error_sql = f"CASE WHEN size(fields) != size(names) THEN '{WRONG_FIELD_COUNT}' {type_error_cases} END"
    outcome_sql = (
        f"CASE WHEN NOT {IS_DATA_LINE} THEN '{SKIPPED}' WHEN fault IS NOT NULL THEN '{MALFORMED}' "
        f"WHEN {f'{required} IS NULL' if required else 'false'} THEN '{INCOMPLETE}' ELSE '{VALID}' END"
    )
    passthrough_columns = [name for name in lines_df.columns if name != "layout"]
    return (
        lines_df.selectExpr("*", "layout.names", f"{_SPLIT_FIELDS_SQL} AS fields")
        .selectExpr(
            "*",
            *[
                f"{_unquote_sql(f'get(fields, {i})')} AS {name}_text"
                for i, name in enumerate(types)
            ],
        )
        .selectExpr(
            "*",
            *[
                f"{_strict_cast_sql(f'{name}_text', dtype)} AS {name}"
                for name, dtype in types.items()
            ],
        )
        .selectExpr("*", f"{error_sql} AS fault")
        # The generator blocks predicate pushdown. Without it, filters would re-parse the line for each field they use.
        .selectExpr(
            *passthrough_columns,
            f"inline(array(struct({', '.join(types)}, fault, {outcome_sql} AS outcome)))",
        )
        .selectExpr(
            "* EXCEPT (fault)",
            f"if({IS_REJECTED}, coalesce(fault, '{required}'), NULL) AS cause",
            f"if({IS_REJECTED}, line_text, NULL) AS rejected_text",
        )
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines, with their raw text in `line_text`."""
    return parsed_df.filter(IS_REJECTED).withColumn("line_text", col("rejected_text"))


def _unquote_sql(field_sql: str) -> str:
    unquoted_sql = (
        f"replace(substr({field_sql}, 2, length({field_sql}) - 2), '\"\"', '\"')"
    )
    return rf"""if(startswith({field_sql}, '"') AND {field_sql} RLIKE r'\A{_QUOTED_FIELD_PATTERN}\z', {unquoted_sql}, {field_sql})"""


def _strict_cast_sql(column: str, dtype: str) -> str:
    if dtype == "STRING":
        return f"if({column} = '', NULL, {column})"
    return rf"if({column} RLIKE r'\A{_TYPE_PATTERNS[dtype]}\z', try_cast({column} AS {dtype}), NULL)"
