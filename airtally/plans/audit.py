"""Load auditing: one audit row per file, and a summary report for the caller."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from airtally.functions.audit import AuditContext, build_audit_json
from airtally.operators.joins import union_by_name
from airtally.sources.catalog import LOAD_AUDIT
from airtally.sources.delimited import IS_REJECTED, IS_VALID, MALFORMED, SKIPPED
from airtally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FILE_COLUMNS = ("file_name", "load_date")
_LOADED_OUTCOME = "loaded"


@dataclass(frozen=True)
class LoadReport:
    """Names of the files a daily load ingested, and of the expected files that were missing."""

    loaded: tuple[str, ...] = ()
    missing: tuple[str, ...] = ()

    def log_missing(self, directory: str) -> None:
        """Log a warning for each missing file."""
        for file_name in self.missing:
            log.warning(
                "%s is missing from %s: nothing was loaded for it", file_name, directory
            )

    def require_all(self) -> None:
        """Raise FileNotFoundError if any file was missing, so that a scheduler can retry later."""
        if self.missing:
            raise FileNotFoundError(f"not delivered: {', '.join(self.missing)}")


def compute_line_counts(
    parsed_df: DataFrame,
    file_columns: Sequence[str],
    loaded_df: DataFrame | None = None,
    files: DataFrame | None = None,
) -> DataFrame:
    """Count each file's lines by outcome. Skipped lines and data lines sum to the file's total line count.

    Args:
        parsed_df: Parsed lines from the files.
        file_columns: Columns that identify a file, present in all three DataFrames.
        loaded_df: Rows found in the tables after the load. If omitted, `loaded_rows` is null.
        files: Files to include in the result even if they are empty.
    """
    dfs = [parsed_df.select(*file_columns, "outcome")]
    if loaded_df is not None:
        dfs.append(
            loaded_df.selectExpr(*file_columns, f"'{_LOADED_OUTCOME}' AS outcome")
        )
    if files is not None:
        dfs.append(files)
    count_exprs = {
        "skipped_lines": f"count_if(outcome = '{SKIPPED}')",
        "data_lines": f"count_if({IS_VALID} OR {IS_REJECTED})",
        "malformed_lines": f"count_if(outcome = '{MALFORMED}')",
        "rejected_lines": f"count_if({IS_REJECTED})",
        "loaded_rows": (
            "NULL" if loaded_df is None else f"count_if(outcome = '{_LOADED_OUTCOME}')"
        ),
    }
    return (
        union_by_name(dfs)
        .groupBy(*file_columns)
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()])
    )


def append_load_audit(
    target: Warehouse, counts_df: DataFrame, context: AuditContext
) -> None:
    """Append the line counts and audit message for each `file_name` and `load_date`, once per file and run ID."""
    message = build_audit_json(col("file_name"), context)
    audit_columns = {
        "run_id": lit(context.run_id),
        "run_stamp": context.run_stamp(),
        "message": message,
    }
    target.table(LOAD_AUDIT).append_new(counts_df.withColumns(audit_columns))
