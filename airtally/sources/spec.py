"""Table specifications: schema, partitioning and key columns."""

import re
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

_COLUMN_SEPARATOR_PATTERN = re.compile(r",(?![^()]*\))")


def parse_column_types(schema: str) -> dict[str, str]:
    """Map the column names of a flat DDL schema to their types, in order."""
    return dict(
        column.strip().split(maxsplit=1)
        for column in _COLUMN_SEPARATOR_PATTERN.split(schema)
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's declared schema and layout. Both reads and writes use it, so schemas are never inferred.

    Attributes:
        name: Table name. The table is stored at `<name>.parquet` in its warehouse.
        schema: DDL schema, in the column order returned to readers.
        partition_by: Partition columns. A top-level partition (a "slice") is the unit of overwrite.
        key: Unique key columns, for tables that use upserts or deduplicate on append.
        part: For upsert tables, an integer SQL expression that assigns each row to a partition.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    part: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return parse_column_types(self.schema)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def only(self, *columns: str) -> Self:
        """Return a copy of the spec restricted to `columns`."""
        return replace(
            self,
            schema=", ".join(
                f"{name} {dtype}"
                for name, dtype in self.types.items()
                if name in columns
            ),
            partition_by=tuple(name for name in self.partition_by if name in columns),
            key=tuple(name for name in self.key if name in columns),
        )

    def without(self, column: str) -> Self:
        """Return a copy of the spec without `column`."""
        return self.only(*[name for name in self.columns if name != column])

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from `df` by name, in schema order, and cast them to their declared types."""
        return df.selectExpr(
            *[
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            ]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        null_columns = [
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.types.items()
        ]
        return spark.range(0).selectExpr(*null_columns).limit(0)
