"""Access to the tables in a warehouse directory."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from airtally.scopes import BY_MARKET, MARKET_COLUMN, Scope
from airtally.sources import files
from airtally.sources.keyed_table import KeyedTable
from airtally.sources.spec import TableSpec
from airtally.sources.table import Table


@dataclass(frozen=True)
class Warehouse:
    """The tables stored under `root`.

    A job's source and target warehouses can be the same, since the daily loads write the layout that the weekly jobs
    read. Ingested tables are stored directly under the root, and each scope's derived tables in a subdirectory.
    """

    spark: SparkSession
    root: str
    scope: Scope = BY_MARKET

    def for_scope(self, scope: Scope) -> Self:
        """Return a warehouse rooted at the subdirectory of `scope`. Single-market tables have no market column."""
        return replace(self, root=self.folder(scope.name), scope=scope)

    def is_at(self, other: Self) -> bool:
        """Return whether both warehouse roots resolve to the same fully qualified path."""
        return files.qualify_path(self.spark, self.root) == files.qualify_path(
            self.spark, other.root
        )

    def folder(self, name: str) -> str:
        """Return the path of `name` under the warehouse root."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, spec: TableSpec) -> Table:
        """Return the `Table` for `spec`, which is written in full or by partition."""
        return Table(
            self.spark, self.folder(f"{spec.name}.parquet"), self._scoped(spec)
        )

    def keyed_table(self, spec: TableSpec) -> KeyedTable:
        """Return the `KeyedTable` for `spec`, which is written with upserts."""
        return KeyedTable(
            self.spark, self.folder(f"{spec.name}.versions"), self._scoped(spec)
        )

    def read(self, spec: TableSpec, *columns: str) -> DataFrame:
        """Read a table, optionally selecting `columns`."""
        return self.table(spec).read(*columns)

    def _scoped(self, spec: TableSpec) -> TableSpec:
        return spec if MARKET_COLUMN in self.scope.keys else spec.without(MARKET_COLUMN)
