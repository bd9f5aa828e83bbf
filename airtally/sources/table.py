"""A Parquet table with partition-level overwrites, which make job reruns idempotent."""

import posixpath
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from airtally.operators.joins import null_safe_join
from airtally.runtime import materialize
from airtally.sources import files
from airtally.sources.spec import TableSpec

type SliceValue = date | str | int


@dataclass(frozen=True)
class Table:
    """A Parquet table defined by `spec` and stored at `path`.

    A slice is a top-level partition. Only one job at a time may write to a given slice.
    """

    spark: SparkSession
    path: str
    spec: TableSpec

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return files.exists(self.spark, self.path)

    def read(self, *columns: str) -> DataFrame:
        """Read the table, optionally selecting `columns`. A missing table raises an error rather than reading as empty."""
        return (
            self.spark.read.schema(self.spec.schema)
            .parquet(self.path)
            .selectExpr(*(columns or self.spec.columns))
        )

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return self.read() if self.exists() else self.spec.empty(self.spark)

    def read_slices(self, partition_values: Iterable[SliceValue]) -> DataFrame:
        """Read the given top-level partitions without listing the files of the others."""
        partition_names = {
            f"{self.spec.partition_by[0]}={value}" for value in partition_values
        }
        paths = [
            f"{self.path}/{name}"
            for name in files.children(self.spark, self.path)
            if name in partition_names
        ]
        if not paths:
            return self.spec.empty(self.spark)
        reader = self.spark.read.schema(self.spec.schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*self.spec.columns)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the files appended to the table."""
        parent_dir, name = posixpath.split(self.path)
        # The file stream source accepts only directories and globs, so a single-file table is passed as a glob.
        path = (
            f"{parent_dir}/{{{name}}}"
            if files.is_file(self.spark, self.path)
            else self.path
        )
        return self.spark.readStream.schema(self.spec.schema).parquet(path)

    def overwrite(self, df: DataFrame, *, cluster: bool = False) -> None:
        """Overwrite the whole table. See `replace_slices` for `cluster`."""
        self._writer(df, cluster).option("partitionOverwriteMode", "static").mode(
            "overwrite"
        ).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._writer(df).mode("append").parquet(self.path)

    def append_new(self, df: DataFrame) -> None:
        """Append the rows whose key is not already in the table. If there are none, its files are left untouched."""
        if self.exists():
            df = materialize(
                null_safe_join(df, self.read(), self.spec.key, "left_anti")
            )
            if df.isEmpty():
                return
        self.append(df)

    def replace_slice(self, df: DataFrame, partition_value: SliceValue) -> None:
        """Overwrite one top-level partition with `df`."""
        self.replace_slices(
            df.withColumn(self.spec.partition_by[0], lit(partition_value)),
            [partition_value],
        )

    def replace_slices(
        self,
        df: DataFrame,
        partition_values: Iterable[SliceValue],
        *,
        cluster: bool = False,
    ) -> None:
        """Overwrite the given top-level partitions with `df`, leaving all other partitions unchanged.

        Dynamic partition overwrite commits only after every task has succeeded, so a failed write keeps the old rows.
        It skips partitions that have no new rows, so those are truncated afterwards.

        Args:
            df: The new rows, all of which must belong to the given partitions.
            partition_values: The partitions to overwrite, whether or not `df` has rows for them.
            cluster: Rebalance by the partition columns before writing, splitting large partitions. Avoids many small
                files when each task holds a few rows of many partitions.
        """
        if any(
            "=" not in name and name[0] not in "._"
            for name in files.children(self.spark, self.path)
        ):
            raise ValueError(
                f"{self.path} is not stored in slices; adding one would hide its other rows from readers"
            )
        partition_values = list(partition_values)
        old_files = (
            set(self.read_slices(partition_values).inputFiles())
            if self.exists()
            else set()
        )
        self._writer(df, cluster).option("partitionOverwriteMode", "dynamic").mode(
            "overwrite"
        ).parquet(self.path)
        if old_files:
            self._empty_folders_of(
                old_files.intersection(self.read_slices(partition_values).inputFiles())
            )

    def _empty_folders_of(self, file_uris: set[str]) -> None:
        empty_df = self.spec.empty(self.spark).drop(*self.spec.partition_by)
        for partition_dir in {unquote(posixpath.dirname(uri)) for uri in file_uris}:
            empty_df.write.mode("overwrite").parquet(partition_dir)

    def _writer(self, df: DataFrame, cluster: bool = False) -> DataFrameWriter:
        df = self.spec.conform(df)
        if cluster:
            df = df.hint("rebalance", *self.spec.partition_by)
        return df.write.partitionBy(*self.spec.partition_by)
