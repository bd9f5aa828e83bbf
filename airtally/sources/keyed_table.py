"""Merge-on-read upserts on plain Parquet: writes store only changed rows, and reads select the latest row per key."""

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from airtally.functions.keys import prepend_key_hash
from airtally.sources import files
from airtally.sources.spec import TableSpec

TOMBSTONE_COLUMN = "withdrawn"


def week_partition_sql(date_sql: str) -> str:
    """Return a SQL expression for the week index of a date or timestamp, for tables partitioned by week."""
    return f"(unix_date(CAST({date_sql} AS DATE)) + 3) DIV 7"


def collect_partition_ids(df: DataFrame, *expressions: str) -> set[int]:
    """Collect the distinct partition IDs that the SQL `expressions` yield on `df`: at most one per week or hash bucket."""
    return {
        part
        for (part,) in df.selectExpr(f"explode(array({', '.join(expressions)}))")
        .distinct()
        .collect()
    }


def build_changeset(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Build a changeset that deletes the rows of `old_df` from a keyed table and inserts the rows of `new_df`."""
    return old_df.withColumn(TOMBSTONE_COLUMN, lit(True)).unionByName(
        new_df.withColumn(TOMBSTONE_COLUMN, lit(False))
    )


@dataclass(frozen=True)
class KeyedTable:
    """A table with one current row per `spec.key`, partitioned by `spec.part`.

    Each write adds a directory to every partition it changes. It becomes visible only once its commit marker exists,
    so readers never see a partial write. A partition with more than `max_folders` live directories is compacted on its
    own into a full copy. Its older directories are no longer read and can be left to the storage retention policy.
    Partitions that a batch does not touch are neither read nor written.
    """

    spark: SparkSession
    path: str
    spec: TableSpec
    max_folders: int = 16

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return bool(self._completed_writes())

    def read(
        self,
        *,
        before: int | None = None,
        parts: Collection[int] | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        Args:
            before: Read only versions earlier than this one. Lets a retried write see the same table state as its
                first attempt.
            parts: Read only these partitions.
            narrow: A filter or semi join applied before deduplication, so that only relevant rows are shuffled.
                If it keeps a row, it must also keep all newer rows for that key, as predicates on key columns do.
        """
        live_dirs = self._live_folders(before, parts).values()
        df = self._scan(
            [directory for directories in live_dirs for directory in directories]
        )
        if narrow is not None:
            df = narrow(df)
        if any(len(directories) > 1 for directories in live_dirs):
            ordering_sql = f"2 * version + if({TOMBSTONE_COLUMN}, 0, 1)"
            value_columns = [
                name
                for name in (*self.spec.columns, TOMBSTONE_COLUMN)
                if name not in self.spec.key
            ]
            latest_aggs = [
                expr(f"max_by({name}, {ordering_sql}) AS {name}")
                for name in value_columns
            ]
            df = df.groupBy(*prepend_key_hash(*self.spec.key)).agg(*latest_aggs)
        return df.filter(f"NOT {TOMBSTONE_COLUMN}").selectExpr(*self.spec.columns)

    def upsert(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows by key.

        Args:
            changes_df: At most one new row per key. Rows where `withdrawn` is true are tombstones that delete their
                key, unless the same write has a new row for it. Moving a row to another partition requires a
                tombstone for the old partition in the same write.
            version: Version to write; defaults to the next one. The latest write can be retried with the same version.
        """
        latest_version = max(
            (write_version for write_version, _ in self._completed_writes()), default=-1
        )
        if version is None:
            version = latest_version + 1
        if version < latest_version:
            raise ValueError(
                f"cannot write version {version} of {self.path}, which is at version {latest_version}"
            )
        self._write(changes_df, version, "changes")
        if parts_to_compact := [
            part
            for part, dirs in self._live_folders().items()
            if len(dirs) > self.max_folders
        ]:
            self._write(self.read(parts=parts_to_compact), version, "full")

    @property
    def _stored(self) -> TableSpec:
        return replace(
            self.spec,
            schema=f"{self.spec.schema}, version BIGINT, {TOMBSTONE_COLUMN} BOOLEAN",
        )

    def _scan(self, directories: list[str]) -> DataFrame:
        if not directories:
            return self._stored.empty(self.spark)
        return self.spark.read.schema(self._stored.schema).parquet(*directories)

    def _write(self, df: DataFrame, version: int, write_type: str) -> None:
        # Each attempt gets a unique ID, so files left behind by an aborted attempt are never read.
        attempt = len(files.children(self.spark, f"{self.path}/_completed"))
        write_id = f"{version:012d}-{write_type}-{attempt:012d}-{uuid.uuid4().hex[:8]}"
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
        df = self._stored.conform(df.withColumn("version", lit(version)))
        df = df.selectExpr(
            "*", f"{self.spec.part or 0} AS part", f"'{write_id}' AS write"
        )
        if self.spec.part:
            df = df.hint("rebalance", "part")
        df.write.partitionBy("part", "write").mode("append").parquet(self.path)
        files.make_folder(self.spark, f"{self.path}/_completed/{write_id}")

    def _completed_writes(self) -> dict[tuple[int, str], str]:
        """Map each (version, write type) to the ID of its latest committed attempt."""
        write_ids = files.children(self.spark, f"{self.path}/_completed")
        return {
            (int(write_id.split("-")[0]), write_id.split("-")[1]): write_id
            for write_id in write_ids
        }

    def _live_folders(
        self, before: int | None = None, parts: Collection[int] | None = None
    ) -> dict[int, list[str]]:
        """Return each partition's committed directories, from the newest back to its last compaction."""
        commits = self._completed_writes().items()
        write_types = {
            f"write={write_id}": write_type
            for (version, write_type), write_id in commits
            if before is None or version < before
        }
        existing_parts = [
            int(name[5:])
            for name in files.children(self.spark, self.path)
            if name.startswith("part=")
        ]
        live_dirs = {
            part: [] for part in existing_parts if parts is None or part in parts
        }
        for part, directories in live_dirs.items():
            for name in reversed(
                files.children(self.spark, f"{self.path}/part={part}")
            ):
                if name in write_types:
                    directories.append(f"{self.path}/part={part}/{name}")
                    if write_types[name] == "full":
                        break
        return live_dirs
