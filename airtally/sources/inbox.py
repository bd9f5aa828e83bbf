"""Discovery and reading of delivered files.

A delivered file is either a single CSV file or a directory of part files with the same name, as written by parallel
exporters. Both can be read in parallel because records never span lines. LF is the only line terminator; a CR is
stripped when it directly precedes one and is treated as data anywhere else.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_extract, to_date

from airtally.functions.dates import DAY_KEY_FORMAT
from airtally.operators.joins import union_by_name
from airtally.sources import files
from airtally.sources.catalog import FEED_LINES
from airtally.sources.feeds import FEEDS, SNAPSHOT_FILE_PATTERN, Feed

_DELIVERY_FOLDER_PATTERN = r"load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})"


class FeedFile(NamedTuple):
    """The file delivered for one feed on one load date."""

    feed: Feed
    load_date: date
    path: str


def find_snapshot_files(spark: SparkSession, inbox: str) -> dict[date, str]:
    """Return the snapshot file paths in `inbox`, keyed by date. Files with invalid names are ignored."""
    return _list_dated_paths(spark, inbox, SNAPSHOT_FILE_PATTERN)


def scan_dated_files(spark: SparkSession, paths: Mapping[date, str]) -> DataFrame:
    """Read the files returned by `find_snapshot_files` into `snapshot_date` and `line_text` columns."""
    day_key = regexp_extract(
        "_metadata.file_path", rf"/{SNAPSHOT_FILE_PATTERN}(?:/[^/]+)?\z", 1
    )
    date_col = lit(min(paths)) if len(paths) == 1 else to_date(day_key, DAY_KEY_FORMAT)
    return spark.read.text(list(paths.values()), lineSep="\n").select(
        date_col.alias("snapshot_date"), _line_text_column()
    )


def delivery_folder(inbox: str, load_date: date) -> str:
    """Return the landing directory for the feed files of `load_date` in a multi-day inbox."""
    return f"{inbox}/load_date={load_date}"


def find_delivery(
    spark: SparkSession, directory: str, load_date: date, feeds: Iterable[Feed] = FEEDS
) -> list[FeedFile]:
    """List the feed files directly under `directory`, treating them as the delivery for `load_date`."""
    file_names = files.children(spark, directory)
    return [
        FeedFile(feed, load_date, f"{directory}/{feed.file_name}")
        for feed in feeds
        if feed.file_name in file_names
    ]


def find_backlog(spark: SparkSession, inbox: str) -> list[FeedFile]:
    """List the feed files in every `delivery_folder` of `inbox`, oldest first."""
    delivery_dirs = _list_dated_paths(spark, inbox, _DELIVERY_FOLDER_PATTERN)
    return [
        file
        for load_date, directory in delivery_dirs.items()
        for file in find_delivery(spark, directory, load_date)
    ]


def scan_feed_files(spark: SparkSession, feed_files: Sequence[FeedFile]) -> DataFrame:
    """Read a delivery or backlog into `load_date`, `file_name` and `line_text` columns.

    Each feed is scanned separately and takes its dates from the directory names, which avoids parsing paths per row.
    """
    lines_spec = FEED_LINES.without("line_id")
    dfs = [lines_spec.empty(spark)]
    for feed in FEEDS:
        if matches := [file for file in feed_files if file.feed == feed]:
            reader = spark.read.option("lineSep", "\n")
            if len(matches) == 1:
                raw_df = reader.text(matches[0].path).withColumn(
                    "load_date", lit(matches[0].load_date)
                )
            else:
                raw_df = reader.option(
                    "basePath", matches[0].path.rsplit("/", 2)[0]
                ).text([file.path for file in matches])
            lines_df = raw_df.select(
                "load_date", lit(feed.file_name).alias("file_name"), _line_text_column()
            )
            dfs.append(lines_spec.conform(lines_df))
    return union_by_name(dfs)


def stream_deliveries(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the feed files in every `delivery_folder` of `inbox`, using the `FEED_LINES` schema.

    Files must be complete when they land. `line_id` is the start offset of the file block that a line was read from;
    line order is preserved within a block.
    """
    path_pattern = f"/{_DELIVERY_FOLDER_PATTERN}/([^/]+)"
    lines_df = spark.readStream.text(
        inbox, lineSep="\n", recursiveFileLookup=True
    ).select(
        col("_metadata.file_block_start").alias("line_id"),
        regexp_extract("_metadata.file_path", path_pattern, 1)
        .try_cast("date")
        .alias("load_date"),
        regexp_extract("_metadata.file_path", path_pattern, 2).alias("file_name"),
        _line_text_column(),
    )
    return lines_df.filter("load_date IS NOT NULL")


def restore_snapshot_files(lines_df: DataFrame, inbox: str) -> None:
    """Restore archived snapshot lines as loadable files in `inbox`, which must not exist yet."""
    lines_df.select("file_name", "line_text").write.partitionBy("file_name").text(inbox)
    _strip_partition_prefixes(lines_df.sparkSession, inbox)


def restore_deliveries(lines_df: DataFrame, inbox: str) -> None:
    """Restore archived feed lines as loadable daily deliveries in `inbox`, which must not exist yet."""
    lines_df.select("load_date", "file_name", "line_text").write.partitionBy(
        "load_date", "file_name"
    ).text(inbox)
    for directory in _list_dated_paths(
        lines_df.sparkSession, inbox, _DELIVERY_FOLDER_PATTERN
    ).values():
        _strip_partition_prefixes(lines_df.sparkSession, directory)


def _line_text_column() -> Column:
    return expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
    )


def _strip_partition_prefixes(spark: SparkSession, directory: str) -> None:
    """Rename `file_name=x` partition directories to `x`, provided that `x` is an ordinary file name."""
    for name in files.children(spark, directory):
        if match := re.fullmatch(r"file_name=([^\W_][\w.-]*)", name):
            files.rename(spark, f"{directory}/{name}", f"{directory}/{match[1]}")


def _list_dated_paths(
    spark: SparkSession, directory: str, pattern: str
) -> dict[date, str]:
    """Map dates to the paths in `directory` whose name fully matches `pattern` with a valid date as its first group."""
    paths = {}
    for child in files.children(spark, directory):
        if match := re.fullmatch(pattern, child):
            with suppress(ValueError):
                paths[date.fromisoformat(match[1])] = f"{directory}/{child}"
    return paths
