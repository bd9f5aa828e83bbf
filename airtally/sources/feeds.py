"""Files delivered by the billing system: a dated subscriber snapshot and three event feeds with fixed file names."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_extract

from airtally.functions.dates import parse_day_key
from airtally.sources import catalog
from airtally.sources.delimited import FileLayout, parse_lines
from airtally.sources.spec import TableSpec

SNAPSHOT_FILE_PATTERN = r"prepaid_([0-9]{8})\.csv"
SNAPSHOT_LAYOUT = FileLayout(catalog.SNAPSHOTS.without("snapshot_date").schema)


@dataclass(frozen=True)
class Feed:
    """An event feed, its target table and that table's monetary column."""

    name: str
    table: TableSpec
    measure: str = "amount"

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def layout(self) -> FileLayout:
        return FileLayout(self.table.without("load_date").schema)

    def to_common(self, df: DataFrame) -> DataFrame:
        """Convert this feed's rows to the common feed schema, which includes `feed`, `amount` and `reason`."""
        df = df.withColumnRenamed(self.measure, "amount").withColumn(
            "feed", lit(self.name)
        )
        return (
            df
            if "reason" in self.table.columns
            else df.selectExpr("*", "CAST(NULL AS STRING) AS reason")
        )

    def from_common(self, df: DataFrame) -> DataFrame:
        """Filter common-schema rows to this feed and rename `amount` back to the feed's measure column."""
        return df.filter(f"feed = '{self.name}'").withColumnRenamed(
            "amount", self.measure
        )


TOPUP_FEED = Feed("topup", catalog.TOPUPS)
ADJUSTMENT_FEED = Feed("adjustment", catalog.ADJUSTMENTS)
LOW_BALANCE_FEED = Feed("low_balance", catalog.LOW_BALANCE, measure="balance")
FEEDS = (TOPUP_FEED, ADJUSTMENT_FEED, LOW_BALANCE_FEED)

_COMMON_FIELDS_DDL = catalog.FEED_EVENTS.without("feed").without("load_date").schema


def snapshot_file_name(snapshot_date: date) -> str:
    """Return the snapshot file name for `snapshot_date`."""
    return f"prepaid_{snapshot_date:%Y%m%d}.csv"


def snapshot_date(file_name: Column | str) -> Column:
    """Extract the date from a snapshot file name. Return null for invalid names, e.g. partial uploads or bad dates."""
    return parse_day_key(regexp_extract(file_name, rf"\A{SNAPSHOT_FILE_PATTERN}\z", 1))


def with_snapshot_date(lines_df: DataFrame) -> DataFrame:
    """Add `snapshot_date`, parsed from `file_name`, and drop lines from files with invalid names."""
    return lines_df.withColumn("snapshot_date", snapshot_date("file_name")).filter(
        "snapshot_date IS NOT NULL"
    )


def parse_snapshot_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines of snapshot files."""
    return parse_lines(
        lines_df.selectExpr("*", f"{SNAPSHOT_LAYOUT.as_sql} AS layout"),
        SNAPSHOT_LAYOUT.schema,
    )


def with_feed_layout(lines_df: DataFrame) -> DataFrame:
    """Add `feed` and `layout` columns based on `file_name`, and drop lines from unrecognized files."""
    layout_cases = " ".join(
        f"WHEN '{feed.file_name}' THEN {feed.layout.as_sql}" for feed in FEEDS
    )
    return lines_df.filter(
        col("file_name").isin([feed.file_name for feed in FEEDS])
    ).selectExpr(
        "*",
        "substring_index(file_name, '.', 1) AS feed",
        f"CASE file_name {layout_cases} END AS layout",
    )


def parse_feed_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines of the three event files into the common feed schema."""
    return parse_lines(
        with_feed_layout(lines_df), _COMMON_FIELDS_DDL, required="event_id"
    )
