"""Documents with a key that is safe for grouping and joins, regardless of the input ids and other columns."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    first,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

DOC_KEY_COLUMNS = ["id", "version"]
NULL_ID_SENTINEL = (1 << 63) - 1


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


@dataclass(frozen=True)
class Corpus:
    """Documents with `doc_id` and `text` columns, keyed by `id` and `version`.

    `id` is `doc_id`, with nulls mapped to `NULL_ID_SENTINEL`. `version` distinguishes different texts with the same id.
    `rows` holds every input row, nested in the `row` struct to avoid name collisions with intermediate columns. `texts`
    holds one row per key, with its `text` and its occurrence count in `copies`.
    """

    rows: DataFrame
    texts: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> Self:
        """Build a corpus, profiling `docs` in one pass. Unique ids get a constant version to reduce shuffle size."""
        n_rows, n_ids, n_bytes = docs.agg(
            count("*"),
            count_distinct("doc_id"),
            F.sum(octet_length(col("text").cast("string"))),
        ).first()
        has_unique_ids = n_rows == n_ids
        rows = docs.select(
            coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)).alias("id"),
            (
                lit(0).cast("long") if has_unique_ids else xxhash64(sanitize_text())
            ).alias("version"),
            sanitize_text().alias("text"),
            struct("*").alias("row"),
        )
        if has_unique_ids:
            texts = rows.select(*DOC_KEY_COLUMNS, "text", lit(1).alias("copies"))
        else:
            texts = rows.groupBy(*DOC_KEY_COLUMNS).agg(
                first("text").alias("text"), count("*").alias("copies")
            )
        return cls(rows.drop("text"), texts, n_bytes or 0)


def with_result_columns(df: DataFrame, results: Column) -> DataFrame:
    """Flatten the `row` struct and add the fields of `results`, overwriting input columns with the same name."""
    df = df.select("row", results.alias("results"))
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns |= {
        name: col("results")[name].alias(name)
        for name in df.schema["results"].dataType.names
    }
    return df.select(*columns.values())
