"""Pipeline from raw documents to packed training sequences: two quality filters, two deduplication stages and packing.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except the
last preserve their input columns. The filters are trained on the labelled documents in `sf_dir` rather than on `docs`,
because an already filtered corpus has few negative examples left.

The filters drop null and empty texts, and the near-duplicate stage keeps one row from each set of duplicates. Null IDs
and extra columns of any name pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from airtally.llm import queries
from airtally.llm.near_dedup import drop_near_duplicates
from airtally.llm.packing import pack_documents
from airtally.llm.quality_classifier import score_quality
from airtally.llm.quality_rules import apply_quality_rules
from airtally.llm.session import configure_session, read_table
from airtally.llm.substring_dedup import remove_repeated_windows
from airtally.runtime import new_scratch_path


def _nest_source_rows(docs: DataFrame) -> DataFrame:
    """Select the ID and text, and nest the full row in a struct so operator output cannot overwrite its columns."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose line-classifier quality score meets the minimum threshold."""
    scored_df = score_quality(
        _nest_source_rows(docs), queries.train_line_classifier(spark, sf_dir)
    )
    return scored_df.filter(col("score") >= queries.MIN_QUALITY_SCORE).select(
        "document.*"
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all fixed and learned quality rules."""
    return (
        apply_quality_rules(
            _nest_source_rows(docs), queries.train_quality_rules(spark, sf_dir)
        )
        .filter("kept")
        .select("document.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    configure_session(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 35 or more words, update `n_chars`, and drop documents that lose all their words."""
    configure_session(spark)
    nested_df = _nest_source_rows(docs).withColumn(
        "document", col("document").dropFields("text")
    )
    deduplicated_df = remove_repeated_windows(nested_df).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return deduplicated_df.select(
        *[
            updated_columns.get(name, col("document")[name]).alias(name)
            for name in docs.columns
        ]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2048-token sequences, returning each segment's token IDs with a checksum."""
    configure_session(spark)
    return pack_documents(docs, queries.BYTE_TOKENIZER, queries.END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output under the new directory `output_dir`."""
    output_root = output_dir or new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
