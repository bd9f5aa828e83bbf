"""Queries that run the corpus operators on the full tables in a data directory, using production settings.

Large outputs such as texts and token ids are returned as lengths and digests, so that two runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from airtally.llm.crf import ChainCrf
from airtally.llm.decision_list import DecisionList
from airtally.llm.embedding_dedup import group_similar_embeddings
from airtally.llm.html_extraction import extract_main_text
from airtally.llm.near_dedup import group_near_duplicates
from airtally.llm.packing import pack_documents
from airtally.llm.quality_classifier import fit_quality_classifier, score_quality
from airtally.llm.quality_rules import apply_quality_rules, learn_quality_rules
from airtally.llm.session import read_table
from airtally.llm.substring_dedup import remove_repeated_windows
from airtally.llm.suffix_dedup import remove_earlier_substrings
from airtally.llm.token_files import read_token_files, write_token_files
from airtally.llm.tree_bpe import decode_documents, encode_documents
from airtally.runtime import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
MIN_QUALITY_SCORE = 0.7


def held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set excluded from classifier training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_line_classifier(spark: SparkSession, data_dir: str) -> ChainCrf:
    """Train the line classifier on the labelled documents in `data_dir`, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_quality_classifier(read_table(spark, data_dir, "documents"), labels)


def train_quality_rules(spark: SparkSession, data_dir: str) -> DecisionList:
    """Learn quality rules from the labelled documents in `data_dir`."""
    return learn_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, fixed and learned rule results, and the learned rule that rejects it."""
    evaluated = apply_quality_rules(
        read_table(spark, data_dir, "documents"), train_quality_rules(spark, data_dir)
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's component and its number of same-label neighbours with cosine similarity >= 0.93."""
    groups = group_similar_embeddings(read_table(spark, data_dir, "embeddings"))
    return groups.select("vec_id", "n_links", "component_id", "kept")


def huffman_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as a Huffman-coded token stream, read it back, and return each document's position in it."""
    path = output_dir or new_scratch_path(spark)
    write_token_files(
        read_table(spark, data_dir, "documents"), path, WORD_TOKENIZER, END_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece with its sequence id and offset."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), BYTE_TOKENIZER, END_ID
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def line_crf_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label, and whether it is in the holdout set."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), train_line_classifier(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's removed word count and a digest of the rest."""
    deduplicated = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return removed byte counts and digests of the rest."""
    return remove_earlier_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using Jaccard similarity >= 0.75 on five-word shingles."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def tree_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of the ids and the decoded text."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), BYTE_TOKENIZER)
    return decode_documents(encoded, BYTE_TOKENIZER).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )
