"""Collect size-limited training samples of labelled documents."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, expr, struct, xxhash64

from airtally.llm.corpus import sanitize_text


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, features: Column, max_documents: int
) -> pa.Table:
    """Collect `good` and `features` (an expression over `text`) for at most `max_documents` labelled documents.

    `labels` has the columns `doc_id` and `quality` (1 for good, 0 for bad). Other values and null ids are ignored.
    Multiple labels for a document are resolved by majority vote, and ties are dropped. Documents are sampled by a hash
    of their id, so the rows and their order are deterministic. Labels are sampled first to bound the broadcast size.
    """
    sample_key = xxhash64("doc_id")
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("share"))
        .filter("share != 0.5")
        .orderBy(sample_key, "doc_id")
        .limit(max_documents)
    )
    labelled_docs = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = labelled_docs.select(
        struct(sample_key, xxhash64("text")).alias("draw"),
        expr("share > 0.5 AS good"),
        features.alias("features"),
    )
    return (
        examples.dropDuplicates(["draw"])
        .orderBy("draw")
        .limit(max_documents)
        .drop("draw")
        .toArrow()
    )
