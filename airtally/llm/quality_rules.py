"""Quality filtering with interpretable rules: two fixed heuristics and a decision list learned from labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from airtally.llm.corpus import sanitize_text, with_result_columns
from airtally.llm.decision_list import DecisionList, learn_decision_list
from airtally.llm.labels import collect_labelled_sample
from airtally.llm.text_statistics import compute_quality_metrics, text_statistics


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> DecisionList:
    """Learn rules that reject low-quality documents (`quality` = 0) from at most `max_documents` labelled documents.

    If there are no usable labels or only one class is present, the decision list is empty and rejects nothing.
    """
    metrics = compute_quality_metrics(text_statistics(col("text")))
    feature_struct = struct(*[column.alias(name) for name, column in metrics.items()])
    sample = collect_labelled_sample(docs, labels, feature_struct, max_documents)
    features = sample["features"].combine_chunks()
    return learn_decision_list(
        {name: features.field(name).to_numpy() for name in metrics},
        ~sample["good"].to_numpy(),
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add the `text_statistics` counts, `base_failed`, `rejected_by` and `kept` to every row without a shuffle.

    `base_failed` is true if a document has fewer than `min_words` words or more than `max_repeat_percent` percent of
    its words are in repeated windows. `rejected_by` is the first matching rule in `rules`, or null. `kept` is true if
    the document passes both checks. These columns overwrite input columns with the same names.

    Each row is evaluated independently on its full text, so ids and duplicate rows have no effect. A null text is
    treated as empty and has no words. Empty input returns an empty DataFrame.
    """
    stats_df = docs.select(
        struct("*").alias("row"), text_statistics(sanitize_text()).alias("counts")
    )
    counts = col("counts")
    base_failed = (counts["n_words"] < min_words) | (
        100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
    )
    matched_rule = rules.first_match(compute_quality_metrics(counts))
    result_columns = [
        base_failed.alias("base_failed"),
        matched_rule.alias("rejected_by"),
        (~base_failed & matched_rule.isNull()).alias("kept"),
    ]
    return with_result_columns(stats_df, struct("counts.*", *result_columns))
