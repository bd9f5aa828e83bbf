from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from airtally.llm import queries
from airtally.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from airtally.llm.labels import collect_labelled_sample
from airtally.llm.quality_rules import apply_quality_rules, learn_quality_rules
from airtally.llm.session import read_table
from tests.llm.support import (
    count_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(doc_id, text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(doc_words[i : i + 5]) for i in range(len(doc_words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(doc_words) < 10 or 100 * n_repeat_words > 20 * len(doc_words)
    return (
        doc_id,
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_recovers_ground_truth_rules_despite_label_noise():
    rng = np.random.default_rng(1)
    features = {name: rng.random(4000) for name in "xyzw"}
    true_labels = (features["x"] > 0.9) | (
        (features["y"] <= 0.3) & (features["z"] > 0.6)
    )
    rules = learn_decision_list(features, true_labels ^ (rng.random(4000) < 0.04)).rules
    features_per_rule = [
        sorted({condition.measure for condition in rule.conditions}) for rule in rules
    ]
    assert sorted(features_per_rule) == [["x"], ["y", "z"]]
    assert (
        np.any([rule.holds(features) for rule in rules], axis=0) == true_labels
    ).mean() > 0.99


@pytest.mark.parametrize("bad_share", [0, 0.1, 1])
def test_learns_no_rules_when_labels_are_independent_of_features(bad_share):
    rng = np.random.default_rng(2)
    features = {"x": rng.random(3000), "y": rng.random(3000), "tied": np.ones(3000)}
    assert learn_decision_list(features, rng.random(3000) < bad_share) == DecisionList()


def test_first_matching_rule_is_reported_as_rejection_reason(spark):
    uppercase_rule = Rule(
        (Condition("upper_case_share", True, 0.5), Condition("n_words", False, 100.0))
    )
    rules = DecisionList(
        (uppercase_rule, Rule((Condition("symbols_per_word", True, 0.2),)))
    )
    texts = [
        generate_text(1, 50),
        generate_text(2, 50).upper() + "#" * 20,
        generate_text(3, 50) + "#" * 20,
        generate_text(4, 200).upper(),
        "too short",
    ]
    result_df = apply_quality_rules(
        create_documents_df(spark, list(enumerate(texts))), rules
    )
    assert sorted(count_rows(result_df, "doc_id", "kept", "rejected_by")) == [
        (0, True, None),
        (1, False, "upper_case_share > 0.5 AND n_words <= 100.0"),
        (2, False, "symbols_per_word > 0.2"),
        (3, True, None),
        (4, False, None),
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [*make_edge_case_rows(), (11, "a <b>\n\n \n \na <b>\na <b> \na <b>\r\na <b>")],
        [],
    ],
)
def test_handles_edge_case_inputs(spark, rows):
    docs_df = create_documents_df(spark, rows)
    label_rows = [(1, 0), (7, 1), (7, 1), (8, 0), (8, 1), (None, 0), (6, None)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    result_df = apply_quality_rules(docs_df, learn_quality_rules(docs_df, labels_df))
    expected = [compute_expected_metrics(*row) for row in rows]
    assert count_rows(result_df, *BASE_COLUMNS, "kept") == Counter(
        (*row, not row[-1]) for row in expected
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(n % 50, f"text {n}") for n in range(200)] * 2
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(50)], "doc_id long, quality int"
    )
    first, second = (
        collect_labelled_sample(
            create_documents_df(spark, rows, n), labels_df, col("text"), 10
        )
        for n in (1, 5)
    )
    assert first == second
    assert len(set(first["features"].to_pylist())) == first.num_rows == 10


def test_query_matches_reference_on_sample_data(spark, sample_dir, sample):
    assert count_rows(
        queries.quality_rules(spark, sample_dir), *BASE_COLUMNS
    ) == Counter(compute_expected_metrics(*row) for row in sample)


def test_learned_rules_outperform_base_rules_on_held_out_labels(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    result_df = apply_quality_rules(
        docs_df, learn_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out_df = result_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    accuracy_exprs = [
        f"avg(int(int({prediction}) = quality))"
        for prediction in ("kept", "NOT base_failed")
    ]
    learned_accuracy, base_accuracy = held_out_df.selectExpr(*accuracy_exprs).first()
    assert learned_accuracy > max(0.95, base_accuracy + 0.04)
