import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from airtally.llm import queries
from airtally.llm.crf import ChainCrf, make_marginal_loss
from airtally.llm.line_features import LineFeatures
from airtally.llm.quality_classifier import fit_quality_classifier, score_quality
from airtally.llm.session import read_table
from airtally.llm.texts import TextBatch
from tests.llm.support import create_documents_df, make_edge_case_rows, words


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 6, 2])
    features = rng.normal(size=(lengths.sum(), 4))
    model = ChainCrf(rng.normal(size=4), 1.3)
    expected = []
    for emissions in np.split(features @ model.weights, lengths.cumsum()[:-1]):
        label_sequences = np.array(list(product([0, 1], repeat=len(emissions))))
        n_self_transitions = (label_sequences[:, 1:] == label_sequences[:, :-1]).sum(
            axis=1
        )
        weights = np.exp(
            label_sequences @ emissions + model.coupling * n_self_transitions
        )
        expected += list(weights @ label_sequences / weights.sum())
    assert model.marginals(features, lengths) == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    lengths = np.array([4, 1, 0, 7])
    loss = make_marginal_loss(
        rng.normal(size=(12, 3)), lengths, rng.random(12) < 0.5, rng.random(12), 0.1
    )
    params = rng.normal(size=4)
    numerical_gradient = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    assert loss(params)[1] == pytest.approx(numerical_gradient, rel=1e-5)


def test_neighbour_features_do_not_cross_document_boundaries():
    texts = ["First line.\n\nSECOND # LINE", None, "alone alone", "alone\nalone"]
    batch_features = LineFeatures.of(TextBatch.of(pa.array(texts))).with_neighbours()
    per_doc_features = [
        LineFeatures.of(TextBatch.of(pa.array([text], pa.string()))).with_neighbours()
        for text in texts
    ]
    assert np.array_equal(batch_features, np.vstack(per_doc_features))


def test_lines_are_scored_individually_and_weighted_by_length(spark, sample_dir):
    labelled_df = read_table(spark, sample_dir, "documents").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    high_quality_rows = labelled_df.filter("quality = 1").orderBy("doc_id").head(20)
    clean_lines = [
        line
        for row in high_quality_rows
        for line in row.text.split("\n")
        if len(line) > 200
    ][:5]
    noisy_lines = ["### ".join(words(line.upper())) for line in clean_lines]
    model = queries.train_line_classifier(spark, sample_dir)

    scored_row = score_quality(
        create_documents_df(spark, [(1, "\n".join(clean_lines + noisy_lines))]), model
    ).first()

    assert (
        min(scored_row.line_scores[:3]) > 0.7 and max(scored_row.line_scores[-3:]) < 0.3
    )
    lengths = [len("".join(words(line))) for line in clean_lines + noisy_lines]
    assert scored_row.score == pytest.approx(
        np.average(scored_row.line_scores, weights=lengths)
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (7, 1), (7, 1), (9, 0), (10, 1), (None, 0), (6, None)]]
)
def test_handles_edge_case_inputs(spark, rows, labels):
    docs_df = create_documents_df(spark, rows)
    model = fit_quality_classifier(
        docs_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    scored_rows = score_quality(docs_df, model).collect()
    assert Counter((row.doc_id, row.text) for row in scored_rows) == Counter(rows)
    assert all(
        (
            0 < row.score <= 1
            if words(row.text)
            else (row.score, row.line_scores) == (0, [])
        )
        for row in scored_rows
    )
    assert all(row.score > 0.7 for row in scored_rows if row.doc_id == 7)


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped_quality = when(queries.held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_quality
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    original_model, flipped_model = (
        queries.train_line_classifier(spark, data_dir)
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert np.array_equal(original_model.weights, flipped_model.weights)


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    rows = (
        queries.line_crf_quality(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.95
    )
