"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

Labels are only available per document. During training, each line inherits its document's label and is weighted by its
fraction of the document's length, so a short, clean footer on a low-quality page has little effect on the model.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from airtally.llm.arrays import list_array, list_lengths, struct_array
from airtally.llm.corpus import sanitize_text, with_result_columns
from airtally.llm.crf import ChainCrf
from airtally.llm.labels import collect_labelled_sample
from airtally.llm.line_features import FEATURES, LineFeatures
from airtally.llm.texts import TextBatch, make_text_udf

# Fallback log-odds that a line is good, used when the training sample has no negative examples.
_UNTRAINED_LOG_ODDS = 5.0


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_lines: int = 128,
    penalty: float = 0.1,
) -> ChainCrf:
    """Fit the CRF on a sample of at most `max_documents` documents labelled with `quality` 1 (good) or 0 (bad).

    Sampled documents with more than `max_lines` lines are excluded, which also bounds the total number of lines.
    `penalty` is the regularization strength. If the sample is empty or has no bad documents, the returned model
    classifies every line as good.
    """

    def extract_features(texts: TextBatch) -> pa.Array:
        lines = LineFeatures.of(texts)
        within_limit = lines.counts <= max_lines
        matrix = np.column_stack([lines.lengths, lines.features])[
            within_limit[lines.owners]
        ]
        return list_array(
            matrix.astype(np.float32).ravel(),
            lines.counts * within_limit * matrix.shape[1],
        )

    sample = collect_labelled_sample(
        docs,
        labels,
        make_text_udf(extract_features, "array<float>")("text"),
        max_documents,
    )
    doc_features = sample["features"].combine_chunks()
    n_columns = 1 + len(FEATURES)
    matrix = doc_features.flatten().to_numpy().astype(np.float64).reshape(-1, n_columns)
    lines = LineFeatures(
        list_lengths(doc_features) // n_columns, matrix[:, 0], matrix[:, 1:]
    )
    features = lines.with_neighbours()
    is_good = sample["good"].to_numpy()[lines.owners]
    if is_good.all():
        return ChainCrf(
            np.append(_UNTRAINED_LOG_ODDS, np.zeros(features.shape[1] - 1)), 0.0
        )
    return ChainCrf.fit(features, lines.counts, is_good, lines.shares, penalty)


def score_quality(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Add `line_scores` and `score` to every row without a shuffle, overwriting input columns with the same names.

    `line_scores` holds the probability that each line is good, skipping lines without words. `score` is their mean,
    weighted by line length. Scores depend only on the full text, so ids and duplicate rows have no effect. A null,
    empty or blank text has no lines and scores 0. Empty input returns an empty DataFrame.
    """

    def score_batch(texts: TextBatch) -> pa.Array:
        lines = LineFeatures.of(texts)
        marginals = model.marginals(lines.with_neighbours(), lines.counts)
        doc_scores = np.bincount(
            lines.owners, lines.shares * marginals, len(texts)
        ).astype(np.float64)
        return struct_array(
            score=np.clip(doc_scores, 0, 1),
            line_scores=list_array(marginals, lines.counts),
        )

    score_udf = make_text_udf(
        score_batch, "struct<score: double, line_scores: array<double>>"
    )
    return with_result_columns(
        docs.select(struct("*").alias("row")), score_udf(sanitize_text("row.text"))
    )
