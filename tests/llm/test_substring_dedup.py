import random
from collections import Counter

import numpy as np
import pytest

from airtally.llm import queries
from airtally.llm.arrays import rolling_hashes
from airtally.llm.substring_dedup import remove_repeated_windows
from tests.llm.support import (
    count_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    sha256,
    words,
)


def brute_force(rows, window):
    """Yield the expected (doc_id, word count, removed word count, remaining text) for each row."""
    tokenized_docs = [words(text) for _, text in rows]
    window_counts = Counter(
        tuple(doc_words[i : i + window])
        for doc_words in tokenized_docs
        for i in range(len(doc_words) - window + 1)
    )
    for (doc_id, _), doc_words in zip(rows, tokenized_docs):
        duplicate_starts = [
            i
            for i in range(len(doc_words) - window + 1)
            if window_counts[tuple(doc_words[i : i + window])] > 1
        ]
        removed_indices = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(doc_words), len(removed_indices), " ".join(
            word for i, word in enumerate(doc_words) if i not in removed_indices
        )


def assert_matches_brute_force(spark, rows, window):
    actual = count_rows(
        remove_repeated_windows(create_documents_df(spark, rows), window),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    assert Counter(
        (*row[:3], " ".join(words(row[3]))) for row in actual.elements()
    ) == Counter(brute_force(rows, window))


def test_rolling_hash_matches_polynomial_hash_of_each_window():
    symbols = [3, 2**64 - 1, 0, 77, 2**40]
    base = 1_000_003
    expected = [
        (a * base**2 + b * base + c) % 2**64
        for a, b, c in zip(symbols, symbols[1:], symbols[2:])
    ]
    assert rolling_hashes(np.array(symbols, np.uint64), 3, base).tolist() == expected


def test_merges_overlapping_windows_and_preserves_whitespace(spark):
    rows = [(1, "x  a b c d\ny\tz"), (2, "a b c q b c d")]
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_windows(
            create_documents_df(spark, rows), 3
        ).collect()
    }
    assert (rows_by_id[1].text, rows_by_id[1].removed, rows_by_id[1]["a.b"]) == (
        "x  y\tz",
        [(1, 5)],
        "extra",
    )
    assert (rows_by_id[2].text, rows_by_id[2].removed) == ("q ", [(0, 3), (4, 7)])


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [], [(1, None)]], ids=["odd", "empty", "no text"]
)
def test_handles_edge_case_inputs(spark, rows):
    assert_matches_brute_force(spark, rows, 35)


@pytest.mark.parametrize("window", [1, 7])
def test_handles_texts_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("abcA", k=rng.randrange(60)))) for n in range(200)]
    assert_matches_brute_force(spark, rows, window)


def test_removes_passage_shared_by_many_documents(spark):
    passage = generate_text("common", 40)
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {passage * (n % 3 == 0)} {generate_text(-n - 0.5, 20)}",
        )
        for n in range(900)
    ]
    assert_matches_brute_force(spark, rows, 35)


def test_query_matches_reference_on_sample_data(spark, sample_dir, sample):
    expected = Counter((*row[:3], sha256(row[3])) for row in brute_force(sample, 35))
    assert count_rows(queries.substring_dedup(spark, sample_dir)) == expected
