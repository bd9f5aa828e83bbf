import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from airtally.llm import minhash, near_dedup, queries
from airtally.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from airtally.llm.texts import TextBatch
from tests.llm.support import (
    count_rows,
    find_connected_components,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def get_shingles(text, width):
    lowercase_words = [word.encode().lower() for word in words(text)]
    return {
        tuple(lowercase_words[i : i + width])
        for i in range(max(len(lowercase_words) - width + 1, 1))
    } - {()}


def brute_force_dedup(rows, width=5, compared=lambda a, b: True):
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(rows)), 2)
        if compared(a, b)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    results = Counter()
    for (doc_id, _), shingles, component in zip(
        rows, shingle_sets, find_connected_components(len(rows), edges)
    ):
        component_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        results[
            doc_id,
            len(shingles),
            component_id,
            doc_id is not None and doc_id == component_id,
        ] += 1
    return results


def make_numbered_words(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    starts = range(0, 300 * 2 * size, 2 * size)
    texts = [
        make_numbered_words(start + shift, start + shift + size)
        for start in starts
        for shift in (0, size // 4)
    ]
    signatures = minhash.compute_signatures(
        *minhash.compute_shingle_sets(TextBatch.of(pa.array(texts)), 1), 200
    )
    assert np.all(signatures != 0)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.6, abs=0.02)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    spans = {3: (0, 104), 2: (0, 79), 1: (0, 61), 4: (500, 604), 5: (500, 578)}
    rows = [(doc_id, make_numbered_words(*span)) for doc_id, span in spans.items()]
    groups = count_rows(
        group_near_duplicates(create_documents_df(spark, rows)), *COLUMNS
    )
    connected = [(1, 57, 1, True), (2, 75, 1, False), (3, 100, 1, False)]
    singletons = [(4, 100, 4, True), (5, 74, 5, True)]
    assert sorted(groups) == connected + singletons


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [], [(1, None)]], ids=["odd", "empty", "no text"]
)
def test_handles_edge_case_inputs(spark, rows):
    assert count_rows(
        group_near_duplicates(create_documents_df(spark, rows)), *COLUMNS
    ) == brute_force_dedup(rows)


@pytest.mark.parametrize("block_shingles", [100, near_dedup.BLOCK_SHINGLES])
def test_finds_similar_pairs_when_neither_matches_bucket_centre(
    spark, monkeypatch, block_shingles
):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block_shingles)
    rng = random.Random(3)
    rows = [
        (n, " ".join(f"w{word}" for word in rng.sample(range(20), 12)))
        for n in range(250)
    ]
    docs_df = create_documents_df(spark, rows)
    single_band_config = SimilarityConfig(shingle_words=1, bands=1, band_rows=1)
    bucket_by_doc = dict(
        count_rows(
            docs_df, "doc_id", single_band_config.sketch(docs_df["text"])["buckets"][0]
        ).keys()
    )

    expected = brute_force_dedup(
        rows, width=1, compared=lambda a, b: bucket_by_doc[a] == bucket_by_doc[b]
    )
    assert 10 < sum(not is_kept for *_, is_kept in expected) < 100
    assert (
        count_rows(group_near_duplicates(docs_df, single_band_config), *COLUMNS)
        == expected
    )


def test_handles_large_near_duplicate_cluster_and_shared_passage(spark):
    rng = random.Random(4)
    original_words = words(generate_text("original", 120))
    passage = generate_text("passage", 80)
    edited_texts = [
        " ".join(
            f"x{rng.random()}" if rng.random() < 0.025 else word
            for word in original_words
        )
        for _ in range(200)
    ]
    rows = list(
        enumerate(
            edited_texts
            + [f"{passage} {generate_text(n, 10 + n % 30)}" for n in range(200)]
        )
    )
    assert count_rows(
        group_near_duplicates(create_documents_df(spark, rows)), *COLUMNS
    ) == brute_force_dedup(rows)


def test_keeps_exactly_one_row_per_group(spark):
    a, b, c = (generate_text(seed, 60) for seed in "abc")
    rows = [
        (1, a),
        (1, a),
        (1, a + " more"),
        (2, a),
        (None, a),
        (None, b),
        (None, b + " more"),
        (2, c),
        (3, None),
    ]
    docs_df = create_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df, SimilarityConfig(shingle_words=1))
    assert deduped_df.columns == docs_df.columns
    assert count_rows(deduped_df, "doc_id") == Counter([(1,), (None,), (2,), (3,)])


def test_query_matches_reference_on_sample_data(spark, sample_dir, sample):
    assert count_rows(
        queries.minhash_near_dedup(spark, sample_dir)
    ) == brute_force_dedup(sample)
