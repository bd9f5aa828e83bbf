import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, count_distinct, lit

from airtally.llm import queries
from airtally.llm.bwt import bounded_lcp_array, build_suffix_array
from airtally.llm.corpus import Corpus
from airtally.llm.suffix_dedup import remove_earlier_substrings
from airtally.llm.suffix_shards import shard_regions
from tests.llm.support import (
    count_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    sha256,
)


def brute_force_dedup(rows, length):
    """Yield the expected (doc_id, byte count, removed byte count, removed span count, kept bytes) for each row."""
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    docs_descending = sorted(ranked_docs, reverse=True)
    min_rank_by_substring = {
        data[i : i + length]: rank
        for rank, data in docs_descending
        for i in range(len(data) - length + 1)
    }
    for (doc_id, _), (rank, data) in zip(rows, ranked_docs):
        removed_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if min_rank_by_substring[data[i : i + length]] < rank:
                removed_mask[i : i + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield doc_id, len(data), len(data) - len(kept_bytes), len(
            re.findall(b"\1+", removed_mask)
        ), kept_bytes


def assert_matches_brute_force(spark, rows, length, **kwargs):
    deduped_df = remove_earlier_substrings(
        create_documents_df(spark, rows), length, **kwargs
    )
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    assert count_rows(
        deduped_df, "doc_id", "n_bytes", n_removed, F.size("removed"), "kept_bytes"
    ) == Counter(brute_force_dedup(rows, length))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 20, b"a" * 70]), min_size=1
    ),
    st.integers(1, 80),
)
def test_lcp_array_is_exact_up_to_limit(fragments, limit):
    data = b"".join(fragments)
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text, limit)
    prefixes = [(data * (limit + 1))[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [0] + [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert bounded_lcp_array(text[suffix_array - 1], limit).tolist() == expected


def test_keeps_passage_in_first_document_and_respects_document_boundaries(spark):
    rows = [(1, "abcd-abcd"), (2, "xxabcdyy"), (3, "pq"), (4, "rs"), (5, "pqrs abc")]
    deduped_df = remove_earlier_substrings(create_documents_df(spark, rows), 4)
    kept_bytes = [row.kept_bytes for row in deduped_df.orderBy("doc_id").collect()]
    assert kept_bytes == [b"abcd-abcd", b"xxyy", b"pq", b"rs", b"pqrs abc"]


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [], [(1, None)]], ids=["odd", "empty", "no text"]
)
def test_handles_edge_case_inputs(spark, rows):
    assert_matches_brute_force(spark, rows, 50)


def test_removes_duplicates_across_chunk_boundaries_in_long_texts(spark):
    text = generate_text("long", 50_000)
    assert_matches_brute_force(
        spark,
        [(2, text), (3, "shifted " + text[100_000:] + text[:90_000]), (1, text[-70:])],
        50,
    )


@pytest.mark.parametrize(("length", "crowd"), [(1, 2), (9, 1), (9, 4), (12, 128)])
def test_handles_texts_with_small_alphabet(spark, length, crowd):
    rng = random.Random(length)
    rows = [
        (rng.randrange(150), "".join(rng.choices("abé", k=rng.randrange(80))))
        for _ in range(200)
    ]
    assert_matches_brute_force(spark, rows, length, crowd=crowd)


def test_frequent_passage_does_not_cause_shard_skew(spark):
    passage = generate_text("common", 15)
    rows = [
        (n, f"{generate_text(n, 10)} {passage} {generate_text(-n - 0.5, 10)}")
        for n in range(1500)
    ]
    assert_matches_brute_force(spark, rows, 50, crowd=16)
    shard_sizes_df = (
        shard_regions(Corpus.of(create_documents_df(spark, rows)), 50, crowd=16)
        .groupBy("shard")
        .agg(count_distinct("id"))
    )
    assert max(size for _, size in shard_sizes_df.collect()) < 200


def test_query_matches_reference_on_sample_data(spark, sample_dir, sample):
    expected = Counter(
        (*row[:4], sha256(row[4])) for row in brute_force_dedup(sample, 50)
    )
    assert count_rows(queries.suffix_array_dedup(spark, sample_dir)) == expected
