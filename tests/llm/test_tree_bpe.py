import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st

from airtally.llm import queries
from airtally.llm.queries import BYTE_TOKENIZER
from airtally.llm.tree_bpe import decode_documents, encode_documents
from tests.llm.support import (
    count_rows,
    create_documents_df,
    encode_with_reference_tokenizer,
    library_tokenizer,
    make_edge_case_rows,
    sha256,
)

# Text fragments that trigger edge cases in tokenizer splitting and merging.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x00\x85\xa0 　́^'s1!éΣİ日😀",
    "  ",
    "\n\n",
    "'ll",
    " the",
    " ^",
    "<|endoftext|>",
]
EDGE_CASE_FRAGMENTS += ["a" * 40, "-" * 70, "90" * 20]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=120).map(
    "".join
)


def assert_matches_reference_tokenizer(spark, rows, **kwargs):
    encoded_rows = encode_documents(
        create_documents_df(spark, rows), BYTE_TOKENIZER, **kwargs
    ).collect()
    expected = Counter(
        (doc_id, tuple(encode_with_reference_tokenizer(BYTE_TOKENIZER, text)))
        for doc_id, text in rows
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in encoded_rows) == expected


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows() + make_edge_case_rows()[-1:], []],
    ids=["odd", "empty"],
)
def test_handles_edge_case_inputs(spark, rows):
    assert_matches_reference_tokenizer(spark, rows)


def test_handles_trees_requiring_multiple_shuffles(spark):
    rows = make_edge_case_rows()[:-1] + [(11, "a" * 1001), (12, "😀" * 9)]
    assert_matches_reference_tokenizer(spark, rows, leaf_bytes=3, levels_per_shuffle=3)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    rng = random.Random(1)
    id_lists = [
        [],
        [50256, 60000, 13],
        *[rng.choices(range(400), k=20) for _ in range(2000)],
    ]
    ids_df = spark.createDataFrame(
        [*enumerate(id_lists), (-1, None), (-2, [None, -5, 13])],
        "n long, ids array<int>",
    )
    decoded = dict(
        count_rows(decode_documents(ids_df, BYTE_TOKENIZER), "n", "text").keys()
    )
    expected = dict(
        enumerate(
            library_tokenizer(BYTE_TOKENIZER).decode_batch(
                id_lists, skip_special_tokens=False
            )
        )
    )
    assert decoded == expected | {-1: "", -2: "."}


def test_query_matches_reference_on_sample_data(spark, sample_dir, sample):
    ids_by_doc = {
        doc_id: encode_with_reference_tokenizer(BYTE_TOKENIZER, text)
        for doc_id, text in sample
    }
    expected = Counter(
        (
            doc_id,
            len(ids_by_doc[doc_id]),
            sha256(",".join(map(str, ids_by_doc[doc_id]))),
            sha256(text),
        )
        for doc_id, text in sample
    )
    assert count_rows(queries.tree_bpe(spark, sample_dir)) == expected
