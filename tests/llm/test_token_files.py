import zlib
from collections import Counter
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import queries
from airtally.llm.huffman import HuffmanCode, limited_code_lengths
from airtally.llm.queries import WORD_TOKENIZER
from airtally.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.support import (
    count_rows,
    create_documents_df,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
)


def encode_token_bytes(text):
    return np.array(
        [*encode_with_reference_tokenizer(WORD_TOKENIZER, text), 1], "<u4"
    ).tobytes()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, limit):
    lengths = limited_code_lengths(np.array(counts), limit)
    candidates = np.array(list(product(range(1, limit + 1), repeat=len(counts))))
    assert lengths.max() <= limit and (0.5**lengths).sum() <= 1
    assert (
        lengths @ counts
        == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    )


def test_rejects_too_many_symbols_for_length_limit():
    with pytest.raises(ValueError, match="5 symbols in 2 bits"):
        limited_code_lengths(np.ones(5, int), 2)


def test_codes_are_canonical():
    code = HuffmanCode.from_counts(np.array([9, 4, 7, 2]), np.array([10, 1, 5, 1]), 8)
    payload, checkpoints = code.encode(np.array([9, 7, 2, 4]), block_ids=2)
    assert (payload, checkpoints.tolist()) == (
        bytes([0b0_10_110_11, 0b1_0000000]),
        [0, 3],
    )


@pytest.mark.parametrize(("n_symbols", "limit"), [(1, 18), (2, 1), (40, 6), (40, 24)])
def test_blocks_decode_independently(n_symbols, limit):
    code = HuffmanCode.from_counts(
        3 * np.arange(n_symbols), 2 ** np.arange(n_symbols), limit
    )
    ids = 3 * np.random.default_rng(1).integers(n_symbols, size=1000)
    payload, checkpoints = code.encode(ids, 64)
    assert np.array_equal(code.decode(payload, checkpoints, 64)[:1000], ids)
    assert np.array_equal(code.decode(payload, checkpoints[5:6], 64), ids[320:384])


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [], [(1, None)]], ids=["odd", "empty", "no text"]
)
def test_edge_case_inputs_round_trip_in_doc_id_order(spark, tmp_path, rows):
    write_token_files(
        create_documents_df(spark, rows), str(tmp_path), WORD_TOKENIZER, end_id=1
    )
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert Counter((row.doc_id, row.ids) for row in stored_rows) == Counter(
        (doc_id, encode_token_bytes(text)) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows), initial=0)
    )[:-1]


def test_multiple_files_form_one_compressed_stream_with_random_access(
    spark, tmp_path, sample
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        create_documents_df(session, sample), str(tmp_path), WORD_TOKENIZER, end_id=1
    )
    stream = b"".join(encode_token_bytes(text) for _, text in sorted(sample))

    files = sorted(Path(tmp_path, "segments").glob("*.parquet"))
    segments = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 1
    assert [doc_id for row in segments for doc_id in row["doc_ids"]] == sorted(
        doc_id for doc_id, _ in sample
    )
    assert sum(len(row["payload"]) for row in segments) < len(stream) / 3
    range_rows = (
        read_token_range(spark, str(tmp_path), 1234, 400_001).orderBy("start").collect()
    )
    assert b"".join(row.ids for row in range_rows) == stream[4 * 1234 : 4 * 400_001]


def test_query_matches_reference_on_sample_data(spark, sample_dir, sample):
    bytes_by_doc = {doc_id: encode_token_bytes(text) for doc_id, text in sorted(sample)}
    starts = accumulate((len(data) // 4 for data in bytes_by_doc.values()), initial=0)
    expected = Counter(
        (doc_id, start, len(data) // 4, zlib.crc32(data))
        for (doc_id, data), start in zip(bytes_by_doc.items(), starts)
    )
    assert count_rows(queries.huffman_token_files(spark, sample_dir)) == expected
