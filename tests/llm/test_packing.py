import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from airtally.llm import queries
from airtally.llm.packing import (
    assemble_sequences,
    split_harmonic_pieces,
    pack_documents,
)
from airtally.llm.queries import BYTE_TOKENIZER
from tests.llm.support import (
    create_documents_df,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
)


def validate_and_get_piece_lengths(pieces, capacity):
    """Assert that pieces are contiguous and fit within capacity, then return the piece lengths per sequence."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.length > 0 and piece.offset == sum(sequences[piece.sequence_id])
        sequences[piece.sequence_id].append(piece.length)
    assert all(sum(lengths) <= capacity for lengths in sequences.values())
    return list(sequences.values())


@pytest.mark.parametrize("slack", [0, 16, 2048])
def test_piece_lengths_are_within_slack_of_slot_size(slack):
    doc_tokens = np.arange(1, 5000)
    doc_indices, lengths = split_harmonic_pieces(doc_tokens, 2048, slack)
    assert np.array_equal(np.bincount(doc_indices, lengths), doc_tokens)
    assert (2048 // (2048 // lengths) - lengths).max() <= slack


def test_size_class_packs_fixed_number_of_documents_per_sequence(spark):
    rows = [
        (n, " a" * (length - 1))
        for n, length in enumerate([7, 5, 4, 6, 4, 3, 4, 5, 4, 4])
    ]
    pieces = pack_documents(
        create_documents_df(spark, rows, partitions=1),
        BYTE_TOKENIZER,
        1,
        capacity=12,
        slack=12,
    ).collect()
    full_sequences = [[7], [5, 6], [4, 4, 4]]
    remainder_sequences = [[5, 4, 3], [1, 3]]
    assert sorted(validate_and_get_piece_lengths(pieces, 12)) == sorted(
        full_sequences + remainder_sequences
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("capacity", [50, 2048])
def test_packs_each_token_exactly_once_for_edge_case_inputs(spark, rows, capacity):
    pieces = pack_documents(
        create_documents_df(spark, rows), BYTE_TOKENIZER, 1, capacity, slack=2
    ).collect()
    validate_and_get_piece_lengths(pieces, capacity)
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    )
    encoded_docs = [
        (doc_id, [*encode_with_reference_tokenizer(BYTE_TOKENIZER, text), 1])
        for doc_id, text in rows
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids)
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    placements = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [8] * 4)]
    rows = [
        (n, offset, len(ids), np.array(ids, "<u4").tobytes())
        for n, offset, ids in placements
    ]
    pieces_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = (
        assemble_sequences(pieces_df, pad_id=300, capacity=6)
        .orderBy("sequence_id")
        .collect()
    )
    assert [row.offsets for row in sequences] == [[0, 2], [0]]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [5, 6, 7, 300, 300, 300],
        [8] * 4,
    ]


def test_query_packs_sample_data_with_low_padding_overhead(spark, sample_dir, sample):
    pieces = queries.harmonic_packing(spark, sample_dir).orderBy("start").collect()
    pieces_by_doc = defaultdict(list)
    for piece in pieces:
        pieces_by_doc[piece.doc_id].append(piece)
    for doc_id, text in sample:
        ids, doc_pieces = (
            np.array(
                [*encode_with_reference_tokenizer(BYTE_TOKENIZER, text), 1], "<u4"
            ),
            pieces_by_doc[doc_id],
        )
        assert [*(piece.start for piece in doc_pieces), len(ids)] == [
            0,
            *accumulate(piece.length for piece in doc_pieces),
        ]
        assert all(
            piece.ids_crc32 == zlib.crc32(ids[piece.start :][: piece.length])
            for piece in doc_pieces
        )
    assert sum(piece.length for piece in pieces) > 0.98 * 2048 * len(
        validate_and_get_piece_lengths(pieces, 2048)
    )
