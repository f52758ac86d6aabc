"""Test sequence packing: exactly-once token coverage, harmonic size classes and low padding."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm.packing import (
    HarmonicPackingConfig,
    OpenSequences,
    Piece,
    pack_sequences,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


def test_splits_remainder_only_to_avoid_excess_padding():
    piece_lengths = {
        num_tokens: list(HarmonicPackingConfig().cut(num_tokens))
        for num_tokens in (1, 500, 700, 1010, 1024, 2049)
    }
    assert piece_lengths == {
        1: [1],
        500: [500],
        700: [512, 188],
        1010: [1010],
        1024: [1024],
        2049: [1024, 1024, 1],
    }
    assert list(HarmonicPackingConfig(slack=1024).cut(1724)) == [1024, 700]


@given(st.lists(st.integers(1, 100)), st.integers(1, 20))
def test_sequence_of_size_class_k_holds_k_pieces(lengths, num_classes):
    config = HarmonicPackingConfig(capacity=100, classes=num_classes)
    pieces = [Piece(n, 0, length, length, b"") for n, length in enumerate(lengths)]
    packer = OpenSequences(config)
    completed_sequences = [
        sequence for piece in pieces for sequence in packer.add(piece)
    ]
    for sequence in completed_sequences:
        (size_class,) = {config.class_of(piece.length) for piece in sequence}
        assert size_class in (len(sequence), num_classes)
    all_sequences = completed_sequences + list(packer.close())
    assert all(
        sum(piece.length for piece in sequence) <= 100 for sequence in all_sequences
    )
    assert sorted(piece for sequence in all_sequences for piece in sequence) == pieces


@pytest.mark.parametrize(
    "rule",
    [HarmonicPackingConfig(), HarmonicPackingConfig(capacity=100, classes=20, slack=1)],
)
def test_documents_can_be_reconstructed_from_packed_sequences(spark, ids_of, rule):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(n, n) for n in range(500)),
                generate_text(0, 50_000),
            ]
        )
    )
    docs = documents(spark, [*texts.items(), (None, "no id")]).repartition(2)
    sequences = pack_sequences(docs, rule, end_id=0, pad_id=77).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)

    pieces_by_doc, padding = defaultdict(list), 0
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        packed_length = 0
        for piece in sequence.pieces:
            assert piece.offset == packed_length
            packed_length += piece.length
            pieces_by_doc[piece.doc_id, piece.doc_tokens].append(
                (piece.start, token_ids[piece.offset : packed_length])
            )
        assert (
            len(token_ids)
            == (packed_length if packed_length.bit_count() == 1 else rule.capacity)
            >= packed_length
        )
        assert set(token_ids[packed_length:]) <= {77}
        padding += len(token_ids) - packed_length
    assert padding < 0.02 * len(sequences) * rule.capacity

    assert sorted(doc_id for doc_id, _ in pieces_by_doc) == sorted(texts)
    for (doc_id, doc_tokens), doc_pieces in pieces_by_doc.items():
        reconstructed = []
        for start, token_ids in sorted(doc_pieces):
            assert start == len(reconstructed)
            reconstructed += token_ids
        assert (
            reconstructed == [*ids_of(texts[doc_id]), 0]
            and len(reconstructed) == doc_tokens
        )


def test_packing_preserves_duplicates_and_is_independent_of_row_order(spark):
    rows = [(n % 40, generate_text(n % 40, 10 + n % 40)) for n in range(60)]
    forward_result, reversed_result = (
        pack_sequences(
            documents(spark, input_rows).coalesce(1),
            HarmonicPackingConfig(slack=1024),
            end_id=0,
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert (
        forward_result == reversed_result
        and sum(len(sequence.pieces) for sequence in forward_result) == 60
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_sequences(documents(spark, []), end_id=0).collect() == []
