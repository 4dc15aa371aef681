"""Tests for sequence packing: cut points against a naive dynamic programme, and sequences against the tokenizer."""

import random
import zlib
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from geodispatch.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    pack_documents,
    packed_pieces,
    build_padded_sequences,
)
from tests.llm.corpora import EDGE_CASE_ROWS, INVALID_ID_ROWS, make_document_rows, table


def validate_and_sort_pieces(pieces, window):
    """Return the pieces sorted by sequence and offset, asserting that they fill consecutive sequences without gaps."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for expected_id, (sequence_id, sequence_pieces) in enumerate(
        groupby(pieces, lambda piece: piece.sequence_id)
    ):
        sequence_pieces = list(sequence_pieces)
        *offsets, end = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert (
            sequence_id == expected_id
            and [piece.offset for piece in sequence_pieces] == offsets
            and end <= window
        )
    return pieces


@pytest.mark.parametrize("seed", range(25))
def test_optimal_cuts_match_naive_minimum_cost(seed):
    rng = random.Random(seed)
    positions = list(accumulate((rng.randint(1, 20) for _ in range(150)), initial=0))
    penalties = [rng.choice([0, 3, 30]) for _ in positions]
    window = rng.randint(20, 90)
    min_costs = [0]
    for position, penalty in zip(positions[1:], penalties[1:]):
        candidates = (
            (cost, position - start) for cost, start in zip(min_costs, positions)
        )
        min_costs.append(
            penalty
            + min(
                cost + window - length
                for cost, length in candidates
                if length <= window
            )
        )
    cuts = find_optimal_cuts(positions, penalties, window)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and all(
        0 < b - a <= window for a, b in pairwise(cuts)
    )
    assert (
        sum(window - (b - a) + penalties[positions.index(b)] for a, b in pairwise(cuts))
        == min_costs[-1]
    )


def test_splits_document_at_sentence_boundary_only_to_save_a_sequence(
    spark, vocabulary
):
    documents = table(
        spark, make_document_rows(["a b c. d e f.", "a b c. d e f.", "a b c. d e f."])
    )

    def get_placements(window):
        pieces = pack_documents(
            documents, vocabulary, PackingConfig(window, sentence_penalty=2)
        ).collect()
        return [
            (piece.sequence_id, piece.doc_id, piece.length)
            for piece in validate_and_sort_pieces(pieces, window)
        ]

    assert get_placements(14) == [(0, 0, 9), (0, 1, 4), (1, 1, 5), (1, 2, 9)]
    assert get_placements(13) == [(0, 0, 9), (1, 1, 9), (2, 2, 9)]


def test_sequences_preserve_token_stream_regardless_of_partitioning(
    spark, many_tasks, vocabulary, plain_ids
):
    config = PackingConfig(window=64, block_windows=20)
    packed_df = pack_documents(
        table(many_tasks, EDGE_CASE_ROWS, partitions=4), vocabulary, config
    )
    pieces = validate_and_sort_pieces(packed_df.collect(), 64)
    assert pieces == validate_and_sort_pieces(
        pack_documents(
            table(spark, EDGE_CASE_ROWS[::-1]), vocabulary, config
        ).collect(),
        64,
    )
    token_stream = []
    for sequence in (
        build_padded_sequences(packed_df, vocabulary, 64, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    ):
        ids = np.frombuffer(sequence.ids, "<u2").tolist()
        assert ids[sequence.n_tokens :] == [7] * (
            0 if sequence.n_tokens.bit_count() == 1 else 64 - sequence.n_tokens
        )
        token_stream += ids[: sequence.n_tokens]
    assert token_stream == [
        token for row in EDGE_CASE_ROWS for token in plain_ids(row[1])
    ]


def test_duplicate_and_null_ids_are_packed_in_separate_epochs(
    spark, vocabulary, plain_ids
):
    pieces = validate_and_sort_pieces(
        pack_documents(table(spark, INVALID_ID_ROWS), vocabulary).collect(), 2048
    )
    expected = [(0, None), *((0, n) for n in range(-3, 5)), (1, None), (1, 0), (1, 1)]
    assert [(piece.copy, piece.doc_id) for piece in pieces] == expected
    assert sum(piece.length for piece in pieces) == sum(
        len(plain_ids(row[1])) for row in INVALID_ID_ROWS
    )


def test_copies_of_skewed_id_are_numbered_consistently_across_tasks(
    many_tasks, vocabulary
):
    skewed_rows = [
        (doc_id, f"version {n % 7}", *EDGE_CASE_ROWS[0][2:])
        for doc_id in (None, 2)
        for n in range(40)
    ]
    documents = table(many_tasks, [*INVALID_ID_ROWS, *skewed_rows])
    single_task_df, multi_task_df = (
        pack_documents(documents, vocabulary, PackingConfig(64, task_copies=n))
        for n in (1000, 5)
    )
    assert validate_and_sort_pieces(
        multi_task_df.collect(), 64
    ) == validate_and_sort_pieces(single_task_df.collect(), 64)


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(table(spark, []), vocabulary).collect() == []


def test_query_covers_all_tokens_with_little_padding(spark, corpus, plain_ids):
    ids_by_doc = {
        row["doc_id"]: plain_ids(row["text"])
        for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    }
    pieces = validate_and_sort_pieces(packed_pieces(spark, corpus).collect(), 2048)
    packed_counts = dict.fromkeys(ids_by_doc, 0)
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                ids_by_doc[piece.doc_id][piece.start : packed_counts[piece.doc_id]],
                "<u4",
            )
        )
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in ids_by_doc.items()
    }
    assert sum(packed_counts.values()) > 0.98 * 2048 * (pieces[-1].sequence_id + 1)
