import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from samewise.llm import queries
from samewise.llm.byte_pairs import BytePairEncoder
from samewise.llm.packing import (
    assemble_sequences,
    best_fit,
    chunk_documents,
    pack_pieces,
)
from tests.helpers import row_multiset, table
from tests.llm.helpers import EDGE_CASE_DOCUMENTS, make_documents_df, read_input_rows


def expected_pieces(rows: list[tuple], window: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_file(queries.BYTE_PAIR_FILE)))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), window):
            piece = ids[start : start + window]
            pieces.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
    return pieces


def sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    length_by_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == length_by_sequence[piece.sequence_id]
        length_by_sequence[piece.sequence_id] += piece.length
    return list(length_by_sequence.values())


@given(
    st.integers(1, 40).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_best_fit_picks_sequence_with_smallest_sufficient_capacity(case):
    window, lengths = case
    remaining_capacity = {}
    for length, sequence_id, offset in zip(
        lengths, *best_fit(lengths, window), strict=True
    ):
        best_capacity = min(
            (
                capacity
                for capacity in remaining_capacity.values()
                if capacity >= length
            ),
            default=window,
        )
        assert (
            remaining_capacity.get(sequence_id, window)
            == best_capacity
            == window - offset
        )
        remaining_capacity[sequence_id] = best_capacity - length


@pytest.mark.parametrize("length", [None, 0, 9])
def test_best_fit_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="does not fit"):
        best_fit([length], 8)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS])
def test_packs_each_token_exactly_once_for_edge_cases(spark, rows):
    encoder = BytePairEncoder(queries.tokenizer_file(queries.BYTE_PAIR_FILE), end_id=1)
    pieces_df = chunk_documents(
        make_documents_df(spark, rows), encoder, window=100
    ).withColumn("offset", F.lit("replaced"))
    packed_df = pack_pieces(pieces_df, window=100, shard_pieces=200)
    packed_rows = packed_df.collect()
    assert row_multiset(piece[:5] for piece in packed_rows) == row_multiset(
        expected_pieces(rows, 100)
    )
    assert max(sequence_lengths(packed_rows), default=0) <= 100
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(packed_df, pad_id=0, window=100).collect()
    }
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in packed_rows
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    rows = [(length, 0, length, bytes(4 * length)) for length in (3, 4)]
    packed_df = table(
        spark, "sequence_id long, offset long, length long, ids binary", rows
    )
    sequences = sorted(assemble_sequences(packed_df, pad_id=7, window=6).collect())
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [0, 0, 0, 7, 7, 7],
        [0, 0, 0, 0],
    ]


def test_duplicate_rows_do_not_skew_shards(spark):
    pieces_df = spark.range(2_000).selectExpr(
        "bigint(NULL) AS doc_id", "0L AS start", "5L AS length"
    )
    shard_sizes = (
        pack_pieces(pieces_df, shard_pieces=200)
        .groupBy(F.shiftright("sequence_id", 32))
        .count()
        .collect()
    )
    assert len(shard_sizes) == 10 and max(size for _, size in shard_sizes) < 400


def test_query_packs_full_documents_with_little_padding(spark, data_dir):
    packed_rows = queries.packed_pieces(spark, str(data_dir / "sf0.01")).collect()
    expected = expected_pieces(
        read_input_rows(data_dir / "sf0.01", "documents", "doc_id", "text"), 2048
    )
    assert row_multiset(
        (*piece[:3], piece.doc_tokens, piece.ids_crc32) for piece in packed_rows
    ) == row_multiset((*piece[:4], zlib.crc32(piece[4])) for piece in expected)
    lengths = sequence_lengths(packed_rows)
    assert max(lengths) <= 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)
