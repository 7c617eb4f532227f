import hashlib
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from samewise.llm import queries, sentence_pieces
from samewise.llm.byte_pairs import BytePairEncoder
from samewise.llm.sentence_pieces import SentencePieceCodec
from tests.helpers import row_multiset, table
from tests.llm.helpers import EDGE_CASE_DOCUMENTS, make_documents_df, read_input_rows

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\u00a0",
    "\u0085",
    "▁",
    "the",
    "in",
    "'s",
    "'ll",
    "à",
    "é",
    "<|endoftext|>",
]
FRAGMENT_STRATEGY = st.sampled_from(
    [*TEXT_FRAGMENTS, "<s>", "ab" * 40, " " * 60, "12", ".", ");"]
) | st.text(max_size=4)
TEXTS_STRATEGY = st.lists(
    st.lists(FRAGMENT_STRATEGY, max_size=12).map("".join), min_size=1, max_size=5
)


@pytest.fixture(scope="module")
def codec():
    return SentencePieceCodec(queries.tokenizer_file(queries.SENTENCE_PIECE_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(queries.tokenizer_file(queries.SENTENCE_PIECE_FILE))
    )


@pytest.fixture(scope="module")
def byte_pair_encoders():
    path = queries.tokenizer_file(queries.BYTE_PAIR_FILE)
    return BytePairEncoder(path, end_id=1), Tokenizer.from_file(str(path))


@given(TEXTS_STRATEGY)
@settings(deadline=None, max_examples=200)
def test_sentencepiece_ids_match_reference_tokenizer(codec, library, texts):
    assert codec.encode_batch(pa.array(texts)).to_pylist() == library.encode(
        texts, add_eos=True
    )


@given(TEXTS_STRATEGY)
@settings(deadline=None, max_examples=200)
def test_bpe_ids_match_reference_tokenizer(byte_pair_encoders, texts):
    encoder, reference = byte_pair_encoders
    ids, offsets = encoder.encode_batch(pa.array(texts))
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_encode_batch_raises_when_merges_differ_from_reference(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "_merge_rules", lambda pieces, library: [])
    codec_without_merges = SentencePieceCodec(
        queries.tokenizer_file(queries.SENTENCE_PIECE_FILE)
    )
    with pytest.raises(ValueError, match="encodes '▁the' differently"):
        codec_without_merges.encode_batch(pa.array(["the"]))


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS])
def test_encode_decode_round_trip_handles_edge_cases(spark, codec, rows):
    decoded_df = codec.decode(codec.encode(make_documents_df(spark, rows)))
    assert row_multiset(decoded_df) == row_multiset(
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows
    )


def test_null_and_empty_ids_decode_to_empty_string(spark, codec, library):
    encoded_df = table(
        spark,
        "doc_id long, ids array<long>",
        [(1, None), (2, []), (3, [None, *library.encode("a")])],
    )
    assert row_multiset(codec.decode(encoded_df)) == row_multiset(
        [(1, ""), (2, ""), (3, "a")]
    )


def test_query_digests_match_reference_tokenizer(spark, data_dir, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode(text, add_eos=True)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), library.decode(ids))
        )
        return doc_id, len(ids), *digests

    rows = read_input_rows(data_dir / "sf0.01", "documents", "doc_id", "text")
    assert row_multiset(
        queries.piece_round_trips(spark, str(data_dir / "sf0.01"))
    ) == row_multiset(build_expected_row(*row) for row in rows)
