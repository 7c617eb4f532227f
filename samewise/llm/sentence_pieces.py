"""Encoding and decoding with SentencePiece BPE models (Kudo and Richardson, 2018).

Adjacent symbols are merged when their concatenation is a vocabulary piece, highest score first. Texts
are split into words at boundaries no piece can span, so each distinct word is encoded once per batch.
The sentencepiece library handles normalisation, verification of each word's token ids, and decoding.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from samewise.llm.arrays import as_lists, from_lists, from_strings, sizes_to_offsets
from samewise.llm.batches import map_documents, make_text_udf
from samewise.llm.merges import ENCODER_SLICE_BYTES, MergeTable, encode_by_segments

_ID_LISTS = pa.list_(pa.int32())

# The protobuf encoding of ``normalizer_spec {add_dummy_prefix: false, remove_extra_whitespaces: false}``.
# Appending it to a serialized model makes the library encode a standalone word as it would mid-text.
_MID_TEXT_NORMALIZER_SPEC = bytes.fromhex("1a 04 18 00 20 00")


class SentencePieceCodec:
    """Encoder and decoder for a SentencePiece model. The model file only needs to be readable by the submitting process.

    With ``verify``, a batch fails if the library encodes any of its words differently. This detects
    models that need more than BPE merges, such as unigram models or those with user-defined symbols.
    """

    def __init__(
        self, model_file: str | Path, add_end_id: bool = True, verify: bool = True
    ) -> None:
        model = Path(model_file).read_bytes()
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._checker = (
            SentencePieceProcessor(model_proto=model + _MID_TEXT_NORMALIZER_SPEC)
            if verify
            else None
        )
        self._end_id = processor.eos_id() if add_end_id else None

        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        pieces = {
            processor.id_to_piece(i): i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        }
        self._merges = MergeTable(_merge_rules(pieces, processor))
        self._may_cut = _safe_split_mask(pieces)
        self._characters = {
            ord(piece): i for piece, i in pieces.items() if len(piece) == 1
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError(f"{model_file} has no byte pieces to fall back on")

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` for each row, regardless of its id. Null or empty text yields only the EOS id."""
        encode_udf = make_text_udf(
            lambda texts: {"ids": self.encode_batch(texts)},
            "ids array<int>",
            ENCODER_SLICE_BYTES,
        )
        return map_documents(docs, encode_udf)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``. Null lists and ids decode to empty text."""

        @F.arrow_udf("string")
        def decode_ids(ids: pa.Array) -> pa.Array:
            return self.decode_batch(ids)

        return encoded.select(
            "doc_id",
            decode_ids(F.array_compact("ids").cast("array<int>")).alias("text"),
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Like ``encode``, but also return the text decoded from the token ids as ``decoded``."""

        def encode_and_decode(texts: pa.Array) -> dict:
            ids = self.encode_batch(texts)
            return {"ids": ids, "decoded": self.decode_batch(ids)}

        return map_documents(
            docs,
            make_text_udf(
                encode_and_decode, "ids array<int>, decoded string", ENCODER_SLICE_BYTES
            ),
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        normalised = pa.array(
            [self._library.normalize(text) for text in texts.to_pylist()], pa.string()
        )
        return as_lists(
            *encode_by_segments(
                normalised, self._may_cut, self._encode_words, self._end_id
            )
        )

    def decode_batch(self, ids: pa.ListArray) -> pa.Array:
        values, offsets = from_lists(ids)
        id_lists = [values[start:stop] for start, stop in zip(offsets, offsets[1:])]
        return pa.array(
            [
                self._library.decode(token_ids) if len(token_ids) else ""
                for token_ids in id_lists
            ],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        text = from_strings(words)[0].tobytes().decode()
        code_points = pa.array(
            np.frombuffer(text.encode("utf-32-le"), np.int32)
        ).dictionary_encode()
        # Out-of-vocabulary characters pass through the merge step as negative symbols.
        symbols = np.array(
            [
                self._characters.get(cp, ~cp)
                for cp in code_points.dictionary.to_pylist()
            ],
            np.int32,
        )
        merged = self._merges.merge(
            symbols[code_points.indices.to_numpy()],
            sizes_to_offsets(pc.utf8_length(words).to_numpy()),
        )
        ids = self._spell_unknown(merged)
        if self._checker is not None:
            self._compare_with_library(words, ids)
        return ids

    def _spell_unknown(self, merged: pa.ListArray) -> pa.ListArray:
        """Apply byte fallback: replace each out-of-vocabulary character with the token ids of its UTF-8 bytes."""
        symbols, offsets = from_lists(merged)
        is_unknown = symbols < 0
        unknown_bytes = [
            chr(~symbol).encode() for symbol in symbols[is_unknown].tolist()
        ]
        widths = np.ones(len(symbols), np.int64)
        widths[is_unknown] = list(map(len, unknown_bytes))
        ids = np.repeat(symbols, widths)
        ids[ids < 0] = [self._byte_ids[byte] for byte in b"".join(unknown_bytes)]
        return as_lists(ids, sizes_to_offsets(widths)[offsets])

    def _compare_with_library(self, words: pa.Array, ids: pa.ListArray) -> None:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        expected_ids = pa.array(
            self._checker.encode(word_list, num_threads=1), _ID_LISTS
        )
        if not ids.equals(expected_ids):
            word = next(
                word
                for word, actual, expected in zip(word_list, ids, expected_ids)
                if actual != expected
            )
            raise ValueError(
                f"the sentencepiece library encodes {word[:80]!r} differently"
            )


def _merge_rules(
    pieces: dict[str, int], processor: SentencePieceProcessor
) -> Iterator[tuple[int, int, int, int]]:
    """Yield a merge rule for every split of a piece into two pieces. Pieces with equal scores share a rank."""
    scores = sorted({processor.get_score(i) for i in pieces.values()}, reverse=True)
    ranks = {score: rank for rank, score in enumerate(scores)}
    for piece, merged_id in pieces.items():
        for split in range(1, len(piece)):
            if piece[:split] in pieces and piece[split:] in pieces:
                yield pieces[piece[:split]], pieces[piece[split:]], ranks[
                    processor.get_score(merged_id)
                ], merged_id


def _safe_split_mask(pieces: dict[str, int]) -> np.ndarray:
    """Return a mask of the byte pairs that are safe to split: at a character boundary and not inside any piece."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for piece_bytes in map(str.encode, pieces):
        can_split[list(piece_bytes[:-1]), list(piece_bytes[1:])] = False
    return can_split
