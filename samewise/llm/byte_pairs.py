"""Batched encoding for byte-level BPE tokenizers from the tokenizers library."""

import json
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from samewise.llm.arrays import from_strings
from samewise.llm.merges import MergeTable, encode_by_segments

# Byte-level vocabularies map these bytes to themselves, and all others to code points from U+0100 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# The pre-tokenizer treats a short run of Latin letters, with an optional leading space, as one word.
PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ſ]{1,40}\z"

MAX_WHITESPACE_CODE_POINT = 0x3000


class BytePairEncoder:
    """Produces the token ids of ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    Texts are split at guaranteed word boundaries. Distinct segments that are plain words use
    vectorised BPE merges, and all other segments fall back to the library. Only the driver
    needs to read the tokenizer file.
    """

    def __init__(self, tokenizer_file: str | Path, end_id: int) -> None:
        self._library = Tokenizer.from_file(str(tokenizer_file))
        self._library.no_truncation()
        self._library.no_padding()
        self._end_id = end_id
        config = json.loads(self._library.to_str())
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )

        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        self._merges = MergeTable(
            (vocab[a], vocab[b], rank, vocab[a + b])
            for rank, (a, b) in enumerate(merges)
        )
        remapped_code_points = iter(range(0x100, 0x200))
        self._byte_ids = np.array(
            [
                vocab[chr(b if b in PRINTABLE_BYTES else next(remapped_code_points))]
                for b in range(256)
            ]
        )
        self._added = [token["content"] for token in config["added_tokens"]]
        self._may_cut = _word_boundary_mask(self._added)

    def encode_batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and the offsets of each text."""
        return encode_by_segments(
            texts, self._may_cut, self._encode_segments, self._end_id
        )

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(segments, PLAIN_WORD_PATTERN)
        for token in self._added:
            if token.removeprefix(" ").isalpha() or token == " ":
                is_plain = pc.and_not(is_plain, pc.match_substring(segments, token))
        data, offsets = from_strings(segments.filter(is_plain))
        merged_ids = self._merges.merge(self._byte_ids[data], offsets)
        fallback_segments = segments.filter(pc.invert(is_plain)).to_pylist()
        fallback_ids = pa.array(
            [
                self._library.encode(segment, add_special_tokens=False).ids
                for segment in fallback_segments
            ],
            merged_ids.type,
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(merged_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([merged_ids, fallback_ids]).take(indices)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether a word's token ids depend only on its bytes and the merge list."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )


def _word_boundary_mask(added_tokens: list[str]) -> np.ndarray:
    """Return a mask of the byte pairs that always span a word boundary, excluding pairs in added tokens.

    These are a space after non-whitespace, and a non-letter ASCII character after an ASCII letter.
    """
    letters = list(string.ascii_letters.encode())
    is_boundary = np.zeros((256, 256), bool)
    whitespace_last_bytes = [
        char.encode()[-1]
        for char in map(chr, range(MAX_WHITESPACE_CODE_POINT + 1))
        if char.isspace()
    ]
    is_boundary[np.setdiff1d(np.arange(256), whitespace_last_bytes), ord(" ")] = True
    is_boundary[np.ix_(letters, np.setdiff1d(np.arange(0x80), letters))] = True
    for token_bytes in map(str.encode, added_tokens):
        is_boundary[list(token_bytes[:-1]), list(token_bytes[1:])] = False
    return is_boundary
