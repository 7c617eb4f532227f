"""Tokenisation, dictionary encoding and hashing for batches of text. Words are delimited by ASCII whitespace."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from samewise.llm.arrays import (
    as_strings,
    from_strings,
    list_sums,
    mix64,
    sizes_to_offsets,
    parent_indices,
    positions_in_list,
)


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``, as indices into ``vocabulary``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = codes != encoded.dictionary.index("").as_py()
        return cls(
            codes[is_word],
            sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
            encoded.dictionary,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return pc.utf8_length(self.vocabulary).to_numpy()[self.codes]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, stable across batches, and each text's offsets into the hashes."""
    data, offsets = from_strings(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    # Read each word in 8-byte chunks and hash each chunk together with its distance from the end of the word.
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_chunks(chunk_starts: np.ndarray, word_stops: np.ndarray) -> np.ndarray:
        remaining = (word_stops - chunk_starts).view(np.uint64)
        return mix64(
            mix64(uint64_view[chunk_starts] << 64 - 8 * np.minimum(remaining, 8))
            + remaining
        )

    hashes = hash_chunks(starts, stops)
    long_words = np.flatnonzero(stops - starts > 8)
    chunk_offsets = sizes_to_offsets((stops[long_words] - starts[long_words] - 1) // 8)
    word_idx = long_words[parent_indices(chunk_offsets)]
    hashes[long_words] += list_sums(
        hash_chunks(
            starts[word_idx] + 8 * positions_in_list(chunk_offsets) + 8, stops[word_idx]
        ),
        chunk_offsets,
    )
    return hashes, np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` words ending at each word. Windows are truncated at the start of a text."""
    hashes = words.copy()
    positions = positions_in_list(offsets)
    for lag in range(1, width):
        np.copyto(
            hashes[lag:],
            mix64(hashes[lag:]) + words[:-lag],
            where=positions[lag:] >= lag,
        )
    return hashes


def set_digests(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an order-independent 16-byte digest of each list of distinct hashes."""
    halves = np.column_stack(
        [list_sums(mix64(hashes), offsets), list_sums(mix64(~hashes), offsets)]
    )
    return as_strings(
        halves.ravel().view(np.uint8), np.arange(len(offsets)) * 16, pa.binary()
    )
