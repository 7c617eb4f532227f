"""Shingle sets and their MinHash sketches (Broder, 1997; b-bit signatures by Li and König, 2010)."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from samewise.llm.arrays import (
    as_lists,
    mix64,
    sizes_to_offsets,
    positions_in_list,
    rows_as_lists,
    run_starts,
)
from samewise.llm.batches import make_text_udf
from samewise.llm.words import set_digests, window_hashes, word_hashes

# A signature keeps this many bits of each MinHash value, stored as bit planes of 64 values.
SIGNATURE_BITS = 4

# Small slices keep the shingles in the CPU cache while every hash function is applied to them.
_SLICE_BYTES = 256 << 10


@dataclass(frozen=True)
class MinHashSketcher:
    """Builds shingle sets and MinHash sketches for a given Jaccard similarity threshold.

    A text's shingles are its distinct ASCII-lowercased n-grams of ``shingle_words`` words, stored as
    64-bit hashes. A shorter text has one shingle, and a text with no words has none. The LSH bands and
    the signature filter are each tuned to a false negative rate of at most ``miss_rate`` for pairs
    exactly at ``threshold``. The rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 192
    miss_rate: float = 1e-6
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.hashes < 64
            or self.hashes % 64
        ):
            raise ValueError(
                "shingles need a word, the threshold lies in (0, 1] and hashes come in multiples of 64"
            )
        if (1 - self.threshold) ** self.hashes > self.miss_rate:
            raise ValueError(
                f"{self.hashes} hashes are too few for a threshold of {self.threshold}"
            )

    @property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that satisfies ``miss_rate``."""
        miss_rates = {
            rows: (1 - self.threshold**rows) ** (self.hashes // rows)
            for rows in range(1, self.hashes + 1)
        }
        return max(rows for rows, rate in miss_rates.items() if rate <= self.miss_rate)

    @property
    def max_disagreements(self) -> int:
        """The maximum number of signature values in which a similar pair may differ, from the binomial tail."""
        n = self.hashes
        p = (1 - self.threshold) * (1 - 2**-SIGNATURE_BITS)
        tail = 0.0
        for k in range(n, 0, -1):
            tail += math.comb(n, k) * p**k * (1 - p) ** (n - k)
            if tail > self.miss_rate:
                return k
        return 0

    def shingles(self, text: Column | str) -> Column:
        """Return the full shingle set of ``text``."""
        shingle_udf = make_text_udf(
            lambda texts: {"items": as_lists(*self._signed_sets(texts))},
            "items array<long>",
        )
        return shingle_udf(text)["items"]

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the shingle set's ``size``, ``digest``, LSH ``buckets`` and ``signature``."""
        schema = "size long, digest binary, buckets array<long>, signature array<long>"
        return make_text_udf(self._sketches, schema, _SLICE_BYTES)(text)

    def signatures_agree(self, left_col: str, right_col: str) -> str:
        """Return a SQL predicate that checks whether two signature columns may belong to similar sets."""
        planes = (
            np.arange(self.hashes // 64 * SIGNATURE_BITS).reshape(SIGNATURE_BITS, -1).T
        )
        mismatch_masks = (
            " | ".join(f"({left_col}[{i}] ^ {right_col}[{i}])" for i in group)
            for group in planes
        )
        return f"{' + '.join(f'bit_count({bits})' for bits in mismatch_masks)} <= {self.max_disagreements}"

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = word_hashes(pc.ascii_lower(texts))
        ends_shingle = positions_in_list(offsets) >= self.shingle_words - 1
        ends_shingle[offsets[1:][np.diff(offsets) > 0] - 1] = True
        shingles = window_hashes(words, offsets, self.shingle_words)[ends_shingle]
        offsets = sizes_to_offsets(ends_shingle)[offsets]
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_distinct = run_starts(shingles)
        is_distinct[offsets[offsets < len(shingles)]] = True
        return shingles[is_distinct], sizes_to_offsets(is_distinct)[offsets]

    def _signed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingles, offsets = self._sets(texts)
        return shingles.view(np.int64), offsets

    def _sketches(self, texts: pa.Array) -> dict:
        shingles, offsets = self._sets(texts)
        minhashes = self._minima(shingles, offsets)
        band_rows = self.band_rows
        bands = minhashes[:, : self.hashes // band_rows * band_rows].reshape(
            len(texts), -1, band_rows
        )
        planes = [
            np.packbits((minhashes >> bit & 1).astype(np.uint8), axis=1)
            for bit in range(SIGNATURE_BITS)
        ]
        return {
            "size": np.diff(offsets),
            "digest": set_digests(shingles, offsets),
            "buckets": rows_as_lists(bands.sum(axis=2).view(np.int64)),
            "signature": rows_as_lists(np.hstack(planes).view(np.int64)),
        }

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum under each multiply-add hash (Dietzfelbinger et al., 1997), mixed by ``mix64``."""
        factors, addends = mix64(
            np.arange(1, 2 * self.hashes + 1, dtype=np.uint64) + (self.seed << 32)
        ).reshape(2, -1)
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        hashed = np.empty_like(shingles)
        raw_minima = np.empty((self.hashes, len(starts)), np.uint64)
        for row, factor, addend in zip(raw_minima, factors | 1, addends):
            np.multiply(shingles, factor, out=hashed)
            hashed += addend
            np.minimum.reduceat(hashed, starts, out=row)
        minhashes = np.zeros((len(non_empty), self.hashes), np.uint64)
        minhashes[non_empty] = mix64(raw_minima.T)
        return minhashes
