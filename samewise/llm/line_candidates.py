"""Candidate generation for the similarity join: line pairs that share a prefix word and pass its filters.

A posting is a line indexed by one of its prefix words. Shuffling one row per posting would cost more than the
rest of the join, so postings are packed into one row per batch of lines and group of words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from samewise.llm import arrays
from samewise.llm.line_sets import BITMAP_WORDS, PACKED_WORD_DTYPE

# Limits on what a task holds in memory: one group's postings, the pairs being compared and the candidates to rank.
POSTINGS_PER_GROUP = 1 << 17
_PAIRS_PER_BLOCK = 1 << 17
_RANKED_PAIRS = 1 << 19
_FIRST_STEP = 8

# Set sizes are capped at this value in the sort key. Larger sets are distinguished only by the filters.
_SIZE_MASK = (1 << 12) - 1

# Sets below this size have their bitmap XOR-folded to half width, since zeros cost nothing to shuffle.
_WIDE_BITMAP_SIZE = 64

# Tolerance applied to the filters so that rounding errors never drop a match.
_ROUNDING_TOLERANCE = 1e-6

_BITMAP_COLUMNS = [f"bits{i}" for i in range(BITMAP_WORDS)]
_COPIED_FIELDS = {
    "line": "<i8",
    "turn": "<i8",
    "size": "<i4",
    "rest": "<i4",
    "waiting": "<i4",
}
_POSTING_DTYPE = np.dtype(
    [
        *((name, "<u8") for name in _BITMAP_COLUMNS),
        *_COPIED_FIELDS.items(),
        ("word", PACKED_WORD_DTYPE),
    ]
)
_CANDIDATES_SCHEMA = "a long, b long, word binary, promise double, paused boolean"


@dataclass(frozen=True)
class LaneSearch:
    """Compares the lines within each salt bucket (lane) of a prefix word.

    Each word has one bucket, except for the sorted ``hot_words``, whose bucket counts are in ``hot_lanes``.
    """

    threshold: float
    family_lines: int
    hot_words: np.ndarray
    hot_lanes: np.ndarray

    @classmethod
    def of(
        cls, threshold: float, family_lines: int, hot_keys: pa.Table
    ) -> "LaneSearch":
        """Build a search from ``hot_keys``, which lists each salted ``word`` with its bucket count in ``lanes``."""
        words = arrays.from_bytes(hot_keys["word"].combine_chunks(), PACKED_WORD_DTYPE)[
            0
        ]
        order = np.argsort(words)
        return cls(
            threshold, family_lines, words[order], hot_keys["lanes"].to_numpy()[order]
        )

    def candidates(self, sets_df: DataFrame, n_postings: int, top_k: int) -> DataFrame:
        """Pair each ``waiting`` line ``a`` in ``sets_df`` with candidates ``b`` of the same or an earlier ``turn``.

        Each pair includes the shared prefix ``word`` and its similarity upper bound, ``promise``. For each word,
        the search for ``a`` stops once it has at least ``family_lines`` candidates, and returns the best ``top_k``.
        If there are more, ``a`` is marked as ``paused``.
        ``n_postings`` is the approximate total length of all prefixes.
        """
        n_groups = max(
            math.ceil(n_postings / POSTINGS_PER_GROUP),
            sets_df.sparkSession.sparkContext.defaultParallelism,
        )

        def pack_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (self._packed(batch, n_groups) for batch in batches if len(batch))

        def search_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            postings = np.concatenate(
                [
                    arrays.from_bytes(batch["postings"], PACKED_WORD_DTYPE)[0]
                    for batch in batches
                ]
            )
            return self._pairs(postings.view(_POSTING_DTYPE), top_k)

        packed_df = sets_df.select(
            "prefix", *_COPIED_FIELDS, *_BITMAP_COLUMNS
        ).mapInArrow(pack_postings, "group int, postings binary")
        return packed_df.groupBy("group").applyInArrow(search_group, _CANDIDATES_SCHEMA)

    def _lanes(self, words: np.ndarray, line_ids: np.ndarray) -> np.ndarray:
        """Hash each word together with the salt bucket assigned to its line."""
        salted_keys = words.astype(np.uint64) << 32
        hot_indices = np.flatnonzero(np.isin(words, self.hot_words))
        bucket_counts = self.hot_lanes[
            np.searchsorted(self.hot_words, words[hot_indices])
        ]
        salted_keys[hot_indices] += arrays.mix64(
            line_ids[hot_indices].view(np.uint64)
        ) % bucket_counts.astype(np.uint64)
        return arrays.mix64(salted_keys)

    def _packed(self, batch: pa.RecordBatch, n_groups: int) -> pa.RecordBatch:
        lines = np.zeros(len(batch), _POSTING_DTYPE)
        for name in _COPIED_FIELDS:
            lines[name] = batch[name].to_numpy(zero_copy_only=False)
        # Field bits0 stores the bitmap XOR-folded to 64 bits. bits1 recovers the 128-bit fold, and the rest all 256 bits.
        bits0, bits1, bits2, bits3 = (
            batch[name].to_numpy().view(np.uint64) for name in _BITMAP_COLUMNS
        )
        is_wide = lines["size"] >= _WIDE_BITMAP_SIZE
        lines["bits0"], lines["bits1"] = bits0 ^ bits1 ^ bits2 ^ bits3, bits1 ^ bits3
        lines["bits2"], lines["bits3"] = bits2 * is_wide, bits3 * is_wide

        words, offsets = arrays.from_bytes(batch["prefix"], PACKED_WORD_DTYPE)
        group_ids, word_indices = _sort_with_indices(
            self._lanes(words, np.repeat(lines["line"], np.diff(offsets))) % n_groups
        )
        line_indices = arrays.parent_indices(offsets)[word_indices]
        postings = lines.take(line_indices)
        postings["word"] = words[word_indices]
        postings["rest"] -= word_indices - offsets[line_indices]
        starts = np.flatnonzero(arrays.run_starts(group_ids))
        blobs = arrays.as_bytes(postings, np.append(starts, len(group_ids)))
        return pa.record_batch(
            {"group": group_ids[starts].astype(np.int32), "postings": blobs}
        )

    def _windows(
        self, postings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort postings by bucket, size and ``turn``, and find each one's index range of compatible sizes in its bucket."""
        buckets = (self._lanes(postings["word"], postings["line"]) >> 32).view(
            np.int64
        ) & ~_SIZE_MASK
        line_order = np.lexsort((postings["line"], postings["turn"]))
        keys, order = _sort_with_indices(
            (buckets | np.minimum(postings["size"], _SIZE_MASK))[line_order]
        )
        sorted_postings = postings.take(line_order[order])
        min_sizes = np.ceil(
            self.threshold * sorted_postings["size"] - _ROUNDING_TOLERANCE
        )
        max_sizes = (
            (1 + 1 / self.threshold) * sorted_postings["rest"]
            - sorted_postings["size"]
            + _ROUNDING_TOLERANCE
        )
        min_keys, max_keys = (
            keys & ~_SIZE_MASK | size.clip(0, _SIZE_MASK).astype(np.int64)
            for size in (min_sizes, max_sizes)
        )
        return (
            sorted_postings,
            np.searchsorted(keys, min_keys),
            np.searchsorted(keys, max_keys, "right"),
        )

    def _pairs(self, postings: np.ndarray, top_k: int) -> Iterator[pa.RecordBatch]:
        """Scan each ``waiting`` posting's window in increasing steps, pruning most pairs with the folded bitmaps."""
        sorted_postings, starts, stops = self._windows(postings)
        target_count = min(max(self.family_lines, top_k + 1), len(sorted_postings))
        max_hamming = np.minimum(
            sorted_postings["size"] * (1 / self.threshold - 1) + _ROUNDING_TOLERANCE, 64
        ).astype(np.uint8)
        folded = np.pad(
            sorted_postings[_BITMAP_COLUMNS[0]], (0, len(sorted_postings) + _FIRST_STEP)
        )
        line_ranks = sorted_postings["turn"].copy()
        pending = np.flatnonzero(sorted_postings["waiting"] & (starts < stops))
        candidate_counts = np.zeros(len(sorted_postings), np.int64)
        batch_size = max(
            min(_PAIRS_PER_BLOCK // _FIRST_STEP, _RANKED_PAIRS // target_count), 1
        )
        for batch_start in range(0, len(pending), batch_size):
            probes = pending[batch_start : batch_start + batch_size]
            offset = 0
            candidates = []
            while len(probes):
                step = min(max(offset, _FIRST_STEP), _PAIRS_PER_BLOCK // len(probes))
                diff_bits = sliding_window_view(folded, step)[starts[probes] + offset]
                diff_bits ^= folded[probes, None]
                bitmap_matches = np.flatnonzero(
                    np.bitwise_count(diff_bits) <= max_hamming[probes, None]
                )
                a = probes[bitmap_matches // step]
                b = starts[a] + offset + bitmap_matches % step
                valid_indices = np.flatnonzero(
                    (b < stops[a])
                    & (a != b)
                    & (line_ranks.take(b, mode="clip") <= line_ranks[a])
                )
                if len(valid_indices):
                    candidates.append(
                        self._filtered(
                            sorted_postings, a[valid_indices], b[valid_indices]
                        )
                    )
                    np.add.at(candidate_counts, candidates[-1][0], 1)
                offset += step
                probes = probes[
                    (starts[probes] + offset < stops[probes])
                    & (candidate_counts[probes] < target_count)
                ]
            if candidates:
                yield _select_top_candidates(
                    sorted_postings,
                    *map(np.concatenate, zip(*candidates, strict=True)),
                    top_k,
                )

    def _filtered(
        self, postings: np.ndarray, probes: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the pairs that pass the length, positional and bitmap filters, with their Jaccard upper bounds."""
        a = postings.take(probes)
        b = postings.take(candidates)
        min_size = np.minimum(a["size"], b["size"])
        total_size = a["size"] + b["size"]
        folded_diff, odd_diff = (a[name] ^ b[name] for name in _BITMAP_COLUMNS[:2])
        bits2, bits3 = (
            (a[name] ^ b[name]) * (min_size >= _WIDE_BITMAP_SIZE)
            for name in _BITMAP_COLUMNS[2:]
        )
        hamming = np.bitwise_count(
            [folded_diff ^ odd_diff ^ bits2, odd_diff ^ bits3, bits2, bits3]
        ).sum(axis=0, dtype=np.int16)
        max_overlap = np.minimum.reduce(
            [min_size, a["rest"], b["rest"], (total_size - hamming) >> 1]
        )
        upper_bounds = max_overlap / (total_size - max_overlap)
        is_candidate = (upper_bounds >= self.threshold - _ROUNDING_TOLERANCE) & (
            a["line"] != b["line"]
        )
        return (
            probes[is_candidate],
            candidates[is_candidate],
            upper_bounds[is_candidate],
        )


def _select_top_candidates(
    postings: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    upper_bounds: np.ndarray,
    top_k: int,
) -> pa.RecordBatch:
    order = np.lexsort((-upper_bounds, a))
    offsets = np.append(np.flatnonzero(arrays.run_starts(a[order])), len(a))
    counts = np.diff(offsets)
    is_top_k = arrays.positions_in_list(offsets) < top_k
    a, b, upper_bounds = (values[order[is_top_k]] for values in (a, b, upper_bounds))
    return pa.record_batch(
        {
            "a": postings["line"][a],
            "b": postings["line"][b],
            "word": arrays.as_bytes(postings["word"][a], np.arange(len(a) + 1)),
            "promise": upper_bounds,
            "paused": np.repeat(counts > top_k, counts)[is_top_k],
        }
    )


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort keys, which must be below 2**32, and return them with their original indices."""
    packed = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    return (packed >> 32).view(np.int64), (packed & 0xFFFFFFFF).view(np.int64)
