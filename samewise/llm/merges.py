"""Byte-pair encoding (BPE): build subwords by merging adjacent symbols in rank order (Sennrich et al., 2016)."""

import heapq
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
import pyarrow as pa

from samewise.llm.arrays import as_strings, from_lists, from_strings, rows_as_lists

# Up to this many symbols, a linear scan for the lowest-ranked pair is cheaper than maintaining a heap.
MAX_LINEAR_SCAN_SYMBOLS = 48
NO_MERGE = np.iinfo(np.int32).max

# Encoders use larger slices than other operators, since each distinct word is encoded once per slice.
ENCODER_SLICE_BYTES = 4 << 20


class MergeTable:
    """BPE merge rules, mapping each symbol pair to its rank and merged symbol.

    Every adjacent pair in a sequence is a merge candidate. The pair with the lowest rank merges first,
    leftmost on ties, and the pairs that the new symbol forms with its neighbours become candidates.
    """

    def __init__(self, rules: Iterable[tuple[int, int, int, int]]) -> None:
        """Build the table from (left symbol, right symbol, rank, merged symbol) rules."""
        left, right, ranks, merged = np.array(list(rules), np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left << 32 | right)
        # Looking up a pair with no rule returns -1, which indexes the trailing ``NO_MERGE`` sentinel.
        self._ranks = np.append(ranks, NO_MERGE).astype(np.int32)
        self._merged = merged.astype(np.int32)

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Merge each symbol sequence until no rule applies. Negative symbols never merge."""
        symbols, sizes = symbols.astype(np.int32), np.diff(offsets)
        long_ids = np.flatnonzero(sizes > MAX_LINEAR_SCAN_SYMBOLS)
        result_ids = [long_ids]
        results = [
            pa.array(
                [self._by_heap(symbols[offsets[i] : offsets[i + 1]]) for i in long_ids],
                pa.list_(pa.int32()),
            )
        ]

        # Short sequences are processed together as rows of a matrix that shrinks by one column per merge.
        max_width = min(sizes.max(initial=0), MAX_LINEAR_SCAN_SYMBOLS)
        active_ids = np.empty(0, np.int64)
        rows = np.empty((0, max_width), np.int32)
        pair_ranks = np.empty((0, max(max_width - 1, 0)), np.int32)
        for width in range(max_width, -1, -1):
            new_ids = np.flatnonzero(sizes == width)
            new_rows = symbols[offsets[new_ids, None] + np.arange(width)]
            active_ids = np.concatenate([active_ids, new_ids])
            rows = np.concatenate([rows[:, :width], new_rows])
            can_merge = np.zeros(len(rows), bool)
            if width > 1:
                pair_ranks = np.concatenate(
                    [
                        pair_ranks,
                        self._ranks[self._rules(new_rows[:, :-1], new_rows[:, 1:])],
                    ]
                )
                can_merge = pair_ranks.min(axis=1) < NO_MERGE
            result_ids.append(active_ids[~can_merge])
            results.append(rows_as_lists(rows[~can_merge]))
            active_ids = active_ids[can_merge]
            rows = rows[can_merge]
            if width > 1:
                rows, pair_ranks = self._merge_best(rows, pair_ranks[can_merge])
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(result_ids)))

    def _rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        ).reshape(left.shape)

    def _merge_best(
        self, rows: np.ndarray, pair_ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pair in each row and look up the ranks of the new pairs on either side."""
        num_rows, width = pair_ranks.shape
        row_indices = np.arange(num_rows)
        best = pair_ranks.argmin(axis=1)
        merged = self._merged[
            self._rules(rows[row_indices, best], rows[row_indices, best + 1])
        ]
        before_merge = np.arange(width) < best[:, None]
        rows = np.where(before_merge, rows[:, :-1], rows[:, 1:])
        rows[row_indices, best] = merged
        pair_ranks = np.where(
            before_merge[:, :-1], pair_ranks[:, :-1], pair_ranks[:, 1:]
        )
        for pair in (best - 1, best):
            row = np.flatnonzero((pair >= 0) & (pair < width - 1))
            pair_ranks[row, pair[row]] = self._ranks[
                self._rules(rows[row, pair[row]], rows[row, pair[row] + 1])
            ]
        return rows, pair_ranks

    def _by_heap(self, sequence: np.ndarray) -> list[int]:
        """Merge one long sequence in O(n log n), skipping heap entries made stale by earlier merges."""
        symbols = [*sequence.tolist(), None]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        heap = []

        def push_candidate(pos: int) -> None:
            pair = symbols[pos], symbols[next_pos[pos]]
            if pair[1] is not None and (key := pair[0] << 32 | pair[1]) in self._pairs:
                rule = self._pairs.get_loc(key)
                heapq.heappush(
                    heap, (self._ranks.item(rule), pos, pair, self._merged.item(rule))
                )

        for pos in range(len(sequence)):
            push_candidate(pos)
        while heap:
            _, pos, pair, merged = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if (symbols[pos], symbols[right_pos]) == pair:
                symbols[pos], symbols[right_pos] = merged, None
                next_pos[pos] = next_pos[right_pos]
                prev_pos[next_pos[pos]] = pos
                push_candidate(pos)
                if pos:
                    push_candidate(prev_pos[pos])
        return [symbol for symbol in symbols if symbol is not None]


def encode_by_segments(
    texts: pa.Array,
    can_split: np.ndarray,
    encode: Callable[[pa.Array], pa.ListArray],
    end_id: int | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids and offsets of ``texts``, passing each distinct segment to ``encode`` only once.

    ``can_split[a, b]`` means that no token spans the boundary between byte ``a`` and a following byte ``b``.
    """
    data, offsets = from_strings(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = as_strings(data, boundaries, pa.string()).dictionary_encode()
    ids, id_offsets = from_lists(encode(segments.dictionary).take(segments.indices))
    id_offsets = id_offsets[np.searchsorted(boundaries, offsets)]
    if end_id is None:
        return ids, id_offsets
    return np.insert(ids, id_offsets[1:], end_id), id_offsets + np.arange(
        len(id_offsets)
    )
