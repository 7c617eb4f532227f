"""Enhanced suffix array over a batch of texts (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from dataclasses import dataclass

import numpy as np

from samewise.llm.arrays import run_starts


@dataclass(frozen=True)
class SuffixArray:
    """Suffix array (``order``) of ``symbols``, with each suffix's longest common prefix length with the previous one (``lcp``)."""

    symbols: np.ndarray
    order: np.ndarray
    lcp: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> "SuffixArray":
        """Build the suffix and LCP arrays for a sequence that ends in a unique sentinel."""
        order = _build_suffix_array(symbols)
        return cls(symbols, order, _build_lcp_array(symbols, order))

    def maximal_repeats(self, min_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one start position and the length of each maximal repeat of at least ``min_length`` symbols.

        A repeat is maximal if extending it would lose an occurrence. Each LCP interval is a right-maximal
        repeat, and is also left-maximal if its suffixes are not all preceded by the same symbol.
        """
        lengths, first, last = _lcp_intervals(self.lcp, min_length)
        left_contexts = np.cumsum(run_starts(self.symbols[self.order - 1]))
        is_maximal = left_contexts[last] > left_contexts[first]
        return self.order[first[is_maximal]], lengths[is_maximal]

    def covered(self, min_length: int) -> np.ndarray:
        """Return a mask of the positions covered by any maximal repeat of at least ``min_length`` symbols.

        The innermost LCP interval containing a suffix gives its longest match. This avoids enumerating
        occurrences, which can be quadratic in number.
        """
        longest_match = np.maximum(self.lcp, np.append(self.lcp[1:], 0))
        ends = np.zeros(len(self.order), np.int64)
        repeat_ranks = np.flatnonzero(longest_match >= min_length)
        ends[self.order[repeat_ranks]] = (
            self.order[repeat_ranks] + longest_match[repeat_ranks]
        )
        return np.maximum.accumulate(ends) > np.arange(len(ends))


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes (Larsson and Sadakane, 2007)."""
    order = np.argsort(symbols)
    keys = symbols[order]
    slots = np.arange(len(order))
    rank = np.empty_like(order)
    depth = 1
    while len(slots):
        is_group_start = run_starts(keys)
        rank[order[slots]] = np.maximum.accumulate(np.where(is_group_start, slots, 0))
        slots = slots[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = order[slots]
        keys = rank[tied] * len(order) + rank[tied + depth]
        key_order = np.argsort(keys)
        order[slots], keys, depth = tied[key_order], keys[key_order], 2 * depth
    return order


def _build_lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Build the LCP array from its irreducible values (Kärkkäinen, Manzini and Puglisi, 2009).

    If two adjacent suffixes are preceded by the same symbol, their match ends at the same position as that of
    the suffixes starting one symbol earlier. Only the remaining pairs are compared, in windows that double in width.
    """
    irreducible = np.flatnonzero(run_starts(symbols[order - 1]))[1:]
    starts, prev_starts = order[irreducible], order[irreducible - 1]
    ends, match_length = np.arange(len(order)), 0
    while len(starts):
        window = np.arange(match_length, 2 * match_length + 1)
        current, previous = (
            symbols.take(suffixes[:, None] + window, mode="clip")
            for suffixes in (starts, prev_starts)
        )
        mismatches = current != previous
        ends[starts] = starts + match_length + mismatches.argmax(axis=1)
        still_matching = ~mismatches.any(axis=1)
        starts, prev_starts, match_length = (
            starts[still_matching],
            prev_starts[still_matching],
            2 * match_length + 1,
        )
    return np.maximum.accumulate(ends)[order] - order


def _lcp_intervals(lcp: np.ndarray, min_length: int) -> np.ndarray:
    """Return the prefix lengths, first ranks and last ranks of the LCP intervals sharing at least ``min_length`` symbols."""
    heights = np.append(np.where(lcp >= min_length, lcp, 0), 0)
    change_points = np.flatnonzero(np.diff(heights)) + 1
    closed_intervals, open_intervals = [], [(0, 0)]
    for rank, height in zip(change_points.tolist(), heights[change_points].tolist()):
        first = rank - 1
        while height < open_intervals[-1][0]:
            length, first = open_intervals.pop()
            closed_intervals += length, first, rank - 1
        if height > open_intervals[-1][0]:
            open_intervals.append((height, first))
    return np.array(closed_intervals, np.int64).reshape(-1, 3).T
