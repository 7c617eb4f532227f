"""Quality filters for repetitive text, computed with a word-level suffix array.

Each document is evaluated independently, so the job runs in a single pass without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from samewise.llm.arrays import (
    as_lists,
    as_struct,
    from_strings,
    list_sums,
    parent_indices,
)
from samewise.llm.batches import map_documents, make_text_udf
from samewise.llm.suffix_array import SuffixArray
from samewise.llm.words import Words

# Characters that are typical of markup and spam.
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3

_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, n_repeats long, longest_repeat long, covered_fraction double,
    repeat_spans array<struct<start: long, stop: long>>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds on document length and repeated content.

    The base rules require at least ``min_words`` words, with at most ``max_window_percent`` percent of
    them in repeated trigrams. A document that passes is then checked for maximal repeats of at least
    ``min_repeat_words`` words, whose occurrences may overlap: together they may cover at most
    ``max_covered_fraction`` of its word characters, and none may exceed ``max_repeat_words`` words.
    All thresholds are inclusive.
    """

    min_words: int = 50
    max_window_percent: int = 50
    min_repeat_words: int = 5
    max_covered_fraction: float = 0.35
    max_repeat_words: int = 200

    def __post_init__(self) -> None:
        if self.min_repeat_words < 1:
            raise ValueError("min_repeat_words must be at least 1")

    def measure(self, docs: DataFrame) -> DataFrame:
        """Compute metrics for each row of ``docs``, regardless of its id. All metrics are zero for null or empty text.

        ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``repeat_spans`` is
        the union of all repeats, as half-open ranges of word positions. ``kept`` is true if all rules pass.
        """
        return map_documents(docs, make_text_udf(self._measures, _METRICS_SCHEMA))

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to the rows that pass all rules."""
        return docs.where(
            make_text_udf(self._measures, _METRICS_SCHEMA)("text")["kept"]
        )

    def _measures(self, texts: pa.Array) -> dict:
        words = Words.of(texts)
        # Give each document a disjoint alphabet and a trailing sentinel so that repeats never span documents.
        offsets = words.offsets + np.arange(len(words.offsets))
        doc_indices = parent_indices(offsets)
        suffix_array = SuffixArray.of(
            doc_indices << 32
            | np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
        )
        word_lengths = np.insert(words.lengths(), words.offsets[1:], 0)

        starts, repeat_lengths = suffix_array.maximal_repeats(self.min_repeat_words)
        longest_repeat = np.zeros(len(texts), np.int64)
        np.maximum.at(longest_repeat, doc_indices[starts], repeat_lengths)
        covered = suffix_array.covered(self.min_repeat_words)
        word_chars = list_sums(word_lengths, offsets)
        coverage = list_sums(word_lengths * covered, offsets) / np.maximum(
            word_chars, 1
        )

        n_repeat_words = list_sums(suffix_array.covered(WINDOW_WORDS), offsets)
        base_failed = (words.counts < self.min_words) | (
            100 * n_repeat_words > self.max_window_percent * words.counts
        )
        return {
            "n_words": words.counts,
            "word_chars": word_chars,
            "n_symbols": _symbol_counts(texts),
            "n_dup_lines": [
                _count_duplicate_lines(text)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed
            & (coverage <= self.max_covered_fraction)
            & (longest_repeat <= self.max_repeat_words),
            "n_repeats": np.bincount(doc_indices[starts], minlength=len(texts)),
            "longest_repeat": longest_repeat,
            "covered_fraction": coverage,
            "repeat_spans": _covered_spans(covered, doc_indices, offsets),
        }


def _symbol_counts(texts: pa.Array) -> np.ndarray:
    data, offsets = from_strings(texts)
    symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
    return np.diff(np.searchsorted(symbol_positions, offsets))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _covered_spans(
    covered: np.ndarray, doc_indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return the contiguous spans of covered positions in each document. The trailing sentinel is never covered."""
    starts, stops = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).T
    doc_starts = offsets[doc_indices[starts]]
    return as_lists(
        as_struct(start=starts - doc_starts, stop=stops - doc_starts),
        np.searchsorted(starts, offsets),
    )
