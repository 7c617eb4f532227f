from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from samewise.llm import queries
from samewise.llm.repetition import RepetitionRules
from samewise.llm.suffix_array import SuffixArray
from tests.helpers import row_multiset
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    read_input_rows,
    prose,
    words_of,
)


def repeated_ngram_positions(words: list, n: int) -> set[int]:
    ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(n)
    }


def expected_measures(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_chars = sum(map(len, words))
    n_repeated_words = len(repeated_ngram_positions(words, 3))
    base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    repeat_fraction = sum(
        len(words[i]) for i in repeated_ngram_positions(words, 5)
    ) / max(n_chars, 1)
    is_kept = (
        not base_failed
        and repeat_fraction <= 0.35
        and not (repeat_fraction and repeated_ngram_positions(words, 201))
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        doc_id,
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
        is_kept,
        repeat_fraction,
    )


@given(st.lists(st.integers(0, 2), max_size=30), st.integers(1, 4))
@settings(deadline=None)
def test_suffix_array_finds_maximal_repeats_and_covered_positions(sequence, min_length):
    symbols = [*sequence, 9]
    starts_by_substring = defaultdict(list)
    for i in range(len(sequence)):
        for j in range(i + min_length, len(symbols)):
            starts_by_substring[tuple(symbols[i:j])].append(i)
    maximal_repeats = {
        repeat: starts
        for repeat, starts in starts_by_substring.items()
        if len({symbols[i - 1] for i in starts}) > 1
        and len({symbols[i + len(repeat)] for i in starts}) > 1
    }
    suffix_array = SuffixArray.of(np.array(symbols))
    assert suffix_array.order.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )
    assert sorted(
        tuple(symbols[i : i + n])
        for i, n in zip(*suffix_array.maximal_repeats(min_length))
    ) == sorted(maximal_repeats)
    covered_positions = {
        i + k
        for repeat, starts in maximal_repeats.items()
        for i in starts
        for k in range(len(repeat))
    }
    assert set(np.flatnonzero(suffix_array.covered(min_length))) == covered_positions


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [*EDGE_CASE_DOCUMENTS, (10, "la " * 3_000), (11, "a #\n \n \na #\nb\r\nb\n<>")],
    ],
)
def test_edge_cases_match_brute_force(spark, rows):
    metrics_df = (
        RepetitionRules()
        .measure(make_documents_df(spark, rows))
        .drop("n_repeats", "longest_repeat", "repeat_spans")
    )
    assert row_multiset(metrics_df) == row_multiset(
        expected_measures(*row) for row in rows
    )


def test_query_matches_brute_force(spark, data_dir):
    metrics_df = queries.repetition_verdicts(spark, str(data_dir / "sf0.001")).drop(
        "n_repeats", "longest_repeat"
    )
    rows = read_input_rows(data_dir / "sf0.001", "documents", "doc_id", "text")
    assert row_multiset(metrics_df) == row_multiset(
        expected_measures(*row) for row in rows
    )


def test_each_repeat_limit_rejects_document_that_passes_base_rules(spark):
    def make_text_with_repeat(repeat_length: int, gap_length: int) -> str:
        return f"{prose(1, repeat_length)} {prose(2, gap_length)} {prose(1, repeat_length)}"

    docs_df = make_documents_df(
        spark,
        enumerate(
            [
                make_text_with_repeat(200, 2_000),
                make_text_with_repeat(201, 2_000),
                make_text_with_repeat(22, 56),
            ]
        ),
    )
    at_limit, over_length_limit, over_fraction_limit = sorted(
        RepetitionRules().measure(docs_df).collect()
    )
    assert not (
        at_limit.base_failed
        or over_length_limit.base_failed
        or over_fraction_limit.base_failed
    )
    assert (over_length_limit.n_repeats, over_length_limit.longest_repeat) == (1, 201)
    assert over_fraction_limit.repeat_spans == [(0, 22), (78, 100)]
    assert row_multiset(RepetitionRules().keep(docs_df)) == row_multiset(
        docs_df.where("doc_id = 0")
    )
