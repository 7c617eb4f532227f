import math
from collections import Counter

import pytest

from samewise.llm import queries
from samewise.llm.backoff_scores import BackoffModel, Corpus
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    read_input_rows,
    words_of,
)


def ngram_counts(texts: list, order: int) -> Counter:
    """Count n-grams up to ``order``. The empty n-gram holds the total word count."""
    counts = Counter()
    for words in map(words_of, texts):
        for end in range(1, len(words) + 1):
            counts.update(
                tuple(words[end - n : end]) for n in range(min(order, end) + 1)
            )
    return counts


def log_score(
    text: str | None, counts: Counter, order: int, leave_one_out: bool
) -> float:
    excluded_counts = ngram_counts([text] * leave_one_out, order)

    def backoff_score(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(counts[()] - excluded_counts[()], 1)
        count = counts[ngram] - excluded_counts[ngram]
        return (
            count / (counts[ngram[:-1]] - excluded_counts[ngram[:-1]])
            if count
            else 0.4 * backoff_score(ngram[1:])
        )

    words = words_of(text)
    return sum(
        math.log10(backoff_score(tuple(words[max(end - order, 0) : end])))
        for end in range(1, len(words) + 1)
    )


def assert_scores(
    scored_df, rows: list[tuple], train_rows: list[tuple], order: int
) -> None:
    counts = ngram_counts([text for _, text in train_rows], order)
    leave_one_out = rows is train_rows
    expected = sorted(
        (str(i), len(words_of(text)), log_score(text, counts, order, leave_one_out))
        for i, text in rows
    )
    actual = sorted(
        (str(row.doc_id), row.n_words, row.log10_score) for row in scored_df.collect()
    )
    assert actual == [
        (doc_id, n_words, pytest.approx(score)) for doc_id, n_words, score in expected
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "alone")], EDGE_CASE_DOCUMENTS])
def test_leave_one_out_scoring_handles_edge_cases(spark, rows):
    assert_scores(
        BackoffModel.fit(
            Corpus.of(make_documents_df(spark, rows), block_bytes=300), order=2
        ).score(),
        rows,
        rows,
        2,
    )


def test_scores_unseen_documents_with_full_training_counts(spark):
    train_rows = [(1, "the cat sat on the mat"), (2, "the cat ran")]
    rows = [(1, "the cat sat on"), (2, "mat the dog"), (3, "")]
    model = BackoffModel.fit(
        Corpus.of(make_documents_df(spark, train_rows)), order=4, min_count=1
    )
    scored_df = model.score(Corpus.of(make_documents_df(spark, rows)))
    assert_scores(scored_df, rows, train_rows, 4)
    fluent, garbled, empty = sorted(scored_df.collect())
    assert (fluent.matches, garbled.matches) == ([4, 3, 2, 1], [2, 0, 0, 0])
    assert (
        fluent.perplexity == pytest.approx((3 / 9 * 2 / 3 * 1 / 2) ** -0.25)
        and empty.perplexity is None
    )


def test_query_matches_brute_force(spark, data_dir):
    rows = read_input_rows(data_dir / "sf0.001", "documents", "doc_id", "text")
    assert_scores(
        queries.language_model_scores(spark, str(data_dir / "sf0.001")), rows, rows, 3
    )
