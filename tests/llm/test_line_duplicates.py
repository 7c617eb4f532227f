import random

import numpy as np
import pytest

from samewise.llm import queries
from samewise.llm.line_duplicates import remove_similar_lines
from samewise.llm.line_sets import SLOT_BITS, _sort_words_by_frequency
from samewise.settings import overridden
from tests.helpers import row_multiset, measure_shuffle_writes
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    read_input_rows,
    meets_jaccard_threshold,
    words_of,
)


def brute_force_deduplicate_lines(rows: list[tuple], percent: int = 80) -> list[tuple]:
    seen_word_sets, deduped_texts = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        retained_lines = []
        for line in (row[1] or "").split("\n"):
            words = frozenset(words_of(line, lower=True))
            if not any(
                meets_jaccard_threshold(words, other, percent)
                for other in seen_word_sets
            ):
                retained_lines.append(line)
            seen_word_sets.add(words)
        deduped_texts[row] = "\n".join(retained_lines)
    return [(row[0], deduped_texts[row]) for row in rows]


def make_near_duplicate_line_docs(seed: int) -> list[tuple]:
    """Generate documents from random edits of a few base lines, with word counts on both sides of powers of two."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    base_lines = [
        rng.sample(vocabulary, size) for size in (1, 4, 5, 9, 17, 33, 66, 135)
    ]

    def make_edited_line() -> str:
        words = rng.choice(base_lines)
        n_removed, n_added = (rng.randint(0, len(words) // 4) for _ in range(2))
        return " ".join(
            rng.sample(words, len(words) - n_removed) + rng.sample(vocabulary, n_added)
        )

    return [
        (i, "\n".join(make_edited_line() for _ in range(4)))
        for i in rng.sample(range(1000), 80)
    ]


@pytest.mark.parametrize("percent, family_lines", [(80, 64), (60, 4)])
def test_removes_exactly_the_lines_with_an_earlier_match(spark, percent, family_lines):
    rows = make_near_duplicate_line_docs(percent)
    deduped_rows = remove_similar_lines(
        make_documents_df(spark, rows), percent / 100, family_lines
    ).collect()
    assert row_multiset(row[:2] for row in deduped_rows) == row_multiset(
        brute_force_deduplicate_lines(rows, percent)
    )
    word_sets = {
        (i, line_no): set(line.split())
        for i, text in rows
        for line_no, line in enumerate(text.split("\n"))
    }
    for line_key, match_key in (
        ((row.doc_id, entry[0]), entry[1:])
        for row in deduped_rows
        for entry in row.removed
    ):
        assert match_key < line_key and meets_jaccard_threshold(
            word_sets[line_key], word_sets[match_key], percent
        )


def test_large_data_strategies_match_brute_force(spark, tiny_limits):
    rows = make_near_duplicate_line_docs(1)
    deduped_df = remove_similar_lines(
        make_documents_df(spark, rows), family_lines=8
    ).select("doc_id", "text")
    assert row_multiset(deduped_df) == row_multiset(brute_force_deduplicate_lines(rows))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [*EDGE_CASE_DOCUMENTS, (10, "a b c d\n\nD C B A e\n\nb c d e f a\na b c\nONE")],
    ],
)
def test_edge_cases_match_brute_force(spark, rows):
    deduped_df = remove_similar_lines(make_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert row_multiset(deduped_df) == row_multiset(brute_force_deduplicate_lines(rows))


def test_deduplicates_large_cluster_without_enumerating_all_pairs(spark):
    shared_prefix = " ".join(f"w{i}" for i in range(20))
    docs_df = spark.range(50_000).selectExpr(
        "id AS doc_id", f"'{shared_prefix} own' || id AS text"
    )
    assert row_multiset(
        remove_similar_lines(docs_df).where("text != ''").select("doc_id")
    ) == row_multiset([(0,)])


def test_prefix_words_are_not_shuffled_row_by_row(spark):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(2_000)]
    lines = [" ".join(rng.sample(vocabulary, 100)) for _ in range(2_000)]
    docs_df = make_documents_df(
        spark, [(i, "\n".join(lines[i::100])) for i in range(100)]
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            0
            < measure_shuffle_writes(
                spark, lambda: remove_similar_lines(docs_df).collect()
            )["rows"]
            < 4 * len(lines)
        )


def test_finds_match_among_many_false_positive_candidates(spark):
    """Word sets this large saturate their bitmaps, so unrelated lines pass the candidate filters."""
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(6_000)]
    word_sets = [rng.sample(vocabulary, 4_200) for _ in range(140)]
    near_duplicates = [
        words[450:] + sorted(set(vocabulary) - set(words))[:450]
        for words in word_sets[::14]
    ]
    rows = [(i, " ".join(words)) for i, words in enumerate(word_sets + near_duplicates)]
    removed_df = (
        remove_similar_lines(make_documents_df(spark, rows))
        .where("text = ''")
        .select("doc_id")
    )
    assert row_multiset(removed_df) == row_multiset((i,) for i in range(140, 150))


def test_words_with_same_hash_prefix_remain_distinct():
    hashes = np.array([3, 1, 3, 2, 1 << 63, 2, 2], np.uint64)
    offsets = np.array([0, 5, 5, 7])
    words, _, offsets = _sort_words_by_frequency(
        hashes, offsets, np.zeros(1 << SLOT_BITS, np.uint8)
    )
    assert (words.tolist(), offsets.tolist()) == ([1, 2, 3, 1 << 63, 2], [0, 4, 4, 5])


def test_query_matches_brute_force(spark, data_dir):
    rows = read_input_rows(data_dir / "sf0.001", "documents", "doc_id", "text")
    deduped_df = queries.deduplicated_lines(spark, str(data_dir / "sf0.001"))
    assert row_multiset(deduped_df.select("doc_id", "text")) == row_multiset(
        brute_force_deduplicate_lines(rows)
    )
