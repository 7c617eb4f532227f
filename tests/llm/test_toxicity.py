"""Tests for toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import math
from collections import Counter
from itertools import product

import pytest

from samewise.llm import queries
from samewise.llm.folding import fold
from samewise.llm.toxicity import Lexicon, PhraseMatcher
from tests.helpers import row_multiset, table
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    read_input_rows,
    prose,
)

MATCHER = PhraseMatcher(
    ["idiot*", "loser", "trash", "fail", "get lost"], ["trash can", "idiot proof*"]
)


@pytest.mark.parametrize(
    "text, hits",
    [
        ("You IDIOT!! Idiots, loser$$$", {"idiot*": 2, "loser": 1}),
        ("1d10t id!ot l0$3r 1oser tr@5h", {"idiot*": 2, "loser": 2, "trash": 1}),
        (
            "\u0456d\u0456\u043et ＬＯＳＥＲ 𝐭𝐫𝐚𝐬𝐡 lo\u200bsér",
            {"idiot*": 1, "loser": 2, "trash": 1},
        ),
        ("loser loser\nloser", {"loser": 3}),
        ("Get\n  lost.", {"get lost": 1}),
        ("closer losers fall trashy 10537", {}),
        ("a trash can and an idiot-proofed lid", {}),
        ("trash, by the tr4sh can; trash candy", {"trash": 2}),
        ("", {}),
    ],
)
def test_matches_obfuscated_terms_but_not_substrings_or_exception_phrases(text, hits):
    assert MATCHER.count(fold(text)) == Counter(hits)


def test_rejects_phrase_without_words():
    with pytest.raises(ValueError, match="has no word"):
        PhraseMatcher(["..."], [])


def test_weights_are_summed_and_normalised_by_length(spark):
    docs_df = make_documents_df(
        spark, [(n, "loser trash loser" + " fine" * (n - 3)) for n in (3, 100, 900)]
    )
    scored_rows = sorted(
        Lexicon({"loser": 4.0, "trash": 2.0}, bias=-3.0).score(docs_df).collect()
    )
    assert [row.hits for row in scored_rows] == [[("loser", 2), ("trash", 1)]] * 3
    expected = [1 / (1 + math.exp(3 - 1000 / (100 + n))) for n in (3, 100, 900)]
    assert [row.score for row in scored_rows] == pytest.approx(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)], EDGE_CASE_DOCUMENTS])
def test_edge_cases_get_baseline_score(spark, rows):
    scored_df = (
        Lexicon({"loser": 4.0}, bias=-3.0)
        .score(make_documents_df(spark, rows))
        .select("doc_id", "score")
    )
    assert row_multiset(scored_df) == row_multiset(
        (doc_id, 1 / (1 + math.exp(3))) for doc_id, _ in rows
    )


def test_learned_stem_matches_unseen_word_forms(spark):
    insults = {
        i: f" zorgb{prose(100 + i, 1)} zorgb{prose(200 + i, 1)}"
        for i in range(0, 80, 4)
    }
    docs_df = make_documents_df(
        spark, [(i, prose(i, 80) + insults.get(i, "")) for i in range(80)]
    )
    lexicon = Lexicon.fit(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id % 4 = 0) AS label")
    )
    unseen_df = make_documents_df(
        spark, [(1, prose(500, 80) + " Z0RGBISH zorgbly"), (2, prose(501, 80))]
    )
    assert [row.score > 0.5 for row in sorted(lexicon.score(unseen_df).collect())] == [
        True,
        False,
    ]


def fit_lexicon(spark, extra_texts: list[str], label: int) -> Lexicon:
    """Fit a lexicon on 80 short documents, a quarter of them toxic, plus ``extra_texts`` labelled ``label``."""
    rows = [(i, prose(i, 80) + " zorgb zorgb" * (i % 4 == 0)) for i in range(80)]
    docs_df = make_documents_df(spark, [*rows, *enumerate(extra_texts, 80)])
    return Lexicon.fit(
        docs_df,
        docs_df.selectExpr(
            "doc_id", f"if(doc_id < 80, int(doc_id % 4 = 0), {label}) AS label"
        ),
    )


@pytest.mark.parametrize("ending", ["", " {}"], ids=["copies", "near copies"])
def test_heavily_duplicated_long_toxic_text_does_not_displace_terms(spark, ending):
    lexicon = fit_lexicon(
        spark, [prose(300, 3_500) + ending.format(n) for n in range(40)], label=1
    )
    unseen_df = make_documents_df(
        spark, [(1, prose(500, 80) + " zorgb zorgb"), (2, prose(501, 80))]
    )
    assert "zorgb" in lexicon.weights
    assert [row.score > 0.5 for row in sorted(lexicon.score(unseen_df).collect())] == [
        True,
        False,
    ]


@pytest.mark.parametrize("label", [0, 1])
def test_duplicate_texts_do_not_change_fitted_lexicon(spark, label):
    baseline, with_duplicates = (
        fit_lexicon(spark, [prose(300, 3_500) + " zorgb"] * n, label) for n in (1, 40)
    )
    assert "zorgb" in baseline.weights and with_duplicates == baseline


def test_learns_all_predictive_terms_without_vocabulary_limit(spark):
    insults = ["".join(letters) for letters in product("bcfgjkmpqvwxyz", repeat=3)]
    toxic_rows = [(n, f"{word} {n}") for n, word in enumerate(insults * 2)]
    docs_df = make_documents_df(
        spark, toxic_rows + [(-n, f"fine {n}") for n in range(1, 6_000)]
    )
    lexicon = Lexicon.fit(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id >= 0) AS label")
    )
    assert set(lexicon.weights) == set(insults)


def test_fit_without_toxic_examples_gives_empty_lexicon_and_low_score(spark):
    docs_df = make_documents_df(spark, [(1, "loser")])
    lexicon = Lexicon.fit(
        docs_df, table(spark, "doc_id long, label int", []), exceptions=()
    )
    assert not lexicon.weights and lexicon.score(docs_df).first().score < 0.1


def test_query_f1_score_on_held_out_labels(spark, data_dir):
    labels = dict(read_input_rows(data_dir / "sf0.1", "labels", "doc_id", "toxic"))
    held_out_rows = (
        queries.toxicity_scores(spark, str(data_dir / "sf0.1"))
        .where("held_out")
        .collect()
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in held_out_rows
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.9
    )
