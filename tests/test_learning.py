import math
import random

import pytest
from pyspark.sql import functions as F

from samewise.learning.classifier import PairClassifier, train_and_test
from samewise.learning.evidence import publication_agreement, with_offer_features
from samewise.learning.match_weights import MatchWeights
from tests.helpers import row_multiset, table

PAIRS_SCHEMA = "id_a int, id_b int"


def test_held_out_labels_do_not_leak_into_saved_model(spark, tmp_path):
    candidates = table(
        spark,
        f"{PAIRS_SCHEMA}, features array<double>",
        [(n, n, [n % 10 / 10]) for n in range(100)],
    )
    original_gold = [(n, n) for n in range(100) if n % 10 < 4]
    flipped_gold = [(n, n) for n in range(100) if (n % 10 < 4) == (n < 80)]
    original_result, flipped_result = (
        train_and_test(
            candidates,
            table(spark, PAIRS_SCHEMA, gold),
            F.col("id_a") >= 80,
            F.lit(True),
            str(tmp_path / name),
        )
        for name, gold in (("honest", original_gold), ("flipped", flipped_gold))
    )
    assert row_multiset(original_result) == row_multiset(flipped_result)
    assert row_multiset(
        original_result.where("is_match").select("id_a", "id_b")
    ) == row_multiset(original_gold[-8:])
    loaded_model = PairClassifier.load(spark, str(tmp_path / "honest"))
    assert row_multiset(
        loaded_model.predict(candidates.where("id_a >= 80")).drop("features")
    ) == row_multiset(original_result)


@pytest.mark.parametrize(
    "labels, verdict",
    [([], False), ([False], False), ([True], True), ([True, True, False], True)],
)
def test_degenerate_training_data_produces_constant_model(spark, labels, verdict):
    model = PairClassifier.fit(
        table(
            spark,
            "features array<double>, is_gold boolean",
            [([1.0], x) for x in labels],
        )
    )
    assert (
        model.predict(table(spark, "features array<double>", [([1.0],)]))
        .first()
        .is_match
        is verdict
    )


def test_em_recovers_weights_from_simulated_pairs(spark):
    rng = random.Random(0)
    agreement_probs = {"x": (0.95, 0.1), "y": (0.8, 0.3), "z": (0.9, 0.05)}
    rows = [
        [
            None if rng.random() < 0.2 else int(rng.random() < probs[n % 4 > 0])
            for probs in agreement_probs.values()
        ]
        for n in range(40_000)
    ]
    model = MatchWeights.fit(table(spark, "x int, y int, z int", rows))
    assert model.prior == pytest.approx(math.log(1 / 3), abs=0.1)
    for name, (m_prob, u_prob) in agreement_probs.items():
        assert model.weights[name][1] == pytest.approx(
            math.log(m_prob / u_prob), abs=0.15
        )
    all_null_df = table(spark, "x int, y int, z int", [(None, None, None)])
    assert all_null_df.select(model.probability()).first()[0] == pytest.approx(
        0.25, abs=0.02
    )


def test_publication_agreement_handles_initials_acronyms_and_two_digit_years(spark):
    paper_type = (
        "struct<title: string, authors: string, venue: string, pub_year: string>"
    )
    original = (
        "Fast Joins for Sets",
        "Ann Lée, Bo Kim",
        "Journal of Very Large Data",
        "1999",
    )
    cases = {
        ("fast joins …", "A Lee et al.", "Proc. VLD 1999", "'99"): (2, 2, 1, 2),
        ("Slow Sorts", "Cy Ong", "Journal of Logic", "2000"): (0, 0, 0, 1),
        ("…", None, "", "n.d."): (None, None, None, None),
    }
    pairs = table(
        spark,
        f"a {paper_type}, b {paper_type}",
        [(original, candidate) for candidate in cases],
    )
    assert [
        tuple(row) for row in pairs.select(*publication_agreement().values()).collect()
    ] == list(cases.values())


def test_missing_venue_compared_to_acronym_returns_null(spark):
    pairs = table(
        spark,
        "a struct<venue: string>, b struct<venue: string>",
        [((None,), ("VLD",)), (("",), ("VLD",))],
    )
    assert row_multiset(pairs.select(publication_agreement()["venue"])) == row_multiset(
        [(None,), (None,)]
    )


def test_offer_features_are_finite_for_empty_offers(spark):
    offer_type = "struct<name: string, description: string, price: string>"
    pairs = table(
        spark,
        f"distance double, a {offer_type}, b {offer_type}",
        [(0.5, (None, None, "$0"), ("", None, "call"))],
    )
    assert all(
        math.isfinite(value) for value in with_offer_features(pairs).first().features
    )
