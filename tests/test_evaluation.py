import pytest
from pyspark.sql import functions as F

from samewise.operators.evaluation import (
    evaluate,
    evaluate_marked,
    evaluate_settings,
    gold_from_shared_ids,
    mark_gold,
    mark_matches,
    true_positives,
)
from samewise.operators.similarity import TokenSets, similar_sets
from tests.helpers import row_multiset, table

GOLD_PAIRS = [(1, 11), (2, 12), (3, 13), (3, 13), (4, None)]


def pairs(spark, rows):
    return table(spark, "id_a int, id_b int", rows)


def test_metrics_count_distinct_ordered_pairs(spark):
    predicted = pairs(spark, [(1, 11), (1, 11), (2, 12), (2, 13), (13, 3)])
    metrics = evaluate(predicted, pairs(spark, GOLD_PAIRS)).first()
    assert tuple(metrics) == pytest.approx(
        (3, 4, 2, 50, 66.6667, 57.1429, 66, 56.8966), abs=1e-4
    )
    assert row_multiset(
        true_positives(predicted, pairs(spark, GOLD_PAIRS))
    ) == row_multiset([(1, 11), (2, 12)])


@pytest.mark.parametrize(
    "predicted, gold, expected",
    [
        ([], GOLD_PAIRS, (3, 0, 0, None, 0.0, None, 0, None)),
        ([(1, 11)], [], (0, 1, 0, 0.0, None, None, None, None)),
        ([(9, 9)], GOLD_PAIRS, (3, 1, 0, 0.0, 0.0, None, 0, None)),
    ],
)
def test_undefined_ratios_are_null(spark, predicted, gold, expected):
    assert (
        tuple(evaluate(pairs(spark, predicted), pairs(spark, gold)).first()) == expected
    )


def test_numeric_ids_are_compared_to_gold_ids_as_strings(spark):
    gold = table(
        spark, "left string, right string", [("1", "11"), ("02", "12"), ("n/a", "13")]
    )
    assert evaluate(pairs(spark, [(1, 11), (2, 12)]), gold).first()[:3] == (3, 2, 1)


def test_empty_input_returns_one_row_per_setting(spark):
    marked = mark_gold(
        table(spark, "id_a int, id_b int, distance double", []), pairs(spark, [])
    )
    metrics = evaluate_settings(
        marked, [{"percent": 10}, {"percent": 20}], "distance < percent / 100"
    )
    assert row_multiset(metrics) == row_multiset(
        (percent, 0, 0, 0, None, None, None) for percent in (10, 20)
    )


def test_shared_ids_pair_with_themselves(spark):
    left, right = (
        table(spark, "id string", [(value,) for value in ids])
        for ids in (["x", "x", "y", None], ["x", "Y", None])
    )
    assert row_multiset(gold_from_shared_ids(left, right)) == row_multiset([("x", "x")])


def test_metrics_from_duplicate_groups_match_enumerated_links(spark, any_limits):
    df = spark.range(90).selectExpr(
        "id % 70 AS id", "array('w', 'x' || id % 3, 'y' || id % 4) AS tokens"
    )
    matches = similar_sets(TokenSets.of(df, df), 0.6).stored()
    gold = spark.range(80).selectExpr("id", "id * 7 % 75")
    settings = [
        {"rest": remainder, "percent": percent}
        for remainder in range(5)
        for percent in (10, 60)
    ]
    actual, expected = (
        row_multiset(
            evaluate_settings(
                marked, settings, "distance < percent / 100", covers="id_a % 5 = rest"
            )
        )
        for marked in (
            mark_matches(matches, gold, kind_a=F.col("id") % 5),
            mark_gold(matches.id_pairs(), gold),
        )
    )
    assert matches.copies_multiply() and actual == expected


def test_evaluation_scales_to_billions_of_links_between_duplicates(spark):
    duplicates = spark.range(100_000).selectExpr(
        "id", "array('stock', 'title') AS tokens"
    )
    marked = mark_matches(
        similar_sets(TokenSets.of(duplicates, duplicates), 0.45),
        spark.range(-1, 9).selectExpr("id", "0L"),
    )
    assert evaluate_marked(marked).first()[:3] == (10, 10**10, 9)
