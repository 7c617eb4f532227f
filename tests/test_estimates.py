import pytest

from samewise.operators import estimates as estimators
from samewise.operators.estimates import (
    estimate_link_counts,
    predicate_overlap,
    vocabulary_sizes,
)
from samewise.operators.links import stratified_sample
from samewise.storage import checkpoint_sized
from tests.helpers import row_multiset


def test_vocabulary_estimates_are_independent_of_partitioning(spark):
    df = spark.range(300_000).selectExpr(
        "if(id < 200000, 'a', 'b') AS side", "array(string(id % 250000), '') AS tokens"
    )
    estimates = dict(vocabulary_sizes(df).collect())
    assert estimates == pytest.approx(
        {"a": 200_001, "b": 100_001, "both": 250_001}, rel=0.03
    )
    assert dict(vocabulary_sizes(df.union(df).repartition(5)).collect()) == estimates
    assert dict(vocabulary_sizes(df.coalesce(1)).collect()) == estimates
    assert dict(vocabulary_sizes(df.limit(0)).collect()) == {"a": 0, "b": 0, "both": 0}


def test_predicate_overlap_estimates_similarity_of_large_value_sets(spark):
    value_ranges = {
        ("a", "p"): (0, 20_000),
        ("b", "same"): (0, 20_000),
        ("b", "part"): (0, 9_000),
        ("b", "far"): (18_000, 40_000),
    }
    df = spark.range(0).selectExpr("'' AS side", "'' AS pred", "'' AS obj")
    for (side, pred), bounds in value_ranges.items():
        df = df.union(
            spark.range(*bounds).selectExpr(f"'{side}'", f"'{pred}'", "string(id)")
        )
    estimates = {
        row.pred_b: row.similarity for row in predicate_overlap(df, 0.3).collect()
    }
    assert estimates == {"same": 1.0, "part": pytest.approx(0.45, abs=0.08)}


def test_link_count_estimates_account_for_skewed_ids(spark):
    originals = spark.range(60_000).selectExpr(
        "id", "array('x' || id, 'y' || id, 'z' || id) AS tokens"
    )
    variants = originals.selectExpr("id", "slice(tokens, 1, 2 + int(id % 2)) AS tokens")

    def make_duplicates(token: str, start: int, count: int):
        return spark.range(start, start + count).selectExpr(
            "id", f"array('{token}') AS tokens"
        )

    left = originals.union(make_duplicates("preface", 100_000, 30_000)).union(
        make_duplicates("index", 200_000, 1)
    )
    right = variants.union(make_duplicates("preface", 100_000, 2)).union(
        make_duplicates("index", 200_000, 30_000)
    )
    assert estimate_link_counts(left, right, [0.1, 0.45]) == pytest.approx(
        [120_000, 150_000], rel=0.05
    )


def test_link_count_estimates_do_not_enumerate_links_between_duplicates(spark):
    duplicates = spark.range(200_000).selectExpr(
        "id", "array('stock', 'title') AS tokens"
    )
    assert estimate_link_counts(duplicates, duplicates, [0.45]) == pytest.approx(
        [4 * 10**10], rel=0.05
    )


@pytest.mark.parametrize("n_left", [200_000, 5_000])
def test_threshold_without_links_does_not_materialize_all_links(
    spark, monkeypatch, n_left
):
    link_counts = []
    original_join = estimators.scan_join

    def spy_scan_join(*args, **kwargs):
        links = checkpoint_sized(original_join(*args, **kwargs))
        link_counts.append(links.rows)
        return links.frame

    monkeypatch.setattr(estimators, "scan_join", spy_scan_join)
    right = spark.range(200_000).selectExpr(
        "id", "transform(sequence(1, 5), n -> id || '-' || n) AS tokens"
    )
    left = right.where(f"id < {n_left}").selectExpr(
        "id", "slice(tokens, 1, 4) AS tokens"
    )
    assert estimate_link_counts(left, right, [0.15, 0.3, 0.45]) == pytest.approx(
        [0, n_left, n_left], rel=0.2
    )
    assert 0 < sum(link_counts) < 0.3 * n_left


def test_stratified_sample_is_independent_of_row_order(spark):
    links = spark.range(1_000).selectExpr(
        "id AS id_a", "-id AS id_b", "id / 2000 AS distance"
    )
    sample = stratified_sample(links, [0.002, 0.3], per_band=10)
    assert row_multiset(sample) == row_multiset(
        stratified_sample(
            links.orderBy("id_b").repartition(3), [0.002, 0.3], per_band=10
        )
    )
    assert row_multiset(
        sample.groupBy("band", "band_size", "weight").count()
    ) == row_multiset([(1, 4, 1.0, 4), (2, 596, 59.6, 10), (3, 400, 40.0, 10)])
