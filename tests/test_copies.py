"""Test that operators on duplicate groups match full link enumeration and scale to inputs too large to enumerate."""

import random

import pytest

from samewise.operators.blocking import minhash_recall
from samewise.operators.clusters import (
    center_clusters_of_matches,
    cluster_cohesion,
    record_nodes,
)
from samewise.operators.contention import prune_one_to_one_candidates
from samewise.operators.evaluation import mark_matches
from samewise.operators.greedy import match_one_to_one
from samewise.operators.links import sample_matches
from samewise.operators.review import cluster_with_review
from samewise.operators.similarity import TokenSets, similar_sets
from samewise.plans.clustering import cluster_gold_pairs
from tests.helpers import (
    all_pairs_join,
    row_multiset,
    sequential_centers,
    sequential_one_to_one,
    sequential_review,
    table,
)

NUM_DUPLICATES = 50_000


def make_duplicate_titles(seed: int) -> list[tuple]:
    """Generate duplicates of a few overlapping titles, with varied and tied distances. A few ids have two titles."""
    rng = random.Random(seed)
    titles = ["abc", "abcd", "abcde", "pqr" + "st"[seed], "pqr" + "uv"[seed], "xyz"]
    return [
        (rng.randrange(300), list(rng.choice(titles))) for _ in range(40 + 15 * seed)
    ]


LEFT = make_duplicate_titles(0)
RIGHT = make_duplicate_titles(1)
LINKS = all_pairs_join(LEFT, RIGHT, 0.45)
EDGES = [(f"a:{id_a}", f"b:{id_b}", distance) for id_a, id_b, distance in LINKS]
NODES = {node for edge in EDGES for node in edge[:2]}


@pytest.fixture(scope="module")
def sides(spark):
    return [
        table(spark, "id long, tokens array<string>", rows) for rows in (LEFT, RIGHT)
    ]


@pytest.fixture(scope="module")
def matches(sides):
    return similar_sets(TokenSets.of(*sides), 0.45)


@pytest.fixture(scope="module")
def copies(spark):
    return spark.range(NUM_DUPLICATES).selectExpr(
        "id", "array('stock', 'title') AS tokens"
    )


@pytest.fixture(scope="module")
def billions(copies):
    return similar_sets(TokenSets.of(copies, copies), 0.45)


def test_candidate_pruning_preserves_one_to_one_matches(matches):
    candidates = prune_one_to_one_candidates(matches)
    assert row_multiset(candidates) < row_multiset(LINKS)
    assert row_multiset(match_one_to_one(candidates)) == row_multiset(
        sequential_one_to_one(LINKS)
    )


def test_large_duplicate_group_is_matched_by_rank(billions):
    matched = match_one_to_one(prune_one_to_one_candidates(billions))
    assert row_multiset(
        matched.selectExpr("count(*)", "count_if(id_a = id_b)")
    ) == row_multiset([(NUM_DUPLICATES, NUM_DUPLICATES)])


def test_center_clustering_of_duplicates_matches_sequential_reference(matches, sides):
    assert row_multiset(
        center_clusters_of_matches(matches, record_nodes(*sides))
    ) == row_multiset(sequential_centers(EDGES, NODES))


def test_centers_of_large_duplicate_group_come_from_one_side(billions, copies):
    non_centers = center_clusters_of_matches(
        billions, record_nodes(copies, copies)
    ).where("node != center")
    assert row_multiset(non_centers.groupBy("center").count()) == row_multiset(
        [("a:0", NUM_DUPLICATES)]
    )


def test_cluster_with_review_matches_sequential_reference(spark, matches, sides):
    confirmed = [link[:2] for link in LINKS[::70]] + [
        (LEFT[0][0], RIGHT[3][0]),
        (999, RIGHT[0][0]),
        (None, 1),
    ]
    actual = cluster_with_review(
        matches, cluster_gold_pairs(table(spark, "a long, b long", confirmed), *sides)
    )
    assert row_multiset(actual) == row_multiset(
        sequential_review(EDGES, [(f"a:{a}", f"b:{b}") for a, b in confirmed], NODES)
    )


def test_gold_labeling_cohesion_and_recall_scale_to_billions_of_links(spark, billions):
    marked = mark_matches(billions, table(spark, "a long, b long", [(7, 9), (-1, 9)]))
    assert row_multiset(
        marked.where("is_predicted AND is_gold").select("id_a", "id_b")
    ) == row_multiset([(7, 9)])
    assert row_multiset(cluster_cohesion(billions)) == row_multiset(
        [("a:0", NUM_DUPLICATES, NUM_DUPLICATES, NUM_DUPLICATES**2, 0.0, 1.0)]
    )
    assert row_multiset(minhash_recall(billions, [2])) == row_multiset(
        [(2, NUM_DUPLICATES**2, NUM_DUPLICATES**2, NUM_DUPLICATES**2)]
    )


def test_sample_of_large_duplicate_group_covers_many_distinct_ids(billions):
    sample = sample_matches(billions, [0.15], per_band=100).collect()
    assert (
        len({row.id_a for row in sample}) > 90
        and len({row.id_b for row in sample}) > 90
    )
    assert {row[2:] for row in sample} == {
        (0.0, 1, NUM_DUPLICATES**2, NUM_DUPLICATES**2 / 100)
    }


def test_sample_size_above_band_size_returns_every_link_once(matches):
    assert row_multiset(
        row[:3] for row in sample_matches(matches, [0.3], per_band=1_000).collect()
    ) == row_multiset(LINKS)
