import math
import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from samewise.functions.minhash import minhash_signature
from samewise.functions.text import character_grams
from samewise.operators.cascade import name_tokens
from samewise.operators.sides import split_sides
from samewise.operators.similarity import (
    EXACT,
    MinHash,
    TokenSets,
    pair_distances,
    pooled_similarity_join,
    scan_join,
    similar_sets,
    similarity_join,
    similarity_self_join,
)
from samewise.operators.similarity.index import SimilarityIndex
from samewise.operators.similarity.join import link_sets
from samewise.operators.triples import entity_names
from samewise.queries.dataset import Dataset
from samewise.settings import FREQUENT_TOKEN_SETS, overridden
from samewise.storage import checkpoint_sized
from tests.helpers import all_pairs_join, row_multiset, table

PROFILES_SCHEMA = "id int, tokens array<string>"
EDGE_CASE_ROWS = [
    (None, ["t1"]),
    (900, []),
    (901, None),
    (902, ["t1", "t1"]),
    (902, ["t1"]),
    (903, ["", "é", "a b"]),
]


def make_near_duplicate_profiles(
    seed: int, sizes=(1, 2, 3, 5, 8, 13, 50, 60, 70, 90)
) -> list[tuple]:
    """Generate near-duplicate profiles with skewed token frequencies and non-unique IDs."""
    base_rng = random.Random(0)
    noise_rng = random.Random(seed)
    base_sets = [
        {f"t{int(base_rng.paretovariate(0.3))}" for _ in range(2 * size)}
        for size in sizes * 3
    ]
    rows = []
    for tokens in base_sets * 3:
        sampled_tokens = [
            token for token in sorted(tokens) if noise_rng.random() < 0.85
        ]
        rows.append(
            (
                noise_rng.randrange(70),
                sampled_tokens
                + [f"t{noise_rng.randrange(9)}" for _ in range(noise_rng.randrange(3))],
            )
        )
    return rows + EDGE_CASE_ROWS


LEFT = make_near_duplicate_profiles(1)
RIGHT = make_near_duplicate_profiles(2)


@pytest.fixture
def sides(spark):
    return table(spark, PROFILES_SCHEMA, LEFT), table(spark, PROFILES_SCHEMA, RIGHT)


@pytest.mark.parametrize("max_distance", [0.0, 0.2, 0.45, 0.5, 0.75, 1.0])
def test_exact_join_matches_brute_force(any_limits, sides, max_distance):
    assert row_multiset(similarity_join(*sides, max_distance)) == row_multiset(
        all_pairs_join(LEFT, RIGHT, max_distance)
    )


@pytest.mark.parametrize("max_distance", [0.45, 0.75])
def test_scan_join_matches_brute_force(any_limits, sides, max_distance):
    assert row_multiset(scan_join(*sides, max_distance)) == row_multiset(
        all_pairs_join(LEFT, RIGHT, max_distance)
    )


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.lists(st.sampled_from("abcdefghij")), min_size=40, max_size=60),
    st.integers(1, 11),
)
def test_self_join_matches_brute_force_on_small_dense_sets(
    spark, tiny_limits, token_lists, twelfths
):
    rows = list(enumerate(token_lists))
    max_distance = twelfths / 12
    expected = [
        link for link in all_pairs_join(rows, rows, max_distance) if link[0] < link[1]
    ]
    assert row_multiset(
        similarity_self_join(table(spark, PROFILES_SCHEMA, rows), max_distance)
    ) == row_multiset(expected)


@pytest.mark.parametrize(
    "shared, union, limit, matches",
    [(11, 20, 0.45, True), (4, 5, 0.2, True), (3, 4, 0.25, False)],
)
def test_max_distance_is_exclusive_and_uses_double_precision(
    spark, shared, union, limit, matches
):
    left, right = (
        table(spark, PROFILES_SCHEMA, [(1, list(map(str, range(size))))])
        for size in (shared, union)
    )
    assert similarity_join(left, right, limit).count() == matches


def test_join_supports_different_id_types_and_empty_input(spark):
    left = table(spark, "id long, tokens array<string>", [(2**40, ["x"])])
    right = table(spark, "id string, tokens array<string>", [("007", ["x"])])
    assert row_multiset(similarity_join(left, right, 0.1)) == row_multiset(
        [(2**40, "007", 0.0)]
    )
    assert similarity_join(left, right.limit(0), 0.5).isEmpty()


def test_max_distance_above_one_is_rejected(sides):
    with pytest.raises(ValueError, match="between 0 and 1"):
        similarity_join(*sides, 1.5)


def test_physical_plan_has_only_equi_joins_and_no_python_udfs(sides, capsys):
    similarity_join(*sides, 0.45).explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan
        for operator in ("Cartesian", "NestedLoop", "Python", "SinglePartition")
    )


def test_names_sharing_only_frequent_tokens_are_not_candidates(spark):
    names = spark.range(10_000).selectExpr(
        "id", "array('Battle', 'of', string(id)) AS tokens"
    )
    blocking_keys = EXACT.keys(TokenSets.of(names, names), 0.5)
    assert (
        blocking_keys.side("a").join(blocking_keys.side("b"), "meeting").count()
        == 10_000
    )


def test_large_duplicate_groups_avoid_all_pairs_expansion(spark):
    duplicates = spark.range(100_000).selectExpr(
        "id", "array('stock', 'title') AS tokens"
    )
    matches = similar_sets(TokenSets.of(duplicates, duplicates), 0.45).stored()
    assert matches.pairs.count() == 1
    assert matches.matched_ids("a").count() == 100_000
    assert matches.spanning_pairs().distinct().count() == 199_999
    assert row_multiset(
        matches.nearest("b", 2).groupBy("place", "id_a").count()
    ) == row_multiset([(1, 0, 100_000), (2, 1, 100_000)])


def test_nearest_neighbours_match_brute_force_top_k(any_limits, sides):
    expected, link_counts = [], Counter()
    for id_a, id_b, distance in sorted(
        all_pairs_join(LEFT, RIGHT, 0.6), key=lambda link: (link[2], link[0])
    ):
        link_counts[id_b] += 1
        if link_counts[id_b] <= 3:
            expected.append((id_a, id_b, distance, link_counts[id_b]))
    assert row_multiset(
        similar_sets(TokenSets.of(*sides), 0.6).nearest("b", 3)
    ) == row_multiset(expected)


@pytest.mark.parametrize("n_merged", [0, 40])
def test_pair_distances_handles_multiple_rows_per_id(spark, any_limits, n_merged):
    left, right = (
        [(0 if key in range(n_merged) else key, tokens) for key, tokens in rows]
        for rows in (LEFT, RIGHT)
    )
    requested_pairs = {
        (a, b) for a in (0, 45, 50, 900, 903, 999) for b in (*range(70), 901, 903)
    }
    pairs = checkpoint_sized(table(spark, "id_a int, id_b int", requested_pairs))
    actual = pair_distances(
        pairs, table(spark, PROFILES_SCHEMA, left), table(spark, PROFILES_SCHEMA, right)
    )
    assert row_multiset(actual) == row_multiset(
        link
        for link in all_pairs_join(left, right, math.inf)
        if link[:2] in requested_pairs
    )


def test_minhash_has_no_false_positives_and_recall_increases_with_table_count(
    spark, any_limits
):
    left, right = (
        list(enumerate(tokens for _, tokens in rows)) for rows in (LEFT, RIGHT)
    )
    source_dfs = table(spark, PROFILES_SCHEMA, left), table(
        spark, PROFILES_SCHEMA, right
    )
    exact_links = row_multiset(all_pairs_join(left, right, 0.45))
    single_table_links, multi_table_links = (
        row_multiset(
            similarity_join(*source_dfs, 0.45, MinHash(n_tables, 2, unsigned=("t1",)))
        )
        for n_tables in (1, 25)
    )
    assert (
        row_multiset(link for link in exact_links if link[2] == 0)
        <= single_table_links
        < multi_table_links
        <= exact_links
    )
    assert multi_table_links.total() >= 0.98 * exact_links.total()


def test_candidate_pair_count_scales_near_linearly(spark, data_dir):
    def count_candidate_pairs(scale: str) -> list[int]:
        dataset = Dataset(spark, str(data_dir / scale))
        ngrams = [
            offers.withColumn("tokens", character_grams("name"))
            for offers in dataset.offers
        ]
        names = split_sides(name_tokens(entity_names(dataset.triples)))
        blocking_keys = (
            MinHash().keys(TokenSets.of(*sides), max_distance)
            for sides, max_distance in ((ngrams, 0.45), (names, 0.3))
        )
        return [
            keys.side("a").join(keys.side("b"), "meeting").count()
            for keys in blocking_keys
        ]

    growth_factors = [
        large / small
        for small, large in zip(
            count_candidate_pairs("sf0.01"), count_candidate_pairs("sf0.1")
        )
    ]
    assert max(growth_factors) <= 20, growth_factors


def test_frequent_token_blocking_reduces_candidates_for_large_sets_without_losing_matches(
    spark,
):
    def make_profiles_df(size: int):
        tokens_expr = (
            f"transform(sequence(1, {size}), n -> string(pmod(xxhash64(id, n), 4000)))"
        )
        return spark.range(2_000).selectExpr("id", f"{tokens_expr} AS tokens")

    def count_candidate_pairs() -> int:
        blocking_keys = EXACT.keys(token_sets, 0.45)
        return blocking_keys.side("a").join(blocking_keys.side("b"), "meeting").count()

    token_sets = TokenSets.of(make_profiles_df(140), make_profiles_df(84))
    n_single_token_candidates = count_candidate_pairs()
    with overridden(spark, {FREQUENT_TOKEN_SETS.key: "2"}):
        assert count_candidate_pairs() < n_single_token_candidates / 3
        links = similar_sets(token_sets, 0.45).id_pairs()
        assert row_multiset(
            links.selectExpr("count(*)", "count_if(id_a = id_b)")
        ) == row_multiset([(2_000, 2_000)])


def test_minhash_link_uses_minimum_row_distance_even_without_shared_bucket(spark):
    profiles = spark.range(300).selectExpr(
        "id", "transform(sequence(1, 10), n -> id || '-' || n) AS tokens"
    )
    versions = profiles.selectExpr(
        "id", "explode(array(slice(tokens, 1, 7), slice(tokens, 5, 6))) AS tokens"
    )
    links = link_sets(TokenSets.of(profiles, versions), 0.45, MinHash(tables=1))
    assert row_multiset(links) == row_multiset((n, n, 0.3, 1) for n in range(300))


def test_minhash_signatures_estimate_jaccard_similarity(spark):
    profiles = table(
        spark,
        PROFILES_SCHEMA,
        [(1, list("abcdef")), (2, list("fedcbaa")), (3, list("abc")), (4, list("xyz"))],
    )
    base_sig, reordered_sig, subset_sig, disjoint_sig = (
        row[0] for row in profiles.select(minhash_signature("tokens", 400)).collect()
    )
    assert base_sig == reordered_sig
    assert all(a <= b for a, b in zip(base_sig, subset_sig))
    assert sum(a == b for a, b in zip(base_sig, subset_sig)) == pytest.approx(
        200, abs=35
    )
    assert set(base_sig).isdisjoint(disjoint_sig)


def test_minhash_settings():
    assert MinHash(3).tuned(0.5).recall(0.5) == 0.875
    for max_distance in (0.1, 0.3, 0.45):
        tuned_minhash = MinHash().tuned(max_distance)
        assert (
            tuned_minhash.recall(max_distance) >= 0.9
            and tuned_minhash.recall(0.9) < 0.001
        )
    with pytest.raises(ValueError):
        MinHash(tables=0)


@pytest.mark.parametrize("by_rarity", [False, True])
def test_pooled_join_matches_brute_force_across_set_sizes(spark, any_limits, by_rarity):
    sources = {
        side: make_near_duplicate_profiles(seed, sizes=(1, 2, 2, 3, 3, 4, 9, 40))
        for seed, side in enumerate("ab")
    }
    rows = [
        (side, record_id, token)
        for side in "ab"
        for record_id, (_, tokens) in enumerate(sources[side])
        for token in tokens or []
    ]
    token_sets = {}
    for side, record_id, token in rows:
        token_sets.setdefault((side, record_id), set()).add(token)
    doc_freq = Counter(
        token for token_set in token_sets.values() for token in token_set
    )

    def sum_weights(tokens: set) -> float:
        return math.fsum(
            math.log(1 + len(token_sets) / doc_freq[token]) if by_rarity else 1
            for token in tokens
        )

    distances = [
        (
            a[1],
            b[1],
            1
            - sum_weights(token_sets[a] & token_sets[b])
            / sum_weights(token_sets[a] | token_sets[b]),
        )
        for a in token_sets
        for b in token_sets
        if (a[0], b[0]) == ("a", "b")
    ]
    tokens_df = table(
        spark,
        "side string, id int, token string",
        [*rows, ("a", None, "t1"), ("b", 1, None)],
    )
    assert row_multiset(
        pooled_similarity_join(tokens_df, 0.55, by_rarity)
    ) == row_multiset(pair for pair in distances if pair[2] < 0.55)


def test_saved_index_matches_brute_force_after_size_limits_change(
    spark, sides, tmp_path, request
):
    index_path = str(tmp_path / "index")
    SimilarityIndex.build(sides[0], 0.45).save(index_path, {"tokens": "words"})
    request.getfixturevalue("tiny_limits")
    index = SimilarityIndex.load(spark, index_path, 0.45, {"tokens": "words"})
    assert row_multiset(index.probe(sides[1]).id_pairs()) == row_multiset(
        all_pairs_join(LEFT, RIGHT, 0.45)
    )
    with pytest.raises(ValueError, match="max_distance, tokens"):
        SimilarityIndex.load(spark, index_path, 0.5, {"tokens": "trigrams"})
    with pytest.raises(FileExistsError):
        index.save(index_path, {})
