"""Test built-in jobs with no SQL equivalent against brute-force results, error bounds or held-out labels."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pandas as pd
import pytest

from samewise.queries import (
    clusters,
    features,
    graph_profiles,
    graphs,
    learning,
    profiling,
    profiling_sql,
    quality,
    records,
    records_sql,
    streams,
)
from samewise.queries import common_sql as sql
from tests.helpers import (
    row_multiset,
    connect_duckdb,
    sequential_centers,
    sequential_one_to_one,
    sequential_review,
)


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def exact(folder):
    """Return a function that runs a DuckDB query on the same tables the jobs read."""
    connection = connect_duckdb(folder)
    return lambda query: connection.sql(f"FROM ({query})").fetchall()


def f1(predicted: set, gold: set) -> float:
    return 200 * len(predicted & gold) / (len(predicted) + len(gold))


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    n_positives = sum(labels)
    return (
        (pd.Series(scores).rank()[labels].sum() - n_positives * (n_positives + 1) / 2)
        / n_positives
        / (len(labels) - n_positives)
    )


@pytest.mark.parametrize(
    "job, every_link",
    [
        (records.link_records_by_minhash, sql.PAPER_LINKS),
        (graphs.name_candidates_by_minhash, sql.name_pairs()),
        (streams.stream_link_both_sources, sql.OFFER_LINKS),
        (records.link_by_character_grams, records_sql.TRIGRAM_LINKS),
    ],
    ids=["papers", "names", "offer feeds", "trigrams"],
)
def test_minhash_jobs_have_high_recall_and_find_all_identical_sets(
    spark, folder, exact, job, every_link
):
    actual = row_multiset(job(spark, folder))
    expected = row_multiset(exact(every_link))
    assert actual <= expected and actual.total() >= 0.95 * expected.total()
    assert all(distance > 0 for _, _, distance in expected - actual)


def test_minhash_record_pipeline_has_high_recall_and_no_false_positives(
    spark, folder, exact
):
    rows = records.link_records_minhash(spark, folder).collect()
    expected = row_multiset(exact(sql.PAPER_LINKS))
    actual = row_multiset(row[:3] for row in rows)
    assert actual <= expected and actual.total() >= 0.9 * expected.total()
    assert all(distance > 0 for _, _, distance in expected - actual)
    assert all(row.n_agree in ((1, 2, 3) if row.distance else (3,)) for row in rows)
    assert fmean(
        row.n_agree / 3 + row.distance for row in rows if row.distance
    ) == pytest.approx(1, abs=0.1)


def test_minhash_graph_pipeline_has_high_recall_and_no_false_positives(
    spark, folder, exact
):
    rows = graphs.link_graphs_minhash(spark, folder).collect()
    expected = row_multiset(
        exact(f"SELECT entity_a, entity_b, pred_sim, obj_sim FROM {sql.MATCHES}")
    )
    assert (
        row_multiset(row[:4] for row in rows) <= expected
        and len(rows) >= 0.9 * expected.total()
    )
    assert all(
        row.n_agree in ((3,) if row.entity_a == row.entity_b else (1, 2, 3))
        for row in rows
    )


def test_apply_reviewed_matches(spark, folder, exact):
    edges = [
        (f"a:{id_a}", f"b:{id_b}", distance)
        for id_a, id_b, distance in exact(sql.PAPER_LINKS)
    ]
    nodes = {f"{side}:{key}" for side, key, *_ in exact(sql.PAPER_TOKENS)}
    confirmed_pairs = exact("SELECT 'a:' || id_a, 'b:' || id_b FROM paper_gold")
    assert row_multiset(clusters.apply_reviewed_matches(spark, folder)) == row_multiset(
        sequential_review(edges, confirmed_pairs, nodes)
    )


def test_language_filter_drops_blank_node_objects(spark, folder):
    object_kinds = (
        graph_profiles.english_triples(spark, folder).select("object_kind").distinct()
    )
    assert row_multiset(object_kinds) == row_multiset([("iri",), ("literal",)])


@pytest.mark.parametrize(
    "job", [features.profile_tokens, features.profile_content_tokens]
)
def test_token_rows_have_unique_keys_across_record_versions(spark, folder, job):
    assert max(row_multiset(job(spark, folder).drop("token")).values()) == 1


def test_one_to_one_links(spark, folder, exact):
    assert row_multiset(records.one_to_one_links(spark, folder)) == row_multiset(
        sequential_one_to_one(exact(sql.OFFER_LINKS))
    )


def test_center_clusters(spark, folder, exact):
    edges = [
        (f"a:{id_a}", f"b:{id_b}", distance)
        for id_a, id_b, distance in exact(sql.PAPER_LINKS)
    ]
    nodes = {f"{side}:{key}" for side, key, *_ in exact(sql.PAPER_TOKENS)}
    assert row_multiset(clusters.center_clusters(spark, folder)) == row_multiset(
        sequential_centers(edges, nodes)
    )


def test_review_sample_is_stratified_by_distance_band(spark, folder, exact):
    sample = records.sample_links_for_review(spark, folder).collect()
    links = exact(sql.PAPER_LINKS)
    assert row_multiset(row[:3] for row in sample) <= row_multiset(links)
    assert sum(row.weight for row in sample) == pytest.approx(len(links))
    for band, (low, high) in enumerate([(0, 0.15), (0.15, 0.3), (0.3, 1)], start=1):
        band_distances = [
            distance for _, _, distance in links if low <= distance < high
        ]
        band_sample = [row for row in sample if row.band == band]
        assert len(band_sample) == min(100, len(band_distances)) and {
            row.band_size for row in band_sample
        } == {len(band_distances)}
        assert fmean(row.distance for row in band_sample) == pytest.approx(
            fmean(band_distances), abs=0.03
        )


def test_hashed_vectors_count_all_tokens_with_few_collisions(spark, folder, exact):
    rows = features.hash_vectorize(spark, folder).collect()
    name_rows = exact(sql.NAME_TOKENS)
    assert row_multiset(row[:4] for row in rows) == row_multiset(
        (*name_row[:2], *token_count)
        for name_row in name_rows
        for token_count in Counter(name_row[2]).items()
    )
    token_features = {(row.piece, row.feature) for row in rows}
    assert len(token_features) == len({row.piece for row in rows})
    assert len({row.feature for row in rows}) >= 0.99 * len(token_features)


def test_name_signature_agreement_approximates_jaccard_similarity(spark, folder, exact):
    signatures = {
        row[:2]: row[2:] for row in features.minhash_signatures(spark, folder).collect()
    }
    set_sizes = {
        (side, name): len(set(tokens))
        for side, name, tokens in exact(sql.NAME_TOKENS)
        if tokens
    }
    assert {key: row[0] for key, row in signatures.items()} == set_sizes
    agreement = defaultdict(list)
    for name_a, name_b, distance in exact(sql.name_pairs()):
        agreement[distance].extend(
            a == b
            for a, b in zip(signatures["a", name_a][1:], signatures["b", name_b][1:])
        )
    assert all(agreement[0.0]) and fmean(agreement[0.25]) == pytest.approx(
        0.75, abs=0.2
    )


def test_equal_token_sets_have_equal_profile_signatures(spark, folder, exact):
    token_sets = {
        row[:3]: frozenset(row[3]) for row in exact(sql.PAPER_TOKENS) if row[3]
    }
    signatures = {
        row[:3]: row[3:] for row in features.profile_signatures(spark, folder).collect()
    }
    assert signatures.keys() == token_sets.keys()
    assert len({(token_sets[key], signatures[key]) for key in token_sets}) == len(
        set(token_sets.values())
    )


def test_recall_increases_with_hash_table_count_as_expected(spark, folder, exact):
    rows = sorted(quality.recall_by_hash_tables(spark, folder).collect())
    distances = [distance for _, _, distance in exact(sql.PAPER_LINKS)]
    assert [row.n_tables for row in rows] == [1, 2, 3, 5, 10]
    assert [row.found_links for row in rows] == sorted(row.found_links for row in rows)
    for row in rows:
        assert row.exact_links == len(distances)
        assert row.expected_links == pytest.approx(
            math.fsum(1 - distance**row.n_tables for distance in distances)
        )
        assert row.found_links == pytest.approx(
            row.expected_links, abs=0.1 * len(distances)
        )


def test_vocabulary_size_estimates_are_within_tolerance(spark, folder, exact):
    sizes_query = f"SELECT corpus, coalesce(side, 'both'), count(DISTINCT token) FROM ({profiling_sql.CORPUS_TOKENS})"
    expected = {
        row[:2]: row[2]
        for row in exact(f"{sizes_query} GROUP BY corpus, ROLLUP (side)")
    }
    estimates = {
        row[:2]: row[2]
        for row in profiling.estimate_vocabulary_sizes(spark, folder).collect()
    }
    assert estimates == pytest.approx(expected, rel=0.05)


def test_predicate_overlap_estimates_are_within_tolerance(spark, folder, exact):
    values = {"a": defaultdict(set), "b": defaultdict(set)}
    for side, _, pred, obj in exact(f"FROM {sql.ATTRIBUTES} WHERE obj != ''"):
        values[side][pred].add(obj)
    exact_overlap = {
        (pred_a, pred_b): len(a & b) / len(a | b)
        for pred_a, a in values["a"].items()
        for pred_b, b in values["b"].items()
    }
    estimates = {
        row[:2]: row[2]
        for row in profiling.estimate_predicate_overlap(spark, folder).collect()
    }
    assert estimates == pytest.approx(
        {pair: exact_overlap[pair] for pair in estimates}, abs=0.1
    )
    assert estimates.keys() >= {
        pair for pair, similarity in exact_overlap.items() if similarity >= 0.4
    }
    assert min(estimates.values()) >= 0.3


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_link_count_estimates_are_within_tolerance(spark, data_dir, scale):
    distances = [
        row.distance
        for row in records.link_records_exact(spark, str(data_dir / scale)).collect()
    ]
    expected = {
        percent: sum(distance < percent / 100 for distance in distances)
        for percent in (15, 30, 45)
    }
    estimates = profiling.estimate_link_count(spark, str(data_dir / scale))
    assert dict(estimates.collect()) == pytest.approx(expected, rel=0.1)


def test_offer_matcher_outperforms_threshold_baseline_on_held_out_offers(
    spark, folder, exact
):
    rows = learning.learn_offer_matcher(spark, folder).collect()
    assert row_multiset(row[:3] for row in rows) == row_multiset(
        exact(f"FROM {sql.links(sql.OFFER_TOKENS, 0.6)} WHERE id_a % 4 = 0")
    )
    gold_pairs = set(exact("FROM offer_gold")) & {row[:2] for row in rows}
    baseline_f1 = f1({row[:2] for row in rows if row.distance < 0.45}, gold_pairs)
    assert f1({row[:2] for row in rows if row.is_match}, gold_pairs) >= baseline_f1 + 10


def test_graph_matcher_outperforms_threshold_baseline_on_held_out_entities(
    spark, folder, exact
):
    rows = learning.learn_graph_matcher(spark, folder).collect()
    held_out_query = f"SELECT * EXCLUDE (common_preds) FROM {sql.score_entity_pairs(sql.name_pairs(0.5))} WHERE md5(entity_a) < '4'"
    assert row_multiset(row[:5] for row in rows) == row_multiset(exact(held_out_query))
    candidates = {row[:2] for row in rows}
    gold_pairs = set(exact("FROM graph_gold")) & candidates
    baseline_pairs = {row[:2] for row in exact(sql.MATCHES)} & candidates
    assert f1({row[:2] for row in rows if row.is_match}, gold_pairs) > f1(
        baseline_pairs, gold_pairs
    )


def test_unsupervised_match_weights_outperform_distance_ranking(spark, folder, exact):
    rows = learning.learn_match_weights_unlabelled(spark, folder).collect()
    assert row_multiset(row[:3] for row in rows) == row_multiset(
        exact(sql.links(sql.PAPER_TOKENS, 0.6))
    )
    gold_pairs = set(exact("FROM paper_gold"))
    labels = [row[:2] in gold_pairs for row in rows]
    baseline_auc = area_under_roc([-row.distance for row in rows], labels)
    assert (
        area_under_roc([row.probability for row in rows], labels) >= baseline_auc + 0.1
    )


def test_active_learning_improves_with_few_labels(spark, folder):
    learning_curve = sorted(learning.active_learning_matcher(spark, folder).collect())
    assert [row.n_labels for row in learning_curve] == [40, 80, 120, 160, 200]
    assert learning_curve[-1].f1_pct > max(learning_curve[0].f1_pct, 90)


def test_joint_alignment_outperforms_cascade_and_finds_renamed_predicates(
    spark, folder, exact
):
    rows = graphs.align_entities_and_predicates(spark, folder).collect()
    entity_pairs, predicate_pairs = (
        {row[1:3] for row in rows if row.kind == kind}
        for kind in ("entity", "predicate")
    )
    gold_pairs = set(exact(sql.gold("graph_gold")))
    assert (
        f1(entity_pairs, gold_pairs)
        >= f1({row[:2] for row in exact(sql.MATCHES)}, gold_pairs) + 5
    )
    assert predicate_pairs >= {
        ("birthPlace", "placeOfBirth"),
        ("starring", "castMember"),
        ("label", "label"),
    }
