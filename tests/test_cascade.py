import random
import time
from collections import Counter
from itertools import product

import pytest

from samewise.operators import propagation
from samewise.operators.alignment import JointAlignment, align_predicates
from samewise.operators.cascade import (
    GraphProfiles,
    Thresholds,
    find_duplicate_entities,
    match_entities,
    score_pairs,
    score_predicates,
)
from samewise.operators.propagation import propagate_matches
from samewise.operators.sides import union_sides
from samewise.operators.triples import (
    METADATA_PREDICATES,
    TripleFilter,
    count_attributes,
    entity_attributes,
)
from samewise.queries.dataset import SCHEMAS
from tests.helpers import row_multiset, make_graph_df, table

PAIRS_SCHEMA = "entity_a string, entity_b string"

OLDER_TRIPLES = [
    ("New_York_City", "label", "New York", "en"),
    ("New_York_City", "label", "Nueva York", "es"),
    ("New_York_City", "borough", "<Queens>"),
    ("New_York_City", "borough", "<Bronx>"),
    ("New_York_City", "founded", "1624"),
    ("New_York_City", "wikiPageID", "1"),
]
NEWER_TRIPLES = [
    ("New_York", "label", "New York City", "en"),
    ("New_York", "borough", "<Queens>"),
    ("New_York", "borough", "<Brooklyn>"),
    ("New_York", "mayor", "Ann Lee"),
]


def build_graph_profiles(spark, triples_a, triples_b) -> GraphProfiles:
    return GraphProfiles.of(
        union_sides(
            make_graph_df(spark, triples_a), make_graph_df(spark, triples_b, host="b")
        )
    )


def test_similarity_thresholds_are_inclusive(spark, any_limits):
    profiles = build_graph_profiles(spark, OLDER_TRIPLES * 2, NEWER_TRIPLES)
    matches = match_entities(
        profiles,
        Thresholds(0.4, min_predicate_similarity=0.6, min_object_similarity=0.5),
    )
    assert row_multiset(matches) == row_multiset(
        [("New_York_City", "New_York", 1 - 2 / 3, 0.6, 2, 0.5)]
    )


def test_entity_attributes_exclude_metadata_blank_nodes_and_other_languages(spark):
    statements = [
        ("AC/DC", "label", "x", "en"),
        ("AC/DC", "label", "x", "en"),
        ("DC/", "label", "x"),
        ("DC", "label", "y", "en-GB"),
        ("DC", "sameAs", "<Other>"),
        ("DC", "note", "a , b@c"),
        ("Moved", "wikiPageRedirects", "<DC>"),
    ]
    bnode_rows = [
        ("_:n", "bnode", "p", "x", "literal", None, None),
        ("s", "iri", "p", "_:n", "bnode", None, None),
    ]
    triples = make_graph_df(spark, statements).union(
        table(spark, SCHEMAS["triples_a"], bnode_rows)
    )
    assert row_multiset(count_attributes(entity_attributes(triples))) == row_multiset(
        [
            ("DC", "label", "x", 2),
            ("DC", "sameAs", "Other", 1),
            ("DC", "note", "a , b@c", 1),
        ]
    )
    en_gb_filter = TripleFilter(
        (*METADATA_PREDICATES, "sameAs", "note"), language="en-GB"
    )
    assert row_multiset(entity_attributes(triples, en_gb_filter)) == row_multiset(
        [("DC", "label", "x"), ("DC", "label", "y")]
    )


@pytest.mark.parametrize("min_pred_sim", [0.0, 0.4])
def test_score_pairs_matches_reference_implementation(spark, any_limits, min_pred_sim):
    rng = random.Random(5)
    names = [f"E{size}" for size in (1, 2, 3, 4, 5, 6, 9, 30)]
    objects = ["", "u", "u v", "v  w", "x y z", "<Category:u>", "<w>", "<a:>"]
    triples_a, triples_b = (
        [
            (name, rng.choice("pqrs"), rng.choice(objects))
            for name in names
            for _ in range(int(name[1:]))
        ]
        for _ in "ab"
    )
    expected = []
    for a, b in product(names, names):
        attributes = [
            {triple[1:] for triple in side if triple[0] == name}
            for side, name in ((triples_a, a), (triples_b, b))
        ]
        preds_a, preds_b = (Counter(pred for pred, _ in side) for side in attributes)
        common = preds_a & preds_b
        tokens_a, tokens_b = (
            {
                token
                for pred, obj in side
                if pred in common
                for token in obj.strip("<>").split(":")[-1].split()
            }
            for side in attributes
        )
        obj_sim = len(tokens_a & tokens_b) / max(len(tokens_a | tokens_b), 1)
        expected.append(
            (a, b, common.total() / (preds_a | preds_b).total(), len(common), obj_sim)
        )
    pairs = table(spark, PAIRS_SCHEMA, [*product(names, names), ("E30", "Missing")])
    scored = score_pairs(
        build_graph_profiles(spark, triples_a, triples_b), pairs, min_pred_sim
    )
    assert row_multiset(scored) == row_multiset(
        row for row in expected if row[2] >= min_pred_sim
    )


def test_reordered_names_are_duplicates_at_distance_zero(spark):
    triples = make_graph_df(
        spark,
        [
            ("Lee_Ann", "born", "1970"),
            ("Ann_Lee", "born", "1970"),
            ("_", "born", "1970"),
        ],
    )
    assert row_multiset(find_duplicate_entities(triples)) == row_multiset(
        [("Ann_Lee", "Lee_Ann", 0.0, 1.0, 1, 1.0)]
    )


def test_propagation_follows_single_valued_relations_and_handles_cycles(
    spark, any_limits
):
    def make_chain(prefix: str) -> list[tuple]:
        cycle = [(f"{prefix}{n}", "next", f"<{prefix}{n % 3 + 1}>") for n in (1, 2, 3)]
        multi_valued = [
            ("Start", "part", f"<{prefix}2>"),
            ("Start", "part", f"<{prefix}3>"),
        ]
        return [
            ("Start", "next", f"<{prefix}1>"),
            (f"{prefix}1", "back", "<Start>"),
            *cycle,
            *multi_valued,
        ]

    actual = propagate_matches(
        build_graph_profiles(spark, make_chain("A"), make_chain("B")),
        table(spark, PAIRS_SCHEMA, [("Start", "Start")]),
    )
    assert row_multiset(actual) == row_multiset(
        [("Start", "Start", 0), ("A1", "B1", 1), ("A2", "B2", 2), ("A3", "B3", 3)]
    )


def test_propagation_follows_100_hop_chain(spark, monkeypatch):
    monkeypatch.setattr(propagation, "SHARD_RELATIONS", 50)
    chains = (
        [(f"{side}{n}", "next", f"<{side}{n % 100 + 1}>") for n in range(101)]
        for side in "AB"
    )
    actual = propagate_matches(
        build_graph_profiles(spark, *chains), table(spark, PAIRS_SCHEMA, [("A0", "B0")])
    )
    assert row_multiset(actual) == row_multiset(
        (f"A{n}", f"B{n}", n) for n in range(101)
    )


def test_score_predicates_does_not_require_object_column(spark, any_limits):
    attributes = build_graph_profiles(
        spark, OLDER_TRIPLES * 2, NEWER_TRIPLES
    ).attributes.drop("obj")
    pairs = table(spark, PAIRS_SCHEMA, [("New_York_City", "New_York")])
    scored = score_predicates(GraphProfiles.of_attributes(attributes), pairs)
    assert row_multiset(scored) == row_multiset([("New_York_City", "New_York", 0.6, 2)])


@pytest.mark.parametrize("n", [20_000, 100_000])
def test_score_pairs_scales_linearly_with_predicate_count(spark, n):
    sides = (spark.range(start, start + n) for start in (0, n // 2))
    attributes = union_sides(*sides).selectExpr(
        "side",
        "id AS triple",
        "'List' AS entity",
        "'_' || id AS pred",
        "'w' || id AS obj",
    )
    start_time = time.monotonic()
    scored = score_pairs(
        GraphProfiles.of_attributes(attributes),
        table(spark, PAIRS_SCHEMA, [("List", "List")]),
    )
    assert row_multiset(scored) == row_multiset([("List", "List", 1 / 3, n // 2, 1.0)])
    assert time.monotonic() - start_time < 60


def test_value_shared_by_many_predicates_supports_all_predicate_pairs(spark):
    triples_a, triples_b = (
        [("Flags", f"{prefix}{n}", "yes") for n in range(size)]
        for prefix, size in (("p", 6_000), ("q", 20))
    )
    aligned = align_predicates(
        build_graph_profiles(spark, triples_a, triples_b).attributes,
        table(spark, PAIRS_SCHEMA, [("Flags", "Flags")]),
    )
    assert row_multiset(aligned.groupBy("support", "n_both").count()) == row_multiset(
        [(1, 1, 120_000)]
    )


def test_alignment_iterates_until_convergence(spark):
    def make_dependency_chain(side: str) -> list[tuple]:
        """Build two entities per level, aligned by the previous level's predicate and aligning the next predicate."""
        combinations = product(range(12), "xy", (0, 1))
        return [
            (
                f"{side}{n}{x}",
                f"{side}{n + offset}" if n + offset else "label",
                f"{n}{x}{offset}",
            )
            for n, x, offset in combinations
        ]

    aligned = JointAlignment(min_entity_score=0.3).run(
        build_graph_profiles(
            spark, make_dependency_chain("a"), make_dependency_chain("b")
        )
    )
    assert row_multiset(
        aligned.groupBy("kind", "passes", "settled").count()
    ) == row_multiset([("entity", 13, True, 24), ("predicate", 13, True, 13)])


def test_oscillating_alignment_keeps_pairs_common_to_all_iterations(spark):
    # Aligning p with q aligns OddA with OddB, whose other matching predicates then outweigh p.
    triples_a, triples_b = (
        [
            (name, pred, name + pred[1:])
            for name in "XY"
            for pred in ("label", side_pred)
        ]
        for side_pred in "pq"
    )
    triples_a += [("OddA", pred, "v") for pred in ("p", *(f"r{n}" for n in range(8)))]
    aligned = JointAlignment().run(
        build_graph_profiles(spark, triples_a, [*triples_b, ("OddB", "q", "v")])
    )
    assert row_multiset(aligned.select("item_a", "item_b", "settled")) == row_multiset(
        (*pair, False)
        for pair in [("X", "X"), ("Y", "Y"), ("label", "label"), ("p", "q")]
    )
