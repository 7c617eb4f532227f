import random

from samewise.operators import greedy
from samewise.operators.clusters import center_clusters, extend_clusters
from samewise.operators.components import connected_components
from samewise.operators.greedy import match_one_to_one
from samewise.operators.identity import resolve_redirects
from tests.helpers import (
    row_multiset,
    make_graph_df,
    sequential_centers,
    sequential_one_to_one,
    table,
)

LINKS_SCHEMA = "id_a long, id_b long, distance double"


def make_edge_case_links() -> list[tuple]:
    """Generate random links with tied distances, a conflict chain, a duplicate group, and ids wider than 53 bits."""
    rng = random.Random(3)
    random_links = {
        (rng.randrange(50), rng.randrange(50)): rng.randrange(4) / 10 for _ in range(70)
    }
    chain = {(100 + (n + 1) // 2, 2**62 + n // 2): n / 100 for n in range(17)}
    duplicate_group = {(200 + a, -b): 0.0 for a in range(4) for b in range(1, 6)}
    return [
        (*pair, distance)
        for pair, distance in (random_links | chain | duplicate_group).items()
    ]


def test_connected_components_match_reference_implementation(spark, any_limits):
    rng = random.Random(1)
    edges = [(f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(110)]
    edges += [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(120)] + [
        ("hub", f"é{n}") for n in range(40)
    ]
    edges += [("self", "self"), ("", "empty")] + edges[:5]
    components = {node: {node} for edge in [*edges, ("alone",)] for node in edge}
    for u, v in edges:
        merged = components[u] | components[v]
        components.update(dict.fromkeys(merged, merged))
    extra_nodes = table(spark, "node string", [("alone",), ("alone",), ("hub",)])
    actual = connected_components(
        table(spark, "u string, v string", [*edges, (None, "hub")]), extra_nodes
    )
    assert row_multiset(actual) == row_multiset(
        (node, min(members), len(members)) for node, members in components.items()
    )


def test_long_chain_forms_single_component(spark):
    edges = spark.range(200_000).selectExpr("id", "id + 1").repartition(8)
    assert row_multiset(
        connected_components(edges).drop("node").distinct()
    ) == row_multiset([(0, 200_001)])


def test_one_to_one_matches_sequential_reference(spark, any_limits):
    links = make_edge_case_links()
    assert row_multiset(
        match_one_to_one(table(spark, LINKS_SCHEMA, links))
    ) == row_multiset(sequential_one_to_one(links))


def test_one_to_one_resolves_long_conflict_chain(spark):
    chain = spark.range(50_000).selectExpr(
        "(id + 1) DIV 2 AS id_a", "id DIV 2 AS id_b", "id / 1e6 AS distance"
    )
    assert row_multiset(
        match_one_to_one(chain).selectExpr("count(*)", "count_if(id_a = id_b)")
    ) == row_multiset([(25_000, 25_000)])


def test_one_to_one_resolves_duplicate_group_too_large_for_one_task(spark):
    links = spark.range(900 * 900).selectExpr(
        "id DIV 900 AS id_a", "id % 900 AS id_b", "0D AS distance"
    )
    assert row_multiset(
        match_one_to_one(links).selectExpr("count(*)", "count_if(id_a = id_b)")
    ) == row_multiset([(900, 900)])


def test_independent_conflicts_are_distributed_across_tasks(spark, monkeypatch):
    task_ids = set()
    original_leading_edges = greedy._leading_edges

    def spy_leading_edges(edges):
        task_ids.update(
            task
            for (task,) in original_leading_edges(edges)
            .select("task")
            .distinct()
            .collect()
        )
        return original_leading_edges(edges)

    monkeypatch.setattr(greedy, "_leading_edges", spy_leading_edges)
    links = spark.range(9_000).selectExpr(
        "id DIV 3 AS id_a", "id DIV 9 * 3 + id % 3 AS id_b", "0D AS distance"
    )
    assert row_multiset(match_one_to_one(links)) == row_multiset(
        (n, n, 0.0) for n in range(3_000)
    )
    assert len(task_ids) > 10


def test_center_clusters_match_sequential_reference(spark, any_limits):
    edges = [
        (f"a:{id_a}", f"b:{id_b}", distance)
        for id_a, id_b, distance in make_edge_case_links()
    ]
    nodes = sorted({node for edge in edges for node in edge[:2]} | {"a:alone"})
    actual = center_clusters(
        table(spark, "node_a string, node_b string, distance double", edges),
        table(spark, "node string", zip(nodes)),
    )
    assert row_multiset(actual) == row_multiset(sequential_centers(edges, nodes))


def test_empty_input_returns_no_matches_or_components(spark):
    assert match_one_to_one(table(spark, LINKS_SCHEMA, [])).isEmpty()
    assert connected_components(table(spark, LINKS_SCHEMA, [])).isEmpty()


def test_extend_clusters_reports_change_type(spark, any_limits):
    previous = {"a1": "a1", "b1": "a1", "a2": "a2", "a3": "a3", "a4": "a4", "b4": "a4"}
    edges = table(
        spark, "u string, v string", [("a2", "b1"), ("a3", "b5"), ("a4", "b4")]
    )
    added_nodes = table(spark, "node string", zip(["b1", "b4", "b5", "b6"]))
    actual = extend_clusters(
        table(spark, "node string, cluster_id string", previous.items()),
        edges,
        added_nodes,
    )
    members = {
        ("a1", "merged"): "a1 b1 a2",
        ("a3", "grown"): "a3 b5",
        ("a4", "same"): "a4 b4",
        ("b6", "new"): "b6",
    }
    assert row_multiset(actual) == row_multiset(
        (node, cluster, previous.get(node), change)
        for (cluster, change), nodes in members.items()
        for node in nodes.split()
    )


def test_resolve_redirects_handles_chains_branches_and_cycles(spark, any_limits):
    chain_edges = [(f"c{n}", f"c{n - 1}") for n in range(1, 20)] + [
        (f"s{n}", "c1") for n in range(9)
    ]
    cycle_edges = [("self", "self"), ("x", "y"), ("y", "x"), ("into", "x")]
    statements = [
        (a, "wikiPageRedirects", f"<{b}>")
        for a, b in [*chain_edges, *cycle_edges, ("fork", "x"), ("fork", "c2")]
    ]
    resolved = resolve_redirects(
        make_graph_df(spark, [*statements, ("text", "wikiPageRedirects", "c1")])
    )
    hop_counts = (
        {f"c{n}": n for n in range(1, 20)}
        | {f"s{n}": 2 for n in range(9)}
        | {"fork": 3}
    )
    base_iri = "http://a.example/"
    assert row_multiset(resolved) == row_multiset(
        (base_iri + name, base_iri + "c0", hops, False)
        for name, hops in hop_counts.items()
    ) + row_multiset((base_iri + name, None, None, True) for name, _ in cycle_edges)
