"""Test the per-triple shuffle volume of the graph jobs."""

from samewise.operators.alignment import JointAlignment
from samewise.operators.cascade import GraphProfiles, score_pairs
from samewise.operators.sides import union_sides
from samewise.operators.triples import attributes_with_triple_hash
from samewise.streaming.graphs import GraphMatches, save_base_graph
from tests.helpers import row_multiset, make_graph_df, measure_shuffle_writes, table


def test_alignment_does_not_shuffle_each_triple_per_candidate(spark):
    # Any two of these names are similar, so all 400 pairs are candidates.
    names = [f"List_of_old_{n}" for n in range(20)]
    triples = [(name, f"p{k % 3}", f"{name} {k}") for name in names for k in range(50)]
    profiles = GraphProfiles.of(
        union_sides(
            make_graph_df(spark, triples), make_graph_df(spark, triples, host="b")
        )
    )
    aligned = []
    shuffled_rows = measure_shuffle_writes(
        spark, lambda: aligned.extend(JointAlignment().run(profiles).collect())
    )["rows"]
    assert row_multiset(row[1:4] for row in aligned) == row_multiset(
        (item, item, 1.0) for item in [*names, "p0", "p1", "p2"]
    )
    assert shuffled_rows < 2 * len(triples) * len(names)


def test_micro_batch_aggregates_candidate_attributes_once(spark, tmp_path):
    triples = [
        (f"Name{n}", f"p{k % 3}", f"v{n} w{k}") for n in range(5) for k in range(400)
    ]
    save_base_graph(make_graph_df(spark, triples), str(tmp_path / "base"))
    job = GraphMatches(spark, str(tmp_path / "base"), str(tmp_path))
    batch = attributes_with_triple_hash(make_graph_df(spark, triples, host="b"))
    shuffled_rows = measure_shuffle_writes(spark, lambda: job.apply(batch, 0))["rows"]
    assert row_multiset(job.table.read()) == row_multiset(
        (f"Name{n}", f"Name{n}", 1.0, 1.0) for n in range(5)
    )
    # Storing the batch takes up to three shuffles, and scoring takes one per graph.
    assert shuffled_rows < 5.5 * len(triples)


def test_gather_once_does_not_change_scores(spark, any_limits):
    def make_triples(offset: int) -> list[tuple]:
        objects = ["x y", "y  z", "", "<Category:x>", "w", "x"]
        return [
            (f"E{n}", f"p{k % (2 + offset)}", objects[(n + k + offset) % 6])
            for n in range(9)
            for k in range(n)
        ]

    profiles = GraphProfiles.of(
        union_sides(
            make_graph_df(spark, make_triples(0)),
            make_graph_df(spark, make_triples(1), host="b"),
        )
    )
    pairs = table(
        spark,
        "entity_a string, entity_b string",
        [(f"E{a}", f"E{b}") for a in range(9) for b in range(9)],
    )
    assert row_multiset(
        score_pairs(profiles, pairs, 0.3, gather_once=True)
    ) == row_multiset(score_pairs(profiles, pairs, 0.3))
