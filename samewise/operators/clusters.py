"""Clustering of linked records. Each record is a node named ``a:<id>`` or ``b:<id>``."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.operators.components import component_roots, connected_components
from samewise.operators.greedy import covered_nodes
from samewise.operators.sides import union_all
from samewise.operators.similarity import SetMatches
from samewise.operators.similarity.twins import TwinLinks
from samewise.operators.skew import lookup_join, skew_join
from samewise.storage import checkpoint, checkpoint_sized


def as_nodes(records: DataFrame, side: str) -> DataFrame:
    """Replace the id (the first column) with the record's ``node``, dropping rows with a null id."""
    node = F.concat(F.lit(f"{side}:"), records[0].cast("string")).alias("node")
    return records.where(records[0].isNotNull()).select(
        node, *(records[i] for i in range(1, len(records.columns)))
    )


def record_nodes(records_a: DataFrame, records_b: DataFrame) -> DataFrame:
    """Return the ``node`` of every row with a non-null id in either source."""
    return (
        as_nodes(records_a, "a")
        .select("node")
        .union(as_nodes(records_b, "b").select("node"))
    )


def link_edges(links: DataFrame) -> DataFrame:
    """Replace ``id_a`` and ``id_b`` with ``node_a`` and ``node_b``."""
    other_cols = (name for name in links.columns if name not in ("id_a", "id_b"))
    return links.selectExpr(
        "'a:' || id_a AS node_a", "'b:' || id_b AS node_b", *other_cols
    )


def duplicate_group_edges(matches: SetMatches) -> tuple[DataFrame, DataFrame]:
    """Return the edges between duplicate groups and a mapping from each ``node`` to its group's ``first`` node.

    Each edge has ``node_a``, ``node_b``, the group sizes ``n_a`` and ``n_b``, and ``distance``.
    """
    members = {
        side: table.select(f"'{side}:' || id AS id", "digest")
        for side, table in matches.members.items()
    }
    group_links = TwinLinks.of(replace(matches, members=members))
    edges = group_links.blocks().withColumnsRenamed(
        {"first_a": "node_a", "first_b": "node_b"}
    )
    return checkpoint(edges), union_all(
        table.select("id AS node", "first").frame
        for table in group_links.twins.values()
    )


def extend_clusters(
    clusters: DataFrame, new_edges: DataFrame, new_nodes: DataFrame
) -> DataFrame:
    """Incrementally add nodes and edges to existing clusters without reprocessing their original edges.

    Both endpoints of a new edge must be existing or new nodes. Returns ``node``, ``cluster_id``,
    ``old_cluster_id`` and ``change``, which labels the node's cluster as ``new``, ``merged``,
    ``grown`` or ``same``.
    """
    # Contract each existing cluster to one supernode (``unit``). Each new node is its own supernode.
    supernodes = checkpoint_sized(
        clusters.selectExpr("node", "cluster_id AS old_cluster_id")
        .join(new_nodes.toDF("node").distinct(), "node", "full")
        .selectExpr("*", "coalesce(old_cluster_id, node) AS unit")
    )
    edges = checkpoint(
        new_edges.select(new_edges[0].alias("node_a"), new_edges[1].alias("node_b"))
    )
    for side in "ab":
        edges = lookup_join(
            edges,
            supernodes.select(f"node AS node_{side}", f"unit AS unit_{side}"),
            [f"node_{side}"],
        )
    supernode_roots = checkpoint_sized(
        component_roots(edges.select("unit_a", "unit_b")).toDF("unit", "root")
    )
    node_roots = checkpoint(
        lookup_join(supernodes.frame, supernode_roots, ["unit"], "left").withColumn(
            "root", F.coalesce("root", "unit")
        )
    )
    change_sql = """CASE WHEN count(old_cluster_id) = 0 THEN 'new'
                     WHEN min(old_cluster_id) != max(old_cluster_id) THEN 'merged'
                     WHEN count(old_cluster_id) < count(*) THEN 'grown'
                     ELSE 'same' END AS change"""
    components = checkpoint_sized(
        node_roots.groupBy("root").agg(
            F.expr("min(node) AS cluster_id"), F.expr(change_sql)
        )
    )
    return lookup_join(node_roots, components, ["root"]).select(
        "node", "cluster_id", "old_cluster_id", "change"
    )


def center_clusters(
    edges: DataFrame, nodes: DataFrame, size_cols: tuple[str, str] = ("1", "1")
) -> DataFrame:
    """Assign each ``node`` a ``center`` and ``distance``, given edges of ``node_a``, ``node_b``, ``distance``.

    In descending order of degree, a node becomes a center unless it is adjacent to an earlier
    center. Every other node is assigned to its nearest adjacent center, so chains of near matches
    cannot merge unrelated records. If the endpoints of an edge represent groups of nodes,
    ``size_cols`` names the columns that hold the group sizes.
    """
    edges = checkpoint(edges)
    bidirectional_sql = f"stack(2, node_a, node_b, {size_cols[1]}, node_b, node_a, {size_cols[0]}) AS (node, center, links)"
    directed_edges = edges.selectExpr(bidirectional_sql, "distance")
    ranks = checkpoint_sized(
        directed_edges.groupBy("node").agg(F.expr("-sum(links) AS rank"))
    )
    ranked_edges = edges
    for side in "ab":
        ranked_edges = lookup_join(
            ranked_edges,
            ranks.select(f"node AS node_{side}", f"struct(rank, node) AS {side}"),
            [f"node_{side}"],
        )
    oriented_edges = ranked_edges.selectExpr(
        "least(a, b).rank AS rank",
        "least(a, b).node AS earlier",
        "greatest(a, b).node AS later",
    )
    non_centers = checkpoint_sized(
        covered_nodes(checkpoint(oriented_edges)).toDF("center")
    )
    # Centers are never adjacent, so a node is a center if and only if it has no edge to a center.
    return (
        lookup_join(directed_edges, non_centers, ["center"], "left_anti")
        .selectExpr("node", "struct(distance, center) AS choice")
        .unionByName(
            nodes.toDF("node").union(directed_edges.select("node")),
            allowMissingColumns=True,
        )
        .groupBy("node")
        .agg(F.expr("min(choice) AS choice"))
        .selectExpr(
            "node",
            "coalesce(choice.center, node) AS center",
            "coalesce(choice.distance, 0D) AS distance",
        )
    )


def center_clusters_of_matches(matches: SetMatches, nodes: DataFrame) -> DataFrame:
    """Run ``center_clusters`` without expanding duplicate groups.

    Duplicates are not linked to each other, so either all members of a group are centers or none are.
    """
    edges, group_members = duplicate_group_edges(matches)
    group_assignments = center_clusters(edges, nodes.limit(0), ("n_a", "n_b")).where(
        "node != center"
    )
    node_assignments = skew_join(
        group_members, group_assignments.withColumnRenamed("node", "first"), ["first"]
    )
    all_nodes = nodes.toDF("node").distinct().join(node_assignments, "node", "left")
    return all_nodes.selectExpr(
        "node", "coalesce(center, node) AS center", "coalesce(distance, 0D) AS distance"
    )


def cluster_cohesion(matches: SetMatches) -> DataFrame:
    """Compute cohesion metrics for each cluster, counting links without expanding duplicate groups.

    ``density`` is the fraction of the ``n_a * n_b`` possible links that exist. A large cluster with low
    density is a chain of near matches and probably contains several distinct entities.
    """
    edges, _ = duplicate_group_edges(matches)
    endpoints = edges.selectExpr(
        "stack(2, 'a', node_a, n_a, 'b', node_b, n_b) AS (side, node, n)",
        "n_a",
        "n_b",
        "distance",
    )
    return (
        endpoints.groupBy("side", "node", "n")
        .agg(F.expr("sum(n_a * n_b) AS degree"), F.expr("max(distance) AS distance"))
        .join(connected_components(edges), "node")
        .groupBy("cluster_id")
        .agg(
            F.expr("sum(if(side = 'a', n, 0)) AS n_a"),
            F.expr("sum(if(side = 'b', n, 0)) AS n_b"),
            F.expr("sum(degree) DIV 2 AS n_links"),
            F.expr("max(distance) AS max_distance"),
        )
        .selectExpr("*", "n_links / n_a / n_b AS density")
    )


def compare_clusterings(predicted: DataFrame, gold: DataFrame) -> DataFrame:
    """Return one row of per-node (B-cubed) and pairwise metrics comparing two clusterings of the same nodes.

    Pair counts are derived from the cluster overlap sizes, so the pairs are never materialized.
    """
    gold_labels = gold.selectExpr(
        "node", "cluster_id AS gold_id", "cluster_size AS gold_size"
    )
    overlaps = (
        predicted.join(gold_labels, "node")
        .groupBy("cluster_id", "cluster_size", "gold_id", "gold_size")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(node = cluster_id) AS clusters"),
            F.expr("count_if(node = gold_id) AS gold_clusters"),
        )
    )
    return overlaps.selectExpr(
        "coalesce(sum(n), 0) AS n_nodes",
        "coalesce(sum(clusters), 0) AS n_clusters",
        "coalesce(sum(gold_clusters), 0) AS n_gold_clusters",
        "sum(n / cluster_size * n) / sum(n) AS node_precision",
        "sum(n / gold_size * n) / sum(n) AS node_recall",
        "coalesce(sum(n * (cluster_size - 1)), 0) DIV 2 AS predicted_pairs",
        "coalesce(sum(n * (gold_size - 1)), 0) DIV 2 AS gold_pairs",
        "coalesce(sum(n * (n - 1)), 0) DIV 2 AS true_pairs",
    )
