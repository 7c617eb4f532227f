"""Clustering constrained by manually confirmed pairs.

Processing links in ascending distance order, and rejecting those that would merge two reviewed
clusters, builds a minimum spanning forest rooted at the reviewed clusters. Boruvka's algorithm finds
the same forest in parallel: in each iteration, every cluster without a reviewed node merges along
its shortest link, which at least halves the number of such clusters.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.operators.clusters import duplicate_group_edges
from samewise.operators.components import component_roots
from samewise.operators.similarity import SetMatches
from samewise.operators.skew import lookup_join, skew_join, tiled_join
from samewise.storage import (
    SizedTable,
    checkpoint,
    checkpoint_sized,
    checkpoint_to_parquet,
)


def cluster_with_review(matches: SetMatches, confirmed: DataFrame) -> DataFrame:
    """Cluster matched nodes without merging any two reviewed clusters.

    ``confirmed`` contains every ``node`` with the ``cluster_id`` and ``cluster_size`` derived from
    confirmed pairs alone. Links are ordered by distance, then by nodes, and links between duplicate
    groups are never fully expanded. Returns ``node``, ``cluster_id``, a ``reviewed`` flag and
    ``n_overruled``, the number of links from the node to other clusters.
    """
    edges, duplicates = duplicate_group_edges(matches)
    nodes = checkpoint_sized(
        confirmed.selectExpr(
            "node", "cluster_id AS root", "cluster_size > 1 AS reviewed"
        )
    )
    links = _spanning_links(edges, duplicates).selectExpr(
        "struct(distance, node_a, node_b) AS link", "node_a", "node_b"
    )
    links = _remap_nodes(links, nodes.select("node", "root"), "node_a", "node_b")
    assignments = nodes.frame
    roots = nodes.frame.where("reviewed").select("root").distinct()
    while True:
        links = checkpoint_to_parquet(links.where("node_a != node_b"), "links")
        roots = checkpoint_sized(roots)
        directed = links.selectExpr(
            "link", "stack(2, node_a, node_b, node_b, node_a) AS (root, other)"
        )
        nearest = directed.groupBy("root").agg(
            F.expr("min(struct(link, other)).other AS other")
        )
        merge_edges = checkpoint_sized(nearest.join(roots.frame, "root", "left_anti"))
        if not merge_edges.rows:
            break
        root_map = checkpoint_sized(component_roots(merge_edges.frame))
        links = _remap_nodes(links, root_map, "node_a", "node_b")
        roots = _remap_nodes(roots.frame, root_map, "root")
        assignments = checkpoint_to_parquet(
            _remap_nodes(assignments, root_map, "root"), "nodes"
        )

    cluster_ids = checkpoint_sized(
        assignments.groupBy("root").agg(F.min("node").alias("cluster_id"))
    )
    labelled_nodes = lookup_join(assignments, cluster_ids, ["root"]).join(
        duplicates, "node", "left"
    )
    clusters = checkpoint(
        labelled_nodes.withColumn("first", F.coalesce("first", "node"))
    )
    with_counts = skew_join(
        clusters,
        _count_overruled_links(edges, clusters),
        ["first", "cluster_id"],
        "left",
    )
    return with_counts.selectExpr(
        "node", "cluster_id", "reviewed", "coalesce(n_overruled, 0) AS n_overruled"
    )


def _spanning_links(edges: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the links in each block that are incident to the first node of either duplicate group.

    Any other link sorts last in a 4-cycle, so it cannot be in the minimum spanning forest.
    """
    star_edges = []
    for endpoint in ("node_a", "node_b"):
        members = duplicates.selectExpr(f"first AS {endpoint}", "node AS member")
        star_edges.append(
            tiled_join(edges, members, [endpoint]).withColumn(endpoint, F.col("member"))
        )
    return checkpoint(
        star_edges[0].unionByName(star_edges[1]).select("distance", "node_a", "node_b")
    )


def _remap_nodes(df: DataFrame, root_map: SizedTable, *columns: str) -> DataFrame:
    """Map ``columns`` from ``node`` to ``root`` using ``root_map``, leaving unmapped values unchanged."""
    for column in columns:
        df = lookup_join(
            df, root_map.select(f"node AS {column}", "root AS target"), [column], "left"
        )
        df = df.withColumn(column, F.coalesce("target", column)).drop("target")
    return df


def _count_overruled_links(edges: DataFrame, clusters: DataFrame) -> DataFrame:
    """Count cross-cluster links per node, for each duplicate group (``first``) and cluster."""
    counts = checkpoint(
        clusters.groupBy("first", "cluster_id").agg(F.count("*").alias("members"))
    )
    directed = edges.selectExpr(
        "stack(2, node_a, node_b, n_b, node_b, node_a, n_a) AS (first, other, partners)"
    )
    neighbours = checkpoint(tiled_join(counts.drop("members"), directed, ["first"]))
    joined = skew_join(
        neighbours,
        counts.withColumnRenamed("first", "other"),
        ["other", "cluster_id"],
        "left",
    )
    return joined.groupBy("first", "cluster_id").agg(
        F.expr("sum(partners - coalesce(members, 0)) AS n_overruled")
    )
