"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each edge points from a ``node`` to a smaller ``root``. Both steps need only a minimum per node, which
tasks pre-aggregate, so adjacency lists are never materialised. After at most O(log² n) steps, every
component is a star centred on its smallest node.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.operators.skew import lookup_join
from samewise.storage import SizedTable, checkpoint_sized, new_scratch_path, write_sized


def star_components(edges: DataFrame) -> SizedTable:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    The first two columns of ``edges`` are the endpoints. Self-loops and edges with a null endpoint are ignored.
    """
    directed_df = edges.select(
        F.greatest(edges[0], edges[1]).alias("node"),
        F.least(edges[0], edges[1]).alias("root"),
    )
    stars = checkpoint_sized(directed_df.where("node != root").distinct())
    steps = cycle((_large_star, _small_star))
    unchanged_steps = 0
    while stars.rows and unchanged_steps < 2:
        updated_df = next(steps)(stars.frame)
        if updated_df is None:
            unchanged_steps += 1
        else:
            # Unlike checkpointing, writing a table resets Spark's size estimate, which each step would otherwise square.
            stars = write_sized(
                updated_df.distinct(), new_scratch_path(edges.sparkSession, "stars")
            )
            unchanged_steps = 0
    return stars


def _large_star(edges: DataFrame) -> DataFrame | None:
    """Connect each node's larger neighbours to its smallest neighbour. Return None if no edge would change."""
    endpoints_df = edges.selectExpr(
        "inline(array(struct(node, root), struct(root AS node, NULL AS root)))"
    )
    internal_nodes = checkpoint_sized(
        endpoints_df.groupBy("node")
        .agg(
            F.min("root").alias("lowest"), F.expr("bool_or(root IS NULL) AS has_larger")
        )
        .where("has_larger AND lowest IS NOT NULL")
        .selectExpr("node AS root", "lowest")
    )
    if not internal_nodes.rows:
        return None
    return lookup_join(edges, internal_nodes, ["root"], "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame | None:
    """Connect each node and its smaller neighbours to the smallest of them. Return None if no node has multiple roots."""
    multi_root_nodes = checkpoint_sized(
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"), F.count("*").alias("roots"))
        .where("roots > 1")
        .drop("roots")
    )
    if not multi_root_nodes.rows:
        return None
    joined_df = lookup_join(edges, multi_root_nodes, ["node"], "left")
    return joined_df.selectExpr(
        "if(root > lowest, root, node) AS node", "coalesce(lowest, root) AS root"
    )
