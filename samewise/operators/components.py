"""Connected components by iterative graph contraction.

In each iteration, every task contracts the edges in its partition into star graphs. Edges are never
grouped by node, so high-degree nodes and large components stay distributed. When tasks assign
different roots to the same node, the edges between those roots form the next iteration's input.
Roots are chosen by hash, so a chain shrinks geometrically regardless of how its nodes are named.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.operators.skew import lookup_join
from samewise.settings import TASK_EDGES
from samewise.storage import checkpoint, checkpoint_sized


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Return each ``node`` with its ``cluster_id`` (the smallest node in its component) and ``cluster_size``.

    The first two columns of ``edges`` are the endpoints. Any isolated ``nodes`` form singleton
    clusters.
    """
    roots = component_roots(edges)
    if nodes is not None:
        all_nodes = nodes.toDF("node").distinct().join(roots, "node", "full")
        roots = all_nodes.selectExpr("node", "coalesce(root, node) AS root")
    roots = checkpoint(roots)
    components = roots.groupBy("root").agg(
        F.expr("min(node) AS cluster_id"), F.expr("count(*) AS cluster_size")
    )
    return lookup_join(
        roots, checkpoint_sized(components.where("cluster_size > 1")), ["root"], "left"
    ).selectExpr(
        "node",
        "coalesce(cluster_id, node) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` to the ``root`` node that represents its component."""
    edges_per_task = TASK_EDGES.get(edges.sparkSession)
    edges = edges.select(edges[0].alias("u"), edges[1].alias("v")).dropna()
    node_type = edges.schema["u"].dataType.simpleString()
    root_mappings = []
    while True:
        stars = edges.selectExpr(
            "u", "v", "xxhash64(u) AS u_rank", "xxhash64(v) AS v_rank"
        ).mapInArrow(
            _make_star_builder(edges_per_task), f"node {node_type}, root {node_type}"
        )
        # The collected set is bounded because a node has at most one root per task-sized chunk of edges.
        roots = checkpoint_sized(
            stars.groupBy("node").agg(
                F.expr(
                    "sort_array(collect_set(struct(xxhash64(root), root))).root AS roots"
                )
            ),
            ties="coalesce(sum(size(roots) - 1), 0)",
        )
        root_mappings.append(roots.frame.selectExpr("node", "roots[0] AS root"))
        if not roots.measures["ties"]:
            break
        root_edges = roots.frame.selectExpr(
            "roots[0] AS u", "explode(slice(roots, 2, size(roots))) AS v"
        )
        edges = root_edges.distinct().coalesce(
            math.ceil(roots.measures["ties"] / edges_per_task)
        )

    final_roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        merged_roots = checkpoint_sized(
            final_roots.selectExpr("node AS root", "root AS final").where(
                "root != final"
            )
        )
        final_roots = lookup_join(mapping, merged_roots, ["root"], "left").selectExpr(
            "node", "coalesce(final, root) AS root"
        )
    return final_roots


def _make_star_builder(
    chunk_size: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Create the ``mapInArrow`` function. It is self-contained, so executors need not import this package."""

    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            edges["u"].chunks + edges["v"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate(
            [edges["u_rank"].to_numpy(), edges["v_rank"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        u, v = np.argsort(rank_order)[codes].reshape(2, -1)
        root = np.arange(len(rank_order))
        while (root[u] != root[v]).any():
            np.minimum.at(
                root, np.maximum(root[u], root[v]), np.minimum(root[u], root[v])
            )
            while (root[root] != root).any():
                root = root[root]
        nodes = endpoints.dictionary.take(rank_order)
        return pa.record_batch([nodes, nodes.take(root)], names=["node", "root"])

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk.append(batch.slice(start, chunk_size))
                num_rows += chunk[-1].num_rows
                if num_rows >= chunk_size:
                    yield build_stars(chunk)
                    chunk, num_rows = [], 0
        if chunk:
            yield build_stars(chunk)

    return contract_partition
