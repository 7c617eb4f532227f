"""Distributed greedy graph algorithms that give exactly the same result as a sequential run.

A parallel step resolves every element that ranks first among its neighbours (Blelloch, Fineman and
Shun, 2012), which covers most of a link graph. What remains are conflict chains and blocks of
duplicates, on which parallel steps converge slowly. These split into independent connected
components, so each is processed sequentially within a task, in batches of bounded size.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.operators.components import component_roots
from samewise.operators.ranking import with_global_row_number
from samewise.operators.sides import union_all
from samewise.operators.skew import lookup_join
from samewise.settings import TASK_EDGES
from samewise.storage import checkpoint, checkpoint_sized

# Small components are batched into groups of up to about this many edges to reduce per-group overhead.
SHARED_TASK_EDGES = 256


def match_one_to_one(links: DataFrame) -> DataFrame:
    """Greedily accept links in ``distance``, ``id_a``, ``id_b`` order, skipping already matched ids."""

    def parallel_step(pending_edges: DataFrame) -> DataFrame:
        best_link = F.expr("min(struct(distance, id_a, id_b)) AS link")
        best_a, best_b = (
            pending_edges.groupBy(key).agg(best_link).select("link.*")
            for key in ("id_a", "id_b")
        )
        return best_a.join(best_b, ["id_a", "id_b"], "left_semi")

    def sequential_step(batch: pd.DataFrame) -> pd.DataFrame:
        matched_a, matched_b, accepted = set(), set(), []
        for id_a, id_b in zip(batch.id_a, batch.id_b):
            accepted.append(id_a not in matched_a and id_b not in matched_b)
            if accepted[-1]:
                matched_a.add(id_a)
                matched_b.add(id_b)
        return batch.loc[accepted, ["id_a", "id_b", "distance"]]

    greedy = _GreedyStrategy(
        ["distance", "id_a", "id_b"],
        {"id_a": "id_a", "id_b": "id_b"},
        parallel_step,
        sequential_step,
    )
    return greedy.run(checkpoint(links.select("id_a", "id_b", "distance")))


def covered_nodes(edges: DataFrame) -> DataFrame:
    """Return each non-center ``node``, where a center is a node not linked to an earlier center.

    ``edges`` is a materialized DataFrame of ``earlier`` and ``later`` nodes. Nodes are ordered by
    rank, then by name, and ``rank`` holds the rank of the earlier node.
    """

    def parallel_step(pending_edges: DataFrame) -> DataFrame:
        blocked = checkpoint_sized(
            pending_edges.selectExpr("later AS earlier").distinct()
        )
        return (
            lookup_join(pending_edges, blocked, ["earlier"], "left_anti")
            .selectExpr("later AS node")
            .distinct()
        )

    def sequential_step(batch: pd.DataFrame) -> pd.DataFrame:
        covered = set()
        for earlier, later in zip(batch.earlier, batch.later):
            if earlier not in covered:
                covered.add(later)
        return pd.DataFrame({"node": list(covered)})

    greedy = _GreedyStrategy(
        ["rank", "earlier", "later"],
        {"earlier": "node", "later": "node"},
        parallel_step,
        sequential_step,
    )
    return greedy.run(edges)


@dataclass(frozen=True)
class _GreedyStrategy:
    """A greedy algorithm defined by an edge sort ``order``, a parallel step and a sequential step.

    ``settled_by`` maps each edge endpoint column to the decision column that marks its node as resolved.
    """

    order: list[str]
    settled_by: dict[str, str]
    in_parallel: Callable[[DataFrame], DataFrame]
    in_order: Callable[[pd.DataFrame], pd.DataFrame]

    def run(self, edges: DataFrame) -> DataFrame:
        """Alternate parallel and sequential steps until no edges remain, and return all decisions."""
        order, process_batch = self.order, self.in_order
        results = []
        decisions = self.in_parallel(edges)
        while True:
            resolved = checkpoint_sized(decisions)
            results.append(resolved.frame)
            for endpoint, column in self.settled_by.items():
                edges = lookup_join(
                    edges,
                    resolved.select(f"{column} AS {endpoint}"),
                    [endpoint],
                    "left_anti",
                )
            remaining = checkpoint_sized(edges)
            if not remaining.rows:
                return union_all(results)
            edges = (
                self._by_component(remaining.frame)
                if len(results) == 1
                else remaining.frame
            )
            if len(results) % 2:
                batches = _leading_edges(edges).groupBy("task")
                decisions = batches.applyInPandas(
                    lambda pdf: process_batch(pdf.sort_values(order)), decisions.schema
                )
            else:
                decisions = self.in_parallel(edges)

    def _by_component(self, edges: DataFrame) -> DataFrame:
        """Add each edge's component ``root`` and its global ``position``, sorted by root and then ``order``."""
        node_exprs = [
            f"'{column}' || {endpoint}" for endpoint, column in self.settled_by.items()
        ]
        roots = checkpoint_sized(component_roots(edges.selectExpr(*node_exprs)))
        with_roots = lookup_join(
            edges.withColumn("node", F.expr(node_exprs[0])), roots, ["node"]
        )
        return with_global_row_number(
            with_roots.drop("node"), list(map(F.col, ["root", *self.order])), "position"
        )


def _leading_edges(edges: DataFrame) -> DataFrame:
    """Return each component's next batch of pending edges, capped at ``TASK_EDGES``, with a ``task`` id."""
    offsets = checkpoint_sized(
        edges.groupBy("root").agg(F.expr("min(position) AS start"))
    )
    batch = lookup_join(edges, offsets, ["root"]).where(
        f"position - start < {TASK_EDGES.get(edges.sparkSession)}"
    )
    return batch.selectExpr(*edges.columns, f"start DIV {SHARED_TASK_EDGES} AS task")
