"""Infer new matches by propagating existing ones along the relations of a graph."""

from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.operators.cascade import GraphProfiles
from samewise.operators.entity_pairs import (
    PAIR_COLUMNS,
    UNPIVOT_PAIR_SQL,
    attach_profiles,
)
from samewise.operators.sides import union_all
from samewise.operators.skew import lookup_join
from samewise.storage import SizedTable, checkpoint_sized, new_scratch_path, read_table

SHARD_RELATIONS = 2_000_000
MERGED_PARTS = 4


def propagate_matches(profiles: GraphProfiles, matches: DataFrame) -> DataFrame:
    """Propagate matches breadth-first along single-valued relations until no new pairs are found.

    If both entities of a pair have exactly one object for the same predicate, and both objects refer
    to entities not in ``matches``, those two are paired. Returns ``entity_a``, ``entity_b`` and
    ``steps``, the minimum number of hops from a seed match (0 for the seeds themselves).
    """
    seeds = checkpoint_sized(matches.selectExpr(*PAIR_COLUMNS, "0 AS steps"))
    unmatched = profiles.entities.join(
        seeds.frame.selectExpr(UNPIVOT_PAIR_SQL).distinct(),
        ["side", "entity"],
        "left_anti",
    )
    single_valued = (
        profiles.attributes.groupBy("side", "entity", "pred")
        .agg(F.expr("min(obj) AS obj"), F.expr("min(obj) = max(obj) AS single"))
        .where("single")
        .drop("single")
    )
    targets = checkpoint_sized(unmatched.selectExpr("side", "entity AS obj"))
    relations = checkpoint_sized(
        lookup_join(single_valued, targets, ["side", "obj"], "left_semi")
    )

    # Partition relations by entity hash. Checkpointing a frontier also collects its shard ids for partition pruning.
    n_shards = relations.rows // SHARD_RELATIONS + 1
    path = new_scratch_path(matches.sparkSession, "relations")
    sharded = relations.frame.selectExpr(
        "*", f"pmod(xxhash64(entity), {n_shards}) AS shard"
    )
    sharded.hint("rebalance", "shard").write.parquet(path, partitionBy="shard")
    sharded = read_table(matches.sparkSession, [path], sharded.schema)
    shard_aggs = {
        f"shards_{side}": f"collect_set(pmod(xxhash64(entity_{side}), {n_shards}))"
        for side in "ab"
    }

    frontier, pruned, visited = seeds, sharded, _PairAccumulator()
    for steps in count(1):
        candidates = checkpoint_sized(
            _neighbour_pairs(pruned, frontier)
            .distinct()
            .withColumn("steps", F.lit(steps))
        )
        frontier = checkpoint_sized(visited.without_known(candidates), **shard_aggs)
        if not frontier.rows:
            return union_all([seeds.frame, *(part.frame for part in visited.parts)])
        visited.add(frontier)
        pruned = sharded.where(
            F.col("shard").isin(
                [shard for name in shard_aggs for shard in frontier.measures[name]]
            )
        )


class _PairAccumulator:
    """Accumulates visited pairs, compacting parts of similar size to keep the number of parts small."""

    def __init__(self) -> None:
        self.parts: list[SizedTable] = []

    def add(self, pairs: SizedTable) -> None:
        self.parts.append(pairs)
        while (
            len(self.parts) >= MERGED_PARTS
            and self.parts[-MERGED_PARTS].rows < MERGED_PARTS * self.parts[-1].rows
        ):
            self.parts[-MERGED_PARTS:] = [
                checkpoint_sized(
                    self._union(self.parts[-MERGED_PARTS:]).hint("rebalance")
                )
            ]

    def without_known(self, pairs: SizedTable) -> DataFrame:
        """Return the unvisited ``pairs``. If ``pairs`` is small, visited pairs are scanned without a shuffle."""
        if not self.parts:
            return pairs.frame
        visited = replace(
            pairs,
            frame=lookup_join(
                self._union(self.parts), pairs, PAIR_COLUMNS, "left_semi"
            ),
        )
        return lookup_join(pairs.frame, visited, PAIR_COLUMNS, "left_anti")

    @staticmethod
    def _union(parts: list[SizedTable]) -> DataFrame:
        return union_all(part.frame for part in parts)


def _neighbour_pairs(relations: DataFrame, pairs: SizedTable) -> DataFrame:
    """Return the pairs that are one hop from ``pairs`` along the same predicate on both sides."""
    return (
        attach_profiles(relations, pairs)
        .groupBy(*PAIR_COLUMNS, "pred")
        .agg(
            *(
                F.expr(f"max(if(side = '{side}', obj, NULL)) AS next_{side}")
                for side in "ab"
            )
        )
        .selectExpr("next_a AS entity_a", "next_b AS entity_b")
        .dropna()
    )
