"""Candidate pruning for one-to-one matching between duplicate groups.

A block holds the links between two duplicate groups. Duplicates are matched in id order, so within
a block the k-th id of one group can only pair with the k-th of the other, offset by at most the
number of competing candidates in other blocks at the same or a smaller distance. Pruning the other
links does not change the result, since a rejected link has no effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.operators.sides import union_all
from samewise.operators.similarity import SetMatches
from samewise.operators.similarity.twins import TwinLinks
from samewise.operators.skew import lookup_join, skew_join, tiled_join
from samewise.storage import checkpoint, checkpoint_sized, checkpoint_to_parquet


def prune_one_to_one_candidates(matches: SetMatches) -> DataFrame:
    """Return a subset of ``id_pairs`` on which ``match_one_to_one`` gives the same result as on the full set."""
    matches = matches.stored()
    if not matches.copies_multiply():
        return matches.id_pairs()
    blocks, positions = TwinLinks.of(matches).numbered()

    # A block with no competitors pairs its ids by rank. This exhausts one group and eliminates its other blocks.
    resolved_blocks = []
    while True:
        blocks = _with_competitor_counts(blocks)
        uncontested = checkpoint_sized(
            blocks.where("rivals_a = 0 AND rivals_b = 0 AND least(n_a, n_b) > 1")
        )
        if not uncontested.rows:
            break
        resolved_blocks.append(uncontested.frame)
        for side in "ab":
            matched_counts = uncontested.select(
                f"first_{side}", "least(n_a, n_b) AS used"
            )
            remaining_range = {
                f"start_{side}": F.expr(f"start_{side} + used"),
                f"n_{side}": F.expr(f"n_{side} - used"),
            }
            blocks = (
                lookup_join(blocks, matched_counts, [f"first_{side}"], "left")
                .fillna(0, ["used"])
                .withColumns(remaining_range)
            )
            blocks = blocks.where(f"n_{side} > 0").drop("used", f"rivals_{side}")

    candidate_ranks = (
        "sequence(greatest(rank - rivals_a, 0), least(rank + rivals_b, n_b - 1))"
    )
    candidates = (
        tiled_join(
            positions["a"].frame, union_all([*resolved_blocks, blocks]), ["first_a"]
        )
        .withColumn("rank", F.expr("place_a - start_a"))
        .where("rank >= 0 AND rank < least(n_a, n_b + rivals_a)")
        .selectExpr(
            "id_a", "distance", "start_b", f"explode({candidate_ranks}) AS rank_b"
        )
        .selectExpr("id_a", "distance", "start_b + rank_b AS place_b")
    )
    return lookup_join(checkpoint(candidates), positions["b"], ["place_b"]).select(
        "id_a", "id_b", "distance"
    )


def _with_competitor_counts(blocks: DataFrame) -> DataFrame:
    """Add, for each side, the number of candidate ids in the group's other blocks at this distance or less."""
    checkpointed = blocks = checkpoint(blocks)
    for side, other in ("ab", "ba"):
        counts = checkpointed.groupBy(f"first_{side}", "distance").agg(
            F.sum(f"n_{other}").alias("ids")
        )
        running_totals = counts.withColumn(
            "ids",
            F.expr(f"sum(ids) OVER (PARTITION BY first_{side} ORDER BY distance)"),
        )
        blocks = skew_join(blocks, running_totals, [f"first_{side}", "distance"])
        blocks = blocks.selectExpr(
            "* EXCEPT (ids)", f"ids - n_{other} AS rivals_{side}"
        )
    return checkpoint_to_parquet(blocks, "blocks")
