"""Cheap estimates for planning a run. Results are deterministic regardless of row order or partitioning."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.operators.ranking import top_k_per_group
from samewise.operators.sides import split_sides, union_all
from samewise.operators.similarity import TokenSets, scan_join, similar_sets
from samewise.operators.skew import lookup_join
from samewise.storage import checkpoint, checkpoint_sized

# A sketch of 2**14 hashes counts distinct values with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# A sketch of this many hashes estimates a Jaccard similarity with a standard error of at most 0.023.
OVERLAP_SKETCH_SIZE = 512

# The initial sample is sized so that about this many links have both ids sampled.
DOUBLY_SAMPLED_LINKS = 1_000

# The margin of error is this many standard errors, plus a bound on the links a sample may miss entirely.
STANDARD_ERRORS = 4
UNSEEN_LINKS_BOUND = 6

# An undersized sample grows by the smallest of these factors expected to meet the error tolerance.
GROWTH_FACTORS = (1.5, 2, 3, 4, 6, 8, 12, 16)

# An id with at least this many links to the other side's sample is a hot key, too skewed to sample directly.
HOT_KEY_LINKS = 5


def vocabulary_sizes(profiles: DataFrame) -> DataFrame:
    """Estimate distinct tokens (``n_tokens``) for sides a, b and ``both`` from a table of ``side`` and ``tokens``."""
    sketch_a, sketch_b = (
        f"theta_sketch_agg(if(side = '{side}', xxhash64(token), NULL), {DISTINCT_SKETCH_BITS})"
        for side in "ab"
    )
    return (
        profiles.selectExpr("side", "explode(tokens) AS token")
        .selectExpr(f"{sketch_a} AS a", f"{sketch_b} AS b")
        .selectExpr(
            f"stack(3, 'a', a, 'b', b, 'both', theta_union(a, b, {DISTINCT_SKETCH_BITS})) AS (side, sketch)"
        )
        .selectExpr("side", "theta_sketch_estimate(sketch) AS n_tokens")
    )


def predicate_overlap(attributes: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``pred_a``, ``pred_b`` and the estimated Jaccard ``similarity`` of their non-empty values.

    Each predicate is reduced to a bottom-k sketch of its values. The k smallest hashes across two sketches
    are a uniform sample of the union, and the estimate is the fraction of that sample present in both.
    """
    k = OVERLAP_SKETCH_SIZE
    hashes = (
        attributes.where("obj != ''")
        .selectExpr("side", "pred AS id", "xxhash64(obj) AS hash")
        .distinct()
    )
    bottom_k = top_k_per_group(hashes, ["side", "id"], ["hash"], k)
    sketches = bottom_k.groupBy("side", "id").agg(
        F.expr("collect_list(hash) AS tokens")
    )
    # The sample is at least half of the two sketches' union, so no qualifying pair exceeds this distance.
    matches = similar_sets(TokenSets.of(*split_sides(sketches)), 1 - min_similarity / 2)
    return (
        matches.row_pairs("tokens_a", "tokens_b")
        .selectExpr(
            "*", f"slice(sort_array(array_union(tokens_a, tokens_b)), 1, {k}) AS sample"
        )
        .selectExpr(
            "id_a AS pred_a",
            "id_b AS pred_b",
            "size(array_intersect(array_intersect(tokens_a, tokens_b), sample)) / size(sample) AS similarity",
        )
        .where(F.col("similarity") >= min_similarity)
    )


def estimate_link_counts(
    left: DataFrame,
    right: DataFrame,
    thresholds: Sequence[float],
    relative_error: float = 0.2,
    absolute_error: int = 50,
) -> list[int]:
    """Estimate the ``similarity_join`` link count below each distance threshold, within the larger error tolerance.

    Sampled ids are joined to the other side and the counts are scaled up. If a threshold has too few
    sampled links, more ids are sampled and joined only up to that threshold. Samples are therefore large
    only where links are rare, and a strict threshold never forces computing all links of a looser one.
    """
    rate = min(math.sqrt(DOUBLY_SAMPLED_LINKS / max(left.count(), right.count(), 1)), 1)
    sampler, estimates = _LinkSampler(left, right), {}
    while pending := sorted(set(thresholds) - set(estimates)):
        required_factors = []
        for threshold, sample in zip(pending, sampler.extend(rate, pending)):
            if sample.is_within(relative_error, absolute_error):
                estimates[threshold] = round(sample.links / rate)
            else:
                sufficient_factors = (
                    f
                    for f in GROWTH_FACTORS
                    if sample.grown(f).is_within(relative_error, absolute_error)
                )
                required_factors.append(next(sufficient_factors, GROWTH_FACTORS[-1]))
        rate = min(rate * min(required_factors, default=1), 1)
    return [
        max(count for lower, count in estimates.items() if lower <= threshold)
        for threshold in thresholds
    ]


@dataclass(frozen=True)
class _LinkSample:
    """Statistics for ids sampled at ``rate``: total ``links`` and the sum of ``squares`` of per-id link counts."""

    links: float
    squares: float
    rate: float

    def is_within(self, relative_error: float, absolute_error: int) -> bool:
        unsampled_fraction = max(1 - self.rate, 0)
        margin = (
            STANDARD_ERRORS * math.sqrt(self.squares * unsampled_fraction)
            + UNSEEN_LINKS_BOUND * unsampled_fraction
        )
        return margin <= max(relative_error * self.links, absolute_error * self.rate)

    def grown(self, factor: float) -> "_LinkSample":
        return _LinkSample(
            self.links * factor, self.squares * factor, self.rate * factor
        )


class _LinkSampler:
    """Joins an incremental hash sample of right ids to the full left side. Duplicates are counted, not expanded.

    A few hot right ids could account for most links yet be missed by the sample, so their links are
    estimated from a sample of the left ids instead.
    """

    def __init__(self, left: DataFrame, right: DataFrame) -> None:
        self._left = left
        self._right = right
        self._drawn_hashes = 0
        self._from_left: list[DataFrame] = []
        self._from_right: list[DataFrame] = []

    def extend(self, rate: float, thresholds: Sequence[float]) -> list[_LinkSample]:
        """Grow the sample to ``rate`` and return its cumulative statistics for each threshold.

        Thresholds must not exceed the highest threshold of the previous call.
        """
        is_new = f"pmod(xxhash64(id), {2**32}) BETWEEN {self._drawn_hashes} AND {round(rate * 2**32) - 1}"
        self._drawn_hashes = round(rate * 2**32)

        def accumulate_links(
            batches: list[DataFrame],
            sampled_side: DataFrame,
            full_side: DataFrame,
            right_id_col: str,
        ) -> DataFrame:
            links = scan_join(
                sampled_side.where(is_new), full_side, max(thresholds), as_twins=True
            )
            batches.append(
                checkpoint(
                    links.selectExpr(f"{right_id_col} AS id", "distance", "id_a.*")
                )
            )
            return union_all(batches).where(F.col("distance") < max(thresholds))

        def count_links_per_sampled_id(links: DataFrame) -> DataFrame:
            counts = ", ".join(
                f"double(count_if(distance < {threshold!r}D))"
                for threshold in thresholds
            )
            return (
                links.groupBy("first", "n_twins")
                .agg(F.expr(f"array({counts}) AS links"))
                .drop("first")
            )

        from_left = accumulate_links(self._from_left, self._left, self._right, "id_b")
        from_right = accumulate_links(
            self._from_right, self._right, self._left, "id_a.first"
        )
        hit_counts = from_left.groupBy("id").agg(F.expr("sum(n_twins) AS hits"))
        hot_keys = checkpoint_sized(hit_counts.where(f"hits >= {HOT_KEY_LINKS}"))
        link_counts = count_links_per_sampled_id(
            lookup_join(from_left, hot_keys, ["id"], "left_semi")
        ).union(
            count_links_per_sampled_id(
                lookup_join(from_right, hot_keys, ["id"], "left_anti")
            )
        )
        sum_exprs = (
            f"array(sum(n_twins * links[{i}]), sum(n_twins * pow(links[{i}], 2)))"
            for i in range(len(thresholds))
        )
        return [
            _LinkSample(links or 0, squares or 0, rate)
            for links, squares in link_counts.selectExpr(*sum_exprs).first()
        ]
