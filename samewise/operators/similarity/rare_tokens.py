"""Exact search by prefix filtering: similar sets always share the bucket of their rarest shared token.

Tokens are ordered by ascending frequency. The overlap of two sets starts at their first shared
token, so a set only needs keys for its prefix: the tokens whose suffix is large enough to meet the
threshold (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
Common tokens, such as attribute names, sort last and rarely get a key.

On large inputs, even prefix tokens can appear in very many sets. The bucket of such a frequent
(``crowded``) token is split in two ways, neither of which loses a match:

* by the second shared token, when a match requires more than one;
* by role. The set with the lower total weight must share a larger fraction of its tokens, so it has
  fewer keys, and two sets that both have the token outside that shorter prefix are never compared.

Long sets have too many token pairs to enumerate. Their frequent tokens are hashed into k classes and
paired only within a class, since two of the first k + 1 shared tokens must fall into the same class
(Wang et al., "Local similarity search for unstructured text", 2016). The number of classes depends
on the size band of the larger set, which is part of the key.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from samewise.operators.similarity.bounds import bitmap_aggregates, within_distance_sql
from samewise.operators.similarity.keys import (
    SET_METADATA_EXPRS,
    KEY_COLUMNS,
    BucketKeys,
)
from samewise.operators.similarity.token_sets import TokenSets
from samewise.operators.skew import lookup_join
from samewise.settings import BROADCAST_BYTES, FREQUENT_TOKEN_SETS
from samewise.storage import SizedTable, checkpoint_sized, size_sql

# Sets above this total weight count as long: they have too many token pairs to enumerate.
MAX_PAIRED_MASS = 64

# Approximate cost of shuffling one key row, measured in key row comparisons.
COMPARISONS_PER_KEY = 32

# A token's rank packs its quantized log frequency into the high bits and most of its hash into the low bits.
STEPS_PER_DOUBLING = 16
HASH_BITS = 52
MAX_RANK_SENTINEL = 2**63 - 1

# Sentinel in the rank table for a token that appears on only one side.
UNSHARED = -1

LIGHTER, EITHER, HEAVIER = -1, 0, 1

# Role of an intermediate token row that must be paired within its class to form a key.
UNPAIRED = 2


@dataclass(frozen=True)
class TokenOrder:
    """Global token order: the hash of each ``token`` found on both sides, with its ``rank`` from rare to common.

    Tokens ranked at or above ``crowded_rank`` are frequent. Both sides of a join must use the same order.
    ``fit`` also sets ``n_tokens``, the number of distinct tokens across both sides.

    An order too large to broadcast is truncated (``abridged``) to its most frequent tokens, including those
    found on only one side. All other tokens sort first, by hash. The order does not affect the join result.
    """

    table: SizedTable
    crowded_rank: int
    n_tokens: int | None = None
    abridged: bool = False

    @classmethod
    def fit(cls, sets: TokenSets) -> "TokenOrder":
        """Rank tokens by the geometric mean of their document frequencies on the two sides (``crowd``).

        A token common on only one side causes few comparisons, so the shuffle cost of its keys is used instead.
        """
        step = f"floor({STEPS_PER_DOUBLING} * log2(crowd))"
        observation = Observation()
        rank = f"shiftleft(step, {HASH_BITS}) + pmod(token, {2**HASH_BITS})"
        ranks = (
            sets.sets.frame.selectExpr(
                "copies_a", "copies_b", "explode(tokens) AS text"
            )
            .groupBy(F.expr("xxhash64(text) AS token"))
            .agg(
                F.expr("count_if(copies_a > 0) AS n_a"),
                F.expr("count_if(copies_b > 0) AS n_b"),
            )
            .observe(observation, F.expr("count(*) AS n_tokens"))
            .selectExpr(
                "*",
                f"greatest(sqrt(double(n_a) * n_b), (n_a + n_b) / {COMPARISONS_PER_KEY}) AS crowd",
            )
            .where("crowd >= 1")
            .selectExpr("*", f"{step} AS step")
            .selectExpr(
                "token", f"if(n_a > 0 AND n_b > 0, {rank}, {UNSHARED}) AS rank", "step"
            )
        )
        checkpointed = checkpoint_sized(
            ranks, listed_bytes=size_sql(ranks.drop("step"))
        )
        table = SizedTable(
            checkpointed.frame, checkpointed.rows, checkpointed.measures["listed_bytes"]
        )
        frequent_step = int(
            STEPS_PER_DOUBLING * math.log2(FREQUENT_TOKEN_SETS.get(ranks.sparkSession))
        )
        truncated = not table.fits_broadcast
        selected = (
            _select_frequent_tokens(table, frequent_step)
            if truncated
            else table.where(f"rank != {UNSHARED}")
        )
        return cls(
            selected.select("token", "rank"),
            frequent_step << HASH_BITS,
            observation.get["n_tokens"],
            truncated,
        )

    def ranked(self, tokens: DataFrame) -> DataFrame:
        """Add the ``rank`` of each ``token``, dropping tokens known to appear on only one side."""
        if not self.abridged:
            return lookup_join(tokens, self.table, ["token"])
        return (
            lookup_join(tokens, self.table, ["token"], "left")
            .withColumn("rank", F.expr(f"coalesce(rank, pmod(token, {2**HASH_BITS}))"))
            .where(f"rank != {UNSHARED}")
        )


@dataclass(frozen=True)
class PrefixFilter:
    """Exact search method with no false negatives. ``order`` is an optional precomputed token order."""

    order: TokenOrder | None = None

    def keys(self, sets: TokenSets, max_distance: float) -> BucketKeys:
        order = self.order or TokenOrder.fit(sets)
        keys_df = _build_prefix_keys(
            _order_tokens(sets, order), sets.weighted, max_distance, order.crowded_rank
        )
        keys = checkpoint_sized(
            keys_df,
            crowded="count_if(crowded)",
            unpaired=f"count_if(role = {UNPAIRED})",
        )
        if keys.measures["unpaired"]:
            paired = _pair_tokens_within_classes(
                keys.frame.where(f"role = {UNPAIRED}"), max_distance
            )
            keys = checkpoint_sized(
                keys.frame.where(f"role != {UNPAIRED}").union(paired),
                crowded="count_if(crowded)",
            )
        return BucketKeys(keys, keys.measures["crowded"])


def bucket_sql(first: str, second: str) -> str:
    """Return SQL for the bucket of a token pair, with each token given by its hash or rank."""
    return f"xxhash64(pmod({first}, {2**HASH_BITS}), pmod({second}, {2**HASH_BITS}))"


def _select_frequent_tokens(ranks: SizedTable, frequent_step: int) -> SizedTable:
    """Select the most frequent tokens that fit in a broadcast, always including ``frequent_step`` and above."""
    row_bytes = ranks.bytes // ranks.rows
    max_rows = BROADCAST_BYTES.get(ranks.frame.sparkSession) // row_bytes
    min_step, n_rows = frequent_step, 0
    for step, count in sorted(
        ranks.frame.groupBy("step").count().collect(), reverse=True
    ):
        if step < frequent_step and n_rows + count > max_rows:
            break
        min_step, n_rows = step, n_rows + count
    return SizedTable(
        ranks.frame.where(f"step >= {min_step}"), n_rows, n_rows * row_bytes
    )


def _order_tokens(sets: TokenSets, order: TokenOrder) -> DataFrame:
    """Return one row per set with its bitmap and the ascending ``ranks`` of its potentially shared tokens."""
    tokens = sets.sets.frame.selectExpr(
        "*", "posexplode(tokens) AS (position, text)"
    ).selectExpr(
        "digest",
        *SET_METADATA_EXPRS,
        "xxhash64(text) AS token",
        f"{'weights[position]' if sets.weighted else 1} AS weight",
    )
    tokens = order.ranked(tokens)
    # A broadcast join preserves partitioning by digest, so adding it to the grouping keys avoids a shuffle.
    group_keys = ["set_no", "digest"] if order.table.fits_broadcast else ["set_no"]
    aggregates = [
        "sort_array(collect_list(rank)) AS ranks",
        "sum(weight) AS mapped",
        "min(weight) AS lightest",
        *bitmap_aggregates("rank"),
    ]
    if sets.weighted:
        window_spec = f"PARTITION BY {', '.join(group_keys)} ORDER BY rank DESC"
        tokens = tokens.selectExpr("*", f"sum(weight) OVER ({window_spec}) AS rest")
        aggregates.append(
            "sort_array(collect_list(struct(rank, weight, rest))) AS masses"
        )
    return tokens.groupBy(*group_keys, "mass", "in_a", "in_b").agg(
        *map(F.expr, aggregates)
    )


def _build_prefix_keys(
    ranked_sets: DataFrame, weighted: bool, max_distance: float, frequent_rank: int
) -> DataFrame:
    """Build keys for each possible first (``i``) and second (``j``) shared token; ``j = i`` is a single-token key."""

    def suffix_weight(position: str) -> str:
        return f"masses[{position}].rest" if weighted else f"(size(ranks) - {position})"

    can_match_as_heavier = partial(_meets_min_overlap_sql, HEAVIER, max_distance)
    weight = "masses[i].weight" if weighted else "1"
    needs_second_token = f"paired AND NOT {can_match_as_heavier(weight)}"
    # Class pairing needs a minimum shared token count, which weights or a very loose threshold cannot guarantee.
    is_long = needs_pairing = "false"
    if not weighted and (1 - max_distance) * MAX_PAIRED_MASS >= 2:
        is_long = f"mass > {MAX_PAIRED_MASS}"
        max_partner_mass = _max_partner_mass_sql(max_distance)
        in_prefix = can_match_as_heavier(
            f"{suffix_weight('i')} + {_class_count_sql(max_partner_mass, max_distance)}"
        )
        needs_pairing = f"crowded AND has_crowded_key AND {max_partner_mass} > {MAX_PAIRED_MASS} AND {in_prefix}"
    prefix_end = (
        f"greatest(size(ranks) - greatest(int(mass * {1 - max_distance!r}D), 1), 0)"
    )
    roles = f"if(crowded, array({LIGHTER}, {HEAVIER}, {UNPAIRED}), array({EITHER}))"
    return (
        ranked_sets.selectExpr(
            "*", f"get(ranks, {prefix_end}) >= {frequent_rank} AS has_crowded_key"
        )
        .selectExpr("*", "explode(sequence(0, size(ranks) - 1)) AS i")
        .selectExpr("*", f"ranks[i] >= {frequent_rank} AS crowded")
        .where(f"{can_match_as_heavier(suffix_weight('i'))} OR {needs_pairing}")
        .selectExpr("*", f"crowded AND mass <= {MAX_PAIRED_MASS} AS paired")
        .selectExpr("*", "explode(sequence(i, if(paired, size(ranks) - 1, i))) AS j")
        .selectExpr("*", f"if(j = i, 0, {weight}) + {suffix_weight('j')} AS reach")
        .where(f"j = i OR {can_match_as_heavier('reach')}")
        .selectExpr(
            "*",
            f"{bucket_sql('ranks[i]', 'ranks[j]')} AS bucket",
            f"explode({roles}) AS role",
        )
        .where(f"""CASE role WHEN {UNPAIRED} THEN j = i AND {needs_pairing}
                          WHEN {LIGHTER} THEN NOT {is_long} AND {_meets_min_overlap_sql(LIGHTER, max_distance, "reach")}
                          WHEN {HEAVIER} THEN NOT {is_long} AND {can_match_as_heavier("reach")}
                                              AND (j > i) = ({needs_second_token})
                          ELSE true END""")
        .selectExpr("in_a", "in_b", "crowded", *KEY_COLUMNS)
    )


def _pair_tokens_within_classes(tokens: DataFrame, max_distance: float) -> DataFrame:
    """Build token-pair keys for matches that involve a long set, given one row per frequent token."""
    min_long_mass = f"greatest(mass, {MAX_PAIRED_MASS})"
    bands = f"sequence(int(log2({min_long_mass} + 0.5D)), int(log2({_max_partner_mass_sql(max_distance)} + 0.5D)))"
    is_own_band = f"mass > {MAX_PAIRED_MASS} AND band = int(log2(mass + 0.5D))"
    set_cols = [
        name for name in tokens.columns if name not in ("bucket", "role", "reach")
    ]
    overlap_filters = (
        _meets_min_overlap_sql(role, max_distance, "reach")
        for role in (LIGHTER, HEAVIER)
    )
    return (
        tokens.selectExpr("*", f"explode({bands}) AS band")
        .selectExpr(
            "*", f"{_class_count_sql('shiftleft(1L, band)', max_distance)} AS classes"
        )
        .groupBy(*set_cols, "band", "classes", F.expr("pmod(bucket, classes) AS class"))
        .agg(F.expr("sort_array(collect_list(struct(reach, bucket)), false) AS tokens"))
        .selectExpr("*", "posexplode(tokens) AS (position, first)")
        .selectExpr("*", "explode(slice(tokens, position + 2, size(tokens))) AS second")
        .selectExpr(
            "*",
            "xxhash64(band, first.bucket, second.bucket) AS bucket",
            "least(classes + second.reach, mass) AS reach",
            f"explode(if({is_own_band}, array({LIGHTER}, {HEAVIER}), array({LIGHTER}))) AS role",
        )
        .where(f"if(role = {LIGHTER}, {', '.join(overlap_filters)})")
        .select(*tokens.columns)
    )


def _meets_min_overlap_sql(role: int, max_distance: float, shared: str) -> str:
    """Return a SQL predicate that checks whether an overlap of ``shared`` lets a set in this role match."""
    return within_distance_sql(
        shared, "mass" if role == HEAVIER else f"2 * mass - {shared}", max_distance
    )


def _max_partner_mass_sql(max_distance: float) -> str:
    return f"(mass / {1 - max_distance!r}D)"


def _class_count_sql(mass: str, max_distance: float) -> str:
    """Return SQL for a class count that limits the number of keys and stays below the set's minimum overlap."""
    return f"greatest(int({mass} * {max_distance * (1 - max_distance) / 2!r}D), 1)"
