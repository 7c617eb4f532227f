"""Similarity join for arbitrarily large token sets aggregated from many rows.

Sets that fit in an array use the standard join. Larger sets stay exploded as one row per token,
so no task has to hold an entire set in memory. Both paths are exact.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.operators.sides import split_sides, suffixed
from samewise.operators.similarity.bounds import within_distance_sql
from samewise.operators.similarity.join import check_max_distance, similar_sets
from samewise.operators.similarity.token_sets import TokenSets
from samewise.operators.skew import lookup_join, tiled_join
from samewise.settings import PACKED_GROUP_ROWS
from samewise.storage import checkpoint, checkpoint_sized

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000


def pooled_similarity_join(
    tokens: DataFrame, max_distance: float, by_rarity: bool = False
) -> DataFrame:
    """Group rows of ``side``, ``id`` and ``token`` into one set per id, and join side a to side b.

    Returns ``id_a``, ``id_b`` and ``distance``. With ``by_rarity``, uses weighted Jaccard distance,
    where a token appearing in ``df`` of ``N`` sets has the IDF weight ``ln(1 + N / df)``.
    """
    check_max_distance(max_distance)
    tokens = checkpoint(tokens.select("side", "id", "token").dropna().distinct())
    if by_rarity:
        tokens = checkpoint(_with_rarity_weights(tokens))
    is_oversized = f"n_tokens > {PACKED_GROUP_ROWS.get(tokens.sparkSession)}"
    weight = "weight" if by_rarity else "1"
    sizes = checkpoint_sized(
        tokens.groupBy("side", "id").agg(
            F.expr("count(*) AS n_tokens"), F.expr(f"sum({weight}) AS mass")
        ),
        lightest_oversized=f"min(if({is_oversized}, mass, NULL))",
    )
    min_oversized_mass = sizes.measures["lightest_oversized"]
    if min_oversized_mass is None:
        return _join_packed(tokens, max_distance)

    # Length filter: only a set of comparable total weight can match an oversized set.
    large_sets = checkpoint_sized(
        sizes.frame.where(
            within_distance_sql("mass", f"{min_oversized_mass!r}D", max_distance)
        ).selectExpr("*", f"{is_oversized} AS oversized")
    )
    packable = lookup_join(
        tokens, large_sets.where("oversized"), ["side", "id"], "left_anti"
    )
    exploded = lookup_join(
        tokens.withColumn("weight", F.expr(weight)), large_sets, ["side", "id"]
    )
    return _join_packed(packable, max_distance).unionByName(
        _join_exploded(checkpoint(exploded), max_distance)
    )


def _with_document_frequency(tokens: DataFrame) -> DataFrame:
    """Add ``holders``, the number of sets that contain each token."""
    frequencies = checkpoint_sized(
        tokens.groupBy("token").agg(F.expr("count(*) AS holders"))
    )
    return lookup_join(tokens, frequencies, ["token"])


def _with_rarity_weights(tokens: DataFrame) -> DataFrame:
    """Add IDF weights, normalized to 1 for a token in a single set. Scaling does not affect distances."""
    n_sets = max(tokens.select("side", "id").distinct().count(), 1)
    weight = f"ln(1 + {n_sets} / holders) / {math.log1p(n_sets)!r}D"
    return _with_document_frequency(tokens).selectExpr(
        "side", "id", "token", f"{weight} AS weight"
    )


def _join_packed(tokens: DataFrame, max_distance: float) -> DataFrame:
    grouped = tokens.groupBy(
        *(F.expr(f"if(side = '{side}', id, NULL) AS id_{side}") for side in "ab")
    )
    if "weight" in tokens.columns:
        entries = grouped.agg(
            F.expr("sort_array(collect_list(struct(token, weight))) AS entries")
        )
        sets_df = entries.selectExpr(
            "id_a", "id_b", "entries.token AS tokens", "entries.weight AS weights"
        )
    else:
        sets_df = grouped.agg(F.expr("sort_array(collect_list(token)) AS tokens"))
    return similar_sets(TokenSets.of_rows(sets_df), max_distance).id_pairs()


def _join_exploded(tokens: DataFrame, max_distance: float) -> DataFrame:
    """Match pairs that include an oversized set by aggregating their shared token rows."""
    pair_members = _find_exploded_candidates(tokens, max_distance).selectExpr(
        "id_a", "id_b", "stack(2, 'a', id_a, 'b', id_b) AS (side, id)"
    )
    return (
        lookup_join(
            tokens.select("side", "id", "token", "weight"),
            checkpoint_sized(pair_members),
            ["side", "id"],
        )
        .groupBy("id_a", "id_b", "token", "weight")
        .agg(F.expr("count(*) = 2 AS shared"))
        .groupBy("id_a", "id_b")
        .agg(F.expr("1 - sum(if(shared, weight, 0)) / sum(weight) AS distance"))
        .where(F.col("distance") < max_distance)
    )


def _find_exploded_candidates(tokens: DataFrame, max_distance: float) -> DataFrame:
    """Find candidate pairs that share a token in their prefixes, the rarest ``max_distance`` fraction of each set.

    The prefix cutoff is an approximate percentile, padded by more than its error so that no match is missed.
    """
    ranked = _with_document_frequency(tokens).selectExpr(
        "*", "holders + pmod(xxhash64(token), 1024) / 1024 AS rank"
    )
    quantile = min(1.0, max_distance + 2 / PERCENTILE_ACCURACY)
    cutoffs = ranked.groupBy("side", "id").agg(
        F.percentile_approx("rank", quantile, PERCENTILE_ACCURACY).alias("cutoff")
    )
    prefix_tokens = checkpoint(
        lookup_join(ranked, checkpoint_sized(cutoffs), ["side", "id"])
        .where("rank <= cutoff AND holders > 1")
        .select("side", "id", "token", "mass", "oversized")
    )
    left, right = (
        suffixed(df, side).withColumnRenamed(f"token_{side}", "token")
        for side, df in zip("ab", split_sides(prefix_tokens))
    )
    length_filter = within_distance_sql(
        "least(mass_a, mass_b)", "greatest(mass_a, mass_b)", max_distance
    )
    candidates = tiled_join(left, right, ["token"]).where(
        f"(oversized_a OR oversized_b) AND {length_filter}"
    )
    return candidates.select("id_a", "id_b").distinct()
