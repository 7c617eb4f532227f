"""Jaccard similarity join: bucket the sets, prune candidates, verify distances and expand to id pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.functions.rows import prevent_inlining
from samewise.operators.sides import union_all
from samewise.operators.similarity.bounds import candidate_filter_sql
from samewise.operators.similarity.given_pairs import pair_distances
from samewise.operators.similarity.keys import BucketKeys, SearchMethod
from samewise.operators.similarity.matches import SetMatches
from samewise.operators.similarity.minhash import MinHash
from samewise.operators.similarity.rare_tokens import PrefixFilter
from samewise.operators.similarity.token_sets import TokenSets
from samewise.operators.skew import HotKeys, lookup_join
from samewise.settings import HOT_KEY_ROWS
from samewise.storage import SizedTable, checkpoint, checkpoint_sized

EXACT = PrefixFilter()

SHARED_TOKENS = "size(array_intersect(tokens_a, tokens_b))"
SHARED_WEIGHT = """aggregate(
    map_values(map_zip_with(map_from_arrays(tokens_a, weights_a), map_from_arrays(tokens_b, weights_b),
                            (token, in_a, in_b) -> if(in_a = in_b, in_a, 0D))),
    0D, (total, weight) -> total + weight)"""


def similarity_join(
    left: DataFrame, right: DataFrame, max_distance: float, method: SearchMethod = EXACT
) -> DataFrame:
    """Join two tables of ``id`` and ``tokens`` where the Jaccard distance is below ``max_distance``.

    Returns one row per ``id_a`` and ``id_b`` with the minimum ``distance`` over their rows. The
    distance is always exact; ``method`` only controls candidate generation.
    """
    return similar_sets(TokenSets.of(left, right), max_distance, method).id_pairs()


def similarity_self_join(
    profiles: DataFrame, max_distance: float, method: SearchMethod = EXACT
) -> DataFrame:
    """Run ``similarity_join`` within one table, returning each pair once, with ``id_a < id_b``."""
    return (
        similar_sets(TokenSets.of_one(profiles), max_distance, method)
        .id_pairs()
        .where("id_a < id_b")
    )


def similar_sets(
    sets: TokenSets, max_distance: float, method: SearchMethod = EXACT
) -> SetMatches:
    """Join the distinct token sets, for jobs that do not need duplicates expanded into row pairs."""
    check_max_distance(max_distance)
    keys = method.keys(sets, max_distance)
    return join_sets_on_keys(sets, keys, sets, keys, max_distance)


def link_sets(
    sets: TokenSets, max_distance: float, method: SearchMethod = EXACT
) -> DataFrame:
    """Run ``similarity_join`` on prepared sets. MinHash adds ``n_agree``, the maximum collisions of any row pair.

    MinHash can match two ids but miss their closest rows, so distances are recomputed for ids with multiple sets.
    """
    matches = similar_sets(sets, max_distance, method)
    if not isinstance(method, MinHash):
        return matches.id_pairs()
    aggregates = F.expr("min(distance) AS distance"), F.expr("max(n_agree) AS n_agree")
    id_pairs = checkpoint(
        matches.row_pairs("n_agree").groupBy("id_a", "id_b").agg(*aggregates)
    )
    pairs_to_recheck, token_dfs = [], []
    for side in "ab":
        members = sets.members_on(side).frame
        multi_set_ids = members.groupBy(F.col("id").alias(f"id_{side}")).agg(
            F.expr("min(digest) != max(digest) AS varies")
        )
        multi_set_ids = checkpoint_sized(multi_set_ids.where("varies"))
        pairs_to_recheck.append(
            lookup_join(
                id_pairs.where("distance > 0"),
                multi_set_ids,
                [f"id_{side}"],
                "left_semi",
            )
        )
        token_dfs.append(
            lookup_join(members, sets.sets.select("digest", "tokens"), ["digest"])
        )
    recomputed = pair_distances(
        checkpoint_sized(union_all(pairs_to_recheck).distinct()), *token_dfs
    )
    return (
        id_pairs.unionByName(recomputed, allowMissingColumns=True)
        .groupBy("id_a", "id_b")
        .agg(*aggregates)
    )


def check_max_distance(max_distance: float) -> None:
    """Validate that the threshold is between 0 and 1. Above 1, every pair would match."""
    if not 0 <= max_distance <= 1:
        raise ValueError(
            f"a distance limit must lie between 0 and 1, not {max_distance}"
        )


def join_sets_on_keys(
    left: TokenSets,
    left_keys: BucketKeys,
    right: TokenSets,
    right_keys: BucketKeys,
    max_distance: float,
) -> SetMatches:
    """Join side a of ``left`` to side b of ``right`` on their bucket keys and verify the candidates."""
    candidates, has_hot_buckets = _candidates(left_keys, right_keys, max_distance)
    hot_sets = HotKeys()
    if has_hot_buckets:
        candidates = checkpoint(candidates)
        hot_sets = HotKeys.at_either_end(candidates, "set_no_a", "set_no_b")
    pairs = (
        _attach_sets(
            candidates, {"a": left.sets_on("a"), "b": right.sets_on("b")}, hot_sets
        )
        .withColumn(
            "shared",
            prevent_inlining(F.expr(SHARED_WEIGHT if left.weighted else SHARED_TOKENS)),
        )
        .selectExpr("*", "1 - shared / (mass_a + mass_b - shared) AS distance")
        .where(F.col("distance") < max_distance)
    )
    has_many_duplicates = max(left.most_copies, right.most_copies) > HOT_KEY_ROWS.get(
        pairs.sparkSession
    )
    members = {"a": left.members_on("a"), "b": right.members_on("b")}
    return SetMatches(pairs, members, skewed=bool(hot_sets) or has_many_duplicates)


def _attach_sets(
    pairs: DataFrame, sets: dict[str, SizedTable], hot_sets: HotKeys
) -> DataFrame:
    """Join both sets onto ``set_no`` pairs. Without skew, large tables are joined on digest to avoid shuffling them."""
    join_keys = {side: f"set_no_{side}" for side in sets}
    for side, table in sets.items():
        if not (table.fits_broadcast or hot_sets):
            set_no_col, join_keys[side] = join_keys[side], f"digest_{side}"
            pairs = hot_sets.attach(
                pairs, table.select(set_no_col, join_keys[side]), [set_no_col]
            ).drop(set_no_col)
    for side, table in sets.items():
        pairs = hot_sets.attach(pairs, table, [join_keys[side]])
    return pairs


def _candidates(
    left: BucketKeys, right: BucketKeys, max_distance: float
) -> tuple[DataFrame, bool]:
    """Return the ``set_no`` pairs that pass the candidate filters, and whether any bucket is a hot key."""
    hot_keys = HotKeys()
    if max(left.crowded_rows, right.crowded_rows) > HOT_KEY_ROWS.get(
        left.table.frame.sparkSession
    ):
        hot_keys = HotKeys.between(
            left.side("a", "crowded"),
            right.side("b", "crowded"),
            ["meeting"],
            left.crowded_weight,
        )
    # Spark underestimates the size of exploded tables, so choose the join strategy from the measured size.
    strategy = "broadcast" if right.table.fits_broadcast and not hot_keys else "merge"
    joined = hot_keys.join(left.side("a"), right.side("b"), ["meeting"], hint=strategy)
    pairs = joined.where(candidate_filter_sql(max_distance)).groupBy(
        "set_no_a", "set_no_b"
    )
    return pairs.agg(F.expr("int(count(*)) AS n_agree")), bool(hot_keys)
