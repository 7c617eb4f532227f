"""Similarity join between a small table and a very large one, in a single scan of the large table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.functions.measures import jaccard_distance
from samewise.functions.rows import prevent_inlining
from samewise.operators.similarity.bounds import bitmap_of_array, candidate_filter_sql
from samewise.operators.similarity.join import check_max_distance
from samewise.operators.similarity.keys import WHOLE_SET_KEY_EXPRS, with_side_suffix
from samewise.operators.similarity.rare_tokens import (
    MAX_RANK_SENTINEL,
    PrefixFilter,
    TokenOrder,
    bucket_sql,
)
from samewise.operators.similarity.token_sets import TokenSets
from samewise.operators.similarity.twins import (
    find_duplicate_ids,
    collapse_duplicate_ids,
)
from samewise.operators.skew import lookup_join
from samewise.storage import checkpoint


def scan_join(
    few: DataFrame, many: DataFrame, max_distance: float, as_twins: bool = False
) -> DataFrame:
    """Compute the exact ``similarity_join`` of ``few`` (side a) and ``many`` (side b).

    Token frequencies and ordering come from ``few`` only. Each row of ``many`` probes the join keys of
    ``few`` with all its tokens, so only matching rows are shuffled as long as the keys can be broadcast.
    With ``as_twins``, ``id_a`` represents a group of duplicate ids as ``struct<first, n_twins>``.
    """
    check_max_distance(max_distance)
    sets = TokenSets.of_one(few)
    order = replace(TokenOrder.fit(sets), crowded_rank=MAX_RANK_SENTINEL)
    keys = (
        PrefixFilter(order)
        .keys(sets, max_distance)
        .table.narrowed(lambda df: with_side_suffix(df, "a"))
    )
    probes = (
        many.where("id IS NOT NULL")
        .select("id", prevent_inlining(F.array_distinct("tokens")).alias("tokens"))
        .selectExpr(
            "*",
            "size(tokens) AS mass",
            "transform(tokens, text -> xxhash64(text)) AS hashes",
        )
        .selectExpr("*", *bitmap_of_array("hashes"))
        .selectExpr("*", "explode_outer(hashes) AS token")
        .selectExpr(
            "*", f"{bucket_sql('token', 'token')} AS bucket", *WHOLE_SET_KEY_EXPRS
        )
    )
    joined = lookup_join(
        with_side_suffix(probes, "b", "id", "tokens"), keys, ["meeting"]
    ).where(candidate_filter_sql(max_distance))
    candidates = checkpoint(joined.select("set_no_a", "id_b", "tokens_b").distinct())
    matches = (
        lookup_join(candidates, sets.sets_on("a"), ["set_no_a"])
        .withColumn(
            "distance", prevent_inlining(jaccard_distance("tokens_a", "tokens_b"))
        )
        .where(F.col("distance") < max_distance)
    )
    members = sets.members_on("a")
    if as_twins:
        members = collapse_duplicate_ids(members, find_duplicate_ids(members))
    members = members.select("id AS id_a", "digest AS digest_a")
    return (
        lookup_join(matches, members, ["digest_a"])
        .groupBy("id_a", "id_b")
        .agg(F.expr("min(distance) AS distance"))
    )
