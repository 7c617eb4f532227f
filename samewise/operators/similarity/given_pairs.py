"""Jaccard distances for given id pairs, with no limit on the distance or the number of rows per id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.functions.measures import jaccard_distance
from samewise.operators.sides import union_all
from samewise.operators.similarity.token_sets import TOKEN_SET_EXPR
from samewise.operators.skew import repartition_for_fan_out, lookup_join
from samewise.storage import SizedTable, checkpoint, checkpoint_sized

# Ids with at most this many distinct sets are compared exhaustively. For ids with more, a token is
# frequent if it appears in at least 1 / SMALL_OWNER_MAX_SETS of the id's sets.
SMALL_OWNER_MAX_SETS = 16


def pair_distances(pairs: SizedTable, left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the minimum ``distance`` between the rows of each ``id_a`` and ``id_b`` that both have tokens.

    ``left`` and ``right`` are materialized tables of ``id`` and ``tokens``. In each pair, every set of
    the id with fewer sets is a nearest-neighbour query against the sets of the other id (``owner``).
    """
    sets = checkpoint_sized(
        union_all(
            lookup_join(
                df.where("size(tokens) > 0"),
                pairs.select(f"id_{side} AS id"),
                ["id"],
                "left_semi",
            )
            .selectExpr(f"'{side}' || id AS owner", f"{TOKEN_SET_EXPR} AS tokens")
            .distinct()
            for side, df in (("a", left), ("b", right))
        ).selectExpr("*", "monotonically_increasing_id() AS set_no")
    )
    set_counts = checkpoint_sized(
        sets.frame.groupBy("owner").agg(F.expr("count(*) AS n_sets")),
        most="max(n_sets)",
    )
    owner_pairs = pairs.frame.selectExpr(
        "id_a", "id_b", "'a' || id_a AS owner_a", "'b' || id_b AS owner_b"
    )
    for side in "ab":
        side_counts = set_counts.select(
            f"owner AS owner_{side}", f"struct(n_sets, owner) AS {side}"
        )
        owner_pairs = lookup_join(owner_pairs, side_counts, [f"owner_{side}"])
    queries = lookup_join(
        owner_pairs.selectExpr(
            "id_a",
            "id_b",
            "least(a, b).owner AS asker",
            "greatest(a, b).owner AS owner",
        ),
        sets.select("owner AS asker", "tokens AS asked"),
        ["asker"],
    )
    if (set_counts.measures["most"] or 0) <= SMALL_OWNER_MAX_SETS:
        candidates = lookup_join(queries, sets, ["owner"])
    else:
        candidates = _find_candidate_sets(
            queries, sets, set_counts.where(f"n_sets > {SMALL_OWNER_MAX_SETS}")
        )
    return candidates.groupBy("id_a", "id_b").agg(
        F.min(jaccard_distance("asked", "tokens")).alias("distance")
    )


def _find_candidate_sets(
    queries: DataFrame, sets: SizedTable, large_owners: SizedTable
) -> DataFrame:
    """Join each query to the sets of its ``owner`` that could be its nearest neighbour.

    The nearest set either shares one of the owner's rare tokens with the query, or is no closer
    than the smallest set with the same frequent tokens.
    """
    postings = lookup_join(sets.frame, large_owners, ["owner"]).selectExpr(
        "* EXCEPT (tokens)", "explode(tokens) AS token"
    )
    frequent = checkpoint_sized(
        postings.groupBy("owner", "n_sets", "token")
        .count()
        .where(f"count * {SMALL_OWNER_MAX_SETS} >= n_sets")
    )
    postings = checkpoint(
        lookup_join(
            postings,
            frequent.select("owner", "token", "true AS frequent"),
            ["owner", "token"],
            "left",
        )
    )
    smallest_sets = (
        postings.groupBy("owner", "set_no")
        .agg(
            F.expr("sort_array(collect_list(if(frequent, token, NULL))) AS pattern"),
            F.expr("count(*) AS size"),
        )
        .groupBy("owner", "pattern")
        .agg(F.expr("min(struct(size, set_no)).set_no AS set_no"))
    )
    small_owner_sets = lookup_join(sets.frame, large_owners, ["owner"], "left_anti")
    base_sets = checkpoint_sized(
        small_owner_sets.unionByName(
            sets.frame.join(smallest_sets, "set_no", "left_semi")
        )
    )

    indexed_queries = checkpoint_sized(
        repartition_for_fan_out(queries).selectExpr(
            "*", "monotonically_increasing_id() AS question"
        )
    )
    rare_postings = checkpoint_sized(
        postings.where("frequent IS NULL").select("set_no", "owner", "token")
    )
    query_tokens = indexed_queries.frame.selectExpr(
        "question", "owner", "explode(asked) AS token"
    )
    rare_token_hits = lookup_join(
        query_tokens, rare_postings, ["owner", "token"]
    ).select("question", "set_no")
    rare_token_candidates = lookup_join(
        lookup_join(rare_token_hits, indexed_queries, ["question"]),
        sets.select("set_no", "tokens"),
        ["set_no"],
    )
    return lookup_join(indexed_queries.frame, base_sets, ["owner"]).unionByName(
        rare_token_candidates
    )
