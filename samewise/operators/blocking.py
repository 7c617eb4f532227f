"""Cost and recall reports for two candidate generation strategies: token blocking and MinHash."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.functions.minhash import minhash_signature
from samewise.operators.evaluation import distinct_pairs
from samewise.operators.profiling import token_costs, token_postings
from samewise.operators.sides import union_sides
from samewise.operators.similarity import SetMatches
from samewise.operators.similarity.twins import TwinLinks
from samewise.operators.skew import lookup_join
from samewise.storage import checkpoint, checkpoint_sized


def token_blocking_report(
    left: DataFrame, right: DataFrame, gold: DataFrame, max_costs: Sequence[int]
) -> DataFrame:
    """Report the cost and pair completeness of comparing ids that share a token, for each block cost limit.

    ``left`` and ``right`` have ``id`` and ``tokens``. A block's cost is the product of its id counts
    on the two sides. Standard token blocking discards blocks whose cost exceeds the limit.
    """
    profiles = checkpoint(
        union_sides(left.select("id", "tokens"), right.select("id", "tokens"))
    )
    # Candidate pairs far outnumber ids, so count them using numeric surrogate keys.
    id_mapping = checkpoint_sized(
        profiles.select("side", "id")
        .distinct()
        .selectExpr("*", "monotonically_increasing_id() AS number"),
        all_pairs="double(count_if(side = 'a')) * count_if(side = 'b')",
    )
    encoded_profiles = lookup_join(profiles, id_mapping, ["side", "id"]).selectExpr(
        "side", "number AS id", "tokens"
    )
    postings = checkpoint(token_postings(encoded_profiles))
    blocks = checkpoint_sized(
        token_costs(postings)
        .where(f"comparisons <= {max(max_costs)}")
        .selectExpr("token", "comparisons AS cost")
    )
    gold_pairs = checkpoint_sized(distinct_pairs(gold).toDF("id_a", "id_b"))
    encoded_gold = gold_pairs.frame
    for side in "ab":
        side_mapping = id_mapping.where(f"side = '{side}'").select(
            f"id AS id_{side}", f"number AS {side}"
        )
        encoded_gold = lookup_join(encoded_gold, side_mapping, [f"id_{side}"])

    # The largest cost limit bounds both the number of members and the number of pairs per block.
    candidates = (
        lookup_join(postings, blocks, ["token"])
        .groupBy("token", "cost")
        .agg(
            *(
                F.expr(f"collect_list(if(side = '{side}', id, NULL)) AS members_{side}")
                for side in "ab"
            )
        )
        .selectExpr("cost", "members_b", "explode(members_a) AS a")
        .selectExpr("a", "explode(members_b) AS b", "cost", "false AS is_gold")
        .union(encoded_gold.selectExpr("a", "b", "NULL", "true"))
        .groupBy("a", "b")
        .agg(F.expr("min(cost) AS pair_cost"), F.expr("bool_or(is_gold) AS is_gold"))
    )
    metrics_sql = ", ".join(
        f"""struct({limit} AS max_cost,
                   count_if(cost <= {limit}) AS n_blocks,
                   coalesce(sum(if(cost <= {limit}, cost, 0)), 0) AS comparisons,
                   count_if(pair_cost <= {limit}) AS candidates,
                   count_if(pair_cost <= {limit} AND is_gold) AS gold_found)"""
        for limit in max_costs
    )
    return (
        candidates.unionByName(blocks.frame, allowMissingColumns=True)
        .selectExpr(f"inline(array({metrics_sql}))")
        .selectExpr(
            "*",
            f"try_divide(100 * gold_found, {gold_pairs.rows}) AS completeness_pct",
            f"1 - try_divide(candidates, {id_mapping.measures['all_pairs']!r}D) AS reduction_ratio",
        )
    )


def minhash_recall(matches: SetMatches, table_counts: Sequence[int]) -> DataFrame:
    """Report the expected and actual number of exact links that MinHash finds for each ``n_tables``."""
    signature_a, signature_b = (
        minhash_signature(f"tokens_{side}", max(table_counts)) for side in "ab"
    )
    collisions = F.zip_with(signature_a, signature_b, lambda a, b: a == b)
    pairs = matches.pairs.withColumn(
        "first_table", F.nullifzero(F.array_position(collisions, True))
    )
    metrics_sql = ", ".join(
        f"""struct({n_tables} AS n_tables,
                   coalesce(sum(n_a * n_b), 0) AS exact_links,
                   coalesce(sum(n_a * n_b * (1 - pow(distance, {n_tables}))), 0) AS expected_links,
                   coalesce(sum(if(first_table <= {n_tables}, n_a * n_b, 0)), 0) AS found_links)"""
        for n_tables in table_counts
    )
    return (
        TwinLinks.of(replace(matches, pairs=pairs))
        .blocks("first_table")
        .selectExpr(f"inline(array({metrics_sql}))")
    )
