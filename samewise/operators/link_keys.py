"""Link keys: the predicates whose values identify an entity across two graphs (Atencia et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.operators.cascade import GraphProfiles
from samewise.operators.sides import side_presence_aggregates
from samewise.operators.skew import lookup_join
from samewise.storage import checkpoint, checkpoint_sized


def discover_link_keys(profiles: GraphProfiles, min_support_pct: int = 1) -> DataFrame:
    """Score every candidate link key of one or two predicates.

    A key links two entities if their value sets are equal for each of its predicates. A predicate
    is eligible if at least ``min_support_pct`` percent of each side's entities have a non-empty value
    for it. Single-predicate keys have ``pred_1`` equal to ``pred_2``. ``discriminability`` is 1 for a
    one-to-one key, and ``coverage`` is the fraction of all entities that the key links. Links are
    counted but never materialized.
    """
    total_a, total_b = profiles.entities.selectExpr(
        "count_if(side = 'a')", "count_if(side = 'b')"
    ).first()
    side_counts = [F.expr(f"count_if(side = '{side}') AS n_{side}") for side in "ab"]
    value_hashes = checkpoint(
        profiles.attributes.where("obj != ''")
        .select("side", "entity", "pred", "obj")
        .distinct()
        .groupBy("side", "entity", "pred")
        .agg(
            F.expr(
                "struct(bit_xor(xxhash64(1, obj)), bit_xor(xxhash64(2, obj))) AS value"
            )
        )
    )
    has_min_support = f"100 * n_a >= {min_support_pct * total_a}L AND 100 * n_b >= {min_support_pct * total_b}L"
    eligible_predicates = checkpoint_sized(
        value_hashes.groupBy("pred").agg(*side_counts).where(has_min_support)
    )
    value_hashes = lookup_join(value_hashes, eligible_predicates, ["pred"], "left_semi")
    # Values found on only one side cannot produce links, either alone or in a composite key.
    shared = checkpoint_sized(
        value_hashes.groupBy("pred", "value")
        .agg(*side_presence_aggregates())
        .where("in_a AND in_b")
    )
    return (
        lookup_join(value_hashes, shared, ["pred", "value"], "left_semi")
        .groupBy("side", "entity")
        .agg(F.expr("sort_array(collect_list(struct(pred, value))) AS held"))
        .selectExpr("side", "held", "posexplode(held) AS (position, one)")
        .selectExpr(
            "side", "one", "explode(slice(held, position + 1, size(held))) AS two"
        )
        .groupBy("one", "two")
        .agg(*side_counts)
        .where("n_a > 0 AND n_b > 0")
        .groupBy(F.expr("one.pred AS pred_1"), F.expr("two.pred AS pred_2"))
        .agg(
            F.expr("sum(n_a * n_b) AS n_links"),
            F.expr("sum(n_a) AS linked_a"),
            F.expr("sum(n_b) AS linked_b"),
        )
        .selectExpr(
            "*",
            "least(linked_a, linked_b) / n_links AS discriminability",
            f"try_divide(linked_a + linked_b, {total_a + total_b}L) AS coverage",
        )
    )
