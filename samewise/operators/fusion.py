"""Data fusion: merge matched records and graph entities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.functions.rows import quoted_col
from samewise.functions.text import strip_blanks
from samewise.operators.clusters import as_nodes
from samewise.operators.entity_pairs import PAIR_COLUMNS, attach_profiles
from samewise.operators.sides import side_presence_aggregates
from samewise.operators.skew import lookup_join, skew_join
from samewise.storage import SizedTable, checkpoint_sized


def build_golden_records(
    records_a: DataFrame,
    records_b: DataFrame,
    clusters: DataFrame,
    attributes: Sequence[str],
) -> DataFrame:
    """Build one golden record per cluster, with ``cluster_id``, ``n_members`` and the attributes.

    Each attribute is chosen by plurality vote. Every member casts one vote for each distinct
    trimmed, non-empty value among its rows. Ties go to the smallest value.
    """
    values = F.array(
        *(strip_blanks(quoted_col(name).cast("string")) for name in attributes)
    ).alias("values")
    records = (
        as_nodes(records_a, "a")
        .select("node", values)
        .union(as_nodes(records_b, "b").select("node", values))
    )
    mode_exprs = [
        F.expr(
            f"min(if(attribute = {index} AND value != '', struct(-votes, value), NULL)).value"
        ).alias(name)
        for index, name in enumerate(attributes)
    ]
    return (
        skew_join(
            records, clusters.withColumnRenamed("cluster_size", "n_members"), ["node"]
        )
        .selectExpr(
            "node",
            "cluster_id",
            "n_members",
            "posexplode_outer(values) AS (attribute, value)",
        )
        .groupBy("cluster_id", "n_members", "attribute", "value")
        .agg(F.expr("count(DISTINCT node) AS votes"))
        .groupBy("cluster_id", "n_members")
        .agg(*mode_exprs)
    )


def merged_nodes(entities: DataFrame, matches: DataFrame) -> DataFrame:
    """Map each ``side`` and ``entity`` to a ``node``. A matched side b entity uses its best match's node."""
    best_matches = matches.groupBy(
        F.lit("b").alias("side"), F.col("entity_b").alias("entity")
    ).agg(F.expr("min(struct(-obj_sim, entity_a)).entity_a AS partner"))
    return entities.join(best_matches, ["side", "entity"], "left").selectExpr(
        "side", "entity", "coalesce('a:' || partner, side || ':' || entity) AS node"
    )


def merge_graphs(attributes: DataFrame, nodes: SizedTable) -> DataFrame:
    """Return the distinct ``node``, ``pred`` and ``obj`` triples with provenance flags ``in_a`` and ``in_b``."""
    triples = lookup_join(attributes, nodes, ["side", "entity"])
    return triples.groupBy("node", "pred", "obj").agg(*side_presence_aggregates())


def release_diff(attributes: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the facts found on only one side of a match, as ``removed`` (side a) or ``added`` (side b)."""
    return (
        attach_profiles(attributes, checkpoint_sized(matches.select(*PAIR_COLUMNS)))
        .groupBy(*PAIR_COLUMNS, "pred", "obj")
        .agg(*side_presence_aggregates())
        .where("in_a != in_b")
        .selectExpr(
            *PAIR_COLUMNS, "pred", "obj", "if(in_a, 'removed', 'added') AS change"
        )
    )
