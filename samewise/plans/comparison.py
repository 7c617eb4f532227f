"""Comparison of preprocessing variants on the same two sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.operators.evaluation import (
    distinct_pairs,
    evaluate_settings,
    mark_matches,
)
from samewise.operators.sides import union_with_label
from samewise.operators.similarity import TokenSets, similar_sets

# The fields that describe a variant, and its two tables of id and tokens.
LinkageVariant = tuple[dict[str, int | str], DataFrame, DataFrame]


def compare_variants(
    variants: Sequence[LinkageVariant], gold: DataFrame, max_distance: float
) -> DataFrame:
    """Return one row per variant, with its fields and the evaluation metrics for its links.

    All variants share one join. Tokens are prefixed with the variant index, so sets never match across variants.
    """
    variant_fields, *sides = zip(*variants)
    left, right = map(_union_tagged_variants, sides)
    variant_gold = (
        distinct_pairs(gold)
        .toDF("id_a", "id_b")
        .withColumn("variant", F.explode(F.lit(list(range(len(variant_fields))))))
    )
    tagged_gold = variant_gold.selectExpr(
        "struct(variant, id_a AS id) AS id_a", "struct(variant, id_b AS id) AS id_b"
    )
    marked = mark_matches(
        similar_sets(TokenSets.of(left, right), max_distance), tagged_gold
    )
    settings = [
        {**fields, "variant": index} for index, fields in enumerate(variant_fields)
    ]
    return evaluate_settings(
        marked, settings, accepts="true", covers="id_a.variant = variant"
    ).drop("variant")


def _union_tagged_variants(tables: Sequence[DataFrame]) -> DataFrame:
    """Union one side's tables, tagging the ids and tokens with each table's variant index."""
    unioned = union_with_label(
        "variant",
        {index: table.select("id", "tokens") for index, table in enumerate(tables)},
    )
    return unioned.selectExpr(
        "struct(variant, id) AS id",
        "transform(tokens, token -> variant || ':' || token) AS tokens",
    )
