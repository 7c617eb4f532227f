"""Entity pair scoring in long format (one row per attribute), which keeps large entities distributed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.functions.terms import object_tokens
from samewise.operators.sides import side_presence_aggregates
from samewise.operators.skew import lookup_join
from samewise.storage import SizedTable, checkpoint, checkpoint_sized

PAIR_COLUMNS = ["entity_a", "entity_b"]
ENTITY_KEY_COLUMNS = ["side", "entity"]
UNPIVOT_PAIR_SQL = "stack(2, 'a', entity_a, 'b', entity_b) AS (side, entity)"
OTHER_ENTITY_EXPRS = [
    "if(side = 'a', 'b', 'a') AS side",
    "if(side = 'a', entity_b, entity_a) AS entity",
]


def attach_profiles(
    attributes: DataFrame, pairs: SizedTable, *extra_cols: str
) -> DataFrame:
    """Join each pair to the rows of both its entities in a table keyed by ``side`` and ``entity``."""
    # Unpivoting turns each pair into two rows, each less than twice as wide.
    unpivoted = SizedTable(
        pairs.frame.selectExpr(*PAIR_COLUMNS, *extra_cols, UNPIVOT_PAIR_SQL),
        2 * pairs.rows,
        4 * pairs.bytes,
    )
    return lookup_join(attributes, unpivoted, ENTITY_KEY_COLUMNS).select(
        *PAIR_COLUMNS, *extra_cols, *attributes.drop("entity").columns
    )


def filter_to_paired_entities(attributes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Filter ``attributes`` to the entities that occur in any pair, without duplicating rows."""
    return lookup_join(
        attributes,
        checkpoint_sized(pairs.selectExpr(UNPIVOT_PAIR_SQL).distinct()),
        ENTITY_KEY_COLUMNS,
        "left_semi",
    )


def compared_tokens(attributes: DataFrame, pairs: SizedTable) -> DataFrame:
    """Return each pair's object tokens under its common predicates as ``token``, ``in_a`` and ``in_b``."""
    pair_attributes = attach_profiles(attributes, pairs)
    common_preds = checkpoint_sized(
        pair_attributes.groupBy(*PAIR_COLUMNS, "pred")
        .agg(*side_presence_aggregates())
        .where("in_a AND in_b")
    )
    return (
        lookup_join(pair_attributes, common_preds, [*PAIR_COLUMNS, "pred"], "left_semi")
        .withColumn("token", F.explode(object_tokens("obj")))
        .groupBy(*PAIR_COLUMNS, "token")
        .agg(*side_presence_aggregates())
    )


def score_predicates_long_format(attributes: DataFrame, pairs: SizedTable) -> DataFrame:
    """Add ``pred_sim`` and ``common_preds``, dropping pairs with a missing entity."""
    sizes, common_preds = _common_predicates(
        filter_to_paired_entities(attributes, pairs.frame), pairs
    )
    overlaps = common_preds.groupBy(*PAIR_COLUMNS).agg(
        F.expr("sum(shared) AS shared"), F.expr("count(*) AS n_common")
    )
    return (
        pairs.frame.join(sizes, PAIR_COLUMNS)
        .join(overlaps, PAIR_COLUMNS, "left")
        .selectExpr(
            *pairs.frame.columns,
            "coalesce(shared / (total - shared), 0D) AS pred_sim",
            "coalesce(n_common, 0) AS common_preds",
        )
    )


def score_objects_long_format(attributes: DataFrame, pairs: SizedTable) -> DataFrame:
    """Add ``obj_sim`` to the pairs.

    An entity's tokens that occur under the same set of predicates form a ``bundle``. A pair compares all or
    none of a bundle, so a hub's tokens are counted per bundle instead of being replicated for each pair.
    """
    attributes = checkpoint(filter_to_paired_entities(attributes, pairs.frame))
    pred_tokens = checkpoint(
        attributes.select(
            *ENTITY_KEY_COLUMNS, "pred", F.explode(object_tokens("obj")).alias("token")
        ).distinct()
    )
    tokens = checkpoint(
        pred_tokens.groupBy(*ENTITY_KEY_COLUMNS, "token").agg(
            F.expr("bit_xor(xxhash64(pred)) AS bundle")
        )
    )
    # All tokens in a bundle have the same predicates, so one representative is enough to look them up.
    representatives = tokens.groupBy(*ENTITY_KEY_COLUMNS, "bundle").agg(
        F.expr("min(token) AS token"), F.expr("count(*) AS count")
    )
    bundles = lookup_join(
        pred_tokens, checkpoint_sized(representatives), [*ENTITY_KEY_COLUMNS, "token"]
    ).drop("token")

    common_preds = _common_predicates(attributes, pairs)[1].selectExpr(
        *PAIR_COLUMNS, "smaller", "pred", UNPIVOT_PAIR_SQL
    )
    matched_bundles = lookup_join(
        bundles, checkpoint_sized(common_preds), [*ENTITY_KEY_COLUMNS, "pred"]
    )
    pair_bundles = checkpoint_sized(matched_bundles.drop("pred").distinct())
    overlaps = (
        lookup_join(
            tokens,
            pair_bundles.where("side = smaller"),
            [*ENTITY_KEY_COLUMNS, "bundle"],
        )
        .selectExpr(*PAIR_COLUMNS, *OTHER_ENTITY_EXPRS, "token")
        .join(tokens.hint("merge"), [*ENTITY_KEY_COLUMNS, "token"])
        .groupBy(*PAIR_COLUMNS, "side", "bundle")
        .agg(F.expr("count(*) AS shared"))
    )
    scores = (
        pair_bundles.frame.join(overlaps, [*PAIR_COLUMNS, "side", "bundle"], "left")
        .groupBy(*PAIR_COLUMNS)
        .agg(F.expr("sum(shared) / (sum(count) - sum(shared)) AS obj_sim"))
    )
    return pairs.frame.join(scores, PAIR_COLUMNS, "left").fillna(0.0, ["obj_sim"])


def _common_predicates(
    attributes: DataFrame, pairs: SizedTable
) -> tuple[DataFrame, DataFrame]:
    """Return each pair's ``total`` attribute count, and one row per common ``pred`` with its ``shared`` count.

    The lookup starts from the pair's ``smaller`` side to avoid replicating a hub's predicates for each pair.
    """
    counts = checkpoint(
        attributes.groupBy(*ENTITY_KEY_COLUMNS, "pred").agg(
            F.expr("count(DISTINCT triple) AS n")
        )
    )
    sizes = checkpoint_sized(
        attach_profiles(
            counts.groupBy(*ENTITY_KEY_COLUMNS).agg(F.expr("sum(n) AS n")), pairs
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.expr("sum(n) AS total"),
            F.expr("min(struct(n, side)).side AS side"),
            F.expr("count(*) AS ends"),
        )
        .where("ends = 2")
        .selectExpr(
            *PAIR_COLUMNS,
            "total",
            "side",
            "if(side = 'a', entity_a, entity_b) AS entity",
        )
    )
    probes = lookup_join(counts, sizes, ENTITY_KEY_COLUMNS).selectExpr(
        *PAIR_COLUMNS, "side AS smaller", *OTHER_ENTITY_EXPRS, "pred", "n AS asked"
    )
    common_preds = probes.join(
        counts.hint("merge"), [*ENTITY_KEY_COLUMNS, "pred"]
    ).withColumn("shared", F.least("n", "asked"))
    return sizes.frame.select(*PAIR_COLUMNS, "total"), common_preds
