"""Precision, recall and F1 of predicted pairs against ground-truth ("gold") matches.

In both DataFrames, the first two columns identify the pair. Pairs are ordered and deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samewise.operators.sides import (
    union_sides,
    explode_literal_rows,
    side_presence_aggregates,
    single_row,
)
from samewise.operators.similarity.matches import SetMatches
from samewise.operators.similarity.twins import TwinLinks
from samewise.operators.skew import lookup_join
from samewise.storage import checkpoint_sized

SCORE_SCHEMA = "actual long, predicted long, true_positives long, precision_pct double, recall_pct double, f1_pct double"


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Return the distinct pairs in which both ids are non-null."""
    return (
        pairs.select(pairs[0], pairs[1])
        .where(pairs[0].isNotNull() & pairs[1].isNotNull())
        .distinct()
    )


def gold_from_shared_ids(ids_a: DataFrame, ids_b: DataFrame) -> DataFrame:
    """Build a gold pair ``(id, id)`` for each id found in the first column of both DataFrames."""
    id_column = ids_a.columns[0]
    return (
        union_sides(
            ids_a.select(ids_a[0].alias("id")), ids_b.select(ids_b[0].alias("id"))
        )
        .groupBy("id")
        .agg(*side_presence_aggregates())
        .where("in_a AND in_b AND id IS NOT NULL")
        .select(
            F.col("id").alias(f"{id_column}_a"), F.col("id").alias(f"{id_column}_b")
        )
    )


def mark_gold(pairs: DataFrame, gold: DataFrame, how: str = "full") -> DataFrame:
    """Join distinct ``pairs`` with the gold pairs and add the flags ``is_predicted`` and ``is_gold``.

    ``n_links`` is the number of predictions that a row represents, here at most one. Ids with
    mismatched types, such as numeric ids against a gold file's strings, are cast to string.
    """
    join_keys = pairs.columns[:2]
    gold_pairs = distinct_pairs(gold).toDF(*join_keys)
    casts = {
        name: F.col(name).cast("string")
        for name, _ in set(pairs.dtypes[:2]) - set(gold_pairs.dtypes)
    }
    predicted = pairs.withColumns(
        {**casts, "is_predicted": F.lit(True), "n_links": F.lit(1)}
    )
    labelled_pairs = predicted.join(
        gold_pairs.withColumns({**casts, "is_gold": F.lit(True)}), join_keys, how
    )
    return labelled_pairs.fillna(False, ["is_predicted", "is_gold"])


def mark_matches(
    matches: SetMatches, gold: DataFrame, kind_a: Column | None = None
) -> DataFrame:
    """Label matches like ``mark_gold``, for counting only, without expanding large duplicate groups.

    With such groups, one row represents all ``n_links`` between two groups, keyed by their first
    ids, and each gold pair gets its own row. Side a ids that differ in ``kind_a`` are never grouped.
    """
    matches = matches.stored()
    if not matches.copies_multiply():
        return mark_gold(matches.id_pairs(), gold)
    grouped = TwinLinks.of(matches, kind_a)
    links = checkpoint_sized(grouped.blocks()).select(
        "first_a", "first_b", "distance", "n_a * n_b AS n_links"
    )
    gold_pairs = distinct_pairs(gold).toDF("id_a", "id_b")
    for side in "ab":
        representatives = grouped.twins[side].select(
            f"id AS id_{side}", f"first AS first_{side}"
        )
        gold_pairs = lookup_join(gold_pairs, representatives, [f"id_{side}"], "left")
    return (
        lookup_join(gold_pairs, links, ["first_a", "first_b"], "left")
        .selectExpr(
            "id_a",
            "id_b",
            "distance",
            "distance IS NOT NULL AS is_predicted",
            "0 AS n_links",
            "true AS is_gold",
        )
        .union(
            links.frame.selectExpr(
                "first_a", "first_b", "distance", "true", "n_links", "false"
            )
        )
    )


def true_positives(predicted: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the distinct predicted pairs that are also gold pairs."""
    return mark_gold(distinct_pairs(predicted), gold, "inner").drop(
        "is_predicted", "n_links", "is_gold"
    )


def with_scores(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 percentages, which are null where undefined.

    ``counts`` must have the columns ``actual``, ``predicted`` and ``true_positives``.
    """
    return counts.selectExpr(
        "*",
        "try_divide(100 * true_positives, predicted) AS precision_pct",
        "try_divide(100 * true_positives, actual) AS recall_pct",
    ).selectExpr("*", f"{_f1_sql('recall_pct')} AS f1_pct")


def evaluate(predicted: DataFrame, gold: DataFrame) -> DataFrame:
    """Return one row of ``SCORE_SCHEMA``, plus recall truncated to an integer and the F1 based on it."""
    return evaluate_marked(mark_gold(distinct_pairs(predicted), gold))


def evaluate_marked(labelled_pairs: DataFrame) -> DataFrame:
    """Compute the ``evaluate`` metrics from the output of ``mark_gold`` or ``mark_matches``."""
    counts = labelled_pairs.selectExpr(*_count_exprs("is_predicted"))
    return (
        with_scores(counts)
        .selectExpr(
            "*", "100 * true_positives DIV nullif(actual, 0) AS recall_truncated"
        )
        .selectExpr("*", f"{_f1_sql('recall_truncated')} AS f1_truncated")
    )


def evaluate_settings(
    labelled_pairs: DataFrame,
    settings: Sequence[dict[str, int | str]],
    accepts: str,
    covers: str = "true",
) -> DataFrame:
    """Evaluate multiple settings in one pass, returning one row per setting with its fields and scores.

    ``labelled_pairs`` is the output of ``mark_gold``. Both conditions are SQL predicates over its
    columns and a setting's fields: ``accepts`` determines whether the setting predicts a pair, and
    ``covers`` whether the pair is included in that setting's evaluation.
    """
    fields = {
        name: "string" if isinstance(value, str) else "int"
        for name, value in settings[0].items()
    }
    setting_rows = explode_literal_rows(
        settings, ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    )
    predictions = (
        labelled_pairs.select("*", setting_rows)
        .where(covers)
        .selectExpr(
            *fields, "is_gold", "n_links", f"is_predicted AND ({accepts}) AS accepted"
        )
    )
    # A placeholder row keeps a setting in the result even if it covers no pairs.
    placeholders = single_row(labelled_pairs.sparkSession).select(setting_rows)
    grouped = predictions.unionByName(placeholders, allowMissingColumns=True).groupBy(
        *fields
    )
    return with_scores(grouped.agg(*map(F.expr, _count_exprs("accepted"))))


def _count_exprs(prediction_column: str) -> list[str]:
    return [
        "count_if(is_gold) AS actual",
        f"coalesce(sum(if({prediction_column}, n_links, 0)), 0) AS predicted",
        f"count_if({prediction_column} AND is_gold) AS true_positives",
    ]


def _f1_sql(recall_column: str) -> str:
    return f"try_divide(2 * precision_pct * {recall_column}, precision_pct + {recall_column})"
