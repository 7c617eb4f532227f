"""Data quality checks for inputs, and error analysis of predicted links against gold pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.functions.measures import jaccard_distance
from samewise.functions.terms import name_set
from samewise.operators.cascade import (
    DEFAULT_THRESHOLDS,
    GraphProfiles,
    Thresholds,
    score_pairs,
)
from samewise.operators.entity_pairs import PAIR_COLUMNS
from samewise.operators.evaluation import distinct_pairs, mark_gold
from samewise.operators.similarity import SetMatches, pair_distances
from samewise.operators.skew import lookup_join
from samewise.operators.triples import TRIPLE_COLUMNS
from samewise.storage import checkpoint, checkpoint_sized


def audit_dump_files(parsed_lines: DataFrame) -> DataFrame:
    """Count valid, ignored, malformed and duplicate lines per ``side`` and ``file_name``.

    A triple is a duplicate if it occurs earlier on the same side, ordered by file name and ``line_no``.
    """
    triple_key = ", ".join(["side", *TRIPLE_COLUMNS])
    return (
        parsed_lines.groupBy("side", "file_name", "status", *TRIPLE_COLUMNS)
        .agg(F.expr("count(*) AS n"), F.expr("min(line_no) AS first_line"))
        .selectExpr(
            "*",
            f"file_name = min(file_name) OVER (PARTITION BY {triple_key}) AS is_first_file",
        )
        .groupBy("side", "file_name")
        .agg(
            F.expr("sum(n) AS n_lines"),
            F.expr("sum(if(status = 'triple', n, 0)) AS n_triples"),
            F.expr("sum(if(status = 'ignored', n, 0)) AS n_ignored"),
            F.expr("sum(if(status = 'malformed', n, 0)) AS n_malformed"),
            F.expr(
                "min(if(status = 'malformed', first_line, NULL)) AS first_malformed"
            ),
            F.expr(
                "sum(if(status = 'triple', n - int(is_first_file), 0)) AS n_repeated"
            ),
        )
    )


def audit_gold_pairs(gold: DataFrame, ids_a: DataFrame, ids_b: DataFrame) -> DataFrame:
    """Summarise gold pairs in one row: null, unknown and many-to-many ids, and the maximum achievable recall."""
    pair_counts = checkpoint(
        gold.groupBy(gold[0].alias("id_a"), gold[1].alias("id_b")).count()
    )
    pairs = pair_counts.selectExpr(
        "*", "id_a IS NOT NULL AND id_b IS NOT NULL AS whole"
    )
    repeated_ids = (
        pairs.where("whole")
        .selectExpr("stack(2, 'a', string(id_a), 'b', string(id_b)) AS (side, id)")
        .groupBy("side", "id")
        .agg(F.expr("count(*) > 1 AS repeated"))
        .where("repeated")
    )
    for side, ids in (("a", ids_a), ("b", ids_b)):
        pairs = _with_known_flag(pairs, ids, side)
    return (
        pairs.unionByName(repeated_ids.select("side"), allowMissingColumns=True)
        .selectExpr(
            "coalesce(sum(count), 0) AS n_rows",
            "coalesce(sum(if(whole, 0, count)), 0) AS n_null",
            "count_if(whole) AS n_pairs",
            "count_if(whole AND (known_a AND known_b) IS NULL) AS n_unknown",
            "count_if(side = 'a') AS multi_a",
            "count_if(side = 'b') AS multi_b",
        )
        .selectExpr(
            "*", "try_divide(100 * (n_pairs - n_unknown), n_pairs) AS max_recall_pct"
        )
    )


def link_errors(
    links: DataFrame, gold: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Return each false positive and false negative with its ``kind`` and, if available, its ``distance``.

    ``left`` and ``right`` are the materialised tables of ``id`` and ``tokens`` that were linked. ``kind``
    is ``false_link`` or, for a missed gold pair, ``unknown_id``, ``no_tokens`` or ``too_far``.
    """
    errors = checkpoint_sized(mark_gold(links, gold).where("is_predicted != is_gold"))
    missed_pairs = errors.where("is_gold").select("id_a", "id_b")
    false_negatives = missed_pairs.frame
    for side, profiles in (("a", left), ("b", right)):
        false_negatives = _with_known_flag(false_negatives, profiles.select("id"), side)
    kind_sql = """CASE WHEN (known_a AND known_b) IS NULL THEN 'unknown_id'
                   WHEN distance IS NULL THEN 'no_tokens' ELSE 'too_far' END"""
    false_negatives = false_negatives.join(
        pair_distances(missed_pairs, left, right), ["id_a", "id_b"], "left"
    )
    false_positives = errors.frame.where("is_predicted").selectExpr(
        "id_a", "id_b", "'false_link' AS kind", "distance"
    )
    return false_positives.union(
        false_negatives.selectExpr("id_a", "id_b", kind_sql, "distance")
    )


def gold_outcomes(
    profiles: GraphProfiles,
    gold: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each gold pair with its three metrics and its ``outcome``: ``found``, or the stage that dropped it."""
    pairs = distinct_pairs(gold).toDF(*PAIR_COLUMNS)
    scored = (
        score_pairs(profiles, pairs)
        .withColumn("name_distance", jaccard_distance(*map(name_set, PAIR_COLUMNS)))
        .withColumn("outcome", F.coalesce(thresholds.lost_at(), F.lit("found")))
        .select(*PAIR_COLUMNS, "outcome", "name_distance", "pred_sim", "obj_sim")
    )
    return pairs.join(scored, PAIR_COLUMNS, "left").fillna("no_profile", ["outcome"])


def unmatched_records(records: DataFrame, matches: SetMatches, side: str) -> DataFrame:
    """Return each unmatched ``id`` on the given side, with the ``reason`` and its distinct row count."""
    version_counts = (
        records.distinct()
        .groupBy(records[0].alias("id"))
        .agg(F.expr("count(*) AS n_versions"))
    )
    ids_with_tokens = (
        matches.members[side]
        .frame.selectExpr("id", "'no_partner' AS reason")
        .distinct()
    )
    return (
        version_counts.where("id IS NOT NULL")
        .join(matches.matched_ids(side), "id", "left_anti")
        .join(ids_with_tokens, "id", "left")
        .selectExpr("id", "coalesce(reason, 'no_tokens') AS reason", "n_versions")
    )


def _with_known_flag(pairs: DataFrame, ids: DataFrame, side: str) -> DataFrame:
    """Add ``known_a`` or ``known_b``: true if the pair's id is in the first column of ``ids``, otherwise null."""
    known_ids = checkpoint_sized(
        ids.select(
            ids[0].alias(f"id_{side}"), F.lit(True).alias(f"known_{side}")
        ).distinct()
    )
    return lookup_join(pairs, known_ids, [f"id_{side}"], "left")
