"""Distance threshold tuning on labelled pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.functions.rows import in_quarter_sample
from samewise.operators.evaluation import evaluate_settings, mark_matches
from samewise.operators.similarity import SetMatches
from samewise.storage import checkpoint


def learn_threshold(
    matches: SetMatches, gold: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Select the ``threshold_pct`` with the best F1 on the training pairs, breaking ties by the smallest value.

    ``matches`` must cover distances up to the largest of ``percents``. Returns the selected threshold's metrics
    on the ``train`` fold and on the ``test`` fold, which contains the pairs for 25% of the ``id_a`` values.
    """
    labelled = mark_matches(matches, gold, kind_a=in_quarter_sample("id")).withColumn(
        "held_out", in_quarter_sample("id_a")
    )
    settings = [
        {"fold": fold, "threshold_pct": percent}
        for fold in ("train", "test")
        for percent in percents
    ]
    in_fold = "held_out = (fold = 'test')"
    metrics = checkpoint(
        evaluate_settings(
            labelled, settings, accepts="distance < threshold_pct / 100", covers=in_fold
        )
    )
    f1 = F.expr("coalesce(try_divide(2 * true_positives, predicted + actual), 0)")
    best_row = (
        metrics.where("fold = 'train'").orderBy(f1.desc(), "threshold_pct").first()
    )
    return metrics.where(F.col("threshold_pct") == best_row.threshold_pct)
