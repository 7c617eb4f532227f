"""Active learning: train a matcher on few labels using uncertainty sampling."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samewise.learning.classifier import PairClassifier
from samewise.operators.evaluation import evaluate_settings, mark_gold
from samewise.operators.skew import lookup_join
from samewise.storage import SizedTable, checkpoint, checkpoint_sized

# Takes a small batch of pairs and returns them with an ``is_gold`` label column.
Labeller = Callable[[DataFrame], DataFrame]


def gold_labeller(gold: DataFrame) -> Labeller:
    """Create a labeller backed by known matches, for simulating active learning."""
    return lambda pairs: mark_gold(pairs, gold, "left")


@dataclass(frozen=True)
class LabellingRound:
    """The model after a labelling round, and all labels collected so far."""

    model: PairClassifier
    labels: SizedTable


def run_active_learning(
    pool: DataFrame, labeller: Labeller, sittings: int, per_sitting: int
) -> Iterator[LabellingRound]:
    """Run ``sittings`` rounds, each labelling ``per_sitting`` pairs and retraining the model.

    ``pool`` is a materialized table of ``id_a``, ``id_b`` and ``features``. The first batch is a
    hash sample; later batches are the unlabelled pairs whose match probability is closest to 0.5.
    """
    columns = ["id_a", "id_b", "features"]
    scored_pool = pool.withColumn("certainty", F.lit(0.0))
    labels = None
    for _ in range(sittings):
        batch = (
            scored_pool.orderBy("certainty", F.xxhash64("id_a", "id_b"))
            .limit(per_sitting)
            .select(*columns)
        )
        new_labels = labeller(batch).select(*columns, "is_gold")
        labels = checkpoint_sized(
            new_labels if labels is None else labels.frame.union(new_labels)
        )
        model = PairClassifier.fit(labels.frame)
        yield LabellingRound(model, labels)
        unlabelled = lookup_join(
            pool, labels.select("id_a", "id_b"), ["id_a", "id_b"], "left_anti"
        )
        # Round so that floating-point noise in the fit does not affect which pairs are selected.
        scored_pool = model.predict(unlabelled).selectExpr(
            "*", "round(abs(probability - 0.5), 6) AS certainty"
        )


def learning_curve(
    candidates: DataFrame,
    held_out: Column,
    labeller: Labeller,
    model_dir: str,
    sittings: int,
    per_sitting: int,
) -> DataFrame:
    """Run active learning on the candidates that are not ``held_out`` and save the final model to ``model_dir``.

    Returns one row per round (``sitting``) with the cumulative ``n_labels`` and the model's metrics on
    the held-out candidates, whose labels are never used for training.
    """
    checkpointed = checkpoint(candidates.withColumn("held_out", held_out))
    history = list(
        run_active_learning(
            checkpointed.where("NOT held_out"), labeller, sittings, per_sitting
        )
    )
    history[-1].model.save(candidates.sparkSession, model_dir)
    predictions = F.array(*(result.model.probability() >= 0.5 for result in history))
    labelled = labeller(checkpointed.where("held_out")).select(
        "is_gold", predictions.alias("verdicts")
    )
    test_pairs = labelled.selectExpr("*", "true AS is_predicted", "1 AS n_links")
    settings = [
        {"sitting": i, "n_labels": result.labels.rows}
        for i, result in enumerate(history, start=1)
    ]
    return evaluate_settings(
        test_pairs, settings, accepts="element_at(verdicts, sitting)"
    )
