"""A logistic regression matcher for candidate pairs with a ``features`` array."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samewise.operators.evaluation import evaluate_settings, mark_gold
from samewise.sources.filesystem import HadoopFileSystem
from samewise.sources.reports import publish_report
from samewise.storage import checkpoint, checkpoint_sized

MODEL_FILE = "model.json"

# A fit has converged once no weight changes by more than the tolerance. Newton's method takes about
# a dozen iterations; a fit that reaches the limit has diverged and raises an error.
TOLERANCE = 1e-4
MAX_ITERATIONS = 200


@dataclass(frozen=True)
class PairClassifier:
    """Logistic regression model: the log-odds of a match are ``intercept`` plus the weighted sum of features."""

    intercept: float
    weights: tuple[float, ...] = ()

    @classmethod
    def fit(cls, examples: DataFrame, penalty: float = 1.0) -> "PairClassifier":
        """Fit on ``features`` and ``is_gold`` by iteratively reweighted least squares, which needs few passes.

        ``penalty`` is the L2 regularization strength, roughly equivalent to that many training examples.
        """
        train_data = checkpoint_sized(
            examples.selectExpr("features", "double(is_gold) AS label"),
            matches="count_if(label = 1)",
        )
        n_matches = train_data.measures["matches"]
        if n_matches in (0, train_data.rows):
            return cls(intercept=1.0 if n_matches else -1.0)
        estimator = GeneralizedLinearRegression(
            family="binomial",
            regParam=penalty / train_data.rows,
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
        )
        model = estimator.fit(
            train_data.frame.withColumn("features", array_to_vector("features"))
        )
        if model.summary.numIterations >= MAX_ITERATIONS:
            raise ArithmeticError(
                f"the matcher has not converged in {MAX_ITERATIONS} passes"
            )
        return cls(model.intercept, tuple(model.coefficients.toArray().tolist()))

    def probability(self) -> Column:
        """Compute a pair's match probability from the ``features`` column."""
        terms = [
            f"{self.intercept!r}D",
            *(f"{weight!r}D * features[{i}]" for i, weight in enumerate(self.weights)),
        ]
        return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``probability`` and ``is_match`` columns to the pairs."""
        return pairs.withColumn("probability", self.probability()).selectExpr(
            "*", "probability >= 0.5 AS is_match"
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        HadoopFileSystem(spark).write_json(
            f"{model_dir}/{MODEL_FILE}",
            {"intercept": self.intercept, "weights": self.weights},
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "PairClassifier":
        params = HadoopFileSystem(spark).read_json(f"{model_dir}/{MODEL_FILE}")
        return cls(params["intercept"], tuple(params["weights"]))


def train_and_test(
    candidates: DataFrame,
    gold: DataFrame,
    held_out: Column,
    fixed_rule: Column,
    model_dir: str,
) -> DataFrame:
    """Train on the candidates that are not ``held_out`` and return predictions for the held-out pairs.

    Saves the model to ``model_dir``, with a report comparing it to the ``fixed_rule`` baseline on those pairs.
    """
    examples = checkpoint(
        mark_gold(candidates, gold, "left").withColumns(
            {"held_out": held_out, "by_rule": fixed_rule}
        )
    )
    model = PairClassifier.fit(examples.where("NOT held_out"))
    model.save(candidates.sparkSession, model_dir)
    predictions = model.predict(examples.where("held_out"))
    publish_report(
        candidates.sparkSession,
        model_dir,
        evaluate_predictions(
            predictions, {"model": "is_match", "fixed_rule": "by_rule"}
        ),
    )
    return predictions.select(
        *candidates.drop("features").columns, "probability", "is_match"
    )


def evaluate_predictions(
    labelled_pairs: DataFrame, prediction_cols: Mapping[str, str]
) -> dict[str, dict]:
    """Compute metrics for each matcher's boolean prediction column. The pairs must have the ``mark_gold`` flags."""
    match_condition = " OR ".join(
        f"(matcher = '{name}' AND {column})" for name, column in prediction_cols.items()
    )
    metrics = evaluate_settings(
        labelled_pairs, [{"matcher": name} for name in prediction_cols], match_condition
    )
    return {
        row.matcher: dict(zip(metrics.columns[1:], row[1:]))
        for row in metrics.collect()
    }
