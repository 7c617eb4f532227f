"""Queries that tune thresholds, train matchers and evaluate them on held-out pairs."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samewise.functions.rows import in_quarter_sample
from samewise.learning.active import gold_labeller, learning_curve
from samewise.learning.candidates import get_closest_row_pairs
from samewise.learning.classifier import train_and_test
from samewise.learning.evidence import (
    publication_agreement,
    with_entity_features,
    with_offer_features,
)
from samewise.learning.match_weights import score_without_labels
from samewise.learning.threshold import learn_threshold
from samewise.operators.cascade import DEFAULT_THRESHOLDS, score_similar_names
from samewise.queries.dataset import CANDIDATE_DISTANCE, LINK_DISTANCE, Dataset
from samewise.sources.reports import publish_report

# Hold out every fourth catalogue offer, along with all its candidate pairs, as the test set.
HELD_OUT_OFFERS = "id_a % 4 = 0"


def learn_distance_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Tune the distance threshold on 75% of the papers and evaluate it on the rest."""
    dataset = Dataset(spark, folder)
    return learn_threshold(
        dataset.paper_matches(CANDIDATE_DISTANCE),
        dataset.table("paper_gold"),
        percents=range(1, 61),
    )


def learn_offer_matcher(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier to distinguish a product from its variants, and classify the held-out candidates."""
    dataset = Dataset(spark, folder)
    baseline_rule = F.col("distance") < LINK_DISTANCE
    return train_and_test(
        _offer_candidates(dataset),
        dataset.table("offer_gold"),
        F.expr(HELD_OUT_OFFERS),
        baseline_rule,
        dataset.output("model"),
    )


def learn_graph_matcher(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier on name, predicate and object features, and classify the held-out candidates."""
    dataset = Dataset(spark, folder)
    candidates = with_entity_features(
        score_similar_names(dataset.graph_profiles, 0.5).drop("common_preds")
    )
    is_held_out = in_quarter_sample("entity_a")
    baseline_rule = DEFAULT_THRESHOLDS.is_match()
    return train_and_test(
        candidates,
        dataset.table("graph_gold"),
        is_held_out,
        baseline_rule,
        dataset.output("model"),
    )


def learn_match_weights_unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate a match probability for each candidate paper pair using an unsupervised model."""
    dataset = Dataset(spark, folder)
    candidates = get_closest_row_pairs(
        dataset.paper_linkage(max_distance=CANDIDATE_DISTANCE), *dataset.papers
    )
    scored, model = score_without_labels(candidates, publication_agreement())
    publish_report(spark, dataset.output("weights"), asdict(model))
    return scored


def active_learning_matcher(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate an offer matcher on held-out pairs after each of five active learning rounds of 40 labels."""
    dataset = Dataset(spark, folder)
    candidates = _offer_candidates(dataset)
    labeller = gold_labeller(dataset.table("offer_gold"))
    return learning_curve(
        candidates,
        F.expr(HELD_OUT_OFFERS),
        labeller,
        dataset.output("model"),
        sittings=5,
        per_sitting=40,
    )


def _offer_candidates(dataset: Dataset) -> DataFrame:
    return with_offer_features(
        get_closest_row_pairs(
            dataset.offer_linkage(max_distance=CANDIDATE_DISTANCE), *dataset.offers
        )
    )
