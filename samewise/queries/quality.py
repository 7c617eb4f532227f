"""Queries for evaluating links against gold pairs and diagnosing errors."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from samewise.operators import audits
from samewise.operators.blocking import minhash_recall, token_blocking_report
from samewise.operators.cascade import (
    DEFAULT_THRESHOLDS,
    match_entities,
    score_similar_names,
)
from samewise.operators.evaluation import (
    evaluate,
    evaluate_marked,
    evaluate_settings,
    mark_gold,
    mark_matches,
)
from samewise.operators.profiles import ProfileForm
from samewise.operators.similarity import similarity_join
from samewise.operators.vocabulary import Vocabulary, union_corpus
from samewise.plans.comparison import compare_variants
from samewise.queries.dataset import CANDIDATE_DISTANCE, LINK_DISTANCE, Dataset
from samewise.storage import checkpoint


def evaluate_record_links(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 for the paper links."""
    dataset = Dataset(spark, folder)
    return evaluate_marked(
        mark_matches(dataset.paper_matches(), dataset.table("paper_gold"))
    )


def evaluate_graph_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 for the graph matches."""
    dataset = Dataset(spark, folder)
    return evaluate(match_entities(dataset.graph_profiles), dataset.table("graph_gold"))


def confirmed_offer_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted offer links that are also gold pairs (true positives)."""
    dataset = Dataset(spark, folder)
    labelled_pairs = mark_matches(dataset.offer_matches(), dataset.table("offer_gold"))
    return labelled_pairs.where("is_predicted AND is_gold").select("id_a", "id_b")


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate paper links at distance thresholds from 5% to 60% in 5% steps, using a single similarity join."""
    dataset = Dataset(spark, folder)
    labelled_pairs = mark_matches(
        dataset.paper_matches(CANDIDATE_DISTANCE), dataset.table("paper_gold")
    )
    thresholds = [{"threshold_pct": pct} for pct in range(5, 61, 5)]
    return evaluate_settings(
        labelled_pairs, thresholds, accepts="distance < threshold_pct / 100"
    )


def compare_attribute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate paper linkage using the first one, two, three and four attributes."""
    dataset = Dataset(spark, folder)
    variants = [
        ({"n_attributes": count}, *dataset.paper_tokens(attributes=count))
        for count in (1, 2, 3, 4)
    ]
    return compare_variants(variants, dataset.table("paper_gold"), LINK_DISTANCE)


def compare_profile_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate paper linkage with each of the four profile forms."""
    dataset = Dataset(spark, folder)
    variants = [
        ({"form": form.value}, *dataset.paper_tokens(form=form)) for form in ProfileForm
    ]
    return compare_variants(variants, dataset.table("paper_gold"), LINK_DISTANCE)


def vocabulary_factor_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how pruning rare tokens affects vocabulary size and offer linkage metrics."""
    dataset = Dataset(spark, folder)
    left, right = map(checkpoint, dataset.offer_tokens())
    full_vocab = Vocabulary.fit(union_corpus(left, right))
    pruned_vocabs = {pct: full_vocab.pruned(pct / 100) for pct in (80, 90, 100)}
    variants = [
        (
            {"factor_pct": pct, "vocabulary_size": vocab.size},
            vocab.restrict(left),
            vocab.restrict(right),
        )
        for pct, vocab in pruned_vocabs.items()
    ]
    metrics = compare_variants(variants, dataset.table("offer_gold"), LINK_DISTANCE)
    return metrics.withColumn("vocabulary_size", metrics.vocabulary_size.cast("long"))


def cascade_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute evaluation metrics after each stage of graph linkage."""
    dataset = Dataset(spark, folder)
    scored = score_similar_names(
        dataset.graph_profiles, DEFAULT_THRESHOLDS.max_name_distance
    )
    labelled_pairs = mark_gold(
        scored.withColumn("lost_at", DEFAULT_THRESHOLDS.lost_at()),
        dataset.table("graph_gold"),
    )
    stages = [{"stage": stage} for stage in ("names", "predicates", "objects")]
    passes_stage = "stage = 'names' OR lost_at IS NULL OR (stage = 'predicates' AND lost_at = 'objects')"
    return evaluate_settings(labelled_pairs, stages, accepts=passes_stage)


def cascade_threshold_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate 48 combinations of name, predicate and object thresholds in a single scoring pass."""
    dataset = Dataset(spark, folder)
    name_pcts = (10, 30, 50)
    sim_pcts = (0, 25, 50, 75)
    labelled_pairs = mark_gold(
        score_similar_names(dataset.graph_profiles, max(name_pcts) / 100),
        dataset.table("graph_gold"),
    )
    grid = [
        {"name_pct": name, "pred_pct": pred, "obj_pct": obj}
        for name, pred, obj in product(name_pcts, sim_pcts, sim_pcts)
    ]
    passes_thresholds = "name_distance < name_pct / 100 AND pred_sim >= pred_pct / 100 AND obj_sim >= obj_pct / 100"
    return evaluate_settings(labelled_pairs, grid, accepts=passes_thresholds)


def record_link_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each false positive and false negative paper link with its cause."""
    dataset = Dataset(spark, folder)
    left, right = (checkpoint(df.drop("profile")) for df in dataset.paper_tokens())
    return audits.link_errors(
        similarity_join(left, right, LINK_DISTANCE),
        dataset.table("paper_gold"),
        left,
        right,
    )


def graph_gold_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each gold entity pair is matched or which stage filters it out."""
    dataset = Dataset(spark, folder)
    return audits.gold_outcomes(dataset.graph_profiles, dataset.table("graph_gold"))


def token_blocking_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Report the comparison cost and gold pair coverage of standard token blocking on paper titles."""
    dataset = Dataset(spark, folder)
    title_tokens = dataset.paper_tokens(attributes=["title"], form=ProfileForm.VALUES)
    return token_blocking_report(
        *title_tokens, dataset.table("paper_gold"), max_costs=[100, 1_000, 10_000]
    )


def recall_by_hash_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Measure MinHash recall of the paper links for different numbers of hash tables."""
    return minhash_recall(
        Dataset(spark, folder).paper_matches(), table_counts=[1, 2, 3, 5, 10]
    )
