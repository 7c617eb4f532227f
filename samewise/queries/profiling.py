"""Queries for profiling source data before linkage: statistics, audits and estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samewise.operators import audits, estimates, profiling
from samewise.operators.cascade import name_tokens
from samewise.operators.ranking import top_k_per_group
from samewise.operators.sides import union_sides, create_literal_df, union_with_label
from samewise.operators.triples import (
    entity_attributes,
    entity_names,
    attributes_with_triple_hash,
)
from samewise.queries.dataset import Dataset


def attribute_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the completeness and cardinality of each attribute in the four record tables."""
    dataset = Dataset(spark, folder)
    tables = {
        name: dataset.table(name)
        for name in ("papers_a", "papers_b", "offers_a", "offers_b")
    }
    return profiling.attribute_quality(tables, dataset.stop_words)


def costliest_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 title tokens and 100 name tokens that would generate the most comparisons."""
    corpora = _corpora(Dataset(spark, folder))
    costs = union_with_label(
        "corpus",
        {
            name: profiling.token_costs(profiling.token_postings(corpus))
            for name, corpus in corpora.items()
        },
    )
    top_tokens = top_k_per_group(
        costs, ["corpus"], [F.desc("comparisons"), "token"], 100
    )
    return top_tokens.select("corpus", "token", "place", "n_a", "n_b", "comparisons")


def predicate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each predicate's usage counts and value overlap across the two graphs."""
    return profiling.predicate_coverage(
        entity_attributes(Dataset(spark, folder).triples)
    )


def local_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find entities that merge distinct subject IRIs with the same local name."""
    return profiling.local_name_collisions(Dataset(spark, folder).triples)


def audit_gold_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each table of gold pairs against its source tables."""
    dataset = Dataset(spark, folder)
    sources = {
        "paper_gold": dataset.papers,
        "offer_gold": dataset.offers,
        "graph_gold": map(entity_names, dataset.graphs),
    }
    return union_with_label(
        "gold_table",
        {
            name: audits.audit_gold_pairs(dataset.table(name), *dfs)
            for name, dfs in sources.items()
        },
    )


def estimate_vocabulary_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct title and name token counts for vocabulary sizing."""
    corpora = _corpora(Dataset(spark, folder))
    return union_with_label(
        "corpus",
        {name: estimates.vocabulary_sizes(corpus) for name, corpus in corpora.items()},
    )


def estimate_predicate_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find predicates with an estimated value overlap of at least 30%, without matching entities first."""
    return estimates.predicate_overlap(
        attributes_with_triple_hash(Dataset(spark, folder).triples), min_similarity=0.3
    )


def estimate_link_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of paper links at three distance thresholds by sampling IDs."""
    threshold_pcts = (15, 30, 45)
    counts = estimates.estimate_link_counts(
        *Dataset(spark, folder).paper_tokens(), [pct / 100 for pct in threshold_pcts]
    )
    rows = (
        {"threshold_pct": pct, "estimated_links": count}
        for pct, count in zip(threshold_pcts, counts)
    )
    return create_literal_df(spark, rows, "threshold_pct int, estimated_links long")


def _corpora(dataset: Dataset) -> dict[str, DataFrame]:
    return {
        "titles": union_sides(*dataset.paper_tokens(attributes=["title"])),
        "names": name_tokens(entity_names(dataset.triples)),
    }
