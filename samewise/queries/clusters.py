"""Jobs that resolve paper links into entity clusters and golden records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samewise.operators import clusters, fusion
from samewise.operators.review import cluster_with_review
from samewise.operators.sides import union_with_label
from samewise.plans.clustering import (
    add_to_clusters,
    cluster_duplicates,
    cluster_gold_pairs,
    cluster_records,
)
from samewise.plans.record_linkage import RecordLinkage
from samewise.plans.retraction import LinkedCorpus
from samewise.queries.dataset import PAPER_ATTRIBUTES, Dataset
from samewise.storage import write_table


def cluster_links(spark: SparkSession, folder: str) -> DataFrame:
    """Assign one cluster id to each connected component of linked papers."""
    dataset = Dataset(spark, folder)
    return cluster_records(dataset.paper_linkage(), *dataset.papers)


def cluster_crawl_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster duplicate papers within the crawl, returning one row per distinct id."""
    dataset = Dataset(spark, folder)
    return cluster_duplicates(dataset.paper_linkage(), dataset.table("papers_b"))


def cluster_cohesion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cluster's size, density and maximum link distance to detect chaining of unrelated papers."""
    return clusters.cluster_cohesion(Dataset(spark, folder).paper_matches())


def update_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Persist the clusters through February, add later crawl records, and report which clusters grew or merged."""
    dataset = Dataset(spark, folder)
    linkage = dataset.paper_linkage()
    output = dataset.output("clusters")
    catalogue, crawl = dataset.papers
    is_new = F.expr("crawled_at >= TIMESTAMP_NTZ '2024-03-01'")
    snapshot = write_table(
        cluster_records(linkage, catalogue, crawl.where(~is_new)), f"{output}/version-1"
    )
    return write_table(
        add_to_clusters(linkage, snapshot, catalogue, crawl.where(is_new)),
        f"{output}/version-2",
    )


def retract_records(spark: SparkSession, folder: str) -> DataFrame:
    """Persist links and clusters for papers and offers, apply deletions, and return each record's change status."""
    dataset = Dataset(spark, folder)

    def apply_deletions(
        linkage: RecordLinkage, sources: tuple[DataFrame, DataFrame], table_name: str
    ) -> DataFrame:
        output = dataset.output("retraction")
        snapshot = LinkedCorpus.build(linkage, *sources, f"{output}/version-1")
        return snapshot.retract(
            *sources, dataset.table(table_name), f"{output}/version-2"
        ).changes_since(snapshot)

    paper_changes = apply_deletions(
        dataset.paper_linkage(), dataset.papers, "paper_deletions"
    )
    return union_with_label(
        "corpus",
        {
            "papers": paper_changes,
            "offers": apply_deletions(
                dataset.offer_linkage(), dataset.offers, "offer_deletions"
            ),
        },
    )


def apply_reviewed_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster papers, treating confirmed pairs as must-link and separately labelled entities as cannot-link."""
    dataset = Dataset(spark, folder)
    return cluster_with_review(
        dataset.paper_matches(),
        cluster_gold_pairs(dataset.table("paper_gold"), *dataset.papers),
    )


def center_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Apply center clustering so that transitive near matches do not merge unrelated papers."""
    dataset = Dataset(spark, folder)
    return clusters.center_clusters_of_matches(
        dataset.paper_matches(), clusters.record_nodes(*dataset.papers)
    )


def evaluate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-record and pairwise metrics against the clusters derived from the gold pairs."""
    dataset = Dataset(spark, folder)
    return clusters.compare_clusterings(
        cluster_links(spark, folder),
        cluster_gold_pairs(dataset.table("paper_gold"), *dataset.papers),
    )


def golden_records(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each cluster into a golden record, and write the records and the source-id-to-cluster mapping."""
    dataset = Dataset(spark, folder)
    output = dataset.output("golden")
    members = write_table(cluster_links(spark, folder), f"{output}/members")
    return write_table(
        fusion.build_golden_records(*dataset.papers, members, PAPER_ATTRIBUTES),
        f"{output}/records",
    )
