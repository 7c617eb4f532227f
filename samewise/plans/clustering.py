"""Clustering of linked records into entities, from scratch or incrementally on stored clusters."""

from pyspark.sql import DataFrame

from samewise.operators.clusters import (
    as_nodes,
    extend_clusters,
    link_edges,
    record_nodes,
)
from samewise.operators.components import connected_components
from samewise.operators.evaluation import distinct_pairs
from samewise.operators.similarity import TokenSets, similar_sets
from samewise.operators.skew import lookup_join
from samewise.plans.record_linkage import RecordLinkage
from samewise.storage import checkpoint_sized


def cluster_records(
    linkage: RecordLinkage, records_a: DataFrame, records_b: DataFrame
) -> DataFrame:
    """Return ``node``, ``cluster_id`` and ``cluster_size`` for every record, using the links' connected components."""
    edges = link_edges(linkage.matches(records_a, records_b).spanning_pairs())
    return connected_components(edges, record_nodes(records_a, records_b))


def cluster_duplicates(linkage: RecordLinkage, records: DataFrame) -> DataFrame:
    """Return ``id``, ``cluster_id`` and ``cluster_size`` for one source, without enumerating all duplicate pairs."""
    matches = similar_sets(
        TokenSets.of_one(linkage.tokens(records)), linkage.max_distance, linkage.method
    )
    ids = records.select(records[0].alias("id")).dropna()
    return connected_components(matches.spanning_pairs(), ids).withColumnRenamed(
        "node", "id"
    )


def add_to_clusters(
    linkage: RecordLinkage,
    clusters: DataFrame,
    records_a: DataFrame,
    new_records_b: DataFrame,
) -> DataFrame:
    """Link only the new records on side b and return the resulting changes to the stored ``clusters``."""
    edges = link_edges(linkage.matches(records_a, new_records_b).spanning_pairs())
    return extend_clusters(clusters, edges, as_nodes(new_records_b, "b").select("node"))


def cluster_gold_pairs(
    gold: DataFrame, records_a: DataFrame, records_b: DataFrame
) -> DataFrame:
    """Build the clusters implied by the gold pairs, ignoring pairs with an id that is missing from its source."""
    nodes = checkpoint_sized(record_nodes(records_a, records_b).distinct())
    edges = link_edges(distinct_pairs(gold).toDF("id_a", "id_b"))
    for endpoint_col in edges.columns:
        edges = lookup_join(
            edges, nodes.select(f"node AS {endpoint_col}"), [endpoint_col], "left_semi"
        )
    return connected_components(edges, nodes.frame)
