"""Persisted links and clusters that support incremental deletion of crawl records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.operators.clusters import link_edges, record_nodes
from samewise.operators.components import connected_components
from samewise.operators.similarity import pair_distances
from samewise.operators.skew import lookup_join
from samewise.plans.record_linkage import RecordLinkage
from samewise.storage import SizedTable, checkpoint, checkpoint_sized, write_table


@dataclass(frozen=True)
class LinkedCorpus:
    """A snapshot of ``links`` (``id_a``, ``id_b``, ``distance``) and ``clusters`` (``node``, ``cluster_id``)."""

    linkage: RecordLinkage
    links: DataFrame
    clusters: DataFrame

    @classmethod
    def build(
        cls, linkage: RecordLinkage, catalogue: DataFrame, crawl: DataFrame, folder: str
    ) -> "LinkedCorpus":
        """Link and cluster two sources, and write both tables to a new folder."""
        if linkage.vocabulary_factor < 1:
            raise ValueError(
                "a pruned vocabulary depends on all records, so none can be retracted alone"
            )
        matches = linkage.matches(catalogue, crawl).stored()
        clusters = connected_components(
            link_edges(matches.spanning_pairs()), record_nodes(catalogue, crawl)
        )
        links = write_table(matches.id_pairs(), f"{folder}/links")
        return cls(
            linkage,
            links,
            write_table(clusters.drop("cluster_size"), f"{folder}/clusters"),
        )

    def retract(
        self, catalogue: DataFrame, crawl: DataFrame, deletions: DataFrame, folder: str
    ) -> "LinkedCorpus":
        """Write the next snapshot to a new folder, excluding rows crawled at or before their id's ``deleted_at``.

        Only existing links of ids with a deleted row are rescored, and only their clusters are rebuilt.
        ``deletions`` must contain all tombstones not yet applied to ``crawl``; replaying them is idempotent.
        """
        tombstones = checkpoint_sized(
            deletions.groupBy("id").agg(F.max("deleted_at").alias("deleted_at"))
        )
        candidate_rows = checkpoint(
            lookup_join(self._rows(crawl, "crawled_at"), tombstones, ["id"])
        )
        affected_ids = checkpoint_sized(
            candidate_rows.groupBy(F.col("id").alias("id_b"))
            .agg(
                F.expr("bool_or(crawled_at <= deleted_at) AS lost"),
                F.expr("every(crawled_at <= deleted_at) AS gone"),
            )
            .where("lost")
            .selectExpr("id_b", "'b:' || id_b AS node", "gone")
        )
        stale_links = checkpoint_sized(
            lookup_join(
                self.links, affected_ids.where("NOT gone"), ["id_b"], "left_semi"
            )
        )
        rescored = pair_distances(
            stale_links,
            self._rows(catalogue),
            candidate_rows.where("crawled_at > deleted_at"),
        )
        unaffected_links = lookup_join(self.links, affected_ids, ["id_b"], "left_anti")
        links = rescored.where(
            F.col("distance") < self.linkage.max_distance
        ).unionByName(unaffected_links)
        links = write_table(links, f"{folder}/links")
        return LinkedCorpus(
            self.linkage,
            links,
            write_table(self._reclustered(links, affected_ids), f"{folder}/clusters"),
        )

    def changes_since(self, previous: "LinkedCorpus") -> DataFrame:
        """Return each ``node`` in ``previous`` with ``old_cluster_id``, ``cluster_id``, ``n_links`` and ``change``.

        ``change`` is ``deleted`` if the node was removed. Otherwise it describes the node's old
        cluster: ``split``, ``shrunk`` or ``same``.
        """
        degrees = (
            link_edges(self.links)
            .selectExpr("explode(array(node_a, node_b)) AS node")
            .groupBy("node")
            .count()
        )
        old_clusters = previous.clusters.withColumnRenamed(
            "cluster_id", "old_cluster_id"
        )
        nodes = checkpoint(
            old_clusters.join(
                self.clusters.join(degrees, "node", "left").fillna(0, ["count"]),
                "node",
                "left",
            )
        )
        change_sql = """CASE WHEN min(cluster_id) != max(cluster_id) THEN 'split'
                         WHEN any(cluster_id IS NULL) THEN 'shrunk' END"""
        changes = checkpoint_sized(
            nodes.groupBy("old_cluster_id")
            .agg(F.expr(f"{change_sql} AS change"))
            .dropna()
        )
        return lookup_join(nodes, changes, ["old_cluster_id"], "left").selectExpr(
            "node",
            "old_cluster_id",
            "cluster_id",
            "count AS n_links",
            "nvl2(cluster_id, coalesce(change, 'same'), 'deleted') AS change",
        )

    def _rows(self, records: DataFrame, *extra_cols: str) -> DataFrame:
        return records.select(
            records[0].alias("id"),
            self.linkage.token_column(records).alias("tokens"),
            *extra_cols,
        )

    def _reclustered(self, links: DataFrame, affected_ids: SizedTable) -> DataFrame:
        stale_clusters = checkpoint_sized(
            lookup_join(self.clusters, affected_ids, ["node"])
            .select("cluster_id")
            .distinct()
        )
        members = lookup_join(
            self.clusters, stale_clusters, ["cluster_id"], "left_semi"
        ).select("node")
        members = checkpoint_sized(
            lookup_join(members, affected_ids.where("gone"), ["node"], "left_anti")
        )
        edges = lookup_join(
            link_edges(links), members.select("node AS node_a"), ["node_a"], "left_semi"
        )
        rebuilt = connected_components(edges, members.frame).drop("cluster_size")
        return rebuilt.unionByName(
            lookup_join(self.clusters, stale_clusters, ["cluster_id"], "left_anti")
        )
