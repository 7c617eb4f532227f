"""DuckDB reference queries for the jobs in ``clusters``."""

from samewise.queries import common_sql as sql
from samewise.queries.records_sql import CRAWL_DUPLICATES


def _nodes_sql(source: str) -> str:
    return f"""(SELECT 'a:' || id AS node FROM {source}_a WHERE id IS NOT NULL
                UNION SELECT 'b:' || id FROM {source}_b WHERE id IS NOT NULL)"""


def _clusters_sql(source: str, attributes: str = "title authors") -> str:
    links = sql.links(sql.tokenized(source, sql.profile(attributes)))
    return sql.connected_components(
        _nodes_sql(source), f"(SELECT 'a:' || id_a, 'b:' || id_b FROM {links})"
    )


def _retractions_sql(corpus: str, attributes: str, deletions_table: str) -> str:
    return f"""(
        WITH kept_a AS (FROM {corpus}_a),
        kept_b AS (FROM {corpus}_b b ANTI JOIN {deletions_table} d ON b.id = d.id AND crawled_at <= deleted_at),
        degrees AS (
            SELECT node, count(*) AS n
            FROM (SELECT unnest(['a:' || id_a, 'b:' || id_b]) AS node
                  FROM {sql.links(sql.tokenized("kept", sql.profile(attributes)))})
            GROUP BY node)
        SELECT '{corpus}' AS corpus, node, earlier.cluster_id AS old_cluster_id, later.cluster_id,
               if(later.cluster_id IS NULL, NULL, coalesce(n, 0)) AS n_links,
               CASE WHEN later.cluster_id IS NULL THEN 'deleted'
                    WHEN count(DISTINCT later.cluster_id) OVER cluster > 1 THEN 'split'
                    WHEN later.cluster_size < earlier.cluster_size THEN 'shrunk'
                    ELSE 'same' END AS change
        FROM {_clusters_sql(corpus, attributes)} earlier
        LEFT JOIN {_clusters_sql("kept", attributes)} later USING (node)
        LEFT JOIN degrees USING (node)
        WINDOW cluster AS (PARTITION BY earlier.cluster_id))"""


def _most_common_value_sql(attribute: str) -> str:
    return f"""(
        SELECT cluster_id, first(value ORDER BY votes DESC, value) AS {attribute}
        FROM (SELECT cluster_id, {sql.trimmed(attribute)} AS value, count(DISTINCT node) AS votes
              FROM members WHERE value != '' GROUP BY ALL)
        GROUP BY cluster_id)"""


PAPER_CLUSTERS = f"SELECT * FROM {_clusters_sql('papers')}"

CRAWL_CLUSTERS = f"""
    SELECT node AS id, cluster_id, cluster_size
    FROM {sql.connected_components("(SELECT DISTINCT id FROM papers_b WHERE id IS NOT NULL)", f"({CRAWL_DUPLICATES})")}"""

CLUSTER_COHESION = f"""
    SELECT cluster_id, count(DISTINCT id_a) AS n_a, count(DISTINCT id_b) AS n_b, count(*) AS n_links,
           max(distance) AS max_distance, n_links / (n_a * n_b) AS density
    FROM {sql.PAPER_LINKS} JOIN ({PAPER_CLUSTERS}) ON node = 'a:' || id_a
    GROUP BY cluster_id"""

CLUSTER_CHANGES = f"""
    WITH earlier_a AS (FROM papers_a), earlier_b AS (FROM papers_b WHERE crawled_at < TIMESTAMP '2024-03-01')
    SELECT node, later.cluster_id, earlier.cluster_id AS old_cluster_id,
           CASE count(DISTINCT earlier.cluster_id) OVER cluster
                WHEN 0 THEN 'new'
                WHEN 1 THEN if(bool_or(earlier.cluster_id IS NULL) OVER cluster, 'grown', 'same')
                ELSE 'merged' END AS change
    FROM {_clusters_sql("papers")} later LEFT JOIN {_clusters_sql("earlier")} earlier USING (node)
    WINDOW cluster AS (PARTITION BY later.cluster_id)"""

CLUSTERS_AFTER_DELETIONS = f"""
    SELECT * FROM {_retractions_sql("papers", "title authors", "paper_deletions")}
    UNION ALL SELECT * FROM {_retractions_sql("offers", "name", "offer_deletions")}"""

CLUSTER_SCORES = f"""
    WITH gold_edges AS (
        SELECT 'a:' || id_a, 'b:' || id_b FROM paper_gold
        WHERE id_a IN (SELECT id FROM papers_a) AND id_b IN (SELECT id FROM papers_b)),
    compared AS (
        SELECT found.cluster_id, found.cluster_size, known.cluster_id AS gold_id, known.cluster_size AS gold_size,
               count(*) OVER (PARTITION BY found.cluster_id, known.cluster_id) AS overlap
        FROM {_clusters_sql("papers")} found JOIN {sql.connected_components(_nodes_sql("papers"), "gold_edges")} known USING (node))
    SELECT count(*) AS n_nodes, count(DISTINCT cluster_id) AS n_clusters, count(DISTINCT gold_id) AS n_gold_clusters,
           avg(overlap / cluster_size) AS node_precision, avg(overlap / gold_size) AS node_recall,
           coalesce(sum(cluster_size - 1) // 2, 0)::BIGINT AS predicted_pairs,
           coalesce(sum(gold_size - 1) // 2, 0)::BIGINT AS gold_pairs,
           coalesce(sum(overlap - 1) // 2, 0)::BIGINT AS true_pairs
    FROM compared"""

GOLDEN_RECORDS = f"""
    WITH members AS MATERIALIZED (
        FROM (SELECT 'a:' || id AS node, title, authors, venue, pub_year::VARCHAR AS pub_year FROM papers_a
              UNION ALL SELECT 'b:' || id, title, authors, venue, pub_year FROM papers_b)
        JOIN {_clusters_sql("papers")} USING (node))
    SELECT * FROM (SELECT DISTINCT cluster_id, cluster_size AS n_members FROM members)
    LEFT JOIN {_most_common_value_sql("title")} USING (cluster_id)
    LEFT JOIN {_most_common_value_sql("authors")} USING (cluster_id)
    LEFT JOIN {_most_common_value_sql("venue")} USING (cluster_id)
    LEFT JOIN {_most_common_value_sql("pub_year")} USING (cluster_id)"""
