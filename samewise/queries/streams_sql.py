"""DuckDB SQL for the results of ``streams`` after all batches have been processed."""

from samewise.queries import common_sql as sql
from samewise.queries.files_sql import DUMPS_AS_GRAPHS
from samewise.queries.graph_profiles_sql import ENTITY_PROFILES

# Assign a surrogate key to each distinct crawled row, so that linking is per row instead of per record id.
_WITH_ROW_LINKS = f"""
    WITH numbered_a AS (FROM papers_a),
    numbered_b AS MATERIALIZED (
        SELECT (row_number() OVER ())::VARCHAR AS id, crawl.id AS record, title, authors, crawled_at::DATE AS crawl_day
        FROM (SELECT DISTINCT * FROM papers_b WHERE id IS NOT NULL) crawl),
    row_links AS MATERIALIZED {sql.links(sql.tokenized("numbered", sql.profile("title authors")))}"""

LINKS_WITH_FIRST_DAY = f"""
    {_WITH_ROW_LINKS}
    SELECT id_a, record AS id_b, min(distance) AS distance, min(crawl_day) AS first_day
    FROM row_links JOIN numbered_b ON id = row_links.id_b
    GROUP BY id_a, record"""

DAILY_MATCH_RATES = f"""
    {_WITH_ROW_LINKS},
    days AS (
        SELECT crawl_day, n_rows, count(id) AS n_records,
               count(*) FILTER (id IN (SELECT id_b FROM row_links)) AS n_matched
        FROM (SELECT crawled_at::DATE AS crawl_day, count(*) AS n_rows FROM papers_b GROUP BY ALL)
        LEFT JOIN numbered_b USING (crawl_day)
        GROUP BY crawl_day, n_rows)
    SELECT *, 100 * n_matched / nullif(n_records, 0) AS match_pct FROM days"""

LATEST_VERSION_LINKS = f"""
    WITH latest_a AS (FROM offers_a),
    latest_b AS (SELECT * FROM offers_b QUALIFY crawled_at = max(crawled_at) OVER (PARTITION BY id))
    SELECT * FROM {sql.links(sql.tokenized("latest", sql.profile("name")))}
    JOIN (SELECT DISTINCT id AS id_b, crawled_at::DATE AS as_of FROM latest_b) USING (id_b)"""

DUMP_PROFILES = f"WITH {DUMPS_AS_GRAPHS} {ENTITY_PROFILES}"
