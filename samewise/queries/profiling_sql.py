"""DuckDB reference SQL for the queries in ``profiling`` with exact results."""

from samewise.queries import common_sql as sql

_ATTRIBUTES_BY_SOURCE = {
    "papers_a": "title authors venue pub_year",
    "papers_b": "title authors venue pub_year",
    "offers_a": "name description price",
    "offers_b": "name description manufacturer price",
}


def _gold_audit(table: str, ids_a: str, ids_b: str) -> str:
    return f"""(
        WITH pairs AS (FROM {sql.gold(table)} AS pairs(a, b))
        SELECT *, 100 * (n_pairs - n_unknown) / nullif(n_pairs, 0) AS max_recall_pct
        FROM (SELECT '{table}' AS gold_table,
                     (SELECT count(*) FROM {table}) AS n_rows,
                     (SELECT count(*) FROM {table} AS pairs(a, b) WHERE a IS NULL OR b IS NULL) AS n_null,
                     (SELECT count(*) FROM pairs) AS n_pairs,
                     (SELECT count(*) FROM pairs WHERE (a IN ({ids_a}) AND b IN ({ids_b})) IS NOT TRUE) AS n_unknown,
                     (SELECT count(*) FROM (SELECT a FROM pairs GROUP BY a HAVING count(*) > 1)) AS multi_a,
                     (SELECT count(*) FROM (SELECT b FROM pairs GROUP BY b HAVING count(*) > 1)) AS multi_b))"""


ATTRIBUTE_QUALITY = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, '{attribute}' AS attribute, count(*) AS n_rows, count(*) - count(value) AS n_null,
               count(DISTINCT value) AS n_distinct, coalesce(max(copies), 0) AS top_count,
               count(*) FILTER (n_tokens = 0) AS n_tokenless, avg(n_tokens) AS mean_tokens,
               max(length(value)) AS max_length
        FROM (SELECT value, count(value) OVER (PARTITION BY value) AS copies, len({sql.tokens("value")}) AS n_tokens
              FROM (SELECT {attribute}::VARCHAR AS value FROM (SELECT DISTINCT * FROM {source})), {sql.STOP_LIST})"""
    for source, attributes in _ATTRIBUTES_BY_SOURCE.items()
    for attribute in attributes.split()
)

CORPUS_TOKENS = f"""
    SELECT 'titles' AS corpus, side, id, unnest(tokens) AS token FROM {sql.TITLE_TOKENS}
    UNION SELECT 'names', side, id, unnest(tokens) FROM {sql.NAME_TOKENS}"""

COSTLIEST_TOKENS = f"""
    SELECT corpus, token, (row_number() OVER (PARTITION BY corpus ORDER BY n_a * n_b DESC, token))::INT AS place,
           n_a, n_b, n_a * n_b AS comparisons
    FROM (SELECT corpus, token, count(*) FILTER (side = 'a') AS n_a, count(*) FILTER (side = 'b') AS n_b
          FROM ({CORPUS_TOKENS}) GROUP BY ALL)
    WHERE n_a * n_b > 0
    QUALIFY place <= 100"""

PREDICATE_COVERAGE = f"""
    SELECT pred,
           count(DISTINCT entity) FILTER (side = 'a') AS entities_a,
           count(DISTINCT entity) FILTER (side = 'b') AS entities_b,
           count(*) FILTER (side = 'a') AS triples_a, count(*) FILTER (side = 'b') AS triples_b,
           count(DISTINCT obj) FILTER (side = 'a') AS values_a, count(DISTINCT obj) FILTER (side = 'b') AS values_b,
           values_a + values_b - count(DISTINCT obj) AS values_shared
    FROM {sql.ATTRIBUTES} GROUP BY pred"""

NAME_COLLISIONS = f"""
    SELECT side, entity, count(DISTINCT subject) AS n_subjects, count(*) AS n_triples,
           min(subject) AS first_subject, max(subject) AS last_subject
    FROM {sql.FILTERED_TRIPLES} GROUP BY ALL HAVING n_subjects > 1"""

GOLD_AUDIT = f"""
    WITH names AS MATERIALIZED {sql.NAME_TOKENS}
    SELECT * FROM {_gold_audit("paper_gold", "SELECT id FROM papers_a", "SELECT id FROM papers_b")}
    UNION ALL FROM {_gold_audit("offer_gold", "SELECT id FROM offers_a", "SELECT id FROM offers_b")}
    UNION ALL FROM {_gold_audit("graph_gold", *(f"SELECT id FROM names WHERE side = '{side}'" for side in "ab"))}"""
