"""DuckDB SQL for the results of ``quality``."""

from samewise.queries import common_sql as sql

_PAPER_GOLD, _OFFER_GOLD, _GRAPH_GOLD = map(
    sql.gold, ("paper_gold", "offer_gold", "graph_gold")
)


def _with_truncated_metrics(metrics_sql: str) -> str:
    return f"""
        SELECT *, floor(recall_pct)::BIGINT AS recall_truncated,
               2 * precision_pct * recall_truncated / nullif(precision_pct + recall_truncated, 0) AS f1_truncated
        FROM {metrics_sql}"""


def _paper_scores(text_expr: str) -> str:
    return sql.evaluation_metrics(
        sql.links(sql.tokenized("papers", text_expr)), _PAPER_GOLD
    )


PAPER_LINK_SCORES = _with_truncated_metrics(
    sql.evaluation_metrics(sql.PAPER_LINKS, _PAPER_GOLD)
)
GRAPH_MATCH_SCORES = _with_truncated_metrics(
    sql.evaluation_metrics(sql.MATCHES, _GRAPH_GOLD)
)
CONFIRMED_OFFER_LINKS = (
    f"SELECT id_a, id_b FROM {sql.OFFER_LINKS} INTERSECT SELECT * FROM offer_gold"
)

SCORES_BY_THRESHOLD = "SELECT * FROM " + sql.evaluation_metrics(
    sql.links(sql.PAPER_TOKENS, 0.6),
    _PAPER_GOLD,
    settings="(SELECT range::INT AS threshold_pct FROM range(5, 61, 5))",
    accepts="distance < threshold_pct / 100",
)

SCORES_BY_ATTRIBUTE_COUNT = f"""
    SELECT 1 AS n_attributes, * FROM {_paper_scores(sql.profile("title"))}
    UNION ALL SELECT 2, * FROM {_paper_scores(sql.profile("title authors"))}
    UNION ALL SELECT 3, * FROM {_paper_scores(sql.profile("title authors venue"))}
    UNION ALL SELECT 4, * FROM {_paper_scores(sql.profile("title authors venue pub_year"))}"""

SCORES_BY_PROFILE_FORM = f"""
    SELECT 'labelled' AS form, * FROM {_paper_scores(sql.profile("title authors"))}
    UNION ALL SELECT 'values', * FROM {_paper_scores(sql.profile("title authors", labelled=False))}
    UNION ALL SELECT 'id_values', * FROM {_paper_scores(sql.profile("title authors", labelled=False, with_id=True))}
    UNION ALL SELECT 'id_labelled', * FROM {_paper_scores(sql.profile("title authors", with_id=True))}"""

SCORES_BY_VOCABULARY_FACTOR = " UNION ALL ".join(
    f"""SELECT {percent} AS factor_pct,
               (SELECT count(*) FROM {sql.offer_vocabulary(percent / 100)}) AS vocabulary_size, *
        FROM {sql.evaluation_metrics(sql.pruned_offer_links(percent / 100), _OFFER_GOLD)}"""
    for percent in (80, 90, 100)
)

SCORES_BY_STAGE = "SELECT * FROM " + sql.evaluation_metrics(
    sql.SCORED_PAIRS,
    _GRAPH_GOLD,
    settings="(SELECT unnest(['names', 'predicates', 'objects']) AS stage)",
    accepts="CASE stage WHEN 'names' THEN true WHEN 'predicates' THEN pred_sim >= 0.5 ELSE is_match END",
)

SCORES_BY_GRID_POINT = "SELECT * FROM " + sql.evaluation_metrics(
    sql.score_entity_pairs(sql.name_pairs(0.5)),
    _GRAPH_GOLD,
    settings="""(SELECT unnest([10, 30, 50]) AS name_pct), (SELECT unnest([0, 25, 50, 75]) AS pred_pct),
                (SELECT unnest([0, 25, 50, 75]) AS obj_pct)""",
    accepts="name_distance < name_pct / 100 AND pred_sim >= pred_pct / 100 AND obj_sim >= obj_pct / 100",
)

PAPER_LINK_ERRORS = f"""
    WITH links AS MATERIALIZED {sql.PAPER_LINKS}, known AS {_PAPER_GOLD}, papers AS MATERIALIZED {sql.PAPER_TOKENS},
    missed AS (
        SELECT id_a, id_b, count(a.id || b.id) AS row_pairs,
               min(1 - {sql.jaccard("a.tokens", "b.tokens")}) FILTER (a.tokens != [] AND b.tokens != []) AS distance
        FROM known ANTI JOIN links USING (id_a, id_b)
        LEFT JOIN papers a ON a.side = 'a' AND a.id = id_a
        LEFT JOIN papers b ON b.side = 'b' AND b.id = id_b
        GROUP BY id_a, id_b)
    SELECT id_a, id_b, 'false_link' AS kind, distance FROM links ANTI JOIN known USING (id_a, id_b)
    UNION ALL
    SELECT id_a, id_b,
           CASE WHEN row_pairs = 0 THEN 'unknown_id' WHEN distance IS NULL THEN 'no_tokens' ELSE 'too_far' END,
           distance
    FROM missed"""

GRAPH_GOLD_OUTCOMES = f"""
    SELECT entity_a, entity_b,
           CASE WHEN pred_sim IS NULL THEN 'no_profile' WHEN name_distance >= 0.3::DOUBLE THEN 'names'
                WHEN pred_sim < 0.5 THEN 'predicates' WHEN obj_sim < 0.5 THEN 'objects' ELSE 'found' END AS outcome,
           name_distance, pred_sim, obj_sim
    FROM {_GRAPH_GOLD}
    LEFT JOIN (SELECT *, 1 - {sql.jaccard(sql.split_name("entity_a"), sql.split_name("entity_b"))} AS name_distance
               FROM {sql.score_entity_pairs(_GRAPH_GOLD)}) USING (entity_a, entity_b)"""

TOKEN_BLOCKING_COSTS = f"""
    WITH postings AS MATERIALIZED (
        SELECT DISTINCT side, id, unnest(tokens) AS token FROM {sql.tokenized("papers", "title")}),
    blocks AS (SELECT token, count(*) FILTER (side = 'a') * count(*) FILTER (side = 'b') AS cost
               FROM postings GROUP BY token HAVING cost BETWEEN 1 AND 10000),
    pairs AS MATERIALIZED (
        SELECT a.id AS id_a, b.id AS id_b, min(cost) AS cost
        FROM blocks JOIN postings a USING (token) JOIN postings b USING (token)
        WHERE a.side = 'a' AND b.side = 'b' GROUP BY ALL),
    counts AS (
        SELECT max_cost,
               (SELECT count(*) FROM blocks WHERE cost <= max_cost) AS n_blocks,
               (SELECT coalesce(sum(cost), 0)::BIGINT FROM blocks WHERE cost <= max_cost) AS comparisons,
               (SELECT count(*) FROM pairs WHERE cost <= max_cost) AS candidates,
               (SELECT count(*) FROM pairs SEMI JOIN paper_gold USING (id_a, id_b) WHERE cost <= max_cost) AS gold_found
        FROM (SELECT unnest([100, 1000, 10000]) AS max_cost))
    SELECT *, 100 * gold_found / nullif((SELECT count(*) FROM {_PAPER_GOLD}), 0) AS completeness_pct,
           1 - candidates / nullif((SELECT count(DISTINCT id) FROM papers_a)
                                   * (SELECT count(DISTINCT id) FROM papers_b), 0) AS reduction_ratio
    FROM counts"""
