"""DuckDB reference SQL for the queries in ``graphs``."""

from samewise.queries import common_sql as sql

_WITH_MATCHES = f"""
    attributes AS MATERIALIZED (SELECT DISTINCT * FROM {sql.ATTRIBUTES}),
    matches AS MATERIALIZED {sql.MATCHES},
    facts_a AS (SELECT entity_a, entity_b, pred, obj FROM matches
                JOIN attributes ON side = 'a' AND entity = entity_a),
    facts_b AS (SELECT entity_a, entity_b, pred, obj FROM matches
                JOIN attributes ON side = 'b' AND entity = entity_b)"""

PAIR_SCORES = f"SELECT * FROM {sql.SCORED_PAIRS}"
MATCHES = f"SELECT entity_a, entity_b, obj_sim FROM {sql.MATCHES}"
MATCH_SCORES = f"SELECT entity_a, entity_b, pred_sim, obj_sim FROM {sql.MATCHES}"
CANDIDATE_PROFILES = (
    f"{sql.with_pair_overlaps(sql.name_pairs())} SELECT * FROM attached"
)
CANDIDATE_OBJECT_TOKENS = (
    f"{sql.with_pair_overlaps(sql.name_pairs())} SELECT * FROM compared"
)

SIMILAR_PREDICATE_PAIRS = f"""
    SELECT entity_a, entity_b, pred_sim, common_preds FROM {sql.SCORED_PAIRS} WHERE pred_sim >= 0.5"""

GOLD_PREDICATE_SIMILARITY = f"SELECT entity_a, entity_b, pred_sim FROM {sql.score_entity_pairs(sql.gold('graph_gold'))}"

GOLD_NAME_SIMILARITY = f"""
    SELECT *, {sql.jaccard(sql.split_name("entity_a"), sql.split_name("entity_b"))} AS similarity
    FROM {sql.gold("graph_gold")}"""

DUPLICATE_ENTITIES = f"""
    WITH triples_a AS (FROM triples_b)
    SELECT entity_a AS entity_1, entity_b AS entity_2, name_distance, pred_sim, obj_sim
    FROM {sql.MATCHES} WHERE entity_a < entity_b"""

VALUE_LINKS = f"""
    WITH pooled AS (
        SELECT side, entity AS id, flatten(list({sql.tokens("obj")})) AS tokens
        FROM {sql.ATTRIBUTES}, {sql.STOP_LIST} GROUP BY side, entity)
    SELECT id_a AS entity_a, id_b AS entity_b, distance FROM {sql.links("pooled")}"""

PROPAGATED_MATCHES = f"""
    WITH RECURSIVE {_WITH_MATCHES},
    free AS (SELECT side, entity AS obj FROM attributes
             EXCEPT SELECT 'a', entity_a FROM matches EXCEPT SELECT 'b', entity_b FROM matches),
    relations AS MATERIALIZED (
        FROM (SELECT side, entity, pred, min(obj) AS obj FROM attributes GROUP BY ALL HAVING count(*) = 1)
        SEMI JOIN free USING (side, obj)),
    reached(entity_a, entity_b, found_round) USING KEY (entity_a, entity_b) AS (
        SELECT entity_a, entity_b, 0 FROM matches
        UNION ALL
        SELECT DISTINCT a.obj, b.obj, reached.found_round + 1
        FROM reached
        JOIN relations a ON a.side = 'a' AND a.entity = reached.entity_a
        JOIN relations b ON b.side = 'b' AND b.entity = reached.entity_b AND b.pred = a.pred
        ANTI JOIN recurring.reached known ON known.entity_a = a.obj AND known.entity_b = b.obj)
    SELECT * FROM reached"""

PREDICATE_ALIGNMENT = f"""
    WITH {_WITH_MATCHES},
    supported AS (
        SELECT a.pred AS pred_a, b.pred AS pred_b, count(DISTINCT (entity_a, entity_b)) AS support
        FROM facts_a a JOIN facts_b b USING (entity_a, entity_b, obj) WHERE obj != '' GROUP BY ALL),
    together AS (
        SELECT pred_a, pred_b, count(*) AS n_both
        FROM (SELECT DISTINCT entity_a, entity_b, pred AS pred_a FROM facts_a)
        JOIN (SELECT DISTINCT entity_a, entity_b, pred AS pred_b FROM facts_b) USING (entity_a, entity_b)
        GROUP BY ALL)
    SELECT *, support / n_both AS confidence FROM supported JOIN together USING (pred_a, pred_b)"""

RELEASE_DIFF = f"""
    WITH {_WITH_MATCHES}
    SELECT *, 'removed' AS change FROM (FROM facts_a EXCEPT FROM facts_b)
    UNION ALL SELECT *, 'added' FROM (FROM facts_b EXCEPT FROM facts_a)"""

MERGED_GRAPH = f"""
    WITH {_WITH_MATCHES},
    best AS (SELECT 'b' AS side, entity_b AS entity, first(entity_a ORDER BY obj_sim DESC, entity_a) AS partner
             FROM matches GROUP BY entity_b)
    SELECT coalesce('a:' || partner, side || ':' || entity) AS node, pred, obj,
           bool_or(side = 'a') AS in_a, bool_or(side = 'b') AS in_b
    FROM attributes LEFT JOIN best USING (side, entity)
    GROUP BY ALL"""

_REDIRECTS_TEMPLATE = """
    WITH RECURSIVE redirects AS (
        SELECT subject, min(object) AS next FROM {graph}
        WHERE subject_kind = 'iri' AND object_kind = 'iri' AND contains(predicate, 'wikiPageRedirects')
        GROUP BY subject),
    ended(subject, target, hops) AS (
        SELECT subject, next, 1 FROM redirects WHERE next NOT IN (SELECT subject FROM redirects)
        UNION ALL SELECT redirects.subject, target, hops + 1 FROM redirects JOIN ended ON next = ended.subject)
    SELECT subject, target, hops, target IS NULL AS endless FROM redirects LEFT JOIN ended USING (subject)"""

REDIRECT_TARGETS = _REDIRECTS_TEMPLATE.format(graph="triples_b")

ALIAS_MATCHES = rf"""
    WITH aliases AS (
        SELECT side, id, id AS name FROM {sql.NAME_TOKENS}
        UNION
        SELECT side, {sql.trimmed(sql.last_segment("target"))}, {sql.trimmed(sql.last_segment("subject"))}
        FROM (SELECT 'a' AS side, * FROM ({_REDIRECTS_TEMPLATE.format(graph="triples_a")})
              UNION ALL SELECT 'b', * FROM ({REDIRECT_TARGETS}))
        WHERE NOT endless),
    plain AS (
        SELECT side, id, regexp_extract_all(
            regexp_replace(lower(coalesce(try(url_decode(name)), name)), '_\([^()]*\)$', ''), '[^_]+') AS tokens
        FROM aliases),
    candidates AS (FROM {sql.links("plain", 0.3)} AS found(entity_a, entity_b, name_distance))
    SELECT * FROM {sql.score_entity_pairs("(FROM candidates)")} WHERE pred_sim >= 0.5 AND obj_sim >= 0.5"""

REFERENCE_REPAIRS = f"""
    WITH newer AS MATERIALIZED (FROM {sql.FILTERED_TRIPLES} WHERE side = 'b'),
    entities AS (SELECT entity, min(subject) AS own_iri FROM newer GROUP BY entity),
    broken AS (
        SELECT object AS iri, {sql.trimmed(sql.last_segment("object"))} AS entity_a, count(*) AS n_references
        FROM newer WHERE object_kind = 'iri' AND starts_with(object, 'http://almanac.example/resource/')
        GROUP BY ALL),
    redirects AS (
        SELECT subject AS iri, target AS redirected FROM ({REDIRECT_TARGETS})
        WHERE {sql.trimmed(sql.last_segment("target"))} IN (SELECT entity FROM entities)),
    best AS (
        SELECT entity_a, first(own_iri ORDER BY obj_sim DESC, entity_b) AS matched
        FROM {sql.MATCHES} JOIN entities ON entity = entity_b GROUP BY entity_a)
    SELECT iri, n_references,
           CASE WHEN redirected IS NOT NULL THEN 'redirect'
                WHEN matched IS NOT NULL THEN 'match' ELSE 'none' END AS repair,
           coalesce(redirected, matched) AS target
    FROM broken LEFT JOIN redirects USING (iri) LEFT JOIN best USING (entity_a)
    WHERE entity_a NOT IN (SELECT entity FROM entities)"""

LINK_KEYS = f"""
    WITH attributes AS MATERIALIZED {sql.ATTRIBUTES},
    totals AS (SELECT side, count(DISTINCT entity) AS total FROM attributes GROUP BY side),
    held AS (
        SELECT side, entity, pred, list_sort(list(DISTINCT obj)) AS value FROM attributes WHERE obj != '' GROUP BY ALL),
    eligible AS (
        SELECT pred
        FROM (SELECT side, pred, count(*) AS n FROM held GROUP BY ALL) JOIN totals USING (side)
        WHERE 100 * n >= total GROUP BY pred HAVING count(*) = 2),
    agreeing AS MATERIALIZED (
        SELECT a.entity AS entity_a, b.entity AS entity_b, pred
        FROM held a JOIN held b USING (pred, value) JOIN eligible USING (pred) WHERE a.side = 'a' AND b.side = 'b')
    SELECT *, least(linked_a, linked_b) / n_links AS discriminability,
           (linked_a + linked_b) / (SELECT sum(total) FROM totals) AS coverage
    FROM (SELECT one.pred AS pred_1, two.pred AS pred_2, count(*) AS n_links,
                 count(DISTINCT entity_a) AS linked_a, count(DISTINCT entity_b) AS linked_b
          FROM agreeing one JOIN agreeing two USING (entity_a, entity_b) WHERE one.pred <= two.pred GROUP BY ALL)"""

SAMEAS_GROUPS = f"""
    WITH declared AS (
        SELECT subject, object FROM {sql.TRIPLES}
        WHERE subject_kind = 'iri' AND object_kind = 'iri'
          AND (suffix(predicate, 'owl#sameAs') OR predicate = 'owl:sameas'))
    SELECT node AS iri, cluster_id AS canonical, cluster_size AS group_size
    FROM {sql.connected_components("(SELECT DISTINCT unnest([subject, object]) FROM declared)", "declared")}"""
