"""Shared SQL fragments for the DuckDB reference queries used in tests. They compare all pairs exhaustively."""

STOP_LIST = "(SELECT coalesce(list(word), []) AS stop_list FROM stop_words)"
TRIPLES = (
    "(SELECT 'a' AS side, * FROM triples_a UNION ALL SELECT 'b', * FROM triples_b)"
)

IS_METADATA_PREDICATE = """regexp_matches(predicate, 'owl:sameas|wikiPage(ID|RevisionID|RevisionLink|UsesTemplate'
    || '|HistoryLink|ExternalLink|EditLink|Extracted|Length|Modified|OutDegree|Redirects)')"""
IS_NON_ENGLISH = "(object_kind = 'literal' AND coalesce(lang, '') NOT IN ('', 'en'))"
HAS_BLANK_NODE = "(subject_kind != 'iri' OR object_kind NOT IN ('iri', 'literal'))"


def trimmed(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def last_segment(path: str, separators: str = "/") -> str:
    return f"regexp_extract({path}, '([^{separators}]+)[{separators}]*$', 1)"


def extract_words(text: str) -> str:
    return f"regexp_extract_all(lower({text}), '[a-z0-9_-]+')"


def tokens(text: str) -> str:
    """Build SQL that tokenizes ``text`` and removes the stop words in the ``stop_list`` column."""
    return f"list_filter({extract_words(text)}, lambda word: NOT list_contains(stop_list, word))"


def split_name(name: str) -> str:
    return f"if(rtrim({name}, '_') = '', [], string_split(rtrim({name}, '_'), '_'))"


def jaccard(left: str, right: str) -> str:
    return f"len(list_intersect({left}, {right})) / greatest(len(list_distinct({left} || {right})), 1)"


def profile(attributes: str, labelled: bool = True, with_id: bool = False) -> str:
    """Build SQL that concatenates ``attributes`` (space-separated column names) into a profile string."""
    parts = ", ".join(
        f"'{name} ' || {name}" if labelled else name for name in attributes.split()
    )
    profile_expr = trimmed(f"replace(concat_ws(' ', {parts}), ',', ' ')")
    return f"{last_segment('id')} || ' ' || {profile_expr}" if with_id else profile_expr


def tokenized(source: str, profile_expr: str) -> str:
    """Build SQL selecting ``side``, ``id``, ``profile`` and ``tokens`` for each distinct paper or offer profile."""
    return f"""(
        SELECT side, id, profile, {tokens("profile")} AS tokens
        FROM (SELECT 'a' AS side, id, {profile_expr} AS profile FROM {source}_a
              UNION SELECT 'b', id, {profile_expr} FROM {source}_b), {STOP_LIST}
        WHERE id IS NOT NULL)"""


def links(relation: str, limit: float = 0.45) -> str:
    """Build a Jaccard similarity join over a relation with ``side``, ``id`` and ``tokens`` columns.

    The query returns ``id_a``, ``id_b`` and the minimum ``distance`` for each pair below ``limit``.
    """
    return f"""(
        WITH sets AS MATERIALIZED (
            SELECT row_number() OVER () AS n, side, id, list_distinct(tokens) AS tokens FROM {relation}),
        postings AS (SELECT n, side, unnest(tokens) AS token FROM sets),
        shared AS (
            SELECT a.n AS n_a, b.n AS n_b, count(*) AS shared
            FROM postings a JOIN postings b ON a.token = b.token AND a.side = 'a' AND b.side = 'b'
            GROUP BY ALL)
        SELECT id_a, id_b, min(distance) AS distance
        FROM (SELECT a.id AS id_a, b.id AS id_b, 1 - shared / (len(a.tokens) + len(b.tokens) - shared) AS distance
              FROM shared JOIN sets a ON a.n = n_a JOIN sets b ON b.n = n_b)
        WHERE distance < {limit}::DOUBLE
        GROUP BY ALL)"""


def gold(table: str) -> str:
    """Build SQL that deduplicates a gold table and drops pairs containing nulls."""
    return f"(SELECT DISTINCT * FROM {table} WHERE COLUMNS(*) IS NOT NULL)"


def percentages(counts_query: str) -> str:
    """Append precision, recall and F1 percentages to a query ending in ``actual``, ``predicted``, ``true_positives``."""
    return f"""(
        SELECT *, 100 * true_positives / nullif(predicted, 0) AS precision_pct,
               100 * true_positives / nullif(actual, 0) AS recall_pct,
               2 * precision_pct * recall_pct / nullif(precision_pct + recall_pct, 0) AS f1_pct
        FROM ({counts_query}))"""


def evaluation_metrics(
    predicted: str,
    actual: str,
    settings: str = "",
    accepts: str = "true",
    covers: str = "true",
) -> str:
    """Build SQL evaluating ``predicted`` pairs, per row of ``settings`` if given. Pair columns are ``a`` and ``b``."""
    return percentages(f"""
        WITH found AS MATERIALIZED (FROM {predicted} AS pairs(a, b)), known AS (FROM {actual} AS pairs(a, b))
        SELECT {"*," if settings else ""}
               (SELECT count(*) FROM known WHERE {covers}) AS actual,
               (SELECT count(*) FROM found WHERE ({covers}) AND ({accepts})) AS predicted,
               (SELECT count(*) FROM found JOIN known USING (a, b) WHERE ({covers}) AND ({accepts})) AS true_positives
        {f"FROM {settings}" if settings else ""}""")


def connected_components(nodes: str, edges: str) -> str:
    """Build SQL selecting each ``node``, its smallest reachable node as ``cluster_id``, and ``cluster_size``."""
    return f"""(
        WITH RECURSIVE one_way AS MATERIALIZED (FROM {edges} AS edges(u, v)),
        both_ways AS (SELECT u, v FROM one_way UNION SELECT v, u FROM one_way),
        reach(node, origin) AS (
            SELECT node, node FROM {nodes} AS nodes(node)
            UNION SELECT v, origin FROM reach JOIN both_ways ON u = node WHERE origin < v)
        SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
        FROM (SELECT node, min(origin) AS cluster_id FROM reach GROUP BY node))"""


PAPER_TOKENS = tokenized("papers", profile("title authors"))
TITLE_TOKENS = tokenized("papers", profile("title"))
OFFER_TOKENS = tokenized("offers", profile("name"))
PAPER_LINKS = links(PAPER_TOKENS)
OFFER_LINKS = links(OFFER_TOKENS)

FILTERED_TRIPLES = f"""(
    SELECT DISTINCT *, {trimmed(last_segment("subject"))} AS entity FROM {TRIPLES}
    WHERE NOT ({HAS_BLANK_NODE} OR {IS_METADATA_PREDICATE} OR {IS_NON_ENGLISH}))"""

ATTRIBUTES = f"""(
    SELECT side, entity, {trimmed(last_segment("predicate", "/#"))} AS pred,
           if(object_kind = 'iri', {trimmed(last_segment("object"))}, replace({trimmed("object")}, ':', '')) AS obj
    FROM {FILTERED_TRIPLES})"""

NAME_TOKENS = f"(SELECT DISTINCT side, entity AS id, {split_name('entity')} AS tokens FROM {FILTERED_TRIPLES})"


def offer_vocabulary(factor: float) -> str:
    """Build SQL for the pruned offer name vocabulary: ``token``, ``feature``, ``term_count`` and ``doc_count``."""
    return f"""(
        SELECT token, row_number() OVER (ORDER BY term_count DESC, token) - 1 AS feature, term_count, doc_count
        FROM (SELECT token, count(*) AS term_count, count(DISTINCT (id, profile)) AS doc_count
              FROM (SELECT id, profile, unnest(tokens) AS token
                    FROM (SELECT DISTINCT id, profile, tokens FROM {OFFER_TOKENS}))
              GROUP BY token)
        QUALIFY feature < round({factor} * round({factor} * count(*) OVER ())))"""


def pruned_offer_links(factor: float) -> str:
    return links(f"""(
        SELECT side, id, profile, list(token) AS tokens
        FROM (SELECT side, id, profile, unnest(tokens) AS token FROM {OFFER_TOKENS})
        SEMI JOIN {offer_vocabulary(factor)} USING (token)
        GROUP BY ALL)""")


def name_pairs(limit: float = 0.3) -> str:
    return f"(FROM {links(NAME_TOKENS, limit)} AS pairs(entity_a, entity_b, name_distance))"


def with_pair_overlaps(pairs: str) -> str:
    """Build CTEs for ``pairs``, their attributes (``attached``), shared predicates (``common``) and tokens (``compared``)."""
    return f"""
        WITH attributes AS MATERIALIZED {ATTRIBUTES}, pairs AS MATERIALIZED {pairs},
        attached AS MATERIALIZED (
            SELECT entity_a, entity_b, side, pred, obj FROM pairs JOIN attributes ON side = 'a' AND entity = entity_a
            UNION ALL
            SELECT entity_a, entity_b, side, pred, obj FROM pairs JOIN attributes ON side = 'b' AND entity = entity_b),
        common AS (
            SELECT entity_a, entity_b, pred, least(count(*) FILTER (side = 'a'), count(*) FILTER (side = 'b')) AS m
            FROM attached GROUP BY ALL HAVING m > 0),
        compared AS (
            SELECT entity_a, entity_b, token, bool_or(side = 'a') AS in_a, bool_or(side = 'b') AS in_b
            FROM (SELECT *, unnest(string_split(string_split(obj, ':')[-1], ' ')) AS token
                  FROM attached SEMI JOIN common USING (entity_a, entity_b, pred))
            WHERE token != '' GROUP BY ALL)"""


def score_entity_pairs(pairs: str) -> str:
    """Build SQL adding ``pred_sim``, ``common_preds`` and ``obj_sim`` to the ``pairs`` whose entities both exist."""
    return f"""({with_pair_overlaps(pairs)}
        SELECT pairs.*, coalesce(m / (total - m), 0) AS pred_sim, coalesce(preds, 0) AS common_preds,
               coalesce(similarity, 0) AS obj_sim
        FROM pairs
        JOIN (SELECT entity_a, entity_b, count(*) AS total FROM attached GROUP BY ALL HAVING count(DISTINCT side) = 2)
            USING (entity_a, entity_b)
        LEFT JOIN (SELECT entity_a, entity_b, sum(m) AS m, count(*) AS preds FROM common GROUP BY ALL)
            USING (entity_a, entity_b)
        LEFT JOIN (SELECT entity_a, entity_b, count(*) FILTER (in_a AND in_b) / count(*) AS similarity
                   FROM compared GROUP BY ALL)
            USING (entity_a, entity_b))"""


SCORED_PAIRS = f"(SELECT *, pred_sim >= 0.5 AND obj_sim >= 0.5 AS is_match FROM {score_entity_pairs(name_pairs())})"
MATCHES = f"(FROM {SCORED_PAIRS} WHERE is_match)"
