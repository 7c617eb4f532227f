"""DuckDB reference queries for the jobs in ``features``."""

from samewise.queries import common_sql as sql


def _paper_profiles(labelled: bool, with_id: bool) -> str:
    profile_expr = sql.profile("title authors", labelled, with_id)
    return f"""
        SELECT 'a' AS side, id, {profile_expr} AS profile FROM (SELECT DISTINCT * FROM papers_a) WHERE id IS NOT NULL
        UNION ALL SELECT 'b', id, {profile_expr} FROM (SELECT DISTINCT * FROM papers_b) WHERE id IS NOT NULL"""


_POSITION = "(generate_subscripts(tokens, 1) - 1)::INT AS position"

DISTINCT_CRAWL = "SELECT DISTINCT * FROM papers_b"
LABELLED_PROFILES = _paper_profiles(labelled=True, with_id=False)
VALUE_PROFILES = _paper_profiles(labelled=False, with_id=False)
ID_VALUE_PROFILES = _paper_profiles(labelled=False, with_id=True)
ID_LABELLED_PROFILES = _paper_profiles(labelled=True, with_id=True)
PROFILE_COUNTS = (
    f"SELECT side, count(*) AS n_profiles FROM ({LABELLED_PROFILES}) GROUP BY side"
)

PROFILE_TOKENS = f"""
    SELECT side, id, md5(profile) AS profile_md5, {_POSITION}, unnest(tokens) AS token
    FROM (SELECT side, id, profile, {sql.extract_words("profile")} AS tokens FROM {sql.PAPER_TOKENS})"""

CONTENT_TOKENS = f"""
    SELECT side, id, md5(profile) AS profile_md5, {_POSITION}, unnest(tokens) AS token FROM {sql.PAPER_TOKENS}"""

PROFILES_WITH_FEATURES = f"""
    SELECT side, id, profile, len(list_distinct(tokens))::INT AS n_features
    FROM {sql.PAPER_TOKENS} WHERE n_features > 0"""

OFFER_CORPUS = f"SELECT DISTINCT id::VARCHAR AS id, profile FROM {sql.OFFER_TOKENS}"

VOCABULARY_SIZE = f"""
    SELECT count(DISTINCT token) AS n_tokens FROM (SELECT unnest(tokens) AS token FROM {sql.OFFER_TOKENS})"""

VOCABULARY_BUDGETS = f"""
    SELECT factor_pct::INT AS factor_pct, n_tokens,
           floor(factor_pct / 100 * floor(factor_pct / 100 * n_tokens + 0.5) + 0.5)::BIGINT AS budget
    FROM range(10, 101, 10) AS factors(factor_pct), ({VOCABULARY_SIZE})"""

OFFER_VOCABULARY = f"SELECT * FROM {sql.offer_vocabulary(0.9)}"

OFFER_COUNT_VECTORS = f"""
    SELECT side, id, feature, token, count(*) AS tf
    FROM (SELECT side, id, unnest(tokens) AS token FROM {sql.OFFER_TOKENS}) JOIN ({OFFER_VOCABULARY}) USING (token)
    GROUP BY ALL"""

EXPLODED_NAME_TOKENS = f"SELECT side, id AS entity, {_POSITION}, unnest(tokens) AS piece FROM {sql.NAME_TOKENS}"

NAME_COUNT_VECTORS = f"""
    WITH pieces AS MATERIALIZED ({EXPLODED_NAME_TOKENS}),
    ranked AS (
        SELECT piece, row_number() OVER (ORDER BY count(DISTINCT (entity, position)) DESC, piece) - 1 AS feature
        FROM pieces GROUP BY piece)
    SELECT side, entity, piece, feature, count(*) AS tf
    FROM pieces JOIN ranked USING (piece) WHERE feature < 3357323
    GROUP BY ALL"""
