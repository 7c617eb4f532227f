"""DuckDB SQL for the results of ``records``."""

from samewise.queries import common_sql as sql

TITLE_LINKS = f"SELECT * FROM {sql.links(sql.TITLE_TOKENS)}"
PAPER_LINKS = f"SELECT * FROM {sql.PAPER_LINKS}"
OFFER_LINKS = f"SELECT * FROM {sql.OFFER_LINKS}"
PRUNED_OFFER_LINKS = f"SELECT * FROM {sql.pruned_offer_links(0.9)}"

WHOLE_OFFER_LINKS = f"""
    WITH whole_a AS (SELECT id, {sql.profile("name description price")} AS text FROM offers_a),
    whole_b AS (SELECT id, {sql.profile("name description manufacturer price")} AS text FROM offers_b)
    SELECT * FROM {sql.links(sql.tokenized("whole", "text"))}"""

CRAWL_DUPLICATES = f"""
    WITH crawl AS (SELECT unnest(['a', 'b']) AS side, id, tokens FROM {sql.PAPER_TOKENS} papers WHERE papers.side = 'b')
    SELECT id_a AS id_1, id_b AS id_2, distance FROM {sql.links("crawl")} WHERE id_a < id_b"""

TITLE_TO_LABEL_LINKS = f"""
    WITH texts AS (
        SELECT 'a' AS side, id, title AS text FROM papers_a WHERE id IS NOT NULL
        UNION SELECT side, entity, obj FROM {sql.ATTRIBUTES} WHERE side = 'b' AND pred = 'label'),
    tokenized AS (SELECT side, id, {sql.tokens("text")} AS tokens FROM texts, {sql.STOP_LIST})
    SELECT id_a AS id, id_b AS entity, distance FROM {sql.links("tokenized")}"""

RARITY_WEIGHTED_LINKS = f"""
    WITH postings AS (SELECT DISTINCT side, id, unnest(tokens) AS token FROM {sql.tokenized("offers", "name")}),
    weighted AS (
        SELECT *,
               ln(1 + (SELECT count(DISTINCT (side, id)) FROM postings) / count(*) OVER (PARTITION BY token))
                   AS weight
        FROM postings),
    sets AS (SELECT *, sum(weight) OVER (PARTITION BY side, id) AS mass, count(*) OVER (PARTITION BY side, id) AS n
             FROM weighted)
    SELECT a.id AS id_a, b.id AS id_b,
           if(count(*) = a.n AND a.n = b.n, 0, 1 - sum(a.weight) / (a.mass + b.mass - sum(a.weight))) AS distance
    FROM sets a JOIN sets b ON a.token = b.token AND a.side = 'a' AND b.side = 'b'
    GROUP BY a.id, b.id, a.mass, b.mass, a.n, b.n
    HAVING distance < 0.45"""

TRIGRAM_LINKS = f"""
    WITH grams AS (
        SELECT side, id,
               list_transform(range(1, length(profile) - 1), lambda start: substr(profile, start, 3)) AS tokens
        FROM {sql.tokenized("offers", "regexp_replace(lower(name), '[^a-z0-9]', '', 'g')")})
    SELECT * FROM {sql.links("grams")}"""

NEAREST_PAPERS = f"""
    SELECT id_b, (row_number() OVER (PARTITION BY id_b ORDER BY distance, id_a))::INT AS place, id_a, distance
    FROM {sql.links(sql.PAPER_TOKENS, 0.6)}
    QUALIFY place <= 3"""

BEST_TITLE_MATCHES = f"""
    SELECT id_b, id_a, distance FROM ({TITLE_LINKS})
    QUALIFY row_number() OVER (PARTITION BY id_b ORDER BY distance, id_a) = 1"""

MUTUAL_BEST_LINKS = f"""
    WITH links AS MATERIALIZED {sql.OFFER_LINKS}
    SELECT link.*, min(rival.distance) - link.distance AS margin
    FROM links link LEFT JOIN links rival ON (rival.id_a = link.id_a) != (rival.id_b = link.id_b)
    GROUP BY link.id_a, link.id_b, link.distance
    HAVING margin IS NULL OR margin > 0"""

UNMATCHED_PAPERS = f"""
    WITH links AS MATERIALIZED {sql.PAPER_LINKS},
    versions AS (SELECT 'a' AS side, id FROM (SELECT DISTINCT * FROM papers_a)
                 UNION ALL SELECT 'b', id FROM (SELECT DISTINCT * FROM papers_b)),
    reasons AS (SELECT side, id, if(max(len(tokens)) > 0, 'no_partner', 'no_tokens') AS reason
                FROM {sql.PAPER_TOKENS} GROUP BY ALL)
    SELECT side, id, reason, count(*) AS n_versions
    FROM versions JOIN reasons USING (side, id)
    ANTI JOIN (SELECT 'a' AS side, id_a AS id FROM links UNION SELECT 'b', id_b FROM links) USING (side, id)
    GROUP BY ALL"""

_CENTS = r"""(try_cast(regexp_extract(translate(price, ' $,', ''), '^[0-9]{1,12}(\.[0-9]{1,2})?$') AS DECIMAL(18, 2))
    * 100)::BIGINT"""

PRICE_GAPS = f"""
    WITH latest AS (SELECT * FROM offers_b QUALIFY crawled_at = max(crawled_at) OVER (PARTITION BY id))
    SELECT id_a, id_b, cents_a, cents_b, cents_b - cents_a AS gap_cents
    FROM {sql.OFFER_LINKS}
    JOIN (SELECT id AS id_a, min({_CENTS}) AS cents_a FROM offers_a GROUP BY id) USING (id_a)
    JOIN (SELECT id AS id_b, min({_CENTS}) AS cents_b FROM latest GROUP BY id) USING (id_b)"""
