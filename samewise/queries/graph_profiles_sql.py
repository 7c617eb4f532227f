"""DuckDB reference SQL for the queries in ``graph_profiles``."""

from samewise.queries import common_sql as sql

DISTINCT_TRIPLES = f"SELECT DISTINCT * FROM {sql.TRIPLES}"
NON_METADATA_TRIPLES = (
    f"SELECT * FROM {sql.TRIPLES} WHERE NOT {sql.IS_METADATA_PREDICATE}"
)
ENGLISH_TRIPLES = f"""
    SELECT * FROM {sql.TRIPLES}
    WHERE object_kind = 'iri' OR object_kind = 'literal' AND coalesce(lang, '') IN ('', 'en')"""

TRIPLE_OUTCOMES = f"""
    SELECT side, outcome, count(*) AS n_triples, count(DISTINCT subject) AS n_subjects
    FROM (SELECT side, subject,
                 CASE WHEN row_number() OVER (
                          PARTITION BY side, subject, subject_kind, predicate, object, object_kind, lang, datatype) > 1
                      THEN 'repeated'
                      WHEN {sql.HAS_BLANK_NODE} THEN 'blank_node'
                      WHEN {sql.IS_METADATA_PREDICATE} THEN 'housekeeping'
                      WHEN {sql.IS_NON_ENGLISH} THEN 'language'
                      ELSE 'kept' END AS outcome
          FROM {sql.TRIPLES})
    GROUP BY ALL"""

SUBJECT_NAMES = f"""
    SELECT DISTINCT side, subject, {sql.trimmed(sql.last_segment("subject"))} AS entity
    FROM {sql.TRIPLES} WHERE subject_kind = 'iri'"""

PREDICATE_NAMES = f"""
    SELECT DISTINCT side, predicate, {sql.trimmed(sql.last_segment("predicate", "/#"))} AS pred FROM {sql.TRIPLES}"""

CLEANED_LITERALS = f"""
    SELECT DISTINCT side, object, replace({sql.trimmed("object")}, ':', '') AS obj
    FROM {sql.TRIPLES} WHERE object_kind = 'literal'"""

ENTITY_ATTRIBUTES = f"SELECT * FROM {sql.ATTRIBUTES}"
ENTITY_PROFILES = f"SELECT *, count(*) AS n FROM {sql.ATTRIBUTES} GROUP BY ALL"
COMPARED_VALUES = f"SELECT side, entity, pred, string_split(obj, ':')[-1] AS value FROM {sql.ATTRIBUTES}"

SHARED_NAMES = f"""
    SELECT id AS entity_a, id AS entity_b FROM {sql.NAME_TOKENS} GROUP BY id HAVING count(DISTINCT side) = 2"""
