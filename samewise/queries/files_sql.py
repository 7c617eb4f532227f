"""DuckDB reference SQL for the queries in ``files``."""

from samewise.queries import common_sql as sql

_UNICODE = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
_IRI = rf'<((?:[^\x00-\x20<>"{{}}|^`\\]|{_UNICODE})*)>'
_BLANK = r"(_:[\pL\pN_:](?:[\pL\pN_:.-]*[\pL\pN_:-])?)"
_LITERAL = rf'(")((?:[^"\\]|\\[tbnrf"\x27\\]|{_UNICODE})*)"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^{_IRI})?'
_STATEMENT = rf"^\s*(?:{_IRI}|{_BLANK})\s*{_IRI}\s*(?:{_IRI}|{_BLANK}|{_LITERAL})\s*\.\s*(?:#.*)?$"
_TERMS = "['s_iri', 's_blank', 'predicate', 'o_iri', 'o_blank', 'quote', 'text', 'lang', 'datatype']"
_CSV_FIELD = r'"(?:[^"]|"")*"|[^,"]*'


def _unescape_sql(expr: str) -> str:
    return rf"""coalesce(array_to_string(list_transform(
        regexp_extract_all({expr}, '{_UNICODE}|\\.|[^\\]+'),
        lambda piece: CASE WHEN piece[1] != '\' THEN piece
                           WHEN len(piece) > 2 THEN chr(('0x' || piece[3:])::INT)
                           ELSE translate(piece[2], 'tbnrf', chr(9) || chr(8) || chr(10) || chr(13) || chr(12)) END
        ), ''), '')"""


_DUMP_LINES = rf"""(
    SELECT side, file_name, line_no,
           CASE WHEN regexp_matches(line, '{_STATEMENT}') THEN 'triple'
                WHEN regexp_matches(line, '^\s*(#.*)?$') THEN 'ignored' ELSE 'malformed' END AS status,
           {_unescape_sql("term.s_iri || term.s_blank")} AS subject,
           if(term.s_blank = '', 'iri', 'bnode') AS subject_kind,
           {_unescape_sql("term.predicate")} AS predicate,
           {_unescape_sql("term.o_iri || term.o_blank || term.text")} AS object,
           CASE WHEN term.quote != '' THEN 'literal' WHEN term.o_blank != '' THEN 'bnode' ELSE 'iri' END AS object_kind,
           nullif(term.lang, '') AS lang,
           nullif({_unescape_sql("term.datatype")}, '') AS datatype
    FROM (SELECT *, regexp_extract(line, '{_STATEMENT}', {_TERMS}) AS term FROM dump_lines WHERE side IN ('a', 'b')))"""

_CSV_ROWS = f"""(
    SELECT side, line, list_transform(
        regexp_extract_all(line || ',', '({_CSV_FIELD}|[^,]*),', 1),
        lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')) AS fields
    FROM csv_lines WHERE line_no > 1 AND trim(line, ' ') != '')"""

CSV_RECORDS = f"""
    SELECT side, fields[1] AS id, fields[2] AS title, fields[3] AS authors, fields[4] AS venue, fields[5] AS pub_year
    FROM {_CSV_ROWS} WHERE side IN ('a', 'b')"""

CSV_GOLD = f"""
    SELECT fields[1] AS id_a, fields[2] AS id_b FROM {_CSV_ROWS}
    WHERE side = 'gold' AND regexp_full_match(line, '({_CSV_FIELD}),({_CSV_FIELD})') AND list_count(fields) = 2"""

TSV_GOLD = r"""
    SELECT split_part(line, chr(9), 1) AS id_a, split_part(line, chr(9), 2) AS id_b
    FROM dump_lines WHERE side = 'gold' AND regexp_full_match(line, '[^\t]+\t[^\t]+')"""

GOLD_LINE_COUNTS = f"""
    SELECT *, count(*) AS n_lines
    FROM (SELECT 'csv' AS file_format, * FROM ({CSV_GOLD}) UNION ALL SELECT 'tsv', * FROM ({TSV_GOLD}))
    GROUP BY ALL"""

DUMP_TRIPLES = f"SELECT * EXCLUDE (file_name, line_no, status) FROM {_DUMP_LINES} WHERE status = 'triple'"

DUMP_AUDIT = f"""
    SELECT side, file_name, count(*) AS n_lines,
           count(*) FILTER (status = 'triple') AS n_triples,
           count(*) FILTER (status = 'ignored') AS n_ignored,
           count(*) FILTER (status = 'malformed') AS n_malformed,
           min(line_no) FILTER (status = 'malformed') AS first_malformed,
           count(*) FILTER (status = 'triple' AND copy > 1) AS n_repeated
    FROM (SELECT *, row_number() OVER (
              PARTITION BY side, status, subject, subject_kind, predicate, object, object_kind, lang, datatype
              ORDER BY file_name, line_no) AS copy
          FROM {_DUMP_LINES})
    GROUP BY ALL"""

# These CTEs shadow the typed tables with data parsed from the raw files.
DUMPS_AS_GRAPHS = f"""
    dumped AS MATERIALIZED ({DUMP_TRIPLES}),
    triples_a AS (SELECT * EXCLUDE (side) FROM dumped WHERE side = 'a'),
    triples_b AS (SELECT * EXCLUDE (side) FROM dumped WHERE side = 'b')"""
_CSV_AS_PAPERS = f"""
    papers_a AS (FROM ({CSV_RECORDS}) WHERE side = 'a'), papers_b AS (FROM ({CSV_RECORDS}) WHERE side = 'b')"""

CSV_LINKS = f"WITH {_CSV_AS_PAPERS} SELECT * FROM {sql.PAPER_LINKS}"
MATCH_LINES = (
    f"SELECT '(' || entity_a || ',' || entity_b || ')' AS line FROM {sql.MATCHES}"
)
DUMP_MATCH_LINES = f"WITH {DUMPS_AS_GRAPHS} {MATCH_LINES}"

SCORES_BY_OPTION = f"""
    WITH {_CSV_AS_PAPERS}, {DUMPS_AS_GRAPHS}, csv_gold AS ({CSV_GOLD}), tsv_gold AS ({TSV_GOLD})
    SELECT 1 AS run_option, * FROM {sql.evaluation_metrics(sql.links(sql.TITLE_TOKENS), sql.gold("csv_gold"))}
    UNION ALL SELECT 2, * FROM {sql.evaluation_metrics(sql.PAPER_LINKS, sql.gold("csv_gold"))}
    UNION ALL SELECT 3, * FROM {sql.evaluation_metrics(sql.MATCHES, sql.gold("tsv_gold"))}"""

SAMEAS_STATEMENTS = f"""
    WITH iris AS (SELECT side, entity, min(subject) AS iri FROM {sql.FILTERED_TRIPLES} GROUP BY ALL)
    SELECT a.iri AS subject, 'http://vocab.example/owl#sameAs' AS predicate, b.iri AS object
    FROM {sql.MATCHES}
    JOIN iris a ON a.side = 'a' AND a.entity = entity_a
    JOIN iris b ON b.side = 'b' AND b.entity = entity_b"""
