"""Read and write N-Triples (W3C RDF 1.1) using only Spark's built-in string functions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samewise.functions.rows import prevent_inlining
from samewise.operators.triples import TRIPLE_COLUMNS

# Grammar terminals. Possessive quantifiers prevent regex stack overflows on long literals.
# An escape must encode a valid character, so surrogates are accepted only in pairs.
HEX = "[0-9A-Fa-f]"
UCHAR = (
    rf"\\u[Dd][89ABab]{HEX}{{2}}\\u[Dd][C-Fc-f]{HEX}{{2}}"
    rf"|\\(?:u|U0000)(?![Dd][89A-Fa-f]){HEX}{{4}}"
    rf"|\\U(?:000[1-9A-Fa-f]|0010){HEX}{{4}}"
)
IRI_FORBIDDEN_CHARS = r'\x00-\x20<>"{}|^`\\'
IRI_TEXT = rf"(?:[^{IRI_FORBIDDEN_CHARS}]++|{UCHAR})*+"
LABEL_START = (
    r"A-Za-z0-9_:\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C-\u200D"
    r"\u2070-\u218F\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD\x{10000}-\x{EFFFF}"
)
LABEL_PART = LABEL_START + r"\-\u00B7\u0300-\u036F\u203F-\u2040"
BLANK_NODE = rf"_:[{LABEL_START}](?:[{LABEL_PART}.]*[{LABEL_PART}])?"
QUOTED_STRING = rf""""(?:[^"\\\n\r]++|\\[tbnrf"'\\]|{UCHAR})*+\""""
LANGUAGE_TAG = "[A-Za-z]++(?:-[A-Za-z0-9]++)*+"
OPTIONAL_WHITESPACE = r"[ \t]*+"
LINE_END = rf"{OPTIONAL_WHITESPACE}(?:#.*+)?\r?\z"

# Capture groups: subject, predicate, resource object, literal object, language and datatype.
STATEMENT = (
    rf"{OPTIONAL_WHITESPACE}(<{IRI_TEXT}>|{BLANK_NODE}){OPTIONAL_WHITESPACE}<({IRI_TEXT})>{OPTIONAL_WHITESPACE}"
    rf"(?:(<{IRI_TEXT}>|{BLANK_NODE})|({QUOTED_STRING}){OPTIONAL_WHITESPACE}(?:@({LANGUAGE_TAG})|\^\^{OPTIONAL_WHITESPACE}<({IRI_TEXT})>)?)"
    rf"{OPTIONAL_WHITESPACE}\.{LINE_END}"
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, a glob or a folder (recursively) into ``file_name`` and ``line`` columns."""
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name", "value AS line"
    )


def read_ntriples(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid statements from N-Triples files into a triple table."""
    return valid_triples(parse_lines(read_lines(spark, path)))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column of a batch or streaming DataFrame, preserving its other columns.

    Adds ``status``, which is ``triple``, ``ignored`` (blank or comment) or ``malformed``, and the
    triple columns, which are null unless the line is a triple. ``line`` is kept only where it is
    malformed.
    """
    # Extract all terms in one regex match, delimited by line feeds, which cannot appear unescaped in a term.
    terms = F.regexp_replace(
        "line", rf"(?s)\A(?:{STATEMENT}|.*+)", "$1\n$2\n$3$4\n$5\n$6"
    )
    status = F.when(F.expr("terms[0] != ''"), "triple").when(
        F.col("line").rlike(rf"(?s)\A{LINE_END}"), "ignored"
    )
    field_exprs = {
        "subject": _unescape_sql(_term_content_sql("terms[0]")),
        "subject_kind": _term_kind_sql("terms[0]"),
        "predicate": _unescape_sql("terms[1]"),
        "object": _unescape_sql(_term_content_sql("terms[2]")),
        "object_kind": _term_kind_sql("terms[2]"),
        "lang": "nullif(terms[3], '')",
        "datatype": _unescape_sql("nullif(terms[4], '')"),
    }
    return (
        lines.withColumn("terms", prevent_inlining(F.split(terms, "\n")))
        .withColumn("status", status.otherwise("malformed"))
        .selectExpr(
            "* EXCEPT (line, terms)",
            "if(status = 'malformed', line, NULL) AS line",
            *(
                f"if(status = 'triple', {expr}, NULL) AS {name}"
                for name, expr in field_exprs.items()
            ),
        )
    )


def valid_triples(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the triple columns from the valid rows of ``parse_lines`` output."""
    return parsed.where("status = 'triple'").select(*passthrough_cols, *TRIPLE_COLUMNS)


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines rejected by ``parse_lines``, with their original columns."""
    return parsed.where("status = 'malformed'").drop("status", *TRIPLE_COLUMNS)


def write_ntriples(triples: DataFrame, path: str) -> None:
    """Write a triple table as N-Triples files. The output folder must not already exist."""

    def format_iri(col_name: str) -> Column:
        return F.concat(
            F.lit("<"), _escape_column(col_name, IRI_FORBIDDEN_CHARS), F.lit(">")
        )

    def format_resource(col_name: str) -> Column:
        return F.when(
            F.col(f"{col_name}_kind") == "iri", format_iri(col_name)
        ).otherwise(F.col(col_name))

    suffix = F.coalesce(
        F.expr("'@' || nullif(lang, '')"),
        F.concat(F.lit("^^"), format_iri("datatype")),
        F.lit(""),
    )
    literal = F.concat(
        F.lit('"'), _escape_column("object", r'\x00-\x1F"\\'), F.lit('"'), suffix
    )
    obj = F.when(F.col("object_kind") == "literal", literal).otherwise(
        format_resource("object")
    )
    triples.select(
        F.concat_ws(
            " ", format_resource("subject"), format_iri("predicate"), obj, F.lit(".")
        )
    ).write.text(path)


def _term_kind_sql(term: str) -> str:
    return f"CASE left({term}, 1) WHEN '<' THEN 'iri' WHEN '_' THEN 'bnode' ELSE 'literal' END"


def _term_content_sql(term: str) -> str:
    """Return SQL that strips a term's enclosing angle brackets or quotes."""
    return f"if(startswith({term}, '_'), {term}, substr({term}, 2, length({term}) - 2))"


def _unescape_sql(expr: str) -> str:
    """Return SQL that decodes backslash escapes in a single left-to-right pass.

    A byte order mark (BOM) is prepended to each ``\\U`` value so the decoder cannot mistake the value for a BOM.
    """
    segments = (
        rf"regexp_extract_all({expr}, r'[^\\]++|(?:\\u.{{4}})++|\\U.{{8}}|\\.', 0)"
    )
    decoded = r"""CASE WHEN NOT startswith(piece, '\\') THEN piece
                       WHEN startswith(piece, '\\u') THEN decode(unhex(replace(piece, '\\u')), 'UTF-16BE')
                       WHEN startswith(piece, '\\U') THEN decode(unhex('0000FEFF' || substr(piece, 3)), 'UTF-32')
                       ELSE translate(substr(piece, 2), 'tbnrf', '\t\b\n\r\u000C') END"""
    return rf"if(contains({expr}, '\\'), array_join(transform({segments}, piece -> {decoded}), ''), {expr})"


def _escape_column(col_name: str, char_class: str) -> Column:
    """Replace the column's ASCII characters that match the regex class ``char_class`` with ``\\u`` escapes."""

    def escape(segment: Column) -> Column:
        return F.when(
            segment.rlike(f"[{char_class}]"),
            F.format_string("\\u%04X", F.ascii(segment)),
        ).otherwise(segment)

    segments = F.regexp_extract_all(
        col_name, F.lit(f"[^{char_class}]++|[{char_class}]"), 0
    )
    return F.array_join(F.transform(segments, escape), "")
