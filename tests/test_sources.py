"""Tests for source readers and writers. The malformed input lines are intentional and synthetic."""

import csv
import random

import pytest

from samewise.queries.dataset import SCHEMAS
from samewise.sources import delimited, ntriples
from samewise.sources.line_tables import restore_files
from tests.helpers import row_multiset, table

S, P = "http://x/s", "http://x/p"
TRIPLE_PREFIX = f"<{S}> <{P}> "

OBJECT_CASES = {
    "<http://x/caf\\u00E9%20> .": ("http://x/café%20", "iri", None, None),
    "_:b.1-é.": ("_:b.1-é", "bnode", None, None),
    '"" .': ("", "literal", None, None),
    '" a # b . "@en-GB\t. # "comment"': (" a # b . ", "literal", "en-GB", None),
    '"1"^^<http://x/t#int>.\r': ("1", "literal", None, "http://x/t#int"),
    r'"\t\b\n\r\f\"\'\\" .': ("\t\b\n\r\f\"'\\", "literal", None, None),
    r'"\\u0041 \u005Cn $1" .': ("\\u0041 \\n $1", "literal", None, None),
    r'"\U0001F600\uD83D\uDE00\U0000FEFF\u0000" .': (
        "😀😀\ufeff\x00",
        "literal",
        None,
        None,
    ),
    '"_\u2028\u0085😀" .': ("_\u2028\u0085😀", "literal", None, None),
    '"' + "long \\n" * 50_000 + '" .': ("long \n" * 50_000, "literal", None, None),
}
MALFORMED_LINES = [
    *(
        TRIPLE_PREFIX + suffix
        for suffix in (
            '"open .',
            '"x"',
            ".",
            '"\\q" .',
            "<http://x/a b> .",
            '"x"@ .',
            '"x" . more',
        )
    ),
    *(
        TRIPLE_PREFIX + f'"{escape}" .'
        for escape in ("\\u12", "\\uD83D", "\\U00110000")
    ),
    f'"literal" <{P}> <{S}> .',
    f"<{S}> _:p <{S}> .",
]


def test_statements_are_parsed_and_unescaped(spark):
    lines = [TRIPLE_PREFIX + suffix for suffix in OBJECT_CASES] + [f"\t_:s<{P}><{S}>."]
    expected = [(S, "iri", P, *obj) for obj in OBJECT_CASES.values()] + [
        ("_:s", "bnode", P, S, "iri", None, None)
    ]
    assert row_multiset(
        ntriples.valid_triples(
            ntriples.parse_lines(table(spark, "line string", zip(lines)))
        )
    ) == row_multiset(expected)


def test_parser_flags_malformed_lines_and_ignores_blanks_and_comments(spark):
    ignored_lines = ["", " \t", f"  # {TRIPLE_PREFIX}<{S}> ."]
    parsed_df = ntriples.parse_lines(
        table(spark, "line string", zip(MALFORMED_LINES + ignored_lines))
    )
    assert row_multiset(ntriples.malformed_lines(parsed_df)) == row_multiset(
        zip(MALFORMED_LINES)
    )
    assert parsed_df.where("status = 'ignored'").count() == len(ignored_lines)


def test_ntriples_round_trip(spark, tmp_path):
    rows = [(S, "iri", P, *obj) for obj in OBJECT_CASES.values()]
    rows.append(('http://x/a b<"{|}>^`\\u0041\n', "iri", P, "_:o", "bnode", None, None))
    ntriples.write_ntriples(
        table(spark, SCHEMAS["triples_a"], rows), str(tmp_path / "out")
    )
    assert row_multiset(
        ntriples.read_ntriples(spark, str(tmp_path / "out"))
    ) == row_multiset(rows)


def test_read_records_preserves_ragged_rows_and_leading_zeros(spark, tmp_path):
    input_dir = tmp_path / "export.csv"
    input_dir.mkdir()
    (input_dir / "1.csv").write_text(
        'id,title\r\n007,"a, ""b"""\r\n\r\n  \r\n8\r\n\t\r\n'
    )
    (input_dir / "2.csv").write_text('"id","title"\n"", c\\ ,extra\n#9,""\n')
    records_df = delimited.read_records(spark, str(input_dir))
    assert records_df.columns == ["id", "title"]
    assert row_multiset(records_df) == row_multiset(
        [("007", 'a, "b"'), ("8", None), ("\t", None), (None, " c\\ "), ("#9", None)]
    )


def test_read_records_parses_csv_writer_output(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        [str(n), *("".join(rng.choices('a",\\ é\t', k=rng.randrange(6))) for _ in "xy")]
        for n in range(2_000)
    ]
    with open(tmp_path / "random.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([["id", "x", "y"], *rows])
    assert row_multiset(delimited.read_records(spark, file.name)) == row_multiset(
        [field or None for field in row] for row in rows
    )


def test_gold_readers_drop_malformed_lines(spark, tmp_path):
    (tmp_path / "gold.csv").write_text(
        '"a","b"\r\n007, x\r\n"p,""q""",2\n1\n1,2,3\n1,\n"",2\n"1,2\n1"x,2\n'
    )
    (tmp_path / "gold.tsv").write_text('"A"\tB,c\nA B\nA\t\nA\tB\tC\n')
    csv_df = delimited.read_gold_csv(spark, str(tmp_path / "gold.csv"))
    assert (
        row_multiset(csv_df) == row_multiset([("007", " x"), ('p,"q"', "2")])
        and csv_df.count() == 2
    )
    assert row_multiset(
        delimited.read_gold_tsv(spark, str(tmp_path / "gold.tsv"))
    ) == row_multiset([('"A"', "B,c")])


@pytest.mark.parametrize("read", [delimited.read_records, delimited.read_gold_csv])
def test_non_csv_extensions_are_rejected(spark, read):
    with pytest.raises(ValueError, match=".csv"):
        read(spark, "records.txt")


def test_matches_can_be_written_as_single_file(spark, tmp_path):
    pairs_df = table(
        spark,
        "a string, b string, score double",
        [("Paris,_TX", "Paris_(é)", 1.0), ("x", "y", 0.5)],
    )
    delimited.write_matches(
        pairs_df.repartition(2), str(tmp_path / "out"), single_file=True
    )
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert sorted(part_file.read_text(encoding="utf-8").splitlines()) == [
        "(Paris,_TX,Paris_(é))",
        "(x,y)",
    ]


def test_restore_files_writes_header_to_each_part_file(spark, tmp_path):
    lines = [
        (name, "a", n, f"{name},{n}" if n > 1 else "file,n")
        for name in ("x.csv", "_y/z")
        for n in range(1, 30)
    ]
    random.Random(4).shuffle(lines)
    lines_df = table(spark, SCHEMAS["csv_lines"], lines)
    paths = restore_files(
        lines_df,
        str(tmp_path / "out"),
        {"a": "a.csv", "b": "b.csv"},
        True,
        lines_per_piece=7,
    )
    assert row_multiset(delimited.read_records(spark, paths["a"])) == row_multiset(
        (name, str(n)) for name, _, n, _ in lines if n > 1
    )
    assert len(list(tmp_path.rglob("part-*"))) == 10
    assert delimited.read_records(spark, paths["b"], ["file", "n"]).isEmpty()


def test_missing_or_blank_header_does_not_drop_records(spark, tmp_path):
    lines_df = table(
        spark,
        SCHEMAS["csv_lines"],
        [("x", "a", 2, "1"), ("y", "a", 1, " "), ("y", "a", 2, "2")],
    )
    paths = restore_files(
        lines_df, str(tmp_path / "out"), {"a": "a.csv"}, has_header=True
    )
    assert row_multiset(
        delimited.read_records(spark, paths["a"], ["id"])
    ) == row_multiset([("1",), ("2",)])
