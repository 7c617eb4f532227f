"""Edge-case rows for every table. All rows, including the malformed lines, are synthetic test data."""

from datetime import datetime

from tests.helpers import make_triple

JANUARY = datetime(2024, 1, 31, 23, 59, 59, 999_999)
FEBRUARY = datetime(2024, 2, 1)
MARCH = datetime(2024, 3, 1)
LONG_TEXT = " ".join(f"w{n}" for n in range(3_000))
SAME_AS = "http://vocab.example/owl#sameAs"

_SHARED_TRIPLES = [
    ("_", "kind", "nameless"),
    ("a__b_", "kind", ""),
    ('Odd <"name">', "kind", " 12:30\t"),
    ("😀_Ann_Lee", "label", "alpha beta gamma", "en"),
    ("😀_Ann_Lee", "label", "alpha beta gamma", ""),
    ("Start", "kind", "one two three four"),
    *(("Hub", f"item{n % 7}", f"<Category:{n}>") for n in range(60)),
    *(("Flags", f"flag{n}", "yes") for n in range(20)),
    *(("More_flags", f"flag{n}", str(n)) for n in range(3)),
]

EDGE_CASE_ROWS = {
    "papers_a": [
        (None, None, None, None, None),
        ("", "", "", "", 0),
        ("blank", None, None, " \t", None),
        ("//", "alpha beta gamma", None, "Ａ", 1999),
        ("//", "delta epsilon zeta", "Ann Lee", "😀", 1999),
        ("😀", "Alpha, beta; GAMMA", None, None, -1),
        ("Ａ", "gamma beta alpha", None, None, None),
        ("apart", "eta theta iota", None, None, None),
        ("long", LONG_TEXT, None, None, None),
    ],
    "papers_b": [
        (None, "alpha beta gamma", None, None, None, datetime(2023, 12, 24)),
        ("", "東京", "…", None, "n.d.", JANUARY),
        ("blank", None, None, None, None, MARCH),
        *[("twice", "alpha beta gamma", None, None, "'99", JANUARY)] * 2,
        (
            "twice",
            "alpha beta gamma",
            None,
            None,
            "'99",
            JANUARY.replace(microsecond=999_998),
        ),
        ("twice", "eta\ntheta\tiota", None, None, None, MARCH),
        ("long", LONG_TEXT[2_000:], None, None, None, FEBRUARY),
    ],
    "paper_gold": [
        (None, None),
        ("//", None),
        ("blank", "twice"),
        ("//", "nobody"),
        *[("//", "long")] * 2,
        ("", ""),
    ],
    "offers_a": [
        (None, "Zeta Lamp ZL-1", None, "$1"),
        (-4, "Zeta Lamp ZL-1", "", "$0"),
        (-4, "Zeta Lamp ZL-1", None, "call"),
        (2**62, "zeta lamp zl-1", LONG_TEXT, "1,2,3.5"),
        (7, "ab", None, ""),
        (8, None, None, None),
    ],
    "offers_b": [
        (-4, "Zeta Lamp ZL-1", None, None, "$9", JANUARY),
        (-4, "Zeta Lamp ZL-1 red", None, None, "12,00 €", MARCH),
        (-4, "Zeta Lamp", None, None, "$20", MARCH),
        (-4, "Zeta Lamp", None, None, "$30", MARCH),
        (2**62 + 1, "Zeta Lamp ZL-1", LONG_TEXT, "", "$5", FEBRUARY),
        (2**62 + 1, None, None, None, None, MARCH),
        (9, "", None, None, None, FEBRUARY),
    ],
    "offer_gold": [(-4, -4), (-4, -4), (None, 9), (2**62, 2**62 + 1)],
    "triples_a": [
        *(make_triple(*statement) for statement in _SHARED_TRIPLES * 2),
        make_triple("Start", "next", "<Before>"),
        make_triple("Before", "kind", "renamed"),
        make_triple("other/Start/", "kind", "one", "EN"),
        ("/", "iri", "#", "//", "iri", "de", None),
        (
            "http://a.example/Start",
            "iri",
            "owl:sameas",
            "http://a.example/Start",
            "iri",
            None,
            None,
        ),
        ("http://a.example/Start", "iri", SAME_AS, "x", "quoted", None, None),
    ],
    "triples_b": [
        *(make_triple(*statement, host="b") for statement in _SHARED_TRIPLES),
        make_triple("Lee_Ann_😀", "label", "alpha beta gamma", host="b"),
        make_triple("Start", "next", "<After>", host="b"),
        make_triple("After", "kind", "renamed", host="b"),
        make_triple("x/After/", "kind", "renamed", host="b"),
        make_triple("Loop", "wikiPageRedirects", "<Loop>", host="b"),
        ("/", "iri", SAME_AS, "http://a.example/Start", "iri", None, None),
    ],
    "graph_gold": [
        ("_", "_"),
        ("", ""),
        ("Hub", "Start"),
        ("Hub", "Hub"),
        ("Hub", "Nobody"),
        (None, "Hub"),
    ],
    "csv_lines": [
        ("odd a.csv", "a", 1, "id,title,authors,venue,pub_year"),
        ("odd a.csv", "a", 2, "   "),
        ("odd a.csv", "a", 3, ',""'),
        ("odd a.csv", "a", 4, '007,"a, ""b"" \\", c ,,,,extra'),
        ("header-only.csv", "b", 1, "id,title,authors,venue,pub_year"),
        *(
            ("odd-gold.csv", "gold", n, line)
            for n, line in enumerate(["a,b", '"1,2', '"x,""y",007', "1,"], start=1)
        ),
    ],
    "dump_lines": [
        ("odd.nt", "a", 1, '<x:s> <x:p> "\\u00E9\\\\n" .'),
        ("odd.nt", "a", 2, '<x:s><x:p>"é\\\\n".# again'),
        ("Odd.nt", "a", 5, '<x:s> <x:p> "\\U000000E9\\\\n" .'),
        ("only-junk.nt", "b", 1, ""),
        ("only-junk.nt", "b", 2, '<x:s> <x:p> "open .'),
        ("odd.tsv", "gold", 1, '"A"\t B'),
        ("odd.tsv", "gold", 2, "\tB"),
    ],
}
