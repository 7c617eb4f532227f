"""Tests for URL filtering. All hosts and pages here are synthetic test data."""

import random
import re

import pytest
from pyspark.sql import functions as F

from samewise.llm import queries
from samewise.llm.components import star_components
from samewise.llm.url_filter import classify_pages
from samewise.llm.urls import extract_declared_aliases
from tests.helpers import row_multiset, table
from tests.llm.helpers import read_input_rows, connected_components

PAGES_SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "rule string, verdict string"


def make_canonical_link(url: str) -> str:
    return f'<link rel="canonical" href="{url}">'


def expected_url_verdict(page_id: int | None, url: str | None) -> tuple:
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        rule
        for rule in queries.URL_RULES
        if f".{host}".endswith("." + rule.partition("/")[0])
        and path.startswith(rule[rule.index("/") :])
    ]
    rule = max(matching_rules, key=len, default=None)
    return page_id, host, path, rule, queries.URL_RULES.get(rule, "allow")


def test_connected_components_match_sequential_reference(spark, any_limits):
    rng = random.Random(0)
    chain = rng.sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((299, leaf) for leaf in range(200, 230)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    edges += [(rng.randrange(60), rng.randrange(60)) for _ in range(40)]
    roots_df = star_components(
        table(spark, "u long, v long", [*edges, (None, 3), (None, None)])
    ).frame
    assert row_multiset(roots_df) == row_multiset(
        pair
        for pair in connected_components(range(300), edges).items()
        if pair[0] != pair[1]
    )


def test_connected_components_converge_on_long_chain(spark):
    edges_df = spark.range(5_000).selectExpr(
        "id * 7919 % 5003", "(id + 1) * 7919 % 5003"
    )
    assert row_multiset(
        star_components(edges_df).frame.groupBy("root").count()
    ) == row_multiset([(0, 5_000)])


def test_extracts_and_resolves_declared_aliases(spark):
    cases = {
        "<LINK href='//b.test/x?a=1&amp;b=2' REL='Canonical' />": [
            "https://b.test/x?a=1&b=2"
        ],
        "<link rel=canonical href=/top>": ["https://a.test/top"],
        make_canonical_link("../../../up/./here?q=../x"): [
            "https://a.test/up/here?q=../x"
        ],
        make_canonical_link("?page=1"): ["https://a.test/dir/sub/page?page=1"],
        """<meta http-equiv="Refresh" content="0; URL='next'">""": [
            "https://a.test/dir/sub/next"
        ],
        '<meta http-equiv="refresh" content="30"><link rel="stylesheet" href="s.css">'
        + make_canonical_link(""): [],
        f"<!-- {make_canonical_link('/no')} --><script>'{make_canonical_link('/no')}'</script>": [],
        make_canonical_link("http://c.test"): ["http://c.test"],
    }
    pages_df = table(spark, "html string", [(html,) for html in cases])
    aliases_col = extract_declared_aliases(
        F.lit("https://a.test/dir/sub/page?x"), F.col("html")
    )
    assert dict(pages_df.select("html", aliases_col).collect()) == cases


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, any_limits):
    cases = [
        ("http://bad.test/casino", None, "block", None),
        (
            "http://mirror.test/a",
            make_canonical_link("https://www.bad.test/casino/"),
            "block",
            "http://bad.test/casino",
        ),
        (
            "https://m.mirror.test/a/?utm_source=x#top",
            "",
            "block",
            "http://bad.test/casino",
        ),
        ("http://short.test/1", "", "block", "http://bad.test/casino"),
        (
            "http://good.test/review",
            make_canonical_link("http://bad.test/casino"),
            "allow",
            None,
        ),
        ("http://bad.test/help/faq", "", "allow", None),
        (
            "http://door.test/",
            '<meta http-equiv=refresh content="0;//bad.test/new">',
            "block",
            "http://bad.test/new",
        ),
        (
            "http://mirror.test/a?page=2",
            make_canonical_link("http://mirror.test/b"),
            "allow",
            None,
        ),
        ("http://tie.test/", "", "allow", None),
        (None, make_canonical_link("http://bad.test/casino"), "allow", None),
    ]
    rules = [
        ("BAD.test/", "block"),
        ("bad.test/help/", "allow"),
        ("good.test", "allow"),
    ]
    rules += [
        ("tie.test/", "block"),
        ("tie.test/", "allow"),
        (None, "block"),
        ("test", None),
    ]
    redirect_chain = ["http://short.test/1", "http://hop.test/", "http://short.test/1"]
    redirect_chain += [None, "http://hop.test", "http://mirror.test/a"]
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(i, url, html) for i, (url, html, _, _) in enumerate(cases)],
    )
    classified_df = classify_pages(
        pages_df,
        table(spark, RULES_SCHEMA, rules),
        table(spark, "a string, b string", zip(redirect_chain, redirect_chain[1:])),
    )
    assert row_multiset(classified_df.drop("host", "path", "rule")) == row_multiset(
        (i, *case[2:]) for i, case in enumerate(cases)
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_parses_and_classifies_edge_case_urls(spark, copies):
    urls = [
        None,
        "",
        "example.net/",
        "://",
        "x://NET/",
        "http://a.net",
        "http://b.net?/",
        "http://internet/",
    ]
    urls += [
        "http://É.Example.NET/en/#x",
        "http://c.example.net/EN/",
        "http://d.net:8080/",
        "http://e.org/fr/\n?",
    ]
    urls += ["a://b://c.net/", "http://" + "a." * 20_000 + "net/" + "b/" * 20_000]
    rows = [(i or None, url) for i, url in enumerate(urls)] * copies
    pages_df = table(spark, PAGES_SCHEMA, [(*row, "<link " * 20_000) for row in rows])
    pages_df = pages_df.withColumns(
        dict.fromkeys(("host", "rule", "verdict", "targets"), F.lit(0))
    )
    classified_df = classify_pages(
        pages_df, table(spark, RULES_SCHEMA, queries.URL_RULES.items())
    )
    assert row_multiset(classified_df.drop("blocked_alias")) == row_multiset(
        expected_url_verdict(*row) for row in rows
    )


def test_query_applies_longest_matching_rule(spark, data_dir):
    classified_df = queries.url_verdicts(spark, str(data_dir / "sf0.01")).drop(
        "blocked_alias"
    )
    assert row_multiset(classified_df) == row_multiset(
        expected_url_verdict(*row)
        for row in read_input_rows(data_dir / "sf0.01", "pages", "page_id", "url")
    )
