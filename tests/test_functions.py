import pytest
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from samewise.functions import measures, rows, terms, text
from samewise.plans.record_linkage import english_stop_words
from tests.helpers import table

EXAMPLES = {
    text.tokenize: {
        "Müller's DSC-W55 a_b": ["m", "ller", "s", "dsc-w55", "a_b"],
        "…": [],
        None: None,
    },
    text.strip_blanks: {"\x00\t a  b\n": "a  b", "\u00a0a": "\u00a0a", "  ": ""},
    text.character_grams: {
        "Ab-C d!": ["abc", "bcd"],
        "a b": [],
        "aaaa": ["aaa", "aaa"],
        None: None,
    },
    text.price_cents: {
        "$1,299.00": 129_900,
        " $40 ": 4_000,
        "62.7": 6_270,
        "999999999999.99": 99_999_999_999_999,
        **dict.fromkeys(
            ["call", "12,00 €", "", "1.234", "1.", "-5", "5\n", "1234567890123", None]
        ),
    },
    terms.last_segment: {"pub/x/ Name#1 //": " Name#1 ", "plain": "plain", "///": ""},
    terms.local_name: {
        "http://x/AC/DC": "DC",
        "http://x/DC/": "DC",
        "http://x/a#b": "a#b",
        "x/\té\n": "é",
        "x/ ": "",
    },
    terms.predicate_name: {
        "http://x/p#label": "label",
        "http://x/a#b/c": "c",
        "http://x/p/name#/": "name",
        "#": "",
    },
    terms.clean_literal: {
        " 12:30\t": "1230",
        "a@b.org ^ , c": "a@b.org ^ , c",
        ": a :": " a ",
        "": "",
    },
    terms.name_pieces: {
        "a__b_": ["a", "", "b"],
        "_A": ["", "A"],
        "_": [],
        "": [],
        "a_a": ["a", "a"],
    },
    terms.object_tokens: {
        "Category:Big_cities": ["Big_cities"],
        "New  York\tCity": ["New", "York\tCity"],
        "a:": [],
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_function_returns_expected_values(spark, function):
    df = table(spark, "value string", [(value,) for value in EXAMPLES[function]])
    assert dict(df.select("value", function("value")).collect()) == EXAMPLES[function]


def test_content_tokens_match_mllib(spark, data_dir):
    titles = (
        spark.read.parquet(str(data_dir / "sf0.01" / "papers_b.parquet"))
        .select("title")
        .dropna()
    )
    tokenizer = RegexTokenizer(
        inputCol="title", outputCol="words", pattern=text.TOKEN_PATTERN, gaps=False
    )
    expected = StopWordsRemover(inputCol="words", outputCol="expected").transform(
        tokenizer.transform(titles)
    )
    assert expected.where(
        F.col("expected") != text.content_tokens("title", english_stop_words())
    ).isEmpty()


def test_empty_stop_word_list_keeps_all_tokens(spark):
    df = table(spark, "value string", [("the end",)])
    assert df.select(text.content_tokens("value", [])).first()[0] == ["the", "end"]


def test_remove_stop_words_handles_special_characters(spark):
    stop_words = ["don't", "a\\", '"', "${spark.master}", "é😀", "", "a\n", "of"]
    content_words = ["dont", "a", "Of", spark.sparkContext.master]
    df = table(spark, "token array<string>", [(stop_words + content_words,)])
    assert (
        df.select(text.remove_stop_words("token", stop_words)).first()[0]
        == content_words
    )


def test_jaccard_and_containment(spark):
    cases = [(["a", "b"], ["b", "c", "d"]), ([], []), (["a"], []), (None, ["a"])]
    pairs = table(spark, "x array<string>, y array<string>", cases)
    scores = pairs.select(
        measures.jaccard("x", "y"), measures.containment("x", "y")
    ).collect()
    assert [tuple(row) for row in scores] == [
        (0.25, 0.5),
        (0.0, None),
        (0.0, None),
        (None, None),
    ]


def test_multiset_jaccard_counts_duplicates(spark):
    multisets = [(dict(l=1, b=2, f=1), dict(l=1, b=2, m=1)), (dict(a=3), dict(a=1))]
    pairs = table(spark, "x map<string, int>, y map<string, int>", multisets)
    similarity = measures.multiset_jaccard("x", "y")
    assert [row[0] for row in pairs.select(similarity).collect()] == [0.6, 1 / 3]


def test_row_digest_distinguishes_nulls_positions_and_microseconds(spark):
    values = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ("a,", ""),
        ("a", ","),
    ]
    assert (
        table(spark, "x string, y string", values)
        .select(rows.row_digest(["x", "y"]))
        .distinct()
        .count()
        == 6
    )
    timestamps = spark.range(2).selectExpr("timestamp_micros(id) AS time")
    assert timestamps.select(rows.row_digest(["time"])).distinct().count() == 2
