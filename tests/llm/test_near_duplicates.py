import random
from itertools import combinations

import duckdb
import pytest

from samewise.llm import queries, queries_sql
from samewise.llm.minhash import MinHashSketcher
from samewise.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.helpers import row_multiset
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    meets_jaccard_threshold,
    prose,
    connected_components,
    words_of,
)

DOCS_AT_THRESHOLD = [(11, "a b c d e f g h"), (12, "a b c d e f g h i")]


def shingles(text: str | None) -> set[tuple]:
    words = words_of(text, lower=True)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets = [shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    ]
    roots = connected_components(range(len(rows)), edges)
    return [
        (rows[i][0], len(shingle_sets[i]), rows[root][0], rows[i][0] == rows[root][0])
        for i, root in roots.items()
    ]


def test_lsh_parameters_are_derived_from_threshold():
    assert (MinHashSketcher().band_rows, MinHashSketcher(threshold=0.5).band_rows) == (
        5,
        2,
    )
    assert (
        MinHashSketcher(threshold=1.0).max_disagreements
        == 0
        < MinHashSketcher().max_disagreements
        < 192 * 0.35
    )
    with pytest.raises(ValueError, match="too few"):
        MinHashSketcher(threshold=0.01)


def test_large_lsh_buckets_miss_no_matches_near_threshold(spark, any_limits):
    rng, texts = random.Random(0), []
    for seed in range(2):
        variants = [prose(seed, 110).split()]
        for _ in range(60):
            words = list(rng.choice(variants[:8]))
            for _ in range(rng.randint(1, 4)):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
            variants.append(words)
        texts += map(" ".join, variants)
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = brute_force_duplicate_groups(rows)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 100
    assert row_multiset(
        near_duplicate_groups(make_documents_df(spark, rows))
    ) == row_multiset(expected)


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_DOCUMENTS, (10, "ONE "), *DOCS_AT_THRESHOLD]]
)
def test_edge_cases_match_brute_force(spark, rows):
    assert row_multiset(
        near_duplicate_groups(make_documents_df(spark, rows))
    ) == row_multiset(brute_force_duplicate_groups(rows))


def test_keeps_one_full_row_per_duplicate_group(spark):
    expected = set(EDGE_CASE_DOCUMENTS) - {(None, prose(1, 70))}
    assert row_multiset(
        drop_near_duplicates(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    ) == row_multiset(make_documents_df(spark, expected))


def test_avoids_pairwise_comparison_for_near_duplicates_and_boilerplate(spark):
    base_text, boilerplate = (prose(seed, 44, line_words=44) for seed in (1, 2))
    unique_words_expr = (
        "array_join(transform(sequence(1, 12), n -> id || '-' || n), ' ')"
    )
    text_expr = f"if(id % 2 = 0, '{base_text} own' || id, '{boilerplate} ' || {unique_words_expr})"
    docs_df = spark.range(40_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    assert (
        near_duplicate_groups(docs_df)
        .where("component_id != if(doc_id % 2 = 0, 0, doc_id)")
        .count()
        == 0
    )


def test_query_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{data_dir}/sf0.01/documents.parquet'"
    )
    expected = connection.execute(queries_sql.NEAR_DUPLICATES_SQL).fetchall()
    assert row_multiset(
        queries.near_duplicates(spark, str(data_dir / "sf0.01"))
    ) == row_multiset(expected)
