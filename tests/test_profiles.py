import pytest
from pyspark.ml.feature import CountVectorizer, MinHashLSH
from pyspark.ml.linalg import SparseVector

from samewise.operators.profiles import (
    ProfileForm,
    attribute_names,
    record_profiles,
    record_tokens,
)
from samewise.operators.vocabulary import (
    Vocabulary,
    as_ml_vectors,
    hashed_vectors,
    union_corpus,
    vocabulary_budget,
)
from tests.helpers import row_multiset, table


@pytest.fixture
def records(spark):
    rows = [("x/1/", "Acme PX", "Smith,Jones")] * 2 + [
        ("2", "", None),
        ("3", None, None),
        (None, "lost", "id"),
    ]
    return table(spark, "key string, title string, `by.line` string", rows)


@pytest.mark.parametrize(
    "form, profiles",
    [
        (ProfileForm.LABELLED, ["title Acme PX by.line Smith Jones", "title", ""]),
        (ProfileForm.VALUES, ["Acme PX Smith Jones", "", ""]),
        (ProfileForm.ID_VALUES, ["1 Acme PX Smith Jones", "2 ", "3 "]),
        (
            ProfileForm.ID_LABELLED,
            ["1 title Acme PX by.line Smith Jones", "2 title", "3 "],
        ),
    ],
)
def test_profile_forms(records, form, profiles):
    assert row_multiset(record_profiles(records, form=form)) == row_multiset(
        zip(["x/1/", "2", "3"], profiles)
    )


@pytest.mark.parametrize("attributes", [0, 3, [], ["key"], ["missing"], "title"])
def test_invalid_attributes_are_rejected(records, attributes):
    with pytest.raises(ValueError):
        attribute_names(records, attributes)


@pytest.mark.parametrize(
    "n_tokens, factor, budget",
    [(9, 0.5, 3), (100, 0.9, 81), (5, 0.9, 5), (7, 1, 7), (9, 0.1, 0)],
)
def test_vocabulary_budget_applies_factor_twice_and_rounds_half_up(
    n_tokens, factor, budget
):
    assert vocabulary_budget(n_tokens, factor) == budget


def test_vocabulary_ranks_by_term_frequency_over_deduplicated_profiles(spark):
    left = record_tokens(
        table(spark, "id int, n string", [(1, "b b b"), (2, "a c")]), 1, ["n"]
    )
    right = record_tokens(
        table(spark, "id string, n string", [("2", "a c"), ("x", "c d")]), 1, ["n"]
    )
    vocabulary = Vocabulary.fit(union_corpus(left, right)).top(3)
    assert (vocabulary.n_tokens, vocabulary.size) == (4, 3)
    assert row_multiset(vocabulary.table.frame) == row_multiset(
        [("b", 0, 3, 1), ("c", 1, 2, 2), ("a", 2, 1, 1)]
    )
    assert row_multiset(vocabulary.count_vectors(left, ["id"])) == row_multiset(
        [(1, 0, "b", 3), (2, 1, "c", 1), (2, 2, "a", 1)]
    )
    assert {
        row.id: sorted(row.tokens) for row in vocabulary.restrict(right).collect()
    } == {"2": ["a", "c"], "x": ["c"]}


def test_count_vectors_match_mllib(spark, any_limits, data_dir):
    offers = spark.read.parquet(str(data_dir / "sf0.001" / "offers_a.parquet"))
    corpus = record_tokens(offers, None, ["the"]).drop("id").distinct()
    model = CountVectorizer(inputCol="tokens", outputCol="vector").fit(corpus)
    mllib_vocabulary = model.vocabulary
    expected = [
        (row.profile, mllib_vocabulary[index], int(count))
        for row in model.transform(corpus).collect()
        for index, count in zip(row.vector.indices, row.vector.values)
    ]
    assert row_multiset(
        Vocabulary.fit(corpus).count_vectors(corpus, ["profile"]).drop("feature")
    ) == row_multiset(expected)


def test_hashed_vectors_sum_counts_of_colliding_tokens(spark):
    tokens_df = table(
        spark,
        "id int, tokens array<string>",
        [(1, ["a", "b", "a"]), (2, ["a"]), (3, [])],
    )
    assert row_multiset(hashed_vectors(tokens_df, ["id"], width=1)) == row_multiset(
        [(1, "a", 2, 0, 3), (1, "b", 1, 0, 3), (2, "a", 1, 0, 1)]
    )


def test_vectors_are_compatible_with_mllib(spark):
    counts = table(
        spark, "id int, feature long, tf long", [(1, 7, 2), (1, 0, 1), (2, 7, 1)]
    )
    vectors = as_ml_vectors(counts, ["id"], width=9)
    assert dict(vectors.collect()) == {
        1: SparseVector(9, {0: 1, 7: 2}),
        2: SparseVector(9, {7: 1}),
    }
    assert (
        MinHashLSH(inputCol="features", outputCol="hashes")
        .fit(vectors)
        .transform(vectors)
        .count()
        == 2
    )
