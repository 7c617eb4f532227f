"""Test the shuffle volume of the similarity join when its tables exceed the broadcast threshold."""

import random
from string import ascii_lowercase

from samewise.operators.similarity import TokenSets, scan_join, similarity_join
from samewise.operators.similarity.index import SimilarityIndex
from samewise.operators.similarity.rare_tokens import PrefixFilter, TokenOrder
from samewise.settings import BROADCAST_BYTES, overridden
from tests.helpers import all_pairs_join, row_multiset, measure_shuffle_writes, table

PROFILES_SCHEMA = "id int, tokens array<string>"
SMALL_BROADCAST_CONF = {
    BROADCAST_BYTES.key: "400",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(count)]


LEFT = [
    (n, [*make_random_words(n, 8), "everywhere", "left", f"group{n % 5}"])
    for n in range(60)
]
RIGHT = [
    (n, [*make_random_words(n, 3 + n % 8), "everywhere", "right", f"group{n % 5}"])
    for n in range(60)
]


def test_vocabulary_above_broadcast_threshold_is_ranked_without_shuffling_tokens(spark):
    with overridden(spark, SMALL_BROADCAST_CONF):
        token_sets = TokenSets.of(
            table(spark, PROFILES_SCHEMA, LEFT), table(spark, PROFILES_SCHEMA, RIGHT)
        )
        prefix_filter = PrefixFilter(TokenOrder.fit(token_sets))
        assert (
            measure_shuffle_writes(spark, lambda: prefix_filter.keys(token_sets, 0.45))[
                "rows"
            ]
            == 0
        )


def test_joins_find_all_pairs_when_vocabulary_exceeds_broadcast_threshold(
    spark, tmp_path
):
    left = table(spark, PROFILES_SCHEMA, LEFT)
    right = table(spark, PROFILES_SCHEMA, RIGHT)
    expected = row_multiset(all_pairs_join(LEFT, RIGHT, 0.45))
    index_path = str(tmp_path / "index")
    with overridden(spark, SMALL_BROADCAST_CONF):
        assert row_multiset(similarity_join(left, right, 0.45)) == expected
        assert row_multiset(scan_join(left, right, 0.45)) == expected
        SimilarityIndex.build(left, 0.45).save(index_path, {})
    assert (
        row_multiset(
            SimilarityIndex.load(spark, index_path, 0.45, {}).probe(right).id_pairs()
        )
        == expected
    )


def test_token_set_shuffle_bytes_stay_close_to_raw_text_size(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            [
                "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 14)))
                for _ in range(50)
            ],
        )
        for n in range(400)
    ]
    profiles = table(spark, PROFILES_SCHEMA, rows)
    text_bytes = sum(len(token) for _, tokens in rows for token in tokens)
    assert (
        0
        < measure_shuffle_writes(spark, lambda: TokenSets.of_one(profiles))["bytes"]
        < 1.5 * text_bytes
    )


def test_token_sets_preserve_special_characters(spark):
    tokens = ["", " ", '","', "[]", "\\", "\0\n", "null", "1.0", "é", "\U0001f600"]
    token_sets = TokenSets.of_one(
        table(spark, PROFILES_SCHEMA, [(1, tokens), (2, []), (3, None)])
    )
    assert [row.tokens for row in token_sets.sets.frame.collect()] == [sorted(tokens)]
