import pytest
from pyspark.sql import functions as F

from samewise.operators.ranking import with_global_row_number, top_k_per_group
from samewise.operators.skew import HotKeys, lookup_join, skew_join, tiled_join
from samewise.storage import checkpoint_sized
from tests.helpers import row_multiset, table


@pytest.fixture
def left(spark):
    return table(
        spark,
        "key string, x int",
        [("hot", n) for n in range(30)] + [("cold", 1), ("lone", 2), (None, 3)] * 2,
    )


@pytest.fixture
def right(spark):
    return table(
        spark,
        "key string, y int",
        [("hot", n) for n in range(10)] + [("cold", 7), ("other", 8), (None, 9)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_joins_match_standard_join(tiny_limits, left, right, how):
    expected = row_multiset(left.join(right, ["key"], how))
    assert row_multiset(skew_join(left, right, ["key"], how)) == expected
    assert (
        row_multiset(
            HotKeys.between(left, right, ["key"]).join(left, right, ["key"], how)
        )
        == expected
    )


def test_tiled_join_emits_each_pair_once(tiny_limits, left, right):
    assert row_multiset(tiled_join(left, right, ["key"])) == row_multiset(
        left.join(right, ["key"])
    )


def test_hot_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = spark.range(600_000).selectExpr("id AS key")
    joined_df = HotKeys.find(skewed_df, ["key"]).join(
        skewed_df, lookup_df, ["key"], hint="merge"
    )
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("key") == 0), F.max("payload"))
        .collect()
    )
    assert sum(row[1] for row in partition_stats) == 200_000
    assert max(row[1] for row in partition_stats) < 70_000


def test_lookup_join_broadcasts_only_within_size_limit(
    spark, left, right, capsys, request
):
    def has_broadcast_hint() -> bool:
        lookup_join(left, checkpoint_sized(right), ["key"]).explain(extended=True)
        joins_on_key = (
            line
            for line in capsys.readouterr().out.splitlines()
            if "Join Inner" in line and "(key#" in line
        )
        return any("strategy=broadcast" in line for line in joins_on_key)

    assert has_broadcast_hint()
    request.getfixturevalue("tiny_limits")
    assert not has_broadcast_hint()


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(400_000).selectExpr("id", "md5(string(id)) AS payload")
    numbered_df = with_global_row_number(df, [F.desc("id")], "position")
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert numbered_df.where("position + id != 399999").isEmpty()
    assert with_global_row_number(
        df.where("id < 0"), [F.desc("id")], "position"
    ).isEmpty()


def test_top_k_applies_partial_group_limit_before_shuffle(left, capsys):
    top_k_df = top_k_per_group(left.repartition(3), ["key"], [F.desc("x")], 2)
    assert row_multiset(top_k_df.where("key = 'hot'")) == row_multiset(
        [("hot", 29, 1), ("hot", 28, 2)]
    )
    top_k_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out
