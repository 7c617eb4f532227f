"""Helpers for combining the two sources (sides ``a`` and ``b``) and building literal DataFrames."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def single_row(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).drop("id")


def explode_literal_rows(rows: Iterable[dict], schema: str) -> Column:
    """Return a generator expression for a few literal rows, which are embedded in the query plan."""
    return F.inline(
        F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows. Unlike ``createDataFrame``, this does not start a Python worker."""
    return single_row(spark).select(explode_literal_rows(rows, schema))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_column: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding each one's key as a leading column named by ``label_column``."""
    return union_all(
        df.select(F.lit(key).alias(label_column), "*") for key, df in dfs.items()
    )


def union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two sources, labelling them ``a`` and ``b`` in a leading ``side`` column."""
    return union_with_label("side", {"a": left, "b": right})


def split_sides(frame: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame by ``side``. This is the inverse of ``union_sides``."""
    return frame.where("side = 'a'").drop("side"), frame.where("side = 'b'").drop(
        "side"
    )


def side_presence_aggregates() -> list[Column]:
    """Return the aggregates ``in_a`` and ``in_b``, which flag whether a group has rows from each ``side``."""
    return [F.expr(f"bool_or(side = '{side}') AS in_{side}") for side in "ab"]


def suffixed(frame: DataFrame, side: str) -> DataFrame:
    """Append ``_a`` or ``_b`` to every column name."""
    return frame.toDF(*(f"{name}_{side}" for name in frame.columns))
