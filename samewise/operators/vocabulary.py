"""Shared vocabularies and sparse term-count vectors, stored as tables so that they scale to any size."""

import math
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from samewise.functions.measures import count_occurrences
from samewise.operators.ranking import with_global_row_number
from samewise.operators.skew import lookup_join
from samewise.storage import SizedTable, checkpoint_sized

# The default number of features for entity names.
FEATURE_WIDTH = 3_357_323


def union_corpus(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union and deduplicate two profile tables. A profile with the same id and text in both counts once."""
    string_id = F.col("id").cast("string")
    return (
        left.withColumn("id", string_id)
        .unionByName(right.withColumn("id", string_id))
        .distinct()
    )


def vocabulary_budget(n_tokens: int, factor: float) -> int:
    """Return how many of ``n_tokens`` to keep. The factor is applied twice, rounding half up each time."""
    return math.floor(factor * math.floor(factor * n_tokens + 0.5) + 0.5)


@dataclass(frozen=True)
class Vocabulary:
    """The ``size`` most frequent of a corpus's ``n_tokens`` distinct tokens.

    The table has ``token``, its rank ``feature``, ``term_count`` and ``doc_count``.
    """

    table: SizedTable
    n_tokens: int
    size: int

    @classmethod
    def fit(cls, corpus: DataFrame) -> "Vocabulary":
        """Rank the tokens in the ``tokens`` column by descending frequency, breaking ties by code point."""
        counts = (
            corpus.selectExpr("sort_array(tokens) AS sorted")
            .selectExpr("sorted", "posexplode(sorted) AS (position, token)")
            .groupBy("token")
            .agg(
                F.expr("count(*) AS term_count"),
                F.expr(
                    "count_if(NOT token <=> get(sorted, position - 1)) AS doc_count"
                ),
            )
        )
        ranked = with_global_row_number(
            counts, [F.desc("term_count"), F.asc("token")], "feature"
        )
        table = checkpoint_sized(
            ranked.select("token", "feature", "term_count", "doc_count")
        )
        return cls(table, table.rows, table.rows)

    def top(self, size: int) -> "Vocabulary":
        """Keep at most ``size`` tokens."""
        return Vocabulary(
            self.table.where(f"feature < {size}"), self.n_tokens, min(size, self.size)
        )

    def pruned(self, factor: float) -> "Vocabulary":
        """Keep as many tokens as ``vocabulary_budget`` allows."""
        return self.top(vocabulary_budget(self.n_tokens, factor))

    def count_vectors(self, profiles: DataFrame, keys: list[str]) -> DataFrame:
        """Return ``keys``, ``feature``, ``token`` and term frequency ``tf``, dropping out-of-vocabulary tokens."""
        tokens = profiles.selectExpr(*keys, "explode(tokens) AS token")
        known_tokens = lookup_join(
            tokens, self.table.select("token", "feature"), ["token"]
        )
        return known_tokens.groupBy(*keys, "feature", "token").agg(
            F.expr("count(*) AS tf")
        )

    def restrict(self, profiles: DataFrame) -> DataFrame:
        """Return each profile's ``id`` and in-vocabulary ``tokens``, dropping profiles that have none."""
        tokens = profiles.selectExpr(
            "id", "tokens", "md5(profile) AS version"
        ).selectExpr("id", "version", "explode(tokens) AS token")
        known_tokens = lookup_join(
            tokens, self.table.select("token"), ["token"], "left_semi"
        )
        return (
            known_tokens.groupBy("id", "version")
            .agg(F.expr("collect_set(token) AS tokens"))
            .drop("version")
        )


def hashed_feature(token: Column | str, width: int = FEATURE_WIDTH) -> Column:
    """Hash a token to a feature index from 0 to ``width - 1``, based only on its text."""
    if width < 1:
        raise ValueError(f"the feature width must be positive, not {width}")
    return F.pmod(F.xxhash64(token), F.lit(width))


def hashed_vectors(
    profiles: DataFrame, keys: list[str], width: int = FEATURE_WIDTH
) -> DataFrame:
    """Return ``keys``, ``token``, ``token_count``, the hashed ``feature`` and that feature's count ``tf``."""
    return (
        profiles.withColumn(
            "features",
            F.transform("tokens", lambda token: hashed_feature(token, width)),
        )
        .withColumn("token", F.explode(F.array_distinct("tokens")))
        .withColumn("feature", hashed_feature("token", width))
        .withColumn(
            "token_count", count_occurrences("tokens", F.col("token")).cast("long")
        )
        .withColumn("tf", count_occurrences("features", F.col("feature")).cast("long"))
        .select(*keys, "token", "token_count", "feature", "tf")
    )


def as_ml_vectors(counts: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Aggregate rows of ``keys``, ``feature`` and ``tf`` into one sparse MLlib vector ``features`` per key."""
    entries = counts.groupBy(*keys).agg(
        F.expr("sort_array(collect_set(struct(feature, tf))) AS entries")
    )
    vector_sql = f"named_struct('type', 0, 'size', {width}, 'indices', entries.feature, 'values', entries.tf)"
    row_json = F.expr(f"to_json(named_struct('features', {vector_sql}))")
    return entries.select(
        *keys,
        F.from_json(row_json, StructType().add("features", VectorUDT())).features.alias(
            "features"
        ),
    )
