"""Approximate search using MinHash locality-sensitive hashing (Indyk and Motwani, 1998)."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samewise.functions.minhash import DEFAULT_SEED, minhash_signature
from samewise.operators.similarity.bounds import bitmap_of_array
from samewise.operators.similarity.keys import (
    SET_METADATA_EXPRS,
    KEY_COLUMNS,
    WHOLE_SET_KEY_EXPRS,
    BucketKeys,
)
from samewise.operators.similarity.token_sets import TokenSets
from samewise.storage import SizedTable, checkpoint

# Maximum signature length when the bands are tuned automatically.
SIGNATURE_HASHES = 256

# Hot bucket detection samples one in this many sets. This affects only load balancing, not results.
HOT_BUCKET_SAMPLE = 32


@dataclass(frozen=True)
class MinHash:
    """Approximate search method that compares sets whose signatures collide in at least one hash table.

    It needs no token statistics and can miss matches, but never identical sets. More ``tables``
    improve recall; more ``hashes_per_table`` reduce false positives. ``unsigned`` tokens, such as
    attribute names present in every record, count towards the distance but are excluded from the
    signature, where they would cause unrelated records to collide.

    If ``tables`` is unset, the search uses the widest bands that reach ``target_recall`` at the
    distance threshold; recall is higher for closer pairs. Excluding tokens understates the similarity
    of short sets, so they also get narrower bands, and the shortest fall back to exact search.
    ``tuned_for`` is the threshold the bands were tuned for; explicitly configured bands are used as is.
    """

    tables: int | None = None
    hashes_per_table: int = 1
    seed: int = DEFAULT_SEED
    unsigned: tuple[str, ...] | None = None
    target_recall: float = 0.9
    tuned_for: float | None = None

    def __post_init__(self) -> None:
        if (self.tables is not None and self.tables < 1) or self.hashes_per_table < 1:
            raise ValueError("MinHash needs at least one table and one hash per table")
        if not 0 < self.target_recall < 1:
            raise ValueError(
                f"the target recall must lie between 0 and 1, not {self.target_recall}"
            )

    def tuned(self, max_distance: float) -> "MinHash":
        """Return a copy with bands tuned for ``max_distance``, or ``self`` if they are already set."""
        if self.tables:
            return self
        for width in range(SIGNATURE_HASHES, 0, -1):
            for n_tables in range(1, SIGNATURE_HASHES // width + 1):
                candidate = replace(
                    self,
                    tables=n_tables,
                    hashes_per_table=width,
                    tuned_for=max_distance,
                )
                if candidate.recall(max_distance) >= self.target_recall:
                    return candidate
        raise ValueError(
            f"{SIGNATURE_HASHES} hashes cannot reach the target recall at distance {max_distance}"
        )

    def recall(self, distance: float) -> float:
        """Return the probability of finding a pair whose signature tokens are ``distance`` apart."""
        return 1 - (1 - (1 - distance) ** self.hashes_per_table) ** self.tables

    def with_buckets(self, profiles: DataFrame) -> DataFrame:
        """Add ``buckets``, at least one per hash table, computed from ``tokens``. The bands must already be set."""
        width = self.hashes_per_table
        sig_tokens = (
            F.array_except("tokens", F.lit(list(self.unsigned)))
            if self.unsigned
            else F.col("tokens")
        )
        bands = (
            f"xxhash64({table}, slice(signature, {table * width + 1}, {width}))"
            for table in range(self.tables)
        )
        with_signature = profiles.withColumn(
            "signature", minhash_signature(sig_tokens, self.tables * width, self.seed)
        )
        buckets = F.expr(f"array({', '.join(bands)})")
        if self.unsigned and self.tuned_for:
            buckets = F.concat(buckets, *self._short_set_buckets(sig_tokens))
        return with_signature.select(*profiles.columns, buckets.alias("buckets"))

    def keys(self, sets: TokenSets, max_distance: float) -> BucketKeys:
        if sets.weighted:
            raise ValueError("MinHash search does not support weighted tokens")
        if not self.tables:
            return self.tuned(max_distance).keys(sets, max_distance)
        bucketed = checkpoint(
            self.with_buckets(sets.sets.frame)
            .selectExpr("*", "transform(tokens, text -> xxhash64(text)) AS hashes")
            .selectExpr(*SET_METADATA_EXPRS, "buckets", *bitmap_of_array("hashes"))
        )
        exploded = bucketed.selectExpr(
            "*", "explode(buckets) AS bucket", *WHOLE_SET_KEY_EXPRS
        )
        sample_flag = f"pmod(xxhash64(set_no), {HOT_BUCKET_SAMPLE}) = 0 AS crowded"
        keys_df = exploded.selectExpr("in_a", "in_b", sample_flag, *KEY_COLUMNS)
        n_rows = sets.sets.rows * self.tables
        table = SizedTable(keys_df, n_rows, bytes=n_rows * 8 * len(keys_df.columns))
        return BucketKeys(table, sets.sets.rows, crowded_weight=HOT_BUCKET_SAMPLE)

    def _short_set_buckets(self, sig_tokens: Column) -> Iterator[Column]:
        """Yield fallback buckets: narrower bands, single tokens, then a catch-all if no signature overlap is needed.

        A set's signature tokens are within ``tuned_for * size(tokens) / size(sig_tokens)`` of those of any match.
        Each set adds levels until one covers that bound, so a pair shares the last level of the lower-bound set.
        """

        def fallback(radius: float, buckets: Column) -> Column:
            return F.when(
                self.tuned_for * F.size("tokens") >= radius * F.size(sig_tokens),
                buckets,
            ).otherwise(F.array())

        radius = self._reach(self.hashes_per_table)
        for width in range(self.hashes_per_table - 1, 1, -1):
            band = f"xxhash64(n, slice(signature, n * {width} + 1, {width}))"
            yield fallback(
                radius,
                F.expr(f"transform(sequence(0, {self.tables - 1}), n -> {band})"),
            )
            radius = self._reach(width)
        yield fallback(radius, F.transform(sig_tokens, lambda token: F.xxhash64(token)))
        yield fallback(1.0, F.expr("array(0L)"))

    def _reach(self, width: int) -> float:
        """Return the maximum signature token distance at which bands of this width achieve ``target_recall``."""
        return 1 - (1 - (1 - self.target_recall) ** (1 / self.tables)) ** (1 / width)
