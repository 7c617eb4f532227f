"""Equi-joins that handle data skew by salting hot keys.

The rows of a hot key are split across salt buckets (the ``lane`` columns), and the other side's rows
for that key are replicated to every bucket. A key that is hot on both sides is salted on both.
No row is dropped and each matching pair of rows is still joined exactly once.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.functions.rows import quoted_col
from samewise.settings import HOT_KEY_ROWS
from samewise.storage import SizedTable, checkpoint_sized

# A key is salted only if it has more than 1 / MAX_HOT_KEYS of all hot-key rows. This caps the
# number of salted keys at MAX_HOT_KEYS, which limits their broadcast table to a few megabytes.
MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class HotKeys:
    """Skewed join keys that need more than one task. ``HotKeys()`` means there are none."""

    lanes: DataFrame | None = None

    @classmethod
    def find(
        cls,
        df: DataFrame,
        on: list[str],
        left_rows: str = "count(*)",
        right_rows: str = "1",
    ) -> "HotKeys":
        """Find hot keys by grouping ``df`` by ``on``. The two SQL aggregates give a key's row count per side."""
        threshold = HOT_KEY_ROWS.get(df.sparkSession)
        max_buckets = 4 * _shuffle_partitions(df)
        hot_keys = checkpoint_sized(
            df.groupBy(F.xxhash64(*on).alias("_key"))
            .agg(
                F.expr(f"greatest({left_rows}, 1) AS n_left"),
                F.expr(f"greatest({right_rows}, 1) AS n_right"),
            )
            .where(f"greatest(n_left, n_right) > {threshold}"),
            total="sum(n_left + n_right)",
        )
        if not hot_keys.rows:
            return cls()
        keys_to_salt = hot_keys.frame.where(
            f"n_left + n_right > {hot_keys.measures['total'] // MAX_HOT_KEYS}"
        )
        return cls(
            keys_to_salt.selectExpr(
                "_key",
                f"int(least(ceil(n_left / {threshold}), {max_buckets})) AS _left_lanes",
                f"int(least(ceil(n_right / {threshold}), {max_buckets})) AS _right_lanes",
            )
        )

    @classmethod
    def between(
        cls, left: DataFrame, right: DataFrame, on: list[str], weight: int = 1
    ) -> "HotKeys":
        """Find keys that are hot on either side of a many-to-many join. Each row counts as ``weight`` rows."""
        tagged_keys = left.selectExpr(*on, "true AS is_left").union(
            right.selectExpr(*on, "false")
        )
        return cls.find(
            tagged_keys,
            on,
            f"{weight} * count_if(is_left)",
            f"{weight} * count_if(NOT is_left)",
        )

    @classmethod
    def at_either_end(
        cls, pairs: DataFrame, first_col: str, second_col: str
    ) -> "HotKeys":
        """Find hot keys across two columns of ``pairs``, for joins on either column."""
        return cls.find(
            pairs.selectExpr(f"explode(array({first_col}, {second_col})) AS member"),
            ["member"],
        )

    def __bool__(self) -> bool:
        return self.lanes is not None

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        on: list[str],
        how: str = "inner",
        hint: str | None = None,
    ) -> DataFrame:
        """Salt any hot keys and run an inner, left, left_semi or left_anti join with an optional strategy ``hint``."""
        salt_cols = []
        if self:
            # Left rows can only be replicated safely in an inner join.
            bucket_counts = (
                self.lanes
                if how == "inner"
                else self.lanes.withColumn("_right_lanes", F.lit(1))
            )
            salt_cols = ["_left_lane", "_right_lane"]
            left = _salt_and_replicate(
                left, on, bucket_counts, own="_left", other="_right"
            )
            right = _salt_and_replicate(
                right, on, bucket_counts, own="_right", other="_left"
            )
        return left.join(right.hint(hint) if hint else right, on + salt_cols, how).drop(
            *salt_cols
        )

    def attach(self, df: DataFrame, table: SizedTable, on: list[str]) -> DataFrame:
        """Inner join ``df`` to ``table``, broadcasting the table if it is small and there are no hot keys."""
        return self.join(
            df,
            table.frame,
            on,
            hint="broadcast" if table.fits_broadcast and not self else "merge",
        )


def skew_join(
    df: DataFrame, other: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a table with few rows per key.

    ``df`` is read twice, so it should be a scan or a checkpoint.
    """
    return HotKeys.find(df, on).join(df, other, on, how)


def tiled_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Inner join two materialized tables, salting hot keys on either side."""
    return HotKeys.between(left, right, on).join(left, right, on)


def lookup_join(
    df: DataFrame, table: SizedTable, on: list[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the measured size of ``table`` allows, otherwise a shuffle join with hot keys salted."""
    if table.fits_broadcast:
        return df.join(F.broadcast(table.frame), on, how)
    return (
        tiled_join(df, table.frame, on)
        if how == "inner"
        else skew_join(df, table.frame, on, how)
    )


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a file scan that would use at most half the cores, ahead of expensive per-row work."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if 2 * scan.rdd.getNumPartitions() <= cores else scan


def repartition_for_fan_out(df: DataFrame) -> DataFrame:
    """Repartition before a fan-out join. Based on input size alone, Spark would use too few tasks."""
    return df.repartition(_shuffle_partitions(df))


def _salt_and_replicate(
    df: DataFrame, on: list[str], bucket_counts: DataFrame, own: str, other: str
) -> DataFrame:
    """Assign each row a salt bucket on its own side and replicate it to every bucket of the other side.

    The salt is a hash of the row (excluding map columns) and its input partition id. This spreads even
    identical rows, and is deterministic across task retries because it does not depend on row order.
    """
    hashable_cols = (
        quoted_col(name) for name, dtype in df.dtypes if "map<" not in dtype
    )
    salt = F.pmod(
        F.xxhash64(*hashable_cols, F.spark_partition_id()), F.col(f"{own}_lanes")
    )
    return (
        df.withColumn("_key", F.xxhash64(*on))
        .join(F.broadcast(bucket_counts), "_key", "left")
        .withColumn(f"{own}_lane", F.when(F.col(f"{own}_lanes") > 1, salt).otherwise(0))
        .selectExpr(
            "*",
            f"explode(sequence(0L, coalesce({other}_lanes, 1) - 1L)) AS {other}_lane",
        )
        .drop("_key", "_left_lanes", "_right_lanes")
    )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
