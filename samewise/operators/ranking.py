"""Ranking operators that avoid shuffling a large group into a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samewise.storage import checkpoint


def with_global_row_number(
    df: DataFrame, order: list[Column], output_column: str
) -> DataFrame:
    """Add a zero-based global row number, following the total ordering ``order``.

    Rows are range-partitioned, then sorted and numbered within each partition. Only one summary
    row per partition is collected to the driver.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
    )
    starts = accumulate((n_rows for _, n_rows, _ in partition_stats), initial=0)
    offsets = {
        partition_id: start - min_id
        for (partition_id, _, min_id), start in zip(partition_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    row_number = f"_serial + array({offsets_sql})[_range]"
    return sorted_df.selectExpr(
        "* EXCEPT (_range, _serial)", f"{row_number} AS {output_column}"
    )


def top_k_per_group(
    df: DataFrame, group_keys: list[str], order: list[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a one-based row number in ``place``.

    For ``k`` up to 1,000, Spark limits each group to ``k`` rows per task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return df.withColumn("place", row_number).where(f"place <= {k}")
