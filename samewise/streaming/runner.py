"""Helpers for starting streaming queries and backfilling them from files."""

import math
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from samewise.functions.rows import row_digest
from samewise.settings import overridden
from samewise.storage import checkpoint, scratch

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
STATE_ROWS_PER_PARTITION = 10_000_000


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None = None,
    partitions: int | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, resuming from the streaming checkpoint under ``output_dir``.

    With a trigger ``interval`` such as ``"5 minutes"`` the query keeps running. Without one it processes
    the available data and stops, which suits a scheduled job. State is stored in RocksDB unless the
    session configures another provider. The number of state partitions is fixed on the first run, from
    ``partitions`` or the session default. DataFrame checkpoints created by a batch are deleted when it ends.
    """
    spark = stream.sparkSession
    settings = {
        STATE_STORE_SETTING: spark.conf.get(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    }
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(spark):
            # Checkpoint so that stateful operators run exactly once, even if ``process_batch`` rereads the batch.
            process_batch(checkpoint(batch_df), batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(run_batch)
    # The query copies the session config at startup, so the overrides are only needed until then.
    with overridden(spark, settings):
        return (
            writer.option("checkpointLocation", f"{output_dir}/progress")
            .trigger(**trigger)
            .start()
        )


def estimate_state_partitions(table: DataFrame) -> int:
    """Estimate the number of partitions for a state store with as many rows as ``table``."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(table.count() / STATE_ROWS_PER_PARTITION))


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within and across micro-batches.

    Duplicates can arrive arbitrarily late, so there is no watermark. State holds a 16-byte digest per distinct row.
    """
    return (
        stream.withColumn("_digest", row_digest(stream.columns))
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


def replay(
    table: DataFrame, batch_filters: list[Column], staging_dir: str
) -> Iterator[DataFrame]:
    """Backfill a streaming job from a stored table.

    For each filter, append the matching rows to ``staging_dir`` and yield a file stream
    that reads from that directory.
    """
    for condition in batch_filters:
        table.where(condition).write.mode("append").parquet(staging_dir)
        yield table.sparkSession.readStream.schema(table.schema).parquet(staging_dir)


def build_batch_filters(table: DataFrame, num_batches: int) -> list[Column]:
    """Build filters that split a Parquet table into ``num_batches`` consecutive ranges of per-file row index."""
    row_index = F.col("_metadata.row_index")
    max_file_rows = (table.agg(F.max(row_index)).first()[0] or 0) + 1
    return [
        F.floor(row_index * num_batches / max_file_rows) == batch_index
        for batch_index in range(num_batches)
    ]
