"""Persist intermediate results to shared storage so that they survive executor loss."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from samewise.settings import BROADCAST_BYTES, overridden
from samewise.sources.filesystem import HadoopFileSystem, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A checkpointed aggregate gets one partition per core, subject to these partition size bounds.
MIN_PARTITION_BYTES = 1024 * 1024
MAX_PARTITION_BYTES = 16 * 1024 * 1024

_SCRATCH_PATHS: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="samewise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared directory."""
    path = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    if (scratch_paths := _SCRATCH_PATHS.get()) is not None:
        scratch_paths.append(path)
    return path


def checkpoint(frame: DataFrame, lasting: bool = False) -> DataFrame:
    """Materialize ``frame`` in the shared directory and truncate its lineage.

    Set ``lasting`` to keep the checkpoint after the enclosing ``scratch`` block exits.
    """
    get_shared_dir(frame.sparkSession)
    checkpointed = frame.checkpoint()
    if not lasting and (scratch_paths := _SCRATCH_PATHS.get()) is not None:
        scratch_paths.append(
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
    return checkpointed


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the checkpoints and scratch paths created in this block on exit. They must not be read afterwards."""
    scratch_paths = []
    token = _SCRATCH_PATHS.set(scratch_paths)
    try:
        yield
    finally:
        _SCRATCH_PATHS.reset(token)
        fs = HadoopFileSystem(spark)
        for path in scratch_paths:
            fs.discard(path)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes each step's shuffle files once its result is materialized.

    A multi-step job then only needs enough local disk for its largest shuffle.
    """
    return overridden(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def write_table(frame: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``frame`` as a Parquet table and read it back. ``path`` must not already exist."""
    frame.write.options(**options).parquet(path)
    return read_table(frame.sparkSession, [path], frame.schema)


def checkpoint_to_parquet(
    frame: DataFrame, prefix: str, dictionary: bool = True
) -> DataFrame:
    """Checkpoint ``frame`` as Parquet so that readers of a wide table benefit from column pruning.

    Disable ``dictionary`` encoding to speed up writes of high-cardinality values such as hashes.
    """
    options = {} if dictionary else {"parquet.enable.dictionary": "false"}
    return write_table(frame, new_scratch_path(frame.sparkSession, prefix), **options)


def read_table(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read the given Parquet directories without glob expansion."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*map(escape_glob, paths))


@dataclass(frozen=True)
class SizedTable:
    """A materialized table with its row count, size in bytes and any extra observed metrics (``measures``)."""

    frame: DataFrame
    rows: int
    bytes: int
    measures: dict = field(default_factory=dict)

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= BROADCAST_BYTES.get(self.frame.sparkSession)

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> "SizedTable":
        """Apply ``transform``, which must not add rows or data, so the size statistics remain upper bounds."""
        return replace(self, frame=transform(self.frame))

    def select(self, *columns: str) -> "SizedTable":
        """Rename or drop columns."""
        return self.narrowed(lambda frame: frame.selectExpr(*columns))

    def where(self, condition: str) -> "SizedTable":
        return self.narrowed(lambda frame: frame.where(condition))


def checkpoint_sized(frame: DataFrame, **metrics: str) -> SizedTable:
    """Checkpoint ``frame``, computing its size and the named SQL aggregates in the same pass."""
    return _store_sized(frame, checkpoint, metrics)


def checkpoint_grouped(
    aggregate: DataFrame, expected_bytes: int, **metrics: str
) -> SizedTable:
    """Like ``checkpoint_sized``, but preserve partitioning so joins and groupings on the same keys avoid a shuffle.

    Spark retains a checkpoint's partitioning only if it was created with adaptive query execution disabled.
    """
    spark = aggregate.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(expected_bytes / MIN_PARTITION_BYTES),
    )
    partitions = max(1, parallelism, math.ceil(expected_bytes / MAX_PARTITION_BYTES))
    with overridden(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(partitions),
        },
    ):
        return checkpoint_sized(aggregate, **metrics)


def checkpoint_with_subset(
    frame: DataFrame, condition: str
) -> tuple[DataFrame, SizedTable]:
    """Checkpoint ``frame``, computing the size of the subset matching ``condition`` in the same pass."""
    sized = checkpoint_sized(
        frame, part_rows=f"count_if({condition})", part_bytes=size_sql(frame, condition)
    )
    subset = SizedTable(
        sized.frame.where(condition),
        sized.measures["part_rows"],
        sized.measures["part_bytes"],
    )
    return sized.frame, subset


def write_sized(frame: DataFrame, path: str, **metrics: str) -> SizedTable:
    """Like ``checkpoint_sized``, but write a Parquet table to ``path``, which must not already exist."""
    return _store_sized(frame, lambda observed: write_table(observed, path), metrics)


def size_sql(frame: DataFrame, condition: str = "true") -> str:
    """Build a SQL aggregate for the size in bytes of the rows of ``frame`` that match ``condition``."""
    row_bytes = " + ".join(
        _bytes_sql(f"`{column.name}`", column.dataType) for column in frame.schema
    )
    return f"coalesce(sum(if({condition}, {row_bytes}, 0)), 0)"


def _store_sized(
    frame: DataFrame, materialize: Callable[[DataFrame], DataFrame], metrics: dict
) -> SizedTable:
    aggregates = {"_rows": "count(*)", "_bytes": size_sql(frame), **metrics}
    observation = Observation()
    stored = materialize(
        frame.observe(
            observation,
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()),
        )
    )
    stats = dict(observation.get)
    return SizedTable(stored, stats.pop("_rows"), stats.pop("_bytes"), stats)


def _bytes_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression for a value's size in a row: 8 bytes plus any variable-length data."""
    if isinstance(data_type, StringType | BinaryType):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8L",
                *(
                    _bytes_sql(f"{expr}.`{child.name}`", child.dataType)
                    for child in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        item_bytes = _bytes_sql("item", data_type.elementType)
        return f"coalesce(aggregate({expr}, 8L, (total, item) -> total + {item_bytes}), 8L)"
    if isinstance(data_type, MapType):
        raise TypeError(f"cannot measure the map column {expr}")
    return "8L"
