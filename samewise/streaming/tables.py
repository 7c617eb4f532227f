"""Incremental result tables that write only the changes from each batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samewise.operators.skew import lookup_join
from samewise.sources.commits import CommitStore
from samewise.sources.filesystem import HadoopFileSystem
from samewise.storage import SizedTable, read_table

# Compact into a snapshot after this many batches to bound the number of commits that a read opens.
SNAPSHOT_INTERVAL = 32

# For large tables, use about one shard per gigabyte of expected final size instead of this default.
DEFAULT_NUM_SHARDS = 16


class BatchTable:
    """A merge-on-read table with one committed Parquet directory per batch.

    ``merge`` must preserve the schema and accept its own output. Commits are idempotent per batch id,
    which gives a ``foreachBatch`` sink exactly-once semantics.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._merge = merge
        self._batches = CommitStore(spark, f"{folder}/batches")
        self._snapshots = CommitStore(spark, f"{folder}/snapshots")

    def next_batch(self) -> int:
        """Return the batch id that follows the last committed one."""
        return max(map(int, self._batches.finished()), default=-1) + 1

    def read(self, lookup_keys: SizedTable | None = None) -> DataFrame:
        """Return the merged rows, optionally filtered to those matching ``lookup_keys``."""
        rows = read_table(self._spark, self._paths_for(lookup_keys), self._schema)
        return self._merge(
            lookup_join(rows, lookup_keys, lookup_keys.frame.columns, "left_semi")
            if lookup_keys
            else rows
        )

    def commit(self, batch_id: int, rows: DataFrame) -> None:
        """Append ``rows`` unless ``batch_id`` has already been committed."""
        if self._batches.finished(str(batch_id)):
            return
        self._write(self._batches, batch_id, rows)
        if len(self._paths()) > SNAPSHOT_INTERVAL:
            self._write(self._snapshots, batch_id, self.read())

    def _write(self, commits: CommitStore, batch_id: int, rows: DataFrame) -> None:
        commits.write(str(batch_id), rows)

    def _paths_for(self, lookup_keys: SizedTable | None) -> list[str]:
        """Return the paths that may contain rows matching ``lookup_keys``."""
        return self._paths()

    def _paths(self) -> list[str]:
        """Return the paths of the latest snapshot and all later batches."""
        snapshots = {
            int(name): path for name, path in self._snapshots.finished().items()
        }
        latest_snapshot_id = max(snapshots, default=-1)
        batch_paths = [
            path
            for name, path in self._batches.finished().items()
            if int(name) > latest_snapshot_id
        ]
        return (
            [snapshots[latest_snapshot_id], *batch_paths] if snapshots else batch_paths
        )


class ShardedTable(BatchTable):
    """A ``BatchTable`` hash-partitioned by ``key``, so that key lookups read only the matching shards.

    The number of ``shards`` is encoded in the directory names and cannot change once data is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        shards: int = DEFAULT_NUM_SHARDS,
    ) -> None:
        super().__init__(spark, folder, schema)
        self._shard = F.pmod(F.xxhash64(key), shards)
        self._column = f"shard_of_{shards}"
        self._files = HadoopFileSystem(spark)
        shard_columns = {
            path.split("/")[-1].partition("=")[0]
            for path in self._files.find(folder, "batches/*/*/shard*")
        }
        if shard_columns - {self._column}:
            raise ValueError(
                f"{folder} was written with another number of shards than {shards}"
            )

    def _write(self, commits: CommitStore, batch_id: int, rows: DataFrame) -> None:
        sharded = rows.withColumn(self._column, self._shard).hint(
            "rebalance", self._column
        )
        commits.write(str(batch_id), sharded, self._column)

    def _paths_for(self, lookup_keys: SizedTable | None) -> list[str]:
        shard_paths = [
            f"{path}/{name}"
            for path in self._paths()
            for name in self._files.find(path, "shard*")
        ]
        if lookup_keys is None:
            return shard_paths
        shard_ids = {
            str(shard)
            for (shard,) in lookup_keys.frame.select(self._shard).distinct().collect()
        }
        return [
            shard_path
            for shard_path in shard_paths
            if shard_path.rpartition("=")[2] in shard_ids
        ]


class UpsertTable:
    """A keyed table stored as a changelog of each batch's inserts, updates and deletes."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: dict[str, str],
        values: dict[str, str],
    ) -> None:
        """``keys`` and ``values`` map column names to their SQL types."""
        self._keys = list(keys)
        self._values = list(values)
        columns = ", ".join(
            f"{name} {data_type}" for name, data_type in (keys | values).items()
        )
        self.changes = BatchTable(
            spark, folder, f"{columns}, operation string, batch long", self._latest
        )

    def read(self, lookup_keys: SizedTable | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those matching ``lookup_keys``."""
        return self.changes.read(lookup_keys).select(*self._keys, *self._values)

    def replace(self, batch_id: int, old_rows: DataFrame, new_rows: DataFrame) -> None:
        """Commit the diff from ``old_rows``, a subset of the current rows, to ``new_rows``."""
        value_struct = f"struct({', '.join(self._values)})"
        versions = old_rows.selectExpr(
            *self._keys, f"{value_struct} AS old"
        ).unionByName(
            new_rows.selectExpr(*self._keys, f"{value_struct} AS new"),
            allowMissingColumns=True,
        )
        operation = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
        self.changes.commit(
            batch_id,
            versions.groupBy(*self._keys)
            .agg(F.expr("max(old) AS old"), F.expr("max(new) AS new"))
            .where("NOT old <=> new")
            .selectExpr(
                *self._keys,
                "new.*",
                f"{operation} AS operation",
                f"{batch_id}L AS batch",
            ),
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        latest = F.expr(
            f"max(struct(batch, operation, {', '.join(self._values)})) AS latest"
        )
        return (
            changes.groupBy(*self._keys)
            .agg(latest)
            .select(*self._keys, "latest.*")
            .where("operation != 'delete'")
        )


def make_aggregate_merge(
    agg_func: str, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a merge function that applies a SQL aggregate, such as ``sum`` or ``min``, to every non-key column."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            *(
                F.expr(f"{agg_func}({name}) AS {name}")
                for name in rows.columns
                if name not in keys
            )
        )

    return merge
