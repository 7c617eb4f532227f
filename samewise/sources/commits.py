"""Atomic commits of named Parquet tables, for jobs that may be stopped and rerun.

Each write attempt uses its own folder and is committed only once its marker file exists.
A rerun therefore needs no repair or cleanup. Only one job at a time may write to a folder.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from samewise.sources.filesystem import HadoopFileSystem
from samewise.storage import read_table

COMMIT_MARKER = "_COMMITTED"


class CommitStore:
    """A store of committed tables under one root folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._files = HadoopFileSystem(spark)

    def finished(self, name_pattern: str = "*") -> dict[str, str]:
        """Return a name-to-path mapping of the committed tables whose names match the glob pattern."""
        markers = (
            marker.split("/")
            for marker in self._files.find(
                self.folder, f"{name_pattern}/*/{COMMIT_MARKER}"
            )
        )
        return {
            name: f"{self.folder}/{name}/{attempt_id}"
            for name, attempt_id, _ in markers
        }

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df``, commit it and read it back."""
        path = f"{self.folder}/{name}/{uuid.uuid4().hex}"
        df.write.parquet(path, partitionBy=partition_by)
        self._files.create(f"{path}/{COMMIT_MARKER}")
        return read_table(self.spark, [path], df.schema)

    def read_or_build(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the committed table ``name``, building and committing it only if it is missing."""
        path = self.finished(name).get(name)
        return read_table(self.spark, [path]) if path else self.write(name, build())
