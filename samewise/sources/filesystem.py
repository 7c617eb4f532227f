"""Helpers for marker files and small reports on any Hadoop-compatible file system."""

import json
import re

from pyspark.sql import SparkSession


def escape_glob(location: str) -> str:
    """Escape glob metacharacters in ``location``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


class HadoopFileSystem:
    """A thin wrapper around the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def require_absent(self, location: str) -> None:
        """Raise ``FileExistsError`` if the output location already exists."""
        if self.exists(location):
            raise FileExistsError(f"{location} already exists")

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted relative paths under ``folder`` that match the glob ``pattern``."""
        fs, path = self._resolve(f"{escape_glob(folder)}/{pattern}")
        depth = pattern.count("/") + 1
        matched_paths = (
            status.getPath().toString() for status in fs.globStatus(path) or ()
        )
        return sorted(
            "/".join(location.split("/")[-depth:]) for location in matched_paths
        )

    def create(self, location: str, text: str = "") -> None:
        """Write a new file, failing if it already exists."""
        fs, path = self._resolve(location)
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def discard(self, folder: str) -> None:
        """Recursively delete a folder. Use only for intermediate results created by the caller."""
        fs, path = self._resolve(folder)
        fs.delete(path, True)

    def write_json(self, location: str, content: dict) -> None:
        self.create(location, json.dumps(content, indent=2) + "\n")

    def read_json(self, location: str) -> dict:
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _resolve(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._configuration), path
