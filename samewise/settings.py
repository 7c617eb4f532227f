"""Size thresholds for choosing physical execution strategies. They do not affect results.

Each is a Spark setting and can be tuned per cluster: ``--conf spark.samewise.hotKeyRows=50000``.
"""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

_OVERRIDE_LOCK = threading.RLock()


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A join key with more rows than this is treated as skewed and split across several tasks.
HOT_KEY_ROWS = IntSetting("spark.samewise.hotKeyRows", 5_000)

# A table whose measured size is at most this many bytes is broadcast; a larger one is shuffled.
BROADCAST_BYTES = IntSetting("spark.samewise.broadcastBytes", 32 * 1024 * 1024)

# A token that occurs in this many sets per side is too frequent to be a blocking key on its own.
FREQUENT_TOKEN_SETS = IntSetting("spark.samewise.crowdedTokenSets", 2_000)

# Groups with up to this many rows are collected into one array; larger groups remain as rows.
PACKED_GROUP_ROWS = IntSetting("spark.samewise.packedGroupRows", 20_000)

# Approximate number of edges that graph algorithms hold in memory at a time per task.
TASK_EDGES = IntSetting("spark.samewise.taskEdges", 500_000)


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A lock serializes overrides across threads."""
    with _OVERRIDE_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
