import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from samewise import settings
from samewise.queries.dataset import SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS

# Low thresholds let a few rows exercise the code paths for very large or skewed data.
TINY_LIMITS = {
    settings.HOT_KEY_ROWS: 3,
    settings.BROADCAST_BYTES: 0,
    settings.FREQUENT_TOKEN_SETS: 2,
    settings.PACKED_GROUP_ROWS: 5,
    settings.TASK_EDGES: 12,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the test tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(data_dir, tmp_path_factory) -> str:
    """Copy the smallest tables with ``EDGE_CASE_ROWS`` appended and return their directory."""
    output_dir = tmp_path_factory.mktemp("tables")
    for name in SCHEMAS:
        source = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")
        edge_cases = [
            dict(zip(source.column_names, row, strict=True))
            for row in EDGE_CASE_ROWS.get(name, [])
        ]
        pq.write_table(
            pa.concat_tables([source, pa.Table.from_pylist(edge_cases, source.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture
def tiny_limits(spark):
    for limit, value in TINY_LIMITS.items():
        spark.conf.set(limit.key, str(value))
    yield
    for limit in TINY_LIMITS:
        spark.conf.unset(limit.key)


@pytest.fixture(params=["default limits", "tiny limits"])
def any_limits(request):
    """Run a test with both default and tiny limits to cover the different physical strategies."""
    if request.param == "tiny limits":
        request.getfixturevalue("tiny_limits")
