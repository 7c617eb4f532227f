"""Helpers for running vectorised text processing inside Spark tasks in size-bounded batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from samewise.llm.arrays import as_struct, sizes_to_offsets, run_starts
from samewise.operators.skew import repartition_small_scan

# Intermediate arrays use tens of bytes per byte of text, so this bounds a task's memory usage.
SLICE_BYTES = 2 << 20

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

TextFunction = Callable[[Column | str], Column]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def limit_arrow_batches(spark: SparkSession, size: str = "4m") -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures a limit.

    Spark's default allows 64 MB per batch, and each running task holds several copies of its batch.
    """
    spark.conf.set(ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, size))


def document_key() -> Column:
    """Return a key that distinguishes documents even with null or duplicate ids. Keys sort by id, nulls last."""
    return F.expr(
        "named_struct('unnamed', doc_id IS NULL, 'doc_id', bigint(doc_id),"
        " 'text_hash', xxhash64(coalesce(string(text), '')))"
    )


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each at most ``limit`` bytes excluding its last text."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    split_indices = np.flatnonzero(run_starts(starts // limit)).tolist()
    return (slice(*bounds) for bounds in pairwise([*split_indices, len(texts)]))


def make_text_udf(
    compute: Callable[[pa.Array], dict], schema: str, limit: int = SLICE_BYTES
) -> TextFunction:
    """Build an Arrow UDF that maps text to a struct. ``compute`` returns the fields for a null-free slice."""
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, limit):
                yield as_struct(**compute(texts[row_slice])).cast(arrow_type)

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for a downstream filter on its result.
    text_udf = F.arrow_udf(apply, struct_type).asNondeterministic()
    return lambda text: text_udf(F.coalesce(text, F.lit("")))


def map_documents(docs: DataFrame, text_udf: TextFunction) -> DataFrame:
    """Apply ``text_udf`` to each row of ``docs`` and return ``doc_id`` with the resulting fields."""
    results_df = repartition_small_scan(select_texts(docs)).select(
        "doc_id", text_udf("text").alias("result")
    )
    return results_df.select("doc_id", "result.*")
