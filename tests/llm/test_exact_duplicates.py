import duckdb
import pytest
from pyspark.sql import functions as F

from samewise.llm import queries, queries_sql
from samewise.llm.exact_duplicates import (
    ExactDeduplicator,
    drop_exact_duplicates,
    sha256,
)
from tests.helpers import row_multiset
from tests.llm.helpers import EDGE_CASE_DOCUMENTS, make_documents_df, prose

INPUT_BATCHES = [
    [(5, "a b"), (7, "a \t\nb"), (8, "A b"), (9, " a b"), (None, "x y"), (10, None)],
    [(1, "a\x0bb"), (11, "A b"), (11, "A b"), (12, ""), (13, "x\ry"), (14, "a\u00a0b")],
]
EXPECTED_DEDUP_ROWS = [
    *[(1, 1, 3, True), (5, 1, 3, False), (7, 1, 3, False)],
    *[(8, 8, 3, True), (11, 8, 3, False), (11, 8, 3, False)],
    *[(13, 13, 2, True), (None, 13, 2, False)],
    *[(10, 10, 2, True), (12, 10, 2, False)],
    *[(9, 9, 1, True), (14, 14, 1, True)],
]


def length_digest(text):
    return F.length(text).cast("string")


@pytest.mark.parametrize("digest", [sha256, length_digest])
def test_streaming_dedup_handles_restarts_and_hash_collisions(spark, tmp_path, digest):
    for batch in INPUT_BATCHES:
        make_documents_df(spark, batch).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        deduplicator = ExactDeduplicator(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/job", digest=digest
        )
        query = deduplicator.start()
        query.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    verdicts_df = deduplicator.catch_up().verdicts()
    assert row_multiset(
        verdicts_df.select("doc_id", "keep_id", "group_size", "kept")
    ) == row_multiset(EXPECTED_DEDUP_ROWS)
    assert row_multiset(
        verdicts_df.where("keep_id = 1").select("first_id")
    ) == row_multiset([(5,)] * 3)


def test_keeps_one_full_row_per_distinct_text(spark, any_limits):
    expected = set(EDGE_CASE_DOCUMENTS) - {(2, ""), (None, None), (None, prose(1, 70))}
    rows = EDGE_CASE_DOCUMENTS + [(100 + i, "one") for i in range(20)]
    assert row_multiset(
        drop_exact_duplicates(make_documents_df(spark, rows))
    ) == row_multiset(make_documents_df(spark, expected))


def test_empty_input_returns_empty_output_with_same_schema(spark):
    docs_df = make_documents_df(spark, [])
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and deduped_df.count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{data_dir}/sf0.01/documents.parquet'"
    )
    expected = connection.execute(queries_sql.EXACT_DUPLICATES_SQL).fetchall()
    assert row_multiset(
        queries.exact_duplicates(spark, str(data_dir / "sf0.01"))
    ) == row_multiset(expected)
