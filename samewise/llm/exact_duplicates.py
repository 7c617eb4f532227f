"""Exact deduplication as a stateful stream over Parquet files, using only DataFrame operations.

For each digest, the state store holds the id and locator (file and row) of the first document seen
with it. State is kept in RocksDB and never expires, so duplicates are detected however late they
arrive. To rule out hash collisions, both texts of a match are read back by locator and compared in full.
Tasks pre-aggregate their rows, so a heavily duplicated text adds little load to its state partition.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from samewise.functions.text import isin_sql
from samewise.operators.skew import lookup_join, skew_join
from samewise.settings import overridden
from samewise.sources.filesystem import escape_glob
from samewise.storage import (
    checkpoint,
    checkpoint_sized,
    new_scratch_path,
    read_table,
    write_table,
)
from samewise.streaming.runner import start_foreach_batch
from samewise.streaming.tables import BatchTable

BATCH_BYTES = 256 << 30
UNLOAD_STATE_SETTING = "spark.sql.streaming.stateStore.unloadOnCommit"

# Matches any run of ASCII whitespace other than a single space.
_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_LOCATOR_COLUMNS = ["file", "row"]
_LEDGER_SCHEMA = (
    "digest string, variant string, doc_id long, first_id long, file string, row long"
)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


class ExactDeduplicator:
    """Finds duplicate texts in ``source``, a Parquet file or append-only directory. Files must be immutable.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space;
    null is treated as empty. State, progress and a ledger of all rows are stored in ``folder``, so a
    later run can resume. A collision-prone ``digest`` is slower but still produces correct groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        schema: str = "doc_id long, text string",
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        self._spark = spark
        self._source = source.rstrip("/")
        self._folder = folder
        self._schema, self._digest = schema, digest
        self._ledger = BatchTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def start(
        self, interval: str | None = None, batch_bytes: int = BATCH_BYTES
    ) -> StreamingQuery:
        """Start the stream, triggering every ``interval``. Without one, process only the files available now."""
        # The file stream source treats a plain path as a directory, whereas a glob can also match a single file.
        parent, slash, name = escape_glob(self._source).rpartition("/")
        pattern = f"{parent}{slash}{{{name.replace(',', r'\,')}}}"
        reader = self._spark.readStream.schema(self._schema).options(
            maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
        )
        incoming_df = (
            _select_with_locator(reader.parquet(pattern))
            .withColumn("digest", self._digest(_normalised_text()))
            .drop("text")
        )
        state_df = (
            incoming_df.withColumn("arrived", F.current_timestamp())
            .groupBy("digest")
            .agg(
                F.expr(
                    "min(struct(arrived, doc_id IS NULL, doc_id, file, row)) AS first"
                ),
                F.count("*").alias("seen"),
            )
            .select("digest", "first.doc_id", "first.file", "first.row", "seen")
        )
        # Each micro-batch contains its input rows and the state entries they updated.
        combined_df = incoming_df.unionByName(state_df, allowMissingColumns=True)
        # Unload state for one-off runs, or each open RocksDB instance holds memory and 4 MB of disk long afterwards.
        with overridden(
            self._spark, {} if interval else {UNLOAD_STATE_SETTING: "true"}
        ):
            return start_foreach_batch(
                combined_df, self._record, self._folder, interval, output_mode="update"
            )

    def catch_up(self) -> "ExactDeduplicator":
        """Process all available files and block until they are committed to the ledger."""
        self.start().awaitTermination()
        return self

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and the locator of each processed row.

        Exactly one row per group is kept: the one with the smallest id (nulls last), with ties broken
        by file and row. A late-arriving smaller id replaces ``keep_id``, whereas ``first_id``,
        the id first stored in the state for the digest, never changes.
        """
        ledger_df = self._ledger.read()
        groups_df = ledger_df.groupBy("digest", "variant").agg(
            F.expr("min(struct(doc_id IS NULL, doc_id, file, row)) AS keeper"),
            F.count("*").alias("rows"),
        )
        groups_df = groups_df.where("rows > 1").selectExpr(
            "digest",
            "variant",
            "rows",
            "keeper.doc_id AS keep_id",
            "struct(keeper.file, keeper.row) AS place",
        )
        return lookup_join(
            ledger_df, checkpoint_sized(groups_df), ["digest", "variant"], "left"
        ).selectExpr(
            "doc_id",
            "coalesce(keep_id, doc_id) AS keep_id",
            "coalesce(rows, 1) AS group_size",
            "coalesce(place = struct(file, row), true) AS kept",
            "digest",
            "first_id",
            *_LOCATOR_COLUMNS,
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch to the ledger, using ``variant`` to distinguish texts whose digests collide."""
        state_df = batch_df.where("seen > 1").selectExpr(
            "digest", "struct(doc_id, file, row) AS first"
        )
        incoming_df = checkpoint(
            lookup_join(
                batch_df.where("seen IS NULL"),
                checkpoint_sized(state_df),
                ["digest"],
                "left",
            )
        )
        collisions_df = self._false_hits(
            incoming_df.where("file != first.file OR row != first.row")
        )
        self._ledger.commit(
            batch_id,
            lookup_join(
                incoming_df, checkpoint_sized(collisions_df), _LOCATOR_COLUMNS, "left"
            ).selectExpr(
                "digest",
                "coalesce('=' || text, '') AS variant",
                "doc_id",
                "if(first IS NULL, doc_id, first.doc_id) AS first_id",
                *_LOCATOR_COLUMNS,
            ),
        )

    def _false_hits(self, matches_df: DataFrame) -> DataFrame:
        """Return the locator and ``text`` of each digest match whose bytes differ from the first-seen document's."""
        first_seen_df = matches_df.selectExpr(
            "digest", "first.file", "first.row", "true AS is_first"
        ).distinct()
        locators = checkpoint_sized(
            first_seen_df.union(
                matches_df.selectExpr("digest", *_LOCATOR_COLUMNS, "false")
            )
        )
        # Read only files with a match. Collecting their paths is safe, as the stream already holds the full listing.
        paths = [path for (path,) in locators.frame.select("file").distinct().collect()]
        source_df = _select_with_locator(
            read_table(self._spark, [self._source], self._schema)
        ).where(isin_sql("file", paths))
        fetched_df = lookup_join(source_df, locators, _LOCATOR_COLUMNS, "left").where(
            "digest IS NOT NULL"
        )
        texts = checkpoint_sized(fetched_df.withColumn("text", _normalised_text()))
        if texts.rows != locators.rows:
            raise RuntimeError(
                f"documents that the state refers to are no longer in {self._source}"
            )
        originals_df = texts.frame.where("is_first").selectExpr(
            "digest", "text AS original"
        )
        pairs_df = skew_join(
            texts.frame.where("NOT is_first"), originals_df, ["digest"]
        )
        return pairs_df.where("binary(text) != binary(original)").select(
            *_LOCATOR_COLUMNS, "text"
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id. Rows are first staged as files for the stream."""
    spark = docs.sparkSession
    scratch_path = new_scratch_path(docs.sparkSession, "exact-duplicates")
    staged_df = write_table(docs, f"{scratch_path}/inbox")
    deduplicator = ExactDeduplicator(
        spark,
        f"{scratch_path}/inbox",
        scratch_path,
        docs.select("doc_id", "text").schema.toDDL(),
    )
    duplicates = checkpoint_sized(
        deduplicator.catch_up().verdicts().where("NOT kept").select(_LOCATOR_COLUMNS)
    )
    with_locator_df = staged_df.select(
        F.struct("*").alias("columns"), *_locator_columns(staged_df)
    )
    return lookup_join(
        with_locator_df, duplicates, _LOCATOR_COLUMNS, "left_anti"
    ).select("columns.*")


def _normalised_text() -> Column:
    return F.regexp_replace(F.coalesce("text", F.lit("")), _WHITESPACE_PATTERN, " ")


def _select_with_locator(source_df: DataFrame) -> DataFrame:
    return source_df.select(
        F.col("doc_id").cast("long"), "text", *_locator_columns(source_df)
    )


def _locator_columns(source_df: DataFrame) -> list[Column]:
    metadata = source_df.metadataColumn("_metadata")
    return [metadata["file_path"].alias("file"), metadata["row_index"].alias("row")]
