"""Incrementally link crawled records to an indexed catalogue.

Crawled records have their id in the first column and their crawl timestamp in ``crawled_at``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from samewise.functions.rows import row_digest
from samewise.operators.similarity import SetMatches
from samewise.operators.skew import lookup_join
from samewise.plans.record_linkage import RecordLinkage
from samewise.storage import checkpoint, checkpoint_sized
from samewise.streaming.runner import deduplicate_stream, start_foreach_batch
from samewise.streaming.tables import BatchTable, UpsertTable, make_aggregate_merge


class CatalogueIndex:
    """A saved catalogue index and the linkage settings used to build it."""

    def __init__(
        self, spark: SparkSession, linkage: RecordLinkage, index_dir: str
    ) -> None:
        self.spark = spark
        self._linkage = linkage
        self._index = linkage.load_index(spark, index_dir)
        self.id_type = dict(self._index.catalogue.members.frame.dtypes)["id_a"]

    def match(self, records: DataFrame, key: Column) -> SetMatches:
        """Probe the index with the records that have a non-null id. ``key`` becomes ``id_b`` in the result."""
        valid_records = records.where(records[0].isNotNull())
        return self._index.probe(
            valid_records.select(
                key.alias("id"), self._linkage.token_column(records).alias("tokens")
            )
        )


class CrawlLinks:
    """Maintains every link with its minimum ``distance`` and earliest match date (``first_day``)."""

    def __init__(
        self, catalogue: CatalogueIndex, output_dir: str, id_type: str = "string"
    ) -> None:
        self._catalogue = catalogue
        self._folder = output_dir
        self._merge = make_aggregate_merge("min", ["id_a", "id_b"])
        schema = (
            f"id_a {catalogue.id_type}, id_b {id_type}, distance double, first_day date"
        )
        self.table = BatchTable(
            catalogue.spark, f"{output_dir}/links", schema, self._merge
        )

    def start(self, crawl: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(crawl, self.apply, self._folder, interval)

    def apply(self, records: DataFrame, batch_id: int) -> None:
        record_key = F.struct(
            records[0].alias("id"), F.to_date("crawled_at").alias("day")
        )
        pairs = self._catalogue.match(records, record_key).row_pairs()
        self.table.commit(
            batch_id,
            self._merge(
                pairs.selectExpr(
                    "id_a", "id_b.id AS id_b", "distance", "id_b.day AS first_day"
                )
            ),
        )


class DailyMatchRate:
    """Tracks the percentage of distinct records that match the catalogue, per crawl day."""

    def __init__(self, catalogue: CatalogueIndex, output_dir: str) -> None:
        self._catalogue = catalogue
        self._folder = output_dir
        schema = "crawl_day date, n_rows long, n_records long, n_matched long"
        self.table = BatchTable(
            catalogue.spark,
            f"{output_dir}/days",
            schema,
            make_aggregate_merge("sum", ["crawl_day"]),
        )

    def start(
        self,
        crawl: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        new_records = deduplicate_stream(crawl.where(crawl[0].isNotNull())).withColumn(
            "is_new", F.lit(True)
        )
        count_markers = crawl.selectExpr("crawled_at", "false AS is_new")
        stream = new_records.unionByName(count_markers, allowMissingColumns=True)
        return start_foreach_batch(
            stream, self.apply, self._folder, interval, partitions
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit daily counts for a batch of one marker per input row plus first-seen records flagged ``is_new``."""
        records = batch_df.where("is_new").drop("is_new")
        record_key = F.struct("crawled_at", row_digest(records.columns).alias("digest"))
        matches = self._catalogue.match(records, record_key)
        matched = matches.matched_ids("b").selectExpr(
            "id.crawled_at", "true AS is_matched"
        )
        self.table.commit(
            batch_id,
            batch_df.select("crawled_at", "is_new")
            .unionByName(matched, allowMissingColumns=True)
            .groupBy(F.to_date("crawled_at").alias("crawl_day"))
            .agg(
                F.expr("count_if(NOT is_new) AS n_rows"),
                F.expr("count_if(is_new) AS n_records"),
                F.expr("count_if(is_matched) AS n_matched"),
            ),
        )

    def read(self) -> DataFrame:
        """Return the daily counts with a ``match_pct`` column."""
        return self.table.read().selectExpr(
            "*", "try_divide(100 * n_matched, n_records) AS match_pct"
        )


class CurrentLinks:
    """Maintains links for only the latest version of each id, even if batches arrive out of order.

    In addition to its links, each id has one row with a null ``id_a`` that tracks its latest version.
    Each batch is therefore a single atomic commit and is safe to retry.
    """

    def __init__(
        self, catalogue: CatalogueIndex, output_dir: str, id_type: str = "string"
    ) -> None:
        self._catalogue = catalogue
        self.table = UpsertTable(
            catalogue.spark,
            f"{output_dir}/links",
            keys={"id_a": catalogue.id_type, "id_b": id_type},
            values={"distance": "double", "version": "timestamp_ntz"},
        )

    def apply(self, records: DataFrame) -> None:
        """Insert, update and delete links for a batch of new and changed records."""
        version_key = F.struct(
            records[0].alias("id_b"),
            F.expr("CAST(crawled_at AS timestamp_ntz) AS version"),
        )
        incoming_versions = checkpoint_sized(
            records.select(F.inline(F.array(version_key)))
            .dropna()
            .groupBy("id_b")
            .agg(F.expr("max(version) AS version"))
        )
        links = (
            self._catalogue.match(records, version_key)
            .row_pairs()
            .select("id_a", "id_b.*", "distance")
        )
        existing = checkpoint(self.table.read(incoming_versions.select("id_b")))
        versions = existing.unionByName(
            incoming_versions.frame, allowMissingColumns=True
        )
        latest_versions = checkpoint_sized(
            versions.groupBy("id_b").agg(F.expr("max(version) AS version"))
        )
        current = (
            lookup_join(
                versions.unionByName(links),
                latest_versions,
                ["id_b", "version"],
                "left_semi",
            )
            .groupBy("id_a", "id_b", "version")
            .agg(F.expr("min(distance) AS distance"))
        )
        self.table.replace(self.table.changes.next_batch(), existing, current)

    def read(self) -> DataFrame:
        """Return ``id_a``, ``id_b``, ``distance`` and the date of the linked version (``as_of``)."""
        links = self.table.read().where("id_a IS NOT NULL")
        return links.selectExpr("id_a", "id_b", "distance", "to_date(version) AS as_of")
