"""Incremental jobs, backfilled from the stored tables in three batches.

Each batch is processed by a newly started job, which recovers prior state only from its folder.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samewise.operators.similarity import MinHash
from samewise.plans.record_linkage import RecordLinkage
from samewise.queries.dataset import Dataset
from samewise.streaming.crawl import (
    CatalogueIndex,
    CrawlLinks,
    CurrentLinks,
    DailyMatchRate,
)
from samewise.streaming.graphs import DumpProfiles, GraphMatches, save_base_graph
from samewise.streaming.runner import (
    build_batch_filters,
    replay,
    estimate_state_partitions,
)
from samewise.streaming.two_feeds import TwoFeedLinks

NUM_BATCHES = 3


def stream_link_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Link crawled papers to the catalogue as they arrive."""
    data = Dataset(spark, folder)
    output = data.output("crawl")
    catalogue = _catalogue(data.paper_linkage(), data.table("papers_a"), output)
    for stream in _replay_in_batches(data.table("papers_b"), f"{output}/inbox"):
        CrawlLinks(catalogue, output).start(stream).awaitTermination()
    return CrawlLinks(catalogue, output).table.read()


def stream_daily_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily percentage of crawled papers that have a match in the catalogue."""
    data = Dataset(spark, folder)
    output = data.output("daily")
    catalogue = _catalogue(data.paper_linkage(), data.table("papers_a"), output)
    num_partitions = estimate_state_partitions(data.table("papers_b"))
    for stream in _replay_in_batches(data.table("papers_b"), f"{output}/inbox"):
        DailyMatchRate(catalogue, output).start(
            stream, partitions=num_partitions
        ).awaitTermination()
    return DailyMatchRate(catalogue, output).read()


def stream_link_both_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Link two streams of offers, regardless of which offer in a pair arrives first."""
    data = Dataset(spark, folder)
    output = data.output("feeds")
    linkage = data.offer_linkage(method=MinHash(tables=32, hashes_per_table=3))
    feed_a = _replay_in_batches(data.table("offers_a"), f"{output}/inbox-a")
    feed_b = _replay_in_batches(data.table("offers_b"), f"{output}/inbox-b")
    for streams in zip(feed_a, feed_b, strict=True):
        TwoFeedLinks(spark, linkage, output, id_type="long").start(
            *streams
        ).awaitTermination()
    return TwoFeedLinks(spark, linkage, output, id_type="long").table.read()


def upsert_offer_links(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the links for each crawled offer's latest version as batches arrive out of order."""
    data = Dataset(spark, folder)
    output = data.output("current")
    links = CurrentLinks(
        _catalogue(data.offer_linkage(), data.table("offers_a"), output),
        output,
        id_type="long",
    )
    before_february = F.expr("crawled_at < TIMESTAMP_NTZ '2024-02-01'")
    after_february = F.expr("crawled_at >= TIMESTAMP_NTZ '2024-03-01'")
    in_february = ~(before_february | after_february)
    for batch_filter in (before_february, after_february, in_february):
        links.apply(data.table("offers_b").where(batch_filter))
    return links.read()


def stream_ingest_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Update entity profiles incrementally as N-Triples files arrive."""
    data = Dataset(spark, folder)
    output = data.output("ingest")
    lines = data.table("dump_lines").where("side IN ('a', 'b')")
    num_partitions = estimate_state_partitions(lines)
    for stream in _replay_in_batches(lines, f"{output}/inbox"):
        DumpProfiles(spark, output).start(
            stream, partitions=num_partitions
        ).awaitTermination()
    return DumpProfiles(spark, output).profiles.read()


def stream_graph_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Update graph matches as triples arrive, retracting matches that new triples invalidate."""
    data = Dataset(spark, folder)
    base_folder = data.output("base")
    output = data.output("matches")
    save_base_graph(data.table("triples_a"), base_folder)
    for stream in _replay_in_batches(data.table("triples_b"), f"{output}/inbox"):
        GraphMatches(spark, base_folder, output).start(stream).awaitTermination()
    return GraphMatches(spark, base_folder, output).table.read()


def _replay_in_batches(df: DataFrame, landing_folder: str) -> Iterator[DataFrame]:
    return replay(df, build_batch_filters(df, NUM_BATCHES), landing_folder)


def _catalogue(
    linkage: RecordLinkage, records: DataFrame, output: str
) -> CatalogueIndex:
    linkage.save_index(records, f"{output}/index")
    return CatalogueIndex(records.sparkSession, linkage, f"{output}/index")
