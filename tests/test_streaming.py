from datetime import date, datetime
from pathlib import Path

import pytest

from samewise.operators.similarity import MinHash
from samewise.plans.record_linkage import RecordLinkage
from samewise.sources.filesystem import HadoopFileSystem
from samewise.storage import checkpoint_sized, get_shared_dir
from samewise.streaming import tables
from samewise.streaming.crawl import (
    CatalogueIndex,
    CrawlLinks,
    CurrentLinks,
    DailyMatchRate,
)
from samewise.streaming.graphs import DumpProfiles, GraphMatches, save_base_graph
from samewise.streaming.two_feeds import TwoFeedLinks
from tests.helpers import row_multiset, make_graph_df, table

NAME_LINKAGE = RecordLinkage(["name"], stop_words=[])


def make_crawl_df(spark, *rows):
    timestamped_rows = [
        (record_id, name, datetime(2024, 1, day, 23, 30))
        for record_id, name, day in rows
    ]
    return table(
        spark, "id string, name string, crawled_at timestamp_ntz", timestamped_rows
    )


def append_and_read_stream(df, input_dir):
    """Append `df` to a Parquet directory and return a streaming DataFrame that reads from it."""
    df.write.mode("append").parquet(str(input_dir))
    return df.sparkSession.readStream.schema(df.schema).parquet(str(input_dir))


def remove_last_commit(job_dir):
    """Simulate a crash after a batch's output is written but before it is committed to the checkpoint."""
    last_commit = max(job_dir.glob("progress/commits/[0-9]*"))
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


@pytest.fixture(scope="module")
def catalogue(spark, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("catalogue") / "index")
    NAME_LINKAGE.save_index(
        table(spark, "id int, name string", [(1, "red desk lamp"), (2, "oak table")]),
        index_dir,
    )
    return CatalogueIndex(spark, NAME_LINKAGE, index_dir)


def test_batch_table_commits_are_idempotent_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "SNAPSHOT_INTERVAL", 2)
    totals = tables.BatchTable(
        spark,
        str(tmp_path),
        "key string, n long",
        tables.make_aggregate_merge("sum", ["key"]),
    )
    assert totals.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 2, 3, 4, 5):
        totals.commit(
            batch_id, table(spark, "key string, n long", [("k", 10**batch_id)])
        )
    assert row_multiset(totals.read()) == row_multiset([("k", 111_111)])
    assert len({file.rsplit("/", 1)[0] for file in totals.read().inputFiles()}) <= 2


def test_upsert_table_writes_only_changed_rows(spark, tmp_path):
    upsert_table = tables.UpsertTable(
        spark, str(tmp_path), {"owner": "string", "key": "int"}, {"value": "int"}
    )

    def replace_owner_rows(batch_id: int, rows: list[tuple]) -> None:
        new_df = table(spark, "owner string, key int, value int", rows)
        upsert_table.replace(
            batch_id,
            upsert_table.read(checkpoint_sized(new_df.select("owner").distinct())),
            new_df,
        )

    replace_owner_rows(0, [("x", 1, 1), ("x", 2, 2), ("x", 3, None), ("y", 1, 1)])
    replace_owner_rows(1, [("x", 2, 5), ("x", 3, None), ("x", None, 4)])
    assert row_multiset(upsert_table.read()) == row_multiset(
        [("x", 2, 5), ("x", 3, None), ("x", None, 4), ("y", 1, 1)]
    )
    changes_df = spark.read.parquet(*map(str, tmp_path.glob("batches/1/*"))).select(
        "key", "operation"
    )
    assert row_multiset(changes_df) == row_multiset(
        [(1, "delete"), (2, "update"), (None, "insert")]
    )


def test_late_rows_update_min_distance_and_first_seen_date(spark, catalogue, tmp_path):
    for rows in (
        [("x", "red lamp", 9), (None, "oak table", 1)],
        [("x", "red desk lamp", 12), ("x", "desk lamp", 3)],
    ):
        job = CrawlLinks(catalogue, str(tmp_path))
        job.start(
            append_and_read_stream(
                make_crawl_df(spark, *rows, ("x", "sofa", 1)), tmp_path / "inbox"
            )
        ).awaitTermination()
        assert job.table.read().count() == 1
    assert row_multiset(job.table.read()) == row_multiset(
        [(1, "x", 0.0, date(2024, 1, 3))]
    )


def test_daily_match_rate_recovers_from_crash_and_counts_duplicates_once(
    spark, catalogue, tmp_path
):
    def run_batch(*rows):
        job = DailyMatchRate(catalogue, str(tmp_path))
        job.start(
            append_and_read_stream(make_crawl_df(spark, *rows), tmp_path / "inbox")
        ).awaitTermination()
        return job

    run_batch(("x", "oak table", 1), ("y", None, 1), (None, "oak table", 2))
    remove_last_commit(tmp_path)
    daily_rates_df = run_batch(("x", "oak table", 1), ("y", None, 1)).read()
    assert row_multiset(daily_rates_df) == row_multiset(
        [(date(2024, 1, 1), 4, 2, 1, 50.0), (date(2024, 1, 2), 1, 0, 0, None)]
    )


def test_current_links_use_latest_record_version(
    spark, catalogue, tmp_path, monkeypatch
):
    links = CurrentLinks(catalogue, str(tmp_path))
    links.apply(
        make_crawl_df(
            spark,
            ("x", "oak table", 5),
            ("y", "oak table", 5),
            ("z", "oak table", 5),
            ("z", "red lamp", 4),
        )
    )
    links_before = row_multiset(links.read())
    assert links_before == row_multiset(
        (2, record_id, 0.0, date(2024, 1, 5)) for record_id in "xyz"
    )

    def raise_os_error(*_):
        raise OSError("stopped midway")

    mixed_versions_df = make_crawl_df(
        spark, ("x", None, 6), ("y", "red lamp", 5), ("z", "red desk lamp", 2)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopFileSystem, "create", raise_os_error)
        links.apply(mixed_versions_df)
    assert row_multiset(links.read()) == links_before

    for _ in range(2):
        links.apply(mixed_versions_df)
        assert row_multiset(links.read().drop("as_of")) == row_multiset(
            [(2, "y", 0.0), (1, "y", 0.25), (2, "z", 0.0)]
        )


def test_two_feeds_link_records_regardless_of_arrival_order(spark, tmp_path):
    linkage = RecordLinkage(["name"], [], method=MinHash(20, 1, unsigned=("name",)))
    batches = [
        (
            [("a1", "red lamp", 1), ("a2", "oak table", 1)],
            [("b2", "oak table", 1), ("b3", "blue sofa", 1)],
        ),
        (
            [("a3", "blue sofa", 2), (None, "oak table", 2)],
            [("b1", "red desk lamp", 2), ("b4", None, 2)],
        ),
    ]
    for rows_a, rows_b in batches:
        job = TwoFeedLinks(spark, linkage, str(tmp_path))
        feeds = append_and_read_stream(
            make_crawl_df(spark, *rows_a), tmp_path / "a"
        ), append_and_read_stream(make_crawl_df(spark, *rows_b), tmp_path / "b")
        job.start(*feeds).awaitTermination()
    assert row_multiset(job.table.read()) == row_multiset(
        [("a1", "b1", 0.25), ("a2", "b2", 0.0), ("a3", "b3", 0.0)]
    )
    with pytest.raises(ValueError, match="MinHash"):
        TwoFeedLinks(spark, NAME_LINKAGE, str(tmp_path))


def test_two_feeds_match_short_records_with_derived_bands(spark, tmp_path):
    job = TwoFeedLinks(
        spark,
        RecordLinkage(["name"], [], max_distance=0.55, method=MinHash()),
        str(tmp_path),
    )
    rows_by_side = {
        side: [(str(n), f"model{n} {side}{n}", 1) for n in range(300)] for side in "ab"
    }
    job.start(
        *(
            append_and_read_stream(
                make_crawl_df(spark, *rows_by_side[side]), tmp_path / side
            )
            for side in "ab"
        )
    ).awaitTermination()
    matches = row_multiset(job.table.read())
    assert matches <= row_multiset((str(n), str(n), 0.5) for n in range(300))
    assert matches.total() >= 0.9 * 300


def test_incremental_batch_compares_only_new_pairs_and_cleans_up_scratch_data(
    spark, tmp_path, monkeypatch
):
    pair_counts = []
    original_links_method = TwoFeedLinks._links
    monkeypatch.setattr(
        TwoFeedLinks,
        "_links",
        lambda job, pairs, batch: pair_counts.append(pairs.count())
        or original_links_method(job, pairs, batch),
    )
    shared_dir = Path(get_shared_dir(spark))
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    initial_rows = [(str(n), f"model{n} size{n}", 1) for n in range(500)]
    for rows_a, rows_b in (
        (initial_rows, initial_rows),
        ([("new", "model7 size7", 2)], []),
    ):
        job = TwoFeedLinks(
            spark, RecordLinkage(["name"], [], method=MinHash()), str(tmp_path)
        )
        feeds = append_and_read_stream(
            make_crawl_df(spark, *rows_a), tmp_path / "a"
        ), append_and_read_stream(make_crawl_df(spark, *rows_b), tmp_path / "b")
        job.start(*feeds).awaitTermination()
    assert pair_counts == [500, 1] and job.table.read().count() == 501
    assert row_multiset(
        spark.read.parquet(*map(str, tmp_path.glob("links/batches/1/*")))
    ) == row_multiset([("new", "7", 0.0)])
    assert set(shared_dir.glob("*/rdd-*")) == checkpoints_before


def test_sharded_table_prunes_shards_by_lookup_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "SNAPSHOT_INTERVAL", 2)
    sharded_table = tables.ShardedTable(spark, str(tmp_path), "id long", "id", shards=8)
    for batch_id in range(4):
        sharded_table.commit(batch_id, spark.range(200))
    result_df = sharded_table.read(checkpoint_sized(spark.range(5, 6)))
    assert (
        row_multiset(result_df) == row_multiset([(5,)] * 4)
        and sharded_table.read().count() == 800
    )
    assert len({file.split("/")[-2] for file in result_df.inputFiles()}) == 1
    with pytest.raises(ValueError, match="another number of shards"):
        tables.ShardedTable(spark, str(tmp_path), "id long", "id", shards=4)


def test_redelivered_triple_with_different_serialization_is_deduplicated(
    spark, tmp_path
):
    # "<broken" is a synthetic malformed line that should be quarantined.
    for lines in (
        ['<x:/s> <x:/p> "é" .', "<broken"],
        ['<x:/s>\t<x:/p> "\\u00E9". # again', '<x:/s> <x:/p> "é"@en .'],
    ):
        lines_df = table(
            spark,
            "side string, file_name string, line string",
            [("a", "f.nt", line) for line in lines],
        )
        job = DumpProfiles(spark, str(tmp_path))
        job.start(
            append_and_read_stream(lines_df, tmp_path / "inbox")
        ).awaitTermination()
        remove_last_commit(tmp_path)
    assert row_multiset(job.profiles.read()) == row_multiset([("a", "s", "p", "é", 2)])
    assert row_multiset(job.quarantine.read()) == row_multiset(
        [("a", "f.nt", "<broken")]
    )


def test_new_triples_insert_update_and_delete_matches(spark, tmp_path):
    base_graph_dir = str(tmp_path / "base")
    save_base_graph(
        make_graph_df(
            spark, [(name, "eats", "fish mice") for name in ("Cat", "Lynx", "Owl")]
        ),
        base_graph_dir,
    )

    def run_batch(*triples):
        job = GraphMatches(spark, base_graph_dir, str(tmp_path))
        job.start(
            append_and_read_stream(
                make_graph_df(spark, triples, host="b"), tmp_path / "inbox"
            )
        ).awaitTermination()
        return {
            row.entity_b: (row.pred_sim, row.obj_sim)
            for row in job.table.read().collect()
        }

    assert run_batch(("Cat", "eats", "fish"), ("Lynx", "eats", "fish")) == {
        "Cat": (1.0, 0.5),
        "Lynx": (1.0, 0.5),
    }
    second_batch = [
        ("Cat", "eats", "fish"),
        ("Cat", "eats", "mice"),
        ("Lynx", "eats", "hares"),
        ("Owl", "eats", "mice"),
    ]
    assert run_batch(*second_batch) == {"Cat": (0.5, 1.0), "Owl": (1.0, 0.5)}
    assert (
        spark.read.parquet(
            str(tmp_path / "attributes"), recursiveFileLookup=True
        ).count()
        == 5
    )
