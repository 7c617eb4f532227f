"""Incremental record linkage between two streaming feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from samewise.functions.measures import jaccard_distance
from samewise.operators.sides import union_sides, split_sides, suffixed
from samewise.operators.similarity import MinHash
from samewise.operators.similarity.bounds import (
    BITMAP_COLUMNS,
    bitmap_of_array,
    candidate_filter_sql,
)
from samewise.operators.similarity.keys import WHOLE_SET_KEY_EXPRS, with_side_suffix
from samewise.operators.similarity.token_sets import TOKEN_SET_EXPR
from samewise.operators.skew import HotKeys, lookup_join, tiled_join
from samewise.plans.record_linkage import RecordLinkage
from samewise.storage import SizedTable, checkpoint, checkpoint_sized
from samewise.streaming.runner import start_foreach_batch
from samewise.streaming.tables import (
    DEFAULT_NUM_SHARDS,
    BatchTable,
    ShardedTable,
    make_aggregate_merge,
)


class TwoFeedLinks:
    """Maintains the links between all records received so far from two feeds.

    Requires ``MinHash``, whose LSH buckets depend only on the record, so the result is independent of
    batch boundaries. Buckets and records are hash-partitioned into ``shards``. Each batch computes
    signatures only for its own records, reads only the relevant shards, and never compares two old sets.
    """

    def __init__(
        self,
        spark: SparkSession,
        linkage: RecordLinkage,
        output_dir: str,
        id_type: str = "string",
        shards: int = DEFAULT_NUM_SHARDS,
    ) -> None:
        if not isinstance(linkage.method, MinHash) or linkage.vocabulary_factor < 1:
            raise ValueError(
                "linking two feeds needs a MinHash search over the whole vocabulary"
            )
        self._linkage, self._folder = linkage, output_dir
        record_schema = f"side string, digest binary, batch long, id {id_type}, tokens array<string>"
        self._records = ShardedTable(
            spark, f"{output_dir}/records", record_schema, "digest", shards
        )
        key_schema = f"side string, digest binary, batch long, bucket long, mass int, {' long, '.join(BITMAP_COLUMNS)} long"
        self._keys = ShardedTable(
            spark, f"{output_dir}/buckets", key_schema, "bucket", shards
        )
        link_schema = f"id_a {id_type}, id_b {id_type}, distance double"
        self.table = BatchTable(
            spark,
            f"{output_dir}/links",
            link_schema,
            make_aggregate_merge("min", ["id_a", "id_b"]),
        )

    def start(
        self, feed_a: DataFrame, feed_b: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        linkage, feeds = self._linkage, (feed_a, feed_b)
        minhash = linkage.method_for(*feeds).tuned(linkage.max_distance)
        stream = union_sides(
            *(
                feed.select(feed[0], linkage.token_column(feed)).toDF("id", "tokens")
                for feed in feeds
            )
        )
        return start_foreach_batch(
            stream,
            lambda batch_df, batch_id: self._apply(batch_df, batch_id, minhash),
            self._folder,
            interval,
        )

    def _apply(self, batch_df: DataFrame, batch_id: int, minhash: MinHash) -> None:
        """Commit and link a batch of records with ``side``, ``id`` and ``tokens`` columns."""
        valid = batch_df.where("id IS NOT NULL AND size(tokens) > 0").selectExpr(
            "side", "id", f"{TOKEN_SET_EXPR} AS tokens"
        )
        records = valid.distinct().selectExpr(
            "*", "unhex(md5(to_json(tokens))) AS digest", f"{batch_id}L AS batch"
        )
        keys = checkpoint_sized(
            minhash.with_buckets(records.drop("id").distinct())
            .selectExpr("*", "transform(tokens, text -> xxhash64(text)) AS hashes")
            .selectExpr(
                "side",
                "digest",
                "batch",
                "buckets",
                "size(tokens) AS mass",
                *bitmap_of_array("hashes"),
            )
            .selectExpr("* EXCEPT (buckets)", "explode(buckets) AS bucket")
        )
        self._records.commit(batch_id, records)
        self._keys.commit(batch_id, keys.frame)
        self.table.commit(
            batch_id, self._links(self._candidates(keys, batch_id), batch_id)
        )

    def _candidates(self, keys: SizedTable, batch_id: int) -> DataFrame:
        """Return candidate pairs of token sets that share a bucket: new A with all B, and old A with new B."""
        batch_buckets = keys.select("bucket").narrowed(
            lambda buckets: buckets.distinct()
        )
        stored_keys = checkpoint(self._keys.read(batch_buckets)).selectExpr(
            "*", *WHOLE_SET_KEY_EXPRS
        )
        a, b = (
            with_side_suffix(
                stored_keys.where(f"side = '{side}'"), side, "digest", "batch"
            )
            for side in "ab"
        )
        hot_keys = HotKeys.between(a, b, ["meeting"])
        pairs = hot_keys.join(a.where(f"batch_a = {batch_id}"), b, ["meeting"]).union(
            hot_keys.join(
                a.where(f"batch_a < {batch_id}"),
                b.where(f"batch_b = {batch_id}"),
                ["meeting"],
            )
        )
        return checkpoint(
            pairs.where(candidate_filter_sql(self._linkage.max_distance))
            .select("digest_a", "digest_b")
            .distinct()
        )

    def _links(self, candidates: DataFrame, batch_id: int) -> DataFrame:
        """Verify candidates by Jaccard distance and return the id pairs in which at least one record is new."""
        digests = checkpoint_sized(
            candidates.selectExpr(
                "explode(array(digest_a, digest_b)) AS digest"
            ).distinct()
        )
        records = checkpoint(self._records.read(digests))
        token_sets = checkpoint_sized(records.select("digest", "tokens").distinct())
        for side in "ab":
            side_sets = token_sets.select(
                f"digest AS digest_{side}", f"tokens AS tokens_{side}"
            )
            candidates = lookup_join(candidates, side_sets, [f"digest_{side}"])
        scored = candidates.select(
            "digest_a",
            "digest_b",
            jaccard_distance("tokens_a", "tokens_b").alias("distance"),
        )
        matches = checkpoint(
            scored.where(F.col("distance") < self._linkage.max_distance)
        )

        # Replicate new B rows for both values of new_a, so new A ids join all B ids and old A ids join only new ones.
        a, b = map(
            suffixed,
            split_sides(
                records.selectExpr("side", "id", "digest", f"batch = {batch_id} AS new")
            ),
            "ab",
        )
        b = b.selectExpr(
            "id_b",
            "digest_b",
            "explode(if(new_b, array(true, false), array(true))) AS new_a",
        )
        with_ids_a = checkpoint(tiled_join(matches, a, ["digest_a"]))
        return tiled_join(with_ids_a, b, ["digest_b", "new_a"]).select(
            "id_a", "id_b", "distance"
        )
