"""Near-duplicate detection: MinHash LSH generates candidate pairs, verified by signature and exact Jaccard similarity.

The result matches an all-pairs comparison within each bucket, but needs far fewer comparisons:

1. Documents with identical shingle sets are collapsed into one node.
2. Each iteration compares a few pivots per bucket with the members of other components, then removes
   those pivots from the bucket. The first pivot is the most central member, which connects most of a
   near-duplicate cluster at once. Later iterations sample progressively more pivots from outside the
   largest component.
3. A bucket is resolved when all its remaining members belong to one component.
4. A bucket that is still oversized after the first iteration holds documents that overlap heavily but
   miss the threshold, such as boilerplate or heavily edited copies. Prefix filtering (Xiao et al., 2008)
   re-buckets them by their rarest shingles, so every similar pair shares a bucket and few other pairs do.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.llm.batches import document_key, select_texts
from samewise.llm.components import star_components
from samewise.llm.minhash import MinHashSketcher
from samewise.operators.skew import (
    HotKeys,
    repartition_for_fan_out,
    lookup_join,
    repartition_small_scan,
)
from samewise.settings import HOT_KEY_ROWS
from samewise.storage import (
    SizedTable,
    checkpoint,
    checkpoint_sized,
    shuffle_cleanup,
    checkpoint_to_parquet,
)

# Number of pivots per bucket in the second iteration, and the growth factor for each later iteration.
PIVOTS = 16

# Columns of a bucket membership row. ``reach`` is an upper bound on the node's shingle overlap with a match found there.
_MEMBER_COLUMNS = [
    "bucket",
    "node",
    "size",
    "reach",
    "signature",
    "company",
    "component",
]


def near_duplicate_groups(
    docs: DataFrame, sketcher: MinHashSketcher = MinHashSketcher()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, and rows with that id are
    ``kept``. Null or empty texts never match. Rows that share an id are connected only through
    their texts, and ``component_id`` is null only if every id in the component is null.
    """
    return _assign_duplicate_groups(docs, sketcher).selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "key.doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, sketcher: MinHashSketcher = MinHashSketcher()
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group, plus all rows that contain no words."""
    duplicates = _assign_duplicate_groups(docs, sketcher).where("rows > 1")
    duplicate_keys = checkpoint_sized(
        duplicates.groupBy("key", F.expr("key = first AS stays"))
        .count()
        .where("count > 1 OR NOT stays")
        .drop("count"),
        repeated="count_if(stays)",
    )
    keyed = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    deduped = lookup_join(keyed, duplicate_keys, ["key"], "left_anti")
    if duplicate_keys.measures["repeated"]:
        deduped = deduped.union(
            lookup_join(
                keyed, duplicate_keys.where("stays"), ["key"], "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduped.select("row.*")


def _assign_duplicate_groups(docs: DataFrame, sketcher: MinHashSketcher) -> DataFrame:
    """Return each row's ``key`` and shingle set ``size``, with its group's minimum key (``first``) and row count (``rows``)."""
    texts = repartition_small_scan(select_texts(docs)).select(
        document_key().alias("key"), "text"
    )
    with shuffle_cleanup(docs.sparkSession):
        sketched = texts.select("key", sketcher.sketch("text").alias("sketch"))
        rows = checkpoint_to_parquet(
            sketched.selectExpr(
                "key", "sketch.*", "monotonically_increasing_id() AS row"
            ),
            "sketches",
        )
        digest_groups = (
            rows.where("size > 0")
            .groupBy("digest")
            .agg(F.min("row").alias("node"), F.count("*").alias("n"))
        )
        duplicate_digests = checkpoint_sized(digest_groups.where("n > 1").drop("n"))
        rows = lookup_join(rows, duplicate_digests, ["digest"], "left").withColumn(
            "node", F.coalesce("node", "row")
        )

        roots = _link(rows.where("size > 0 AND node = row"), texts, sketcher)
        assignments = checkpoint(
            _with_component(rows.select("key", "size", "node"), roots)
        )
        groups = assignments.groupBy("component").agg(
            F.min("key").alias("first"), F.count("*").alias("rows")
        )
        groups = checkpoint_sized(groups.where("rows > 1"))
    return lookup_join(assignments, groups, ["component"], "left").withColumn(
        "first", F.coalesce("first", "key")
    )


def _link(nodes: DataFrame, texts: DataFrame, sketcher: MinHashSketcher) -> SizedTable:
    """Compute the connected components of the distinct shingle sets, in the format of ``star_components``."""
    memberships = nodes.selectExpr("node", "explode(buckets) AS bucket")
    shared_buckets = checkpoint_sized(
        memberships.groupBy("bucket").count().where("count > 1")
    )
    memberships = checkpoint(
        lookup_join(memberships, shared_buckets, ["bucket"], "left").where(
            "count IS NOT NULL"
        )
    )
    # The total size of a node's buckets approximates how central it is in its cluster.
    centrality = memberships.groupBy("node").agg(F.sum("count").alias("company"))
    candidates = checkpoint_sized(
        nodes.select("node", "key", "size", "signature").join(centrality, "node")
    )
    search = _BucketSearch(
        sketcher, _candidate_shingle_sets(texts, candidates, sketcher)
    )

    members = memberships.join(candidates.frame, "node").withColumns(
        {"component": F.col("node"), "reach": F.col("size")}
    )
    roots = SizedTable(
        memberships.selectExpr("node", "node AS root").limit(0), rows=0, bytes=0
    )
    pivot_quota = 0
    remaining = search.unfinished(members)
    while remaining.rows:
        is_sampled = f"is_outsider AND pmod(xxhash64(node, {pivot_quota}L), {1 << 40}) / {1 << 40} * outsiders < {pivot_quota}"
        members = remaining.frame.withColumn(
            "is_pivot", F.expr(f"is_central OR {is_sampled}")
        )
        is_skewed = remaining.measures["most_members"] > HOT_KEY_ROWS.get(
            nodes.sparkSession
        )
        hot_buckets = (
            HotKeys.find(members, ["bucket"], right_rows="count_if(is_pivot)")
            if is_skewed
            else HotKeys()
        )
        edges = checkpoint_sized(search.links(members, hot_buckets))
        if edges.rows:
            roots = star_components(edges.frame.union(roots.frame))
        remaining = search.unfinished(
            _with_component(members.where("NOT is_pivot"), roots)
        )
        if (
            not pivot_quota
            and remaining.rows
            and remaining.measures["most_outsiders"] > PIVOTS
        ):
            remaining = search.unfinished(
                search.refiled(remaining.frame, f"outsiders > {PIVOTS}")
            )
        pivot_quota = max(pivot_quota, 1) * PIVOTS
    return roots


def _candidate_shingle_sets(
    texts: DataFrame, candidates: SizedTable, sketcher: MinHashSketcher
) -> DataFrame:
    """Compute the ``shingles`` of each candidate ``node``. Re-reading these texts is cheaper than storing all sets."""
    candidate_texts = lookup_join(
        texts, candidates.select("key", "node"), ["key"], "left"
    ).where("node IS NOT NULL")
    distinct_texts = repartition_for_fan_out(
        candidate_texts.select("node", "text").distinct()
    )
    return checkpoint(
        distinct_texts.select("node", sketcher.shingles("text").alias("shingles"))
    )


def _with_component(df: DataFrame, roots: SizedTable) -> DataFrame:
    return (
        lookup_join(df, roots, ["node"], "left")
        .withColumn("component", F.coalesce("root", "node"))
        .drop("root")
    )


@dataclass(frozen=True)
class _BucketSearch:
    """Finds similar pairs within buckets, filtering by signature and then verifying against the full shingle ``sets``."""

    sketcher: MinHashSketcher
    sets: DataFrame

    def unfinished(self, members: DataFrame) -> SizedTable:
        """Return the members that can still meet the threshold in buckets that span multiple components.

        Adds ``is_central`` (the bucket's most central member), ``is_outsider`` (not in the bucket's
        largest component) and ``outsiders`` (the number of members outside that component).
        """
        component_stats = members.groupBy("bucket", "component").agg(
            F.expr("count(*) AS n"),
            F.expr("max(struct(company, node)) AS centre"),
            F.expr("min(size) AS smallest"),
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            F.expr("sum(n) AS crowd"),
            F.expr("sum(n) - max(n) AS outsiders"),
            F.expr("max(struct(n, centre, component)).component AS largest"),
            F.expr("max(centre).node AS centre"),
            F.expr("min(smallest) AS smallest"),
        )
        unresolved_buckets = checkpoint_sized(bucket_stats.where("outsiders > 0"))
        if not unresolved_buckets.rows:
            return unresolved_buckets
        candidates = lookup_join(
            members.select(_MEMBER_COLUMNS), unresolved_buckets, ["bucket"], "left"
        ).where(self._suffices("reach", "size + smallest"))
        flags = "node = centre AS is_central", "component != largest AS is_outsider"
        flagged = candidates.selectExpr(*_MEMBER_COLUMNS, "crowd", "outsiders", *flags)
        return checkpoint_sized(
            flagged, most_outsiders="max(outsiders)", most_members="max(crowd)"
        )

    def refiled(self, members: DataFrame, is_oversized: str) -> DataFrame:
        """Replace oversized buckets using prefix filtering: one bucket per shingle that can be the rarest a pair shares."""
        nodes = checkpoint(
            members.where(is_oversized)
            .select("node", "size", "signature", "component")
            .distinct()
        )
        node_shingles = self.sets.join(nodes, "node", "left_semi").selectExpr(
            "node", "explode(shingles) AS bucket"
        )
        shared_shingles = checkpoint_sized(
            node_shingles.groupBy("bucket").count().where("count > 1")
        )
        prefixes = (
            lookup_join(node_shingles, shared_shingles, ["bucket"])
            .groupBy("node")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(count, bucket))).bucket AS rarest_first"
                )
            )
            .join(nodes, "node")
            .selectExpr("*", "posexplode(rarest_first) AS (position, bucket)")
            # Pivot on the smallest set first: it determines the size bound, so removing it lets other members be pruned.
            .withColumns(
                {
                    "reach": F.expr("size(rarest_first) - position"),
                    "company": -F.col("size"),
                }
            )
            .where(self._suffices("reach", "size + reach"))
        )
        return checkpoint(
            members.where(f"NOT ({is_oversized})")
            .select(_MEMBER_COLUMNS)
            .union(prefixes.select(_MEMBER_COLUMNS))
        )

    def links(self, members: DataFrame, hot_buckets: HotKeys) -> DataFrame:
        """Return the edges between each pivot and similar members of its bucket that belong to other components."""
        member_struct = "struct(node, size, reach, signature, component, is_pivot)"
        pivots = members.where("is_pivot").selectExpr("bucket", f"{member_struct} AS b")
        pairs = checkpoint(
            hot_buckets.join(
                members.selectExpr("bucket", f"{member_struct} AS a"),
                pivots,
                ["bucket"],
            )
            .where("a.component != b.component AND (NOT a.is_pivot OR a.node > b.node)")
            .where(self._suffices("least(a.reach, b.reach)", "a.size + b.size"))
            .where(self.sketcher.signatures_agree("a.signature", "b.signature"))
            .selectExpr("a.node AS a", "b.node AS b")
            .distinct()
        )
        hot_nodes = HotKeys.at_either_end(pairs, "a", "b") if hot_buckets else HotKeys()
        for side in "ab":
            pairs = hot_nodes.join(
                pairs,
                self.sets.selectExpr(f"node AS {side}", f"shingles AS set_{side}"),
                [side],
            )
        is_similar = self._suffices(
            "size(array_intersect(set_a, set_b))", "size(set_a) + size(set_b)"
        )
        return pairs.where(is_similar).select("a", "b")

    def _suffices(self, overlap: str, size_sum: str) -> str:
        """Build a SQL predicate that tests an overlap against the Jaccard threshold using integer arithmetic."""
        p, q = Fraction(str(self.sketcher.threshold)).as_integer_ratio()
        return f"{p + q}L * ({overlap}) >= {p}L * ({size_sum})"
