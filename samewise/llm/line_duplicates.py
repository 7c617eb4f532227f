"""Near-duplicate line removal using an exact set-similarity join.

The join follows PPJoin (Xiao et al., 2008). Two lines become a candidate pair if their rare-word
prefixes overlap and they pass the length, positional and bitmap (Sandes et al., 2020) filters.
None of these filters has false negatives. Jaccard similarity is then verified on the actual words.

One earlier match is enough to remove a line, so clusters of similar lines are never expanded into all
pairs. Identical word sets are deduplicated before the join. Each line verifies its best candidate first
and tries others only if that fails. Lines indexed under a hot word are split into sub-partitions (lanes).
Each line searches its own lane first, and only lines still unmatched are joined with the other lanes.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.functions.rows import prevent_inlining
from samewise.llm.batches import document_key, select_texts
from samewise.llm.line_candidates import LaneSearch
from samewise.llm.line_sets import (
    BITMAP_WORDS,
    PACKED_WORD_DTYPE,
    build_line_sets,
    word_overlap,
)
from samewise.operators.sides import union_all
from samewise.operators.skew import (
    MAX_HOT_KEYS,
    HotKeys,
    lookup_join,
    repartition_small_scan,
)
from samewise.settings import PACKED_GROUP_ROWS
from samewise.storage import (
    SizedTable,
    checkpoint,
    checkpoint_sized,
    shuffle_cleanup,
    checkpoint_to_parquet,
)

# A line with this many candidates for one word is treated as part of a cluster, and its search is paused.
# Hot words are detected in a sample expected to contain ``_SAMPLED_MEMBERS`` out of that many
# lines. Missing a hot word slows the join but never loses a match.
FAMILY_LINES = 64
_SAMPLED_MEMBERS = 4

# After a line's best candidate is tried, the candidate quota grows by this factor on each pass.
_QUOTA_GROWTH = 128

# Prefix words are joined in this many sequential parts to reduce peak local disk usage.
JOIN_PARTS = 2


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, family_lines: int = FAMILY_LINES
) -> DataFrame:
    """Return ``doc_id``, the remaining ``text``, the original ``n_lines`` and the ``removed`` lines per row.

    A line is removed if its ASCII-lowercased word set has a Jaccard similarity of at least
    ``threshold`` with any earlier line, removed or not. Each entry of ``removed`` gives the
    zero-based ``line_no`` and one matching line as ``match_doc_id`` and ``match_line_no``.

    Lines are ordered by ``doc_id``, nulls last, and then by position. Different texts with the same id
    are ordered by hash; rows with the same id and text count as one document and get the same result.
    Blank lines are always kept, and a null text becomes one empty line.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    exact_threshold = Fraction(str(threshold))
    texts = repartition_small_scan(select_texts(docs)).select(
        document_key().alias("key"), "text"
    )
    with shuffle_cleanup(docs.sparkSession):
        signatures = build_line_sets(texts, exact_threshold).withColumn(
            "line", F.monotonically_increasing_id()
        )
        lines = checkpoint_to_parquet(signatures, "lines", dictionary=False).selectExpr(
            "*", f"coalesce(key.doc_id, {(1 << 63) - 1}L) AS turn"
        )
        exact_duplicates = _find_exact_duplicates(
            lines.select("line", "key", "line_no", "turn", "digest")
        )
        duplicate_ids = checkpoint_sized(exact_duplicates.select("line"))
        sets = lines.where("length(prefix) > 0").drop("key", "line_no", "digest")
        sets = lookup_join(sets, duplicate_ids, ["line"], "left_anti")
        if not duplicate_ids.fits_broadcast:
            sets = checkpoint_to_parquet(sets, "line-sets", dictionary=False)
        matches = _LineSimilarityJoin(
            texts, lines, exact_threshold, family_lines
        ).matches(sets)
        entry_expr = "struct(later.line_no, earlier.key.doc_id AS match_doc_id, earlier.line_no AS match_line_no)"
        removed = checkpoint_sized(
            exact_duplicates.where("later != earlier")
            .unionByName(matches)
            .groupBy("later.key")
            .agg(F.expr(f"sort_array(collect_set({entry_expr})) AS removed"))
        )
    return _drop_lines(texts, removed)


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return each ``line`` that repeats a word set, its location (``later``) and the first occurrence (``earlier``)."""
    # Aggregating location structs requires a sort, so first narrow down the possible first occurrences by ``turn``.
    counts = lines.groupBy("digest").agg(
        F.min("turn").alias("turn"), F.count("*").alias("n")
    )
    duplicate_digests = checkpoint_sized(counts.where("n > 1").drop("n"))
    earliest = lookup_join(lines, duplicate_digests, ["digest", "turn"], "left_semi")
    first_lines = checkpoint_sized(
        earliest.groupBy("digest").agg(
            F.expr("min(struct(key, line_no, line)) AS first")
        )
    )
    return checkpoint(
        lookup_join(lines, first_lines, ["digest"])
        .where("line != first.line")
        .selectExpr(
            "line",
            "struct(key, line_no) AS later",
            "struct(first.key, first.line_no) AS earlier",
        )
    )


@dataclass(frozen=True)
class _LineSimilarityJoin:
    """Similarity self-join over distinct word sets. A set's ``turn`` is its document's sort key."""

    texts: DataFrame
    lines: DataFrame
    threshold: Fraction
    family_lines: int

    def matches(self, sets: DataFrame) -> DataFrame:
        """Return each ``line`` similar to an earlier one, with their locations as ``later`` and ``earlier``."""
        num_postings, hot_words = self._measure_prefixes(sets)
        lanes = hot_words.frame.select("word", "lanes").toArrow()
        search = LaneSearch.of(float(self.threshold), self.family_lines, lanes)
        matched = self._within_lanes(sets, num_postings, search)
        if not len(lanes):
            return matched.frame
        postings = checkpoint(
            lookup_join(
                _prefix_postings(sets), hot_words.select("word"), ["word"], "left_semi"
            )
        )
        return _earliest_match_per_line(
            self._across_lanes(postings, matched).union(matched.frame)
        )

    def _measure_prefixes(self, sets: DataFrame) -> tuple[int, SizedTable]:
        """Estimate the total number of prefix postings and find each hot ``word`` that needs multiple ``lanes``."""
        one_in = max(self.family_lines // _SAMPLED_MEMBERS, 1)
        max_rows = PACKED_GROUP_ROWS.get(sets.sparkSession)
        counts = (
            _prefix_postings(sets.where(f"pmod(hash(line), {one_in}) = 0"))
            .groupBy("word")
            .count()
        )
        lanes = counts.selectExpr(
            "word", "count", f"ceil(count * {one_in} / {max_rows}) AS lanes"
        )
        summary = checkpoint_sized(
            lanes.groupBy(F.expr("if(lanes > 1, word, NULL) AS word"), "lanes").agg(
                F.sum("count").alias("n")
            ),
            postings=f"coalesce(sum(n), 0) * {one_in}",
            all_lanes="coalesce(sum(lanes), 0)",
        )
        hot_words = summary.where(
            f"lanes > {max(summary.measures['all_lanes'] // MAX_HOT_KEYS, 1)}"
        )
        return summary.measures["postings"], hot_words

    def _within_lanes(
        self, sets: DataFrame, num_postings: int, search: LaneSearch
    ) -> SizedTable:
        """Search each line's own lanes with a growing quota until it matches or runs out of candidates."""
        postings, quota = _prefix_postings(sets), 1
        candidates = checkpoint(
            search.candidates(
                sets.withColumn("waiting", F.lit(True)), num_postings, quota
            )
        )
        best_pairs = checkpoint(
            candidates.groupBy("a").agg(F.max_by("b", "promise").alias("b"))
        )
        matched = checkpoint_sized(self._verified(best_pairs))
        while (pending := _filter_unresolved_pairs(candidates, matched)).rows:
            resumed = _postings_for_paused_words(
                postings, pending.frame.where("paused")
            )
            quota = quota * _QUOTA_GROWTH
            new_pairs = checkpoint(
                search.candidates(
                    resumed.frame.withColumnRenamed("word", "prefix"),
                    resumed.rows,
                    quota,
                )
            )
            new_matches = self._verified(
                checkpoint(new_pairs.union(pending.frame).select("a", "b").distinct())
            )
            matched = checkpoint_sized(
                _earliest_match_per_line(new_matches.union(matched.frame))
            )
            postings = resumed.frame.drop("waiting")
            candidates = new_pairs.where("paused")
        return matched

    def _across_lanes(self, postings: DataFrame, matched: SizedTable) -> DataFrame:
        """Find cross-lane matches in ``postings`` for the lines that are not yet in ``matched``."""
        unmatched = lookup_join(postings, matched.select("line"), ["line"], "left_anti")
        hot_keys = HotKeys.between(
            self._postings(unmatched),
            self._postings(unmatched, as_smaller=True),
            ["bucket"],
        )
        pairs = [
            checkpoint(self._candidates(unmatched, hot_keys, part))
            for part in range(JOIN_PARTS)
        ]
        # A matched line needs no further match, but may still be the only earlier match of an unmatched line.
        matched_postings = self._postings(
            lookup_join(postings, matched.select("line"), ["line"], "left_semi")
        )
        pairs.append(
            self._followers(
                unmatched,
                checkpoint_sized(matched_postings.selectExpr("bucket", "set AS b")),
            )
        )
        return self._verified(checkpoint(union_all(pairs).distinct()))

    def _postings(self, postings: DataFrame, as_smaller: bool = False) -> DataFrame:
        """Key each ``set`` by one ``bucket`` per prefix word and size band in which it can match.

        Two sets are joined in the band of the smaller one, which needs only the shorter indexing prefix.
        Bitmaps are XOR-folded to the width the band needs, since zeros cost nothing to shuffle.
        """
        p, q = self.threshold.as_integer_ratio()
        min_size = "size" if as_smaller else f"({p}L * size + {q - 1}) div {q}"
        bands = f"sequence(int(log2({min_size} + 0.5D)), int(log2(size + 0.5D)))"
        bitmap = (
            "if(band < 6, bits0 ^ bits1 ^ bits2 ^ bits3, if(band < 7, bits0 ^ bits2, bits0)) AS bits0,"
            "if(band < 6, 0L, if(band < 7, bits1 ^ bits3, bits1)) AS bits1,"
            "if(band < 7, 0L, bits2) AS bits2, if(band < 7, 0L, bits3) AS bits3"
        )
        return (
            postings.selectExpr("*", f"explode({bands}) AS band")
            .where(
                self._suffices(
                    "rest", f"size + greatest({min_size}, shiftleft(1L, band))"
                )
            )
            .selectExpr(
                "shiftleft(bigint(hash(word)), 8) + band AS bucket",
                f"struct(line, turn, size, rest, {bitmap}) AS set",
            )
        )

    def _candidates(
        self, postings: DataFrame, hot_keys: HotKeys, part: int
    ) -> DataFrame:
        """Return the line pairs (``a``, ``b``) that pass the filters in one partition of the buckets."""
        part_filter = f"pmod(shiftright(bucket, 8), {JOIN_PARTS}) = {part}"
        probes = (
            self._postings(postings).where(part_filter).selectExpr("bucket", "set AS a")
        )
        index = (
            self._postings(postings, as_smaller=True)
            .where(part_filter)
            .selectExpr("bucket", "set AS b")
        )
        ordered = "a.size > b.size OR a.size = b.size AND a.line > b.line"
        return _distinct_line_pairs(
            hot_keys.join(probes, index, ["bucket"]).where(
                f"({ordered}) AND {self._filters}"
            )
        )

    def _followers(
        self, postings: DataFrame, matched_postings: SizedTable
    ) -> DataFrame:
        """Return candidate pairs of ``a`` from ``postings`` and ``b`` from ``matched_postings`` with no later ``turn``."""
        joined = lookup_join(
            self._postings(postings).selectExpr("bucket", "set AS a"),
            matched_postings,
            ["bucket"],
        )
        return _distinct_line_pairs(
            joined.where(f"a.turn >= b.turn AND a.line != b.line AND {self._filters}")
        )

    @property
    def _filters(self) -> str:
        """The length, positional and bitmap filters, each an upper bound on the overlap of sets ``a`` and ``b``."""
        hamming = " + ".join(
            f"bit_count(a.bits{i} ^ b.bits{i})" for i in range(BITMAP_WORDS)
        )
        bounds = (
            "least(a.size, b.size)",
            "least(a.rest, b.rest)",
            f"shiftright(a.size + b.size - ({hamming}), 1)",
        )
        return " AND ".join(
            self._suffices(bound, "a.size + b.size") for bound in bounds
        )

    def _suffices(self, overlap: str, size_sum: str) -> str:
        p, q = self.threshold.as_integer_ratio()
        return f"{p + q}L * ({overlap}) >= {p}L * ({size_sum})"

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs (``a``, ``b``) against their text and return the earliest match per line."""
        line_counts = checkpoint_sized(
            pairs.selectExpr("explode(array(a, b)) AS line").groupBy("line").count()
        )
        locations = lookup_join(
            self.lines.select("line", "key", "line_no"),
            line_counts.select("line"),
            ["line"],
            "left_semi",
        )
        lines_by_doc = checkpoint_sized(
            locations.groupBy("key").agg(
                F.expr("collect_list(struct(line, line_no)) AS wanted")
            )
        )
        docs = lookup_join(self.texts, lines_by_doc, ["key"], "left").where(
            "wanted IS NOT NULL"
        )
        extract_expr = "inline(transform(wanted, it -> struct(it.line, struct(key, it.line_no), lines[it.line_no])))"
        line_texts = checkpoint(
            docs.select(
                "key", "wanted", prevent_inlining(F.split("text", "\n")).alias("lines")
            ).selectExpr(f"{extract_expr} AS (line, place, text)")
        )
        hot_keys = HotKeys.find(line_counts.frame, ["line"], "max(count)")
        for side in "ab":
            pairs = hot_keys.join(
                pairs, line_texts.toDF(side, f"place_{side}", f"text_{side}"), [side]
            )
        overlaps = pairs.withColumn("overlap", word_overlap("text_a", "text_b"))
        return _earliest_match_per_line(
            overlaps.where(
                self._suffices("overlap.shared", "overlap.both_sizes")
            ).selectExpr(
                "if(place_a > place_b, a, b) AS line",
                "greatest(place_a, place_b) AS later",
                "least(place_a, place_b) AS earlier",
            )
        )


def _prefix_postings(sets: DataFrame) -> DataFrame:
    """Explode each set into one row per prefix ``word``. ``rest`` counts the words from that one onward."""
    width = PACKED_WORD_DTYPE.itemsize
    return sets.selectExpr(
        "*", f"explode(sequence(0, int(length(prefix) / {width}) - 1)) AS position"
    ).selectExpr(
        "* EXCEPT (prefix, position, rest)",
        f"substring(prefix, position * {width} + 1, {width}) AS word",
        "rest - position AS rest",
    )


def _filter_unresolved_pairs(pairs: DataFrame, matched: SizedTable) -> SizedTable:
    return checkpoint_sized(
        lookup_join(pairs, matched.select("line AS a"), ["a"], "left_anti")
    )


def _postings_for_paused_words(postings: DataFrame, paused: DataFrame) -> SizedTable:
    """Return all postings for words with a ``paused`` search, flagging the paused lines' own as ``waiting``."""
    paused_keys = checkpoint_sized(
        paused.selectExpr("word", "a AS line", "true AS waiting").distinct()
    )
    filtered = lookup_join(
        postings,
        checkpoint_sized(paused_keys.frame.select("word").distinct()),
        ["word"],
        "left_semi",
    )
    return checkpoint_sized(
        lookup_join(filtered, paused_keys, ["word", "line"], "left").fillna(
            {"waiting": False}
        )
    )


def _distinct_line_pairs(candidates: DataFrame) -> DataFrame:
    return candidates.selectExpr("a.line AS a", "b.line AS b").distinct()


def _earliest_match_per_line(matches: DataFrame) -> DataFrame:
    return matches.groupBy("line", "later").agg(F.min("earlier").alias("earlier"))


def _drop_lines(texts: DataFrame, removed: SizedTable) -> DataFrame:
    joined = lookup_join(texts, removed, ["key"], "left")
    remaining = "transform(array_except(sequence(0, size(lines) - 1), removed.line_no), number -> lines[number])"
    return joined.select(
        "*", prevent_inlining(F.split("text", "\n")).alias("lines")
    ).selectExpr(
        "key.doc_id",
        f"if(removed IS NULL, text, array_join({remaining}, '\\n')) AS text",
        "bigint(size(lines)) AS n_lines",
        "coalesce(removed, array()) AS removed",
    )
