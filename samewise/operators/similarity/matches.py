"""Matches between distinct token sets and their expansion to id pairs."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.operators.ranking import top_k_per_group
from samewise.operators.sides import union_all
from samewise.operators.skew import HotKeys, lookup_join
from samewise.storage import SizedTable, checkpoint, checkpoint_sized

PAIR_COLUMNS = ["digest_a", "digest_b", "copies_a", "copies_b", "distance"]


@dataclass(frozen=True)
class SetMatches:
    """Matching sets: ``pairs`` has ``distance`` and each side's ``digest``, ``tokens`` and ``copies``.

    ``n_agree`` counts a pair's bucket collisions, which for MinHash is the number of matching hash tables.
    ``members`` maps ``a`` and ``b`` to tables of ``id`` and ``digest``. ``skewed`` indicates that a
    set may have very many duplicates or matches. Only ``row_pairs`` and ``id_pairs`` produce the full
    cross product of duplicates; the other methods scale with the sum of the duplicate counts.
    """

    pairs: DataFrame
    members: dict[str, SizedTable]
    skewed: bool
    n_row_pairs: float | None = None

    def row_pairs(self, *extra_cols: str) -> DataFrame:
        """Return ``id_a``, ``id_b``, ``distance`` and ``extra_cols`` for each matching pair of rows."""
        pairs = self.pairs.selectExpr(*PAIR_COLUMNS, *extra_cols)
        hot_keys = {"a": HotKeys(), "b": HotKeys()}
        if self.skewed:
            pairs = checkpoint(pairs) if self.n_row_pairs is None else pairs
            hot_keys["a"] = HotKeys.find(
                pairs, ["digest_a"], "count(*)", "max(copies_a)"
            )
            hot_keys["b"] = HotKeys.find(
                pairs, ["digest_b"], "sum(copies_a)", "max(copies_b)"
            )
        for side, members in self.members.items():
            members = members.select(f"id AS id_{side}", f"digest AS digest_{side}")
            pairs = hot_keys[side].attach(pairs, members, [f"digest_{side}"])
        return pairs.selectExpr("id_a", "id_b", "distance", *extra_cols)

    def id_pairs(self) -> DataFrame:
        """Return ``id_a``, ``id_b`` and the minimum ``distance`` between their rows."""
        return (
            self.row_pairs()
            .groupBy("id_a", "id_b")
            .agg(F.expr("min(distance) AS distance"))
        )

    def matched_ids(self, side: str) -> DataFrame:
        """Return each distinct ``id`` on ``side`` that has at least one match."""
        matched = checkpoint_sized(
            self.pairs.selectExpr(f"digest_{side} AS digest").distinct()
        )
        return (
            lookup_join(self.members[side].frame, matched, ["digest"], "left_semi")
            .select("id")
            .distinct()
        )

    def nearest(self, side: str, k: int) -> DataFrame:
        """Return the ``k`` nearest matches per id on ``side``, ranked in ``place`` with ties broken by id."""
        other_side = "b" if side == "a" else "a"
        matches = self.stored()
        if matches.copies_multiply():
            matches = matches._with_first_ids(other_side, k)
        return top_k_per_group(
            matches.id_pairs(), [f"id_{side}"], ["distance", f"id_{other_side}"], k
        )

    def spanning_pairs(self) -> DataFrame:
        """Return ``id_a``, ``id_b`` edges, possibly repeated, with the same connected components as ``id_pairs``."""
        matches = self.stored()
        parts = (
            [matches._with_first_ids(side, 1) for side in "ab"]
            if matches.copies_multiply()
            else [matches]
        )
        return union_all(part.row_pairs() for part in parts).select("id_a", "id_b")

    def stored(self) -> "SetMatches":
        """Checkpoint the matches for reuse, dropping their tokens."""
        if self.n_row_pairs is not None:
            return self
        pairs = checkpoint_sized(
            self.pairs.select(*PAIR_COLUMNS), listed="sum(double(copies_a) * copies_b)"
        )
        return replace(
            self, pairs=pairs.frame, n_row_pairs=pairs.measures["listed"] or 0
        )

    def copies_multiply(self) -> bool:
        """Return whether row pairs outnumber member rows, making full expansion costly. Requires ``stored()``."""
        return self.n_row_pairs > sum(members.rows for members in self.members.values())

    def _with_first_ids(self, side: str, k: int) -> "SetMatches":
        """Keep only the ``k`` smallest ids of each set on ``side``."""
        top_members = self.members[side].narrowed(
            lambda df: top_k_per_group(df.distinct(), ["digest"], ["id"], k).drop(
                "place"
            )
        )
        pairs = self.pairs.withColumn(
            f"copies_{side}", F.expr(f"least(copies_{side}, {k})")
        )
        return replace(self, pairs=pairs, members={**self.members, side: top_members})
