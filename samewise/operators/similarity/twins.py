"""Grouping of duplicate ids (ids with identical token sets), so that their links can be counted per group."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samewise.operators.ranking import with_global_row_number
from samewise.operators.sides import suffixed
from samewise.operators.similarity.matches import SetMatches
from samewise.operators.skew import lookup_join
from samewise.storage import SizedTable, checkpoint, checkpoint_sized

_BLOCK_FIELDS = {"first": "first", "n_twins": "n"}


@dataclass(frozen=True)
class TwinLinks:
    """Links between groups of duplicate ids. A ``block`` represents all links between two groups.

    ``twins`` maps each side to the result of ``find_duplicate_ids``, and ``grouped`` has one id per group.
    """

    twins: dict[str, SizedTable]
    grouped: SetMatches

    @classmethod
    def of(cls, matches: SetMatches, group_key_a: Column | None = None) -> "TwinLinks":
        """Group the duplicate ids on each side. Side a ids that differ in ``group_key_a`` are never grouped."""
        duplicates = {
            "a": find_duplicate_ids(matches.members["a"], group_key_a),
            "b": find_duplicate_ids(matches.members["b"]),
        }
        return cls(
            duplicates,
            replace(
                matches,
                members={
                    s: collapse_duplicate_ids(matches.members[s], duplicates[s])
                    for s in "ab"
                },
            ),
        )

    def blocks(self, *min_cols: str) -> DataFrame:
        """Return each block's ``first`` id and size ``n`` per side, and its minimum ``distance`` and ``min_cols``."""
        group_cols = [
            F.expr(f"id_{s}.{field} AS {name}_{s}")
            for field, name in _BLOCK_FIELDS.items()
            for s in "ab"
        ]
        min_aggs = (F.min(name).alias(name) for name in ("distance", *min_cols))
        return self.grouped.row_pairs(*min_cols).groupBy(*group_cols).agg(*min_aggs)

    def numbered(self) -> tuple[DataFrame, dict[str, SizedTable]]:
        """Return the blocks with each side's ``start``, and a table of ``id``, ``first`` and ``place`` per side.

        These columns all have a side suffix. ``place`` is a row number: a group's ids are numbered
        consecutively in ascending order, beginning at its ``start``.
        """
        blocks, positions = checkpoint(self.blocks()), {}
        for side, duplicates in self.twins.items():
            numbered = with_global_row_number(
                duplicates.frame.drop("n_twins"), [F.col("first"), F.col("id")], "place"
            )
            positions[side] = replace(duplicates, frame=suffixed(numbered, side))
            join_key = f"first_{side}"
            offsets = (
                positions[side]
                .where(f"id_{side} = {join_key}")
                .select(join_key, f"place_{side} AS start_{side}")
            )
            blocks = lookup_join(blocks, offsets, [join_key])
        return blocks, positions


def find_duplicate_ids(
    members: SizedTable, group_key: Column | None = None
) -> SizedTable:
    """Group ids with identical token sets, given a table of ``id`` and ``digest``.

    Return each ``id`` with its group's minimum id ``first`` and size ``n_twins``.
    ``group_key`` is an optional expression over ``id`` used as an additional grouping key.
    """
    fingerprints = checkpoint(
        members.frame.distinct()
        .groupBy("id")
        .agg(
            F.expr(
                "struct(bit_xor(xxhash64(1, digest)), bit_xor(xxhash64(2, digest))) AS holding"
            )
        )
        .withColumn("kind", F.lit(0) if group_key is None else group_key)
    )
    groups = fingerprints.groupBy("holding", "kind").agg(
        F.expr("min(id) AS first"), F.expr("count(*) AS n_twins")
    )
    grouped = lookup_join(fingerprints, checkpoint_sized(groups), ["holding", "kind"])
    return checkpoint_sized(grouped.select("id", "first", "n_twins"))


def collapse_duplicate_ids(members: SizedTable, duplicates: SizedTable) -> SizedTable:
    """Replace each group of duplicate ids in ``members`` with the single id ``struct<first, n_twins>``."""
    representatives = lookup_join(members.frame, duplicates.where("id = first"), ["id"])
    return checkpoint_sized(
        representatives.selectExpr("struct(first, n_twins) AS id", "digest").distinct()
    )
