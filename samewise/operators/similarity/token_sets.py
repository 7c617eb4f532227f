"""Deduplicated token sets from two sources, so that duplicate records are compared only once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.storage import SizedTable, checkpoint_grouped, checkpoint_sized, size_sql

TOKEN_SET_EXPR = "sort_array(array_distinct(tokens))"


@dataclass(frozen=True)
class TokenSets:
    """Distinct token sets and the record ids that map to them.

    ``members`` has ``id_a``, ``id_b`` and the ``digest`` of the row's set; an id is null for a row
    from the other side. ``sets`` has ``set_no``, ``digest``, sorted ``tokens``, their total weight
    ``mass``, and the member row counts ``copies_a`` and ``copies_b``. Weighted sets also have
    ``weights``, aligned with ``tokens``; otherwise every token has weight 1. ``most_copies`` is the
    maximum member count of any set on either side. ``sets`` is partitioned by ``digest`` to avoid
    shuffling the tokens again.
    """

    members: SizedTable
    sets: SizedTable
    most_copies: int

    @classmethod
    def of(cls, left: DataFrame, right: DataFrame) -> "TokenSets":
        """Build token sets from two tables of ``id`` and ``tokens``, skipping rows with no id or no tokens."""
        left = left.selectExpr("id AS id_a", f"{TOKEN_SET_EXPR} AS tokens")
        right = right.selectExpr("id AS id_b", f"{TOKEN_SET_EXPR} AS tokens")
        return cls.of_rows(left.unionByName(right, allowMissingColumns=True))

    @classmethod
    def of_one(cls, profiles: DataFrame) -> "TokenSets":
        """Build token sets from one table of ``id`` and ``tokens``, usable as either side of a join."""
        return cls.of_rows(
            profiles.selectExpr(
                "id AS id_a", "id AS id_b", f"{TOKEN_SET_EXPR} AS tokens"
            )
        )

    @classmethod
    def of_rows(cls, df: DataFrame) -> "TokenSets":
        """Build token sets from rows of ``id_a``, ``id_b``, sorted distinct ``tokens`` and optional ``weights``."""
        is_weighted = "weights" in df.columns
        content_cols = ["tokens", "weights"] if is_weighted else ["tokens"]
        total_weight_sql = (
            "aggregate(weights, 0D, (total, weight) -> total + weight)"
            if is_weighted
            else "size(tokens)"
        )
        # Arrays add padding and an 8-byte word per token, so store and shuffle the tokens as one JSON string.
        parsed_tokens = F.from_json("tokens", df.schema["tokens"].dataType)
        df = df.withColumn("tokens", F.to_json("tokens")).selectExpr(
            "*", "unhex(md5(tokens)) AS digest"
        )
        member_bytes = size_sql(df.drop(*content_cols))
        checkpointed = checkpoint_sized(
            df, member_bytes=member_bytes, rows_a="count(id_a)", rows_b="count(id_b)"
        )
        # Filtering after the checkpoint keeps Spark from tokenizing a second time for the filter.
        valid_rows = checkpointed.frame.where(
            "tokens != '[]' AND (id_a IS NOT NULL OR id_b IS NOT NULL)"
        )
        content_aggs = (F.first(name).alias(name) for name in content_cols)
        sets = checkpoint_grouped(
            valid_rows.groupBy("digest")
            .agg(
                *content_aggs,
                F.expr("count(id_a) AS copies_a"),
                F.expr("count(id_b) AS copies_b"),
            )
            .withColumn("tokens", parsed_tokens)
            .selectExpr(
                "*",
                f"{total_weight_sql} AS mass",
                "monotonically_increasing_id() AS set_no",
            ),
            checkpointed.bytes,
            most_copies="coalesce(max(greatest(copies_a, copies_b)), 0)",
        )
        members = SizedTable(
            valid_rows.drop(*content_cols),
            checkpointed.rows,
            checkpointed.measures["member_bytes"],
            checkpointed.measures,
        )
        return cls(members, sets, sets.measures["most_copies"])

    @property
    def weighted(self) -> bool:
        return "weights" in self.sets.frame.columns

    def count_rows(self, side: str) -> int:
        """Return the number of input rows with a non-null id on one side, including rows without tokens."""
        return self.members.measures[f"rows_{side}"]

    def count_tokens(self) -> int:
        """Count the distinct tokens across both sides."""
        return self.sets.frame.selectExpr("explode(tokens)").distinct().count()

    def members_on(self, side: str) -> SizedTable:
        """Return ``id`` and ``digest`` for the rows of side ``a`` or ``b``."""
        return self.members.select(f"id_{side} AS id", "digest").where("id IS NOT NULL")

    def sets_on(self, side: str) -> SizedTable:
        """Return the sets of side ``a`` or ``b``, with the side suffix on every column."""
        shared_cols = (
            name for name in self.sets.frame.columns if not name.startswith("copies_")
        )
        return self.sets.where(f"copies_{side} > 0").select(
            f"copies_{side}", *(f"{name} AS {name}_{side}" for name in shared_cols)
        )
