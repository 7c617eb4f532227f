"""Bucket keys that search methods generate for the similarity join."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from samewise.operators.similarity.bounds import BITMAP_COLUMNS
from samewise.operators.similarity.token_sets import TokenSets
from samewise.storage import SizedTable

KEY_COLUMNS = [
    "bucket",
    "role",
    "set_no",
    "mass",
    "reach",
    "mapped",
    "lightest",
    *BITMAP_COLUMNS,
]

# Columns that each key row inherits from its set.
SET_METADATA_EXPRS = ["set_no", "mass", "copies_a > 0 AS in_a", "copies_b > 0 AS in_b"]

# Columns for keys of unweighted sets that carry no positional information about the overlap.
WHOLE_SET_KEY_EXPRS = ["0 AS role", "mass AS reach", "mass AS mapped", "1 AS lightest"]


@dataclass(frozen=True)
class BucketKeys:
    """Bucket key rows. Two sets are a candidate pair if they share a ``bucket`` with opposite ``role`` values.

    Each row has the flags ``in_a`` and ``in_b`` and the inputs to the candidate filters: the set's
    total weight (``mass``), an upper bound on the overlap of a match found through this key (``reach``),
    its bitmap, and the total (``mapped``) and minimum (``lightest``) weight of the tokens in that
    bitmap. ``crowded`` flags rows in potentially skewed buckets, which hold up to ``crowded_rows`` rows.
    If only a sample is flagged, each flagged row represents ``crowded_weight`` rows.
    """

    table: SizedTable
    crowded_rows: int
    crowded_weight: int = 1

    def side(self, side: str, condition: str = "true") -> DataFrame:
        """Return the rows of side ``a`` or ``b`` that satisfy ``condition``, prepared for the join."""
        return with_side_suffix(
            self.table.frame.where(f"in_{side} AND {condition}"), side
        )


def with_side_suffix(keys: DataFrame, side: str, *extra_cols: str) -> DataFrame:
    """Select the key columns and ``extra_cols`` with a side suffix, and add the join key ``meeting``."""
    return keys.selectExpr(
        f"xxhash64(bucket, {'role' if side == 'a' else '-role'}) AS meeting",
        *(
            f"{name} AS {name}_{side}"
            for name in keys.columns
            if name in (*KEY_COLUMNS, *extra_cols)
        ),
    )


class SearchMethod(Protocol):
    """A candidate generation strategy that assigns similar sets to the same buckets."""

    def keys(self, sets: TokenSets, max_distance: float) -> BucketKeys: ...
