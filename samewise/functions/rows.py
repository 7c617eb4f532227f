"""Row-level column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, escaping the dots and backticks that file headers can contain."""
    return F.col("`" + name.replace("`", "``") + "`")


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so that Spark does not recompute it in each downstream filter or expression.

    The optimizer inlines an ordinary alias wherever it is used, but never a generator's output.
    """
    return F.explode(F.array(value))


def row_digest(columns: Sequence[str]) -> Column:
    """Return a 16-byte MD5 digest of the columns. Nulls are equal to each other and distinct from any string."""
    return F.unhex(
        F.md5(
            F.to_json(F.array(*(quoted_col(name).cast("string") for name in columns)))
        )
    )


def in_quarter_sample(key: Column | str) -> Column:
    """Return whether the key is in a deterministic 25% sample: keys whose MD5 starts with 0 to 3."""
    return F.md5(F.concat_ws("", key)) < "4"
