"""Similarity measures between token arrays. Tokens must be distinct unless otherwise noted."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity: 0 if both sets are empty, null if either is null."""
    intersection_size = F.array_size(F.array_intersect(left, right))
    return intersection_size / F.greatest(
        F.array_size(left) + F.array_size(right) - intersection_size, F.lit(1)
    )


def jaccard_distance(left: Column | str, right: Column | str) -> Column:
    """Return ``1 - jaccard`` in double precision."""
    return 1 - jaccard(left, right)


def count_occurrences(items: Column | str, item: Column) -> Column:
    """Count the occurrences of ``item`` in an array."""
    return F.size(items) - F.size(F.array_remove(items, item))


def multiset_jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two multisets, each given as a map from item to count."""

    def sum_counts(counts: Column) -> Column:
        return F.aggregate(
            F.map_values(counts), F.lit(0).cast("long"), lambda acc, count: acc + count
        )

    overlap = sum_counts(
        F.map_zip_with(
            left, right, lambda _, a, b: F.least(F.zeroifnull(a), F.zeroifnull(b))
        )
    )
    return overlap / F.greatest(
        sum_counts(F.map_zip_with(left, right, lambda _, a, b: F.greatest(a, b))),
        F.lit(1),
    )


def containment(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of the smaller set contained in the other, or null if either is empty or null."""
    intersection_size = F.array_size(F.array_intersect(left, right))
    return F.try_divide(
        intersection_size, F.least(F.array_size(left), F.array_size(right))
    )
