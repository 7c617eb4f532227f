"""SQL expressions that prune candidate pairs without comparing their tokens.

Each filter computes an upper bound on the overlap and applies the same comparison as the final
verification, so floating-point rounding can never make a filter stricter than that verification.

Each token sets one bit in its set's 256-bit bitmap. A bit set in only one of two bitmaps implies a
token that the sets do not share (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
"""

BITMAP_COLUMNS = ["bits0", "bits1", "bits2", "bits3"]


def within_distance_sql(overlap: str, union: str, max_distance: float) -> str:
    """Return a SQL predicate that checks whether the Jaccard distance is below ``max_distance``."""
    return f"(1 - ({overlap}) / ({union}) < {float(max_distance)!r}D)"


def bitmap_aggregates(token_hash: str) -> list[str]:
    """Return SQL aggregates that build a set's bitmap from one row per token."""
    return [
        f"bit_or({_bit_mask_sql(token_hash, word)}) AS {name}"
        for word, name in enumerate(BITMAP_COLUMNS)
    ]


def bitmap_of_array(token_hashes: str) -> list[str]:
    """Return SQL expressions that build a set's bitmap from an array of token hashes."""
    return [
        f"aggregate({token_hashes}, 0L, (bits, token) -> bits | {_bit_mask_sql('token', word)}) AS {name}"
        for word, name in enumerate(BITMAP_COLUMNS)
    ]


def _bit_mask_sql(token_hash: str, word: int) -> str:
    in_word = f"pmod(shiftright({token_hash}, 6), {len(BITMAP_COLUMNS)}) = {word}"
    return f"if({in_word}, shiftleft(1L, int({token_hash} & 63)), 0L)"


def candidate_filter_sql(max_distance: float) -> str:
    """Return a SQL predicate that checks whether two key rows (suffixed ``_a`` and ``_b``) can match."""

    def bitmap_bound_sql(side: str, other_side: str) -> str:
        unshared_bits = " + ".join(
            f"bit_count({column}_{side} & ~{column}_{other_side})"
            for column in BITMAP_COLUMNS
        )
        return f"mapped_{side} - lightest_{side} * ({unshared_bits})"

    bounds = [
        "least(reach_a, reach_b)",
        bitmap_bound_sql("a", "b"),
        bitmap_bound_sql("b", "a"),
    ]
    return " AND ".join(
        within_distance_sql(bound, f"mass_a + mass_b - ({bound})", max_distance)
        for bound in bounds
    )
