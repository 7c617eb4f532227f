"""Feature engineering for matching offers, publications and graph entities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samewise.functions.measures import containment, jaccard
from samewise.functions.text import price_cents, tokenize

# Token types in an offer name: a size such as 64gb, a model code, and any other word.
OFFER_TOKEN_PATTERNS = {
    "size": r"\A\d+[a-z]{1,4}\z",
    "code": r"\A[a-z]+\d",
    "word": r"\A[a-z]{3,}\z",
}

# Matches the separator after the series prefix in a model code such as "DSC-W55" or "DSC W55".
CODE_SEPARATOR_PATTERN = r"(?<=\w)-(?=\w)|(?<=\b[A-Z]{2,3}) (?=[A-Z]*\d)"

# Words that are too common in venues and author lists to indicate a match.
VENUE_STOP_WORDS = (
    "conference",
    "in",
    "journal",
    "letters",
    "of",
    "on",
    "proc",
    "proceedings",
    "the",
    "workshop",
)
AUTHOR_STOP_WORDS = ("al", "and", "et")

# Accented Latin letters and their ASCII equivalents.
ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöøšùúûüýž"
UNACCENTED_CHARS = "aaaaaaceeeeiiiinoooooosuuuuyz"


def with_offer_features(pairs: DataFrame) -> DataFrame:
    """Add ``features`` to the ``get_closest_row_pairs`` output for offers with a name, description and price.

    Product variants differ by a model code, a size or a single word. The features therefore count, by
    token type, the name tokens present in or missing from the other offer, and compare the prices.
    """

    def tokenize_offer(text_expr: str) -> Column:
        return F.array_distinct(
            tokenize(F.regexp_replace(F.expr(text_expr), CODE_SEPARATOR_PATTERN, ""))
        )

    def log_token_count(column: str, pattern: str) -> Column:
        return F.log1p(F.size(F.filter(column, lambda token: token.rlike(pattern))))

    parsed_cols = {}
    for side in "ab":
        parsed_cols[f"name_{side}"] = tokenize_offer(f"concat_ws(' ', {side}.name)")
        parsed_cols[f"text_{side}"] = tokenize_offer(
            f"concat_ws(' ', {side}.name, {side}.description)"
        )
        parsed_cols[f"cents_{side}"] = price_cents(f"{side}.price")
    count_features = {
        f"{token_type}_{column}": log_token_count(column, pattern)
        for token_type, pattern in OFFER_TOKEN_PATTERNS.items()
        for column in ("confirmed", "only_a", "only_b")
    }
    conflict_features = [
        f"least({token_type}_only_a, {token_type}_only_b)"
        for token_type in OFFER_TOKEN_PATTERNS
    ]
    price_features = ["coalesce(least(price_gap, 1), 0)", "int(price_gap IS NULL)"]
    return (
        pairs.withColumns(parsed_cols)
        .selectExpr(
            "*",
            "array_union(array_intersect(name_a, text_b), array_intersect(name_b, text_a)) AS confirmed",
            "array_except(name_a, text_b) AS only_a",
            "array_except(name_b, text_a) AS only_b",
            "abs(ln(cents_a + 1) - ln(cents_b + 1)) AS price_gap",
        )
        .withColumns(count_features)
        .selectExpr(
            *pairs.columns,
            _features_sql(
                "distance", *count_features, *conflict_features, *price_features
            ),
        )
        .drop("a", "b")
    )


def with_entity_features(pairs: DataFrame) -> DataFrame:
    """Add ``features`` to scored entity pairs: the three measures, their products and an exact-match flag."""
    measures = ["name_distance", "pred_sim", "obj_sim"]
    quadratic_terms = [
        f"{first} * {second}"
        for i, first in enumerate(measures)
        for second in measures[i:]
    ]
    return pairs.selectExpr(
        "*", _features_sql(*measures, *quadratic_terms, "int(entity_a = entity_b)")
    )


def publication_agreement() -> dict[str, Column]:
    """Return per-attribute agreement levels for rows ``a`` and ``b``: 0 is lowest, null if either value is missing."""
    title_a, title_b = (_distinct_tokens(f"{side}.title", "[a-z0-9]+") for side in "ab")
    authors_a, authors_b = (
        _distinct_tokens(f"{side}.authors", "[a-z]{2,}", AUTHOR_STOP_WORDS)
        for side in "ab"
    )
    venue_a, venue_b = (
        _distinct_tokens(f"{side}.venue", "[a-z]+", VENUE_STOP_WORDS) for side in "ab"
    )
    is_abbreviated = _is_abbreviation(venue_a, venue_b) | _is_abbreviation(
        venue_b, venue_a
    )
    is_same_venue = (containment(venue_a, venue_b) >= 0.5) | is_abbreviated
    year_diff = F.abs(_two_digit_year("a.pub_year") - _two_digit_year("b.pub_year"))
    return {
        "title": _overlap_level(title_a, title_b),
        "authors": _overlap_level(authors_a, authors_b),
        "venue": is_same_venue.cast("int"),
        "pub_year": F.when(year_diff == 0, 2)
        .when(year_diff.isin(1, 99), 1)
        .when(year_diff > 1, 0),
    }


def _features_sql(*expressions: str) -> str:
    return f"CAST(array({', '.join(expressions)}) AS array<double>) AS features"


def _distinct_tokens(
    column: str, pattern: str, stop_words: tuple[str, ...] = ()
) -> Column:
    tokens = tokenize(
        F.translate(F.lower(column), ACCENTED_CHARS, UNACCENTED_CHARS), pattern
    )
    return (
        F.array_except(tokens, F.lit(list(stop_words)))
        if stop_words
        else F.array_distinct(tokens)
    )


def _overlap_level(left: Column, right: Column) -> Column:
    """Return 3 for equal sets, 2 if one is a subset of the other, 1 if containment is at least 0.75, else 0."""
    overlap = containment(left, right)
    return (
        (overlap >= 0.75).cast("int")
        + (overlap == 1).cast("int")
        + (jaccard(left, right) == 1).cast("int")
    )


def _is_abbreviation(short: Column, long: Column) -> Column:
    """Return whether ``short`` is a single word that is a subsequence of ``long`` with the same first letter."""
    acronym = F.array_join(short, "")
    full_name = F.array_join(long, "")

    def find_next(position: Column, letter: Column) -> Column:
        return F.when(
            position > 0, F.position(letter, full_name, position + 1)
        ).otherwise(0)

    first_position = full_name.startswith(F.substring(acronym, 1, 1)).cast("int")
    remaining_letters = F.regexp_extract_all(acronym, F.lit("(?<=.)."), 0)
    return (F.array_size(short) == 1) & (
        F.aggregate(remaining_letters, first_position, find_next) > 0
    )


def _two_digit_year(column: str) -> Column:
    """Extract the last two digits of the year, since formats such as ``'99`` omit the century."""
    return F.regexp_extract(F.col(column).cast("string"), r"(\d\d)\D*\z", 1).try_cast(
        "int"
    )
