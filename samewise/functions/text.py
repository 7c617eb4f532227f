"""Column expressions for tokenizing free text."""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of ASCII letters, digits, underscores and hyphens.
TOKEN_PATTERN = r"[\w\-]+"

# Space and all control characters below it (0x00 to 0x20).
TRIM_CHARS = "".join(map(chr, range(0x21)))

# Text that is safe in a SQL string literal without escaping. Quotes, backslashes and ${...} are not.
_SAFE_LITERAL_PATTERN = re.compile(r"[\w./:=-]*")


def strip_blanks(text: Column | str) -> Column:
    """Remove leading and trailing spaces and control characters."""
    return if_trimmed(F.trim(text), otherwise=F.btrim(text, F.lit(TRIM_CHARS)))


def if_trimmed(text: Column, otherwise: Column) -> Column:
    """Return ``text`` if both ends are visible characters, else ``otherwise``. Avoids a costly trim on most rows."""
    return F.when(F.least(text, F.substring(text, -1, 1)) >= "!", text).otherwise(
        otherwise
    )


def tokenize(text: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Lowercase ``text`` and extract all matches of ``pattern``, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def isin_sql(expr: str, values: Collection[str]) -> str:
    """Build a SQL predicate testing whether ``expr`` is in ``values``. Avoids the per-value JVM call of ``isin``."""
    literals = (
        (
            f"'{text}'"
            if _SAFE_LITERAL_PATTERN.fullmatch(text)
            else f"string(X'{text.encode().hex()}')"
        )
        for text in values
    )
    return f"{expr} IN ({', '.join(literals)})" if values else "false"


def remove_stop_words(tokens: Column | str, stop_words: Collection[str]) -> Column:
    """Remove stop words, preserving order and duplicates among the remaining tokens."""
    return F.call_function(
        "filter", tokens, F.expr(f"token -> NOT {isin_sql('token', stop_words)}")
    )


def content_tokens(text: Column | str, stop_words: Collection[str]) -> Column:
    """Tokenize ``text`` and remove stop words."""
    return remove_stop_words(tokenize(text), stop_words)


def character_grams(text: Column | str, width: int = 3) -> Column:
    """Return all character n-grams of length ``width`` after lowercasing and keeping only a-z and 0-9."""
    normalized = F.regexp_replace(F.lower(text), "[^a-z0-9]+", "")
    return F.regexp_extract_all(normalized, F.lit(f"(?=(.{{{width}}}))"), 1)


def price_cents(price: Column | str) -> Column:
    """Parse a formatted dollar price such as ``$1,299.5`` into cents, or null if it is malformed."""
    amount = F.regexp_extract(
        F.translate(price, " $,", ""), r"\A[0-9]{1,12}(\.[0-9]{1,2})?\z", 0
    )
    return (amount.try_cast("decimal(14,2)") * 100).cast("long")
