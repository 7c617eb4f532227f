"""Column expressions that normalize RDF terms for comparison across namespaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from samewise.functions.text import TRIM_CHARS, if_trimmed, strip_blanks


def last_segment(path: Column | str) -> Column:
    """Return the last non-empty ``/``-separated segment, or an empty string if there is none."""
    return F.substring_index(F.rtrim(path, F.lit("/")), "/", -1)


def local_name(iri: Column | str) -> Column:
    """Return a resource's name without its namespace. ``#`` is not treated as a separator."""
    return if_trimmed(
        F.substring_index(iri, "/", -1),
        otherwise=F.btrim(last_segment(iri), F.lit(TRIM_CHARS)),
    )


def predicate_name(iri: Column | str) -> Column:
    """Return a predicate's name without its namespace, which may end in ``/`` or ``#``."""
    name = F.substring_index(F.substring_index(iri, "/", -1), "#", -1)
    return if_trimmed(
        name,
        otherwise=F.btrim(last_segment(F.translate(iri, "#", "/")), F.lit(TRIM_CHARS)),
    )


def clean_literal(text: Column | str) -> Column:
    """Trim a literal's text and remove its colons."""
    return F.replace(strip_blanks(text), F.lit(":"))


def name_pieces(name: Column | str) -> Column:
    """Split an entity name on underscores, preserving case and dropping only trailing empty tokens."""
    trimmed = F.rtrim(name, F.lit("_"))
    return F.when(trimmed != "", F.split(trimmed, "_")).otherwise(F.array())


def tokenize_name(name: Column | str) -> Column:
    """Split a name into lowercase tokens after percent-decoding it and removing a trailing ``(qualifier)``."""
    decoded = F.coalesce(
        F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name
    )
    return F.array_remove(
        F.split(F.regexp_replace(F.lower(decoded), r"_\([^()]*\)\z", ""), "_"), ""
    )


def name_set(name: Column | str) -> Column:
    """Return the distinct underscore-separated tokens of an entity name."""
    return F.array_distinct(name_pieces(name))


def strip_object_prefix(obj: Column | str) -> Column:
    """Remove an object's prefix, so that ``Category:Cities`` becomes ``Cities``."""
    return F.substring_index(obj, ":", -1)


def object_tokens(obj: Column | str) -> Column:
    """Split an object's unprefixed value on spaces, preserving case."""
    return F.array_remove(F.split(strip_object_prefix(obj), " "), "")


def common_object_tokens(left: Column | str, right: Column | str) -> Column:
    """Return the distinct tokens of ``left`` for predicates also in ``right``. Both map predicates to tokens."""
    tokens_by_predicate = F.map_zip_with(
        left, right, lambda _, a, b: F.when(b.isNotNull(), a)
    )
    return F.array_distinct(
        F.flatten(F.array_compact(F.map_values(tokens_by_predicate)))
    )
