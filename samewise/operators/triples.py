"""Cleaning of triple tables and their conversion to entity attributes.

A triple table has the ``TRIPLE_COLUMNS``. Any additional column, such as ``side``, is passed through.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samewise.functions.terms import clean_literal, local_name, predicate_name
from samewise.storage import checkpoint

TRIPLE_COLUMNS = [
    "subject",
    "subject_kind",
    "predicate",
    "object",
    "object_kind",
    "lang",
    "datatype",
]

# Case-sensitive substrings of predicates that describe a wiki page rather than its topic.
METADATA_PREDICATES = (
    "owl:sameas",
    "wikiPageID",
    "wikiPageRevisionID",
    "wikiPageRevisionLink",
    "wikiPageUsesTemplate",
    "wikiPageHistoryLink",
    "wikiPageExternalLink",
    "wikiPageEditLink",
    "wikiPageExtracted",
    "wikiPageLength",
    "wikiPageModified",
    "wikiPageOutDegree",
    "wikiPageRedirects",
)


@dataclass(frozen=True)
class TripleFilter:
    """Rules for selecting the triples that describe an entity.

    Add ``owl#sameAs`` to ``housekeeping`` if declared links must not count as evidence.
    """

    housekeeping: Sequence[str] = METADATA_PREDICATES
    language: str = "en"

    def has_blank_node(self) -> Column:
        return F.expr("subject_kind != 'iri' OR object_kind NOT IN ('iri', 'literal')")

    def is_housekeeping(self) -> Column:
        """Check whether the predicate contains any metadata substring, prefiltering on their few distinct prefixes."""

        def contains_any(substrings: Iterable[str]) -> Column:
            return reduce(
                or_, map(F.col("predicate").contains, substrings), F.lit(False)
            )

        return contains_any(
            sorted({substring[:4] for substring in self.housekeeping})
        ) & contains_any(self.housekeeping)

    def is_foreign(self) -> Column:
        """Check whether the object is a literal with a language tag that is not exactly ``language``."""
        return F.expr("object_kind = 'literal'") & ~F.expr("coalesce(lang, '')").isin(
            "", self.language
        )

    def keeps(self) -> Column:
        return ~(self.has_blank_node() | self.is_foreign() | self.is_housekeeping())

    def outcome(self) -> Column:
        """Return the first reason to drop the triple, or ``kept`` if there is none."""
        return (
            F.when(self.has_blank_node(), "blank_node")
            .when(self.is_housekeeping(), "housekeeping")
            .when(self.is_foreign(), "language")
            .otherwise("kept")
        )


DEFAULT_FILTER = TripleFilter()


def get_passthrough_columns(triples: DataFrame) -> list[str]:
    """Return the columns that are not in ``TRIPLE_COLUMNS``."""
    return [name for name in triples.columns if name not in TRIPLE_COLUMNS]


def filter_triples(
    triples: DataFrame, rules: TripleFilter = DEFAULT_FILTER
) -> DataFrame:
    """Return the distinct triples that pass ``rules``."""
    return triples.where(rules.keeps()).distinct()


def clean_triples(
    triples: DataFrame, rules: TripleFilter = DEFAULT_FILTER
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct valid triples and a summary of all input rows: ``outcome``, ``n_triples``, ``n_subjects``."""
    classified = checkpoint(
        triples.groupBy(*triples.columns).count().withColumn("outcome", rules.outcome())
    )
    passthrough_cols = get_passthrough_columns(triples)
    summary = (
        classified.selectExpr(
            *passthrough_cols,
            "subject",
            "stack(2, outcome, 1L, 'repeated', count - 1) AS (outcome, n)",
        )
        .where("n > 0")
        .groupBy(*passthrough_cols, "outcome")
        .agg(
            F.expr("sum(n) AS n_triples"),
            F.expr("count(DISTINCT subject) AS n_subjects"),
        )
    )
    return classified.where("outcome = 'kept'").select(*triples.columns), summary


def triple_attributes(triples: DataFrame) -> DataFrame:
    """Convert each triple to ``entity``, ``pred`` and ``obj``, stripping namespaces, language tags and datatypes."""
    obj = F.when(F.expr("object_kind = 'iri'"), local_name("object")).otherwise(
        clean_literal("object")
    )
    return triples.select(
        *get_passthrough_columns(triples),
        # Keep this non-nullable, or each join on it would add a null filter that recomputes the name.
        F.coalesce(local_name("subject"), F.lit("")).alias("entity"),
        predicate_name("predicate").alias("pred"),
        obj.alias("obj"),
    )


def entity_attributes(
    triples: DataFrame, rules: TripleFilter = DEFAULT_FILTER
) -> DataFrame:
    """Return one attribute row per distinct valid triple, so ``"x"@en`` and ``"x"`` produce two rows."""
    return triple_attributes(filter_triples(triples, rules))


def attributes_with_triple_hash(
    triples: DataFrame, rules: TripleFilter = DEFAULT_FILTER
) -> DataFrame:
    """Return ``entity_attributes`` without deduplicating, to avoid a shuffle. Duplicate triples give identical rows.

    The ``triple`` hash column distinguishes different triples that map to the same attribute.
    """
    return triple_attributes(
        triples.where(rules.keeps()).withColumn("triple", triple_hash())
    )


def triple_hash() -> Column:
    """Hash the whole triple. ``xxhash64`` skips nulls, so a flag distinguishes a language tag from a datatype."""
    return F.expr(f"xxhash64({', '.join(TRIPLE_COLUMNS)}, lang IS NULL)")


def count_attributes(attributes: DataFrame) -> DataFrame:
    """Return each distinct attribute row with its occurrence count ``n``."""
    return attributes.groupBy(*attributes.columns).agg(F.expr("count(*) AS n"))


def entity_names(triples: DataFrame, rules: TripleFilter = DEFAULT_FILTER) -> DataFrame:
    """Return each distinct ``entity`` that has a valid triple."""
    return (
        attributes_with_triple_hash(triples, rules)
        .drop("triple", "pred", "obj")
        .distinct()
    )
