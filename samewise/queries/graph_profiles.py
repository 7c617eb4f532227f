"""Queries that transform raw triples into entity profiles."""

from pyspark.sql import DataFrame, SparkSession

from samewise.functions.terms import (
    clean_literal,
    local_name,
    strip_object_prefix,
    predicate_name,
)
from samewise.operators import evaluation, triples
from samewise.operators.sides import split_sides
from samewise.operators.triples import DEFAULT_FILTER
from samewise.queries.dataset import Dataset


def distinct_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the triples in each graph."""
    return Dataset(spark, folder).triples.distinct()


def topical_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out triples with wiki page metadata predicates."""
    return Dataset(spark, folder).triples.where(~DEFAULT_FILTER.is_housekeeping())


def english_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Return triples whose object is an IRI, an untagged literal or a literal tagged ``en``."""
    return (
        Dataset(spark, folder)
        .triples.where("object_kind IN ('iri', 'literal')")
        .where(~DEFAULT_FILTER.is_foreign())
    )


def clean_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned triples partitioned by side and return triple counts per filter outcome."""
    dataset = Dataset(spark, folder)
    cleaned, outcome_counts = triples.clean_triples(dataset.triples)
    cleaned.write.partitionBy("side").parquet(dataset.output("triples"))
    return outcome_counts


def subject_names(spark: SparkSession, folder: str) -> DataFrame:
    """Map each subject IRI to its local name."""
    subjects = (
        Dataset(spark, folder)
        .triples.where("subject_kind = 'iri'")
        .select("side", "subject")
        .distinct()
    )
    return subjects.withColumn("entity", local_name("subject"))


def predicate_names(spark: SparkSession, folder: str) -> DataFrame:
    """Map each predicate IRI to a name that is comparable across namespaces."""
    predicates = Dataset(spark, folder).triples.select("side", "predicate").distinct()
    return predicates.withColumn("pred", predicate_name("predicate"))


def cleaned_literals(spark: SparkSession, folder: str) -> DataFrame:
    """Map each literal to the normalized text used in entity profiles."""
    literals = (
        Dataset(spark, folder)
        .triples.where("object_kind = 'literal'")
        .select("side", "object")
        .distinct()
    )
    return literals.withColumn("obj", clean_literal("object"))


def entity_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the filtered, deduplicated triples to (entity, predicate name, object) rows."""
    return triples.entity_attributes(Dataset(spark, folder).triples)


def entity_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's attributes with the number of source triples per attribute."""
    return triples.count_attributes(entity_attributes(spark, folder))


def compared_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each attribute with the prefix-stripped object value used for matching."""
    return entity_attributes(spark, folder).select(
        "side", "entity", "pred", strip_object_prefix("obj").alias("value")
    )


def gold_from_shared_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Derive gold pairs from the entity names present in both graphs."""
    names = triples.attributes_with_triple_hash(Dataset(spark, folder).triples).select(
        "side", "entity"
    )
    return evaluation.gold_from_shared_ids(*split_sides(names))
