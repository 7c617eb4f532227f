"""Repair dangling references to entities that no longer exist in a graph release."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samewise.functions.terms import local_name
from samewise.operators.identity import entity_iris, resolve_redirects
from samewise.operators.skew import lookup_join
from samewise.operators.triples import DEFAULT_FILTER
from samewise.storage import SizedTable, checkpoint, checkpoint_sized


def find_repairs(triples: DataFrame, matches: DataFrame, namespace: str) -> DataFrame:
    """Find each dangling ``iri`` referenced in the graph's own ``namespace`` and determine its ``repair``.

    ``repair`` is ``redirect`` if the IRI's redirects resolve to an entity, otherwise ``match`` if
    ``matches`` maps its name from the older release to an entity, otherwise ``none``. ``target`` is
    the replacement IRI.
    """
    entities = checkpoint_sized(entity_iris(triples))

    def join_entities(df: DataFrame, iri_column: str, how: str) -> DataFrame:
        keyed_df = checkpoint(df.withColumn("entity", local_name(iri_column)))
        return lookup_join(keyed_df, entities.select("entity"), ["entity"], how)

    references = (
        triples.where(_is_reference(namespace))
        .distinct()
        .groupBy(F.col("object").alias("iri"))
    )
    dangling = join_entities(
        references.agg(F.count("*").alias("n_references")), "iri", "left_anti"
    )
    redirected = join_entities(
        resolve_redirects(triples).where("NOT endless"), "target", "left_semi"
    )
    best_matches = matches.groupBy("entity_a").agg(
        F.expr("min(struct(-obj_sim, entity_b)).entity_b AS entity")
    )
    matched = lookup_join(checkpoint(best_matches), entities, ["entity"]).selectExpr(
        "entity_a AS entity", "iri AS matched"
    )
    return (
        lookup_join(dangling, checkpoint_sized(matched), ["entity"], "left")
        .join(
            redirected.selectExpr("subject AS iri", "target AS redirected"),
            "iri",
            "left",
        )
        .selectExpr(
            "iri",
            "n_references",
            "nvl2(redirected, 'redirect', nvl2(matched, 'match', 'none')) AS repair",
            "coalesce(redirected, matched) AS target",
        )
    )


def apply_repairs(triples: DataFrame, repairs: SizedTable, namespace: str) -> DataFrame:
    """Replace each repairable reference in ``triples`` with its target, leaving other rows unchanged."""
    targets = repairs.where("target IS NOT NULL").select("iri AS object", "target")
    references = lookup_join(
        triples.where(_is_reference(namespace)), targets, ["object"], "left"
    )
    repaired = references.withColumn("object", F.coalesce("target", "object")).drop(
        "target"
    )
    return triples.where(~_is_reference(namespace)).unionByName(repaired)


def _is_reference(namespace: str) -> Column:
    return (
        DEFAULT_FILTER.keeps()
        & (F.col("object_kind") == "iri")
        & F.col("object").startswith(namespace)
    )
