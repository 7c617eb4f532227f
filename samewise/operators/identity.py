"""Explicit identity links in a graph: redirects and sameAs links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.functions.terms import local_name
from samewise.operators.components import connected_components
from samewise.operators.skew import lookup_join
from samewise.operators.triples import DEFAULT_FILTER, entity_names
from samewise.storage import checkpoint, checkpoint_sized, new_scratch_path, write_sized

OWL_SAME_AS = "http://www.w3.org/2002/07/owl#sameAs"

IRI_TO_IRI_CONDITION = "subject_kind = 'iri' AND object_kind = 'iri'"


def resolve_redirects(
    triples: DataFrame, predicate_substring: str = "wikiPageRedirects"
) -> DataFrame:
    """Resolve each redirecting ``subject`` to its final ``target``, with ``hops`` and the cycle flag ``endless``.

    A subject with several targets follows the smallest. Pointer jumping doubles the distance covered
    in each iteration. Once an iteration resolves no new chain, all remaining chains lead into cycles.
    """
    scratch_dir = new_scratch_path(triples.sparkSession, "redirects")
    first_hops = (
        triples.where(
            F.expr(IRI_TO_IRI_CONDITION)
            & F.col("predicate").contains(predicate_substring)
        )
        .groupBy("subject")
        .agg(F.expr("min(object) AS target"))
        .selectExpr("*", "1L AS hops", "false AS ended")
    )
    # Unlike a checkpoint, writing the table resets Spark's size estimate, which every self-join squares.
    chains = write_sized(first_hops, f"{scratch_dir}/0", ended="count_if(ended)")
    iteration, prev_resolved_count = 0, None
    while chains.measures["ended"] not in (prev_resolved_count, chains.rows):
        iteration = iteration + 1
        prev_resolved_count = chains.measures["ended"]
        next_hops = chains.select(
            "subject AS target", "struct(target, hops, ended) AS onward"
        )
        extended = lookup_join(
            chains.frame.where("NOT ended"), next_hops, ["target"], "left"
        ).selectExpr(
            "subject",
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
        chains = write_sized(
            extended.union(chains.frame.where("ended")).hint("rebalance"),
            f"{scratch_dir}/{iteration}",
            ended="count_if(ended)",
        )
    return chains.frame.selectExpr(
        "subject",
        "if(ended, target, NULL) AS target",
        "int(if(ended, hops, NULL)) AS hops",
        "NOT ended AS endless",
    )


def entity_aliases(triples: DataFrame) -> DataFrame:
    """Return every ``alias`` of each ``entity``: its own name and the names that redirect to it."""
    redirected = (
        resolve_redirects(triples)
        .where("NOT endless")
        .select(local_name("target"), local_name("subject"))
    )
    return (
        entity_names(triples).selectExpr("entity", "entity AS alias").union(redirected)
    )


def sameas_closure(triples: DataFrame) -> DataFrame:
    """Map each ``iri`` in a sameAs link to its component's smallest IRI (``canonical``) and ``group_size``."""
    links = triples.where(
        f"{IRI_TO_IRI_CONDITION} AND (endswith(predicate, 'owl#sameAs') OR predicate = 'owl:sameas')"
    )
    return connected_components(links.select("subject", "object")).toDF(
        "iri", "canonical", "group_size"
    )


def entity_iris(triples: DataFrame, *group_keys: str) -> DataFrame:
    """Return the smallest subject as ``iri`` for each combination of ``group_keys`` and ``entity``."""
    subjects = (
        triples.where(DEFAULT_FILTER.keeps()).select(*group_keys, "subject").distinct()
    )
    return subjects.groupBy(*group_keys, local_name("subject").alias("entity")).agg(
        F.expr("min(subject) AS iri")
    )


def sameas_triples(
    matches: DataFrame, triples: DataFrame, predicate: str = OWL_SAME_AS
) -> DataFrame:
    """Convert each match to a triple linking the smallest subject IRIs of its two entities."""
    iris = checkpoint_sized(entity_iris(triples, "side"))
    links = checkpoint(matches.select("entity_a", "entity_b"))
    for side, column in (("a", "subject"), ("b", "object")):
        side_iris = iris.where(f"side = '{side}'").select(
            f"entity AS entity_{side}", f"iri AS {column}"
        )
        links = lookup_join(links, side_iris, [f"entity_{side}"])
    return links.withColumn("predicate", F.lit(predicate)).selectExpr(
        "subject",
        "'iri' AS subject_kind",
        "predicate",
        "object",
        "'iri' AS object_kind",
        "string(NULL) AS lang",
        "string(NULL) AS datatype",
    )
