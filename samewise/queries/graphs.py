"""Queries for linking, aligning and merging knowledge graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samewise.functions.measures import jaccard
from samewise.functions.terms import name_set, tokenize_name
from samewise.functions.text import content_tokens
from samewise.operators import (
    alignment,
    cascade,
    fusion,
    identity,
    link_keys,
    references,
)
from samewise.operators.cascade import (
    DEFAULT_THRESHOLDS,
    match_entities,
    name_candidates,
    score_similar_names,
)
from samewise.operators.entity_pairs import (
    PAIR_COLUMNS,
    attach_profiles,
    compared_tokens,
)
from samewise.operators.evaluation import distinct_pairs
from samewise.operators.propagation import propagate_matches
from samewise.operators.similarity import (
    MinHash,
    pooled_similarity_join,
    similarity_join,
)
from samewise.operators.triples import entity_names, attributes_with_triple_hash
from samewise.operators.vocabulary import FEATURE_WIDTH
from samewise.plans.graph_linkage import GraphLinkage
from samewise.plans.staged_linkage import StagedGraphLinkage
from samewise.queries.dataset import LINK_DISTANCE, Dataset
from samewise.storage import checkpoint_sized, write_sized, write_table

NAME_DISTANCE = DEFAULT_THRESHOLDS.max_name_distance
NEWER_NAMESPACE = "http://almanac.example/resource/"


def link_graphs(spark: SparkSession, folder: str) -> DataFrame:
    """Match entities by name, then predicates, then objects; write and evaluate the matches."""
    dataset = Dataset(spark, folder)
    result = GraphLinkage().run(
        *dataset.graphs, dataset.output("matches"), dataset.table("graph_gold")
    )
    return result.links.select(*PAIR_COLUMNS, "obj_sim")


def link_graphs_minhash(spark: SparkSession, folder: str) -> DataFrame:
    """Link the graphs using three MinHash tables over hashed names, reporting how many tables each pair collides in."""
    dataset = Dataset(spark, folder)
    linkage = GraphLinkage(method=MinHash(tables=3), feature_width=FEATURE_WIDTH)
    result = linkage.run(
        *dataset.graphs, dataset.output("matches"), dataset.table("graph_gold")
    )
    return result.links.select(*PAIR_COLUMNS, "pred_sim", "obj_sim", "n_agree")


def resume_graph_linking(spark: SparkSession, folder: str) -> DataFrame:
    """Link the graphs in two runs: the first stops after the name stage and the second resumes from it."""
    dataset = Dataset(spark, folder)
    stages_path = dataset.output("stages")
    StagedGraphLinkage(*dataset.graphs, stages_path, GraphLinkage()).name_candidates()
    return (
        StagedGraphLinkage(*dataset.graphs, stages_path, GraphLinkage())
        .matches()
        .select(*PAIR_COLUMNS, "pred_sim", "obj_sim")
    )


def name_candidates_by_minhash(spark: SparkSession, folder: str) -> DataFrame:
    """Generate candidate pairs with similar names using MinHash over hashed name tokens."""
    entities = entity_names(Dataset(spark, folder).triples)
    return name_candidates(entities, NAME_DISTANCE, MinHash(), FEATURE_WIDTH).drop(
        "n_agree"
    )


def candidate_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Join each name-based candidate pair to the attributes of both entities."""
    profiles = Dataset(spark, folder).graph_profiles
    candidates = checkpoint_sized(name_candidates(profiles.entities, NAME_DISTANCE))
    return attach_profiles(profiles.attributes, candidates).distinct().drop("triple")


def candidate_object_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the object tokens of each candidate pair's shared predicates, and which sides contain each token."""
    profiles = Dataset(spark, folder).graph_profiles
    return compared_tokens(
        profiles.attributes,
        checkpoint_sized(name_candidates(profiles.entities, NAME_DISTANCE)),
    )


def graph_pair_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each name-based candidate pair with its predicate and object similarities and a match flag."""
    scored = score_similar_names(Dataset(spark, folder).graph_profiles, NAME_DISTANCE)
    return scored.withColumn("is_match", DEFAULT_THRESHOLDS.is_match())


def pairs_with_similar_predicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name-based candidate pairs that meet the predicate similarity threshold."""
    profiles = Dataset(spark, folder).graph_profiles
    candidates = name_candidates(profiles.entities, NAME_DISTANCE)
    filtered_pairs = cascade.score_predicates(
        profiles, candidates, DEFAULT_THRESHOLDS.min_predicate_similarity
    )
    return filtered_pairs.select(*PAIR_COLUMNS, "pred_sim", "common_preds")


def pairs_with_similar_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairs that pass the name, predicate and object stages, without writing or evaluating them."""
    return match_entities(Dataset(spark, folder).graph_profiles).select(
        *PAIR_COLUMNS, "obj_sim"
    )


def gold_predicate_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute predicate multiset similarity for each gold pair whose entities both exist."""
    dataset = Dataset(spark, folder)
    scored = cascade.score_predicates(
        dataset.graph_profiles, distinct_pairs(dataset.table("graph_gold"))
    )
    return scored.select(*PAIR_COLUMNS, "pred_sim")


def gold_name_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Jaccard similarity of the name token sets for each gold pair."""
    gold_pairs = distinct_pairs(Dataset(spark, folder).table("graph_gold"))
    return gold_pairs.withColumn("similarity", jaccard(*map(name_set, PAIR_COLUMNS)))


def dedupe_graph_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of duplicate entities with similar names in the newer graph."""
    duplicates = cascade.find_duplicate_entities(
        Dataset(spark, folder).table("triples_b")
    )
    return duplicates.selectExpr(
        "entity_a AS entity_1",
        "entity_b AS entity_2",
        "name_distance",
        "pred_sim",
        "obj_sim",
    )


def link_graphs_by_values(spark: SparkSession, folder: str) -> DataFrame:
    """Link entities on the tokens of all their attribute values, which also matches renamed entities."""
    dataset = Dataset(spark, folder)
    tokens = attributes_with_triple_hash(dataset.triples).select(
        "side",
        F.col("entity").alias("id"),
        F.explode(content_tokens("obj", dataset.stop_words)).alias("token"),
    )
    return pooled_similarity_join(tokens, LINK_DISTANCE).toDF(*PAIR_COLUMNS, "distance")


def link_graphs_by_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Link entities on their names and redirect aliases, ignoring case, percent-encoding and qualifiers."""
    dataset = Dataset(spark, folder)
    left, right = (
        identity.entity_aliases(graph).select(
            F.col("entity").alias("id"), tokenize_name("alias").alias("tokens")
        )
        for graph in dataset.graphs
    )
    candidates = similarity_join(left, right, NAME_DISTANCE).toDF(
        *PAIR_COLUMNS, "name_distance"
    )
    return cascade.refine_candidates(
        dataset.graph_profiles, candidates, DEFAULT_THRESHOLDS
    )


def propagate_graph_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find renamed entities by propagating existing matches along their relations."""
    profiles = Dataset(spark, folder).graph_profiles
    return propagate_matches(profiles, match_entities(profiles)).withColumnRenamed(
        "steps", "found_round"
    )


def align_predicates(spark: SparkSession, folder: str) -> DataFrame:
    """Align predicates that have the same values on matched entities."""
    profiles = Dataset(spark, folder).graph_profiles
    return alignment.align_predicates(profiles.attributes, match_entities(profiles))


def align_entities_and_predicates(spark: SparkSession, folder: str) -> DataFrame:
    """Jointly align entities and predicates, using each alignment to refine the other until convergence."""
    return alignment.JointAlignment().run(Dataset(spark, folder).graph_profiles)


def graph_release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facts added to or removed from matched entities between the two releases."""
    profiles = Dataset(spark, folder).graph_profiles
    return fusion.release_diff(profiles.attributes, match_entities(profiles))


def merge_graphs(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the graphs, writing the merged facts and the mapping from source entities to nodes."""
    dataset = Dataset(spark, folder)
    profiles = dataset.graph_profiles
    output_path = dataset.output("merged")
    nodes = write_sized(
        fusion.merged_nodes(profiles.entities, match_entities(profiles)),
        f"{output_path}/nodes",
    )
    return write_table(
        fusion.merge_graphs(profiles.attributes, nodes), f"{output_path}/facts"
    )


def resolve_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the newer graph's redirect chains to their final targets."""
    return identity.resolve_redirects(Dataset(spark, folder).table("triples_b"))


def repair_broken_references(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the newer graph's dangling references where possible, write the graph and return the repair report."""
    dataset = Dataset(spark, folder)
    newer_graph = dataset.table("triples_b")
    repairs = checkpoint_sized(
        references.find_repairs(
            newer_graph, match_entities(dataset.graph_profiles), NEWER_NAMESPACE
        )
    )
    write_table(
        references.apply_repairs(newer_graph, repairs, NEWER_NAMESPACE),
        dataset.output("repaired"),
    )
    return repairs.frame


def discover_link_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find single predicates and predicate pairs that identify an entity across the graphs."""
    return link_keys.discover_link_keys(Dataset(spark, folder).graph_profiles)


def sameas_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Group IRIs connected directly or transitively by ``owl:sameAs`` statements."""
    return identity.sameas_closure(Dataset(spark, folder).triples)
