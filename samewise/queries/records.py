"""Record linkage queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samewise.functions.text import character_grams, content_tokens, price_cents
from samewise.operators import audits
from samewise.operators.contention import prune_one_to_one_candidates
from samewise.operators.greedy import match_one_to_one
from samewise.operators.links import mutual_best, sample_matches
from samewise.operators.profiles import ProfileForm
from samewise.operators.sides import union_sides
from samewise.operators.similarity import (
    MinHash,
    pooled_similarity_join,
    similarity_join,
    similarity_self_join,
)
from samewise.operators.skew import lookup_join
from samewise.operators.triples import attributes_with_triple_hash
from samewise.queries.dataset import CANDIDATE_DISTANCE, LINK_DISTANCE, Dataset
from samewise.storage import checkpoint, checkpoint_sized


def link_one_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Link papers by title, then save and evaluate the links."""
    data = Dataset(spark, folder)
    return (
        data.paper_linkage(attributes=1)
        .run(*data.papers, data.output("links"), data.table("paper_gold"))
        .links
    )


def link_two_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Link papers by title and authors, then save and evaluate the links."""
    data = Dataset(spark, folder)
    return (
        data.paper_linkage(attributes=2)
        .run(*data.papers, data.output("links"), data.table("paper_gold"))
        .links
    )


def link_all_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Link offers on all attributes of each source, then save and evaluate the links."""
    data = Dataset(spark, folder)
    return (
        data.offer_linkage(attributes=None)
        .run(*data.offers, data.output("links"), data.table("offer_gold"))
        .links
    )


def link_pruned_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Link offers by name, ignoring the rarest tokens, then save and evaluate the links."""
    data = Dataset(spark, folder)
    linkage = data.offer_linkage(vocabulary_factor=0.9)
    return linkage.run(
        *data.offers, data.output("links"), data.table("offer_gold")
    ).links


def link_records_minhash(spark: SparkSession, folder: str) -> DataFrame:
    """Link as in ``link_two_attributes`` using three MinHash tables, counting the tables each pair collides in."""
    data = Dataset(spark, folder)
    linkage = data.paper_linkage(method=MinHash(tables=3))
    return linkage.run(
        *data.papers, data.output("links"), data.table("paper_gold")
    ).links


def link_records_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Return every pair of papers with similar titles and authors."""
    return Dataset(spark, folder).paper_matches().id_pairs()


def link_records_by_minhash(spark: SparkSession, folder: str) -> DataFrame:
    """Return the paper links found by a MinHash search, with their exact distances."""
    data = Dataset(spark, folder)
    method = MinHash(tables=20, hashes_per_table=3)
    return data.paper_linkage(method=method).links(*data.papers)


def link_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Match offers by the token sets of their names and return id pairs with their distance."""
    return Dataset(spark, folder).offer_matches().id_pairs()


def dedupe_crawled_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of near-duplicate crawled papers with different ids."""
    _, crawl_tokens = Dataset(spark, folder).paper_tokens()
    return similarity_self_join(crawl_tokens, LINK_DISTANCE).toDF(
        "id_1", "id_2", "distance"
    )


def link_records_to_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Link papers to graph entities by similarity between titles and labels."""
    data = Dataset(spark, folder)
    title_tokens, _ = data.paper_tokens(attributes=["title"], form=ProfileForm.VALUES)
    labels = (
        attributes_with_triple_hash(data.table("triples_b"))
        .where("pred = 'label'")
        .distinct()
    )
    label_tokens = labels.select(
        F.col("entity").alias("id"),
        content_tokens("obj", data.stop_words).alias("tokens"),
    )
    return similarity_join(title_tokens, label_tokens, LINK_DISTANCE).toDF(
        "id", "entity", "distance"
    )


def link_by_rare_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Link offers using IDF-weighted tokens, so that model codes weigh more than colours."""
    data = Dataset(spark, folder)
    name_tokens = union_sides(
        *map(data.offer_linkage(form=ProfileForm.VALUES).tokens, data.offers)
    )
    return pooled_similarity_join(
        name_tokens.withColumn("token", F.explode("tokens")),
        LINK_DISTANCE,
        by_rarity=True,
    )


def link_by_character_grams(spark: SparkSession, folder: str) -> DataFrame:
    """Link offers by the character trigrams of their names to tolerate typos and missing hyphens."""
    left, right = (
        offers.select("id", "name")
        .distinct()
        .withColumn("tokens", character_grams("name"))
        for offers in Dataset(spark, folder).offers
    )
    # Use MinHash because the trigram vocabulary is so small that no trigram is rare in a large catalogue.
    return similarity_join(left, right, LINK_DISTANCE, MinHash(target_recall=0.92))


def nearest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three nearest catalogue papers for each crawled paper, including near misses."""
    nearest = Dataset(spark, folder).paper_matches(CANDIDATE_DISTANCE).nearest("b", 3)
    return nearest.select("id_b", "place", "id_a", "distance")


def probe_saved_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index the catalogue's titles, then find each crawled paper's best match using only the saved index."""
    data = Dataset(spark, folder)
    linkage = data.paper_linkage(attributes=["title"])
    index_folder = data.output("index")
    catalogue, crawl = data.papers
    linkage.save_index(catalogue, index_folder)
    matches = linkage.load_index(spark, index_folder).probe(linkage.tokens(crawl))
    return matches.nearest("b", 1).select("id_b", "id_a", "distance")


def mutual_best_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the links in which each offer is the other's unique nearest neighbour."""
    return mutual_best(Dataset(spark, folder).offer_matches())


def one_to_one_links(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily reduce the offer links to a one-to-one assignment, closest pairs first."""
    return match_one_to_one(
        prune_one_to_one_candidates(Dataset(spark, folder).offer_matches())
    )


def unmatched_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the papers that have no match in the other source, with the reason for each."""
    data = Dataset(spark, folder)
    matches = data.paper_matches().stored()
    return union_sides(
        *(
            audits.unmatched_records(papers, matches, side)
            for side, papers in zip("ab", data.papers)
        )
    )


def sample_links_for_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return a weighted sample of 100 paper links from each of three distance bands for manual review."""
    return sample_matches(
        Dataset(spark, folder).paper_matches(), band_limits=[0.15, 0.3], per_band=100
    )


def linked_price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each offer link's lowest catalogue price, lowest price in its latest crawl, and their difference."""
    data = Dataset(spark, folder)
    catalogue, crawl = (
        offers.withColumn("cents", price_cents("price")).groupBy("id")
        for offers in data.offers
    )
    prices_by_side = {
        "a": catalogue.agg(F.min("cents")),
        "b": crawl.agg(F.expr("-max(struct(crawled_at, -cents AS negated)).negated")),
    }
    links = checkpoint(data.offer_matches().id_pairs())
    for side, prices in prices_by_side.items():
        links = lookup_join(
            links,
            checkpoint_sized(prices.toDF(f"id_{side}", f"cents_{side}")),
            [f"id_{side}"],
        )
    return links.selectExpr(
        "id_a", "id_b", "cents_a", "cents_b", "cents_b - cents_a AS gap_cents"
    )
