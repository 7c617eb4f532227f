"""Feature extraction jobs: profiles, tokens, vocabularies and vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samewise.functions.minhash import minhash_signature
from samewise.functions.text import tokenize
from samewise.operators import profiles, vocabulary
from samewise.operators.cascade import name_tokens
from samewise.operators.profiles import ProfileForm
from samewise.operators.sides import union_sides, create_literal_df
from samewise.operators.triples import entity_names
from samewise.operators.vocabulary import FEATURE_WIDTH, Vocabulary, hashed_vectors
from samewise.queries.dataset import TITLE_AND_AUTHORS, Dataset
from samewise.sources.reports import publish_report
from samewise.storage import checkpoint

VOCABULARY_FACTOR = 0.9
SIGNATURE_COLUMNS = ["signature[0] AS h1", "signature[1] AS h2", "signature[2] AS h3"]


def distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    """Drop exact duplicates from the crawled papers. Distinct rows that share an id are kept."""
    return Dataset(spark, folder).table("papers_b").distinct()


def profile_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Build paper profiles from attribute names and values."""
    return _paper_profiles(spark, folder, ProfileForm.LABELLED)


def profile_values(spark: SparkSession, folder: str) -> DataFrame:
    """Build paper profiles from values only, so column names do not affect similarity."""
    return _paper_profiles(spark, folder, ProfileForm.VALUES)


def profile_id_values(spark: SparkSession, folder: str) -> DataFrame:
    """Build paper profiles from the last id segment and attribute values, for sources with meaningful ids."""
    return _paper_profiles(spark, folder, ProfileForm.ID_VALUES)


def profile_id_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Build paper profiles from the last id segment, attribute names and values."""
    return _paper_profiles(spark, folder, ProfileForm.ID_LABELLED)


def profile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the paper profiles in each source."""
    return (
        profile_labelled(spark, folder)
        .groupBy("side")
        .agg(F.expr("count(*) AS n_profiles"))
    )


def profile_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each distinct paper profile into tokens and their positions."""
    return _explode_tokens(
        _paper_tokens(spark, folder).withColumn("tokens", tokenize("profile"))
    )


def profile_content_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Remove stop words from each distinct paper profile, then explode it into tokens and their new positions."""
    return _explode_tokens(_paper_tokens(spark, folder))


def profiles_with_features(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct tokens per distinct paper profile, dropping empty profiles because they cannot match."""
    non_empty = profiles.drop_empty_profiles(_paper_tokens(spark, folder))
    return non_empty.selectExpr(
        "side", "id", "profile", "size(array_distinct(tokens)) AS n_features"
    )


def profile_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute three MinHash values for each distinct paper profile with at least one token."""
    signatures = profiles.drop_empty_profiles(_paper_tokens(spark, folder)).withColumn(
        "signature", minhash_signature("tokens")
    )
    return signatures.selectExpr("side", "id", "profile", *SIGNATURE_COLUMNS)


def offer_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Union the distinct offer name profiles of both sources into a corpus for fitting shared vocabularies."""
    name_profiles = (
        profiles.distinct_profiles(offers, ["name"])
        for offers in Dataset(spark, folder).offers
    )
    return vocabulary.union_corpus(*name_profiles)


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct offer name tokens across both sources."""
    tokens = union_sides(*Dataset(spark, folder).offer_tokens()).selectExpr(
        "explode(tokens) AS token"
    )
    return tokens.selectExpr("count(DISTINCT token) AS n_tokens")


def vocabulary_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pruned offer vocabulary size for each vocabulary factor from 10% to 100%."""
    n_tokens = vocabulary_size(spark, folder).first().n_tokens
    budgets = (
        {
            "factor_pct": percent,
            "n_tokens": n_tokens,
            "budget": vocabulary.vocabulary_budget(n_tokens, percent / 100),
        }
        for percent in range(10, 101, 10)
    )
    return create_literal_df(
        spark, budgets, "factor_pct int, n_tokens long, budget long"
    )


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a vocabulary of the most frequent offer name tokens across both sources, sized by ``VOCABULARY_FACTOR``."""
    dataset = Dataset(spark, folder)
    vocab = _fit_offer_vocabulary(dataset)
    publish_report(
        spark,
        dataset.output("vocabulary"),
        {"distinct_tokens": vocab.n_tokens, "budget": vocab.size},
    )
    return vocab.table.frame


def count_vectorize(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each offer's term counts over the fitted vocabulary, one row per feature."""
    dataset = Dataset(spark, folder)
    return _fit_offer_vocabulary(dataset).count_vectors(
        union_sides(*dataset.offer_tokens()), ["side", "id"]
    )


def entity_name_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each entity name into tokens and their positions."""
    return _names(spark, folder).selectExpr(
        "side", "entity", "posexplode(tokens) AS (position, piece)"
    )


def subject_count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Encode entity names as collision-free count vectors over a vocabulary fitted on both graphs."""
    names = checkpoint(_names(spark, folder))
    vocab = Vocabulary.fit(names.select("entity", "tokens").distinct()).top(
        FEATURE_WIDTH
    )
    return vocab.count_vectors(names, ["side", "entity"]).selectExpr(
        "side", "entity", "token AS piece", "feature", "tf"
    )


def hash_vectorize(spark: SparkSession, folder: str) -> DataFrame:
    """Encode entity names as fixed-width vectors using feature hashing, which needs no vocabulary."""
    vectors = hashed_vectors(_names(spark, folder), ["side", "entity"])
    return vectors.withColumnsRenamed({"token": "piece", "token_count": "piece_count"})


def minhash_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute three MinHash values for each entity name, comparable across sources and runs."""
    signatures = profiles.drop_empty_profiles(_names(spark, folder)).withColumn(
        "signature", minhash_signature("tokens")
    )
    return signatures.selectExpr(
        "side", "entity", "size(array_distinct(tokens)) AS n_pieces", *SIGNATURE_COLUMNS
    )


def _paper_profiles(spark: SparkSession, folder: str, form: ProfileForm) -> DataFrame:
    return union_sides(
        *(
            profiles.record_profiles(papers, TITLE_AND_AUTHORS, form)
            for papers in Dataset(spark, folder).papers
        )
    )


def _paper_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return union_sides(*Dataset(spark, folder).paper_tokens())


def _explode_tokens(tokenized: DataFrame) -> DataFrame:
    """Return one row per token. ``profile_md5`` distinguishes versions of the same id."""
    return tokenized.selectExpr(
        "side",
        "id",
        "md5(profile) AS profile_md5",
        "posexplode(tokens) AS (position, token)",
    )


def _fit_offer_vocabulary(dataset: Dataset) -> Vocabulary:
    corpus = profiles.with_tokens(
        offer_corpus(dataset.spark, dataset.folder), dataset.stop_words
    )
    return Vocabulary.fit(corpus).pruned(VOCABULARY_FACTOR)


def _names(spark: SparkSession, folder: str) -> DataFrame:
    return name_tokens(entity_names(Dataset(spark, folder).triples))
