"""Queries that run the corpus operators with production settings on a directory of ``documents``, ``labels`` and ``pages``."""

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samewise.llm.backoff_scores import BackoffModel, Corpus
from samewise.llm.batches import limit_arrow_batches
from samewise.llm.byte_pairs import BytePairEncoder
from samewise.llm.exact_duplicates import ExactDeduplicator
from samewise.llm.line_duplicates import remove_similar_lines
from samewise.llm.line_quality import MIN_QUALITY, LineQualityModel
from samewise.llm.minhash import MinHashSketcher
from samewise.llm.near_duplicates import near_duplicate_groups
from samewise.llm.packing import chunk_documents, pack_pieces
from samewise.llm.repetition import RepetitionRules
from samewise.llm.sentence_pieces import SentencePieceCodec
from samewise.llm.toxicity import Lexicon
from samewise.llm.training import is_held_out
from samewise.llm.url_filter import classify_pages
from samewise.storage import new_scratch_path

# Columns to read from each table, which is stored as a Parquet file or directory named <name>.parquet.
SCHEMAS = {
    "documents": "doc_id long, text string",
    "labels": "doc_id long, quality long, toxic long",
    "pages": "page_id long, url string, html string",
}

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
NEAR_DUPLICATE_SKETCHER = MinHashSketcher(shingle_words=4, threshold=0.8)
MIN_TOXICITY = 0.5
BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on the labels outside the held-out fold."""
    docs = table(spark, data_dir, "documents")
    lexicon = Lexicon.fit(docs, _training_labels(spark, data_dir, "toxic"))
    return _predictions(lexicon.score(docs), MIN_TOXICITY)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the rule matching its URL, falling back to its aliases."""
    rules = spark.createDataFrame(
        pa.table({"rule": list(URL_RULES), "verdict": list(URL_RULES.values())})
    )
    return classify_pages(table(spark, data_dir, "pages"), rules)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    scores = BackoffModel.fit(
        Corpus.of(table(spark, data_dir, "documents")), order=3
    ).score()
    match_exprs = (
        f"matches[{i}] AS known_{name}"
        for i, name in enumerate(("words", "bigrams", "trigrams"))
    )
    return scores.selectExpr(
        "doc_id", "n_words", "log10_score", "perplexity", *match_exprs
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a line-level model trained on the labels outside the held-out fold."""
    return _predictions(
        fit_quality_model(spark, data_dir).score(table(spark, data_dir, "documents")),
        MIN_QUALITY,
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus from each document."""
    limit_arrow_batches(spark)
    cleaned = remove_similar_lines(table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "bigint(size(removed)) AS n_removed", "text"
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality rules."""
    return (
        RepetitionRules()
        .measure(table(spark, data_dir, "documents"))
        .drop("repeat_spans")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return packing_layout(table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, marking the smallest id in each group as kept."""
    return near_duplicate_groups(
        table(spark, data_dir, "documents"), NEAR_DUPLICATE_SKETCHER
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with SHA-256 digests of its token ids and decoded text."""
    round_trips = SentencePieceCodec(tokenizer_file(SENTENCE_PIECE_FILE)).round_trip(
        table(spark, data_dir, "documents")
    )
    return round_trips.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group using stateful streaming over the table's files."""
    deduplicator = ExactDeduplicator(
        spark,
        f"{data_dir}/documents.parquet",
        new_scratch_path(spark, "exact-duplicates"),
    )
    results = deduplicator.catch_up().verdicts()
    return results.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def fit_quality_model(spark: SparkSession, data_dir: str) -> LineQualityModel:
    return LineQualityModel.fit(
        table(spark, data_dir, "documents"),
        _training_labels(spark, data_dir, "quality"),
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Chunk and pack ``docs``, replacing each chunk's token ids with a checksum."""
    chunks = chunk_documents(
        docs, BytePairEncoder(tokenizer_file(BYTE_PAIR_FILE), END_OF_DOCUMENT_ID)
    )
    return pack_pieces(
        chunks.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def _training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return (
        table(spark, data_dir, "labels")
        .where(~is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
