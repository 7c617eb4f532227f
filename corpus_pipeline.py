"""Corpus pipeline that filters, deduplicates and packs raw documents into training sequences.

The cheap filters run first to reduce the input to the deduplication joins. Each stage writes its output
as a Parquet table in the shared directory, which the next stage reads. A stage's intermediate data
is deleted once that table is written.
"""

from pyspark.sql import DataFrame, SparkSession

from samewise.llm.batches import limit_arrow_batches
from samewise.llm.exact_duplicates import drop_exact_duplicates
from samewise.llm.near_duplicates import drop_near_duplicates
from samewise.llm.queries import packing_layout, fit_quality_model
from samewise.llm.repetition import RepetitionRules
from samewise.storage import new_scratch_path, scratch, write_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    limit_arrow_batches(spark)
    return RepetitionRules().keep(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a line-level classifier trained on the labelled documents in ``sf_dir``."""
    limit_arrow_batches(spark)
    return fit_quality_model(spark, sf_dir).keep(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per distinct text."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences and return one row per document chunk."""
    limit_arrow_batches(spark)
    return packing_layout(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    output_dir = new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with scratch(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
