"""Candidate pairs with both source records attached, for matchers that use more than the distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.operators.similarity import TokenSets, similar_sets
from samewise.plans.record_linkage import RecordLinkage


def get_closest_row_pairs(
    linkage: RecordLinkage, records_a: DataFrame, records_b: DataFrame
) -> DataFrame:
    """Return ``id_a``, ``id_b`` and ``distance`` for each link, with its closest rows as structs ``a`` and ``b``."""

    def tokenize_records(records: DataFrame) -> DataFrame:
        row_key = F.struct(records[0].alias("id"), F.struct("*").alias("record")).alias(
            "id"
        )
        valid_records = records.where(records[0].isNotNull()).distinct()
        return valid_records.select(
            row_key, linkage.token_column(records).alias("tokens")
        )

    token_sets = TokenSets.of(tokenize_records(records_a), tokenize_records(records_b))
    return (
        similar_sets(
            token_sets, linkage.max_distance, linkage.method_for(records_a, records_b)
        )
        .row_pairs()
        .selectExpr(
            "id_a.id AS id_a",
            "id_b.id AS id_b",
            "struct(distance, id_a.record AS a, id_b.record AS b) AS rows",
        )
        .groupBy("id_a", "id_b")
        .agg(F.expr("min(rows) AS closest"))
        .select("id_a", "id_b", "closest.*")
    )
