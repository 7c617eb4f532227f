"""Data profiling statistics for choosing attributes, stop words and predicates before linking."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.functions.rows import quoted_col
from samewise.functions.terms import local_name
from samewise.functions.text import content_tokens
from samewise.operators.profiles import attribute_names
from samewise.operators.sides import single_row, union_with_label
from samewise.operators.triples import filter_triples


def attribute_quality(
    sources: Mapping[str, DataFrame], stop_words: Collection[str]
) -> DataFrame:
    """Compute completeness and cardinality metrics per ``source`` and ``attribute``, over distinct rows."""

    def unpivot_attributes(records: DataFrame) -> DataFrame:
        names = attribute_names(records, None)
        values = F.map_from_arrays(
            F.lit(names), F.array(*(quoted_col(name).cast("string") for name in names))
        )
        # A zero-count placeholder row keeps each attribute in the result when the source is empty.
        placeholders = single_row(records.sparkSession).select(
            F.explode(F.lit(names)), F.lit(None), F.lit(0)
        )
        unpivoted = records.distinct().select(
            F.explode(values).alias("attribute", "value"), F.expr("1 AS n")
        )
        return unpivoted.union(placeholders)

    return (
        union_with_label(
            "source",
            {name: unpivot_attributes(records) for name, records in sources.items()},
        )
        .groupBy("source", "attribute", "value")
        .agg(F.expr("sum(n) AS n"))
        .withColumn("n_tokens", F.array_size(content_tokens("value", stop_words)))
        .groupBy("source", "attribute")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(if(value IS NULL, n, 0)) AS n_null"),
            F.expr("count(value) AS n_distinct"),
            F.expr("max(if(value IS NULL, 0, n)) AS top_count"),
            F.expr("sum(if(n_tokens = 0, n, 0)) AS n_tokenless"),
            F.expr(
                "sum(n * n_tokens) / sum(if(value IS NULL, NULL, n)) AS mean_tokens"
            ),
            F.expr("bigint(max(length(value))) AS max_length"),
        )
    )


def token_postings(profiles: DataFrame) -> DataFrame:
    """Explode ``tokens`` into distinct rows of ``side``, ``id`` and ``token``."""
    return profiles.selectExpr("side", "id", "explode(tokens) AS token").distinct()


def token_costs(postings: DataFrame) -> DataFrame:
    """Count the records (``n_a``, ``n_b``) and block ``comparisons`` for each ``token`` found on both sides."""
    return (
        postings.groupBy("token")
        .agg(
            F.expr("count_if(side = 'a') AS n_a"), F.expr("count_if(side = 'b') AS n_b")
        )
        .selectExpr("*", "n_a * n_b AS comparisons")
        .where("comparisons > 0")
    )


def predicate_coverage(attributes: DataFrame) -> DataFrame:
    """For each ``pred``, count each side's entities, triples and distinct values, plus the shared values."""
    metrics = {
        "entities": "count_if(NOT is_value AND n_{side} > 0)",
        "triples": "sum(if(is_value, n_{side}, 0))",
        "values": "count_if(is_value AND n_{side} > 0)",
    }
    return (
        attributes.selectExpr(
            "side", "pred", "stack(2, false, entity, true, obj) AS (is_value, item)"
        )
        .groupBy("pred", "is_value", "item")
        .agg(
            F.expr("count_if(side = 'a') AS n_a"), F.expr("count_if(side = 'b') AS n_b")
        )
        .groupBy("pred")
        .agg(
            *(
                F.expr(f"{sql.format(side=side)} AS {name}_{side}")
                for name, sql in metrics.items()
                for side in "ab"
            ),
            F.expr("count_if(is_value AND n_a > 0 AND n_b > 0) AS values_shared"),
        )
    )


def local_name_collisions(triples: DataFrame) -> DataFrame:
    """Return the entities on each ``side`` whose local name is shared by multiple subject IRIs."""
    return (
        filter_triples(triples)
        .groupBy("side", "subject")
        .count()
        .groupBy("side", local_name("subject").alias("entity"))
        .agg(
            F.expr("count(*) AS n_subjects"),
            F.expr("sum(count) AS n_triples"),
            F.expr("min(subject) AS first_subject"),
            F.expr("max(subject) AS last_subject"),
        )
        .where("n_subjects > 1")
    )
