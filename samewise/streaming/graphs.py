"""Incrementally update entity profiles and graph matches from a stream of triples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from samewise.operators.cascade import (
    DEFAULT_THRESHOLDS,
    GraphProfiles,
    Thresholds,
    name_tokens,
    refine_candidates,
)
from samewise.operators.entity_pairs import PAIR_COLUMNS
from samewise.operators.sides import union_sides
from samewise.operators.similarity.index import SimilarityIndex
from samewise.operators.triples import (
    DEFAULT_FILTER,
    TRIPLE_COLUMNS,
    TripleFilter,
    count_attributes,
    attributes_with_triple_hash,
    triple_attributes,
)
from samewise.sources.ntriples import malformed_lines, parse_lines, valid_triples
from samewise.storage import checkpoint, checkpoint_sized
from samewise.streaming.runner import deduplicate_stream, start_foreach_batch
from samewise.streaming.tables import (
    DEFAULT_NUM_SHARDS,
    BatchTable,
    ShardedTable,
    UpsertTable,
    make_aggregate_merge,
)

ATTRIBUTE_SCHEMA = "entity string, pred string, obj string"
HASHED_ATTRIBUTE_SCHEMA = f"triple long, {ATTRIBUTE_SCHEMA}"


class DumpProfiles:
    """Maintains entity profiles from a stream with ``side``, ``file_name`` and N-Triples ``line`` columns.

    Triples are deduplicated after parsing, so each counts once regardless of its serialization.
    Malformed lines go to the ``quarantine`` table.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, rules: TripleFilter = DEFAULT_FILTER
    ) -> None:
        self._folder, self._rules = output_dir, rules
        sum_counts = make_aggregate_merge("sum", ["side", "entity", "pred", "obj"])
        self.profiles = BatchTable(
            spark,
            f"{output_dir}/profiles",
            f"side string, {ATTRIBUTE_SCHEMA}, n long",
            sum_counts,
        )
        self.quarantine = BatchTable(
            spark,
            f"{output_dir}/quarantine",
            "side string, file_name string, line string",
        )

    def start(
        self,
        lines: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        parsed = parse_lines(lines.select("side", "file_name", "line"))
        new_triples = deduplicate_stream(
            valid_triples(parsed, "side").where(self._rules.keeps())
        )
        stream = triple_attributes(new_triples).unionByName(
            malformed_lines(parsed), allowMissingColumns=True
        )
        return start_foreach_batch(
            stream, self.apply, self._folder, interval, partitions
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a batch of new attributes and malformed lines."""
        self.quarantine.commit(
            batch_id,
            batch_df.where("line IS NOT NULL").select("side", "file_name", "line"),
        )
        self.profiles.commit(
            batch_id,
            count_attributes(batch_df.where("line IS NULL").drop("file_name", "line")),
        )


def save_base_graph(
    triples: DataFrame,
    output_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    rules: TripleFilter = DEFAULT_FILTER,
    shards: int = DEFAULT_NUM_SHARDS,
) -> None:
    """Save the attributes and name index of the static graph that ``GraphMatches`` matches against."""
    attribute_table = _attribute_table(triples.sparkSession, output_dir, shards)
    attribute_table.commit(0, attributes_with_triple_hash(triples, rules).distinct())
    attributes = attribute_table.read()
    index = SimilarityIndex.build(
        name_tokens(attributes.select("entity").distinct()),
        thresholds.max_name_distance,
    )
    index.save(f"{output_dir}/names", {"rules": repr(rules)})


class GraphMatches:
    """Maintains the matches between a saved base graph and a stream of triples.

    Each batch rescores only the entities it contains, which can insert a match, update its scores
    or delete it. Both graphs are deduplicated and hash-partitioned by entity, so a batch reads
    only the ``shards`` of the affected entities.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_graph_dir: str,
        output_dir: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        rules: TripleFilter = DEFAULT_FILTER,
        shards: int = DEFAULT_NUM_SHARDS,
    ) -> None:
        self._folder = output_dir
        self._thresholds = thresholds
        self._rules = rules
        self._names = SimilarityIndex.load(
            spark,
            f"{base_graph_dir}/names",
            thresholds.max_name_distance,
            {"rules": repr(rules)},
        )
        self._base = _attribute_table(spark, base_graph_dir, shards)
        self._attributes = _attribute_table(spark, output_dir, shards)
        scores = dict.fromkeys(["pred_sim", "obj_sim"], "double")
        self.table = UpsertTable(
            spark,
            f"{output_dir}/matches",
            keys=dict.fromkeys(PAIR_COLUMNS, "string"),
            values=scores,
        )

    def start(self, triples: DataFrame, interval: str | None = None) -> StreamingQuery:
        attributes = attributes_with_triple_hash(
            triples.select(*TRIPLE_COLUMNS), self._rules
        )
        return start_foreach_batch(attributes, self.apply, self._folder, interval)

    def apply(self, attributes: DataFrame, batch_id: int) -> None:
        """Commit the attributes that are not already stored and rescore the entities in the batch."""
        affected = checkpoint_sized(attributes.select("entity").distinct())
        new_attributes = attributes.distinct().join(
            self._attributes.read(affected), ["entity", "triple"], "left_anti"
        )
        self._attributes.commit(batch_id, new_attributes)
        pairs = checkpoint(
            self._names.probe(name_tokens(affected.frame))
            .row_pairs()
            .toDF(*PAIR_COLUMNS, "name_distance")
        )
        base_entities = checkpoint_sized(
            pairs.selectExpr("entity_a AS entity").distinct()
        )
        combined = checkpoint(
            union_sides(self._base.read(base_entities), self._attributes.read(affected))
        )
        matches = refine_candidates(
            GraphProfiles.of_attributes(combined),
            pairs,
            self._thresholds,
            gather_once=True,
        )
        self.table.replace(
            batch_id, self.table.read(affected.select("entity AS entity_b")), matches
        )


def _attribute_table(spark: SparkSession, graph_dir: str, shards: int) -> ShardedTable:
    return ShardedTable(
        spark, f"{graph_dir}/attributes", HASHED_ATTRIBUTE_SCHEMA, "entity", shards
    )
