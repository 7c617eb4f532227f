"""Test DataFrame builders, result comparison helpers and brute-force reference implementations."""

from collections import Counter
from collections.abc import Callable, Iterable
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from samewise.queries.dataset import SCHEMAS


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return a multiset of rows for order-independent comparison, rounding floats to nine decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def make_triple(
    subject: str, predicate: str, obj: str, lang: str | None = None, host: str = "a"
) -> tuple:
    """Build a triple row. An object in angle brackets is an IRI; anything else is a literal."""
    base_iri = f"http://{host}.example/"
    term = (base_iri + obj[1:-1], "iri") if obj.startswith("<") else (obj, "literal")
    return base_iri + subject, "iri", f"{base_iri}p#{predicate}", *term, lang, None


def make_graph_df(
    spark: SparkSession, statements: Iterable[tuple], host: str = "a"
) -> DataFrame:
    return table(
        spark,
        SCHEMAS["triples_a"],
        [make_triple(*statement, host=host) for statement in statements],
    )


def all_pairs_join(
    left: list[tuple], right: list[tuple], max_distance: float
) -> list[tuple]:
    """Compute a brute-force Jaccard similarity join of two lists of ``(id, tokens)``."""
    min_distances = {}
    for (id_a, tokens_a), (id_b, tokens_b) in product(left, right):
        if id_a is not None and id_b is not None and tokens_a and tokens_b:
            distance = 1 - len(set(tokens_a) & set(tokens_b)) / len(
                set(tokens_a) | set(tokens_b)
            )
            if distance < min_distances.get((id_a, id_b), max_distance):
                min_distances[id_a, id_b] = distance
    return [(*pair, distance) for pair, distance in min_distances.items()]


def sequential_one_to_one(links: Iterable[tuple]) -> list[tuple]:
    accepted = []
    for id_a, id_b, distance in sorted(
        links, key=lambda link: (link[2], link[0], link[1])
    ):
        if all(id_a != other[0] and id_b != other[1] for other in accepted):
            accepted.append((id_a, id_b, distance))
    return accepted


def sequential_centers(edges: Iterable[tuple], nodes: Iterable[str]) -> list[tuple]:
    neighbours = {node: {} for node in nodes}
    for u, v, distance in edges:
        neighbours[u][v] = neighbours[v][u] = distance
    centers = set()
    for node in sorted(neighbours, key=lambda node: (-len(neighbours[node]), node)):
        if centers.isdisjoint(neighbours[node]):
            centers.add(node)
    nearest_centers = {
        node: min(
            (
                (distance, other)
                for other, distance in adjacent.items()
                if other in centers
            ),
            default=(0.0, node),
        )
        for node, adjacent in neighbours.items()
    }
    return [
        (node, center, distance) for node, (distance, center) in nearest_centers.items()
    ]


def sequential_review(
    edges: list[tuple], confirmed: Iterable[tuple], nodes: Iterable[str]
) -> list[tuple]:
    clusters = {node: frozenset([node]) for node in nodes}
    confirmed = [pair for pair in confirmed if clusters.keys() >= set(pair)]
    reviewed = {node for pair in confirmed for node in pair}

    def merge_clusters(u: str, v: str) -> None:
        clusters.update(dict.fromkeys(merged := clusters[u] | clusters[v], merged))

    for pair in confirmed:
        merge_clusters(*pair)
    for _, u, v in sorted((distance, u, v) for u, v, distance in edges):
        if reviewed.isdisjoint(clusters[u]) or reviewed.isdisjoint(clusters[v]):
            merge_clusters(u, v)
    cut_edge_counts = Counter(
        node for u, v, _ in edges if clusters[u] != clusters[v] for node in (u, v)
    )
    return [
        (node, min(cluster), node in reviewed, cut_edge_counts[node])
        for node, cluster in clusters.items()
    ]


def list_stored_dirs(spark: SparkSession) -> set[Path]:
    """List the checkpoint and scratch directories under the shared directory."""
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    return {*shared_dir.glob("*/rdd-*"), *shared_dir.glob("*-" + "[0-9a-f]" * 32)}


def measure_shuffle_writes(
    spark: SparkSession, action: Callable[[], object]
) -> Counter:
    """Run ``action`` and return the total shuffle write ``rows`` and ``bytes`` of its stages."""
    jvm_context = spark.sparkContext._jsc.sc()

    def iter_stages() -> object:
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            jvm_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    previous_stages = iter_stages()
    last_stage_id = (
        previous_stages.next().stageId() if previous_stages.hasNext() else -1
    )
    action()
    totals, newest_first = Counter(), iter_stages()
    while (
        newest_first.hasNext()
        and (stage := newest_first.next()).stageId() > last_stage_id
    ):
        totals.update(rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes())
    return totals
