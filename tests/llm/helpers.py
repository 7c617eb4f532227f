"""Small test corpora and brute-force reference implementations. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import table

# Column names that the operators use internally, plus two that require quoting.
CLASHING_COLUMNS = (
    *"key row file size score kept digest result line node label _metadata".split(),
    "a.b",
    "c d",
)


def prose(seed: int, length: int, line_words: int = 12) -> str:
    """Generate non-repetitive text of ``length`` random words, with one sentence per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeiounrstlhd", k=rng.randint(2, 9))) for _ in range(length)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]).capitalize() + "."
        for i in range(0, length, line_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (None, prose(1, 70)),
    (None, None),
    (5, prose(2, 80)),
    (5, prose(2, 80)),
    (6, prose(3, 60)),
    (6, prose(4, 60)),
    (7, prose(1, 70)),
    (
        -8,
        "Ünïcödé 日本語 😀\u00a0no\u2003break \x00 ▁mark <|endoftext|> <s> it's   spaced \n\n\nout ",
    ),
    (2**62, prose(5, 30_000, line_words=5_000)),
    (9, "x" * 20_000),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    docs = table(spark, "doc_id long, text string", rows).repartition(3)
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def read_input_rows(data_dir, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(data_dir / f"{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def meets_jaccard_threshold(a: set, b: set, threshold_pct: int = 80) -> bool:
    intersection_size = len(a & b)
    return bool(a) and 100 * intersection_size >= threshold_pct * (
        len(a) + len(b) - intersection_size
    )


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}
