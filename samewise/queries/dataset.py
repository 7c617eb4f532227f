"""Access to a dataset folder: two sources each of papers, offers and triples, plus raw files and gold pairs."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from samewise.operators.cascade import GraphProfiles
from samewise.operators.sides import union_sides
from samewise.operators.similarity import SetMatches
from samewise.operators.triples import TRIPLE_COLUMNS
from samewise.plans.record_linkage import RecordLinkage
from samewise.sources.line_tables import restore_files
from samewise.storage import new_scratch_path

_PAPER_SCHEMA = "id string, title string, authors string, venue string"
_TRIPLE_SCHEMA = ", ".join(f"{name} string" for name in TRIPLE_COLUMNS)
_LINE_SCHEMA = "file_name string, side string, line_no long, line string"

# Each table is stored as a Parquet file or folder named <name>.parquet.
SCHEMAS = {
    "papers_a": f"{_PAPER_SCHEMA}, pub_year int",
    "papers_b": f"{_PAPER_SCHEMA}, pub_year string, crawled_at timestamp_ntz",
    "paper_gold": "id_a string, id_b string",
    "offers_a": "id long, name string, description string, price string",
    "offers_b": "id long, name string, description string, manufacturer string, price string, crawled_at timestamp_ntz",
    "offer_gold": "id_a long, id_b long",
    "paper_deletions": "id string, deleted_at timestamp_ntz",
    "offer_deletions": "id long, deleted_at timestamp_ntz",
    "triples_a": _TRIPLE_SCHEMA,
    "triples_b": _TRIPLE_SCHEMA,
    "graph_gold": "entity_a string, entity_b string",
    "csv_lines": _LINE_SCHEMA,
    "dump_lines": _LINE_SCHEMA,
    "stop_words": "word string",
}

PAPER_ATTRIBUTES = ("title", "authors", "venue", "pub_year")
TITLE_AND_AUTHORS = PAPER_ATTRIBUTES[:2]

# Pairs below LINK_DISTANCE are linked; pairs below CANDIDATE_DISTANCE are candidates for further review.
LINK_DISTANCE = 0.45
CANDIDATE_DISTANCE = 0.6

# Stop words are embedded in the query plan, so the list must stay small.
MAX_STOP_WORDS = 10_000


@dataclass(frozen=True)
class Dataset:
    """Table accessors and default linkage configurations for a dataset folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def output(self, label: str) -> str:
        """Return a new scratch path for job output."""
        return new_scratch_path(self.spark, label)

    @cached_property
    def stop_words(self) -> tuple[str, ...]:
        rows = self.table("stop_words").limit(MAX_STOP_WORDS + 1).collect()
        if len(rows) > MAX_STOP_WORDS:
            raise ValueError(f"a stop list may hold at most {MAX_STOP_WORDS} words")
        return tuple(sorted(word for (word,) in rows))

    @cached_property
    def papers(self) -> tuple[DataFrame, DataFrame]:
        return self.table("papers_a"), self.table("papers_b")

    @cached_property
    def offers(self) -> tuple[DataFrame, DataFrame]:
        return self.table("offers_a"), self.table("offers_b")

    @cached_property
    def graphs(self) -> tuple[DataFrame, DataFrame]:
        return self.table("triples_a"), self.table("triples_b")

    @cached_property
    def triples(self) -> DataFrame:
        """The union of both graphs, with a ``side`` column identifying the source."""
        return union_sides(*self.graphs)

    @cached_property
    def graph_profiles(self) -> GraphProfiles:
        return GraphProfiles.of(self.triples)

    def paper_linkage(self, **overrides: object) -> RecordLinkage:
        """Return the default paper linkage (on title and authors) with ``overrides`` applied."""
        return replace(
            RecordLinkage(TITLE_AND_AUTHORS, self.stop_words, LINK_DISTANCE),
            **overrides,
        )

    def offer_linkage(self, **overrides: object) -> RecordLinkage:
        """Return the default offer linkage (on name) with ``overrides`` applied."""
        return replace(
            RecordLinkage(("name",), self.stop_words, LINK_DISTANCE), **overrides
        )

    def paper_tokens(self, **overrides: object) -> tuple[DataFrame, ...]:
        return tuple(map(self.paper_linkage(**overrides).tokens, self.papers))

    def offer_tokens(self) -> tuple[DataFrame, ...]:
        return tuple(map(self.offer_linkage().tokens, self.offers))

    def paper_matches(self, max_distance: float = LINK_DISTANCE) -> SetMatches:
        return self.paper_linkage(max_distance=max_distance).matches(*self.papers)

    def offer_matches(self) -> SetMatches:
        return self.offer_linkage().matches(*self.offers)

    def csv_files(self, *sides: str) -> list[str]:
        """Restore the CSV files for the given sides (``a``, ``b`` or ``gold``) and return their paths."""
        file_names = {side: f"{side}.csv" for side in sides}
        return list(
            restore_files(
                self.table("csv_lines"), self.output("csv"), file_names, has_header=True
            ).values()
        )

    def dump_files(self, *sides: str) -> list[str]:
        """Restore the N-Triples and gold files for the given sides and return their paths."""
        file_names = {
            side: "gold.tsv" if side == "gold" else f"{side}.nt" for side in sides
        }
        return list(
            restore_files(
                self.table("dump_lines"),
                self.output("dumps"),
                file_names,
                has_header=False,
            ).values()
        )
