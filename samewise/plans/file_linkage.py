"""Entry point for linking files: validates the arguments, runs the selected mode and evaluates the result."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, fields, replace
from enum import IntEnum

from pyspark.sql import SparkSession

from samewise.operators.cascade import Thresholds
from samewise.operators.similarity import EXACT, MinHash
from samewise.plans.graph_linkage import GraphLinkage
from samewise.plans.record_linkage import RecordLinkage, english_stop_words
from samewise.plans.result import LinkageResult
from samewise.sources.delimited import (
    read_gold_csv,
    read_gold_tsv,
    read_records,
    require_csv,
)


class LinkageMode(IntEnum):
    """Supported linkage modes. For records, the value is also the number of leading attributes compared."""

    ONE_ATTRIBUTE = 1
    TWO_ATTRIBUTES = 2
    GRAPHS = 3


@dataclass(frozen=True)
class FileLinkage:
    """A file-based linkage job. ``option`` determines the file formats and the meaning of the numeric parameters:

    ============  ==================  ==================  ==========================
    option        1                   2                   3
    ============  ==================  ==================  ==========================
    inputs, gold  CSV, CSV            CSV, CSV            N-Triples, tab-separated
    threshold1    max distance        unused              max name distance
    threshold2    unused              max distance        min object similarity
    factor        vocabulary factor   vocabulary factor   min predicate similarity
    ============  ==================  ==================  ==========================

    ``feature_width`` is the number of features that a MinHash search hashes name tokens into.
    Invalid arguments are rejected on construction, before any work is done.
    """

    input_a: str
    input_b: str
    gold: str
    threshold1: float
    threshold2: float
    factor: float
    feature_width: int
    output: str
    option: int

    def __post_init__(self) -> None:
        missing = [
            field.name
            for field in fields(self)
            if getattr(self, field.name) in (None, "")
        ]
        if missing:
            raise ValueError(f"missing arguments: {', '.join(missing)}")
        if self.feature_width < 1:
            raise ValueError(
                f"the feature width must be positive, not {self.feature_width}"
            )
        if LinkageMode(self.option) is LinkageMode.GRAPHS:
            self._thresholds()
        else:
            self._record_linkage(stop_words=())
            for path in (self.input_a, self.input_b, self.gold):
                require_csv(path)

    def run(
        self,
        spark: SparkSession,
        stop_words: Collection[str] | None = None,
        columns: Sequence[str] | None = None,
        minhash: MinHash | None = None,
        single_file: bool = False,
    ) -> LinkageResult:
        """Run the job. The search is exact unless ``minhash`` is given.

        For records, ``stop_words`` default to English and ``columns`` to the names in the header.
        """
        if self.option == LinkageMode.GRAPHS:
            graph_linkage = GraphLinkage(self._thresholds(), single_file=single_file)
            if minhash:
                graph_linkage = replace(
                    graph_linkage, method=minhash, feature_width=self.feature_width
                )
            return graph_linkage.run_on_files(
                spark,
                self.input_a,
                self.input_b,
                self.output,
                read_gold_tsv(spark, self.gold),
            )

        sources = [
            read_records(spark, path, columns) for path in (self.input_a, self.input_b)
        ]
        linkage = self._record_linkage(
            english_stop_words() if stop_words is None else stop_words
        )
        return replace(linkage, method=minhash or EXACT).run(
            *sources, self.output, read_gold_csv(spark, self.gold)
        )

    def _thresholds(self) -> Thresholds:
        return Thresholds(
            self.threshold1,
            min_predicate_similarity=self.factor,
            min_object_similarity=self.threshold2,
        )

    def _record_linkage(self, stop_words: Collection[str]) -> RecordLinkage:
        max_distance = (
            self.threshold1
            if self.option == LinkageMode.ONE_ATTRIBUTE
            else self.threshold2
        )
        return RecordLinkage(
            int(self.option), stop_words, max_distance, vocabulary_factor=self.factor
        )
