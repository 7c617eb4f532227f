"""Entity linkage between two knowledge graphs by name, predicates and objects."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from samewise.operators.cascade import (
    DEFAULT_THRESHOLDS,
    GraphProfiles,
    Thresholds,
    name_candidates,
    refine_candidates,
)
from samewise.operators.evaluation import evaluate_marked, mark_gold
from samewise.operators.sides import union_sides
from samewise.operators.similarity import EXACT, SearchMethod
from samewise.operators.triples import (
    DEFAULT_FILTER,
    TripleFilter,
    attributes_with_triple_hash,
)
from samewise.plans.result import LinkageResult
from samewise.sources.delimited import write_matches
from samewise.sources.filesystem import HadoopFileSystem
from samewise.sources.ntriples import parse_lines, read_lines, valid_triples
from samewise.sources.reports import publish_report
from samewise.storage import checkpoint, scratch


@dataclass(frozen=True)
class GraphLinkage:
    """A graph linkage job, configured with a triple filter, match thresholds and optional ``single_file`` output.

    If ``feature_width`` is set, names are compared on that many hashed features instead of their tokens.
    After a run, the only checkpoint left in the shared folder holds the scored matches that are returned.
    """

    thresholds: Thresholds = DEFAULT_THRESHOLDS
    rules: TripleFilter = DEFAULT_FILTER
    method: SearchMethod = EXACT
    single_file: bool = False
    feature_width: int | None = None

    def run(
        self,
        triples_a: DataFrame,
        triples_b: DataFrame,
        output: str,
        gold: DataFrame | None = None,
    ) -> LinkageResult:
        """Link two triple tables and write ``matches`` as text, plus a report, to the new folder ``output``."""
        HadoopFileSystem(triples_a.sparkSession).require_absent(output)
        with scratch(triples_a.sparkSession):
            return self._link(
                GraphProfiles.of(union_sides(triples_a, triples_b), self.rules),
                output,
                gold,
                {},
            )

    def run_on_files(
        self,
        spark: SparkSession,
        path_a: str,
        path_b: str,
        output: str,
        gold: DataFrame | None = None,
    ) -> LinkageResult:
        """Run the job on N-Triples files. Malformed lines are skipped and counted in the report."""
        HadoopFileSystem(spark).require_absent(output)
        lines = union_sides(read_lines(spark, path_a), read_lines(spark, path_b)).drop(
            "file_name"
        )
        malformed_counts = Observation()
        count_exprs = (
            f"count_if(side = '{side}' AND status = 'malformed') AS malformed_lines_{side}"
            for side in "ab"
        )
        triples = valid_triples(
            parse_lines(lines).observe(malformed_counts, *map(F.expr, count_exprs)),
            "side",
        )
        with scratch(spark):
            profiles = GraphProfiles.of_attributes(
                checkpoint(attributes_with_triple_hash(triples, self.rules))
            )
            return self._link(profiles, output, gold, malformed_counts.get)

    def candidates(self, profiles: GraphProfiles) -> DataFrame:
        """Return the candidate pairs that pass the name matching stage."""
        return name_candidates(
            profiles.entities,
            self.thresholds.max_name_distance,
            self.method,
            self.feature_width,
        )

    def _link(
        self, profiles: GraphProfiles, output: str, gold: DataFrame | None, report: dict
    ) -> LinkageResult:
        matches = checkpoint(
            refine_candidates(profiles, self.candidates(profiles), self.thresholds),
            lasting=True,
        )
        write_matches(matches, f"{output}/matches", self.single_file)
        if gold is not None:
            report = report | evaluate_marked(mark_gold(matches, gold)).first().asDict()
        return LinkageResult(
            matches, publish_report(matches.sparkSession, output, report)
        )
