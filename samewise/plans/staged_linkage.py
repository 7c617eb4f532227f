"""Graph linkage with persisted stages, so a long run can resume after an interruption."""

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.operators.cascade import GraphProfiles, refine_candidates
from samewise.operators.sides import union_sides
from samewise.operators.triples import attributes_with_triple_hash, triple_hash
from samewise.plans.graph_linkage import GraphLinkage
from samewise.sources.commits import CommitStore


class StagedGraphLinkage:
    """Resumable linkage that reads committed stages from ``folder`` and computes and persists the rest.

    Each stage name includes a fingerprint of the input rows and of every setting the stage depends on.
    Changing the input invalidates all stages, while changing the object threshold, for example, reuses the first two.
    """

    def __init__(
        self,
        triples_a: DataFrame,
        triples_b: DataFrame,
        folder: str,
        linkage: GraphLinkage,
    ) -> None:
        self._triples = union_sides(triples_a, triples_b)
        self._stages = CommitStore(triples_a.sparkSession, folder)
        self._linkage = linkage

    def profiles(self) -> DataFrame:
        """Return the attributes of all entities (stage 1)."""
        return self._stages.read_or_build(
            self._name("profiles"),
            lambda: attributes_with_triple_hash(self._triples, self._linkage.rules),
        )

    def name_candidates(self) -> DataFrame:
        """Return candidate pairs with similar names (stage 2)."""
        settings = (
            self._linkage.thresholds.max_name_distance,
            self._linkage.method,
            self._linkage.feature_width,
        )
        return self._stages.read_or_build(
            self._name("names", *settings),
            lambda: self._linkage.candidates(self._graphs),
        )

    def matches(self) -> DataFrame:
        """Return the scored pairs that pass all thresholds (stage 3)."""
        thresholds = self._linkage.thresholds
        return self._stages.read_or_build(
            self._name("matches", thresholds, self._linkage.method),
            lambda: refine_candidates(self._graphs, self.name_candidates(), thresholds),
        )

    @cached_property
    def _graphs(self) -> GraphProfiles:
        return GraphProfiles.of_attributes(self.profiles())

    @cached_property
    def _input_fingerprint(self) -> tuple:
        """An order-independent checksum of the input. Requires one scan and does not shuffle the rows."""
        row_hash = F.xxhash64("side", triple_hash())
        return tuple(
            self._triples.agg(
                F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))
            ).first()
        )

    def _name(self, stage: str, *settings: object) -> str:
        cache_key = repr((self._input_fingerprint, self._linkage.rules, settings))
        return f"{stage}-{hashlib.sha256(cache_key.encode()).hexdigest()[:24]}"
