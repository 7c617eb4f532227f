"""Predicate alignment between two graphs, based on the attribute values of matched entities."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samewise.functions.measures import jaccard
from samewise.functions.rows import prevent_inlining
from samewise.functions.terms import name_set
from samewise.operators.cascade import GraphProfiles, name_candidates, find_hot_entities
from samewise.operators.entity_pairs import PAIR_COLUMNS, attach_profiles
from samewise.operators.sides import union_all
from samewise.operators.similarity import pooled_similarity_join
from samewise.operators.skew import HotKeys, lookup_join, tiled_join
from samewise.storage import SizedTable, checkpoint, checkpoint_sized

PREDICATE_PAIR_COLUMNS = ["pred_a", "pred_b"]
LOW_FANOUT_LIMIT = 16


def align_predicates(attributes: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each (``pred_a``, ``pred_b``) pair for which at least one match has a shared value.

    ``support`` is the number of such matches, ``n_both`` is the number of matches that have both
    predicates, and ``confidence`` is ``support / n_both``.
    """
    facts = _pair_facts(attributes, checkpoint_sized(matches.select(*PAIR_COLUMNS)))
    high_fanout_sql = (
        f"count(*) OVER (PARTITION BY pred_a) > {LOW_FANOUT_LIMIT} AS is_general"
    )
    support = checkpoint_sized(
        _count_support(_shared_objects(facts), PAIR_COLUMNS).selectExpr(
            "*", high_fanout_sql
        )
    )
    predicates = checkpoint(facts.drop("obj").distinct())
    preds_a = _select_side(predicates, "a")
    preds_b = _select_side(predicates, "b")

    # For a low-fanout predicate, look up its candidate predicates on the other entity. Joining against
    # all of that entity's predicates is cheaper only for high-fanout predicates.
    candidates = lookup_join(
        preds_a,
        support.where("NOT is_general").select(*PREDICATE_PAIR_COLUMNS),
        ["pred_a"],
    )
    low_fanout_pairs = candidates.join(preds_b, [*PAIR_COLUMNS, "pred_b"])
    high_fanout_preds = lookup_join(
        preds_a, support.where("is_general").select("pred_a"), ["pred_a"], "left_semi"
    )
    return (
        low_fanout_pairs.unionByName(
            tiled_join(high_fanout_preds, preds_b, PAIR_COLUMNS)
        )
        .groupBy(*PREDICATE_PAIR_COLUMNS)
        .agg(F.expr("count(*) AS n_both"))
        .join(support.frame, PREDICATE_PAIR_COLUMNS)
        .selectExpr(
            *PREDICATE_PAIR_COLUMNS,
            "support",
            "n_both",
            "support / n_both AS confidence",
        )
    )


@dataclass(frozen=True)
class JointAlignment:
    """Alternates entity and predicate alignment, each using the other's result, until the entity pairs converge.

    Candidates are entity pairs with similar names or similar values. A candidate's score is a weighted
    average of its name similarity and the fraction of its values that agree under aligned predicates. A
    predicate pair's score is the fraction of ``pred_b``'s agreements among aligned entities that
    are with ``pred_a``. Initially, only identically named predicates are aligned.

    There is no iteration limit. If the iterations cycle instead of converging, the result contains the entity
    pairs present throughout the cycle, with their minimum scores, and the predicate pairs derived from them.
    """

    max_name_distance: float = 0.5
    max_value_distance: float = 0.6
    name_weight: float = 0.3
    min_entity_score: float = 0.35
    min_predicate_score: float = 0.3

    def run(self, profiles: GraphProfiles) -> DataFrame:
        """Return ``kind`` (entity or predicate), ``item_a``, ``item_b`` and ``score`` for each aligned pair.

        ``passes`` is the iteration count, and ``settled`` indicates whether the alignment converged.
        """
        pair_stats, agreements = self._evidence(
            profiles, checkpoint_sized(self._candidates(profiles))
        )

        def infer_predicates(entities: SizedTable) -> SizedTable:
            pair_ids = SizedTable(
                entities.frame.select("pair_no"), entities.rows, 8 * entities.rows
            )
            return checkpoint_sized(
                self._predicates(
                    lookup_join(agreements, pair_ids, ["pair_no"], "left_semi")
                )
            )

        aligned_agreements = agreements.where("pred_a = pred_b")
        history = {}
        while True:
            entities = checkpoint_sized(
                self._entities(aligned_agreements, pair_stats),
                pairs="bit_xor(xxhash64(entity_a, entity_b))",
            )
            if (fingerprint := entities.measures["pairs"]) in history:
                break
            history[fingerprint] = entities.frame
            aligned_agreements = lookup_join(
                agreements,
                infer_predicates(entities),
                PREDICATE_PAIR_COLUMNS,
                "left_semi",
            )

        cycle = [
            *list(history.values())[list(history).index(fingerprint) + 1 :],
            entities.frame,
        ]
        grouped_pairs = union_all(cycle).groupBy(*PAIR_COLUMNS, "pair_no")
        cycle_stats = grouped_pairs.agg(
            F.expr("min(score) AS score"), F.expr("count(*) AS n")
        )
        entities = checkpoint_sized(cycle_stats.where(f"n = {len(cycle)}"))
        return (
            entities.frame.selectExpr(
                "'entity' AS kind", "entity_a AS item_a", "entity_b AS item_b", "score"
            )
            .union(
                infer_predicates(entities).frame.selectExpr(
                    "'predicate'", *PREDICATE_PAIR_COLUMNS, "score"
                )
            )
            .withColumns(
                {"passes": F.lit(len(history) + 1), "settled": F.lit(len(cycle) == 1)}
            )
        )

    def _candidates(self, profiles: GraphProfiles) -> DataFrame:
        values = profiles.attributes.where("obj != ''").selectExpr(
            "side", "entity AS id", "obj AS token"
        )
        name_pairs = name_candidates(profiles.entities, self.max_name_distance)
        value_pairs = pooled_similarity_join(values, self.max_value_distance)
        return name_pairs.union(value_pairs).select(*PAIR_COLUMNS).distinct()

    def _evidence(
        self, profiles: GraphProfiles, candidates: SizedTable
    ) -> tuple[DataFrame, DataFrame]:
        """Return the pairs with ``pair_no`` and ``n_values``, and their agreements by ``pair_no`` and ``value_no``.

        Agreements are shuffled in every iteration, so they use numeric surrogate keys instead of names and values.
        """
        non_empty = replace(profiles, attributes=profiles.attributes.where("obj != ''"))
        regular_pairs, hub_pairs = non_empty.split_off_hubs(candidates)
        evidence = [
            self._packed_evidence(
                non_empty, regular_pairs, find_hot_entities(candidates)
            )
        ]
        if hub_pairs:
            evidence.append(_hub_pair_evidence(non_empty.attributes, hub_pairs))
        return (
            union_all(
                pairs.select("pair_no", *PAIR_COLUMNS, "n_values", "name_similarity")
                for pairs, _ in evidence
            ),
            checkpoint(
                union_all(
                    agreements.select("pair_no", "value_no", *PREDICATE_PAIR_COLUMNS)
                    for _, agreements in evidence
                )
            ),
        )

    def _packed_evidence(
        self, profiles: GraphProfiles, pairs: SizedTable, hot_keys: HotKeys
    ) -> tuple[DataFrame, DataFrame]:
        """Compare each non-hub pair in a single row, pruning pairs that cannot match under any predicate alignment."""
        value_preds_sql = "map_values(map_zip_with(map_a, map_b, (obj, a, b) -> named_struct('a', a, 'b', b)))"
        shared_sql = (
            "filter(held, preds -> preds.a IS NOT NULL AND preds.b IS NOT NULL)"
        )
        score_upper_bound = F.greatest(
            self._score(F.lit(1)), self._score(F.size("shared"))
        )
        viable_pairs = checkpoint(
            profiles.with_maps(pairs, hot_keys, F.collect_set("pred"), key="obj")
            .select(
                *PAIR_COLUMNS, prevent_inlining(F.expr(value_preds_sql)).alias("held")
            )
            .select(
                *PAIR_COLUMNS,
                F.expr("bigint(size(held)) AS n_values"),
                prevent_inlining(F.expr(shared_sql)).alias("shared"),
            )
            .where("size(shared) > 0")
            .withColumn("name_similarity", prevent_inlining(_name_similarity()))
            .where(score_upper_bound >= self.min_entity_score)
            .withColumn("pair_no", F.monotonically_increasing_id())
        )
        agreements = (
            viable_pairs.selectExpr(
                "pair_no", "posexplode(shared) AS (value_no, preds)"
            )
            .selectExpr("*", "explode(preds.a) AS pred_a")
            .selectExpr("*", "explode(preds.b) AS pred_b")
        )
        return viable_pairs, agreements

    def _score(self, n_agreeing: Column) -> Column:
        return self.name_weight * F.col("name_similarity") + (1 - self.name_weight) * (
            n_agreeing / F.col("n_values")
        )

    def _entities(self, agreements: DataFrame, pair_stats: DataFrame) -> DataFrame:
        """Return the best match for each side b entity, if it scores at least ``min_entity_score``."""
        return (
            agreements.groupBy("pair_no")
            .agg(F.expr("count(DISTINCT value_no) AS agreeing"))
            .join(pair_stats.hint("merge"), "pair_no")
            .withColumn("score", self._score(F.col("agreeing")))
            .where(F.col("score") >= self.min_entity_score)
            .groupBy("entity_b")
            .agg(
                F.expr("min(struct(-score, entity_a, pair_no)) AS best"),
                F.expr("max(score) AS score"),
            )
            .select("best.entity_a", "entity_b", "best.pair_no", "score")
        )

    def _predicates(self, agreements: DataFrame) -> DataFrame:
        support = _count_support(agreements, ["pair_no"])
        scored = support.selectExpr(
            "*", "support / sum(support) OVER (PARTITION BY pred_b) AS score"
        )
        # Differently named predicates need more than one supporting pair, since one could be a coincidence.
        return scored.where(F.col("score") >= self.min_predicate_score).where(
            "support > 1 OR pred_a = pred_b"
        )


def _hub_pair_evidence(
    attributes: DataFrame, pairs: SizedTable
) -> tuple[DataFrame, DataFrame]:
    """Compute evidence for hub pairs using one row per fact. ``pair_no`` is negative to avoid id collisions."""
    facts = _pair_facts(attributes, pairs)
    pair_stats = checkpoint_sized(
        facts.groupBy(*PAIR_COLUMNS)
        .agg(F.expr("count(DISTINCT obj) AS n_values"))
        .withColumns(
            {
                "name_similarity": _name_similarity(),
                "pair_no": -1 - F.monotonically_increasing_id(),
            }
        )
    )
    return pair_stats.frame, lookup_join(
        _shared_objects(facts), pair_stats, PAIR_COLUMNS
    ).withColumn("value_no", F.xxhash64("obj"))


def _name_similarity() -> Column:
    return jaccard(*map(name_set, PAIR_COLUMNS))


def _pair_facts(attributes: DataFrame, pairs: SizedTable) -> DataFrame:
    return checkpoint(attach_profiles(attributes.drop("triple"), pairs).distinct())


def _select_side(facts: DataFrame, side: str) -> DataFrame:
    return (
        facts.where(f"side = '{side}'")
        .drop("side")
        .withColumnRenamed("pred", f"pred_{side}")
    )


def _shared_objects(facts: DataFrame) -> DataFrame:
    """Return each non-empty ``obj`` shared by both entities of a pair, with the predicate from each side."""
    non_empty = facts.where("obj != ''")
    return tiled_join(
        _select_side(non_empty, "a"),
        _select_side(non_empty, "b"),
        [*PAIR_COLUMNS, "obj"],
    )


def _count_support(agreements: DataFrame, pair_columns: list[str]) -> DataFrame:
    pairs = agreements.select(*pair_columns, *PREDICATE_PAIR_COLUMNS).distinct()
    return pairs.groupBy(*PREDICATE_PAIR_COLUMNS).agg(F.expr("count(*) AS support"))
