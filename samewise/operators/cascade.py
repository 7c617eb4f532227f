"""Entity matching between graphs in three stages: names, then predicates, then objects.

Each stage shuffles only the data it compares, and only for entities that passed the previous stage.
A regular entity is aggregated into one map keyed by predicate, so a pair is scored within one row in
time linear in the map sizes. A hub (an entity too large for one row) stays in long format, one row per
attribute, and is scored with distributed aggregations. Both paths produce the same scores.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samewise.functions.measures import jaccard, multiset_jaccard
from samewise.functions.rows import prevent_inlining
from samewise.functions.terms import (
    common_object_tokens,
    name_pieces,
    object_tokens,
    strip_object_prefix,
)
from samewise.operators.entity_pairs import (
    PAIR_COLUMNS,
    score_objects_long_format,
    score_predicates_long_format,
)
from samewise.operators.sides import union_sides, split_sides, suffixed
from samewise.operators.similarity import (
    EXACT,
    MinHash,
    SearchMethod,
    SetMatches,
    TokenSets,
    similar_sets,
    similarity_self_join,
)
from samewise.operators.skew import HotKeys, lookup_join
from samewise.operators.triples import (
    DEFAULT_FILTER,
    TripleFilter,
    attributes_with_triple_hash,
)
from samewise.operators.vocabulary import hashed_feature
from samewise.settings import HOT_KEY_ROWS, PACKED_GROUP_ROWS
from samewise.storage import SizedTable, checkpoint_sized, checkpoint_with_subset


@dataclass(frozen=True)
class Thresholds:
    """Match thresholds. The maximum name distance is exclusive; the minimum similarities are inclusive."""

    max_name_distance: float = 0.3
    min_predicate_similarity: float = 0.5
    min_object_similarity: float = 0.5

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if not 0 <= value <= 1:
                raise ValueError(f"{name} must lie between 0 and 1, not {value}")

    def lost_at(self) -> Column:
        """Return the first stage that rejects a scored pair, or null for a match."""
        return (
            F.when(F.col("name_distance") >= self.max_name_distance, "names")
            .when(F.col("pred_sim") < self.min_predicate_similarity, "predicates")
            .when(F.col("obj_sim") < self.min_object_similarity, "objects")
        )

    def is_match(self) -> Column:
        return self.lost_at().isNull()


DEFAULT_THRESHOLDS = Thresholds()


@dataclass(frozen=True)
class GraphProfiles:
    """Entity profiles for two graphs.

    ``attributes`` is a scan with ``side`` and the columns of ``attributes_with_triple_hash``. ``entities``
    lists each ``side`` and ``entity``, and ``hubs`` lists those with too many rows to aggregate into a map.
    """

    attributes: DataFrame
    entities: DataFrame
    hubs: SizedTable

    @classmethod
    def of(
        cls, triples: DataFrame, triple_filter: TripleFilter = DEFAULT_FILTER
    ) -> "GraphProfiles":
        """Build profiles from a materialized triple table that has a ``side`` column."""
        return cls.of_attributes(attributes_with_triple_hash(triples, triple_filter))

    @classmethod
    def of_attributes(cls, attributes: DataFrame) -> "GraphProfiles":
        is_hub = F.expr(
            f"count(*) > {PACKED_GROUP_ROWS.get(attributes.sparkSession)} AS is_hub"
        )
        entities = attributes.groupBy("side", "entity").agg(is_hub)
        checkpointed, hubs = checkpoint_with_subset(entities, "is_hub")
        return cls(attributes, checkpointed.drop("is_hub"), hubs)

    def split_off_hubs(self, pairs: SizedTable) -> tuple[SizedTable, SizedTable | None]:
        """Split into pairs of regular entities and pairs that contain a hub (``None`` if there are none)."""
        if not self.hubs.rows:
            return pairs, None
        flagged = pairs.frame
        for side in "ab":
            hubs = self.hubs.where(f"side = '{side}'").select(
                f"entity AS entity_{side}", f"is_hub AS hub_{side}"
            )
            flagged = lookup_join(flagged, hubs, [f"entity_{side}"], "left")
        hub_pairs = checkpoint_sized(
            flagged.where("hub_a OR hub_b").select(*pairs.frame.columns)
        )
        if not hub_pairs.rows:
            return pairs, None
        regular_pairs = flagged.where("hub_a IS NULL AND hub_b IS NULL").select(
            *pairs.frame.columns
        )
        return replace(pairs, frame=regular_pairs), hub_pairs

    def with_maps(
        self, pairs: SizedTable, hot_keys: HotKeys, agg_expr: Column, key: str = "pred"
    ) -> DataFrame:
        """Add ``map_a`` and ``map_b``, which map each ``key`` of a regular entity to ``agg_expr`` over its rows."""

        def build_maps(df: DataFrame) -> DataFrame:
            grouped = (
                df.groupBy("entity", key)
                .agg(agg_expr.alias("summary"))
                .groupBy("entity")
            )
            return grouped.agg(
                F.expr(f"map_from_entries(collect_list(struct({key}, summary))) AS map")
            )

        return self._with_packed(pairs, hot_keys, build_maps)

    def with_values(self, pairs: SizedTable, hot_keys: HotKeys) -> DataFrame:
        """Like ``with_maps``, but map each predicate to the object values of its distinct triples.

        Slicing each entity's sorted array of facts by predicate avoids a group per predicate.
        """
        facts = F.sort_array(
            F.collect_set(
                F.struct("pred", "triple", strip_object_prefix("obj").alias("value"))
            )
        )
        offsets = "filter(sequence(0, size(facts) - 1), i -> i = 0 OR facts[i].pred != facts[i - 1].pred)"
        values = "slice(facts, first + 1, coalesce(get(starts, k + 1), size(facts)) - first).value"
        entries = (
            f"transform(starts, (first, k) -> struct(facts[first].pred, {values}))"
        )

        def build_maps(df: DataFrame) -> DataFrame:
            facts_df = (
                df.groupBy("entity")
                .agg(facts.alias("facts"))
                .withColumn("starts", prevent_inlining(F.expr(offsets)))
            )
            return facts_df.selectExpr("entity", f"map_from_entries({entries}) AS map")

        return self._with_packed(pairs, hot_keys, build_maps)

    def _with_packed(
        self,
        pairs: SizedTable,
        hot_keys: HotKeys,
        build_maps: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        df = pairs.frame
        for side in "ab":
            entities = pairs.select(f"entity_{side} AS entity")
            entities = (
                entities.narrowed(lambda names: names.distinct())
                if hot_keys
                else entities
            )
            maps = suffixed(build_maps(self._gathered(side, entities)), side)
            df = hot_keys.join(df, maps, [f"entity_{side}"], hint="merge")
        return df

    def _gathered(self, side: str, regular_entities: SizedTable) -> DataFrame:
        """Return one side's attributes for the given regular entities, partitioned by entity in one shuffle."""
        df = self.attributes.where(f"side = '{side}'")
        if regular_entities.fits_broadcast:
            return lookup_join(
                df, regular_entities, ["entity"], "left_semi"
            ).repartition("entity")
        if self.hubs.rows:
            # Filter out hubs before the shuffle so that no entity is too large for one task.
            df = lookup_join(
                df,
                self.hubs.where(f"side = '{side}'").select("entity"),
                ["entity"],
                "left_anti",
            )
        return df.join(regular_entities.frame.hint("merge"), "entity", "left_semi")


def name_tokens(entities: DataFrame) -> DataFrame:
    """Add each ``entity`` as ``id`` and its tokenized name as ``tokens``."""
    return entities.withColumns(
        {"id": F.col("entity"), "tokens": name_pieces("entity")}
    )


def match_similar_names(
    entities: DataFrame,
    max_distance: float,
    method: SearchMethod = EXACT,
    num_features: int | None = None,
) -> SetMatches:
    """Match names in a table of ``side`` and ``entity`` by token, optionally hashed to ``num_features`` features."""
    names = name_tokens(entities)
    if num_features:
        features = F.transform(
            "tokens", lambda token: hashed_feature(token, num_features).cast("string")
        )
        names = names.withColumn("tokens", features)
    return similar_sets(TokenSets.of(*split_sides(names)), max_distance, method)


def name_candidates(
    entities: DataFrame,
    max_distance: float,
    method: SearchMethod = EXACT,
    num_features: int | None = None,
) -> DataFrame:
    """Return ``match_similar_names`` as ``entity_a``, ``entity_b``, ``name_distance`` and, for MinHash, ``n_agree``."""
    extra_cols = ["n_agree"] if isinstance(method, MinHash) else []
    # Each entity has one name, so the pairs need no deduplication.
    pairs = match_similar_names(entities, max_distance, method, num_features).row_pairs(
        *extra_cols
    )
    return pairs.toDF(*PAIR_COLUMNS, "name_distance", *extra_cols)


def score_similar_names(
    profiles: GraphProfiles, max_distance: float, method: SearchMethod = EXACT
) -> DataFrame:
    """Score every pair of entities with similar names using ``score_pairs``."""
    return score_pairs(
        profiles, name_candidates(profiles.entities, max_distance, method)
    )


def match_entities(
    profiles: GraphProfiles,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    method: SearchMethod = EXACT,
) -> DataFrame:
    """Return the scored pairs that pass all three stages."""
    return refine_candidates(
        profiles,
        name_candidates(profiles.entities, thresholds.max_name_distance, method),
        thresholds,
    )


def find_duplicate_entities(
    triples: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    method: SearchMethod = EXACT,
) -> DataFrame:
    """Match entities within one graph, returning each pair of distinct entities once, smaller name first."""
    profiles = GraphProfiles.of(union_sides(triples, triples))
    names = name_tokens(profiles.entities.where("side = 'a'"))
    pairs = similarity_self_join(names, thresholds.max_name_distance, method).toDF(
        *PAIR_COLUMNS, "name_distance"
    )
    return refine_candidates(profiles, pairs, thresholds)


def refine_candidates(
    profiles: GraphProfiles,
    candidates: DataFrame,
    thresholds: Thresholds,
    gather_once: bool = False,
) -> DataFrame:
    """Score the candidates and keep those that pass both the predicate and object stages."""
    scored = score_pairs(
        profiles, candidates, thresholds.min_predicate_similarity, gather_once
    )
    return scored.where(F.col("obj_sim") >= thresholds.min_object_similarity)


def score_predicates(
    profiles: GraphProfiles, pairs: DataFrame, min_pred_sim: float = 0.0
) -> DataFrame:
    """Add ``pred_sim`` and ``common_preds`` to distinct pairs, keeping those that reach ``min_pred_sim``.

    ``pred_sim`` is the multiset Jaccard similarity of the predicates. Pairs with a missing entity are dropped.
    """
    checkpointed = checkpoint_sized(pairs)
    return _predicate_stage(
        profiles, checkpointed, find_hot_entities(checkpointed), min_pred_sim
    )


def score_pairs(
    profiles: GraphProfiles,
    pairs: DataFrame,
    min_pred_sim: float = 0.0,
    gather_once: bool = False,
) -> DataFrame:
    """Score and filter as in ``score_predicates``, then add ``obj_sim`` to the remaining pairs.

    ``obj_sim`` is the Jaccard similarity of the two sets of object tokens under the common predicates.
    ``gather_once`` shuffles objects and predicates together, which is faster if most pairs reach ``min_pred_sim``.
    """
    checkpointed = checkpoint_sized(pairs)
    hot_keys = find_hot_entities(checkpointed)
    if gather_once:
        return _predicate_and_object_stages(
            profiles, checkpointed, hot_keys, min_pred_sim
        )
    return _object_stage(
        profiles,
        checkpoint_sized(
            _predicate_stage(profiles, checkpointed, hot_keys, min_pred_sim)
        ),
        hot_keys,
    )


def find_hot_entities(pairs: SizedTable) -> HotKeys:
    """Return the entities that occur in too many pairs for one task."""
    may_have_hot_keys = pairs.rows > HOT_KEY_ROWS.get(pairs.frame.sparkSession)
    return (
        HotKeys.at_either_end(pairs.frame, *PAIR_COLUMNS)
        if may_have_hot_keys
        else HotKeys()
    )


def _predicate_stage(
    profiles: GraphProfiles, pairs: SizedTable, hot_keys: HotKeys, min_pred_sim: float
) -> DataFrame:
    regular_pairs, hub_pairs = profiles.split_off_hubs(pairs)
    scored = profiles.with_maps(
        regular_pairs, hot_keys, F.size(F.collect_set("triple"))
    ).select(
        *pairs.frame.columns,
        prevent_inlining(multiset_jaccard("map_a", "map_b")).alias("pred_sim"),
        F.expr(
            "bigint(size(array_intersect(map_keys(map_a), map_keys(map_b)))) AS common_preds"
        ),
    )
    if hub_pairs:
        scored = scored.unionByName(
            score_predicates_long_format(profiles.attributes, hub_pairs)
        )
    return scored.where(F.col("pred_sim") >= min_pred_sim)


def _object_stage(
    profiles: GraphProfiles, pairs: SizedTable, hot_keys: HotKeys
) -> DataFrame:
    regular_pairs, hub_pairs = profiles.split_off_hubs(pairs)
    token_cols = {
        f"words_{side}": common_object_tokens(f"map_{side}", f"map_{other}")
        for side, other in ("ab", "ba")
    }
    scored = (
        profiles.with_maps(
            regular_pairs, hot_keys, F.flatten(F.collect_list(object_tokens("obj")))
        )
        .withColumns(token_cols)
        .select(
            *pairs.frame.columns,
            prevent_inlining(jaccard(*token_cols)).alias("obj_sim"),
        )
    )
    return (
        scored.unionByName(score_objects_long_format(profiles.attributes, hub_pairs))
        if hub_pairs
        else scored
    )


def _predicate_and_object_stages(
    profiles: GraphProfiles, pairs: SizedTable, hot_keys: HotKeys, min_pred_sim: float
) -> DataFrame:
    """Run the predicate and object stages from a single map per regular entity."""
    regular_pairs, hub_pairs = profiles.split_off_hubs(pairs)
    counts = "zeroifnull(array_size(a)), zeroifnull(array_size(b))"
    comparison_sql = f"""map_values(map_zip_with(map_a, map_b, (pred, a, b) ->
        named_struct('fewer', least({counts}), 'more', greatest({counts}), 'a', a, 'b', b)))"""
    intersection_size, union_size = (
        f"aggregate(preds, 0L, (so_far, pred) -> so_far + pred.{field})"
        for field in ("fewer", "more")
    )
    text_cols = {
        f"words_{side}": F.concat_ws(" ", F.flatten(f"common.{side}")) for side in "ab"
    }
    token_cols = {
        name: F.array_distinct(F.array_remove(F.split(text, " "), ""))
        for name, text in text_cols.items()
    }
    scored = (
        profiles.with_values(regular_pairs, hot_keys)
        .select(
            *pairs.frame.columns,
            prevent_inlining(F.expr(comparison_sql)).alias("preds"),
        )
        .withColumn(
            "pred_sim",
            prevent_inlining(
                F.expr(f"{intersection_size} / greatest({union_size}, 1)")
            ),
        )
        .where(F.col("pred_sim") >= min_pred_sim)
        .withColumn("common", F.expr("filter(preds, pred -> pred.fewer > 0)"))
        .withColumns({"common_preds": F.expr("bigint(size(common))"), **token_cols})
        .select(
            *pairs.frame.columns,
            "pred_sim",
            "common_preds",
            prevent_inlining(jaccard(*token_cols)).alias("obj_sim"),
        )
    )
    if hub_pairs:
        hub_candidates = score_predicates_long_format(
            profiles.attributes, hub_pairs
        ).where(F.col("pred_sim") >= min_pred_sim)
        if (hub_candidates := checkpoint_sized(hub_candidates)).rows:
            scored = scored.unionByName(
                score_objects_long_format(profiles.attributes, hub_candidates)
            )
    return scored
