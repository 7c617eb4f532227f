"""Unsupervised match probabilities using the Fellegi-Sunter model (1969), fitted by EM.

Each pair has an agreement level per attribute. Matches and non-matches draw these levels from two
distributions, independently per attribute. Spark counts the pairs for each combination of levels.
There are only a few hundred such patterns regardless of data size, and the fit runs on their counts.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samewise.storage import checkpoint

MAX_LEVELS = 8
MAX_PATTERNS = 100_000
MAX_ITERATIONS = 1_000_000
TOLERANCE = 1e-8

# Pseudocount added to each level so that an unseen level does not get an infinite weight.
SMOOTHING = 0.5


@dataclass(frozen=True)
class MatchWeights:
    """The prior log-odds of a match, and the additive weight of each agreement level per attribute."""

    prior: float
    weights: dict[str, list[float]]

    @classmethod
    def fit(cls, levels: DataFrame) -> "MatchWeights":
        """Fit on a DataFrame with one agreement level column per attribute. Null levels contribute no evidence."""
        patterns = (
            levels.fillna(-1)
            .groupBy(*levels.columns)
            .count()
            .limit(MAX_PATTERNS + 1)
            .collect()
        )
        pattern_counts = np.array(sorted(patterns), dtype=np.int64).reshape(
            -1, len(levels.columns) + 1
        )
        if (
            len(pattern_counts) > MAX_PATTERNS
            or pattern_counts[:, :-1].max(initial=0) >= MAX_LEVELS
        ):
            raise ValueError(
                f"at most {MAX_LEVELS} levels per attribute and {MAX_PATTERNS} combinations are supported"
            )
        prior, weights = _expectation_maximization(
            pattern_counts[:, :-1], pattern_counts[:, -1]
        )
        return cls(prior, dict(zip(levels.columns, weights)))

    def probability(self) -> Column:
        """Compute the match probability from agreement level columns named after the attributes."""
        terms = (
            F.coalesce(F.get(F.lit(weights), name), F.lit(0.0))
            for name, weights in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.prior))))


def score_without_labels(
    pairs: DataFrame, agreement: Mapping[str, Column]
) -> tuple[DataFrame, MatchWeights]:
    """Fit weights to the pairs' ``agreement`` levels. Return the links with their ``probability``, and the model."""
    link_cols = ["id_a", "id_b", "distance"]
    levels = checkpoint(
        pairs.select(
            *link_cols, *(level.alias(name) for name, level in agreement.items())
        )
    )
    model = MatchWeights.fit(levels.select(*agreement))
    return levels.select(*link_cols, model.probability().alias("probability")), model


def _expectation_maximization(
    levels: np.ndarray, counts: np.ndarray
) -> tuple[float, list[list[float]]]:
    """Run EM until convergence, starting from weights that increase with the agreement level."""
    indicators = [
        column[:, None] == np.arange(max(column.max(initial=1), 1) + 1)
        for column in levels.T
    ]
    prior, weights = 0.0, [
        np.linspace(-2, 2, indicator.shape[1]) for indicator in indicators
    ]
    posterior = np.zeros(len(counts))

    def level_log_probs(pair_counts: np.ndarray, indicator: np.ndarray) -> np.ndarray:
        level_counts = pair_counts @ indicator + SMOOTHING
        return np.log(level_counts / level_counts.sum())

    for _ in range(MAX_ITERATIONS):
        log_odds = prior + sum(
            indicator @ weight for indicator, weight in zip(indicators, weights)
        )
        prev_posterior = posterior
        posterior = 1 / (1 + np.exp(-log_odds))
        if np.abs(posterior - prev_posterior).max(initial=0) < TOLERANCE:
            return float(prior), [weight.tolist() for weight in weights]
        matches, non_matches = counts * posterior, counts * (1 - posterior)
        prior = np.log((matches.sum() + SMOOTHING) / (non_matches.sum() + SMOOTHING))
        weights = [
            level_log_probs(matches, indicator)
            - level_log_probs(non_matches, indicator)
            for indicator in indicators
        ]
    raise ArithmeticError(
        f"the match weights have not converged in {MAX_ITERATIONS} steps"
    )
