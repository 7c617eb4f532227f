"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

Labels are -1 and +1. A label sequence scores ``emissions[t] * y[t] / 2`` for each item and
``coupling * y[t] * y[t + 1] / 2`` for each adjacent pair. With binary labels, a forward or
backward message is a single log-odds value.
"""

from dataclasses import dataclass

import numpy as np

from samewise.llm.arrays import positions_in_list
from samewise.llm.training import minimise_lbfgs, sigmoid


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF with emission scores ``features @ weights + bias``."""

    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        is_positive: np.ndarray,
        offsets: np.ndarray,
        penalty: float,
    ) -> "ChainCrf":
        """Fit labelled sequences by maximum likelihood, with an L2 ``penalty`` on the standardised weights."""
        if not len(features):
            return cls(np.zeros(features.shape[1]), 0.0, 0.0)
        # Floor the standard deviation so a feature that is nearly constant in training cannot dominate at inference.
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 0.05)
        standardised = (features - mean) / std
        labels = np.where(is_positive, 1.0, -1.0)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = cls(params[:-2], *params[-2:]).loss(
                standardised, labels, offsets
            )
            return loss + penalty * (params @ params) / 2, gradient + penalty * params

        best_params = minimise_lbfgs(
            objective, np.zeros(features.shape[1] + 2), tolerance=1e-5
        )
        weights = best_params[:-2] / std
        return cls(weights, best_params[-2] - weights @ mean, best_params[-1])

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label +1 for each item, given its whole sequence."""
        emissions = features @ self.weights + self.bias
        return sigmoid(sum(self._messages(emissions, offsets)) + emissions)

    def loss(
        self, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient with respect to the weights, bias and coupling."""
        emissions = features @ self.weights + self.bias
        forward, backward = self._messages(emissions, offsets)
        successors = np.flatnonzero(positions_in_list(offsets))

        # By the chain rule, condition each label on the previous label and all emissions from its position onwards.
        suffix_logits = emissions + backward
        conditional_logits = suffix_logits.copy()
        conditional_logits[successors] += self.coupling * labels[successors - 1]
        loss = np.logaddexp(0, -labels * conditional_logits).sum()

        errors = sigmoid(forward + suffix_logits) - (labels > 0)
        left = (emissions + forward)[successors - 1]
        right = suffix_logits[successors]
        same_label_probs = sigmoid(
            self.coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
        )
        coupling_gradient = (
            same_label_probs.sum()
            - (labels[successors] == labels[successors - 1]).sum()
        )
        return loss, np.append(errors @ features, [errors.sum(), coupling_gradient])

    def _messages(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the forward and backward messages into each item, vectorised across sequences."""
        forward, backward = np.zeros((2, len(emissions)))
        first_indices = offsets[:-1]
        last_indices = offsets[1:] - 1
        for step in range(1, np.diff(offsets).max(initial=0)):
            is_active = last_indices - first_indices >= step
            first_indices = first_indices[is_active]
            last_indices = last_indices[is_active]
            for messages, source, direction in (
                (forward, first_indices + step - 1, 1),
                (backward, last_indices - step + 1, -1),
            ):
                belief = emissions[source] + messages[source]
                outgoing_message = np.logaddexp(
                    0, belief + self.coupling
                ) - np.logaddexp(belief, self.coupling)
                messages[source + direction] = outgoing_message
        return forward, backward
