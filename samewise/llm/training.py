"""Shared classifier training utilities: a held-out fold, bounded sampling of labelled texts and an optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samewise.llm.batches import select_texts
from samewise.storage import checkpoint

MAX_TRAINING_DOCUMENTS = 20_000
FOLDS = 5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out evaluation fold. Null ids are never held out."""
    return F.expr(f"crc32(string(doc_id)) % {FOLDS} <=> 0")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_documents`` documents, sampled by id hash.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Null ids, invalid labels and ids with conflicting
    labels are dropped. If an id has multiple texts, the first in sort order is kept.
    """
    docs = select_texts(docs)
    valid_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(label) AS label")
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = checkpoint(
        matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    )
    sample = (
        docs.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    return checkpoint(sample)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimise a loss with L-BFGS (Liu and Nocedal, 1989) until it converges.

    ``objective`` returns the loss and its gradient. The loss must be bounded below; there is no iteration limit.
    """
    params, history = initial_params, deque(maxlen=20)
    loss, gradient = objective(params)
    while gradient.any():
        step = -_inverse_hessian_product(gradient, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            if not np.isfinite(loss + step.sum()):
                raise ArithmeticError("the loss or its gradient is not finite")
            step = step / 2
        grad_delta = trial[1] - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        params, improvement, (loss, gradient) = params + step, loss - trial[0], trial
        if improvement <= tolerance * max(abs(loss), 1):
            break
    return params


def _inverse_hessian_product(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over the most recent (step, gradient delta) pairs."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
