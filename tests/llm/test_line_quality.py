import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from samewise.llm import queries
from samewise.llm.crf import ChainCrf
from samewise.llm.line_quality import LineQualityModel
from samewise.llm.training import labelled_sample, minimise_lbfgs
from tests.helpers import row_multiset, table
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    read_input_rows,
    prose,
    words_of,
)

FEATURES = np.random.default_rng(0).normal(size=(9, 3))
CHAIN_OFFSETS = np.array([0, 5, 5, 6, 9])
CRF_PARAMS = np.array([0.7, -1.2, 0.4, 0.3, 1.1])
LABELS = np.array([1, 1, -1, 1, -1, -1, 1, -1, -1.0])


def make_crf(params: np.ndarray) -> ChainCrf:
    return ChainCrf(params[:-2], *params[-2:])


def spam(seed: int, length: int) -> str:
    """Generate synthetic, deliberately corrupted text."""
    return prose(seed, length).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark, [(i, (prose if i % 2 else spam)(i, 60)) for i in range(80)]
    )
    return LineQualityModel.fit(
        docs_df, docs_df.selectExpr("doc_id", "doc_id % 2 AS label")
    )


def test_crf_marginals_and_likelihood_match_brute_force():
    emissions = FEATURES @ CRF_PARAMS[:3] + CRF_PARAMS[3]
    marginals = []
    loss = 0
    for start, stop in pairwise(CHAIN_OFFSETS):
        labellings = np.array(list(product([-1, 1], repeat=stop - start)))
        agreement = (labellings[:, 1:] * labellings[:, :-1]).sum(axis=1)
        weights = np.exp(
            (labellings @ emissions[start:stop] + CRF_PARAMS[4] * agreement) / 2
        )
        marginals += list(weights @ (labellings > 0) / weights.sum())
        loss -= np.log(
            weights[(labellings == LABELS[start:stop]).all(axis=1)].item()
            / weights.sum()
        )
    assert make_crf(CRF_PARAMS).marginals(FEATURES, CHAIN_OFFSETS) == pytest.approx(
        marginals
    )
    assert make_crf(CRF_PARAMS).loss(FEATURES, LABELS, CHAIN_OFFSETS)[
        0
    ] == pytest.approx(loss)


def test_crf_gradient_matches_finite_differences():
    def loss(params: np.ndarray) -> float:
        return make_crf(params).loss(FEATURES, LABELS, CHAIN_OFFSETS)[0]

    numerical_gradient = [
        (loss(CRF_PARAMS + step) - loss(CRF_PARAMS - step)) / 2e-6
        for step in np.eye(5) * 1e-6
    ]
    assert make_crf(CRF_PARAMS).loss(FEATURES, LABELS, CHAIN_OFFSETS)[
        1
    ] == pytest.approx(numerical_gradient, abs=1e-5)


def test_lbfgs_converges_on_rosenbrock_function():
    def rosenbrock(point: np.ndarray) -> tuple[float, np.ndarray]:
        x, y = point
        return (1 - x) ** 2 + 10 * (y - x * x) ** 2, np.array(
            [2 * (x - 1) - 40 * x * (y - x * x), 20 * (y - x * x)]
        )

    assert minimise_lbfgs(rosenbrock, np.zeros(2), tolerance=1e-14) == pytest.approx(
        [1, 1], abs=1e-4
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [*prose(100, 72).split("\n"), " ", *spam(101, 36).split("\n")]
    (row,) = model.score(make_documents_df(spark, [(1, "\n".join(lines))])).collect()
    assert [None if score is None else round(score) for score in row.line_scores] == [
        1
    ] * 6 + [None] + [0] * 3
    weights = [len(line.strip()) for line in lines]
    assert row.score == pytest.approx(
        np.average([score or 0 for score in row.line_scores], weights=weights)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], EDGE_CASE_DOCUMENTS])
def test_edge_case_scores_are_in_range_and_zero_for_blank_text(spark, model, rows):
    scored_rows = model.score(make_documents_df(spark, rows)).collect()
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert row_multiset(
        (row.doc_id, row.score == 0) for row in scored_rows
    ) == row_multiset((i, not words_of(text)) for i, text in rows)


def test_filter_returns_full_rows(spark, model):
    docs_df = make_documents_df(
        spark, [(None, prose(7, 50)), (2, spam(8, 50)), (3, None)]
    )
    assert row_multiset(model.keep(docs_df)) == row_multiset(
        docs_df.where("doc_id IS NULL")
    )


def test_model_fitted_without_labels_returns_neutral_score(spark):
    docs_df = make_documents_df(spark, [(1, prose(1, 30))])
    untrained_model = LineQualityModel.fit(
        docs_df, table(spark, "doc_id long, label int", [])
    )
    assert untrained_model.score(docs_df).first().score == pytest.approx(0.5)


def test_training_sample_respects_limit_and_skips_invalid_labels(spark):
    docs_df = make_documents_df(
        spark, [(1, "b"), (1, "a"), (2, "c"), (3, "d"), (4, None), (None, "e")]
    )
    label_rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (9, 1), (None, 1)]
    labels_df = table(spark, "doc_id long, label int", label_rows)
    assert row_multiset(labelled_sample(docs_df, labels_df, 10)) == row_multiset(
        [(1, 1, "a"), (4, 0, "")]
    )
    assert labelled_sample(docs_df, labels_df, 1).count() == 1


def test_query_accuracy_on_held_out_labels(spark, data_dir):
    labels = dict(read_input_rows(data_dir / "sf0.01", "labels", "doc_id", "quality"))
    scored_rows = queries.quality_scores(spark, str(data_dir / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.97
    )
