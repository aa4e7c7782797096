"""Weights for the six rules, fitted on analyst verdicts for comparison with the manually assigned points."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from txnrisk.detection.definitions import LABELS
from txnrisk.detection.scoring import SCORE_COLUMNS
from txnrisk.sources.tables import create_literal_df

INTERCEPT = "INTERCEPT"

_MAX_STEPS = 100
_TOLERANCE = 1e-10


def learn_rule_weights(
    scored: DataFrame, verdicts: DataFrame, penalty: float = 0.005
) -> DataFrame:
    """Fit a logistic regression of the verdict on rule hits, returning one row per rule and one for the intercept.

    Minimises the mean log loss plus `penalty` times the sum of squared rule weights. Spark aggregates the training set
    losslessly into counts for the 64 possible combinations of hits, and only those are collected to the driver. The
    weights are null unless both classes are present.
    """
    labelled = scored.join(verdicts.filter("verdict IS NOT NULL"), "transaction_id")
    grouped = labelled.groupBy(*((col(name) > 0).cast("int") for name in SCORE_COLUMNS))
    hit_counts = grouped.agg(lit(1), count("*"), count_if("verdict"))
    table = np.array(sorted(hit_counts.collect()), dtype=np.int64).reshape(
        -1, len(hit_counts.columns)
    )
    features = table[:, :-2]
    payments = table[:, -2]
    confirmed = table[:, -1]

    terms = [*LABELS, INTERCEPT]
    weights = [None] * len(terms)
    if 0 < confirmed.sum() < payments.sum():
        weights = _fit_logistic(
            features, payments, confirmed, np.array([penalty] * len(LABELS) + [0])
        ).tolist()
    rows = zip(
        terms,
        weights,
        (payments @ features).tolist(),
        (confirmed @ features).tolist(),
        strict=True,
    )
    return create_literal_df(
        scored.sparkSession,
        rows,
        "term string, weight double, payments bigint, confirmed bigint",
    )


def _fit_logistic(
    features: np.ndarray,
    trials: np.ndarray,
    successes: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit an L2-regularised logistic regression by Newton's method, halving any step that increases the loss."""
    trial_share = trials / trials.sum()
    success_share = successes / trials.sum()

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            trial_share @ np.logaddexp(0, logits)
            - success_share @ logits
            + penalties @ weights**2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        probability = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            trial_share * probability - success_share
        ) @ features + 2 * penalties * weights
        hessian = (
            features.T * trial_share * probability * (1 - probability)
        ) @ features + np.diag(2 * penalties)
        step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
