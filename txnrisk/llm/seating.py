"""Sampling of per-dish table counts in the Pitman-Yor Chinese restaurant process.

Given new-table weight x, the probability that a dish's c customers occupy t tables is proportional to S(c, t) x^t,
where the generalised Stirling number S sums over all such seating arrangements. Predictions depend only on t, so a
single draw resamples the whole dish.
"""

import numpy as np

# Above this customer count, the distribution is smooth enough to use a saddle-point approximation instead of exact S.
_MAX_TABULATED_CUSTOMERS = 128
_NEWTON_STEPS = 12


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a table count for each dish. The cost per dish is bounded regardless of its customer count."""
    tables = np.minimum(customers, 1)
    multi_customer = np.flatnonzero(customers > 1)
    capped_counts = np.minimum(
        customers[multi_customer], _MAX_TABULATED_CUSTOMERS + 1
    ).astype(np.uint8)
    split_points = np.cumsum(
        np.bincount(capped_counts, minlength=_MAX_TABULATED_CUSTOMERS + 1)
    )[2 : _MAX_TABULATED_CUSTOMERS + 1]
    *dishes_by_count, large_dishes = np.split(
        multi_customer[np.argsort(capped_counts, kind="stable")], split_points
    )
    log_weights = np.log(np.maximum(weights, 1e-300))

    log_stirling = np.zeros(1)
    for num_seated, dishes in enumerate(dishes_by_count, start=1):
        log_existing_table = log_stirling + np.log(
            num_seated - discount * np.arange(1, num_seated + 1)
        )
        log_stirling = np.logaddexp(
            np.append(log_existing_table, -np.inf), np.append(-np.inf, log_stirling)
        )
        if len(dishes):
            logits = log_stirling[:, None] + np.outer(
                np.arange(num_seated + 1), log_weights[dishes]
            )
            cumulative = np.cumsum(np.exp(logits - logits.max(axis=0)), axis=0)
            tables[dishes] += (
                cumulative < rng.random(len(dishes)) * cumulative[-1]
            ).sum(axis=0)
    tables[large_dishes] = _sample_saddle_point(
        customers[large_dishes], log_weights[large_dishes], discount, rng
    )
    return tables


def _sample_saddle_point(
    customers: np.ndarray,
    log_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a binomial matching the mean and variance at the saddle point z, where x z (1 - z)^(discount - 1) = c."""
    logit = np.zeros(len(customers))
    for _ in range(_NEWTON_STEPS):
        log_z = -np.logaddexp(0, -logit)
        log_one_minus_z = -np.logaddexp(0, logit)
        residual = (
            log_weights + log_z + (discount - 1) * log_one_minus_z - np.log(customers)
        )
        logit -= residual / (1 - discount * np.exp(log_z))
    mean = np.clip(
        -np.exp(log_weights) * np.expm1(discount * log_one_minus_z) / discount,
        1e-12,
        customers,
    )
    mean_minus_variance = (
        customers * np.exp(log_one_minus_z) / (1 - discount * np.exp(log_z))
    )
    trials = np.clip(
        np.rint(mean**2 / np.maximum(mean_minus_variance, 1e-30)),
        np.ceil(mean),
        customers,
    )
    return 1 + rng.binomial(trials.astype(np.int64) - 1, mean / trials)
