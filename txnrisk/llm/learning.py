"""Helpers for fitting small models on a bounded sample of labelled rows."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def bounded_sample(rows: DataFrame, key_cols: Sequence[str], size: int) -> DataFrame:
    """Return the first `size` rows ordered by the hash of `key_cols`, so the sample is independent of partitioning."""
    return rows.orderBy(xxhash64(*key_cols), *key_cols).limit(size)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimise_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update `parameters` in place with Adam, decaying the learning rate linearly to zero.

    `gradient_fn` must return the gradients at the current parameter values.
    """
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradient_fn(), moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
