"""Logistic regression by Newton's method (IRLS), with Spark tasks computing vectorized sums over blocks of examples.

With few features, Newton's method needs far fewer passes over the data than gradient methods. The initialization,
regularization and updates match MLlib's ``GeneralizedLinearRegression``, which allocates an object per example on
every pass.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_ITERATIONS = 25
_MIN_PROBABILITY = 1e-16


class Examples:
    """A training set stored as matrix blocks, with ``n`` examples of which ``n_positive`` have label 1."""

    def __init__(self, examples: DataFrame, feature_cols: Sequence[str], label: str):
        numeric_df = examples.select(
            *(col(name).cast("double") for name in (*feature_cols, label))
        )
        self._blocks = materialize(numeric_df.mapInArrow(_as_blocks, "block binary"))
        self._width = len(feature_cols) + 2
        self._plain_sums = self._sums(None)
        self.n, self.n_positive = self._plain_sums[0, [0, -1]].tolist()

    def fit(self, ridge: float, tolerance: float) -> np.ndarray:
        """Fit and return the intercept and weights, stopping once each changes by less than ``tolerance``."""
        # Initialize with a standardized ridge fit, mapping labels 0 and 1 to the logits log(1/3) and log(3).
        to_logits = np.eye(self._width)
        to_logits[-1, [0, -1]] = -np.log(3), 2 * np.log(3)
        means, covariance = _moments(to_logits @ self._plain_sums @ to_logits.T)
        variances = covariance.diagonal()
        nonconstant = np.flatnonzero((variances > 1e-13 * means**2)[:-1])
        model = _solve_ridge(
            means,
            covariance,
            nonconstant,
            ridge * variances[nonconstant] / np.sqrt(variances[-1]),
        )
        for _ in range(_MAX_ITERATIONS):
            previous_model = model
            model = _solve_ridge(*_moments(self._sums(model)), nonconstant, ridge)
            if np.abs(model - previous_model).max() < tolerance:
                break
        return model

    def _sums(self, model: np.ndarray | None) -> np.ndarray:
        sums = np.zeros((self._width,) * 2)
        partial_sums = self._blocks.mapInArrow(
            partial(_sum_cross_products, width=self._width, model=model),
            "place long, value double",
        )
        for flat_index, value in partial_sums.groupBy("place").sum("value").collect():
            sums.flat[flat_index] = value
        return sums


def _as_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch as a matrix with a row of ones, a row per feature and a row of labels."""
    for batch in filter(len, batches):
        block = np.stack([np.ones(len(batch)), *map(np.asarray, batch.columns)])
        if not np.isfinite(block).all():
            raise ValueError("Features and labels must be finite numbers")
        yield pa.record_batch({"block": [block.tobytes()]})


def _sum_cross_products(
    batches: Iterator[pa.RecordBatch], width: int, model: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's cross-product matrix, for the next IRLS step if a model is given."""
    sums = np.zeros((width, width))
    for packed in (value for batch in batches for value in batch["block"]):
        block = np.frombuffer(packed.as_buffer()).reshape(width, -1)
        if model is not None:
            logits, labels = model @ block[:-1], block[-1]
            probabilities = np.clip(
                np.exp(-np.logaddexp(0, -logits)),
                _MIN_PROBABILITY,
                1 - _MIN_PROBABILITY,
            )
            sqrt_weights = np.sqrt(probabilities * (1 - probabilities))
            block = block * sqrt_weights
            block[-1] = logits * sqrt_weights + (labels - probabilities) / sqrt_weights
        sums += block @ block.T
    yield pa.record_batch({"place": np.arange(sums.size), "value": sums.ravel()})


def _moments(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    raw_moments = sums / sums[0, 0]
    return raw_moments[0], raw_moments - np.outer(raw_moments[0], raw_moments[0])


def _solve_ridge(
    means: np.ndarray,
    covariance: np.ndarray,
    nonconstant: np.ndarray,
    ridge: np.ndarray | float,
) -> np.ndarray:
    """Fit a ridge regression to the last column. The intercept is unpenalized and constant features get zero weight."""
    model = np.zeros(len(means) - 1)
    regularized_covariance = covariance[
        np.ix_(nonconstant, nonconstant)
    ] + ridge * np.eye(len(nonconstant))
    model[nonconstant] = np.linalg.solve(
        regularized_covariance, covariance[nonconstant, -1]
    )
    model[0] = means[-1] - model @ means[:-1]
    return model
