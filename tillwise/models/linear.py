"""Linear and logistic regression models, stored as coefficients and scored with native column expressions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit

from tillwise.models.logistic import Examples
from tillwise.session import materialize

_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def value(self) -> Column:
        """Return the linear regression prediction."""
        return sum(
            (weight * col(name) for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def chance(self) -> Column:
        """Return the logistic regression probability."""
        return 1 / (1 + exp(-self.value()))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with ``feature`` and ``weight`` columns."""
        rows = [(_INTERCEPT, self.intercept), *self.weights.items()]
        return spark.createDataFrame(rows, "feature string, weight double")

    @classmethod
    def from_table(cls, table: DataFrame) -> "LinearModel":
        """Load a model serialized by ``to_table``."""
        weights = dict(sorted(table.collect()))
        return cls(weights.pop(_INTERCEPT), weights)


def fit_linear(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    ridge: float = 0.01,
    weight: Column | float = 1.0,
) -> LinearModel:
    """Fit a ridge regression. Return a constant model if there are fewer than two distinct labels."""
    data = _assemble_features(
        examples, feature_cols, label_col, lit(weight).alias("weight")
    )
    _, min_label, max_label = _label_summary(data)
    if min_label == max_label:
        return LinearModel(min_label or 0.0, {})
    return _to_linear_model(
        LinearRegression(regParam=ridge, solver="normal", weightCol="weight").fit(data),
        feature_cols,
    )


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a logistic regression with an L2 penalty of 1/n. Return a constant model unless both classes are present."""
    data = Examples(examples, feature_cols, label_col)
    if data.n_positive in (0, data.n):
        return LinearModel(math.log(data.n + 1) * (1 if data.n_positive else -1), {})
    intercept, *weights = data.fit(ridge=1 / data.n, tolerance=0.05).tolist()
    return LinearModel(intercept, dict(zip(feature_cols, weights)))


def _assemble_features(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    *extra_cols: Column
) -> DataFrame:
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(examples)
    return materialize(
        assembled.select(
            "features", col(label_col).cast("double").alias("label"), *extra_cols
        )
    )


def _label_summary(data: DataFrame) -> Row:
    return data.agg(count("*"), F.min("label"), F.max("label")).first()


def _to_linear_model(model: Model, feature_cols: Sequence[str]) -> LinearModel:
    return LinearModel(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )
