import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from tests.shop import make_df
from tillwise.models.logistic import Examples


def test_blockwise_fit_matches_spark_ml(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    rng = np.random.default_rng(1)
    features = rng.normal([0, 5], [1, 3], (1000, 2))
    labels = rng.logistic(features @ [1.5, -0.4] - 1) > 0
    examples = make_df(
        spark,
        np.column_stack((features, labels)).tolist(),
        "a double, b double, label double",
    )
    vectors = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        examples
    )
    expected = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, tol=0.05
    ).fit(vectors)

    data = Examples(
        examples.selectExpr("*", "0.7 AS constant"), ["a", "b", "constant"], "label"
    )
    assert (data.n, data.n_positive) == (1000, labels.sum())
    assert data.fit(0.001, 0.05) == pytest.approx(
        [expected.intercept, *expected.coefficients, 0], abs=1e-9
    )
