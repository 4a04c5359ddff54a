"""Logistic regression without penalty, fitted on all rows by Spark's reweighted least squares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def logistic_probabilities(df: DataFrame, features: Sequence[str], label: str, out: str = "probability") -> DataFrame:
    """Adds the maximum-likelihood model's probability that the 0/1 column `label` is 1.

    Features and label must not be null. If all rows have one label, that label is the probability.
    """
    rows = VectorAssembler(inputCols=list(features), outputCol="_features").transform(df).persist()
    try:
        low, high = rows.agg(F.min(label), F.max(label)).first()
        if low == high:
            return df.withColumn(out, F.col(label).cast("double"))
        regression = GeneralizedLinearRegression(
            family="binomial", link="logit", featuresCol="_features", labelCol=label, predictionCol=out, maxIter=100, tol=1e-10
        )
        model = regression.fit(rows)
    finally:
        rows.unpersist()
    return model.transform(rows).drop("_features")
