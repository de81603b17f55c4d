"""Feature vectors and regression models from Spark ML."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def complete_rows(df: DataFrame, label: str, features: Sequence[str],
                  observation: Observation | str | None = None) -> DataFrame:
    """Rows with no null label or feature; the dropped count is reported as the
    metrics ``rows_in`` and ``rows_left_out`` once an action runs, through an
    ``Observation`` or, given a name, to the session's query listeners."""
    complete = F.col(label).isNotNull()
    for c in features:
        complete = complete & F.col(c).isNotNull()
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("rows_in"),
                        F.count(F.when(~complete, 1)).alias("rows_left_out"))
    return df.filter(complete)


def assemble_features(df: DataFrame, features: Sequence[str], out_col: str = "features") -> DataFrame:
    """Numeric columns to one ML vector column."""
    cast = df.withColumns({c: F.col(c).cast("double") for c in features})
    return VectorAssembler(inputCols=list(features), outputCol=out_col).transform(cast)


def as_array(col: str) -> F.Column:
    """An ML vector column as array<double>."""
    return vector_to_array(F.col(col))


def linear_regression(train: DataFrame, label: str, features: Sequence[str], max_iter: int = 20,
                      reg: float = 0.3, elastic_net: float = 0.8):
    """Elastic-net linear regression with intercept on assembled features."""
    data = assemble_features(train, features, "_features")
    model = LinearRegression(featuresCol="_features", labelCol=label, maxIter=max_iter, regParam=reg,
                             elasticNetParam=elastic_net, predictionCol="prediction")
    return model.fit(data)


def tree_regression(train: DataFrame, label: str, features: Sequence[str], max_depth: int = 5,
                    max_bins: int = 32, seed: int = 42):
    """Single regression tree with variance splits."""
    data = assemble_features(train, features, "_features")
    model = DecisionTreeRegressor(featuresCol="_features", labelCol=label, maxDepth=max_depth,
                                  maxBins=max_bins, seed=seed, predictionCol="prediction")
    return model.fit(data)


def score_holdout(model, test: DataFrame, label: str, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Pair each held-out label with the model's prediction."""
    data = assemble_features(test, features, "_features")
    return model.transform(data).select(*keep, F.col(label).alias("label"), "prediction")
