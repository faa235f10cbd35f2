"""Least-squares fits as distributed aggregates.

A one-feature ordinary least-squares line needs only a handful of sums, which
Spark's ``regr_*`` aggregates compute with partial (map-side) aggregation: the
fit over any number of rows moves one small buffer per task.  Grouped fits
(one line per key) are the same aggregates under ``groupBy``.

Multi-feature fits use MLlib's ``LinearRegression``, whose normal-equation
solver also aggregates the Gram matrix on the executors and solves the small
system on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ols_aggregates(y: str, x: str) -> list[Column]:
    """rows, intercept, slope and r2 of y on x; NULL fit when x never varies."""
    varies = F.min(F.col(x)) < F.max(F.col(x))
    return [
        F.regr_count(F.col(y), F.col(x)).alias("rows"),
        F.when(varies, F.regr_intercept(F.col(y), F.col(x))).alias("intercept"),
        F.when(varies, F.regr_slope(F.col(y), F.col(x))).alias("slope"),
        F.when(varies, F.regr_r2(F.col(y), F.col(x))).alias("r2"),
    ]


def ols_fit(df: DataFrame, y: str, x: str, by=None) -> DataFrame:
    """Fit y = intercept + slope * x over rows with both values present.

    Without ``by`` the result has exactly one row; with ``by`` one row per
    group.
    """
    rows = df.filter(F.col(y).isNotNull() & F.col(x).isNotNull())
    aggs = ols_aggregates(y, x)
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


def assemble_features(df: DataFrame, columns: list[str], output: str = "features"):
    """Pack numeric columns into an ML vector; a NULL input is an error."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error").transform(df)


def features_as_array(col: str = "features") -> Column:
    """An ML vector column as ``array<double>``."""
    return vector_to_array(F.col(col), "float64")


def linear_regression_fit(train: DataFrame, features: list[str], label: str):
    """Least squares with an intercept and no penalty, through MLlib.

    The label may not be among the features: such a fit only returns its
    input (use :func:`regression_pipeline` to reproduce that on purpose).
    """
    if label in features:
        raise ValueError(f"label {label!r} is among the features")
    return regression_pipeline(features, label).fit(train)


def linear_regression_predict(model, df: DataFrame) -> DataFrame:
    """Append ``prediction`` to each row."""
    return model.transform(df)


def regression_pipeline(features: list[str], label: str) -> Pipeline:
    """Assemble ``features`` and fit ordinary least squares on ``label``."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            LinearRegression(
                featuresCol="features", labelCol=label, regParam=0.0,
                elasticNetParam=0.0, fitIntercept=True, solver="normal",
            ),
        ]
    )
