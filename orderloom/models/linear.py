"""Shared pipeline for the two shipment models: feature hashing and a regularized linear model."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, from_utc_timestamp, lit, pmod, unix_seconds

from orderloom.rules import LOCAL_TIMEZONE

_NUM_HASH_FEATURES = 2**15
# Training stops when the relative loss improvement falls below this, with no iteration limit.
_TOLERANCE = 1e-6
_UNLIMITED = 2**31 - 1


class FitResult(NamedTuple):
    """The saved model (None if training was skipped) and the number of training iterations."""

    model: PipelineModel | None = None
    iterations: int = 0


def fit_and_save(
    estimator: LogisticRegression | LinearRegression,
    examples: DataFrame,
    feature_cols: Sequence[str],
    path: str,
    *,
    shrinkage: float,
) -> FitResult:
    """Fit ``estimator`` to the ``label`` of ``examples`` and save the model to a new ``path``.

    Feature hashing keeps the model size fixed, and unseen or missing values contribute nothing.
    Features aren't standardized, so the regularization (``shrinkage``) pulls the coefficients of
    rare values, such as small tenants, toward zero first.
    """
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    estimator.setParams(
        regParam=shrinkage, standardization=False, tol=_TOLERANCE, maxIter=_UNLIMITED
    )
    model = Pipeline(stages=[hasher, estimator]).fit(examples)
    model.save(path)
    return FitResult(PipelineModel.load(path), model.stages[-1].summary.totalIterations)


def time_of_week_bucket(timestamp: Column | str, bucket_hours: int) -> Column:
    """Return a timestamp's bucket in the local week as a string, ``bucket_hours`` per bucket."""
    local_hours = floor(
        unix_seconds(from_utc_timestamp(timestamp, LOCAL_TIMEZONE)) / 3600
    )
    return floor(pmod(local_hours, lit(7 * 24)) / bucket_hours).cast("string")
