"""Anomaly detection for loan applications using Mahalanobis distance.

A multivariate Gaussian is fitted to a few features, so an unusual combination, such as a large loan
on a small income, can be flagged even if no single value is extreme. The model is refitted without
detected outliers, which would otherwise inflate the covariance and mask anomalies.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.annuities import payment_per_unit
from creditloom.functions.numbers import sum_columns, clip_lower, safe_divide
from creditloom.functions.text import digits_to_int
from creditloom.operators.ordered import add_row_number_desc
from creditloom.sources.scratch import stage_as_parquet

_OUTPUT_COLUMNS = (
    "id",
    "annual_inc",
    "tot_hi_cred_lim",
    "funded_amnt",
    "int_rate",
    "installment",
)
_FEATURES = ("income", "credit_limit", "amount", "rate", "installment_fit")
# The 99.9th percentile of Mahalanobis distance for a five-dimensional normal distribution.
OUTLIER_DISTANCE_THRESHOLD = 4.53
_FIT_ITERATIONS = 3
# Variance floor, so differences of a few percent are not flagged even in near-constant features.
_MIN_VARIANCE = 0.05**2


@dataclass(frozen=True)
class _GaussianModel:
    """Multivariate Gaussian defined by feature means and a precision (inverse covariance) matrix."""

    means: np.ndarray
    precision: np.ndarray

    def measure(self, applications: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` (Mahalanobis distance) and ``main_factor`` (its top contributor).

        Missing features are imputed with the mean.
        """
        offsets = {
            f"{name}_offset": F.zeroifnull(F.col(name) - float(mean))
            for name, mean in zip(_FEATURES, self.means)
        }
        dot_products = (
            " + ".join(f"{weight:e} * {offset}" for weight, offset in zip(row, offsets))
            for row in self.precision
        )
        contributions = F.array(
            *(
                F.expr(f"{offset} * ({dot})")
                for offset, dot in zip(offsets, dot_products)
            )
        )
        squared_distance = sum_columns(F.col("parts")[i] for i in range(len(_FEATURES)))
        max_position = F.array_position("parts", F.array_max("parts")).cast("int")
        return (
            applications.withColumns(offsets)
            .withColumn("parts", contributions)
            .withColumn("anomaly_score", F.sqrt(F.abs(squared_distance)))
            .withColumn(
                "main_factor", F.element_at(F.lit(list(_FEATURES)), max_position)
            )
        )


def _add_features(extract: DataFrame) -> DataFrame:
    def log_transform(col_name: str) -> Column:
        return F.log1p(clip_lower(F.col(col_name).cast("double"), 0.0))

    rate = F.col("int_rate").cast("double") / 1200
    months = digits_to_int("term")
    payment_factor = F.when((rate > 0) & (months > 0), payment_per_unit(rate, months))
    features = (
        *map(
            log_transform, ("annual_inc", "tot_hi_cred_lim", "funded_amnt", "int_rate")
        ),
        F.log(safe_divide(F.col("installment"), F.col("funded_amnt") * payment_factor)),
    )
    return extract.select(
        *_OUTPUT_COLUMNS, *(col.alias(name) for name, col in zip(_FEATURES, features))
    )


def _fit_gaussian(applications: DataFrame) -> _GaussianModel:
    n_features = len(_FEATURES)
    terms = [
        *_FEATURES,
        *(f"{first} * {second}" for first in _FEATURES for second in _FEATURES),
    ]
    complete_cases = applications.dropna(subset=_FEATURES)
    moments = complete_cases.selectExpr(*(f"zeroifnull(avg({term}))" for term in terms))
    means, mean_products = np.split(np.array(moments.first()), [n_features])
    covariance = mean_products.reshape(n_features, n_features) - np.outer(means, means)
    return _GaussianModel(
        means, np.linalg.inv(covariance + _MIN_VARIANCE * np.eye(n_features))
    )


def score_application_anomalies(extract: DataFrame) -> DataFrame:
    """Rank applications with at least one non-null feature by descending anomaly score.

    ``anomaly_score`` is the Mahalanobis distance, ``main_factor`` is the top contributing feature,
    and ``needs_review`` flags scores above the outlier threshold.
    """
    applications = stage_as_parquet(_add_features(extract)).dropna(
        how="all", subset=_FEATURES
    )
    model = _fit_gaussian(applications)
    is_inlier = F.col("anomaly_score") <= OUTLIER_DISTANCE_THRESHOLD
    for _ in range(_FIT_ITERATIONS - 1):
        model = _fit_gaussian(model.measure(applications).filter(is_inlier))
    scored = model.measure(applications).select(
        *_OUTPUT_COLUMNS,
        "anomaly_score",
        "main_factor",
        (~is_inlier).alias("needs_review"),
    )
    return add_row_number_desc(scored, "anomaly_score", "id", "review_rank")
