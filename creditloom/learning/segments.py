"""K-means loan segmentation by income, credit limit, amount and interest rate."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.conditions import all_of
from creditloom.learning.features import to_feature_vector

_AMOUNT_COLUMNS = ("annual_inc", "tot_hi_cred_lim", "funded_amnt")
# In standard deviations. Smaller centroid shifts would reassign very few loans.
_CONVERGENCE_TOLERANCE = 0.02


def assign_loan_segments(
    extract: DataFrame, n_segments: int = 6, seed: int = 42
) -> DataFrame:
    """Assign a k-means ``segment`` to loans with valid values for all four features.

    Amounts are log-transformed and all features are standardized. Segments are numbered from 1 in
    ascending order of income.
    """
    is_valid = all_of(F.col(name) > 0 for name in _AMOUNT_COLUMNS) & F.isnotnull(
        "int_rate"
    )
    loans = extract.filter(is_valid).select("id", *_AMOUNT_COLUMNS, "int_rate")
    features = [*map(F.log, _AMOUNT_COLUMNS), F.col("int_rate").cast("double")]
    stats = loans.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return loans.withColumn("segment", F.lit(1))
    scaled = (
        (col - mean) / (stddev or 1) for col, (mean, stddev) in zip(features, stats)
    )
    with_features = loans.select("*", to_feature_vector(scaled))
    # Set the solver explicitly; automatic selection costs an extra pass over the data.
    model = KMeans(
        k=n_segments, seed=seed, maxIter=50, tol=_CONVERGENCE_TOLERANCE, solver="row"
    ).fit(with_features)
    incomes = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_income = F.lit(sorted(range(len(incomes)), key=incomes.__getitem__))
    segment = F.array_position(clusters_by_income, F.col("prediction")).cast("int")
    return model.transform(with_features).select(
        *loans.columns, segment.alias("segment")
    )
