"""Challenger models for the fixed scorecard: charge-off risk, loss severity and rule weights."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from creditloom.functions.numbers import (
    clip_lower,
    clip_upper,
    sum_counts,
    sum_amounts,
    safe_divide,
)
from creditloom.functions.statuses import (
    CHARGED_OFF,
    charge_off_outcome,
    status_contains,
)
from creditloom.functions.text import trim_to_null
from creditloom.learning.features import to_feature_vector, risk_features
from creditloom.operators.columns import explode_rows
from creditloom.operators.groups import value_counts
from creditloom.schemas import LONG, MONEY, TEXT, schema_of
from creditloom.scoring import scores
from creditloom.scoring.extract import score_extract
from creditloom.scoring.scorecard import STANDARD, Scorecard
from creditloom.sources.scratch import checkpoint
from creditloom.sources.tables import create_empty_df

RULES_KNOWN_AT_ISSUE = (
    *scores.COMPONENTS["defaulters_history_pts"],
    "home_pts",
    "credit_limit_pts",
    "grade_pts",
)
_WEIGHTS_SCHEMA = schema_of(factor=TEXT, weight=DoubleType(), training_rows=LONG)

# L2 penalty strength, in uninformative pseudo-observations. Its effect shrinks as the data grows.
_PRIOR_LOANS = 20
_RULE_WEIGHT_PENALTY = 0.001


def finished_loans(extract: DataFrame) -> DataFrame:
    """Return closed loans with a ``charged_off`` label of 1 or 0."""
    return extract.withColumn("charged_off", charge_off_outcome()).filter(
        F.isnotnull("charged_off")
    )


def get_charged_off_loans(extract: DataFrame) -> DataFrame:
    """Return charged-off loans with a computable ``loss_share``, the fraction of principal lost."""
    funded = F.col("funded_amnt")
    repaid = F.col("total_rec_prncp")
    charged_off = extract.filter(
        status_contains(CHARGED_OFF) & (funded > 0) & repaid.isNotNull()
    )
    return charged_off.withColumn(
        "loss_share", clip_upper(clip_lower(safe_divide(funded - repaid, funded), 0), 1)
    )


def _build_training_set(loans: DataFrame, label_col: str) -> DataFrame:
    """Build ``features`` and ``label`` for the loans plus two baseline rows labeled 0 and 1.

    The synthetic rows act as Laplace smoothing, giving a prediction of 0.5 on empty input.
    """
    prior = loans.sparkSession.range(2, numPartitions=1).toDF(label_col)
    with_prior = loans.unionByName(prior, allowMissingColumns=True)
    return with_prior.select(
        risk_features(), F.col(label_col).cast("double").alias("label")
    )


def fit_charge_off_model(closed_loans: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression of ``charged_off`` on features known at origination."""
    train = checkpoint(_build_training_set(closed_loans, "charged_off"))
    reg_param = _PRIOR_LOANS / train.count()
    return LogisticRegression(regParam=reg_param, standardization=False, tol=1e-4).fit(
        train
    )


def with_charge_off_probability(
    loans: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Add the predicted charge-off ``probability`` to extract rows."""
    predictions = model.transform(loans.select("*", risk_features()))
    return predictions.select(
        *loans.columns, vector_to_array("probability")[1].alias("probability")
    )


def compute_calibration(predictions: DataFrame, n_bands: int = 20) -> DataFrame:
    """Compute the loan count, mean prediction and observed rate per ``probability`` band.

    Pricing and provisioning need calibrated probabilities; good ranking alone is not enough.
    """
    band = (
        F.least(F.floor(F.col("probability") * n_bands), F.lit(n_bands - 1)) / n_bands
    )
    return predictions.groupBy(band.alias("from_probability")).agg(
        F.count("*").alias("loans"),
        F.avg("probability").alias("predicted_rate"),
        F.avg("charged_off").alias("observed_rate"),
    )


def fit_loss_model(charged_off_loans: DataFrame) -> LinearRegressionModel:
    """Fit a ridge regression of ``loss_share`` on features known at origination."""
    train = checkpoint(_build_training_set(charged_off_loans, "loss_share"))
    reg_param = _PRIOR_LOANS / train.count()
    return LinearRegression(
        regParam=reg_param, standardization=False, solver="normal"
    ).fit(train)


def with_predicted_loss(loans: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add ``predicted_share``, the fraction of principal lost on charge-off, to extract rows."""
    predictions = model.transform(loans.select("*", risk_features()))
    share = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))
    return predictions.select(*loans.columns, share.alias("predicted_share"))


def compute_expected_losses(
    extract: DataFrame,
    charge_off_model: LogisticRegressionModel,
    loss_model: LinearRegressionModel,
) -> DataFrame:
    """Compute outstanding principal and expected loss on active loans by lender grade.

    A loan's expected loss is its charge-off probability times its predicted principal loss, with
    the latter capped at the outstanding balance. Both models use only features known at origination.
    """
    funded = F.col("funded_amnt")
    active_loans = extract.withColumn("owed", funded - F.col("total_rec_prncp")).filter(
        charge_off_outcome().isNull() & (funded > 0) & (F.col("owed") > 0)
    )
    loss_amount = F.least(
        F.col("predicted_share") * funded, F.col("owed").cast("double")
    )
    return (
        with_charge_off_probability(
            with_predicted_loss(active_loans, loss_model), charge_off_model
        )
        .groupBy(trim_to_null("grade").alias("grade"))
        .agg(
            F.count("*").alias("loans"),
            sum_amounts("owed").alias("outstanding"),
            F.avg("probability").alias("mean_charge_off_chance"),
            sum_amounts((F.col("probability") * loss_amount).cast(MONEY)).alias(
                "expected_loss"
            ),
        )
    )


def fit_rule_weights(extract: DataFrame, scorecard: Scorecard = STANDARD) -> DataFrame:
    """Fit a logistic regression of repayment on rules known at origination and return its weights.

    Points are normalized by ``excellent_pts``. Loans are pre-aggregated by points and outcome, so
    the training set does not grow with the extract. Returns an empty DataFrame unless both
    outcomes are present.
    """
    scored = score_extract(finished_loans(extract), scorecard).filter(
        F.isnotnull("loan_score")
    )
    counts = checkpoint(
        value_counts(scored, [*RULES_KNOWN_AT_ISSUE, "charged_off"], "loans")
    )
    if counts.select("charged_off").distinct().count() < 2:
        return create_empty_df(extract.sparkSession, _WEIGHTS_SCHEMA)
    train = counts.select(
        to_feature_vector(
            F.col(rule).cast("double") / scorecard.excellent_pts
            for rule in RULES_KNOWN_AT_ISSUE
        ),
        (1 - F.col("charged_off")).alias("label"),
        "loans",
    )
    model = LogisticRegression(
        weightCol="loans", regParam=_RULE_WEIGHT_PENALTY, standardization=False
    ).fit(train)
    weights = zip(
        ("intercept", *RULES_KNOWN_AT_ISSUE), (model.intercept, *model.coefficients)
    )
    weight_rows = explode_rows(
        *({"factor": name, "weight": float(w)} for name, w in weights)
    )
    training_size = counts.agg(sum_counts("loans").alias("training_rows"))
    return training_size.select(weight_rows, "training_rows")
