"""Machine learning jobs over a directory of input tables. Writes default to a scratch lake.

Jobs that take ``since`` train on loans issued before that year and return predictions for the
remaining holdout loans. Models are saved under the lake's ``models`` directory.
"""

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from creditloom.concurrency import run_concurrently
from creditloom.learning import anomalies, purposes, risk, segments
from creditloom.learning.factor_strength import compute_factor_strength
from creditloom.learning.features import FIRST_HOLDOUT_YEAR, split_by_issue_year
from creditloom.scoring.scorecard import Scorecard
from creditloom.sources.files import write_parquet
from creditloom.sources.lake import Lake
from creditloom.sources.tables import read_table


def _read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_extract")


def _save_and_reload(model: Model, path: str) -> Model:
    """Save the model and reload it to drop its references to the training data."""
    model.write().overwrite().save(path)
    return type(model).load(path)


def learn_charge_off_risk(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    since: int = FIRST_HOLDOUT_YEAR,
) -> DataFrame:
    """Predict charge-off probability for closed holdout loans, alongside the actual outcome."""
    train, holdout = split_by_issue_year(
        risk.finished_loans(_read_extract(spark, data_dir)), since
    )
    lake = lake or Lake.scratch(spark)
    model = _save_and_reload(
        risk.fit_charge_off_model(train), lake.model("charge_off_risk")
    )
    return risk.with_charge_off_probability(holdout, model).select(
        "id", "charged_off", "probability"
    )


def charge_off_calibration(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    since: int = FIRST_HOLDOUT_YEAR,
) -> DataFrame:
    """Compare predicted and observed charge-off rates on holdout loans by probability band."""
    return risk.compute_calibration(learn_charge_off_risk(spark, data_dir, lake, since))


def learn_loss_share(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    since: int = FIRST_HOLDOUT_YEAR,
) -> DataFrame:
    """Return the predicted and actual share of principal lost on charged-off holdout loans."""
    train, holdout = split_by_issue_year(
        risk.get_charged_off_loans(_read_extract(spark, data_dir)), since
    )
    lake = lake or Lake.scratch(spark)
    model = _save_and_reload(risk.fit_loss_model(train), lake.model("loss_share"))
    return risk.with_predicted_loss(holdout, model).select(
        "id", "loss_share", "predicted_share"
    )


def learn_purpose_from_title(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    since: int = FIRST_HOLDOUT_YEAR,
) -> DataFrame:
    """Predict each holdout loan's purpose from its title, even if its purpose code is unknown."""
    train, holdout = split_by_issue_year(
        purposes.get_titled_loans(_read_extract(spark, data_dir)), since
    )
    lake = lake or Lake.scratch(spark)
    model = write_parquet(
        purposes.fit_purpose_model(train), lake.model("purpose_from_title")
    )
    predictions = purposes.with_predicted_purpose(holdout, model)
    return predictions.select("id", "title", "known_purpose", "predicted_purpose")


def expected_loss_by_grade(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Estimate expected loss on active loans by grade, using models trained on all closed loans."""
    lake, extract = lake or Lake.scratch(spark), _read_extract(spark, data_dir)
    closed = risk.finished_loans(extract)
    charged_off = risk.get_charged_off_loans(extract)
    models = run_concurrently(
        spark,
        lambda: _save_and_reload(
            risk.fit_charge_off_model(closed), lake.model("expected_loss/chance")
        ),
        lambda: _save_and_reload(
            risk.fit_loss_model(charged_off), lake.model("expected_loss/share")
        ),
    )
    return risk.compute_expected_losses(extract, *models)


def learn_scorecard_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights for the rules known at origination, for comparison with the scorecard's."""
    return risk.fit_rule_weights(
        _read_extract(spark, data_dir), Scorecard.from_session(spark)
    )


def learn_borrower_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster loans into six segments by income, credit limit, amount and interest rate."""
    return segments.assign_loan_segments(_read_extract(spark, data_dir))


def learn_unusual_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank applications by a multivariate anomaly score over income, credit limit and loan terms."""
    return anomalies.score_application_anomalies(_read_extract(spark, data_dir))


def risk_factor_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight of evidence and information value of ten borrower attributes."""
    return compute_factor_strength(_read_extract(spark, data_dir))
