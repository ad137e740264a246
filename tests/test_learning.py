"""Tests that evaluate the ML models on held-out loans."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel

from creditloom.cleaning.loans import PURPOSES
from creditloom.learning import anomalies, purposes, queries, risk
from creditloom.learning.features import risk_features
from creditloom.schemas import PAYMENT_COLUMNS
from creditloom.sources.tables import read_table
from tests.building import table, write_tables
from tests.comparing import assert_same_rows, run_reference_sql, collect_rows

PREDICTION_CHECKS = {
    queries.learn_charge_off_risk: "probability BETWEEN 0 AND 1",
    queries.learn_loss_share: "predicted_share BETWEEN 0 AND 1",
    queries.learn_purpose_from_title: f"predicted_purpose IN {PURPOSES}",
    queries.learn_borrower_segments: "segment BETWEEN 1 AND 6",
    queries.learn_unusual_applications: "anomaly_score BETWEEN 0 AND 1e6 AND main_factor <> ''",
}


@pytest.fixture(scope="module")
def dated_loans(sample_dir):
    """Split the cleaned sample loans into training (issued before 2020) and test sets."""
    loans = (
        run_reference_sql("tidy_extract", sample_dir)
        .to_pandas()
        .dropna(subset="issue_month")
    )
    loans["status"] = loans.loan_status.fillna("").str.lower()
    is_train = loans.issue_month.map(lambda month: month.year < 2020)
    return loans[is_train], loans[~is_train]


def test_charge_off_model_meets_auc_threshold_on_test_set(
    spark, lake, sample_dir, dated_loans
):
    result = queries.learn_charge_off_risk(spark, sample_dir, lake).toPandas()
    assert (
        len(result)
        == dated_loans[1].status.str.contains("charged off|fully paid").sum()
    )
    charged_off, paid = (
        result.probability[result.charged_off == label].to_numpy() for label in (1, 0)
    )
    assert (np.sign(charged_off[:, None] - paid).mean() + 1) / 2 >= 0.62

    model = LogisticRegressionModel.load(lake.model("charge_off_risk"))
    null_leakage_fields = dict.fromkeys(["id", "loan_status", *PAYMENT_COLUMNS])
    loans_df = table(
        spark, "loan_extract", {}, null_leakage_fields, {"grade": "G", "int_rate": 28}
    )
    probs = [
        row.probability
        for row in risk.with_charge_off_probability(loans_df, model).collect()
    ]
    assert probs[0] == probs[1] < probs[2]


def test_calibration_compares_predicted_and_observed_rates(spark, sample_dir):
    loans = [(0.0, 0), (0.04, 1), (0.05, 0), (0.96, 1), (1.0, 1)]
    bins_df = risk.compute_calibration(
        spark.createDataFrame(loans, "probability double, charged_off int")
    )
    assert_same_rows(
        bins_df, [(0.0, 2, 0.02, 0.5), (0.05, 1, 0.05, 0.0), (0.95, 2, 0.98, 1.0)]
    )

    holdout_bins_df = queries.charge_off_calibration(spark, sample_dir).where(
        "loans >= 50"
    )
    safest, *_, riskiest = sorted(holdout_bins_df.collect())
    assert safest.observed_rate < riskiest.observed_rate


def test_loss_share_model_beats_training_mean_baseline(spark, sample_dir, dated_loans):
    train = dated_loans[0].astype({"funded_amnt": float, "total_rec_prncp": float})
    charged_off = train[
        train.status.str.contains("charged off") & (train.funded_amnt > 0)
    ]
    train_mean = (
        (1 - charged_off.total_rec_prncp / charged_off.funded_amnt).clip(0, 1).mean()
    )
    result = queries.learn_loss_share(spark, sample_dir).toPandas()
    mse = ((result.loss_share - result.predicted_share) ** 2).mean()
    assert mse < ((result.loss_share - train_mean) ** 2).mean()


def test_expected_loss_sums_per_loan_predictions_from_saved_models(
    spark, lake, sample_dir
):
    grade_rows = queries.expected_loss_by_grade(spark, sample_dir, lake).collect()
    result = {row.grade: row for row in grade_rows}
    risk_model = LogisticRegressionModel.load(lake.model("expected_loss/chance"))
    loss_model = LinearRegressionModel.load(lake.model("expected_loss/share"))
    extract_df = read_table(spark, sample_dir, "loan_extract")
    expected = Counter()
    for loan in extract_df.select("*", risk_features()).collect():
        funded = float(loan.funded_amnt or 0)
        repaid = loan.total_rec_prncp
        is_closed = re.search(
            "charged off|fully paid", (loan.loan_status or "").lower()
        )
        if not is_closed and repaid is not None and funded > max(repaid, 0):
            odds = np.exp(
                risk_model.intercept + risk_model.coefficients.dot(loan.features)
            )
            loss = funded * np.clip(
                loss_model.intercept + loss_model.coefficients.dot(loan.features), 0, 1
            )
            capped_loss = min(loss, funded - float(repaid))
            expected[(loan.grade or "").strip(" ") or None] += (
                odds / (1 + odds) * capped_loss
            )
    losses = {grade: float(row.expected_loss) for grade, row in result.items()}
    assert losses == pytest.approx(expected, abs=1)
    assert result["A"].mean_charge_off_chance < result["G"].mean_charge_off_chance


def test_purpose_model_halves_majority_class_baseline_errors(
    spark, lake, sample_dir, dated_loans
):
    majority_class = dated_loans[0].dropna(subset="title").purpose.mode()[0]
    result = queries.learn_purpose_from_title(spark, sample_dir, lake).toPandas()
    assert len(result) == dated_loans[1].title.count()
    labeled = result.dropna(subset="known_purpose")
    errors = (labeled.known_purpose != labeled.predicted_purpose).sum()
    assert errors <= (labeled.known_purpose != majority_class).sum() / 2

    model_df = spark.read.parquet(lake.model("purpose_from_title"))
    titles = ["wedding", "WEDDING", "qq " * 3000 + "wedding", "qq zz xx", "!"]
    titles_df = spark.createDataFrame([(title,) for title in titles], "title string")
    predictions = dict(purposes.with_predicted_purpose(titles_df, model_df).collect())
    assert [predictions[title] for title in titles] == ["wedding"] * 3 + [
        majority_class
    ] * 2


def test_purpose_model_keeps_rare_words_in_large_vocabulary(spark):
    title_expr = "array_join(transform(sequence(1, 1000), n -> concat(id % 140, 'w', n)), ' ') AS title"
    purpose_expr = "if(id % 140 < 80, 'car', 'house') AS known_purpose"
    common_df = spark.range(280).selectExpr(title_expr, purpose_expr)
    rare_df = spark.sql(
        "VALUES ('chalet', 'house'), ('unheard', NULL) AS rare(title, known_purpose)"
    )
    model_df = purposes.fit_purpose_model(common_df.union(rare_df))
    assert model_df.count() > 140_000
    predictions_df = purposes.with_predicted_purpose(rare_df.select("title"), model_df)
    assert dict(predictions_df.collect()) == {"chalet": "house", "unheard": "car"}


def test_rule_weights_converge_to_newton_method_optimum(spark, sample_dir):
    rated = run_reference_sql("rated_extract", sample_dir).to_pandas()
    rated = rated.dropna(subset=["loan_score", "outcome"]).assign(intercept=800)
    factors = ["intercept", *risk.RULES_KNOWN_AT_ISSUE]
    inputs = rated[factors].to_numpy(float) / 800
    repaid = 1 - rated.outcome.to_numpy(float)
    penalty = np.array([0] + [0.001] * (len(factors) - 1))

    def objective(weights):
        margins = inputs @ weights
        return (
            np.logaddexp(0, margins) - repaid * margins
        ).mean() + penalty @ weights**2 / 2

    newton_weights = np.zeros(len(factors))
    for _ in range(20):
        probs = 1 / (1 + np.exp(-inputs @ newton_weights))
        gradient = inputs.T @ (probs - repaid) / len(inputs) + penalty * newton_weights
        hessian = (inputs.T * probs * (1 - probs)) @ inputs / len(inputs) + np.diag(
            penalty
        )
        newton_weights -= np.linalg.solve(hessian, gradient)

    result = (
        queries.learn_scorecard_weights(spark, sample_dir)
        .toPandas()
        .set_index("factor")
    )
    assert list(result.training_rows) == [len(rated)] * len(factors)
    assert (
        objective(result.weight[factors].to_numpy()) <= objective(newton_weights) + 1e-6
    )


def test_rule_weights_are_empty_for_single_class_input(spark):
    assert risk.fit_rule_weights(table(spark, "loan_extract", {}, {})).isEmpty()


def test_borrower_clusters_are_compact_and_converged(spark, sample_dir):
    result = queries.learn_borrower_segments(spark, sample_dir).toPandas()
    points = result.iloc[:, 1:5].to_numpy(float)
    points[:, :3] = np.log(points[:, :3])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = result.segment.to_numpy() - 1
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.55 * (points**2).sum()


def test_injected_anomalies_are_flagged_and_most_loans_are_not(spark, sample_dir):
    baseline = {"funded_amnt": 12000, "installment": 398.57, "tot_hi_cred_lim": 90000}
    injected_df = table(
        spark,
        "loan_extract",
        baseline | {"id": "ordinary"},
        baseline | {"id": "income", "annual_inc": 9_000_000},
        baseline | {"id": "credit_limit", "tot_hi_cred_lim": 20},
        baseline | {"id": "installment_fit", "installment": 40},
    )
    extract_df = read_table(spark, sample_dir, "loan_extract").union(injected_df)
    ranked = anomalies.score_application_anomalies(extract_df).collect()
    by_id = {row.id: row for row in ranked}
    for factor in ("income", "credit_limit", "installment_fit"):
        assert (by_id[factor].needs_review, by_id[factor].main_factor) == (True, factor)
    assert not by_id["ordinary"].needs_review
    assert Counter(row.needs_review for row in ranked)[True] < 0.05 * len(ranked)
    assert [row.review_rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert ranked == sorted(ranked, key=lambda row: -row.anomaly_score)


@pytest.mark.parametrize("job", PREDICTION_CHECKS, ids=lambda job: job.__name__)
def test_predictions_are_valid_with_edge_cases_or_no_training_data(
    spark, awkward_dir, empty_dir, tmp_path, job
):
    holdout_only = [{"issue_d": "Jan-2021", "loan_status": "Charged Off"}]
    for data_dir in (awkward_dir, write_tables(tmp_path, loan_extract=holdout_only)):
        assert set(
            collect_rows(job(spark, data_dir).selectExpr(PREDICTION_CHECKS[job]))
        ) == {(True,)}
    assert job(spark, empty_dir).isEmpty()
