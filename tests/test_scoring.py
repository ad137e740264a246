"""Tests for the scorecard against manually calculated loan scores."""

from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from creditloom.cleaning.datasets import LOAN_BOOK_DATASETS, clean
from creditloom.schemas import ENTITIES
from creditloom.scoring import analysis, book, history, queries, variants
from creditloom.scoring.extract import score_extract
from creditloom.scoring.further_factors import score_with_additional_factors
from creditloom.scoring.rescoring import CurrentScores
from creditloom.scoring.scorecard import (
    PAYMENT_WEIGHTED,
    SETTING_PREFIX,
    STANDARD,
    Scorecard,
)
from creditloom.scoring.scores import SCORE_COLUMNS, best_score
from creditloom.sources.tables import read_table
from tests.building import (
    day,
    make_entity_loader,
    get_file_mtimes,
    report,
    table,
    update,
    write_tables,
)
from tests.comparing import (
    assert_matches_reference,
    assert_same_rows,
    run_reference_sql,
    collect_rows,
)
from tests.measuring import measure_shuffle_rows

SCORING_INPUT_COLUMNS = (
    "last_pymnt_amnt total_pymnt delinq_2yrs pub_rec pub_rec_bankruptcies inq_last_6mths "
    "loan_status home_ownership tot_hi_cred_lim grade sub_grade"
).split()
# Each loan has a principal of 1000 and an installment of 100.
EXAMPLE_INPUTS = [
    (200, 600, 0, 0, 0, 0, "Fully Paid", "OWN", 20000, "A", "A1"),
    (200, 600, 0, 0, 0, 0, "Fully Paid", "RENT", 10000, "E", "E1"),
    (150, 500, 6, 0, 0, 2, "Current", "MORTGAGE", 5000, "A", "A5"),
    (100, 400, 1, 0, 0, 1, "Current", "RENT", 4000, "B", "B2"),
    (50, 100, 2, 1, 0, 3, "In Grace Period", "RENT", 2000, "D", "D4"),
    (49, 100, 3, 2, 1, 2, "Late (31-120 days)", None, 1600, "C", "C1"),
    (0, 100, 5, 6, 6, 6, "Charged Off", "ANY", 1000, "G", "G1"),
]
EXPECTED_SCORES = [
    (290, 1440, 1120, 2850, "A"),
    (290, 1440, 770, 2500, "B"),
    (260, 1170, 714, 2144, "B"),
    (200, 945, 741.125, 1886.125, "C"),
    (120, 630, 424.375, 1174.375, "D"),
    (120, 382.5, 280, 782.5, "E"),
    (120, 135, 35, 290, "F"),
]


def make_loan(name, **values):
    """Return a loan row that uses `name` as both its loan ID and member ID, unless overridden."""
    return {"id": name, "loan_id": name, "member_id": name, **values}


def make_book(spark, *rows, **overrides):
    return book.Book.from_raw(make_entity_loader(spark, *rows, **overrides))


def test_book_and_extract_scores_match_worked_examples(spark):
    loans = [
        make_loan(str(n), **dict(zip(SCORING_INPUT_COLUMNS, inputs)))
        for n, inputs in enumerate(EXAMPLE_INPUTS)
    ]
    expected = [(str(n), *score) for n, score in enumerate(EXPECTED_SCORES)]
    extract_scores_df = score_extract(table(spark, "loan_extract", *loans))
    assert sorted(collect_rows(book.loan_scores(make_book(spark, *loans)))) == expected
    assert (
        sorted(collect_rows(extract_scores_df.select("loan_id", *SCORE_COLUMNS)))
        == expected
    )


def test_scoring_rules_at_band_boundaries(spark):
    cases = [
        ({"last_pymnt_amnt": 150.3, "installment": 100.2}, "last_payment_pts", 650),
        ({"last_pymnt_amnt": 150.31, "installment": 100.2}, "last_payment_pts", 800),
        ({"last_pymnt_amnt": 99.99}, "last_payment_pts", 100),
        ({"total_pymnt": 499.99}, "total_payment_pts", 500),
        ({"total_pymnt": -1}, "total_payment_pts", None),
        ({"delinq_2yrs": 5.9}, "delinq_pts", 100),
        ({"pub_rec": -1}, "public_records_pts", None),
        ({"loan_status": "Old terms: FULLY PAID"}, "loan_status_pts", 800),
        ({"loan_status": "Default"}, "loan_status_pts", 0),
        ({"home_ownership": "UNKNOWN"}, "home_pts", 800),
        ({"home_ownership": "NONE"}, "home_pts", None),
        ({"tot_hi_cred_lim": 9999.99}, "credit_limit_pts", 650),
        ({"tot_hi_cred_lim": 0}, "credit_limit_pts", 0),
        ({"tot_hi_cred_lim": None}, "credit_limit_pts", 0),
        ({"sub_grade": "B1"}, "grade_pts", None),
        ({"grade": "F", "sub_grade": None}, "grade_pts", 0),
    ]
    scores_df = score_extract(
        table(spark, "loan_extract", *(inputs for inputs, _, _ in cases))
    )
    for row, (inputs, points_col, expected_points) in zip(
        scores_df.collect(), cases, strict=True
    ):
        assert row[points_col] == expected_points, inputs
        assert (row.loan_final_grade is None) == (expected_points is None), inputs


def test_scoring_eligibility_and_row_count_per_member(spark):
    loans = [
        make_loan("two loans"),
        make_loan("two loans", loan_id="second"),
        make_loan("repeats"),
        make_loan("listed"),
        make_loan("never delinquent", mths_since_last_delinq=None),
    ]
    members = loans[1:]
    load_entity = make_entity_loader(
        spark, *loans, customers=members, defaulters=[*members, make_loan("repeats")]
    )
    exclusions_df = spark.createDataFrame([("listed",)], "member_id string")
    scores_df = book.loan_scores(
        book.Book.from_cleaned(clean(load_entity, LOAN_BOOK_DATASETS), exclusions_df)
    )
    assert collect_rows(scores_df.select("member_id")) == [("two loans",)] * 4


def test_session_settings_override_scorecard(spark, configure):
    settings = {
        "cutoff_a": "2000",
        "payment_weight": "0.1",
        "many_delinquencies_pts": "0",
    }
    configure({SETTING_PREFIX + name: value for name, value in settings.items()})
    scorecard = Scorecard.from_session(spark)
    assert scorecard == replace(
        STANDARD, cutoff_a=2000, payment_weight=Decimal("0.1"), many_delinquencies_pts=0
    )
    row = score_extract(
        table(spark, "loan_extract", {"delinq_2yrs": 6}), scorecard
    ).first()
    assert (row.loan_score, row.loan_final_grade) == (2850 - 145 - 360, "A")
    with pytest.raises(ValueError, match="cutof_a"):
        Scorecard.from_text({"cutof_a": "1"})


def test_multi_pass_scorecard_scores_match_reference(spark, small_dir, monkeypatch):
    monkeypatch.setattr(variants, "_SCORECARDS_PER_PASS", 1)
    scores_df = queries.score_with_scorecards(spark, small_dir)
    assert_matches_reference(scores_df, "score_with_scorecards", small_dir)


def test_best_scores():
    assert (best_score(STANDARD), best_score(PAYMENT_WEIGHTED)) == (2850, 2325)


def test_each_additional_factor_lowers_score_from_same_maximum(spark):
    best_inputs = {"emp_length": "10+ years", "mths_since_last_delinq": None}
    loans = [
        make_loan("best", **best_inputs, last_pymnt_d="Jan-2020"),
        make_loan(
            "idle", **best_inputs, loan_status="Current", last_pymnt_d="Sep-2023"
        ),
        make_loan("low", **best_inputs, grade="G", sub_grade="G5"),
        make_loan("misfit", **best_inputs, sub_grade="B1"),
        make_loan("new in job", emp_length="< 1 year"),
        make_loan("unknown job", emp_length="n/a"),
    ]
    empty_bureau_df = table(spark, "bureau_scores")
    scores_df = score_with_additional_factors(
        make_entity_loader(spark, *loans), empty_bureau_df, date(2023, 12, 31)
    )
    columns = [
        "loan_id",
        "payment_date_pts",
        "sub_grade_score",
        "employment_pts",
        "loan_score",
    ]
    assert sorted(collect_rows(scores_df.select(*columns))) == [
        ("best", 800, 850, 800, 2850),
        ("idle", 250, 850, 800, Decimal("1076.6667") + 570 + Decimal("774.8438")),
        ("low", 800, 300, 800, 1425 + 570 + Decimal("641.25")),
        ("misfit", 800, None, 800, None),
        ("new in job", 800, 850, 100, 1425 + Decimal("470.25") + 855),
        ("unknown job", 800, 850, 0, 1425 + 456 + 855),
    ]


def test_latest_valid_bureau_score_takes_precedence_over_sub_grade(spark):
    bureau_scores = [(700, -90), (600, -30), (9999, -20), (None, -10), (820, 5)]
    rows = (
        {"score_id": score_id, "credit_score": score, "scored_at": day(day_offset)}
        for score_id, (score, day_offset) in enumerate(bureau_scores)
    )
    bureau_df = table(spark, "bureau_scores", *rows)
    scores_df = score_with_additional_factors(
        make_entity_loader(spark, {}), bureau_df, date(2023, 12, 31)
    )
    result_df = scores_df.select("bureau_score", "sub_grade_score", "credit_score_pts")
    assert collect_rows(result_df) == [(600, 850, 250)]


def test_session_point_settings_apply_to_payment_weighted_jobs(
    spark, tmp_path, configure
):
    configure({f"{SETTING_PREFIX}excellent_pts": "900"})
    data_dir = write_tables(tmp_path, **{f"raw_{entity}": [{}] for entity in ENTITIES})
    weighted_row = queries.score_payment_weighted(spark, data_dir).first()
    assert weighted_row.defaulters_history_pts == 4 * 900 * Decimal("0.20")
    assert (
        queries.score_with_described_factors(spark, data_dir).first().payment_date_pts
        == 900
    )


def test_rescore_applies_repayment_updates_to_stored_scores(spark, lake):
    loans = [
        make_loan("untouched"),
        make_loan("worse"),
        make_loan("deleted"),
        make_loan("first payment"),
    ]
    current_scores = CurrentScores(
        lake, make_entity_loader(spark, *loans, repayments=loans[:3])
    )
    current_scores.score_all()
    updates = [
        update(1, 1, loan_id="worse", loan_status="Current"),
        update(2, 1, loan_id="deleted", is_deleted=True),
        update(3, 9, loan_id="first payment", loan_status=None),
    ]
    expected = [("untouched", 2850), ("worse", 2745), ("first payment", 2850)]
    current_scores.rescore(table(spark, "repayment_updates", *updates[:2]))
    current_scores.rescore(
        table(spark, "repayment_updates", *updates), received_since=day(5)
    )
    assert_same_rows(current_scores.read().select("member_id", "loan_score"), expected)
    load_repayments_only = {
        "repayments": table(spark, "raw_repayments", *loans[:3])
    }.__getitem__
    CurrentScores(lake, load_repayments_only).rescore(
        table(spark, "repayment_updates", *updates)
    )
    assert_same_rows(current_scores.read().select("member_id", "loan_score"), expected)


def test_audit_sample_draws_two_percent_per_grade_regardless_of_row_order(
    spark, sample_dir
):
    scores = collect_rows(run_reference_sql("score_each_loan", sample_dir))
    population = {(row[0], row[-1] or "none") for row in scores if row[0] is not None}
    grade_counts = Counter(grade for _, grade in population)
    extract_df = read_table(spark, sample_dir, "loan_extract")

    sample = collect_rows(analysis.audit_sample(extract_df))
    assert len(set(sample)) == len(sample)
    assert set(sample) <= {
        (loan_id, grade, grade_counts[grade]) for loan_id, grade in population
    }
    sample_counts = Counter(grade for _, grade, _ in sample)
    for grade, count in grade_counts.items():
        assert (
            sample_counts[grade] >= 1
            and abs(sample_counts[grade] - 0.02 * count)
            <= 1 + 5 * (0.02 * count) ** 0.5
        )
    assert_same_rows(analysis.audit_sample(extract_df.repartition(5, "title")), sample)
    assert set(collect_rows(analysis.audit_sample(extract_df, seed=1))) != set(sample)


def test_score_history_applies_both_feeds_and_supports_single_month_rebuild(
    spark, lake, tmp_path
):
    data_dir = write_tables(
        tmp_path / "input",
        **{f"raw_{entity}": [{}] for entity in ENTITIES},
        repayment_updates=[
            update(1, 5),
            update(2, 100, is_deleted=True),
            update(3, 130),
        ],
        credit_updates=[report(1, 0, received_at=day(70), pub_rec=9, inq_last_6mths=9)],
    )
    expected = [
        (date(2024, 2, 1), "m", 2850, "A", None),
        (date(2024, 4, 1), "m", 2175, "B", "A"),
        (date(2024, 6, 1), "m", 2175, "B", None),
    ]
    assert_same_rows(queries.monthly_score_history(spark, data_dir, lake), expected)
    mtimes_before = get_file_mtimes(lake.processed("score_history/as_of=2024-06-01"))
    rebuilt_df = queries.monthly_score_history(
        spark, data_dir, lake, [date(2024, 4, 1)]
    )
    assert_same_rows(rebuilt_df, expected)
    assert (
        mtimes_before
        and get_file_mtimes(lake.processed("score_history/as_of=2024-06-01"))
        == mtimes_before
    )


def test_additional_history_months_do_not_reshuffle_loan_book(spark, lake, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    load_entity = make_entity_loader(
        spark, *({"member_id": f"m{n}", "loan_id": str(n)} for n in range(300))
    )
    updates_df = table(
        spark, "repayment_updates", update(1, 5), update(2, 70, loan_status="Current")
    )
    reports_df = table(spark, "credit_updates", report(1, 5, member_id="m2", pub_rec=1))
    store = history.ScoreHistory(lake)
    dates = [date(2024, month, 1) for month in range(2, 6)]
    one_month_shuffle = measure_shuffle_rows(
        spark, lambda: store.build(load_entity, updates_df, reports_df, dates[:1])
    )
    four_month_shuffle = measure_shuffle_rows(
        spark, lambda: store.build(load_entity, updates_df, reports_df, dates)
    )
    assert store.read().count() == 4 * 300
    assert four_month_shuffle < 1.2 * one_month_shuffle
