"""Tests for approximate aggregates, cash flows and implied rates against exact reference results."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product

import pytest

from creditloom.portfolio import cash_flows, queries, sketches
from tests.building import table, write_tables
from tests.comparing import (
    assert_matches_reference,
    assert_same_rows,
    run_reference_sql,
    collect_rows,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def loans(data_dir):
    return run_reference_sql("keyed_extract", data_dir).to_pylist()


def test_approx_distinct_borrowers_is_within_tolerance_across_years(
    spark, lake, data_dir, loans
):
    members_by_year = defaultdict(list)
    for loan in loans:
        if loan["issue_month"]:
            members_by_year[loan["issue_month"].year].append(loan["member_id"])

    def approx_count(years):
        exact_count = len(
            {member for year in years for member in members_by_year.get(year, [])}
        )
        return pytest.approx(exact_count, rel=0.05, abs=2)

    assert sorted(
        collect_rows(queries.approx_distinct_borrowers(spark, data_dir, lake))
    ) == [
        (
            year,
            len(members_by_year[year]),
            approx_count([year]),
            approx_count(range(year + 1)),
        )
        for year in sorted(members_by_year)
    ]
    sketches_df = spark.read.parquet(lake.processed("borrower_sketches"))
    assert sketches.estimate_distinct_borrowers(
        sketches_df, [2017, 2023]
    ) == approx_count([2017, 2023])


def test_approx_quantiles_are_within_rank_error(spark, data_dir, loans):
    values = defaultdict(list)
    for loan, measure in product(loans, sketches.MEASURES):
        if loan[measure] is not None:
            values[loan["grade"], measure].append(loan[measure])
    estimates = collect_rows(queries.approx_amount_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in estimates],
        [
            (*group, pct, len(values[group]))
            for group in values
            for pct in sketches.PERCENTILES
        ],
    )
    for grade, measure, percentile, count, estimate in estimates:
        sorted_values = sorted(values[grade, measure])
        assert estimate in sorted_values
        assert (
            bisect_left(sorted_values, estimate)
            <= (percentile / 100 + 0.001) * count + 1
        )
        assert (
            bisect_right(sorted_values, estimate)
            >= (percentile / 100 - 0.001) * count - 1
        )


def test_approx_frequent_job_titles_are_found_with_counts_within_tolerance(
    spark, data_dir, loans
):
    titles = (
        re.sub(" +", " ", (loan["emp_title"] or "").strip(" ")).lower()
        for loan in loans
    )
    counts = Counter(filter(None, titles))
    estimates = dict(collect_rows(queries.approx_frequent_job_titles(spark, data_dir)))
    assert {
        title for title in counts if counts[title] >= 0.005 * counts.total()
    } <= set(estimates)
    for title, estimate in estimates.items():
        assert counts[title] >= 0.004 * counts.total()
        assert abs(estimate - counts[title]) <= 0.001 * counts.total()


def test_title_at_threshold_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = "CASE WHEN id % 200 = 0 THEN 'often' WHEN id % 260 = 1 THEN 'rare' ELSE string(id) END"
    extract_df = spark.range(400_000).selectExpr(f"{title_expr} AS emp_title")
    estimates = dict(collect_rows(sketches.frequent_job_titles(extract_df)))
    assert estimates == {"often": pytest.approx(2000, abs=400)}


def test_cash_flows_stay_exact_beyond_64_bits(spark, tmp_path):
    active_loan = {"loan_status": "Current"}
    large_loan = active_loan | {
        "funded_amnt": "9999999999999999.99",
        "int_rate": 99999.99,
    }
    data_dir = write_tables(tmp_path, loan_extract=[active_loan, *[large_loan] * 20])
    cash_flows_df = queries.amortization_cash_flows(spark, data_dir)
    assert_matches_reference(cash_flows_df, "amortization_cash_flows", data_dir)


def rate_by_bisection(principal, installment, months):
    if months * installment <= principal:
        return 0.0 if months * installment == principal else None
    low, high = Decimal(0), installment / principal
    for _ in range(70):
        rate = (low + high) / 2
        is_rate_too_low = installment * (1 - (1 + rate) ** -months) / rate > principal
        low, high = (rate, high) if is_rate_too_low else (low, rate)
    return float(1200 * low)


def expected_rates(loans):
    for loan in loans:
        months = int(re.sub("[^0-9]", "", loan["term"] or "") or 0)
        principal = loan["funded_amnt"] or 0
        installment = loan["installment"] or 0
        if principal > 0 and installment > 0 and 1 <= months <= 600:
            rate = rate_by_bisection(principal, installment, months)
            yield loan["id"], months, loan["int_rate"], rate


def test_implied_rates_match_bisection(spark, data_dir, loans):
    assert_same_rows(
        queries.implied_interest_rate(spark, data_dir), expected_rates(loans)
    )


def test_implied_rates_handle_extreme_values(spark):
    cases = product(
        [1, 2, 36, 600], [60, 60.01, 61, 100, 1000, 1000.01, 5000, 36000.01, 9e9]
    )
    rows = (
        {
            "id": str(n),
            "funded_amnt": 36000,
            "term": f"{months} months",
            "installment": installment,
        }
        for n, (months, installment) in enumerate(cases)
    )
    extract_df = table(spark, "loan_extract", *rows)
    assert_same_rows(
        cash_flows.implied_rates(extract_df), expected_rates(extract_df.collect())
    )
