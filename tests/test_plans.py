"""Tests for physical plans: scans, shuffles, and operators that must not appear."""

import re

import pytest

from creditloom.intake.split import split_entities
from creditloom.jobs import get_all_jobs
from creditloom.publishing import tables
from creditloom.quality.repeated_members import sound_members
from creditloom.sources.catalog import read_published
from creditloom.sources.files import write_csv
from creditloom.sources.lake import Lake
from creditloom.sources.tables import read_table
from tests.building import to_local_path, write_tables
from tests.comparing import (
    assert_matches_reference,
    assert_same_rows,
    get_max_partition_share,
    collect_rows,
    run_sql,
)

JOBS = get_all_jobs()
SALTED_MEMBER_PARTITIONING_PATTERN = r"hashpartitioning\(member_id#\d+, _?piece"


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def plan_of(spark, small_dir, explain):
    return lambda name: explain(JOBS[name](spark, small_dir))


@pytest.mark.parametrize(
    "name", ["score_each_loan", "score_reason_codes", "implied_interest_rate"]
)
def test_row_level_jobs_use_no_shuffles_or_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python", plan_of(name))


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(total_pymnt,0.00)" in plan_of("inconsistent_payments")
    assert "struct<funded_amnt:decimal(18,2),issue_d:string>" in plan_of(
        "monthly_originations"
    )
    assert not re.search(r"\b(title|next_pymnt_d|pub_rec)\b", plan_of("portfolio_cube"))


def test_top_exposures_applies_partial_window_limit_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("top_exposures_by_state")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["portfolio_cube", "exclude_listed_members"])
def test_portfolio_joins_are_salted_and_do_not_force_broadcast(plan_of, name):
    plan = plan_of(name)
    assert re.search(SALTED_MEMBER_PARTITIONING_PATTERN, plan)
    assert not re.search("Broadcast|Cartesian", plan)


@pytest.mark.usefixtures("as_if_large")
def test_scoring_filters_out_duplicate_hot_member_at_every_scan(plan_of, small_dir):
    ((hot_member_id,),) = collect_rows(
        run_sql("SELECT mode(member_id) FROM raw_loans", small_dir)
    )
    plan = plan_of("score_with_scorecards")
    assert len(re.findall(f"Condition : .*{hot_member_id}", plan)) == 5
    assert not re.search(
        f"{SALTED_MEMBER_PARTITIONING_PATTERN}|Broadcast|Cartesian", plan
    )


@pytest.mark.usefixtures("as_if_large")
def test_scoring_salts_member_key_skewed_only_in_loans(spark, tmp_path, explain):
    single_row_tables = dict.fromkeys(
        ["raw_customers", "raw_defaulters", "raw_repayments"], [{}]
    )
    data_dir = write_tables(
        tmp_path,
        raw_loans=[{"loan_id": str(n)} for n in range(99)],
        **single_row_tables,
    )
    scores_df = JOBS["score_payment_weighted"](spark, data_dir)
    plan = explain(scores_df)
    assert re.search(SALTED_MEMBER_PARTITIONING_PATTERN, plan)
    assert not re.search("Broadcast|Cartesian", plan)
    assert_matches_reference(scores_df, "score_payment_weighted", data_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    ["payment_history_points", "score_payment_weighted", "consolidated_loan_view"],
)
def test_member_key_skewed_by_repayment_fan_out_is_spread_across_partitions(
    spark, tmp_path, configure, name
):
    configure({"spark.sql.shuffle.partitions": "32"})
    single_row_tables = dict.fromkeys(
        ["raw_customers", "raw_defaulters", "raw_loans"], [{}]
    )
    repayments = [{"total_pymnt": total} for total in range(1, 3000)]
    data_dir = write_tables(tmp_path, raw_repayments=repayments, **single_row_tables)
    result_df = JOBS[name](spark, data_dir)
    assert_matches_reference(result_df, name, data_dir)
    assert get_max_partition_share(result_df) < 0.3


@pytest.mark.usefixtures("as_if_large")
def test_salted_view_supports_predicate_pushdown_and_column_pruning(
    spark, small_dir, explain
):
    view_df = JOBS["consolidated_loan_view"](spark, small_dir)
    plan = explain(
        view_df.filter("loan_id = '7'").select("address_state", "last_payment_date")
    )
    assert re.search(SALTED_MEMBER_PARTITIONING_PATTERN, plan)
    assert plan.count("EqualTo(loan_id,7)") == 2
    assert "ReadSchema: struct<member_id:string,address_state:string>" in plan


@pytest.mark.usefixtures("as_if_large")
def test_valid_tables_join_without_shuffle_after_republishing(
    spark, lake, awkward_dir, explain
):
    JOBS["quarantine_repeated_members"](spark, awkward_dir, lake)
    files = to_local_path(tables.quarantine_folders(lake, "customers")["kept"]).glob(
        "*.parquet"
    )
    assert len(list(files)) == 8

    other_lake = Lake(spark, lake.root, f"{lake.database}_again")
    tables.publish_stored(other_lake)
    valid_dfs = {
        name: read_published(other_lake, table)
        for name, table in tables.VALID_TABLES.items()
    }
    members_df = sound_members(valid_dfs).filter("member_id IS NOT NULL")
    assert "Exchange" not in explain(members_df)
    expected_df = sound_members(tables.read_published_datasets(other_lake, valid_dfs))
    assert_same_rows(members_df, expected_df.filter("member_id IS NOT NULL"))


@pytest.mark.usefixtures("as_if_large")
def test_loans_are_filtered_to_scorable_members_before_repayments_join(
    spark, small_dir
):
    plan = (
        JOBS["score_payment_weighted"](spark, small_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    join_keys_top_down = re.findall(
        r"Join Inner, \(+(loan_id|member_id)", plan.toString()
    )
    assert join_keys_top_down[:3] == ["member_id", "loan_id", "member_id"]


def test_csv_table_is_parsed_once_for_all_consumers(
    spark, small_dir, tmp_path, explain
):
    write_csv(
        read_table(spark, small_dir, "loan_extract"), str(tmp_path / "loan_extract.csv")
    )
    for entity_df in split_entities(
        read_table(spark, str(tmp_path), "loan_extract")
    ).values():
        assert "Scan csv" not in explain(entity_df)
