"""Tests for cleaning job outputs and row count reconciliation."""

from datetime import datetime, timezone

from creditloom.cleaning import audit, datasets, queries
from creditloom.cleaning.customers import clean_customers
from creditloom.cleaning.repayments import clean_repayments
from creditloom.schemas import CLEANED_SCHEMAS, ENTITIES
from creditloom.sources.tables import create_entity_loader
from tests.building import make_entity_loader, to_local_path, table
from tests.comparing import assert_same_rows, collect_rows


def test_parquet_and_csv_outputs_match_for_every_dataset(spark, lake, awkward_dir):
    load_time = datetime(2024, 5, 6, 7, 8, 9, 123456, tzinfo=timezone.utc)
    load_raw = create_entity_loader(spark, awkward_dir)
    cleaned_dfs = datasets.clean_and_write(lake, load_raw, datasets.DATASETS, load_time)
    for name, df in cleaned_dfs.items():
        assert spark.read.parquet(lake.cleaned(name)).schema == CLEANED_SCHEMAS[name]
        assert_same_rows(datasets.read_csv_copy(lake, name), df)
    assert set(collect_rows(cleaned_dfs["loans"].select("ingest_date"))) == {
        (load_time,)
    }


def test_rerun_overwrites_both_formats_and_only_repayments_csv_omits_header(
    spark, lake
):
    names = ["loans", "repayments"]
    datasets.clean_and_write(lake, make_entity_loader(spark, {}, {}), names)
    cleaned_dfs = datasets.clean_and_write(
        lake, make_entity_loader(spark, {"loan_id": "new"}), names
    )
    for name, first_fields in zip(names, (["loan_id", "new"], ["new"])):
        files = to_local_path(datasets.get_csv_path(lake, name)).glob("*.csv")
        lines = [line for file in files for line in file.read_text().splitlines()]
        assert [line.split(",")[0] for line in lines] == first_fields
        assert cleaned_dfs[name].count() == 1


def test_mean_emp_length_excludes_duplicates_and_null_incomes(spark):
    raw_df = table(
        spark,
        "raw_customers",
        {"emp_length": "1 year"},
        {"emp_length": "10+ years"},
        {"emp_length": " 10+ years "},
        {"emp_length": "9 years", "annual_inc": None},
        {"emp_length": "n/a"},
        {"emp_length": None},
    )
    assert_same_rows(
        clean_customers(raw_df).select("emp_length"), [(1,), (10,), (5,), (5,)]
    )


def test_zero_total_is_recomputed_only_if_principal_was_received(spark):
    zero_total = {"total_pymnt": 0, "total_rec_int": 10, "total_rec_late_fee": 1}
    raw_df = table(
        spark,
        "raw_repayments",
        zero_total | {"loan_id": "repaired", "total_rec_prncp": 100},
        zero_total | {"loan_id": "no principal", "total_rec_prncp": 0},
        zero_total | {"loan_id": "cancels out", "total_rec_prncp": -11},
        zero_total | {"loan_id": "too large", "total_rec_prncp": "9999999999999999.99"},
    )
    totals_df = clean_repayments(raw_df).select("loan_id", "total_payment_received")
    assert_same_rows(totals_df, [("repaired", 111), ("too large", None)])


def test_rejected_rows_keep_all_columns_and_row_counts_reconcile(
    spark, lake, awkward_dir
):
    load_raw = create_entity_loader(spark, awkward_dir)
    audit.write_rejected_rows(lake, load_raw)
    for name, cleaned_df in datasets.clean(
        load_raw, ["customers", "loans", "repayments"]
    ).items():
        rejected_df = spark.read.parquet(lake.bad(f"rejected_{name}"))
        assert rejected_df.columns == [*ENTITIES[name].names, "reason"]
        assert rejected_df.count() + cleaned_df.count() == load_raw(name).count()


def test_count_reports_are_ordered_by_sort_no(spark, awkward_dir):
    for job in (queries.loan_purpose_counts, queries.delinquency_counts):
        ranks = [row.sort_no for row in job(spark, awkward_dir).collect()]
        assert ranks == list(range(1, len(ranks) + 1))
