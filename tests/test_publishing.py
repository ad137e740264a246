"""Tests for catalog tables, the consolidated view and loans partitioned by issue year."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from creditloom.cleaning.datasets import (
    LOAN_BOOK_DATASETS,
    MEMBER_DATASETS,
    clean_and_write,
)
from creditloom.publishing import consolidated, issue_years, queries, reopening, tables
from creditloom.quality.repeated_members import (
    bad_members,
    read_bad_members,
    store_bad_members,
)
from creditloom.schemas import CLEANED_SCHEMAS, ENTITIES
from creditloom.servicing.repayments import LatestUpdateStore
from creditloom.sources.catalog import read_published, replace_table
from creditloom.sources.scratch import stage_as_parquet
from creditloom.sources.tables import read_table
from tests.building import (
    add_file,
    day,
    make_entity_loader,
    inject_write_failure,
    get_file_mtimes,
    table,
    update,
    write_tables,
)
from tests.comparing import (
    assert_matches_reference,
    assert_same_rows,
    get_max_partition_share,
    collect_rows,
)
from tests.measuring import measure_input_rows, measure_shuffle_rows


def test_publishing_is_idempotent(spark, lake, small_dir):
    first_run_rows = collect_rows(
        queries.publish_cleaned_tables(spark, small_dir, lake)
    )
    assert_same_rows(
        queries.publish_cleaned_tables(spark, small_dir, lake), first_run_rows
    )


def test_view_reflects_changes_to_underlying_tables(spark, lake):
    def write_datasets(names, *rows):
        clean_and_write(lake, make_entity_loader(spark, *rows), names, csv_copy=False)

    def read_address_states():
        return collect_rows(
            read_published(lake, consolidated.VIEW).select("address_state")
        )

    write_datasets(LOAN_BOOK_DATASETS, {})
    tables.publish_cleaned(lake)
    consolidated.define_consolidated_view(lake)
    assert read_address_states() == [("MI",)]
    write_datasets(["customers"], {"addr_state": "NY"})
    assert read_address_states() == [("NY",)]
    write_datasets(["record_details"], {}, {})
    assert read_address_states() == [(None,)]


@pytest.mark.usefixtures("as_if_large")
def test_view_stays_correct_when_hot_repayment_key_drops_to_one_or_zero_rows(
    spark, lake
):
    def write_datasets(names, num_repayments):
        load_entity = make_entity_loader(
            spark,
            {},
            repayments=[{"total_pymnt": n + 1} for n in range(num_repayments)],
        )
        clean_and_write(lake, load_entity, names, csv_copy=False)

    write_datasets(LOAN_BOOK_DATASETS, 100)
    tables.publish_cleaned(lake)
    assert consolidated.define_consolidated_view(lake).count() == 100
    for num_repayments, expected_total in ((1, 1), (0, None)):
        write_datasets(["repayments"], num_repayments)
        view_df = read_published(lake, consolidated.VIEW)
        assert collect_rows(view_df.select("total_payment_received")) == [
            (expected_total,)
        ]


def test_member_duplicated_in_one_dataset_is_quarantined_in_all(spark, lake):
    unique = {"member_id": "once"}
    duplicate = {"member_id": "twice"}
    load_entity = make_entity_loader(
        spark, unique, duplicate, defaulters=[unique, duplicate, duplicate]
    )
    cleaned = clean_and_write(lake, load_entity, MEMBER_DATASETS, csv_copy=False)
    tables.quarantine_members(lake, cleaned, bad_members(cleaned))
    for name in MEMBER_DATASETS:
        valid_df = read_published(lake, tables.SCORING_TABLES[name])
        rejected_df = spark.read.parquet(
            tables.quarantine_folders(lake, name)["rejected"]
        )
        assert valid_df.schema == rejected_df.schema == CLEANED_SCHEMAS[name]
        assert collect_rows(valid_df.select("member_id")) == [("once",)]
        assert set(collect_rows(rejected_df.select("member_id"))) == {("twice",)}
    with pytest.raises(tables.DuplicateMemberError, match="twice"):
        tables.quarantine_members(lake, cleaned, bad_members(cleaned).limit(0))


@pytest.mark.usefixtures("as_if_large")
def test_quarantining_hot_key_fully_scans_each_dataset_only_twice(spark, lake):
    member_ids = [*map(str, range(900)), *["placeholder"] * 100]
    rows = (
        {"member_id": member_id, "annual_inc": n}
        for n, member_id in enumerate(member_ids)
    )
    cleaned = clean_and_write(
        lake, make_entity_loader(spark, *rows), MEMBER_DATASETS, csv_copy=False
    )
    store_bad_members(lake, bad_members(cleaned))
    bad_members_df = read_bad_members(lake)
    input_rows = measure_input_rows(
        spark, lambda: tables.quarantine_members(lake, cleaned, bad_members_df)
    )
    assert read_published(lake, "customers_new").count() == 900
    # The duplicate check on the valid rows adds most of a third scan.
    assert input_rows < 3.5 * len(MEMBER_DATASETS) * len(member_ids)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("nameless", [2, 500])
def test_null_member_ids_are_retained_and_not_shuffled_when_skewed(
    spark, lake, nameless
):
    member_ids = [
        "once",
        "twice",
        "twice",
        *["placeholder"] * 100,
        *[None, " "] * nameless,
    ]
    rows = (
        {"member_id": member_id, "annual_inc": n}
        for n, member_id in enumerate(member_ids)
    )
    cleaned = clean_and_write(
        lake, make_entity_loader(spark, *rows), MEMBER_DATASETS, csv_copy=False
    )
    excluded_ids = ["twice", "twice", "placeholder", None]
    exclusions_df = table(
        spark,
        "exclusion_lists",
        *({"member_id": member_id} for member_id in excluded_ids),
    )
    assert (
        measure_shuffle_rows(
            spark, lambda: tables.quarantine_members(lake, cleaned, exclusions_df)
        )
        < 500
    )
    for name in MEMBER_DATASETS:
        valid_df, rejected_df = map(
            spark.read.parquet, tables.quarantine_folders(lake, name).values()
        )
        assert_same_rows(
            valid_df.select("member_id"), [("once",), *[(None,)] * 2 * nameless]
        )
        assert_same_rows(valid_df.union(rejected_df), cleaned[name])


def test_rebuild_year_overwrites_or_clears_only_target_partition(spark, lake):
    def make_loans(*months):
        return table(spark, "raw_loans", *({"issue_d": month} for month in months))

    def get_2019_mtimes():
        return {
            path: mtime
            for path, mtime in get_file_mtimes(lake.root).items()
            if "=2019" in str(path)
        }

    def read_loans():
        return issue_years.read_years(lake).select(
            "issue_year", "issue_date", "load_no"
        )

    issue_years.store_all_years(
        lake, make_loans("Mar-2019", "Jan-2023", "2019-03"), load_no=1
    )
    mtimes_before = get_2019_mtimes()
    unchanged_rows = [(2019, "Mar-2019", 1), (0, "2019-03", 1)]
    issue_years.rebuild_year(lake, make_loans("Apr-2019", "Feb-2023"), 2023, load_no=2)
    assert_same_rows(read_loans(), [*unchanged_rows, (2023, "Feb-2023", 2)])
    issue_years.rebuild_year(lake, make_loans("Apr-2019"), 2023, load_no=3)
    assert_same_rows(read_loans(), unchanged_rows)
    assert mtimes_before and get_2019_mtimes() == mtimes_before


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("repeated", ["loans", "repayments"])
def test_view_defined_on_empty_tables_handles_later_key_skew(
    spark, lake, configure, repeated
):
    configure({"spark.sql.shuffle.partitions": "32"})
    clean_and_write(lake, make_entity_loader(spark), LOAN_BOOK_DATASETS, csv_copy=False)
    tables.publish_cleaned(lake)
    consolidated.define_consolidated_view(lake)
    load_skewed_entity = make_entity_loader(spark, {}, **{repeated: [{}] * 3000})
    clean_and_write(lake, load_skewed_entity, LOAN_BOOK_DATASETS, csv_copy=False)
    view_df = read_published(lake, consolidated.VIEW)
    assert (
        view_df.filter("address_state = 'MI' AND total_payment_received = 600").count()
        == 3000
    )
    assert get_max_partition_share(view_df) < 0.3


def test_catch_up_reads_feed_incrementally(spark, lake, tmp_path):
    add_file(
        tmp_path,
        "repayment_updates",
        [update(update_id, 0) for update_id in range(5000)],
    )
    add_file(tmp_path, "repayment_updates", [update(5000, 0.5)])
    add_file(
        tmp_path,
        "repayment_updates",
        [update(5001, 1.5), update(5002, 1.5, loan_id="2")],
    )
    store = LatestUpdateStore(lake)
    updates_df = read_table(spark, str(tmp_path), "repayment_updates")
    assert measure_input_rows(spark, lambda: store.catch_up(updates_df, day(1))) > 5000
    assert measure_input_rows(spark, lambda: store.catch_up(updates_df, day(2))) < 10
    assert_same_rows(store.read().select("update_id"), [(5001,), (5002,)])
    assert_same_rows(store.catch_up(updates_df, day(1)).select("update_id"), [(5000,)])


def test_failed_replace_in_new_catalog_preserves_last_complete_table(spark, lake):
    replace_table(lake, "numbers", spark.range(3))
    second_lake, third_lake = (
        replace(lake, database=f"{lake.database}_{suffix}") for suffix in (2, 3)
    )
    for name in ("numbers", "never_finished"):
        with pytest.raises(SparkRuntimeException):
            replace_table(second_lake, name, inject_write_failure(spark.range(9)))
    assert reopening.register_stored_tables(third_lake) == ["numbers"]
    assert read_published(third_lake, "numbers").count() == 3


def test_registers_all_tables_and_view_in_new_catalog_without_writing(
    spark, lake, small_dir
):
    inventory_df = queries.reopen_stored_tables(spark, small_dir, lake)
    inventory = {row[0]: row[1:] for row in collect_rows(inventory_df)}
    assert len(inventory) == 11
    assert inventory["loan_snapshot"][-1] == date(2024, 9, 1)
    assert [name for name, (kind, *_) in inventory.items() if kind == "view"] == [
        consolidated.VIEW
    ]

    mtimes_before = get_file_mtimes(lake.root)
    new_lake = replace(lake, database=f"{lake.database}_later")
    assert reopening.register_stored_tables(
        new_lake
    ) == reopening.register_stored_tables(new_lake)
    assert get_file_mtimes(lake.root) == mtimes_before
    assert_matches_reference(
        read_published(new_lake, consolidated.VIEW), "consolidated_loan_view", small_dir
    )
    for name, (_, row_count, *_) in inventory.items():
        rows = collect_rows(read_published(lake, name))
        assert len(rows) == row_count
        assert_same_rows(read_published(new_lake, name), rows)


def test_snapshot_refresh_shuffles_member_tables_only_once(spark, lake, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = [(str(n), f"{n:x}") for n in range(500)]
    load_entity = make_entity_loader(
        spark, *({"loan_id": loan, "member_id": member} for loan, member in keys)
    )
    clean_and_write(lake, load_entity, LOAN_BOOK_DATASETS, csv_copy=False)
    tables.publish_cleaned(lake)
    inputs = (
        load_entity("repayments"),
        table(spark, "repayment_updates"),
        date(2024, 2, 1),
    )
    shuffle_rows = measure_shuffle_rows(
        spark, lambda: consolidated.refresh_snapshot(lake, *inputs)
    )
    snapshot_df = read_published(lake, consolidated.SNAPSHOT).filter("grade = 'A'")
    assert_same_rows(snapshot_df.select("loan_id", "member_id"), keys)
    # Loans and repayments go through two joins each; the three member tables go through one each.
    assert shuffle_rows < 7.5 * len(keys)


@pytest.mark.usefixtures("as_if_large")
def test_additional_snapshot_day_does_not_resample_or_remerge_members(spark, tmp_path):
    rows = [{"loan_id": str(n), "member_id": f"{n:x}"} for n in range(500)]
    data_dir = write_tables(tmp_path, **{f"raw_{entity}": rows for entity in ENTITIES})

    def count_rows_read(*days):
        return measure_input_rows(
            spark, lambda: queries.reopen_stored_tables(spark, data_dir, days=days)
        )

    first_day = date(2024, 2, 1)
    second_day = date(2024, 2, 2)
    # Each daily snapshot scans the loans, the repayments and the merged members.
    assert count_rows_read(first_day, second_day) - count_rows_read(
        first_day
    ) < 3.5 * len(rows)


@pytest.mark.usefixtures("as_if_large")
def test_snapshot_from_valid_members_matches_snapshot_from_all_members(spark, lake):
    customers = ["busy", "twice", "customer", "ab", None]
    defaulters = [
        "busy",
        "twice",
        "twice",
        "defaulter",
        "AB",
        None,
        *["placeholder"] * 50,
    ]
    borrowers = [*customers, *defaulters, "unknown", *["busy", None] * 50]
    keys_by_entity = {
        "customers": customers,
        "defaulters": defaulters,
        "loans": borrowers,
    }
    rows = {
        entity: [{"member_id": key} for key in keys]
        for entity, keys in keys_by_entity.items()
    }
    load_entity = make_entity_loader(spark, {}, **rows)
    cleaned = clean_and_write(lake, load_entity, LOAN_BOOK_DATASETS, csv_copy=False)
    tables.publish_cleaned(lake)
    tables.quarantine_members(lake, cleaned, stage_as_parquet(bad_members(cleaned)))
    valid_members_df = consolidated.read_valid_members(lake)
    assert measure_shuffle_rows(spark, valid_members_df.collect) == 0

    inputs = (
        lake,
        load_entity("repayments"),
        table(spark, "repayment_updates"),
        date(2024, 2, 1),
    )
    expected = collect_rows(consolidated.refresh_snapshot(*inputs))
    assert len(expected) == len(borrowers)
    assert_same_rows(
        consolidated.refresh_snapshot(*inputs, members=valid_members_df), expected
    )


def test_reopen_stored_tables_includes_empty_tables(spark, empty_dir):
    inventory_df = queries.reopen_stored_tables(spark, empty_dir)
    assert_same_rows(
        inventory_df.drop("object_name", "kind"), [(0, 0, None, None)] * 11
    )
