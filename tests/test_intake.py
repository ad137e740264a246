"""Tests for intake job reads and writes."""

from unittest.mock import Mock

import pytest

from creditloom.cleaning.queries import clean_customers
from creditloom.intake import queries, split
from creditloom.intake.merge import StoredExtract
from creditloom.plans.scored_extract import ScoredExtract
from creditloom.schemas import ENTITIES, LOAN_EXTRACT
from creditloom.sources.files import write_csv
from creditloom.sources.tables import read_table
from tests.building import to_local_path, table
from tests.comparing import assert_same_rows
from tests.measuring import measure_input_rows, measure_shuffle_rows


def make_csv_record(loan_id, amount):
    return f"{loan_id},{amount}" + "," * (len(LOAN_EXTRACT) - 2)


def make_extract_lines(spark, file_name, *records):
    lines = enumerate([",".join(LOAN_EXTRACT.names), *records], start=1)
    rows = (
        {"line_id": n, "file_name": file_name, "line_no": n, "line": line}
        for n, line in lines
    )
    return table(spark, "extract_lines", *rows)


def test_extract_round_trips_through_csv(spark, awkward_dir, tmp_path):
    extract_df = read_table(spark, awkward_dir, "loan_extract")
    write_csv(extract_df, str(tmp_path))
    assert_same_rows(
        split.read_extract_csv(spark, str(tmp_path), multiline=True), extract_df
    )


def test_split_overwrites_previous_output_and_supports_single_file(
    spark, lake, small_dir
):
    queries.split_loan_extract(spark, small_dir, lake)
    split.write_entities(lake, table(spark, "loan_extract", {}, {}), single_file=True)
    for entity, schema in ENTITIES.items():
        (file,) = to_local_path(lake.raw(entity)).glob("*.csv")
        header, *lines = file.read_text().splitlines()
        assert (header.split(","), len(lines)) == (schema.names, 2)


def test_schema_inference_reads_monetary_columns_as_double(spark, small_dir):
    types = {
        row[:2]: row[2:]
        for row in queries.infer_entity_types(spark, small_dir).collect()
    }
    assert len(types) == sum(map(len, ENTITIES.values()))
    assert types["loans", "funded_amnt"] == ("decimal(18,2)", "double")
    assert types["customers", "zip_code"] == ("string", "string")


def test_merge_is_idempotent_and_older_file_does_not_overwrite_newer_rows(spark, lake):
    store = StoredExtract(lake)
    store.load(table(spark, "loan_extract", {"id": "a"}, {"id": "a"}, {"id": None}))
    newer_df = make_extract_lines(
        spark,
        "2.csv",
        make_csv_record("a", 1),
        make_csv_record("a", 2),
        make_csv_record("b", 3),
    )
    store.merge(newer_df)
    store.merge(newer_df)
    store.merge(
        make_extract_lines(
            spark,
            "1.csv",
            make_csv_record("a", 4),
            make_csv_record("c", 5),
            make_csv_record("", 6),
            "short",
        )
    )
    assert_same_rows(
        store.read().select("id", "loan_amnt", "source_file"),
        [("a", 2, "2.csv"), ("b", 3, "2.csv"), ("c", 5, "1.csv"), (None, 1000, None)],
    )
    unmerged_df = store.unmerged.read().select("id", "problem")
    assert_same_rows(unmerged_df, [(None, None), ("short", "field_count")])


def test_multiline_csv_field_does_not_create_extra_rows(spark, lake, tmp_path):
    extract_df = table(
        spark, "loan_extract", {"emp_title": "Head\nbaker", "title": "A\ncar"}
    )
    write_csv(extract_df, str(tmp_path / "loan_extract.csv"))
    assert queries.split_loan_extract(spark, str(tmp_path), lake).count() == len(
        ENTITIES
    )
    (tmp_path / "raw_customers.csv").symlink_to(to_local_path(lake.raw("customers")))
    assert_same_rows(
        clean_customers(spark, str(tmp_path)).select("emp_title"), [("Head\nbaker",)]
    )


def test_delivery_retry_after_post_merge_failure_resolves_duplicate_member(
    spark, lake, monkeypatch
):
    store = ScoredExtract(lake)
    store.load(table(spark, "loan_extract", {"id": "a"}, {"id": "b"}))
    assert (store.bad_members.read().count(), store.scores.read().count()) == (1, 0)
    balanced_df = make_extract_lines(
        spark, "1.csv", make_csv_record("b", 1), "TOTAL,1,0.00"
    )
    lines_df = balanced_df.union(
        make_extract_lines(spark, "2.csv", make_csv_record("a", 1))
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.bad_members, "upsert", Mock(side_effect=InterruptedError))
        store.take(lines_df)
    store.take(lines_df)
    assert (store.bad_members.read().count(), store.scores.read().count()) == (0, 1)
    rejected_df = store.refused.read().select("file_name", "verdict")
    assert_same_rows(rejected_df, [("2.csv", "no_trailer")] * 2)


def test_small_delivery_does_not_shuffle_stored_extract(spark, lake, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store = ScoredExtract(lake)
    rows = [{"id": str(n), "annual_inc": n + 1} for n in range(3000)]
    store.load(table(spark, "loan_extract", *rows))
    lines_df = make_extract_lines(
        spark, "1.csv", make_csv_record("7", 1), "TOTAL,1,0.00"
    )
    assert measure_shuffle_rows(spark, lambda: store.take(lines_df)) < len(rows)
    assert store.scores.read().count() == len(rows) - 1


def test_initial_and_incremental_scoring_limit_table_scans(spark, lake):
    rows = [
        {"id": str(n), "annual_inc": n + 1, "mths_since_last_delinq": n % 2}
        for n in range(2000)
    ]
    store = ScoredExtract(lake)
    extract_df = table(spark, "loan_extract", *rows)
    assert measure_input_rows(spark, lambda: store.load(extract_df)) < 10 * len(rows)
    lines_df = make_extract_lines(
        spark, "1.csv", make_csv_record("7", 1), "TOTAL,1,0.00"
    )
    # Expect one scan each for the updated rows, their members' rows, and those members' repayments.
    assert measure_input_rows(spark, lambda: store.take(lines_df)) < 3.5 * len(rows)
    assert store.scores.read().count() == len(rows) // 2 - 1


def test_rows_without_delinquency_count_toward_duplicate_members_and_repayments(
    spark, lake
):
    no_delinq = {"delinq_2yrs": None, "mths_since_last_delinq": None}
    never_delinq = [{"id": loan_id, "annual_inc": 1, **no_delinq} for loan_id in "ab"]
    partly_delinq = [
        {"id": "c", "annual_inc": 2},
        {"id": None, "annual_inc": 2, **no_delinq},
    ]
    shared_loan = [
        {"id": "d", "annual_inc": 3},
        {"id": " d", "annual_inc": 4, **no_delinq},
    ]
    store = ScoredExtract(lake)
    store.load(
        table(
            spark,
            "loan_extract",
            *never_delinq,
            *partly_delinq,
            *shared_loan,
            {"id": None},
        )
    )
    assert store.bad_members.read().count() == 2
    assert_same_rows(
        store.scores.read().groupBy("member_id").count().select("count"), [(2,)]
    )


def test_delivery_upserts_rows_by_exact_id(spark, lake):
    store = ScoredExtract(lake)
    ids = ["a", "a", " a", " ", None]
    store.load(table(spark, "loan_extract", *({"id": loan_id} for loan_id in ids)))
    records = (make_csv_record(loan_id, 1) for loan_id in ("a", "a ", " ", ""))
    store.take(make_extract_lines(spark, "1.csv", *records, "TOTAL,4,0.00"))
    assert_same_rows(
        store.extract.read().select("id", "merge_action"),
        [
            ("a", "replaced"),
            (" ", "replaced"),
            ("a ", "inserted"),
            (" a", "kept"),
            (None, "kept"),
        ],
    )
