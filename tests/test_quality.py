"""Tests for exclusion lists, quarantining and borrower profile linkage."""

from collections import Counter

import pytest

from creditloom.quality import queries
from creditloom.quality.exclusions import exclude_members
from creditloom.quality.repeated_members import read_bad_members
from creditloom.quality.validation import validate
from creditloom.sources.files import write_csv
from tests.building import table, write_tables
from tests.comparing import assert_same_rows, run_reference_sql, collect_rows
from tests.measuring import measure_shuffle_bytes


@pytest.mark.parametrize("listed", [["a"], ["a", "a", None], []])
def test_exclusion_ignores_null_entries_unless_null_aware(spark, listed):
    members_df = spark.createDataFrame([("a",), ("b",), (None,)], "member_id string")
    exclusions_df = spark.createDataFrame(
        [(member_id,) for member_id in listed], "member_id string"
    )
    not_in_sql = (
        "SELECT * FROM {rows} WHERE member_id NOT IN (SELECT member_id FROM {entries})"
    )
    assert_same_rows(
        exclude_members(members_df, exclusions_df),
        [("b",), (None,)] if listed else members_df,
    )
    null_aware_df = exclude_members(members_df, exclusions_df, null_aware=True)
    assert_same_rows(
        null_aware_df, spark.sql(not_in_sql, rows=members_df, entries=exclusions_df)
    )


def test_bad_members_job_persists_member_ids(spark, lake, small_dir):
    counts_df = queries.bad_members(spark, small_dir, lake)
    assert not counts_df.isEmpty()
    assert_same_rows(read_bad_members(lake), counts_df.select("member_id"))


def test_invalid_row_is_quarantined_once_with_original_values(spark, lake):
    extract_df = table(
        spark,
        "loan_extract",
        {"id": "sound"},
        {"id": " 2", "annual_inc": None, "pub_rec": 0.5},
        {"id": "2"},
        {"id": " "},
    )
    validate(lake, extract_df)
    assert_same_rows(
        spark.read.parquet(lake.bad("invalid_extract_rows")).select(
            "id", "broken_rules"
        ),
        [
            (" 2", ["id_repeated", "income_missing", "counter_not_whole"]),
            ("2", ["id_repeated"]),
            (" ", ["id_missing"]),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_linked_profiles_match_union_find_components(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = run_reference_sql("tidy_extract", data_dir).to_pylist()
    parent = {row["member_id"]: row["member_id"] for row in rows}
    first_member_by_key = {}

    def find_root(member_id):
        while parent[member_id] != member_id:
            member_id = parent[member_id]
        return member_id

    for row in rows:
        for text_col, amount_col in (
            ("emp_title", "annual_inc"),
            ("home_ownership", "tot_hi_cred_lim"),
        ):
            if row["zip_code"] and row[text_col] and (row[amount_col] or 0) > 0:
                match_key = (
                    text_col,
                    row["zip_code"].lower(),
                    row[text_col].lower(),
                    row[amount_col],
                )
                matched_id = first_member_by_key.setdefault(match_key, row["member_id"])
                min_root, max_root = sorted(
                    [find_root(matched_id), find_root(row["member_id"])]
                )
                parent[max_root] = min_root
    sizes = Counter(map(find_root, parent))
    expected = [
        (member_id, find_root(member_id), sizes[find_root(member_id)])
        for member_id in parent
    ]
    assert_same_rows(queries.link_borrower_profiles(spark, data_dir), expected)


def test_strict_exclusion_reads_list_from_csv(spark, tmp_path):
    loans = [{"member_id": member_id} for member_id in ("a", "b", None)]
    exclusions = [
        {"list_name": "watch", "member_id": member_id} for member_id in ("a", None)
    ]
    data_dir = write_tables(tmp_path, raw_loans=loans, exclusion_lists=exclusions)
    assert queries.exclude_listed_members(spark, data_dir, null_aware=True).isEmpty()
    for excluded_ids, expected_ids in (
        ([], ["a", "b", None]),
        (["a"], ["b"]),
        (["a", None], []),
    ):
        exclusions_df = table(
            spark,
            "exclusion_lists",
            *({"member_id": member_id} for member_id in excluded_ids),
        )
        write_csv(exclusions_df.select("member_id"), f"{tmp_path}/watch")
        result_df = queries.exclude_members_strictly(
            spark, data_dir, f"{tmp_path}/watch"
        )
        assert_same_rows(
            result_df.select("list_name", "member_id"),
            [("watch", m) for m in expected_ids],
        )


def test_profiles_are_linked_transitively_without_shuffling_keys(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    chained_profiles = [
        {
            "zip_code": str(n // 8),
            "annual_inc": 1 + n // 2,
            "tot_hi_cred_lim": 1 + (n + 1) // 2,
        }
        | {"emp_length": str(n)}
        for n in range(2000)
    ]
    data_dir = write_tables(tmp_path, loan_extract=chained_profiles)
    linked_rows = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: linked_rows.extend(
            collect_rows(queries.link_borrower_profiles(spark, data_dir))
        ),
    )
    groups = {}
    for member_id, group_id, _ in linked_rows:
        groups.setdefault(group_id, set()).add(member_id)
    assert [size for *_, size in linked_rows] == [8] * len(chained_profiles)
    assert all(
        len(members) == 8 and min(members) == group_id
        for group_id, members in groups.items()
    )
    assert shuffle_bytes < 1000 * len(chained_profiles)
