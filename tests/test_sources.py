"""Tests for file I/O, the catalog, scratch storage and incremental tables."""

from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from creditloom.schemas import COUNTER, INT, MONEY, TEXT, schema_of
from creditloom.sources import catalog, files, incremental, scratch
from creditloom.sources.incremental import UpsertTable
from creditloom.sources.lake import Lake
from creditloom.sources.tables import read_table
from tests.building import inject_write_failure, to_local_path
from tests.comparing import assert_same_rows

KEY_VALUE_SCHEMA = schema_of(key=TEXT, value=INT)


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, header):
    texts = [
        'a "b", c',
        "end\\",
        " x ",
        "#1",
        "Zoë",
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        None,
    ]
    df = spark.createDataFrame(
        [(text, i) for i, text in enumerate(texts)], KEY_VALUE_SCHEMA
    )
    files.write_csv(df, str(tmp_path), header=header)
    assert_same_rows(
        files.read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA, header=header), df
    )


def test_write_csv_single_file_overwrites_existing_output(spark, tmp_path):
    files.write_csv(spark.range(50), str(tmp_path))
    files.write_csv(spark.range(3), str(tmp_path), single_file=True)
    (file,) = tmp_path.glob("*.csv")
    header, *lines = file.read_text().splitlines()
    assert (header, sorted(lines)) == ("id", ["0", "1", "2"])


def test_read_csv_maps_columns_by_position_and_nulls_malformed_fields(spark, tmp_path):
    # Synthetic data with malformed records.
    (tmp_path / "a.csv").write_bytes(b"x,y,z\r\na,1.5,2\r\nb,n/a,3\r\nc\r\nd,4,5,6\r\n")
    df = files.read_csv(
        spark, str(tmp_path), schema_of(name=TEXT, amount=MONEY, count=COUNTER)
    )
    assert_same_rows(
        df, [("a", 1.5, 2.0), ("b", None, 3.0), ("c", None, None), ("d", 4, 5.0)]
    )


def test_read_csv_infers_schema_when_omitted(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,share,text\n1,0.5,"a ""b"", c"\n')
    df = files.read_csv(spark, str(tmp_path))
    assert df.dtypes == [("n", "int"), ("share", "double"), ("text", "string")]
    assert_same_rows(df, [(1, 0.5, 'a "b", c')])


def test_read_csv_by_name_ignores_extra_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("value,unused,key\n1,x,a\nn/a,y,b\n")
    assert_same_rows(
        files.read_csv_by_name(spark, str(tmp_path), KEY_VALUE_SCHEMA),
        [("a", 1), ("b", None)],
    )


@pytest.mark.parametrize("name", ["loan_extract", "raw_customers", "repayment_updates"])
def test_input_table_round_trips_through_csv(spark, sample_dir, tmp_path, name):
    df = read_table(spark, sample_dir, name)
    files.write_csv(df, str(tmp_path / f"{name}.csv"))
    assert_same_rows(read_table(spark, str(tmp_path), name), df)


def test_csv_extract_allows_extra_and_reordered_columns(spark, small_dir, tmp_path):
    extract_df = read_table(spark, small_dir, "loan_extract")
    reordered_df = extract_df.select(
        F.lit("x").alias("unused"), *reversed(extract_df.columns)
    )
    files.write_csv(reordered_df, str(tmp_path / "loan_extract.csv"))
    assert_same_rows(read_table(spark, str(tmp_path), "loan_extract"), extract_df)


def test_replace_table_preserves_existing_rows_on_write_failure(spark, lake):
    for num_rows in (1, 2, 3):
        catalog.replace_table(lake, "numbers", spark.range(num_rows))
    with pytest.raises(SparkRuntimeException):
        catalog.replace_table(lake, "numbers", inject_write_failure(spark.range(9)))
    assert catalog.read_published(lake, "numbers").count() == 3
    assert catalog.replace_table(lake, "numbers", spark.range(4).toDF("n")).columns == [
        "n"
    ]


def test_publish_table_uses_bucket_spec_of_underlying_data(spark, lake):
    table_path = lake.processed("numbers")
    df = spark.range(100)

    def publish_and_query():
        catalog.publish_table(lake, "numbers", table_path, df.schema)
        return catalog.read_published(lake, "numbers").filter("id IN (7, 42)")

    for num_buckets in (3, 16):
        catalog.write_bucketed(
            lake, df, table_path, catalog.BucketSpec("id", num_buckets)
        )
        assert_same_rows(publish_and_query(), [(7,), (42,)])
        assert catalog.describe_table(lake, "numbers")["num_buckets"] == num_buckets
    files.write_parquet(df, table_path)
    assert_same_rows(publish_and_query(), [(7,), (42,)])
    tables = spark.catalog.listTables(lake.database)
    assert [table.name for table in tables if not table.isTemporary] == ["numbers"]


def test_replace_table_rejects_managed_table(spark, lake):
    catalog.replace_table(lake, "ours", spark.range(1))
    spark.range(5).write.saveAsTable(catalog.qualify_table_name(lake, "theirs"))
    with pytest.raises(ValueError, match="not an external table"):
        catalog.replace_table(lake, "theirs", spark.range(1))
    assert catalog.read_published(lake, "theirs").count() == 5


def test_run_query_resolves_tables_and_views_and_allows_rebinding(spark, lake):
    catalog.replace_table(lake, "numbers", spark.range(10))
    query = "SELECT count(*) FROM chosen"
    view_sql = f"SELECT * FROM {lake.database}.numbers WHERE id < 3"
    assert catalog.run_query(spark, query, {"chosen": view_sql}).first()[0] == 3
    assert catalog.run_query(spark, query, {"chosen": spark.range(7)}).first()[0] == 7


def test_scratch_storage_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = to_local_path(spark.conf.get("spark.checkpoint.dir"))
    assert to_local_path(Lake.scratch(spark).root).parent == checkpoint_dir
    existing_files = set(checkpoint_dir.rglob("part-*"))
    assert scratch.checkpoint(spark.range(3)).count() == 3
    assert set(checkpoint_dir.rglob("part-*")) - existing_files


def test_get_checkpoint_dir_raises_on_cluster_when_unset():
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(Mock(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("compact_after", [2, 16])
def test_upsert_table_updates_inserts_and_deletes_by_key(
    spark, tmp_path, compact_after
):
    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=compact_after
    )
    assert table.read().isEmpty()
    batches = [
        [("a", 1), ("a", 2), ("b", 3), (None, 4), ("gone", None)],
        [("a", 5), ("c", 6), ("c", 7)],
        [("b", None), ("c", None)],
        [("b", 8), (None, 9)],
    ]
    for rows in batches:
        previous_df = table.read()
        table.upsert(
            spark.createDataFrame(rows, KEY_VALUE_SCHEMA), is_removal=F.isnull("value")
        )
    assert_same_rows(previous_df, [("a", 5), (None, 4)])
    assert_same_rows(table.read(), [("a", 5), ("b", 8), (None, 4), (None, 9)])
    assert table.next_number() == len(batches)


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.overwrite(spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA))
    updates_df = spark.createDataFrame([("a", 2)], KEY_VALUE_SCHEMA)
    with pytest.raises(SparkRuntimeException):
        table.upsert(inject_write_failure(updates_df))
    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(updates_df)
    assert_same_rows(table.read(), [("a", 2)])


def test_compacting_log_reads_history_across_compaction_levels(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "MERGE_EVERY", 2)
    log = incremental.CompactingLog(spark, str(tmp_path), spark.range(0).schema)
    for batch_no in range(11):
        log.write(spark.range(batch_no, batch_no + 1, numPartitions=1), batch_no)
    history_df = log.numbered_before(11)
    assert_same_rows(history_df, [(batch_no, batch_no) for batch_no in range(11)])
    assert {file.split("/")[-2] for file in history_df.inputFiles()} == {
        "0-7",
        "8-9",
        "batch_no=10",
    }


def test_working_tables_deletes_only_its_own_files_on_exit(spark):
    with scratch.working_tables(spark) as stage:
        temp_df = stage(spark.range(5))
        retained_df = scratch.stage_as_parquet(temp_df)
    assert not any(to_local_path(file).exists() for file in temp_df.inputFiles())
    assert retained_df.count() == 5


@pytest.mark.usefixtures("as_if_large")
def test_detects_hot_key_introduced_by_upsert(spark, lake):
    table = UpsertTable(spark, lake.raw("numbers"), spark.range(0).schema, ["id"])
    table.overwrite(spark.range(500))
    assert not table.hot_keys()
    table.upsert(spark.range(500).selectExpr("7L AS id"))
    assert len(table.hot_keys()) == 1
