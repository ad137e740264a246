"""End-to-end tests for pipeline failures, resumes, reruns and the CLI."""

from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from creditloom import cli, jobs
from creditloom.cleaning.datasets import read_cleaned
from creditloom.intake.merge import StoredExtract
from creditloom.plans.runs import GZIP_SETTING, ScoringRun
from creditloom.publishing import consolidated, issue_years
from creditloom.schemas import LOAN_EXTRACT
from creditloom.scoring.book import read_scores
from creditloom.scoring.scorecard import SETTING_PREFIX
from creditloom.servicing.repayments import RepaymentTable
from creditloom.sources.catalog import read_published
from creditloom.sources.files import write_csv
from creditloom.sources.markers import IncompleteInputError
from creditloom.sources.tables import create_entity_loader, read_table
from tests.building import (
    make_entity_loader,
    inject_write_failure,
    get_file_mtimes,
    table,
)
from tests.comparing import assert_matches_reference, run_reference_sql, collect_rows

LOAD_TIME = datetime(2024, 2, 3, 4, 5, 6, 7, tzinfo=timezone.utc)


def get_ingest_times(lake):
    cleaned_dfs = (
        read_cleaned(lake, name) for name in ("customers", "loans", "repayments")
    )
    return {
        timestamp
        for df in cleaned_dfs
        for (timestamp,) in collect_rows(df.select("ingest_date"))
    }


@pytest.fixture
def command(lake, monkeypatch):
    """Return a function that runs a CLI command against the test's lake and Spark session."""
    monkeypatch.setattr(cli, "build_session", lambda settings: lake.spark)
    return lambda *args: cli.main(
        [*args, "--root", lake.root, "--database", lake.database]
    )


def test_resume_after_failure_ignores_stale_output_from_earlier_run(
    spark, lake, small_dir
):
    load_entity = create_entity_loader(spark, small_dir)

    def load_with_failure(entity):
        df = load_entity(entity)
        return (
            df.filter(F.raise_error("lost").isNull()) if entity == "repayments" else df
        )

    ScoringRun.from_entities(lake, make_entity_loader(spark, {})).start()
    with pytest.raises(SparkRuntimeException):
        ScoringRun.from_entities(lake, load_with_failure).start(LOAD_TIME)
    mtimes_before = get_file_mtimes(lake.cleaned("loans"))

    run = ScoringRun.from_entities(lake, load_entity)
    assert run.resume() == ["clean_customers", "clean_loans", "clean_defaulters"]
    assert_matches_reference(read_scores(lake), "loan_scores", small_dir)
    assert get_file_mtimes(lake.cleaned("loans")) == mtimes_before
    assert get_ingest_times(lake) == {LOAD_TIME}
    assert run.resume() == [stage.name for stage in run.stages]

    with pytest.raises(SparkRuntimeException):
        write_csv(load_with_failure("repayments"), lake.bad("bad_members"))
    assert run.resume() == [stage.name for stage in run.stages[:4]]


def test_unknown_stage_raises_error(spark, lake):
    with pytest.raises(ValueError, match="clean_everything"):
        ScoringRun.from_entities(lake, make_entity_loader(spark)).only(
            ["clean_everything"]
        )


def test_cli_scores_csv_extract_and_runs_sql(
    spark, lake, small_dir, tmp_path, command, configure, capsys
):
    extract_args = ["--extract", str(tmp_path / "extract")]
    write_csv(read_table(spark, small_dir, "loan_extract"), extract_args[1])
    command("run", *extract_args, "--load-time", LOAD_TIME.isoformat())
    assert_matches_reference(read_scores(lake), "extract_to_scores", small_dir)
    assert get_ingest_times(lake) == {LOAD_TIME}

    mtimes_before = get_file_mtimes(lake.path("cleaned"))
    configure({f"{SETTING_PREFIX}cutoff_a": "0"})
    command("run", *extract_args, "--stages", "loan_scores")
    assert set(collect_rows(read_scores(lake).select("loan_final_grade").dropna())) == {
        ("A",)
    }
    assert get_file_mtimes(lake.path("cleaned")) == mtimes_before

    view_definition = f"kept=SELECT * FROM {lake.database}.customers_new"
    command(
        "sql", "SELECT DISTINCT address_country FROM kept", "--view", view_definition
    )
    assert "USA" in capsys.readouterr().out


def test_cli_maintenance_commands_update_lake(
    spark, lake, small_dir, tmp_path, command
):
    data_args = ["--data", small_dir]
    command(
        "job",
        "publish_cleaned_tables",
        *data_args,
        "--output",
        str(tmp_path / "report"),
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 5

    command("refresh-snapshot", "2020-01-01", *data_args)
    snapshot_df = read_published(lake, consolidated.SNAPSHOT)
    assert_matches_reference(
        snapshot_df.drop("as_of"), "consolidated_loan_view", small_dir
    )

    command("rebuild-year", "2023", *data_args, "--load-no", "7")
    assert set(
        collect_rows(issue_years.read_years(lake).select("issue_year", "load_no"))
    ) == {(2023, 7)}

    command("apply-feed", "repayment_updates", *data_args)
    command("apply-feed", "repayment_updates", *data_args, "--compact")
    expected_loans = run_reference_sql("stream_latest_loan_state", small_dir)
    assert RepaymentTable(lake).read().count() == len(expected_loans)

    (tmp_path / "late.csv").write_text("header\n7" + "," * (len(LOAN_EXTRACT) - 1))
    command("merge-deliveries", str(tmp_path / "late.csv"))
    merged_df = StoredExtract(lake).read().select("id", "source_file")
    assert collect_rows(merged_df) == [("7", f"late.csv (file:{tmp_path}/late.csv)")]


def test_cli_lists_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    assert (
        "loan_scores                       Clean and publish" in capsys.readouterr().out
    )


def test_job_options_are_parsed_to_declared_types():
    def parse_job_options(job_name, **raw_options):
        return jobs.parse_options(jobs.get_all_jobs()[job_name], raw_options)

    assert parse_job_options("split_loan_extract", single_file="false") == {
        "single_file": False
    }
    assert parse_job_options("clean_loans", load_time=LOAD_TIME.isoformat()) == {
        "load_time": LOAD_TIME
    }
    assert parse_job_options("stream_extract_scores", every="1 minute") == {
        "every": "1 minute"
    }
    assert parse_job_options("refresh_loan_snapshot", days="2024-01-01,2024-01-02") == {
        "days": [date(2024, 1, 1), date(2024, 1, 2)]
    }
    with pytest.raises(ValueError, match="true or false"):
        parse_job_options("split_loan_extract", single_file="no")


def test_cli_forwards_job_options_and_rejects_unknown_options(lake, small_dir, command):
    reload_args = ["job", "reload_issue_year", "--data", small_dir, "--set"]
    with pytest.raises(SystemExit, match="its options are: year"):
        command(*reload_args, "yaer=2019")
    command(*reload_args, "year=2019")
    rebuilt_df = issue_years.read_years(lake).filter("load_no = 2")
    assert set(collect_rows(rebuilt_df.select("issue_year"))) == {(2019,)}


def test_readme_lists_every_job_with_description():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    for name, job in jobs.get_all_jobs().items():
        assert f"| `{name}` | {jobs.get_job_description(job)} |" in readme


def test_single_stage_run_rejects_incomplete_input_and_preserves_scores(
    spark, lake, small_dir
):
    load_entity = create_entity_loader(spark, small_dir)
    run = ScoringRun.from_entities(lake, load_entity)
    with pytest.raises(IncompleteInputError, match="customers"):
        run.only(["bad_members"]).start()
    run.start()
    failing_run = ScoringRun.from_entities(
        lake, lambda entity: inject_write_failure(load_entity(entity))
    )
    with pytest.raises(SparkRuntimeException):
        failing_run.only(["clean_repayments"]).start()
    with pytest.raises(IncompleteInputError, match="repayments"):
        run.only(["loan_scores"]).start()
    assert_matches_reference(read_scores(lake), "loan_scores", small_dir)


def test_run_from_extract_gzips_csv_unless_disabled(spark, lake, configure):
    def run_and_get_extensions():
        run = ScoringRun.from_extract(
            lake, lambda: table(spark, "loan_extract", {"title": "a\nb"})
        )
        run.only(["split_loan_extract", "clean_loans"]).start()
        assert collect_rows(read_cleaned(lake, "loans").select("loan_title")) == [
            ("a\nb",)
        ]
        return {
            file.suffix
            for file in get_file_mtimes(lake.root)
            if file.match("part-*.csv*")
        }

    assert run_and_get_extensions() == {".gz"}
    configure({GZIP_SETTING: "false"})
    assert run_and_get_extensions() == {".csv"}
