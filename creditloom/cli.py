"""Command-line interface. Each command is a single step that a scheduler can run."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from creditloom import jobs
from creditloom.intake.deliveries import read_lines
from creditloom.intake.merge import StoredExtract
from creditloom.intake.split import read_extract_csv
from creditloom.plans.runs import ScoringRun
from creditloom.plans.scored_extract import ScoredExtract
from creditloom.publishing import consolidated, issue_years, reopening, tables
from creditloom.schemas import LOAN_EXTRACT
from creditloom.scoring.scorecard import Scorecard
from creditloom.servicing.archive import FEEDS, FeedArchive
from creditloom.servicing.credit import CreditTable
from creditloom.servicing.repayments import RepaymentTable
from creditloom.session import build_session
from creditloom.sources.catalog import run_query
from creditloom.sources.lake import Lake
from creditloom.sources.tables import create_entity_loader, read_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.command(args)


def _list_jobs(_: Namespace) -> None:
    """List the available jobs with their descriptions and options."""
    lines = []
    for package in jobs.JOB_PACKAGES:
        lines.append(package)
        for name, job in jobs.get_package_jobs(package).items():
            options = "".join(f" [{option}]" for option in jobs.get_option_types(job))
            lines.append(f"  {name:<34}{jobs.get_job_description(job)}{options}")
    print("\n".join(lines))


def _run_job(args: Namespace) -> None:
    """Run a named job on a directory of input tables."""
    job = jobs.get_all_jobs()[args.name]
    try:
        options = jobs.parse_options(job, dict(args.set))
    except ValueError as error:
        raise SystemExit(str(error)) from None
    if args.root:
        if not jobs.accepts_lake(job):
            raise SystemExit(f"{args.name} stores nothing under --root; use --output")
        options["lake"] = _lake(args)
    _write_or_show(job(_create_session(args), args.data, **options), args)


def _run_stages(args: Namespace) -> None:
    """Run the scoring pipeline on an extract or the four raw tables and write the scores."""
    lake = _lake(args)
    scorecard = Scorecard.from_session(lake.spark)

    def read_extract() -> DataFrame:
        if args.extract.rstrip("/").endswith(".parquet"):
            return lake.spark.read.schema(LOAN_EXTRACT).parquet(args.extract)
        return read_extract_csv(lake.spark, args.extract, multiline=args.multiline)

    if args.extract:
        run = ScoringRun.from_extract(
            lake, read_extract, scorecard, single_file=args.single_file
        )
    else:
        run = ScoringRun.from_entities(
            lake, create_entity_loader(lake.spark, args.data), scorecard
        )
    if args.stages:
        run = run.only(args.stages)
    reused_stages = []
    if args.resume:
        reused_stages = run.resume()
    else:
        run.start(args.load_time)
    run.report(reused_stages).show(truncate=False)


def _merge_deliveries(args: Namespace) -> None:
    """Merge delivered CSV files into the lake's stored extract."""
    lake = _lake(args)
    stored_extract = StoredExtract(lake)
    stored_extract.merge(read_lines(lake.spark, args.files))
    if args.compact:
        stored_extract.compact()


def _ingest_deliveries(args: Namespace) -> None:
    """Merge the delivered CSV files that pass reconciliation and rescore the affected members."""
    lake = _lake(args)
    ScoredExtract(lake, Scorecard.from_session(lake.spark)).take(
        read_lines(lake.spark, args.files)
    )


def _apply_feed(args: Namespace) -> None:
    """Apply one batch of a feed to the lake's stored repayments or credit records."""
    lake = _lake(args)
    table = (
        RepaymentTable(lake) if args.feed == "repayment_updates" else CreditTable(lake)
    )
    table.apply(read_table(lake.spark, args.data, args.feed))
    if args.compact:
        table.compact()


def _compact_archive(args: Namespace) -> None:
    """Compact a feed archive's daily segments for completed months and print superseded paths."""
    archive = FeedArchive(_lake(args), args.feed)
    archive.compact(args.daily_from)
    for segment in archive.superseded():
        print(segment.folder)


def _refresh_snapshot(args: Namespace) -> None:
    """Refresh the consolidated loan snapshot for a given date from the lake's cleaned data."""
    lake = _lake(args)
    tables.publish_stored(lake)
    repayments = read_table(lake.spark, args.data, "raw_repayments")
    updates = read_table(lake.spark, args.data, "repayment_updates")
    consolidated.refresh_snapshot(lake, repayments, updates, args.day)


def _rebuild_year(args: Namespace) -> None:
    """Rebuild one issue year of the lake's cleaned loans."""
    lake = _lake(args)
    raw_loans = read_table(lake.spark, args.data, "raw_loans")
    issue_years.rebuild_year(lake, raw_loans, args.year, args.load_no)


def _run_sql_query(args: Namespace) -> None:
    """Run a SQL query against the lake's published tables."""
    lake = _lake(args)
    reopening.register_stored_tables(lake)
    _write_or_show(run_query(lake.spark, args.question, dict(args.view)), args)


def _create_session(args: Namespace) -> SparkSession:
    return build_session(dict(args.conf))


def _lake(args: Namespace) -> Lake:
    return Lake(_create_session(args), args.root, args.database)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="creditloom", description="Consumer-loan analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("jobs", help=_list_jobs.__doc__).set_defaults(
        command=_list_jobs
    )
    key_value_opts = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "NAME=VALUE",
    }
    data_help = "folder of input tables"

    def add_command(
        name: str, handler: Callable[[Namespace], None], needs_root: bool = True
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--root", required=needs_root, help="output root on shared storage"
        )
        subparser.add_argument(
            "--database", default=Lake.database, help="database to publish in"
        )
        subparser.add_argument("--conf", help="a Spark setting", **key_value_opts)
        return subparser

    job = add_command("job", _run_job, needs_root=False)
    job.add_argument(
        "name", choices=jobs.get_all_jobs(), metavar="NAME", help="see the jobs command"
    )
    job.add_argument("--data", required=True, help=data_help)
    job.add_argument(
        "--set", help="an option of the job, like year=2022", **key_value_opts
    )

    run = add_command("run", _run_stages)
    source_group = run.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--extract", help="the wide extract: CSV with a header, or *.parquet"
    )
    source_group.add_argument("--data", help=data_help)
    start_group = run.add_mutually_exclusive_group()
    start_group.add_argument(
        "--load-time", type=datetime.fromisoformat, help="by default, now"
    )
    start_group.add_argument(
        "--resume", action="store_true", help="finish the last run"
    )
    run.add_argument("--stages", nargs="+", help="run only these stages")
    run.add_argument(
        "--multiline",
        action=BooleanOptionalAction,
        default=True,
        help="CSV fields may hold line breaks; without them, large files can be split",
    )
    run.add_argument(
        "--single-file", action="store_true", help="write one CSV file per entity"
    )

    merge = add_command("merge-deliveries", _merge_deliveries)
    for command in (merge, add_command("take-deliveries", _ingest_deliveries)):
        command.add_argument("files", help="a CSV file, a folder or a pattern")

    feed = add_command("apply-feed", _apply_feed)
    feed.add_argument("feed", choices=FEEDS)
    feed.add_argument(
        "--data", required=True, help="folder with the batch as FEED.parquet"
    )

    archive = add_command("compact-archive", _compact_archive)
    archive.add_argument("feed", choices=FEEDS)
    archive.add_argument(
        "daily_from", type=date.fromisoformat, help="its month stays daily"
    )

    snapshot = add_command("refresh-snapshot", _refresh_snapshot)
    snapshot.add_argument("day", type=date.fromisoformat)
    snapshot.add_argument("--data", required=True, help=data_help)

    rebuild = add_command("rebuild-year", _rebuild_year)
    rebuild.add_argument("year", type=int)
    rebuild.add_argument("--data", required=True, help=data_help)
    rebuild.add_argument(
        "--load-no", type=int, required=True, help="marks the rebuilt rows"
    )

    sql = add_command("sql", _run_sql_query)
    sql.add_argument("question")
    sql.add_argument("--view", help="name the result of a query", **key_value_opts)

    for command in (merge, feed):
        command.add_argument(
            "--compact", action="store_true", help="then write the table whole"
        )
    for command in (job, sql):
        command.add_argument("--output", help="a new folder for the result, as Parquet")
        command.add_argument(
            "--show", type=int, default=20, help="else print this many rows"
        )
    return parser
