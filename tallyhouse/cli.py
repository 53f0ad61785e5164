"""Command-line interface. See ``python -m tallyhouse --help``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import DateRange
from tallyhouse.jobs import JOBS
from tallyhouse.plans.accounts.transfer import extract_table, transfer_account_summary
from tallyhouse.plans.company import nightly_run
from tallyhouse.plans.credits.reports import publish_top_occupations
from tallyhouse.session import build_session
from tallyhouse.sources.database import Database
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.feeds import FEEDS, start_feed

_DATE_PARAMETERS = ("run_date", "closing_date", "idle_since")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and either preview its result or write it to Parquet."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    if options.command == "unused":
        for folder in Store(spark, options.output).unused_folders():
            print(folder.uri)
    elif options.command == "follow":
        _run_streaming_job(spark, options)
    elif options.command == "compact":
        _open_table(spark, options).compact()
    elif options.result:
        options.action(spark, options).write.parquet(options.result)
    else:
        options.action(spark, options).show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse",
        description="Build and maintain summary tables.",
        epilog="@FILE reads further arguments from a file, one per line: use it for URLs with "
        "passwords.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs that 'run' knows")
    unused = subparsers.add_parser(
        "unused", help="list the folders that no stored table reads"
    )
    unused.add_argument(
        "--output", required=True, help="the folder of the stored tables"
    )

    compact = subparsers.add_parser(
        "compact", help="merge the small files of an idle stored table"
    )
    compact.add_argument("table")
    compact.add_argument(
        "--output", required=True, help="the folder of the stored tables"
    )

    stream = subparsers.add_parser(
        "follow", help="run a streaming job on an input's new files"
    )
    stream.add_argument("job", choices=FEEDS, metavar="JOB")
    stream.add_argument("--input", required=True, help="the folder of the input tables")
    stream.add_argument(
        "--output", required=True, help="the folder of the stored tables"
    )
    stream.add_argument(
        "--every", help="keep running, at an interval such as '5 minutes'"
    )
    stream.add_argument(
        "--files-per-batch", type=_parse_positive_int, help="cut a backlog into batches"
    )

    def add_command(name: str, action, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--result", help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(action=action)
        return subparser

    def add_run_options(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--input", required=True, help="the inputs' folder or JDBC URL"
        )
        subparser.add_argument(
            "--database", help="JDBC URL of a database to keep the tables in"
        )
        subparser.add_argument(
            "--previous-date",
            type=date.fromisoformat,
            help="the last run's date, if not yesterday",
        )

    nightly = add_command(
        "nightly", _run_nightly, "run all daily summary jobs for one date"
    )
    nightly.add_argument("--date", required=True, type=date.fromisoformat)
    add_run_options(nightly)
    nightly.add_argument(
        "--output", required=True, help="the folder of the stored tables"
    )
    nightly.add_argument(
        "--rerun-refused", action="store_true", help="after mending the input"
    )

    run = add_command("run", _run_job, "run one job over a folder of input tables")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    add_run_options(run)
    run.add_argument(
        "--output", help="the folder of the stored tables, if the job keeps any"
    )
    run.add_argument(
        "--dates",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="the dates to run, refresh, catch up or report on, if the job takes a range",
    )
    run.add_argument(
        "--date", type=date.fromisoformat, help="the date, if the job takes one"
    )
    run.add_argument(
        "--size", type=_parse_positive_int, help="the length of a top list"
    )
    run.add_argument(
        "--load-id", help="a name under which a load is stored at most once"
    )

    show = add_command("show", _read_table, "read a stored table")
    show.add_argument("table")
    show.add_argument("--output", required=True, help="the folder of the stored tables")

    top = add_command(
        "top-occupations",
        _run_top_occupations,
        "report a CSV file's top ten occupations",
    )
    top.add_argument("--source", required=True, help="a CSV file, or a folder of them")
    top.add_argument("--destination", required=True)
    top.add_argument(
        "--prefix", required=True, help="the report's folder within the destination"
    )

    transfer = add_command(
        "transfer-accounts", _run_transfer, "total a ledger into another database"
    )
    transfer.add_argument(
        "--source", required=True, help="JDBC URL of the ledger's database"
    )
    transfer.add_argument(
        "--target", required=True, help="JDBC URL of the summary's database"
    )
    transfer.add_argument("--table", required=True, help="the ledger table")

    extract = add_command(
        "extract", _run_extract, "copy a database table into Parquet files"
    )
    extract.add_argument("--source", required=True, help="JDBC URL")
    extract.add_argument("--table", required=True)
    extract.add_argument(
        "--split-by", required=True, help="an integer column to share readers by"
    )
    extract.add_argument("--output", required=True, help="a new folder for the copy")
    return parser


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a whole number from 1")
    return int(text)


def _run_nightly(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return nightly_run(
        spark,
        _resolve_input_source(spark, options.input),
        options.output,
        options.date,
        rerun_refused=options.rerun_refused,
        previous_run_date=options.previous_date,
        database=options.database and Database(spark, options.database),
    )


def _resolve_input_source(spark: SparkSession, location: str) -> str | Database:
    return Database(spark, location) if location.startswith("jdbc:") else location


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = JOBS[options.job]
    job_params = inspect.signature(job).parameters.keys()
    try:
        dates = options.dates and DateRange(*options.dates)
    except ValueError as error:
        raise SystemExit(f"--dates: {error}") from None
    job_kwargs = {}
    for flag, value, flag_params in (
        ("--output", options.output, {"output_dir": options.output}),
        (
            "--dates",
            dates,
            {"runs": dates, "period": dates, "days": dates, "requests": (dates,)},
        ),
        ("--date", options.date, dict.fromkeys(_DATE_PARAMETERS, options.date)),
        (
            "--previous-date",
            options.previous_date,
            {"previous_run_date": options.previous_date},
        ),
        (
            "--database",
            options.database,
            {"database": Database(spark, options.database)},
        ),
        ("--size", options.size, {"size": options.size}),
        ("--load-id", options.load_id, {"load_id": options.load_id}),
    ):
        if value is not None:
            if job_params.isdisjoint(flag_params):
                raise SystemExit(f"{options.job} does not take {flag}")
            job_kwargs |= {
                name: flag_params[name] for name in job_params & flag_params.keys()
            }
    return job(spark, _resolve_input_source(spark, options.input), **job_kwargs)


def _run_streaming_job(spark: SparkSession, options: argparse.Namespace) -> None:
    query = start_feed(
        spark,
        options.job,
        options.input,
        options.output,
        options.every,
        options.files_per_batch,
    )
    query.awaitTermination()


def _read_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return _open_table(spark, options).read()


def _open_table(spark: SparkSession, options: argparse.Namespace) -> Table:
    store = Store(spark, options.output)
    if options.table not in (names := store.table_names()):
        raise SystemExit(
            f"no table {options.table}; found: {', '.join(names) or 'none'}"
        )
    return store.open(options.table)


def _run_top_occupations(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return publish_top_occupations(
        spark, options.source, options.destination, options.prefix
    )


def _run_transfer(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    source = Database(spark, options.source)
    target = Database(spark, options.target)
    return transfer_account_summary(source, target, options.table)


def _run_extract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    source = Database(spark, options.source)
    return extract_table(source, options.table, options.split_by, options.output)
