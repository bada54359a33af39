"""Audit daily price bars, train next-close models and answer forecast requests."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from barcast.jobs.audit import run_audit
from barcast.jobs.forecasting import answer_requests, write_responses
from barcast.jobs.ingest import load_files, quarantine_table, seed_merged_bars
from barcast.jobs.monitoring import monitor_store
from barcast.jobs.nightly import refresh_market
from barcast.jobs.training import (
    TRAINING_END,
    TRAINING_START,
    train_downloads,
    train_listed,
    train_runs,
)
from barcast.operators.forecasting import FORECAST_COLUMNS
from barcast.operators.requests import year_before
from barcast.plans.catalog import QUERIES
from barcast.schemas import FORECAST_REQUESTS_SCHEMA
from barcast.session import build_session, working_tables
from barcast.sources.bar_files import read_downloads
from barcast.sources.exports import current_folders
from barcast.sources.stored_table import overwrite_table
from barcast.sources.tables import read_table


def _show_counts(rows: DataFrame, column: str) -> None:
    rows.groupBy(column).count().orderBy(column).show(truncate=False)


def _load_downloads(spark: SparkSession, options: Namespace) -> DataFrame:
    return (
        read_downloads(spark, options.data)
        if options.loose_files
        else read_table(spark, options.data, "bar_files")
    )


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Load CSV downloads, and quarantine what doesn't parse. OUTPUT can then be the DATA of other commands."""
    print(
        f"Loaded {load_files(_load_downloads(spark, options), options.output).count()} bars. In quarantine:"
    )
    _show_counts(quarantine_table(spark, options.output).read(), "reason")


def onboard(spark: SparkSession, options: Namespace) -> None:
    """Load CSV downloads, and train every ticker that they name on its whole history, into OUTPUT/models."""
    _show_counts(
        train_downloads(_load_downloads(spark, options), options.output), "status"
    )


def audit(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate and check the bars, and write each ticker's evidence and verdict."""
    _show_counts(
        run_audit(
            read_table(spark, options.data, "daily_bars"), options.output
        ).verdicts,
        "passed",
    )


def train(spark: SparkSession, options: Namespace) -> None:
    """Audit, export, train and evaluate every listed ticker, and store its models in OUTPUT/models."""
    if options.tickers:
        universe = spark.createDataFrame(
            [(ticker,) for ticker in options.tickers], "ticker string"
        )
    else:
        universe = read_table(spark, options.data, "ticker_universe")
    bars = read_table(spark, options.data, "daily_bars")
    _show_counts(
        train_listed(bars, universe, options.output, options.start, options.end),
        "status",
    )


def retrain(spark: SparkSession, options: Namespace) -> None:
    """Train each training request's ticker on its own range, and upsert the bundles into a model store."""
    runs, bars = (
        read_table(spark, options.data, name)
        for name in ("training_requests", "daily_bars")
    )
    _show_counts(train_runs(runs, bars, options.store, options.output), "status")


def forecast(spark: SparkSession, options: Namespace) -> None:
    """Answer every forecast request, or just one for TICKER, from a model store, as tables and as JSON responses."""
    if options.ticker:
        now = datetime.now(UTC).replace(tzinfo=None)
        form = (
            0,
            options.ticker,
            options.start or str(year_before(now.date())),
            options.end or str(now.date()),
            now,
        )
        requests = spark.createDataFrame([form], FORECAST_REQUESTS_SCHEMA)
    else:
        requests = read_table(spark, options.data, "forecast_requests")
    tables = (
        read_table(spark, options.data, name)
        for name in ("ticker_universe", "daily_bars")
    )
    answers = answer_requests(
        requests, *tables, options.store, options.output, options.from_last_bar
    )
    write_responses(answers, options.output)
    if options.ticker:
        answers.select(
            "ticker", "status", "message", "best_model", *FORECAST_COLUMNS
        ).show(truncate=False, vertical=True)
    else:
        _show_counts(answers, "status")


def monitor(spark: SparkSession, options: Namespace) -> None:
    """Report what a model store holds, its errors since training, and the drift of its features."""
    tables = (
        read_table(spark, options.data, name)
        for name in ("daily_bars", "ticker_universe")
    )
    _show_counts(monitor_store(*tables, options.store, options.output), "best_model")


def nightly(spark: SparkSession, options: Namespace) -> None:
    """Merge new downloads into the history, retrain the tickers that need it, and forecast every next close."""
    bar_folder = options.bar_store or options.output
    seed_merged_bars(read_table(spark, options.data, "daily_bars"), bar_folder)
    landed = options.downloads
    new = (
        read_downloads(spark, landed)
        if landed
        else read_table(spark, options.data, "bar_files")
    )
    universe = read_table(spark, options.data, "ticker_universe")
    _show_counts(
        refresh_market(new, universe, bar_folder, options.store, options.output),
        "status",
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query and store its rows in OUTPUT/result. A stream resumes from the same OUTPUT."""
    function = QUERIES[options.name]
    taken = inspect.signature(function).parameters
    if options.store and "store" not in taken:
        raise SystemExit(f"{options.name} reads no model store.")
    given = {
        name: getattr(options, name) for name in ("output", "store") if name in taken
    }
    overwrite_table(
        f"{options.output}/result", function(spark, options.data, **given)
    ).show()


def files(spark: SparkSession, options: Namespace) -> None:
    """Print each ticker's current folder of an export, such as OUTPUT/features or OUTPUT/reports."""
    for ticker, folder in (
        current_folders(spark, options.export).orderBy("ticker").toLocalIterator()
    ):
        print(f"{ticker}\t{folder}")


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(prog="barcast", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Describe the named queries.")
    listing = commands.add_parser(
        "files", help=files.__doc__, description=files.__doc__
    )
    listing.add_argument("export", help="the folder of the export")
    listing.set_defaults(job=files)

    def command(
        job: Callable[[SparkSession, Namespace], None], store: str | None = None
    ) -> ArgumentParser:
        arguments = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        arguments.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        arguments.add_argument("--output", required=True, help="the folder to write to")
        if store:
            arguments.add_argument("--store", required=job is not query, help=store)
        arguments.set_defaults(job=job)
        return arguments

    for loading in (ingest, onboard):
        command(loading).add_argument(
            "--loose-files",
            action="store_true",
            help="DATA holds the CSV files themselves",
        )
    command(audit)
    training = command(train)
    training.add_argument(
        "--tickers", nargs="+", help="the tickers to train, instead of ticker_universe"
    )
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    training.add_argument(
        "--start", **day, default=TRAINING_START, help="the first day (%(default)s)"
    )
    training.add_argument(
        "--end",
        **day,
        default=TRAINING_END,
        help="the day after the last (%(default)s)",
    )
    command(retrain, "the model store to update")
    forecasting = command(
        forecast, "a model store, or a Parquet table of saved bundles"
    )
    forecasting.add_argument(
        "--from-last-bar",
        action="store_true",
        help="predict the close after each range",
    )
    forecasting.add_argument(
        "--ticker", help="answer one request, instead of forecast_requests"
    )
    forecasting.add_argument(
        "--start", metavar="YYYY-MM-DD", help="its first day (a year ago)"
    )
    forecasting.add_argument(
        "--end", metavar="YYYY-MM-DD", help="the day after its last (today)"
    )
    command(monitor, "the model store to report on")
    refreshing = command(nightly, "the model store to update")
    refreshing.add_argument(
        "--bar-store",
        help="the folder of the merged bars, which start from daily_bars (OUTPUT)",
    )
    refreshing.add_argument(
        "--downloads", help="a folder of CSV files, instead of bar_files"
    )
    naming = command(query, "a model store to use instead of saved_bundles")
    naming.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="a name from the list command"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = build_parser().parse_args(arguments)
    if options.command == "list":
        for name, function in QUERIES.items():
            print(f"{name:26}{inspect.getdoc(function).splitlines()[0]}")
    else:
        spark = build_session(f"barcast {options.command}")
        with working_tables(spark):
            options.job(spark, options)
