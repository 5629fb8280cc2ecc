"""Command-line interface. Run ``python -m skyledger``, or ``spark-submit`` with ``skyledger/__main__.py``."""

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skyledger import queries, schemas
from skyledger.functions.times import to_utc, utc_now
from skyledger.operators.cleaning import DEFAULT_RULES, CleaningRules
from skyledger.plans import backfill, bronze, layers, schedule
from skyledger.plans.csv_load import load_silver_csv
from skyledger.plans.folder_sync import FolderSync
from skyledger.plans.inbox import Inbox
from skyledger.plans.lake import EVERYTHING, Lake, Span
from skyledger.plans.medallion import STAGES, MedallionRun, Settings, new_run_id
from skyledger.session import build_session
from skyledger.sources import fetch, landing
from skyledger.sources.daily_csv import open_csv
from skyledger.sources.datasets import BYTES_PER_BATCH
from skyledger.sources.scratch import SavedCopy
from skyledger.sources.table import save_result
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.job import POLL_INTERVAL
from skyledger.streaming.loading import MedallionStream

logger = logging.getLogger(__name__)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in :mod:`skyledger.queries` that take ``(spark, data_dir)``, keyed by name."""
    modules = (
        import_module(info.name)
        for info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _rules(args: argparse.Namespace) -> CleaningRules:
    return CleaningRules(args.max_velocity, args.max_position_age, args.max_altitude)


def _settings(spark: SparkSession, args: argparse.Namespace) -> Settings:
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    dialect = {"text_type": args.jdbc_text_type, "epoch_sql": args.jdbc_epoch_sql}
    return Settings(
        rules=_rules(args),
        retention=timedelta(days=args.retention_days),
        catalog_name=args.catalog,
        warehouse=(
            Warehouse(spark, args.jdbc_url, properties, **dialect)
            if args.jdbc_url
            else None
        ),
        csv_folder=args.csv,
        views_follow_clock=not args.pin_views,
        strict=args.strict,
    )


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        save_result(result_df, args.output)
    else:
        result_df.show(args.show, truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake(spark, args.lake)
    if args.landing:
        snapshots = Inbox(lake, args.landing)
    else:
        snapshots = (
            spark.read.schema(schemas.BRONZE).parquet(args.snapshots)
            if args.snapshots
            else None
        )
    run_id = args.run_id or new_run_id(args.as_of)
    logger.info("run id: %s", run_id)
    run = MedallionRun(lake, run_id, args.as_of, snapshots, _settings(spark, args))
    if args.stage:
        run.run_stage(args.stage)
    else:
        run.run()


def _poll(spark: SparkSession, args: argparse.Namespace) -> None:
    feed_urls = dict(source.split("=", 1) for source in args.sources)
    with SavedCopy(
        fetch.poll(spark, feed_urls, args.as_of, schemes=("http", "https", "file"))
    ) as fetched_df:
        responses_df = fetched_df.filter("status = 'ok'").drop("status")
        rejections = schedule.run_polls(
            Lake(spark, args.lake), responses_df, args.as_of, _settings(spark, args)
        )
        if failed_feeds := dict(
            fetched_df.filter("status != 'ok'").select("feed", "status").collect()
        ):
            sys.exit(f"feeds that could not be fetched: {failed_feeds}")
        if rejections:
            sys.exit("; ".join(map(str, rejections)))


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    sync = FolderSync(
        Lake(spark, args.lake), args.folder, timedelta(days=args.retention_days)
    )
    run_number = sync.run(args.as_of)
    _output_result(
        sync.history().filter(f"{run_number} IN (landed_run, expired_run)"), args
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.landing:
        stream_df = landing.watch_landing(spark, args.landing, args.batch_bytes)
    else:
        reader = spark.readStream.schema(schemas.BRONZE).option(
            "maxBytesPerTrigger", args.batch_bytes
        )
        stream_df = reader.parquet(args.snapshots)
    job = MedallionStream(
        spark, args.lake, _settings(spark, args), landing=args.landing
    )
    job.start(stream_df, every=None if args.once else POLL_INTERVAL).awaitTermination()


def _gate_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    silver = open_csv(spark, args.folder)
    output_dir = f"{args.lake}/gated/{new_run_id(utc_now())}"
    logger.info("released and quarantined rows go to %s", output_dir)
    _output_result(
        layers.validate_silver_files(
            silver.silver_files(), silver.silver_rows(), output_dir, args.strict
        ).report,
        args,
    )


def _run_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    output_dir = f"{args.lake}/gated/{new_run_id(args.as_of)}"
    logger.info("quarantined rows and gold go to %s", output_dir)
    _output_result(
        load_silver_csv(
            args.folder,
            Lake(spark, args.lake).staging,
            output_dir,
            args.as_of,
            args.strict,
        ).report,
        args,
    )


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    Lake(spark, args.lake).staging.load_lines(
        open_csv(spark, args.folder).gold_lines(), args.as_of
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    _output_result(
        backfill.replay(
            Lake(spark, args.lake), _rules(args), Span(args.first_id, args.last_id)
        ),
        args,
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    catalog = Lake(spark, args.lake).staging.serve(args.as_of)
    for name in (
        catalog.window_metrics,
        catalog.country_daily_summary,
        catalog.rolling_24h_activity,
    ):
        catalog.read(name).createOrReplaceTempView(name.rpartition(".")[2])
    _output_result(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = available_queries()[args.name]
    options = {
        name: vars(args)[name]
        for name in ("as_of", "store")
        if name in inspect.signature(query).parameters
    }
    _output_result(query(spark, args.data_dir, **options), args)


def _list_queries() -> None:
    for name, query in available_queries().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _add_clock(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--as-of",
        type=lambda text: to_utc(datetime.fromisoformat(text)),
        default=utc_now(),
        help="default: now",
    )


def _add_limits(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--max-velocity", type=float, default=DEFAULT_RULES.max_velocity, help="in m/s"
    )
    command.add_argument(
        "--max-position-age",
        type=int,
        default=DEFAULT_RULES.max_position_age,
        help="in seconds",
    )
    command.add_argument("--max-altitude", type=float, help="in metres; default: none")


def _add_settings(command: argparse.ArgumentParser) -> None:
    _add_limits(command)
    command.add_argument("--retention-days", type=float, default=bronze.RETENTION.days)
    command.add_argument("--catalog", help="what the SQL namespaces are named after")
    command.add_argument(
        "--jdbc-url", help="a database whose table window_metrics is loaded too"
    )
    command.add_argument(
        "--jdbc-properties",
        type=Path,
        help="a JSON file of its settings, such as user and password",
    )
    command.add_argument(
        "--jdbc-text-type",
        default=Warehouse.text_type,
        help="its type for text of any length",
    )
    command.add_argument(
        "--jdbc-epoch-sql",
        default=Warehouse.epoch_sql,
        help="its SQL for the seconds since 1970",
    )
    command.add_argument(
        "--csv",
        help="a folder to which silver and gold are also exported, per feed and day",
    )
    command.add_argument(
        "--pin-views",
        action="store_true",
        help="keep the 24-hour view at the time of the run",
    )
    command.add_argument(
        "--strict",
        action="store_true",
        help="fail if any snapshot is rejected or held back",
    )


def _add_input_options(command: argparse.ArgumentParser, required: bool) -> None:
    source_group = command.add_mutually_exclusive_group(required=required)
    source_group.add_argument("--snapshots", help="Parquet files of bronze rows")
    source_group.add_argument(
        "--landing", help="a folder with a subfolder of raw files for each feed"
    )


def _add_output(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output", help="write the whole result to this new folder, as Parquet"
    )
    command.add_argument(
        "--show", type=int, default=20, help="how many rows to print otherwise"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Air-traffic analytics on PySpark."
    )
    parser.add_argument(
        "--master", help="for example local[*]; default: that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        if name != "query":
            subparser.add_argument("lake", help="the folder of the stored layers")
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    run = add_command(
        "run",
        _run,
        "take snapshots through the whole job, or resume a run",
        _add_clock,
        _add_settings,
    )
    _add_input_options(run, required=False)
    run.add_argument("--run-id", help="the run to resume")
    run.add_argument(
        "--stage", choices=STAGES, help="run only this stage of that run again"
    )

    poll = add_command(
        "poll",
        _poll,
        "fetch each feed once and run the whole job",
        _add_clock,
        _add_settings,
    )
    poll.add_argument("sources", nargs="+", metavar="FEED=ADDRESS")

    sync = add_command(
        "sync",
        _sync,
        "expire bronze and land a folder's new files, nothing more",
        _add_clock,
        _add_output,
    )
    sync.add_argument("folder", help="the landing folder")
    sync.add_argument("--retention-days", type=float, default=bronze.RETENTION.days)

    stream = add_command(
        "stream",
        _stream,
        "process newly landed snapshots every 30 minutes",
        _add_settings,
    )
    _add_input_options(stream, required=True)
    stream.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=BYTES_PER_BATCH,
        help="the most to take in one micro-batch",
    )

    gate_csv = add_command(
        "gate-csv",
        _gate_csv,
        "check silver CSV files, and sort their rows into a new folder",
        _add_output,
    )
    run_csv = add_command(
        "run-csv",
        _run_csv,
        "gate, aggregate and load silver CSV files",
        _add_clock,
        _add_output,
    )
    for csv_command in (gate_csv, run_csv):
        csv_command.add_argument("folder", help="the CSV files")
        csv_command.add_argument(
            "--strict", action="store_true", help="fail if any file is held back"
        )

    load_csv = add_command(
        "load-csv",
        _load_csv,
        "upsert gold CSV files into the staging table",
        _add_clock,
    )
    load_csv.add_argument("folder", help="the CSV files")

    replay = add_command(
        "replay",
        _replay,
        "rebuild silver and gold from bronze",
        _add_limits,
        _add_output,
    )
    replay.add_argument("--first-id", type=int, default=EVERYTHING.first_id)
    replay.add_argument("--last-id", type=int, default=EVERYTHING.last_id)

    sql = add_command(
        "sql",
        _sql,
        "query the staging table and its two views",
        _add_clock,
        _add_output,
    )
    sql.add_argument("statement")

    query = add_command(
        "query",
        _query,
        "run a ready-made query over a data folder",
        _add_clock,
        _add_output,
    )
    query.add_argument("name", choices=sorted(available_queries()), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--store",
        help="where the query keeps its tables, model or checkpoint; default: a new folder",
    )

    subparsers.add_parser("list", help="describe the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(args.master), args)
