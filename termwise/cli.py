"""Command-line interface: `python -m termwise <command>` or `spark-submit termwise/__main__.py <command>`.

Commands exit with status 1 on an alert condition, such as a failed check or a stale or rejected feed.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from termwise.models import snapshot
from termwise.plans import catalog, run_log
from termwise.plans.build import FRESHNESS_TABLE, BuildOptions, build, refresh
from termwise.plans.deliveries import ingest_delivery
from termwise.quality import freshness
from termwise.registry import JOBS, SINKS
from termwise.session import start_session
from termwise.settings import Settings
from termwise.sources.feeds import Feeds
from termwise.sources.seeds import load_seeds
from termwise.sources.warehouse import Warehouse
from termwise.streaming.sink import NUM_BUCKETS

_STALE_CONDITION = "status = 'error'"

Command = Callable[[SparkSession, argparse.Namespace], int]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    return arguments.command(start_session(), arguments)


def _build(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Build and test the models."""
    options = BuildOptions(**_get_dataclass_kwargs(BuildOptions, arguments))
    warehouse = Warehouse(spark, arguments.warehouse, arguments.publish_to)
    return _report_build_results(
        build(
            _open_feeds(spark, arguments),
            warehouse,
            _build_settings(arguments),
            options,
        )
    )


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Record feed freshness, merge recent days and rebuild downstream models."""
    options = BuildOptions(**_get_dataclass_kwargs(BuildOptions, arguments))
    warehouse = Warehouse(spark, arguments.warehouse, arguments.publish_to)
    results = refresh(
        _open_feeds(spark, arguments),
        warehouse,
        _build_settings(arguments),
        options,
        arguments.at,
    )
    feed_status = warehouse.table(FRESHNESS_TABLE).read([str(arguments.as_of)])
    return max(
        _print_report(feed_status, alert_if=_STALE_CONDITION),
        _report_build_results(results),
    )


def _freshness(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Report whether each raw feed is fresh, late or stale."""
    return _print_report(
        freshness.freshness(_open_feeds(spark, arguments), arguments.at),
        alert_if=_STALE_CONDITION,
    )


def _intake(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Validate a delivery of raw files against the declared schemas."""
    return _print_report(
        ingest_delivery(spark, arguments.delivery_dir, _build_settings(arguments)),
        alert_if="outcome = 'refused'",
    )


def _snapshot(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Snapshot the current billing state into the subscription history."""
    table = Warehouse(spark, arguments.warehouse).table(snapshot.NAME, snapshot.LAYOUT)
    raw_subscriptions = _open_feeds(spark, arguments)["raw_subscriptions"]
    snapshot.apply_snapshot(
        table, raw_subscriptions, arguments.at, close_missing=not arguments.keep_missing
    )
    return _print_report(
        table.read().selectExpr(
            "count(*) AS versions", "count_if(valid_to IS NULL) AS open_versions"
        )
    )


def _seed(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Load the manually maintained seed CSV files into typed tables."""
    return _print_report(
        load_seeds(arguments.csv_dir, Warehouse(spark, arguments.warehouse))
        .groupBy("seed_name")
        .count()
    )


def _health(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Compare the latest run with previous runs."""
    trends = run_log.health(run_log.read_log(Warehouse(spark, arguments.warehouse)))
    latest_runs = trends.selectExpr(
        "*", "run_id = max(run_id) OVER (PARTITION BY model_name) AS is_last"
    ).where("is_last")
    return _print_report(latest_runs.drop("is_last"), alert_if="action != 'none'")


def _unused(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """List the folders that a table's current version does not reference, for cleanup by a retention job."""
    for folder in (
        Warehouse(spark, arguments.warehouse).table(arguments.table).unused_folders()
    ):
        print(folder)
    return 0


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Incrementally update a table from files that arrive in a landing folder."""
    sink = SINKS[arguments.table](
        Warehouse(spark, arguments.warehouse),
        _build_settings(arguments),
        arguments.buckets,
    )
    sink.watch(arguments.landing_dir, every=arguments.every).awaitTermination()
    return 0


def _run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run one report, audit or model, and store its result as `reports/<job>`."""
    job = JOBS[arguments.job]
    available_kwargs = {
        "settings": _build_settings(arguments),
        "warehouse_dir": arguments.warehouse,
        "output_dir": f"{arguments.warehouse}/jobs/{arguments.job}",
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    result = job(spark, arguments.source, **job_kwargs)
    return _print_report(
        Warehouse(spark, arguments.warehouse).store(f"reports/{arguments.job}", result)
    )


def _report_build_results(results: DataFrame) -> int:
    failed_checks = results.selectExpr("model_name", "inline(checks)").where(
        "failures > 0"
    )
    if not failed_checks.isEmpty():
        _print_report(failed_checks)
    summary = results.select(
        "model_name", "outcome", "row_count", "checks_run", "checks_failed", "seconds"
    )
    return _print_report(summary, alert_if="outcome != 'passed'")


def _print_report(df: DataFrame, alert_if: str = "false") -> int:
    df.show(40, truncate=40)
    return 0 if df.where(alert_if).isEmpty() else 1


def _open_feeds(spark: SparkSession, arguments: argparse.Namespace) -> Feeds:
    return Feeds.open(spark, arguments.source)


def _build_settings(arguments: argparse.Namespace) -> Settings:
    return Settings(**_get_dataclass_kwargs(Settings, arguments))


def _get_dataclass_kwargs(dataclass_type: type, arguments: argparse.Namespace) -> dict:
    return {
        field.name: getattr(arguments, field.name) for field in fields(dataclass_type)
    }


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    feed_args, warehouse_args, settings_args, build_args, time_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    source_group = feed_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data-dir", dest="source", help="folder with one <feed>.parquet per raw feed"
    )
    source_group.add_argument(
        "--database",
        dest="source",
        type="database:{}".format,
        help="database with a table per feed",
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    time_args.add_argument(
        "--at",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="time of the run (default: now)",
    )
    settings_args.add_argument(
        "--as-of", type=date.fromisoformat, required=True, help="last day to report"
    )
    for field in fields(Settings)[1:]:
        flag = f"--{field.name.replace('_', '-')}"
        settings_args.add_argument(
            flag,
            type=type(field.default),
            default=field.default,
            help="default: %(default)s",
        )
    build_args.add_argument(
        "--select",
        choices=catalog.SELECTORS,
        metavar="SELECTOR",
        help="only one of %(choices)s",
    )
    build_args.add_argument(
        "--publish-to",
        metavar="DATABASE",
        help="also publish each model there, as a view",
    )
    build_args.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the end-of-day table from scratch",
    )
    build_args.add_argument(
        "--gated",
        action="store_true",
        help="let a failed check hold back what depends on it",
    )
    build_args.add_argument(
        "--quarantine",
        action="store_true",
        help="leave out staged rows that fail a check",
    )
    build_args.add_argument(
        "--checks-only",
        action="store_true",
        help="test the stored tables without building",
    )
    build_args.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that a stopped run finished",
    )

    parser = argparse.ArgumentParser(prog="termwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("build", _build, feed_args, warehouse_args, settings_args, build_args)
    add_command(
        "refresh",
        _refresh,
        feed_args,
        warehouse_args,
        settings_args,
        build_args,
        time_args,
    )
    add_command("freshness", _freshness, feed_args, time_args)
    add_command(
        "snapshot", _snapshot, feed_args, warehouse_args, time_args
    ).add_argument(
        "--keep-missing",
        action="store_true",
        help="do not treat absent subscriptions as deleted",
    )
    add_command("seed", _seed, warehouse_args).add_argument(
        "--csv-dir", required=True, help="folder with one <seed>.csv per table"
    )
    add_command("intake", _intake, settings_args).add_argument(
        "delivery_dir", help="folder with one <feed>.parquet per raw feed"
    )
    add_command("health", _health, warehouse_args)
    add_command("unused", _unused, warehouse_args).add_argument("table")
    stream_parser = add_command("stream", _stream, warehouse_args, settings_args)
    _add_choice_argument(stream_parser, "table", SINKS)
    stream_parser.add_argument(
        "--landing-dir",
        required=True,
        help="folder with a subfolder of Parquet files per feed",
    )
    stream_parser.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"'
    )
    stream_parser.add_argument(
        "--buckets",
        type=int,
        default=NUM_BUCKETS,
        help="key buckets per table (default: %(default)s)",
    )
    _add_choice_argument(
        add_command("run", _run, feed_args, warehouse_args, settings_args), "job", JOBS
    )
    return parser


def _add_choice_argument(
    parser: argparse.ArgumentParser, argument: str, choices: Mapping[str, Callable]
) -> None:
    """Add an argument and list its choices in the help epilog, each with the first line of its docstring."""
    parser.add_argument(
        argument, choices=choices, metavar=argument, help="one of those below"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {choice.__doc__.splitlines()[0]}"
        for name, choice in choices.items()
    )
