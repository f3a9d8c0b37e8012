"""Command-line interface; see `python -m leadlens --help`."""

from __future__ import annotations

import argparse
import sys
import tomllib
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from itertools import groupby
from pathlib import Path
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.jobs.collection import collect_missing_days, collection_summary
from leadlens.jobs.landing import read_landing
from leadlens.jobs.ledger import KINDS
from leadlens.jobs.ping_index import PingIndex
from leadlens.jobs.staging import WAREHOUSE_PLAN, StagingArea, parse_plan
from leadlens.jobs.store import ReportStore
from leadlens.jobs.warehouse import Warehouse
from leadlens.operators.integrity import validate_model
from leadlens.operators.pings import compute_daily_summary
from leadlens.plans import get_all_plans
from leadlens.session import build_session
from leadlens.settings import Settings
from leadlens.sources.catalog import DatabaseTables, SourceTables
from leadlens.sources.exports import FORMATS, export
from leadlens.sources.schemas import SCHEMAS
from leadlens.streaming import views
from leadlens.streaming.events import EventLog
from leadlens.streaming.runner import read_file_stream

# Maps each live table to its landing file schema and a factory for the streaming job that maintains it.
STREAMS = {
    "stage_events": (
        SCHEMAS["stage_events"],
        lambda output_dir, settings: EventLog(output_dir, settings.zone),
    ),
    "hourly_sales": (
        SCHEMAS["pings"],
        lambda output_dir, _: views.hourly_sales(output_dir),
    ),
    "hourly_leads": (
        SCHEMAS["pings"],
        lambda output_dir, _: views.hourly_leads(output_dir),
    ),
    "day_marks": (SCHEMAS["pings"], lambda output_dir, _: views.day_marks(output_dir)),
    "live_hours": (
        views.READINGS_SCHEMA,
        lambda output_dir, _: views.live_hours(output_dir),
    ),
    "live_money": (
        SCHEMAS["report_fetches"],
        lambda output_dir, settings: views.live_money(
            output_dir, settings.test_affiliates
        ),
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadlens", description="Analytics for a lead marketplace, on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="show the ready-made plans").set_defaults(
        command=_list
    )

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--settings", type=Path, help="TOML file with the marketplace's settings"
    )
    common.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )

    run = subparsers.add_parser("run", parents=[common], help="run a ready-made plan")
    run.add_argument("plan", choices=get_all_plans(), metavar="plan")
    run.add_argument(
        "--data",
        required=True,
        help="folder of source tables, or for most reports a report store or a warehouse",
    )
    run.add_argument("--out", help="folder for what the plan itself writes")
    run.add_argument(
        "--result",
        help="new folder for the plan's result; without it the first rows are shown",
    )
    run.add_argument("--format", choices=FORMATS, default="parquet")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a plan option, such as days=7",
    )
    run.set_defaults(command=_run)

    extract = subparsers.add_parser(
        "extract", parents=[common], help="stage tables by a TOML plan"
    )
    extract.add_argument("plan", type=Path)
    extract.add_argument(
        "--source", required=True, help="folder of Parquet tables, or a jdbc: URL"
    )
    extract.add_argument("--staging", required=True, help="folder of staged tables")
    extract.add_argument(
        "--only", nargs="+", metavar="TARGET", help="stage only these targets"
    )
    extract.add_argument(
        "--dry-run",
        action="store_true",
        help="check the plan and show it, without reading anything",
    )
    extract.set_defaults(command=_extract)

    warehouse = subparsers.add_parser(
        "warehouse", parents=[common], help="update the model from staging and check it"
    )
    warehouse.add_argument("--staging", required=True, help="folder of staged tables")
    warehouse.add_argument("--out", required=True, help="folder of the model's tables")
    warehouse.add_argument(
        "--rebuild",
        action="store_true",
        help="go through all stage events, not only the new ones",
    )
    warehouse.set_defaults(command=_warehouse)

    collect = subparsers.add_parser(
        "collect", parents=[common], help="reduce the days that the report store lacks"
    )
    collect.add_argument("--data", required=True, help="folder of source tables")
    collect.add_argument("--store", required=True, help="folder of the report store")
    collect.add_argument(
        "--days",
        type=int,
        default=90,
        help="how many finished days the store should hold",
    )
    collect.add_argument(
        "--redo-days",
        type=int,
        default=0,
        help="collect this many of the newest days again",
    )
    collect.add_argument(
        "--only",
        nargs="+",
        choices=KINDS,
        default=KINDS,
        metavar="KIND",
        help=", ".join(KINDS),
    )
    collect.add_argument(
        "--staging",
        help="folder for an index of the ping log, which spares reading all of it",
    )
    collect.set_defaults(command=_collect)

    repair = subparsers.add_parser(
        "repair",
        parents=[common],
        help="mend a report store after the platform changed",
    )
    repair.add_argument("--store", required=True, help="folder of the report store")
    repair_group = repair.add_mutually_exclusive_group(required=True)
    repair_group.add_argument(
        "--rename-metric",
        nargs=2,
        metavar=("OLD", "NEW"),
        help="join an old series to its new name",
    )
    repair_group.add_argument(
        "--affiliate-ids",
        action="store_true",
        help="fill missing ids from the stored names",
    )
    repair.set_defaults(command=_repair)

    unpack = subparsers.add_parser(
        "unpack", parents=[common], help="turn landed ping JSON into a pings table"
    )
    unpack.add_argument(
        "--landing", required=True, help="folder of business_date=YYYY-MM-DD folders"
    )
    unpack.add_argument(
        "--out",
        required=True,
        help="folder for the new pings.parquet and unreadable documents",
    )
    unpack.add_argument(
        "--one-per-file",
        action="store_true",
        help="each file is one document, not one per line",
    )
    unpack.set_defaults(command=_unpack)

    stream = subparsers.add_parser(
        "stream", parents=[common], help="keep a live table in step with arriving files"
    )
    stream.add_argument("table", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    output_group = stream.add_mutually_exclusive_group(required=True)
    output_group.add_argument(
        "--out", help="folder of the table and of the stream's saved progress"
    )
    output_group.add_argument(
        "--store",
        help="or a report store to keep them in, so that its reports show today",
    )
    stream.add_argument(
        "--every",
        help='keep running at this interval, such as "10 minutes"; else stop once caught up',
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="take at most this many files in one micro-batch",
    )
    stream.set_defaults(command=_stream)
    return parser


def _settings(path: Path | None) -> Settings:
    return Settings.parse(
        path.read_text(encoding="utf-8") if path else "", datetime.now(UTC)
    )


def _option(assignment: str) -> tuple[str, object]:
    """Parse `NAME=VALUE`, reading the value as TOML (numbers, dates, lists) and falling back to a string."""
    name, _, raw_value = assignment.partition("=")
    try:
        return name, tomllib.loads(f"value = {raw_value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, raw_value


def _list(arguments: argparse.Namespace) -> int:
    for module, plans in groupby(
        get_all_plans().values(), key=lambda plan: plan.__module__
    ):
        print(module.rpartition(".")[2])
        for plan in plans:
            print(f"  {plan.__name__:30}{plan.__doc__.splitlines()[0]}")
    return 0


def _validate_options(plan: Callable, options: Mapping[str, object]) -> None:
    """Validate option names and types against the plan's signature, to fail fast before Spark starts."""
    reserved_names = ("spark", "data_dir", "settings", "return")
    option_types = {
        name: hint
        for name, hint in get_type_hints(plan).items()
        if name not in reserved_names
    }
    for name, value in options.items():
        if name not in option_types:
            raise ValueError(
                f"{plan.__name__} does not take {name}; it takes {', '.join(option_types) or 'no options'}"
            )
        hint = (
            get_args(option_types[name])[0]
            if isinstance(option_types[name], UnionType)
            else option_types[name]
        )
        if not isinstance(value, get_origin(hint) or hint):
            raise ValueError(f"{name} must be of type {hint.__name__}, not {value!r}")


def _run(arguments: argparse.Namespace) -> int:
    plan = get_all_plans()[arguments.plan]
    options = dict(map(_option, arguments.set)) | (
        {"out_dir": arguments.out} if arguments.out else {}
    )
    _validate_options(plan, options)
    if "settings" in get_type_hints(plan):
        options["settings"] = _settings(arguments.settings)

    result_df = plan(build_session(arguments.master), arguments.data, **options)
    if arguments.result:
        export(result_df, arguments.result, arguments.format)
    else:
        result_df.show(truncate=False)
    return 0


def _extract(arguments: argparse.Namespace) -> int:
    plan = parse_plan(arguments.plan.read_text(encoding="utf-8"))
    if arguments.dry_run:
        for spec in plan:
            print(
                f"{spec.source} -> {spec.target} ({spec.load_mode}): {', '.join(spec.columns)}"
            )
        return 0

    spark = build_session(arguments.master)
    if arguments.source.startswith("jdbc:"):
        partition_columns = {
            spec.source: spec.split_column or spec.mark_column for spec in plan
        }
        source = DatabaseTables(spark, arguments.source, partition_columns)
    else:
        source = SourceTables(spark, arguments.source)
    now_utc = _settings(arguments.settings).now_utc
    results_df = StagingArea(spark, arguments.staging).run(
        plan, source.as_stored, now_utc, arguments.only
    )
    return _show_and_get_exit_code(results_df, F.col("status") == "failed")


def _warehouse(arguments: argparse.Namespace) -> int:
    settings = _settings(arguments.settings)
    spark = build_session(arguments.master)
    staging = StagingArea(spark, arguments.staging)
    warehouse = Warehouse(spark, arguments.out)
    staged_tables = {spec.target: staging[spec.target] for spec in WAREHOUSE_PLAN}
    update = warehouse.build if arguments.rebuild else warehouse.refresh
    update(staged_tables, settings.zone)
    return _show_and_get_exit_code(
        validate_model(spark, warehouse.register(), staged_tables, settings.now_utc),
        F.col("verdict") == "FAIL",
    )


def _collect(arguments: argparse.Namespace) -> int:
    settings = _settings(arguments.settings)
    spark = build_session(arguments.master)
    store = ReportStore(spark, arguments.store)
    sources = SourceTables(spark, arguments.data)
    period = settings.last_days(arguments.days)
    index = PingIndex(spark, arguments.staging) if arguments.staging else None
    failures = collect_missing_days(
        store,
        sources,
        period,
        settings,
        arguments.only,
        arguments.redo_days,
        ping_index=index,
    )
    collection_summary(store, period).orderBy("kind").show(truncate=False)
    return 1 if failures else 0


def _repair(arguments: argparse.Namespace) -> int:
    store = ReportStore(build_session(arguments.master), arguments.store)
    if not store.ledger.exists():
        raise FileNotFoundError(f"{arguments.store} is not a report store")
    if arguments.rename_metric:
        store.rename_metric(*arguments.rename_metric)
    else:
        store.fill_affiliate_ids()
    return 0


def _unpack(arguments: argparse.Namespace) -> int:
    spark = build_session(arguments.master)
    pings_df = read_landing(
        spark, arguments.landing, f"{arguments.out}/unreadable", arguments.one_per_file
    )
    export(pings_df, f"{arguments.out}/pings.parquet", "parquet")
    compute_daily_summary(pings_df).orderBy(F.desc("business_date")).show(
        truncate=False
    )
    return 0 if spark.read.text(f"{arguments.out}/unreadable").isEmpty() else 1


def _stream(arguments: argparse.Namespace) -> int:
    settings = _settings(arguments.settings)
    spark = build_session(arguments.master)
    schema, job_factory = STREAMS[arguments.table]
    stream_df = read_file_stream(
        spark, arguments.landing, schema, arguments.files_per_batch
    )
    output_dir = arguments.out or ReportStore(spark, arguments.store).live_folder(
        arguments.table
    )
    job_factory(output_dir, settings).start(
        stream_df, arguments.every
    ).awaitTermination()
    return 0


def _show_and_get_exit_code(results_df: DataFrame, failure_condition: Column) -> int:
    results_df.show(results_df.count(), truncate=False)
    return 0 if results_df.where(failure_condition).isEmpty() else 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, 1 if a table, feed, document or check failed, and 2 for an invalid request."""
    arguments = _build_parser().parse_args(argv)
    try:
        return arguments.command(arguments)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"leadlens: {error}", file=sys.stderr)
        return 2
