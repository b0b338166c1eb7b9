"""Load, validate and audit customer deliveries. The exit status is 1 if a batch was missing or blocked."""

from __future__ import annotations

import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from curate import plans
from curate.defaults import (
    ALLOWED_COUNTRIES,
    COMPACTION_PARTITIONS,
    MAX_FILES_PER_INCREMENT,
    MAX_REJECT_RATIO,
)
from curate.functions.clock import utc_now
from curate.jobs.audit import audit_lake, run_audit
from curate.jobs.compaction import compact_folder
from curate.jobs.daily import run_daily, stage_and_merge
from curate.jobs.erasure import erase_from_lake
from curate.jobs.merging import (
    backfill,
    merge_deliveries,
    merge_into_folder,
    merge_released,
    release_quarantined,
)
from curate.jobs.retraction import retract_batches
from curate.jobs.staging import StagingStatus
from curate.notices import logger
from curate.operators.deliveries import find_late_files, validate_headers
from curate.operators.rules import hard_rules
from curate.schema import ARCHIVE_SCHEMA, BATCH, DELTA_SCHEMA, PERSONAL_COLUMNS
from curate.session import build_session, settings_for_input_size, using_defaults
from curate.sources.archive import restore
from curate.sources.inbox import stream_deltas
from curate.sources.landing import LandingZone
from curate.storage.catalog import LayerNames, register_layers
from curate.storage.curated import CuratedTable
from curate.storage.lake import Lake
from curate.storage.ledger import StepStatus
from curate.storage.location import Location
from curate.storage.plain import read_plain
from curate.storage.quarantine import Quarantine
from curate.storage.staging import StagingArea
from curate.storage.versioned import SnapshotTable
from curate.streaming import jobs as streams
from curate.streaming.sinks import StreamOutput, await_queries

Command = Callable[[SparkSession, Namespace], int | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = spark or build_session(settings={"spark.ui.showConsoleProgress": "false"})
    return options.run(spark, options) or 0


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in :mod:`curate.plans` that take ``(spark, data_dir)``, keyed by name."""
    modules = (
        import_module(f"{plans.__name__}.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _daily(spark: SparkSession, options: Namespace) -> int:
    lake = _get_lake(spark, options)
    history_bytes = sum(folder.size() for folder in lake.curated.data_folders())
    with using_defaults(
        spark,
        settings_for_input_size(
            lake.landing.delivered_bytes(options.batch_dates) + history_bytes
        ),
    ):
        if options.no_validation:
            return int(
                StagingStatus.NO_FILES
                in stage_and_merge(lake, *options.batch_dates).values()
            )
        steps = run_daily(
            lake,
            *options.batch_dates,
            restage=options.restage,
            distrust_files=options.by_header,
            threshold=options.threshold,
            allowed_countries=options.countries,
        )
    return int(any(step.status is StepStatus.FAILED for step in steps))


def _backfill(spark: SparkSession, options: Namespace) -> int:
    lake = _get_lake(spark, options)
    deltas = spark.read.schema(DELTA_SCHEMA).parquet(options.deltas)
    return int(bool(backfill(deltas, lake.curated, lake.quarantine, options.threshold)))


def _merge(spark: SparkSession, options: Namespace) -> None:
    lake = _get_lake(spark, options)
    merge_deliveries(lake.landing, lake.curated, options.batch_dates)


def _inspect(spark: SparkSession, options: Namespace) -> None:
    lake = _get_lake(spark, options)
    files = lake.landing.files(options.batch_dates)
    invalid_headers = validate_headers(files).filter("verdict != 'OK'")
    _print_reports(
        {
            "wrong_headers": invalid_headers,
            "late_files": find_late_files(files, lake.markers.read()),
        },
        options,
    )


def _merge_folder(spark: SparkSession, options: Namespace) -> None:
    merge_into_folder(
        read_plain(Location(spark, options.deltas)), Location(spark, options.folder)
    )


def _rewrite(spark: SparkSession, options: Namespace) -> None:
    _get_lake(spark, options).curated.rewrite(options.buckets)


def _retract(spark: SparkSession, options: Namespace) -> None:
    corrections = SnapshotTable(Location(spark, options.root) / "corrections")
    rules = [] if options.no_validation else hard_rules()
    retract_batches(
        _get_lake(spark, options), corrections, *options.batch_dates, rules=rules
    )


def _erase(spark: SparkSession, options: Namespace) -> int:
    results = erase_from_lake(_get_lake(spark, options), options.columns)
    old_folders = [folder for result in results for folder in result.old_folders]
    for folder in old_folders:
        print(folder)
    return int(bool(old_folders))


def _release(spark: SparkSession, options: Namespace) -> None:
    lake = _get_lake(spark, options)
    released_table = SnapshotTable(Location(spark, options.root) / "released")
    release_quarantined(
        lake.quarantine.read(), lake.curated.read(), released_table, utc_now()
    )
    merge_released(released_table, lake.curated)


def _sql(spark: SparkSession, options: Namespace) -> None:
    register_layers(_get_lake(spark, options), LayerNames(*options.tables))
    _print_reports({"result": spark.sql(options.statement)}, options)


def _unused(spark: SparkSession, options: Namespace) -> None:
    lake = _get_lake(spark, options)
    for table in (lake.staging, lake.malformed, lake.curated):
        for folder in table.unused_folders(options.keep_versions):
            print(folder)


def _stream(spark: SparkSession, options: Namespace) -> None:
    source = Location(spark, options.source)
    output = Location(spark, options.output)
    stream_args = Location(spark, options.checkpoint), options.interval
    read_stream = partial(stream_deltas, source, max_files=options.max_files)
    match options.job:
        case "pickup":
            queries = streams.ingest_files(
                LandingZone(source),
                StagingArea(output),
                *stream_args,
                options.max_files,
            )
        case "merge" if options.quarantine or StagingArea(source).pointers.exists():
            quarantine_root = (
                Location(spark, options.quarantine)
                if options.quarantine
                else output / "_rejects"
            )
            layers = (
                StagingArea(source),
                CuratedTable(output),
                Quarantine(quarantine_root),
            )
            queries = streams.merge_staged_continuously(
                *layers, *stream_args, options.max_files
            )
        case "merge":
            queries = streams.merge_continuously(
                read_stream(), CuratedTable(output), *stream_args
            )
        case "route":
            queries = streams.validate_and_route(
                read_stream(), streams.RoutedOutputs(output), *stream_args
            )
        case "quality":
            queries = streams.monitor_hourly_quality(
                read_stream(), SnapshotTable(output), *stream_args
            )
        case "distinct":
            sink = StreamOutput(output, streams.CHANGE_SCHEMA)
            queries = streams.drop_redeliveries(
                read_stream(), sink, *stream_args, options.expected_rows
            )
    await_queries(queries)


def _adopt(spark: SparkSession, options: Namespace) -> None:
    _get_lake(spark, options).curated.adopt(Location(spark, options.history))


def _restore(spark: SparkSession, options: Namespace) -> None:
    restore(
        spark.read.schema(ARCHIVE_SCHEMA).parquet(options.archive),
        _get_lake(spark, options).landing,
    )


def _ledger(spark: SparkSession, options: Namespace) -> None:
    steps = (
        _get_lake(spark, options)
        .ledger.latest()
        .orderBy([BATCH, "finished_at"], ascending=[False, True])
    )
    _print_reports({"ledger": steps.drop("attempt_id", "started_at")}, options)


def _audit(spark: SparkSession, options: Namespace) -> None:
    if options.root:
        reports = audit_lake(_get_lake(spark, options), options.batch_date)
    else:
        reports = run_audit(spark, options.batch_date, LayerNames(*options.tables))
    if options.output:
        reports.store(Location(spark, options.output), options.batch_date)
    else:
        _print_reports(vars(reports), options)


def _compact(spark: SparkSession, options: Namespace) -> None:
    source = Location(spark, options.source)
    output = Location(spark, options.output)
    print(compact_folder(source, output, partitions=options.partitions).root)


def _query(spark: SparkSession, options: Namespace) -> None:
    result = get_builtin_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        _print_reports({options.name: result}, options)


def _get_lake(spark: SparkSession, options: Namespace) -> Lake:
    return Lake.under(Location(spark, options.root))


def _print_reports(reports: Mapping[str, DataFrame], options: Namespace) -> None:
    for name, report in reports.items():
        print(name)
        report.show(options.rows, truncate=100)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="curate", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_command(
        name: str, handler: Command, summary: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        command.set_defaults(run=handler)
        return command

    lake_args, date_args, gate_args, display_args = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    lake_args.add_argument(
        "root",
        help="the folder that holds landing, staging, curated and the other layers",
    )
    date_args.add_argument("batch_dates", nargs="+", type=date.fromisoformat)
    gate_args.add_argument(
        "--threshold",
        type=float,
        default=MAX_REJECT_RATIO,
        help="block above this share of rejects",
    )
    display_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    command = add_command(
        "daily",
        _daily,
        "detect, validate, stage and merge the given batches",
        lake_args,
        date_args,
        gate_args,
    )
    command.add_argument(
        "--countries",
        nargs="+",
        default=ALLOWED_COUNTRIES,
        help="the allowed country codes",
    )
    command.add_argument(
        "--by-header",
        action="store_true",
        help="read files by header and set malformed lines aside",
    )
    mode_group = command.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--no-validation", action="store_true", help="stage and merge every record"
    )
    mode_group.add_argument(
        "--restage",
        action="store_true",
        help="load a marked batch again, with its late files",
    )

    command = add_command(
        "backfill",
        _backfill,
        "validate raw batches and merge those that pass at once",
        lake_args,
        gate_args,
    )
    command.add_argument("deltas", help="a Parquet table of typed deltas")

    add_command(
        "merge",
        _merge,
        "merge delivered files straight into the curated table, unvalidated",
        lake_args,
        date_args,
    )
    add_command(
        "inspect",
        _inspect,
        "list the files with a wrong header, and those that came too late",
        lake_args,
        date_args,
        display_args,
    )
    add_command(
        "release",
        _release,
        "merge the quarantined records that have become valid",
        lake_args,
    )

    command = add_command(
        "retract",
        _retract,
        "undo merged batches and store the corrections",
        lake_args,
        date_args,
    )
    command.add_argument(
        "--no-validation",
        action="store_true",
        help="bring back staged rows that break a rule too",
    )

    command = add_command(
        "erase",
        _erase,
        "erase deleted parties; print the old folders, and fail while any is left",
        lake_args,
    )
    command.add_argument(
        "--columns",
        nargs="+",
        default=PERSONAL_COLUMNS,
        help="the columns that hold personal data",
    )

    command = add_command(
        "merge-folder",
        _merge_folder,
        "merge into a plain Parquet folder that other tools read",
    )
    command.add_argument("deltas", help="a Parquet table of typed deltas")
    command.add_argument("folder")

    command = add_command(
        "rewrite",
        _rewrite,
        "fold a stream's increments into the curated table",
        lake_args,
    )
    command.add_argument(
        "--buckets",
        type=int,
        help="from now on keep the table in so many buckets; 0 for none",
    )

    command = add_command(
        "unused",
        _unused,
        "list the folders that only old versions and failed runs have used",
        lake_args,
    )
    command.add_argument("--keep-versions", type=int, default=2)

    command = add_command(
        "sql",
        _sql,
        "run a statement on the raw, curated and quarantine layers",
        lake_args,
        display_args,
    )
    command.add_argument("statement")
    command.add_argument(
        "--tables", nargs=3, default=(), metavar=("RAW", "CURATED", "QUARANTINE")
    )

    command = add_command(
        "stream", _stream, "run a streaming job until it has caught up"
    )
    command.add_argument(
        "job", choices=("pickup", "merge", "route", "quality", "distinct")
    )
    command.add_argument(
        "source",
        help="arriving Parquet deltas; the landing zone for pickup; its output for merge",
    )
    command.add_argument("output")
    command.add_argument(
        "checkpoint", help="the folder in which the stream keeps its progress"
    )
    command.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '5 minutes'",
    )
    command.add_argument(
        "--max-files", type=int, default=MAX_FILES_PER_INCREMENT, help="per micro-batch"
    )
    command.add_argument(
        "--quarantine", help="where a merge from a staging area stores its rejects"
    )
    command.add_argument(
        "--expected-rows",
        type=int,
        help="the rows of the stream's life, to size distinct's state",
    )

    command = add_command(
        "adopt", _adopt, "start the curated table from existing Parquet data", lake_args
    )
    command.add_argument("history")

    command = add_command(
        "restore",
        _restore,
        "put archived deliveries back into the landing zone",
        lake_args,
    )
    command.add_argument(
        "archive", help="a Parquet table with one row per delivered line"
    )

    add_command(
        "ledger",
        _ledger,
        "show the latest attempt at each batch, newest batch first",
        lake_args,
        display_args,
    )

    command = add_command(
        "audit",
        _audit,
        "report a batch's duplicate keys, reconciliation and rejects",
        display_args,
    )
    command.add_argument("batch_date", type=date.fromisoformat)
    command.add_argument(
        "--output", help="store the reports below this folder instead of printing them"
    )
    source_group = command.add_mutually_exclusive_group()
    source_group.add_argument(
        "--root", help="audit the layers below this folder instead of catalog tables"
    )
    source_group.add_argument(
        "--tables", nargs=3, default=(), metavar=("RAW", "CURATED", "QUARANTINE")
    )

    command = add_command(
        "compact",
        _compact,
        "rewrite small Parquet files as few large ones and print their folder",
    )
    command.add_argument("source")
    command.add_argument("output")
    command.add_argument("--partitions", type=int, default=COMPACTION_PARTITIONS)

    command = add_command(
        "query", _query, "run a ready-made query on a folder of tables", display_args
    )
    command.add_argument(
        "name",
        choices=sorted(get_builtin_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    command.add_argument("data_dir")
    command.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )
    return parser
