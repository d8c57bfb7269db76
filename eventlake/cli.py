"""Command-line interface. Each command is a thin wrapper around the library."""

import argparse
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import deliveries
from eventlake.plans.registry import all_jobs
from eventlake.schemas import EVENT_SCHEMA
from eventlake.session import build_session
from eventlake.sources.landing import stream_landing
from eventlake.sources.landing_archive import archive_landing
from eventlake.sources.landing_export import export_hourly_files
from eventlake.sources.sales_download import read_sales_download
from eventlake.sources.synthetic import DEFAULT_ASSETS, generate_readings
from eventlake.storage import filesystem
from eventlake.storage.scratch import tidy_run
from eventlake.streaming import aggregates, alarms, appends, episodes
from eventlake.streaming.ingest import Ingestion
from eventlake.streaming.runner import StreamConfig
from eventlake.streaming.zones import Zones
from eventlake.tables import catalog, event_reports
from eventlake.tables.clones import file_status
from eventlake.tables.pinned import SnapshotTable
from eventlake.tables.sandbox import Sandbox, run_asset_delete_trial

_Command = Callable[[SparkSession, argparse.Namespace], DataFrame | str]

_REPORTS = {
    "daily": event_reports.daily_report,
    "greatest-asset": event_reports.greatest_asset_report,
    "greatest-asset-hourly": event_reports.greatest_asset_hours,
}
_STREAMS = {
    "routes": appends.route_readings,
    "distinct": appends.deduplicate_readings,
    "hourly-averages": aggregates.keep_hourly_averages,
    "closed-windows": aggregates.keep_closed_windows,
    "latest-state": aggregates.keep_latest_state,
    "episodes": episodes.keep_overload_episodes,
    "alarms": alarms.match_alarms,
}
_AUDITS = {
    "files": deliveries.audit_files,
    "missing-hours": deliveries.missing_hours,
    "resent-files": deliveries.resent_files,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A DataFrame result is written to ``--output`` if given; otherwise its first rows are shown."""
    options = _build_parser().parse_args(argv)
    with tidy_run():
        result = options.command(
            SparkSession.getActiveSession() or build_session(), options
        )
        if isinstance(result, str):
            print(result)
        elif options.output:
            result.write.parquet(options.output)
        else:
            result.show(options.rows, truncate=60)


def _generate(spark: SparkSession, options: argparse.Namespace) -> str:
    """Write synthetic readings to a landing zone, one CSV file per hour."""
    assets = range(options.first_asset, options.first_asset + options.assets)
    readings = generate_readings(
        spark, options.start, options.hours, assets, options.seed
    )
    return f"Wrote {export_hourly_files(readings, options.landing)} new hours to {options.landing}"


def _ingest(spark: SparkSession, options: argparse.Namespace) -> str:
    """Stream a landing zone's files into the events table."""
    ingestion = replace(
        _build_ingestion(options), interval_seconds=options.interval_seconds
    )
    if options.once:
        ingestion.catch_up(spark)
    else:
        ingestion.start(spark).awaitTermination()
    return f"{options.table} holds {event_reports.count_events(spark, options.table)} events"


def _replay_ingestion(spark: SparkSession, options: argparse.Namespace) -> str:
    """Replay an ingestion into new locations and repoint the catalog table. Nothing is deleted."""
    _build_ingestion(options).start_over(
        spark, options.new_location, options.new_progress
    )
    return (
        f"{options.table} holds {event_reports.count_events(spark, options.table)} events at {options.new_location}. "
        f"No longer used: {options.location} and {options.progress}"
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> str:
    """Incrementally update a derived table from a landing zone's files."""
    filesystem.require_disjoint_paths(
        spark,
        landing=options.landing,
        table=options.location,
        progress=options.progress,
    )
    readings = stream_landing(
        spark,
        options.landing,
        options.max_files_per_batch,
        quoted_line_breaks=options.quoted_line_breaks,
    )
    interval_seconds = None if options.once else options.interval_seconds
    config = StreamConfig(
        name=options.stream,
        progress=options.progress,
        interval_seconds=interval_seconds,
    )
    _STREAMS[options.stream](readings, options.location, config).awaitTermination()
    return f"{options.location} is up to date"


def _curate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load new files through staging into the curated zone and return its daily table."""
    zones = Zones(
        landing=options.landing, staging=options.staging, curated=options.curated
    )
    zones.catch_up(spark)
    return zones.daily(spark)


def _show(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read a clone or a derived table."""
    if SnapshotTable.exists(spark, options.location):
        return SnapshotTable(spark, options.location).read()
    return spark.read.parquet(options.location)


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report on the events table."""
    return _REPORTS[options.report](spark, _resolve_events_table(spark, options))


def _delete_from_clone(spark: SparkSession, options: argparse.Namespace) -> str:
    """Delete an asset from a shallow clone of the events table in your sandbox."""
    source_table = _resolve_events_table(spark, options)
    with closing(Sandbox(spark, options.sandbox_root, options.sandbox)) as sandbox:
        return run_asset_delete_trial(sandbox, source_table, options.asset).summary()


def _check_clone(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List a shallow clone's files, with missing files first."""
    files = file_status(SnapshotTable(spark, options.clone))
    return files.orderBy(files["is_missing"].desc(), "path")


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Audit the files in a landing zone."""
    return _AUDITS[options.audit](archive_landing(spark, options.landing))


def _load_sales(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a property-sales download."""
    return read_sales_download(spark, options.download)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a registered job on a data directory."""
    return options.job(spark, options.data_dir)


def _build_ingestion(options: argparse.Namespace) -> Ingestion:
    return Ingestion(
        landing=options.landing,
        table=options.table,
        table_location=options.location,
        progress=options.progress,
        name=options.name,
        max_files_per_batch=options.max_files_per_batch,
        quoted_line_breaks=options.quoted_line_breaks,
    )


def _resolve_events_table(spark: SparkSession, options: argparse.Namespace) -> str:
    if options.location:
        catalog.register_table(spark, options.table, EVENT_SCHEMA, options.location)
    return options.table


def _parse_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="eventlake")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write the whole result to this new folder, as Parquet"
    )
    output_args.add_argument(
        "--rows",
        type=int,
        default=event_reports.PREVIEW_ROWS,
        help="rows to show otherwise",
    )
    table_args = argparse.ArgumentParser(add_help=False)
    table_args.add_argument(
        "--table",
        default="silver.events",
        help="the events table (default: %(default)s)",
    )
    location_args = argparse.ArgumentParser(add_help=False, parents=[table_args])
    location_args.add_argument(
        "--location", help="the table's folder, if the catalog does not know it"
    )
    stream_args = argparse.ArgumentParser(add_help=False)
    stream_args.add_argument("landing")
    stream_args.add_argument("--location", required=True, help="the table's folder")
    stream_args.add_argument(
        "--progress", required=True, help="the folder that keeps the stream's progress"
    )
    stream_args.add_argument(
        "--max-files-per-batch", type=int, default=Ingestion.max_files_per_batch
    )
    stream_args.add_argument(
        "--quoted-line-breaks",
        action="store_true",
        help="quoted fields may hold line breaks",
    )
    trigger_args = argparse.ArgumentParser(add_help=False)
    trigger_args.add_argument(
        "--once",
        action="store_true",
        help="stop when the files that are there now are loaded",
    )
    trigger_args.add_argument(
        "--interval-seconds", type=float, default=Ingestion.interval_seconds
    )
    ingestion_args = argparse.ArgumentParser(
        add_help=False, parents=[table_args, stream_args]
    )
    ingestion_args.add_argument(
        "--name", default=Ingestion.name, help="the stream's name"
    )

    def add_command(
        name: str, command: _Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    generate_parser = add_command("generate", _generate)
    generate_parser.add_argument("landing")
    generate_parser.add_argument("--start", type=_parse_datetime, default="2019-10-01")
    generate_parser.add_argument("--hours", type=int, default=100)
    generate_parser.add_argument(
        "--first-asset", type=int, default=DEFAULT_ASSETS.start
    )
    generate_parser.add_argument("--assets", type=int, default=len(DEFAULT_ASSETS))
    generate_parser.add_argument("--seed", type=int, default=0)

    add_command("ingest", _ingest, ingestion_args, trigger_args)

    replay_parser = add_command("start-over", _replay_ingestion, ingestion_args)
    replay_parser.add_argument(
        "--new-location", required=True, help="a new folder for the table"
    )
    replay_parser.add_argument(
        "--new-progress", required=True, help="a new folder for the stream's progress"
    )

    curate_parser = add_command("curate", _curate, output_args)
    for zone in ("landing", "staging", "curated"):
        curate_parser.add_argument(zone)

    add_command("watch", _run_stream, stream_args, trigger_args).add_argument(
        "--stream", required=True, choices=_STREAMS
    )
    add_command("show", _show, output_args).add_argument("location")
    add_command("report", _report, location_args, output_args).add_argument(
        "report", choices=_REPORTS
    )

    delete_parser = add_command("try-delete", _delete_from_clone, location_args)
    delete_parser.add_argument("--asset", help="by default that of any row")
    delete_parser.add_argument(
        "--sandbox", help="the sandbox's name, by default made from your login"
    )
    delete_parser.add_argument(
        "--sandbox-root", help="keep the clone under this folder instead of removing it"
    )

    add_command("check-clone", _check_clone, output_args).add_argument("clone")

    audit_parser = add_command("audit", _audit, output_args)
    audit_parser.add_argument("audit", choices=_AUDITS)
    audit_parser.add_argument("landing")

    add_command("load-sales", _load_sales, output_args).add_argument("download")

    job_parsers = add_command("run", _run).add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        job_parser = job_parsers.add_parser(
            name,
            help=job.__doc__.splitlines()[0].replace("%", "%%"),
            parents=[output_args],
        )
        job_parser.add_argument("data_dir")
        job_parser.set_defaults(job=job)
    return parser
