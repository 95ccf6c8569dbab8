"""CLI command handlers. Each connects a source to a job, and its docstring is used as help text."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from edgetally.functions.keys import LOG_PREFIX
from edgetally.jobs import (
    adhoc,
    archive,
    download_store,
    export,
    incremental,
    names,
    object_exports,
    object_stats,
    sampling,
    stats,
    validation,
)
from edgetally.operators import inventory
from edgetally.plans.catalog import all_plans
from edgetally.sinks.run_folder import RunFolder
from edgetally.sources import log_files
from edgetally.sources.catalog import register_log_table
from edgetally.sources.listing import list_objects
from edgetally.sources.log_rows import read_log_rows, stream_log_rows
from edgetally.sources.name_table import read_name_csv
from edgetally.sources.notifications import read_notifications, stream_notifications
from edgetally.streaming import client_stats, commands, downloads, notified
from edgetally.workspace import materialize

Action = Callable[[SparkSession, Namespace], None]

_PER_OBJECT_OPTIONS = "--logs --destination --state"
_NOTIFICATION_OPTIONS = (
    f"notifications {_PER_OBJECT_OPTIONS} --by-bucket --allow-backfill --every --strict"
)
_SAMPLING_OPTIONS = "location --format --table --output --rate --seed"
_LOAD_OPTIONS = "location --format --state"
_STREAMING_OPTIONS = "inbox --format --state --every"


@dataclass(frozen=True)
class Command:
    run: Action
    options: list[str]
    presets: dict[str, object]


COMMANDS: dict[str, Command] = {}


def command(name: str, options: str, **defaults: object) -> Callable[[Action], Action]:
    """Register a command with space-separated ``OPTIONS`` keys and command-specific defaults."""

    def register(handler: Action) -> Action:
        COMMANDS[name] = Command(handler, options.split(), defaults)
        return handler

    return register


@command("stats", "paths --output --unknown --strict --salvage")
def count_clients(spark: SparkSession, args: Namespace) -> None:
    """Count daily requests and unique clients per tool version, platform, CI system and cipher."""
    if args.unknown:
        lines = log_files.read_numbered_lines(spark, args.paths)
        stats.run_unknown_agents(lines, args.output, strict=args.strict)
    else:
        stats.run_daily_stats(
            _read_input_lines(spark, args), args.output, args.paths, strict=args.strict
        )


@command("export", "paths --names --output --gzip --strict --salvage")
def export_downloads(spark: SparkSession, args: Namespace) -> None:
    """Write one enriched JSON line per package download; invalid lines go to OUTPUT-quarantine."""
    lines = _read_input_lines(spark, args)
    name_lines = _load_name_lines(spark, args)
    export.run_export(
        lines, name_lines, args.output, gzip=args.gzip, strict=args.strict
    )


@command("histograms", "paths --output --salvage")
def build_histograms(spark: SparkSession, args: Namespace) -> None:
    """Compute value counts for each field of bundler user agents."""
    stats.run_histograms(_read_input_lines(spark, args), args.output)


@command("validate", "paths --output --strict", salvage=True)
def validate_lines(spark: SparkSession, args: Namespace) -> None:
    """List the lines that the statistics or export job would reject."""
    validation.run_validation(
        _read_input_lines(spark, args), args.output, strict=args.strict
    )


@command("decode", "paths --output --strict", salvage=True)
def decode_lines(spark: SparkSession, args: Namespace) -> None:
    """Load log files into a typed Parquet table."""
    validation.run_decoding(
        _read_input_lines(spark, args), args.output, strict=args.strict
    )


@command("notified-stats", _NOTIFICATION_OPTIONS)
def publish_announced_stats(spark: SparkSession, args: Namespace) -> None:
    """Write a statistics document for each log object in the notification stream."""
    writer = notified.object_stats(
        stream_notifications(spark, args.notifications),
        partial(log_files.read_object_lines, root=args.logs),
        RunFolder(spark, args.state),
        args.destination,
        allow_backfill=args.allow_backfill,
        by_bucket=args.by_bucket,
        strict=args.strict,
    )
    _run_stream(writer, args)


@command("notified-export", f"{_NOTIFICATION_OPTIONS} --names")
def export_announced(spark: SparkSession, args: Namespace) -> None:
    """Write a compressed download export for each log object in the notification stream."""
    writer = notified.object_exports(
        stream_notifications(spark, args.notifications),
        partial(log_files.read_object_lines, root=args.logs),
        _load_name_lines(spark, args),
        RunFolder(spark, args.state),
        args.destination,
        allow_backfill=args.allow_backfill,
        by_bucket=args.by_bucket,
        strict=args.strict,
    )
    _run_stream(writer, args)


@command("retry-stats", f"{_PER_OBJECT_OPTIONS} --by-bucket --output --strict")
def retry_stats(spark: SparkSession, args: Namespace) -> None:
    """Retry the objects that notified-stats could not read, and list those still unreadable."""
    folder = RunFolder(spark, args.state)
    object_stats.retry_object_stats(
        folder,
        partial(log_files.read_object_lines, root=args.logs),
        args.destination,
        by_bucket=args.by_bucket,
        strict=args.strict,
    )
    object_stats.get_unreadable_objects(folder).write.csv(args.output, header=True)


@command("retry-export", f"{_PER_OBJECT_OPTIONS} --by-bucket --names --output")
def retry_export(spark: SparkSession, args: Namespace) -> None:
    """Attempt the failed exports of notified-export again, and list those that still fail."""
    folder = RunFolder(spark, args.state)
    object_exports.retry_exports(
        folder,
        partial(log_files.read_object_lines, root=args.logs),
        _load_name_lines(spark, args),
        args.destination,
        by_bucket=args.by_bucket,
    )
    _write_failures(object_exports.get_export_outcomes(folder), args)


@command("backfill", f"notifications {_PER_OBJECT_OPTIONS} --names --output")
def export_restored(spark: SparkSession, args: Namespace) -> None:
    """Backfill download exports for objects restored from the archive, and list any failures."""
    outcomes = object_exports.run_backfill(
        read_notifications(spark, args.notifications),
        partial(log_files.read_object_lines, root=args.logs),
        _load_name_lines(spark, args),
        RunFolder(spark, args.state),
        args.destination,
    )
    _write_failures(outcomes, args)


@command("manifest", "notifications --output --strict")
def list_announcements(spark: SparkSession, args: Namespace) -> None:
    """List the objects referenced by notifications, with the action to take for each."""
    deliveries = read_notifications(spark, args.notifications)
    validation.run_manifest(deliveries, args.output, strict=args.strict)


@command("ledger", "notifications --state --every")
def keep_ledger(spark: SparkSession, args: Namespace) -> None:
    """Maintain a ledger of log objects and their latest versions from the notification stream."""
    deliveries = stream_notifications(spark, args.notifications)
    _run_stream(notified.object_ledger(deliveries, RunFolder(spark, args.state)), args)


@command("watch-stats", "inbox --state --every --strict")
def watch_stats(spark: SparkSession, args: Namespace) -> None:
    """Update exact daily statistics as log files arrive in a directory."""
    lines = log_files.stream_log_lines(spark, args.inbox)
    folder = RunFolder(spark, args.state)
    _run_stream(client_stats.daily_stats(lines, folder, strict=args.strict), args)


@command("watch-hours", _STREAMING_OPTIONS)
def watch_hours(spark: SparkSession, args: Namespace) -> None:
    """Publish hourly version counts that become final after two hours."""
    _run_stream(client_stats.hourly_counts(*_open_input_stream(spark, args)), args)


@command("watch-first-seen", _STREAMING_OPTIONS)
def watch_first_seen(spark: SparkSession, args: Namespace) -> None:
    """Emit the first occurrence of each version, platform, CI list and cipher."""
    _run_stream(client_stats.first_seen(*_open_input_stream(spark, args)), args)


@command("watch-estimates", _STREAMING_OPTIONS)
def watch_estimates(spark: SparkSession, args: Namespace) -> None:
    """Estimate daily unique clients per tool version without storing IP addresses."""
    _run_stream(client_stats.client_estimates(*_open_input_stream(spark, args)), args)


@command("watch-commands", _STREAMING_OPTIONS)
def watch_commands(spark: SparkSession, args: Namespace) -> None:
    """Group requests into bundler command runs across log objects."""
    _run_stream(commands.command_runs(*_open_input_stream(spark, args)), args)


@command("watch-downloads", f"{_STREAMING_OPTIONS} --names")
def watch_downloads(spark: SparkSession, args: Namespace) -> None:
    """Append enriched downloads to a date-partitioned table."""
    logs = stream_log_rows(spark, args.inbox, args.format)
    _run_stream(
        downloads.download_table(logs, _load_name_lines(spark, args), args.state), args
    )


@command("load-requests", _LOAD_OPTIONS)
def load_requests(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new log objects into the date-partitioned request table."""
    incremental.load_requests(
        RunFolder(spark, args.state), _read_input_rows(spark, args)
    )


@command("load-stats", _LOAD_OPTIONS)
def load_stats(spark: SparkSession, args: Namespace) -> None:
    """Merge new log objects into the stored daily statistics."""
    incremental.load_daily_stats(
        RunFolder(spark, args.state), _read_input_rows(spark, args)
    )


@command("load-counters", f"{_LOAD_OPTIONS} --names")
def load_counters(spark: SparkSession, args: Namespace) -> None:
    """Update the lifetime download counters from new log objects."""
    folder = RunFolder(spark, args.state)
    incremental.load_download_counters(
        folder, _read_input_rows(spark, args), _load_name_lines(spark, args)
    )


@command("load-downloads", "exports --state")
def load_downloads(spark: SparkSession, args: Namespace) -> None:
    """Load the incremental and backfill exports of new logs into the download table."""
    download_store.load_downloads(RunFolder(spark, args.state), args.exports)


@command("check-names", "location --format --names --output --strict")
def check_names(spark: SparkSession, args: Namespace) -> None:
    """List the download names that the export fails on or drops."""
    unresolved = names.check_names(
        _read_input_rows(spark, args), _load_name_lines(spark, args), strict=args.strict
    )
    unresolved.write.parquet(args.output)


@command("refresh-names", f"{_LOAD_OPTIONS} --names --output")
def refresh_names(spark: SparkSession, args: Namespace) -> None:
    """Infer name lengths from the logs, and publish the name table as gzip CSV."""
    folder = RunFolder(spark, args.state)
    names.run_name_refresh(
        _read_input_rows(spark, args),
        _load_name_lines(spark, args),
        folder,
        args.output,
    )


@command("rollups", f"{_SAMPLING_OPTIONS} --download-host", rate=sampling.ROLLUP_RATE)
def estimate_rollups(spark: SparkSession, args: Namespace) -> None:
    """Estimate daily counts per tool version, host and TLS version from a sample."""
    logs = register_log_table(spark, args.table, args.location, args.format)
    sampling.run_sampled_rollups(
        logs, args.output, args.download_host, args.rate, args.seed
    )


@command("sample-requests", _SAMPLING_OPTIONS, rate=sampling.REQUEST_RATE)
def sample_requests(spark: SparkSession, args: Namespace) -> None:
    """Write a sample of requests with parsed user agents, partitioned by date."""
    logs = register_log_table(spark, args.table, args.location, args.format)
    sampling.run_sampled_requests(logs, args.output, args.rate, args.seed)


@command("sql", "location statement --table --output")
def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL against a directory of JSON log lines and write the result as CSV."""
    adhoc.run_sql(spark, args.location, args.statement, args.output, args.table)


@command("list", "bucket --prefix --state --output")
def list_store(spark: SparkSession, args: Namespace) -> None:
    """Write each stored object's key, size and modification time to a Parquet table (resumable)."""
    listing = list_objects(
        spark, args.bucket, args.prefix, RunFolder(spark, args.state)
    )
    listing.write.parquet(args.output)


@command("inventory", "bucket --state --output")
def take_inventory(spark: SparkSession, args: Namespace) -> None:
    """Count the stored logs and bytes per month, and list the keys to restore."""
    listing = list_objects(spark, args.bucket, LOG_PREFIX)
    folder = RunFolder(spark, args.state)
    monthly_totals = archive.plan_restore(listing, folder).orderBy(
        "kind", "year", "month"
    )
    monthly_totals.write.csv(args.output, header=True)


@command("missing-stats", "bucket --output")
def list_missing_stats(spark: SparkSession, args: Namespace) -> None:
    """List the logs whose statistics document is missing or older than the log."""
    pending_logs = inventory.find_logs_needing_stats(list_objects(spark, args.bucket))
    pending_logs.write.csv(args.output, header=True)


@command("sample-files", "bucket --output --start --run-date --samples --seed")
def sample_files(spark: SparkSession, args: Namespace) -> None:
    """Sample one random log file per date at evenly spaced dates."""
    run_date = args.run_date or datetime.now(timezone.utc).date()
    listing = list_objects(spark, args.bucket, LOG_PREFIX)
    sampled_files = inventory.sample_by_date(
        listing, args.start, run_date, args.samples, args.seed
    )
    sampled_files.orderBy("log_date").write.csv(args.output, header=True)


@command("plan", "name data_dir --output")
def run_plan(spark: SparkSession, args: Namespace) -> None:
    """Run a named report on a directory of tables and write it as Parquet."""
    all_plans()[args.name](spark, args.data_dir).write.parquet(args.output)


def _read_input_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    read_lines = (
        log_files.read_numbered_lines if args.salvage else log_files.read_log_lines
    )
    return read_lines(spark, args.paths)


def _read_input_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_log_rows(spark, args.location, args.format)


def _open_input_stream(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, RunFolder]:
    return stream_log_rows(spark, args.inbox, args.format), RunFolder(spark, args.state)


def _load_name_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Materialize the name table to decompress and validate it once, before any log is read."""
    return materialize(read_name_csv(spark, args.names))


def _run_stream(writer: DataStreamWriter, args: Namespace) -> None:
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def _write_failures(outcomes: DataFrame, args: Namespace) -> None:
    failures = outcomes.filter("status = 'failed'").select(
        "object_key", "reason", "first_fatal_line"
    )
    failures.write.csv(args.output, header=True)
