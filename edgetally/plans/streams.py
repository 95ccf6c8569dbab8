"""Plans that replay a stored table through a streaming job and return its final state."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from edgetally.functions.keys import object_start
from edgetally.jobs.incremental import stored_daily_stats
from edgetally.jobs.object_exports import get_export_outcomes
from edgetally.jobs.object_stats import read_object_stats
from edgetally.schemas import RELEASE_COLUMNS
from edgetally.sinks.run_folder import RunFolder
from edgetally.sources.tables import make_line_reader, read_table, table_path
from edgetally.streaming import client_stats, commands, downloads, notified
from edgetally.streaming.replay import Job, replay, replay_in_order
from edgetally.workspace import new_folder_path

# A replay may have to copy its input, so prune it to the columns that the job reads.
_SHARED_COLUMNS = ("object_key", "timestamp", "request_path", "user_agent")
_INDEX_COLUMNS = (*_SHARED_COLUMNS, "request_query", "client_ip", "tls_cipher")
_COMMAND_COLUMNS = (*_SHARED_COLUMNS, "request_query", "response_status")
_DOWNLOAD_COLUMNS = (*_SHARED_COLUMNS, "response_status", *RELEASE_COLUMNS)


def notified_object_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily client statistics for each new log object as its notification arrives."""
    folder = RunFolder(spark, new_folder_path(spark, "object-stats"))
    job = partial(
        notified.object_stats,
        read_lines=make_line_reader(spark, data_dir),
        folder=folder,
        destination=f"{folder.path}/bucket",
    )
    _replay_table(spark, data_dir, "notifications", job)
    return read_object_stats(folder)


def notified_download_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each new log object as its notification arrives and return the outcomes."""
    folder = RunFolder(spark, new_folder_path(spark, "object-exports"))
    job = partial(
        notified.object_exports,
        read_lines=make_line_reader(spark, data_dir),
        name_lines=read_table(spark, data_dir, "name_lengths"),
        folder=folder,
        destination=f"{folder.path}/bucket",
    )
    _replay_table(spark, data_dir, "notifications", job)
    return get_export_outcomes(folder).drop("action", "reason")


def stream_object_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest version of each notified log object."""
    folder = RunFolder(spark, new_folder_path(spark, "ledger"))
    _replay_table(
        spark, data_dir, "notifications", partial(notified.object_ledger, folder=folder)
    )
    return notified.stored_ledger(folder)


def stream_daily_client_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact daily client statistics, accepting arbitrarily late data."""
    folder = RunFolder(spark, new_folder_path(spark, "live-stats"))
    _replay_table(
        spark, data_dir, "log_lines", partial(client_stats.daily_stats, folder=folder)
    )
    return stored_daily_stats(folder)


def stream_hourly_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly version counts that are finalised after two hours."""
    folder = RunFolder(spark, new_folder_path(spark, "hours"))
    logs = read_table(spark, data_dir, "access_logs").select(*_INDEX_COLUMNS)
    job = partial(client_stats.hourly_counts, folder=folder)
    replay_in_order(logs, object_start(col("object_key")), job)
    return client_stats.stored_hourly_counts(folder)


def stream_first_seen_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when and where each version, platform, CI list and cipher was first seen."""
    folder = RunFolder(spark, new_folder_path(spark, "first-seen"))
    job = partial(client_stats.first_seen, folder=folder)
    _replay_table(spark, data_dir, "access_logs", job, _INDEX_COLUMNS)
    return folder.read(client_stats.FIRST_SEEN).drop("run")


def stream_approx_unique_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain approximate daily unique client counts per tool version."""
    folder = RunFolder(spark, new_folder_path(spark, "estimates"))
    job = partial(client_stats.client_estimates, folder=folder)
    _replay_table(spark, data_dir, "access_logs", job, _INDEX_COLUMNS)
    return client_stats.stored_client_estimates(folder)


def stream_command_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct Bundler command runs from requests that may span multiple log objects."""
    folder = RunFolder(spark, new_folder_path(spark, "commands"))
    job = partial(commands.command_runs, folder=folder)
    _replay_table(spark, data_dir, "access_logs", job, _COMMAND_COLUMNS)
    return commands.stored_command_runs(folder)


def stream_download_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append enriched downloads to a date-partitioned table with exactly-once semantics."""
    folder = new_folder_path(spark, "downloads")
    name_lengths = read_table(spark, data_dir, "name_lengths")
    job = partial(downloads.download_table, name_lines=name_lengths, folder=folder)
    _replay_table(spark, data_dir, "access_logs", job, _DOWNLOAD_COLUMNS)
    return downloads.read_accepted_downloads(spark, folder)


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    job: Job,
    columns: Sequence[str] = ("*",),
) -> None:
    replay(
        read_table(spark, data_dir, name).select(*columns),
        table_path(data_dir, name),
        job,
    )
