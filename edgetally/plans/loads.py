"""Incremental table loads in two runs: an initial load, then a run over the full input."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from edgetally.jobs import download_store, incremental
from edgetally.jobs.object_exports import export_objects
from edgetally.operators.inventory import stored_logs
from edgetally.operators.joins import keep_objects
from edgetally.operators.notifications import objects_to_process, parse_deliveries
from edgetally.plans.defaults import CUTOFF
from edgetally.sinks.run_folder import RunFolder
from edgetally.sources.tables import make_line_reader, read_table
from edgetally.workspace import checkpoint, new_folder_path


def request_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the request table and summarise it by day, showing rows added by the second run."""
    return incremental.summarise_request_table(
        *_run_incremental_load(spark, data_dir, incremental.load_requests)
    )


def daily_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily statistics and return them with the second run's changes."""
    stats = incremental.get_daily_stats_changes(
        *_run_incremental_load(spark, data_dir, incremental.load_daily_stats)
    )
    return stats.withColumn("day", col("day").cast("date"))


def download_counter_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert lifetime download counts per release and return them with the second run's deltas."""
    name_lengths = read_table(spark, data_dir, "name_lengths")
    load = partial(incremental.load_download_counters, name_lines=name_lengths)
    return incremental.read_download_counters(
        *_run_incremental_load(spark, data_dir, load)
    )


def download_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load downloads and summarise them by day and release, showing what a full backfill added."""
    export_folder = RunFolder(spark, new_folder_path(spark, "exports"))
    table_folder = RunFolder(spark, new_folder_path(spark, "downloads"))
    notified_objects = objects_to_process(
        parse_deliveries(read_table(spark, data_dir, "notifications"))
    )
    listed_objects = stored_logs(read_table(spark, data_dir, "log_objects"))
    pending_objects = checkpoint(
        notified_objects.union(listed_objects.select("object_key", lit("backfill")))
    )
    root = f"{export_folder.path}/bucket"
    name_lengths = read_table(spark, data_dir, "name_lengths")
    with export_folder.run() as run:
        export_objects(
            run, pending_objects, make_line_reader(spark, data_dir), name_lengths, root
        )
    first_run = download_store.load_downloads(table_folder, root, ["incremental"])
    download_store.load_downloads(table_folder, root)
    return download_store.summarise_downloads(table_folder, first_run)


def _run_incremental_load(
    spark: SparkSession, data_dir: str, load: Callable[[RunFolder, DataFrame], str]
) -> tuple[RunFolder, str]:
    logs = read_table(spark, data_dir, "access_logs")
    initial_objects = read_table(spark, data_dir, "log_objects").filter(
        col("last_modified") < CUTOFF
    )
    folder = RunFolder(spark, new_folder_path(spark, "load"))
    first_run = load(folder, keep_objects(logs, initial_objects))
    load(folder, logs)
    return folder, first_run
