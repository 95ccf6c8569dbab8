"""Reports on the log bucket and its event notifications."""

from pyspark.sql import DataFrame, SparkSession

from edgetally.jobs.archive import plan_restore
from edgetally.jobs.object_exports import read_backfilled_releases, run_backfill
from edgetally.jobs.validation import run_manifest
from edgetally.operators import inventory, notifications
from edgetally.plans.defaults import ARCHIVE_START, RUN_DATE
from edgetally.sinks.run_folder import RunFolder
from edgetally.sinks.tables import save_table
from edgetally.sources.tables import make_line_reader, read_table
from edgetally.workspace import new_folder_path


def log_inventory_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise stored log counts and bytes by month to size a backfill."""
    folder = RunFolder(spark, new_folder_path(spark, "restore"))
    return plan_restore(read_table(spark, data_dir, "log_objects"), folder)


def log_file_sample_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one random log file for each of about 100 dates across the archive."""
    listing = read_table(spark, data_dir, "log_objects")
    sampled_logs = inventory.sample_by_date(
        listing, ARCHIVE_START, RUN_DATE, samples=100, seed=0
    )
    return save_table(sampled_logs, new_folder_path(spark, "file-sample"))


def output_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the output keys for each stored log's statistics document and download export."""
    return inventory.output_keys(
        read_table(spark, data_dir, "log_objects"), "incremental"
    )


def missing_stats_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logs to reprocess because their statistics document is missing or stale."""
    logs_to_reprocess = inventory.find_logs_needing_stats(
        read_table(spark, data_dir, "log_objects")
    )
    return save_table(logs_to_reprocess, new_folder_path(spark, "catch-up"))


def notification_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per notified object, with its decoded key and processing action."""
    return run_manifest(
        read_table(spark, data_dir, "notifications"), new_folder_path(spark, "manifest")
    )


def notification_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile notifications with the bucket listing, reporting logs found in either or both."""
    events = notifications.parse_deliveries(
        read_table(spark, data_dir, "notifications")
    )
    return notifications.reconcile(events, read_table(spark, data_dir, "log_objects"))


def backfill_download_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill exports for logs restored from the archive and return downloads per release."""
    folder = RunFolder(spark, new_folder_path(spark, "backfill"))
    run_backfill(
        read_table(spark, data_dir, "notifications"),
        make_line_reader(spark, data_dir),
        read_table(spark, data_dir, "name_lengths"),
        folder,
        destination=f"{folder.path}/bucket",
    )
    return read_backfilled_releases(folder)
