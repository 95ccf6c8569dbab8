"""Client-level and command-level reports."""

from pyspark.sql import DataFrame, SparkSession

from edgetally.jobs.sampling import run_client_panel
from edgetally.operators import clients, commands
from edgetally.sinks.tables import save_table
from edgetally.sources.tables import read_table
from edgetally.workspace import new_folder_path


def client_address_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each logged IP address to the canonical form that identifies its client."""
    return clients.address_catalog(read_table(spark, data_dir, "access_logs"))


def client_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each client's Ruby version history with validity intervals."""
    history = clients.version_history(read_table(spark, data_dir, "access_logs"))
    return save_table(history, new_folder_path(spark, "version-history"))


def client_upgrade_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise client transitions between Ruby series."""
    history = clients.version_history(read_table(spark, data_dir, "access_logs"))
    return clients.upgrade_paths(history)


def client_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly client retention, with cohorts defined by first-seen week."""
    return clients.retention_cohorts(read_table(spark, data_dir, "access_logs"))


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's requests."""
    return clients.sessionize(read_table(spark, data_dir, "access_logs"))


def client_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's peak per-minute request rate."""
    return clients.peak_rates(read_table(spark, data_dir, "access_logs"))


def client_panel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of clients and save all of their requests."""
    return run_client_panel(
        read_table(spark, data_dir, "access_logs"), new_folder_path(spark, "panel")
    )


def client_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IP addresses that share Bundler command runs."""
    return clients.address_groups(read_table(spark, data_dir, "access_logs"))


def bundler_command_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each Bundler command run from its requests."""
    return commands.command_runs(read_table(spark, data_dir, "access_logs"))


def count_once_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each Bundler command run makes exactly one counted request."""
    return commands.count_once_audit(bundler_command_runs(spark, data_dir))


def option_usage_by_command(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise option usage by Bundler command."""
    return commands.option_usage(bundler_command_runs(spark, data_dir))
