"""Tool and runtime usage reports, based on the counted index requests."""

from pyspark.sql import DataFrame, SparkSession

from edgetally.jobs.validation import run_request_validation
from edgetally.operators import adoption, client_stats, sketches
from edgetally.sinks.tables import save_table
from edgetally.sources.tables import read_table
from edgetally.workspace import new_folder_path


def counted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index requests that each represent one tool run, with client and versions."""
    logs = read_table(spark, data_dir, "access_logs")
    return run_request_validation(logs, new_folder_path(spark, "rejected-requests"))


def hourly_client_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and exact unique clients per hour and tool version."""
    return client_stats.hourly_stats(read_table(spark, data_dir, "access_logs"))


def period_client_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact client statistics per day, week and month."""
    return client_stats.period_stats(read_table(spark, data_dir, "access_logs"))


def daily_extra_field_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics for fields that are not counted by default."""
    return client_stats.extra_field_stats(read_table(spark, data_dir, "access_logs"))


def rolling_unique_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active client counts per tool version."""
    return client_stats.rolling_clients(read_table(spark, data_dir, "access_logs"))


def ruby_version_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each Ruby series' weekly share of CI and non-CI tool runs."""
    return adoption.ruby_share(read_table(spark, data_dir, "access_logs"))


def tool_version_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by combination of Ruby, RubyGems and Bundler series, with all subtotals."""
    return adoption.version_matrix(read_table(spark, data_dir, "access_logs"))


def ci_system_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily usage per CI system."""
    return adoption.ci_usage(read_table(spark, data_dir, "access_logs"))


def platform_family_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly distribution of OS families and CPU architectures."""
    return adoption.platform_trend(read_table(spark, data_dir, "access_logs"))


def approx_period_unique_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique clients per day, week and month from persisted daily sketches."""
    daily_sketches = sketches.daily_sketches(read_table(spark, data_dir, "access_logs"))
    return sketches.period_estimates(
        save_table(daily_sketches, new_folder_path(spark, "daily-sketches"))
    )


def approx_version_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the client overlap between pairs of Ruby series from sketches."""
    audience_sketches = sketches.audience_sketches(
        read_table(spark, data_dir, "access_logs")
    )
    return sketches.audience_overlap(
        save_table(audience_sketches, new_folder_path(spark, "audiences"))
    )
