"""Reports on all requests: rollups, ad-hoc SQL, CDN performance and log data quality."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from edgetally.jobs import adhoc, sampling
from edgetally.jobs.validation import run_resend_deduplication
from edgetally.operators import quality, rollups, serving, sketches
from edgetally.plans.defaults import DOWNLOAD_HOST
from edgetally.sinks.tables import save_table
from edgetally.sources.catalog import register_log_table
from edgetally.sources.tables import read_table, table_path
from edgetally.workspace import new_folder_path


def daily_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all requests per day by tool version, platform, CI system, host and TLS version."""
    counts = rollups.daily_rollups(
        read_table(spark, data_dir, "access_logs"), DOWNLOAD_HOST
    )
    return save_table(counts, new_folder_path(spark, "rollups"))


def sampled_daily_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily rollups from a 1-in-4000 sample of requests."""
    path = new_folder_path(spark, "sampled-rollups")
    return sampling.run_sampled_rollups(
        _register_access_logs(spark, data_dir), path, DOWNLOAD_HOST
    )


def sampled_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a 1-in-1000 sample of requests with parsed user agents, partitioned by date."""
    path = new_folder_path(spark, "sampled-requests")
    return sampling.run_sampled_requests(_register_access_logs(spark, data_dir), path)


def adhoc_sql_bundler_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the user agents of Bundler index requests with SQL on an external JSON Lines table."""
    folder = new_folder_path(spark, "adhoc")
    location = f"{folder}/json"
    read_table(spark, data_dir, "access_logs").write.json(
        location, compression="snappy"
    )
    statement = adhoc.BUNDLER_INDEX_AGENTS
    return adhoc.run_sql(
        spark, location, statement, f"{folder}/result", _table_name(location)
    )


def cache_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cache hit rates per data center, by requests and by bytes."""
    return serving.cache_efficiency(read_table(spark, data_dir, "access_logs"))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per data center for cache hits and misses."""
    return serving.latency_percentiles(read_table(spark, data_dir, "access_logs"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles per data center and overall."""
    return sketches.latency_estimates(read_table(spark, data_dir, "access_logs"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses and paths that account for at least 0.5% of all traffic."""
    logs = read_table(spark, data_dir, "access_logs")
    return sketches.heavy_hitters(logs, ("client_ip", "request_path"))


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of elevated hourly server errors per data center."""
    return serving.error_incidents(read_table(spark, data_dir, "access_logs"))


def legacy_tls_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which clients would be blocked by requiring TLS 1.2 or later."""
    return serving.legacy_tls_exposure(read_table(spark, data_dir, "access_logs"))


def log_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile log column completeness per data center."""
    return quality.column_profile(read_table(spark, data_dir, "access_logs"))


def log_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between request time and delivery to storage, by day."""
    logs = read_table(spark, data_dir, "access_logs")
    return quality.delivery_lag(logs, read_table(spark, data_dir, "log_objects"))


def resent_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows per object that the CDN had already delivered in another object."""
    logs = read_table(spark, data_dir, "access_logs")
    return run_resend_deduplication(logs, new_folder_path(spark, "resends"))


def _register_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    location = table_path(data_dir, "access_logs")
    return register_log_table(spark, _table_name(location), location, "parquet")


def _table_name(location: str) -> str:
    """Derive a table name per location, so plans over different folders can share a catalog."""
    return f"access_logs_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
