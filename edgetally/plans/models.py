"""Model training and scoring on the access log table."""

from pyspark.sql import DataFrame, SparkSession

from edgetally.models import (
    agent_families,
    ci_classifier,
    forecast,
    inflation,
    recommendations,
)
from edgetally.models.segments import segment_clients
from edgetally.operators.downloads import resolved_downloads
from edgetally.plans.defaults import CUTOFF, FORECAST_START
from edgetally.sources.tables import read_table
from edgetally.workspace import new_folder_path


def ci_traffic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent Bundler command ran in CI."""
    logs = read_table(spark, data_dir, "access_logs")
    return ci_classifier.classify_runs(
        logs, CUTOFF, new_folder_path(spark, "ci-classifier")
    )


def download_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a one-week forecast of daily downloads per package against actuals."""
    folder = new_folder_path(spark, "forecast")
    return forecast.backtest(
        _read_resolved_downloads(spark, data_dir), FORECAST_START, folder
    )


def related_gem_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten packages per client and flag those the client later downloaded."""
    folder = new_folder_path(spark, "recommendations")
    return recommendations.backtest(
        _read_resolved_downloads(spark, data_dir), CUTOFF, folder
    )


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's behavioural features and cluster assignment."""
    logs = read_table(spark, data_dir, "access_logs")
    return segment_clients(logs, new_folder_path(spark, "segments"))


def agent_family_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user agents that match no specific pattern into families and suggest patterns."""
    return agent_families.discover_families(read_table(spark, data_dir, "access_logs"))


def inflated_download_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily downloads per package, excluding automated and coordinated traffic."""
    logs = read_table(spark, data_dir, "access_logs")
    return inflation.corrected_downloads(
        _read_resolved_downloads(spark, data_dir), logs
    )


def _read_resolved_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = read_table(spark, data_dir, "access_logs")
    return resolved_downloads(logs, read_table(spark, data_dir, "name_lengths"))
