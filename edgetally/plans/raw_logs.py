"""Reports on raw log lines and stored log files."""

from pyspark.sql import DataFrame, SparkSession

from edgetally.jobs import archive, export, stats, validation
from edgetally.operators.client_stats import merge_partials
from edgetally.operators.quality import schema_drift
from edgetally.sources.tables import read_lines, read_table, table_path
from edgetally.workspace import new_folder_path


def daily_client_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests and exact unique clients by tool version, platform, CI system and cipher."""
    lines = read_lines(spark, data_dir)
    input_paths = [table_path(data_dir, "log_lines")]
    return stats.run_daily_stats(
        lines, new_folder_path(spark, "daily-stats"), input_paths
    )


def daily_stats_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish client statistics as one nested JSON document per day."""
    daily_stats = stats.compute_daily_stats(read_lines(spark, data_dir))
    return stats.publish_day_documents(
        daily_stats, new_folder_path(spark, "day-documents")
    )


def daily_stats_merge_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge persisted per-object partial aggregates into exact daily statistics."""
    lines = read_lines(spark, data_dir)
    return merge_partials(
        stats.write_partial_aggregates(lines, new_folder_path(spark, "partial-stats"))
    )


def unknown_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log lines whose user agent matches no known pattern."""
    lines = read_lines(spark, data_dir)
    return stats.run_unknown_agents(lines, new_folder_path(spark, "unknown-agents"))


def user_agent_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for each Bundler user agent field."""
    lines = read_lines(spark, data_dir)
    return stats.run_histograms(lines, new_folder_path(spark, "histograms"))


def download_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one enriched row per download, without IP addresses, and read the result back."""
    lines = read_lines(spark, data_dir)
    name_lengths = read_table(spark, data_dir, "name_lengths")
    return export.run_export(lines, name_lengths, new_folder_path(spark, "export"))


def download_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact JSON of each exported download, with lineage to its source line."""
    lines = read_lines(spark, data_dir)
    name_lengths = read_table(spark, data_dir, "name_lengths")
    return export.run_export_with_lineage(
        lines, name_lengths, new_folder_path(spark, "traced-export")
    )


def log_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines that the statistics or export job must reject, with rejection reasons."""
    lines = read_lines(spark, data_dir)
    return validation.run_validation(lines, new_folder_path(spark, "validation")).drop(
        "line"
    )


def log_line_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw log lines into a typed request table with row-level lineage."""
    lines = read_lines(spark, data_dir)
    return validation.run_decoding(lines, new_folder_path(spark, "typed-requests"))


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields and types observed in each month's log lines."""
    return schema_drift(read_lines(spark, data_dir))


def stored_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore archived log files to a folder and read them as numbered lines."""
    files = read_table(spark, data_dir, "log_files")
    return archive.restore_files(files, new_folder_path(spark, "restored-files"))


def stored_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily client statistics end to end from compressed archived log files."""
    input_paths = [table_path(data_dir, "log_files")]
    lines = stored_file_lines(spark, data_dir)
    return stats.run_daily_stats(
        lines, new_folder_path(spark, "file-stats"), input_paths
    )


def stored_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export downloads from archived log files, with gzip input and output."""
    lines = stored_file_lines(spark, data_dir)
    name_lengths = read_table(spark, data_dir, "name_lengths")
    return export.run_export(
        lines, name_lengths, new_folder_path(spark, "file-export"), gzip=True
    )
