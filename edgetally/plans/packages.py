"""Package download reports and the name lookup table they depend on."""

from pyspark.sql import DataFrame, SparkSession

from edgetally.jobs import names
from edgetally.operators import packages
from edgetally.operators.baskets import co_downloads
from edgetally.operators.downloads import extract_downloads, resolved_downloads
from edgetally.operators.graphs import page_rank
from edgetally.sinks.run_folder import RunFolder
from edgetally.sources.name_table import write_name_csv
from edgetally.sources.tables import read_table
from edgetally.workspace import new_folder_path


def name_lengths_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the name length lookup table from its published format, gzipped CSV."""
    folder = new_folder_path(spark, "name-load")
    write_name_csv(
        read_table(spark, data_dir, "name_lengths"), f"{folder}/csv", order="line_no"
    )
    return names.run_name_load(spark, f"{folder}/csv", f"{folder}/table")


def name_lengths_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the name lookup table from downloads with explicit release fields."""
    folder = RunFolder(spark, new_folder_path(spark, "name-refresh"))
    return names.run_name_refresh(
        *_read_inputs(spark, data_dir), folder, f"{folder.path}/csv"
    )


def download_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's package, version, platform and name resolution outcome."""
    return extract_downloads(*_read_inputs(spark, data_dir)).select(
        "timestamp",
        "full_name",
        "response_status",
        "outcome",
        "gem",
        "version",
        "platform",
    )


def unresolved_download_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find download names that fail the export or are dropped from it."""
    return names.check_names(*_read_inputs(spark, data_dir))


def gem_daily_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily downloads, unique downloaders and a running total per package."""
    return packages.daily_downloads(_read_resolved_downloads(spark, data_dir))


def top_gems_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 packages by downloads, with their previous week's rank."""
    return packages.weekly_top_gems(_read_resolved_downloads(spark, data_dir))


def gem_runtime_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of downloads a package would retain by requiring a given Ruby series."""
    return packages.runtime_support(_read_resolved_downloads(spark, data_dir))


def gem_download_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each package's downloads by source: CI, package tools and other clients."""
    return packages.download_sources(_read_resolved_downloads(spark, data_dir))


def release_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly each version gains share of its package's downloads."""
    return packages.release_adoption(_read_resolved_downloads(spark, data_dir))


def native_build_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client platforms that still compile packages which have precompiled builds."""
    return packages.native_build_gaps(_read_resolved_downloads(spark, data_dir))


def downloads_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up downloads, bytes and distinct packages by city, country, continent and overall."""
    return packages.geography(_read_resolved_downloads(spark, data_dir))


def download_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each package's daily downloads relative to the preceding week."""
    return packages.detect_spikes(_read_resolved_downloads(spark, data_dir))


def dependency_api_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the packages that are still queried through the dependency API."""
    return packages.dependency_demand(read_table(spark, data_dir, "access_logs"))


def gem_co_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find package pairs installed by the same Bundler command runs."""
    return co_downloads(_read_resolved_downloads(spark, data_dir))


def gem_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each package's PageRank in the co-download graph."""
    edges = gem_co_downloads(spark, data_dir).select("gem_a", "gem_b", "together")
    return page_rank(edges).withColumnRenamed("node", "gem")


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "access_logs"), read_table(
        spark, data_dir, "name_lengths"
    )


def _read_resolved_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolved_downloads(*_read_inputs(spark, data_dir))
