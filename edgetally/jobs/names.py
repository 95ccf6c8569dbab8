"""Load, validate and refresh the lookup table of package name lengths."""

from pyspark.sql import DataFrame, SparkSession

from edgetally.operators.downloads import (
    extract_downloads,
    fatal_outcome,
    build_name_table,
    upsert_names,
    unresolved_names,
)
from edgetally.operators.faults import fail_on_fault
from edgetally.sinks.run_folder import RunFolder, Table
from edgetally.sinks.tables import save_table
from edgetally.sources.name_table import read_name_csv, write_name_csv

NAMES = Table(
    "names",
    "full_name string, name_length int, version_length int, change string",
    replacing=True,
)


def run_name_load(spark: SparkSession, csv_path: str, path: str) -> DataFrame:
    """Load the CSV file into a lookup table with one row per name."""
    return save_table(build_name_table(read_name_csv(spark, csv_path)), path)


def run_name_refresh(
    logs: DataFrame, name_lines: DataFrame, folder: RunFolder, csv_path: str
) -> DataFrame:
    """Upsert names derived from ``logs`` into the stored table and publish it as CSV.

    ``name_lines`` is only read on the first run, to seed the table.
    """
    existing_names = (
        folder.read(NAMES) if folder.runs() else build_name_table(name_lines)
    )
    with folder.run() as run:
        run.write(NAMES, upsert_names(existing_names, logs))
    refreshed_names = folder.read(NAMES).drop("run")
    write_name_csv(refreshed_names, csv_path)
    return refreshed_names


def check_names(
    logs: DataFrame, name_lines: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Return unresolved download names. With ``strict``, fail if any has a fatal outcome."""
    unresolved = unresolved_names(extract_downloads(logs, name_lines))
    if strict:
        unresolved = unresolved.withColumn("fault", fatal_outcome())
        unresolved = fail_on_fault(
            unresolved, "fault", "full_name", "first_object"
        ).drop("fault")
    return unresolved
