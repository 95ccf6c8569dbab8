"""Restore logs from the archive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, sha2, when

from edgetally.operators.inventory import monthly_inventory, stored_logs
from edgetally.sinks.objects import write_files
from edgetally.sinks.run_folder import RunFolder, Table
from edgetally.sources.log_files import read_object_lines

RESTORE_LIST = Table("restore_list", "object_key string")
IGNORED_KEYS = Table("ignored_keys", "object_key string", replacing=True)


def plan_restore(listing: DataFrame, folder: RunFolder) -> DataFrame:
    """Append new keys to the restore list and return the backfill size per month.

    Keys without a month are also restored, but are reported separately instead of being counted.
    """
    logs = stored_logs(listing)
    with folder.run() as run:
        run.write(
            RESTORE_LIST, logs.join(folder.read(RESTORE_LIST), "object_key", "anti")
        )
        run.write(IGNORED_KEYS, logs.filter("year = ''"))
    return monthly_inventory(listing)


def restore_files(files: DataFrame, folder: str) -> DataFrame:
    """Write rows of ``object_key`` and ``content`` to a folder, and return the files' lines.

    Files are named by key hash, since keys such as ``a`` and ``a/b`` would conflict as paths.
    """
    key = col("object_key")
    file_name = concat_ws(
        ".", sha2(key, 256), lit("log"), when(key.endswith("gz"), "gz")
    )
    write_files(files.withColumn("object_key", file_name), folder)
    return read_object_lines(
        files.withColumn("file", file_name), folder, stored_as="file"
    )
