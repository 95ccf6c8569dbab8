"""Load the per-object exports into a single downloads table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    from_json,
    inline,
    lit,
    nullif,
    split,
    substring,
)

from edgetally.jobs.object_exports import EMPTY_EXPORT
from edgetally.operators.export import DOCUMENT_SCHEMA
from edgetally.operators.faults import fail_on_fault
from edgetally.schemas import RELEASE_COLUMNS
from edgetally.sinks.run_folder import RunFolder, Table
from edgetally.sinks.tables import escape_partition_values, unescape_partition_values
from edgetally.sources.listing import list_objects
from edgetally.sources.log_files import read_object_lines

LOADED_LOGS = Table("loaded_logs", "log string", key=("log",))
DOWNLOADS = Table(
    "downloads", f"{DOCUMENT_SCHEMA}, log string, day string", partition_by=("day",)
)


def load_downloads(
    folder: RunFolder,
    export_root: str,
    prefixes: Sequence[str] = ("incremental", "backfill"),
) -> str:
    """Append the exports under ``prefixes`` for logs not yet loaded, and return the run ID.

    Logs are deduplicated by export key without the top-level folder, so a log exported under
    several prefixes is loaded once. The rows and the list of loaded logs are committed atomically.
    Empty exports are not marked as loaded, so a log whose export was cleared can be backfilled.
    """
    key = col("object_key")
    listings = (
        list_objects(folder.spark, export_root, f"{prefix}/") for prefix in prefixes
    )
    exports = (
        reduce(DataFrame.union, listings)
        .filter(key.endswith(".json.gz") & (col("size_bytes") != len(EMPTY_EXPORT)))
        .groupBy(split(key, "/", 2)[1].alias("log"))
        .agg(F.max(key).alias("file"))
    )
    with folder.run() as run:
        run.write(LOADED_LOGS, exports.join(folder.read(LOADED_LOGS), "log", "anti"))
        new_exports = exports.join(run.written(LOADED_LOGS), "log").withColumnRenamed(
            "log", "object_key"
        )
        lines = read_object_lines(new_exports, export_root, stored_as="file")
        lines = lines.withColumn("fault", nullif("status", lit("ok")))
        downloads = (
            fail_on_fault(lines, "fault", "object_key")
            .select(inline(array(from_json("line", DOCUMENT_SCHEMA))), key.alias("log"))
            .withColumn("day", substring("timestamp", 1, 10))
        )
        run.write(DOWNLOADS, escape_partition_values(downloads, ["day"]))
    return run.id


def read_downloads(folder: RunFolder) -> DataFrame:
    """Read every loaded download with its ``log``, its ``day`` and the ``run`` that loaded it."""
    return unescape_partition_values(folder.read(DOWNLOADS), ["day"])


def summarise_downloads(folder: RunFolder, since_run_id: str) -> DataFrame:
    """Aggregate by day and release. ``backfilled`` counts rows loaded after ``since_run_id``."""
    return (
        read_downloads(folder)
        .groupBy("day", *RELEASE_COLUMNS)
        .agg(
            count("*").alias("downloads"),
            count_if(col("run") > since_run_id).alias("backfilled"),
            count_if(col("user_agent.platform.os") == "linux").alias("linux_downloads"),
            F.sum("response_bytes").alias("response_bytes"),
            count_distinct("log").alias("logs"),
        )
    )
