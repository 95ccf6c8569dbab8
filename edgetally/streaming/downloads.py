"""Append downloads to a date-partitioned table as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from edgetally.functions.times import utc_day, utc_time
from edgetally.operators.downloads import extract_downloads, fatal_outcome
from edgetally.operators.enrich import with_agent, with_platform
from edgetally.schemas import RELEASE_COLUMNS, to_ddl
from edgetally.sinks.tables import quarantine_status

_COLUMNS = {
    "object_key": "string",
    "timestamp": "string",
    "day": "date",
    **RELEASE_COLUMNS,
    "response_status": "int",
    "agent_name": "string",
    "ruby": "string",
    "os": "string",
}
_STORED_COLUMNS = _COLUMNS | {
    "full_name": "string",
    "fault": "string",
    "kind": "string",
}


def download_table(
    logs: DataFrame, name_lines: DataFrame, folder: str
) -> DataStreamWriter:
    """Write downloads to ``kind=accepted/day=...``, and unresolvable ones to ``kind=quarantine``.

    The job has no state and no shuffle. Spark's file sink makes each row visible exactly once.
    """
    downloads_df = extract_downloads(logs, name_lines).filter("outcome != 'dropped'")
    downloads_df = with_agent(
        downloads_df, "agent_name", "ruby", agent_platform="platform"
    )
    return (
        with_platform(downloads_df, "agent_platform")
        .withColumns(
            {"day": utc_day(utc_time(col("timestamp"))), "fault": fatal_outcome()}
        )
        .withColumn("kind", quarantine_status("fault"))
        .select(*_STORED_COLUMNS)
        .writeStream.format("parquet")
        .partitionBy("kind", "day")
        .options(path=f"{folder}/downloads", checkpointLocation=f"{folder}/_checkpoint")
    )


def read_accepted_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the resolved downloads from all committed batches."""
    return (
        _read_download_table(spark, folder)
        .filter("kind = 'accepted'")
        .select(*_COLUMNS)
    )


def read_quarantined_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the downloads that could not be resolved, with their outcome in ``fault``."""
    quarantined_df = _read_download_table(spark, folder).filter("kind = 'quarantine'")
    return quarantined_df.select(
        "object_key", "timestamp", "full_name", "response_status", "fault"
    )


def _read_download_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(to_ddl(_STORED_COLUMNS)).parquet(f"{folder}/downloads")
