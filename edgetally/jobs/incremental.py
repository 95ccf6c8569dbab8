"""Load tables incrementally as log objects are delivered.

Each ``load_`` function is idempotent and returns its run ID. It tracks the objects it has processed
and commits that state atomically with the data, so redelivered objects are never counted twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    substring,
    when,
    zeroifnull,
)

from edgetally.functions.keys import file_name
from edgetally.functions.legacy_agents import LEGACY_FIELDS
from edgetally.operators.client_stats import client_totals, daily_requests
from edgetally.operators.downloads import resolved_downloads
from edgetally.operators.enrich import with_request_time
from edgetally.operators.joins import keep_objects
from edgetally.operators.rollups import DATE_COLUMNS, flatten_requests
from edgetally.schemas import RELEASE_COLUMNS, REQUEST_COLUMNS, to_ddl
from edgetally.session import configured
from edgetally.sinks.run_folder import Run, RunFolder, Table
from edgetally.sinks.tables import escape_partition_values, unescape_partition_values
from edgetally.workspace import cached

LOADED_OBJECTS = Table("loaded_objects", "object_key string", key=("object_key",))
REQUESTS = Table(
    "requests",
    to_ddl(
        REQUEST_COLUMNS
        | dict.fromkeys((*LEGACY_FIELDS, "object_key", *DATE_COLUMNS), "string")
    ),
    partition_by=DATE_COLUMNS,
)
DAILY_CLIENTS = Table(
    "daily_clients",
    "day string, field string, value string, client string, date string",
    partition_by=("date",),
    key=("day", "field", "value", "client", "date"),
)
DAILY_STATS = Table(
    "daily_stats",
    "day string, field string, value string, total bigint, unique_clients bigint, date string",
    partition_by=("date",),
    replacing=True,
)
COUNTERS = Table(
    "download_counters",
    f"{to_ddl(RELEASE_COLUMNS)}, downloads bigint, first_download timestamp, last_download timestamp",
    replacing=True,
)

_STATS_KEY = ["day", "field", "value"]

_REQUEST_WRITE_CONF = {
    # Concurrent writers let a task with few day partitions write without buffering and sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Tasks with more days fall back to sorting, where rows take about 30 times their on-disk size.
    "spark.sql.files.maxPartitionBytes": "16m",
}


def load_requests(folder: RunFolder, logs: DataFrame) -> str:
    """Append new objects to the request table, adding late rows to their event-date partition.

    Nearly all rows have the same date as their object and are written without a shuffle. Only the
    remaining rows are shuffled, to avoid creating a small file per task in every date partition.
    """
    object_day = substring(file_name(col("object_key")), 1, 10)
    is_on_time = substring("timestamp", 1, 10) == object_day
    with folder.run() as run:
        requests = escape_partition_values(
            flatten_requests(_register_new_objects(run, logs), "object_key"),
            DATE_COLUMNS,
        )
        late_rows = requests.filter(~is_on_time).hint("rebalance", *DATE_COLUMNS)
        with configured(folder.spark, _REQUEST_WRITE_CONF):
            run.write(
                REQUESTS,
                requests.filter(is_on_time).unionByName(late_rows),
                rebalance=False,
            )
    return run.id


def request_table(folder: RunFolder) -> DataFrame:
    """Read the rows stored by :func:`load_requests`, each with its ``run``."""
    return unescape_partition_values(folder.read(REQUESTS), DATE_COLUMNS)


def summarise_request_table(folder: RunFolder, since_run_id: str) -> DataFrame:
    """Aggregate requests by day. ``added`` counts rows loaded after ``since_run_id``."""
    return (
        request_table(folder)
        .groupBy(*DATE_COLUMNS)
        .agg(
            count("*").alias("requests"),
            count_if(col("run") > since_run_id).alias("added"),
            count_distinct("object_key").alias("objects"),
            count("bundler").alias("bundler_requests"),
        )
    )


def load_daily_stats(folder: RunFolder, logs: DataFrame) -> str:
    """Merge new objects into the stored daily statistics."""
    with folder.run() as run:
        requests = daily_requests(_register_new_objects(run, logs))
        merge_daily_stats(run, requests.withColumn("day", col("day").cast("string")))
    return run.id


def merge_daily_stats(run: Run, requests: DataFrame) -> None:
    """Merge counted requests into the statistics, reading and writing only affected partitions.

    Distinct counts stay exact because each day's clients are stored in a separate, deduplicated,
    append-only table.
    """
    with cached(
        client_totals(requests, "day").withColumn("date", _date_partition())
    ) as totals:
        affected_dates = [
            row.date for row in totals.select("date").distinct().collect()
        ]
        known_clients = run.folder.read(DAILY_CLIENTS, affected_dates)
        run.write(
            DAILY_CLIENTS,
            totals.join(known_clients, [*_STATS_KEY, "client"], "anti"),
            affected_dates,
        )
        new_clients = run.written(DAILY_CLIENTS, affected_dates).withColumn(
            "unique_clients", lit(1)
        )
        merged = (
            run.folder.read(DAILY_STATS, affected_dates)
            .unionByName(totals, allowMissingColumns=True)
            .unionByName(new_clients, allowMissingColumns=True)
            .groupBy(*_STATS_KEY, "date")
            .agg(*(F.sum(name).alias(name) for name in ("total", "unique_clients")))
        )
        run.write(DAILY_STATS, merged)


def stored_daily_stats(folder: RunFolder) -> DataFrame:
    """Read the current ``total`` and ``unique_clients`` per day, field and value."""
    return folder.read(DAILY_STATS).drop("date", "run")


def get_daily_stats_changes(folder: RunFolder, since_run_id: str) -> DataFrame:
    """Label each statistics row ``inserted``, ``updated`` or ``kept`` since ``since_run_id``."""
    previous_total = col("earlier")
    snapshot = _read_as_of(folder, DAILY_STATS, since_run_id).select(
        *_STATS_KEY, col("total").alias("earlier")
    )
    change_type = (
        when(previous_total.isNull(), "inserted")
        .when(col("total") > previous_total, "updated")
        .otherwise("kept")
    )
    joined = stored_daily_stats(folder).join(snapshot, _STATS_KEY, "left")
    return joined.withColumn("change", change_type).drop("earlier")


def load_download_counters(
    folder: RunFolder, logs: DataFrame, name_lines: DataFrame
) -> str:
    """Add the downloads in new objects to the cumulative counters for each release."""
    with folder.run() as run:
        downloads = with_request_time(
            resolved_downloads(_register_new_objects(run, logs), name_lines)
        ).select(
            *RELEASE_COLUMNS,
            lit(1).alias("downloads"),
            col("request_time").alias("first_download"),
            col("request_time").alias("last_download"),
        )
        merged = (
            downloads.unionByName(folder.read(COUNTERS).drop("run"))
            .groupBy(*RELEASE_COLUMNS)
            .agg(
                F.sum("downloads").alias("downloads"),
                F.min("first_download").alias("first_download"),
                F.max("last_download").alias("last_download"),
            )
        )
        run.write(COUNTERS, merged)
    return run.id


def read_download_counters(folder: RunFolder, since_run_id: str) -> DataFrame:
    """Read the counters. ``added`` counts downloads loaded after ``since_run_id``."""
    join_keys = list(RELEASE_COLUMNS)
    snapshot = _read_as_of(folder, COUNTERS, since_run_id).select(
        *join_keys, col("downloads").alias("earlier")
    )
    added_downloads = (col("downloads") - zeroifnull("earlier")).alias("added")
    return (
        folder.read(COUNTERS)
        .join(snapshot, join_keys, "left")
        .select(
            *join_keys, "downloads", added_downloads, "first_download", "last_download"
        )
    )


def _register_new_objects(run: Run, logs: DataFrame) -> DataFrame:
    """Mark unprocessed objects as loaded and return their rows (all rows on the first run)."""
    input_keys = logs.select("object_key").distinct()
    run.write(
        LOADED_OBJECTS,
        input_keys.join(run.folder.read(LOADED_OBJECTS), "object_key", "anti"),
    )
    return (
        keep_objects(logs, run.written(LOADED_OBJECTS)) if run.folder.runs() else logs
    )


def _read_as_of(folder: RunFolder, table: Table, last_run_id: str) -> DataFrame:
    return folder.read(
        table, runs=[run_id for run_id in folder.runs() if run_id <= last_run_id]
    )


def _date_partition() -> Column:
    """Derive the partition value from the unvalidated ``day``. Invalid dates map to ``undated``."""
    return coalesce(col("day").try_cast("date").cast("string"), lit("undated"))
