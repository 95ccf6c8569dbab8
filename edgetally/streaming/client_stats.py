"""Streaming jobs that incrementally update client statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    hll_sketch_estimate,
    lit,
    struct,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from edgetally.functions.keys import object_start
from edgetally.functions.times import HOUR, utc_hour
from edgetally.jobs.incremental import merge_daily_stats
from edgetally.operators.client_stats import unpivot_fields
from edgetally.operators.counted import (
    STATS_FIELDS,
    VERSION_FIELDS,
    counted_lines,
    counted_requests,
    rejected_lines,
    validate_and_project_lines,
)
from edgetally.operators.enrich import with_columns_computed_once
from edgetally.operators.sketches import daily_sketches
from edgetally.sinks.run_folder import Run, RunFolder, Table
from edgetally.workspace import cached

_HOURLY_SCHEMA = "hour timestamp, field string, value string, total bigint"
_FIRST_SEEN_SCHEMA = (
    "field string, value string, first_seen timestamp, first_object string"
)

REJECTED_LINES = Table(
    "rejected_lines", "object_key string, line_no bigint, fault string, line string"
)
OPEN_HOURS = Table("open_hours", _HOURLY_SCHEMA, replacing=True)
FINAL_HOURS = Table("final_hours", _HOURLY_SCHEMA)
LATE_REQUESTS = Table(
    "late_requests",
    "object_key string, request_time timestamp, client string, request_path string, "
    "bundler string, rubygems string, ruby string",
)
FIRST_SEEN = Table("first_seen", _FIRST_SEEN_SCHEMA, replacing=True)
ANNOUNCEMENTS = Table("announcements", _FIRST_SEEN_SCHEMA)
ESTIMATES = Table(
    "client_estimates",
    "day date, field string, value string, total bigint, approx_clients bigint",
    key=("day", "field", "value"),
)


def daily_stats(
    lines: DataFrame, folder: RunFolder, *, strict: bool = False
) -> DataStreamWriter:
    """Maintain exact daily statistics from raw lines; read them with ``stored_daily_stats``.

    A restored log can update a date from years ago, so each day's clients are kept in a table
    rather than the state store. Inactive days then add no processing cost.
    """

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        with cached(batch_df):
            run.write(REJECTED_LINES, rejected_lines(batch_df))
            merge_daily_stats(run, counted_lines(batch_df))

    return folder.each_batch(
        validate_and_project_lines(lines, strict=strict), process_batch
    )


def hourly_counts(
    logs: DataFrame, folder: RunFolder, grace: int = 2 * HOUR
) -> DataStreamWriter:
    """Count tool versions in hourly windows, finalizing each ``grace`` seconds after it ends.

    Time advances with the start times of incoming objects. A watermark on request time could be
    advanced by a single skewed clock, would depend on batch boundaries, and would drop late rows
    instead of routing them to a separate table. Only open windows are carried between batches.
    """
    close_time = unix_seconds("hour") + HOUR + grace
    is_on_time = coalesce(col("arrived") <= close_time, lit(False))

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        with cached(batch_df):
            latest_arrival = lit(batch_df.agg(F.max("arrived")).first()[0]).cast(
                "bigint"
            )
            run.write(LATE_REQUESTS, batch_df.filter(~is_on_time))
            counts_df = (
                unpivot_fields(batch_df.filter(is_on_time), VERSION_FIELDS, "hour")
                .withColumn("total", lit(1))
                .unionByName(folder.read(OPEN_HOURS).drop("run"))
            )
            is_final = coalesce(latest_arrival > close_time, lit(False))
            with cached(_sum_hourly_counts(counts_df)) as hourly_df:
                run.write(FINAL_HOURS, hourly_df.filter(is_final))
                run.write(OPEN_HOURS, hourly_df.filter(~is_final))

    requests_df = with_columns_computed_once(
        counted_requests(logs, VERSION_FIELDS),
        hour=utc_hour("request_time"),
        arrived=unix_seconds(object_start(col("object_key"))),
    )
    return folder.each_batch(requests_df, process_batch)


def stored_hourly_counts(folder: RunFolder) -> DataFrame:
    """Sum finalized and open hourly counts. Out-of-order objects can add to finalized hours."""
    return _sum_hourly_counts(
        folder.read(FINAL_HOURS).unionByName(folder.read(OPEN_HOURS))
    )


def first_seen(logs: DataFrame, folder: RunFolder) -> DataStreamWriter:
    """Emit each new value once, and update its first occurrence if earlier records arrive."""

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        seen_df = folder.read(FIRST_SEEN).drop("run")
        earliest = F.min(struct("first_seen", "first_object")).alias("earliest")
        merged_df = (
            seen_df.unionByName(batch_df).groupBy("field", "value").agg(earliest)
        )
        run.write(FIRST_SEEN, merged_df.select("field", "value", "earliest.*"))
        run.write(
            ANNOUNCEMENTS,
            run.written(FIRST_SEEN).join(seen_df, ["field", "value"], "anti"),
        )

    requests_df = counted_requests(logs).withColumnsRenamed(
        {"request_time": "first_seen", "object_key": "first_object"}
    )
    occurrences_df = unpivot_fields(
        requests_df, STATS_FIELDS, "first_seen", "first_object"
    )
    return folder.each_batch(occurrences_df, process_batch)


def client_estimates(logs: DataFrame, folder: RunFolder) -> DataStreamWriter:
    """Estimate daily distinct clients per tool version. State is one bounded HLL sketch per key."""
    estimates_df = daily_sketches(logs, VERSION_FIELDS).withColumn(
        "approx_clients", hll_sketch_estimate("sketch")
    )
    return folder.append_updates(estimates_df.drop("sketch"), ESTIMATES)


def stored_client_estimates(folder: RunFolder) -> DataFrame:
    """Return the latest estimate for each day, field and value."""
    return folder.read(ESTIMATES).drop("run")


def _sum_hourly_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("hour", "field", "value").agg(
        F.sum("total").alias("total")
    )
