"""Streaming jobs driven by storage notifications.

Notifications are delivered at least once and in any order. A repeated notification may indicate a
re-upload, so the object is reprocessed and its output is overwritten.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    max_by,
    struct,
    substring,
)
from pyspark.sql.streaming import DataStreamWriter

from edgetally.functions.keys import object_start
from edgetally.functions.times import utc_day
from edgetally.jobs.object_exports import export_objects
from edgetally.jobs.object_stats import publish_object_stats
from edgetally.operators.notifications import (
    POSITION_COLUMNS,
    created_or_restored_events,
    objects_to_process,
    parse_deliveries,
)
from edgetally.sinks.run_folder import Run, RunFolder, Table
from edgetally.sources.log_files import LineReader
from edgetally.workspace import cached

# All received events. Invalid ones are dead-lettered; see ``notifications.dead_letter_events``.
EVENTS = Table(
    "events",
    "delivery_id bigint, outer_pos int, inner_pos int, bucket string, object_key string, "
    "action string, fault string, text string",
)
LEDGER = Table(
    "ledger",
    "object_key string, action string, sequencer string, deliveries bigint, received_at timestamp, "
    "delivery_id bigint, outer_pos int, inner_pos int, etag string, month string",
    partition_by=("month",),
    replacing=True,
)


def object_stats(
    deliveries: DataFrame,
    read_lines: LineReader,
    folder: RunFolder,
    destination: str,
    *,
    allow_backfill: bool = False,
    by_bucket: bool = False,
    strict: bool = False,
) -> DataStreamWriter:
    """Write a daily statistics document to ``destination`` for each object in the notifications."""

    def process_objects(run: Run, pending_df: DataFrame) -> None:
        publish_object_stats(
            run, pending_df, read_lines, destination, by_bucket=by_bucket, strict=strict
        )

    events_df = parse_deliveries(deliveries, strict=strict)
    return _process_pending_objects(
        events_df,
        folder,
        process_objects,
        allow_backfill=allow_backfill,
        by_bucket=by_bucket,
    )


def object_exports(
    deliveries: DataFrame,
    read_lines: LineReader,
    name_lines: DataFrame,
    folder: RunFolder,
    destination: str,
    *,
    allow_backfill: bool = False,
    by_bucket: bool = False,
    strict: bool = False,
) -> DataStreamWriter:
    """Export downloads to ``destination`` as one gzip file per object in the notifications."""

    def process_objects(run: Run, pending_df: DataFrame) -> None:
        export_objects(
            run, pending_df, read_lines, name_lines, destination, by_bucket=by_bucket
        )

    events_df = parse_deliveries(deliveries, strict=strict)
    return _process_pending_objects(
        events_df,
        folder,
        process_objects,
        allow_backfill=allow_backfill,
        by_bucket=by_bucket,
    )


def object_ledger(deliveries: DataFrame, folder: RunFolder) -> DataStreamWriter:
    """Upsert notification events into a ledger with one row per object version.

    The table is partitioned by the object key's month, so a batch only rewrites affected months.
    """

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        with cached(batch_df):
            affected_months = [
                row.month for row in batch_df.select("month").distinct().collect()
            ]
            merged_df = (
                folder.read(LEDGER, affected_months)
                .unionByName(batch_df, allowMissingColumns=True)
                .groupBy("month", "object_key", "action", "sequencer")
                .agg(
                    F.sum("deliveries").alias("deliveries"),
                    F.min("received_at").alias("received_at"),
                    F.max(struct(*POSITION_COLUMNS, "etag")).alias("last"),
                )
            )
            run.write(LEDGER, merged_df.select("*", "last.*"))

    month = substring(utc_day(object_start(col("object_key"))).cast("string"), 1, 7)
    events_df = created_or_restored_events(parse_deliveries(deliveries)).withColumns(
        {"month": coalesce(month, lit("undated")), "deliveries": lit(1)}
    )
    return folder.each_batch(events_df, process_batch)


def stored_ledger(folder: RunFolder) -> DataFrame:
    """Return one row per object and action, with the ``etag`` of the highest sequencer."""
    sequencer_order = struct(length("sequencer"), "sequencer")
    return (
        folder.read(LEDGER)
        .groupBy("object_key", "action")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("sequencer").alias("versions"),
            F.min("received_at").alias("first_received_at"),
            max_by("etag", sequencer_order).alias("etag"),
        )
    )


def _process_pending_objects(
    events_df: DataFrame,
    folder: RunFolder,
    process_objects: Callable[[Run, DataFrame], None],
    **options: bool,
) -> DataStreamWriter:
    def process_batch(run: Run, batch_df: DataFrame) -> None:
        run.write(EVENTS, batch_df)
        process_objects(run, objects_to_process(run.written(EVENTS), **options))

    return folder.each_batch(events_df, process_batch)
