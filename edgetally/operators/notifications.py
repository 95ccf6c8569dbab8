"""Parse storage notifications for log objects and assign an action to each event.

A payload contains queue messages, each a nested JSON string containing storage events. An event's
``action`` is ``incremental`` for a new object and ``backfill`` for one restored from the archive.
Incomplete events are marked ``skipped``, other event types ``unexpected``, and keys that do not
decode to UTF-8 ``bad_key``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    posexplode_outer,
    size,
    to_json,
    when,
    zeroifnull,
)

from edgetally.functions.json_text import json_string, parse_strict_json
from edgetally.functions.keys import LOG_PREFIX, decode_key, build_bucket_path
from edgetally.operators.enrich import with_columns_computed_once
from edgetally.operators.faults import fail_on_fault

# Object store event names for created and restored objects.
CREATED_EVENTS = (
    "ObjectCreated:Put",
    "ObjectCreated:Post",
    "ObjectCreated:Copy",
    "ObjectCreated:CompleteMultipartUpload",
)
RESTORED_EVENT = "ObjectRestore:Completed"

POSITION_COLUMNS = ("delivery_id", "outer_pos", "inner_pos")
MANIFEST_COLUMNS = (*POSITION_COLUMNS, "event_name", "bucket", "object_key", "action")


def parse_deliveries(deliveries: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse deliveries into one row per storage event.

    Each malformed payload or message yields one row with a null ``action``. Error rows include a
    ``fault`` and the offending ``text``. With ``strict``, fail on unexpected events and bad keys.
    """
    envelope = col("envelope")
    event = col("event")
    message = json_string(envelope, ".Sns.Message")
    messages = with_columns_computed_once(
        _explode_records(deliveries, "payload", "outer_pos", "envelope"),
        message=message,
        no_message=when(message.isNull(), to_json(envelope)),
    )
    events = with_columns_computed_once(
        _explode_records(messages, "message", "inner_pos", "event"),
        event_name=json_string(event, ".eventName"),
        bucket=json_string(event, ".s3.bucket.name"),
        raw_key=json_string(event, ".s3.object.key"),
        etag=json_string(event, ".s3.object.eTag"),
        sequencer=json_string(event, ".s3.object.sequencer"),
    )
    events = with_columns_computed_once(events, object_key=decode_key(col("raw_key")))

    event_name = col("event_name")
    action = col("action")
    events = events.withColumn(
        "action",
        when(col("inner_pos").isNull(), None)
        .when(event_name.isNull(), "skipped")
        .when(~event_name.isin(*CREATED_EVENTS, RESTORED_EVENT), "unexpected")
        .when(col("bucket").isNull() | col("raw_key").isNull(), "skipped")
        .when(col("object_key").isNull(), "bad_key")
        .when(event_name == RESTORED_EVENT, "backfill")
        .otherwise("incremental"),
    ).withColumn("fault", when(action.isin("unexpected", "bad_key"), action))
    if strict:
        events = fail_on_fault(
            events, "fault", *POSITION_COLUMNS, "event_name", "raw_key"
        )

    fault = (
        when(col("outer_pos").isNull(), "unreadable_payload")
        .when(col("inner_pos").isNull(), "unreadable_message")
        .otherwise(col("fault"))
    )
    offending_text = coalesce("payload", "message", "no_message", to_json(event))
    return events.select(
        *MANIFEST_COLUMNS,
        "received_at",
        "etag",
        "sequencer",
        fault.alias("fault"),
        when(fault.isNotNull(), offending_text).alias("text"),
    )


def build_manifest(events: DataFrame) -> DataFrame:
    """Build the event manifest from :func:`parse_deliveries` output, including redeliveries."""
    return events.filter(col("action").isNotNull()).select(*MANIFEST_COLUMNS)


def dead_letter_events(events: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`parse_deliveries`, with their ``fault`` and ``text``."""
    return events.filter(col("fault").isNotNull()).select(
        *POSITION_COLUMNS, "fault", "text"
    )


def created_or_restored_events(events: DataFrame) -> DataFrame:
    """Filter to events for created or restored objects."""
    return events.filter(col("action").isin("incremental", "backfill"))


def objects_to_process(
    events: DataFrame, *, allow_backfill: bool = False, by_bucket: bool = False
) -> DataFrame:
    """Return the ``object_key`` and ``action`` of each event to process, including redeliveries.

    With ``by_bucket``, each key is prefixed with the event's bucket.
    """
    pending = (
        created_or_restored_events(events)
        if allow_backfill
        else events.filter("action = 'incremental'")
    )
    if by_bucket:
        pending = pending.withColumn(
            "object_key", build_bucket_path(col("bucket"), col("object_key"))
        )
    return pending.select("object_key", "action")


def reconcile(events: DataFrame, listing: DataFrame) -> DataFrame:
    """Reconcile notification events against the bucket listing for each log object."""
    is_log = col("object_key").startswith(LOG_PREFIX)
    action = col("action")
    event_counts = (
        created_or_restored_events(events)
        .filter(is_log)
        .groupBy("object_key")
        .agg(
            count_if(action == "incremental").alias("created_events"),
            count_if(action == "backfill").alias("restore_events"),
        )
    )
    listed_logs = listing.filter(is_log).select("object_key", "size_bytes")
    return event_counts.join(listed_logs, "object_key", "full").select(
        "object_key",
        zeroifnull("created_events").alias("created_events"),
        zeroifnull("restore_events").alias("restore_events"),
        "size_bytes",
        when(col("size_bytes").isNull(), "not_listed")
        .when(event_counts.created_events.isNull(), "not_announced")
        .otherwise("matched")
        .alias("status"),
    )


def _explode_records(
    df: DataFrame, json_col: str, position_col: str, record_col: str
) -> DataFrame:
    """Explode the ``Records`` array of a JSON column, emitting one null row if it is unreadable.

    An empty array is valid and yields no rows. The raw JSON is retained only when parsing fails,
    to avoid copying a large string to every exploded row.
    """
    records = col("_records")
    return (
        with_columns_computed_once(
            df, _records=parse_strict_json(col(json_col), "array<variant>", ".Records")
        )
        .filter(records.isNull() | (size(records) > 0))
        .withColumn(json_col, when(records.isNull(), col(json_col)))
        .select("*", posexplode_outer(records).alias(position_col, record_col))
        .withColumn(position_col, col(position_col) + 1)
        .drop("_records")
    )
