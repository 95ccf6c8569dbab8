"""Publish one statistics document per log object and track unreadable objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from edgetally.functions.json_text import json_object
from edgetally.functions.keys import split_bucket_path, build_bucket_path, stats_key
from edgetally.operators.client_stats import client_stats
from edgetally.operators.counted import (
    STATS_FIELDS,
    validate_and_project_lines,
    with_counted_fields,
)
from edgetally.operators.documents import render_stats_fragments
from edgetally.operators.faults import fail_on_fault
from edgetally.sinks.objects import write_objects_lazily
from edgetally.sinks.run_folder import Run, RunFolder, Table
from edgetally.sources.log_files import UNREADABLE_STATUSES, LineReader
from edgetally.workspace import cached

# These fields hold processing metadata: "tally" counts the attempt and the object's lines by
# outcome, and "rejected" holds its invalid lines. Storing them with the statistics means only one
# pass over the lines and one write are needed.
_BOOKKEEPING_FIELDS = ("tally", "rejected")
_REJECTED_LINE = "line_no bigint, fault string, line string"
OBJECT_STATS = Table(
    "object_stats",
    "object_key string, day string, field string, value string, total bigint, "
    "unique_clients bigint",
)
# Documents whose key cannot be stored at the destination.
UNSTORED_DOCUMENTS = Table("unstored_documents", "key string, source string")

_LINE_COUNTERS = ("counted", "uncounted")


def publish_object_stats(
    run: Run,
    pending_objects: DataFrame,
    read_lines: LineReader,
    destination: str,
    *,
    by_bucket: bool = False,
    strict: bool = False,
) -> None:
    """Write daily statistics for each ``object_key`` in ``pending_objects`` to its statistics key.

    Empty, missing and corrupt objects produce no document. With ``strict``, missing and corrupt
    objects raise an error. With ``by_bucket``, both object and document keys have a bucket prefix.
    """
    fault = col("fault")
    source_key = col("object_key")
    read_error = when(fault.isin(*UNREADABLE_STATUSES), fault).alias("outcome")
    lines = validate_and_project_lines(
        read_lines(pending_objects.select(source_key)), keep_all=True
    )
    if strict:
        lines = fail_on_fault(lines.select("*", read_error), "outcome", "object_key")
    counter_name = when(col("counted").isNull(), "uncounted").otherwise("counted")
    lines = lines.select(
        source_key,
        "counted",
        coalesce(read_error, counter_name).alias("tally"),
        when(fault.isNotNull(), json_object("line_no", fault, "line")).alias(
            "rejected"
        ),
    )
    attempts = pending_objects.select(source_key, lit("attempt").alias("tally"))
    rows = with_counted_fields(lines).unionByName(attempts, allowMissingColumns=True)
    fields = (*STATS_FIELDS, *_BOOKKEEPING_FIELDS)
    run.write(OBJECT_STATS, client_stats(rows, "object_key", "day", fields=fields))

    bucket, key = split_bucket_path(source_key)
    target_key = (
        build_bucket_path(bucket, stats_key(key))
        if by_bucket
        else stats_key(source_key)
    )
    stats = run.written(OBJECT_STATS).withColumns(
        {"key": target_key, "source": source_key}
    )
    parts = render_stats_fragments(
        stats.filter(_is_statistic()), stats.filter(_is_counter(*_LINE_COUNTERS))
    )
    run.write(UNSTORED_DOCUMENTS, write_objects_lazily(parts, destination))


def retry_object_stats(
    folder: RunFolder, read_lines: LineReader, destination: str, **options: bool
) -> None:
    """Retry only the objects whose latest outcome is ``missing`` or ``corrupt``."""
    with cached(get_unreadable_objects(folder)) as failed, folder.run() as run:
        publish_object_stats(run, failed, read_lines, destination, **options)


def read_object_stats(folder: RunFolder) -> DataFrame:
    """Return each object's statistics from the latest run that read any of its lines."""
    stats = folder.read(OBJECT_STATS)
    line_counts = stats.filter(_is_counter(*_LINE_COUNTERS))
    latest_runs = line_counts.groupBy("object_key").agg(F.max("run").alias("run"))
    return (
        latest_runs.withColumn("stats_key", stats_key(col("object_key")))
        .join(stats.filter(_is_statistic()), ["object_key", "run"])
        .drop("run")
    )


def get_object_outcomes(folder: RunFolder) -> DataFrame:
    """Return the first and latest outcome of each object: ``read``, ``missing`` or ``corrupt``.

    ``lines`` and ``counted_lines`` are null unless the latest attempt read the object.
    """
    read_error = F.max(when(_is_counter(*UNREADABLE_STATUSES), col("value")))

    def count_lines(*counter_names: str) -> Column:
        total = F.sum(when(_is_counter(*counter_names), col("total")).otherwise(0))
        return when(read_error.isNull(), total)

    attempt = struct(
        coalesce(read_error, lit("read")).alias("outcome"),
        count_lines(*_LINE_COUNTERS).alias("lines"),
        count_lines("counted").alias("counted_lines"),
    )
    return (
        folder.read(OBJECT_STATS)
        .filter("field = 'tally'")
        .groupBy("object_key", "run")
        .agg(attempt.alias("attempt"))
        .groupBy("object_key")
        .agg(
            min_by("attempt.outcome", "run").alias("first_outcome"),
            max_by("attempt", "run").alias("last"),
        )
        .select("object_key", "first_outcome", "last.*")
    )


def get_unreadable_objects(folder: RunFolder) -> DataFrame:
    """Return the objects whose latest read attempt failed, with the reason as ``outcome``."""
    return (
        get_object_outcomes(folder)
        .filter("outcome != 'read'")
        .select("object_key", "outcome")
    )


def read_quarantined_lines(folder: RunFolder) -> DataFrame:
    """Read the lines rejected by each ``run``, with their source location, ``fault`` and text."""
    rejected = folder.read(OBJECT_STATS).filter("field = 'rejected'")
    parsed_line = from_json("value", _REJECTED_LINE)
    return rejected.withColumn("value", parsed_line).select(
        "object_key", "value.*", "run"
    )


def _is_statistic() -> Column:
    return ~col("field").isin(*_BOOKKEEPING_FIELDS)


def _is_counter(*counter_names: str) -> Column:
    return (col("field") == "tally") & col("value").isin(*counter_names)
