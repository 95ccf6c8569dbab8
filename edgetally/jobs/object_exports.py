"""Atomically export each log object's downloads to a separate file.

An export's ``status`` is either ``written``, or ``failed`` with one of these ``reason`` values:

* the fault of its first fatal line, which is ``missing`` or ``corrupt`` for an unreadable object
* ``no_export_key``: the object key is too short to contain a date
* ``displaced``: another object has the same export key. The lowest object key takes precedence,
  regardless of arrival order.
* ``unstorable_key``: the destination cannot store that key

Outputs are never deleted. If an object fails after an earlier success, its output is overwritten
with an empty export. Only a missing object keeps its output, since logs expire and notifications
can be redelivered.
"""

import gzip

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from edgetally.functions.keys import split_bucket_path, export_key
from edgetally.operators.export import export_lines
from edgetally.operators.joins import inner_lookup, keep_objects
from edgetally.operators.notifications import objects_to_process, parse_deliveries
from edgetally.operators.ranking import with_position
from edgetally.schemas import RELEASE_COLUMNS, to_ddl
from edgetally.sinks.objects import gzip_member, write_objects
from edgetally.sinks.run_folder import Run, RunFolder, Table
from edgetally.sources.log_files import LineReader
from edgetally.workspace import cached, checkpoint

EMPTY_EXPORT = gzip.compress(b"", mtime=0)

_EXPORT_COLUMNS = ["object_key", "action", "export_key"]
_SUM_COLUMNS = ("downloads", "response_bytes")

EXPORTS = Table(
    "exports",
    "object_key string, action string, export_key string, status string, first_fatal_line bigint, "
    "downloads bigint, response_bytes bigint, reason string, owns_output boolean",
    key=tuple(_EXPORT_COLUMNS),
)
RELEASES = Table(
    "exported_releases",
    f"object_key string, export_key string, {to_ddl(RELEASE_COLUMNS)}, downloads bigint",
)

# Keep line ranges small: a task buffers up to 128 of them in memory before it starts to spill.
_LINES_PER_GZIP_MEMBER = 512


def export_objects(
    run: Run,
    pending_objects: DataFrame,
    read_lines: LineReader,
    name_lines: DataFrame,
    destination: str,
    *,
    by_bucket: bool = False,
    count_releases: bool = False,
) -> None:
    """Atomically export each ``object_key`` in ``pending_objects`` to its ``action`` folder.

    Line ranges are serialised and compressed as separate gzip members, so large objects are
    processed in parallel. Only the concatenation of an object's members runs in a single task.
    With ``by_bucket``, object keys have a bucket prefix, which is excluded from the export key.
    """
    lines = read_lines(pending_objects.select("object_key"))
    ranges = _compress_line_ranges(export_lines(lines, name_lines, keep_all=True))
    with cached(ranges if count_releases else ranges.drop("releases")) as ranges:
        attempts = checkpoint(_summarise_attempts(ranges, pending_objects, by_bucket))
        owners = keep_objects(run.folder.read(EXPORTS), attempts, "export_key").filter(
            "owns_output"
        )
        outcomes = checkpoint(_resolve_key_conflicts(attempts, owners))

        valid_keys = outcomes.filter("reason IS NULL").select(
            "object_key", "export_key"
        )
        valid_parts = inner_lookup(ranges, valid_keys, "object_key")
        empty_payload = lit(EMPTY_EXPORT).alias("part")
        empty_parts = outcomes.filter("withdrawn").select(
            *valid_keys.columns, empty_payload
        )
        parts = valid_parts.unionByName(empty_parts, allowMissingColumns=True)
        rejected_keys = write_objects(
            parts.withColumnsRenamed({"export_key": "key", "object_key": "source"}),
            destination,
        )
        run.write(EXPORTS, _with_status(outcomes, rejected_keys))
        if count_releases:
            downloads = valid_parts.select(*valid_keys.columns, inline("releases"))
            run.write(
                RELEASES,
                downloads.groupBy(*downloads.columns).agg(
                    count("*").alias("downloads")
                ),
            )


def get_export_outcomes(folder: RunFolder) -> DataFrame:
    """Return each export's latest ``status``, with the reason and first fatal line for failures."""
    return folder.read(EXPORTS).drop("owns_output", "run")


def retry_exports(
    folder: RunFolder,
    read_lines: LineReader,
    name_lines: DataFrame,
    destination: str,
    *,
    by_bucket: bool = False,
) -> None:
    """Retry failed exports, for example after missing objects or package names have arrived."""
    failed = checkpoint(get_export_outcomes(folder).filter("status = 'failed'"))
    with folder.run() as run:
        export_objects(
            run, failed, read_lines, name_lines, destination, by_bucket=by_bucket
        )


def run_backfill(
    deliveries: DataFrame,
    read_lines: LineReader,
    name_lines: DataFrame,
    folder: RunFolder,
    destination: str,
    batch_size: int = 50_000,
) -> DataFrame:
    """Export the objects that were restored from the archive, and return their outcomes.

    Progress is committed after every ``batch_size`` objects. Rerunning skips successful exports
    and retries failed ones.
    """
    restored = objects_to_process(
        parse_deliveries(deliveries), allow_backfill=True
    ).filter("action = 'backfill'")
    completed = get_export_outcomes(folder).filter("status = 'written'")
    # Batch by key range so that each run scans only that range when reading from a table of lines.
    pending = restored.join(completed, ["object_key", "action"], "anti").distinct()
    pending = with_position(pending, "object_key")
    for start in range(1, pending.count() + 1, batch_size):
        with folder.run() as run:
            batch = pending.filter(
                col("position").between(start, start + batch_size - 1)
            )
            export_objects(
                run, batch, read_lines, name_lines, destination, count_releases=True
            )
    return get_export_outcomes(folder).filter("action = 'backfill'")


def read_backfilled_releases(folder: RunFolder) -> DataFrame:
    """Read download counts per object and release for exports written by :func:`run_backfill`."""
    completed = get_export_outcomes(folder).filter("status = 'written'")
    return (
        folder.read(RELEASES)
        .drop("run")
        .join(completed, ["object_key", "export_key"], "semi")
    )


def _compress_line_ranges(rendered_lines: DataFrame) -> DataFrame:
    line_no = col("line_no")
    document = struct(line_no, concat("json_line", lit("\n")).alias("text"))
    documents = collect_list(when(col("json_line").isNotNull(), document))
    range_index = floor(line_no / _LINES_PER_GZIP_MEMBER).alias("position")
    return rendered_lines.groupBy("object_key", range_index).agg(
        F.min(when(col("fault").isNotNull(), struct(line_no, "fault"))).alias("fatal"),
        count("json_line").alias("downloads"),
        F.sum("response_bytes").alias("response_bytes"),
        collect_list("release").alias("releases"),
        gzip_member(array_join(sort_array(documents)["text"], "")).alias("part"),
    )


def _summarise_attempts(
    ranges: DataFrame, pending_objects: DataFrame, by_bucket: bool
) -> DataFrame:
    key = split_bucket_path(col("object_key"))[1] if by_bucket else col("object_key")
    reason = coalesce("fatal.fault", when(col("export_key").isNull(), "no_export_key"))
    return (
        ranges.groupBy("object_key")
        .agg(
            F.min("fatal").alias("fatal"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
        .join(pending_objects.select("object_key", "action").distinct(), "object_key")
        .withColumn("export_key", export_key(key, col("action")))
        .withColumns({"first_fatal_line": col("fatal.line_no"), "reason": reason})
    )


def _resolve_key_conflicts(attempts: DataFrame, owners: DataFrame) -> DataFrame:
    """Resolve each export key's owner. Return the attempts and any displaced previous owners."""
    key, reason = col("object_key"), col("reason")
    is_candidate = reason.isNull() | (col("owned") & (reason == "missing"))
    export_key_window = Window.partitionBy(coalesce("export_key", key))
    return (
        attempts.withColumn("attempted", lit(True))
        .join(
            owners.select(*_EXPORT_COLUMNS, lit(True).alias("owned")),
            _EXPORT_COLUMNS,
            "full",
        )
        .withColumn("owner", F.min(when(is_candidate, key)).over(export_key_window))
        .withColumn("reason", coalesce(reason, when(key != col("owner"), "displaced")))
        .withColumn("withdrawn", col("owned") & col("owner").isNull())
        .filter(col("attempted") | reason.isNotNull())
    )


def _with_status(outcomes: DataFrame, rejected_keys: DataFrame) -> DataFrame:
    write_failures = rejected_keys.selectExpr(
        "key AS export_key", "'unstorable_key' AS why"
    )
    succeeded = col("reason").isNull()
    return (
        outcomes.join(write_failures, "export_key", "left")
        .withColumn("reason", coalesce("reason", "why"))
        .withColumn("owns_output", expr("object_key <=> owner AND why IS NULL"))
        .withColumn("status", when(succeeded, "written").otherwise("failed"))
        .withColumns(
            {
                name: when(succeeded, zeroifnull(name)).otherwise(0)
                for name in _SUM_COLUMNS
            }
        )
    )
