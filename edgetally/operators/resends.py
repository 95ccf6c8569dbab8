"""Deduplicate log rows that the CDN redelivered in another object.

A row's original object is the smallest ``object_key`` containing that row. All copies within that
object are retained, because identical requests can legitimately occur within the same second.

Log rows are wide and nearly all unique, so the first pass shuffles only a hash of each row. Only
rows with a duplicate hash are compared on all columns, which also ensures that hash collisions do
not affect the result. Unique rows are not shuffled if the duplicate hashes can be broadcast, and
are shuffled once otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from edgetally.operators.enrich import with_columns_computed_once
from edgetally.operators.joins import left_lookup
from edgetally.schemas import LOG_COLUMNS
from edgetally.workspace import materialize

_COPIES_PER_CHUNK = 10_000


def deduplicate_resends(logs: DataFrame) -> DataFrame:
    """Keep each row only in its original object. ``copy`` numbers identical rows from 1."""
    hashed = logs.withColumn("hash", xxhash64(*LOG_COLUMNS))
    duplicate_hashes = materialize(hashed.groupBy("hash").count().filter("count > 1"))
    # Prevent filter pushdown so that both union branches reuse the join's broadcast or shuffle.
    flagged = with_columns_computed_once(
        left_lookup(hashed, duplicate_hashes, "hash"), alone=col("count").isNull()
    )
    return (
        flagged.filter("alone")
        .select("object_key", *LOG_COLUMNS, lit(1).alias("copy"))
        .unionByName(
            _explode_copies(_find_original_records(flagged.filter("NOT alone")))
        )
    )


def resend_report(logs: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Count the rows retained in ``deduplicated`` and the rows dropped as resends, per object."""
    totals = logs.groupBy("object_key").agg(count("*").alias("total"))
    retained_counts = deduplicated.groupBy("object_key").agg(
        count("*").alias("kept"), count_if(col("copy") == 1).alias("kept_distinct")
    )
    return (
        totals.join(retained_counts, "object_key", "left")
        .fillna(0)
        .selectExpr(
            "object_key", "total", "total - kept AS resent", "kept", "kept_distinct"
        )
    )


def _find_original_records(logs: DataFrame) -> DataFrame:
    """Return each distinct record with its original object and the number of ``copies`` in it.

    Both steps are aggregations, so heavily duplicated rows are combined map-side in every task.
    """
    return (
        logs.groupBy(*LOG_COLUMNS, "object_key")
        .agg(count("*").alias("copies"))
        .groupBy(*LOG_COLUMNS)
        .agg(F.min(struct("object_key", "copies")).alias("home"))
        .select("home.*", *LOG_COLUMNS)
    )


def _explode_copies(originals: DataFrame) -> DataFrame:
    """Explode to one row per copy, repartitioning in chunks first to spread the work over tasks."""
    copies = col("copies")
    chunk_start = col("first")
    chunk_end = least(chunk_start + _COPIES_PER_CHUNK - 1, copies)
    chunk_starts = sequence(lit(1), copies, lit(_COPIES_PER_CHUNK))
    return (
        originals.withColumn("first", explode(chunk_starts))
        .repartition(originals.sparkSession.sparkContext.defaultParallelism)
        .select(
            "object_key",
            *LOG_COLUMNS,
            explode(sequence(chunk_start, chunk_end)).alias("copy"),
        )
    )
