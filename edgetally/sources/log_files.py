"""Read gzip or plain-text log files as rows of ``object_key``, ``line_no`` and ``line``.

:func:`read_log_lines` uses Spark's text source, which cannot number lines and fails on corrupt
files. The other readers stream files block by block in Python tasks and add a ``status`` column:

* ``ok``: a valid line of text, numbered from 1
* ``bad_encoding``: a line that is not valid UTF-8; ``line`` is null
* ``corrupt``: a truncated or invalid gzip file
* ``missing``: a requested object that does not exist in the store

A corrupt or missing object produces a single row with ``line_no`` 0 and a null ``line``. Lines
preceding the corruption are never returned. The decoders treat a null line as invalid, so all of
these errors end up in quarantine.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    is_valid_utf8,
    lit,
    regexp_extract,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from edgetally import folders
from edgetally.object_store import DECOMPRESSION_ERRORS, Bucket, split_lines
from edgetally.workspace import checkpoint

UNREADABLE_STATUSES = ("corrupt", "missing")

# Returns the lines of each distinct object in the input's ``object_key`` column.
LineReader = Callable[[DataFrame], DataFrame]

_ROOT_AND_KEY_PATTERN = r"(?s)\A([^:]+:(?://[^/]*)?)/(.*)"

# Files below this on-disk size are not worth repartitioning.
_SMALL_FILE_BYTES = 8 << 20


def read_log_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines from files and folders, with the path as ``object_key`` and a null ``line_no``."""
    reader = spark.read.options(**folders.READ_OPTIONS)
    text_df = reader.text(list(paths), lineSep="\n")
    value = col("value")

    def read_filtered_lines(condition: Column) -> DataFrame:
        return text_df.filter(condition).select(
            col("_metadata.file_path").alias("object_key"),
            lit(None).cast("bigint").alias("line_no"),
            when(is_valid_utf8(value), value).alias("line"),
        )

    is_splittable = ~col("_metadata.file_name").endswith(".gz")
    return _repartition_large_files(
        _load_binary_files(spark.read, list(paths)),
        "_metadata.file_size",
        read_filtered_lines,
        is_splittable,
    )


def read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines like :func:`read_log_lines`, but number them and tolerate corrupt files."""
    files_df = _load_binary_files(spark.read, list(paths))
    return _repartition_large_files(
        files_df,
        "length",
        lambda condition: _read_file_lines(files_df.filter(condition)),
    )


def stream_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream numbered lines from files as they arrive under ``folder``."""
    reader = spark.readStream.options(**folders.STREAM_OPTIONS).schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return _read_file_lines(_load_binary_files(reader, folder))


def read_object_lines(
    keys: DataFrame, root: str, *, stored_as: str = "object_key"
) -> DataFrame:
    """Read the lines of each distinct object in ``keys.object_key``.

    ``stored_as`` is the column holding each object's path relative to ``root``.
    """
    spark = keys.sparkSession
    root = folders.qualify_path(spark, root)

    @arrow_udf("bigint")
    def get_object_size(object_keys: pa.Array) -> pa.Array:
        return pa.array(map(Bucket(root).size, object_keys.to_pylist()), pa.int64())

    # Set the partition count explicitly: the keys are tiny relative to the work they trigger.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    objects_df = checkpoint(
        keys.select("object_key", lit(root).alias("root"), col(stored_as).alias("key"))
        .repartition(num_partitions, "object_key")
        .distinct()
        .withColumn("size", zeroifnull(get_object_size("key")))
    )
    return _repartition_large_files(
        objects_df, "size", lambda condition: _read_lines(objects_df.filter(condition))
    )


def _repartition_large_files(
    files_df: DataFrame,
    size: str,
    read_filtered_lines: Callable[[Column], DataFrame],
    is_splittable: Column | bool = False,
) -> DataFrame:
    """Repartition lines from unsplittable files far larger than the average input per core.

    This limits skew: only the decompression of such a file still runs in a single task.
    """
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    unsplittable_size = when(lit(is_splittable), 0).otherwise(col(size))
    total_size, max_size = files_df.agg(F.sum(size), F.max(unsplittable_size)).first()
    threshold = max(_SMALL_FILE_BYTES, 2 * (total_size or 0) // parallelism)
    if (max_size or 0) <= threshold:
        return read_filtered_lines(lit(True))
    repartitioned_df = read_filtered_lines(unsplittable_size > threshold).repartition(
        parallelism
    )
    return read_filtered_lines(unsplittable_size <= threshold).unionByName(
        repartitioned_df
    )


def _load_binary_files(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    return reader.format("binaryFile").option("recursiveFileLookup", True).load(paths)


def _read_file_lines(files_df: DataFrame) -> DataFrame:
    objects_df = files_df.select(
        col("path").alias("object_key"),
        regexp_extract("path", _ROOT_AND_KEY_PATTERN, 1).alias("root"),
        regexp_extract("path", _ROOT_AND_KEY_PATTERN, 2).alias("key"),
    )
    return _read_lines(objects_df)


def _read_lines(objects_df: DataFrame) -> DataFrame:
    def make_batch(
        object_key: str, start: int, lines: pa.Array, failure: str | None
    ) -> pa.RecordBatch:
        count = len(lines)
        return pa.record_batch(
            {
                "object_key": pa.repeat(object_key, count),
                "line_no": np.arange(start, start + count),
                "failure": pa.repeat(pa.scalar(failure, pa.string()), count),
                "line": lines,
            }
        )

    def detect_failure(bucket: Bucket, key: str) -> str | None:
        """Return the failure status, if any. Gzip is read in full as its checksum is at the end."""
        if bucket.size(key) is None:
            return "missing"
        try:
            for _ in bucket.text_blocks(key) if key.endswith("gz") else ():
                pass
        except DECOMPRESSION_ERRORS:
            return "corrupt"
        return None

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_bucket = cache(Bucket)
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            object_key = row["object_key"]
            bucket = get_bucket(row["root"])
            key = row["key"]
            if failure := detect_failure(bucket, key):
                yield make_batch(object_key, 0, pa.nulls(1, pa.string()), failure)
                continue
            line_no = 1
            for lines in split_lines(bucket.text_blocks(key)):
                yield make_batch(object_key, line_no, lines, None)
                line_no += len(lines)

    schema = "object_key string, line_no bigint, failure string, line string"
    lines_df = objects_df.mapInArrow(read_partition, schema)
    status = coalesce(
        "failure", when(col("line").isNull(), "bad_encoding").otherwise("ok")
    )
    return lines_df.select("object_key", "line_no", status.alias("status"), "line")
