"""Write outputs that must be single objects under exact keys."""

import gzip
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from edgetally import folders
from edgetally.object_store import Bucket, UnstorableKeyError
from edgetally.workspace import checkpoint


def write_objects(parts: DataFrame, root: str) -> DataFrame:
    """Run :func:`write_objects_lazily` eagerly by checkpointing its result."""
    return checkpoint(write_objects_lazily(parts, root))


def write_objects_lazily(parts: DataFrame, root: str) -> DataFrame:
    """Assemble objects under ``root`` from rows of ``key``, ``source``, ``position`` and ``part``.

    The writes run when the returned DataFrame is evaluated. It lists the ``key`` and ``source`` of
    objects whose key the store rejects. Spark sorts the parts and tasks stream them to storage, so
    no object is buffered in memory. Each write is atomic and overwrites any existing object, making
    retries idempotent. If several sources share a key, the one that sorts last wins.
    """
    root = folders.qualify_path(parts.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = Bucket(root)
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for (key, source), object_rows in groupby(rows, itemgetter("key", "source")):
            try:
                bucket.put(key, map(itemgetter("part"), object_rows))
            except UnstorableKeyError:
                yield pa.record_batch({"key": [key], "source": [source]})

    return (
        parts.repartition("key")
        .sortWithinPartitions("key", "source", "position")
        .select("key", "source", col("part").cast("binary"))
        .mapInArrow(write_partition, "key string, source string")
    )


def write_document(lines: DataFrame, folder: str, filename: str) -> None:
    """Write the ``part`` column as the lines of a single text file, ordered by ``position``."""
    spark = lines.sparkSession
    staging_dir = f"{folder}/_draft-{filename}"
    lines.repartition(1).sortWithinPartitions("position").select("part").write.text(
        staging_dir
    )
    folders.move(
        spark,
        folders.matching(spark, f"{staging_dir}/part-*")[0],
        f"{folder}/{filename}",
    )


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write rows of ``object_key`` and ``content`` as files and return the rejected keys."""
    parts = files.selectExpr(
        "object_key AS key", "object_key AS source", "0 AS position", "content AS part"
    )
    return write_objects(parts, root).select(col("key").alias("object_key"))


def gzip_member(text: Column) -> Column:
    """Gzip each value. Members can be concatenated, so many tasks can compress one file."""

    @arrow_udf("binary")
    def compress(values: pa.Array) -> pa.Array:
        members = (
            gzip.compress(value.as_buffer(), compresslevel=3, mtime=0)
            for value in values
        )
        return pa.array(members, pa.binary())

    return compress(text)
