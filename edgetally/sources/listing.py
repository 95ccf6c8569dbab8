"""Distributed breadth-first listing of an object store, for listings too large for one machine.

Spark's file index is unsuitable: it is built on the driver and skips empty files and names that
start with an underscore or a dot. Here, each task holds one directory's entries at a time.
"""

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from edgetally import folders
from edgetally.object_store import Bucket
from edgetally.sinks.run_folder import RunFolder, Table
from edgetally.workspace import new_folder_path

# Directory entries have a trailing slash in their key and a null size.
ENTRIES = Table(
    "entries", "object_key string, size_bytes bigint, last_modified timestamp"
)


def list_objects(
    spark: SparkSession, root: str, prefix: str = "", folder: RunFolder | None = None
) -> DataFrame:
    """List all files under ``root`` whose key starts with ``prefix``, without reading them.

    Each directory level is committed as one run in ``folder``, so an interrupted listing resumes
    at that level and a completed one returns its stored result. Use a new folder for each listing.
    ``storage_class`` is null because file system APIs do not expose it.
    """
    root = folders.qualify_path(spark, root)
    folder = folder or RunFolder(spark, new_folder_path(spark, "listing"))
    start_dir = lit(prefix[: prefix.rfind("/") + 1]).alias("object_key")
    while True:
        if committed_runs := folder.runs():
            pending_df = folder.read(ENTRIES, runs=committed_runs[-1:]).filter(
                "size_bytes IS NULL"
            )
            if pending_df.isEmpty():
                break
        else:
            pending_df = spark.range(1).select(start_dir)
        with folder.run() as run:
            run.write(ENTRIES, _entries(pending_df, root, prefix))
    files_df = folder.read(ENTRIES).filter("size_bytes IS NOT NULL").drop("run")
    return files_df.withColumn("storage_class", lit(None).cast("string"))


def _entries(parents: DataFrame, root: str, prefix: str) -> DataFrame:
    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = Bucket(root)
        timestamp_type = pa.timestamp("us", "UTC")
        for parent in chain.from_iterable(
            batch["object_key"].to_pylist() for batch in batches
        ):
            children = bucket.entries(parent)
            names = (
                e.base_name + ("/" if e.type == FileType.Directory else "")
                for e in children
            )
            yield pa.record_batch(
                {
                    "object_key": pa.array(
                        [parent + name for name in names], pa.string()
                    ),
                    "size_bytes": pa.array(
                        [entry.size for entry in children], pa.int64()
                    ),
                    "last_modified": pa.array(
                        [entry.mtime for entry in children], timestamp_type
                    ),
                }
            )

    # Set the partition count explicitly: the keys are tiny relative to the work they trigger.
    num_partitions = parents.sparkSession.sparkContext.defaultParallelism
    entries_df = (
        parents.select("object_key")
        .repartition(num_partitions)
        .mapInArrow(list_children, ENTRIES.schema)
    )
    return entries_df.filter(col("object_key").startswith(prefix))
