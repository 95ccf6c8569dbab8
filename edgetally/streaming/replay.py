"""Replay a stored table through a streaming job to backfill its state."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_seconds, when
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from edgetally import folders
from edgetally.workspace import new_folder_path

Job = Callable[[DataFrame], DataStreamWriter]

_ROWS_PER_TASK = 10_000


def replay(df: DataFrame, path: str, job: Job, num_batches: int = 3) -> None:
    """Stream the Parquet files under ``path`` that back ``df`` in about ``num_batches`` batches.

    Files are read in place, in no particular order. If there are fewer files than batches, ``df``
    is first rewritten as smaller files with the same schema.
    """
    spark = df.sparkSession
    num_files = folders.count_input_files(df)
    if num_files < num_batches:
        num_rows = df.count()
        path = new_folder_path(spark, "replay")
        num_tasks = min(
            spark.sparkContext.defaultParallelism, 1 + num_rows // _ROWS_PER_TASK
        )
        df.write.option(
            "maxRecordsPerFile", ceil(num_rows / num_batches / num_tasks)
        ).parquet(path)
        num_files = len(folders.matching(spark, f"{path}/part-*"))
    stream_df = (
        _build_stream_reader(df)
        .option("maxFilesPerTrigger", ceil(num_files / num_batches))
        .parquet(path)
    )
    job(stream_df).trigger(availableNow=True).start().awaitTermination()


def replay_in_order(
    df: DataFrame, arrival_time: Column, job: Job, num_batches: int = 3
) -> None:
    """Replay a copy of ``df`` in roughly equal batches, ordered by ``arrival_time``.

    For each batch, the job restarts from its checkpoint and stops once it has caught up, as it
    would under a scheduler. Rows with a null arrival time come last.
    """
    spark = df.sparkSession
    staging_dir = new_folder_path(spark, "staged")
    input_dir = new_folder_path(spark, "inbox")
    bucket = _quantile_bucket(df, unix_seconds(arrival_time), num_batches)
    df.withColumn("delivery", bucket).write.partitionBy("delivery").parquet(staging_dir)

    folders.create_folder(spark, input_dir)
    writer = job(_build_stream_reader(df).parquet(input_dir)).trigger(availableNow=True)
    for batch_id in range(num_batches):
        if folders.exists(spark, f"{staging_dir}/delivery={batch_id}"):
            folders.move(
                spark, f"{staging_dir}/delivery={batch_id}", f"{input_dir}/{batch_id}"
            )
        writer.start().awaitTermination()


def _build_stream_reader(df: DataFrame) -> DataStreamReader:
    return df.sparkSession.readStream.schema(df.schema).options(
        **folders.STREAM_OPTIONS
    )


def _quantile_bucket(df: DataFrame, value: Column, num_buckets: int) -> Column:
    """Return the quantile bucket index of ``value``. Nulls go in the last bucket."""
    fractions = [i / num_buckets for i in range(1, num_buckets + 1)]
    upper_bounds = df.agg(percentile_approx(value, fractions, 100)).first()[0] or []
    return sum(
        (when(value <= bound, 0).otherwise(1) for bound in upper_bounds[:-1]), lit(0)
    )
