"""Read Parquet tables from a data directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from edgetally import folders
from edgetally.operators.joins import keep_objects
from edgetally.schemas import TABLES

# Up to this many lines, decoding in a single task is faster than shuffling.
_MIN_LINES_TO_REPARTITION = 10_000


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of ``schemas.TABLES`` with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log lines, repartitioning a skewed scan so that decoding uses all cores."""
    lines_df = read_table(spark, data_dir, "log_lines")
    return _repartition_lines(lines_df) if _is_scan_skewed(lines_df) else lines_df


def make_line_reader(
    spark: SparkSession, data_dir: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that reads the raw log lines for the given object keys."""
    lines_df = read_table(spark, data_dir, "log_lines")
    if _is_scan_skewed(lines_df):
        return lambda objects_df: _repartition_lines(keep_objects(lines_df, objects_df))
    return partial(keep_objects, lines_df)


def _is_scan_skewed(df: DataFrame) -> bool:
    """Check if unsplittable row groups give one task over three times the average rows per core.

    Decoding costs far more than a shuffle, and this check only reads the Parquet footers.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if folders.count_input_files(df) >= parallelism:
        return False
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts, default=0) > max(
        _MIN_LINES_TO_REPARTITION, 3 * sum(counts) / parallelism
    )


def _repartition_lines(lines_df: DataFrame) -> DataFrame:
    parallelism = lines_df.sparkSession.sparkContext.defaultParallelism
    return lines_df.repartition(parallelism, "object_key", "line_no")
