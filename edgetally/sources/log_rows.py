"""Read log records from JSON Lines or Parquet files, applying the schema without validation.

A missing ``object_key`` defaults to the path of the source file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from edgetally import folders
from edgetally.schemas import TABLES


def read_log_rows(
    spark: SparkSession, folder: str, file_format: str = "json"
) -> DataFrame:
    """Read log records from all files under ``folder``."""
    df = spark.read.load(
        folder, file_format, TABLES["access_logs"], **folders.READ_OPTIONS
    )
    return _fill_object_key(df)


def stream_log_rows(
    spark: SparkSession, folder: str, file_format: str = "json"
) -> DataFrame:
    """Stream log records from files as they arrive under ``folder``."""
    reader = spark.readStream.options(**folders.STREAM_OPTIONS)
    return _fill_object_key(reader.load(folder, file_format, TABLES["access_logs"]))


def _fill_object_key(df: DataFrame) -> DataFrame:
    return df.withColumn("object_key", coalesce("object_key", "_metadata.file_path"))
