"""Read storage notifications that a queue consumer writes to a folder as JSON Lines.

The jobs only require ``delivery_id``, ``received_at`` and ``payload``, so any source with these
columns can be used instead.
"""

from pyspark.sql import DataFrame, SparkSession

from edgetally.schemas import TABLES


def read_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Read all notifications delivered so far."""
    return spark.read.schema(TABLES["notifications"]).json(folder)


def stream_notifications(
    spark: SparkSession, folder: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream notifications as they arrive."""
    reader = spark.readStream.schema(TABLES["notifications"])
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).json(folder)
