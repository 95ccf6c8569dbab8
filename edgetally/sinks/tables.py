"""Write results as Parquet tables. An existing table is never overwritten."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, url_decode, url_encode, when

from edgetally.functions.text import empty_if_null


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back to avoid recomputing it downstream."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_with_quarantine(df: DataFrame, error_column: str, path: str) -> DataFrame:
    """Write ``kind=accepted`` and ``kind=quarantine`` in one pass and return the accepted rows."""
    classified_df = df.withColumn("kind", quarantine_status(error_column))
    classified_df.write.partitionBy("kind").parquet(path)
    stored_df = df.sparkSession.read.schema(classified_df.schema).parquet(path)
    return stored_df.filter("kind = 'accepted'").drop("kind", error_column)


def quarantine_status(error_column: str) -> Column:
    """Return ``accepted`` where ``error_column`` is null, otherwise ``quarantine``."""
    return when(col(error_column).isNull(), "accepted").otherwise("quarantine")


def escape_partition_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """URL-encode unvalidated strings so they are safe partition values on any file system."""
    return df.withColumns({name: url_encode(name) for name in columns})


def unescape_partition_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reverse :func:`escape_partition_values`. Spark reads empty partition values as null."""
    return df.withColumns({name: url_decode(empty_if_null(name)) for name in columns})
