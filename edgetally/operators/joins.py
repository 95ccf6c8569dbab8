"""Broadcast and salted lookup joins that handle large lookup tables and skewed join keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)

BROADCAST_LIMIT_SETTING = "spark.edgetally.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 128 << 20
_ROW_OVERHEAD_BYTES = 64
_ELEMENT_BYTES = 16

_HOT_KEY_SHARE = 0.005
_STREAM_COPIES = 16


def left_lookup(
    rows: DataFrame, table: DataFrame, key: str, size: int | None = None
) -> DataFrame:
    """Left-join ``rows`` to a lookup ``table`` that has few rows per ``key``.

    The table is broadcast only if its :func:`size_in_bytes` is within the session setting
    ``spark.edgetally.broadcastLimitBytes``; pass ``size`` if the size or an upper bound is already
    known. Larger tables use a salted shuffle join that distributes hot keys across all tasks.
    """
    if fits_broadcast(
        rows.sparkSession, size_in_bytes(table) if size is None else size
    ):
        return rows.join(broadcast(table), key, "left")
    return salted_lookup(rows, table, key)


def salted_lookup(
    rows: DataFrame, table: DataFrame, key: str, hot: Column | None = None
) -> DataFrame:
    """Left-join with a shuffle, salting ``hot`` keys (see :func:`is_hot_key`) to reduce skew."""
    if rows.isStreaming:
        hot, num_salts = lit(True), _STREAM_COPIES
    else:
        hot = is_hot_key(rows, key) if hot is None else hot
        num_salts = rows.sparkSession.sparkContext.defaultParallelism
    salt = when(hot | col(key).isNull(), spark_partition_id() % num_salts).otherwise(0)
    salts = sequence(lit(0), when(hot, num_salts - 1).otherwise(0))
    return (
        rows.withColumn("_salt", salt)
        .join(
            table.withColumn("_salt", explode(salts)).hint("merge"),
            [key, "_salt"],
            "left",
        )
        .drop("_salt")
    )


def inner_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join like :func:`left_lookup`, but drop unmatched rows."""
    joined = left_lookup(rows, table.withColumn("_found", lit(True)), key)
    return joined.filter("_found").drop("_found")


def keep_objects(
    rows: DataFrame, objects: DataFrame, key: str = "object_key"
) -> DataFrame:
    """Semi-join ``rows`` to ``objects`` on the string column ``key``.

    The key range is pushed down to the scan. Keys sort chronologically, so for a batch of new
    objects the filter prunes nearly all files and row groups.
    """
    keys = objects.select(key)
    min_key, max_key, size = keys.agg(
        F.min(key), F.max(key), _total_bytes(keys)
    ).first()
    in_range = rows.filter(col(key).between(min_key, max_key))
    if fits_broadcast(rows.sparkSession, size):
        return in_range.join(broadcast(keys), key, "semi")
    return inner_lookup(in_range, keys.distinct(), key)


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    setting = spark.conf.get(BROADCAST_LIMIT_SETTING, None)
    return size <= (_DEFAULT_BROADCAST_LIMIT if setting is None else int(setting))


def size_in_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size of a table with a few flat or numeric array columns."""
    return table.agg(_total_bytes(table)).first()[0]


def is_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a predicate for keys that may exceed ``_HOT_KEY_SHARE`` of the rows.

    A frequent-items sketch finds at most 1 / ``_HOT_KEY_SHARE`` candidates.
    """
    candidates = rows.select(key).dropna().freqItems([key], _HOT_KEY_SHARE).first()[0]
    return col(key).isin(candidates)


def _total_bytes(table: DataFrame) -> Column:
    sizes = [octet_length(name) for name, dtype in table.dtypes if dtype == "string"]
    sizes += (
        F.size(name) * _ELEMENT_BYTES
        for name, dtype in table.dtypes
        if dtype[:5] == "array"
    )
    return zeroifnull(F.sum(sum(map(zeroifnull, sizes), lit(_ROW_OVERHEAD_BYTES))))
