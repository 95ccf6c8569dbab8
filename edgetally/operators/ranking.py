"""Assign global row numbers without shuffling to a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from edgetally.workspace import checkpoint

# monotonically_increasing_id stores the row number in these low bits and the partition ID above.
_ROW_BITS = 33


def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a 1-based ``position`` column, ordered by ``order_by``.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition row
    counts are collected to the driver, to compute each partition's offset.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    offset = expr(f"array({', '.join(f'{number}L' for number in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn(
        "position", offset + col("_id") % (1 << _ROW_BITS)
    ).drop("_id")
