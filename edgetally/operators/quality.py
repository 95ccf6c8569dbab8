"""Data quality reports for the logs: column completeness, schema drift and delivery lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode_outer,
    struct,
    substring,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
    zeroifnull,
)

from edgetally.functions.json_text import (
    json_members,
    json_string,
    json_type,
    without_nesting,
)
from edgetally.functions.line_layout import line_signature
from edgetally.functions.text import empty_if_null
from edgetally.functions.times import DAY, HOUR, utc_day
from edgetally.operators.enrich import filter_valid_time, with_columns_computed_once
from edgetally.workspace import checkpoint


def column_profile(logs: DataFrame, group_col: str = "server_datacenter") -> DataFrame:
    """Count null and empty values in all other columns per ``group_col``, in one aggregation."""
    profiles = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("total"),
            (count("*") - count(name)).alias("null_rows"),
            count_if(col(name) == "" if dtype == "string" else lit(False)).alias(
                "empty_rows"
            ),
        )
        for name, dtype in logs.dtypes
        if name != group_col
    )
    return (
        logs.groupBy(empty_if_null(group_col).alias(group_col))
        .agg(array(*profiles).alias("profiles"))
        .select(group_col, inline("profiles"))
        .withColumn("all_null", col("null_rows") == col("total"))
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Count lines by month, top-level JSON member and JSON type.

    Lines are pre-aggregated by signature, so only a few need to be parsed.
    """
    members = col("members")
    is_first = zeroifnull("position") == 0
    signature_counts = lines.groupBy(
        line_signature(col("line")).alias("outline")
    ).count()
    objects = with_columns_computed_once(
        signature_counts, flat=without_nesting(col("outline"))
    )
    objects = with_columns_computed_once(objects, members=json_members(col("flat")))
    month = empty_if_null(substring(json_string(members["timestamp"]), 1, 7))
    # Count each line once in the monthly total: on its first member, or its null row if it has none.
    counts = checkpoint(
        with_columns_computed_once(objects.filter(members.isNotNull()), month=month)
        .select(
            "month",
            "count",
            posexplode_outer(members).alias("position", "member", "value"),
        )
        .groupBy("month", "member", json_type(col("value")).alias("json_type"))
        .agg(
            F.sum("count").alias("lines"),
            F.sum(when(is_first, col("count"))).alias("first"),
        )
    )
    monthly_totals = counts.groupBy("month").agg(F.sum("first").alias("month_lines"))
    return (
        counts.filter(col("member").isNotNull())
        .join(monthly_totals, "month")
        .selectExpr(
            "month", "member", "json_type", "lines", "lines / month_lines AS share"
        )
    )


def delivery_lag(
    logs: DataFrame, listing: DataFrame, grace_seconds: int = 6 * HOUR
) -> DataFrame:
    """Report when each day's requests reached storage.

    A request is ``late`` if it arrived more than ``grace_seconds`` after the end of its day.
    """
    per_object = (
        filter_valid_time(logs)
        .groupBy("object_key", utc_day("request_time").alias("day"))
        .agg(count("*").alias("rows"), F.min("request_time").alias("earliest"))
    )
    delivered_at = col("last_modified")
    row_count = col("rows")
    deadline = timestamp_seconds(
        (unix_date("day").cast("bigint") + 1) * DAY + grace_seconds
    )
    return (
        per_object.join(listing, "object_key", "left")
        .groupBy("day")
        .agg(
            F.sum(row_count).alias("requests"),
            F.sum(when(delivered_at.isNull(), row_count).otherwise(0)).alias(
                "unlisted"
            ),
            F.sum(when(delivered_at > deadline, row_count).otherwise(0)).alias("late"),
            F.max(delivered_at).alias("complete_at"),
            F.max(unix_seconds(delivered_at) - unix_seconds("earliest")).alias(
                "max_lag_seconds"
            ),
        )
    )
