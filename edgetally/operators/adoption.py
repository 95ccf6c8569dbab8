"""Adoption trends for runtimes, tools, platforms and CI systems.

Shares are computed with window functions over pre-aggregated rows, so each window holds one row per
distinct value regardless of traffic volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from edgetally.functions.platforms import platform_family
from edgetally.functions.text import distinct_items, empty_if_null
from edgetally.functions.times import utc_week
from edgetally.functions.versions import version_series
from edgetally.operators.client_stats import daily_requests
from edgetally.operators.counted import counted_requests
from edgetally.operators.enrich import with_platform


def declares_ci() -> Column:
    """Return whether the ``ci`` column is neither null nor empty."""
    return empty_if_null("ci") != ""


def with_family_and_cpu(df: DataFrame, platform_column: str) -> DataFrame:
    """Add the platform's ``family`` (``other`` if unknown) and ``cpu`` (empty if unknown)."""
    return with_platform(df, platform_column).withColumns(
        {
            "family": coalesce(platform_family(col(platform_column)), lit("other")),
            "cpu": empty_if_null("cpu"),
        }
    )


def ruby_share(logs: DataFrame) -> DataFrame:
    """Compute each Ruby series' share of weekly tool runs, along with the previous week's share."""
    weekly = (
        counted_requests(logs, ("ruby", "ci"))
        .groupBy(
            utc_week("request_time").alias("week"),
            declares_ci().alias("in_ci"),
            version_series("ruby").alias("series"),
        )
        .agg(count("*").alias("requests"))
        .filter(col("series").isNotNull())
    )
    previous_week = Window.orderBy(unix_date("week")).rangeBetween(-7, -7)
    request_sum = F.sum("requests")
    previous_requests = zeroifnull(
        request_sum.over(previous_week.partitionBy("in_ci", "series"))
    )
    return weekly.withColumns(
        {
            "share": col("requests")
            / request_sum.over(Window.partitionBy("in_ci", "week")),
            "previous_share": previous_requests
            / request_sum.over(previous_week.partitionBy("in_ci")),
        }
    )


def version_matrix(logs: DataFrame) -> DataFrame:
    """Count requests and clients per combination of version series; ``all`` marks subtotals."""
    tools = ("ruby", "rubygems", "bundler")
    series = {
        f"{tool}_series": coalesce(version_series(tool), lit("none")) for tool in tools
    }
    client_counts = (
        counted_requests(logs, tools)
        .filter(col("ruby").isNotNull())
        .withColumns(series)
        .groupBy(*series, "client")
        .count()
    )
    return (
        client_counts.cube(*series)
        .agg(
            F.sum("count").alias("requests"),
            count_distinct("client").alias("unique_clients"),
        )
        .fillna("all")
    )


def ci_usage(logs: DataFrame) -> DataFrame:
    """Compute daily usage of each CI system in the user agents' comma-separated ``ci`` lists."""
    # Emit an extra row with a null system per request. These rows sum to the daily total.
    systems = array_append(distinct_items(empty_if_null("ci")), lit(None))
    has_system = col("ci_system").isNotNull()
    daily_total = F.max(when(~has_system, col("requests"))).over(
        Window.partitionBy("day")
    )
    return (
        daily_requests(logs, ("ci",))
        .select("day", "client", explode(systems).alias("ci_system"))
        .groupBy("day", "ci_system")
        .agg(
            count("*").alias("requests"),
            count_distinct(when(has_system, col("client"))).alias("unique_clients"),
        )
        .withColumn("share", col("requests") / daily_total)
        .filter(has_system)
    )


def platform_trend(logs: DataFrame) -> DataFrame:
    """Compute the weekly distribution of OS families and CPU architectures."""
    requests = counted_requests(logs, ("platform",)).filter(col("platform").isNotNull())
    return (
        with_family_and_cpu(requests, "platform")
        .groupBy(utc_week("request_time").alias("week"), "family", "cpu")
        .agg(
            count("*").alias("requests"),
            count_distinct("client").alias("unique_clients"),
        )
        .withColumn(
            "share",
            col("requests") / F.sum("requests").over(Window.partitionBy("week")),
        )
    )
