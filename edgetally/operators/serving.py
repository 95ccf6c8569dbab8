"""CDN service metrics: caching, latency, errors and TLS."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    row_number,
    shiftright,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from edgetally.functions.requests import (
    MAX_COUNTER,
    is_cache_hit,
    status_code,
    valid_counter,
)
from edgetally.functions.text import empty_if_null
from edgetally.functions.times import HOUR, utc_day
from edgetally.operators.enrich import (
    filter_valid_client,
    filter_valid_time,
    with_agent,
)
from edgetally.workspace import checkpoint

PERCENTILES = (50, 90, 99)

# TLS versions below 1.2. An empty string means the connection did not use TLS.
_LEGACY_TLS = ("TLSv1", "TLSv1.1", "")


def cache_efficiency(logs: DataFrame) -> DataFrame:
    """Compute daily cache hit ratios per data center, by requests and by bytes."""
    is_hit = is_cache_hit()
    response_bytes = zeroifnull(valid_counter(col("response_bytes")))
    return (
        _fill_null_datacenter(filter_valid_time(logs))
        .groupBy(utc_day("request_time").alias("day"), "server_datacenter")
        .agg(
            count("*").alias("requests"),
            count_if(is_hit).alias("hits"),
            (count_if(is_hit) / count("*")).alias("hit_ratio"),
            F.sum(response_bytes).alias("total_bytes"),
            try_divide(
                F.sum(response_bytes * is_hit.cast("int")), F.sum(response_bytes)
            ).alias("byte_hit_ratio"),
        )
    )


def requests_with_latency(logs: DataFrame) -> DataFrame:
    """Filter to requests with a valid ``time_elapsed``."""
    return _fill_null_datacenter(
        logs.filter(col("time_elapsed").between(0, MAX_COUNTER))
    )


def latency_percentiles(
    logs: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact nearest-rank latency percentiles per data center for cache hits and misses.

    Requests are counted per latency value rather than sorted. Counts are accumulated across buckets
    of the upper 16 bits and then within each bucket, so no window partition exceeds 65,536 rows.
    """
    group_cols = ["server_datacenter", "cache_hit"]
    counts = checkpoint(
        requests_with_latency(logs)
        .withColumn("cache_hit", is_cache_hit())
        .groupBy(*group_cols, "time_elapsed")
        .count()
        .withColumn("band", shiftright("time_elapsed", 16))
    )
    group_window = Window.partitionBy(*group_cols)
    request_count = F.sum("count")
    buckets = (
        counts.groupBy(*group_cols, "band")
        .agg(request_count.alias("count"))
        .select(
            *group_cols,
            "band",
            (request_count.over(group_window.orderBy("band")) - col("count")).alias(
                "below"
            ),
            request_count.over(group_window).alias("requests"),
        )
    )
    rank_in_bucket = request_count.over(
        Window.partitionBy(*group_cols, "band").orderBy("time_elapsed")
    )
    latency = col("time_elapsed")
    rank = col("rank")
    requests = col("requests")
    return (
        counts.join(buckets, [*group_cols, "band"])
        .withColumn("rank", col("below") + rank_in_bucket)
        .groupBy(*group_cols, "requests")
        .agg(
            *(
                F.min(when(100 * rank >= p * requests, latency)).alias(f"p{p}")
                for p in percentiles
            ),
            F.max(latency).alias("slowest"),
        )
    )


def error_incidents(
    logs: DataFrame, min_errors: int = 2, rate_denominator: int = 10
) -> DataFrame:
    """Group consecutive hours of elevated server errors into incidents per data center.

    An hour qualifies with at least ``min_errors`` 5xx responses and an error rate of at least
    1 / ``rate_denominator``.
    """
    is_error = status_code(col("response_status")).between(500, 599)
    errors = col("errors")
    datacenter_window = Window.partitionBy("server_datacenter").orderBy("hour")
    return (
        filter_valid_time(logs.filter(col("server_datacenter").isNotNull()))
        .groupBy(
            "server_datacenter",
            floor(unix_seconds("request_time") / HOUR).alias("hour"),
        )
        .agg(count("*").alias("requests"), count_if(is_error).alias("errors"))
        .filter((errors >= min_errors) & (errors * rate_denominator >= col("requests")))
        .withColumn("stretch", col("hour") - row_number().over(datacenter_window))
        .groupBy("server_datacenter", "stretch")
        .agg(
            timestamp_seconds(F.min("hour") * HOUR).alias("started"),
            timestamp_seconds((F.max("hour") + 1) * HOUR).alias("ended"),
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
        )
        .drop("stretch")
    )


def legacy_tls_exposure(logs: DataFrame) -> DataFrame:
    """Count requests below TLS 1.2, and clients that make only such requests, per agent name."""
    requests = with_agent(
        filter_valid_client(logs.filter(col("tls_version").isNotNull())), "agent_name"
    )
    return (
        requests.groupBy(empty_if_null("agent_name").alias("agent_name"), "client")
        .agg(
            count("*").alias("made"),
            count_if(col("tls_version").isin(*_LEGACY_TLS)).alias("legacy"),
        )
        .groupBy("agent_name")
        .agg(
            F.sum("made").alias("requests"),
            F.sum("legacy").alias("legacy_requests"),
            count("*").alias("unique_clients"),
            count_if(col("legacy") == col("made")).alias("stranded_clients"),
        )
    )


def _fill_null_datacenter(logs: DataFrame) -> DataFrame:
    return logs.withColumn("server_datacenter", empty_if_null("server_datacenter"))
