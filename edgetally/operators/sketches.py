"""Approximate metrics from mergeable, bounded-size sketches that store no client addresses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    when,
)

from edgetally.functions.addresses import ANONYMOUS_ADDRESS
from edgetally.functions.times import utc_day
from edgetally.functions.versions import version_series
from edgetally.operators.client_stats import (
    daily_requests,
    unpivot_fields,
    explode_periods,
)
from edgetally.operators.counted import STATS_FIELDS, counted_requests
from edgetally.operators.enrich import filter_valid_time
from edgetally.operators.ranking import with_position
from edgetally.operators.serving import PERCENTILES, requests_with_latency

# 2^14 registers: at most 16 KiB per sketch, with a standard error below 1%.
_HLL_PRECISION = 14
_RANK_ACCURACY = 2000


def daily_sketches(logs: DataFrame, fields: Sequence[str] = STATS_FIELDS) -> DataFrame:
    """Compute the exact ``total`` and an HLL ``sketch`` of clients per day, field and value."""
    return (
        unpivot_fields(daily_requests(logs, fields), fields, "day", "client")
        .groupBy("day", "field", "value")
        .agg(count("*").alias("total"), _client_sketch())
    )


def period_estimates(sketches: DataFrame) -> DataFrame:
    """Merge :func:`daily_sketches` into totals and estimated clients per day, week and month."""
    return (
        explode_periods(sketches)
        .groupBy("grain", "period_start", "field", "value")
        .agg(
            F.sum("total").alias("total"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_clients"),
        )
    )


def audience_sketches(logs: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of clients for each Ruby ``series``."""
    return (
        counted_requests(logs, ("ruby",))
        .filter(col("client") != ANONYMOUS_ADDRESS)
        .groupBy(version_series("ruby").alias("series"))
        .agg(_client_sketch())
        .filter(col("series").isNotNull())
    )


def audience_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate client union and intersection sizes for each pair of :func:`audience_sketches`.

    Each series is equi-joined by position to the preceding ones, so the join produces exactly one
    row per pair.
    """
    numbered = with_position(sketches, "series")
    series_a = numbered.selectExpr("position", "series AS series_a", "sketch AS a")
    series_b = numbered.filter("position > 1").selectExpr(
        "explode(sequence(1, position - 1)) AS position",
        "series AS series_b",
        "sketch AS b",
    )
    union_size = col("approx_either")
    intersection_size = hll_sketch_estimate("a") + hll_sketch_estimate("b") - union_size
    return (
        series_b.join(series_a, "position")
        .withColumn("approx_either", hll_sketch_estimate(hll_union("a", "b")))
        .withColumn(
            "approx_both", greatest(lit(0), least(intersection_size, union_size))
        )
        .select("series_a", "series_b", "approx_either", "approx_both")
    )


def latency_estimates(
    logs: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate daily latency percentiles per ``datacenter`` and across ``all`` data centers."""
    quantiles = [p / 100 for p in percentiles]
    is_overall = col("server_datacenter").isNull()
    return (
        filter_valid_time(requests_with_latency(logs))
        .withColumn("day", utc_day("request_time"))
        .groupingSets(
            [("day", "server_datacenter"), ("day",)], "day", "server_datacenter"
        )
        .agg(
            count("*").alias("requests"),
            percentile_approx("time_elapsed", quantiles, _RANK_ACCURACY).alias(
                "values"
            ),
        )
        .select(
            when(is_overall, "all").otherwise("datacenter").alias("level"),
            "day",
            "server_datacenter",
            "requests",
            *(col("values")[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
        .fillna("")
    )


def heavy_hitters(
    logs: DataFrame,
    fields: Sequence[str],
    min_share: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Find all values that make up at least ``min_share`` of a column's non-null rows.

    Values below ``min_share - max_error`` are never returned. A single scan builds a frequent-items
    sketch per column without shuffling raw values. The sketch error is at most 3.5 / sketch size
    of the row count, and the sketch is sized to keep this under half of ``max_error``.
    """
    top_k = int(1 / (min_share - max_error)) + 1
    sketch_size = int(8 / max_error)
    return (
        unpivot_fields(logs, fields)
        .groupBy("field")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k(value, {top_k}, {sketch_size})").alias("top"),
        )
        .select("field", "rows", inline("top").alias("value", "approx_requests"))
        .filter(col("approx_requests") >= (min_share - max_error / 2) * col("rows"))
        .drop("rows")
    )


def _client_sketch() -> Column:
    return hll_sketch_agg("client", _HLL_PRECISION).alias("sketch")
