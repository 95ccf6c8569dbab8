"""Separate real demand from traffic that inflates a package's download count.

A spike alone is not evidence of inflation, since packages can become popular overnight, so detection
relies on request patterns. A real installation queries the index and fetches several packages. A
download is *narrow* if its installation (IP address and user agent) fetched no other package that
day, or requested only packages. Four categories are subtracted from a gem's daily count, in order:

* ``automated``: not made by a package tool, e.g. by mirrors, scanners and scripts
* ``repeated``: duplicate downloads of the same release by the same installation
* ``coordinated``: identical agents download it from more than a few addresses in one network, or
  narrow downloads from any source far exceed the baseline on two or more consecutive days
* ``burst``: narrow downloads far exceed the baseline on a single day

The baseline is the greater of the gem's four-week median, which is robust to campaigns shorter than
two weeks, and the count expected from the gem's other downloads that day. Every day can therefore
be evaluated, including the latest.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    get,
    greatest,
    least,
    lit,
    nullif,
    percentile,
    regexp_replace,
    sort_array,
    sqrt,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from edgetally.functions.addresses import ANONYMOUS_ADDRESS, network_prefix
from edgetally.functions.agents import is_package_tool
from edgetally.functions.requests import is_package_path
from edgetally.functions.times import utc_day
from edgetally.operators.enrich import filter_valid_time, with_client
from edgetally.operators.joins import left_lookup
from edgetally.workspace import checkpoint, materialize

_COUNT_COLUMNS = ("downloads", "automated", "repeated", "coordinated")
_BASELINE_DAYS = 29


def corrected_downloads(
    downloads: DataFrame,
    logs: DataFrame,
    max_addresses_per_network: int = 3,
    num_stddevs: float = 4,
    min_excess: int = 10,
) -> DataFrame:
    """Count downloads by category and the remaining ``corrected_downloads`` per gem and day.

    ``downloads`` holds the resolved downloads from ``logs``. A day is flagged as ``inflated`` if at
    least ``min_excess`` downloads, and more than half of its total, are excluded.
    """
    fetches = materialize(_with_visit(downloads, "gem", "version", "platform"))
    other_requests = _with_visit(logs.filter(~is_package_path(col("request_path"))))
    fetches = left_lookup(
        fetches, materialize(_narrow_visits(fetches, other_requests)), "visit"
    )
    daily = checkpoint(_discount_sources(fetches, max_addresses_per_network))

    narrow = col("narrow")
    baseline = col("usual")
    excess = col("excess")
    is_anomaly = narrow > 2 * baseline + num_stddevs * sqrt(baseline) + min_excess
    adjacent_days = (
        Window.partitionBy("gem").orderBy(unix_date("day")).rangeBetween(-1, 1)
    )
    excluded = sum(map(col, (*_COUNT_COLUMNS[1:], "burst")))
    return (
        _with_baseline(daily)
        .withColumn("excess", when(is_anomaly, narrow - ceil(baseline)).otherwise(0))
        .withColumn(
            "burst",
            when(F.sum(excess).over(adjacent_days) > excess, 0).otherwise(excess),
        )
        .withColumn("coordinated", col("coordinated") + excess - col("burst"))
        .withColumn("corrected_downloads", col("downloads") - excluded)
        .withColumn(
            "inflated", (excluded >= min_excess) & (2 * excluded > col("downloads"))
        )
        .select(
            "gem", "day", *_COUNT_COLUMNS, "burst", "corrected_downloads", "inflated"
        )
    )


def _with_visit(requests: DataFrame, *keep_columns: str) -> DataFrame:
    """Add a ``visit`` key per installation and day; null if the address or tool is unknown."""
    user_agent = col("user_agent")
    client = nullif("client", lit(ANONYMOUS_ADDRESS))
    agent_without_id = regexp_replace(user_agent, r" [0-9a-f]{16}(?= |\z)", "")
    enriched = with_client(filter_valid_time(requests)).select(
        *keep_columns,
        utc_day("request_time").alias("day"),
        client.alias("client"),
        when(is_package_tool(user_agent), xxhash64(agent_without_id)).alias("tool"),
    )
    is_identifiable = col("client").isNotNull() & col("tool").isNotNull()
    return enriched.withColumn(
        "visit", when(is_identifiable, xxhash64("day", "client", "tool"))
    )


def _narrow_visits(fetches: DataFrame, other_requests: DataFrame) -> DataFrame:
    is_narrow = (F.min("gem") == F.max("gem")) | (count("gem") == count("*"))
    return (
        fetches.select("visit", xxhash64("gem").alias("gem"))
        .unionByName(other_requests.select("visit"), allowMissingColumns=True)
        .groupBy("visit")
        .agg(is_narrow.alias("narrow"))
        .filter("narrow AND visit IS NOT NULL")
    )


def _discount_sources(fetches: DataFrame, max_addresses_per_network: int) -> DataFrame:
    """Count automated, repeated, coordinated, narrow and broad downloads per gem and day."""
    client = col("client")
    num_downloads = col("downloads")
    num_addresses = col("addresses")
    source_counts = fetches.groupBy(
        "gem",
        "version",
        "platform",
        "day",
        "tool",
        network_prefix(client).alias("network"),
    ).agg(
        count("*").alias("downloads"),
        count_distinct(client).alias("addresses"),
        count("narrow").alias("narrow"),
    )
    # Downloads without a usable address cannot be attributed to the same source.
    is_identifiable = col("tool").isNotNull() & col("network").isNotNull()
    capped_addresses = least(num_addresses, lit(max_addresses_per_network))
    category_counts = {
        "automated": when(col("tool").isNull(), num_downloads),
        "repeated": when(is_identifiable, num_downloads - num_addresses),
        "coordinated": when(is_identifiable, num_addresses - capped_addresses),
        "narrow": least("narrow", capped_addresses),
    }
    return (
        source_counts.withColumns(category_counts)
        .groupBy("gem", "day")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in (*_COUNT_COLUMNS, "narrow")
            )
        )
        .withColumn(
            "broad", expr("downloads - automated - repeated - coordinated - narrow")
        )
    )


def _with_baseline(daily: DataFrame) -> DataFrame:
    """Add ``usual``, the expected number of narrow downloads.

    The four-week window ends on the row's day. Rows near the start of the data use its first four
    weeks instead.
    """
    epoch_day = unix_date("day")
    narrow_ratio = when(col("broad") >= 10, col("narrow") / col("broad"))
    first_day, last_day, median_ratio = daily.agg(
        F.min(epoch_day), F.max(epoch_day), percentile(F.round(narrow_ratio, 2), 0.5)
    ).first()
    num_days = 1 if first_day is None else min(_BASELINE_DAYS, last_day - first_day + 1)
    period_start = greatest(epoch_day - num_days + 1, lit(first_day))

    def is_in_period(entry: Column) -> Column:
        return entry["today"].between(period_start, period_start + num_days - 1)

    window = (
        Window.partitionBy("gem")
        .orderBy(epoch_day)
        .rangeBetween(1 - num_days, num_days - 1)
    )
    history = collect_list(struct(epoch_day.alias("today"), "narrow")).over(window)
    # Missing days had zero downloads and would sort last, so they do not shift the median's index.
    counts_desc = sort_array(F.filter("history", is_in_period)["narrow"], asc=False)
    baseline = greatest(
        get(counts_desc, num_days // 2), col("broad") * (median_ratio or 0.0)
    )
    return (
        daily.withColumn("history", history)
        .withColumn("usual", baseline)
        .drop("history")
    )
