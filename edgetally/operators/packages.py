"""Download metrics per package. ``downloads`` always means resolved downloads.

Downloads can be heavily skewed toward the most popular package. Each report pre-aggregates by
package and a second key before running any window or join on the package.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    grouping,
    lit,
    min_by,
    regexp_extract,
    row_number,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from edgetally.functions.addresses import ANONYMOUS_ADDRESS
from edgetally.functions.requests import (
    DEPENDENCY_PATH,
    NOT_MODIFIED,
    SOURCE_PLATFORM,
    valid_counter,
)
from edgetally.functions.text import distinct_items, empty_if_null
from edgetally.functions.times import utc_day, utc_week
from edgetally.operators.adoption import declares_ci, with_family_and_cpu
from edgetally.operators.enrich import filter_valid_time, with_agent, with_client
from edgetally.operators.joins import inner_lookup
from edgetally.workspace import checkpoint

_RUBY_SERIES_PATTERN = r"\A([0-9]{1,9})\.([0-9]{1,9})(?![0-9])"


def downloads_per_day(downloads: DataFrame, *group_cols: str) -> DataFrame:
    """Count downloads by gem, ``group_cols`` and UTC day."""
    day = utc_day("request_time").alias("day")
    return (
        filter_valid_time(downloads)
        .groupBy("gem", *group_cols, day)
        .agg(F.count("*").alias("downloads"))
    )


def daily_downloads(downloads: DataFrame) -> DataFrame:
    """Count downloads, versions, unique clients and cumulative downloads per gem and day."""
    cumulative_window = Window.partitionBy("gem").orderBy("day")
    return (
        with_client(filter_valid_time(downloads))
        .groupBy("gem", utc_day("request_time").alias("day"))
        .agg(
            F.count("*").alias("downloads"),
            count_if(col("response_status") == NOT_MODIFIED).alias("not_modified"),
            count_distinct("version").alias("versions"),
            count_distinct("client").alias("unique_clients"),
        )
        .withColumn("cumulative_downloads", F.sum("downloads").over(cumulative_window))
    )


def weekly_top_gems(downloads: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each week's ``top_n`` gems by downloads, with their rank in the previous week.

    This avoids a full sort of each week. Spark pushes the window's rank limit down to every task,
    and the previous rank is computed as one plus the number of higher-ranked gems.
    """
    weekly = checkpoint(
        filter_valid_time(downloads)
        .groupBy(utc_week("request_time").alias("week"), "gem")
        .agg(F.count("*").alias("downloads"))
    )
    position = row_number().over(
        Window.partitionBy("week").orderBy(desc("downloads"), "gem")
    )
    top_gems = weekly.withColumn("position", position).filter(col("position") <= top_n)

    previous_week = weekly.withColumn("week", date_add("week", 7))
    sort_key = struct((-col("downloads")).alias("fewer"), "gem")
    returning_gems = (
        previous_week.join(top_gems, ["week", "gem"], "semi")
        .groupBy("week")
        .agg(collect_list(sort_key).alias("returning"))
    )
    # Fan-out is small: each gem emits a row only for the top gems that ranked at or below it.
    ranked_at_or_below = F.filter(
        "returning", lambda top_gem_key: sort_key <= top_gem_key
    )["gem"]
    previous_ranks = (
        inner_lookup(previous_week, checkpoint(returning_gems), "week")
        .select("week", explode(ranked_at_or_below).alias("gem"))
        .groupBy("week", "gem")
        .agg(F.count("*").cast("int").alias("previous_position"))
    )
    return top_gems.join(previous_ranks, ["week", "gem"], "left").select(
        "week", "position", "gem", "downloads", "previous_position"
    )


def runtime_support(downloads: DataFrame) -> DataFrame:
    """Compute the share of a gem's downloads from each Ruby series, and that series or newer."""
    series = {
        "ruby_major": regexp_extract("ruby", _RUBY_SERIES_PATTERN, 1).try_cast("int"),
        "ruby_minor": regexp_extract("ruby", _RUBY_SERIES_PATTERN, 2).try_cast("int"),
    }
    gem_window = Window.partitionBy("gem")
    total = F.sum("downloads").over(gem_window)
    cumulative = F.sum("downloads").over(gem_window.orderBy(*map(desc, series)))
    return (
        with_agent(downloads, "ruby")
        .filter(col("ruby").rlike(_RUBY_SERIES_PATTERN))
        .withColumns(series)
        .groupBy("gem", *series)
        .agg(F.count("*").alias("downloads"))
        .withColumns(
            {"share": col("downloads") / total, "share_at_least": cumulative / total}
        )
    )


def download_sources(downloads: DataFrame) -> DataFrame:
    """Count each gem's downloads from CI, package tools, other clients and its top client."""
    from_ci = declares_ci()
    from_tool = col("rubygems").isNotNull()
    counts = {
        "downloads": F.count("*"),
        "ci_downloads": count_if(from_ci),
        "tool_downloads": count_if(~from_ci & from_tool),
        "other_downloads": count_if(~from_ci & ~from_tool),
    }
    client_downloads = when(
        col("client") != ANONYMOUS_ADDRESS, col("downloads")
    ).otherwise(0)
    return (
        with_client(with_agent(downloads, "ci", "rubygems"))
        .groupBy("gem", "client")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("gem")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.max(client_downloads).alias("top_client_downloads"),
        )
    )


def release_adoption(downloads: DataFrame) -> DataFrame:
    """Compute each version's first-week share of its gem's downloads and first majority day."""
    daily = checkpoint(downloads_per_day(downloads, "version"))
    forward_window = Window.orderBy(unix_date("day")).rangeBetween(0, 6)
    gem_totals = (
        daily.groupBy("gem", "day")
        .agg(F.sum("downloads").alias("gem_day"))
        .withColumn(
            "gem_week", F.sum("gem_day").over(forward_window.partitionBy("gem"))
        )
    )
    return (
        daily.join(gem_totals, ["gem", "day"])
        .withColumn(
            "week",
            F.sum("downloads").over(forward_window.partitionBy("gem", "version")),
        )
        .groupBy("gem", "version")
        .agg(
            F.min("day").alias("first_day"),
            min_by("week", "day").alias("first_week_downloads"),
            min_by(col("week") / col("gem_week"), "day").alias("first_week_share"),
            F.min(when(expr("2 * downloads > gem_day"), col("day"))).alias(
                "majority_day"
            ),
        )
    )


def native_build_gaps(downloads: DataFrame) -> DataFrame:
    """Compute the source download share per client platform for gems with precompiled builds."""
    by_platform = (
        with_agent(downloads, agent_platform="platform")
        .groupBy("gem", "agent_platform")
        .agg(
            F.count("*").alias("downloads"),
            count_if(col("platform") == SOURCE_PLATFORM).alias("source_downloads"),
        )
    )
    has_builds = bool_or(expr("source_downloads < downloads")).over(
        Window.partitionBy("gem")
    )
    precompiled_gems = by_platform.withColumn("has_builds", has_builds).filter(
        "has_builds AND agent_platform IS NOT NULL"
    )
    return (
        with_family_and_cpu(precompiled_gems, "agent_platform")
        .groupBy("gem", "family", "cpu")
        .agg(*(F.sum(name).alias(name) for name in ("downloads", "source_downloads")))
        .withColumn("source_share", col("source_downloads") / col("downloads"))
    )


def geography(downloads: DataFrame) -> DataFrame:
    """Roll up downloads, distinct gems and bytes at city, country, continent and world level."""
    geo_cols = ("continent", "country", "city")
    by_city = downloads.groupBy(
        *(empty_if_null(f"client_{name}").alias(name) for name in geo_cols), "gem"
    ).agg(
        F.count("*").alias("rows"),
        F.sum(valid_counter(col("response_bytes"))).alias("bytes"),
    )
    levels = (when(grouping(name) == 0, name) for name in reversed(geo_cols))
    return (
        by_city.rollup(*geo_cols)
        .agg(
            coalesce(*levels, lit("world")).alias("level"),
            F.sum("rows").alias("downloads"),
            count_distinct("gem").alias("gems"),
            zeroifnull(F.sum("bytes")).alias("total_bytes"),
        )
        .select("level", *geo_cols, "downloads", "gems", "total_bytes")
        .fillna("")
    )


def detect_spikes(
    downloads: DataFrame, min_downloads: int = 5, factor: int = 4
) -> DataFrame:
    """Find days when a gem's downloads exceed ``factor`` times its trailing 7-day average.

    The first week of data is excluded because it has no complete baseline window.
    """
    daily = checkpoint(downloads_per_day(downloads))
    trailing_window = (
        Window.partitionBy("gem").orderBy(unix_date("day")).rangeBetween(-7, -1)
    )
    count = col("downloads")
    trailing_total = col("before")
    return (
        daily.withColumn("before", zeroifnull(F.sum(count).over(trailing_window)))
        .filter((count >= min_downloads) & (7 * count > factor * trailing_total))
        .filter(col("day") >= daily.agg(date_add(F.min("day"), 7)).scalar())
        .select("gem", "day", "downloads", (trailing_total / 7).alias("baseline"))
    )


def dependency_demand(logs: DataFrame) -> DataFrame:
    """Count requests and unique clients for each gem queried through the dependency API."""
    dependency_requests = logs.filter(
        (col("request_path") == DEPENDENCY_PATH)
        & col("request_query").contains("gems=")
    )
    gem_names = regexp_extract("request_query", r"(?:\A|&)gems=([^&]*)", 1)
    return (
        with_client(dependency_requests)
        .select("client", explode(distinct_items(gem_names, ",|%2[Cc]")).alias("gem"))
        .groupBy("gem")
        .agg(
            F.count("*").alias("requests"),
            count_distinct("client").alias("unique_clients"),
        )
    )
