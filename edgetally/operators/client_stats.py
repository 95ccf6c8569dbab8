"""Request totals and exact unique client counts per field and value.

Unique clients are counted with a two-stage aggregation. The first shuffle key includes the client,
which avoids skew from very common values and means no task has to hold a set of addresses.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    expr,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    trunc,
)

from edgetally.functions.times import utc_day, utc_hour
from edgetally.operators.counted import STATS_FIELDS, VERSION_FIELDS, counted_requests

EXTRA_FIELDS = (
    "server_region",
    "agent_name",
    "command",
    "jruby",
    "truffleruby",
    "gemstash",
)


def unpivot_fields(
    requests: DataFrame, fields: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot ``fields`` into ``field`` and ``value`` rows, dropping null values."""
    return requests.unpivot(list(id_columns), list(fields), "field", "value").dropna(
        subset="value"
    )


def client_totals(
    requests: DataFrame, *group_by: str, fields: Sequence[str] = STATS_FIELDS
) -> DataFrame:
    """Count requests per group, field, value and client, as mergeable partial aggregates."""
    return (
        unpivot_fields(requests, fields, *group_by, "client")
        .groupBy(*group_by, "field", "value", "client")
        .agg(count("*").alias("total"))
    )


def client_stats(
    requests: DataFrame, *group_by: str, fields: Sequence[str] = STATS_FIELDS
) -> DataFrame:
    """Compute ``total`` and ``unique_clients`` per group, field and value."""
    return (
        client_totals(requests, *group_by, fields=fields)
        .groupBy(*group_by, "field", "value")
        .agg(F.sum("total").alias("total"), count("*").alias("unique_clients"))
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge :func:`client_totals` per ``object_key`` and ``day`` into exact daily statistics.

    ``summed_uniques`` is the sum of the per-object unique counts, which overcounts clients that
    appear in several objects.
    """
    return partials.groupBy("day", "field", "value").agg(
        F.sum("total").alias("total"),
        count_distinct("client").alias("unique_clients"),
        count_distinct("object_key").alias("objects"),
        count("*").alias("summed_uniques"),
    )


def daily_requests(
    logs: DataFrame, fields: Sequence[str] = STATS_FIELDS, **options
) -> DataFrame:
    """Return the counted requests from the log table with their UTC ``day``."""
    return counted_requests(logs, fields, **options).withColumn(
        "day", utc_day("request_time")
    )


def hourly_stats(logs: DataFrame, fields: Sequence[str] = VERSION_FIELDS) -> DataFrame:
    """Compute ``total`` and ``unique_clients`` per UTC hour, field and value."""
    requests = counted_requests(logs, fields).withColumn(
        "hour", utc_hour("request_time")
    )
    return client_stats(requests, "hour", fields=fields)


def extra_field_stats(
    logs: DataFrame, fields: Sequence[str] = EXTRA_FIELDS
) -> DataFrame:
    """Compute daily statistics for any agent fields or log columns, including bundler proxies."""
    return client_stats(
        daily_requests(logs, fields, any_gemstash=True), "day", fields=fields
    )


def explode_periods(daily: DataFrame) -> DataFrame:
    """Explode each row into one row per grain: the day, week and month of its ``day``."""
    day = col("day")
    period_starts = {
        "day": day,
        "week": trunc(day, "week"),
        "month": trunc(day, "month"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return daily.select("*", inline(array(*periods)))


def period_stats(logs: DataFrame) -> DataFrame:
    """Compute statistics per day, week and month.

    A client is new to a period if its previous active day is before the period start, so one pass
    over each client's days covers all three grains.
    """
    previous_day = lag("day").over(
        Window.partitionBy("field", "value", "client").orderBy("day")
    )
    client_days = client_totals(daily_requests(logs), "day").withColumn(
        "previous", previous_day
    )
    is_new = expr("previous IS NULL OR previous < period_start")
    return (
        explode_periods(client_days)
        .groupBy("grain", "period_start", "field", "value")
        .agg(F.sum("total").alias("total"), count_if(is_new).alias("unique_clients"))
    )


def rolling_clients(
    logs: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct clients per tool version over rolling windows of ``window_days`` days.

    A client counts from each active day until the window expires or its next active day. These
    intervals never overlap, so a running sum of starts minus ends gives the distinct count, at a
    cost that is independent of the window length.
    """
    day = col("day")
    client_days = client_totals(
        daily_requests(logs, VERSION_FIELDS), "day", fields=VERSION_FIELDS
    )
    client_days = client_days.withColumn(
        "next_visit",
        lead(day).over(Window.partitionBy("field", "value", "client").orderBy(day)),
    )
    start_event = struct(day.alias("day"), lit(0).alias("ends_span"))
    end_days = {size: least(date_add(day, size), "next_visit") for size in window_days}
    end_events = (
        struct(end_day.alias("day"), lit(size).alias("ends_span"))
        for size, end_day in end_days.items()
    )
    deltas = (
        client_days.select("field", "value", inline(array(start_event, *end_events)))
        .groupBy("field", "value", "day")
        .agg(
            count_if(col("ends_span") == 0).alias("started"),
            *(
                count_if(col("ends_span") == size).alias(f"ended_{size}")
                for size in window_days
            ),
        )
    )
    running_window = Window.partitionBy("field", "value").orderBy(day)
    active_counts = {
        f"clients_{size}d": F.sum(col("started") - col(f"ended_{size}")).over(
            running_window
        )
        for size in window_days
    }
    return (
        deltas.withColumns(active_counts)
        .filter("started > 0")
        .select("day", "field", "value", *active_counts)
    )
