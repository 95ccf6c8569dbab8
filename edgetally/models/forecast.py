"""Forecast a week of daily downloads per package.

A day's forecast is the package's share of all downloads times the registry's average volume on that
weekday. Individual packages are too noisy to estimate weekly seasonality, so it is estimated from
the whole registry. Recent days are weighted more heavily, and each package's highest daily counts
are clipped so that one-off spikes do not inflate the forecast.
"""

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    greatest,
    inline,
    least,
    lit,
    nth_value,
    struct,
    try_divide,
    unix_date,
    weekday,
    zeroifnull,
)

from edgetally.models.metrics import report_metrics
from edgetally.operators.packages import downloads_per_day
from edgetally.sinks.tables import save_table
from edgetally.workspace import checkpoint

# Half-lives in days. Registry volume is less noisy, so it can use a shorter one to track growth.
_SHARE_HALF_LIFE = 28
_VOLUME_HALF_LIFE = 7

_DAYS_PER_SPIKE = 14

# The median minimises absolute error, and for count data it is about this far below the mean.
_MEDIAN_SHIFT = 1 / 6


def forecast_week(
    history: DataFrame, start_date: date, min_downloads: int = 20
) -> DataFrame:
    """Forecast seven days from ``start_date`` for gems with at least ``min_downloads`` so far."""
    demand = checkpoint(_clip_spikes(history))
    volumes = _weekday_volumes(demand)
    mean_volume = fmean(volumes.values() or [0])
    forecast_days = (
        struct(
            lit(day).alias("day"),
            lit(volumes.get(day.weekday(), mean_volume)).alias("volume"),
        )
        for day in (start_date + timedelta(days=offset) for offset in range(7))
    )
    weighted_demand = F.sum(col("demand") * _decay_weight(_SHARE_HALF_LIFE))
    total_demand = demand.agg(weighted_demand).first()[0] or 1
    forecast = greatest(lit(0.0), col("share") * col("volume") - _MEDIAN_SHIFT)
    return (
        demand.groupBy("gem")
        .agg(
            (weighted_demand / total_demand).alias("share"),
            F.sum("downloads").alias("downloads"),
        )
        .filter(col("downloads") >= min_downloads)
        .select("gem", "share", inline(array(*forecast_days)))
        .select("gem", "day", forecast.alias("forecast"))
    )


def backtest(downloads: DataFrame, start_date: date, folder: str) -> DataFrame:
    """Forecast from data before ``start_date`` and report its error and a last-week baseline's."""
    daily = checkpoint(downloads_per_day(downloads))
    actual = daily.selectExpr("gem", "day", "downloads AS actual")
    last_week = daily.selectExpr(
        "gem", "date_add(day, 7) AS day", "downloads AS last_week"
    )
    comparison = save_table(
        forecast_week(daily.filter(col("day") < start_date), start_date)
        .join(actual, ["gem", "day"], "left")
        .join(last_week, ["gem", "day"], "left")
        .fillna(0),
        f"{folder}/forecast",
    )
    errors = comparison.selectExpr(
        "sum(abs(forecast - actual)) AS absolute_error",
        "sum(abs(last_week - actual)) AS absolute_error_of_last_week",
    )
    report_metrics(downloads.sparkSession, folder, **errors.first().asDict())
    return comparison.select("gem", "day", "actual", "forecast")


def _clip_spikes(history: DataFrame) -> DataFrame:
    """Add ``age`` in days and ``demand``, the downloads with each gem's highest counts clipped."""
    num_days, last_day = history.agg(
        count_distinct("day"), F.max(unix_date("day"))
    ).first()
    gem_window = (
        Window.partitionBy("gem")
        .orderBy(desc("downloads"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    upper_bound = nth_value("downloads", num_days // _DAYS_PER_SPIKE + 1).over(
        gem_window
    )
    return history.withColumns(
        {
            "age": lit(last_day) - unix_date("day"),
            "demand": least("downloads", zeroifnull(upper_bound)),
        }
    )


def _weekday_volumes(demand: DataFrame) -> dict[int, float]:
    """Return the registry's recency-weighted average demand per weekday, where Monday is 0."""
    weight = _decay_weight(_VOLUME_HALF_LIFE)
    volumes = (
        demand.groupBy("day", "age")
        .agg(F.sum("demand").alias("demand"))
        .groupBy(weekday("day"))
        .agg(try_divide(F.sum(col("demand") * weight), F.sum(weight)).alias("volume"))
    )
    return dict(volumes.filter("volume IS NOT NULL").collect())


def _decay_weight(half_life: int) -> Column:
    return F.pow(0.5, col("age") / half_life)
