"""Daily rollups and the flattened request table. Both use the legacy user-agent parser."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from edgetally.functions.legacy_agents import LEGACY_FIELDS
from edgetally.functions.requests import PACKAGE_FOLDER
from edgetally.functions.times import date_parts
from edgetally.operators.enrich import with_legacy_agent
from edgetally.schemas import REQUEST_COLUMNS

DATE_COLUMNS = ("year", "month", "day")

_AGENT_KEYS = ("bundler", "ci", "platform", "ruby", "rubygems")
_LOG_KEYS = ("request_host", "tls_version")
_ROLLUP_KEYS = (*_AGENT_KEYS, *_LOG_KEYS, "downloads")


def daily_rollups(logs: DataFrame, download_host: str) -> DataFrame:
    """Count requests per day, ``key`` and ``value`` for all keys in a single scan.

    A command sends the same user agent many times, so requests are aggregated before parsing.
    """
    is_download_host = col("request_host") == download_host
    is_download = is_download_host & col("request_path").startswith(PACKAGE_FOLDER)
    counts = (
        _with_date_parts(logs)
        .groupBy(*DATE_COLUMNS, "user_agent", *_LOG_KEYS)
        .agg(count("*").alias("requests"), count_if(is_download).alias("packages"))
    )
    weight = when(col("key") == "downloads", col("packages")).otherwise(col("requests"))
    return (
        with_legacy_agent(counts, *_AGENT_KEYS)
        .withColumn("downloads", when(col("packages") > 0, "all_gems"))
        .unpivot(
            [*DATE_COLUMNS, "requests", "packages"], list(_ROLLUP_KEYS), "key", "value"
        )
        .filter(col("value").isNotNull())
        .groupBy(*DATE_COLUMNS, "key", "value")
        .agg(F.sum(weight).alias("count"))
        .select(*DATE_COLUMNS, "value", "count", "key")
    )


def estimated_rollups(
    logs: DataFrame, download_host: str, rate: int, seed: int
) -> DataFrame:
    """Estimate :func:`daily_rollups` from a 1-in-``rate`` sample, scaling counts by ``rate``."""
    rollups = daily_rollups(logs.sample(1 / rate, seed), download_host)
    return rollups.withColumn("count", col("count") * rate)


def flatten_requests(logs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the typed request columns, parsed user-agent fields, ``extra_cols`` and date parts."""
    typed_cols = (col(name).cast(dtype) for name, dtype in REQUEST_COLUMNS.items())
    return with_legacy_agent(_with_date_parts(logs), *LEGACY_FIELDS).select(
        *typed_cols, *LEGACY_FIELDS, *extra_cols, *DATE_COLUMNS
    )


def find_all_null_columns(df: DataFrame, candidates: Collection[str]) -> list[str]:
    """Return the columns in ``candidates`` that are null in every row."""
    if not candidates:
        return []
    non_null_counts = df.agg(*(count(name).alias(name) for name in candidates)).first()
    return [name for name in candidates if not non_null_counts[name]]


def _with_date_parts(logs: DataFrame) -> DataFrame:
    valid_logs = logs.filter("timestamp IS NOT NULL AND user_agent IS NOT NULL")
    return valid_logs.withColumns(date_parts(col("timestamp")))
