"""Inventory reports on the object listing of the log bucket."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    lit,
    min_by,
    regexp_extract,
    struct,
    substr,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from edgetally.functions.keys import (
    LOG_FOLDER,
    LOG_PREFIX,
    STATS_FOLDER,
    export_key,
    file_name,
    stats_key,
)

_MONTH_PATTERN = rf"(?d){LOG_PREFIX}([0-9]{{4}}).([0-9]{{2}})"
_PERIOD_COLUMNS = ("year", "month")


def stored_logs(listing: DataFrame) -> DataFrame:
    """Filter to the log prefix and extract ``year`` and ``month`` from the key (empty if absent)."""
    return listing.filter(col("object_key").startswith(LOG_PREFIX)).withColumns(
        {
            "year": regexp_extract("object_key", _MONTH_PATTERN, 1),
            "month": regexp_extract("object_key", _MONTH_PATTERN, 2),
        }
    )


def monthly_inventory(listing: DataFrame) -> DataFrame:
    """Count objects and bytes per ``month``, plus ``total`` and ``ignored`` (no month) rows."""
    monthly_totals = (
        stored_logs(listing)
        .groupBy("year", "month")
        .agg(count("*").alias("objects"), F.sum("size_bytes").alias("total_bytes"))
    )
    kinds = when(col("year") == "", lit(["ignored"])).otherwise(lit(["month", "total"]))
    default_rows = listing.sparkSession.sql(
        "SELECT explode(array('total', 'ignored')) AS kind"
    )
    is_month = col("kind") == "month"
    return (
        monthly_totals.withColumn("kind", explode(kinds))
        .unionByName(default_rows, allowMissingColumns=True)
        .groupBy(
            "kind",
            *(
                when(is_month, col(name)).otherwise("").alias(name)
                for name in _PERIOD_COLUMNS
            ),
        )
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("objects", "total_bytes")
            )
        )
    )


def sample_by_date(
    listing: DataFrame, start_date: date, run_date: date, samples: int, seed: int
) -> DataFrame:
    """Sample one log file on each of approximately ``samples`` evenly spaced dates.

    The key with the smallest seeded hash is selected, so the result is independent of row order.
    """
    num_days = (run_date - start_date).days + 1
    dates = listing.sparkSession.range(
        0, num_days, max(1, num_days // samples), 1
    ).select(date_add(lit(start_date), col("id").cast("int")).alias("log_date"))
    key = col("object_key")
    sampled_logs = (
        stored_logs(listing)
        .groupBy(substring(file_name(key), 1, 10).alias("date_text"))
        .agg(
            count("*").alias("log_files"),
            min_by(key, struct(xxhash64(lit(seed), key), key)).alias("object_key"),
        )
    )
    return dates.join(
        sampled_logs, col("log_date").cast("string") == sampled_logs.date_text, "left"
    ).select(
        "log_date",
        zeroifnull("log_files").alias("log_files"),
        "object_key",
        substr(key, lit(len(LOG_PREFIX) + 1)).alias("file_name"),
    )


def output_keys(listing: DataFrame, folder: str) -> DataFrame:
    """Derive the statistics document key and the export key for each stored log."""
    key = col("object_key")
    return listing.filter(key.contains(LOG_FOLDER)).select(
        key,
        stats_key(key).alias("stats_key"),
        export_key(key, lit(folder)).alias("export_key"),
    )


def find_logs_needing_stats(listing: DataFrame) -> DataFrame:
    """Return the logs whose statistics document is ``missing`` or ``stale``."""
    key = col("object_key")
    logs = stored_logs(listing).filter(key.endswith(".log") | key.endswith(".log.gz"))
    stats_documents = listing.filter(key.startswith(STATS_FOLDER)).select(
        key.alias("stats_key"), col("last_modified").alias("written")
    )
    written_at = col("written")
    return (
        logs.withColumn("stats_key", stats_key(key))
        .join(stats_documents, "stats_key", "left")
        .filter(written_at.isNull() | (written_at < col("last_modified")))
        .select(
            "object_key",
            "stats_key",
            when(written_at.isNull(), "missing").otherwise("stale").alias("reason"),
            "size_bytes",
            col("storage_class").eqNullSafe("GLACIER").alias("needs_restore"),
        )
    )
