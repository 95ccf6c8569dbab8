"""Jobs that work on a random sample of the log table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from edgetally.operators.clients import sample_client_panel
from edgetally.operators.rollups import (
    DATE_COLUMNS,
    estimated_rollups,
    flatten_requests,
    find_all_null_columns,
)
from edgetally.schemas import REQUEST_COLUMNS
from edgetally.sinks.tables import (
    escape_partition_values,
    unescape_partition_values,
    save_table,
)
from edgetally.workspace import checkpoint

ROLLUP_RATE = 4000
REQUEST_RATE = 1000
PANEL_RATE = 10


def run_sampled_rollups(
    logs: DataFrame,
    path: str,
    download_host: str,
    rate: int = ROLLUP_RATE,
    seed: int = 0,
) -> DataFrame:
    """Write daily rollups estimated from a 1-in-``rate`` row sample, as a single small file."""
    return save_table(
        estimated_rollups(logs, download_host, rate, seed).repartition(1), path
    )


def run_sampled_requests(
    logs: DataFrame, path: str, rate: int = REQUEST_RATE, seed: int = 0
) -> DataFrame:
    """Write a 1-in-``rate`` request sample, partitioned by date.

    Columns that are all null in the full log are dropped. Only those that are all null in the
    sample are checked against the full log.
    """
    sample = checkpoint(flatten_requests(logs.sample(1 / rate, seed)))
    all_null_columns = find_all_null_columns(
        logs, find_all_null_columns(sample, REQUEST_COLUMNS)
    )
    (
        escape_partition_values(sample.drop(*all_null_columns), DATE_COLUMNS)
        .hint("rebalance", *DATE_COLUMNS)
        .write.partitionBy(*DATE_COLUMNS)
        .parquet(path)
    )
    stored_sample = logs.sparkSession.read.schema(sample.schema).parquet(path)
    return unescape_partition_values(stored_sample, DATE_COLUMNS)


def run_client_panel(
    logs: DataFrame, path: str, rate: int = PANEL_RATE, seed: int = 0
) -> DataFrame:
    """Write all requests for 1 in ``rate`` clients; return request and object counts per client."""
    return (
        save_table(sample_client_panel(logs, rate, seed), path)
        .groupBy("client")
        .agg(
            count("*").alias("requests"), count_distinct("object_key").alias("objects")
        )
    )
