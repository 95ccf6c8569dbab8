"""Reconstruct Bundler command runs from requests that share a command ID."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    nullif,
    substring_index,
    when,
)

from edgetally.functions.addresses import ANONYMOUS_ADDRESS
from edgetally.functions.requests import is_download, is_index_request
from edgetally.functions.text import distinct_items, empty_if_null
from edgetally.operators.enrich import (
    filter_bundler_commands,
    filter_valid_time,
    with_agent,
    with_client,
)


def partial_command_aggregates(logs: DataFrame, *group_cols: str) -> DataFrame:
    """Pre-aggregate command time ranges and request counts by ``user_agent`` and ``group_cols``.

    A command repeats the same user agent across requests, so it is parsed only after aggregation.
    """
    aggregates = (
        filter_valid_time(logs.filter(col("user_agent").startswith("bundler/")))
        .groupBy("user_agent", *group_cols)
        .agg(
            F.min("request_time").alias("started"),
            F.max("request_time").alias("ended"),
            count("*").alias("requests"),
            count_if(is_index_request()).alias("index_requests"),
            count_if(is_download()).alias("downloads"),
        )
    )
    return filter_bundler_commands(aggregates)


def command_runs(logs: DataFrame) -> DataFrame:
    """Return one row per command run, aggregated across log objects and client addresses."""
    runs = (
        with_client(partial_command_aggregates(logs, "client_ip"))
        .groupBy("command_id")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            *(
                F.sum(name).alias(name)
                for name in ("requests", "index_requests", "downloads")
            ),
            count_distinct(nullif("client", lit(ANONYMOUS_ADDRESS))).alias("addresses"),
            F.min("user_agent").alias("user_agent"),
        )
    )
    return with_agent(runs, "bundler", "command", "options", "ci").drop("user_agent")


def count_once_audit(runs: DataFrame) -> DataFrame:
    """Report how many runs the statistics miss, count once or overcount, per Bundler version."""
    index_requests = col("index_requests")
    return runs.groupBy("bundler").agg(
        count("*").alias("runs"),
        count_if(index_requests == 0).alias("missed"),
        count_if(index_requests == 1).alias("once"),
        count_if(index_requests > 1).alias("several"),
        avg(index_requests).alias("requests_per_run"),
    )


def option_usage(runs: DataFrame) -> DataFrame:
    """Compute the count and share of runs that use each option, per command verb."""
    # Append a null option to every run, so the null group's count is the total for the verb.
    options = array_append(distinct_items(empty_if_null("options")), lit(None))
    has_option = col("option_name").isNotNull()
    verb_total = F.max(when(~has_option, col("runs"))).over(Window.partitionBy("verb"))
    verb = substring_index("command", " ", 1)
    return (
        runs.select(verb.alias("verb"), explode(options).alias("option_name"))
        .groupBy("verb", "option_name")
        .agg(count("*").alias("runs"))
        .withColumn("share", col("runs") / verb_total)
        .filter(has_option)
    )
