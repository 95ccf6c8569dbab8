"""Incrementally aggregate streaming requests by Bundler command."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct
from pyspark.sql.streaming import DataStreamWriter

from edgetally.operators.commands import partial_command_aggregates
from edgetally.sinks.run_folder import Run, RunFolder, Table

PARTIAL_COMMANDS = Table(
    "command_pieces",
    "command_id string, object_key string, started timestamp, ended timestamp, requests bigint, "
    "downloads bigint",
)


def command_runs(logs: DataFrame, folder: RunFolder) -> DataStreamWriter:
    """Append each micro-batch's partial aggregates per command and object.

    Requests can arrive days late, so commands are never finalized. Keeping them all in the state
    store or rewriting their rows would get more expensive over time. Partial aggregates are merged
    on read instead, so the cost of a batch is independent of the size of the history.
    """

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        run.write(PARTIAL_COMMANDS, partial_command_aggregates(batch_df, "object_key"))

    return folder.each_batch(logs, process_batch)


def stored_command_runs(folder: RunFolder) -> DataFrame:
    """Merge the committed partial aggregates into one row per command."""
    return (
        folder.read(PARTIAL_COMMANDS)
        .groupBy("command_id")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("requests").alias("requests"),
            F.sum("downloads").alias("downloads"),
            count_distinct("object_key").alias("objects"),
        )
    )
