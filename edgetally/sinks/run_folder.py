"""Parquet tables with atomic commits for incremental jobs.

Each run appends its rows under its own ``run=<id>`` partition and commits by creating an empty
marker file. Readers only see committed runs, so a failed run is invisible and can be retried.
Files are never rewritten or deleted, which also makes the layout safe on object stores::

    folder/_committed/0000000000/0000000001-3fa2c4d1
    folder/stats/date=2025-01-20/epoch=0000000000/run=0000000001-3fa2c4d1/part-...parquet

Runs are grouped into epochs. For tables that a job reads on every run, the latest epoch of each
partition holds the full state, so listing and read costs do not grow with the number of runs.

Concurrent writers to the same folder are not supported.
"""

import posixpath
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from edgetally import folders

RUNS_PER_EPOCH = 50
_BATCH_LABEL = "-batch"


@dataclass(frozen=True)
class Table:
    """Definition of a table in a run folder.

    Tables are append-only by default. With ``replacing``, each run logically overwrites the
    partitions it writes to (or the whole table, if unpartitioned). With a ``key``, rows are
    upserted by that key, and the first run of an epoch to write to a partition compacts its
    existing rows into the new epoch.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    replacing: bool = False
    key: tuple[str, ...] = ()


class RunFolder:
    """The tables and commit log of one incremental job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._runs: list[str] = []

    def runs(self) -> list[str]:
        """Return committed run IDs, oldest first. Listings of completed epochs are cached."""
        while True:
            epoch_start = len(self._runs) - len(self._runs) % RUNS_PER_EPOCH
            markers = folders.matching(
                self.spark, f"{self._markers(epoch_start)}/[0-9]*"
            )
            self._runs[epoch_start:] = map(posixpath.basename, markers)
            if len(markers) < RUNS_PER_EPOCH:
                return list(self._runs)

    def read(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        runs: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the current snapshot of a table, including the ``run`` that wrote each row.

        ``partitions`` prunes the listing to these values of the first partition column.
        ``runs`` restricts the snapshot to the given runs.
        """
        df = self._open(table, self._live_folders(table, partitions, runs))
        return _get_latest_rows(df, table.key)

    @contextmanager
    def run(self, label: str = "") -> Iterator["Run"]:
        """Start a run and commit it if the block exits without an exception."""
        number = len(self.runs())
        run = Run(self, number, f"{number:010d}-{uuid.uuid4().hex[:8]}{label}")
        yield run
        if len(self.runs()) != number:
            raise RuntimeError(f"another job wrote to {self.path} during this run")
        folders.create_marker(self.spark, f"{self._markers(number)}/{run.id}")

    def each_batch(
        self, stream_df: DataFrame, process_batch: Callable[["Run", DataFrame], None]
    ) -> DataStreamWriter:
        """Process each micro-batch as one run. Replaying a batch is idempotent."""

        def process_once(batch_df: DataFrame, number: int) -> None:
            label = f"{_BATCH_LABEL}{number}"
            last_batch_run = next(
                (run for run in reversed(self.runs()) if _BATCH_LABEL in run), ""
            )
            if last_batch_run.endswith(label):
                # Stateful operators only commit their state if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                with self.run(label) as run:
                    process_batch(run, batch_df)

        writer = stream_df.writeStream.foreachBatch(process_once)
        return writer.option("checkpointLocation", f"{self.path}/_checkpoint")

    def append_updates(self, agg_df: DataFrame, table: Table) -> DataStreamWriter:
        """Upsert the updated rows of a streaming aggregation into a keyed table."""
        writer = self.each_batch(
            agg_df, lambda run, batch_df: run.write(table, batch_df)
        )
        return writer.outputMode("update")

    def _markers(self, number: int) -> str:
        return f"{self.path}/_committed/{_format_epoch(number)}"

    def _partitions(self, table: Table, partitions: Collection[str] | None) -> str:
        segments = [f"{column}=*" for column in table.partition_by]
        if partitions is not None:
            segments[0] = f"{table.partition_by[0]}={{{','.join(partitions)}}}"
        return posixpath.join(self.path, table.name, *segments)

    def _live_folders(
        self,
        table: Table,
        partitions: Collection[str] | None,
        runs: Collection[str] | None = None,
    ) -> list[str]:
        run_ids = set(self.runs() if runs is None else runs)

        def list_committed_paths(epoch_glob: str) -> list[str]:
            paths = folders.matching(self.spark, f"{epoch_glob}/run=*")
            return [
                path
                for path in paths
                if path.rpartition("=")[2].replace("+", "-") in run_ids
            ]

        epoch_glob = f"{self._partitions(table, partitions)}/epoch=*"
        if not table.replacing and not table.key:
            return list_committed_paths(epoch_glob)
        live_paths: dict[str, list[str]] = {}
        for epoch in reversed(folders.matching(self.spark, epoch_glob)):
            if not live_paths.get(partition := posixpath.dirname(epoch)):
                live_paths[partition] = list_committed_paths(epoch)[
                    -1 if table.replacing else 0 :
                ]
        return [path for paths in live_paths.values() for path in paths]

    def _open(self, table: Table, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{table.schema}, epoch string, run string")
        if paths:
            reader = reader.option("basePath", f"{self.path}/{table.name}")
        return reader.parquet(*paths).drop("epoch")


@dataclass(frozen=True)
class Run:
    """An uncommitted run. Reads through ``folder`` still return the previous snapshot."""

    folder: RunFolder
    number: int
    id: str

    def write(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        """Write ``df`` to a table as part of this run.

        Pass the affected ``partitions`` to avoid compacting the others into a new epoch.
        ``rebalance`` reduces small files while still writing large partitions in parallel.
        """
        if table.key:
            live_paths = self.folder._live_folders(table, partitions)
            if old_paths := [
                path
                for path in live_paths
                if f"/epoch={_format_epoch(self.number)}/" not in path
            ]:
                # "+" sorts before "-", so compacted rows sort just before this run's new rows.
                compacted_df = _get_latest_rows(
                    self.folder._open(table, old_paths), table.key
                )
                self._write(
                    table, compacted_df, self.id.replace("-", "+", 1), rebalance
                )
        self._write(table, df, self.id, rebalance)

    def written(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read back the rows that this run has written to a table."""
        epoch_glob = f"{self.folder._partitions(table, partitions)}/epoch={_format_epoch(self.number)}"
        paths = folders.matching(self.folder.spark, f"{epoch_glob}/run={self.id}")
        return self.folder._open(table, paths).drop("run")

    def _write(self, table: Table, df: DataFrame, name: str, rebalance: bool) -> None:
        df = df.select(*StructType.fromDDL(table.schema).names)
        root = f"{self.folder.path}/{table.name}"
        epoch = _format_epoch(self.number)
        if not table.partition_by:
            df.write.parquet(f"{root}/epoch={epoch}/run={name}")
            return
        if rebalance:
            df = df.hint("rebalance", *table.partition_by)
        writer = df.withColumns({"epoch": lit(epoch), "run": lit(name)}).write.mode(
            "append"
        )
        writer.partitionBy(*table.partition_by, "epoch", "run").parquet(root)


def _format_epoch(number: int) -> str:
    return f"{number - number % RUNS_PER_EPOCH:010d}"


def _get_latest_rows(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Return the latest row per ``key``. Key-only tables are assumed to have no duplicates."""
    value_columns = [name for name in df.columns if name not in key]
    if not key or value_columns == ["run"]:
        return df
    latest_values = (max_by(name, "run").alias(name) for name in value_columns)
    return df.groupBy(*key).agg(*latest_values).select(df.columns)
