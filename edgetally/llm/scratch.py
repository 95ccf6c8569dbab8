"""Materialize DataFrames in the shared directory while keeping peak disk and memory usage low."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from edgetally.llm.corpus import CHUNK_BYTES
from edgetally.sinks.tables import save_table
from edgetally.workspace import new_folder_path

_WRITE_CONFIG = {
    # Shuffle files are not needed once a table is written, so delete them without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap the Arrow batch size: a Python task holds several copies, all outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES),
}


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet, by default under the shared directory, and return the saved table."""
    spark = df.sparkSession
    original_config = {name: spark.conf.get(name) for name in _WRITE_CONFIG}
    try:
        _configure(spark, _WRITE_CONFIG)
        return save_table(df, path or new_folder_path(spark, "corpus"))
    finally:
        _configure(spark, original_config)


def _configure(spark: SparkSession, settings: dict[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, value)


class Scratch:
    """Context manager for temporary tables, written by ``scratch(df)`` via :func:`materialize`.

    Tables are stored in a new, randomly named directory. Only that directory is deleted on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_folder_path(spark, "scratch")
        self._numbers = count()

    def path(self) -> str:
        """Return a new, unique table path in the scratch directory."""
        return f"{self._folder}/{next(self._numbers)}"

    def __call__(self, df: DataFrame) -> DataFrame:
        return materialize(df, self.path())

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
