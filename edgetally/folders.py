"""File system helpers that use the Hadoop FileSystem API to support any path Spark can access."""

from pyspark.sql import DataFrame, SparkSession

# File source options for log directories. Log file names contain colons, which Hadoop's local file
# system can only open when checksum files are disabled.
READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Files restored from the archive keep their modification time and must not be skipped as too old.
STREAM_OPTIONS = READ_OPTIONS | {"maxFileAge": "36500d", "maxFilesPerTrigger": "10000"}


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI that resolves the same way on every node.

    A bare scheme such as ``s3a://`` refers to all buckets in a store and is returned unchanged.
    """
    if location.endswith("://"):
        return location
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(path)
    if not statuses:
        return []
    # Fetch all paths as a single string to avoid several Py4J calls per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return sorted(
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
    )


def count_input_files(df: DataFrame) -> int:
    """Return ``len(df.inputFiles())`` without fetching each file name from the JVM."""
    return len(df._jdf.inputFiles())


def create_folder(spark: SparkSession, location: str) -> None:
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.mkdirs(path):
        raise OSError(f"cannot create {location}")


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.create(path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, path = _resolve_hadoop_path(spark, source)
    if not fs.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")
