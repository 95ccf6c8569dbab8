"""Read and write the CSV lookup table of lengths used to split a release's full name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

from edgetally.schemas import MAX_NAME_LENGTH

_COLUMNS = ("full_name", "name_length", "version_length")
_SCHEMA = "full_name string, name_length int, version_length int, malformed string"
_CSV_OPTIONS = {"header": True, "escape": '"'}


def read_name_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the name table from a CSV file or a folder of part files, optionally gzipped.

    ``line_no`` orders records by file path, then by position in the file. The read fails if a
    record does not have exactly three columns or its lengths are not between 0 and 255.
    """
    df = spark.read.csv(
        path,
        schema=_SCHEMA,
        multiLine=True,
        columnNameOfCorruptRecord="malformed",
        **_CSV_OPTIONS,
    )
    position = struct("_metadata.file_path", monotonically_increasing_id().alias("row"))
    return (
        df.withColumn("line_no", position)
        .filter(_assert_valid_line())
        .select(
            "line_no", coalesce("full_name", lit("")).alias("full_name"), *_COLUMNS[1:]
        )
    )


def write_name_csv(df: DataFrame, path: str, order: str = "full_name") -> None:
    """Write the name table as gzipped CSV files with headers, sorted by the ``order`` column."""
    df.orderBy(order).select(*_COLUMNS).write.csv(
        path,
        compression="gzip",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def _assert_valid_line() -> Column:
    is_valid = (
        col("malformed").isNull()
        & col("name_length").between(0, MAX_NAME_LENGTH)
        & col("version_length").between(0, MAX_NAME_LENGTH)
    )
    line = coalesce("malformed", concat_ws(",", *_COLUMNS))
    return when(is_valid, True).otherwise(
        raise_error(concat(lit("bad name line: "), line))
    )
