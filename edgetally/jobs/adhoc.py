"""Run ad hoc SQL queries against the logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    StructType,
    VariantType,
)

from edgetally.sources.catalog import register_log_table
from edgetally.workspace import checkpoint

BUNDLER_INDEX_AGENTS = """
SELECT user_agent
FROM IDENTIFIER(:logs)
WHERE startswith(user_agent, 'bundler') AND request_path IN ('/api/v1/dependencies', '/versions')
"""


def run_sql(
    spark: SparkSession,
    location: str,
    statement: str,
    path: str,
    table: str = "access_logs",
) -> DataFrame:
    """Register the JSON lines under ``location``, run ``statement`` and write its result as CSV.

    The statement may reference the table by name or as ``IDENTIFIER(:logs)``. Arrays, maps, structs
    and variants are serialised as JSON.
    """
    register_log_table(spark, table, location)
    result = checkpoint(spark.sql(statement, {"logs": table}))
    renamed = result.toDF(*(f"c{index}" for index in range(len(result.columns))))
    csv_columns = (
        _to_csv_value(col(field.name), field.dataType) for field in renamed.schema
    )
    renamed.select(*csv_columns).toDF(*result.columns).write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return result


def _to_csv_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (ArrayType, MapType, StructType, VariantType)):
        return to_json(value)
    return value.cast("string") if isinstance(data_type, NullType) else value
