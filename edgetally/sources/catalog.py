"""Register access logs as an external table in the Spark catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from edgetally import folders
from edgetally.schemas import TABLES


def register_log_table(
    spark: SparkSession, table_name: str, location: str, file_format: str = "json"
) -> DataFrame:
    """Register the logs under ``location`` as the external table ``table_name`` and return it.

    Registering the same location again refreshes the table to pick up new files. Raises
    ``ValueError`` if the name is already used by a different table.
    """
    location = folders.qualify_path(spark, location)
    description = f"access logs as {file_format} in {location}"
    if not spark.catalog.tableExists(table_name):
        spark.catalog.createTable(
            table_name,
            path=location,
            source=file_format,
            schema=StructType.fromDDL(TABLES["access_logs"]),
            description=description,
            **folders.READ_OPTIONS,
        )
    elif spark.catalog.getTable(table_name).description == description:
        spark.catalog.refreshTable(table_name)
    else:
        raise ValueError(f"the table {table_name} exists and is not the {description}")
    return spark.table(table_name)
