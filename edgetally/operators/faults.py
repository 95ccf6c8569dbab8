"""Strict mode: fail fast on the first invalid row instead of quarantining it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when

from edgetally.functions.json_text import json_object


def fail_on_fault(df: DataFrame, fault_col: str, *origin_cols: str) -> DataFrame:
    """Add a check that fails any action if ``fault_col`` is set, reporting the row's ``origin_cols``.

    The check is a filter because Spark would prune an unused column.
    """
    message = concat(lit("strict mode rejects "), json_object(*origin_cols, fault_col))
    return df.filter(
        when(col(fault_col).isNull(), True).otherwise(raise_error(message))
    )
