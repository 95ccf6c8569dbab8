"""Report model evaluation metrics."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

logger = logging.getLogger(__name__)


def report_metrics(spark: SparkSession, folder: str, **metrics: float | None) -> None:
    """Log the metrics and write them as one JSON line to ``folder/metrics``."""
    logger.info("%s: %s", folder, metrics)
    columns = (lit(value).cast("double").alias(name) for name, value in metrics.items())
    spark.range(1, numPartitions=1).select(*columns).write.json(f"{folder}/metrics")
