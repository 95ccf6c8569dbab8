"""Cluster clients by behaviour to distinguish developer machines, CI systems and mirrors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, weekday

from edgetally.functions.requests import is_download
from edgetally.functions.times import utc_day
from edgetally.operators.adoption import declares_ci
from edgetally.operators.enrich import (
    filter_valid_client,
    filter_valid_time,
    with_agent,
)
from edgetally.workspace import materialize

SHARE_COLUMNS = ("download_share", "tool_share", "ci_share", "weekend_share")

_SATURDAY = 5


def client_profiles(logs: DataFrame) -> DataFrame:
    """Compute the ``SHARE_COLUMNS`` features as fractions of each client's requests."""
    conditions = (
        is_download(),
        col("rubygems").isNotNull(),
        declares_ci(),
        weekday(utc_day("request_time")) >= _SATURDAY,
    )
    return (
        with_agent(filter_valid_time(filter_valid_client(logs)), "rubygems", "ci")
        .groupBy("client")
        .agg(
            *(
                (count_if(cond) / count("*")).alias(name)
                for name, cond in zip(SHARE_COLUMNS, conditions)
            )
        )
    )


def segment_clients(
    logs: DataFrame, folder: str, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign each client a ``segment`` using k-means, and write the cluster centroids and sizes.

    K-means can converge to a poor local optimum, so the seeded run with the lowest cost is kept.
    """
    profiles = materialize(client_profiles(logs))
    if profiles.isEmpty():
        segmented = profiles.withColumn("segment", lit(0))
    else:
        features = VectorAssembler(
            inputCols=list(SHARE_COLUMNS), outputCol="features"
        ).transform(profiles)
        # The block solver fails if there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_segments,
            initSteps=4,
            tol=0.005,
            solver="row",
            predictionCol="segment",
        )
        models = (kmeans.setSeed(seed).fit(features) for seed in range(num_runs))
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        segmented = best_model.transform(features).drop("features")
    centroids = (avg(name).alias(name) for name in SHARE_COLUMNS)
    summary = segmented.groupBy("segment").agg(count("*").alias("clients"), *centroids)
    summary.write.json(f"{folder}/segments")
    return segmented
