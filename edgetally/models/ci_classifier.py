"""Classify runs by their behaviour to estimate CI usage that does not declare a CI system.

To prevent label leakage, the features exclude the user agent's CI field, the command id, IP
addresses, and the request size, which would reveal the length of the user agent.
"""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    concat,
    concat_ws,
    floor,
    lit,
    log2,
    substring_index,
    unix_seconds,
    weekday,
)

from edgetally.functions.text import distinct_items, empty_if_null
from edgetally.functions.times import DAY, HOUR, utc_day
from edgetally.functions.versions import version_series
from edgetally.models.metrics import report_metrics
from edgetally.operators.adoption import declares_ci
from edgetally.operators.commands import partial_command_aggregates
from edgetally.operators.enrich import with_agent
from edgetally.sinks.tables import save_table
from edgetally.workspace import materialize

_LOG_FEATURES = (
    "client_connection",
    "client_country",
    "server_datacenter",
    "tls_version",
)
_AGENT_FEATURES = ("bundler", "ruby", "platform", "command", "options")
_COUNT_FEATURES = ("requests", "index_requests", "downloads")


def extract_run_features(logs: DataFrame) -> DataFrame:
    """Return ``started``, the ``is_ci`` label and feature tokens (``traits``) per Bundler run."""
    runs = (
        partial_command_aggregates(logs, *_LOG_FEATURES)
        .groupBy("command_id")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("started", "user_agent", *_LOG_FEATURES)
            ),
            F.max("ended").alias("ended"),
            *(F.sum(name).alias(name) for name in _COUNT_FEATURES),
        )
    )
    runs = with_agent(runs, *_AGENT_FEATURES, "ci").withColumn("is_ci", declares_ci())
    start_seconds = unix_seconds("started")
    features = {
        **{name: F.col(name) for name in (*_LOG_FEATURES, "platform")},
        **{name: version_series(name) for name in ("bundler", "ruby")},
        **{name: _log2_bucket(F.col(name)) for name in _COUNT_FEATURES},
        "duration": _log2_bucket(unix_seconds("ended") - start_seconds),
        "verb": substring_index("command", " ", 1),
        "hour": floor(start_seconds % DAY / HOUR),
        "weekday": weekday(utc_day("started")),
    }
    tokens = (
        concat_ws("=", lit(name), col.cast("string")) for name, col in features.items()
    )
    options = distinct_items(empty_if_null("options"))
    return runs.select(
        "command_id",
        "started",
        "is_ci",
        concat(array(*tokens), options).alias("traits"),
    )


def classify_runs(logs: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Train on the runs before ``cutoff``, save the model, and score the remaining runs."""
    runs = materialize(
        extract_run_features(logs).withColumn("label", F.col("is_ci").cast("double"))
    )
    train = runs.filter(F.col("started") < cutoff)
    test = runs.filter(F.col("started") >= cutoff)

    ci_rate = train.agg(avg("label")).first()[0]
    if ci_rate in (None, 0, 1):
        scored = test.withColumn("score", lit(0.5 if ci_rate is None else ci_rate))
    else:
        stages = [
            HashingTF(
                inputCol="traits",
                outputCol="features",
                numFeatures=1 << 13,
                binary=True,
            ),
            LogisticRegression(
                regParam=0.002, standardization=False, maxIter=30, tol=1e-4
            ),
        ]
        Pipeline(stages=stages).fit(train).save(f"{folder}/model")
        scored = score_runs(test, f"{folder}/model")

    scores = save_table(
        scored.select("command_id", "is_ci", "score", "label"), f"{folder}/scores"
    )
    report_metrics(logs.sparkSession, folder, area_under_roc=_area_under_roc(scores))
    return scores.drop("label")


def score_runs(runs: DataFrame, model_path: str) -> DataFrame:
    """Add a saved model's CI probability as ``score`` to rows from :func:`extract_run_features`."""
    predictions = PipelineModel.load(model_path).transform(runs)
    return predictions.select(
        *runs.columns, vector_to_array("probability")[1].alias("score")
    )


def _log2_bucket(count: Column) -> Column:
    return floor(log2(count + 1))


def _area_under_roc(scores: DataFrame) -> float | None:
    if scores.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scores)
