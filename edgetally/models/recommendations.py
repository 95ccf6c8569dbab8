"""Recommend the packages that a client is likely to download next.

The model is a set of association rules ("installing A implies installing B") mined from bundler
commands. A gem's score for a client is the summed confidence of the rules from the client's gems to
that gem. Every gem is ranked, with tied and unscored gems ordered by popularity.
"""

from collections.abc import Callable
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
)

from edgetally.models.metrics import report_metrics
from edgetally.operators.baskets import co_downloads
from edgetally.operators.enrich import filter_valid_client, filter_valid_time
from edgetally.operators.joins import left_lookup, size_in_bytes
from edgetally.operators.ranking import with_position
from edgetally.sinks.tables import save_table
from edgetally.workspace import materialize

# Smoothing added to each gem's basket count, so two chance co-occurrences do not give confidence 1.
_PRIOR_BASKETS = 2

# Decimal sums are independent of order, so ties are broken deterministically.
_SCORE_TYPE = "decimal(7, 6)"
_SCORE_UNITS = 10**6

_RULES_PER_TILE = 4_000_000
_OWNED_PER_TILE = 1_000_000


def association_rules(downloads: DataFrame, min_confidence: float = 0) -> DataFrame:
    """Compute the ``confidence`` that a command which installs ``gem`` also installs ``related``.

    All rules are kept by default. Raise ``min_confidence`` to prune weak rules for faster scoring.
    """
    directed_rules = (
        struct(
            col(f"gem_{lhs}").alias("gem"),
            col(f"gem_{rhs}").alias("related"),
            (col("together") / (col(f"baskets_{lhs}") + _PRIOR_BASKETS)).alias(
                "confidence"
            ),
        )
        for lhs, rhs in ("ab", "ba")
    )
    rules = co_downloads(downloads).select(inline(array(*directed_rules)))
    strong_rules = rules.filter(col("confidence") >= min_confidence)
    return strong_rules.withColumn("confidence", col("confidence").cast(_SCORE_TYPE))


def rank_by_popularity(client_gems: DataFrame) -> DataFrame:
    """Compute each gem's ``popularity`` rank from distinct ``client`` and ``gem`` pairs."""
    ranked = with_position(client_gems.groupBy("gem").count(), desc("count"), "gem")
    return ranked.select("gem", col("position").alias("popularity"))


def recommend(
    client_gems: DataFrame,
    gem_ranks: DataFrame,
    rules: DataFrame | None,
    places: int = 10,
) -> DataFrame:
    """Return the top ``places`` new gems per client as ``client``, ``position`` and ``gem``.

    Without ``rules``, gems are ranked by popularity alone. A gem with no matching rule can only be
    recommended by popularity. For a client with n gems it must then be among the n + ``places``
    most popular, which avoids a cross join of clients and gems.
    """
    lookup_bytes = size_in_bytes(gem_ranks)
    ranks = explode(sequence(lit(1), col("count") + places)).alias("popularity")
    candidate_ranks = client_gems.groupBy("client").count().select("client", ranks)
    popular = (
        left_lookup(candidate_ranks, gem_ranks, "popularity", lookup_bytes)
        .dropna()
        .drop("popularity")
    )

    candidates = popular.withColumn("score", lit(0))
    if rules is not None:
        candidates = candidates.unionByName(
            _top_candidates_by_rules(client_gems, gem_ranks, rules, places)
        )
    scores = (
        candidates.unionByName(
            client_gems.withColumn("owned", lit(True)), allowMissingColumns=True
        )
        .groupBy("client", "gem")
        .agg(F.sum("score").alias("score"), count("owned").alias("owned"))
        .filter("owned = 0")
    )
    rank_window = Window.partitionBy("client").orderBy(desc("score"), "popularity")
    return (
        left_lookup(scores, gem_ranks, "gem", lookup_bytes)
        .select("client", row_number().over(rank_window).alias("position"), "gem")
        .filter(col("position") <= places)
    )


def backtest(
    downloads: DataFrame, cutoff: datetime, folder: str, min_confidence: float = 0
) -> DataFrame:
    """Recommend from downloads before ``cutoff``; ``hit`` marks gems the client downloaded later.

    The hit count is reported alongside that of a popularity-only baseline.
    """
    is_training = (col("request_time") < cutoff).alias("training")
    events = filter_valid_client(filter_valid_time(downloads)).select(
        "client", "gem", "user_agent", is_training
    )
    events = materialize(events)
    client_gems = materialize(
        events.filter("training").select("client", "gem").distinct()
    )
    holdout = (
        events.filter("NOT training")
        .selectExpr("client", "gem", "true AS hit")
        .distinct()
    )
    rules = association_rules(events.filter("training"), min_confidence)
    rules = save_table(rules, f"{folder}/rules")
    gem_ranks = rank_by_popularity(client_gems)

    recommendations = recommend(client_gems, gem_ranks, rules).join(
        holdout, ["client", "gem"], "left"
    )
    evaluated = save_table(
        recommendations.select("client", "position", "gem", "hit").fillna(False),
        f"{folder}/recommendations",
    )
    report_metrics(
        downloads.sparkSession,
        folder,
        hits=evaluated.filter("hit").count(),
        hits_of_most_popular=recommend(client_gems, gem_ranks, None)
        .join(holdout, ["client", "gem"])
        .count(),
    )
    return evaluated


def _top_candidates_by_rules(
    client_gems: DataFrame, gem_ranks: DataFrame, rules: DataFrame, places: int
) -> DataFrame:
    """Return ``client``, ``gem`` and total ``score`` for a superset of each client's top new gems.

    A popular gem has rules to much of the registry, so joining clients to rules would produce far
    more rows than the log has. Instead the work is partitioned into tiles, each holding a group of
    clients and all rules for one shard of the target gems. Each tile's task sums the scores and
    keeps the top ``places`` gems per client.
    """
    targets = left_lookup(
        rules.selectExpr("related AS gem").distinct(), gem_ranks, "gem"
    )
    targets = with_position(targets, "popularity", "gem")
    targets = targets.selectExpr("gem", "int(position) AS target")
    lookup_bytes = size_in_bytes(targets)
    parallelism = client_gems.sparkSession.sparkContext.defaultParallelism
    num_shards = rules.count() // _RULES_PER_TILE + 1
    num_groups = max(
        client_gems.count() // _OWNED_PER_TILE + 1, parallelism // num_shards
    )
    num_tiles = num_groups * num_shards

    weight = F.round(col("confidence") * _SCORE_UNITS).cast("int").alias("weight")
    shard_tiles = sequence("strip", lit(num_tiles - 1), lit(num_shards))
    tile_rules = (
        left_lookup(
            rules, targets.withColumnRenamed("gem", "related"), "related", lookup_bytes
        )
        .groupBy("gem", (col("target") % num_shards).alias("strip"))
        .agg(collect_list(struct("target", weight)).alias("rules"))
        .select(
            "gem", "rules.target", "rules.weight", explode(shard_tiles).alias("tile")
        )
        .repartitionById(num_tiles, "tile")
    )
    first_tile = pmod(F.hash("client"), lit(num_groups)) * num_shards
    histories = (
        left_lookup(client_gems, targets, "gem", lookup_bytes)
        .groupBy("client")
        .agg(collect_list("gem").alias("gems"), collect_list("target").alias("taken"))
        .withColumn("tile", explode(sequence(first_tile, first_tile + num_shards - 1)))
        .repartitionById(num_tiles, "tile")
    )
    top_candidates = (
        histories.groupBy("tile")
        .cogroup(tile_rules.groupBy("tile"))
        .applyInArrow(
            _make_tile_scorer(places), "client string, target int, score long"
        )
    )
    return left_lookup(
        materialize(top_candidates), targets, "target", lookup_bytes
    ).drop("target")


def _make_tile_scorer(places: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the scorer as a closure, so executors do not need to import the library.

    Ties are broken by the lowest target ID.
    """

    def score_tile(histories: pa.Table, tile_rules: pa.Table) -> pa.Table:
        rules = {
            gem.as_py(): (
                np.array(target.values, np.intp),
                np.array(weight.values, float),
            )
            for gem, target, weight in zip(
                tile_rules["gem"], tile_rules["target"], tile_rules["weight"]
            )
        }
        top_targets = np.zeros((len(histories), places), np.int32)
        top_scores = np.zeros(top_targets.shape, np.int64)
        for row, (gems, seen_ids) in enumerate(
            zip(histories["gems"], histories["taken"])
        ):
            if not (
                matched_rules := [rules[gem] for gem in gems.as_py() if gem in rules]
            ):
                continue
            scores = np.bincount(*map(np.concatenate, zip(*matched_rules)))
            seen_ids = seen_ids.values.to_numpy()
            scores[seen_ids[seen_ids < len(scores)]] = 0
            top_ids = np.flatnonzero(scores > 0)
            if len(top_ids) > places:
                top_ids = np.flatnonzero(
                    scores >= np.partition(scores[top_ids], -places)[-places]
                )
            top_ids = top_ids[np.argsort(-scores[top_ids], kind="stable")[:places]]
            top_targets[row, : len(top_ids)], top_scores[row, : len(top_ids)] = (
                top_ids,
                scores[top_ids],
            )
        has_score = top_scores > 0
        clients = histories["client"].take(np.nonzero(has_score)[0])
        return pa.table(
            {
                "client": clients,
                "target": top_targets[has_score],
                "score": top_scores[has_score],
            }
        )

    return score_tile
