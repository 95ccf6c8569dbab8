"""Iterative graph algorithms. Every step is checkpointed, so a lost executor costs one step."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from edgetally.operators.joins import (
    fits_broadcast,
    is_hot_key,
    left_lookup,
    salted_lookup,
    size_in_bytes,
)
from edgetally.workspace import checkpoint, materialize

_NUM_SALTS = 1024
_EDGE_BYTES_PER_TASK = 32 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``parent``, the root (minimum node) of its connected component.

    ``edges`` has two columns. Large-star and small-star steps alternate until the graph is a set of
    stars, which takes a logarithmic number of steps even for long chains (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014).

    The edge count never grows, so the size is measured once. It determines the partition count for
    the many short steps, and whether each node's minimum neighbour can be broadcast.
    """
    spark = edges.sparkSession
    oriented_edges = checkpoint(_orient_edges(edges))
    edge_bytes = 2 * size_in_bytes(oriented_edges)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, edge_bytes // _EDGE_BYTES_PER_TASK
    )

    def with_min_neighbour(directed_edges: DataFrame) -> DataFrame:
        if not fits_broadcast(spark, edge_bytes):
            return with_group_min(directed_edges, "node", "parent")
        min_neighbours = directed_edges.groupBy("node").agg(
            F.min("parent").alias("smallest")
        )
        return directed_edges.join(
            broadcast(min_neighbours.coalesce(num_partitions)), "node"
        )

    oriented_edges = oriented_edges.coalesce(num_partitions)
    while _non_star_nodes(oriented_edges).coalesce(num_partitions).count():
        symmetric_edges = oriented_edges.union(oriented_edges.select("parent", "node"))
        large_star = (
            with_min_neighbour(symmetric_edges)
            .filter("parent > node")
            .select("parent", least("smallest", "node"))
        )
        oriented_edges = checkpoint(_orient_edges(large_star).coalesce(num_partitions))
        endpoints = explode(array("node", "parent"))
        small_star = with_min_neighbour(oriented_edges).select(endpoints, "smallest")
        oriented_edges = checkpoint(_orient_edges(small_star).coalesce(num_partitions))
    return oriented_edges


def with_group_min(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Add ``smallest``, the per-group minimum of ``value_col``, salting the key to avoid skew."""
    salted = df.withColumn("_salt", pmod(xxhash64(value_col), lit(_NUM_SALTS)))
    group_mins = (
        salted.groupBy(group_col, "_salt")
        .agg(F.min(value_col).alias("smallest"))
        .withColumn("smallest", F.min("smallest").over(Window.partitionBy(group_col)))
    )
    return salted.join(group_mins, [group_col, "_salt"]).drop("_salt")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Compute weighted PageRank on an undirected graph of (node, node, weight) rows.

    The result has ``node``, ``neighbours`` and ``score``.

    Iteration stops when no node's residual exceeds ``tolerance`` times the per-node teleport
    score, which bounds the relative error of each score by ``tolerance``. An undirected graph has
    real eigenvalues, so Chebyshev acceleration applies and saves most of the iterations.
    """
    directed_edges = materialize(edges.toDF("node", "target", "weight"))
    directed_edges = directed_edges.union(
        directed_edges.select("target", "node", "weight")
    )
    degree_aggs = count("*").alias("neighbours"), F.sum("weight").alias("strength")
    nodes = checkpoint(directed_edges.groupBy("node").agg(*degree_aggs))
    num_nodes, total_strength = nodes.agg(count("*"), F.sum("strength")).first()
    if not num_nodes:
        return nodes.select("node", "neighbours", lit(0.0).alias("score"))

    node_bytes = size_in_bytes(nodes)
    teleport_score = (1 - damping) / num_nodes
    if fits_broadcast(edges.sparkSession, node_bytes):
        join_to_edges = partial(
            left_lookup, directed_edges, key="node", size=node_bytes
        )
    else:
        join_to_edges = partial(
            salted_lookup,
            directed_edges,
            key="node",
            hot=is_hot_key(directed_edges, "node"),
        )
    score = col("score")
    next_score = col("stepped")
    previous_score = col("previous")
    initial_score = teleport_score + damping * col("strength") / total_strength
    state = nodes.withColumns({"score": initial_score, "previous": initial_score})
    for factor in _chebyshev_factors(damping):
        shares = state.select("node", (score / col("strength")).alias("share"))
        contributions = join_to_edges(shares).selectExpr(
            "target AS node", "share * weight AS inflow"
        )
        passthrough_aggs = (
            F.max(name).alias(name) for name in state.columns if name != "node"
        )
        observation = Observation()
        state = checkpoint(
            state.unionByName(contributions, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *passthrough_aggs,
                (teleport_score + damping * F.sum("inflow")).alias("stepped")
            )
            .observe(observation, F.max(F.abs(next_score - score)).alias("residual"))
        )
        if observation.get["residual"] <= tolerance * teleport_score:
            break
        extrapolated = previous_score + factor * (next_score - previous_score)
        state = state.withColumns({"score": extrapolated, "previous": score}).drop(
            "stepped"
        )
    return state.select("node", "neighbours", next_score.alias("score"))


def _chebyshev_factors(spectral_radius: float) -> Iterator[float]:
    """Yield per-iteration Chebyshev factors for eigenvalues bounded by ``spectral_radius``."""
    yield 1.0
    factor = 2.0
    while True:
        factor = 1 / (1 - spectral_radius**2 * factor / 4)
        yield factor


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``parent``, dropping self-loops and duplicates."""
    return (
        edges.toDF("a", "b")
        .filter("a != b")
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("parent"))
        .distinct()
    )


def _non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with a parent and at least one other edge; empty if the graph is a set of stars."""
    endpoints = edges.select("node", lit(True).alias("has_parent")).union(
        edges.select("parent", lit(False))
    )
    is_non_star = bool_or("has_parent") & (count("*") > 1)
    return endpoints.groupBy("node").agg(is_non_star.alias("tangled")).filter("tangled")
