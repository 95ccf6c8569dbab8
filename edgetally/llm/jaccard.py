"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

The join uses metric-space partitioning (see :mod:`voronoi`). Pivots cannot separate unrelated
texts, as these are all at distance 1 from each other. The corpus is therefore first partitioned
into components connected by rare shingles. These are the initial regions; no matching pair is lost.

A region that fits in one task is joined there recursively. A larger one is split iteratively by
Spark using the same rule. A region that no pivot can split, such as a huge group of near
duplicates, is tiled; its largest component is already connected and is never compared with itself.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    left,
    length,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sha2,
    struct,
    try_divide,
    when,
    xxhash64,
)

from edgetally.llm.arrays import to_binary_array, hash_pairs
from edgetally.llm.corpus import chunk_batches, select_texts
from edgetally.llm.scratch import Scratch, materialize
from edgetally.llm.shards import SHARD_TEXT_BYTES, shard_count
from edgetally.llm.shingles import rare_prefixes, shingle_sets
from edgetally.llm.voronoi import NUM_PIVOTS, Region
from edgetally.operators.graphs import connected_components, with_group_min
from edgetally.operators.joins import inner_lookup, left_lookup

# Members with the same label are known to be connected. Those with the lowest remoteness (the
# fraction of shingles unique to the document) make the best pivots.
_MEMBERS_SCHEMA = (
    "region long, doc_id long, remoteness double, label long, shingles binary"
)
_MEMBER_SORT_KEYS = [("remoteness", "ascending"), ("doc_id", "ascending")]
# Added to each set's size, so that the byte budget also limits the number of sets per task.
_SET_OVERHEAD_BYTES = 16 << 10


def cluster_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    task_load: int = 16 << 20,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the connected component's lowest id.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set
    of shingles, compared by 64-bit hash; a text shorter than ``shingle_words`` is one shingle. Two
    documents share an edge if their Jaccard similarity is greater than or equal to ``threshold``.
    A null or blank text has an empty set and matches nothing. Rows with a null id are dropped and
    rows with the same id are treated as one document. ``task_load`` and ``shard_text_bytes`` limit
    per-task memory, in bytes, and never change the result.
    """
    ratio = Fraction(str(threshold))
    texts = select_texts(docs).withColumn("digest", left(sha2("text", 256), lit(32)))
    with Scratch(docs.sparkSession) as stash:
        distinct_texts = texts.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), first("text").alias("text")
        )
        num_shards = shard_count(texts, shard_text_bytes)
        prefixes = stash(
            rare_prefixes(distinct_texts, shingle_words, ratio, num_shards)
        )
        candidates = inner_lookup(
            texts.drop("digest"), stash(_assign_candidate_regions(prefixes)), "doc_id"
        )
        members = stash(
            candidates.mapInArrow(
                partial(_with_shingle_sets, width=shingle_words), _MEMBERS_SCHEMA
            )
        )
        components = connected_components(
            _find_similarity_edges(members, ratio, task_load, stash)
        )

        digests = stash(texts.select("doc_id", "digest"))
        components_by_digest = stash(
            digests.join(prefixes, "doc_id")
            .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("digest", "n_shingles", coalesce("parent", "doc_id").alias("class"))
        )
        component = when(col("n_shingles") > 0, col("class")).otherwise(col("doc_id"))
        all_docs = left_lookup(digests, components_by_digest, "digest")
        return materialize(
            all_docs.select("doc_id", "n_shingles", component.alias("component_id"))
        )


def _assign_candidate_regions(prefixes: DataFrame) -> DataFrame:
    """Assign ``region`` and ``remoteness`` to texts that share a prefix shingle with another."""
    postings = prefixes.select("doc_id", explode("prefix").alias("rank"))
    edges_to_min_doc = with_group_min(postings, "rank", "doc_id").select(
        "doc_id", "smallest"
    )
    components = connected_components(edges_to_min_doc)
    endpoints = explode(array("node", "parent")).alias("doc_id")
    return (
        components.select(endpoints, col("parent").alias("region"))
        .distinct()
        .join(prefixes, "doc_id")
        .select(
            "doc_id", "region", try_divide("private", "n_shingles").alias("remoteness")
        )
    )


def _with_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, "text"):
        hashes, sizes = shingle_sets(chunk["text"], width)
        passthrough_columns = {
            name: chunk[name] for name in ("region", "doc_id", "remoteness")
        }
        new_columns = {
            "label": chunk["doc_id"],
            "shingles": to_binary_array(sizes, hashes),
        }
        yield pa.record_batch(passthrough_columns | new_columns)


def _estimated_set_bytes() -> Column:
    return length("shingles") + _SET_OVERHEAD_BYTES


def _find_similarity_edges(
    members: DataFrame, threshold: Fraction, task_load: int, stash: Scratch
) -> DataFrame:
    """Return ``(doc_id, label)`` edges with the same components as the full similarity graph."""

    def join_region(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(_MEMBER_SORT_KEYS)
        region = _build_region(rows, threshold)
        region.join()
        return _with_region_labels(rows, region).select(["doc_id", "label"])

    edge_dfs = []
    members = members.withColumn("outer_load", lit(None).cast("long"))
    has_shrunk = coalesce(
        F.sum(_estimated_set_bytes()) <= 0.75 * F.max("outer_load"), lit(True)
    )
    strategy = (
        when(F.sum(_estimated_set_bytes()) <= task_load, "join")
        .when(has_shrunk, "split")
        .otherwise("tile")
    )
    has_multiple_labels = F.min("label") < F.max("label")
    while True:
        regions = stash(
            members.groupBy("region")
            .agg(
                strategy.alias("way"),
                F.sum(_estimated_set_bytes()).alias("load"),
                has_multiple_labels.alias("open"),
            )
            .filter("open")
        )
        strategies = {row.way for row in regions.select("way").distinct().collect()}
        members = inner_lookup(
            members.drop("outer_load"), regions.drop("open"), "region"
        )
        joinable = members.filter("way = 'join'")
        if "tile" in strategies:
            joinable = joinable.unionByName(
                _tiles(members.filter("way = 'tile'"), task_load, stash)
            )
        edge_dfs.append(
            stash(
                joinable.groupBy("region").applyInArrow(
                    join_region, "doc_id long, label long"
                )
            )
        )
        if "split" not in strategies:
            return reduce(DataFrame.union, edge_dfs)
        cells = stash(_cells(members.filter("way = 'split'"), threshold, task_load))
        edge_dfs.append(cells.select("doc_id", "label"))
        members = cells.filter(col("region").isNotNull())


def _cells(members: DataFrame, threshold: Fraction, task_load: int) -> DataFrame:
    """Hash-partition each region, replicate its pivots to every chunk, and split into cells.

    Pivots are returned with a null region, only to record what they are connected to.
    """

    def split_chunk(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("is_pivot", "descending"), *_MEMBER_SORT_KEYS])
        doc_ids = rows["doc_id"].to_numpy()
        num_pivots = rows["is_pivot"].to_numpy().sum()
        is_non_pivot = ~np.isin(doc_ids, doc_ids[:num_pivots])
        region = _build_region(rows, threshold)
        cells = region.split(
            np.append(np.arange(num_pivots), np.flatnonzero(is_non_pivot)), num_pivots
        )

        sizes = [num_pivots, *map(len, cells)]
        rows = _with_region_labels(rows, region).take(
            np.concatenate([np.arange(num_pivots), *cells])
        )
        cell_ids = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        region_ids = hash_pairs(
            rows["region"].to_numpy().view(np.uint64), cell_ids
        ).view(np.int64)
        passthrough_columns = {
            name: rows[name] for name in ("doc_id", "remoteness", "label", "shingles")
        }
        regions = pa.array(region_ids, mask=cell_ids == 0)
        return pa.table(
            {"region": regions, **passthrough_columns, "outer_load": rows["load"]}
        )

    num_chunks = ceil(col("load") / task_load)
    best_pivot = min_by(struct(*members.columns), struct("remoteness", "doc_id"))
    pivots = (
        members.groupBy("region", pmod(xxhash64("doc_id"), lit(NUM_PIVOTS)))
        .agg(best_pivot.alias("best"))
        .select("best.*")
        .withColumn("chunk", explode(sequence(lit(0), num_chunks - 1)))
    )
    chunked_members = members.withColumn(
        "chunk", pmod(xxhash64("doc_id", "region"), num_chunks)
    )
    return (
        pivots.withColumn("is_pivot", lit(True))
        .unionByName(chunked_members.withColumn("is_pivot", lit(False)))
        .groupBy("region", "chunk")
        .applyInArrow(split_chunk, f"{_MEMBERS_SCHEMA}, outer_load long")
    )


def _tiles(members: DataFrame, task_load: int, stash: Scratch) -> DataFrame:
    """Create a region for each pair of chunks, unless both belong to the largest component."""
    component_sizes = members.groupBy("region", "label").agg(
        F.sum(_estimated_set_bytes()).alias("load")
    )
    largest_components = component_sizes.groupBy("region").agg(
        max_by("label", "load").alias("largest"), F.max("load").alias("settled_load")
    )
    in_largest = col("label") == col("largest")
    num_other_chunks = ceil(2 * (col("load") - col("settled_load")) / task_load)
    num_largest_chunks = ceil(2 * col("settled_load") / task_load)
    doc_hash = xxhash64("doc_id")
    chunk_id = when(in_largest, num_other_chunks + pmod(doc_hash, num_largest_chunks))
    chunk_id = chunk_id.otherwise(pmod(doc_hash, num_other_chunks))
    num_paired_chunks = num_other_chunks + when(in_largest, 0).otherwise(
        num_largest_chunks
    )
    return (
        inner_lookup(members, stash(largest_components), "region")
        .withColumn("other", explode(sequence(lit(0), num_paired_chunks - 1)))
        .withColumn(
            "region",
            xxhash64("region", least(chunk_id, "other"), greatest(chunk_id, "other")),
        )
        .select(members.columns)
    )


def _build_region(rows: pa.Table, threshold: Fraction) -> Region:
    return Region(rows["shingles"].to_pylist(), rows["label"].to_numpy(), threshold)


def _with_region_labels(rows: pa.Table, region: Region) -> pa.Table:
    labels = rows["label"].take(region.classes)
    return rows.set_column(rows.column_names.index("label"), "label", labels)
