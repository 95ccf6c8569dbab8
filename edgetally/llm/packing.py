"""Pack documents into training sequences by multiway differencing (Karmarkar and Karp, 1982).

Each piece starts in its own partition, with a single non-empty window. The two most unbalanced
partitions are repeatedly merged, pairing the fullest window of one with the emptiest of the other,
until one partition of nearly equal windows remains. If any window exceeds the capacity,
partitioning is retried with more windows.
"""

import heapq
import math
import os
from collections.abc import Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from edgetally.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from edgetally.llm.corpus import chunk_batches, select_texts
from edgetally.llm.scratch import materialize
from edgetally.llm.tokens import borrowed_encoder

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_ID_BYTES = 4
_SEQUENCES_PER_GROUP = 1 << 24


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    capacity: int = 4096,
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32).
    A null or empty text yields one piece containing only ``end_id``. Rows with a null id are
    dropped, and rows that share an id are treated as one document. The tokenizer file (a few MB) is
    read on the driver and broadcast, so executors do not need a local copy.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with borrowed_encoder(tokenizer_broadcast.value) as encoder:
            for chunk in chunk_batches(batches, "text"):
                token_ids, counts = encoder.encode(chunk["text"])
                token_ids = np.insert(token_ids, np.cumsum(counts), end_id).astype(
                    "<u4"
                )
                yield _build_piece_batch(
                    chunk["doc_id"], token_ids, counts + 1, capacity
                )

    return select_texts(docs).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, group_size: int = 2000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, preserving other columns.

    Pieces are hash-partitioned on ``doc_id`` and ``start`` into groups of about ``group_size``, and
    each group is packed independently. This avoids skew from large sources or long documents and
    limits padding to a few windows per group. Ties in length are broken by ``doc_id`` and
    ``start``, so the result does not depend on row order. A ``length`` above ``capacity`` raises an
    error.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    num_groups = max(1, math.ceil(pieces.count() / group_size))

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        lengths = group["length"].to_numpy()
        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        for window_id, window in enumerate(pack_windows(lengths.tolist(), capacity)):
            sequence_ids[window] = key[0].as_py() * _SEQUENCES_PER_GROUP + window_id
            offsets[window] = lengths_to_offsets(lengths[window])[:-1]
        return group.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    group_key = pmod(xxhash64("doc_id", "start"), lit(num_groups))
    return pieces.groupBy(group_key).applyInArrow(pack_group, schema)


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens`` and piece offsets."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, capacity * _ID_BYTES, padding).alias("ids"),
            "n_tokens",
            col("pieces.offset").alias("offsets"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack pieces into windows and return each window's indices into ``lengths``.

    Starting from the lower bound on the window count, an exponential search finds a count at which
    no window overflows. A binary search over the last step then reduces it.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(lengths)} tokens does not fit into {capacity}"
        )
    full_windows = [
        [piece] for piece, length in enumerate(lengths) if length == capacity
    ]
    partial_lengths = {
        piece: length for piece, length in enumerate(lengths) if length < capacity
    }
    if not partial_lengths:
        return full_windows

    def try_pack(num_windows: int) -> list[list[int]] | None:
        windows = partition_by_differencing(partial_lengths, num_windows)
        return [pieces for _, pieces in windows] if windows[-1][0] <= capacity else None

    low = max(math.ceil(sum(partial_lengths.values()) / capacity) - 1, 0)
    step = 1
    while (best := try_pack(low + step)) is None:
        low, step = low + step, 2 * step
    while (step := step // 2) > 0:
        if (candidate := try_pack(low + step)) is None:
            low += step
        else:
            best = candidate
    return full_windows + best


def partition_by_differencing(
    lengths: dict[int, int], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition pieces into at most ``num_windows`` windows.

    Returns (token count, pieces) tuples in ascending order of token count. Intermediate partitions
    store only non-empty windows, so most merges process far fewer than ``num_windows``.
    """
    heap = [(-length, piece, [(length, [piece])]) for piece, length in lengths.items()]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        # Each side's fullest windows pair with implicit empty ones; only the emptiest are combined.
        overlap = max(0, len(first) + len(second) - num_windows)
        pairs = zip(first[:overlap], reversed(second[:overlap]))
        merged = (
            first[overlap:]
            + second[overlap:]
            + [(a[0] + b[0], a[1] + b[1]) for a, b in pairs]
        )
        merged.sort(key=itemgetter(0))
        min_tokens = merged[0][0] if len(merged) == num_windows else 0
        heapq.heappush(heap, (min_tokens - merged[-1][0], tiebreaker, merged))
    return heap[0][2]


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = parent_indices(piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_array(lengths, token_ids),
        }
    )
