"""Word shingle sets and exact prefix filtering for set similarity joins."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edgetally.llm.arrays import (
    hash_pairs,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from edgetally.llm.corpus import chunk_batches
from edgetally.llm.shards import BLOCK_SCHEMA, BlockCodec, shard_of, shard_of_document
from edgetally.llm.words import Words

# A shingle's rank packs its document frequency (capped at _COMMON_SHINGLE_THRESHOLD) into the high
# bits, followed by the first 56 bits of its hash.
_HALF_BITS = 28
_COMMON_SHINGLE_THRESHOLD = 127

_PREFIX_SCHEMA = "doc_id long, n_shingles long, private long, prefix array<long>"


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in a flat array, and the count per text.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = Words.of(texts)
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    # Right-pad each text with zeros so that short texts still form a full shingle.
    starts = lengths_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    hashes = padded[:-width]
    for shift in range(1, width):
        hashes = hash_pairs(hashes, padded[shift : shift - width])

    hashes = hashes[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    text_indices = parent_indices(counts)
    is_distinct = run_starts(hashes) | run_starts(text_indices)
    return hashes[is_distinct], np.bincount(
        text_indices[is_distinct], minlength=len(counts)
    )


def rare_prefixes(
    texts: DataFrame, width: int, threshold: Fraction, num_shards: int
) -> DataFrame:
    """Return each text's ``n_shingles``, the number unique to it (``private``) and its ``prefix``.

    With shingles ordered by ascending frequency, two sets that meet the similarity threshold must
    share one among the first n - ceil(threshold * n) + 1 of each (Chaudhuri et al., 2006).
    ``prefix`` holds the ranks of those shingles that also occur in other texts. Most texts have an
    empty prefix and therefore cannot match any other text.
    """
    codec = BlockCodec()

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text"):
            hashes, sizes = shingle_sets(chunk["text"], width)
            doc_ids = chunk["doc_id"].to_numpy()
            order = np.argsort(hashes)
            hashes = hashes[order]
            salt = int(doc_ids[0]) % num_shards
            keys = (hashes >> 64 - 2 * _HALF_BITS).view(np.int64)
            shards = (
                shard_of(hashes, num_shards) + _salted_shard_offsets(keys, salt)
            ) % num_shards
            key_halves = np.divmod(keys, 1 << _HALF_BITS)
            for rows, are_sizes in (
                (
                    codec.scatter(
                        shards, np.repeat(doc_ids, sizes)[order], *key_halves
                    ),
                    False,
                ),
                (codec.scatter(np.full(len(sizes), salt), doc_ids, sizes), True),
            ):
                yield rows.append_column("are_sizes", np.full(rows.num_rows, are_sizes))

    def rank_shingles(rows: pa.Table) -> pa.Table:
        are_sizes = rows["are_sizes"].to_numpy()
        size_doc_ids, sizes = codec.gather(rows["block"].filter(are_sizes), "ii")
        doc_ids, high, low = codec.gather(rows["block"].filter(~are_sizes), "iii")
        doc_ids, ranks = _rank_shared_shingles(doc_ids, high << _HALF_BITS | low)
        doc_ids = np.append(doc_ids, size_doc_ids)
        values = np.append(ranks, sizes)
        return pa.table(
            codec.scatter(shard_of_document(doc_ids, num_shards), doc_ids, values)
        )

    def build_prefixes(rows: pa.Table) -> pa.Table:
        # A text's shingle count is smaller than any rank, so it sorts first among its values.
        doc_ids, values = codec.gather(rows["block"], "ii")
        order = np.lexsort((values, doc_ids))
        doc_ids, values = doc_ids[order], values[order]
        starts = np.flatnonzero(run_starts(doc_ids))
        sizes = values[starts]
        max_distance = 1 - threshold
        n_unique = sizes - (np.diff(starts, append=len(values)) - 1)
        prefix_sizes = sizes * max_distance.numerator // max_distance.denominator + 1
        lengths = np.clip(prefix_sizes, n_unique, sizes) - n_unique
        prefix = to_list_array(lengths, values[concat_ranges(starts + 1, lengths)])
        return pa.table(
            {
                "doc_id": doc_ids[starts],
                "n_shingles": sizes,
                "private": n_unique,
                "prefix": prefix,
            }
        )

    return (
        texts.select("doc_id", "text")
        .mapInArrow(emit_shingles, f"{BLOCK_SCHEMA}, are_sizes boolean")
        .groupBy("shard")
        .applyInArrow(rank_shingles, BLOCK_SCHEMA)
        .groupBy("shard")
        .applyInArrow(build_prefixes, _PREFIX_SCHEMA)
    )


def _salted_shard_offsets(sorted_hashes: np.ndarray, salt: int) -> np.ndarray:
    """Return each occurrence's offset from its hash-assigned shard, salting hot keys.

    Any shard that sees a shingle ``_COMMON_SHINGLE_THRESHOLD`` times gives it the same rank. Only
    that many occurrences need to stay on the original shard, and further batches of at least that
    size can be spread across other shards.
    """
    starts = np.flatnonzero(run_starts(sorted_hashes))
    lengths = np.diff(starts, append=len(sorted_hashes))
    is_hot = lengths >= 2 * _COMMON_SHINGLE_THRESHOLD
    excess_starts = starts[is_hot] + _COMMON_SHINGLE_THRESHOLD
    excess = lengths[is_hot] - _COMMON_SHINGLE_THRESHOLD
    batch = concat_ranges(np.zeros_like(excess), excess) // _COMMON_SHINGLE_THRESHOLD
    last_full_batch = np.repeat(excess // _COMMON_SHINGLE_THRESHOLD - 1, excess)
    offsets = np.zeros(len(sorted_hashes), np.int64)
    offsets[concat_ranges(excess_starts, excess)] = (
        salt + 1 + np.minimum(batch, last_full_batch)
    )
    return offsets


def _rank_shared_shingles(
    doc_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(hashes)
    counts = np.diff(np.flatnonzero(run_starts(hashes[order])), append=len(hashes))
    counts = np.repeat(np.minimum(counts, _COMMON_SHINGLE_THRESHOLD), counts)
    shared_indices = order[counts > 1]
    return (
        doc_ids[shared_indices],
        counts[counts > 1] << 2 * _HALF_BITS | hashes[shared_indices],
    )
