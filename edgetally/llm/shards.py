"""Shuffle and store large numbers of small records as compressed columnar blocks.

A Spark row costs about 20 bytes in a shuffle, three times the size of the word it represents. Each
task therefore packs all its records for a shard into a single ``(shard, block)`` row, which Spark
can group, cogroup and store as usual. Blocks shrink as the shard count grows, until they cost the
same as ordinary rows.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from edgetally.llm.arrays import (
    to_binary_array,
    hash_pairs,
    find_indices,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from edgetally.llm.corpus import count_text_bytes

BLOCK_SCHEMA = "shard int, block binary"

# The records derived from this much text fit comfortably in a task's memory.
SHARD_TEXT_BYTES = 6 << 20

_MIN_RECORDS_TO_COMPRESS = 48
_CODE_BYTES = 4
_SECTIONS_PER_COLUMN = _CODE_BYTES + 1
_EMPTY_VALUES = np.empty(0, np.uint64)


def shard_count(docs: DataFrame, shard_text_bytes: int = SHARD_TEXT_BYTES) -> int:
    """Return the number of shards needed for the records from ``docs`` to fit in task memory."""
    return max(1, math.ceil(count_text_bytes(docs) / shard_text_bytes))


def shard_of(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign 64-bit hashes to shards using equal-width range partitioning."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).astype(
        np.int64
    )


def shard_of_document(doc_ids: np.ndarray, num_shards: int) -> np.ndarray:
    return shard_of(hash_pairs(doc_ids.view(np.uint64), np.uint64(0)), num_shards)


class BlockCodec:
    """Lossless codec for columns of 64-bit values.

    Small integers and values in the ``common`` dictionary (most frequent first) get short codes,
    which are compressed one byte plane at a time. Other values are stored as 8-byte literals.
    Blocks with few records are left uncompressed and have an even length; compressed blocks are
    padded to an odd length.
    """

    def __init__(self, common: np.ndarray = _EMPTY_VALUES):
        self.common = common

    def scatter(self, shards: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Return one ``(shard, block)`` row per non-empty shard, preserving record order."""
        sort_keys = shards.astype(np.min_scalar_type(shards.max(initial=0)))
        order = np.argsort(sort_keys, kind="stable")
        starts = np.flatnonzero(run_starts(sort_keys[order]))
        sizes = np.diff(starts, append=len(order))
        blocks = self._blocks([column[order] for column in columns], sizes)
        return pa.record_batch(
            {"shard": shards[order[starts]].astype(np.int32), "block": blocks}
        )

    def pack(self, *columns: np.ndarray) -> bytes:
        return self._blocks(columns, np.array([len(columns[0])]))[0].as_py()

    def gather(
        self, blocks: pa.Array | pa.ChunkedArray, kinds: str
    ) -> list[np.ndarray]:
        """Decode ``blocks`` into columns. ``kinds`` gives their NumPy dtype kinds: u, i or f."""
        blocks = blocks.to_pylist()
        raw = np.frombuffer(
            b"".join(block for block in blocks if len(block) % 2 == 0), "<u8"
        )
        decoded = self._decompressed(
            [block for block in blocks if len(block) % 2], len(kinds)
        )
        column_parts = zip(decoded, raw.reshape(-1, len(kinds)).T)
        return [
            np.concatenate(parts).view(f"{kind}8")
            for parts, kind in zip(column_parts, kinds)
        ]

    def _blocks(self, columns: Sequence[np.ndarray], sizes: np.ndarray) -> pa.Array:
        is_raw = sizes < _MIN_RECORDS_TO_COMPRESS
        starts = lengths_to_offsets(sizes)[:-1]
        raw_indices = concat_ranges(starts[is_raw], sizes[is_raw])
        records = np.stack(
            [column[raw_indices].view(np.uint64) for column in columns], axis=1
        )
        raw = to_binary_array(sizes * is_raw, records)
        starts, ends = starts[~is_raw].tolist(), (starts + sizes)[~is_raw].tolist()
        compressed = self._compressed(columns, starts, ends)
        return pc.replace_with_mask(
            raw, pa.array(~is_raw), pa.array(compressed, pa.binary())
        )

    def _decompressed(self, blocks: list[bytes], width: int) -> list[np.ndarray]:
        decompress = zstandard.ZstdDecompressor().decompress
        count = width * _SECTIONS_PER_COLUMN
        sections = [bytearray() for _ in range(count)]
        for block in blocks:
            offsets = lengths_to_offsets(np.frombuffer(block, "<u4", count)) + 4 * count
            for section, (start, end) in zip(sections, pairwise(offsets.tolist())):
                section += decompress(block[start:end]) if end > start else b""

        columns = []
        for index in range(width):
            *planes, literals = sections[index * _SECTIONS_PER_COLUMN :][
                :_SECTIONS_PER_COLUMN
            ]
            codes = np.stack(
                [np.frombuffer(plane, np.uint8) for plane in planes], axis=1
            )
            codes = codes.view("<u4").ravel()
            literals = np.frombuffer(literals, "<u8")
            columns.append(self._values(codes, literals))
        return columns

    def _compressed(
        self, columns: Sequence[np.ndarray], starts: list[int], ends: list[int]
    ) -> list[bytes]:
        compress = zstandard.ZstdCompressor(level=1).compress
        encoded = [(self._code_planes(column), column) for column in columns]
        blocks = []
        for start, end in zip(starts, ends):
            sections = []
            for (planes, is_literal), column in encoded:
                parts = (
                    *planes[:, start:end],
                    column[start:end][is_literal[start:end]],
                )
                sections += (compress(part) if len(part) else b"" for part in parts)
            sizes = np.array([len(section) for section in sections], "<u4")
            blocks.append(
                b"".join([sizes.tobytes(), *sections, bytes(1 - int(sizes.sum()) % 2)])
            )
        return blocks

    def _code_planes(self, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte planes of a column's codes and a mask of its literals.

        Code 0 marks a literal. Dictionary codes come next, followed by small integers.
        """
        bits = column.view(np.uint64)
        int_offset = len(self.common) + 1
        is_small = bits < (1 << 8 * _CODE_BYTES) - int_offset
        codes = (bits.astype("<u4") + np.uint32(int_offset)) * is_small
        if column.dtype.kind == "u" and len(self.common):
            dictionary_codes = (find_indices(column, self.common) + 1).astype("<u4")
            codes = np.where(is_small, codes, dictionary_codes)
        return (
            np.ascontiguousarray(codes.view(np.uint8).reshape(-1, _CODE_BYTES).T),
            codes == 0,
        )

    def _values(self, codes: np.ndarray, literals: np.ndarray) -> np.ndarray:
        int_offset = len(self.common) + 1
        values = codes.astype(np.uint64) - np.uint64(int_offset)
        if len(self.common):
            dictionary_values = self.common.take(
                codes.astype(np.int64) - 1, mode="clip"
            )
            values = np.where(codes < int_offset, dictionary_values, values)
        values[codes == 0] = literals
        return values
