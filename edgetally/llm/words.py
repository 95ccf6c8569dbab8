"""Vectorized word splitting and hashing for text columns, without a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from edgetally.llm.arrays import hash_pairs, lengths_to_offsets, parent_indices

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)
# Words longer than this are rare and are hashed individually.
_LONG_WORD_BYTES = 6 * _CHUNK_BYTES


def word_rule(separators: bytes, fold_case: bool = True) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases ASCII."""
    all_bytes = bytes(range(256))
    table = all_bytes.lower() if fold_case else all_bytes
    return table.translate(bytes.maketrans(separators, b" " * len(separators)))


ASCII_SPACE = b" \t\n\x0b\x0c\r"
WHITESPACE_RULE = word_rule(ASCII_SPACE)
ALPHANUMERIC_RULE = word_rule(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, in order. ``starts`` and ``ends`` are offsets in ``data``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, rule: bytes = WHITESPACE_RULE) -> "Words":
        encoded = texts.cast(pa.large_binary())
        data = b" ".join([b"", *encoded.to_pylist(), b" " * _CHUNK_BYTES]).translate(
            rule
        )
        in_word = np.frombuffer(data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1) + 1
        counts = np.diff(np.searchsorted(starts, text_starts))
        return cls(data, starts, ends, text_starts[:-1], counts)

    def __len__(self) -> int:
        return len(self.starts)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return parent_indices(self.counts)

    def spellings(self, indices: np.ndarray) -> list[bytes]:
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.data[start:end] for start, end in spans]

    def hashes(self) -> np.ndarray:
        """Return a deterministic, platform-independent 64-bit hash of each word."""
        chunks = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        lengths = self.ends - self.starts
        first_chunk = (
            chunks[self.starts] & _CHUNK_MASKS[np.minimum(lengths, _CHUNK_BYTES)]
        )
        hashes = hash_pairs(lengths.astype(np.uint64), first_chunk)
        pending = np.flatnonzero(lengths > _CHUNK_BYTES)
        for offset in range(_CHUNK_BYTES, _LONG_WORD_BYTES, _CHUNK_BYTES):
            remaining = lengths[pending] - offset
            chunk = (
                chunks[self.starts[pending] + offset]
                & _CHUNK_MASKS[np.minimum(remaining, _CHUNK_BYTES)]
            )
            hashes[pending] = hash_pairs(hashes[pending], chunk)
            pending = pending[remaining > _CHUNK_BYTES]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spellings(pending)), "u8"
        )
        return hashes
