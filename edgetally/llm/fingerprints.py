"""Document fingerprints and similarity from polynomial prefix hashes (Karp and Rabin, 1987).

A text is treated as a polynomial whose coefficients are its code points. The prefix sums of that
polynomial modulo a prime give the hash of any span by one subtraction, so two spans are compared in
constant time and a longest common extension is found by binary search.

The three primes together give 96 bits. The bases are fixed so that fingerprints are comparable
across runs, which also means that they are not resistant to deliberate collisions.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from edgetally.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from edgetally.llm.corpus import chunk_batches, select_texts

# The three largest primes below 2**32, and an arbitrary base for each.
PRIMES = (4294967291, 4294967279, 4294967231)
BASES = (2654435761, 2246822519, 3266489917)

# Powers and prefix sums use 48 bytes per character.
_PORTION_BYTES = 1 << 20
_MODULI = np.array(PRIMES, np.uint64)[:, None]

# Unrelated texts share many spans shorter than this by chance.
MIN_SPAN = 16

_COMPARISON_TYPE = "struct<fingerprint: string, common_prefix: long, common_suffix: long, near: double>"


class PrefixHashes:
    """Prefix hashes over concatenated texts, where text ``i`` starts at ``starts[i]``.

    Methods are vectorised over arrays of positions and lengths, measured in code points.
    """

    def __init__(self, texts: Sequence[str]):
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        # Add 1 so that trailing NUL characters affect the hash.
        coefficients = np.frombuffer(
            "".join(texts).encode("utf-32-le"), "<u4"
        ) + np.uint64(1)
        self._powers = _powers(len(coefficients) + 1)
        self._prefixes = np.zeros_like(self._powers)
        for prefixes, powers, prime in zip(self._prefixes, self._powers, PRIMES):
            np.cumsum(_fast_mod(coefficients * powers[:-1], prime), out=prefixes[1:])

    def fingerprints(self) -> list[str]:
        """Return a 24-digit hex fingerprint for each text, independent of its offset."""
        raw_hashes = self._placed(self.starts, self.lengths).T.tolist()
        return [
            "".join(
                f"{value * pow(base, -start, prime) % prime:08x}"
                for value, base, prime in zip(values, BASES, PRIMES)
            )
            for values, start in zip(raw_hashes, self.starts.tolist())
        ]

    def spans_equal(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        """Compare span hashes. Each includes ``base**start``, so scale it by the other's power."""
        scaled_left = self._placed(left, length) * self._powers[:, right] % _MODULI
        scaled_right = self._placed(right, length) * self._powers[:, left] % _MODULI
        return (scaled_left == scaled_right).all(axis=0)

    def common_extension(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limit: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Return the longest common extension length, forwards or backwards, up to ``limit``."""
        low, high = np.zeros_like(limit), limit
        while (low < high).any():
            middle = (low + high + 1) // 2
            shift = middle if backwards else 0
            equal = self.spans_equal(left - shift, right - shift, middle)
            low = np.where(equal, middle, low)
            high = np.where(equal, high, middle - 1)
        return low

    def common_cover(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count each segment's code points in spans of ``MIN_SPAN`` or more shared within its pair.

        The arguments and the result have shape ``(2, num_pairs)``, one column per segment pair.
        """
        counts = np.maximum(lengths - MIN_SPAN + 1, 0).T.ravel()
        positions, segment_idx = concat_ranges(
            starts.T.ravel(), counts
        ), parent_indices(counts)
        # For each prime, prune the windows whose hash is unique within their segment pair.
        for i in range(len(PRIMES)):
            duplicates = _find_duplicate_positions(
                self._windows(i, positions) + (segment_idx >> 1).view(np.uint64)
            )
            positions, segment_idx = positions[duplicates], segment_idx[duplicates]

        keys = [
            *(self._windows(i, positions) for i in range(len(PRIMES))),
            segment_idx >> 1,
        ]
        order = np.lexsort(keys)
        group_ids = (
            np.cumsum(np.any([run_starts(key[order]) for key in keys], axis=0)) - 1
        )
        right_counts = np.bincount(group_ids, segment_idx[order] & 1)
        in_both = (right_counts > 0) & (right_counts < np.bincount(group_ids))
        common = np.sort(order[in_both[group_ids]])
        positions, segment_idx = positions[common], segment_idx[common]
        added_coverage = np.minimum(np.diff(positions, prepend=0), MIN_SPAN)
        added_coverage[run_starts(segment_idx)] = MIN_SPAN
        return np.bincount(segment_idx, added_coverage, len(counts)).reshape(-1, 2).T

    def _windows(self, prime_idx: int, positions: np.ndarray) -> np.ndarray:
        """Hash windows of ``MIN_SPAN`` code points with one prime, scaled to the same power."""
        prefixes = self._prefixes[prime_idx]
        prime = PRIMES[prime_idx]
        raw_hashes = _fast_mod(
            prefixes[MIN_SPAN:][positions] - prefixes[positions], prime
        )
        return _fast_mod(raw_hashes * self._powers[prime_idx, ::-1][positions], prime)

    def _placed(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        return (self._prefixes[:, start + length] - self._prefixes[:, start]) % _MODULI


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_chars`` and the full-text ``fingerprint`` of each document.

    Null text counts as empty. Rows with a null id are dropped and the rest are deduplicated by id.
    """
    return (
        select_texts(docs)
        .withColumn("own", compare_texts("text", {}))
        .select("doc_id", "own.*")
    )


def compare_texts(text: Column | str, others: Mapping[str, Column | str]) -> Column:
    """Return a struct with ``n_chars`` and ``fingerprint`` of ``text``, and a field per other text.

    Each such field holds the other text's ``fingerprint``, the lengths of the ``common_prefix`` and
    the non-overlapping ``common_suffix``, and the similarity ``near``: the shared fraction of the
    longer text. Shared content is the prefix, the suffix and all spans of ``MIN_SPAN`` or more that
    occur between them in both texts, in any order, counted in the text with the lower coverage.
    ``near`` is 1 for equal texts, including empty ones, and 1 - x if segments making up a fraction
    x were rewritten. Null text counts as empty.
    """
    names = list(others)
    fields = "".join(f", `{name}`: {_COMPARISON_TYPE}" for name in names)

    @arrow_udf(f"struct<n_chars: long, fingerprint: string{fields}>")
    def compare(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), [str(i) for i in range(len(columns))])
        chunks = chunk_batches([batch], *batch.column_names, max_bytes=_PORTION_BYTES)
        return pa.concat_arrays([_compare_batch(chunk, names) for chunk in chunks])

    return compare(*(coalesce(column, lit("")) for column in (text, *others.values())))


def _compare_batch(texts: pa.RecordBatch, names: list[str]) -> pa.Array:
    hashes = PrefixHashes(
        [text for column in texts.columns for text in column.to_pylist()]
    )
    shape = texts.num_columns, texts.num_rows
    starts = hashes.starts.reshape(shape)
    lengths = hashes.lengths.reshape(shape)
    fingerprints = np.array(hashes.fingerprints(), object).reshape(shape)
    ends = starts + lengths

    result = {"n_chars": lengths[0], "fingerprint": fingerprints[0]}
    for i, name in enumerate(names, start=1):
        min_length, max_length = np.sort(lengths[[0, i]], axis=0)
        prefix = hashes.common_extension(starts[0], starts[i], min_length)
        suffix = hashes.common_extension(
            ends[0], ends[i], min_length - prefix, backwards=True
        )
        middle_segments = starts[[0, i]] + prefix, lengths[[0, i]] - prefix - suffix
        common_length = (
            prefix + hashes.common_cover(*middle_segments).min(axis=0) + suffix
        )
        comparison = {
            "fingerprint": fingerprints[i],
            "common_prefix": prefix,
            "common_suffix": suffix,
            "near": np.where(
                max_length > 0, common_length / np.maximum(max_length, 1), 1.0
            ),
        }
        result[name] = pa.record_batch(comparison).to_struct_array()
    return pa.record_batch(result).to_struct_array()


def _find_duplicate_positions(hashes: np.ndarray) -> np.ndarray:
    """Return the sorted positions of hashes whose lower 32 bits occur more than once."""
    packed = np.sort(hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64))
    is_start = run_starts(packed >> np.uint64(32))
    return np.sort(packed[~(is_start & np.roll(is_start, -1))].astype(np.uint32))


def _powers(count: int) -> np.ndarray:
    """Compute the first ``count`` modular powers of each base by doubling."""
    powers = np.ones((len(PRIMES), count), np.uint64)
    for row, base, prime in zip(powers, BASES, PRIMES):
        filled = 1
        while filled < count:
            step = min(filled, count - filled)
            row[filled : filled + step] = _fast_mod(
                row[:step] * pow(base, filled, prime), prime
            )
            filled += step
    return powers


def _fast_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Compute ``values % prime``. In NumPy, division by a constant is much faster than modulo."""
    return values - values // prime * prime
