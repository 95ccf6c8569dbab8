"""Find and remove benchmark passages in a training corpus, with an FM-index per shard.

Each task indexes its documents a few MB at a time, runs a backward search for every benchmark
window, locates the matches and merges them into spans. The corpus is never shuffled.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. They
are compared by 64-bit hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    col,
    collect_list,
    concat,
    flatten,
    length,
    lit,
    pmod,
    size,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from edgetally.llm.arrays import (
    hash_pairs,
    factorize,
    find_indices,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from edgetally.llm.corpus import (
    chunk_batches,
    count_text_bytes,
    select_texts,
    with_text_edits,
)
from edgetally.llm.fm_index import SENTINEL, FMIndex
from edgetally.llm.scratch import materialize
from edgetally.llm.words import ALPHANUMERIC_RULE, Words

_SEPARATOR_ID = SENTINEL + 1
_FIRST_WORD_ID = _SEPARATOR_ID + 1
_SHARD_BYTES = 2 << 20

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_FINDINGS_SCHEMA = (
    f"doc_id long, n_words long, spans {_SPANS_TYPE}, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 8 << 20
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, matched ``item_ids`` and ``spans`` to remove per document.

    A window is an n-gram of ``window`` words from a ``benchmark`` item (``item_id``, ``text``), or
    the whole item if it is shorter. ``n_hit`` counts the document words covered by a window match.
    A span is a maximal run of matched words, given as zero-based, end-exclusive word and code point
    offsets. ``item_ids`` are distinct and sorted as strings.

    Null text has no words in either input. Items with a null id still match but are not listed.
    Documents with a null id are dropped and the rest are deduplicated by id.

    The benchmark is sized up front and broadcast in blocks of about ``block_bytes``. Each block
    requires one pass over the corpus.
    """
    texts = select_texts(docs)
    items = benchmark.select(col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    items = items.distinct()
    num_blocks = max(1, math.ceil(count_text_bytes(items) / block_bytes))
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    findings = (
        _search_windows(
            texts, _Windows.of(items.filter(block_id == i).toArrow(), window)
        )
        for i in range(num_blocks)
    )
    item_ids = array_compact(array_distinct(flatten(collect_list("item_ids"))))
    hit_count = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end_word - span.first_word,
    )
    return (
        reduce(DataFrame.union, findings)
        .groupBy("doc_id", "n_words")
        .agg(
            array_sort(item_ids).alias("item_ids"),
            _merge_spans(flatten(collect_list("spans"))).alias("spans"),
        )
        .select("doc_id", "n_words", hit_count.alias("n_hit"), "item_ids", "spans")
    )


def remove_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove the spans in ``findings`` from each document's ``text``, preserving all columns."""

    def strip_spans(text: Column) -> Column:
        starts = concat(array(lit(0)), "ends")
        ends = concat("starts", array(length(text)))
        segments = zip_with(
            starts, ends, lambda start, end: text.substr(start + 1, end - start)
        )
        return array_join(segments, "")

    spans = findings.filter("n_hit > 0").selectExpr(
        "doc_id", "spans.start starts", "spans.end ends"
    )
    return with_text_edits(docs, materialize(spans), strip_spans)


@dataclass(frozen=True)
class _Windows:
    """Distinct benchmark windows. ``words`` encodes the items' words as ``vocabulary`` indices."""

    vocabulary: np.ndarray
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Windows":
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC_RULE)
        hashes = words.hashes()
        lengths = np.minimum(words.counts, window)
        counts = np.where(words.counts > 0, words.counts - lengths + 1, 0)
        item_idx = parent_indices(counts)
        ends = concat_ranges(lengths_to_offsets(words.counts)[:-1] + lengths, counts)
        lengths = lengths[item_idx]

        keys = np.zeros(len(ends), np.uint64)
        for step in range(1, window + 1):
            keys = hash_pairs(
                keys, hashes.take(ends - step, mode="clip") * (step <= lengths)
            )
        window_idx, unique_window_idx = factorize(keys)
        window_idx, item_idx = _distinct_pairs(window_idx, item_idx)
        word_codes, unique_word_idx = factorize(hashes)
        return cls(
            vocabulary=hashes[unique_word_idx],
            words=word_codes,
            ends=ends[unique_window_idx],
            lengths=lengths[unique_window_idx],
            item_offsets=lengths_to_offsets(np.bincount(window_idx)),
            items=item_idx,
            item_ids=items["item_id"].combine_chunks(),
        )


def _search_windows(texts: DataFrame, windows: _Windows) -> DataFrame:
    windows_bc = texts.sparkSession.sparkContext.broadcast(windows)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chunk_batches(batches, "text", max_bytes=_SHARD_BYTES):
            words = Words.of(shard["text"], ALPHANUMERIC_RULE)
            window_idx, doc_idx, starts = _find_occurrences(words, windows_bc.value)
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_id"],
                    "n_words": words.counts,
                    "spans": _build_spans(
                        words,
                        doc_idx,
                        starts,
                        starts + windows_bc.value.lengths[window_idx],
                    ),
                    "item_ids": _collect_item_ids(
                        windows_bc.value, window_idx, doc_idx, shard.num_rows
                    ),
                }
            )

    return texts.mapInArrow(search_batches, _FINDINGS_SCHEMA)


def _find_occurrences(
    words: Words, windows: _Windows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each match's window, document and first word index. A separator ends each document."""
    hashes = words.hashes()
    word_codes, unique_word_idx = factorize(hashes)
    symbols = np.full(len(words) + len(words.counts) + 1, _SEPARATOR_ID, np.int32)
    symbols[np.arange(len(words)) + words.text_numbers()] = word_codes + _FIRST_WORD_ID
    symbols[-1] = SENTINEL
    index = FMIndex(symbols)

    shard_codes = find_indices(windows.vocabulary, hashes[unique_word_idx])
    patterns = np.where(shard_codes < 0, shard_codes, shard_codes + _FIRST_WORD_ID)[
        windows.words
    ]
    first_rows, counts = index.search(patterns, windows.ends, windows.lengths)
    positions = index.locate(concat_ranges(first_rows, counts))
    doc_idx = np.searchsorted(np.cumsum(words.counts + 1), positions, "right")
    return parent_indices(counts), doc_idx, positions - doc_idx


def _build_spans(
    words: Words, doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent matches within each document into spans."""
    order = np.argsort(starts)
    doc_idx = doc_idx[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(doc_idx), bool)
    is_start[1:] = (starts[1:] > max_ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    doc_idx = doc_idx[is_start]
    starts = starts[is_start]
    ends = max_ends[np.roll(is_start, -1)]

    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
    )

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    word_base = lengths_to_offsets(words.counts)[doc_idx]
    char_base = to_char_offsets(words.text_starts[doc_idx])
    spans = {
        "first_word": starts - word_base,
        "end_word": ends - word_base,
        "start": to_char_offsets(words.starts[starts]) - char_base,
        "end": to_char_offsets(words.ends[ends - 1]) - char_base,
    }
    counts = np.bincount(doc_idx, minlength=len(words.counts))
    return to_list_array(counts, pa.record_batch(spans).to_struct_array())


def _collect_item_ids(
    windows: _Windows, window_idx: np.ndarray, doc_idx: np.ndarray, num_docs: int
) -> pa.Array:
    doc_idx, window_idx = _distinct_pairs(doc_idx, window_idx)
    starts = windows.item_offsets[window_idx]
    counts = windows.item_offsets[window_idx + 1] - starts
    doc_idx, item_idx = _distinct_pairs(
        np.repeat(doc_idx, counts), windows.items[concat_ranges(starts, counts)]
    )
    return to_list_array(
        np.bincount(doc_idx, minlength=num_docs), windows.item_ids.take(item_idx)
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate index pairs and sort by ``left``. Indices must fit in fewer than 32 bits."""
    return np.divmod(np.unique((left.astype(np.int64) << 32) + right), 1 << 32)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans from different benchmark blocks."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", span.end_word).withField("end", span.end)
        return (
            when(
                last.isNull() | (span.first_word > last.end_word),
                array_append(acc, span),
            )
            .when(span.end_word <= last.end_word, acc)
            .otherwise(array_append(F.slice(acc, 1, size(acc) - 1), extended))
        )

    return aggregate(array_sort(spans), array().cast(_SPANS_TYPE), merge_span)
