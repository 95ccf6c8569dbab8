"""An n-gram language model with Good-Turing discounts and backoff (Katz, 1987).

    P(w | h) = discounted(c(h, w)) / c(h)      if w was seen after h
             = alpha(h) * P(w | shorter h)     otherwise

``alpha(h)`` redistributes exactly the discounted probability mass to words not seen after ``h``.
At the unigram level that mass is assigned to the unknown word, so every distribution sums to 1.

N-grams are stored without pruning, in one table per order, sharded by context. Two kinds of hot key
would cause skew. Each such key accounts for a minimum share of all tokens, so there are few:

* the n-grams of a *wide context* are spread across all shards, and its aggregates are broadcast;
* a *frequent n-gram* is broadcast, so that its occurrences are never shuffled.

Words and n-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from edgetally.llm.arrays import factorize, find_indices
from edgetally.llm.corpus import chunk_batches, select_texts
from edgetally.llm.ngrams import TokenStream, ngram_keys, start_context
from edgetally.llm.scratch import Scratch, materialize
from edgetally.llm.shards import (
    BLOCK_SCHEMA,
    SHARD_TEXT_BYTES,
    BlockCodec,
    shard_count,
    shard_of,
)
from edgetally.workspace import new_folder_path

# Katz's cutoff: higher counts are not discounted.
MAX_DISCOUNTED_COUNT = 5

_MIN_FREQUENT_COUNT = 16
_WIDE_CONTEXTS_PER_SHARD = 8
_NO_KEYS = np.empty(0, np.uint64)

_COUNTS_SCHEMA = (
    "block binary, distinct_grams long, tokens long, count_counts array<long>"
)
_CONTEXT_SUMS_SCHEMA = "context long, total double, kept double, covered double"
_TABLE_SCHEMA = "shard int, grams binary, contexts binary, frequent binary"


@dataclass(frozen=True)
class OrderSummary:
    """Sharding metadata, discounts and hot-key statistics for one order, broadcast to all tasks."""

    order: int
    shards: int
    discounts: np.ndarray
    wide: np.ndarray
    wide_totals: np.ndarray | None = None
    wide_backoffs: np.ndarray | None = None
    frequent: np.ndarray | None = None
    frequent_counts: np.ndarray | None = None
    frequent_probabilities: np.ndarray | None = None

    def home(self, contexts: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the shard that stores each n-gram, if seen, and its context's backoff weight."""
        return shard_of(
            np.where(find_indices(contexts, self.wide) < 0, contexts, keys), self.shards
        )

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.discounts.take(counts, mode="clip")


@dataclass(frozen=True)
class NgramLevel:
    """One order of the model: a table with a row per shard and a broadcast :class:`OrderSummary`."""

    table: DataFrame
    head: Broadcast
    distinct_grams: int


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: one level per order, starting with unigrams, and their table codec."""

    levels: list[NgramLevel]
    codec: Broadcast
    train_tokens: int

    @property
    def vocabulary_size(self) -> int:
        return self.levels[0].distinct_grams


class TableShard:
    """One shard of a level's table (zero or one row), decoded for lookups."""

    def __init__(self, rows: pa.Table, summary: OrderSummary, codec: BlockCodec):
        codec = _table_codec(summary.order, codec)
        tokens, counts = codec.gather(rows["grams"], "ui")
        contexts, sizes, totals, backoffs = codec.gather(rows["contexts"], "uiif")
        self._keys = ngram_keys(summary.order, np.repeat(contexts, sizes), tokens)
        # Append a sentinel so that index -1 (not found) yields the default for unseen keys.
        self._counts = np.append(counts, 0)
        self._probabilities = np.append(
            summary.discounted(counts) / np.repeat(totals, sizes), 0
        )
        self._contexts = np.concatenate((contexts, summary.wide))
        self._backoffs = np.concatenate((backoffs, summary.wide_backoffs, [1]))

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and probability of each n-gram, both 0 if it is unseen."""
        indices = find_indices(keys, self._keys)
        return self._counts[indices], self._probabilities[indices]

    def backoff_weights(self, contexts: np.ndarray) -> np.ndarray:
        return self._backoffs[find_indices(contexts, self._contexts)]


def fit_katz(
    docs: DataFrame,
    order: int = 2,
    folder: str | None = None,
    max_frequent: int = 1 << 21,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> KatzModel:
    """Fit a model on the full text of every document, writing a table per order under ``folder``.

    A null text is treated as empty and has only the end token. Rows with a null id are dropped and
    rows with the same id are treated as one document. With an empty corpus, every token is the
    unknown word and has probability 1. At most ``max_frequent`` n-grams of each order are
    broadcast; neither that limit nor the shard size affects any probability.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    broadcast = spark.sparkContext.broadcast
    folder = folder or new_folder_path(spark, "katz")
    num_shards = shard_count(texts, shard_text_bytes)
    levels: list[NgramLevel] = []
    codec = broadcast(BlockCodec(np.array([start_context(1)])))
    for current_order in range(1, order + 1):
        lower_level = levels[-1] if levels else None
        with Scratch(spark) as stash:
            counts = stash(
                _count_ngrams(texts, current_order, num_shards, lower_level, codec)
            )
            distinct_grams, num_tokens, count_counts = _collect_count_statistics(counts)
            wide_contexts = _find_wide_contexts(
                current_order,
                lower_level,
                num_tokens / (_WIDE_CONTEXTS_PER_SHARD * num_shards),
            )
            summary = OrderSummary(
                current_order,
                num_shards,
                good_turing_discounts(count_counts),
                wide_contexts,
            )
            summary = _with_wide_context_weights(summary, counts, codec)
            min_frequent_count = max(_MIN_FREQUENT_COUNT, num_tokens / max_frequent)
            table = _build_level_table(
                counts, broadcast(summary), codec, min_frequent_count
            )
            table = materialize(table, f"{folder}/order-{current_order}")
        summary = _with_frequent_ngrams(summary, table)
        levels.append(NgramLevel(table, broadcast(summary), distinct_grams))
        if current_order == 1:
            start_contexts = np.array([start_context(n) for n in range(1, order + 1)])
            codec = broadcast(
                BlockCodec(np.concatenate((start_contexts, summary.frequent)))
            )
    return KatzModel(levels, codec, num_tokens)


def good_turing_discounts(count_counts: Mapping[int, int]) -> np.ndarray:
    """Return discount factors indexed by count; the last one, 1, applies to all higher counts.

    ``count_counts[r]`` is the number of n-grams seen ``r`` times. If these frequencies are too
    sparse or too irregular (e.g. with many duplicates) to give factors between 0 and 1, the cutoff
    is lowered. The final fallback is to discount singletons by half.
    """
    factors = np.ones(MAX_DISCOUNTED_COUNT + 2)
    count_freqs = np.array(
        [count_counts.get(count, 0) for count in range(len(factors))], float
    )
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        if (
            count_freqs[1 : cutoff + 2].all()
            and (cutoff + 1) * count_freqs[cutoff + 1] < count_freqs[1]
        ):
            counts = np.arange(1, cutoff + 1)
            turing_ratios = (
                (counts + 1) * count_freqs[counts + 1] / (counts * count_freqs[counts])
            )
            correction = (cutoff + 1) * count_freqs[cutoff + 1] / count_freqs[1]
            candidate_factors = (turing_ratios - correction) / (1 - correction)
            if ((0 < candidate_factors) & (candidate_factors < 1)).all():
                factors[counts] = candidate_factors
                return factors
    factors[1] = 0.5
    return factors


def _table_codec(order: int, codec: BlockCodec) -> BlockCodec:
    """Use the default codec for unigrams, which are written before frequent words are known."""
    return BlockCodec() if order == 1 else codec


def _count_ngrams(
    texts: DataFrame,
    order: int,
    num_shards: int,
    lower_level: NgramLevel | None,
    codec: Broadcast,
) -> DataFrame:
    """Count n-grams into blocks of (context, token, count, probability at the next lower order).

    Occurrences of an n-gram are routed to the shard that stores its suffix, so that one shuffle
    both counts them and joins them with the lower-order table.
    """
    lower_summary_bc = lower_level.head if lower_level else None

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text"):
            stream = TokenStream.of(chunk["text"])
            contexts = stream.contexts(order)
            keys = ngram_keys(order, contexts[-1], stream.tokens)
            codes, unique_idx = factorize(keys)
            tokens = stream.tokens[unique_idx]
            lower_contexts = contexts[max(order - 2, 0)][unique_idx]
            shard_ids = shard_of(keys[unique_idx], num_shards)
            if lower_summary_bc:
                suffixes = ngram_keys(order - 1, lower_contexts, tokens)
                is_rare = find_indices(suffixes, lower_summary_bc.value.frequent) < 0
                shard_ids[is_rare] = lower_summary_bc.value.home(
                    lower_contexts[is_rare], suffixes[is_rare]
                )
            counts = np.bincount(codes)
            yield codec.value.scatter(
                shard_ids, contexts[-1][unique_idx], lower_contexts, tokens, counts
            )

    def merge_counts(blocks: pa.Table, lower_rows: pa.Table) -> pa.Table:
        contexts, lower_contexts, tokens, counts = codec.value.gather(
            blocks["block"], "uuui"
        )
        codes, unique_idx = factorize(ngram_keys(order, contexts, tokens))
        counts = np.bincount(codes, counts).astype(np.int64)
        # Sort by suffix to produce runs of equal values, which compress well.
        sort_idx = np.argsort(tokens[unique_idx] + lower_contexts[unique_idx])
        counts = counts[sort_idx]
        unique_idx = unique_idx[sort_idx]
        contexts = contexts[unique_idx]
        lower_contexts = lower_contexts[unique_idx]
        tokens = tokens[unique_idx]
        lower_probs = np.zeros(len(tokens))
        if lower_summary_bc:
            summary = lower_summary_bc.value
            suffixes = ngram_keys(order - 1, lower_contexts, tokens)
            _, lower_probs = TableShard(lower_rows, summary, codec.value).look_up(
                suffixes
            )
            frequent_idx = find_indices(suffixes, summary.frequent)
            lower_probs[frequent_idx >= 0] = summary.frequent_probabilities[
                frequent_idx[frequent_idx >= 0]
            ]
        capped_counts = np.minimum(counts, MAX_DISCOUNTED_COUNT + 2)
        return pa.table(
            {
                "block": [codec.value.pack(contexts, tokens, counts, lower_probs)],
                "distinct_grams": [len(counts)],
                "tokens": [counts.sum()],
                "count_counts": [
                    np.bincount(capped_counts, minlength=MAX_DISCOUNTED_COUNT + 2)
                ],
            }
        )

    lower_table = (
        lower_level.table
        if lower_level
        else texts.sparkSession.read.schema(_TABLE_SCHEMA).parquet()
    )
    return (
        texts.mapInArrow(emit_partial_counts, BLOCK_SCHEMA)
        .groupBy("shard")
        .cogroup(lower_table.groupBy("shard"))
        .applyInArrow(merge_counts, _COUNTS_SCHEMA)
    )


def _collect_count_statistics(counts: DataFrame) -> tuple[int, int, dict[int, int]]:
    count_range = range(1, MAX_DISCOUNTED_COUNT + 2)
    columns = [
        "distinct_grams",
        "tokens",
        *(col("count_counts")[count] for count in count_range),
    ]
    distinct_grams, num_tokens, *count_freqs = counts.agg(
        *(zeroifnull(F.sum(c)) for c in columns)
    ).first()
    return distinct_grams, num_tokens, dict(zip(count_range, count_freqs))


def _find_wide_contexts(
    order: int, lower_level: NgramLevel | None, min_count: float
) -> np.ndarray:
    summary = lower_level.head.value if lower_level else None
    hot_keys = (
        summary.frequent[summary.frequent_counts >= min_count] if summary else _NO_KEYS
    )
    return np.append(hot_keys, start_context(order))


def _context_sums(
    summary: OrderSummary,
    context_idx: np.ndarray,
    counts: np.ndarray,
    lower_probs: np.ndarray,
    size: int,
) -> list[np.ndarray]:
    """Sum raw counts, discounted counts and lower-order probabilities per context."""
    return [
        np.bincount(context_idx, weights, size)
        for weights in (counts, summary.discounted(counts), lower_probs)
    ]


def _compute_backoff_weights(
    total: np.ndarray, discounted_total: np.ndarray, lower_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the denominator and the backoff weight of each context.

    If nothing was discounted, a pseudocount of 1 is added so unseen words have nonzero probability.
    """
    total = total + (discounted_total == total)
    return total.astype(np.int64), (total - discounted_total) / total / (1 - lower_mass)


def _with_wide_context_weights(
    summary: OrderSummary, counts: DataFrame, codec: Broadcast
) -> OrderSummary:
    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "block", max_bytes=1):
            contexts, _, ngram_counts, lower_probs = codec.value.gather(
                chunk["block"], "uuif"
            )
            context_idx = find_indices(contexts, summary.wide)
            is_wide = context_idx >= 0
            sums = _context_sums(
                summary,
                context_idx[is_wide],
                ngram_counts[is_wide],
                lower_probs[is_wide],
                len(summary.wide),
            )
            nonzero_idx = np.flatnonzero(sums[0])
            columns = [
                nonzero_idx,
                *(column[nonzero_idx].astype(float) for column in sums),
            ]
            yield pa.record_batch(columns, ["context", "total", "kept", "covered"])

    partial_sums = counts.select("block").mapInArrow(
        emit_partial_sums, _CONTEXT_SUMS_SCHEMA
    )
    sums = np.zeros((len(summary.wide), 3))
    for context_idx, *values in (
        partial_sums.groupBy("context").sum("total", "kept", "covered").collect()
    ):
        sums[context_idx] = values
    totals, backoffs = _compute_backoff_weights(*sums.T)
    return replace(summary, wide_totals=totals, wide_backoffs=backoffs)


def _build_level_table(
    counts: DataFrame,
    summary_bc: Broadcast,
    codec: Broadcast,
    min_frequent_count: float,
) -> DataFrame:
    """Shard n-gram counts by context and compute each context's total and backoff weight."""

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = summary_bc.value
        for chunk in chunk_batches(batches, "block", max_bytes=1):
            contexts, tokens, ngram_counts, lower_probs = codec.value.gather(
                chunk["block"], "uuif"
            )
            shard_ids = summary.home(
                contexts, ngram_keys(summary.order, contexts, tokens)
            )
            yield codec.value.scatter(
                shard_ids, contexts, tokens, ngram_counts, lower_probs
            )

    def build_shard_row(blocks: pa.Table) -> pa.Table:
        summary = summary_bc.value
        contexts, tokens, ngram_counts, lower_probs = codec.value.gather(
            blocks["block"], "uuif"
        )
        context_idx, unique_idx = factorize(contexts)
        totals, backoffs = _compute_backoff_weights(
            *_context_sums(
                summary, context_idx, ngram_counts, lower_probs, len(unique_idx)
            )
        )
        wide_idx = find_indices(contexts[unique_idx], summary.wide)
        totals = np.where(wide_idx < 0, totals, summary.wide_totals[wide_idx])
        backoffs = np.where(wide_idx < 0, backoffs, summary.wide_backoffs[wide_idx])

        is_frequent = ngram_counts >= min_frequent_count
        keys = ngram_keys(summary.order, contexts[is_frequent], tokens[is_frequent])
        probabilities = (
            summary.discounted(ngram_counts[is_frequent])
            / totals[context_idx[is_frequent]]
        )
        pack = _table_codec(summary.order, codec.value).pack
        sort_idx = np.argsort(context_idx)
        return pa.table(
            {
                "shard": blocks["shard"].slice(0, 1),
                "grams": [pack(tokens[sort_idx], ngram_counts[sort_idx])],
                "contexts": [
                    pack(
                        contexts[unique_idx], np.bincount(context_idx), totals, backoffs
                    )
                ],
                "frequent": [
                    BlockCodec().pack(keys, ngram_counts[is_frequent], probabilities)
                ],
            }
        )

    sharded_counts = counts.select("block").mapInArrow(route_to_shards, BLOCK_SCHEMA)
    return sharded_counts.groupBy("shard").applyInArrow(build_shard_row, _TABLE_SCHEMA)


def _with_frequent_ngrams(summary: OrderSummary, table: DataFrame) -> OrderSummary:
    blocks = table.select("frequent").toArrow()["frequent"]
    keys, counts, probabilities = BlockCodec().gather(blocks, "uif")
    sort_idx = np.lexsort((keys, -counts))
    return replace(
        summary,
        frequent=keys[sort_idx],
        frequent_counts=counts[sort_idx],
        frequent_probabilities=probabilities[sort_idx],
    )
