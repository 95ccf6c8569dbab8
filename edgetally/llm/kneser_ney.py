"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

    p(w | h) = (c(h, w) - D) / c(h) + gamma(h) * p(w | shorter h)

(Chen and Goodman, 1998). D is one of three discounts per order, for counts of 1, 2 and 3+, and the
backoff weight ``gamma(h)`` is the discounted probability mass. For lower orders, c is the
continuation count: the number of distinct words that precede an n-gram. Unigrams back off to a
uniform distribution over the vocabulary and the unknown word.

Each n-gram has a *weight*: its additive contribution to a text's log probability. This is its gain
over backing off, plus its log gamma as the context of the next token. A text's score is therefore
the sum of its n-gram weights, so scoring reduces to a join and an aggregation.

Weights and their shuffle files are many times larger than the text, so only counts are persisted.
Counts are partitioned into slices by the second-to-last word, which an n-gram shares with all
n-grams of the same context and with its suffixes down to the bigram. Counting, weight computation
and scoring process one slice at a time, deleting temporary files before starting the next. Within
a slice, n-grams are sharded by each step's grouping key, and the shard count scales with the input.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, desc, expr, inline, lit, log10, when

from edgetally.llm.arrays import (
    factorize,
    find_indices,
    lengths_to_offsets,
    parent_indices,
    run_starts,
)
from edgetally.llm.corpus import chunk_batches, count_text_bytes, select_texts
from edgetally.llm.grouping import (
    Columns,
    array_schema,
    pack_shards,
    flattened,
    per_shard,
    shard_table,
    sum_by_key,
)
from edgetally.llm.ngrams import TokenStream, start_context
from edgetally.llm.scratch import Scratch, materialize
from edgetally.llm.shards import shard_count
from edgetally.session import configured
from edgetally.workspace import new_folder_path

_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Padding token for positions before the start of a document.
_START_CONTEXT = start_context(1)

# The slice count is a power of two. Keep it small, since each slice requires a scan of the texts.
_SLICE_BYTES = 8 << 20
_MAX_SLICES = 8

# Approximate shard sizes, expressed in bytes of input text.
_TRAINING_SHARD_BYTES = 4 << 20
_SCORING_SHARD_BYTES = 16 << 20
# Each group is copied several times off-heap, and the allocators retain their peak memory for the
# rest of the session. Split each shard into this many groups to limit that peak.
_GROUPS_PER_SHARD = 8

# Text chunk size, small enough for the derived arrays to fit in the CPU cache.
_PORTION_BYTES = 1 << 20

# The Bloom filter has 2**20 64-bit words (8 MB). A key's high bits select the word, and three of
# its low 6-bit fields select the bits within that word.
_BLOOM_FILTER_BITS = 20
_BLOOM_FILTER_SHIFTS = (0, 6, 12)

_COUNT_COLUMNS = ("count", "occurrences")
# Number of n-grams per context in each of the three discount buckets.
_COUNT_OF_COUNTS_COLUMNS = ("once", "twice", "more")
_SCORE_COLUMNS = {"doc_id": "long", "n_tokens": "long", "weight": "double"}


@dataclass(frozen=True)
class KneserNeyModel:
    """N-gram count tables. Word columns are numbered backwards, so ``word0`` is the last word.

    ``unigrams`` has ``occurrences``, ``probability`` and ``gain``. ``counts`` has a table for each
    higher order, with ``slice``, ``occurrences``, ``count`` and ``discount``. ``total`` and
    ``freed`` are the per-context sums of the last two, and ``first`` flags one row per context.

    ``per_token`` is the log10 probability of the unknown word, and ``per_document`` is the summed
    log10 gamma of the start-of-document contexts.
    """

    order: int
    slices: int
    shards: int
    unigrams: DataFrame
    counts: Mapping[int, DataFrame]
    per_token: float
    per_document: float


def fit_kneser_ney(
    docs: DataFrame, order: int = 3, folder: str | None = None
) -> KneserNeyModel:
    """Train on the full text of every document and write the model tables to ``folder``.

    Words and n-grams are identified by 64-bit hashes. No pruning is applied.

    Null text is treated as empty and yields only the end token. Rows with a null id are dropped,
    and rows sharing an id form one document. With an empty corpus, every token has probability 1.
    """
    folder = folder or new_folder_path(docs.sparkSession, "corpus")
    gamma = F.sum("discount") / F.sum("count")
    with Scratch(docs.sparkSession) as stash:
        texts = stash(select_texts(docs))
        text_bytes = count_text_bytes(texts)
        slices = min(_MAX_SLICES, 1 << (text_bytes // _SLICE_BYTES).bit_length())
        shards = text_bytes // (slices * _TRAINING_SHARD_BYTES) + 1
        counts = _counts(texts, order, slices, shards * _GROUPS_PER_SHARD, folder)
        words = stash(_count_unigrams(texts, counts.get(2)))
        words = words.withColumn(
            "discount", _discount_for_count(_estimate_discounts(words))
        )
        vocab_size, total, unigram_gamma = words.agg(
            F.count("*"), F.sum("count"), gamma
        ).first()
        unknown_prob = (unigram_gamma or 1.0) / (vocab_size + 1)
        probability = (expr("count - discount") / (total or 1) + unknown_prob).alias(
            "probability"
        )
        gain = log10(probability / unknown_prob).alias("gain")
        unigrams = materialize(
            words.select("word0", "occurrences", probability, gain), f"{folder}/1"
        )
    start_grams = (
        grams.where(col("word1") == int(_START_CONTEXT)) for grams in counts.values()
    )
    per_document = sum(
        math.log10(grams.agg(gamma).first()[0] or 1) for grams in start_grams
    )
    per_token = math.log10(unknown_prob)
    return KneserNeyModel(
        order, slices, shards, unigrams, counts, per_token, per_document
    )


def compute_perplexities(
    docs: DataFrame,
    model: KneserNeyModel,
    tokenize: Callable[[pa.Array], TokenStream] = TokenStream.of,
    max_frequent: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log10_probability`` and ``perplexity`` for each full text.

    Document n-grams are joined to the model weights by key. The ``max_frequent`` most frequent
    n-grams in each slice are broadcast instead to avoid join skew, and a fixed-size Bloom filter
    drops most unseen n-grams before the join. Neither optimization affects the result. Null texts
    and null or duplicate ids are handled as in :func:`fit_kneser_ney`.
    """
    texts = select_texts(docs)
    shards = max(model.shards, shard_count(texts, model.slices * _SCORING_SHARD_BYTES))
    score = col("weight") + col("n_tokens") * model.per_token + model.per_document
    with Scratch(docs.sparkSession) as stash:
        slice_scores = [
            _score_slice(
                texts, model, number, shards, tokenize, max_frequent, stash.path()
            )
            for number in range(model.slices)
        ]
        return materialize(
            reduce(DataFrame.union, slice_scores)
            .groupBy("doc_id", "n_tokens")
            .agg(F.sum("weight").alias("weight"))
            .select("doc_id", "n_tokens", score.alias("log10_probability"))
            .withColumn("perplexity", expr("pow(10, -log10_probability / n_tokens)"))
        )


def modified_discounts(count_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts of counts.

    Falls back to fixed discounts when the counts are too sparse or irregular for a valid estimate.
    """
    freqs = [count_counts.get(count, 0) for count in range(5)]
    if not all(freqs[1:]):
        return _FALLBACK_DISCOUNTS
    scale = freqs[1] / (freqs[1] + 2 * freqs[2])
    discounts = tuple(n - (n + 1) * scale * freqs[n + 1] / freqs[n] for n in (1, 2, 3))
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _words(order: int) -> list[str]:
    return [f"word{lag}" for lag in range(order)]


def _ngram_key(words: list[str]) -> Column:
    """Build an n-gram key by XORing its word hashes, each rotated by its distance from the end."""
    key = col(words[0])
    for lag, word in enumerate(words[1:], start=1):
        key = key.bitwiseXOR(expr(f"{word} << {lag} | {word} >>> {64 - lag}"))
    return key


def _keys(columns: Columns, words: list[str]) -> np.ndarray:
    """Compute the same keys as :func:`_ngram_key` in NumPy, for use within a task."""
    keys, *context = (columns[word].view(np.uint64) for word in words)
    for lag, word in enumerate(context, start=1):
        keys = keys ^ (word << lag | word >> 64 - lag)
    return keys


def _ngrams_in_slice(
    stream: TokenStream, order: int, number: int, slices: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the document index and words (last word first) of each n-gram in slice ``number``."""
    offsets = lengths_to_offsets(stream.counts)
    partition_keys = stream.tokens
    if order > 1:
        partition_keys = np.roll(partition_keys, 1)
        partition_keys[offsets[:-1]] = _START_CONTEXT
    positions = np.flatnonzero(partition_keys & slices - 1 == number)
    doc_idx = parent_indices(np.diff(np.searchsorted(positions, offsets)))
    pos_in_doc = positions - offsets[doc_idx]
    return doc_idx, [
        np.where(
            pos_in_doc < lag,
            _START_CONTEXT,
            stream.tokens.take(positions - lag, mode="clip"),
        )
        for lag in range(order)
    ]


def _ngram_schema(order: int) -> str:
    return array_schema(dict.fromkeys([*_words(order), *_COUNT_COLUMNS], "long"))


def _aggregate_and_shard(
    grams: Columns, order: int, shard_cols: list[str], shards: int
) -> pa.RecordBatch:
    """Sum the counts per n-gram and shard the result by ``shard_cols``."""
    grams = sum_by_key(grams, _keys(grams, _words(order)), *_COUNT_COLUMNS)
    return pack_shards(grams, _keys(grams, shard_cols), shards)


def _count_slice_ngrams(
    texts: DataFrame, order: int, number: int, slices: int, shards: int
) -> DataFrame:
    """Return partial n-gram counts for one slice, pre-aggregated per text chunk."""
    word_cols = _words(order)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text", max_bytes=_PORTION_BYTES):
            doc_idx, words = _ngrams_in_slice(
                TokenStream.of(chunk["text"]), order, number, slices
            )
            grams = {
                name: column.view(np.int64) for name, column in zip(word_cols, words)
            }
            ones = dict.fromkeys(_COUNT_COLUMNS, np.ones(len(doc_idx), np.int64))
            yield _aggregate_and_shard(grams | ones, order, word_cols, shards)

    return texts.mapInArrow(count_ngrams, _ngram_schema(order))


def _count_suffix_ngrams(higher_order: DataFrame, order: int, shards: int) -> DataFrame:
    """Drop the first word of each ``higher_order`` n-gram and count the suffixes per batch."""
    word_cols = _words(order)

    def count_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = {name: batch[name].to_numpy() for name in batch.column_names}
            yield _aggregate_and_shard(grams, order, word_cols, shards)

    suffixes = higher_order.select(
        *word_cols, lit(1).cast("long").alias("count"), "occurrences"
    )
    return suffixes.mapInArrow(count_suffixes, _ngram_schema(order))


def _with_context_sums(partial_counts: DataFrame, order: int, shards: int) -> DataFrame:
    """Return one row per n-gram with its context sums, sorted by context for better compression.

    Partial counts are merged first, so each context sends at most one row per word to its shard.
    """
    context_cols = _words(order)[1:]

    def add_sums(grams: Columns) -> pa.RecordBatch:
        sort_idx = np.lexsort([grams[word] for word in reversed(context_cols)])
        grams = {name: values[sort_idx] for name, values in grams.items()}
        count = grams["count"]
        is_first = run_starts(_keys(grams, context_cols))
        starts = np.flatnonzero(is_first)
        context_idx = np.cumsum(is_first) - 1
        terms = zip(
            ("total", *_COUNT_OF_COUNTS_COLUMNS),
            (count, count == 1, count == 2, count > 2),
        )
        sums = {
            name: np.add.reduceat(term, starts, dtype=np.int64)[context_idx]
            for name, term in terms
        }
        return pa.record_batch(grams | sums | {"first": is_first})

    counts = per_shard(
        partial_counts,
        lambda grams: _aggregate_and_shard(grams, order, context_cols, shards),
        _ngram_schema(order),
    )
    long_fields = (
        f"{name} long"
        for name in (
            *_words(order),
            *_COUNT_COLUMNS,
            "total",
            *_COUNT_OF_COUNTS_COLUMNS,
        )
    )
    return per_shard(counts, add_sums, ", ".join([*long_fields, "first boolean"]))


def _counts(
    texts: DataFrame, order: int, slices: int, shards: int, folder: str
) -> dict[int, DataFrame]:
    """Build the count table for each order from 2 to ``order``."""
    tables = {n: [] for n in range(2, order + 1)}
    with configured(
        texts.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        for number in range(slices):
            grams = _count_slice_ngrams(texts, order, number, slices, shards)
            for n in reversed(tables):
                counts = materialize(
                    _with_context_sums(grams, n, shards), f"{folder}/{n}/{number}"
                )
                tables[n].append(counts.withColumn("slice", lit(number)))
                grams = _count_suffix_ngrams(counts, n - 1, shards)
    return {n: _with_discounts(reduce(DataFrame.union, tables[n])) for n in tables}


def _count_unigrams(texts: DataFrame, bigrams: DataFrame | None) -> DataFrame:
    """Count unigrams, using continuation counts if ``bigrams`` is given and raw counts otherwise."""
    if bigrams is None:
        words = _count_slice_ngrams(texts, 1, 0, 1, 1).select(
            inline(arrays_zip("word0", *_COUNT_COLUMNS))
        )
    else:
        words = bigrams.withColumn("count", lit(1))
    return words.groupBy("word0").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _estimate_discounts(counts: DataFrame) -> tuple[float, ...]:
    count = col("count")
    count_counts = counts.where(count <= 4).groupBy(count.alias("seen")).count()
    return modified_discounts(dict(count_counts.collect()))


def _discount_for_count(discounts: tuple[float, ...]) -> Column:
    count, (d1, d2, d3_plus) = col("count"), discounts
    return when(count == 1, d1).when(count == 2, d2).otherwise(d3_plus)


def _with_discounts(counts: DataFrame) -> DataFrame:
    discounts = _estimate_discounts(counts)
    discount_mass = sum(
        col(name) * discount
        for name, discount in zip(_COUNT_OF_COUNTS_COLUMNS, discounts)
    )
    return counts.withColumns(
        {"discount": _discount_for_count(discounts), "freed": discount_mass}
    ).drop(*_COUNT_OF_COUNTS_COLUMNS)


def _compute_slice_weights(
    model: KneserNeyModel, number: int, stash: Scratch
) -> DataFrame:
    """Return ``key``, ``occurrences`` and ``weight`` for the n-grams in one slice."""
    highest_order = model.unigrams.withColumnsRenamed(
        {"word0": "key", "gain": "weight"}
    )
    backoff_grams, weight_tables = highest_order, []
    highest_order = highest_order.where(
        col("key").bitwiseAND(model.slices - 1) == number
    )
    for order in model.counts:
        weights = stash(
            _compute_order_weights(model, order, number, backoff_grams, highest_order)
        )
        weight_tables.append(weights.where("probability IS NULL"))
        backoff_grams = highest_order = weights.where("probability IS NOT NULL")
    return reduce(DataFrame.union, weight_tables, highest_order).drop("probability")


def _compute_order_weights(
    model: KneserNeyModel,
    order: int,
    number: int,
    backoff_grams: DataFrame,
    context_grams: DataFrame,
) -> DataFrame:
    """Compute ``probability`` and gain (as ``weight``) for a slice's n-grams of ``order``.

    ``backoff_grams`` supplies the lower-order probabilities. The slice's n-grams of the previous
    order, ``context_grams``, are also returned, with a null probability and with their log gamma
    as contexts added to their weight.
    """
    counts = model.counts[order]
    words = _words(order)
    gamma = expr("freed / total")
    grams = counts.where(col("slice") == number).select(
        _ngram_key(words[:-1]).alias("ending"),
        _ngram_key(words).alias("key"),
        "occurrences",
        expr("(count - discount) / total").alias("share"),
        gamma.alias("gamma"),
    )
    in_slice = col(words[1:3][-1]).bitwiseAND(model.slices - 1) == number
    contexts = counts.where(col("first") & in_slice).select(
        _ngram_key(words[1:]).alias("context"), log10(gamma).alias("log_gamma")
    )
    backoff_grams = backoff_grams.selectExpr("key AS lower", "probability AS below")
    context_grams = context_grams.selectExpr(
        "key AS shorter", "occurrences AS seen", "weight AS gain"
    )

    def compute_weights(shard: Columns) -> pa.RecordBatch:
        backoff_prob = (
            shard["gamma"]
            * shard["below"][find_indices(shard["ending"], shard["lower"])]
        )
        probability = shard["share"] + backoff_prob
        log_gamma = np.append(shard["log_gamma"], 0)[
            find_indices(shard["shorter"], shard["context"])
        ]
        nulls = pa.nulls(len(log_gamma), pa.float64())
        return pa.record_batch(
            {
                "key": np.append(shard["key"], shard["shorter"]),
                "occurrences": np.append(shard["occurrences"], shard["seen"]),
                "probability": pa.concat_arrays([pa.array(probability), nulls]),
                "weight": np.append(
                    np.log10(probability / backoff_prob), shard["gain"] + log_gamma
                ),
            }
        )

    tables = grams, contexts, backoff_grams, context_grams
    join_inputs = _union_by_name(
        *(
            shard_table(table, table.columns[0], model.shards, _GROUPS_PER_SHARD)
            for table in tables
        )
    )
    return per_shard(
        join_inputs,
        compute_weights,
        "key long, occurrences long, probability double, weight double",
    )


def _union_by_name(*tables: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def _score_slice(
    texts: DataFrame,
    model: KneserNeyModel,
    number: int,
    shards: int,
    tokenize: Callable[[pa.Array], TokenStream],
    max_frequent: int,
    path: str,
) -> DataFrame:
    """Materialize each document's ``doc_id``, ``n_tokens`` and total ``weight`` for one slice."""
    order, slices = model.order, model.slices
    with Scratch(texts.sparkSession) as stash:
        grams = _compute_slice_weights(model, number, stash)
        by_frequency = grams.where("occurrences > 1").orderBy(
            desc("occurrences"), "key"
        )
        frequent = by_frequency.limit(max_frequent).select("key", "weight").toArrow()
        bloom_filter = _build_bloom_filter(grams, model.shards)
        broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
            (bloom_filter, frequent["key"].to_numpy(), frequent["weight"].to_numpy())
        )

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filter_words, frequent_keys, frequent_weights = broadcast_lookup.value
            lookup_args = filter_words, pd.Index(frequent_keys), frequent_weights
            for chunk in chunk_batches(batches, "text", max_bytes=_PORTION_BYTES):
                stream = tokenize(chunk["text"])
                doc_idx, keys = _keys_in_slice(stream, order, number, slices)
                chunk_requests = _build_lookup_requests(
                    chunk["doc_id"].to_numpy(),
                    stream.counts,
                    doc_idx,
                    keys,
                    *lookup_args,
                )
                yield pack_shards(chunk_requests, chunk_requests["key"], shards)

        requests = texts.mapInArrow(
            build_requests, array_schema({"key": "long"} | _SCORE_COLUMNS)
        )
        weights = shard_table(
            grams.selectExpr("key AS known", "weight AS adds"), "known", shards
        )
        partial_scores = (
            _union_by_name(requests, weights)
            .repartition(shards, "shard")
            .sortWithinPartitions(col("known").isNull())
            .mapInArrow(
                lambda batches: _look_up_weights(batches, shards),
                array_schema(_SCORE_COLUMNS),
            )
        )
        schema = ", ".join(map(" ".join, _SCORE_COLUMNS.items()))
        scores = per_shard(
            partial_scores,
            lambda shard: pa.record_batch(_sum_by_document(shard)),
            schema,
        )
        scores = materialize(scores, path)
    broadcast_lookup.unpersist()
    return scores


def _look_up_weights(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Hash join requests to weights. Weights must come first and are buffered; requests stream."""
    keys, weights, index = [], [], None
    for batch in map(flattened, batches):
        if index is None:
            keys.append(batch["known"])
            weights.append(batch["adds"])
            if not len(batch["key"]):
                continue
            index = pd.Index(np.concatenate(keys))
            key_weights = np.concatenate(weights)
            if not index.is_unique:
                codes, index = index.factorize()
                key_weights = np.bincount(codes, key_weights)
            key_weights = np.append(key_weights, 0)
        is_doc_summary = batch["n_tokens"] > 0
        batch["weight"] = np.where(
            is_doc_summary,
            batch["weight"],
            key_weights[index.get_indexer(batch["key"])],
        )
        scores = _sum_by_document(batch)
        yield pack_shards(scores, scores["doc_id"], shards)


def _sum_by_document(scores: Columns) -> Columns:
    return sum_by_key(
        {name: scores[name] for name in _SCORE_COLUMNS},
        scores["doc_id"],
        "n_tokens",
        "weight",
    )


def _build_bloom_filter(grams: DataFrame, shards: int) -> np.ndarray:
    def merge_masks(masks: Columns) -> pa.RecordBatch:
        codes, unique_idx = factorize(masks["word"])
        merged = np.zeros(len(unique_idx), np.int64)
        np.bitwise_or.at(merged, codes, masks["bits"])
        return pa.record_batch({"word": masks["word"][unique_idx], "bits": merged})

    mask_expr = " | ".join(
        f"shiftleft(1L, int(key >>> {shift} & 63))" for shift in _BLOOM_FILTER_SHIFTS
    )
    masks = grams.selectExpr(
        f"key >>> {64 - _BLOOM_FILTER_BITS} AS word", f"{mask_expr} AS bits"
    )
    groups = shard_table(masks, "word", shards, _GROUPS_PER_SHARD)
    merged_masks = per_shard(groups, merge_masks, "word long, bits long")
    with Scratch(grams.sparkSession) as stash:
        merged_masks = stash(merged_masks).toArrow()
    words = np.zeros(1 << _BLOOM_FILTER_BITS, np.int64)
    words[merged_masks["word"].to_numpy()] = merged_masks["bits"].to_numpy()
    return words.view(np.uint64)


def _might_contain(keys: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    words = bloom_filter[(keys >> 64 - _BLOOM_FILTER_BITS).view(np.int64)]
    bits = (words >> (keys >> shift & 63) for shift in _BLOOM_FILTER_SHIFTS)
    return reduce(np.bitwise_and, bits) & 1 == 1


def _keys_in_slice(
    stream: TokenStream, order: int, number: int, slices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and :func:`_ngram_key` of a slice's n-grams, across all orders."""
    unigram_doc_idx, keys = _ngrams_in_slice(stream, 1, number, slices)
    ngram_doc_idx, words = _ngrams_in_slice(stream, order, number, slices)
    grams = dict(zip(_words(order), words))
    keys += (_keys(grams, _words(n)) for n in range(2, order + 1))
    return np.concatenate(
        [unigram_doc_idx] + [ngram_doc_idx] * (order - 1)
    ), np.concatenate(keys)


def _build_lookup_requests(
    doc_ids: np.ndarray,
    n_tokens: np.ndarray,
    doc_idx: np.ndarray,
    keys: np.ndarray,
    bloom_filter: np.ndarray,
    frequent: pd.Index,
    frequent_weights: np.ndarray,
) -> Columns:
    """Build one summary row per document, plus one row per n-gram that needs a weight lookup.

    A summary row holds the token count and the total weight of the document's frequent n-grams.
    It passes through the join with the document id as its key, to avoid creating a hot key.
    """
    candidates = np.flatnonzero(_might_contain(keys, bloom_filter))
    keys = keys[candidates].view(np.int64)
    doc_idx = doc_idx[candidates]
    frequent_idx = frequent.get_indexer(keys)
    hits = np.flatnonzero(frequent_idx >= 0)
    misses = np.flatnonzero(frequent_idx < 0)
    weights = np.bincount(
        doc_idx[hits], frequent_weights[frequent_idx[hits]], len(doc_ids)
    )
    return {
        "key": np.append(doc_ids, keys[misses]),
        "doc_id": np.append(doc_ids, doc_ids[doc_idx[misses]]),
        "n_tokens": np.append(n_tokens, np.zeros(len(misses), np.int64)),
        "weight": np.append(weights, np.zeros(len(misses))),
    }
