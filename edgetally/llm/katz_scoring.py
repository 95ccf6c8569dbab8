"""Score documents under a :class:`~edgetally.llm.katz.KatzModel`.

Each token is first looked up at the highest order. If its n-gram is found, its log probability is
added to the document's score. Otherwise its context's log backoff weight is added and the lookup
backs off to the next lower order.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from edgetally.llm.arrays import factorize, find_indices
from edgetally.llm.corpus import chunk_batches, select_texts
from edgetally.llm.katz import OrderSummary, KatzModel, NgramLevel, TableShard
from edgetally.llm.ngrams import TokenStream, ngram_keys
from edgetally.llm.scratch import Scratch, materialize
from edgetally.llm.shards import BLOCK_SCHEMA, BlockCodec, shard_of, shard_of_document

# Each step emits two kinds of block: unresolved tokens, routed to the shards of the next table, and
# per-document partial sums, routed to the shards where they are aggregated.
_STEP_SCHEMA = f"{BLOCK_SCHEMA}, are_sums boolean"

# Maps one shard's unresolved token blocks and table row to the next step's rows.
_Evaluator = Callable[[pa.ChunkedArray, pa.Table], list[pa.RecordBatch]]


def score_documents(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``score``, the log10 probability of the full text.

    The end-of-text marker counts as a token, so a null or empty text has one token. Rows with a
    null id are dropped and rows with the same id are treated as one document.
    """
    summaries = [level.head for level in model.levels]
    codec = model.codec

    def tokenize_and_route(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text"):
            stream = TokenStream.of(chunk["text"])
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), stream.counts)
            tokens = _Tokens(doc_ids, stream.tokens, stream.contexts(len(summaries)))
            factors = np.ones(len(doc_ids))
            is_unresolved = np.ones(len(doc_ids), bool)
            yield from _resolve_or_route_tokens(
                tokens, factors, is_unresolved, summaries[-1].value, codec.value
            )

    with Scratch(docs.sparkSession) as stash:
        pending, steps = (
            select_texts(docs).mapInArrow(tokenize_and_route, _STEP_SCHEMA),
            [],
        )
        for order in range(len(summaries), 0, -1):
            level, evaluate = model.levels[order - 1], _make_backoff_step(
                summaries[:order], codec
            )
            steps.append(stash(_join_level_shards(pending, level, evaluate)))
            pending = steps[-1].filter("NOT are_sums")
        return materialize(_aggregate_scores(steps, "n_tokens", "score"))


def score_unigram_baseline(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return ``doc_id``, ``n_known`` (in-vocabulary tokens) and the add-one unigram ``base_score``.

    The score is the sum of log10((count + 1) / (N + V + 1)) for N training tokens and vocabulary
    size V. A useful model should outperform this baseline on held-out text. Null texts and null or
    duplicate ids are handled as in :func:`score_documents`.
    """
    summary_bc = model.levels[0].head
    codec = model.codec
    log_total = math.log10(model.train_tokens + model.vocabulary_size + 1)

    def score_counts(doc_ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return _build_partial_sums(
            doc_ids,
            counts > 0,
            np.log10(counts + 1) - log_total,
            summary_bc.value.shards,
        )

    def tokenize_and_route(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = summary_bc.value
        for chunk in chunk_batches(batches, "text"):
            stream = TokenStream.of(chunk["text"])
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), stream.counts)
            frequent_idx = find_indices(stream.tokens, summary.frequent)
            is_rare = frequent_idx < 0
            tokens = stream.tokens[frequent_idx < 0]
            yield score_counts(
                doc_ids[~is_rare], summary.frequent_counts[frequent_idx[~is_rare]]
            )
            blocks = codec.value.scatter(
                shard_of(tokens, summary.shards), doc_ids[is_rare], tokens
            )
            yield _with_sums_flag(blocks, are_sums=False)

    def score_rare_tokens(
        blocks: pa.ChunkedArray, rows: pa.Table
    ) -> list[pa.RecordBatch]:
        doc_ids, tokens = codec.value.gather(blocks, "iu")
        counts, _ = TableShard(rows, summary_bc.value, codec.value).look_up(tokens)
        return [score_counts(doc_ids, counts)]

    step = _join_level_shards(
        select_texts(docs).mapInArrow(tokenize_and_route, _STEP_SCHEMA),
        model.levels[0],
        score_rare_tokens,
    )
    return materialize(_aggregate_scores([step], "n_known", "base_score"))


@dataclass(frozen=True)
class _Tokens:
    """Token occurrences with their document ids and contexts, starting at order 1."""

    doc_ids: np.ndarray
    tokens: np.ndarray
    contexts: list[np.ndarray]


def _make_backoff_step(summaries: list[Broadcast], codec: Broadcast) -> _Evaluator:
    """Build an evaluator that scores tokens at the highest order in ``summaries``."""

    def evaluate(blocks: pa.ChunkedArray, rows: pa.Table) -> list[pa.RecordBatch]:
        summary = summaries[-1].value
        doc_ids, tokens, *contexts = codec.value.gather(
            blocks, "iu" + "u" * summary.order
        )
        shard = TableShard(rows, summary, codec.value)
        counts, factors = shard.look_up(ngram_keys(summary.order, contexts[-1], tokens))
        is_unseen = counts == 0
        factors[is_unseen] = shard.backoff_weights(contexts[-1][is_unseen])
        if summary.order == 1:
            return [
                _build_partial_sums(
                    doc_ids,
                    np.ones(len(tokens), bool),
                    np.log10(factors),
                    summary.shards,
                )
            ]
        lower_order_tokens = _Tokens(doc_ids, tokens, contexts[:-1])
        return _resolve_or_route_tokens(
            lower_order_tokens, factors, is_unseen, summaries[-2].value, codec.value
        )

    return evaluate


def _resolve_or_route_tokens(
    tokens: _Tokens,
    factors: np.ndarray,
    is_unresolved: np.ndarray,
    summary: OrderSummary,
    codec: BlockCodec,
) -> list[pa.RecordBatch]:
    """Score unresolved tokens from the broadcast frequent n-grams; route misses to their shards."""
    unresolved_idx = np.flatnonzero(is_unresolved)
    keys = ngram_keys(
        summary.order,
        tokens.contexts[-1][unresolved_idx],
        tokens.tokens[unresolved_idx],
    )
    frequent_idx = find_indices(keys, summary.frequent)
    factors[unresolved_idx[frequent_idx >= 0]] *= summary.frequent_probabilities[
        frequent_idx[frequent_idx >= 0]
    ]

    routed_idx = unresolved_idx[frequent_idx < 0]
    columns = [
        column[routed_idx]
        for column in (tokens.doc_ids, tokens.tokens, *tokens.contexts)
    ]
    blocks = codec.scatter(summary.home(columns[-1], keys[frequent_idx < 0]), *columns)
    is_resolved = np.ones(len(factors), bool)
    is_resolved[routed_idx] = False
    sums = _build_partial_sums(
        tokens.doc_ids, is_resolved, np.log10(factors), summary.shards
    )
    return [sums, _with_sums_flag(blocks, are_sums=False)]


def _sum_by_document(
    doc_ids: np.ndarray, counts: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    codes, unique_idx = factorize(doc_ids)
    counts = np.bincount(codes, counts)
    scores = np.bincount(codes, scores)
    return [doc_ids[unique_idx], counts.astype(np.int64), scores.astype(float)]


def _build_partial_sums(
    doc_ids: np.ndarray, is_counted: np.ndarray, scores: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    doc_ids, counts, scores = _sum_by_document(doc_ids, is_counted, scores)
    blocks = BlockCodec().scatter(
        shard_of_document(doc_ids, num_shards), doc_ids, counts, scores
    )
    return _with_sums_flag(blocks, are_sums=True)


def _with_sums_flag(blocks: pa.RecordBatch, are_sums: bool) -> pa.RecordBatch:
    return blocks.append_column("are_sums", np.full(blocks.num_rows, are_sums))


def _join_level_shards(
    step: DataFrame, level: NgramLevel, evaluate: _Evaluator
) -> DataFrame:
    """Join unresolved tokens with a level's table by shard, passing partial sums through."""

    def join_shard(input_blocks: pa.Table, rows: pa.Table) -> pa.Table:
        are_sums = input_blocks["are_sums"].to_numpy()
        output_blocks = pa.Table.from_batches(
            evaluate(input_blocks["block"].filter(~are_sums), rows)
        )
        return pa.concat_tables(
            [input_blocks.filter(are_sums).cast(output_blocks.schema), output_blocks]
        )

    shards = level.table.select("shard", "grams", "contexts").groupBy("shard")
    return step.groupBy("shard").cogroup(shards).applyInArrow(join_shard, _STEP_SCHEMA)


def _aggregate_scores(
    steps: list[DataFrame], count_col: str, score_col: str
) -> DataFrame:
    def merge_partial_sums(rows: pa.Table) -> pa.Table:
        columns = _sum_by_document(*BlockCodec().gather(rows["block"], "iif"))
        return pa.table(columns, ["doc_id", count_col, score_col])

    sums = reduce(DataFrame.union, steps).filter("are_sums").groupBy("shard")
    return sums.applyInArrow(
        merge_partial_sums, f"doc_id long, {count_col} long, {score_col} double"
    )
