"""Perplexity-based document quality filtering.

A Kneser-Ney model is trained on half of the trusted documents. The held-out half provides a
baseline perplexity for each language, and documents far above that baseline are rejected.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, lit, log10, struct

from edgetally.llm.corpus import deterministic_random, select_texts
from edgetally.llm.kneser_ney import fit_kneser_ney, compute_perplexities
from edgetally.llm.ngrams import END_TOKEN, TokenStream
from edgetally.llm.scratch import Scratch, materialize
from edgetally.operators.joins import inner_lookup, left_lookup

# Quantiles are estimated from a histogram of log10 perplexity with this many bins per unit.
_NUM_BINS = 1000
_UNKNOWN_WORD = np.uint64(0x0BAD_0000_0000_0001)


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 3,
    quantile: float = 0.99,
    tolerance: float = 1.5,
    min_documents: int = 100,
) -> DataFrame:
    """Return ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``keep`` for each document.

    ``trusted_ids`` lists the ``doc_id`` of high-quality documents. All of them are used, without
    sampling, and split by a hash of the id into a training half and a held-out half. A language's
    threshold is ``tolerance`` times the ``quantile`` of perplexity over its held-out documents.
    With fewer than ``min_documents`` of them, that estimate may be too low or missing, so the
    median over all documents in the language is used if it is higher. This fallback assumes that
    over half of those documents are high quality. A null ``lang`` is treated as a separate language.

    A document is kept if it has at least one word and its perplexity does not exceed the threshold,
    so null and blank texts are rejected. If there is no held-out trusted text at all, thresholds are
    null and all non-blank texts are kept. Rows with a null id are dropped, and rows that share an id
    are treated as one document.
    """
    texts = select_texts(docs, "lang")
    with Scratch(docs.sparkSession) as stash:
        trusted_flags = trusted_ids.select(
            "doc_id", lit(True).alias("trusted")
        ).distinct()
        metadata = texts.select("doc_id", "lang")
        metadata = stash(
            metadata.join(trusted_flags, "doc_id", "left").fillna({"trusted": False})
        )
        is_train = col("trusted") & (deterministic_random("quality") < 0.5)

        train_texts = inner_lookup(
            texts, metadata.filter(is_train).select("doc_id"), "doc_id"
        )
        model = fit_kneser_ney(train_texts, order, folder=stash.path())
        scores = compute_perplexities(texts, model, tokenize=_mask_repeated_words)
        scored = stash(scores.join(metadata.withColumn("trains", is_train), "doc_id"))

        # Wrap the language in a struct to make the join key null-safe.
        scored = scored.withColumn("language", struct("lang"))
        non_empty = scored.filter("n_tokens > 1")
        is_held_out = expr("trusted AND NOT trains")
        held_out_limits = stash(
            _perplexity_quantiles(non_empty.filter(is_held_out), quantile)
        )
        well_sampled = held_out_limits.filter(col("documents") >= min_documents)
        medians = _perplexity_quantiles(non_empty, 0.5).join(
            well_sampled, "language", "left_anti"
        )
        limits = (
            held_out_limits
            if held_out_limits.isEmpty()
            else held_out_limits.unionByName(medians)
        )
        limits = stash(limits.groupBy("language").agg(F.max("limit").alias("limit")))
        threshold = tolerance * col("limit")
        within_threshold = coalesce(col("perplexity") <= threshold, lit(True))
        return materialize(
            left_lookup(scored, limits, "language").select(
                "doc_id",
                "lang",
                "n_tokens",
                "perplexity",
                threshold.alias("threshold"),
                (within_threshold & (col("n_tokens") > 1)).alias("keep"),
            )
        )


def _mask_repeated_words(texts: pa.Array) -> TokenStream:
    """Tokenize texts, replacing any word equal to both preceding words with the unknown token.

    An n-gram model does not detect repetition, so a page that repeats a common word would otherwise
    get a lower perplexity than any real prose.
    """
    stream = TokenStream.of(texts)
    tokens = stream.tokens
    is_repeat = np.zeros(len(tokens), bool)
    is_repeat[2:] = (
        (tokens[2:] == tokens[1:-1])
        & (tokens[2:] == tokens[:-2])
        & (tokens[2:] != END_TOKEN)
    )
    return replace(stream, tokens=np.where(is_repeat, _UNKNOWN_WORD, tokens))


def _perplexity_quantiles(scored: DataFrame, quantile: float) -> DataFrame:
    """Return the perplexity ``quantile`` (``limit``) and row count (``documents``) per ``language``."""
    bins = ceil(log10("perplexity") * _NUM_BINS).alias("bin")
    histogram = scored.groupBy("language", bins).count()
    language_window = Window.partitionBy("language")
    return (
        histogram.withColumn("documents", F.sum("count").over(language_window))
        .withColumn("so_far", F.sum("count").over(language_window.orderBy("bin")))
        .filter(col("so_far") >= quantile * col("documents"))
        .groupBy("language", "documents")
        .agg(F.pow(lit(10), F.min("bin") / _NUM_BINS).alias("limit"))
    )
