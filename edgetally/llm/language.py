"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is greedily parsed against each language's reference text: every phrase is the longest
substring that also occurs in the reference, found with a suffix automaton. Encoding a phrase's
offset in an m-byte reference takes log2(m) bits, so phrases * log2(m) / length estimates the cross
entropy regardless of reference size. The language with the lowest estimate is predicted.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    concat,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from edgetally.llm.arrays import parent_indices
from edgetally.llm.corpus import deterministic_random, chunk_batches, select_texts
from edgetally.llm.suffix_automaton import PADDING, SuffixAutomaton
from edgetally.operators.joins import inner_lookup
from edgetally.workspace import checkpoint

UNDETERMINED = "und"

# Texts are split into segments of this many bytes for vectorized parsing. A segment boundary has
# the same cost for every language: at most one extra phrase.
_SEGMENT_BYTES = 256
_PASSAGE_CHARS = 256
_SPARE_DOCUMENTS = 30
_MAX_MODEL_BYTES = 512 << 20

_PREDICTIONS_SCHEMA = (
    "doc_id long, lang_pred string, score double, bits_per_byte double"
)


@dataclass(frozen=True)
class LanguageModel:
    """Suffix automata keyed by language label, in ascending label order."""

    automata: dict[str, SuffixAutomaton]


def fit_languages(docs: DataFrame, passages_per_language: int = 600) -> LanguageModel:
    """Build one automaton per ``lang`` from the ``text`` of labelled documents.

    Each language's reference text is a sample of at most ``passages_per_language`` distinct
    256-character passages, drawn evenly from up to that many documents. This bounds the size of
    each task and automaton (about 3 MB), and the model size is checked before it is collected to
    the driver. Documents with no label or no letters are ignored.
    """
    labelled = select_texts(docs, "lang").filter(
        col("lang").isNotNull() & _has_letter()
    )
    ids = checkpoint(
        labelled.select(
            "doc_id", "lang", deterministic_random("reference").alias("draw")
        )
    )
    # Downsample each language to about twice its sample size to keep the window partitions small.
    candidates = inner_lookup(
        ids, checkpoint(ids.groupBy("lang").count()), "lang"
    ).filter(col("draw") * col("count") < 2 * passages_per_language + _SPARE_DOCUMENTS)
    sampled_docs = _top_n_per_language(
        candidates, passages_per_language, "draw", "doc_id"
    )
    doc_passages = regexp_extract_all(
        _normalised_text(), lit(f".{{1,{_PASSAGE_CHARS}}}"), 0
    )
    shuffled = array_sort(
        transform(doc_passages, lambda text: struct(xxhash64(text), text))
    )
    passages = (
        inner_lookup(labelled, checkpoint(sampled_docs.select("doc_id")), "doc_id")
        .select(
            "lang", posexplode(shuffled.cast("array<struct<hash: long, text: string>>"))
        )
        .groupBy("lang", "col.hash", "col.text")
        .agg(F.min("pos").alias("turn"))
    )
    references = _top_n_per_language(
        passages, passages_per_language, "turn", "hash", "text"
    )
    automata = checkpoint(
        references.groupBy("lang").applyInArrow(
            _build_language_automaton, "lang string, automaton binary"
        )
    )
    if (automata.agg(F.sum(length("automaton"))).first()[0] or 0) > _MAX_MODEL_BYTES:
        raise ValueError("too many languages for this passages_per_language")
    return LanguageModel(
        {lang: pickle.loads(data) for lang, data in sorted(automata.collect())}
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each full text.

    Text is lowercased and only letters are considered. ``score`` is the predicted language's
    softmax weight, from 0 to 1, where each extra phrase divides a language's weight by e. Ties
    resolve to the first label. Null texts and texts without letters get ``und``, score 0 and null
    entropy, as do all texts if the model has no languages. Rows with a null id are dropped, and
    rows sharing an id form one document.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "letters"):
            yield _predict_batch(chunk, broadcast_model.value.automata)

    letters = (
        when(_has_letter(), _normalised_text())
        .otherwise("")
        .cast("binary")
        .alias("letters")
    )
    return (
        select_texts(docs)
        .select("doc_id", letters)
        .mapInArrow(predict, _PREDICTIONS_SCHEMA)
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _normalised_text() -> Column:
    """Return the lowercased words of ``text``, separated and surrounded by single spaces."""
    padded = concat(lit(" "), lower("text"), lit(" "))
    return regexp_replace(padded, r"[^\p{L}\p{M}]+", " ")


def _top_n_per_language(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    rank = row_number().over(Window.partitionBy("lang").orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def _build_language_automaton(passages: pa.Table) -> pa.Table:
    reference = "\n".join(passages.sort_by("rank")["text"].to_pylist()).encode()
    automaton = pickle.dumps(SuffixAutomaton(reference))
    return pa.table({"lang": passages["lang"].slice(0, 1), "automaton": [automaton]})


def _predict_batch(
    batch: pa.RecordBatch, automata: dict[str, SuffixAutomaton]
) -> pa.RecordBatch:
    sizes = pc.binary_length(batch["letters"]).to_numpy()
    is_scorable = (sizes > 0) & bool(automata)
    best_idx = np.zeros(len(sizes), int)
    score = np.zeros(len(sizes))
    entropy = np.zeros(len(sizes))
    if is_scorable.any():
        bits_per_phrase = np.log2([automaton.length for automaton in automata.values()])
        bits = _count_phrases(batch["letters"], sizes, automata) * bits_per_phrase
        best_idx = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        score = 1 / np.exp((min_bits[:, None] - bits) / bits_per_phrase.mean()).sum(
            axis=1
        )
        entropy = min_bits / np.maximum(sizes, 1)
    labels = pa.array([*automata, UNDETERMINED])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": labels.take(np.where(is_scorable, best_idx, len(automata))),
            "score": score * is_scorable,
            "bits_per_byte": pa.array(entropy, mask=~is_scorable),
        }
    )


def _count_phrases(
    texts: pa.Array, sizes: np.ndarray, automata: dict[str, SuffixAutomaton]
) -> np.ndarray:
    """Return a matrix of phrase counts with one row per text and one column per language."""
    segment_counts = -(-sizes // _SEGMENT_BYTES)
    padded = b"".join(
        text.ljust(count * _SEGMENT_BYTES, bytes([PADDING]))
        for text, count in zip(texts.to_pylist(), segment_counts.tolist())
    )
    byte_matrix = np.ascontiguousarray(
        np.frombuffer(padded, np.uint8).reshape(-1, _SEGMENT_BYTES).T
    )
    text_idx = parent_indices(segment_counts)
    counts = [
        np.bincount(text_idx, automaton.count_phrases(byte_matrix), len(sizes))
        for automaton in automata.values()
    ]
    return np.stack(counts, axis=1)
