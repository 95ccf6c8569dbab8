"""Find licence notices with a trained paragraph classifier.

A multinomial logistic regression on sparse word n-grams assigns each paragraph a licence family or
the class ``unknown``. Its probabilities are calibrated on held-out examples, and a prediction is
confirmed only if the paragraph also matches a template of the predicted family.
"""

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    left,
    lit,
    max_by,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from edgetally.llm.arrays import (
    hash_pairs,
    find_indices,
    lengths_to_offsets,
    run_starts,
)
from edgetally.llm.corpus import deterministic_random, chunk_batches, select_texts
from edgetally.llm.license_texts import (
    DECLARATIONS,
    LICENSE_FAMILIES,
    HARD_NEGATIVES,
    OTHER_LICENSES,
    LicenseFamily,
)
from edgetally.llm.words import ALPHANUMERIC_RULE, Words

UNKNOWN = "unknown"

# A line break ends a paragraph unless the next line continues in lower case, as in wrapped text.
_PARAGRAPH_END = r"\n(?![ \t*#/]*\p{Ll})"
# Matching paragraphs may be licence notices, so they are excluded from the negative examples.
_LEGAL_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights|rechte|droits|derechos|permi|domain|distribut|\bCC\b"
_MAX_EXAMPLE_CHARS = 2000
_EXAMPLES_PER_CLASS = 300
_MAX_NGRAM_LENGTH = 3
# An excerpt of a long template is scored as if it had at least this many bigrams.
_MIN_EXCERPT_LENGTH = 10

_NOTICE_SCHEMA = (
    "doc_id long, paragraph int, family string, probability double, similarity double,"
    " confirmed boolean"
)


@dataclass(frozen=True)
class LicenseModel:
    """A classifier over the hashed n-grams of the built-in templates. Class 0 is ``unknown``."""

    classes: list[str]
    features: np.ndarray
    template_pairs: np.ndarray
    template_classes: np.ndarray
    weights: np.ndarray | None = None
    intercepts: np.ndarray | None = None

    def present(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, feature index) pairs in ``words``, sorted by text."""
        text_idx, hashes = _hash_ngrams(words, self.features)
        feature_idx = find_indices(hashes, self.features)
        pairs = np.sort((text_idx * len(self.features) + feature_idx)[feature_idx >= 0])
        return np.divmod(pairs[run_starts(pairs)], len(self.features))

    def logits(
        self, text_idx: np.ndarray, feature_idx: np.ndarray, n_texts: int
    ) -> np.ndarray:
        sums = [
            np.bincount(text_idx, weights[feature_idx], n_texts)
            for weights in self.weights
        ]
        return np.stack(sums, axis=1) + self.intercepts


def fit_license_model(
    docs: DataFrame,
    max_negatives: int = 3000,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
) -> LicenseModel:
    """Train on augmented licence templates, with negative examples sampled from the corpus.

    Up to ``max_negatives`` paragraphs, truncated to 2000 characters, are sampled from ``docs``.
    They serve as examples of the unknown class and as surrounding text for notices. An empty corpus
    leaves only the built-in negatives. A quarter of all examples is held out for calibration.
    """
    texts = select_texts(docs)
    sampled_docs = texts.filter(
        deterministic_random("ordinary") * texts.count() < max_negatives
    )
    candidates = _split_paragraphs(sampled_docs).select(
        xxhash64("doc_id", "paragraph").alias("draw"),
        left("text", lit(_MAX_EXAMPLE_CHARS)),
    )
    sample = candidates.toDF("draw", "text").orderBy("draw").limit(max_negatives)
    sample = sample.filter(~col("text").rlike(_LEGAL_KEYWORD_PATTERN))
    negatives = [text for _, text in sorted(sample.collect())]

    other_notices = [
        template.format(name) for template in DECLARATIONS for name in OTHER_LICENSES
    ]
    class_templates = [
        [*HARD_NEGATIVES, *other_notices],
        *map(_build_templates, families.values()),
    ]
    model = _init_model([UNKNOWN, *families], class_templates)
    examples = _generate_examples(class_templates, negatives)
    model = _train_model(docs.sparkSession, model, examples[len(examples) // 4 :])
    return _calibrate_model(model, examples[: len(examples) // 4])


def find_notices(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return one row per ``paragraph`` (0-based) whose top family reaches ``min_probability``.

    ``similarity`` is the highest fraction of a template's bigrams found in the paragraph, across
    that family's templates; an excerpt is normalised by its own length. A notice is ``confirmed``
    if its similarity is at least ``min_similarity``. Null and empty texts produce no rows. Rows
    with a null id are dropped, and rows sharing an id form one document.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text"):
            yield _detect_notices_in_batch(
                chunk, broadcast_model.value, min_probability, min_similarity
            )

    return _split_paragraphs(select_texts(docs)).mapInArrow(classify, _NOTICE_SCHEMA)


def summarize_document_licenses(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """Return each document's confirmed ``families`` and its best notice's ``license`` and scores.

    The best notice has the highest similarity, with ties resolved to the earliest paragraph.
    Without a confirmed notice, the licence is ``unknown`` and the scores are null. ``n_doubtful``
    counts predictions that no template confirmed, which should be reviewed manually.
    """
    confirmed = col("confirmed")
    rank_key = when(confirmed, struct("similarity", -col("paragraph")))
    summary = notices.groupBy("doc_id").agg(
        max_by(struct("family", "probability", "similarity"), rank_key).alias("best"),
        sort_array(collect_set(when(confirmed, col("family")))).alias("families"),
        count_if(~confirmed).alias("n_doubtful"),
    )
    return (
        select_texts(docs)
        .join(summary, "doc_id", "left")
        .select(
            "doc_id",
            coalesce("best.family", lit(UNKNOWN)).alias("license"),
            "best.probability",
            "best.similarity",
            coalesce("families", array()).alias("families"),
            zeroifnull("n_doubtful").alias("n_doubtful"),
        )
    )


def _split_paragraphs(texts: DataFrame) -> DataFrame:
    paragraphs = posexplode(split("text", _PARAGRAPH_END)).alias("paragraph", "text")
    return texts.select("doc_id", paragraphs)


def _build_templates(family: LicenseFamily) -> list[str]:
    declarations = [
        template.format(name) for template in DECLARATIONS for name in family.names
    ]
    tags = [
        f"SPDX-License-Identifier: {identifier}" for identifier in family.identifiers
    ]
    return [*family.passages, *tags, *family.names, *declarations]


def _words(texts: Sequence[str]) -> Words:
    return Words.of(pa.array(texts), ALPHANUMERIC_RULE)


def _hash_ngrams(
    words: Words,
    vocab: np.ndarray | None = None,
    lengths: range = range(1, _MAX_NGRAM_LENGTH + 1),
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's text index and hash, keeping only n-grams of ``vocab`` words if given."""
    hashes = words.hashes()
    text_idx = words.text_numbers()
    in_vocab = (
        np.ones(len(hashes), bool)
        if vocab is None
        else find_indices(hashes, vocab) >= 0
    )
    is_continuation = np.append(in_vocab & ~run_starts(text_idx), False)
    last_idx, results = np.flatnonzero(in_vocab), []
    grams = hashes[last_idx]
    for length in range(1, lengths.stop):
        if length in lengths:
            results.append((text_idx[last_idx], grams))
        can_extend = is_continuation[last_idx + 1]
        last_idx = last_idx[can_extend] + 1
        grams = hash_pairs(grams[can_extend], hashes[last_idx])
    return tuple(map(np.concatenate, zip(*results)))


def _init_model(
    classes: list[str], class_templates: Sequence[Sequence[str]]
) -> LicenseModel:
    words = _words([text for texts in class_templates for text in texts])
    features = np.unique(_hash_ngrams(words)[1])
    template_idx, bigrams = _hash_ngrams(words, lengths=range(2, 3))
    template_pairs = np.zeros((len(features), len(words.counts)), bool)
    template_pairs[find_indices(bigrams, features), template_idx] = True
    template_classes = np.repeat(
        np.arange(len(classes)), [len(texts) for texts in class_templates]
    )
    return LicenseModel(classes, features, template_pairs, template_classes)


def _generate_examples(
    class_templates: Sequence[Sequence[str]], negatives: list[str]
) -> list[tuple[str, int]]:
    """Label every text, and augment templates by cropping, deleting a word or adding corpus text."""
    rng = random.Random(0)
    examples = [(text, 0) for text in ["", *negatives]]
    for label, texts in enumerate(class_templates):
        examples += [(text, label) for text in texts]
        for text in rng.choices(
            texts, [len(text) for text in texts], k=_EXAMPLES_PER_CLASS
        ):
            words = text.split()
            if len(words) > 2 * _MIN_EXCERPT_LENGTH:
                words = words[
                    rng.randrange(len(words) // 3) : -rng.randrange(1, len(words) // 3)
                ]
            if len(words) > _MIN_EXCERPT_LENGTH and rng.random() < 0.3:
                del words[rng.randrange(len(words))]
            if negatives and rng.random() < 0.5:
                words.insert(rng.choice([0, len(words)]), rng.choice(negatives))
            examples.append((" ".join(words), label))
    rng.shuffle(examples)
    return examples


def _train_model(
    spark: SparkSession, model: LicenseModel, examples: list[tuple[str, int]]
) -> LicenseModel:
    texts, labels = zip(*examples)
    text_idx, feature_idx = model.present(_words(texts))
    offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    rows = [
        (SparseVector(len(model.features), indices, np.ones(len(indices))), label)
        for indices, label in zip(np.split(feature_idx, offsets[1:-1]), labels)
    ]
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-5, standardization=False, maxIter=50
    )
    fitted = estimator.fit(
        spark.createDataFrame(rows, ["features", "label"]).coalesce(2)
    )
    weights = fitted.coefficientMatrix.toArray()
    intercepts = fitted.interceptVector.toArray()
    return replace(model, weights=weights, intercepts=intercepts)


def _calibrate_model(
    model: LicenseModel, held_out: list[tuple[str, int]]
) -> LicenseModel:
    """Grid search the temperature and unknown-class bias that maximize held-out log likelihood."""
    texts, labels = zip(*held_out)
    logits = model.logits(*model.present(_words(texts)), len(texts))
    is_unknown = np.arange(len(model.classes)) == 0

    def log_likelihood(params: tuple[float, float]) -> float:
        temperature, bias = params
        log_probs = _log_softmax(logits / temperature + bias * is_unknown)
        return log_probs[np.arange(len(texts)), labels].sum()

    param_grid = product(np.geomspace(0.5, 4, 13), np.linspace(-3, 3, 13))
    temperature, bias = max(param_grid, key=log_likelihood)
    intercepts = model.intercepts / temperature + bias * is_unknown
    return replace(model, weights=model.weights / temperature, intercepts=intercepts)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _detect_notices_in_batch(
    paragraphs: pa.RecordBatch,
    model: LicenseModel,
    min_probability: float,
    min_similarity: float,
) -> pa.RecordBatch:
    words = Words.of(paragraphs["text"], ALPHANUMERIC_RULE)
    text_idx, feature_idx = model.present(words)
    probabilities = np.exp(
        _log_softmax(model.logits(text_idx, feature_idx, paragraphs.num_rows))
    )
    best_class = 1 + probabilities[:, 1:].argmax(axis=1)
    probability = probabilities[np.arange(len(best_class)), best_class]
    candidates = np.flatnonzero((probability >= min_probability) & (words.counts > 0))

    bounds = np.searchsorted(text_idx, [candidates, candidates + 1])
    template_sizes = model.template_pairs.sum(axis=0)
    similarity = np.zeros(len(candidates))
    for i, (paragraph_idx, start, end) in enumerate(zip(candidates, *bounds)):
        overlap = model.template_pairs[feature_idx[start:end]].sum(axis=0)
        sizes = np.clip(
            template_sizes, 1, max(words.counts[paragraph_idx] - 1, _MIN_EXCERPT_LENGTH)
        )
        similarity[i] = (overlap / sizes)[
            model.template_classes == best_class[paragraph_idx]
        ].max()
    return pa.record_batch(
        {
            "doc_id": paragraphs["doc_id"].take(candidates),
            "paragraph": paragraphs["paragraph"].take(candidates),
            "family": pa.array(model.classes).take(best_class[candidates]),
            "probability": probability[candidates],
            "similarity": similarity,
            "confirmed": similarity >= min_similarity,
        }
    )
