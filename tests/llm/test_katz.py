"""Test the sharded Katz backoff model against an in-memory reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from edgetally.llm.corpus import read_corpus_table
from edgetally.llm.katz import fit_katz, good_turing_discounts
from edgetally.llm.katz_scoring import score_documents, score_unigram_baseline
from edgetally.llm.plans import backoff_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    add_noise,
    vocabulary,
)
from tests.support import collect_rows


def ngrams(text, order):
    tokens = ["<s>"] * (order - 1) + [*(text or "").encode().lower().split(), "</s>"]
    return list(zip(*(tokens[shift:] for shift in range(order))))


class ReferenceKatz:
    def __init__(self, texts, order):
        self.order = order
        self.seen = {}
        self.weights = {}
        for length in range(1, order + 1):
            counts = Counter(gram for text in texts for gram in ngrams(text, length))
            discounts, by_context = good_turing_discounts(
                Counter(counts.values())
            ), defaultdict(dict)
            for gram, count in counts.items():
                by_context[gram[:-1]][gram[-1]] = count
            for context, words in by_context.items():
                discounted = {
                    word: count * discounts[min(count, 6)]
                    for word, count in words.items()
                }
                total = sum(words.values()) + (discounted == words)
                lower_mass = sum(self.lower(context, word) for word in words)
                self.seen[context] = {
                    word: count / total for word, count in discounted.items()
                }
                self.weights[context] = (1 - sum(self.seen[context].values())) / (
                    1 - lower_mass
                )

    def lower(self, context, word):
        if context:
            return self.probability(context[1:], word)
        return float(() in self.seen and word not in self.seen[()])

    def probability(self, context, word):
        seen_prob = self.seen.get(context, {}).get(word)
        return seen_prob or self.weights.get(context, 1) * self.lower(context, word)

    def score(self, text):
        grams = Counter(ngrams(text, self.order)).items()
        return sum(
            n * math.log10(self.probability(gram[:-1], gram[-1])) for gram, n in grams
        )


def test_good_turing_discounts():
    zipfian = {1: 6000, 2: 2000, 3: 1000, 4: 600, 5: 400, 6: 250}
    expected = [1, 5 / 9, 2 / 3, 11 / 15, 7 / 9, 2 / 3, 1]
    assert good_turing_discounts(zipfian) == pytest.approx(expected)
    assert good_turing_discounts(zipfian | {6: 900})[4:] == pytest.approx([0.75, 1, 1])
    assert good_turing_discounts({2: 5}).tolist() == [1, 0.5, 1, 1, 1, 1, 1]


@pytest.mark.parametrize(
    ("order", "max_frequent", "shard_text_bytes"),
    [(3, 1 << 20, 60_000), (2, 1, 90_000)],
)
def test_scores_match_reference(spark, order, max_frequent, shard_text_bytes):
    rng = random.Random(3)
    words = vocabulary("abcDEf", 2000)
    train_texts = [
        generate_text(rng, words, rng.randrange(200)) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    test_texts = (
        train_texts[:5]
        + [generate_text(rng, words + ["new"] * 900, 80) for _ in range(9)]
        + EDGE_CASE_TEXTS
    )
    test_texts.append("long words are no long story")
    reference = ReferenceKatz(train_texts, order)
    outcomes = [*reference.seen[()], "unknown"]
    for gram in ngrams(test_texts[6], order)[:5] + ngrams(test_texts[-1], order):
        assert sum(
            reference.probability(gram[:-1], word) for word in outcomes
        ) == pytest.approx(1)

    docs = add_noise(make_documents(spark, train_texts))
    model = fit_katz(
        docs, order, max_frequent=max_frequent, shard_text_bytes=shard_text_bytes
    )
    assert all(level.table.count() > 4 for level in model.levels)
    by_sparse_id = {(i - 9) * 2**59: text for i, text in enumerate(test_texts)}
    result = collect_rows(
        score_documents(add_noise(make_documents(spark, by_sparse_id)), model)
    )
    assert [row[:2] for row in result] == [
        (n, len(ngrams(t, 1))) for n, t in by_sparse_id.items()
    ]
    assert [row[2] for row in result] == pytest.approx(
        list(map(reference.score, test_texts))
    )


def test_handles_empty_inputs(spark):
    empty_docs = make_documents(spark, [])
    docs = make_documents(spark, ["a b", None])
    model = fit_katz(empty_docs)
    assert collect_rows(score_documents(docs, model)) == [(0, 3, 0), (1, 1, 0)]
    assert collect_rows(score_unigram_baseline(docs, model)) == [(0, 0, 0), (1, 0, 0)]
    assert score_documents(empty_docs, model).isEmpty()


def test_model_beats_exact_unigram_baseline_on_held_out_text(spark, data_dir):
    texts = dict(
        collect_rows(read_corpus_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    held_out = {n: zlib.crc32(str(n).encode()) % 7 == 2 for n in texts}
    counts = Counter(
        token for n in texts if not held_out[n] for token in ngrams(texts[n], 1)
    )
    total = counts.total()
    result = collect_rows(backoff_scores(spark, data_dir))
    assert [row[0] for row in result] == list(texts)
    for doc_id, *stats, base_score, _ in result:
        token_counts = [counts[token] for token in ngrams(texts[doc_id], 1)]
        assert stats == [
            held_out[doc_id],
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        ]
        assert base_score == pytest.approx(
            sum(
                math.log10((count + 1) / (total + len(counts) + 1))
                for count in token_counts
            )
        )
    assert (
        sum(score - base for _, is_held_out, *_, base, score in result if is_held_out)
        > 0
    )
