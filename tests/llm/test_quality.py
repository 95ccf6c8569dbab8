"""Tests for the Kneser-Ney model (against a reference implementation) and the quality classifier."""

import math
import random
from collections import Counter, defaultdict

import pytest

from edgetally.llm import kneser_ney
from edgetally.llm.corpus import deterministic_random
from edgetally.llm.kneser_ney import (
    fit_kneser_ney,
    modified_discounts,
    compute_perplexities,
)
from edgetally.llm.quality import classify_quality
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    add_noise,
    vocabulary,
)
from tests.support import make_df, collect_rows, settings


def trigrams(text):
    tokens = ["<s>", "<s>", *(text or "").encode().lower().split(), "</s>"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceKneserNey:
    def __init__(self, texts):
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in trigrams(text))
        for context_length in (2, 1, 0):
            self.discounts[context_length] = (
                0,
                *modified_discounts(Counter(counts.values())),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, context, word):
        uniform_prob = 1 / (len(self.followers[()]) + 1)
        lower_order_prob = (
            self.probability(context[1:], word) if context else uniform_prob
        )
        if not (word_counts := self.followers.get(context)):
            return lower_order_prob
        discounts = self.discounts[len(context)]
        count = word_counts.get(word, 0)
        discount_mass = sum(discounts[min(n, 3)] for n in word_counts.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(word_counts.values())

    def score(self, text):
        ngram_counts = Counter(trigrams(text)).items()
        return sum(
            n * math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram, n in ngram_counts
        )


def test_modified_discounts():
    assert modified_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert modified_discounts({1: 5}) == modified_discounts({1: 9, 2: 1, 3: 50, 4: 1})


def test_scores_match_reference_for_any_broadcast_size(spark):
    rng, words = random.Random(1), vocabulary("abcDE")
    train_texts = [
        generate_text(rng, words, rng.randrange(80)) for _ in range(60)
    ] + EDGE_CASE_TEXTS[:-1]
    test_texts = (
        train_texts[:5]
        + [generate_text(rng, words + ["new"] * 50, 50) for _ in range(5)]
        + EDGE_CASE_TEXTS
    )
    reference = ReferenceKneserNey(train_texts)
    model = fit_kneser_ney(add_noise(make_documents(spark, train_texts)))
    outcomes = [*reference.followers[()], "unknown"]
    context = trigrams(test_texts[0])[2][:2]
    assert sum(
        reference.probability(context, word) for word in outcomes
    ) == pytest.approx(1)

    for max_frequent in (0, 100, 10**6):
        docs = add_noise(make_documents(spark, test_texts))
        result = collect_rows(
            compute_perplexities(docs, model, max_frequent=max_frequent)
        )
        assert [row[1] for row in result] == [
            len(trigrams(text)) for text in test_texts
        ]
        assert [row[2] for row in result] == pytest.approx(
            list(map(reference.score, test_texts))
        )
        assert [row[3] for row in result] == pytest.approx(
            [10 ** (-r[2] / r[1]) for r in result]
        )


def test_large_training_set_is_fully_fitted_in_slices(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_SLICE_BYTES", 5 << 20)
    rng = random.Random(4)
    words = [word * 250 for word in vocabulary("abcdefgh")]
    texts = [" ".join(rng.sample(sorted(set(words))[: 40 + n], 40)) for n in range(600)]
    assert sum(map(len, texts)) > 24 << 20
    docs = make_documents(spark, texts)
    train_ids = collect_rows(
        docs.filter(deterministic_random("quality") < 0.5), "doc_id"
    )
    reference = ReferenceKneserNey([texts[n] for (n,) in train_ids])

    result = collect_rows(classify_quality(docs, docs), "doc_id", "perplexity")
    expected = [10 ** (-reference.score(text) / 41) for text in texts]
    assert [perplexity for _, perplexity in result] == pytest.approx(expected)


def test_scores_match_reference_with_many_shards_and_small_batches(spark, monkeypatch):
    sizes = {
        "_SLICE_BYTES": 8000,
        "_TRAINING_SHARD_BYTES": 900,
        "_SCORING_SHARD_BYTES": 50_000,
    }
    for name, value in (sizes | {"_PORTION_BYTES": 2000}).items():
        monkeypatch.setattr(kneser_ney, name, value)
    rng, words = random.Random(5), vocabulary("abcDE")
    train_texts = [generate_text(rng, words, rng.randrange(80)) for _ in range(60)] + [
        "long words"
    ]
    test_texts = (
        train_texts[:20]
        + [generate_text(rng, words, 50) for _ in range(20)]
        + EDGE_CASE_TEXTS
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        model = fit_kneser_ney(make_documents(spark, train_texts))
        result = collect_rows(
            compute_perplexities(
                make_documents(spark, test_texts), model, max_frequent=10
            )
        )
    assert model.slices > 1 and model.shards > 4
    reference = ReferenceKneserNey(train_texts)
    assert [row[2] for row in result] == pytest.approx(
        list(map(reference.score, test_texts))
    )


def test_ngram_counting_shuffles_one_row_per_shard(spark):
    text = generate_text(random.Random(6), vocabulary("abcdefgh"), 20_000)
    ngrams_df = kneser_ney._count_slice_ngrams(
        make_documents(spark, [text]), order=3, number=0, slices=1, shards=4
    )
    shards = ngrams_df.collect()
    assert len(shards) == 4
    counts = Counter(count for shard in shards for count in shard["count"])
    assert counts == Counter(Counter(trigrams(text)).values())


def test_ngram_data_is_distributed_across_shards(spark, monkeypatch):
    max_shard_fractions = []
    original_per_shard = kneser_ney.per_shard

    def per_shard_spy(groups, func, schema):
        if "doc_id" not in groups.columns:
            sizes = Counter()
            for shard, *arrays in groups.collect():
                sizes[shard] += sum(len(values or ()) for values in arrays)
            max_shard_fractions.append(max(sizes.values()) / sum(sizes.values()))
        return original_per_shard(groups, func, schema)

    monkeypatch.setattr(kneser_ney, "per_shard", per_shard_spy)
    text = generate_text(random.Random(7), vocabulary("abcdefgh", 3000), 5000)
    docs = make_documents(spark, [text])
    [(score,)] = collect_rows(
        compute_perplexities(docs, fit_kneser_ney(docs)), "log10_probability"
    )
    assert score == pytest.approx(ReferenceKneserNey([text]).score(text))
    assert max(max_shard_fractions) < 0.3


def test_rejects_low_quality_documents_with_per_language_thresholds(spark):
    rng = random.Random(2)
    words = {"easy": vocabulary("abc", 30), "hard": vocabulary("uvwxyz", 600)}
    good_rows = [
        (generate_text(rng, words[lang], 120), lang)
        for lang in words
        for _ in range(100)
    ]
    good_rows += [
        (generate_text(rng, words["hard"], 120), None),
        (generate_text(rng, words["easy"], 50_000), "rare"),
    ]
    sample_text = good_rows[0][0]
    common_word = words["hard"][0]
    # Synthetic low-quality documents.
    bad_rows = [
        (sample_text.replace(" ", "!! "), "easy"),
        (f"{common_word} " * 99, "hard"),
    ]
    bad_rows += [(None, None), (" ", "easy")]
    bad_rows.append((generate_text(rng, words["hard"], 120), "easy"))
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(n, *row) for n, row in enumerate(good_rows + bad_rows)],
    )
    trusted_docs = add_noise(docs.filter("doc_id < 200"))

    result = classify_quality(add_noise(docs), trusted_docs, min_documents=20)
    assert [keep for _, keep in collect_rows(result, "doc_id", "keep")] == [
        True
    ] * 202 + [False] * 5
    thresholds = dict(collect_rows(result, "lang", "threshold"))
    assert 3 * thresholds["easy"] < thresholds["hard"]
    assert 3 * thresholds["rare"] < thresholds[None]


def test_rare_languages_do_not_use_dominant_language_threshold(spark):
    rng = random.Random(3)
    words = {"main": vocabulary("abcde", 100), "easy": vocabulary("klm", 12)}
    words |= {"hard": vocabulary("uvwxyz", 600), None: vocabulary("qrst", 600)}
    counts = {"main": 400, "easy": 30, "hard": 5, None: 5}
    good_rows = [
        (generate_text(rng, words[lang], 120), lang)
        for lang in words
        for _ in range(counts[lang])
    ]
    mislabeled_row = (
        " ".join([generate_text(rng, words["main"], 90), *words["main"][-30:]]),
        "easy",
    )
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(n, *row) for n, row in enumerate([*good_rows, mislabeled_row])],
    )

    result = classify_quality(
        docs, docs.filter(docs.doc_id < counts["main"] + counts["easy"])
    )
    assert [keep for _, keep in collect_rows(result, "doc_id", "keep")] == [True] * len(
        good_rows
    ) + [False]
    thresholds = dict(collect_rows(result, "lang", "threshold"))
    assert (
        thresholds["easy"]
        < thresholds["main"]
        < min(thresholds["hard"], thresholds[None])
    )


@pytest.mark.parametrize(("texts", "kept"), [([], []), (["a b", None], [True, False])])
def test_empty_trusted_set_rejects_only_blank_documents(spark, texts, kept):
    result = classify_quality(make_documents(spark, texts), make_documents(spark, []))
    assert collect_rows(result, "doc_id", "threshold", "keep") == [
        (n, None, k) for n, k in enumerate(kept)
    ]
