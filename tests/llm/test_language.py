"""Test language identification on synthetic languages and on the corpus."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from edgetally.llm.corpus import read_corpus_table
from edgetally.llm.language import fit_languages, identify_languages
from edgetally.llm.plans import language_predictions
from edgetally.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    add_noise,
    vocabulary,
)
from tests.support import make_df, collect_rows

# Two of the languages share an alphabet, so only their vocabularies distinguish them.
WORDS = {
    "aa": vocabulary("abcdefgh", seed=1),
    "bb": vocabulary("abcdefgh", seed=2),
    "zh": vocabulary("的一是不了人我在"),
}


@settings(deadline=None, database=None)
@given(st.text("abcé", max_size=60), st.text("abcdé", max_size=30))
def test_count_phrases_uses_greedy_longest_match(reference, text):
    reference, text = reference.encode(), text.encode()
    expected, remaining = 0, text
    while remaining:
        longest = max(
            size for size in range(len(remaining) + 1) if remaining[:size] in reference
        )
        expected, remaining = expected + 1, remaining[max(longest, 1) :]
    symbols = np.frombuffer(text + b"\0\0", np.uint8)[:, None]
    assert SuffixAutomaton(reference).count_phrases(symbols).tolist() == [expected]


def test_classifies_unseen_and_edge_case_texts(spark):
    rng = random.Random(0)
    doc_counts = {"aa": 40, "bb": 5, "zh": 5}
    train_rows = [
        (generate_text(rng, WORDS[lang], 150), lang)
        for lang in WORDS
        for _ in range(doc_counts[lang])
    ]
    train_rows += [(None, "xx"), ("123", "xx"), ("unlabelled", None)]
    model = fit_languages(
        add_noise(
            make_df(spark, DOCUMENT_SCHEMA, [(n, *x) for n, x in enumerate(train_rows)])
        )
    )
    assert list(model.automata) == list(WORDS)

    cases = [
        (generate_text(rng, WORDS[lang], 30).upper(), lang)
        for lang in WORDS
        for _ in range(10)
    ]
    cases.append(
        (
            generate_text(rng, WORDS["aa"], 2000)
            + " "
            + generate_text(rng, WORDS["bb"], 30_000),
            "bb",
        )
    )
    cases += [(text, "und") for text in (None, "", " 12 ?!", "́")]
    result = collect_rows(
        identify_languages(
            add_noise(make_documents(spark, [text for text, _ in cases])), model
        )
    )
    assert [row[1] for row in result] == [lang for _, lang in cases]
    assert all(
        score == 0 if lang == "und" else 0.9 < score <= 1
        for _, lang, score, _ in result
    )

    [(_, tied_lang, score, _)] = collect_rows(
        identify_languages(make_documents(spark, ["ψ"]), model)
    )
    assert tied_lang in WORDS and score < 0.6


def test_breaks_ties_by_label_order(spark):
    model = fit_languages(
        make_df(spark, DOCUMENT_SCHEMA, [(1, "same", "b"), (2, "same", "a")])
    )
    assert collect_rows(
        identify_languages(make_documents(spark, ["same"]), model), "lang_pred", "score"
    ) == [("a", 0.5)]


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_languages(make_documents(spark, []))
    assert identify_languages(make_documents(spark, []), model).isEmpty()
    predictions = identify_languages(make_documents(spark, EDGE_CASE_TEXTS), model)
    assert collect_rows(predictions, "lang_pred") == [("und",)] * len(EDGE_CASE_TEXTS)


def test_held_out_accuracy(spark, data_dir):
    labelled = read_corpus_table(spark, data_dir, "documents")
    held_out = (
        language_predictions(spark, data_dir)
        .filter("held_out")
        .join(labelled, "doc_id")
    )
    correct = [
        predicted == lang
        for predicted, lang in collect_rows(held_out, "lang_pred", "lang")
    ]
    assert len(correct) > 100 and np.mean(correct) > 0.98
