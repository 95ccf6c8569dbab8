"""Test the license classifier on synthetic documents with notices unseen in training."""

import random

import pytest

from edgetally.llm.licenses import (
    summarize_document_licenses,
    find_notices,
    fit_license_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    add_noise,
    vocabulary,
)
from tests.support import collect_rows

WORDS = [
    "the",
    "of",
    "and",
    "this",
    "is",
    "under",
    "by",
    "all",
    *vocabulary("abcdefgh"),
]

NOTICES = {
    "Our code is offered under the MIT license, so enjoy.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "You may copy it under the terms of the\n * general rules in the BSD 3-Clause License.": "BSD",
    "Covered by the GNU General Public License, version 2 only.": "GPL",
    "It uses the GNU LESSER GENERAL PUBLIC LICENSE.": "LGPL",
    "Photo by a reader, CC BY-SA 4.0": "CC-BY-SA",
    "Shared here under CC BY-NC-ND 3.0 with thanks.": "CC-BY-NC",
    "Published under a Creative Commons Attribution 4.0 International License.": "CC-BY",
    "Copyright 2031 Example Ltd. All rights reserved.": "proprietary",
}
NON_NOTICES = [
    "The pilot was licensed in the spring.",
    "MIT researchers released a report.",
    "Licensed under the Zebra Community Agreement.",
    "The table is reserved for all of us.",
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    corpus = [generate_text(rng, WORDS, rng.randint(3, 200)) for _ in range(500)]
    return fit_license_model(
        add_noise(make_documents(spark, [*corpus, *EDGE_CASE_TEXTS, *NOTICES]))
    )


def detect_licenses(spark, model, texts):
    docs = add_noise(make_documents(spark, texts))
    return collect_rows(summarize_document_licenses(docs, find_notices(docs, model)))


def test_classifies_notices_by_family_and_other_text_as_unknown(spark, model):
    rng = random.Random(9)
    negatives = [
        *NON_NOTICES,
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, WORDS, size) for size in range(1, 300)),
    ]
    predicted = [
        row[1] for row in detect_licenses(spark, model, [*NOTICES, *negatives])
    ]
    assert predicted == [*NOTICES.values(), *["unknown"] * len(negatives)]


def test_finds_notices_in_long_text_and_breaks_ties_by_position(spark, model):
    filler = generate_text(random.Random(10), WORDS, 30_000)
    text = f"{filler}\nReleased under the MIT License.\n"
    text += f"X {filler} Licensed under CC BY 4.0. {filler}"
    [(_, license, probability, similarity, families, num_uncertain)] = detect_licenses(
        spark, model, [text]
    )
    assert (license, similarity, families, num_uncertain) == (
        "MIT",
        1,
        ["CC-BY", "MIT"],
        0,
    )
    assert probability > 0.9


def test_prediction_without_matching_template_is_uncertain(spark, model):
    [row] = detect_licenses(spark, model, ["Mozilla, Public and MPL license"])
    assert row == (0, "unknown", None, None, [], 1)


def test_empty_corpus_still_trains_on_built_in_templates(spark):
    model = fit_license_model(make_documents(spark, []))
    assert detect_licenses(spark, model, []) == []
    assert (
        detect_licenses(spark, model, ["Released under the ISC License."])[0][1]
        == "ISC"
    )
