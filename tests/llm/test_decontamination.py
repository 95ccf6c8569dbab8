"""Test the FM-index and benchmark contamination search against a brute-force scan."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgetally.llm.corpus import read_corpus_table
from edgetally.llm.decontamination import find_contamination, remove_spans
from edgetally.llm.fm_index import FMIndex, build_suffix_array
from edgetally.llm.plans import benchmark_overlap
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, add_noise
from tests.support import make_df, collect_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_findings(texts, items, window):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)
    sizes = set(map(len, ngram_index))
    for doc_id, text in texts:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 2**20])),
    st.lists(st.integers(1, 2), min_size=1, max_size=4),
)
def test_fm_index_finds_all_occurrences(symbols, pattern):
    symbols = [*symbols * 3, 0]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert list(build_suffix_array(np.array(symbols))) == suffix_array
    index = FMIndex(np.array([2, *symbols]), sample_rate=5)
    size = np.array([len(pattern)])
    [first], [count] = index.search(np.array(pattern), size, size)
    expected = [
        i for i in range(len(symbols)) if [2, *symbols][i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_contamination_matches_brute_force_scan(spark, block_bytes):
    rng = random.Random(11)

    def make_text(size):
        return "".join(
            rng.choice("aAbcé") + rng.choice([" ", "_", ",\n"]) for _ in range(size)
        )

    items = [(n, make_text(rng.randint(3, 9))) for n in range(5, 20)]
    items += [
        (5, "One"),
        (1, None),
        (2, "..."),
        (None, "words long"),
        items[0],
        (3, items[0][1]),
    ]
    texts = [make_text(rng.randrange(60)) for _ in range(80)] + EDGE_CASE_TEXTS
    docs = add_noise(make_documents(spark, texts))
    benchmark = make_df(spark, BENCHMARK_SCHEMA, items)
    findings = find_contamination(docs, benchmark, window=5, block_bytes=block_bytes)
    assert collect_rows(findings.drop("spans")) == list(
        reference_findings(enumerate(texts), items, 5)
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 4])
def test_merges_and_removes_contaminated_spans(spark, block_bytes):
    docs = add_noise(
        make_documents(spark, ["😀 x: A b, c d e! y é f.", "x a", "b x", None])
    )
    benchmark = make_df(
        spark, BENCHMARK_SCHEMA, [(1, "a b"), (2, "b c"), (3, "d e"), (4, "é f")]
    )
    result = remove_spans(
        docs, find_contamination(docs, benchmark, block_bytes=block_bytes)
    )
    assert result.columns == docs.columns
    assert collect_rows(result, "doc_id", "text") == [
        (0, "😀 x: ! y ."),
        (1, "x a"),
        (2, "b x"),
        (3, None),
    ]


def test_handles_empty_inputs(spark):
    no_items = make_df(spark, BENCHMARK_SCHEMA, [])
    one_item = make_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
    assert collect_rows(find_contamination(make_documents(spark, ["a"]), no_items)) == [
        (0, 1, 0, [], [])
    ]
    assert find_contamination(make_documents(spark, []), one_item).isEmpty()


def test_benchmark_overlap_matches_reference_on_corpus(spark, data_dir):
    texts = collect_rows(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    items = collect_rows(read_corpus_table(spark, data_dir, "benchmark"))
    expected = [
        (
            doc_id,
            size,
            hits,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            hits > 0,
        )
        for doc_id, size, hits, ids in reference_findings(texts, items, 10)
    ]
    assert collect_rows(benchmark_overlap(spark, data_dir).drop("n_spans")) == expected
    assert any(row[-1] for row in expected)
