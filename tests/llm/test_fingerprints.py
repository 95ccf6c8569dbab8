"""Test prefix hashes against direct string comparison."""

from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from edgetally.llm.fingerprints import (
    BASES,
    MIN_SPAN,
    PRIMES,
    PrefixHashes,
    compare_texts,
    fingerprint_documents,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, add_noise
from tests.support import make_df, collect_rows


def reference_fingerprint(text):
    hex_digest = ""
    for base, prime in zip(BASES, PRIMES):
        value = 0
        for character in reversed(text or ""):
            value = (value * base + ord(character) + 1) % prime
        hex_digest += f"{value:08x}"
    return hex_digest


@settings(deadline=None, database=None)
@given(st.text("a\0\U0010ffff", max_size=25))
def test_common_extension_for_all_position_pairs(text):
    left, right = np.indices((len(text) + 1,) * 2).reshape(2, -1)
    hashes = PrefixHashes([text])
    forwards = hashes.common_extension(left, right, len(text) - np.maximum(left, right))
    backwards = hashes.common_extension(
        left, right, np.minimum(left, right), backwards=True
    )
    for i, j, prefix_len, suffix_len in zip(left, right, forwards, backwards):
        assert prefix_len == len(commonprefix([text[i:], text[j:]]))
        assert suffix_len == len(commonprefix([text[:i][::-1], text[:j][::-1]]))


def test_fingerprint_depends_only_on_text(spark):
    texts = [*EDGE_CASE_TEXTS, "one", "one\0", "neo"]
    expected = [
        (n, len(text or ""), reference_fingerprint(text))
        for n, text in enumerate(texts)
    ]
    assert (
        collect_rows(fingerprint_documents(add_noise(make_documents(spark, texts))))
        == expected
    )
    assert fingerprint_documents(make_documents(spark, [])).isEmpty()


def test_compare_texts_returns_prefix_suffix_and_similarity(spark):
    long_text = EDGE_CASE_TEXTS[-1] * 3
    cases = [
        ("abcd", "abcd", 4, 0, 1.0),
        ("abcd", "abcX", 3, 0, 0.75),
        ("é😀cd", "é😀XXXXcd", 2, 2, 0.5),
        ("aaaa", "aa", 2, 0, 0.5),
        ("ab", "cd", 0, 0, 0.0),
        ("ab", None, 0, 0, 0.0),
        (None, "", 0, 0, 1.0),
        (long_text + long_text, long_text, len(long_text), 0, 0.5),
    ]
    pairs = make_df(
        spark, "n int, a string, b string", [(n, *case) for n, case in enumerate(cases)]
    )
    result = pairs.withColumn("found", compare_texts("a", {"b": "b"})).select(
        "n", "found.b.*"
    )
    assert [row[2:] for row in collect_rows(result)] == [case[2:] for case in cases]


def test_similarity_counts_text_between_scattered_edits(spark):
    parts = [
        " ".join(map(str, range(start, start + 20))) for start in range(0, 100, 20)
    ]
    a, b = (sep + sep.join(parts) + sep for sep in "XY")
    pair = make_df(spark, "a string, b string", [(a, b)])
    assert collect_rows(pair.select(compare_texts("a", {"b": "b"}).b.near)) == [
        ((len(a) - 6) / len(a),)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a" * 9, "abcdefg😀", "x"])), min_size=4, max_size=4
    )
)
def test_common_span_coverage_matches_brute_force(fragment_lists):
    def coverage(text, other):
        starts = [
            i
            for i in range(len(text) - MIN_SPAN + 1)
            if text[i : i + MIN_SPAN] in other
        ]
        return len({start + offset for start in starts for offset in range(MIN_SPAN)})

    a, b, c, d = texts = ["".join(fragments) for fragments in fragment_lists]
    hashes = PrefixHashes(texts)
    actual = hashes.common_cover(
        hashes.starts.reshape(2, 2), hashes.lengths.reshape(2, 2)
    )
    assert actual.tolist() == [
        [coverage(a, c), coverage(b, d)],
        [coverage(c, a), coverage(d, b)],
    ]
