"""Test the metric-space Jaccard similarity join against an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from edgetally.llm import jaccard
from edgetally.llm.corpus import read_corpus_table
from edgetally.llm.plans import near_copy_classes
from edgetally.llm.voronoi import Region
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_text,
    reference_components,
    add_noise,
    vocabulary,
)
from tests.support import collect_rows


def reference_similar_pairs(sets, percent):
    for (a, x), (b, y) in combinations(sets.items(), 2):
        if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)) > 0:
            overlap = len(x & y)
            if 100 * overlap >= percent * (len(x) + len(y) - overlap):
                yield a, b


def reference_clusters(texts, width, percent):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {b" ".join(words[start : start + width]) for start in starts}
    clusters = reference_components(
        shingles, reference_similar_pairs(shingles, percent)
    )
    return [
        (doc_id, len(shingles[doc_id]), clusters[doc_id]) for doc_id in sorted(texts)
    ]


def make_interval_sets(seed):
    """Generate random integer intervals whose pairwise Jaccard distances span the full range."""
    rng = random.Random(seed)
    starts = (rng.randrange(1500) for _ in range(400))
    return {
        n: set(range(start, start + rng.randint(30, 60)))
        for n, start in enumerate(starts)
    }


def make_region(sets, percent):
    packed = [
        np.array(sorted(members), np.uint64).tobytes() for members in sets.values()
    ]
    return Region(packed, np.array(list(sets)), Fraction(percent, 100))


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_split_colocates_similar_pairs_and_recursive_join_finds_all(percent):
    sets = make_interval_sets(percent)
    edges = list(reference_similar_pairs(sets, percent))
    cells = [
        set(cell) for cell in make_region(sets, percent).split(np.arange(len(sets)), 16)
    ]
    assert all(any({a, b} <= cell for cell in cells) for a, b in edges if a >= 16)
    assert percent < 85 or max(map(len, cells)) < len(sets) - 16
    region = make_region(sets, percent)
    region.join()
    assert dict(enumerate(region.classes)) == reference_components(sets, edges)


def test_splitting_and_tiling_large_regions_preserves_clusters(
    spark, monkeypatch, no_broadcasts
):
    rng = random.Random(7)
    words = vocabulary("abcdefG", 3000)
    prefix = generate_text(rng, words, 50)
    long_doc_words = generate_text(rng, words, 700).split()
    bases = [f"{prefix} {generate_text(rng, words, 70)}" for _ in range(3)]
    texts = [
        apply_random_edits(rng, base, rng.randint(0, 4))
        for base in bases
        for _ in range(330)
    ]
    texts += [
        " ".join(long_doc_words[start:][:100]) for start in rng.sample(range(600), 120)
    ]
    texts += [
        f"{prefix} {generate_text(rng, words, rng.randrange(20))}" for _ in range(40)
    ]
    texts = dict(zip(rng.sample(range(-5000, 5000), len(texts)), texts))

    calls = []
    for name in ("_cells", "_tiles"):
        func = getattr(jaccard, name)
        monkeypatch.setattr(
            jaccard, name, lambda *a, func=func: calls.append(func) or func(*a)
        )
    result = jaccard.cluster_similar_documents(
        make_documents(spark, texts),
        4,
        0.85,
        task_load=1 << 20,
        shard_text_bytes=100_000,
    )
    assert collect_rows(result) == reference_clusters(texts, 4, 85)
    assert len(set(calls)) == 2


def test_handles_threshold_boundary_and_edge_case_rows(spark):
    def range_text(start, end):
        return " ".join(map(str, range(start, end)))

    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ONE\t",
        "É😀 漢字\0",
        "one two",
        "two one",
    ]
    texts += [
        range_text(0, 14),
        range_text(0, 12),
        range_text(100, 128),
        range_text(100, 123),
    ]
    result = collect_rows(
        jaccard.cluster_similar_documents(add_noise(make_documents(spark, texts)))
    )
    assert result == reference_clusters(dict(enumerate(texts)), 5, 80)
    assert [component for *_, component in result[-4:]] == [18, 18, 20, 21]
    assert jaccard.cluster_similar_documents(make_documents(spark, [])).isEmpty()


def test_clusters_match_reference_on_corpus(spark, data_dir):
    texts = dict(
        collect_rows(read_corpus_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    assert collect_rows(near_copy_classes(spark, data_dir)) == reference_clusters(
        texts, 4, 85
    )
