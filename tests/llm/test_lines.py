"""Test fuzzy line deduplication against an all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from edgetally.llm import seeds
from edgetally.llm.lines import (
    _prefix_or_suffix_exceeds_edits,
    _distinct_normalized_lines,
    _similar,
    drop_lines,
    compute_line_hashes,
    find_duplicate_lines,
)
from edgetally.llm.scratch import Scratch
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    generate_text,
    reference_components,
    add_noise,
    vocabulary,
)
from tests.support import make_df, collect_rows


def normalize_line(line):
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def reference_simhashes(spark, lines):
    words = make_df(
        spark, "word string", {(word,) for line in lines for word in line.split()}
    )
    hash_halves = collect_rows(
        words.select("word", xxhash64("word"), xxhash64(xxhash64("word")))
    )
    word_hashes = {
        word: low % 2**64 | high % 2**64 << 64 for word, low, high in hash_halves
    }

    def simhash(hashes):
        bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(128)]
        return sum(
            (2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts)
        )

    return {
        line: simhash([word_hashes[word] for word in set(line.split())])
        for line in lines
    }


def edit_distance(a, b):
    """Compute the exact Levenshtein distance with the bit-vector algorithm (Myers, 1999)."""
    char_masks, mask = {}, (1 << len(a)) - 1
    for i, char in enumerate(a):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    v_pos, v_neg = mask, 0
    for char in b:
        matches = char_masks.get(char, 0) | v_neg
        diag_zero = ((matches & v_pos) + v_pos) ^ v_pos | matches
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & mask
        v_neg = h_pos & diag_zero & mask
    return len(b) + v_pos.bit_count() - v_neg.bit_count()


def reference_deduplicate(texts, percent):
    lines = sorted(
        {normalize_line(line) for text in texts for line in text.split("\n")} - {""}
    )
    edges = [
        (a, b)
        for a, b in combinations(lines, 2)
        if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b))
        and 100 * edit_distance(a, b) <= (100 - percent) * max(len(a), len(b))
    ]
    assert len(edges) > 50
    clusters = reference_components(lines, edges)
    seen = set()
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if not normalize_line(line) or clusters[normalize_line(line)] not in seen:
                retained_lines.append(line)
                seen.add(clusters.get(normalize_line(line)))
        yield "\n".join(retained_lines)


def run_deduplication(docs, **options):
    result = drop_lines(docs, find_duplicate_lines(docs, **options))
    assert result.columns == docs.columns
    return [text for _, text in collect_rows(result, "doc_id", "text")]


def test_simhash_is_bitwise_majority_of_word_hashes(spark):
    lines = ["a", "a b", "a b a c", " ".join(map(str, range(3000)))]
    docs = make_documents(spark, lines)
    actual = [
        low % 2**64 | high % 2**64 << 64
        for *_, low, high in collect_rows(compute_line_hashes(docs))
    ]
    assert actual == list(reference_simhashes(spark, lines).values())


@pytest.mark.parametrize(
    ("percent", "blocks", "shuffled"), [(80, 5, False), (94, 16, True)]
)
def test_deduplication_matches_all_pairs_reference(
    spark, request, percent, blocks, shuffled
):
    if shuffled:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(4)
    words = vocabulary("abcdé", 3000)
    lines = [generate_text(rng, words, rng.randint(3, 90)) for _ in range(25)]
    for _ in range(250):
        lines.append(apply_random_edits(rng, rng.choice(lines), rng.randint(0, 3)))
    lines += [" ".join(reversed(line.split())) for line in lines[:80]]
    lines += [line.upper() + "!" for line in lines[:9]] + ["", "---"] * 5
    lines += ["ha " * count for count in (1, 2, 4, 5, 6, 30, 31, 60)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    expected = list(reference_deduplicate(texts, percent))
    assert (
        run_deduplication(
            make_documents(spark, texts), min_similarity=percent / 100, blocks=blocks
        )
        == expected
    )


def test_finds_all_short_line_duplicates_across_passes_and_tiles(spark, monkeypatch):
    for name, value in {
        "_LINES_PER_PASS": 200,
        "_TILE_LINES": 8,
        "_SIZING_STEP": 2,
    }.items():
        monkeypatch.setattr(seeds, name, value)
    rng, texts = random.Random(5), []
    for length in [*range(4, 32)] * 5:
        chars = rng.choices("abcé𠀀", k=length)
        texts.append("".join(chars))
        for _ in range(length // 5 + rng.randint(0, 1)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + 1] = rng.choice([[], ["x"], ["x", chars[pos]]])
        texts.append("".join(chars))
    assert run_deduplication(make_documents(spark, texts)) == list(
        reference_deduplicate(texts, 80)
    )


@pytest.mark.parametrize(("step", "options"), [(14, {}), (5, {"exact_below": 1000})])
def test_finds_near_duplicates_with_no_shared_words(spark, step, options):
    rng = random.Random(6)
    lines = [
        " ".join("".join(rng.choices("abcdefgh", k=step - 1)) for _ in range(count))
        + "s"
        for count in range(1, 60)
    ]
    misspelt = [" ".join("x" + word[1:] for word in line.split()) for line in lines]
    assert run_deduplication(
        make_documents(spark, lines + misspelt), **options
    ) == lines + [""] * len(lines)


def test_keeps_one_line_from_large_near_duplicate_cluster(spark):
    notice = " ".join(vocabulary("abcdefgh", 80))
    texts = run_deduplication(
        make_documents(spark, [f"{notice} visitor{n}" for n in range(1500)])
    )
    assert texts[0] == f"{notice} visitor0" and sum(map(bool, texts)) == 1


def test_compares_pairs_in_passes_smaller_than_corpus(spark, monkeypatch):
    rng = random.Random(9)
    words = vocabulary("abcdefgh", 3000)
    prefix = generate_text(rng, words, 8)
    lines = [f"{prefix} {generate_text(rng, words, 20)}" for _ in range(24)]
    lines += [generate_text(rng, words, 28) for _ in range(150)]
    lines += [apply_random_edits(rng, line, 1) for line in lines[-60:]]
    pass_sizes, pass_files = [], []

    def spy_similar(pairs, min_similarity):
        pass_sizes.append(
            pairs.agg(F.sum(F.length("line_a") + F.length("line_b"))).first()[0] or 0
        )
        assert not any(
            all(file.exists() for file in previous) for previous in pass_files
        )
        pass_files.append(
            [Path(name.removeprefix("file://")) for name in pairs.inputFiles()]
        )
        return _similar(pairs, min_similarity)

    monkeypatch.setattr("edgetally.llm.lines._LEAST_PASS_CHARS", 1, raising=False)
    monkeypatch.setattr("edgetally.llm.lines._similar", spy_similar)
    assert run_deduplication(make_documents(spark, lines)) == list(
        reference_deduplicate(lines, 80)
    )
    assert max(pass_sizes) < sum(map(len, lines)) < sum(pass_sizes)


def test_distinct_lines_use_one_shuffle_and_no_broadcast(spark, capsys):
    distinct_lines = _distinct_normalized_lines(
        make_documents(spark, ["One, two!\n\n---\nthree", "one two"])
    )
    distinct_lines.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Broadcast" not in plan
    assert collect_rows(distinct_lines, "line", "size") == [
        ("one two", 7),
        ("three", 5),
    ]


def test_each_pass_unpacks_only_its_own_seeds(spark):
    rng = random.Random(8)
    lines = [
        "".join(rng.choices("abcdefghé𠀀", k=length)) for length in (20, 50, 140, 900)
    ]
    with Scratch(spark) as scratch:
        index = seeds.SeedIndex(
            _distinct_normalized_lines(make_documents(spark, lines)), 0.8, 32, scratch
        )
        df = index.lines.withColumn("family", col("key"))
        all_seeds = collect_rows(index._seeds(df), "size", "start", "context")
        pass_seeds = []
        for columns in (seeds._PASS_COLUMNS[::2], seeds._PASS_COLUMNS[1::2]):
            pass_df = df.drop(*set(seeds._PASS_COLUMNS) - set(columns))
            pass_seeds += collect_rows(
                index._seeds(pass_df, columns), "size", "start", "context"
            )
    assert sorted(pass_seeds) == sorted(all_seeds)
    assert Counter(size for size, _, _ in all_seeds) == {
        20: 21,
        50: 51,
        140: 128,
        900: 64,
    }
    circular_lines = {len(line): f"{line}\n{line}" for line in lines}
    for size, start, context in all_seeds:
        widths = {20: [], 50: [7], 140: [9, 11], 900: [12]}[size]
        assert context in (
            [circular_lines[size][start + width :][:24] for width in widths]
            or lines[:1]
        )


def test_prefix_suffix_filter_prunes_only_unrelated_pairs(spark):
    rng, pairs = random.Random(7), []
    for length in range(100, 400, 5):
        line, other = ("".join(rng.choices("abcdefghé𠀀 ", k=length)) for _ in range(2))
        edits = length // 5
        noise, half = other[:edits], edits // 2
        variants = [
            noise + line[edits:],
            line[:-edits] + noise,
            noise + line,
            line[:-edits],
        ]
        variants += [line[half:] + noise[:half], noise[:half] + line[:-half]]
        pairs += [
            (line, variant, edit_distance(line, variant), False) for variant in variants
        ]
        pairs.append((line, other, edits, True))
    df = make_df(spark, "a string, b string, allowed int, unrelated boolean", pairs)
    exceeds_limit = _prefix_or_suffix_exceeds_edits(df.a, df.b, df.allowed)
    assert set(collect_rows(df.select("unrelated", exceeds_limit))) == {
        (False, False),
        (True, True),
    }


def test_short_prefix_and_suffix_suffice_for_large_length_difference(spark):
    rng, pairs = random.Random(10), []
    for gap in range(70, 85):
        line, other = (
            "".join(rng.choices("abcdefghijklmnopé𠀀 ", k=100 + gap)) for _ in range(2)
        )
        for gap_start in (0, 40, 100):
            shorter = line[:gap_start] + line[gap_start + gap :]
            at_limit = other[: 85 - gap] + shorter[85 - gap :]
            pairs += [(line, shorter, gap, False), (at_limit, line, 85, False)]
        pairs += [(line, other[:100], 85, True), (other[:100], line, 85, True)]
    df = make_df(spark, "a string, b string, allowed int, unrelated boolean", pairs)
    exceeds_limit = _prefix_or_suffix_exceeds_edits(df.a, df.b, df.allowed)
    assert set(collect_rows(df.select("unrelated", exceeds_limit))) == {
        (False, False),
        (True, True),
    }


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "ONE.\r\n\ntwo\ntwo\n", EDGE_CASE_TEXTS[-1] + "long"]
    assert run_deduplication(add_noise(make_documents(spark, texts))) == [
        *EDGE_CASE_TEXTS,
        "\ntwo\n",
        "",
    ]
    assert run_deduplication(make_documents(spark, [])) == []
