"""Tests for tokenization, Karmarkar-Karp partitioning and sequence packing round trips."""

import os
import random
import time
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from edgetally.llm import tokens
from edgetally.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    partition_by_differencing,
    pack_windows,
    pack_pieces,
)
from edgetally.llm.plans import TOKENIZER_FILE, packed_sequences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    add_noise,
    vocabulary,
)
from tests.support import collect_rows

FRAGMENTS = [*"aZ'sΣİ9.!é \t\n\x1c\x85\xa0́😀", "<|endoftext|>", "ing"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


@pytest.mark.parametrize(
    ("name", "kind"),
    [(TOKENIZER_FILE, tokens.WordEncoder), ("byte_bpe_50k.json", tokens.TextEncoder)],
)
def test_encoder_ids_match_tokenizer(tokenizer_path, monkeypatch, name, kind):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 500)
    tokenizer_json = tokenizer_path.with_name(name).read_text(encoding="utf-8")
    rng = random.Random(5)
    encoder = tokens.encoder_for(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert type(encoder) is kind
    for _ in range(20):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(100)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


def test_differencing_on_textbook_example():
    lengths = dict(enumerate([8, 7, 6, 5, 4]))
    assert [total for total, _ in partition_by_differencing(lengths, 2)] == [14, 16]
    assert [total for total, _ in partition_by_differencing(lengths, 3)] == [8, 11, 11]
    window_counts = [
        len(pack_windows(list(lengths.values()), capacity))
        for capacity in (30, 16, 15, 8)
    ]
    assert window_counts == [1, 2, 3, 5]
    with pytest.raises(ValueError, match="does not fit"):
        pack_windows([9], 8)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 20), max_size=60))
def test_each_piece_is_packed_once_within_capacity(lengths):
    windows = pack_windows(lengths, 20)
    assert sorted(sum(windows, [])) == list(range(len(lengths)))
    assert all(sum(lengths[piece] for piece in window) <= 20 for window in windows)


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_path):
    rng = random.Random(6)
    words = vocabulary("abcdef")
    texts = [*EDGE_CASE_TEXTS, *["a tie"] * 9, "a " * 511, "a " * 512]
    texts += [generate_text(rng, words, rng.randrange(300)) for _ in range(100)]
    pieces_df = tokenize_and_split(
        add_noise(make_documents(spark, texts)), tokenizer_path, end_id=2, capacity=512
    )
    packed_df = pack_pieces(pieces_df, capacity=512, group_size=100)
    sequences = {
        sequence_id: rest
        for sequence_id, *rest in collect_rows(assemble_sequences(packed_df, 7, 512))
    }

    restored = defaultdict(list)
    used_lengths = defaultdict(int)
    for doc_id, start, length, sequence_id, offset in collect_rows(
        packed_df.drop("ids", "doc_tokens")
    ):
        assert start == len(restored[doc_id])
        restored[doc_id] += np.frombuffer(sequences[sequence_id][0], "<u4")[offset:][
            :length
        ].tolist()
        used_lengths[sequence_id] = max(used_lengths[sequence_id], offset + length)
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
    assert list(restored.values()) == expected
    assert dict(collect_rows(packed_df, "doc_id", "doc_tokens")) == dict(
        enumerate(map(len, expected))
    )
    for sequence_id, (ids, n_tokens, *_) in sequences.items():
        assert n_tokens == used_lengths[sequence_id]
        assert np.frombuffer(ids, "<u4")[n_tokens:].tolist() == [7] * (512 - n_tokens)
    assert collect_rows(
        pack_pieces(pieces_df.repartition(5), 512, 100)
    ) == collect_rows(packed_df)


def test_workers_release_encoder_after_tokenization(spark, tokenizer_path):
    def count_cached_encoders(batches):
        list(batches)
        yield pa.record_batch({"held": [tokens.encoder_for.cache_info().currsize]})

    num_tasks = 2 * spark.sparkContext.defaultParallelism
    docs = spark.range(num_tasks, numPartitions=num_tasks).selectExpr(
        "id AS doc_id", "'a tie' AS text"
    )
    assert (
        len(tokenize_and_split(docs, tokenizer_path, end_id=2).collect()) == num_tasks
    )
    time.sleep(4)
    assert set(collect_rows(docs.mapInArrow(count_cached_encoders, "held long"))) == {
        (0,)
    }


def test_consecutive_tasks_reuse_encoder(tokenizer_path, monkeypatch):
    monkeypatch.setattr(tokens, "_IDLE_SECONDS", 1)
    tokenizer_json = tokenizer_path.read_text(encoding="utf-8")
    with tokens.borrowed_encoder(tokenizer_json) as first:
        first.encode(pa.array(["a tie"]))
    with tokens.borrowed_encoder(tokenizer_json) as second:
        time.sleep(1.5)
    with tokens.borrowed_encoder(tokenizer_json) as third:
        assert first is second is third


def test_packing_handles_empty_input(spark, tokenizer_path):
    assert pack_pieces(
        tokenize_and_split(make_documents(spark, []), tokenizer_path, end_id=2)
    ).isEmpty()


def test_packed_corpus_has_low_padding_overhead(spark, data_dir):
    token_counts = collect_rows(
        packed_sequences(spark, data_dir).groupBy("sequence_id").sum("length")
    )
    lengths = np.array([length for _, length in token_counts])
    assert lengths.max() <= 4096 and lengths.mean() > 0.98 * 4096
