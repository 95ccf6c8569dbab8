"""Test tokenization, block encoding, batch chunking and scratch tables."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgetally.llm.corpus import deduplicate_by_id, chunk_batches
from edgetally.llm.scratch import Scratch, materialize
from edgetally.llm.shards import BlockCodec
from edgetally.llm.words import ALPHANUMERIC_RULE, WHITESPACE_RULE, Words
from tests.llm.corpora import make_documents, add_noise
from tests.support import collect_rows

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


@pytest.mark.parametrize(
    ("rule", "pattern"),
    [
        (WHITESPACE_RULE, rb"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC_RULE, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
)
@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("aB_É9 \t\n\x0b\x1c\xa0\0😀", max_size=30), max_size=5))
def test_tokenization_matches_regex(rule, pattern, texts):
    words = Words.of(pa.array(texts, pa.string()), rule)
    expected = [re.findall(pattern, text.encode().lower()) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spellings(np.arange(len(words))) == sum(expected, [])


def test_word_hash_depends_on_every_byte():
    tokens = ["a" * size + suffix for size in range(70) for suffix in ("a", "b", "\0")]
    hashes = Words.of(pa.array([" ".join(tokens), *tokens])).hashes().reshape(2, -1)
    assert len(set(hashes[0])) == len(tokens) and (hashes[0] == hashes[1]).all()


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(
            st.integers(0, 300), st.integers(-(2**63), 2**63 - 1), st.floats(0, 1)
        )
    )
)
def test_block_codec_round_trip(records):
    records += [
        (1, boundary, 0.0)
        for boundary in (0, -1, 7, 2**40, 2**32 - 4, 2**32 - 3, 2**32)
    ]
    records += [(2, *rest) for _, *rest in records] * 7
    shards, ints, ratios = map(np.array, zip(*records))
    codec = BlockCodec(np.array([2**40, 7], np.uint64))
    encoded = codec.scatter(shards, ints, ints.view(np.uint64), ratios)
    for row, shard in enumerate(encoded["shard"].to_pylist()):
        signed, unsigned, floats = codec.gather(encoded["block"].slice(row, 1), "iuf")
        assert (
            signed.tolist()
            == unsigned.view(np.int64).tolist()
            == list(ints[shards == shard])
        )
        assert floats.tolist() == list(ratios[shards == shard])
    assert sorted(codec.gather(encoded["block"], "iuf")[0]) == sorted(ints)


def test_chunk_batches_bounds_size_and_preserves_rows():
    texts = ["a" * size for size in (0, 4, 4, 50, 1, 0, 9, 9)]
    batches = [
        pa.record_batch({"text": pa.array(values, pa.string())})
        for values in (texts, [])
    ]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in chunk_batches(batches, "text", max_bytes=10)
    ]
    assert sum(chunks, []) == texts and all(
        len("".join(chunk[:-1])) < 10 for chunk in chunks
    )


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    docs = add_noise(
        make_documents(spark, ["b", None]).union(make_documents(spark, ["a"]))
    )
    deduplicated = deduplicate_by_id(docs)
    assert deduplicated.columns == docs.columns
    assert collect_rows(deduplicated, "doc_id", "text") == [(0, "b"), (1, None)]


def test_scratch_tables_are_deleted_and_materialized_tables_remain(spark):
    with Scratch(spark) as scratch:
        temp_df = scratch(spark.range(3))
        file = Path(temp_df.inputFiles()[0].removeprefix("file://"))
        materialized_df = materialize(temp_df)
        assert file.exists()
    assert not file.exists() and materialized_df.count() == 3
