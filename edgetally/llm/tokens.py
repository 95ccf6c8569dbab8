"""Encode text columns as token ids using the ``tokenizers`` library."""

import ctypes
import os
import platform
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain
from threading import Timer

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from edgetally.llm.arrays import factorize, lengths_to_offsets, concat_ranges
from edgetally.llm.words import ASCII_SPACE, Words, word_rule

_CASE_SENSITIVE_RULE = word_rule(ASCII_SPACE, fold_case=False)
# Cache size limit that bounds worker memory, at about 40 bytes per word.
_REMEMBERED_WORDS = 1_500_000
_TEXTS_PER_CALL = 2000
# Idle timeout, well above the gap between consecutive tasks in a stage.
_IDLE_SECONDS = 2.0
_PROBE_TEXT = " It's 10  o'clock,\tisn't it?\r\n\n... ́Ünï\x0bc\x0cde: 漢字 "

_pending_releases: list[Timer] = []


class TextEncoder:
    """Tokenizes every text in full."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        return self._tokenize(texts.to_pylist())

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.empty(0, np.uint32)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            counts += map(len, batch_ids)
        return np.concatenate(ids), np.array(counts, np.int64)


class WordEncoder(TextEncoder):
    """Caches the tokens of each distinct word. Requires a tokenizer that discards whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts, _CASE_SENSITIVE_RULE)
        hashes = words.hashes()
        codes, indices = factorize(hashes)
        order = np.argsort(hashes[indices])
        indices = indices[order]
        self._remember(words, indices, hashes[indices])

        slots = np.empty_like(order)
        slots[order] = np.searchsorted(self._hashes, hashes[indices])
        starts = self._starts[slots][codes]
        lengths = self._lengths[slots][codes]
        counts = np.diff(lengths_to_offsets(lengths)[lengths_to_offsets(words.counts)])
        return self._ids[concat_ranges(starts, lengths)], counts

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self._starts, self._lengths = np.empty(0, np.int64), np.empty(0, np.int32)

    def _remember(
        self, words: Words, indices: np.ndarray, sorted_hashes: np.ndarray
    ) -> None:
        if (
            len(self._hashes) > _REMEMBERED_WORDS
            or len(self._ids) > 8 * _REMEMBERED_WORDS
        ):
            self._forget()
        slots = np.searchsorted(self._hashes, sorted_hashes)
        is_new = slots == np.searchsorted(self._hashes, sorted_hashes, "right")
        ids, lengths = self._tokenize(
            [word.decode() for word in words.spellings(indices[is_new])]
        )
        starts = len(self._ids) + lengths_to_offsets(lengths)[:-1]
        self._hashes = np.insert(self._hashes, slots[is_new], sorted_hashes[is_new])
        self._starts = np.insert(self._starts, slots[is_new], starts)
        self._lengths = np.insert(self._lengths, slots[is_new], lengths)
        self._ids = np.concatenate((self._ids, ids))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the fastest compatible encoder for a JSON tokenizer definition, caching the latest."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    by_text = TextEncoder(tokenizer)
    by_word = WordEncoder(tokenizer)
    probe = pa.array([_PROBE_TEXT])
    return (
        by_word
        if np.array_equal(by_word.encode(probe)[0], by_text.encode(probe)[0])
        else by_text
    )


@contextmanager
def borrowed_encoder(definition: str) -> Iterator[TextEncoder]:
    """Yield the encoder from :func:`encoder_for` for one task and free it after an idle timeout.

    Spark reuses Python workers for the whole session. Without this cleanup, one tokenizer and word
    cache per core would keep occupying executor memory during every later job.
    """
    # Each task has one core. A thread per machine core would permanently hold a heap and cache.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    while _pending_releases:
        _pending_releases.pop().cancel()
    try:
        yield encoder_for(definition)
    finally:
        # Most of Arrow's memory can only be released by the thread that allocated it.
        pa.default_memory_pool().release_unused()
        release_timer = Timer(_IDLE_SECONDS, _release_encoder)
        release_timer.daemon = True
        release_timer.start()
        _pending_releases.append(release_timer)


def _release_encoder() -> None:
    encoder_for.cache_clear()
    # glibc retains the pages of small freed objects until malloc_trim is called.
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
