"""Hashed token streams and n-gram keys for the language models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from edgetally.llm.arrays import hash_pairs, lengths_to_offsets, parent_indices
from edgetally.llm.words import Words

# Arbitrary sentinel values that share the key space with word hashes.
END_TOKEN = np.uint64(0xE9D0_0000_0000_0001)
_START_TOKEN = 0x57A2_0000_0000_0000


def start_context(order: int) -> np.uint64:
    """Return the context key of a document's first n-gram. At order 1, all n-grams share it."""
    return np.uint64(_START_TOKEN + order)


def ngram_keys(order: int, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Compute n-gram keys. An n-gram keeps the same key when used as the context of a longer one."""
    return tokens if order == 1 else hash_pairs(contexts, tokens)


@dataclass(frozen=True)
class TokenStream:
    """Hashed tokens for a batch of documents.

    Each document is split on whitespace, ASCII-lowercased and terminated with ``END_TOKEN``.
    """

    tokens: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TokenStream":
        words = Words.of(texts)
        return cls(
            np.insert(words.hashes(), np.cumsum(words.counts), END_TOKEN),
            words.counts + 1,
        )

    def documents(self) -> np.ndarray:
        """Return the document index of each token."""
        return parent_indices(self.counts)

    def contexts(self, max_order: int) -> list[np.ndarray]:
        """Return every token's context key for each order from 1 to ``max_order``."""
        doc_starts = lengths_to_offsets(self.counts)[:-1]
        contexts = [np.full(len(self.tokens), start_context(1))]
        for order in range(2, max_order + 1):
            context = np.roll(ngram_keys(order - 1, contexts[-1], self.tokens), 1)
            context[doc_starts] = start_context(order)
            contexts.append(context)
        return contexts
