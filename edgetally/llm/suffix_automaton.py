"""Suffix automaton accepting exactly the substrings of a reference text (Blumer et al., 1985)."""

import numpy as np

# Byte used to right-pad segments. It must not occur in the reference text.
PADDING = 0

_ALPHABET_SIZE = 256


class SuffixAutomaton:
    """Suffix automaton with a packed transition table whose size is independent of writing system.

    Each state is identified by its table offset. ``table[state + byte]`` stores the target state in
    the high bits and the input byte in the low bits. A slot with a different byte belongs to
    another state.
    """

    def __init__(self, reference: bytes):
        self.length = len(reference)
        transitions = _build_transitions(reference)
        offsets = _assign_state_offsets(transitions)
        self.root = offsets[0]
        self.table = np.zeros(max(offsets) + _ALPHABET_SIZE, np.int64)
        for offset, edges in zip(offsets, transitions):
            for byte, target in edges.items():
                self.table[offset + byte] = offsets[target] * _ALPHABET_SIZE + byte

    def count_phrases(self, segment_bytes: np.ndarray) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each segment.

        ``segment_bytes[i]`` holds byte ``i`` of every segment. A byte missing from the reference
        counts as its own phrase.
        """
        root_edges = self.table[self.root : self.root + _ALPHABET_SIZE]
        # No state has offset 0, so nothing matches there and the next byte starts a new phrase.
        restart = np.where(
            root_edges % _ALPHABET_SIZE == np.arange(_ALPHABET_SIZE), root_edges, 0
        )
        state = np.zeros(segment_bytes.shape[1], np.int64)
        phrase_counts = np.zeros(segment_bytes.shape[1], np.int32)
        for byte in segment_bytes:
            entry = self.table[state + byte]
            is_mismatch = entry.astype(np.uint8) != byte
            phrase_counts += is_mismatch & (byte != PADDING)
            state = np.where(is_mismatch, restart[byte], entry) >> 8
        return phrase_counts


def _build_transitions(reference: bytes) -> list[dict[int, int]]:
    """Build the transitions with the standard online algorithm. State 0 is the root."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_length, last = [-1], [0], 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if max_length[target] == max_length[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_link.append(suffix_link[target])
        max_length.append(max_length[state] + 1)
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_link[state]
    return transitions


def _assign_state_offsets(transitions: list[dict[int, int]]) -> list[int]:
    """Assign each state a unique positive offset so that no transitions collide in the table."""
    offsets, offset, occupied_mask = [], 0, 0
    for edges in transitions:
        required_mask = sum(1 << byte for byte in edges)
        offset = offset + 1
        occupied_mask = occupied_mask >> 1
        while occupied_mask & required_mask:
            offset = offset + 1
            occupied_mask = occupied_mask >> 1
        occupied_mask |= required_mask
        offsets.append(offset)
    return offsets
