"""Voronoi partitioning step for a set similarity join under Jaccard distance.

A few pivots are compared with every set in a region and need no further processing. Each remaining
set is assigned to the Voronoi cell of its nearest pivot. If x is in the cell of p and has a match
within radius r in the cell of q, the triangle inequality gives d(x, q) <= d(x, p) + 2r. Replicating
only the sets in that window to the later of the two cells therefore preserves every matching pair
(Jacox and Samet, 2008).

Unrelated texts are all at distance 1 and would fall in every window. To avoid this, a virtual pivot
(the hub) is added at distance 1/2 from every set. The distance is still a metric, and the hub's
cell collects the sets that are not close to any other pivot.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from edgetally.llm.arrays import factorize, lengths_to_offsets, concat_ranges

NUM_PIVOTS = 16

_HUB_DISTANCE = 0.5
# Tolerance added to the windows to cover floating-point rounding errors.
_EPSILON = 1e-9


class Region:
    """A collection of non-empty sets of 64-bit elements, with the best pivot candidates first.

    ``classes`` maps each set to the first set in its currently known connected component.
    Initially, sets with the same label share a component.
    """

    def __init__(self, sets: Sequence[bytes], labels: np.ndarray, threshold: Fraction):
        self._threshold = threshold
        self._sizes = np.array([len(elements) // 8 for elements in sets], np.int64)
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        self._elements, unique_indices = factorize(np.frombuffer(b"".join(sets), "<u8"))
        self._marks = np.zeros(len(unique_indices), np.uint16)
        _, first_indices, inverse = np.unique(
            labels, return_index=True, return_inverse=True
        )
        self.classes = first_indices[inverse]

    def join(self) -> None:
        """Partition the region repeatedly until all connected components are found."""
        pending = [np.arange(len(self.classes))]
        while pending:
            members = pending.pop()
            _, component_ids, sizes = np.unique(
                self.classes[members], False, True, True
            )
            if len(sizes) > 1:
                # Only sets outside the largest component need to be used as pivots.
                in_largest = (component_ids == sizes.argmax()) & (sizes.max() > 1)
                members = members[np.argsort(in_largest, kind="stable")]
                cells = self.split(members, NUM_PIVOTS)
                is_cheaper = (
                    sum(len(cell) ** 2 for cell in cells)
                    < len(members[NUM_PIVOTS:]) ** 2
                )
                pending += cells if is_cheaper else [members[NUM_PIVOTS:]]

    def split(self, members: np.ndarray, num_pivots: int) -> list[np.ndarray]:
        """Link the first ``num_pivots`` members to their matches and partition the rest into cells.

        A pivot close to an earlier one gets no cell, since the two cells would be redundant.
        """
        distances, centres = self._link(members[:num_pivots], members), []
        for pivot, row in enumerate(distances):
            if (row[centres] >= _HUB_DISTANCE).all():
                centres.append(pivot)
        rest = members[num_pivots:]
        distances = np.vstack(
            (distances[centres, num_pivots:], np.full(len(rest), _HUB_DISTANCE))
        )
        nearest = distances.argmin(axis=0)
        max_dist = distances.min(axis=0) + 2 * float(1 - self._threshold) + _EPSILON
        return [
            rest[(nearest <= cell) & (row <= max_dist)]
            for cell, row in enumerate(distances)
        ]

    def _link(self, pivots: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Merge each pivot's component with those of its matches and return the distance matrix."""
        sizes = self._sizes[members]
        for bit, pivot in enumerate(pivots):
            self._marks[
                self._elements[self._starts[pivot] :][: self._sizes[pivot]]
            ] |= (1 << bit)
        elements = self._elements[concat_ranges(self._starts[members], sizes)]
        pivot_masks, self._marks[elements] = self._marks[elements], 0

        starts = lengths_to_offsets(sizes)[:-1]
        distances = []
        for bit, pivot in enumerate(pivots):
            overlap = np.add.reduceat(pivot_masks >> bit & 1, starts, dtype=np.int64)
            union = sizes + self._sizes[pivot] - overlap
            is_match = (
                overlap * self._threshold.denominator
                >= union * self._threshold.numerator
            )
            components = np.unique(self.classes[members[is_match]])
            if len(components) > 1:
                self.classes[np.isin(self.classes, components)] = components[0]
            distances.append(1 - overlap / union)
        return np.array(distances)
