"""Verification phase of the Jaccard join, using delta encoding against a highly similar set.

A group of near-duplicates is stored as one full set, the pivot, plus each member's delta: its
symmetric difference from the pivot. Only pivots are compared in full. Each delta token then adjusts
the pivots' distance by +1 if the pivots agree on it and -1 if they do not. A token in both sets'
deltas leaves the distance unchanged. Sets close enough to the same pivot form its core and are
guaranteed to match one another, so they need no comparison.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from factorloom.llm.join_params import JaccardBounds

_TOKENS_PER_BATCH = 2048


class DeltaGroup(NamedTuple):
    """A group of token sets, delta-encoded against a pivot.

    ``ids``, ``copies`` and ``sizes`` have one entry per set. ``owners`` maps each token in
    ``deltas`` to the index of its set.
    """

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    pivot: np.ndarray
    deltas: np.ndarray
    owners: np.ndarray

    @classmethod
    def of_sets(
        cls, ids: np.ndarray, copies: np.ndarray, sets: list[np.ndarray]
    ) -> "DeltaGroup":
        """Build a group, choosing pivot tokens by majority vote to approximate the original set."""
        tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
        pivot = tokens[2 * counts > len(sets)]
        deltas = [
            np.setxor1d(pivot, token_set, assume_unique=True) for token_set in sets
        ]
        set_indices = np.repeat(np.arange(len(sets)), list(map(len, deltas)))
        signed_arrays = pivot.view(np.int64), np.concatenate(deltas).view(np.int64)
        return cls(
            ids, copies, np.array(list(map(len, sets))), *signed_arrays, set_indices
        )

    @classmethod
    def of_row(cls, row: pa.StructScalar) -> "DeltaGroup":
        return cls(*(row[name].values.to_numpy() for name in cls._fields))

    def is_core(self, bounds: JaccardBounds) -> np.ndarray:
        """Return a mask of the sets within half the maximum match distance of the pivot."""
        n_deltas = np.bincount(self.owners, minlength=len(self.ids))
        return self.sizes - n_deltas >= bounds.overlap(2 * self.sizes)

    def only(self, mask: np.ndarray) -> "DeltaGroup":
        set_fields = self.ids[mask], self.copies[mask], self.sizes[mask]
        delta_mask = mask[self.owners]
        new_indices = np.cumsum(mask) - 1
        return DeltaGroup(
            *set_fields,
            self.pivot,
            self.deltas[delta_mask],
            new_indices[self.owners[delta_mask]]
        )


def summarise_links(
    left: DeltaGroup, right: DeltaGroup, bounds: JaccardBounds
) -> Iterator[np.ndarray]:
    """Yield rows of set id, connected component label and number of linked documents.

    Pass the same group twice to find the links within it. Individual pairs never leave the task.
    """
    size_sums = left.sizes[:, None] + right.sizes
    adjacency = size_sums - _hamming_distances(left, right) >= 2 * bounds.overlap(
        size_sums
    )
    left_labels, right_labels = _label_bipartite_components(adjacency, left.ids)
    if left is right:
        np.fill_diagonal(adjacency, False)
    else:
        rows = np.column_stack([right.ids, right_labels, left.copies @ adjacency])
        yield rows[adjacency.any(axis=0)]
    yield np.column_stack([left.ids, left_labels, adjacency @ right.copies])[
        adjacency.any(axis=1)
    ]


def _hamming_distances(left: DeltaGroup, right: DeltaGroup) -> np.ndarray:
    """Compute the size of the symmetric difference for every pair of sets."""
    pivot_diff = np.setxor1d(left.pivot, right.pivot, assume_unique=True)

    def get_signs(tokens: np.ndarray) -> np.ndarray:
        return np.where(np.isin(tokens, pivot_diff), -1, 1).astype(np.float32)

    def sum_adjustments(group: DeltaGroup) -> np.ndarray:
        return np.bincount(
            group.owners, get_signs(group.deltas), len(group.ids)
        ).astype(np.int32)

    distances = (
        len(pivot_diff) + sum_adjustments(left)[:, None] + sum_adjustments(right)
    )
    if left is right:
        tokens, counts = np.unique(left.deltas, return_counts=True)
        shared_tokens = tokens[counts > 1]
    else:
        shared_tokens = np.intersect1d(left.deltas, right.deltas)
    for start in range(0, len(shared_tokens), _TOKENS_PER_BATCH):
        tokens = shared_tokens[start : start + _TOKENS_PER_BATCH]
        double_counted = (
            _incidence_matrix(left, tokens) * get_signs(tokens)
        ) @ _incidence_matrix(right, tokens).T
        distances -= 2 * double_counted.astype(np.int32)
    if left is right:
        np.fill_diagonal(distances, 0)
    return distances


def _incidence_matrix(group: DeltaGroup, tokens: np.ndarray) -> np.ndarray:
    """Build a 0/1 matrix marking which of the sorted ``tokens`` are in each set's delta."""
    columns = np.searchsorted(tokens, group.deltas)
    present = tokens.take(columns, mode="clip") == group.deltas
    matrix = np.zeros((len(group.ids), len(tokens)), np.float32)
    matrix[group.owners[present], columns[present]] = 1
    return matrix


def _label_bipartite_components(
    adjacency: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with a row id from its connected component, or -1 if isolated."""
    row_labels = np.full(adjacency.shape[0], -1)
    column_labels = np.full(adjacency.shape[1], -1)
    for seed in np.flatnonzero(adjacency.any(axis=1)):
        rows = [seed] if row_labels[seed] < 0 else []
        while len(rows):
            row_labels[rows] = ids[seed]
            columns = adjacency[rows].any(axis=0) & (column_labels < 0)
            column_labels[columns] = ids[seed]
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_labels < 0))
    return row_labels, column_labels
