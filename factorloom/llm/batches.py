"""Vectorised text processing for executor-side code."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.functions.arrays import bounded_slices

# Intermediate arrays are roughly 20 times the size of the input text.
SLICE_BYTES = 2 << 20


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``target_bytes`` each, without splitting any text."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets; string i spans ``offsets[i]:offsets[i + 1]``."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded non-empty words or lines from a batch of texts, in original order."""

    values: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> "Pieces":
        pieces = lists.flatten()
        is_non_empty = pc.greater(pc.binary_length(pieces), 0)
        encoded = pieces.filter(is_non_empty).dictionary_encode()
        row_indices = pc.list_parent_indices(lists).filter(is_non_empty).to_numpy()
        counts = np.bincount(row_indices, minlength=len(lists))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), row_indices, counts)


def split_lowercase_words(texts: pa.Array) -> Pieces:
    """Lowercase ASCII letters and split the texts into words on ASCII whitespace."""
    return Pieces.of(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
