"""Deterministic sampling by key hash, independent of row order, partitioning and retries."""

from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

from factorloom.errors import InvalidSetting

DEFAULT_SEED = 42

_XXHASH_SEED = 42
_XXHASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def uniform(key: str, *seeds: int, scale: float = 1.0) -> Column:
    """Return a uniform value in ``[0, scale)`` determined by the key and seeds."""
    hash_expr = f"xxhash64({', '.join(f'{seed}L' for seed in seeds)}, {key})"
    return expr(f"shiftrightunsigned({hash_expr}, 11) * {scale / 2**53!r}D")


def uniform_of_ids(ids: np.ndarray, *seeds: int, scale: float = 1.0) -> np.ndarray:
    """Compute :func:`uniform` in NumPy for 64-bit ids, for use in executor-side code."""
    return (hash_ids(ids, *seeds) >> 11) * (scale / 2**53)


def hash_ids(ids: np.ndarray, *seeds: int) -> np.ndarray:
    """Compute the unsigned xxHash64 of the seeds and each 64-bit id; each hash seeds the next."""
    p1, p2, p3, p4, p5 = map(np.uint64, _XXHASH_PRIMES)
    state = np.array([_XXHASH_SEED], np.uint64)
    for values in (*([seed] for seed in seeds), ids):
        lane = np.asarray(values, np.int64).view(np.uint64) * p2
        state = (state + p5 + 8) ^ ((lane << 31 | lane >> 33) * p1)
        state = (state << 27 | state >> 37) * p1 + p4
        state = (state ^ state >> 33) * p2
        state = (state ^ state >> 29) * p3
        state ^= state >> 32
    return state


def assign_random_label(key: str, weights: Mapping[str, float], seed: int) -> Column:
    """Assign each key a label with probability proportional to the label's weight."""
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise InvalidSetting(
            f"weights must not be negative or all zero: {dict(weights)}"
        )
    sample = uniform(key, seed) * total_weight
    *labels, last_label = weights
    bounds = zip(labels, accumulate(weights.values()))
    return coalesce(
        *(when(sample < bound, label) for label, bound in bounds), lit(last_label)
    )
