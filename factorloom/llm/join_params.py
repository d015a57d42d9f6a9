"""Jaccard join parameters and the bounds derived from the similarity threshold."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from factorloom.errors import InvalidSetting


@dataclass(frozen=True)
class JaccardBounds:
    """Overlap and prefix-filter bounds for a Jaccard threshold, in exact integer arithmetic."""

    threshold: Fraction

    def overlap(self, size_sum: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for two sets to match, given the sum of their sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-numerator * size_sum // (numerator + denominator))

    def prefix_length(self, size: int) -> int:
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // denominator + self.witnesses(size)

    @staticmethod
    def witnesses(size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum prefix overlap with any matching set of equal or greater size.

        Each required token beyond the first extends the prefix by one, and helps prune pairs that
        only have a phrase or a quotation in common.
        """
        return (size + 70) // 40


@dataclass(frozen=True)
class JoinParams:
    """Documents match if their sets of ``width``-word shingles meet the Jaccard ``threshold``.

    Similar sets are compared in groups of up to roughly ``group_sets`` sets and ``group_tokens``
    shingles. These two limits bound task memory and do not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    group_sets: int = 1536
    group_tokens: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            min(self.width, self.group_sets, self.group_tokens) < 1
            or not 0 < self.threshold <= 1
        ):
            raise InvalidSetting(f"out of range: {self}")

    @property
    def bounds(self) -> JaccardBounds:
        return JaccardBounds(Fraction(self.threshold).limit_denominator(10**6))
