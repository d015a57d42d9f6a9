"""A generalised additive model with pairwise interactions for binary classification.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(2013). The log-odds are a sum of lookup table entries, one per binned feature and one per selected
pair, so each table is interpretable and scoring needs only lookups and additions.
"""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for cyclic gradient boosting.

    Each of the ``cycles`` adds a depth-2 tree to every feature's table in turn. The top ``pairs``
    feature pairs that best explain the residuals then get their own tables, boosted for
    ``pair_cycles``. ``damping`` is the L2 regularisation that shrinks leaves with little support.
    """

    bins: int = 64
    cycles: int = 60
    pairs: int = 6
    pair_cycles: int = 20
    learning_rate: float = 0.05
    damping: float = 2.0


@dataclass(frozen=True)
class AdditiveModel:
    """Per-feature bin ``edges`` and lookup ``tables``, each with an axis per feature in its key."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return bin indices with shape ``(n_features, n_samples)``."""
        return np.array(
            [np.searchsorted(*pair) for pair in zip(self.edges, features.T)]
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[list(term)])]
        return _logistic(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit by minimising log loss on labels in [0, 1]. With no training rows, every score is 0.5."""
    edges = [_bin_edges(column, params.bins) for column in features.T]
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = AdditiveModel(edges, intercept, {})
    bins = model.bins(features)
    log_odds = np.full(len(labels), intercept)

    def get_shape(term: Term) -> tuple[int, ...]:
        return tuple(len(edges[feature]) + 1 for feature in term)

    def get_cell_indices(term: Term) -> np.ndarray:
        return np.ravel_multi_index(bins[list(term)], get_shape(term))

    def build_histogram(term: Term, cell_indices: np.ndarray) -> np.ndarray:
        """Sum the negative gradient and the Hessian of the loss in each cell."""
        probs = _logistic(log_odds)
        n_cells = int(np.prod(get_shape(term)))
        sums = [
            np.bincount(cell_indices, w, n_cells)
            for w in (labels - probs, probs * (1 - probs))
        ]
        return np.reshape(sums, (2, *get_shape(term)))

    def boost(terms: list[Term], cycles: int) -> None:
        cells_by_term = {term: get_cell_indices(term) for term in terms}
        for term in terms * cycles:
            leaves, _ = _fit_tree(
                build_histogram(term, cells_by_term[term]), 2, params.damping
            )
            step = params.learning_rate * leaves
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step.ravel()[cells_by_term[term]]

    def score_interaction(pair: Term) -> float:
        return _fit_tree(
            build_histogram(pair, get_cell_indices(pair)), 2, params.damping
        )[1]

    splittable_features = [
        feature for feature, bin_edges in enumerate(edges) if len(bin_edges)
    ]
    boost([(feature,) for feature in splittable_features], params.cycles)
    ranked_pairs = sorted(
        combinations(splittable_features, 2), key=score_interaction, reverse=True
    )
    boost(ranked_pairs[: params.pairs], params.pair_cycles)
    return model


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return approximate quantile bin edges, each the midpoint of two adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    indices = np.unique(
        np.searchsorted(np.cumsum(counts), np.arange(1, bins) * len(values) / bins)
    )
    indices = indices[indices < len(distinct) - 1]
    return (distinct[indices] + distinct[indices + 1]) / 2


def _fit_tree(hist: np.ndarray, depth: int, damping: float) -> tuple[np.ndarray, float]:
    """Fit a shallow tree to a histogram and return each cell's Newton step and the total gain.

    A single feature is split greedily. For a pair, splits on both features are searched jointly,
    because a pure interaction yields no gain from the first split alone.
    """
    neg_gradient, hessian = hist.reshape(2, -1).sum(axis=1)
    if depth == 0 or min(hist.shape[1:]) < 2:
        step = neg_gradient / (hessian + damping)
        return np.full(hist.shape[1:], step), neg_gradient * step

    if hist.ndim == 2:
        cumsum = hist.cumsum(axis=1)
        children = [cumsum[:, :-1], cumsum[:, -1:] - cumsum[:, :-1]]
    else:
        cumsum = hist.cumsum(axis=1).cumsum(axis=2)
        top_left = cumsum[:, :-1, :-1]
        top = cumsum[:, :-1, -1:]
        left = cumsum[:, -1:, :-1]
        children = [
            top_left,
            top - top_left,
            left - top_left,
            cumsum[:, -1:, -1:] - top - left + top_left,
        ]
    gains = sum(child[0] ** 2 / (child[1] + damping) for child in children)
    splits = np.unravel_index(np.argmax(gains), gains.shape)

    leaves, gain = np.empty(hist.shape[1:]), 0.0
    for region in product(
        *((slice(split + 1), slice(split + 1, None)) for split in splits)
    ):
        leaves[region], child_gain = _fit_tree(
            hist[:, *region], depth - len(splits), damping
        )
        gain += child_gain
    return leaves, gain
