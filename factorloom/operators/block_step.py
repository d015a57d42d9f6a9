"""One half-iteration of an alternating fit, run on a single block of the rating matrix.

A block receives the ``vectors`` of its partners (ids on the other side), solves for its own ids and
sends the results on. A hot id's ratings are split across blocks, so each block sends its partial
``sums`` to all blocks, which aggregate them and solve.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa

from factorloom.functions.arrays import run_start_mask, to_matrix
from factorloom.functions.ratings import OTHER_SIDE, PRODUCT, USER
from factorloom.operators.blocks import (
    BlockPartitioning,
    BlockMessage,
    BlockMessages,
    pack,
)

# Report kinds. Reports are forwarded with the other messages until the last step completes.
VECTORS = "report vectors"
ERRORS = "report errors"
_RATINGS_AT_ONCE, _IDS_AT_ONCE = 1 << 12, 1 << 15


class UpdateRule(Protocol):
    """Computes one model's vectors of size ``rank`` from ``n_terms`` sums over ratings."""

    rank: int
    n_terms: int
    unseen: range
    needs_gram: bool

    def first(self, ids: np.ndarray) -> np.ndarray:
        """Return the initial user vectors."""

    def terms(self, partners: np.ndarray, ratings: np.ndarray) -> np.ndarray:
        """Return the terms to sum. Both ``partners`` and the result have one column per rating."""

    def solve(
        self, counts: np.ndarray, sums: np.ndarray, gram: np.ndarray
    ) -> np.ndarray:
        """Solve for each id's vector. ``gram`` is the other side's full Gram matrix, if needed."""


class _SolvedVectors(NamedTuple):
    """Ids with their rating counts and vectors. An id without ratings has a zero vector."""

    ids: np.ndarray
    counts: np.ndarray
    vectors: np.ndarray


class _PartnerVectors(NamedTuple):
    """The other side's vectors by local index, with an availability mask and the hot subset.

    A step that computes errors gets every fitted partner vector; others get only those for training.
    """

    vectors: np.ndarray
    known: np.ndarray
    gram: np.ndarray
    hot: _SolvedVectors | None = None


@dataclass(frozen=True)
class Step:
    """Solves for one ``side`` of multiple models, and emits the requested ``report``, if any."""

    blocking: BlockPartitioning
    rules: Sequence[UpdateRule]
    side: str
    iteration: int = 0
    report: str | None = None
    is_first: bool = False
    is_last: bool = False

    def solve(
        self, block: int, layout: BlockMessages, received: pa.Table
    ) -> Iterator[BlockMessage]:
        inbox = BlockMessages(received)
        yield from _forward_messages(received, "report")
        for model_id, rule in enumerate(self.rules):
            partners = self._partners(layout, inbox, model_id)
            local, hot_sums = self._solve_own(layout, rule, partners)
            if self.report:
                yield from self._report(block, layout, inbox, model_id, local, partners)
            del partners
            if not self.is_last:
                yield from self._to_all(block, f"{self.side} sums", model_id, hot_sums)
                yield from self._send(block, layout, model_id, local)

    def share_sums(
        self, block: int, layout: BlockMessages, received: pa.Table
    ) -> Iterator[BlockMessage]:
        """Forward all messages and add partial sums, so that this side can report its hot ids."""
        inbox = BlockMessages(received)
        yield from _forward_messages(received)
        for model_id, rule in enumerate(self.rules):
            _, hot_sums = self._solve_own(
                layout, rule, self._partners(layout, inbox, model_id)
            )
            yield from self._to_all(block, f"{self.side} sums", model_id, hot_sums)

    def start(
        self, block: int, layout: BlockMessages, overrides: pa.Table
    ) -> Iterator[BlockMessage]:
        """Send initial vectors from ``overrides`` (``id``, ``features``), or else from the rule."""
        ids = np.concatenate(
            [np.empty(0, np.int64), *(ids for ids, *_ in layout.read("ratings"))]
        )

        def init_vectors(rule: UpdateRule, ids: np.ndarray) -> _SolvedVectors:
            vectors = rule.first(ids)
            if overrides.num_rows:
                _, local_idx, override_idx = np.intersect1d(
                    ids, overrides["id"].to_numpy(), return_indices=True
                )
                vectors[local_idx] = to_matrix(overrides["features"], rule.rank)[
                    override_idx
                ]
            return _SolvedVectors(ids, np.ones(len(ids), np.int64), vectors)

        for model_id, rule in enumerate(self.rules):
            hot = init_vectors(rule, self.blocking.hot[self.side])
            yield from self._to_all(block, "hot start", model_id, hot)
            yield from self._send(block, layout, model_id, init_vectors(rule, ids))

    def _partners(
        self, layout: BlockMessages, inbox: BlockMessages, model_id: int
    ) -> _PartnerVectors:
        rule = self.rules[model_id]
        other_side = OTHER_SIDE[self.side]
        gram = np.zeros((rule.rank, rule.rank))
        if self.is_first:
            cold_ids = (deltas.cumsum() for (deltas,) in layout.read("partners"))
            ids = np.concatenate([*cold_ids, self.blocking.hot[other_side]])
            vectors = np.empty((len(ids), rule.rank))
            for offset in range(0, len(ids), _IDS_AT_ONCE):
                vectors[offset : offset + _IDS_AT_ONCE] = rule.first(
                    ids[offset : offset + _IDS_AT_ONCE]
                )
            return _PartnerVectors(vectors, np.ones(len(vectors), bool), gram)
        hot = self._solve_hot(inbox, other_side, model_id)
        size = sum(size for (size,) in inbox.read("sizes", model_id)) + len(hot.ids)
        vectors = np.zeros((size, rule.rank))
        known = np.empty(size, bool)
        offset = 0
        for chunk_vectors, chunk_known in inbox.read("vectors", model_id):
            chunk = slice(offset, offset + len(chunk_known))
            vectors[chunk][chunk_known], known[chunk] = chunk_vectors, chunk_known
            offset = chunk.stop
        vectors[offset:], known[offset:] = hot.vectors, hot.counts > 0
        if rule.needs_gram:
            gram = sum(
                (block_gram for (block_gram,) in inbox.read("gram", model_id)),
                _gram(hot.vectors),
            )
        return _PartnerVectors(vectors, known, gram, hot)

    def _solve_hot(
        self, inbox: BlockMessages, side: str, model_id: int
    ) -> _SolvedVectors:
        if initial := next(inbox.read("hot start", model_id), None):
            return _SolvedVectors(*initial)
        rule = self.rules[model_id]
        ids = self.blocking.hot[side]
        gram = None
        counts = np.zeros(len(ids), np.int64)
        sums = np.zeros((len(ids), rule.n_terms))
        for partial_counts, partial_sums, gram in inbox.read(f"{side} sums", model_id):
            counts = counts + partial_counts
            sums = sums + partial_sums
        return _SolvedVectors(
            ids, counts, _solve_where(counts > 0, rule, counts, sums, gram)
        )

    def _solve_own(
        self, layout: BlockMessages, rule: UpdateRule, partners: _PartnerVectors
    ) -> tuple[_SolvedVectors, tuple]:
        """Return the block's solved vectors (zero for hot ids) and its partial sums for hot ids."""
        hot_ids = self.blocking.hot[self.side]
        hot_counts = np.zeros(len(hot_ids), np.int64)
        hot_sums = np.zeros((len(hot_ids), rule.n_terms))
        solved = [(hot_ids[:0], hot_counts[:0], np.empty((0, rule.rank)))]
        is_training = _training_part_mask(layout, rule)
        for ids, lengths, partner_idx, ratings, part_codes in layout.ratings():
            rows = (
                slice(None)
                if is_training.all()
                else np.flatnonzero(is_training[part_codes])
            )
            owner_idx = np.repeat(np.arange(len(ids)), lengths)[rows]
            counts = np.bincount(owner_idx, minlength=len(ids))
            sums = _accumulate_sums(
                rule,
                len(ids),
                owner_idx,
                partners.vectors,
                partner_idx[rows],
                ratings[rows],
            )
            is_hot = np.isin(ids, hot_ids)
            hot_idx = hot_ids.searchsorted(ids[is_hot])
            hot_counts[hot_idx], hot_sums[hot_idx] = counts[is_hot], sums[is_hot]
            counts[is_hot] = 0
            vectors = _solve_where(counts > 0, rule, counts, sums, partners.gram)
            solved.append((ids, counts, vectors))
        return _SolvedVectors(*map(np.concatenate, zip(*solved))), (
            hot_counts,
            hot_sums,
            partners.gram,
        )

    def _send(
        self, block: int, layout: BlockMessages, model_id: int, local: _SolvedVectors
    ) -> Iterator[BlockMessage]:
        """Send vectors. A block with only held-out ratings for an id needs it just for evaluation."""
        known = local.counts > 0
        is_evaluating = self.side == PRODUCT and self.report == ERRORS
        last_training_part = np.flatnonzero(
            _training_part_mask(layout, self.rules[model_id])
        ).max(initial=-1)
        for target, (route, earliest_part) in layout.numbered("routes"):
            should_send = known[route] & (
                is_evaluating | (earliest_part <= last_training_part)
            )
            data = pack(local.vectors.take(route[should_send], axis=0), should_send)
            yield BlockMessage(target, "vectors", model_id, block, data)
            yield BlockMessage(target, "sizes", model_id, block, pack(len(route)))
        if self.rules[model_id].needs_gram:
            cold_vectors = local.vectors[
                ~np.isin(local.ids, self.blocking.hot[self.side])
            ]
            yield from self._to_all(block, "gram", model_id, [_gram(cold_vectors)])

    def _to_all(
        self, block: int, kind: str, model_id: int, arrays: Sequence
    ) -> Iterator[BlockMessage]:
        data = pack(*arrays)
        return (
            BlockMessage(target, kind, model_id, block, data)
            for target in range(self.blocking.count)
        )

    def _report(
        self,
        block: int,
        layout: BlockMessages,
        inbox: BlockMessages,
        model_id: int,
        local: _SolvedVectors,
        partners: _PartnerVectors,
    ) -> Iterator[BlockMessage]:
        """Emit reports. Both sides' hot ids are complete in the user step; block 0 reports them."""
        to_report = [(self.side, local)]
        if self.side == USER:
            hot = self._solve_hot(inbox, USER, model_id)
            to_report += [(USER, hot), (PRODUCT, partners.hot)] if block == 0 else []
            if self.report == ERRORS:
                for columns in _compute_errors(layout, local, hot, partners):
                    yield BlockMessage(
                        block, ERRORS, model_id, self.iteration, pack(*columns)
                    )
        for side, solved in to_report:
            if self.report == VECTORS:
                data = pack(*(column[solved.counts > 0] for column in solved))
            else:
                data = pack(
                    (solved.counts * np.square(solved.vectors).sum(axis=1)).sum()
                )
            yield BlockMessage(
                block, f"{self.report} {side}", model_id, self.iteration, data
            )


def _forward_messages(received: pa.Table, prefix: str = "") -> Iterator[BlockMessage]:
    for row, kind in enumerate(received["kind"].to_pylist()):
        if kind.startswith(prefix):
            yield BlockMessage(
                *(received[name][row].as_py() for name in BlockMessage._fields)
            )


def _training_part_mask(layout: BlockMessages, rule: UpdateRule) -> np.ndarray:
    """Return a boolean mask of the block's parts that the rule trains on."""
    (parts,) = next(layout.read("parts"), [np.empty(0, np.int64)])
    return (parts < rule.unseen.start) | (parts >= rule.unseen.stop)


def _gram(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ni,nj->ij", vectors, vectors)


def _accumulate_sums(
    rule: UpdateRule,
    n_ids: int,
    owner_idx: np.ndarray,
    vectors: np.ndarray,
    partner_idx: np.ndarray,
    ratings: np.ndarray,
) -> np.ndarray:
    """Sum the rule's terms per id. The ratings must be sorted by ``owner_idx``."""
    sums = np.zeros((n_ids, rule.n_terms))
    for start in range(0, len(owner_idx), _RATINGS_AT_ONCE):
        batch = slice(start, start + _RATINGS_AT_ONCE)
        partners = np.ascontiguousarray(vectors.take(partner_idx[batch], axis=0).T)
        terms = rule.terms(partners, ratings[batch].astype(np.float64))
        starts = np.flatnonzero(run_start_mask(owner_idx[batch]))
        sums[owner_idx[batch][starts]] += np.add.reduceat(terms, starts, axis=1).T
    return sums


def _solve_where(
    mask: np.ndarray,
    rule: UpdateRule,
    counts: np.ndarray,
    sums: np.ndarray,
    gram: np.ndarray,
) -> np.ndarray:
    vectors = np.zeros((len(counts), rule.rank))
    if mask.any():
        vectors[mask] = rule.solve(counts[mask], sums[mask], gram)
    return vectors


def _compute_errors(
    layout: BlockMessages,
    local: _SolvedVectors,
    hot: _SolvedVectors,
    partners: _PartnerVectors,
) -> Iterator[tuple]:
    """For each chunk, yield the parts and their scored count, squared error, mean and scatter."""
    for (parts,) in layout.read("parts"):
        for ids, lengths, partner_idx, ratings, part_codes in layout.ratings():
            local_idx = local.ids.searchsorted(ids)
            is_hot = np.isin(ids, hot.ids)
            counts = local.counts[local_idx]
            vectors = local.vectors[local_idx]
            hot_idx = hot.ids.searchsorted(ids[is_hot])
            counts[is_hot], vectors[is_hot] = hot.counts[hot_idx], hot.vectors[hot_idx]
            owner_idx = np.repeat(np.arange(len(ids)), lengths)
            rows = np.flatnonzero((counts > 0)[owner_idx] & partners.known[partner_idx])
            owner_idx = owner_idx[rows]
            partner_idx = partner_idx[rows]
            part_codes = part_codes[rows]
            ratings = ratings[rows].astype(np.float64)
            scores = np.empty(len(rows))
            for start in range(0, len(rows), _RATINGS_AT_ONCE):
                batch = slice(start, start + _RATINGS_AT_ONCE)
                pairs = vectors.take(owner_idx[batch], 0), partners.vectors.take(
                    partner_idx[batch], 0
                )
                scores[batch] = np.einsum("ni,ni->n", *pairs)
            n_scored = np.bincount(part_codes, minlength=len(parts))
            squared_error = np.bincount(
                part_codes, np.square(ratings - scores), len(parts)
            )
            mean = np.bincount(part_codes, ratings, len(parts)) / np.maximum(
                n_scored, 1
            )
            scatter = np.bincount(
                part_codes, np.square(ratings - mean[part_codes]), len(parts)
            )
            yield tuple(
                column[n_scored > 0]
                for column in (parts, n_scored, squared_error, mean, scatter)
            )
