"""Candidate generation for the Jaccard join: find the set families that may contain a similar pair.

Two similar sets must share several prefix tokens (witnesses), early enough in both sets for the
required overlap to remain reachable. Sets that frequently co-occur in posting lists are first
grouped into families. The inverted index then has one entry per family and token, so posting lists
stay short even if a third of the corpus consists of near-duplicates of one text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, expr, posexplode, struct

from factorloom.functions.arrays import (
    bounded_slices,
    run_start_mask,
    spans_to_indices,
    unpack_lists,
)
from factorloom.llm.join_params import JaccardBounds
from factorloom.operators.lookup import lookup
from factorloom.sources.scratch import materialize

# Set sizes within a family differ by less than this factor.
_SIZE_BAND_RATIO = 1.25
# With this many sets in a posting list, comparing them as one family is cheaper than generating
# pairs, whether or not they are similar.
_LONG_LIST_THRESHOLD = 64
_PAIRS_PER_BATCH = 1 << 20
_SHARED_ENTRY_SCHEMA = (
    "token long, set_id long, size long, room long, witnesses long, band long, anchor long,"
    " crowd long, is_cut boolean"
)


@dataclass(frozen=True)
class Candidates:
    """Candidate sets and family pairs for the Jaccard join.

    ``members`` holds the ``set_id``, ``size`` and ``family`` of every set that may have a match.
    Each similar pair lies within one family or spans families ``a`` and ``b`` of a row in ``pairs``.
    """

    members: DataFrame
    pairs: DataFrame


def find_candidates(sets: DataFrame, bounds: JaccardBounds) -> Candidates:
    """Find candidates in distinct sets (``set_id``, ``size``, ``prefix``), with no false negatives."""
    entries = sets.select(
        "set_id", "size", posexplode("prefix").alias("position", "token")
    )
    # Unlike hash partitioning, range partitioning splits a hot token's posting list evenly.
    sorted_entries = entries.repartitionByRange("token", "set_id").sortWithinPartitions(
        "token"
    )
    shared_entries = materialize(
        sorted_entries.mapInArrow(_drop_singleton_entries, _SHARED_ENTRY_SCHEMA)
    ).frame
    members = materialize(_form_families(shared_entries))

    posting_lists = (
        lookup(shared_entries, members.frame.drop("size"), "set_id", rows=members.rows)
        .groupBy("token", "family")
        .agg(F.min("size").alias("size"), F.max("room").alias("room"))
        .groupBy("token")
        .agg(collect_list(struct("family", "size", "room")).alias("entries"))
        .filter("size(entries) > 1")
    )
    pairs = materialize(
        posting_lists.mapInArrow(
            lambda batches: _probe_posting_lists(batches, bounds),
            "a long, b long, needed long",
        )
        .groupBy("a", "b")
        .agg(expr("count(*) >= min(needed) AS witnessed"))
        .filter("witnessed")
        .select("a", "b")
    )
    return Candidates(members.frame, pairs.frame)


def _drop_singleton_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop single-entry posting lists, which account for most entries.

    ``room`` is the largest overlap for which an entry can still be a witness; it decreases with
    position. ``anchor`` is the minimum set id and ``crowd`` the set count for the same token and
    size ``band``. ``is_cut`` flags a batch's first and last lists, which may continue in another.
    """
    for batch in batches:
        is_list_start = run_start_mask(batch["token"].to_numpy())
        is_singleton = is_list_start & np.r_[is_list_start[1:], False]
        is_singleton[:1] = False
        set_id, size, position, token = (
            c.to_numpy() for c in batch.filter(~is_singleton).columns
        )

        band = (np.log(size) / np.log(_SIZE_BAND_RATIO)).astype(np.int64)
        order = np.lexsort((set_id, band, token))
        is_run_start = run_start_mask(token[order], band[order])
        run_id = np.empty_like(order)
        run_id[order] = np.cumsum(is_run_start) - 1
        yield pa.record_batch(
            {
                "token": token,
                "set_id": set_id,
                "size": size,
                "room": size - position + JaccardBounds.witnesses(size) - 1,
                "witnesses": JaccardBounds.witnesses(size),
                "band": band,
                "anchor": set_id[order][is_run_start][run_id],
                "crowd": np.bincount(run_id)[run_id],
                "is_cut": (token == token[:1]) | (token == token[-1:]),
            }
        )


def _form_families(shared_entries: DataFrame) -> DataFrame:
    """Assign each set to the smallest anchor found in enough of its posting lists or in a long one.

    The assignment only affects how work is distributed, never which matches are found.
    """
    boundary_stats = materialize(
        shared_entries.filter("is_cut")
        .groupBy("token", "band")
        .agg(expr("min(anchor) AS whole_anchor"), expr("count(*) AS whole_crowd"))
    )
    has_support = f"count(*) >= min(witnesses) OR max(coalesce(whole_crowd, crowd)) >= {_LONG_LIST_THRESHOLD}"
    return (
        lookup(
            shared_entries,
            boundary_stats.frame,
            ["token", "band"],
            "left",
            rows=boundary_stats.rows,
        )
        .groupBy("set_id", "size", coalesce("whole_anchor", "anchor").alias("named"))
        .agg(expr(has_support).alias("is_backed"))
        .groupBy("set_id", "size")
        .agg(expr("min(IF(is_backed, named, set_id)) AS family"))
    )


def _probe_posting_lists(
    batches: Iterator[pa.RecordBatch], bounds: JaccardBounds
) -> Iterator[pa.RecordBatch]:
    """Yield the family pairs in each posting list that pass the length and position filters.

    Each list is split into blocks of equal set size, sorted by position. An entry probes only the
    blocks that pass the length filter. The required overlap is constant within a block, so the scan
    stops at the first entry whose ``room`` is below it.
    """
    for batch in batches:
        entries, offsets = unpack_lists(batch["entries"])
        list_id = np.repeat(np.arange(len(batch)), np.diff(offsets))
        family, size, max_overlap = (field.to_numpy() for field in entries.flatten())
        order = np.lexsort((-max_overlap, size, list_id))
        family = family[order]
        size = size[order]
        max_overlap = max_overlap[order]

        block_key = list_id << 32 | size
        is_block_start = run_start_mask(block_key)
        block_starts = np.flatnonzero(is_block_start)
        entry_block = np.cumsum(is_block_start) - 1
        position_key = (entry_block << 32) - max_overlap
        min_size = (size * (float(bounds.threshold) / _SIZE_BAND_RATIO)).astype(
            np.int64
        )
        first_block = np.searchsorted(block_key[block_starts], list_id << 32 | min_size)

        max_candidates = np.arange(len(size)) - block_starts[first_block] + 1
        for chunk in bounded_slices(max_candidates, _PAIRS_PER_BATCH):
            block_counts = entry_block[chunk] - first_block[chunk] + 1
            probe = np.repeat(np.arange(chunk.start, chunk.stop), block_counts)
            block = spans_to_indices(first_block[chunk], block_counts)
            start = block_starts[block]
            required_overlap = bounds.overlap(size[probe] + size[start])
            end = np.searchsorted(
                position_key, (block << 32) - required_overlap, side="right"
            )
            pair_counts = np.where(
                max_overlap[probe] >= required_overlap,
                np.minimum(end, probe) - start,
                0,
            )

            left = np.repeat(family[probe], pair_counts)
            right = family[spans_to_indices(start, pair_counts)]
            required_witnesses = np.repeat(
                np.minimum(bounds.witnesses(size[start]), required_overlap), pair_counts
            )
            yield pa.record_batch(
                {
                    "a": np.minimum(left, right),
                    "b": np.maximum(left, right),
                    "needed": required_witnesses,
                }
            )
