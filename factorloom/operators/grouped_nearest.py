"""Nearest-neighbour search within each probe's group, such as among one user's items."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from factorloom.functions.arrays import (
    bounded_slices,
    spans_to_indices,
    to_matrix,
    unpack_lists,
)
from factorloom.functions.regions import exact_dot
from factorloom.functions.search import NO_ID, Catalogue, Probes
from factorloom.limits import task_count, task_rows
from factorloom.model import Vectors
from factorloom.operators.lookup import HotKeys, lookup
from factorloom.sources.scratch import materialize

_TILE_WEIGHT = 500
_MAX_DIRECT_PAIRS = 250_000
_NEAREST_SCHEMA = (
    "group_id bigint, id bigint, n_members bigint, match_id bigint, score double"
)


def find_nearest_in_group(
    probes: DataFrame, members: DataFrame, vectors: Vectors
) -> DataFrame:
    """Match rows of (group id, id) against the other members of the same group.

    Returns ``group_id``, ``id``, ``n_members`` considered, and the ``match_id`` with the highest
    dot product ``score`` (ties go to the lower id). Ids without a vector are ignored, and a probe
    whose group has no other member produces no row.

    Pairs are never expanded into rows. Each group is one tile that a task processes in memory. A
    large group is split by both probe and member into many tiles, whose results are then merged.
    """
    spark, rank = probes.sparkSession, vectors.rank
    tile_size = task_rows(spark, _TILE_WEIGHT)
    tagged = [
        df.toDF("group_id", "id").dropna().withColumn("is_probe", lit(is_probe))
        for df, is_probe in ((probes, True), (members, False))
    ]
    entries = materialize(tagged[0].unionByName(tagged[1]).distinct())
    large_groups = materialize(
        entries.frame.groupBy("group_id")
        .agg(
            expr("count_if(is_probe) AS probes"),
            expr("count_if(NOT is_probe) AS members"),
        )
        .selectExpr(
            "group_id",
            f"greatest(1, ceil(probes / {tile_size})) AS probe_cuts",
            f"greatest(1, ceil(members / {tile_size})) AS member_cuts",
            "probes * (member_cuts - 1) + members * (probe_cuts - 1) AS copies",
        )
        .filter("probe_cuts > 1 OR member_cuts > 1"),
        copies=expr("coalesce(sum(copies), 0)"),
    )

    hot_keys = HotKeys(entries.frame)
    assigned = vectors.attach(entries.frame, "id", hot_keys=hot_keys)
    assigned = lookup(
        assigned,
        large_groups.frame,
        "group_id",
        "left",
        rows=large_groups.rows,
        hot_keys=hot_keys,
    )
    assigned = assigned.fillna(1, ["probe_cuts", "member_cuts"])
    for side, is_side in (("probe", "is_probe"), ("member", "NOT is_probe")):
        hash_bucket = f"array(pmod(xxhash64(id), {side}_cuts))"
        all_buckets = f"sequence(0L, {side}_cuts - 1)"
        assigned = assigned.withColumn(
            f"{side}_cut", expr(f"explode(IF({is_side}, {hash_bucket}, {all_buckets}))")
        )

    tile_keys = ["group_id", "probe_cut", "member_cut"]
    tiles = (
        assigned.repartition(
            task_count(spark, entries.rows + large_groups.metrics["copies"], rank),
            *tile_keys,
        )
        .groupBy(*tile_keys)
        .agg(
            expr(
                "collect_list(struct(id, features)) FILTER (WHERE is_probe) AS probes"
            ),
            expr(
                "collect_list(struct(id, features)) FILTER (WHERE NOT is_probe) AS members"
            ),
        )
        .filter("size(probes) > 0 AND size(members) > 0")
    )
    matches = tiles.mapInArrow(
        lambda batches: _search_tiles(batches, rank), _NEAREST_SCHEMA
    )
    if large_groups.rows == 0:
        return matches
    return matches.groupBy("group_id", "id").agg(
        expr("sum(n_members) AS n_members"),
        expr("min_by(match_id, struct(-score, match_id)) AS match_id"),
        expr("max(score) AS score"),
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], rank: int
) -> Iterator[pa.RecordBatch]:
    """Score all small tiles in a batch together, and search each large tile separately."""
    for batch in batches:
        probe_ids, probes, probe_offsets = _unpack(batch["probes"], rank)
        member_ids, members, member_offsets = _unpack(batch["members"], rank)
        probe_counts = np.diff(probe_offsets)
        member_counts = np.diff(member_offsets)
        tile_idx = np.repeat(np.arange(batch.num_rows), probe_counts)
        n_members, match_ids = np.empty((2, len(probes)), np.int64)
        scores = np.empty(len(probes))
        is_large = probe_counts * member_counts > _MAX_DIRECT_PAIRS

        small_tile_rows = np.flatnonzero(~is_large[tile_idx])
        for span in bounded_slices(
            member_counts[tile_idx[small_tile_rows]], _MAX_DIRECT_PAIRS
        ):
            rows = small_tile_rows[span]
            sizes = member_counts[tile_idx[rows]]
            probe_idx = np.repeat(rows, sizes)
            starts = sizes.cumsum() - sizes
            member_idx = spans_to_indices(member_offsets[tile_idx[rows]], sizes)
            is_candidate = probe_ids[probe_idx] != member_ids[member_idx]
            pair_scores = np.where(
                is_candidate, exact_dot(probes[probe_idx], members[member_idx]), -np.inf
            )
            n_members[rows] = np.add.reduceat(is_candidate, starts, dtype=np.int64)
            scores[rows] = np.maximum.reduceat(pair_scores, starts)
            best_ids = np.where(
                pair_scores == scores[probe_idx], member_ids[member_idx], NO_ID
            )
            match_ids[rows] = np.minimum.reduceat(best_ids, starts)

        for tile in np.flatnonzero(is_large):
            probe_idx, member_idx = (
                slice(*offsets[tile : tile + 2])
                for offsets in (probe_offsets, member_offsets)
            )
            exclusions = {
                "excluded_rows": np.arange(probe_counts[tile]),
                "excluded_ids": probe_ids[probe_idx],
            }
            catalogue = Catalogue.of(member_ids[member_idx], members[member_idx])
            matches = catalogue.search(
                Probes.plain(probes[probe_idx])._replace(**exclusions), 1
            )
            scores[probe_idx], match_ids[probe_idx] = map(np.ravel, matches)
            n_members[probe_idx] = member_counts[tile] - np.isin(
                probe_ids[probe_idx], member_ids[member_idx]
            )

        columns = [
            batch["group_id"].take(tile_idx),
            probe_ids,
            n_members,
            match_ids,
            scores,
        ]
        names = ["group_id", "id", "n_members", "match_id", "score"]
        yield pa.record_batch(dict(zip(names, columns))).filter(n_members > 0)


def _unpack(column: pa.Array, rank: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    entries, offsets = unpack_lists(column)
    return (
        entries.field("id").to_numpy(),
        to_matrix(entries.field("features"), rank),
        offsets,
    )
