"""The k-core of the rating graph: the largest subgraph in which every node has degree >= k."""

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from factorloom.functions.ratings import (
    PAIR_KEYS,
    PRODUCT,
    SIDE_KEYS,
    USER,
    by_side,
    select_side,
)
from factorloom.limits import task_rows
from factorloom.operators.components import label_components
from factorloom.operators.lookup import HotKeys, lookup
from factorloom.sources.scratch import MaterializedTable, materialize

_DEGREE_COLUMNS = {USER: "user_degree", PRODUCT: "item_degree"}
# Nodes with a degree up to this multiple of the minimum degree form the fringe.
_FRINGE = 3
_CASCADE_WEIGHT = 25


def find_k_core(pairs: DataFrame, least: int) -> DataFrame:
    """Find the distinct pairs left after repeatedly pruning nodes with degree below ``least``.

    Returns ``user_id``, ``item_id``, ``user_degree`` and ``item_degree``. Pruning a node lowers its
    neighbours' degrees, which can cascade along a chain. To avoid a full pass for each edge of such
    a chain, each pass also propagates removals through the graph's low-degree fringe in memory.
    Iteration stops when a pass finds nothing to prune.
    """
    edges = materialize(pairs.select(*PAIR_KEYS).distinct()).frame
    hot_keys = HotKeys(edges)
    in_fringe = f"degree BETWEEN {least} AND {_FRINGE * least}"
    remaining_edges = edges
    while True:
        nodes = materialize(
            by_side(remaining_edges)
            .groupBy("side", "id")
            .agg(expr("count(*) AS degree")),
            weak=expr(f"count_if(degree < {least})"),
            fringe=expr(f"count_if({in_fringe})"),
        )
        with_degrees = _induced_edges(edges, nodes, hot_keys)
        if not nodes.metrics["weak"]:
            return with_degrees.select(*PAIR_KEYS, *_DEGREE_COLUMNS.values())
        remaining_nodes = nodes.frame.filter(f"degree >= {least}")
        if nodes.metrics["fringe"]:
            fringe = with_degrees.filter(
                f"greatest(user_degree, item_degree) <= {_FRINGE * least}"
            )
            remaining_nodes = remaining_nodes.join(
                _cascade_removals(fringe, least), ["side", "id"], "left_anti"
            )
        remaining_edges = _induced_edges(edges, materialize(remaining_nodes), hot_keys)
        nodes.release()


def _induced_edges(
    edges: DataFrame, nodes: MaterializedTable, hot_keys: HotKeys
) -> DataFrame:
    """Return the edges with both endpoints in ``nodes``, along with the endpoints' degrees."""
    for side, degree_col in _DEGREE_COLUMNS.items():
        degrees = select_side(nodes.frame, side).withColumnRenamed("degree", degree_col)
        edges = lookup(
            edges, degrees, SIDE_KEYS[side], rows=nodes.rows, hot_keys=hot_keys
        )
    return edges


def _cascade_removals(fringe: DataFrame, least: int) -> DataFrame:
    """Return the nodes removed when pruning cascades along the given edges.

    Pruning along any subset of the edges only removes nodes outside the k-core. The fringe can
    therefore be split into partitions of bounded size; co-locating connected edges just prunes more
    nodes per pass.
    """
    edges = materialize(fringe)
    n_partitions = ceil(edges.rows / task_rows(fringe.sparkSession, _CASCADE_WEIGHT))
    if n_partitions > 1:
        labels = label_components(edges.frame)
        labelled = lookup(
            edges.frame, select_side(labels.frame, USER), "user_id", rows=labels.rows
        )
        partitioned = labelled.repartitionByRange(n_partitions, "label", "user_id")
    else:
        partitioned = edges.frame.coalesce(1)
    return partitioned.mapInArrow(
        lambda batches: _prune(batches, least), "side string, id bigint"
    )


def _prune(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    degrees, neighbours = {}, defaultdict(list)
    for batch in batches:
        for edge in batch.to_pylist():
            user = (USER, edge["user_id"])
            item = (PRODUCT, edge["item_id"])
            degrees[user], degrees[item] = edge["user_degree"], edge["item_degree"]
            neighbours[user].append(item)
            neighbours[item].append(user)
    pruned = [node for node, degree in degrees.items() if degree < least]
    for node in pruned:
        for neighbour in neighbours[node]:
            degrees[neighbour] -= 1
            if degrees[neighbour] == least - 1:
                pruned.append(neighbour)
    if pruned:
        yield pa.record_batch(
            [pa.array(column) for column in zip(*pruned)], ["side", "id"]
        )
