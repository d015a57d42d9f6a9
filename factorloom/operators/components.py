"""Connected components, such as those of the bipartite user-item rating graph."""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from factorloom.functions.ratings import union_sides
from factorloom.limits import task_rows
from factorloom.operators.lookup import HotKeys, lookup
from factorloom.sources.scratch import MaterializedTable, materialize

_LINK_WEIGHT = 250


def label_components(pairs: DataFrame) -> MaterializedTable:
    """Return ``side``, ``id`` and a connected component ``label`` for every user and item.

    Each item is first contracted into its lowest user id, which leaves a graph of users only.
    """
    items = materialize(pairs.groupBy("item_id").agg(expr("min(user_id) AS leader")))
    joined = lookup(pairs, items.frame, "item_id", rows=items.rows)
    labels = find_representatives(joined.selectExpr("user_id AS a", "leader AS b"))
    return materialize(
        union_sides(
            labels.frame.selectExpr("node AS id", "leader AS label"),
            _relabel_nodes(items.frame, "leader", labels).selectExpr(
                "item_id AS id", "leader AS label"
            ),
        )
    )


def find_representatives(edges: DataFrame) -> MaterializedTable:
    """Map every ``node`` of the edges ``a``-``b`` to its component's representative, ``leader``.

    Uses randomised graph contraction: each iteration merges nodes into neighbours chosen by random
    priority. This removes a constant fraction of the nodes that still have edges, so the number of
    iterations is logarithmic in the graph size, even for a chain. Once the remaining edge count
    fits in one task, a single union-find pass resolves the rest.
    """
    contractions: list[MaterializedTable] = []
    remaining = None
    for iteration in count():
        representatives = materialize(_choose_representatives(edges, iteration))
        contractions.append(representatives)
        hot_keys = HotKeys(edges)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", representatives, hot_keys),
            "b",
            representatives,
            hot_keys,
        )
        contracted = contracted.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        previous = remaining
        remaining = materialize(contracted.distinct())
        if previous:
            previous.release()
        edges = remaining.frame
        if remaining.rows <= task_rows(edges.sparkSession, _LINK_WEIGHT):
            break

    labels = materialize(
        edges.coalesce(1).mapInArrow(_union_find, "node bigint, leader bigint")
    )
    # Compose the contractions in reverse so that each table is processed once, at its own size.
    while contractions:
        labels = materialize(_relabel_nodes(contractions.pop().frame, "leader", labels))
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the one with the lowest random priority among itself and its neighbours."""
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS preferred",
    )
    representative_sql = f"min_by(preferred, xxhash64({seed}, preferred)) AS leader"
    return endpoints.groupBy("node").agg(expr(representative_sql))


def _relabel_nodes(
    rows: DataFrame,
    column: str,
    representatives: MaterializedTable,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Replace each node in a column with its representative, if it has one."""
    mapping = representatives.frame.selectExpr(f"node AS {column}", "leader AS _leader")
    joined = lookup(
        rows, mapping, column, "left", rows=representatives.rows, hot_keys=hot_keys
    )
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parents[find_root(a)] = find_root(b)
    if parents:
        yield pa.record_batch(
            {"node": list(parents), "leader": list(map(find_root, parents))}
        )
