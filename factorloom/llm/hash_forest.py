"""Approximate nearest neighbour search with an LSH forest.

Each tree hashes every vector to a long bit string, one bit per random hyperplane, and is stored as
a sorted array of those hashes. A query descends to its longest matching prefix in every tree. Then
all trees shorten the prefix together, one bit at a time, which widens their candidate ranges
(Bawa, Condie and Ganesan, "LSH Forest", 2005). The ascent stops once any vector nearer than the
current k-th neighbour would have been found with the requested probability (Aumüller et al.,
"PUFFINN", 2019), so the recall guarantee holds for any data size and distribution without tuning.

Vectors are hash-partitioned into shards of bounded size, which also avoids skew from equal vectors.
A task builds one shard's forest and searches it for one bounded block of queries. Shards are
searched in growing waves, and a query's k-th distance becomes its search radius in the next wave.
Most shards can therefore stop at long prefixes and return only results that improve the top k.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby, pairwise
from math import acos, ceil, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, size, zeroifnull

from factorloom.errors import InvalidSetting
from factorloom.functions.arrays import run_start_mask, spans_to_indices, to_matrix
from factorloom.llm.corpus import read_corpus
from factorloom.operators.ordering import top_per_key
from factorloom.sources.scratch import materialize, tidy
from factorloom.sources.tables import create_local_df

_HASH_BITS = 48
_WAVE_GROWTH_FACTOR = 8
_RUN_COLUMNS = ("tile", "width", "asks")
_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class ForestParams:
    """LSH forest settings. ``recall`` is the minimum probability of finding each true neighbour.

    At 1, every query ascends to the roots and the search is exact. More ``trees`` let it stop at
    longer prefixes. A task handles about ``shard_rows`` vectors and ``block_queries`` queries.
    """

    recall: float = 0.95
    trees: int = 96
    shard_rows: int = 16_384
    block_queries: int = 65_536
    seed: int = 42

    def __post_init__(self) -> None:
        sizes = self.trees, self.shard_rows, self.block_queries
        if not (0 < self.recall <= 1 and min(sizes) >= 1 and self.trees < 2**15):
            raise InvalidSetting(f"out of range: {self}")


@tidy
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    params: ForestParams = ForestParams(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the approximate ``count`` nearest neighbours of each query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the Euclidean distance as ``score``.
    Ties go to the smaller id, and a query never matches its own id. Null ids are ignored, as are
    vectors that are null, empty, zero or have a null or non-finite element. Only vectors of the
    same dimension are compared. Duplicate rows count once, and an id with several vectors is
    scored by its nearest.
    """
    vector_table, query_table = (
        materialize(_select_valid_vectors(df, id_col, vector_col))
        for df in (vectors, queries)
    )
    n_shards = ceil(vector_table.rows / params.shard_rows)
    n_blocks = max(1, ceil(query_table.rows / params.block_queries))
    top_k = create_local_df(
        vectors.sparkSession, [], f"{_NEIGHBOURS_SCHEMA}, position int"
    )
    for wave in _shard_waves(n_shards):
        radii = top_k.filter(f"position = {count}").selectExpr(
            "query_id AS id", "score AS radius"
        )
        tiles = _build_tiles(
            vector_table.frame,
            query_table.frame.join(radii, "id", "left"),
            wave,
            n_shards,
            n_blocks,
        )
        candidates = tiles.mapInArrow(
            lambda batches: _search_tiles(batches, count, params), _NEIGHBOURS_SCHEMA
        )
        pairs = candidates.union(top_k.drop("position")).groupBy("query_id", "vec_id")
        min_scores = pairs.agg(F.min("score").alias("score"))
        top_k = materialize(
            top_per_key(min_scores, ["query_id"], ["score", "vec_id"], count)
        ).frame
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    params: ForestParams = ForestParams(),
) -> float:
    """Return the fraction of true neighbours that the forest finds, or 1 if there are none."""
    exact = nearest_neighbours(
        vectors, queries, count, replace(params, recall=1.0, trees=1)
    )
    approximate = nearest_neighbours(vectors, queries, count, params).withColumn(
        "hit", lit(1)
    )
    recall = exact.join(approximate, ["query_id", "vec_id"], "left").agg(
        avg(zeroifnull("hit"))
    )
    return recall.fillna(1.0).first()[0]


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"))


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed = df.select(
        col(id_col).cast("bigint").alias("id"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return typed.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    ).distinct()


def _shard_waves(n_shards: int) -> Iterator[range]:
    start = 0
    while start < n_shards:
        wave = range(start, min(n_shards, _WAVE_GROWTH_FACTOR * max(start, 1)))
        yield wave
        start = wave.stop


def _build_tiles(
    vectors: DataFrame, queries: DataFrame, wave: range, n_shards: int, n_blocks: int
) -> DataFrame:
    """Build one partition per (shard, query block) in the wave, with vectors before queries."""
    shard_expr = f"pmod(xxhash64(id, vector), {n_shards}) - {wave.start}"
    n_tiles = len(wave) * n_blocks
    tiled_vectors = vectors.filter(
        f"{shard_expr} BETWEEN 0 AND {len(wave) - 1}"
    ).selectExpr(
        "*",
        f"explode(sequence(({shard_expr}) * {n_blocks}, ({shard_expr} + 1) * {n_blocks} - 1)) AS tile",
    )
    tiled_queries = queries.selectExpr(
        "*",
        f"explode(sequence(pmod(xxhash64(id), {n_blocks}), {n_tiles - 1}, {n_blocks})) AS tile",
    )
    return (
        tiled_vectors.withColumn("asks", lit(0))
        .unionByName(tiled_queries.withColumn("asks", lit(1)), allowMissingColumns=True)
        .withColumns({"width": size("vector"), "tile": col("tile").cast("int")})
        .repartitionById(n_tiles, "tile")
        .sortWithinPartitions(*_RUN_COLUMNS, "id")
    )


class Forest:
    """LSH forest for one shard, stored as one sorted array of hashes prefixed by tree index."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, params: ForestParams):
        self._ids = ids
        self._vectors = vectors
        self._params = params
        self._centre = vectors.mean(axis=0)
        self._lengths, self._directions = _norms_and_directions(vectors - self._centre)
        self._shortest, self._longest = float(self._lengths.min()), float(
            self._lengths.max()
        )
        shape = params.trees, vectors.shape[1], _HASH_BITS
        self._planes = np.random.default_rng(params.seed).standard_normal(shape)
        hashes = self.strings(vectors)
        order = np.argsort(hashes, axis=1)
        self._sorted = np.take_along_axis(hashes, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """Hash the vectors, returning one row per tree and one column per vector."""
        centred = vectors - self._centre
        bit_values = 2.0 ** np.arange(_HASH_BITS)
        hashes = [(centred @ planes > 0) @ bit_values for planes in self._planes]
        return (
            np.array(hashes, np.int64) | np.arange(len(hashes))[:, None] << _HASH_BITS
        )

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        hashes: np.ndarray,
        radius: float,
        count: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the nearest neighbours found within ``radius``."""
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        query_norm, direction = _norms_and_directions(query - self._centre)
        for depth, rows in self._ascend(hashes, self._ids == query_id):
            if len(rows := self._may_be_within(rows, query_norm, direction, radius)):
                new_distances = np.sqrt(
                    np.square(self._vectors[rows] - query).sum(axis=1)
                )
                ids = np.append(ids, self._ids[rows])
                distances = np.append(distances, new_distances)
                order = np.lexsort((ids, distances))
                top_k = order[
                    np.sort(np.unique(ids[order], return_index=True)[1])[:count]
                ]
                ids, distances = ids[top_k], distances[top_k]
                radius = distances[-1] if len(ids) == count else radius
            if self._is_enough(float(query_norm), float(radius), depth):
                break
        return ids, distances

    def _ascend(
        self, hashes: np.ndarray, seen: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each prefix length from the longest match down, with new rows from any tree."""
        low = high = np.searchsorted(self._sorted, hashes)
        for depth in range(self._longest_match(hashes, low), -1, -1):
            suffix_mask = (1 << (_HASH_BITS - depth)) - 1
            new_low = np.searchsorted(self._sorted, hashes & ~suffix_mask)
            new_high = np.searchsorted(self._sorted, hashes | suffix_mask, side="right")
            span_lengths = np.concatenate([low - new_low, new_high - high])
            prev_seen = seen.copy()
            seen[
                self._rows.take(
                    spans_to_indices(np.concatenate([new_low, high]), span_lengths)
                )
            ] = True
            low, high = new_low, new_high
            yield depth, np.flatnonzero(seen ^ prev_seen)

    def _may_be_within(
        self, rows: np.ndarray, query_norm: float, direction: np.ndarray, radius: float
    ) -> np.ndarray:
        """Prune rows outside ``radius`` using float32 cosines, allowing for rounding error."""
        norms = self._lengths.take(rows)
        cosines = self._directions.take(rows, axis=0) @ direction
        tolerance = (len(direction) + 4) * 2.0**-23
        min_sq_distances = (norms**2 + query_norm**2) * (
            1 - tolerance
        ) - 2 * query_norm * norms * cosines
        return rows[
            ~(np.isfinite(min_sq_distances) & (min_sq_distances > radius * radius))
        ]

    def _longest_match(self, hashes: np.ndarray, positions: np.ndarray) -> int:
        adjacent_hashes = self._sorted.take([positions - 1, positions], mode="clip")
        return max(0, _HASH_BITS - int((adjacent_hashes ^ hashes).min()).bit_length())

    def _is_enough(self, query_norm: float, radius: float, depth: int) -> bool:
        """Check whether ``depth``-bit prefixes meet the recall target within ``radius``.

        ``query_norm`` is the query's distance from the centroid.
        """
        # Relative to the centroid, this norm maximises an in-radius vector's angle to the query.
        norm = min(
            max(
                sqrt(max(query_norm * query_norm - radius * radius, 0)), self._shortest
            ),
            self._longest,
        )
        if not query_norm * norm:
            return False
        cosine = (query_norm * query_norm + norm * norm - radius * radius) / (
            2 * query_norm * norm
        )
        collision_prob = 1 - acos(min(1.0, max(-1.0, cosine))) / pi
        return (
            1 - collision_prob**depth
        ) ** self._params.trees < 1 - self._params.recall


def _norms_and_directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return L2 norms and float32 unit vectors. Zero vectors stay zero."""
    norms = np.linalg.norm(vectors, axis=-1)
    return norms, (vectors / np.where(norms > 0, norms, 1)[..., None]).astype(
        np.float32
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], count: int, params: ForestParams
) -> Iterator[pa.RecordBatch]:
    """Build and search each forest. Rows must be sorted so that its vectors precede its queries."""
    forest, forest_key = None, None
    for (tile, dim, is_query), runs in groupby(
        chain.from_iterable(map(_runs, batches)), _run_key
    ):
        if not is_query:
            rows = pa.Table.from_batches(runs)
            forest = Forest(
                rows["id"].to_numpy(), to_matrix(rows["vector"], dim), params
            )
            forest_key = tile, dim
        elif forest_key == (tile, dim):
            yield from (
                _search_query_block(forest, block, dim, count) for block in runs
            )


def _search_query_block(
    forest: Forest, block: pa.RecordBatch, dim: int, count: int
) -> pa.RecordBatch:
    ids = block["id"].to_numpy()
    queries = to_matrix(block["vector"], dim)
    radii = block["radius"].fill_null(np.inf).to_numpy()
    search_args = zip(ids, queries, forest.strings(queries).T, radii)
    neighbour_ids, distances = zip(
        *(forest.search(*args, count) for args in search_args)
    )
    return pa.record_batch(
        {
            "query_id": np.repeat(ids, [len(matches) for matches in neighbour_ids]),
            "vec_id": np.concatenate(neighbour_ids),
            "score": np.concatenate(distances),
        }
    )


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    starts = np.flatnonzero(
        run_start_mask(*(batch[name].to_numpy() for name in _RUN_COLUMNS))
    )
    return (batch[start:end] for start, end in pairwise([*starts.tolist(), len(batch)]))


def _run_key(run: pa.RecordBatch) -> tuple[int, ...]:
    return tuple(run[name][0].as_py() for name in _RUN_COLUMNS)
