"""The rating matrix partitioned into user or item blocks, stored as packed arrays.

Each id is assigned to one block with all its ratings. A block records which of its vectors each
block on the other side needs, and the order in which it receives theirs. A vector is therefore
shuffled once per block instead of once per rating, and without its id. The few hot ids are spread
across all blocks instead.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from numpy.lib import format as npy
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from factorloom.functions.arrays import bounded_slices, run_start_mask, spans_to_indices
from factorloom.functions.ratings import OTHER_SIDE, PRODUCT, SIDE_KEYS
from factorloom.functions.sampling import hash_ids

_PAYLOAD_SCHEMA = "kind string, model_id int, number int, data binary"
MESSAGE_SCHEMA = f"block int, {_PAYLOAD_SCHEMA}"
_MESSAGE_FIELD_TYPES = (pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.binary())
_ROWS_PER_BATCH = 1 << 18
_CODEC, _SIZE_BYTES = "zstd", 4


class BlockMessage(NamedTuple):
    """A row of packed arrays for one block, ordered by ``number`` within its kind and model."""

    block: int
    kind: str
    model_id: int
    number: int
    data: bytes


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize numeric arrays of any shape and dtype into one losslessly compressed value.

    The n-th bytes of all elements are compressed together. Exponents and the high bytes of ids
    vary little, which the shuffle codec cannot exploit while they are interleaved with other bytes.
    """
    stream = BytesIO()
    for array in (np.asarray(arr, order="C") for arr in arrays):
        npy.write_array_header_1_0(stream, npy.header_data_from_array_1_0(array))
        for plane in _byte_planes(array):
            compressed = pa.compress(np.ascontiguousarray(plane), _CODEC)
            stream.writelines([compressed.size.to_bytes(_SIZE_BYTES), compressed])
    return stream.getvalue()


def unpack(data: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize the arrays written by :func:`pack`."""
    stream = pa.BufferReader(data.as_buffer())
    arrays = []
    while stream.tell() < stream.size():
        npy.read_magic(stream)
        shape, _, dtype = npy.read_array_header_1_0(stream)
        arrays.append(np.empty(shape, dtype))
        for plane in _byte_planes(arrays[-1]):
            compressed = stream.read_buffer(int.from_bytes(stream.read(_SIZE_BYTES)))
            plane[:] = np.frombuffer(
                pa.decompress(compressed, len(plane), _CODEC), np.uint8
            )
    return arrays


def _byte_planes(array: np.ndarray) -> np.ndarray:
    """Return a view of a contiguous array whose n-th row holds the n-th byte of every element."""
    return array.reshape(-1).view(np.uint8).reshape(-1, array.itemsize).T


def messages_to_table(messages: Iterable[BlockMessage]) -> pa.Table:
    """Build a ``MESSAGE_SCHEMA`` table, converting messages one by one so none is held twice."""
    schema = pa.schema(zip(BlockMessage._fields, _MESSAGE_FIELD_TYPES))
    batches = (
        pa.RecordBatch.from_pylist([message._asdict()], schema) for message in messages
    )
    return pa.Table.from_batches(batches, schema)


class BlockMessages:
    """A block's messages, each deserialized lazily on read."""

    def __init__(self, table: pa.Table):
        self._data = table["data"]
        self._rows = defaultdict(list)
        keys = zip(
            *(table[name].to_pylist() for name in ("kind", "model_id", "number"))
        )
        for row, (kind, model_id, number) in sorted(
            enumerate(keys), key=lambda entry: entry[1]
        ):
            self._rows[kind, model_id].append((number, row))

    def numbered(
        self, kind: str, model_id: int = 0
    ) -> Iterator[tuple[int, list[np.ndarray]]]:
        return (
            (number, unpack(self._data[row]))
            for number, row in self._rows[kind, model_id]
        )

    def read(self, kind: str, model_id: int = 0) -> Iterator[list[np.ndarray]]:
        return (arrays for _, arrays in self.numbered(kind, model_id))

    def ratings(self) -> Iterator[list[np.ndarray]]:
        """Yield chunks of ids, their rating counts and each rating's partner index, value and part.

        If the block holds the vectors of a ``base`` model, the values are that model's residuals.
        """
        vector_chunks = [vectors for (vectors,) in self.read("partner base")]
        if not vector_chunks:
            yield from self.read("ratings")
            return
        partners = np.concatenate(vector_chunks)
        vector_chunks.clear()
        for chunk, (vectors,) in zip(
            self.read("ratings"), self.read("base"), strict=True
        ):
            ids, lengths, partner_idx, values, parts = chunk
            scores = np.einsum(
                "ni,ni->n", vectors.repeat(lengths, 0), partners.take(partner_idx, 0)
            )
            yield [ids, lengths, partner_idx, values - scores, parts]


@dataclass(frozen=True)
class BlockPartitioning:
    """The number of blocks on each side, and each side's sorted hot ids.

    With ``add_repeats``, duplicate ratings are summed into one rating per pair and part.
    """

    count: int
    hot: dict[str, np.ndarray]
    add_repeats: bool = False

    def home(self, ids: np.ndarray) -> np.ndarray:
        """Return the block that each non-hot id hashes to."""
        return hash_ids(ids).view(np.int64) % self.count

    def homes(self, side: str, key: str) -> Column:
        """Return all blocks in which an id may have ratings."""
        all_blocks = sequence(lit(0), lit(self.count - 1))
        return when(self._is_hot(side, key), all_blocks).otherwise(
            F.array(self._home(key))
        )

    def arrange(self, ratings: DataFrame, side: str) -> DataFrame:
        """Build one side's blocks as ``MESSAGE_SCHEMA`` rows, one block per partition."""
        key = SIDE_KEYS[side]
        partner_key = SIDE_KEYS[OTHER_SIDE[side]]
        if self.add_repeats and all(map(len, self.hot.values())):
            # Pre-aggregate pairs of two hot ids: only their duplicates can span several blocks.
            both_hot = self._is_hot(side, key) & self._is_hot(
                OTHER_SIDE[side], partner_key
            )
            hot_pairs = ratings.filter(both_hot).groupBy(key, partner_key, "part")
            totals = hot_pairs.agg(expr("sum(rating) AS rating"))
            ratings = ratings.filter(~both_hot).unionByName(totals)
        block = (
            when(~self._is_hot(side, key), self._home(key))
            .when(~self._is_hot(OTHER_SIDE[side], partner_key), self._home(partner_key))
            .otherwise(pmod(F.hash(key, partner_key, spark_partition_id()), self.count))
        )
        assigned = ratings.withColumn("block", block).selectExpr(
            "block",
            f"bigint({key}) AS id",
            f"bigint({partner_key}) AS partner",
            "double(rating) AS rating",
            "part",
        )

        @arrow_udf(f"array<struct<{_PAYLOAD_SCHEMA}>>")
        def build(block: pa.Array, number: pa.Array, data: pa.Array) -> pa.Scalar:
            packed_ratings = pa.table({"block": block, "number": number, "data": data})
            result_type = pa.list_(
                pa.struct(zip(BlockMessage._fields[1:], _MESSAGE_FIELD_TYPES[1:]))
            )
            return pa.scalar(
                [msg[1:] for msg in self._build(side, packed_ratings)], result_type
            )

        packed_ratings = self.deliver(
            assigned.mapInArrow(_pack_ratings, MESSAGE_SCHEMA)
        )
        # Spark tracks partitioning by key through an aggregate, but not through a grouped map.
        blocks = packed_ratings.groupBy("block").agg(
            build("block", "number", "data").alias("parcels")
        )
        return blocks.select("block", inline("parcels"))

    def deliver(self, rows: DataFrame) -> DataFrame:
        """Repartition rows using ``block`` as the partition id."""
        return rows.repartitionById(self.count, "block")

    def _home(self, key: str) -> Column:
        return expr(f"int(pmod(xxhash64(bigint({key})), {self.count}))")

    def _is_hot(self, side: str, key: str) -> Column:
        return col(key).isin(self.hot[side].tolist())

    def _build(self, side: str, packed_ratings: pa.Table) -> Iterator[BlockMessage]:
        """Yield a block's ``ratings`` sorted by id, and its ``parts``, ``routes`` and ``partners``.

        A rating references its partner by index: partners are sorted by block and then by id, with
        all hot partners last. A route lists the indices of the ids that one target block needs,
        each with the earliest part among the ratings that require it.
        """
        block = packed_ratings["block"][0].as_py()
        hot_partners = self.hot[OTHER_SIDE[side]]
        file_order = np.argsort(
            packed_ratings["number"].to_numpy(), kind="stable"
        ).tolist()
        files = [
            pq.ParquetFile(packed_ratings["data"][row].as_buffer())
            for row in file_order
        ]

        partners = np.setdiff1d(
            _read_distinct_values(files, "partner"), hot_partners, assume_unique=True
        )
        partner_blocks = self.home(partners).astype(np.int32)
        order = np.argsort(partner_blocks, kind="stable").astype(np.int32)
        partner_blocks = np.append(
            partner_blocks[order], np.full(len(hot_partners), block, np.int32)
        )
        if side == PRODUCT:
            boundaries = partner_blocks[: len(order)].searchsorted(
                np.arange(1, self.count)
            )
            for partner_block, indices in enumerate(np.split(order, boundaries)):
                yield BlockMessage(
                    block,
                    "partners",
                    0,
                    partner_block,
                    pack(np.diff(partners[indices], prepend=0)),
                )
        index_map = np.empty(len(order), np.int32)
        index_map[order] = np.arange(len(order), dtype=np.int32)
        insert_at = partners.searchsorted(hot_partners)
        index_map = np.insert(
            index_map, insert_at, len(order) + np.arange(len(hot_partners))
        )
        partners = np.insert(partners, insert_at, hot_partners)

        ids = _read_distinct_values(files, "id")
        parts = _read_distinct_values(files, "part")
        yield BlockMessage(block, "parts", 0, 0, pack(parts))
        lengths = np.zeros(len(ids), np.int64)
        for file in files:
            id_idx, counts = _runs(file, ids)
            lengths[id_idx] += counts
        offsets = np.append(0, lengths.cumsum())
        # Store ratings as float16 if the cast is lossless for all of them.
        use_float16 = all(_fits_float16(_read_column(file, "rating")) for file in files)
        dtypes = (
            np.int32,
            np.float16 if use_float16 else np.float64,
            np.min_scalar_type(len(parts)),
        )
        partner_idx, values, part_codes = (
            np.empty(offsets[-1], dtype) for dtype in dtypes
        )
        write_offsets = offsets[:-1].copy()
        for file in files:
            id_idx, counts = _runs(file, ids)
            rows = spans_to_indices(write_offsets[id_idx], counts)
            write_offsets[id_idx] += counts
            unique_partners, inverse = np.unique(
                _read_column(file, "partner"), return_inverse=True
            )
            partner_idx[rows] = index_map[partners.searchsorted(unique_partners)][
                inverse
            ]
            values[rows] = _read_column(file, "rating")
            part_codes[rows] = parts.searchsorted(_read_column(file, "part"))

        is_cold = ~np.isin(ids, self.hot[side])
        routes = []
        for number, span in enumerate(bounded_slices(lengths, _ROWS_PER_BATCH)):
            rows = slice(offsets[span.start], offsets[span.stop])
            chunk = lengths[span], partner_idx[rows], values[rows], part_codes[rows]
            data = pack(
                ids[span], *(_add_repeats(*chunk) if self.add_repeats else chunk)
            )
            yield BlockMessage(block, "ratings", 0, number, data)
            shape = self.count, span.stop - span.start, len(parts)
            id_idx = np.arange(shape[1], dtype=np.int32).repeat(lengths[span])
            route_keys = np.ravel_multi_index(
                (partner_blocks[partner_idx[rows]], id_idx, part_codes[rows]), shape
            )
            route_keys.sort()
            route_keys = route_keys[run_start_mask(route_keys // len(parts))]
            targets, id_idx, earliest_parts = np.unravel_index(route_keys, shape)
            cold_mask = is_cold[span][id_idx]
            route = np.array(
                [span.start + id_idx[cold_mask], earliest_parts[cold_mask]], np.int32
            )
            routes.append(
                np.hsplit(
                    route, targets[cold_mask].searchsorted(np.arange(1, self.count))
                )
            )
        for target, route_chunks in enumerate(zip(*routes)):
            yield BlockMessage(
                block, "routes", 0, target, pack(*np.hstack(route_chunks))
            )


def _pack_ratings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each block's ratings as compressed Parquet, sorted by id, to reduce shuffle size."""

    def encode_by_block(buffered: list[pa.RecordBatch]) -> Iterator[BlockMessage]:
        rows = pa.Table.from_batches(buffered).combine_chunks()
        rows = rows.take(rows["id"].to_numpy().argsort()).sort_by("block")
        block_sizes = np.bincount(rows["block"].to_numpy())
        start = 0
        for block in np.flatnonzero(block_sizes).tolist():
            stream = BytesIO()
            block_rows = rows.slice(start, block_sizes[block]).drop_columns("block")
            encodings = {"id": "DELTA_BINARY_PACKED", "partner": "PLAIN"}
            options = {
                "use_dictionary": ["rating", "part"],
                "column_encoding": encodings,
            }
            pq.write_table(block_rows, stream, compression="zstd", **options)
            start += block_sizes[block]
            yield BlockMessage(
                block, "rows", 0, TaskContext.get().partitionId(), stream.getvalue()
            )

    buffered, n_buffered = [], 0
    for batch in batches:
        buffered.append(batch)
        if (n_buffered := n_buffered + batch.num_rows) >= _ROWS_PER_BATCH:
            yield from messages_to_table(encode_by_block(buffered)).to_batches()
            buffered, n_buffered = [], 0
    if n_buffered:
        yield from messages_to_table(encode_by_block(buffered)).to_batches()


def _read_column(file: pq.ParquetFile, name: str) -> np.ndarray:
    return file.read([name], use_threads=False)[name].to_numpy()


def _read_distinct_values(files: list[pq.ParquetFile], name: str) -> np.ndarray:
    """Return a column's sorted distinct values without loading the whole column into memory."""

    def merge_distinct(chunks: list[np.ndarray]) -> np.ndarray:
        values = np.concatenate(chunks)
        values.sort()
        return values[run_start_mask(values)]

    chunks = [np.empty(0, np.int64)]
    for file in files:
        chunks.append(_read_column(file, name))
        if sum(map(len, chunks)) > 2 * len(chunks[0]):
            chunks = [merge_distinct(chunks)]
    return merge_distinct(chunks)


def _runs(file: pq.ParquetFile, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index in ``ids`` and the row count of each distinct id in a file."""
    file_ids = _read_column(file, "id")
    starts = np.flatnonzero(run_start_mask(file_ids))
    return ids.searchsorted(file_ids[starts]), np.diff(starts, append=len(file_ids))


def _add_repeats(
    lengths: np.ndarray,
    partner_idx: np.ndarray,
    values: np.ndarray,
    part_codes: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Sum the ratings in a chunk that share the same id, partner and part."""
    id_idx = np.arange(len(lengths), dtype=np.int32).repeat(lengths)
    order = np.lexsort((part_codes, partner_idx, id_idx))
    partner_idx = partner_idx[order]
    part_codes = part_codes[order]
    starts = np.flatnonzero(run_start_mask(id_idx, partner_idx, part_codes))
    totals = np.add.reduceat(values[order], starts, dtype=np.float64)
    totals = totals.astype(np.float16) if _fits_float16(totals) else totals
    return np.bincount(id_idx[starts]), partner_idx[starts], totals, part_codes[starts]


def _fits_float16(values: np.ndarray) -> bool:
    with np.errstate(over="ignore"):
        return np.array_equal(values.astype(np.float16), values)
