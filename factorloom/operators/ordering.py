"""Skew-resistant ordered operations that never shuffle all rows of a key to a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    lead,
    least,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from factorloom.sources.scratch import materialize

Order = Sequence[str | Column]


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by`` (nulls first), plus any named aggregates.

    This is an aggregation, so each task shuffles only one row per key.
    """
    value_cols = ", ".join(name for name in rows.columns if name not in keys)
    last_row = expr(
        f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS last"
    )
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    return (
        rows.groupBy(*keys)
        .agg(last_row, *agg_exprs)
        .select(*keys, "last.*", *aggregates)
    )


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``limit`` rows
    per key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(f"position <= {limit}")


def running_totals(
    rows: DataFrame, keys: Sequence[str], order_by: Order, **amounts: Column
) -> DataFrame:
    """Add a cumulative sum per key, including the current row, for each named amount.

    A plain window would sort all rows of a key in one task. Instead, the rows are split into
    evenly sized range partitions that may cross key boundaries. Each partition is summed
    independently, and a key that spans several is offset by its totals from the preceding ones.
    Keys must not be null, and ``order_by`` should be unique within a key.
    """
    return _running_aggregate(
        rows, keys, order_by, amounts, F.sum, lambda a, b: a + zeroifnull(b)
    )


def running_min(
    rows: DataFrame, keys: Sequence[str], order_by: Order, **values: Column
) -> DataFrame:
    """Like :func:`running_totals`, but add the cumulative minimum, ignoring nulls."""
    return _running_aggregate(rows, keys, order_by, values, F.min, least)


def _running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
    agg_func: Callable[[Column | str], Column],
    merge_func: Callable[[Column, str], Column],
) -> DataFrame:
    ranged = rows.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range bounds are sampled, so materialize to keep them consistent across reads.
    materialized = materialize(ranged, ranges=expr("coalesce(max(_range), 0) + 1"))
    ranged = materialized.frame

    # Only the last key of a range can continue into the next, so this is one row per range.
    last_key = F.max(struct(*keys)).alias("key")
    boundary_keys = ranged.groupBy("_range").agg(last_key).select("_range", "key.*")
    boundary_aggs = (
        ranged.join(broadcast(boundary_keys), ["_range", *keys])
        .groupBy("_range", *keys)
        .agg(*(agg_func(value).alias(name) for name, value in values.items()))
    )
    carryover_window = Window.partitionBy(*keys).orderBy("_range")
    carryover = boundary_aggs.select(
        lead("_range").over(Window.orderBy("_range")).alias("_range"),
        *keys,
        *(
            agg_func(name).over(carryover_window).alias(f"_carried_{name}")
            for name in values
        ),
    )

    local_window = Window.partitionBy("_range", *keys).orderBy(*order_by)
    local_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_cols = [
        merge_func(agg_func(value).over(local_window), f"_carried_{name}").alias(name)
        for name, value in values.items()
    ]
    # Hash partitioning on the range id would give some tasks several ranges and others none.
    repartitioned = ranged.repartitionById(materialized.metrics["ranges"], "_range")
    joined = repartitioned.join(broadcast(carryover), ["_range", *keys], "left")
    return joined.select(*rows.columns, *running_cols)


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Hash-partition rows by ``keys`` into exactly ``num_partitions`` partitions.

    The keys are hashed explicitly because Spark would otherwise skip the shuffle for rows already
    partitioned by them, and then be free to coalesce the partitions.
    """
    return rows.repartition(num_partitions, xxhash64(*keys))


def number_rows(
    rows: DataFrame, keys: Sequence[str], num_partitions: int, id_col: str
) -> DataFrame:
    """Assign distinct, nearly contiguous 0-based ids to rows with unique ``keys``.

    The ids are derived by hashing and sorting the keys, so they are stable across task retries.
    """
    sorted_rows = repartition_by_keys(rows, keys, num_partitions).sortWithinPartitions(
        *keys
    )
    return sorted_rows.withColumn(id_col, _number_by_position(num_partitions))


def number_written_rows(rows: DataFrame, num_partitions: int, id_col: str) -> DataFrame:
    """Like :func:`number_rows`, but without a shuffle. Skewed partitions leave more gaps.

    The rows must be read directly from files, so that a retried task sees them in the same order.
    """
    return rows.coalesce(num_partitions).withColumn(
        id_col, _number_by_position(num_partitions)
    )


def _number_by_position(num_partitions: int) -> Column:
    row_in_partition = f"monotonically_increasing_id() & {2**33 - 1}"
    return expr(f"({row_in_partition}) * {num_partitions} + spark_partition_id()")
