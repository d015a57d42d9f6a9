"""Find frequent keys (heavy hitters) in a single pass with bounded memory."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

# Per-task sketches are merged in this many groups first, so that no task has to merge them all.
_MERGE_GROUPS = 256
_TRACKED_PER_KEY = 50


def find_frequent_keys(rows: DataFrame, support: float, **keys: str) -> DataFrame:
    """Return the exact row count ``n_total`` and a list of frequent values per named expression.

    The result has one row, or none for empty input. Each list entry has an ``item`` and its
    ``count``, with an error below a tenth of the threshold ``support * n_total``. Every value at or
    above the threshold is listed, and none below 80% of it.
    """
    top_k = ceil(1.25 / support)
    max_tracked = ceil(_TRACKED_PER_KEY / support)
    sketches = (
        f"approx_top_k_accumulate({key}, {max_tracked}) AS {name}"
        for name, key in keys.items()
    )
    partial_sketches = rows.groupBy(
        expr(f"spark_partition_id() % {_MERGE_GROUPS}")
    ).agg(expr("count(*) AS n_total"), *map(expr, sketches))
    top_k_exprs = (
        f"approx_top_k_estimate(approx_top_k_combine({name}), {top_k}) AS {name}"
        for name in keys
    )
    estimates = partial_sketches.groupBy(lit(True)).agg(
        expr("sum(n_total) AS n_total"), *map(expr, top_k_exprs)
    )
    is_frequent = f"entry.count >= {0.9 * support!r}D * n_total"
    return estimates.selectExpr(
        "n_total",
        *(f"filter({name}, entry -> {is_frequent}) AS {name}" for name in keys),
    )
