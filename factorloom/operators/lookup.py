"""Join a fact table to a lookup table, regardless of size and key skew.

The lookup table is broadcast if its counted size fits the broadcast limit. Otherwise the facts are
split: rows of the few hot keys are broadcast-joined to just those keys' lookup rows, and the
remaining rows, now evenly distributed, go through a shuffle join.
"""

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from factorloom.limits import fits_broadcast
from factorloom.operators.frequent import find_frequent_keys

# Minimum fraction of the facts per hot key. Bounds the number of hot keys at any partition count.
_MIN_HOT_KEY_FRACTION = 1 / 10_000


class HotKeys:
    """Lazily detects keys that would fill half a shuffle partition, cached per join key."""

    def __init__(self, facts: DataFrame):
        self._facts = facts
        self._found: dict[str, list[int]] = {}
        self._lock = Lock()

    def is_hot(self, keys: Sequence[str]) -> Column:
        """Return a non-nullable hot key predicate for any table with these key columns."""
        hash_sql = f"xxhash64({', '.join(keys)})"
        with self._lock:
            if hash_sql not in self._found:
                n_partitions = int(
                    self._facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
                )
                support = max(0.5 / n_partitions, _MIN_HOT_KEY_FRACTION)
                frequent = find_frequent_keys(
                    self._facts, support, keys=hash_sql
                ).selectExpr("inline(keys)")
                self._found[hash_sql] = [
                    item for item, count in frequent.collect() if count > 1
                ]
        hot_hashes = ", ".join(f"{item}L" for item in self._found[hash_sql])
        return expr(f"{hash_sql} IN ({hot_hashes})" if hot_hashes else "false")


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    rows: int,
    width: int | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Perform a skew-aware ``facts.join(table, on, how)`` for inner, left, semi and anti joins.

    The table has one row per key, or per key and model. ``rows`` is an upper bound on its row count
    and ``width`` its number of eight-byte values per row, by default one per column. Pass
    ``hot_keys`` when the facts come from an earlier join, so that skew is measured on that join's
    input without executing the join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(facts.sparkSession, rows, width or len(table.columns)):
        return facts.join(broadcast(table), keys, how)
    is_hot = (hot_keys or HotKeys(facts)).is_hot(keys)
    return skew_join(
        facts.filter(is_hot), facts.filter(~is_hot), table, is_hot, keys, how
    )


def skew_join(
    hot_df: DataFrame,
    cold_df: DataFrame,
    table: DataFrame,
    is_hot: Column,
    keys: list[str],
    how: str,
) -> DataFrame:
    """Perform the :func:`lookup` join on facts that are already split by ``is_hot``."""
    hot_joined = hot_df.join(broadcast(table.filter(is_hot)), keys, how)
    return hot_joined.unionByName(cold_df.join(table, keys, how))
