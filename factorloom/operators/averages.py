"""Average ratings per user and item, with shrinkage towards the global mean."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from factorloom.functions.ratings import PRODUCT, SIDE_KEYS, USER, by_side, select_side
from factorloom.operators.lookup import HotKeys, lookup
from factorloom.sources.scratch import materialize

# Default pseudo-count: the number of ratings at the global mean added to each id's average.
DAMPING = 25


class Averages:
    """Rating counts and sums per user and item, computed in a single pass."""

    def __init__(self, ratings: DataFrame):
        totals = (
            by_side(ratings, "rating")
            .groupBy("side", "id")
            .agg(expr("count(*) AS n"), expr("sum(rating) AS total"))
        )
        materialized = materialize(
            totals,
            mean=expr("sum(total) / sum(n)"),
            users=expr(f"count_if(side = '{USER}')"),
        )
        self._totals = materialized.frame
        self._rows = {
            PRODUCT: materialized.rows - materialized.metrics["users"],
            USER: materialized.metrics["users"],
        }
        self.overall = lit(materialized.metrics["mean"]).cast("double")

    def attach(self, pairs: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
        """Left join the count and sum columns required by :meth:`damped`."""
        hot_keys = hot_keys or HotKeys(pairs)
        for side, n_rows in self._rows.items():
            key = SIDE_KEYS[side]
            totals = select_side(self._totals, side).toDF(
                key, f"{side}_n", f"{side}_total"
            )
            pairs = lookup(pairs, totals, key, "left", rows=n_rows, hot_keys=hot_keys)
        return pairs

    def damped(self, side: str, damping: float = DAMPING) -> Column:
        """Return the damped average for a row's user or item, or null if it has no ratings."""
        return (col(f"{side}_total") + damping * self.overall) / (
            col(f"{side}_n") + damping
        )
