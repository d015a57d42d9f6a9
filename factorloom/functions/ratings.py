"""Rating validation rules and helpers for reshaping data by side (user or product)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull

USER, PRODUCT = "user", "product"
SIDE_KEYS = {USER: "user_id", PRODUCT: "item_id"}
OTHER_SIDE = {USER: PRODUCT, PRODUCT: USER}
PAIR_KEYS = ["user_id", "item_id"]
RATING_COLUMNS = ["rating_id", "user_id", "item_id", "rating", "rated_at"]

# Bounds of the rating scale, and the minimum rating for an item to count as liked.
LOWEST_RATING = 0.5
HIGHEST_RATING = 5.0
LIKED_FROM = 4.0


def is_finite(column: str) -> Column:
    """Check that a value is finite: false for NaN or infinity, null for null.

    Spark orders NaN above infinity, but Parquet statistics and databases may not. Wrapping the
    column in ``abs`` prevents predicate pushdown to those sources.
    """
    return expr(f"abs({column}) < double('inf')")


def is_usable() -> Column:
    """Check that a rating has no null fields and a finite value. The result is never null."""
    not_null_expr = " AND ".join(f"{name} IS NOT NULL" for name in RATING_COLUMNS)
    return expr(not_null_expr) & is_finite("rating")


def filter_usable(ratings_df: DataFrame) -> DataFrame:
    """Return the ratings usable for training. Duplicates and out-of-range values are kept."""
    return ratings_df.filter(is_usable())


def defect_conditions() -> dict[str, Column]:
    """Return the conditions that make a rating unusable, keyed by defect name."""
    return {
        "null_user": isnull("user_id"),
        "null_item": isnull("item_id"),
        "null_rating": isnull("rating"),
        "null_time": isnull("rated_at"),
        "non_finite": ~is_finite("rating"),
    }


def by_side(pairs_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Unpivot each row into two ``side``/``id`` rows so that one pass covers users and items."""
    stack_expr = f"stack(2, '{USER}', user_id, '{PRODUCT}', item_id) AS (side, id)"
    return pairs_df.select(expr(stack_expr), *columns)


def select_side(df: DataFrame, side: str) -> DataFrame:
    """Filter to one side and rename ``id`` back to ``user_id`` or ``item_id``."""
    return (
        df.filter(f"side = '{side}'")
        .drop("side")
        .withColumnRenamed("id", SIDE_KEYS[side])
    )


def union_sides(users_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Union user and item DataFrames with matching schemas, adding a ``side`` column."""
    return users_df.selectExpr(f"'{USER}' AS side", "*").unionByName(
        items_df.selectExpr(f"'{PRODUCT}' AS side", "*")
    )
