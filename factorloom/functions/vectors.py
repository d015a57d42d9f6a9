"""Expressions over ``array<double>`` factor vectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, posexplode, size, sqrt


def dot(left: str, right: str, rank: int) -> Column:
    """Compute the dot product of two vectors of up to ``rank`` elements; null if either is null.

    The sum is unrolled so that it stays within whole-stage codegen.
    """
    terms = [f"get({left}, {dim}) * get({right}, {dim})" for dim in range(max(rank, 1))]
    return expr(
        " + ".join([terms[0], *(f"coalesce({term}, 0D)" for term in terms[1:])])
    )


def all_finite(vector_col: str) -> Column:
    """Check that no element is null, NaN or infinite."""
    return expr(f"forall({vector_col}, x -> x IS NOT NULL AND abs(x) < double('inf'))")


def is_valid_vector(vector_col: str, rank: int | Column) -> Column:
    """Check that a vector has exactly ``rank`` elements, all finite."""
    return (size(vector_col) == rank) & all_finite(vector_col)


def l2_normalise(df: DataFrame, rank: int) -> DataFrame:
    """L2-normalise ``features`` so that dot products are cosine similarities. Drop zero vectors.

    Each vector is first divided by a power of two near its largest absolute value. This loses no
    precision and prevents overflow or underflow when squaring.
    """

    def divide_by(divisor: str) -> Column:
        return expr(
            f"array({', '.join(f'{element} / {divisor}' for element in elements)})"
        )

    elements = [f"get(features, {dim})" for dim in range(rank)]
    max_abs = f"greatest(0D, {', '.join(f'abs({element})' for element in elements)})"
    return (
        df.filter(f"{max_abs} > 0")
        .withColumn(
            "scale", expr(f"pow(2, greatest(-1022, floor(log2({max_abs})) - 1))")
        )
        .withColumn("features", divide_by("scale"))
        .withColumn("norm", sqrt(dot("features", "features", rank)))
        .withColumn("features", divide_by("norm"))
        .drop("scale", "norm")
    )


def explode_dimensions(df: DataFrame, *keys: str) -> DataFrame:
    """Explode ``features`` into rows of the keys, 1-based ``dim``, ``n_ratings`` and ``weight``."""
    exploded_df = df.select(
        *keys, "n_ratings", posexplode("features").alias("at", "weight")
    )
    return exploded_df.selectExpr(*keys, "at + 1 AS dim", "n_ratings", "weight")
