"""Data quality checks for rows that would break or distort training."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, count_if, expr, lit, when

from factorloom.functions.ratings import (
    HIGHEST_RATING,
    LOWEST_RATING,
    defect_conditions,
    is_finite,
    is_usable,
)
from factorloom.registry import job
from factorloom.sources.scratch import new_output_path
from factorloom.sources.tables import RATING_FEED_SCHEMA, read_table
from factorloom.sources.warehouse import Warehouse

SCHEMAS = {"quarantine": f"source string, {RATING_FEED_SCHEMA}, reasons array<string>"}


def count_problems(ratings: DataFrame) -> DataFrame:
    """Return one row per ``problem`` type, with the ``n_rows`` affected and their ``share``."""
    int32_range = f"BETWEEN {-(2**31)} AND {2**31 - 1}"
    flags = {
        **defect_conditions(),
        "off_scale": is_finite("rating")
        & ~col("rating").between(LOWEST_RATING, HIGHEST_RATING),
        "wide_id": expr(f"user_id NOT {int32_range} OR item_id NOT {int32_range}"),
    }
    counts = {
        **{name: count_if(flag) for name, flag in flags.items()},
        "repeated_id": expr("count(*) - count(DISTINCT rating_id)"),
        "repeated_pair": expr(
            "count(user_id, item_id) - count(DISTINCT user_id, item_id)"
        ),
    }
    agg_exprs = (count.alias(name) for name, count in counts.items())
    totals = ratings.agg(expr("count(*) AS total"), *agg_exprs)
    return totals.unpivot("total", list(counts), "problem", "n_rows").selectExpr(
        "problem", "n_rows", "try_divide(n_rows, total) AS share"
    )


def unusable_rows(ratings: DataFrame) -> DataFrame:
    """Return the rows excluded from training, each with an array of rejection ``reasons``."""
    reasons = array(*(when(flag, name) for name, flag in defect_conditions().items()))
    return ratings.filter(~is_usable()).withColumn("reasons", array_compact(reasons))


def validate_sources(
    sources: Mapping[str, DataFrame], quarantine_path: str
) -> DataFrame:
    """Quarantine the invalid rows of each source and return problem counts per source."""

    def union_sources(transform) -> DataFrame:
        tagged = (
            transform(sources[name]).select(lit(name).alias("source"), "*")
            for name in sources
        )
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)

    invalid = union_sources(unusable_rows)
    with Warehouse(invalid.sparkSession, quarantine_path, SCHEMAS).transaction() as txn:
        txn.replace("quarantine", invalid)
    return union_sources(count_problems)


@job
def ratings_quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count nulls, invalid values, ids that overflow int32 and duplicates in both rating sources."""
    sources = {
        name: read_table(spark, data_dir, name) for name in ("ratings", "rating_feed")
    }
    return validate_sources(sources, output or new_output_path(spark, "quality"))
