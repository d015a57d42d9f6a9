"""Count the concordant pairs of two orderings without enumerating the pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from factorloom.operators.lookup import lookup
from factorloom.operators.ordering import running_totals
from factorloom.sources.scratch import materialize


def count_concordant_pairs(
    rows: DataFrame, key: str, label_col: str, score_col: str
) -> DataFrame:
    """Return ``n_pairs`` (row pairs with different labels), ``n_agree`` and ``n_tied`` per key.

    A pair is concordant (``n_agree``) if the row with the higher label has a strictly higher score,
    and tied if the scores are equal. Keys without a pair are omitted.

    Distinct labels are ranked in ascending order. Two different ranks have exactly one most
    significant differing bit, so every pair is counted once if, for each bit, rows that share all
    higher bits are sorted by score and each row counts the preceding rows with the opposite bit.
    This requires a running total over n * log(distinct labels) rows.
    """
    materialized = materialize(rows.select(key, label_col, score_col)).frame
    labels = materialize(materialized.select(label_col).distinct())
    label_ranks = running_totals(labels.frame, [], [label_col], level=lit(1))
    n_bits = max(1, labels.rows.bit_length())

    bit_counts = (
        lookup(materialized, label_ranks, label_col, rows=labels.rows)
        .withColumn("digit", expr(f"explode(sequence(0, {n_bits - 1}))"))
        .groupBy(
            key,
            "digit",
            expr("shiftright(level, digit + 1)").alias("higher"),
            score_col,
        )
        .agg(
            expr("count_if(getbit(level, digit) = 0) AS lows"),
            expr("count_if(getbit(level, digit) = 1) AS highs"),
        )
    )
    cumulative_counts = running_totals(
        bit_counts,
        [key, "digit", "higher"],
        [score_col],
        lows_so_far=col("lows"),
        highs_so_far=col("highs"),
    )
    return (
        cumulative_counts.groupBy(key)
        .agg(
            expr("sum(highs * lows_so_far + lows * (highs_so_far - highs)) AS n_pairs"),
            expr("sum(highs * (lows_so_far - lows)) AS n_agree"),
            expr("sum(highs * lows) AS n_tied"),
        )
        .filter("n_pairs > 0")
    )
