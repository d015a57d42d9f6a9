"""Ratings for duplicate user-item pairs are summed within ALS blocks, with no extra shuffle."""

from collections import Counter

from pyspark.sql.functions import expr

from factorloom.functions.ratings import PAIR_KEYS
from factorloom.limits import TASK_ROWS
from factorloom.operators.als import fit_als
from factorloom.params import AlsParams
from factorloom.plans.training.variants import als_implicit
from tests.support import assert_vectors_close, settings, split_vectors_by_side
from tests.traffic import generate_random_ratings, measure_task_io


def test_implicit_fit_shuffles_ratings_only_to_build_blocks(spark, tmp_path):
    ratings = generate_random_ratings(spark, 400_000, n_users=500, n_items=500)
    ratings.write.parquet(f"{tmp_path}/ratings.parquet")
    assert (
        measure_task_io(spark, lambda: als_implicit(spark, str(tmp_path)))["moved"]
        < 12 * 400_000
    )


def test_duplicate_hot_pairs_are_summed_without_precision_loss(spark):
    """The hot user-item pair has 2,501 ratings, a total float16 cannot represent exactly."""
    events_df = generate_random_ratings(
        spark, 15_001, n_users=90, n_items=40
    ).selectExpr(
        "IF(rating_id % 3 = 0, -7, user_id) AS user_id",
        "IF(rating_id % 2 = 0, -7, item_id) AS item_id",
        "1D AS rating",
    )
    aggregated_df = events_df.groupBy(*PAIR_KEYS).agg(expr("sum(rating) AS rating"))
    params = AlsParams(3, 0.1, 2, confidence=10.0)
    expected = fit_als(aggregated_df, params).by_side().collect()
    with settings(spark, {TASK_ROWS: 400}):
        actual = fit_als(events_df, params, add_repeats=True).by_side().collect()
    assert Counter(row[:3] for row in actual) == Counter(row[:3] for row in expected)
    for actual_vectors, expected_vectors in zip(
        split_vectors_by_side(actual), split_vectors_by_side(expected)
    ):
        assert_vectors_close(actual_vectors, expected_vectors)
