"""Training shuffles factor vectors between blocks, but never reshuffles partitioned ratings."""

import numpy as np
import pytest

from factorloom.functions.sampling import uniform, uniform_of_ids
from factorloom.limits import BROADCAST_BYTES, TASK_ROWS
from factorloom.operators.als import fit_als
from factorloom.operators.matrix import RatingMatrix
from factorloom.params import AlsParams
from factorloom.plans.training.variants import fit_biases, fit_with_biases
from tests.support import assert_vectors_close, settings, split_vectors_by_side
from tests.traffic import generate_random_ratings, measure_task_io

N_RATINGS = 60_000


@pytest.fixture
def ratings(spark):
    return generate_random_ratings(spark, N_RATINGS, n_users=1000, n_items=500)


@pytest.fixture
def skewed(spark):
    """Skewed ratings: one user has 1/3 of the rows, one item has 1/2, and their pair has 1/6."""
    return generate_random_ratings(spark, 1200, n_users=90, n_items=40).selectExpr(
        "IF(rating_id % 3 = 0, -7, user_id) AS user_id",
        "IF(rating_id % 2 = 0, -7, item_id) AS item_id",
        "rating",
    )


def measure_bytes_per_rating(spark, action):
    with settings(
        spark, {BROADCAST_BYTES: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        return measure_task_io(spark, action)["moved"] / N_RATINGS


def test_numpy_uniform_matches_column_expression(spark):
    ids = [0, 1, -1, 2**32 + 7, 2**63 - 1, -(2**63)]
    samples_df = spark.createDataFrame(zip(ids), "id bigint").select(
        uniform("id", 42, 3, scale=0.7)
    )
    expected = [sample for (sample,) in samples_df.collect()]
    assert uniform_of_ids(np.array(ids), 42, 3, scale=0.7).tolist() == expected


@pytest.mark.parametrize("confidence", [None, 10.0])
def test_splitting_hot_ids_across_blocks_matches_single_block_fit(
    spark, skewed, confidence
):
    params = AlsParams(3, 0.1, 2, confidence=confidence)
    single_block = split_vectors_by_side(fit_als(skewed, params).by_side().collect())
    with settings(spark, {TASK_ROWS: 30}), RatingMatrix(skewed) as matrix:
        blocking, _ = matrix.blocks()
        assert blocking.count == 5
        assert [ids.tolist() for ids in blocking.hot.values()] == [[-7], [-7]]
        multi_block = split_vectors_by_side(fit_als(skewed, params).by_side().collect())
    for actual, expected in zip(multi_block, single_block):
        assert_vectors_close(actual, expected)


def test_residual_fit_avoids_joining_ratings(spark, ratings):
    assert (
        measure_bytes_per_rating(spark, lambda: fit_with_biases(ratings, AlsParams()))
        < 100
    )


def test_residual_fit_with_hot_ids_matches_single_block_fit(spark, skewed):
    params = AlsParams(2, 0.1, 1)
    single_block = split_vectors_by_side(
        fit_with_biases(skewed, params).by_side().collect()
    )
    with settings(spark, {TASK_ROWS: 600}):
        multi_block = split_vectors_by_side(
            fit_with_biases(skewed, params).by_side().collect()
        )
    for actual, expected in zip(multi_block, single_block):
        assert_vectors_close(actual, expected)


def test_broadcast_item_vectors_are_not_shuffled_with_scored_rows(spark, ratings):
    model = fit_als(ratings, AlsParams(rank=12, iterations=1))
    item_broadcast_conf = {
        BROADCAST_BYTES: 140_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, item_broadcast_conf):
        bytes_moved = measure_task_io(
            spark, lambda: model.score(ratings).agg({"score": "sum"}).first()
        )["moved"]
    assert bytes_moved < 15 * N_RATINGS


def test_biases_are_not_collected_to_driver(spark):
    ratings = generate_random_ratings(spark, 400_000, n_users=200_000, n_items=50_000)
    assert (
        measure_task_io(spark, lambda: fit_biases(ratings, passes=3).count())[
            "returned"
        ]
        < 1_500_000
    )
