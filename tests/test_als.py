"""Test that ALS fits are least-squares solutions and depend only on ratings and parameters."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from factorloom.errors import InvalidSetting
from factorloom.limits import BROADCAST_BYTES, TASK_ROWS
from factorloom.operators.als import fit_als, fit_models, max_fits_per_batch
from factorloom.operators.matrix import RatingMatrix
from factorloom.params import QUICK_FIT_PARAMS, THOROUGH_FIT_PARAMS, AlsParams, FitSpec
from factorloom.plans.training.variants import (
    als_implicit,
    als_nonnegative,
    als_with_biases,
    fit_biases,
)
from factorloom.sources.tables import read_valid_ratings
from tests.support import (
    assert_least_squares_fit,
    assert_vectors_close,
    at,
    max_partition_share,
    build_normal_equations,
    make_ratings_df,
    settings,
    split_vectors_by_side,
    training_rmse,
    read_valid_rows,
)


def vectors(model):
    return split_vectors_by_side(model.by_side().collect())


def test_fit_preserves_64_bit_ids_and_counts_duplicate_ratings(
    spark, at_any_size, odd_dir
):
    users, items = vectors(
        fit_als(read_valid_ratings(spark, odd_dir), QUICK_FIT_PARAMS)
    )
    rows = read_valid_rows(odd_dir, "ratings")
    assert {7, 2**32 + 7, -(2**63)} <= users.keys()
    assert_least_squares_fit(rows, users, items, 0.01)
    assert training_rmse(rows, users, items) < np.std([row["rating"] for row in rows])


@pytest.mark.parametrize("iterations", [2, 10])
def test_batched_models_use_only_their_own_training_rows(spark, odd_dir, iterations):
    ratings_df = read_valid_ratings(spark, odd_dir).where(
        "user_id != 7 AND item_id != 7"
    )
    cutoff_spec = FitSpec.before(AlsParams(3, 0.05, iterations), 300)
    fit_specs = [cutoff_spec, FitSpec(AlsParams(3, 0.2, iterations))]
    with RatingMatrix(ratings_df, ratings_df.rating_id) as matrix:
        models = fit_models(matrix, fit_specs)
    standalone_model = fit_als(ratings_df.where("rating_id < 300"), cutoff_spec.params)
    assert_vectors_close(
        vectors(models.model(0))[0], vectors(standalone_model)[0], 1e-5
    )
    for model_id, spec in enumerate(fit_specs):
        rows = [
            row.asDict()
            for row in ratings_df.collect()
            if row.rating_id not in spec.unseen
        ]
        assert_least_squares_fit(
            rows, *vectors(models.model(model_id)), spec.params.reg_lambda
        )
        counts = models.model(model_id).users.frame.select("id", "n_ratings").collect()
        assert dict(counts) == Counter(row["user_id"] for row in rows)


def test_only_lambda_may_differ_between_batched_models():
    with pytest.raises(InvalidSetting):
        fit_models(None, [FitSpec(AlsParams(rank=2)), FitSpec(AlsParams(rank=3))])


def test_high_rank_fit(spark, odd_dir):
    model = fit_als(
        read_valid_ratings(spark, odd_dir), AlsParams(rank=13, iterations=1)
    )
    assert_least_squares_fit(read_valid_rows(odd_dir, "ratings"), *vectors(model), 0.01)


def test_size_limits_do_not_change_factors_over_many_iterations(spark, small_dir):
    ratings_df = read_valid_ratings(spark, small_dir)
    baseline_factors = vectors(fit_als(ratings_df, THOROUGH_FIT_PARAMS))
    with settings(spark, {BROADCAST_BYTES: 0, TASK_ROWS: 3000}):
        for actual, expected in zip(
            vectors(fit_als(ratings_df, THOROUGH_FIT_PARAMS)), baseline_factors
        ):
            assert_vectors_close(actual, expected)


def test_fits_are_batched_within_broadcast_limit(spark, odd_dir):
    fit_specs = [FitSpec(AlsParams(2, reg_lambda, 1)) for reg_lambda in (0.1, 0.2, 0.3)]
    with RatingMatrix(read_valid_ratings(spark, odd_dir)) as matrix:
        assert max_fits_per_batch(matrix, fit_specs) == 3
        single_batch_models = fit_models(matrix, fit_specs)
        with settings(spark, {BROADCAST_BYTES: 17_000}):
            assert max_fits_per_batch(matrix, fit_specs) == 2
            multi_batch_models = fit_models(matrix, fit_specs)
    for model_id in range(3):
        users, _ = vectors(single_batch_models.model(model_id))
        assert_vectors_close(vectors(multi_batch_models.model(model_id))[0], users)
        assert multi_batch_models.model(model_id).users.max_rows == len(users)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**27])
def test_duplicate_ratings_do_not_skew_partitions(spark, as_if_huge, broadcast_bytes):
    users_df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 5, id) AS user_id"
    )
    items_df = spark.range(8000).selectExpr("id AS item_id")
    limits = {BROADCAST_BYTES: broadcast_bytes, TASK_ROWS: 1000}
    with (
        settings(spark, limits),
        RatingMatrix(
            users_df.selectExpr("user_id", "user_id AS item_id", "3D AS rating")
        ) as matrix,
    ):
        assert max_partition_share(matrix.in_order_of("product")) < 0.2
        assert (
            max_partition_share(
                matrix.with_partners("user", items_df, rows=8000, width=1)
            )
            < 0.2
        )


def test_input_partitioning_does_not_change_model(spark, small_dir):
    ratings_df = read_valid_ratings(spark, small_dir)
    baseline_factors, _ = vectors(fit_als(ratings_df, QUICK_FIT_PARAMS))
    repartitioned_factors, _ = vectors(
        fit_als(ratings_df.repartition(7), QUICK_FIT_PARAMS)
    )
    assert_vectors_close(baseline_factors, repartitioned_factors)


def test_fits_single_rating(spark):
    users, items = vectors(
        fit_als(make_ratings_df(spark, [(1, 5, 5, 4.0, at(0))]), QUICK_FIT_PARAMS)
    )
    assert users[5] @ items[5] == pytest.approx(4.0, rel=0.01)


def brute_force_nnls_loss(gram, rhs):
    """Return the minimum non-negative least-squares loss by enumerating all active sets."""
    losses = [0.0]
    for size in range(1, len(rhs) + 1):
        for free_indices in map(list, combinations(range(len(rhs)), size)):
            solution = np.linalg.solve(
                gram[np.ix_(free_indices, free_indices)], rhs[free_indices]
            )
            if solution.min() >= 0:
                losses.append(-solution @ rhs[free_indices])
    return min(losses)


def test_nonnegative_fit(spark, small_dir):
    users, items = split_vectors_by_side(als_nonnegative(spark, small_dir).collect())
    rows = read_valid_rows(small_dir, "ratings")
    assert min(vector.min() for vector in [*users.values(), *items.values()]) >= 0
    assert training_rmse(rows, users, items) < np.std([row["rating"] for row in rows])
    for user, (gram, rhs) in build_normal_equations(
        rows, "user_id", "item_id", items, 0.09
    ).items():
        loss = users[user] @ gram @ users[user] - 2 * users[user] @ rhs
        assert loss == pytest.approx(brute_force_nnls_loss(gram, rhs), rel=1e-6)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_implicit_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    users, items = split_vectors_by_side(als_implicit(spark, data_dir).collect())
    interaction_counts = Counter(
        (row["user_id"], row["item_id"]) for row in read_valid_rows(data_dir, "ratings")
    )
    item_matrix = np.array(list(items.values()))
    expected = {}
    for user in {user for user, _ in interaction_counts}:
        counts = np.array([interaction_counts[user, item] for item in items])
        weighted_factors = item_matrix.T * (1 + 10 * counts)
        penalty = 0.09 * np.count_nonzero(counts) * np.eye(6)
        expected[user] = np.linalg.solve(
            weighted_factors @ item_matrix + penalty, weighted_factors @ (counts > 0)
        )
    assert_vectors_close(users, expected, 1e-5)
    scores = np.array(list(users.values())) @ item_matrix.T
    is_rated = np.array(
        [[interaction_counts[user, item] > 0 for item in items] for user in users]
    )
    assert scores[is_rated].mean() >= scores[~is_rated].mean() + 0.1


def test_biases_are_invariant_to_constant_rating_shift(spark, odd_dir):
    ratings_df = read_valid_ratings(spark, odd_dir)
    baseline_pdf, shifted_pdf = (
        fit_biases(df, passes=2).orderBy("side", "id").toPandas()
        for df in (ratings_df, ratings_df.withColumn("rating", ratings_df.rating + 3))
    )
    np.testing.assert_allclose(shifted_pdf.bias, baseline_pdf.bias, atol=1e-12)
    np.testing.assert_allclose(shifted_pdf.global_mean, baseline_pdf.global_mean + 3)


def test_vectors_include_biases_and_factors_fit_residuals(spark, odd_dir):
    users, items = split_vectors_by_side(als_with_biases(spark, odd_dir).collect())
    assert {u[7] for u in users.values()} == {v[6] for v in items.values()} == {1.0}
    rows = read_valid_rows(odd_dir, "ratings")
    for row in rows:
        row["rating"] -= users[row["user_id"]][6] + items[row["item_id"]][7]
    assert_least_squares_fit(
        rows,
        *({key: v[:6] for key, v in side.items()} for side in (users, items)),
        0.09,
    )


def test_biases_reduce_holdout_rmse(spark, medium_dir):
    users, items = split_vectors_by_side(als_with_biases(spark, medium_dir).collect())
    baseline_factors = vectors(
        fit_als(read_valid_ratings(spark, medium_dir), THOROUGH_FIT_PARAMS)
    )
    holdout_rows = read_valid_rows(medium_dir, "rating_feed")
    scorable_rows = [
        row
        for row in holdout_rows
        if row["user_id"] in users and row["item_id"] in items
    ]
    assert training_rmse(scorable_rows, users, items) < training_rmse(
        scorable_rows, *baseline_factors
    )
