import numpy as np
import pytest

from factorloom.plans.evaluation.drift import (
    compare_model_errors,
    item_vector_drift,
    compute_vector_drift,
)
from tests.support import at, make_model, make_ratings_df, make_vectors


@pytest.mark.parametrize("new_rank", [3, 5])
def test_vector_drift_ignores_rotation_and_detects_real_changes(spark, new_rank):
    rng = np.random.default_rng(0)
    old_vectors = dict(enumerate(rng.normal(size=(2000, 3)))) | {
        -1: np.zeros(3),
        -2: np.ones(3),
    }
    rotation = np.linalg.qr(rng.normal(size=(new_rank, new_rank)))[0][:3]
    new_vectors = {
        key: vector @ rotation for key, vector in old_vectors.items() if key != 5
    }
    new_vectors[-2] = -new_vectors[-2]
    drift_df = compute_vector_drift(
        make_vectors(spark, old_vectors), make_vectors(spark, new_vectors)
    )
    actual = {key: metrics for key, *metrics in drift_df.collect()}
    assert actual.keys() == new_vectors.keys()
    assert actual.pop(-1) == [0.0, None]
    assert actual.pop(-2) == pytest.approx([2 * np.sqrt(3), -1.0], abs=1e-3)
    np.testing.assert_allclose(
        list(actual.values()), [[0.0, 1.0]] * len(actual), atol=1e-3
    )


def test_item_vector_drift_requires_two_stored_versions(spark, odd_dir, empty_dir):
    drift = item_vector_drift(spark, odd_dir).toPandas()
    assert drift.item_id.is_unique and drift.similarity.dropna().between(-1, 1).all()
    assert drift.similarity.mean() > 0
    assert item_vector_drift(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(("n_fans", "verdict"), [(1, "unclear"), (30, "better")])
def test_improvement_for_single_heavy_user_is_not_significant(spark, n_fans, verdict):
    ratings = [(user % n_fans, 4.0) for user in range(30)] + [
        (100 + n, 1.0) for n in range(3)
    ]
    holdout_df = make_ratings_df(
        spark, [(0, user, 1, rating, at(0)) for user, rating in ratings]
    )
    user_vectors = {user: [1.0] for user, _ in ratings}
    old_model, new_model = (
        make_model(spark, user_vectors, {1: [score]}) for score in (2.5, 3.5)
    )
    comparison = compare_model_errors(old_model, new_model, holdout_df).first()
    assert comparison.new_rmse < comparison.old_rmse and comparison.verdict == verdict
