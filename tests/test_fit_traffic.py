"""Fitting, publishing and serving a model avoid unnecessary shuffle and disk I/O."""

import numpy as np
import pyarrow as pa

from factorloom.limits import BROADCAST_BYTES
from factorloom.operators.als import fit_models, evaluate_fits
from factorloom.operators.blocks import pack, unpack
from factorloom.operators.matrix import RatingMatrix
from factorloom.params import QUICK_FIT_PARAMS, AlsParams, FitSpec
from factorloom.plans.training.updating import train_and_publish_if_better
from factorloom.sources.table_store import TableStore
from tests.support import make_model, settings
from tests.traffic import generate_random_ratings, measure_task_io


def test_pack_compresses_arrays_losslessly():
    vectors = np.random.default_rng(1).normal(size=(20_000, 6))
    assert len(pack(vectors)) < 0.92 * vectors.nbytes
    arrays = [
        vectors,
        vectors.T,
        vectors[::3, 1],
        vectors[:0],
        np.array([np.nan, -0.0, 5e-324, -np.inf]),
        np.array([-(2**63), 2**63 - 1]),
        np.array([True, False]),
        np.array([0.5], np.float16),
        np.array(7),
    ]
    for actual, expected in zip(unpack(pa.scalar(pack(*arrays))), arrays, strict=True):
        assert (actual.shape, actual.dtype) == (expected.shape, expected.dtype)
        assert actual.tobytes() == expected.tobytes()


def test_ratings_are_shuffled_once_per_side(spark):
    with RatingMatrix(
        generate_random_ratings(spark, 200_000, n_users=10_000, n_items=2000)
    ) as matrix:
        assert measure_task_io(spark, matrix.blocks)["moved"] < 9 * matrix.size


def test_user_vectors_are_not_shuffled_for_holdout_ratings(spark):
    ratings = generate_random_ratings(spark, 200_000, n_users=10_000, n_items=200)
    params = AlsParams()
    with RatingMatrix(ratings, ratings.rating_id % 8) as matrix:
        matrix.blocks()

        def measure_bytes_moved(spec):
            return measure_task_io(spark, lambda: evaluate_fits(matrix, [spec]))[
                "moved"
            ]

        assert measure_bytes_moved(
            FitSpec.before(params, 1)
        ) < 0.65 * measure_bytes_moved(FitSpec(params))


def test_fitted_models_are_published_without_a_shuffle(spark, tmp_path):
    ratings = generate_random_ratings(spark, 60_000, n_users=10_000, n_items=2000)
    with settings(spark, {BROADCAST_BYTES: 0}), RatingMatrix(ratings) as matrix:
        models = fit_models(
            matrix, [FitSpec(AlsParams(6, reg_lambda, 1)) for reg_lambda in (0.1, 0.2)]
        )
    store = TableStore(spark, str(tmp_path))
    bytes_moved = measure_task_io(
        spark, lambda: [store.publish(models.model(i)) for i in (0, 1)]
    )["moved"]
    assert bytes_moved < 1.2 * sum(
        file.stat().st_size for file in tmp_path.rglob("*.parquet")
    )

    tables = store.tables()
    model_entries_df = tables.models.select("entry_id", "id")
    rows = (
        tables.all_factors()
        .select("entry_id", "model_id")
        .union(model_entries_df)
        .collect()
    )
    entry_ids, versions = zip(*sorted(rows))
    assert (
        len(set(entry_ids))
        == len(entry_ids)
        == 2 + models.users.max_rows + models.items.max_rows
    )
    assert list(versions) == sorted(versions)


def test_model_comparison_excludes_training_ratings_only_once(spark, tmp_path):
    ratings = generate_random_ratings(spark, 200_000, n_users=20, n_items=10)
    train_df = ratings.filter("rating_id >= 100")
    eval_df = ratings.filter("rating_id < 200")
    store = TableStore(spark, str(tmp_path))
    comparisons = []
    store.publish(
        make_model(spark, *(dict.fromkeys(range(n), [1.0]) for n in (20, 10)))
    )
    with settings(
        spark, {BROADCAST_BYTES: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        io_metrics = measure_task_io(
            spark,
            lambda: comparisons.append(
                train_and_publish_if_better(store, train_df, eval_df, QUICK_FIT_PARAMS)
            ),
        )
    assert (comparisons[0].n_compared, comparisons[0].published) == (100, True)
    assert io_metrics["moved"] < 5 * 200_000
