import numpy as np
import pytest

from factorloom.llm.hash_forest import (
    ForestParams,
    embedding_neighbours,
    measure_recall,
    nearest_neighbours,
)
from factorloom.sources.tables import create_local_df
from tests.llm.corpora import read_rows
from tests.support import settings

SCHEMA = "vec_id bigint, embedding array<double>"


def find_exact_neighbours(vectors, step):
    for query_id in range(0, len(vectors), step):
        distances = np.sqrt(((vectors - vectors[query_id]) ** 2).sum(axis=1))
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        yield from (
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        )


def recall(rows, vectors, step):
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in find_exact_neighbours(vectors, step)
    }
    assert len(rows) == len(ground_truth)
    for row in rows:
        assert row.score == pytest.approx(
            np.linalg.norm(vectors[row[0]] - vectors[row[2]]), 1e-12
        )
    return len(ground_truth & {(row.query_id, row.vec_id) for row in rows}) / len(
        ground_truth
    )


def generate_vectors(distribution):
    rng = np.random.default_rng(1)
    noise = rng.standard_normal((3000, 24))
    return {
        "sphere": noise / np.linalg.norm(noise, axis=1, keepdims=True),
        "far clusters": 100
        + rng.standard_normal((30, 24)).repeat(100, axis=0)
        + 0.2 * noise,
        "mixed lengths": noise * rng.lognormal(0, 1, (3000, 1)),
    }[distribution]


@pytest.mark.parametrize("shape", ["sphere", "far clusters", "mixed lengths"])
def test_recall_meets_target_across_distributions(spark, shape):
    vectors = generate_vectors(shape)
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    queries_df = df.filter("vec_id % 20 = 0")
    measured_recall = recall(nearest_neighbours(df, queries_df).collect(), vectors, 20)
    assert measured_recall >= 0.95
    assert measure_recall(df, queries_df) == pytest.approx(measured_recall)


def test_sharded_batched_search_is_exact_and_breaks_ties_by_lowest_id(spark):
    vectors = generate_vectors("sphere")[:600]
    vectors[::3] = vectors[0]
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    params = ForestParams(recall=1, trees=4, shard_rows=70)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 13}):
        actual = nearest_neighbours(
            df, df.filter("vec_id % 20 = 0"), params=params
        ).collect()
    assert sorted(actual) == list(find_exact_neighbours(vectors, 20))


def test_multi_round_search_with_query_blocks_is_exact(spark):
    vectors = generate_vectors("far clusters")[:400]
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    params = ForestParams(recall=1, trees=2, shard_rows=40, block_queries=7)
    actual = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), params=params
    ).collect()
    assert sorted(actual) == list(find_exact_neighbours(vectors, 20))


def test_recall_meets_target_when_later_rounds_stop_early(spark):
    vectors = generate_vectors("sphere")
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    params = ForestParams(shard_rows=40)
    result_df = nearest_neighbours(df, df.filter("vec_id % 20 = 0"), params=params)
    assert recall(result_df.collect(), vectors, 20) >= 0.95


def test_neighbours_are_deduplicated_by_id(spark):
    rows = [(1, [1.0, step / 100]) for step in range(1, 13)]
    rows += [(vec_id, [1.0, float(vec_id)]) for vec_id in (0, 2, 3, 4)]
    df = create_local_df(spark, rows, SCHEMA)
    actual = nearest_neighbours(df, df.filter("vec_id = 0"), 3).collect()
    assert sorted(actual) == [(0, 1, 1, 0.01), (0, 2, 2, 2.0), (0, 3, 3, 3.0)]


def test_ranking_uses_double_precision(spark):
    vectors = (
        generate_vectors("sphere")[:4].repeat(50, axis=0)
        + 1e-10 * generate_vectors("mixed lengths")[:200]
    )
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    params = ForestParams(recall=1, trees=2, shard_rows=20)
    result_df = nearest_neighbours(df, df.filter("vec_id % 20 = 0"), params=params)
    assert sorted(result_df.collect()) == list(find_exact_neighbours(vectors, 20))


def test_invalid_vectors_are_excluded(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 3.0]),
        (1, [1.0, 3.0]),
        (2, [1.0, 2.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    df = create_local_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 3)], SCHEMA
    )
    assert sorted(nearest_neighbours(df, df).collect()) == [
        (0, 1, 1, 3.0),
        (1, 1, 0, 3.0),
    ]
    assert nearest_neighbours(df.limit(0), df).collect() == []


def test_recall_meets_target_on_sample_data(spark, medium_dir):
    rows = sorted(read_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        recall(embedding_neighbours(spark, medium_dir).collect(), vectors, 100) >= 0.9
    )
