"""Pruned nearest-neighbor searches match brute-force scoring of all pairs."""

import numpy as np
import pytest
from factorloom.limits import TASK_ROWS
from factorloom.operators import grouped_nearest
from tests.support import (
    at,
    make_pairs_df,
    get_query_plan,
    published_vectors,
    settings,
    make_vectors,
)


def make_edge_case_vectors(count, rank, seed):
    """Return random vectors keyed by ID; about a third are identical and some are zero."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0.3, 1.0, (count, rank))
    vectors[::3] = 2 * vectors[0]
    vectors[1::17] = 0.0
    return dict(zip((rng.permutation(count) * 2**31 - 5).tolist(), vectors))


def test_partition_count_accounts_for_all_tiles_of_large_group(spark):
    pairs_df = make_pairs_df(spark, [(1, key) for key in range(1000)])
    vectors = make_vectors(spark, {key: [1.0, key] for key in range(1000)})
    with settings(spark, {TASK_ROWS: 10_000}):
        neighbors_df = grouped_nearest.find_nearest_in_group(
            pairs_df, pairs_df, vectors
        )
    # Each side has 50 splits, so 2,000 rows are replicated to 100,000, at 5,000 rows per task.
    assert ", 20), REPARTITION_BY_NUM" in get_query_plan(neighbors_df)
