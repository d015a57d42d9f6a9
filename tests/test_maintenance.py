"""Erasure, rollback and compaction modify only the intended data and are idempotent."""

import logging
from collections import Counter

import pytest
from factorloom.plans.maintenance.erasure import forget_users
from factorloom.plans.maintenance.rollback import model_rollback
from tests.support import (
    assert_least_squares_fit,
    at,
    run_sql,
    collect_sorted_rows,
    split_vectors_by_side,
    read_valid_rows,
)


def test_erasure_removes_users_from_old_and_new_versions(
    spark, at_any_size, odd_dir, tmp_path
):
    result = forget_users(spark, odd_dir, str(tmp_path)).collect()
    erased_user_ids = set(
        run_sql(odd_dir, "FROM erasure_requests")["user_id"].to_pylist()
    )
    initial_ratings = read_valid_rows(odd_dir, "ratings")
    feed = read_valid_rows(odd_dir, "rating_feed")
    watermark = max(row["rated_at"] for row in initial_ratings)
    ingested_ratings = initial_ratings + [
        row for row in feed if row["rated_at"] > watermark
    ]
    retained_ratings = [
        row for row in ingested_ratings if row["user_id"] not in erased_user_ids
    ]
    assert_least_squares_fit(
        retained_ratings,
        *split_vectors_by_side(row for row in result if row.model_id == 8),
        0.01,
    )

    rating_counts = Counter(("user", row["user_id"]) for row in retained_ratings)
    rating_counts.update(("product", row["item_id"]) for row in retained_ratings)
    assert all(row.n_logged == rating_counts[row.side, row.id] for row in result)
    expected_factor_counts = Counter(
        (row["model_id"], side, row["id"])
        for side in ("user", "product")
        for row in run_sql(odd_dir, f"FROM {side}_factors").to_pylist()
        if side == "product" or row["id"] not in erased_user_ids
    )
    assert {
        row[:3]: row.n_stored for row in result if row.model_id < 8
    } == expected_factor_counts

    commits = sorted(tmp_path.glob("*/_commits/*.json"))
    assert forget_users(spark, odd_dir, str(tmp_path)).count() == len(result)
    assert sorted(tmp_path.glob("*/_commits/*.json")) == commits


def test_erasure_skips_retraining_without_ratings(spark, empty_dir):
    assert forget_users(spark, empty_dir).collect() == []


def test_rollback_is_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        collect_sorted_rows(model_rollback(spark, odd_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert first == second and {row[:3] for row in first} == {(8, 1, 4)}
