import math

import pytest
from factorloom.plans.preparation import dumps, quality
from factorloom.plans.preparation.changes import RatingsMirror
from factorloom.plans.preparation.id_index import IdIndex
from factorloom.sources.tables import RATING_DUMP_SCHEMA, read_table, create_local_df
from factorloom.sources.warehouse import Warehouse
from tests.support import (
    at,
    make_feed_df,
    make_ratings_df,
    collect_sorted_rows,
    write_data_dir,
)


def test_load_lines_parses_or_quarantines_each_line_exactly_once(spark, tmp_path):
    lines = [
        (1, "a.csv", "9007199254740993.9, -2,4.5,1709251200\r"),
        (2, "a.csv", "1;2"),
    ]
    dumps.load_lines(create_local_df(spark, lines, RATING_DUMP_SCHEMA), str(tmp_path))
    lines.append((3, "b.csv", "x,1,1,1"))
    dumps.load_lines(create_local_df(spark, lines, RATING_DUMP_SCHEMA), str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path), dumps.SCHEMAS)
    assert collect_sorted_rows(warehouse.read("ratings")) == [
        (1, 2**53 + 1, -2, 4.5, at(0))
    ]
    assert collect_sorted_rows(warehouse.read("quarantine")) == [
        (2, "a.csv", "1;2", "bad_shape"),
        (3, "b.csv", "x,1,1,1", "bad_number"),
    ]


def test_invalid_rows_are_quarantined_with_all_failure_reasons(spark, tmp_path):
    # The NaN rating cannot be detected from the file statistics.
    data_dir = write_data_dir(
        tmp_path / "data",
        ratings=[(1, 1, 1, 9.0, at(0)), (2, 1, 1, math.nan, at(0))],
        rating_feed=[(3, None, 1, None, at(0), 1)],
    )
    for _ in range(2):
        quality.ratings_quality_report(spark, data_dir, f"{tmp_path}/bad")
    quarantine_df = Warehouse(spark, f"{tmp_path}/bad", quality.SCHEMAS).read(
        "quarantine"
    )
    assert collect_sorted_rows(
        quarantine_df.select("rating_id", "source", "reasons")
    ) == [
        (2, "ratings", ["non_finite"]),
        (3, "rating_feed", ["null_user", "null_rating"]),
    ]


def test_feed_merge_is_idempotent(spark, odd_dir, tmp_path):
    mirror = RatingsMirror(spark, str(tmp_path))
    feed_df = read_table(spark, odd_dir, "rating_feed")
    mirror.start_from(read_table(spark, odd_dir, "ratings"))
    assert (
        mirror.merge(feed_df)
        == mirror.read().filter("outcome != 'unchanged'").count()
        > 0
    )
    snapshot = mirror.warehouse.snapshot()
    mirror.start_from(read_table(spark, odd_dir, "ratings"))
    assert mirror.merge(feed_df) == 0
    assert mirror.warehouse.snapshot() == snapshot


def test_extending_id_index_preserves_existing_mappings(spark, tmp_path):
    index = IdIndex(spark, str(tmp_path))
    initial_df = make_ratings_df(
        spark, [(1, 2**32 + 5, 9, None, None), (2, 5, None, 1.0, at(0))]
    )
    assert index.extend(initial_df) == 3
    feed_df = make_feed_df(spark, 4, [(3, 1, 9, 1.0, at(1))])
    assert [index.extend(feed_df), index.extend(feed_df)] == [1, 0]
    assert collect_sorted_rows(index.read()) == [
        ("product", 9, 0, None),
        ("user", 1, 2, 4),
        ("user", 5, 0, None),
        ("user", 2**32 + 5, 1, None),
    ]
