"""Operators match their reference implementations on skewed data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from factorloom.limits import TASK_ROWS
from factorloom.operators.asof import asof_join_forward
from factorloom.operators.concordance import count_concordant_pairs
from factorloom.operators.dense_core import find_k_core
from factorloom.operators.lookup import lookup
from factorloom.operators.ordering import number_rows, running_totals, top_per_key
from factorloom.plans.preparation.structure import find_connected_components
from factorloom.sources.scratch import materialize
from factorloom.sources.tables import create_local_df
from tests.support import (
    at,
    max_partition_share,
    make_pairs_df,
    get_query_plan,
    settings,
    collect_sorted_rows,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, at_any_size, how):
    key_expr = "CASE WHEN id < 300 THEN 5 WHEN id < 500 THEN -1 WHEN id > 520 THEN id END AS key"
    facts_df = spark.range(900).selectExpr("id DIV 7 AS fact", key_expr)
    lookup_df = spark.range(700).selectExpr("id AS key", "-id AS value")
    joined_df = lookup(facts_df, lookup_df, "key", how, rows=700)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_lookup_avoids_skew_when_table_is_too_large_to_broadcast(spark, as_if_huge):
    facts_df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 5, id) AS key"
    )
    lookup_df = spark.range(8000).selectExpr("id AS key", "-id AS value")
    assert max_partition_share(facts_df.join(lookup_df, "key")) > 0.5
    assert max_partition_share(lookup(facts_df, lookup_df, "key", rows=8000)) < 0.2


def test_running_totals_range_partitions_hot_key(spark, as_if_huge):
    key_expr = "IF(id % 4 > 0, 50, id % 97) AS key"
    df = spark.range(4000).selectExpr(key_expr, "hash(id) AS at", "id")
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        totals_df = running_totals(df, ["key"], [desc("at")], total=col("id"))
        assert max_partition_share(totals_df) < 0.3
    window = Window.partitionBy("key").orderBy(desc("at"))
    expected_df = df.withColumn("total", F.sum("id").over(window))
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(expected_df)


def test_asof_join_avoids_skew_on_hot_key_and_timestamp(spark, as_if_huge):
    facts = [(1, at(5 if i % 2 else i / 100), i) for i in range(2000)]
    events = [(1, at(hour), name) for hour in (2, 5.5, 9) for name in ("b", "a")] + [
        (2, at(5), "c")
    ]
    facts_df = create_local_df(spark, facts, "key int, asked timestamp_ntz, number int")
    events_df = create_local_df(
        spark, events, "key int, given timestamp_ntz, name string"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        joined_df = asof_join_forward(
            facts_df, "asked", events_df, ["given", "name"], ["key"], 3600
        )
        assert max_partition_share(joined_df) < 0.3

    def find_next_event(key, start_ts):
        end_ts = start_ts + timedelta(hours=1)
        candidates = (
            event[1:]
            for event in events
            if event[0] == key and start_ts <= event[1] <= end_ts
        )
        return min(candidates, default=(None, None))

    assert collect_sorted_rows(joined_df) == sorted(
        (*fact, *find_next_event(*fact[:2])) for fact in facts
    )


def test_top_per_key_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    top_df = top_per_key(df, ["key"], [desc("id")], 1)
    assert "row_number(), 1, Partial" in get_query_plan(top_df)
    assert collect_sorted_rows(top_df) == [(0, 98, 1), (1, 99, 1)]


def test_row_numbers_are_unique_compact_and_deterministic(spark):
    first, second = (
        dict(
            number_rows(
                spark.range(2000).repartition(n_partitions), ["id"], 4, "number"
            ).collect()
        )
        for n_partitions in (1, 5)
    )
    assert first == second
    assert len(set(first.values())) == 2000 and max(first.values()) < 2400


def test_number_rows_uses_all_partitions_after_aggregation_on_same_key(spark):
    counts_df = spark.range(2000).selectExpr("id DIV 2 AS key").groupBy("key").count()
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered_df = materialize(
        number_rows(counts_df, ["key"], n_partitions, "number")
    ).frame
    assert {row.number % n_partitions for row in numbered_df.collect()} == set(
        range(n_partitions)
    )


def test_counts_concordant_pairs_with_high_cardinality_ratings(spark, as_if_huge):
    rng = random.Random(0)
    rows = [
        (n % 3 // 2, rng.randint(0, 150) / 8, rng.randint(0, 40) / 1)
        for n in range(400)
    ]
    rows += [(8, 1.0, 1.0), (8, 1.0, 2.0), (9, 1.0, 0.0), (9, 2.0, -0.0)]
    expected = defaultdict(lambda: [0, 0, 0])
    for low, high in combinations(sorted(rows), 2):
        if low[0] == high[0] and low[1] < high[1]:
            for i, increment in enumerate([True, low[2] < high[2], low[2] == high[2]]):
                expected[low[0]][i] += increment
    df = create_local_df(spark, rows, "key bigint, truth double, guess double")
    counts_df = count_concordant_pairs(df, "key", "truth", "guess")
    assert collect_sorted_rows(counts_df) == [
        (key, *counts) for key, counts in sorted(expected.items())
    ]


@pytest.mark.parametrize("task_rows", [5_000_000, 250])
def test_connected_components_converge_on_long_chain(spark, task_rows):
    user_ids = random.Random(1).sample(range(-1000, 10_000), 400)
    chain_edges = [(user_ids[(i + 1) // 2], i // 2) for i in range(799)]
    # The isolated user's ID deliberately collides with an item ID in the chain.
    isolated_user = next(key for key in range(400) if key not in user_ids)
    star_edges = [(user, 5000) for user in range(20_000, 20_050)]
    with settings(spark, {TASK_ROWS: task_rows}):
        actual = find_connected_components(
            make_pairs_df(spark, chain_edges + star_edges * 2 + [(isolated_user, 6000)])
        ).collect()
    assert Counter(row[2:] for row in actual) == {
        (min(user_ids), 400, 400): 800,
        (20_000, 50, 1): 51,
        (isolated_user, 1, 1): 2,
    }
    assert len({(row.side, row.id) for row in actual}) == len(actual)


def prune_to_k_core(pairs, k):
    pairs = set(pairs)
    while True:
        user_degrees, item_degrees = Counter(user for user, _ in pairs), Counter(
            item for _, item in pairs
        )
        remaining_pairs = {
            (user, item)
            for user, item in pairs
            if min(user_degrees[user], item_degrees[item]) >= k
        }
        if remaining_pairs == pairs:
            return sorted(
                (user, item, user_degrees[user], item_degrees[item])
                for user, item in pairs
            )
        pairs = remaining_pairs


@pytest.mark.parametrize("task_rows", [5_000_000, 20_000])
def test_k_core_handles_long_pruning_cascade(spark, task_rows):
    rng = random.Random(2)
    banded_edges = [
        (1000 + i, 1000 + i + offset) for i in range(200) for offset in range(5)
    ]
    biclique_edges = [(user, item) for user in range(5) for item in range(5)]
    random_edges = [(rng.randrange(10, 70), rng.randrange(10, 50)) for _ in range(420)]
    pairs = banded_edges + biclique_edges * 2 + random_edges + [(0, 1100), (1100, 0)]
    with settings(spark, {TASK_ROWS: task_rows}):
        core = collect_sorted_rows(find_k_core(make_pairs_df(spark, pairs), 5))
    assert core == prune_to_k_core(pairs, 5)
    assert len(core) > len(biclique_edges)
