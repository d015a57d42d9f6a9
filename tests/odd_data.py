"""Small synthetic tables covering the edge cases that the jobs must handle."""

import random
from datetime import datetime, timedelta
from itertools import count
from math import inf, nan

from tests.support import at

HOT_USER, HOT_ITEM = 7, 7
USERS = [*range(1, 40), 2**32 + 7, -5, 0, 2**63 - 1, -(2**63)]
ITEMS = [*range(1, 28), 2**32 + 7, -5, 2**63 - 1]
RATING_VALUES = [0.5, 1.0, 2.0, 3.0, 3.5, 4.0, 4.5, 5.0]
EDGE_CASE_RATINGS = [None, nan, inf, -inf, -1.0, 0.0, 3.75, 10.0]
# The last timestamp falls in a DST gap, so it does not exist in the test session's time zone.
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23),
    datetime(2024, 3, 10, 2, 30),
]
ERASURE_REQUESTS = [
    (1, HOT_USER, at(0)),
    (1, HOT_USER, at(0)),
    (2, HOT_USER, None),
    (3, None, at(0)),
    (4, 77, at(9999)),
    (5, 90, at(0)),
    (6, 2**32 + 1, at(0)),
]

# Synthetic CSV lines, including deliberately malformed records.
DUMP_LINES = [
    "1,2,3.5,1700000000",
    "1,2,3.5,1700000000",
    " 17.9 ,\t+0002,4 ,0.999\r",
    "-0.5,-17.9,-1.25,-0.9",
    "9223372036854775807.99,-9223372036854775808,10,4102444799.9",
    "9007199254740993," + "0" * 60 + "1,1,1710037800",
    "9223372036854775808,1,1,1",
    "1,-9223372036854775809,1,1",
    "1,1," + "9" * 400 + ",1",
    "1,1,1,4102444800",
    "1,1,1,-1",
    "1,1,1," + "9" * 30,
    None,
    "",
    " \t\r",
    " ",
    ",,,",
    "user_id",
    " user_id ,item_id,rating,timestamp",
    "USER_ID,item_id,rating,timestamp",
    "1,2,3",
    "1,2,3,4,",
    "1,2,3,4,5,6,7",
    "1;2;3;4",
    "1,2,3,4\n",
    "1.,2,3,4",
    ".5,2,3,4",
    "1e3,2,3,4",
    "1,2,NaN,4",
    "1,2,3d,4",
    "１,2,3,4",
    "1,2, 3,4",
    "1 1,2,3,4",
    "1,2,3," + "word " * 5000,
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def sample_or_default(probability, candidates, default):
        return rng.choice(candidates) if rng.random() < probability else default

    def sample_pair(new_ids=()):
        user = sample_or_default(0.33, [HOT_USER], rng.choice([*USERS, *new_ids]))
        item = sample_or_default(0.33, [HOT_ITEM], rng.choice([*ITEMS, *new_ids]))
        return sample_or_default(0.03, [None], user), sample_or_default(
            0.03, [None], item
        )

    def sample_timestamp(first_hour, last_hour):
        hour = at(rng.randint(first_hour, last_hour))
        return sample_or_default(0.2, [hour + timedelta(microseconds=999_999)], hour)

    def make_rating(
        rating_id,
        first_hour,
        last_hour,
        new_ids=(),
        edge_timestamps=EDGE_CASE_TIMESTAMPS[:3],
    ):
        rating = sample_or_default(0.1, EDGE_CASE_RATINGS, rng.choice(RATING_VALUES))
        timestamp = sample_or_default(
            0.05, edge_timestamps, sample_timestamp(first_hour, last_hour)
        )
        return rating_id, *sample_pair(new_ids), rating, timestamp

    ratings = [make_rating(i, -900, 100) for i in range(-20, 600)]
    chain_edges = [(500 + i // 2, 500 + (i + 1) // 2) for i in range(9)]
    ratings += [(700 + i, *edge, 3.0, at(1)) for i, edge in enumerate(chain_edges)]

    feed = []
    for delivery_no, last_hour in ((2, 150), (3, 140), (7, 200), (8, 260)):
        edge_timestamps = (
            EDGE_CASE_TIMESTAMPS if delivery_no == 8 else EDGE_CASE_TIMESTAMPS[:3]
        )
        rows = [
            make_rating(
                rng.randint(560, 1100), 60, last_hour, (90, 91), edge_timestamps
            )
            for _ in range(70)
        ]
        redelivered_rows = rng.sample(ratings[-60:] + [row[:5] for row in feed], 12)
        rows = list({row[0]: row for row in rows + redelivered_rows}.values())
        feed += [(*row, delivery_no) for row in rows + rng.choices(rows, k=10)]
    feed.append((2000, None, 1, 3.0, at(900), 5))

    requests = [
        (
            i,
            *sample_pair((90, 99)),
            sample_or_default(0.05, EDGE_CASE_TIMESTAMPS, sample_timestamp(-60, 260)),
        )
        for i in range(250)
    ]
    requests += [
        (300 + i, HOT_USER, item, at(30)) for i, item in enumerate([*ITEMS, 99])
    ]
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    for i, row in enumerate(row for row in feed[::6] if row[4]):
        delay = [day, day + microsecond, 0 * day, -microsecond][i % 4]
        requests.append((400 + i, *row[1:3], row[4] - delay))
    requests += rng.choices(requests, k=30) + [requests[0]] * 40

    dump = [(i, f"part-{i % 2}.csv", line) for i, line in enumerate(DUMP_LINES)]
    return {
        "ratings": ratings,
        "rating_feed": feed,
        "score_requests": requests,
        "rating_dump": dump,
        "erasure_requests": ERASURE_REQUESTS,
        **_make_edge_case_store(rng),
    }


def _make_edge_case_store(rng: random.Random) -> dict[str, list[tuple]]:
    tables = {"models": [], "user_factors": [], "product_factors": []}
    entry_ids = count(1)

    def append_factors(table, version, rank, ids):
        def sample_vector():
            return [rng.randint(-4096, 8192) / 4096 for _ in range(rank)]

        shared_vector = sample_vector()
        overrides = {
            1: [0.0] * rank,
            2: shared_vector,
            3: shared_vector,
            2**63 - 1: shared_vector,
        }
        sampled_ids = (key for key in ids if key < 9 or rng.random() < 0.9)
        rows = [(key, overrides.get(key) or sample_vector()) for key in sampled_ids]
        edge_case_vectors = [
            [nan] * rank,
            [1.0] * (rank + 1),
            [],
            [None] * rank,
            [inf] * rank,
            sample_vector(),
        ]
        rows += zip(
            rng.sample(range(10, 25), len(edge_case_vectors)),
            edge_case_vectors if version != 6 else [],
        )
        tables[table] += [
            (next(entry_ids), version, key, features) for key, features in rows
        ]

    def publish_model(version, rank, hour, registered=True, with_items=True):
        if registered:
            tables["models"].append((next(entry_ids), version, rank, at(hour)))
        append_factors("user_factors", version, rank, [*USERS, 77])
        if with_items:
            append_factors("product_factors", version, rank, [*ITEMS, 77])

    publish_model(1, 2, 0, registered=False)
    publish_model(1, 2, -30)
    publish_model(2, 3, 30)
    publish_model(6, 1, 30)
    publish_model(4, 2, 35, with_items=False)
    publish_model(7, 3, 0, registered=False)
    publish_model(1, 4, 120)
    publish_model(2, 3, 80)
    return tables
