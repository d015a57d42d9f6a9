"""Test data builders and brute-force reference implementations of the jobs."""

import io
import math
from collections import Counter, defaultdict
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from factorloom.model import FactorModel, Vectors
from factorloom.sources.tables import (
    RATING_FEED_SCHEMA,
    RATINGS_SCHEMA,
    SCHEMAS,
    create_local_df,
    table_path,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def at(hours: float) -> datetime:
    return datetime(2024, 3, 1) + timedelta(hours=hours)


def write_data_dir(folder, **tables) -> str:
    """Write the tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        fields = [column.split() for column in ddl.split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(folder, name))
    return str(folder)


def make_ratings_df(spark, rows):
    return create_local_df(spark, rows, RATINGS_SCHEMA)


def make_feed_df(spark, delivery_no, rows):
    return create_local_df(
        spark, [(*row, delivery_no) for row in rows], RATING_FEED_SCHEMA
    )


def make_pairs_df(spark, pairs):
    return create_local_df(spark, pairs, "user_id bigint, item_id bigint")


def make_vectors(spark, vectors_by_id) -> Vectors:
    rows = [
        (int(key), [float(x) for x in vector]) for key, vector in vectors_by_id.items()
    ]
    df = create_local_df(spark, rows, "id bigint, features array<double>")
    return Vectors(df, len(rows[0][1]), len(rows))


def make_model(spark, users, items) -> FactorModel:
    return FactorModel(make_vectors(spark, users), make_vectors(spark, items))


@contextmanager
def settings(spark, values):
    previous_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[-1] for row in df.selectExpr("*", "spark_partition_id()").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def run_sql(data_dir, statement) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return connection.sql(statement).to_arrow_table()


def read_valid_rows(data_dir, *tables) -> list[dict]:
    rows = [
        row
        for name in tables
        for row in pq.read_table(table_path(data_dir, name)).to_pylist()
    ]
    return [
        row for row in rows if None not in row.values() and math.isfinite(row["rating"])
    ]


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sortable_cols = [
        field.name for field in actual.schema if not pa.types.is_list(field.type)
    ]
    key_cols = [name for name in sortable_cols if name not in float_cols]
    sort_order = [(name, "ascending") for name in key_cols + float_cols]
    actual, expected = actual.sort_by(sort_order), expected.sort_by(sort_order)
    for name in actual.column_names:
        actual_values, expected_values = (
            actual[name].to_pylist(),
            expected[name].to_pylist(),
        )
        if name in float_cols:
            assert [x is None for x in actual_values] == [
                x is None for x in expected_values
            ], name
            actual_values, expected_values = np.array(actual_values, float), np.array(
                expected_values, float
            )
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            assert list(map(repr, actual_values)) == list(
                map(repr, expected_values)
            ), name


def split_vectors_by_side(rows) -> tuple[dict, dict]:
    """Split ``(side, id, features)`` rows into user and item vectors keyed by ID."""
    sides = {"user": {}, "product": {}}
    for row in rows:
        assert row.id not in sides[row.side]
        sides[row.side][row.id] = np.array(row.features)
    return sides["user"], sides["product"]


def assemble_vectors(rows, key_col) -> dict:
    """Collect ``weight`` values into one vector per key, ordered by ``dim``."""
    vectors = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.dim):
        vectors[row[key_col]].append(row.weight)
    return {key: np.array(vector) for key, vector in vectors.items()}


def published_vectors(data_dir, table) -> dict:
    """Read the current model's latest vector per ID from ``table``, dropping invalid ones."""
    model = (
        pq.read_table(table_path(data_dir, "models"))
        .sort_by("entry_id")
        .to_pylist()[-1]
    )
    rows = pq.read_table(table_path(data_dir, table)).sort_by("entry_id").to_pylist()
    latest_vectors = {
        r["id"]: np.array(r["features"], float)
        for r in rows
        if r["model_id"] == model["id"]
    }
    return {
        k: v
        for k, v in latest_vectors.items()
        if len(v) == model["model_rank"] and np.isfinite(v).all()
    }


def build_normal_equations(
    rows, key_col, fixed_key_col, fixed_factors, reg_lambda
) -> dict:
    observations_by_key = defaultdict(list)
    for row in rows:
        if row[fixed_key_col] in fixed_factors:
            observations_by_key[row[key_col]].append(
                (fixed_factors[row[fixed_key_col]], row["rating"])
            )
    systems = {}
    for key, observations in observations_by_key.items():
        vectors, ratings = map(np.array, zip(*observations))
        penalty = reg_lambda * len(observations) * np.eye(vectors.shape[1])
        systems[key] = vectors.T @ vectors + penalty, vectors.T @ ratings
    return systems


def solve_least_squares(
    rows, key_col, fixed_key_col, fixed_factors, reg_lambda
) -> dict:
    systems = build_normal_equations(
        rows, key_col, fixed_key_col, fixed_factors, reg_lambda
    )
    return {key: np.linalg.solve(*system) for key, system in systems.items()}


def assert_vectors_close(actual, expected, tolerance=1e-8):
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        assert np.linalg.norm(actual[key] - vector) <= tolerance * np.linalg.norm(
            vector
        ), key


def assert_least_squares_fit(rows, users, items, reg_lambda):
    """Assert that all rated IDs have factors and user factors are optimal given item factors."""
    assert items.keys() == {row["item_id"] for row in rows}
    assert_vectors_close(
        users, solve_least_squares(rows, "user_id", "item_id", items, reg_lambda), 1e-5
    )


def root_mean_square(values) -> float:
    return math.sqrt(np.mean(np.square(list(values))))


def training_rmse(rows, users, items) -> float:
    return root_mean_square(
        r["rating"] - users[r["user_id"]] @ items[r["item_id"]] for r in rows
    )
