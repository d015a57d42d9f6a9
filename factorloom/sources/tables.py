"""Schemas and readers for the input tables."""

from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.functions.ratings import filter_usable

RATINGS_SCHEMA = "rating_id bigint, user_id bigint, item_id bigint, rating double, rated_at timestamp_ntz"
RATING_FEED_SCHEMA = f"{RATINGS_SCHEMA}, delivery_no int"
RATING_DUMP_SCHEMA = "line_id bigint, file_name string, raw_line string"
SCORE_REQUESTS_SCHEMA = (
    "request_id bigint, user_id bigint, item_id bigint, requested_at timestamp_ntz"
)
MODELS_SCHEMA = "entry_id bigint, id bigint, model_rank int, created timestamp_ntz"
FACTORS_SCHEMA = "entry_id bigint, model_id bigint, id bigint, features array<double>"
ERASURE_REQUESTS_SCHEMA = (
    "erasure_id bigint, user_id bigint, requested_at timestamp_ntz"
)

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "rating_feed": RATING_FEED_SCHEMA,
    "rating_dump": RATING_DUMP_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "models": MODELS_SCHEMA,
    "user_factors": FACTORS_SCHEMA,
    "product_factors": FACTORS_SCHEMA,
    "erasure_requests": ERASURE_REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read the five rating columns from a Parquet file or, recursively, from a directory."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(path, recursiveFileLookup=True)


def stream_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Stream the same data as :func:`read_ratings`, processing each file once."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    # The file stream source accepts a single file only when its path is a glob pattern.
    pattern = f"{parent}{separator}{{{name}}}"
    return stream_files(spark, pattern, RATINGS_SCHEMA)


def stream_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream the Parquet files under a path, processing each one once regardless of its age.

    Moving a file preserves its modification time, and by default Spark ignores files more than a
    week older than the newest one.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.parquet(path, recursiveFileLookup=True)


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``ratings`` rows that are valid for training."""
    return filter_usable(read_table(spark, data_dir, "ratings"))


def read_valid_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``rating_feed`` rows that are valid for training or evaluation."""
    return filter_usable(read_table(spark, data_dir, "rating_feed"))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small collection of local rows, such as one row per trial.

    Converting via Arrow embeds the rows in the query plan, so reading them starts no Python worker.
    """
    struct = struct_type(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema(schema)), struct
    )


@cache
def struct_type(schema: str) -> StructType:
    """Parse a DDL schema string into a StructType, caching the result."""
    return StructType.fromDDL(schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(struct_type(schema))
