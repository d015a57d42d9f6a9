"""Cluster users into segments with similar preferences."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.sampling import DEFAULT_SEED
from factorloom.model import Vectors
from factorloom.operators.clustering import SEGMENTS_SCHEMA, segment_vectors
from factorloom.registry import job
from factorloom.sources.scratch import new_output_path
from factorloom.sources.store_tables import load_current_model
from factorloom.sources.warehouse import Warehouse

SCHEMAS = {"segments": SEGMENTS_SCHEMA}


def segment_users(
    users: Vectors, path: str, n_segments: int = 8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write each segment's size and centroid, and return every user's segment assignment."""
    assignments, segments = segment_vectors(users, n_segments, seed)
    with Warehouse(assignments.sparkSession, path, SCHEMAS).transaction() as txn:
        txn.replace("segments", segments)
    return assignments.withColumnRenamed("id", "user_id")


@job
def user_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster users into eight segments based on their published vectors."""
    users = load_current_model(spark, data_dir).users
    return segment_users(users, output or new_output_path(spark, "segments"))
