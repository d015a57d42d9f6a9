"""Connectivity of the user-item graph, which determines where predictions are meaningful."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from factorloom.functions.ratings import PRODUCT, USER
from factorloom.operators.components import label_components
from factorloom.operators.dense_core import find_k_core
from factorloom.operators.lookup import lookup
from factorloom.registry import job
from factorloom.sources.scratch import materialize
from factorloom.sources.tables import read_valid_ratings


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Return each id's ``component``, identified by its minimum user id, and the component size."""
    nodes = label_components(ratings).frame
    sizes = materialize(
        nodes.groupBy("label").agg(
            expr(f"min(id) FILTER (WHERE side = '{USER}') AS component"),
            expr(f"count_if(side = '{USER}') AS n_users"),
            expr(f"count_if(side = '{PRODUCT}') AS n_items"),
        )
    )
    return lookup(nodes, sizes.frame, "label", rows=sizes.rows).drop("label")


@job
def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components; predictions across them are meaningless."""
    return find_connected_components(read_valid_ratings(spark, data_dir))


@job
def dense_core_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs in the rating graph's 5-core, where every user and item has degree >= 5."""
    return find_k_core(read_valid_ratings(spark, data_dir), least=5)
