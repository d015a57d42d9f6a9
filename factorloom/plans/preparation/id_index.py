"""Map sparse 64-bit ids to dense, stable matrix indices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from factorloom.functions.ratings import PRODUCT, USER, by_side
from factorloom.operators.ordering import running_totals
from factorloom.registry import job
from factorloom.sources.scratch import new_output_path, scratch_scope
from factorloom.sources.tables import read_table
from factorloom.sources.warehouse import Warehouse

SCHEMAS = {"id_index": "side string, id bigint, idx bigint, first_delivery int"}


class IdIndex:
    """An append-only table that maps each side's ids to contiguous, zero-based indices."""

    def __init__(self, spark: SparkSession, path: str):
        self.warehouse = Warehouse(spark, path, SCHEMAS)

    def extend(self, ratings: DataFrame) -> int:
        """Index new ids in order of first delivery (if any), then id; return the number added."""
        delivery_expr = (
            "delivery_no" if "delivery_no" in ratings.columns else "int(NULL)"
        )
        incoming_ids = (
            by_side(ratings, expr(f"{delivery_expr} AS delivery_no"))
            .filter("id IS NOT NULL")
            .groupBy("side", "id")
            .agg(expr("min(delivery_no) AS first_delivery"))
        )
        with scratch_scope(ratings.sparkSession), self.warehouse.transaction() as txn:
            n_users = txn.state.get("n_users", 0)
            offsets = {USER: n_users, PRODUCT: txn.rows("id_index") - n_users}
            new_ids = incoming_ids.join(
                txn.read("id_index"), ["side", "id"], "left_anti"
            )
            numbered = running_totals(
                new_ids, ["side"], ["first_delivery", "id"], nth=lit(1)
            )
            idx = expr(
                f"IF(side = '{USER}', {offsets[USER]}L, {offsets[PRODUCT]}L) + nth - 1"
            )
            write_result = txn.append(
                "id_index",
                numbered.withColumn("idx", idx),
                users=count_if(col("side") == USER),
            )
            txn.state["n_users"] = n_users + write_result.metrics["users"]
        return write_result.rows

    def read(self) -> DataFrame:
        return self.warehouse.read("id_index")


@job
def dense_id_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign users and items contiguous indices that remain stable as new ids arrive."""
    index = IdIndex(spark, output or new_output_path(spark, "id-index"))
    index.extend(read_table(spark, data_dir, "ratings"))
    index.extend(read_table(spark, data_dir, "rating_feed"))
    return index.read()
