"""Load comma-separated rating exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    expr,
    get,
    isnull,
    least,
    lit,
    size,
    split,
    when,
)

from factorloom.concurrency import run_concurrently
from factorloom.functions.ratings import is_finite
from factorloom.functions.times import from_epoch_seconds
from factorloom.registry import job
from factorloom.sources.scratch import materialize, new_output_path
from factorloom.sources.tables import read_table
from factorloom.sources.warehouse import Snapshot, Warehouse

# Export format: padding characters, numeric syntax and maximum timestamp (the last second of 2099).
PADDING_CHARS = " \t\r"
NUMBER_PATTERN = r"\A[+-]?[0-9]++(\.[0-9]++)?\z"
MAX_EPOCH_SECONDS = 4_102_444_799

_RAW_FIELDS = ("user", "item", "stars", "time")
_TYPED_COLUMNS = ("user_id", "item_id", "rating", "rated_at")
SCHEMAS = {
    "ratings": "line_id bigint, user_id bigint, item_id bigint, rating double,"
    " rated_at timestamp_ntz",
    "quarantine": "line_id bigint, file_name string, raw_line string, status string",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``user,item,rating,epoch seconds`` lines into a ``status`` and typed columns.

    The typed columns are null unless the status is 'ok'. The other statuses, in order of
    precedence, are 'blank', 'header', 'bad_shape', 'bad_number' and 'out_of_range'. Fractional ids
    and seconds are truncated as strings before casting, to avoid precision loss.
    """
    padding = lit(PADDING_CHARS)
    tokenized = lines.withColumn("fields", split("raw_line", ",", len(_RAW_FIELDS) + 1))
    trimmed = tokenized.withColumns(
        {name: btrim(get("fields", i), padding) for i, name in enumerate(_RAW_FIELDS)}
    )
    typed = trimmed.selectExpr(
        "*",
        "try_cast(substring_index(user, '.', 1) AS bigint) AS user_id",
        "try_cast(substring_index(item, '.', 1) AS bigint) AS item_id",
        "try_cast(stars AS double) AS rating",
        "try_cast(substring_index(time, '.', 1) AS bigint) AS seconds",
    )
    in_range = is_finite("rating") & expr(
        f"user_id IS NOT NULL AND item_id IS NOT NULL AND seconds BETWEEN 0 AND {MAX_EPOCH_SECONDS}"
    )
    status = (
        when(isnull("raw_line") | (btrim("raw_line", padding) == ""), "blank")
        .when(col("user") == "user_id", "header")
        .when(size("fields") != len(_RAW_FIELDS), "bad_shape")
        .when(
            ~least(*(col(name).rlike(NUMBER_PATTERN) for name in _RAW_FIELDS)),
            "bad_number",
        )
        .when(in_range, "ok")
        .otherwise("out_of_range")
    )
    values = [
        col("user_id"),
        col("item_id"),
        col("rating"),
        from_epoch_seconds("seconds"),
    ]
    is_ok = expr("status = 'ok'")
    return typed.withColumn("status", status).select(
        *lines.columns,
        "status",
        *(
            when(is_ok, value).alias(name)
            for name, value in zip(_TYPED_COLUMNS, values)
        ),
    )


def load_lines(lines: DataFrame, path: str) -> DataFrame:
    """Append new lines to ``ratings`` or ``quarantine``; return the status of every loaded line."""
    warehouse = Warehouse(lines.sparkSession, path, SCHEMAS)
    with warehouse.transaction() as txn:
        new_lines = lines.join(
            _get_line_statuses(txn).select("line_id"), "line_id", "left_anti"
        )
        rejected_text = expr("IF(status = 'ok', NULL, raw_line)")
        parsed = materialize(
            parse_lines(new_lines).withColumn("raw_line", rejected_text)
        )
        run_concurrently(
            warehouse.spark,
            partial(txn.append, "ratings", parsed.frame.filter("status = 'ok'")),
            partial(txn.append, "quarantine", parsed.frame.filter("status != 'ok'")),
        )
        parsed.release()
    return _get_line_statuses(warehouse.snapshot())


def _get_line_statuses(snapshot: Snapshot) -> DataFrame:
    valid = snapshot.read("ratings").selectExpr(
        "line_id", "'ok' AS status", *_TYPED_COLUMNS
    )
    quarantined = snapshot.read("quarantine").select("line_id", "status")
    return valid.unionByName(quarantined, allowMissingColumns=True)


@job
def load_rating_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse text exports into typed ratings and quarantine the lines that fail to parse."""
    lines = read_table(spark, data_dir, "rating_dump")
    return load_lines(lines, output or new_output_path(spark, "dump"))
