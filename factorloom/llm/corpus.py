"""Corpus table helpers and column expressions shared across operators."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    regexp_count,
    transform,
    xxhash64,
)

from factorloom.llm.batches import SLICE_BYTES
from factorloom.operators.lookup import lookup
from factorloom.sources.scratch import WriteResult
from factorloom.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
WHITE_SPACE = r"\x20\x09-\x0D"
WORD = f"[^{WHITE_SPACE}]+"

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` from a data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default batch size suits short rows. With documents, batches reach tens of megabytes,
    and both the JVM and the Python worker buffer several copies off-heap.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, SLICE_BYTES)


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Otherwise, a column referenced in a higher-order array function is re-evaluated for every
    element once the optimizer inlines it into a downstream projection or filter.
    """
    return transform(array(value), body)[0]


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a short, non-null key that distinguishes rows with equal ids but different content."""
    content_hash = xxhash64(*content_cols, *map(isnull, content_cols))
    return concat_ws(":", col(id_col).cast("string"), F.hex(content_hash))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def attach(
    docs: DataFrame, join_key: Column, findings: WriteResult, width: int
) -> DataFrame:
    """Left join ``findings``, which has one row per ``row_key``. Unmatched documents get nulls.

    ``width`` is the mean row size of ``findings`` in eight-byte values. If the findings fit within
    the broadcast limit, the documents are not shuffled.
    """
    key_col = temp_column_name()
    findings_df = findings.frame.withColumnRenamed("row_key", key_col)
    keyed_df = docs.withColumn(key_col, join_key).drop(
        *(c for c in findings_df.columns if c != key_col)
    )
    return lookup(
        keyed_df, findings_df, key_col, "left", rows=findings.rows, width=width
    ).drop(key_col)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Return the ``documents`` columns with new ``text``, updating ``n_chars`` where it changed."""
    length = expr("IF(new_text <=> text, n_chars, length(new_text))")
    updates = {
        "text": col("new_text"),
        "n_chars": length.cast(docs.schema["n_chars"].dataType),
    }
    projected_df = docs.select(*DOCUMENT_COLUMNS, text.alias("new_text"))
    return projected_df.withColumns(updates).drop("new_text")
