"""Expressions for timezone-naive UTC timestamps, independent of the session time zone."""

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnotnull, lit

SECONDS_PER_DAY = 24 * 60 * 60


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the timestamps in the tables."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def time_literal(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``F.lit`` would assume the local time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def is_after(column: str, watermark: datetime | None) -> Column:
    """Check that a timestamp is strictly after the watermark, or non-null if there is none."""
    return (
        isnotnull(column)
        if watermark is None
        else col(column) > time_literal(watermark)
    )


def count_watermarks_passed(column: str, watermarks: Iterable[datetime]) -> Column:
    """Count the watermarks that are strictly earlier than a timestamp."""
    return sum(
        (is_after(column, watermark).cast("int") for watermark in watermarks), lit(0)
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the number of whole seconds from ``start_col`` to ``end_col``."""
    return expr(f"CAST({end_col} - {start_col} AS BIGINT)")


def from_epoch_seconds(column: str) -> Column:
    """Convert Unix epoch seconds to a UTC timestamp."""
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {column})"
    )


def period_number(column: str, seconds: int) -> Column:
    """Return the index of the tumbling window of length ``seconds`` that contains a timestamp."""
    return expr(
        f"CAST({column} - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS BIGINT) DIV {seconds}"
    )
