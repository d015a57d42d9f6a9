"""As-of joins, implemented with equi-joins and window functions over time buckets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    isnull,
    lead,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
)

from factorloom.functions.times import SECONDS_PER_DAY, period_number
from factorloom.operators.lookup import lookup
from factorloom.operators.ordering import running_min
from factorloom.sources.scratch import materialize


def asof_join_backward(
    facts: DataFrame,
    fact_time: str,
    timeline: DataFrame,
    valid_from: str,
    tiebreaker: str,
) -> DataFrame:
    """Left join each fact to the ``timeline`` row in effect at its timestamp.

    The timeline should be small, such as one row per published model. Each of its rows is exploded
    over the days it was in effect, so a fact is only compared with the rows for its own day.
    """
    valid_until = lead(valid_from).over(Window.orderBy(valid_from, tiebreaker))
    intervals = timeline.withColumn("_until", valid_until).withColumn(
        "_end", coalesce("_until", valid_from)
    )
    days = explode(
        sequence(
            period_number(valid_from, SECONDS_PER_DAY),
            period_number("_end", SECONDS_PER_DAY),
        )
    )
    day_buckets = materialize(
        intervals.withColumn("_day", days)
        .groupBy("_day")
        .agg(collect_list(struct(*timeline.columns, "_until")).alias("_spans")),
        last_day=F.max("_day"),
        entries=F.sum(size("_spans")),
    )
    # The last row never expires, so clamp later facts to the last day bucket.
    day = least(
        period_number(fact_time, SECONDS_PER_DAY), lit(day_buckets.metrics["last_day"])
    )
    joined = lookup(
        facts.withColumn("_day", day),
        day_buckets.frame,
        "_day",
        "left",
        rows=day_buckets.metrics["entries"] or 0,
        width=len(timeline.columns) + 3,
    )
    in_interval = f"s.{valid_from} <= {fact_time} AND (s._until IS NULL OR {fact_time} < s._until)"
    matched = joined.withColumn(
        "_span", expr(f"get(filter(_spans, s -> {in_interval}), 0)")
    )
    return matched.select(
        *facts.columns, *(f"_span.{name}" for name in timeline.columns)
    )


def asof_join_forward(
    facts: DataFrame,
    fact_time: str,
    events: DataFrame,
    event_order: Sequence[str],
    keys: Sequence[str],
    tolerance_seconds: int,
) -> DataFrame:
    """Left join each fact to the first event with its key, 0 to ``tolerance_seconds`` later.

    ``event_order`` must start with the event time column, and the facts must be distinct. To avoid
    generating fact-event pairs, both are unioned, and a running minimum per key in descending time
    order finds each fact's next event.
    """
    event_time = event_order[0]
    event_cols = [
        *event_order,
        *(c for c in events.columns if c not in {*keys, *event_order}),
    ]
    first_events = events.groupBy(*keys, col(event_time).alias("_time")).agg(
        F.min(struct(*event_cols)).alias("_event")
    )
    timed_facts = facts.withColumn("_time", col(fact_time))
    combined = timed_facts.unionByName(first_events, allowMissingColumns=True)
    sort_order = [
        desc("_time"),
        isnull("_event"),
        *(c for c in facts.columns if c not in keys),
    ]
    with_next = running_min(combined, keys, sort_order, _next=col("_event"))
    in_tolerance = expr(
        f"_next.{event_time} - _time <= INTERVAL {tolerance_seconds} SECONDS"
    )
    matched = with_next.filter("_event IS NULL").withColumn(
        "_next", when(in_tolerance, col("_next"))
    )
    return matched.select(*facts.columns, *(f"_next.{name}" for name in event_cols))
