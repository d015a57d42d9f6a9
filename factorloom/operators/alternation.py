"""Training loop that alternates between solving for item vectors and user vectors.

The ratings are shuffled once per side into cached blocks. Each half-iteration is then one stage,
which cogroups every block with the vectors sent by the other side. Nothing is broadcast, and the
query plan is the same at every data size. Multiple models can be trained in the same stages.

A user block has both vectors for each of its ratings, so errors are computed within the block,
including on a model's held-out parts.
"""

from collections.abc import Callable, Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.functions.arrays import from_matrix
from factorloom.functions.ratings import PRODUCT, USER
from factorloom.model import ModelSet, Vectors
from factorloom.operators.block_step import ERRORS, VECTORS, UpdateRule, Step
from factorloom.operators.blocks import (
    MESSAGE_SCHEMA,
    BlockMessages,
    messages_to_table,
    unpack,
)
from factorloom.operators.matrix import RatingMatrix
from factorloom.sources.scratch import materialize

# Number of iterations between materializing the intermediate vectors to truncate the lineage.
_ITERATIONS_PER_BATCH = 4
_VECTORS_PER_BATCH = 1 << 16
_VECTOR_SCHEMA = pa.schema(
    {
        "side": pa.string(),
        "model_id": pa.int32(),
        "id": pa.int64(),
        "n_ratings": pa.int64(),
        "features": pa.list_(pa.float64()),
    }
)
_ERROR_SCHEMA = pa.schema(
    dict.fromkeys(("model_id", "iteration"), pa.int32())
    | dict.fromkeys(("part", "n_scored"), pa.int64())
    | dict.fromkeys(
        ("squared_error", "mean_rating", "scatter", "squared_length"), pa.float64()
    )
)


def fit_vectors(
    matrix: RatingMatrix,
    rules: Sequence[UpdateRule],
    iterations: int,
    initial_users: DataFrame | None = None,
) -> ModelSet:
    """Fit one model per rule. Each iteration solves for the items and then for the users.

    Users whose ``id`` is in ``initial_users`` start from its ``features``, not the rule's vector.
    """
    reports = _run_iterations(matrix, rules, [iterations], VECTORS, initial_users)
    model_filters = [f"model_id = {model_id}" for model_id in range(len(rules))]
    size_metrics = {
        side: F.array(
            *(
                expr(f"count_if(side = '{side}' AND {condition})")
                for condition in model_filters
            )
        )
        for side in (USER, PRODUCT)
    }
    vectors_df = reports.mapInArrow(_vector_rows, from_arrow_schema(_VECTOR_SCHEMA))
    materialized = materialize(vectors_df, **size_metrics)

    def select_vectors(side: str) -> Vectors:
        side_df = materialized.frame.where(f"side = '{side}'").drop("side")
        return Vectors(
            side_df, rules[0].rank, sum(materialized.metrics[side]), is_written=True
        )

    sizes = zip(materialized.metrics[USER], materialized.metrics[PRODUCT])
    return ModelSet(
        select_vectors(USER), select_vectors(PRODUCT), dict(enumerate(sizes))
    )


def fit_errors(
    matrix: RatingMatrix, rules: Sequence[UpdateRule], iterations: Collection[int]
) -> DataFrame:
    """Fit one model per rule, and evaluate it after each of the ``iterations``.

    Returns partial aggregates per ``model_id`` and ``iteration``. Rows with a ``part`` cover
    ``n_scored`` of its ratings whose user and item both have vectors, giving their
    ``squared_error``, ``mean_rating`` and ``scatter`` (sum of squared deviations from that mean).
    The other rows hold ``squared_length``: squared vector norms, weighted by training rating count.
    """
    reports = _run_iterations(matrix, rules, iterations, ERRORS)
    return materialize(
        reports.mapInArrow(_error_rows, from_arrow_schema(_ERROR_SCHEMA))
    ).frame


def _run_iterations(
    matrix: RatingMatrix,
    rules: Sequence[UpdateRule],
    report_iterations: Collection[int],
    report_kind: str,
    initial_users: DataFrame | None = None,
) -> DataFrame:
    """Run the training loop and return the reports for ``report_iterations`` as block messages."""
    partitioning, layouts = matrix.blocks()

    def run_stage(
        side: str, step_fn: Callable, messages: DataFrame | None
    ) -> DataFrame:
        def process_block(key: tuple, layout: pa.Table, received: pa.Table) -> pa.Table:
            return messages_to_table(
                step_fn(key[0].as_py(), BlockMessages(layout), received)
            )

        def process_without_messages(layout: pa.Table) -> pa.Table:
            return process_block((layout["block"][0],), layout, messages_to_table([]))

        blocks = layouts[side].groupBy("block")
        # An empty table has no partitioning, so cogrouping with one would reshuffle the blocks.
        if messages is None:
            return blocks.applyInArrow(process_without_messages, MESSAGE_SCHEMA)
        received = partitioning.deliver(messages).groupBy("block")
        return blocks.cogroup(received).applyInArrow(process_block, MESSAGE_SCHEMA)

    # Item blocks compute initial user vectors locally, unless they are supplied or all of them are
    # needed for a Gram matrix.
    messages, checkpoint, last_iteration = None, None, max(report_iterations)
    if initial_users is not None:
        messages = initial_users.select(
            explode(partitioning.homes(USER, "id")).alias("block"), "id", "features"
        )
    if initial_users is not None or any(rule.needs_gram for rule in rules):
        messages = run_stage(USER, Step(partitioning, rules, USER).start, messages)
    for iteration in range(1, last_iteration + 1):
        report = report_kind if iteration in report_iterations else None
        is_first = messages is None
        messages = run_stage(
            PRODUCT,
            Step(partitioning, rules, PRODUCT, iteration, report, is_first).solve,
            messages,
        )
        if iteration % _ITERATIONS_PER_BATCH == 0 and iteration < last_iteration:
            previous_checkpoint = checkpoint
            checkpoint = materialize(messages)
            messages = checkpoint.frame
            if previous_checkpoint:
                previous_checkpoint.release()
        step = Step(
            partitioning,
            rules,
            USER,
            iteration,
            report,
            is_last=iteration == last_iteration,
        )
        if report and len(partitioning.hot[USER]):
            messages = run_stage(USER, step.share_sums, messages)
        messages = run_stage(USER, step.solve, messages)
    return messages


def _unpack_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        labels = (batch[name].to_pylist() for name in ("kind", "model_id", "number"))
        yield from zip(*labels, map(unpack, batch["data"]))


def _vector_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for kind, model_id, _, arrays in _unpack_reports(batches):
        for start in range(0, len(arrays[0]), _VECTORS_PER_BATCH):
            ids, counts, vectors = (
                array[start : start + _VECTORS_PER_BATCH] for array in arrays
            )
            labels = pa.repeat(kind.split()[-1], len(ids)), np.full(len(ids), model_id)
            yield pa.record_batch(
                [*labels, ids, counts, from_matrix(vectors)], _VECTOR_SCHEMA
            )


def _error_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for kind, model_id, iteration, arrays in _unpack_reports(batches):
        if kind == ERRORS:
            columns = [*arrays, [None] * len(arrays[0])]
        else:
            columns = [*[[None]] * 5, [float(arrays[0])]]
        labels = (np.full(len(columns[0]), value) for value in (model_id, iteration))
        yield pa.record_batch([*labels, *columns], _ERROR_SCHEMA)
