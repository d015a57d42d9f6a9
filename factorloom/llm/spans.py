"""Find, format and mask text spans. Offsets are in code points, and end offsets are exclusive."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat_ws,
    sha2,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from factorloom.llm.corpus import use_small_batches
from factorloom.sources.tables import arrow_schema, struct_type


def search_texts(
    rows: DataFrame,
    prefilter: str,
    search: Callable[[str], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Return one row per match in ``text``: the other input columns, then the ``schema`` fields.

    ``search`` is only called on texts that match the RE2 pattern ``prefilter``. The prefilter runs
    on whole batches in linear time, and must accept every text that could contain a match.
    """
    use_small_batches(rows.sparkSession)
    match_type = pa.struct(arrow_schema(schema))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = batch.filter(
                pc.match_substring_regex(batch["text"], prefilter)
            )
            matches = pa.array(
                [list(search(t.as_py())) for t in candidates["text"]],
                pa.list_(match_type),
            )
            passthrough = candidates.drop_columns("text").take(
                pc.list_parent_indices(matches)
            )
            yield pa.record_batch(
                [*passthrough.columns, *matches.flatten().flatten()],
                [*passthrough.column_names, *match_type.names],
            )

    return rows.mapInArrow(
        search_batches, StructType([*rows.drop("text").schema, *struct_type(schema)])
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def span_report(spans: Column, base_kinds: Iterable[str]) -> list[Column]:
    """Return a count per base kind, a ``base_sha256`` hash of those spans, and all ``spans``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def apply_edits(text: str, edits: Iterable[tuple[int, int, str]]) -> str:
    """Apply ``(start, end, replacement)`` edits, merging overlaps into the first, longest edit."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(edits, key=lambda edit: (edit[0], -edit[1])):
        if start >= cursor:
            parts += text[cursor:start], replacement
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def mask_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text. Texts without spans do not leave the JVM."""

    @arrow_udf("string")
    def apply_edits_udf(texts: pa.Array, edits: pa.Array) -> pa.Array:
        results = [
            text and apply_edits(text, (tuple(edit.values()) for edit in text_edits))
            for text, text_edits in zip(texts.to_pylist(), edits.to_pylist())
        ]
        return pa.array(results, pa.string())

    def to_edit(span: Column) -> Column:
        start = span["start"].alias("start")
        end = span["end"].alias("end")
        return struct(start, end, replacement(span).alias("replacement"))

    return coalesce(
        apply_edits_udf(when(size(spans) > 0, text), transform(spans, to_edit)), text
    )
