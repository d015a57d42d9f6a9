"""An exact self-join of documents by the Jaccard similarity of their word shingles.

It uses the two skipping techniques from Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations
in Exact Set Similarity Join" (2017). Posting lists are skipped block by block (``prefix_index``),
and a set's matches are derived from those of a very similar set (``set_deltas`` and
``family_links``). Identical sets are deduplicated before the join. Only prefixes are shuffled for
all documents; the full text is shuffled only if the index finds a candidate match for it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    monotonically_increasing_id,
)

from factorloom.llm.corpus import (
    attach,
    read_corpus,
    row_key,
    text_or_empty,
    temp_column_name,
    use_small_batches,
)
from factorloom.llm.family_links import verify_candidates
from factorloom.llm.join_params import JoinParams
from factorloom.llm.prefix_index import find_candidates
from factorloom.llm.shingles import compute_frequency_levels, shingle_sets
from factorloom.operators.components import find_representatives
from factorloom.operators.lookup import lookup
from factorloom.sources.scratch import materialize, tidy


def jaccard_join(
    docs: DataFrame,
    params: JoinParams = JoinParams(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` counts the
    other rows linked to it directly. Words are split on ASCII whitespace, with A to Z lowercased.
    A text shorter than the shingle width yields one shingle. A null or blank text has no shingles
    and no links. Duplicate rows are linked to each other, and ``component_id`` is null only if
    every id in the component is null.
    """
    return _similarity_join(docs, params, id_col, text_col).drop("row_key", "is_first")


@tidy
def drop_near_duplicates(
    docs: DataFrame,
    params: JoinParams = JoinParams(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest id per :func:`jaccard_join` component."""
    is_first_col = temp_column_name()
    duplicates = materialize(
        _similarity_join(docs, params, id_col, text_col)
        .groupBy("row_key", "is_first")
        .count()
        .filter("count > 1 OR NOT is_first")
        .select("row_key", col("is_first").alias(is_first_col)),
        repeated=count_if(is_first_col),
    )
    flagged = attach(docs, row_key(id_col, text_col), duplicates, width=6)
    deduplicated = flagged.filter(col(is_first_col).isNull())
    if duplicates.metrics["repeated"]:
        deduplicated = deduplicated.union(
            flagged.filter(is_first_col).dropDuplicates([id_col, text_col])
        )
    return deduplicated.drop(is_first_col)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_join(
        read_corpus(spark, data_dir), JoinParams(width=3, threshold=0.9)
    )


@tidy
def _similarity_join(
    docs: DataFrame, params: JoinParams, id_col: str, text_col: str
) -> DataFrame:
    use_small_batches(docs.sparkSession)
    texts = docs.select(
        col(id_col).alias("doc_id"),
        row_key(id_col, text_col).alias("row_key"),
        text_or_empty(text_col).alias("text"),
    )
    signatures = materialize(
        _compute_signatures(texts, params).withColumn(
            "number", monotonically_increasing_id()
        )
    )
    sets = materialize(
        signatures.frame.groupBy("fingerprint", "size").agg(
            F.min("number").alias("set_id"),
            count("*").alias("copies"),
            expr("min(struct(doc_id IS NULL AS unnamed, doc_id, row_key)) AS first"),
        )
    ).frame
    prefixes = signatures.frame.selectExpr("number AS set_id", "size", "prefix")
    duplicate_ids = materialize(prefixes.select("set_id").join(sets, "set_id", "anti"))
    set_prefixes = lookup(
        prefixes, duplicate_ids.frame, "set_id", "left_anti", rows=duplicate_ids.rows
    )
    candidates = find_candidates(set_prefixes, params.bounds)
    set_row_keys = sets.select("set_id", "copies", "first.row_key")
    links = materialize(
        verify_candidates(texts, set_row_keys, candidates, params)
    ).frame

    representatives = find_representatives(
        links.selectExpr("set_id AS a", "label AS b")
    ).frame
    linked_sets = representatives.withColumnRenamed("node", "set_id")
    by_component = linked_sets.join(sets, "set_id").groupBy("leader")
    canonical_docs = materialize(by_component.agg(F.min("first").alias("head")))
    degrees = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    with_canonical = lookup(
        linked_sets, canonical_docs.frame, "leader", rows=canonical_docs.rows, width=10
    )
    resolved = sets.join(with_canonical.join(degrees, "set_id"), "set_id", "left")
    return signatures.frame.join(resolved, ["fingerprint", "size"]).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(head, first).doc_id AS component_id",
        "IF(size = 0, 0, copies - 1 + zeroifnull(links)) AS n_links",
        "row_key",
        "row_key = coalesce(head, first).row_key AS is_first",
    )


def _compute_signatures(texts: DataFrame, params: JoinParams) -> DataFrame:
    """Replace each text with the ``size``, ``fingerprint`` and ``prefix`` of its shingle set."""
    frequency_levels = texts.sparkSession.sparkContext.broadcast(
        compute_frequency_levels(texts, params.width)
    )
    bounds = params.bounds

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, fingerprints, prefixes = [], [], []
            token_sets = shingle_sets(
                batch["text"], params.width, frequency_levels.value
            )
            for key, tokens in zip(batch["row_key"].to_pylist(), token_sets):
                sizes.append(len(tokens))
                # Empty sets must not match each other, so fingerprint them by row key.
                fingerprints.append(
                    xxhash.xxh3_128_digest(tokens.tobytes() or key.encode())
                )
                prefixes.append(
                    tokens[: bounds.prefix_length(len(tokens))].astype(np.int64)
                )
            key_columns = {name: batch[name] for name in ("doc_id", "row_key")}
            yield pa.record_batch(
                {
                    **key_columns,
                    "size": sizes,
                    "fingerprint": fingerprints,
                    "prefix": prefixes,
                }
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    signature_fields = "size long, fingerprint binary, prefix array<long>"
    return texts.mapInArrow(
        compute_batch_signatures,
        f"doc_id {id_type}, row_key string, {signature_fields}",
    )
