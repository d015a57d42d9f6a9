"""Split the Jaccard join's candidate verification into tasks of bounded size.

A large family is hash-partitioned into groups, which are compared pairwise. Its groups tend to
share a pivot, and their core sets then form one clique, whose links are counted without pairwise
comparisons. Any number of lightly edited copies of one text is therefore handled in linear time.
"""

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, expr, struct

from factorloom.functions.arrays import unpack_lists
from factorloom.llm.join_params import JoinParams
from factorloom.llm.prefix_index import Candidates
from factorloom.llm.set_deltas import DeltaGroup, summarise_links
from factorloom.llm.shingles import shingle_sets
from factorloom.operators.lookup import lookup
from factorloom.sources.scratch import MaterializedTable, materialize
from factorloom.sources.tables import arrow_schema

_SET_FIELDS = ", ".join(f"{name} array<long>" for name in DeltaGroup._fields)
# A group's id is its smallest set id. Groups in a clique share a ``kin``; others have a unique one.
_GROUPS_SCHEMA = f"family long, group long, kin string, in_clique boolean, sets struct<{_SET_FIELDS}>"


def verify_candidates(
    texts: DataFrame, sets: DataFrame, candidates: Candidates, params: JoinParams
) -> DataFrame:
    """Verify candidates and return ``set_id``, a connected ``label`` and a partial ``links`` count.

    ``sets`` maps each ``set_id`` to its number of ``copies`` and the ``row_key`` of one copy
    in ``texts``.
    """

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for left, right in zip(batch["one"], batch["other"]):
                left_group = DeltaGroup.of_row(left)
                right_group = DeltaGroup.of_row(right) if right.is_valid else left_group
                rows.extend(summarise_links(left_group, right_group, params.bounds))
            yield pa.record_batch(
                list(np.concatenate(rows).T), ["set_id", "label", "links"]
            )

    members = materialize(_partition_families(candidates, params).join(sets, "set_id"))
    groups_table = _build_groups(
        lookup(texts, members.frame, "row_key", rows=members.rows, width=10), params
    )
    groups = groups_table.frame
    intra_group = groups.filter("size(sets.ids) > 1 AND NOT in_clique").selectExpr(
        "sets AS one"
    )
    inter_group = (
        _build_group_pairs(candidates.pairs, groups)
        .join(groups.selectExpr("group AS a", "sets AS one"), "a")
        .join(groups.selectExpr("group AS b", "sets AS other"), "b")
        .select("one", "other")
    )
    links = inter_group.unionByName(intra_group, allowMissingColumns=True).mapInArrow(
        compare_groups, "set_id long, label long, links long"
    )
    return (
        links.union(_clique_links(groups)) if groups_table.metrics["cliques"] else links
    )


def _partition_families(candidates: Candidates, params: JoinParams) -> DataFrame:
    """Hash each set into one of its family's ``parts``, dropping unpaired single-set families."""
    n_parts_expr = f"ceil(greatest(count(*) / {params.group_sets}, sum(size) / {params.group_tokens}))"
    paired_families = candidates.pairs.selectExpr(
        "explode(array(a, b)) AS family"
    ).distinct()
    families = materialize(
        candidates.members.unionByName(paired_families, allowMissingColumns=True)
        .groupBy("family")
        .agg(expr(f"{n_parts_expr} AS parts"), count("*").alias("count"))
        .filter("count > 1")
    )
    return lookup(
        candidates.members, families.frame, "family", rows=families.rows
    ).selectExpr("set_id", "family", "parts", "pmod(xxhash64(set_id), parts) AS part")


def _build_groups(members: DataFrame, params: JoinParams) -> MaterializedTable:
    """Build one group per part. In multi-part families, each part's core is a separate group."""
    row_type = pa.struct(arrow_schema(_GROUPS_SCHEMA))

    def build_group_rows(
        family: int, n_parts: int, sets: DeltaGroup
    ) -> Iterator[tuple]:
        is_core = sets.is_core(params.bounds) & (n_parts > 1)
        if is_core.any():
            clique_key = xxhash.xxh3_128_hexdigest(sets.pivot.tobytes())
            yield family, sets.ids[is_core].min(), clique_key, True, sets.only(is_core)
        if not is_core.all():
            group_id = sets.ids[~is_core].min()
            yield family, group_id, str(group_id), False, sets.only(~is_core)

    def encode_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_members, offsets = unpack_lists(batch["members"])
            ids = flat_members.field("set_id").to_numpy()
            copies = flat_members.field("copies").to_numpy()
            token_sets = shingle_sets(flat_members.field("text"), params.width)
            group_rows = []
            for family, n_parts, (start, end) in zip(
                batch["family"], batch["parts"], pairwise(offsets)
            ):
                sets = DeltaGroup.of_sets(
                    ids[start:end],
                    copies[start:end],
                    list(islice(token_sets, end - start)),
                )
                group_rows.extend(
                    build_group_rows(family.as_py(), n_parts.as_py(), sets)
                )
            yield pa.RecordBatch.from_struct_array(pa.array(group_rows, row_type))

    members_agg = collect_set(struct("set_id", "copies", "text")).alias("members")
    parts = members.groupBy("family", "parts", "part").agg(members_agg)
    return materialize(
        parts.mapInArrow(encode_groups, _GROUPS_SCHEMA), cliques=count_if("in_clique")
    )


def _build_group_pairs(family_pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pair groups ``a`` and ``b`` with different ``kin``, within a family or a family pair."""
    left_groups = groups.selectExpr("family AS a", "group AS first", "kin AS first_kin")
    right_groups = groups.selectExpr("family AS b", "group", "kin")
    return (
        left_groups.join(family_pairs, "a")
        .unionByName(left_groups.withColumn("b", col("a")))
        .join(right_groups.select("b", "kin").distinct(), "b")
        .filter("IF(a = b, first_kin < kin, first_kin != kin)")
        .join(right_groups, ["b", "kin"])
        .selectExpr("first AS a", "group AS b")
    )


def _clique_links(groups: DataFrame) -> DataFrame:
    core_sets = groups.filter("in_clique").selectExpr(
        "kin", "inline(arrays_zip(sets.ids, sets.copies)) AS (set_id, copies)"
    )
    agg_exprs = F.min("set_id").alias("label"), F.sum("copies").alias("total")
    cliques = materialize(core_sets.groupBy("kin").agg(*agg_exprs))
    with_totals = lookup(core_sets, cliques.frame, "kin", rows=cliques.rows, width=10)
    return with_totals.selectExpr("set_id", "label", "total - copies AS links")
