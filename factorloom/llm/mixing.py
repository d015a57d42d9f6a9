"""Mix corpus sources according to target weights, with an exact word budget per source.

Every document gets a hash-based sort key. Documents are range-partitioned and sorted by this key,
so even the largest source is spread across many tasks, and cumulative word counts determine the
budget cutoff. If a budget exceeds the source's size, the whole source is repeated first. Only keys
and sizes are sorted: texts are filtered in place by comparing their key with the source's cutoff.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    sequence,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from factorloom.errors import InvalidSetting
from factorloom.llm.corpus import (
    WHITE_SPACE,
    WORD,
    read_corpus,
    row_key,
    text_or_empty,
    temp_column_name,
    word_count,
)
from factorloom.operators.lookup import HotKeys, lookup, skew_join
from factorloom.operators.ordering import running_totals
from factorloom.sources.scratch import MaterializedTable, materialize, tidy


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    ``weights`` maps sources to weights; unlisted sources get zero. A sequence of weights is instead
    assigned round-robin to the sources, in code point order with nulls last. The target size of the
    mix is ``share`` times the corpus word count. Each source is capped at ``max_epochs`` epochs,
    and any shortfall is redistributed to the other sources in proportion to their weights.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(0 <= value < inf for value in (*weights, self.share)):
            raise InvalidSetting(
                "weights and share must be given, finite and not negative"
            )
        if self.max_epochs < 1:
            raise InvalidSetting("max_epochs must be at least 1")


@tidy
def plan_mix(
    docs: DataFrame,
    recipe: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute the number of words to sample from each row, summed over all epochs.

    The columns are ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``,
    ``taken`` and ``row_key``. Within a source, ``taken`` sums to the rounded target, which may
    require truncating one document in the last epoch. Null is treated as a separate source, texts
    without words are never sampled, and duplicate rows count separately. The plan is deterministic
    for the given rows and seed, regardless of row order or partitioning.
    """
    plan = _build_mix_plan(docs, recipe, id_col, text_col, source_col)
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "taken", "row_key"
    )


@tidy
def mix(
    docs: DataFrame,
    recipe: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Build the mix, emitting each row once per ``epoch`` in which :func:`plan_mix` samples it.

    ``taken_text`` is the row's text, truncated if the source's budget runs out within it. As long
    as one row per source fits the broadcast limit, only the texts at the cutoffs are shuffled.
    """
    source_key_col = temp_column_name()
    cutoff_col = temp_column_name()
    allocation_col = temp_column_name()
    plan = materialize(
        _build_mix_plan(docs, recipe, id_col, text_col, source_col)
        .filter("taken > 0")
        .select(
            col("source_key").alias(source_key_col),
            "row_key",
            "size",
            "whole_epochs",
            "taken",
        )
    ).frame
    in_partial_epoch = expr("taken > whole_epochs * size")
    max_sort_key = F.max(
        when(in_partial_epoch, _sampling_order(col("row_key"), recipe))
    ).alias("place")
    whole_epochs = F.max("whole_epochs").alias("whole_epochs")
    cutoffs = materialize(
        plan.groupBy(source_key_col).agg(
            struct(whole_epochs, max_sort_key).alias(cutoff_col)
        )
    )
    plan_with_cutoff, docs_with_cutoff = (
        lookup(df, cutoffs.frame, source_key_col, rows=cutoffs.rows, width=20).drop(
            source_key_col
        )
        for df in (plan, docs.withColumn(source_key_col, _source_key(source_col)))
    )

    key = row_key(id_col, text_col, source_col)
    text = col(text_col)
    sort_key = _sampling_order(key, recipe)
    cutoff = col(cutoff_col)["place"]
    epochs = col(cutoff_col)["whole_epochs"] + when(sort_key < cutoff, 1).otherwise(0)
    non_cutoff_docs = docs_with_cutoff.filter(
        ~sort_key.eqNullSafe(cutoff) & (epochs > 0) & text.rlike(WORD)
    )
    cutoff_docs = _apply_mix_plan(
        docs_with_cutoff.filter(sort_key == cutoff),
        key,
        plan_with_cutoff.filter(col("row_key") == cutoff["row_key"]),
        allocation_col,
    )
    last_epoch = col(allocation_col)["epochs"]
    word_limit = col(allocation_col)["last_words"]
    is_truncated = (col("epoch") == last_epoch) & (word_limit > 0)
    return (
        non_cutoff_docs.withColumn(allocation_col, _epoch_allocation(epochs, lit(0)))
        .union(cutoff_docs)
        .withColumn("epoch", explode(sequence(lit(1), last_epoch)))
        .withColumn(
            "taken_text",
            when(is_truncated, _first_words(text, word_limit)).otherwise(text),
        )
        .drop(cutoff_col, allocation_col)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix the size of the corpus, assigning source weights 1, 2 and 3 round-robin."""
    plan = plan_mix(read_corpus(spark, data_dir))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def _source_key(source_col: str) -> Column:
    """Return a non-null join key that preserves the source sort order, with nulls last."""
    return coalesce(concat(lit("0"), col(source_col).cast("string")), lit("1"))


def _sampling_order(key: Column, recipe: MixConfig) -> Column:
    """Return the seeded pseudorandom sort key that orders rows within a source."""
    return struct(xxhash64(lit(recipe.seed), key).alias("draw"), key.alias("row_key"))


def _epoch_allocation(epochs: Column, word_limit: Column) -> Column:
    """Return a struct of a row's epoch count and last-epoch word limit (0 means no limit)."""
    return struct(epochs.alias("epochs"), word_limit.cast("long").alias("last_words"))


def _build_mix_plan(
    docs: DataFrame, recipe: MixConfig, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    doc_sizes = materialize(
        docs.select(
            col(id_col).alias("doc_id"),
            col(source_col).cast("string").alias("source"),
            _source_key(source_col).alias("source_key"),
            row_key(id_col, text_col, source_col).alias("row_key"),
            word_count(text_or_empty(text_col)).alias("size"),
            # Tiebreaker so range partitioning can split duplicate rows, which are interchangeable.
            monotonically_increasing_id().alias("copy"),
        )
    )
    targets = _source_targets(doc_sizes.frame, recipe)
    hashed_df = doc_sizes.frame.withColumn(
        "draw", _sampling_order(col("row_key"), recipe)["draw"]
    )
    sort_cols = ["draw", "row_key", "copy"]
    cumulative_sizes = running_totals(
        hashed_df, ["source_key"], sort_cols, reached=col("size")
    )

    budget = "CAST(round(target) AS bigint)"
    partial_epoch_words = (
        f"least(size, greatest(0, {budget} % source_size - (reached - size)))"
    )
    return (
        lookup(
            cumulative_sizes, targets.frame, "source_key", rows=targets.rows, width=16
        )
        .withColumn("whole_epochs", expr(f"{budget} DIV greatest(source_size, 1)"))
        .withColumn(
            "taken",
            expr(f"IF(size = 0, 0, whole_epochs * size + {partial_epoch_words})"),
        )
    )


def _apply_mix_plan(
    docs: DataFrame, key: Column, plan: DataFrame, allocation_col: str
) -> DataFrame:
    """Return one document per plan row, since duplicates at a cutoff may differ in allocation."""
    join_key = temp_column_name()
    allocation = _epoch_allocation(
        expr("(taken + size - 1) DIV size"), expr("taken % size")
    )
    allocations_df = plan.select(
        col("row_key").alias(join_key), allocation.alias(allocation_col)
    )
    deduplicated_docs = docs.withColumn(join_key, key).dropDuplicates([join_key])
    is_hot = HotKeys(allocations_df).is_hot([join_key])
    hot_df = allocations_df.filter(is_hot)
    cold_df = allocations_df.filter(~is_hot)
    joined_df = skew_join(
        hot_df, cold_df, deduplicated_docs, is_hot, [join_key], "inner"
    )
    return joined_df.selectExpr(
        f"* EXCEPT ({join_key}, {allocation_col})", allocation_col
    )


def _source_targets(doc_sizes: DataFrame, recipe: MixConfig) -> MaterializedTable:
    """Compute ``source_size`` and ``target`` per ``source_key``, for any number of sources.

    Each target is the source's weight times a common rate, limited by its cap. Sources reach their
    caps in order of cap-to-weight ratio. Treating any prefix of that order as capped gives either
    the true rate or an underestimate, so the true rate is the maximum over all prefixes.
    """
    sources = materialize(
        doc_sizes.groupBy("source_key", "source")
        .agg(F.sum("size").alias("source_size"))
        .withColumns({"corpus": lit(0), "cap": col("source_size") * recipe.max_epochs}),
        words=F.sum("source_size"),
    )
    total_budget = recipe.share * (sources.metrics["words"] or 0)
    numbered_sources = running_totals(
        sources.frame, ["corpus"], ["source_key"], number=lit(1)
    )
    weighted_sources = materialize(
        numbered_sources.withColumn("weight", _source_weight(recipe)),
        weight=F.sum("weight"),
    )
    cumulative_totals = running_totals(
        weighted_sources.frame.filter("weight > 0"),
        ["corpus"],
        [col("cap") / col("weight"), "source_key"],
        caps=col("cap"),
        weights=col("weight"),
    )
    remaining_budget = total_budget - (col("caps") - col("cap"))
    remaining_weight = (
        lit(weighted_sources.metrics["weight"]) - col("weights") + col("weight")
    )
    rate = (
        cumulative_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0]
        or 0.0
    )
    target = least(col("cap").cast("double"), col("weight") * rate)
    return materialize(
        weighted_sources.frame.select(
            "source_key", "source_size", target.alias("target")
        )
    )


def _source_weight(recipe: MixConfig) -> Column:
    if not isinstance(recipe.weights, Mapping):
        weight_index = (col("number") - 1) % len(recipe.weights)
        return lit([float(weight) for weight in recipe.weights])[weight_index]
    weight_by_source = {
        source: float(w) for source, w in recipe.weights.items() if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(weight_by_source)).cast("array<string>"),
        lit(list(weight_by_source.values())).cast("array<double>"),
    )
    null_source_weight = when(
        col("source").isNull(), float(recipe.weights.get(None, 0))
    )
    return coalesce(null_source_weight, try_element_at(weight_map, "source"), lit(0.0))


def _first_words(text: Column, count: Column) -> Column:
    word_end_pattern = f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])"
    return array_join(F.slice(split(text, word_end_pattern), 1, count.cast("int")), "")
