"""Rule-based quality filtering: a table of thresholds, compiled into one column expression.

Only built-in Spark functions are used, so the job is a scan and a projection with no shuffle and
no Python on the executors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    get,
    left,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from factorloom.errors import InvalidSetting
from factorloom.llm.corpus import (
    WHITE_SPACE,
    WORD,
    let,
    read_corpus,
    text_or_empty,
    temp_column_name,
)
from factorloom.llm.stop_words import STOP_WORDS

METRICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a three-word window that occurs more than once",
    "n_stop_words": "words that are stop words, in any case",
    "n_exclamations": "exclamation marks",
    "n_lines": "lines with a word",
    "n_bullet_lines": "lines that begin with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "line_chars": "code points in lines with a word",
    "dup_line_chars": "code points in the lines of n_dup_lines",
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a metric, or on its ratio to the metric ``per``.

    The rule passes if the ratio's denominator is zero.
    """

    name: str
    measure: str
    per: str | None = None
    least: float = float("-inf")
    most: float = float("inf")

    def __post_init__(self) -> None:
        if unknown := {self.measure, self.per or self.measure} - METRICS.keys():
            raise InvalidSetting(
                f"rule {self.name} names no known measure: {sorted(unknown)}"
            )

    def is_broken(self, metrics: Column) -> Column:
        value = try_divide(
            metrics[self.measure], metrics[self.per] if self.per else lit(1)
        )
        return coalesce(~value.between(self.least, self.most), lit(False))


BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", least=3, most=12),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("exclamations", "n_exclamations", per="n_words", most=0.2),
    Rule("stop_words", "n_stop_words", per="n_words", least=0.03),
    Rule("repeated_lines", "dup_line_chars", per="line_chars", most=0.3),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add a column for each of :data:`METRICS`, the ``broken_rules`` names and a ``kept`` flag.

    All metrics are zero for null or empty text. Texts are never truncated, and each row is
    evaluated independently, so duplicate rows get the same result.
    """
    metrics_col = temp_column_name()
    metrics = col(metrics_col)
    failed_rules = _failed_rules(metrics, rules)
    metric_columns = {metric: metrics[metric] for metric in METRICS}
    return (
        docs.withColumn(
            metrics_col, _compute_metrics(text_or_empty(text_col), stop_words)
        )
        .withColumns(
            {
                **metric_columns,
                "broken_rules": failed_rules,
                "kept": size(failed_rules) == 0,
            }
        )
        .drop(metrics_col)
    )


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`apply_rules` marks as kept, with the input schema unchanged."""
    metrics = _compute_metrics(text_or_empty(text_col), stop_words)
    return docs.filter(size(let(metrics, lambda m: _failed_rules(m, rules))) == 0)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default rules to every document and return the results with supporting metrics."""
    evaluated_df = apply_rules(read_corpus(spark, data_dir))
    base_rule_names = lit([rule.name for rule in BASE_RULES])
    return evaluated_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", base_rule_names).alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def _failed_rules(metrics: Column, rules: Sequence[Rule]) -> Column:
    names = array(*(when(rule.is_broken(metrics), rule.name) for rule in rules))
    return array_compact(names.cast("array<string>"))


def _compute_metrics(text: Column, stop_words: Sequence[str]) -> Column:
    def count_if(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, predicate))

    def count_chars(items: Column) -> Column:
        return length(array_join(items, ""))

    def build_metrics(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": count_chars(words),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_stop_words": count_if(words, lambda word: word.isin(stop_word_variants)),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
            "n_lines": size(lines),
            "n_bullet_lines": count_if(
                lines, lambda line: _begins_with_bullet(ltrim(line))
            ),
            "n_ellipsis_lines": count_if(lines, _ends_in_ellipsis),
            "line_chars": count_chars(lines),
            "dup_line_chars": count_chars(lines) - count_chars(array_distinct(lines)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    stop_word_variants = sorted(
        {case(w) for w in stop_words for case in (str.lower, str.title, str.upper)}
    )
    all_words = regexp_extract_all(text, lit(WORD), 0)
    nonblank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )
    return let(
        struct(all_words.alias("words"), nonblank_lines.alias("lines")), build_metrics
    )


def _begins_with_bullet(line: Column) -> Column:
    return left(line, lit(2)).isin("- ", "* ", "• ", "· ")


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting trigrams as strings is slow, so they are first sorted as longs, with a hash in the high
    bits and the position in the low bits. Only the few with duplicate hashes are compared as text.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_trigram(start: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        """Count each trigram's words up to the start of the next, so overlaps count once."""
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(gaps, lit(0), lambda total, gap: total + F.least(gap, lit(3)))

    packed_trigrams = transform(sequence(lit(0), size(words) - 3), pack_trigram)
    candidates = _filter_duplicate_keys(
        packed_trigrams, lambda packed: shiftright(packed, 32)
    )
    duplicates = _filter_duplicate_keys(
        transform(candidates, unpack_trigram), lambda t: t["words"]
    )
    return let(sort_array(duplicates["start"]), count_covered_words)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose key occurs more than once. Sorting must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i + 1)))
            | (key(item) == key(get(sorted_items, i - 1))),
        )

    return let(sort_array(items), keep_adjacent_duplicates)
