"""Detect licence notices with an exact set-similarity join between text blocks and templates.

A block matches a template if it contains a large enough fraction of the template's distinct words,
in any order, so reworded and re-wrapped notices are still detected. Words are ranked by block
frequency across the corpus, and each template is indexed by its rarest words only. Prefix, length
and position filters (Xiao, Wang, Lin and Yu, 2008) then prune nearly all blocks with no false
negatives. Executors run only built-in Spark functions.
"""

import json
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    from_json,
    inline,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from factorloom.errors import InvalidSetting
from factorloom.llm.corpus import attach, let, read_corpus, row_key, text_or_empty
from factorloom.llm.license_templates import PHRASES, TEMPLATES
from factorloom.sources.scratch import materialize, tidy

Templates = Mapping[str, Sequence[str]]

# All non-alphanumeric ASCII characters. They are listed individually because Java's regex engine
# uses a lookup table for single characters but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
# A block ends at a line that ends a sentence or has no words, so wrapped lines stay together.
_BLOCK_END = rf"\n(?:(?<=[.!?]\r?\n)|[{_SEPARATORS}&&[^\n]]*+\n)"
_INDEX_SCHEMA = "array<struct<rank bigint, label string, variant int, template array<bigint>, needed int>>"


@tidy
def match_blocks(
    docs: DataFrame,
    templates: Templates = TEMPLATES,
    threshold: float = 0.9,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every (block, template) pair whose ``containment`` is at least ``threshold``.

    The other columns are ``doc_id``, ``row_key``, ``block`` (zero-based), ``label``, ``variant``
    (the template's index within its label) and ``n_shared`` (the shared word count). Text is
    lowercased and tokenised on ASCII punctuation, whitespace and control characters. Null and empty
    texts match nothing, and duplicate rows produce duplicate matches.
    """
    return _find_template_matches(docs, templates, threshold, id_col, text_col).drop(
        "shared"
    )


@tidy
def scan_licenses(
    docs: DataFrame,
    templates: Templates = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect the licences in each row by phrase matching and template matching.

    ``n_base`` counts phrase matches, ``first_word`` and ``last_word`` are their minimum and maximum
    start offsets within the ``n_words`` words, and ``base_labels`` holds their labels. ``labels``
    adds every matching template, unless a better match in the same block contains all its shared
    words (e.g. "CC BY-NC" subsumes "CC BY"). Matches are ranked by containment, then by shared word
    count. ``score`` is the highest containment, or 0 if no template matches. Null and empty texts
    get zero counts, null offsets and empty arrays.
    """
    matches = _find_template_matches(docs, templates, threshold, id_col, text_col)
    match_quality = struct("containment", "n_shared").alias("fit")
    findings = materialize(
        matches.groupBy("row_key", "block")
        .agg(collect_set(struct(match_quality, "label", "shared")).alias("found"))
        .select("row_key", inline(_drop_subsumed_matches(col("found"))))
        .groupBy("row_key")
        .agg(
            collect_set("label").alias("matched"),
            F.max("fit.containment").alias("score"),
        )
    )
    texts = docs.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
    annotated_docs = attach(
        texts, row_key("doc_id", "text"), findings, width=12
    ).select(
        "doc_id",
        regexp_count(text_or_empty("text"), lit(_WORD)).cast("long").alias("n_words"),
        _find_phrase_positions(text_or_empty("text"), phrases).alias("places"),
        coalesce("matched", array()).alias("matched"),
        coalesce("score", lit(0.0)).alias("score"),
    )
    return annotated_docs.selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(places) AS bigint) AS n_base",
        "array_min(places.start) AS first_word",
        "array_max(places.start) AS last_word",
        "sort_array(array_distinct(places.label)) AS base_labels",
        "sort_array(array_union(places.label, matched)) AS labels",
        "score",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licences it mentions or includes a notice for."""
    findings = scan_licenses(read_corpus(spark, data_dir))
    return findings.withColumns(
        {c: array_join(c, ",") for c in ("base_labels", "labels")}
    )


def _find_template_matches(
    docs: DataFrame, templates: Templates, threshold: float, id_col: str, text_col: str
) -> DataFrame:
    """Return the rows of :func:`match_blocks` plus ``shared``, the ranks of the shared words."""
    template_words = {
        (label, variant): set(re.findall(_WORD, text.lower()))
        for label, texts in templates.items()
        for variant, text in enumerate(texts)
    }
    if not (0 < threshold <= 1 and template_words and all(template_words.values())):
        raise InvalidSetting(
            "give templates with words, and a threshold above 0 and up to 1"
        )
    vocabulary = sorted(set().union(*template_words.values()))

    text_blocks = docs.select(
        col(id_col).alias("doc_id"),
        row_key(id_col, text_col).alias("row_key"),
        text_or_empty(text_col).alias("text"),
    ).select(
        "doc_id",
        "row_key",
        posexplode(split("text", _BLOCK_END)).alias("block", "text"),
    )
    # Words outside the template vocabulary do not affect containment.
    known_words = array_distinct(
        F.filter(_extract_words(lower("text")), lambda word: word.isin(vocabulary))
    )
    blocks = materialize(
        text_blocks.withColumn("words", known_words).drop("text")
    ).frame

    word_counts = blocks.select(explode("words").alias("word")).groupBy("word").count()
    frequency = dict(word_counts.collect())
    words_by_rarity = sorted(vocabulary, key=lambda word: frequency.get(word, 0))
    return _join_templates(
        blocks, template_words, words_by_rarity, Fraction(str(threshold))
    )


def _drop_subsumed_matches(matches: Column) -> Column:
    """Drop matches whose shared words are a subset of a better match's in the same block."""

    def is_subsumed(match: Column) -> Column:
        def subsumes_match(other: Column) -> Column:
            exclusive_words = array_except(match["shared"], other["shared"])
            return (other["fit"] > match["fit"]) & (size(exclusive_words) == 0)

        return exists(matches, subsumes_match)

    return F.filter(matches, lambda match: ~is_subsumed(match))


def _join_templates(
    blocks: DataFrame,
    template_words: dict[tuple, set[str]],
    words_by_rarity: list[str],
    threshold: Fraction,
) -> DataFrame:
    rank_by_word = {word: rank for rank, word in enumerate(words_by_rarity, 1)}
    entries = []
    for (label, variant), words in template_words.items():
        ranks, required_overlap = sorted(map(rank_by_word.get, words)), ceil(
            threshold * len(words)
        )
        template = {
            "label": label,
            "variant": variant,
            "template": ranks,
            "needed": required_overlap,
        }
        entries += [
            {"rank": rank, **template}
            for rank in ranks[: len(ranks) - required_overlap + 1]
        ]
    entries_array = from_json(lit(json.dumps(entries)), _INDEX_SCHEMA)
    index = blocks.sparkSession.range(1, numPartitions=1).select(inline(entries_array))
    indexed_words = sorted({words_by_rarity[entry["rank"] - 1] for entry in entries})
    min_overlap = min(entry["needed"] for entry in entries)

    word_ranks = transform(
        "words", lambda word: array_position(lit(words_by_rarity), word)
    )
    probes = (
        blocks.filter(
            (size("words") >= min_overlap)
            & exists("words", lambda w: w.isin(indexed_words))
        )
        .select("doc_id", "row_key", "block", sort_array(word_ranks).alias("ranks"))
        .select("*", posexplode_outer("ranks").alias("position", "rank"))
    )
    return (
        probes.join(broadcast(index), "rank")
        .filter("size(ranks) - position >= needed")
        .withColumn("shared", array_intersect("ranks", "template"))
        # A pair can join on several words, so deduplicate by keeping only its rarest shared word.
        .filter("size(shared) >= needed AND rank = array_min(shared)")
        .selectExpr(
            "doc_id",
            "row_key",
            "block",
            "label",
            "variant",
            "shared",
            "size(shared) AS n_shared",
            "size(shared) / size(template) AS containment",
        )
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _find_phrase_positions(text: Column, phrases: Mapping[str, str]) -> Column:
    """Return the ``start`` and ``label`` of every phrase match, ignoring ASCII case.

    A regex prefilter ensures that only texts containing a phrase are tokenised.
    """
    tokenized_phrases = [
        (re.findall(_WORD, phrase.lower()), label) for phrase, label in phrases.items()
    ]
    no_matches = array().cast("array<struct<start: bigint, label: string>>")
    if not tokenized_phrases:
        return no_matches

    def find_phrase(words: Column, phrase_words: list[str], label: str) -> Column:
        def match_at(word: Column, i: Column) -> Column:
            is_full_match = F.slice(words, i + 1, len(phrase_words)) == lit(
                phrase_words
            )
            match = struct(i.cast("long").alias("start"), lit(label).alias("label"))
            return when((word == phrase_words[0]) & is_full_match, match)

        return array_compact(transform(words, match_at))

    prefilter = "|".join(
        f"[{_SEPARATORS}]+".join(phrase_words) for phrase_words, _ in tokenized_phrases
    )
    lowercase_words = _extract_words(translate(text, ascii_uppercase, ascii_lowercase))
    all_matches = let(
        lowercase_words,
        lambda words: concat(*(find_phrase(words, *p) for p in tokenized_phrases)),
    )
    return when(text.rlike(f"(?i){prefilter}"), all_matches).otherwise(no_matches)
