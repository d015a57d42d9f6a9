"""Redact personal data from texts, along with terms that could re-identify it.

Masking an address is of little use if the name beside it appears with no other address. Following
Sánchez and Batet, "C-sanitized" (2016), disclosure risk is estimated from the corpus. An entity c
has information content IC(c) = -log p(c), of which a term t discloses
PMI(c, t) = log p(c, t) / (p(c) p(t)). A term that reaches the disclosure threshold is replaced by
its first safe generalisation, or removed if there is none. Probabilities are computed over
deduplicated texts, since duplicates add no information about term co-occurrence.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bit_xor,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    log,
    size,
    substring,
    try_divide,
    when,
    xxhash64,
)

from factorloom.llm import identifiers
from factorloom.llm.corpus import (
    attach,
    read_corpus,
    row_key,
    text_or_empty,
    temp_column_name,
)
from factorloom.llm.spans import mask_spans, search_texts, span_report
from factorloom.operators.lookup import lookup
from factorloom.sources.scratch import materialize, tidy
from factorloom.sources.tables import arrow_schema

REMOVED = "[REMOVED]"

_TERM = re.compile(r"\w+")
_SPAN_SCHEMA = "kind string, start int, end int, replacement string"
_EVIDENCE_SCHEMA = "digest binary, entities array<string>, terms array<string>"
_PSEUDO_COUNT = 0.5
_MAX_TERMS_IN_MEMORY = 500_000


@dataclass(frozen=True)
class Policy:
    """Redaction settings: the entities to protect and the disclosure threshold.

    Direct identifiers are always protected, as are the ``protected`` words and phrases (matched
    case-insensitively). A term co-occurs with an entity if it appears anywhere in the same text. It
    is unsafe if it discloses at least ``most_disclosure`` of the entity's information content,
    regardless of how rare either is. ``broader`` maps lowercase terms to more general ones. Numbers
    are generalised by masking trailing digits.
    """

    protected: Sequence[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)
    most_disclosure: float = 0.9

    @property
    def hint(self) -> str:
        return "|".join(
            [
                identifiers.PREFILTER_PATTERN,
                *(f"(?i:{re.escape(p)})" for p in self.protected),
            ]
        )

    def mentions(self, text: str) -> list[tuple[str, int, int, str]]:
        """Return the kind, start, end and canonical form of every protected entity in a text."""
        mentions = list(identifiers.find_identifiers(text))
        if self.protected:
            phrases = "|".join(
                map(re.escape, sorted(self.protected, key=len, reverse=True))
            )
            matches = re.finditer(rf"(?<!\w)(?:{phrases})(?!\w)", text, re.IGNORECASE)
            mentions += [
                ("protected", *match.span(), match[0].lower()) for match in matches
            ]
        return mentions

    def generalisations(self, term: str) -> list[str]:
        """Return a term's generalisations, from most to least specific."""
        if term.isdigit() and term not in self.broader:
            return [
                term[:-n_masked] + "*" * n_masked
                for n_masked in range(1, min(4, len(term)))
            ]
        chain = [term]
        while (parent := self.broader.get(chain[-1], term)) not in chain:
            chain.append(parent)
        return chain[1:]

    def concepts(self, words: Iterable[str]) -> set[str]:
        """Return the lowercased words together with all their generalisations."""
        terms = set(map(str.lower, words))
        generalisable = [
            *filter(str.isdigit, terms),
            *filter(self.broader.__contains__, terms),
        ]
        return (
            terms.union(*map(self.generalisations, generalisable))
            if generalisable
            else terms
        )


@tidy
def disclosing_terms(
    docs: DataFrame,
    policy: Policy = Policy(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each unsafe ``term``, the hashed ``entity`` it reveals and its ``disclosure``."""
    texts = _select_texts(docs, id_col, text_col)
    evidence = _extract_evidence(texts, policy)
    entities = _aggregate_entities(evidence)
    disclosures, _ = _find_unsafe_terms(texts, evidence, entities, policy)
    return disclosures.join(entities, "cohort").select("entity", "term", "disclosure")


@tidy
def find_personal_data(
    docs: DataFrame,
    policy: Policy = Policy(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``personal_data``: spans to redact, with ``kind``, ``start``, ``end``, ``replacement``.

    Protected entities come first, ordered by kind and start. They are followed by spans of kind
    ``term``, one for each occurrence of a term that is unsafe for an entity in the same text. A
    text with no entities therefore gets an empty array, as does a null or empty text. Duplicate
    texts are counted once and get the same spans.
    """
    texts = _select_texts(docs, id_col, text_col)
    evidence = _extract_evidence(texts, policy)
    _, unsafe_terms = _find_unsafe_terms(
        texts, evidence, _aggregate_entities(evidence), policy
    )
    unsafe_col = temp_column_name()
    terms_by_digest = materialize(
        unsafe_terms.unionByName(evidence.select("digest"), allowMissingColumns=True)
        .groupBy("digest")
        .agg(collect_set("term").alias(unsafe_col))
    )
    keys = evidence.select("row_key", "digest").distinct()
    findings = materialize(
        keys.join(terms_by_digest.frame, "digest").drop("digest"),
        mean_terms=avg(size(unsafe_col)),
    )
    row_width = 8 + round(3 * (findings.metrics["mean_terms"] or 0))
    joined_df = attach(docs, row_key(id_col, text_col), findings, row_width)
    text = when(col(unsafe_col).isNotNull(), col(text_col))
    return joined_df.withColumn(
        "personal_data", _spans(text, col(unsafe_col), policy)
    ).drop(unsafe_col)


def sanitise(
    docs: DataFrame,
    policy: Policy = Policy(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Run :func:`find_personal_data` and add the redacted text as ``sanitised``, keeping nulls."""
    scanned_df = find_personal_data(docs, policy, id_col, text_col)
    redacted = mask_spans(
        col(text_col), col("personal_data"), lambda span: span["replacement"]
    )
    return scanned_df.withColumn("sanitised", redacted)


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's direct identifiers and the terms that disclose them."""
    scanned_df = find_personal_data(read_corpus(spark, data_dir))
    return scanned_df.select(
        "doc_id", *span_report(col("personal_data"), identifiers.KINDS)
    )


def _select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        row_key(id_col, text_col).alias("row_key"),
        text_or_empty(text_col).alias("text"),
    )


def _blank_entities(text: str, mentions: list[tuple]) -> str:
    """Replace entity mentions with spaces so that their parts are not counted as terms."""
    characters = list(text)
    for _, start, end, _ in mentions:
        characters[start:end] = " " * (end - start)
    return "".join(characters)


def _extract_evidence(texts: DataFrame, policy: Policy) -> DataFrame:
    """Extract the content hash, entities and terms of each text that mentions an entity."""

    def extract_from_text(text: str) -> Iterator[tuple]:
        if not (mentions := policy.mentions(text)):
            return
        entity_keys = {f"{kind}:{canonical}" for kind, _, _, canonical in mentions}
        entities = [xxhash.xxh3_128_hexdigest(key.encode()) for key in entity_keys]
        terms = policy.concepts(_TERM.findall(_blank_entities(text, mentions)))
        yield xxhash.xxh3_128_digest(text.encode()), entities, list(terms)

    return materialize(
        search_texts(texts, policy.hint, extract_from_text, _EVIDENCE_SCHEMA)
    ).frame


def _explode_mentions(evidence: DataFrame) -> DataFrame:
    return evidence.selectExpr("digest", "explode(entities) AS entity").distinct()


def _aggregate_entities(evidence: DataFrame) -> DataFrame:
    """Return each ``entity`` with its text count and ``cohort``, a 128-bit hash of those texts.

    Entities that appear in exactly the same texts are disclosed by the same terms. Scoring them as
    one cohort avoids a Cartesian product of addresses and names for texts such as directories.
    """
    hash_halves = (
        F.hex(bit_xor(xxhash64(substring("digest", pos, 8)))) for pos in (1, 9)
    )
    aggregates = count("*").alias("n_entity"), concat_ws(":", *hash_halves).alias(
        "cohort"
    )
    return materialize(
        _explode_mentions(evidence).groupBy("entity").agg(*aggregates)
    ).frame


def _find_unsafe_terms(
    texts: DataFrame, evidence: DataFrame, entities: DataFrame, policy: Policy
) -> tuple[DataFrame, DataFrame]:
    """Return the unsafe terms per ``cohort`` (with ``disclosure`` scores) and per ``digest``."""
    distinct_texts, n_texts = _deduplicate_texts(texts)
    # Since n_both <= n_entity, a term above this document frequency cannot reach the threshold.
    n_entity = col("n_entity")
    max_doc_freq = ceil(
        n_entity * F.pow(n_texts / n_entity, 1 - policy.most_disclosure)
    )
    cohorts = materialize(
        _explode_mentions(evidence)
        .join(entities, "entity")
        .select("digest", "cohort", "n_entity", max_doc_freq.alias("reach"))
        .distinct()
    ).frame
    rare_terms = materialize(
        evidence.dropDuplicates(["digest"])
        .join(cohorts.groupBy("digest").agg(F.max("reach").alias("reach")), "digest")
        .selectExpr("digest", "reach", "explode(terms) AS term")
        .join(_term_frequencies(distinct_texts, policy), "term")
        .filter("n_term <= reach")
        .drop("reach")
    ).frame
    pairs = rare_terms.join(cohorts, "digest").filter("n_term <= reach")
    disclosures = materialize(
        pairs.groupBy("cohort", "term", "n_entity", "n_term")
        .agg(count("*").alias("n_both"))
        .select("cohort", "term", _disclosure_score(n_texts).alias("disclosure"))
        .filter(F.round("disclosure", 12) >= policy.most_disclosure)
    ).frame
    return disclosures, pairs.join(disclosures, ["cohort", "term"], "semi").select(
        "digest", "term"
    )


def _disclosure_score(n_texts: float) -> Column:
    """Compute PMI / IC from the text counts ``n_entity``, ``n_term`` and ``n_both``.

    A frequent entity co-occurs with many rare words by chance, so each term's count is smoothed by
    a pseudocount of up to 0.5, scaled by the fraction of the entity's texts that lack the term. A
    term that appears in all of the entity's texts is not penalised, even if there is only one.
    """
    n_entity = col("n_entity")
    n_both = col("n_both")
    smoothed = col("n_term") + _PSEUDO_COUNT * (1 - n_both / n_entity)
    return try_divide(
        log(n_texts * n_both / n_entity / smoothed), log(n_texts / n_entity)
    )


def _deduplicate_texts(texts: DataFrame) -> tuple[DataFrame, float]:
    """Return the distinct texts and their count, running ``distinct`` only where hashes repeat."""
    hashed_df = texts.select(xxhash64("text").alias("hash"), "text")
    duplicate_hashes = materialize(
        hashed_df.groupBy("hash").count().filter("count > 1").select("hash")
    )
    unique_texts, duplicate_texts = (
        lookup(
            hashed_df, duplicate_hashes.frame, "hash", how, rows=duplicate_hashes.rows
        ).select("text")
        for how in ("left_anti", "left_semi")
    )
    distinct_texts = unique_texts.union(materialize(duplicate_texts.distinct()).frame)
    return distinct_texts, float(distinct_texts.count())


def _term_frequencies(texts: DataFrame, policy: Policy) -> DataFrame:
    """Compute each term's document frequency across the corpus.

    The result is materialized because Spark only splits skewed join keys between plain tables.
    """

    def flush(counts: Counter) -> pa.RecordBatch:
        columns = [
            pa.array(counts.keys(), pa.string()),
            pa.array(counts.values(), pa.int64()),
        ]
        counts.clear()
        return pa.record_batch(columns, ["term", "n_term"])

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            prefilter_mask = pc.match_substring_regex(
                batch["text"], policy.hint
            ).to_pylist()
            for value, may_have_entity in zip(batch["text"], prefilter_mask):
                text = value.as_py()
                text = (
                    _blank_entities(text, policy.mentions(text))
                    if may_have_entity
                    else text
                )
                counts.update(policy.concepts(_TERM.findall(text)))
                if len(counts) > _MAX_TERMS_IN_MEMORY:
                    yield flush(counts)
        yield flush(counts)

    partial_counts = texts.select("text").mapInArrow(
        count_terms, "term string, n_term long"
    )
    return materialize(
        partial_counts.groupBy("term").agg(F.sum("n_term").alias("n_term"))
    ).frame


def _spans(text: Column, unsafe_terms: Column, policy: Policy) -> Column:
    spans_type = pa.list_(pa.struct(arrow_schema(_SPAN_SCHEMA)))

    def find_spans(text: str, unsafe: set[str]) -> Iterator[tuple]:
        mentions = policy.mentions(text)
        yield from (
            (kind, start, end, f"[{kind.upper()}]") for kind, start, end, _ in mentions
        )
        for match in _TERM.finditer(_blank_entities(text, mentions)) if unsafe else ():
            if (term := match[0].lower()) in unsafe:
                safe_terms = (
                    parent
                    for parent in policy.generalisations(term)
                    if parent not in unsafe
                )
                yield "term", *match.span(), next(safe_terms, REMOVED)

    @arrow_udf(f"array<struct<{_SPAN_SCHEMA}>>")
    def find_spans_udf(texts: pa.Array, unsafe: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), unsafe.to_pylist())
        return pa.array(
            [list(find_spans(t, set(terms))) if t else [] for t, terms in rows],
            spans_type,
        )

    return find_spans_udf(text, unsafe_terms)
