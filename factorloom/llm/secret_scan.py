"""Detect credentials and classify them as live or examples using corpus-wide ownership counts.

Regex patterns find candidates, then distinct repositories and owners are counted per value hash.
A value shared by many unrelated owners is assumed to be copied from documentation, whereas a
high-entropy value limited to one or two owners is probably a real credential, no matter how many
of their repositories contain it. The raw values are never shuffled or stored.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from factorloom.llm.corpus import attach, read_corpus, row_key, text_or_empty
from factorloom.llm.spans import mask_spans, search_texts, span_report
from factorloom.operators.lookup import lookup
from factorloom.sources.scratch import materialize, tidy

# A span covers the full match. The credential is the "value" group if present, else the full match.
BASE_PATTERNS = {
    "assign": r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?"
    r"(?P<value>[A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
# Published token formats, and credentials embedded in headers, URLs and PEM blocks.
EXTRA_PATTERNS = {
    "vendor": r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_)[\w-]{16,}",
    "jwt": r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}",
    "bearer": r"\bBearer (?P<value>[\w.~+/=-]{16,})",
    "url": r"://[^\s:/@]+:(?P<value>[^\s:/@]+)@",
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?P<value>[A-Za-z0-9+/=\s]+)"
    r"(?:-----END [A-Z ]*PRIVATE KEY-----)?",
}
_PATTERNS = {
    kind: re.compile(pattern, re.ASCII)
    for kind, pattern in (BASE_PATTERNS | EXTRA_PATTERNS).items()
}
_MIN_VALUE_LENGTH = 8
_PLACEHOLDER = re.compile(
    r"example|sample|dummy|change_?me|placeholder|your|redacted|x{6}", re.I
)
_CANDIDATE_SCHEMA = "start int, place int, end int, kind string, digest binary, entropy double, is_stand_in boolean"


@dataclass(frozen=True)
class SecretThresholds:
    """Thresholds for classifying candidate secrets.

    A value that meets both the owner and repository thresholds is an ``example``. Any other value
    is ``live`` if it has at least ``least_entropy`` bits per character and no placeholder keywords,
    and a ``placeholder`` otherwise.
    """

    example_owners: int = 3
    example_repositories: int = 5
    least_entropy: float = 2.5

    def verdict(self) -> Column:
        is_example = (col("n_owners") >= self.example_owners) & (
            col("n_repositories") >= self.example_repositories
        )
        is_placeholder = col("is_stand_in") | (col("entropy") < self.least_entropy)
        return (
            when(is_example, "example")
            .when(is_placeholder, "placeholder")
            .otherwise("live")
        )


@tidy
def scan_secrets(
    docs: DataFrame,
    ownership: SecretThresholds = SecretThresholds(),
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
) -> DataFrame:
    """Add ``secrets``: all candidates in the text, sorted by start offset and then pattern order.

    Each has ``kind``, ``start``, ``end``, ``verdict``, ``n_repositories`` and ``n_owners``. Matches
    of the same kind do not overlap, and values shorter than eight characters are dropped. A null or
    empty text gets an empty array. Null owners count as one owner, and null repositories count as
    one repository per owner. Duplicate rows do not affect the counts.
    """
    join_key = row_key(repository_col, text_col, owner_col)
    texts = docs.select(
        join_key.alias("row_key"),
        col(repository_col).alias("repository"),
        col(owner_col).alias("owner"),
        text_or_empty(text_col).alias("text"),
    )
    prefilter = "|".join(
        pattern.pattern.replace("?P<value>", "") for pattern in _PATTERNS.values()
    )
    candidates = materialize(
        search_texts(
            texts, prefilter, _find_secret_candidates, _CANDIDATE_SCHEMA
        ).distinct()
    )
    ownership_counts = materialize(
        candidates.frame.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )
    verdict = ownership.verdict().alias("verdict")
    secret = struct("kind", "start", "end", verdict, "n_repositories", "n_owners")
    sorted_secrets = sort_array(
        collect_list(struct("start", "place", secret.alias("secret")))
    )
    findings = materialize(
        lookup(
            candidates.frame,
            ownership_counts.frame,
            "digest",
            rows=ownership_counts.rows,
            width=12,
        )
        .groupBy("row_key")
        .agg(sorted_secrets["secret"].alias("secrets"))
    )
    scanned_df = attach(
        docs,
        join_key,
        findings,
        width=8 + 12 * candidates.rows // max(1, findings.rows),
    )
    return scanned_df.withColumn("secrets", coalesce("secrets", array()))


def mask_live_secrets(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each live secret found by :func:`scan_secrets` with ``mask``. Nulls are preserved."""
    live_secrets = F.filter(secrets, lambda secret: secret["verdict"] == "live")
    return mask_spans(text, live_secrets, lambda _: lit(mask))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's base pattern matches, plus any other candidates classified as live.

    Each document is treated as a repository, and its source as the owner.
    """
    scanned_df = scan_secrets(read_corpus(spark, data_dir))
    reported_secrets = F.filter(
        "secrets",
        lambda secret: secret["kind"].isin(*BASE_PATTERNS)
        | (secret["verdict"] == "live"),
    )
    return scanned_df.select(
        "doc_id",
        *span_report(reported_secrets, BASE_PATTERNS),
        array_join(reported_secrets["verdict"], ",").alias("verdicts"),
    )


def _find_secret_candidates(text: str) -> Iterator[tuple]:
    for pattern_index, (kind, pattern) in enumerate(_PATTERNS.items()):
        for match in pattern.finditer(text):
            value = match[match.lastgroup or 0]
            if len(value) >= _MIN_VALUE_LENGTH:
                digest = sha256(value.encode()).digest()
                is_placeholder = _PLACEHOLDER.search(value)
                start, end = match.span()
                yield start, pattern_index, end, kind, digest, _entropy(value), bool(
                    is_placeholder
                )


def _entropy(value: str) -> float:
    probabilities = (count / len(value) for count in Counter(value).values())
    return -sum(p * log2(p) for p in probabilities)
