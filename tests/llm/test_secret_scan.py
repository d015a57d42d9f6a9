"""All credentials in this file are synthetic test data."""

import random
import re
from hashlib import sha256

from pyspark.sql.functions import col

from factorloom.llm.secret_scan import scan_secrets, secret_findings, mask_live_secrets
from tests.llm.corpora import collect_by_key, documents, write_data_dir, read_rows

SECRET_ASSIGNMENT_PATTERN = r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)"
PLAIN = [
    ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def base_report(text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(PLAIN)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(span[1] == rule_index for span in spans) for rule_index in range(3))
    return *counts, sha256(serialized_spans.encode()).hexdigest(), serialized_spans


def token(seed):
    return "ghp_" + sha256(str(seed).encode()).hexdigest()[:36].upper()


def test_base_findings_match_brute_force(spark, tmp_path, small_dir):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_Key",
        "to\u212aen",
        "passwd",
        "=",
        ":",
        " ",
        " ",
        '"',
        "'",
        "\n",
        "🦜",
    ]
    fragments += [
        "AKIA",
        "ABCDEF",
        "0123456789abcdef",
        "0123456789abcdef",
        "x",
        "token=",
    ]
    texts = [
        None,
        "",
        "token=token= abcdefghij",
        "a" * 500_000,
        "token = 0a1b2c3d4e " * 20_000,
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [row["text"] for row in read_rows(small_dir)]
    actual = collect_by_key(
        secret_findings(
            spark, write_data_dir(tmp_path, documents=documents(spark, texts))
        )
    )
    assert [actual[i][1:6] for i in range(len(texts))] == list(map(base_report, texts))


def test_source_count_distinguishes_examples_from_live_credentials(spark, at_any_size):
    rows = [
        (i, f"see {token('manual')} in part {i}", f"owner{i % 3}") for i in range(6)
    ]
    rows += [(i, f"é {token('shared')} ({i})", "company") for i in range(6, 14)]
    rows += [(14, f"key {token('own')}", None)] * 9
    rows += [
        (15, "password = changeme123", "a"),
        (16, "token: aaaaaaaaaaaa", "a"),
        (17, None, "a"),
    ]
    ids, texts, sources = zip(*rows)
    scanned_df = scan_secrets(documents(spark, texts, ids, sources))
    assert scanned_df.count() == len(rows)
    masked_col = mask_live_secrets(col("text"), col("secrets"))
    actual = collect_by_key(scanned_df.withColumn("cleaned", masked_col))
    assert actual[0].secrets == [("vendor", 4, 44, "example", 6, 3)]
    assert actual[6].secrets == [("vendor", 2, 42, "live", 8, 1)]
    assert actual[14].secrets == [("vendor", 4, 44, "live", 1, 1)]
    assert [actual[i].secrets[0].verdict for i in (15, 16)] == ["placeholder"] * 2
    assert [actual[i].cleaned for i in (0, 6, 17)] == [texts[0], "é [SECRET] (6)", None]


def test_only_live_candidates_are_added_to_base_findings(spark, tmp_path):
    texts = [f"{token('manual')} {'ab' * 16}"] * 5
    texts.append(f"db://me:s3cr3t-Pa55w0rd@host Bearer {token(1)[4:]}")
    docs_df = documents(spark, texts, sources=list("abcdef"))
    actual = collect_by_key(
        secret_findings(spark, write_data_dir(tmp_path, documents=docs_df))
    )
    assert (actual[0].spans, actual[0].verdicts) == ("hex:41:73", "example")
    assert (actual[5].spans, actual[5].verdicts) == (
        "url:2:24,bearer:29:72",
        "live,live",
    )


def test_overlapping_secrets_get_one_mask(spark):
    scanned_df = scan_secrets(
        documents(spark, [f'a token = "{sha256(b"1").hexdigest()}" b'])
    )
    masked_df = scanned_df.select(mask_live_secrets(col("text"), col("secrets")))
    assert masked_df.first()[0] == 'a [SECRET]" b'
