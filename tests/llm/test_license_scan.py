import random
import re

import pytest

from factorloom.llm.license_scan import license_findings, match_blocks, scan_licenses
from factorloom.llm.license_templates import PHRASES, TEMPLATES
from tests.llm.corpora import (
    collect_by_key,
    documents,
    write_data_dir,
    generate_prose,
    read_rows,
)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def base_report(text):
    words = tokenize(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(words), len(matches), *start_bounds, ",".join(labels)


def test_phrases_match_brute_force(spark, tmp_path, small_dir):
    rng = random.Random(4)
    fragments = [
        "MIT ",
        "mit",
        "MİT ",
        "License",
        "license ",
        "Apache_",
        "general public\n",
        "é",
        "-",
    ]
    texts = [
        None,
        "",
        "submit license",
        "mit licenses",
        "\n" * 50_000,
        "MIT License. " * 20_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)]
    texts += [row["text"] for row in read_rows(small_dir)]
    findings_df = license_findings(
        spark, write_data_dir(tmp_path, documents=documents(spark, texts))
    )
    actual = collect_by_key(findings_df)
    assert [actual[i][1:6] for i in range(len(texts))] == list(map(base_report, texts))
    for row in actual.values():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
    assert "Python" not in findings_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("percent", [50, 70, 90, 100])
def test_candidate_filters_preserve_all_matching_blocks(spark, percent):
    rng = random.Random(percent)
    template_tokens = {
        (label, variant): set(tokenize(text))
        for label, texts in TEMPLATES.items()
        for variant, text in enumerate(texts)
    }
    vocabulary = sorted(set().union(*template_tokens.values()))

    def generate_block():
        sampled_words = [
            w
            for w in sorted(rng.choice(list(template_tokens.values())))
            if rng.random() < 0.88
        ]
        words = [*sampled_words, *rng.sample(vocabulary, rng.randrange(6)), "filler"]
        return [
            rng.choice([str.lower, str.upper])(word)
            for word in rng.sample(words, len(words))
        ]

    corpus = [[generate_block() for _ in range(3)] for _ in range(80)]
    expected = [
        (doc_id, block_index, *template_key, n_shared / len(template))
        for doc_id, blocks in enumerate(corpus)
        for block_index, words in enumerate(blocks)
        for template_key, template in template_tokens.items()
        if 100 * (n_shared := len(template & set(map(str.lower, words))))
        >= percent * len(template)
    ]
    docs_df = documents(spark, [".\n".join(map(" ".join, blocks)) for blocks in corpus])
    matches_df = match_blocks(docs_df, threshold=percent / 100).drop(
        "row_key", "n_shared"
    )
    assert sorted(matches_df.collect()) == sorted(expected)


def test_notices_get_their_most_specific_label(spark, at_any_size):
    wrapped_notice = (
        " * Redistribution and use in source\n * and binary forms, with or without\n"
        " * changes, are permitted provided that the following conditions are met:\n *\n * 1. More"
    )
    expected_labels = {
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "Licensed under CC BY 4.0.\nAll rights reserved.": ["cc-by", "proprietary"],
        "Licensed under the GNU Lesser General Public License.": ["gpl", "lgpl"],
        wrapped_notice: ["bsd"],
        "They gave all.\nRights were\n#\nreserved": [],
        "": [],
    }
    docs_df = documents(
        spark,
        [f"{generate_prose(i)}.\n{notice}" for i, notice in enumerate(expected_labels)],
    )
    actual = collect_by_key(scan_licenses(docs_df))
    assert [actual[i].labels for i in range(len(expected_labels))] == list(
        expected_labels.values()
    )
    assert [actual[i].score for i in (0, 3, 5)] == [1, pytest.approx(18 / 19), 0]


def test_labels_multiple_notices_on_one_line(spark, at_any_size):
    reworded_notice = (
        "Redistribution and use in source and binary forms, with or without changes, are "
        "permitted provided that the following conditions are met"
    )
    expected_labels = {
        "Released under the BSD License or licensed under the Mozilla Public License": "bsd,mpl",
        "All rights reserved. Licensed under CC BY-NC 4.0.": "cc-by-nc,proprietary",
        f"All rights reserved. {reworded_notice}": "bsd,proprietary",
        f"All rights reserved. {TEMPLATES['gpl'][1]}": "gpl,proprietary",
    }
    actual = collect_by_key(scan_licenses(documents(spark, list(expected_labels))))
    assert [",".join(actual[i].labels) for i in range(len(expected_labels))] == list(
        expected_labels.values()
    )
    assert {row.score for row in actual.values()} == {1}
