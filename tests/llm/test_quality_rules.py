import random
from collections import Counter

import pytest

from factorloom.errors import InvalidSetting
from factorloom.llm.quality_rules import (
    Rule,
    apply_rules,
    filter_by_rules,
    quality_verdicts,
)
from tests.llm.corpora import (
    collect_by_key,
    documents,
    write_data_dir,
    generate_prose,
    read_rows,
    tokenize,
)


def base_counts(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_brute_force_on_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "é",
        "🦜",
        "#",
        "<",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
    ]
    texts = [
        None,
        "",
        " \n ",
        "a",
        "a a a",
        "a a a a",
        "x\nx\n \n \nx\r\n",
        generate_prose(1, 60_000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)]
    actual = collect_by_key(
        quality_verdicts(
            spark, write_data_dir(tmp_path, documents=documents(spark, texts))
        )
    )
    assert [actual[i][1:7] for i in range(len(texts))] == list(map(base_counts, texts))
    assert not any(row.kept and row.base_failed for row in actual.values())


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    # This many n-grams produce about twenty 32-bit hash collisions.
    text = " ".join(map(str, range(400_000)))
    assert apply_rules(documents(spark, [text])).first().n_repeat_words == 0


def test_each_rule_flags_only_its_own_violation(spark):
    words = tokenize(generate_prose(2))
    # Synthetic texts, each deliberately corrupted to violate one rule.
    invalid_texts = {
        "too_short": generate_prose(3, 49),
        "repeated_phrases": " ".join(words[:30] * 3),
        "word_length": " ".join(w if len(w) < 5 else w * 5 for w in words),
        "symbols": " | ".join(words),
        "exclamations": " ".join(w if len(w) < 5 else w + "!!" for w in words),
        "stop_words": " ".join(w for w in words if len(w) > 5),
        "repeated_lines": "\n".join([" ".join(words), *["w" * 100] * 6]),
        "bullet_lines": "- " + generate_prose(4).replace("\n", "\n  - "),
        "ellipsis_lines": generate_prose(5).replace(".\n", "... \r\n"),
    }
    docs_df = documents(
        spark, [*invalid_texts.values(), generate_prose(6), generate_prose(3, 50)]
    )
    violations = [row.broken_rules for row in apply_rules(docs_df).collect()]
    assert violations == [*([name] for name in invalid_texts), [], []]
    assert filter_by_rules(docs_df).collect() == docs_df.collect()[-2:]


def test_custom_rules_are_applied_and_validated(spark):
    docs_df = documents(spark, ["x y", "x y z", None])
    rules = [Rule("mostly_x", "n_stop_words", per="n_words", least=0.5)]
    assert [row.kept for row in apply_rules(docs_df, rules, ["x"]).collect()] == [
        True,
        False,
        True,
    ]
    assert filter_by_rules(docs_df, []).count() == 3
    with pytest.raises(InvalidSetting):
        Rule("unknown", "n_vowels")


def test_classifies_sample_without_shuffles_or_python_udfs(spark, medium_dir):
    verdicts_df = quality_verdicts(spark, medium_dir)
    actual = collect_by_key(verdicts_df)
    assert all(
        actual[d["doc_id"]][1:7] == base_counts(d["text"])
        for d in read_rows(medium_dir)
    )
    labelled_rows = [
        (actual[row["doc_id"]], row["quality"])
        for row in read_rows(medium_dir, "labels")
    ]
    label_matches = [
        row.kept == bool(quality) for row, quality in labelled_rows if row.n_words >= 50
    ]
    assert sum(label_matches) > 0.9 * len(label_matches)
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
