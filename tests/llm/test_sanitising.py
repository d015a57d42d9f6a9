"""All names, addresses and numbers in this file are synthetic test data."""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import product
from math import log

import pytest

from factorloom.llm.sanitising import (
    Policy,
    disclosing_terms,
    personal_data_findings,
    sanitise,
)
from tests.llm.corpora import (
    collect_by_key,
    documents,
    write_data_dir,
    generate_prose,
    read_rows,
)


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn_check(digits):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(doubled[n] if i % 2 else n for i, n in enumerate(reversed(digits))) % 10
        == 0
    )


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 16 <= len(extract_digits(m)) <= 19
        and passes_luhn_check(extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(extract_digits(m)) <= 15),
}


def base_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in PLAIN.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_direct_identifiers_match_brute_force(spark, tmp_path, medium_dir):
    rng = random.Random(6)
    fragments = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        "1.",
        "25.",
        "256",
        "0007.",
        "+4",
        " ",
        "-",
        "(",
        "🦜",
    ]
    fragments += ["4111", "1111 1111 ", "1111", "4111111111111111"]
    texts = [None, "", "a@b.c_d@e.f", "999.1.2.3.4", "1.2.3.4.5.6.7.8"]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += [row["text"] for row in read_rows(medium_dir)]
    data_dir = write_data_dir(tmp_path, documents=documents(spark, texts))
    actual = collect_by_key(personal_data_findings(spark, data_dir))
    for doc_id, spans in enumerate(map(base_spans, texts)):
        counts = [sum(span.startswith(kind) for span in spans) for kind in PLAIN]
        assert actual[doc_id][1:6] == (
            *counts,
            sha256(",".join(spans).encode()).hexdigest(),
        )
        actual_spans = actual[doc_id].spans
        assert actual_spans.startswith(",".join(spans)) if spans else actual_spans == ""


def corpus():
    """Return a corpus in which three documents link a name, town and postcode to one email."""
    texts = [
        "Write to Quixby of Wexlow 90417 at qx@mail.example today",
        "Our Wexlow 90417 office, ask for QUIXBY: QX@mail.example",
        f"qx@mail.example is Quixby in Wexlow 90417. {generate_prose(0)} Thanks, Quixby",
        "Quixby alone",
    ]
    texts += ["Copied Zorbel line with zz@mail.example"] * 5
    common_prefix = (
        "Write to our office of a town in 90418 today, ask for it at noon, it is"
    )
    return texts + [f"{common_prefix} {generate_prose(i, 20)}" for i in range(91)]


def get_words_unique_to_passage():
    """Return the words that occur only in the corpus's long document."""
    word_sets = [set(re.findall(r"\w+", text.lower())) for text in corpus()]
    return word_sets.pop(2).difference(*word_sets)


def test_disclosure_scores_reflect_document_frequencies(spark):
    terms_df = disclosing_terms(documents(spark, corpus()))
    assert {row.term: row.disclosure for row in terms_df.collect()} == pytest.approx(
        {"wexlow": 1, "90417": 1, "quixby": log(96 / 4) / log(96 / 3)}
        | dict.fromkeys(["copied", "zorbel", "line", "with"], 1)
        | dict.fromkeys(
            get_words_unique_to_passage(), log(96 / 3 / (1 + 1 / 3)) / log(96 / 3)
        )
    )


def test_unsafe_terms_are_generalised_or_redacted(spark, at_any_size):
    texts = corpus()
    policy = Policy(broader={"wexlow": "wexshire", "wexshire": "town", "town": "town"})
    actual = collect_by_key(sanitise(documents(spark, texts), policy))
    assert actual[0].sanitised == "Write to [REMOVED] of town 9041* at [EMAIL] today"
    redacted_prose = re.sub(
        rf"\b({'|'.join(get_words_unique_to_passage())})\b",
        "[REMOVED]",
        generate_prose(0),
    )
    assert (
        actual[2].sanitised
        == f"[EMAIL] is [REMOVED] in town 9041*. {redacted_prose} [REMOVED], [REMOVED]"
    )
    assert actual[4].sanitised == "[REMOVED] [REMOVED] [REMOVED] [REMOVED] [EMAIL]"
    assert all(actual[i].sanitised == texts[i] for i in (3, *range(9, 100)))


def test_redacts_name_mentioned_only_once(spark):
    texts = [
        "Ask Vornik at vo@mail.example",
        "Ask Plimth at pl@mail.example",
        "pl@mail.example",
    ]
    texts += [f"Ask at desk{i}" for i in range(97)]
    actual = collect_by_key(sanitise(documents(spark, texts)))
    assert [actual[i].sanitised for i in (0, 1)] == ["Ask [REMOVED] at [EMAIL]"] * 2


def test_duplicate_documents_do_not_make_common_words_unsafe(spark):
    texts = ["Regards, Vornik vo@mail.example"] * 500 + [
        f"Regards, desk{i}" for i in range(2)
    ]
    texts += [f"note{i}" for i in range(100)]
    actual = collect_by_key(sanitise(documents(spark, texts)))
    assert {actual[i].sanitised for i in range(500)} == {"Regards, [REMOVED] [EMAIL]"}


def test_redacts_name_regardless_of_distance_from_email(spark):
    filler = "and so on " * 50
    texts = [f"Dear Vornik, {filler}desk{i} vo@mail.example" for i in range(4)]
    texts += [f"Dear all, {filler}desk{i % 4} note{i}" for i in range(96)]
    actual = collect_by_key(sanitise(documents(spark, texts)))
    for i in range(4):
        assert actual[i].sanitised == f"Dear [REMOVED], {filler}desk{i} [EMAIL]"


@pytest.mark.parametrize("limit", [0.6, 0.9])
def test_redacted_terms_match_brute_force(spark, limit):
    rng = random.Random(10)

    def sample_values(template, n_values, size_bound):
        numbers = (
            int(n_values * rng.random() ** 3) for _ in range(rng.randrange(size_bound))
        )
        return tuple(sorted(set(map(template.format, numbers))))

    rows = [
        (sample_values("u{}@mail.example", 150, 4), sample_values("w{}", 1500, 30))
        for _ in range(200)
    ]
    rows += rng.choices(rows, k=60)
    n = len(set(rows))
    counts = Counter(
        key for row in set(rows) for key in (*row[0], *row[1], *product(*row))
    )

    def is_unsafe(entity, term):
        conditional_prob = counts[entity, term] / counts[entity]
        disclosure = log(
            n * conditional_prob / (counts[term] + (1 - conditional_prob) / 2)
        ) / log(n / counts[entity])
        return disclosure >= limit

    texts = [" ".join(entities + terms) for entities, terms in rows]
    actual = collect_by_key(
        sanitise(documents(spark, texts), Policy(most_disclosure=limit))
    )
    for i, (entities, terms) in enumerate(rows):
        expected_terms = [
            "[REMOVED]" if any(is_unsafe(e, t) for e in entities) else t for t in terms
        ]
        assert (
            actual[i].sanitised.split() == ["[EMAIL]"] * len(entities) + expected_terms
        )


def test_redacts_all_names_in_large_contact_list(spark):
    contact_list = " ".join(f"name{i} u{i}@mail.example" for i in range(20_000))
    actual = collect_by_key(sanitise(documents(spark, [contact_list, "another text"])))
    assert actual[0].sanitised.split() == ["[REMOVED]", "[EMAIL]"] * 20_000


def test_redacts_entities_protected_by_policy(spark):
    texts = [
        f"Case {word}: Blue Fever, given zentrapil" for word in ("one", "two", "three")
    ]
    texts += ["a case of given blue feverfew"] * 20
    actual = collect_by_key(
        sanitise(documents(spark, texts), Policy(protected=["blue fever"]))
    )
    assert actual[0].sanitised == "Case one: [PROTECTED], given [REMOVED]"
    assert actual[3].personal_data == []


def test_handles_long_character_runs_and_entity_in_every_row(spark):
    texts = [f"{fragment * 200_000} a@b.example" for fragment in ("a", "1", "1 ")]
    texts.append("0" * 9000 + "1.2.3.4 a@b.example")
    actual = collect_by_key(sanitise(documents(spark, texts)))
    assert [len(actual[i].personal_data) for i in range(4)] == [1, 1, 1, 2]
