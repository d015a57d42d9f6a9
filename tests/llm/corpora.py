"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from factorloom.sources.tables import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
_STOP_WORDS = "the of and to a in is that it for".split()


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed, n_words=120):
    """Generate sentences of stop words and random syllables that pass the quality filters."""
    rng = random.Random(seed)

    def generate_word(position):
        syllables = (
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(3)
        )
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else "".join(syllables)
        return word + (".\n" if position % 25 == 0 else " ")

    return "".join(
        generate_word(position) for position in range(1, n_words + 1)
    ).strip()


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        replacements = [[], [f"new{rng.randrange(30)}"], [words[index], "x"]]
        words[index : index + 1] = rng.choice(replacements)
    return " ".join(words)


def documents(spark, texts, ids=None, sources=None):
    ids = range(len(texts)) if ids is None else ids
    rows = zip(ids, texts, sources or ["web"] * len(texts), strict=True)
    records = [
        (i, text, "en", source, text and len(text) or 0) for i, text, source in rows
    ]
    return create_local_df(spark, records, DOCUMENTS_SCHEMA)


def read_rows(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_data_dir(path, **tables):
    """Write each DataFrame to ``<path>/<name>.parquet`` and return the directory path."""
    for name, df in tables.items():
        pq.write_table(pa.table(df.toArrow()), path / f"{name}.parquet")
    return str(path)


def collect_by_key(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
