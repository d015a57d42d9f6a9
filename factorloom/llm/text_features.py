"""Surface-level text features for quality scoring, computed independently for each row."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.functions.arrays import run_start_mask
from factorloom.llm.batches import (
    Pieces,
    split_lowercase_words,
    string_bytes,
    text_slices,
)
from factorloom.llm.stop_words import STOP_WORDS

_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "symbol_share": b"#*$%&<>{}[]\\^~=+_@",
    "bar_share": b"|",
    "exclamation_share": b"!?",
    "full_stop_share": b".",
    "comma_share": b",;:",
    "non_ascii_share": bytes(range(128, 256)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "n_words",
    "word_length",
    "stop_word_share",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_triple_share",
    "line_words",
    "distinct_line_share",
    "finished_line_share",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text. Ratios with a zero denominator are zero."""
    chunks = [_compute_features(texts[text_slice]) for text_slice in text_slices(texts)]
    return np.concatenate([np.empty((0, len(FEATURES))), *chunks], dtype=np.float32)


def _compute_features(texts: pa.Array) -> np.ndarray:
    words = split_lowercase_words(texts)
    lines = Pieces.of(pc.split_pattern(texts, "\n"))
    word_lengths = pc.utf8_length(words.values)
    distinct_words, top_word_counts = _distinct_and_top_counts(
        words.rows, words.codes, len(texts)
    )
    repeat_rows = words.rows[~run_start_mask(words.rows, words.codes)]

    codes = words.codes.astype(np.int64)
    same_row = words.rows[:-2] == words.rows[2:]
    trigrams = (codes[:-2] * 1_000_003 + codes[1:-1]) * 998_244_353 + codes[2:]
    distinct_trigrams, _ = _distinct_and_top_counts(
        words.rows[2:][same_row], trigrams[same_row], len(texts)
    )
    distinct_lines, _ = _distinct_and_top_counts(lines.rows, lines.codes, len(texts))
    last_chars = pc.utf8_slice_codeunits(pc.utf8_rtrim(lines.values, " \r\"')"), -1)

    features = {
        **_byte_shares(texts),
        "n_words": words.counts,
        "word_length": _mean_per_row(words, word_lengths),
        "stop_word_share": _mean_per_row(
            words, pc.is_in(words.values, pa.array(STOP_WORDS))
        ),
        "short_word_share": _mean_per_row(words, pc.less_equal(word_lengths, 3)),
        "distinct_word_share": _safe_ratio(distinct_words, words.counts),
        "top_word_share": _safe_ratio(top_word_counts, words.counts),
        "stutter_share": _safe_ratio(
            np.bincount(repeat_rows, minlength=len(texts)), words.counts
        ),
        "distinct_triple_share": _safe_ratio(distinct_trigrams, words.counts - 2),
        "line_words": _safe_ratio(words.counts, lines.counts),
        "distinct_line_share": _safe_ratio(distinct_lines, lines.counts),
        "finished_line_share": _mean_per_row(
            lines, pc.is_in(last_chars, pa.array([".", "!", "?"]))
        ),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _mean_per_row(pieces: Pieces, values_by_code: pa.Array) -> np.ndarray:
    weights = values_by_code.to_numpy(zero_copy_only=False)[pieces.codes]
    return _safe_ratio(
        np.bincount(pieces.rows, weights, len(pieces.counts)), pieces.counts
    )


def _distinct_and_top_counts(
    rows: np.ndarray, codes: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's number of distinct codes and the count of its most frequent code."""
    keys = np.sort(rows << 32 | codes.astype(np.uint32))
    starts = np.flatnonzero(run_start_mask(keys))
    top_counts = np.zeros(n_rows, np.int64)
    np.maximum.at(top_counts, keys[starts] >> 32, np.diff(starts, append=len(keys)))
    return np.bincount(keys[starts] >> 32, minlength=n_rows), top_counts


def _byte_shares(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = string_bytes(texts)
    class_by_byte = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES.values(), 1):
        class_by_byte[list(members)] = class_id
    classes = class_by_byte[data]

    def count_bytes(class_id: int) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(classes == class_id), offsets))

    return {
        name: _safe_ratio(count_bytes(i), np.diff(offsets))
        for i, name in enumerate(_BYTE_CLASSES, 1)
    }
