"""Encode word shingles as 64-bit tokens so that rare shingles sort first.

A prefix filter is exact under any token order, but only selective if rare tokens come first.
Exact shingle counts would shuffle the corpus twice over, so frequencies across all documents are
approximated with a fixed number of hashed counters. A token's high bits hold its counter's
frequency level. The next bits sort long shingles before short ones, as a proxy for rarity when the
counters have too many collisions. The remaining 54 bits are a hash.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from factorloom.functions.arrays import spans_to_indices
from factorloom.llm.batches import split_lowercase_words, text_slices

_STRIPES, _STRIPE_COUNTERS = 128, 1 << 16
_N_COUNTERS = _STRIPES * _STRIPE_COUNTERS
_HASH_BITS, _FIELD_BITS = 54, 5
_FIELD_MAX = (1 << _FIELD_BITS) - 1
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(
    texts: pa.Array, width: int, levels: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``width`` words as a sorted token array.

    A text shorter than ``width`` words produces one shingle, and a text with no words produces
    none. Sets are only comparable if they were built with the same ``levels``, or all without.
    """
    for chunk in text_slices(texts):
        tokens, counts = _hash_shingles(texts[chunk], width)
        if levels is not None:
            tokens |= levels[_counter_index(tokens)].astype(np.uint64) << (
                _HASH_BITS + _FIELD_BITS
            )
        for doc_tokens in np.split(tokens, np.cumsum(counts)[:-1]):
            doc_tokens.sort()
            yield np.concatenate(
                [doc_tokens[:1], doc_tokens[1:][doc_tokens[1:] != doc_tokens[:-1]]]
            )


def compute_frequency_levels(texts: DataFrame, width: int) -> np.ndarray:
    """Compute each counter's excess over its stripe's median, on a log scale.

    The result is 8 MiB regardless of corpus size.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_N_COUNTERS, np.uint32)
        for batch in batches:
            for tokens in shingle_sets(batch["text"], width):
                counters[_counter_index(tokens)] += 1
        if counters.any():
            stripes = np.split(counters, _STRIPES)
            compressed = [
                pa.compress(stripe.tobytes(), "zstd", asbytes=True)
                for stripe in stripes
            ]
            yield pa.record_batch({"stripe": np.arange(_STRIPES), "counts": compressed})

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "stripe bigint, counts binary"
    )
    levels_df = partial_counts.groupBy("stripe").applyInArrow(
        _to_levels, "stripe bigint, levels binary"
    )
    levels = np.zeros((_STRIPES, _STRIPE_COUNTERS), np.uint8)
    for stripe, values in levels_df.collect():
        levels[stripe] = np.frombuffer(values, np.uint8)
    return levels.ravel()


def _to_levels(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_STRIPE_COUNTERS, np.int64)
    for batch in batches:
        for compressed in batch["counts"]:
            stripe = pa.decompress(compressed.as_buffer(), 4 * _STRIPE_COUNTERS, "zstd")
            counts += np.frombuffer(stripe, np.uint32)
    baseline = max(1.0, float(np.median(counts)))
    excess = np.maximum(counts - baseline, 0) / np.sqrt(baseline)
    levels = np.minimum(np.ceil(np.log2(1 + excess)), _FIELD_MAX).astype(np.uint8)
    yield pa.record_batch({"stripe": [key[0].as_py()], "levels": [levels.tobytes()]})


def _counter_index(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64) & (_N_COUNTERS - 1)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle tokens in order, including duplicates, and the shingle count per text."""
    words = split_lowercase_words(texts)
    vocabulary = words.values.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    lengths = np.fromiter(map(len, vocabulary), np.uint32, len(vocabulary))

    # Zero-pad after each text so that shingles do not cross document boundaries.
    positions = np.arange(len(words.codes)) + words.rows * width
    padded_hashes = np.zeros(len(positions) + (len(texts) + 1) * width, np.uint64)
    padded_lengths = np.zeros(len(padded_hashes), np.uint32)
    padded_hashes[positions], padded_lengths[positions] = (
        hashes[words.codes],
        lengths[words.codes],
    )

    shingle_hashes = np.zeros_like(padded_hashes[width:])
    shingle_lengths = np.zeros_like(padded_lengths[width:])
    for shift in range(width):
        shingle_hashes ^= shingle_hashes >> 29
        shingle_hashes += padded_hashes[shift : shift - width]
        shingle_hashes *= _ODD_MULTIPLIER
        shingle_lengths += padded_lengths[shift : shift - width]
    length_rank = _FIELD_MAX - np.minimum(2 * shingle_lengths // width, _FIELD_MAX)
    tokens = (
        shingle_hashes >> (64 - _HASH_BITS)
        | length_rank.astype(np.uint64) << _HASH_BITS
    )

    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    start_offsets = np.cumsum(words.counts + width) - words.counts - width
    return tokens[spans_to_indices(start_offsets, counts)], counts
