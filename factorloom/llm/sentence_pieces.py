"""Encode texts to SentencePiece ids with the ``tokenizers`` library, and decode them again.

If no piece in the vocabulary crosses a word boundary, each task encodes its distinct words once,
on multiple threads, and reuses the cached ids for every occurrence. This also makes it cheap to
verify every word of a corpus against the ``sentencepiece`` library. Neither encoding nor decoding
needs a shuffle.
"""

import os
import re
from collections.abc import Iterator
from operator import ne
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size
from sentencepiece import SentencePieceProcessor

from factorloom.errors import InvalidSetting
from factorloom.functions.arrays import bounded_slices, unpack_lists
from factorloom.llm.batches import string_bytes, text_slices
from factorloom.llm.corpus import (
    read_corpus,
    text_or_empty,
    temp_column_name,
    use_small_batches,
)
from factorloom.llm.piece_model import MARKER, PieceModel, without_normalizer

DEFAULT_MODEL = "piece_bpe_32k.model"

_IDS_PER_BATCH = 1 << 20
_WORDS_PER_BATCH = 512
_MAX_CACHE_BYTES = 32 << 20
_SEGMENTED_SCHEMA = pa.schema(
    {"word": pa.large_string(), "ids": pa.list_(pa.int32()), "differs": pa.bool_()}
)
_PROBE_TEXTS = (
    "",
    "Plain words, and 1234 digits.",
    "  spaces   before, between and after  ",
    "tabs\tand\nline breaks\r\n",
    "<s> <unk> <0x41> are only text",
    "Größe, déjà vu, ﬁ ① ｆｕｌｌ, 日本語, 🦜",
    " " * 37 + "indented",
)


class PieceCodec:
    """A SentencePiece model rebuilt with ``tokenizers``.

    Construction fails if its output differs from ``sentencepiece`` on a set of edge-case texts.
    """

    def __init__(self, serialized: bytes):
        model = PieceModel.parse(serialized)
        self._normalizer = model.normalizer()
        self._segmenter = model.segmenter()
        self._original = SentencePieceProcessor(
            model_proto=without_normalizer(serialized)
        )
        self._by_words = model.keeps_words_apart
        self._dummy_prefix = model.dummy_prefix
        self._surfaces = pa.array(
            [*model.surfaces(), model.unknown_surface], pa.binary()
        )
        has_marker = np.array(
            [*(piece.startswith(MARKER) for piece in model.pieces), False]
        )
        self._has_dummy_prefix = has_marker & (model.dummy_prefix or model.trim_spaces)
        self._known = self._segment([], verify=False)

        expected = SentencePieceProcessor(model_proto=serialized).encode(
            list(_PROBE_TEXTS)
        )
        if (
            self.encode(pa.array(_PROBE_TEXTS), verify=True)
            .field("token_ids")
            .to_pylist()
            != expected
        ):
            raise InvalidSetting(
                "this model uses features that cannot be rebuilt faithfully"
            )

    @classmethod
    def load(cls, path: str | None = None) -> "PieceCodec":
        """Load a model file, by default :data:`DEFAULT_MODEL` in the ``TOKENIZER_DIR`` directory.

        Executors do not need a copy of the file.
        """
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise InvalidSetting(
                "give the path of a SentencePiece model, or set TOKENIZER_DIR"
            )
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def encode(self, texts: pa.Array, verify: bool) -> pa.StructArray:
        """Return each text's ``token_ids``, plus ``parity`` and ``round_trip`` when verifying."""
        words, word_offsets = self._split(self._normalise(texts))
        word_encodings = self._look_up(words, verify)
        ids = word_encodings["ids"].combine_chunks()
        token_ids = pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)
        if not verify:
            return pa.StructArray.from_arrays([token_ids], ["token_ids"])
        mismatch_indices = np.flatnonzero(word_encodings["differs"])
        parity = pa.array(np.diff(np.searchsorted(mismatch_indices, word_offsets)) == 0)
        round_trip = pc.equal(self.decode(token_ids), texts)
        return pa.StructArray.from_arrays(
            [token_ids, parity, round_trip], ["token_ids", "parity", "round_trip"]
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text, stripping the dummy prefix space added by encoding."""
        ids, offsets = unpack_lists(token_ids)
        unknown_id = len(self._surfaces) - 1
        ids = ids.fill_null(unknown_id).to_numpy()
        ids = np.append(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids),
            np.int32(unknown_id),
        )
        data, byte_offsets = string_bytes(self._surfaces.take(ids))
        starts = byte_offsets[offsets[:-1]]
        ends = byte_offsets[offsets[1:]]
        first_nonempty_ids = ids.take(
            np.searchsorted(byte_offsets, starts, "right") - 1, mode="clip"
        )
        spans = zip(starts + self._has_dummy_prefix[first_nonempty_ids], ends)
        return pa.array(
            (_decode_utf8(data[start:end].tobytes()) for start, end in spans),
            pa.string(),
        )

    def _normalise(self, texts: pa.Array) -> pa.Array:
        if self._normalizer is not None:
            texts = pa.array(
                map(self._normalizer.normalize_str, texts.to_pylist()), texts.type
            )
        if not self._dummy_prefix:
            return texts
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )

    def _split(self, normalised: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, keeping leading spaces.

        Also return the offset of each text's first word, followed by a final end offset.
        """
        data, offsets = string_bytes(normalised)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_space = data == ord(" ")
            may_end_marker = data == MARKER.encode()[-1]
            is_boundary[1:-1] = is_space[1:] & ~(is_space | may_end_marker)[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )
        return words, np.searchsorted(boundaries, offsets)

    def _look_up(self, words: pa.Array, verify: bool) -> pa.Table:
        """Return ``ids`` and ``differs`` for each word, segmenting only the cache misses."""
        cache = self._known
        encoded = words.dictionary_encode()
        if cache.nbytes > _MAX_CACHE_BYTES or verify and cache["differs"].null_count:
            cache = cache.schema.empty_table()
        # Hashing the batch's few distinct words is faster than hashing the whole cache.
        dict_indices = pc.index_in(cache["word"], encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = np.flatnonzero(
            dict_indices.is_valid()
        )
        misses = encoded.dictionary.filter(cache_indices < 0).to_pylist()
        cache_indices[cache_indices < 0] = np.arange(
            len(cache), len(cache) + len(misses)
        )
        batches = (
            misses[start : start + _WORDS_PER_BATCH]
            for start in range(0, len(misses), _WORDS_PER_BATCH)
        )
        new_entries = (self._segment(batch, verify) for batch in batches)
        self._known = pa.concat_tables([cache, *new_entries]).combine_chunks()
        return (
            self._known.drop_columns("word").take(cache_indices).take(encoded.indices)
        )

    def _segment(self, words: list[str], verify: bool) -> pa.Table:
        """Encode words to ``ids``. If verifying, ``differs`` flags ``sentencepiece`` mismatches."""
        encodings = self._segmenter.encode_batch_fast(words, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        mismatches = [None] * len(words)
        if verify:
            mismatches = list(map(ne, ids, self._original.encode(words, num_threads=1)))
        return pa.table([words, ids, mismatches], schema=_SEGMENTED_SCHEMA)


def encode(
    docs: DataFrame,
    codec: PieceCodec,
    verify: bool = False,
    threads: int = 2,
    text_col: str = "text",
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each text, without truncation or BOS/EOS tokens.

    A null or empty text gets no ids, and duplicate rows get the same ids. ``verify`` adds two
    flags: ``parity``, whether ``sentencepiece`` segments every word identically, and
    ``round_trip``, whether the ids decode back to the text. The latter is false if the model's
    normalisation changes the text, which every model does for the marker character itself. Each
    Python worker encodes on ``threads`` threads; the pool size is fixed on first use.
    """
    use_small_batches(docs.sparkSession)
    flags = ["parity", "round_trip"] if verify else []
    fields = ", ".join(
        ["token_ids: array<int>", *(f"{flag}: boolean" for flag in flags)]
    )

    @arrow_udf(f"struct<{fields}>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
        for texts in batches:
            for chunk in text_slices(texts):
                yield codec.encode(texts[chunk], verify)
                pa.default_memory_pool().release_unused()

    result_col = temp_column_name()
    result = col(result_col)
    token_columns = {
        "token_ids": result["token_ids"],
        "n_tokens": size(result["token_ids"]).cast("long"),
    }
    encoded_df = docs.withColumn(result_col, encode_udf(text_or_empty(text_col)))
    return encoded_df.withColumns(
        token_columns | {flag: result[flag] for flag in flags}
    ).drop(result_col)


def decode(rows: DataFrame, codec: PieceCodec, ids_col: str = "token_ids") -> DataFrame:
    """Add a ``decoded`` column with the text for each list of ids.

    A null or empty list decodes to an empty string. Control ids are skipped, null and unknown ids
    decode to the model's unknown-token string, and each invalid UTF-8 byte becomes U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            for chunk in bounded_slices(lengths, _IDS_PER_BATCH):
                yield codec.decode(id_lists[chunk])

    use_small_batches(rows.sparkSession)
    return rows.withColumn("decoded", decode_udf(col(ids_col)))


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document and verify its ids with parity and round-trip checks."""
    encoded_df = encode(
        read_corpus(spark, data_dir), PieceCodec.load(model_path), verify=True
    )
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "parity", "round_trip")


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape")
        )
