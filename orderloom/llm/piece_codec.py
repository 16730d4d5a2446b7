"""Encode texts to SentencePiece token ids with the ``tokenizers`` library, and decode them.

Most words in a batch are duplicates. When a model's pieces can't span words, each distinct word is
therefore encoded once per batch, and the ids for each text are assembled from the results.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from orderloom.llm.batches import map_chunks, lengths_to_offsets
from orderloom.llm.frames import quoted_col, pack_row, unpack_row
from orderloom.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 << 20
# Encoding a chunk takes about twenty times its size in working memory.
_CHUNK_BYTES = 5 << 20
_TEXTS_PER_CALL = 1_000
_WORDS_PER_PHRASE = 50
_SURROGATE_ESCAPE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_texts(
    docs: DataFrame,
    model_path: str | None = None,
    *,
    verify: bool = True,
    threads: int = 2,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text in full, replacing the text column with ``token_ids`` and ``n_tokens``.

    ``verify`` adds two flags. ``parity`` is true if the ``sentencepiece`` library gives the same
    ids for every part of the text. ``round_trip`` is true if the ids decode to the original text;
    they don't if the model normalised it, or if it contains a literal word boundary marker.

    Rows are encoded independently. An empty text has no ids, and a null text gives null in all
    added columns. ``model_path`` is read only on the driver and defaults to ``DEFAULT_MODEL`` in
    ``TOKENIZER_DIR``. A Python worker keeps the number of ``threads`` that it first used.
    """
    codec = _BroadcastCodec(docs.sparkSession, model_path, threads)

    def encode_chunk(chunk: pa.RecordBatch) -> list[pa.Array]:
        texts = chunk["text"]
        ids, parity = codec.encode(texts, verify)
        if not verify:
            return [ids]
        return [ids, parity, pc.equal(codec.decode(ids).cast(texts.type), texts)]

    check_cols = ["parity", "round_trip"] if verify else []
    output_schema = ", ".join(
        ["token_ids array<int>", *(f"{name} boolean" for name in check_cols)]
    )
    rows = pack_row(docs, text_col, text=quoted_col(text_col))
    encoded = map_chunks(rows, encode_chunk, output_schema, ["row"], _CHUNK_BYTES)
    token_cols = {
        "token_ids": "token_ids",
        "n_tokens": array_size("token_ids").cast("bigint"),
    }
    return unpack_row(encoded, token_cols | {name: name for name in check_cols}).drop(
        text_col
    )


def decode_tokens(
    df: DataFrame,
    model_path: str | None = None,
    *,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Replace each row's token ids with the decoded text.

    Control ids are skipped, and each invalid UTF-8 byte becomes U+FFFD. Null and out-of-vocabulary
    ids are decoded as the unknown piece. A null array gives a null text.
    """
    codec = _BroadcastCodec(df.sparkSession, model_path)
    decoded = map_chunks(
        pack_row(df, ids_col, ids=quoted_col(ids_col)),
        lambda chunk: [codec.decode(chunk["ids"])],
        "text string",
        ["row"],
    )
    return unpack_row(decoded, {text_col: "text"}).drop(ids_col)


class _BroadcastCodec:
    """Codec backed by a broadcast model, which each worker deserializes once and caches."""

    def __init__(self, spark: SparkSession, model_path: str | None, threads: int = 1):
        path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        if path.stat().st_size > MAX_MODEL_BYTES:
            raise ValueError(f"{path} is too large for a SentencePiece model")
        proto = path.read_bytes()
        model = PieceModel.parse(proto)
        vocabulary = [piece.text for piece in model.pieces]
        self._threads = threads
        self._by_words = model.encodes_words_apart()
        # Without normalisation, only the first piece of a space-free word has a boundary marker.
        self._by_phrases = (
            self._by_words and not model.charsmap and WORD_BOUNDARY_MARKER in vocabulary
        )
        self._opens_word = np.array(
            [text.startswith(WORD_BOUNDARY_MARKER) for text in vocabulary]
        )
        quantifier = (
            "*" if model.squeezes_spaces else "?" if model.dummy_prefix else "{0}"
        )
        self._leading_markers = re.compile(WORD_BOUNDARY_MARKER + quantifier)
        broadcast = spark.sparkContext.broadcast
        self._tokenizer = broadcast(model.tokenizer())
        self._original = broadcast(
            sentencepiece.SentencePieceProcessor(model_proto=proto)
        )
        self._surfaces = broadcast(
            pa.array([*model.surfaces(), model.unknown_surface.encode()], pa.binary())
        )

    def encode(self, texts: pa.Array, verify: bool) -> tuple[pa.Array, pa.Array | None]:
        os.environ.update(
            TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(self._threads)
        )
        words, first_word_indices = self._split(texts.fill_null(""))
        words = words.dictionary_encode()
        distinct_words = pc.utf8_slice_codeunits(words.dictionary, 1)
        word_ids = self._encode_words(distinct_words)
        ids_per_occurrence = word_ids.take(words.indices)
        null_mask = texts.is_null()
        ids = pa.ListArray.from_arrays(
            ids_per_occurrence.offsets.take(first_word_indices),
            ids_per_occurrence.values,
            mask=null_mask,
        )
        if not verify:
            return ids, None

        expected_ids = _encode_in_batches(
            distinct_words, partial(self._original.value.encode, num_threads=1)
        )
        is_mismatch = np.zeros(len(distinct_words), dtype=bool)
        if not word_ids.equals(expected_ids):
            is_mismatch[:] = [
                actual != expected for actual, expected in zip(word_ids, expected_ids)
            ]
        mismatch_counts = np.diff(
            lengths_to_offsets(is_mismatch[words.indices.to_numpy()])[
                first_word_indices
            ]
        )
        return ids, pa.array(
            mismatch_counts == 0, mask=null_mask.to_numpy(zero_copy_only=False)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        surfaces = self._surfaces.value
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_index = len(surfaces) - 1
        pieces = surfaces.take(
            np.where(
                (flat_ids >= 0) & (flat_ids < unknown_index), flat_ids, unknown_index
            )
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        raw_texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces, mask=ids.is_null()), b""
        )
        texts = [
            None if raw is None else self._unmarked(raw)
            for raw in raw_texts.to_pylist()
        ]
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word, joining plain words into phrases to amortise the per-text overhead."""
        is_plain = pc.match_substring_regex(
            words, rf"\A[^ {WORD_BOUNDARY_MARKER}]+\z"
        ).to_numpy(False)
        is_plain &= self._by_phrases
        plain_words = words.filter(is_plain)
        phrase_offsets = np.append(
            np.arange(0, len(plain_words), _WORDS_PER_PHRASE), len(plain_words)
        )
        phrases = pc.binary_join(
            pa.ListArray.from_arrays(phrase_offsets, plain_words), " "
        )
        plain_ids = _encode_in_batches(phrases, self._tokenize).flatten()
        word_offsets = np.append(
            np.flatnonzero(self._opens_word[plain_ids.to_numpy()]), len(plain_ids)
        )
        other_ids = _encode_in_batches(words.filter(~is_plain), self._tokenize)
        combined_ids = pa.concat_arrays(
            [pa.ListArray.from_arrays(word_offsets, plain_ids), other_ids]
        )
        return combined_ids.take(np.argsort(np.argsort(~is_plain, kind="stable")))

    def _tokenize(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.value.encode_batch_fast(
            texts, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def _unmarked(self, raw: bytes) -> str:
        try:
            text = raw.decode()
        except UnicodeDecodeError:
            text = _SURROGATE_ESCAPE_PATTERN.sub(
                "�", raw.decode(errors="surrogateescape")
            )
        return text[self._leading_markers.match(text).end() :].replace(
            WORD_BOUNDARY_MARKER, " "
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into space-prefixed words; also return the index of each text's first word.

        The leading space corresponds to the model's dummy prefix. A run of spaces or boundary
        markers is never split, because pieces may span it.
        """
        prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        text_offsets = lengths_to_offsets(pc.binary_length(prefixed).to_numpy())
        data = np.frombuffer(prefixed.buffers()[2], np.uint8, text_offsets[-1])
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        if self._by_words:
            is_space = data == ord(" ")
            is_boundary[1:-1] = (
                is_space[1:]
                & ~is_space[:-1]
                & (data[:-1] != WORD_BOUNDARY_MARKER.encode()[-1])
            )
            is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), prefixed.buffers()[2]
        )
        return words, np.searchsorted(word_offsets, text_offsets)


def _encode_in_batches(
    texts: pa.Array, encode_fn: Callable[[list[str]], list[list[int]]]
) -> pa.ListArray:
    starts = range(0, len(texts) + 1, _TEXTS_PER_CALL)
    batches = (
        texts.slice(start, _TEXTS_PER_CALL).to_numpy(False).tolist() for start in starts
    )
    return pa.concat_arrays(
        pa.array(encode_fn(batch), pa.list_(pa.int32())) for batch in batches
    )
