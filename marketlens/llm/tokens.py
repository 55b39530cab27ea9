"""Encode texts to SentencePiece token ids and decode them back.

Each task processes a few megabytes of text at a time, segmenting each distinct word once and
reusing its ids for every occurrence. There is no shuffle, so frequent words cause no skew.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from marketlens.llm.arrays import lengths_to_offsets
from marketlens.llm.piece_model import PieceModel
from marketlens.llm.tasks import ColumnBatch, add_columns, add_text_columns, as_strings

# The model is broadcast, so cap its size. The largest public models are only a few megabytes.
MAX_MODEL_BYTES = 64 << 20

# Larger chunks contain more repeated words, so they benefit more from deduplication.
_CHUNK_BYTES = 6 << 20
_DECODE_BATCH_SIZE = 1000


def load_model(path: str) -> PieceModel:
    """Load a SentencePiece ``.model`` file from the driver's local filesystem."""
    if Path(path).stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large to be a SentencePiece model")
    return PieceModel(Path(path).read_bytes())


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids`` (without BOS or EOS tokens), ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to exactly the original text. It is false if the model
    normalises the text, a character is out of vocabulary, or the text contains SentencePiece's
    whitespace marker.

    Null is treated as an empty text, which has no tokens. Texts and words are never truncated,
    duplicate rows get identical results, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode(texts: list[str]) -> ColumnBatch:
        ids = _encode_batch(texts, broadcast_model.value)
        round_trip = [
            text == decoded
            for text, decoded in zip(texts, _decode_batch(ids, broadcast_model.value))
        ]
        return {
            "token_ids": ids,
            "n_tokens": np.diff(ids.offsets),
            "round_trip": round_trip,
        }

    schema_ddl = "token_ids array<int>, n_tokens long, round_trip boolean"
    return add_text_columns(docs, encode, schema_ddl, _CHUNK_BYTES)


def decode_tokens(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a new ``decoded_text`` column.

    A null or empty list decodes to an empty string. Control ids are skipped, null and
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)

    def decode(ids: pa.ListArray) -> Iterator[ColumnBatch]:
        for offset in range(0, len(ids), _DECODE_BATCH_SIZE):
            yield {
                "decoded_text": _decode_batch(
                    ids[offset : offset + _DECODE_BATCH_SIZE], broadcast_model.value
                )
            }

    ids_col = coalesce(col("token_ids").try_cast("array<int>"), F.array())
    return add_columns(encoded_df, ids_col, decode, "decoded_text string")


def _encode_batch(texts: list[str], model: PieceModel) -> pa.ListArray:
    words, text_offsets = _pretokenize(
        [model.normalize(text).encode() for text in texts]
    )
    dict_array = words.dictionary_encode()
    order = pc.sort_indices(dict_array.dictionary).to_numpy()

    ids, offsets = array("i"), array("i", [0])
    for word_ids in model.segment(
        dict_array.dictionary.take(order).to_numpy(zero_copy_only=False)
    ):
        ids.extend(word_ids)
        offsets.append(len(ids))
    ids_by_sorted_word = pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

    ids_by_occurrence = ids_by_sorted_word.take(order.argsort()[dict_array.indices])
    return pa.ListArray.from_arrays(
        ids_by_occurrence.offsets.take(text_offsets), ids_by_occurrence.values
    )


def _pretokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return all words, with their leading spaces, and the index of each text's first word."""
    data = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, word_offsets.searchsorted(text_offsets)


def _decode_batch(id_lists: pa.ListArray, model: PieceModel) -> list[str]:
    ids = id_lists.flatten().fill_null(model.unknown_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    offsets = lengths_to_offsets(id_lists.value_lengths()).astype(np.int32)
    pieces = pa.ListArray.from_arrays(offsets, pa.array(model.surfaces).take(ids))
    texts = as_strings(pc.binary_join(pieces, b""))
    return (
        [text.removeprefix(" ") for text in texts]
        if model.strips_first_space
        else texts
    )
