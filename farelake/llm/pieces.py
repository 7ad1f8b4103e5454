"""Encode text columns to SentencePiece token ids and decode them, without a shuffle."""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.compute import binary_join, binary_length
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from farelake.functions.names import column
from farelake.llm.columns import bytes_or_empty
from farelake.llm.piece_model import SPACE_MARKER, PieceModel
from farelake.llm.step_table import StepTable, concat_selected_lists
from farelake.llm.tasks import make_batched_udf, to_code_points, broadcast_model

DEFAULT_MODEL = "piece_bpe_32k.model"
TEXT_BYTES_PER_BATCH = 2 << 20
# A word has three parts in this order: spaces, other characters, and line breaks.
_WORDS = re.compile(f"{SPACE_MARKER}*[^{SPACE_MARKER}\n]*\n*")


def load_model(path: str | None = None) -> PieceModel:
    """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    return PieceModel.parse(model_path.read_bytes())


def _deduplicate_words(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct words' code points and offsets, and each input word's index into them."""
    buffers = [
        None,
        pa.py_buffer(offsets * code_points.itemsize),
        pa.py_buffer(code_points),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    lengths = binary_length(words.dictionary).to_numpy() // code_points.itemsize
    dictionary_code_points = np.frombuffer(
        words.dictionary.buffers()[2], code_points.dtype, lengths.sum()
    )
    return (
        dictionary_code_points,
        np.append(0, np.cumsum(lengths)),
        words.indices.to_numpy(),
    )


def _collapse_runs(id_lists: pa.Array, value: int) -> pa.Array:
    """Collapse consecutive occurrences of ``value`` within each list into one."""
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_numpy()
    keep_mask = (ids != value) | (np.diff(ids, prepend=-1) != 0)
    keep_mask[offsets[offsets < len(ids)]] = True
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(keep_mask))[offsets], ids[keep_mask]
    )


class PieceEncoder:
    """Encodes texts to token ids. The ``sentencepiece`` package is used only for normalisation.

    Unless a piece spans two words, all segmentation paths converge at word boundaries, so each
    distinct word in a batch is encoded once.
    """

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.table = StepTable(model)
        self.normalizer = SentencePieceProcessor(model_proto=model.serialized)
        self.by_word = all(_WORDS.fullmatch(piece) for piece in model.ids)

    def _word_cuts(
        self, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return ``text_offsets`` plus, if ``by_word``, the start of every ``_WORDS`` match."""
        is_boundary = np.zeros(len(code_points) + 1, bool)
        if self.by_word:
            char_classes = (code_points != ord(SPACE_MARKER)).astype(np.int8) + (
                code_points == ord("\n")
            )
            is_boundary[1:-1] = np.diff(char_classes) < 0
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as a list of token ids."""
        normalize = self.normalizer.normalize
        normalized = [
            normalize(text.decode(errors="replace")) for text in texts.to_pylist()
        ]
        code_points = to_code_points("".join(normalized))
        text_offsets = np.cumsum([0, *map(len, normalized)])
        word_offsets = self._word_cuts(code_points, text_offsets)
        *words, indices = _deduplicate_words(code_points, word_offsets)
        id_lists = concat_selected_lists(
            self.table.encode(*words), indices, word_offsets.searchsorted(text_offsets)
        )
        # Without byte fallback, consecutive unknown characters become a single unknown piece.
        return (
            id_lists
            if self.model.byte_ids
            else _collapse_runs(id_lists, self.model.unknown_id)
        )


class PieceDecoder:
    """Decodes lists of token ids to texts."""

    def __init__(self, model: PieceModel) -> None:
        self.surfaces = pa.array(model.surfaces, pa.binary())
        self.unknown_id = model.unknown_id
        self.prefix = b" " if model.dummy_prefix else b""

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Lists must be non-null."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = id_lists.offsets.to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id
        )
        pieces = pa.ListArray.from_arrays(
            offsets - offsets[0], self.surfaces.take(valid_ids)
        )
        texts = (
            text.removeprefix(self.prefix)
            for text in binary_join(pieces, b"").to_pylist()
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    text_column: str = "text",
    ids_column: str = "ids",
) -> DataFrame:
    """Add the token ids of each full text, matching the output of the SentencePiece encoder.

    Null or empty text yields no ids, and text of any length is searched in a bounded window.
    Control strings such as ``</s>`` are treated as ordinary text. Score ties go to the path with
    the longer last piece. All rows, including duplicates, and all other columns are preserved; an
    existing ``ids_column`` is replaced. Empty input gives an empty result.
    """
    encoder = broadcast_model(docs.sparkSession, PieceEncoder(model))
    encode_udf = make_batched_udf(
        lambda texts: encoder.value.encode(texts), "array<int>", TEXT_BYTES_PER_BATCH
    )
    return docs.withColumn(ids_column, encode_udf(bytes_or_empty(text_column)))


def decode_pieces(
    encoded: DataFrame,
    model: PieceModel,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Add the decoded text of each id list, preserving rows and columns like :func:`encode_pieces`.

    With byte fallback and no normalisation, this restores the original text, except that U+2581,
    the model's space marker, decodes to a space. Null lists are treated as empty, control ids are
    skipped, null and out-of-range ids decode as unknown, and invalid UTF-8 becomes U+FFFD.
    """
    decode_udf = make_batched_udf(PieceDecoder(model).decode, "string")
    ids = F.coalesce(column(ids_column).try_cast("array<int>"), F.array())
    return encoded.withColumn(text_column, decode_udf(ids))


def encode_and_decode(
    docs: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Add each text's token ``ids`` and round-tripped ``decoded`` text, to show what a model loses.

    Equivalent to :func:`encode_pieces` followed by :func:`decode_pieces`, but uses half as many
    Python workers and avoids sending the ids back to a worker.
    """
    encoder = broadcast_model(docs.sparkSession, PieceEncoder(model))
    decoder = PieceDecoder(model)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["ids", "decoded"]
        )

    schema = "struct<ids: array<int>, decoded: string>"
    result = make_batched_udf(round_trip, schema, TEXT_BYTES_PER_BATCH)(
        bytes_or_empty(text_column)
    )
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})
