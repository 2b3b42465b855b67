"""Encode and decode with a SentencePiece BPE model, matching the reference library exactly.

The library is only used to load the model file. Texts are encoded with the prefix table in
``kernels.piece_table``, once per distinct word in each chunk. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelwise.llm.corpus import select_texts
from reelwise.llm.kernels.piece_table import MergeHistories, PieceEncoder
from reelwise.llm.kernels.ragged import (
    is_run_start,
    iter_chunks,
    flatten,
    to_byte_buffer,
)
from reelwise.llm.kernels.segments import SEGMENT_CHUNK_BYTES

WORD_MARKER = "▁"

# Used to detect models whose normalisation or segmentation differs from this module's.
_PROBE_TEXT = "  Unbelievably  tokenized ﬁ Ａ\tlines,\n\U0010fffd 1234 "
# Never occurs in valid UTF-8. Stops the bytes around a control token from decoding as one character.
_SEPARATOR_BYTE = b"\xff"
_SURROGATE_ESCAPE_RE = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback, a dummy prefix and no other normalisation."""

    histories: MergeHistories
    byte_ids: list[int]
    # Decoded bytes per token id: the regular form, and the form used at the start of a text.
    surfaces: list[bytes]
    openings: list[bytes]

    def encode(self, docs: DataFrame, round_trip: bool = False) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` (no BOS or EOS), plus ``decoded`` if ``round_trip``.

        Each row is encoded in full and independently, so null document ids and duplicate rows pass
        through. A null or empty text has no tokens. Other columns are ignored, and empty input
        returns an empty result.
        """

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = self.encoder()
            for chunk in iter_chunks(batches, limit=SEGMENT_CHUNK_BYTES):
                ids = encoder.encode(_normalise(chunk["text"]))
                encoded = pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})
                for part in iter_chunks([encoded], "ids"):
                    yield (
                        part.append_column("decoded", self._spell(part))
                        if round_trip
                        else part
                    )

        schema = "doc_id long, ids array<int>" + ", decoded string" * round_trip
        return select_texts(docs).mapInArrow(encode_batches, schema)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode the token ``ids`` of each row, returning ``doc_id`` and ``text``.

        A null array is treated as empty and null elements are skipped. An out-of-vocabulary id
        raises an error.
        """

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches, "ids"):
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "text": self._spell(chunk)}
                )

        compacted = encoded.select(
            F.col("doc_id").cast("long"), F.array_compact("ids").alias("ids")
        )
        return compacted.mapInArrow(decode_batches, "doc_id long, text string")

    def encoder(self) -> PieceEncoder:
        """Build the encoder. Call this where it is used, to avoid serialising its automaton."""
        return PieceEncoder(self.histories, self.byte_ids, len(self.surfaces))

    def _spell(self, encoded: pa.RecordBatch) -> pa.Array:
        ids, rows = flatten(encoded["ids"])
        ids = np.array(ids, dtype=np.int64)
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.surfaces):
            raise ValueError("An id lies outside the vocabulary.")
        token_bytes = pa.array(self.surfaces + self.openings)
        non_control = np.flatnonzero(
            np.asarray(pc.not_equal(token_bytes, _SEPARATOR_BYTE))[ids]
        )
        ids[non_control[is_run_start(rows[non_control])]] += len(self.surfaces)
        data, byte_offsets = to_byte_buffer(token_bytes.take(ids))
        bounds = byte_offsets[np.searchsorted(rows, np.arange(len(encoded) + 1))]
        return pa.array(
            [_decode_utf8(data[a:b].tobytes()) for a, b in pairwise(bounds)],
            pa.string(),
        )


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a SentencePiece model file, raising ``ValueError`` if the model type is unsupported."""
    processor = SentencePieceProcessor(model_file=str(path))
    vocab = {}
    byte_ids = {}
    surfaces = []
    initial_forms = []
    for token_id in range(len(processor)):
        piece = processor.id_to_piece(token_id).replace(WORD_MARKER, " ")
        if processor.is_byte(token_id):
            surface = initial_form = bytes.fromhex(piece[3:5]).replace(
                _SEPARATOR_BYTE, "\ufffd".encode()
            )
            byte_ids[int(piece[3:5], 16)] = token_id
        elif processor.is_control(token_id):
            surface = initial_form = _SEPARATOR_BYTE
        elif processor.is_unknown(token_id):
            surface = initial_form = processor.decode([token_id]).encode()
        else:
            surface = piece.encode()
            initial_form = piece.removeprefix(" ").encode()
            vocab[piece] = token_id
        surfaces.append(surface)
        initial_forms.append(initial_form)

    if len(byte_ids) == 256 and vocab.keys() >= set("".join(vocab)):
        histories = MergeHistories(
            vocab, [processor.get_score(token_id) for token_id in range(len(processor))]
        )
        model = PieceModel(
            histories, [byte_ids[byte] for byte in range(256)], surfaces, initial_forms
        )
        encoded = model.encoder().encode(_normalise(pa.array([_PROBE_TEXT])))
        if encoded.to_pylist() == [processor.encode(_PROBE_TEXT)]:
            return model
    raise ValueError(
        f"{path} is not a BPE model with byte fallback and identity normalisation."
    )


def _normalise(texts: pa.Array) -> pa.Array:
    prefixes = pc.binary_repeat(" ", pc.min_element_wise(pc.binary_length(texts), 1))
    return pc.binary_join_element_wise(
        prefixes, pc.replace_substring(texts, WORD_MARKER, " "), ""
    )


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, dropping separator bytes and replacing each other invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        parts = (
            part.decode(errors="surrogateescape")
            for part in data.split(_SEPARATOR_BYTE)
        )
        return _SURROGATE_ESCAPE_RE.sub("\ufffd", "".join(parts))
