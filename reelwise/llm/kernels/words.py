"""Word tokenisation for a chunk of texts, and 64-bit hashing of words and phrases."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelwise.llm.kernels.ragged import (
    to_string_array,
    lengths_to_bounds,
    bounds_to_row_indices,
    concat_ranges,
    to_byte_buffer,
)

_WHITESPACE = b" \t\n\x0b\x0c\r"

# Byte class lookup tables: a word is a maximal run of bytes of the same non-zero class.
NON_WHITESPACE_TABLE = bytes(byte not in _WHITESPACE for byte in range(256))
LETTER_TABLE = bytes(byte >= 128 or chr(byte).isalpha() for byte in range(256))
ALNUM_PUNCTUATION_TABLE = bytes(
    0 if byte in _WHITESPACE else 1 if byte >= 128 or chr(byte).isalnum() else 2
    for byte in range(256)
)

_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_VECTORISED_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of integers."""
    return mix64(
        first.astype(np.uint64) * np.uint64(_GOLDEN_RATIO_64) + second.astype(np.uint64)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span, eight bytes at a time. Long spans fall back to BLAKE2b."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = combine_hashes(
        lengths, lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _VECTORISED_BYTES, 8):
        remaining = lengths[pending] - offset
        lane = (
            lanes[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = combine_hashes(hashes[pending], lane)
        pending = pending[remaining > 8]
    for span in pending:
        span_bytes = data[starts[span] : starts[span] + lengths[span]]
        hashes[span] = int.from_bytes(
            hashlib.blake2b(span_bytes, digest_size=8).digest(), "little"
        )
    return hashes


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively; ``bounds`` has per-text word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, class_table: bytes = NON_WHITESPACE_TABLE) -> Words:
        """Split a string column into words. The column must not contain nulls."""
        data, text_bounds = to_byte_buffer(texts)
        byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[text_bounds] = True
        in_word = byte_classes != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the text index of each word."""
        return bounds_to_row_indices(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each ``width``-word window within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def excerpts(self, first_words: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return the original text of the ``counts`` words starting at each of ``first_words``."""
        starts = self.starts[first_words].tolist()
        ends = self.ends[first_words + counts - 1].tolist()
        data = self.data.tobytes()
        return pa.array(
            [data[start:end] for start, end in zip(starts, ends)], pa.string()
        )

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Join each text's words selected by ``keep_mask`` with single spaces."""
        kept_bounds = lengths_to_bounds(keep_mask)[self.bounds]
        starts = self.starts[keep_mask]
        lengths = (self.ends - self.starts)[keep_mask]
        needs_separator = np.ones(len(starts), dtype=bool)
        needs_separator[kept_bounds[kept_bounds > 0] - 1] = False
        offsets = lengths_to_bounds(lengths + needs_separator)
        data = self.data[concat_ranges(starts, lengths + needs_separator)]
        data[offsets[1:][needs_separator] - 1] = ord(" ")
        return to_string_array(data, offsets[kept_bounds])


class PhraseHasher:
    """Hashes any run of consecutive words using the prefix sums of a polynomial rolling hash."""

    def __init__(self, words: Words):
        hashes = words.hashes()
        powers = np.full(len(hashes), _GOLDEN_RATIO_64, dtype=np.uint64).cumprod()
        self._inverses = np.full(
            len(hashes), pow(_GOLDEN_RATIO_64, -1, 1 << 64), dtype=np.uint64
        ).cumprod()
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), (hashes * powers).cumsum()]
        )

    def at(self, first_words: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
        """Return the signed hash of the ``counts`` words starting at each of ``first_words``."""
        sums = self._sums[first_words + counts] - self._sums[first_words]
        return mix64(sums * self._inverses[first_words]).view(np.int64)
