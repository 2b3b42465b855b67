"""Vectorized candidate span generation and feature extraction for PII detection.

Each distinct token is processed once in Python. Span-level features are then accumulated backwards
from each span's last token, in batches of about a thousand end tokens.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from reelwise.llm.kernels.ragged import lengths_to_bounds
from reelwise.llm.kernels.words import combine_hashes

MAX_ENTITY_TOKENS = 16
# Every entity contains the last character of a trigger match. Must also be valid RE2 syntax.
TRIGGER_PATTERN = (
    r"(?i)[0-9]+|@|[\[(]at[\])]|\bdot\b"
    r"|\b(?:Mr|Mrs|Ms|Dr|Prof)\.? \S|name is \S"
    r"|(?:password|token|key|secret|bearer)[^\w\x00]+\w"
)

_TRIGGER_RE = re.compile(TRIGGER_PATTERN, re.ASCII)
_TOKEN_RE = re.compile(r"\s*(?:[^\W_]+|\S)")
_WORD_SUFFIX_RE = re.compile(r"[^\W_]*")
_HEX_RE = re.compile(r"[0-9a-fA-F]+")
# Alphabetic tokens at least this long get a separate shape, to distinguish keys from most words.
_KEY_LETTERS = 16
_CONTEXT_CHARS = 48
_CONTEXT_TOKENS = 4
# Separates regions so that neither a segment nor its context crosses into an adjacent region.
_BOUNDARY_PADDING = "\n\0" * _CONTEXT_TOKENS + "\n"
_SEGMENT_ENDS_PER_BATCH = 1024

# Punctuation that span features distinguish; all other symbols share a single bucket.
_PUNCTUATION = "@.,:;-+_/()[]=$%'\"|*!#&"
# Token roles. An entity starts with a role >= _OPENER and ends with a role >= _WORD.
_SIGN, _STOP, _OPENER, _WORD, _NAME, _CONNECTIVE, _NUMBER = range(7)
_PUNCTUATION_ROLES = dict.fromkeys(".,;:!?", _STOP) | dict.fromkeys("+(", _OPENER)
# Whitespace-separated role pairs that an entity cannot span. Without this pruning, each number in
# prose would generate over a hundred candidates from the surrounding words.
_IS_ROLE_BOUNDARY = np.zeros((_NUMBER + 1, _NUMBER + 1), dtype=bool)
_IS_ROLE_BOUNDARY[_STOP] = True
_IS_ROLE_BOUNDARY[_WORD, [_WORD, _NAME, _NUMBER]] = _IS_ROLE_BOUNDARY[
    [_NAME, _NUMBER], _WORD
] = True
_IS_ROLE_BOUNDARY[_NAME, _NUMBER] = _IS_ROLE_BOUNDARY[_NUMBER, _NAME] = True


class Segments(NamedTuple):
    """Token ranges sorted by end. ``features`` has one column per range; 0 means no feature."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class _TokenFeatures(NamedTuple):
    """Features of one token, or arrays of them; ``shape``, ``kind`` and ``word`` are hashes."""

    indent: int
    length: int
    opens_line: int
    role: int
    shape: int
    kind: int
    word: int
    digits: int
    over_255: int
    sign_bit: int


class EntityCandidates:
    """Tokenizes the regions around trigger matches in ``texts``; other text contains no entities."""

    def __init__(self, texts: Sequence[str]):
        regions = [
            (row, *span)
            for row, text in enumerate(texts)
            for span in _find_trigger_regions(text)
        ]
        joined = _BOUNDARY_PADDING.join(
            ["", *(texts[row][start:end] for row, start, end in regions), ""]
        )
        self._rows, starts, ends = np.array(regions, dtype=np.int64).reshape(-1, 3).T
        self._origins = lengths_to_bounds(ends - starts + len(_BOUNDARY_PADDING))[
            :-1
        ] + len(_BOUNDARY_PADDING)
        self._shifts = starts - self._origins

        vocab = defaultdict(count().__next__)
        token_ids = np.fromiter(
            map(vocab.__getitem__, _TOKEN_RE.findall(joined)), np.int32
        )
        vocab_features = np.array(
            list(map(_extract_token_features, vocab)), dtype=np.uint32
        )
        self._tokens = _TokenFeatures(*vocab_features.T.take(token_ids, axis=1))
        self._gaps = self._tokens.indent > 0
        self._ends = lengths_to_bounds(self._tokens.indent + self._tokens.length)[1:]
        trigger_ends = np.fromiter(_find_trigger_ends(joined), np.int64)
        self._triggered = np.searchsorted(self._ends, np.append(0, trigger_ends))

    def locate(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Convert token ranges to ``(text index, start, end)``, with offsets in code points."""
        region_idx = np.searchsorted(self._origins, self._ends[starts]) - 1
        char_starts = (
            self._ends[starts] - self._tokens.length[starts] + self._shifts[region_idx]
        )
        char_ends = self._ends[ends - 1] + self._shifts[region_idx]
        return list(
            zip(
                self._rows[region_idx].tolist(),
                char_starts.tolist(),
                char_ends.tolist(),
            )
        )

    def segments(self) -> Iterator[Segments]:
        """Yield bounded batches of segments that contain a trigger and cross no role or line boundary."""
        role = self._tokens.role
        is_boundary = self._gaps & _IS_ROLE_BOUNDARY[np.roll(role, 1), role]
        boundaries = np.flatnonzero(is_boundary | self._tokens.opens_line)
        end_tokens = np.flatnonzero(role >= _WORD)
        min_start = _last_mark_at_or_before(boundaries, end_tokens)
        max_start = _last_mark_at_or_before(self._triggered, end_tokens)
        valid_idx = np.flatnonzero(
            (min_start <= max_start) & (end_tokens - max_start < MAX_ENTITY_TOKENS)
        )
        for offset in range(0, len(valid_idx), _SEGMENT_ENDS_PER_BATCH):
            batch = valid_idx[offset : offset + _SEGMENT_ENDS_PER_BATCH, None]
            lookback = np.maximum(end_tokens[batch] - np.arange(MAX_ENTITY_TOKENS), 0)
            is_start = (
                (min_start[batch] <= lookback)
                & (lookback <= max_start[batch])
                & (role[lookback] >= _OPENER)
            )
            if is_start.any():
                yield self._segments(lookback, is_start)

    def _segments(self, lookback: np.ndarray, is_start: np.ndarray) -> Segments:
        """Build the segments of one batch and their features.

        Each row of ``lookback`` holds token indices in descending order from an end token, and
        ``is_start`` marks those that can start a segment.
        """
        first = lookback[is_start]
        last = lookback[np.nonzero(is_start)[0], 0]
        trigram_features, edge_trigrams = self._grams(lookback, is_start)
        slot_features = [
            *self._wholes(lookback, is_start),
            *edge_trigrams,
            *self._surroundings(first, last),
        ]
        slot_features = combine_hashes(
            np.array(slot_features, np.uint64),
            np.arange(1, len(slot_features) + 1)[:, None],
        )
        return Segments(first, last + 1, np.vstack([slot_features, trigram_features]))

    def _wholes(self, lookback: np.ndarray, is_start: np.ndarray) -> list[np.ndarray]:
        """Compute span-level features, such as the sequence of token kinds and the digit count."""

        def aggregate_spans(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
            return ufunc.accumulate(values, axis=1)[is_start]

        tokens = self._tokens
        offsets = np.arange(MAX_ENTITY_TOKENS)
        has_space = self._gaps[lookback + 1] & (offsets > 0)
        kind_signature = aggregate_spans(
            np.add, combine_hashes(tokens.kind[lookback], 2 * offsets + has_space)
        )
        n_digits = aggregate_spans(np.add, tokens.digits[lookback])
        punctuation_mask = aggregate_spans(
            np.bitwise_or, 2 * tokens.sign_bit[lookback] + has_space
        )
        return [
            np.zeros_like(n_digits),
            aggregate_spans(
                np.add, combine_hashes(tokens.shape[lookback], 2 * offsets + has_space)
            ),
            kind_signature,
            combine_hashes(kind_signature, n_digits),
            combine_hashes(
                kind_signature,
                aggregate_spans(np.bitwise_or, tokens.over_255[lookback]),
            ),
            n_digits,
            punctuation_mask,
            combine_hashes(
                punctuation_mask, np.minimum(aggregate_spans(np.add, 1 + has_space), 9)
            ),
        ]

    def _grams(
        self, lookback: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each span's distinct trigrams of shapes and spaces, plus its first and last trigram."""
        shape, gaps = self._tokens.shape, self._gaps
        third_shape = (
            np.where(gaps[lookback - 1], 1, shape[lookback - 2]) * ~gaps[lookback]
        )
        trigrams = combine_hashes(
            combine_hashes(shape[lookback], shape[lookback - 1]), third_shape
        )
        is_first_occurrence = ~np.tril(
            trigrams[:, :, None] == trigrams[:, None, :], -1
        ).any(axis=2)
        row, start_offset = np.nonzero(is_start)
        distance_to_start = (
            start_offset[:, None]
            - (np.arange(MAX_ENTITY_TOKENS) + 2 - gaps[lookback])[row]
        )
        span_trigrams = (trigrams * is_first_occurrence)[row] * (distance_to_start >= 0)
        return span_trigrams.T[:-1], [
            (trigrams[row] * (distance_to_start == 0)).max(axis=1),
            span_trigrams[:, 0],
        ]

    def _surroundings(self, first: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
        """Compute context features from the edge tokens, their neighbors and the two previous words."""
        tokens, gaps = self._tokens, self._gaps

        def hash_token(token: np.ndarray) -> np.ndarray:
            return combine_hashes(
                tokens.kind[token], 2 * tokens.role[token] + gaps[token]
            )

        prev_words = tokens.word[first[:, None] - np.arange(1, _CONTEXT_TOKENS + 1)]
        word_distance = np.cumsum(prev_words > 0, axis=1)
        return [
            tokens.shape[first],
            tokens.shape[last],
            gaps[first],
            combine_hashes(
                tokens.kind[first - 1], 2 * tokens.role[first - 1] + gaps[first]
            ),
            combine_hashes(tokens.kind[first - 2], hash_token(first - 1))
            * ~gaps[first],
            *(
                (prev_words * (word_distance == distance)).max(axis=1)
                for distance in (1, 2)
            ),
            hash_token(last + 1),
            ~gaps[last + 1] & ~gaps[last + 2] & (tokens.role[last + 2] >= _WORD),
        ]


def _find_trigger_ends(text: str) -> list[int]:
    """Return the sorted end offsets of all triggers, which may overlap, as in ``secret key: x``."""
    ends, start = set(), 0
    while match := _TRIGGER_RE.search(text, start):
        ends.add(match.end())
        start = match.end() if match[0].isdigit() else match.start() + 1
    return sorted(ends)


def _find_trigger_regions(text: str) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, end)`` offsets of the regions of ``text`` around trigger matches."""
    clusters: list[list[int]] = []
    for end in _find_trigger_ends(text):
        if not clusters or end - clusters[-1][1] > 2 * _CONTEXT_CHARS:
            clusters.append([end - 1, 0])
        clusters[-1][1] = end - 1
    end = 0
    for first, last in clusters:
        start = max(end, first - _CONTEXT_CHARS)
        end = _WORD_SUFFIX_RE.match(text, max(start, last + _CONTEXT_CHARS)).end()
        yield start, end


def _last_mark_at_or_before(
    marked_indices: np.ndarray, token_indices: np.ndarray
) -> np.ndarray:
    return marked_indices[
        np.searchsorted(marked_indices, token_indices, side="right") - 1
    ]


def _extract_token_features(token: str) -> _TokenFeatures:
    """Extract features from a token that includes its leading whitespace.

    Each punctuation character has its own kind and shape.
    """
    text = token.lstrip()
    role = _NUMBER
    kind = text
    length_bucket = 0
    n_digits = 0
    sign_bit = 0
    if text.isascii() and text.isdigit():
        kind, n_digits = "digits", min(len(text), 20)
    elif text.lower() in ("at", "dot"):
        role, kind = _CONNECTIVE, text.lower()
    elif text.isalpha():
        role = _NAME if text[0].isupper() and not text[1:].isupper() else _WORD
        kind = "word"
        length_bucket = int(len(text) >= _KEY_LETTERS)
    elif text.isalnum():
        kind = "hex" if _HEX_RE.fullmatch(text) else "mixed"
        length_bucket = min(len(text).bit_length(), 6)
    else:
        role = _PUNCTUATION_ROLES.get(text, _SIGN)
        sign_bit = 1 << (_PUNCTUATION.find(text) + 1)
    return _TokenFeatures(
        indent=len(token) - len(text),
        length=len(text),
        opens_line="\n" in token,
        role=role,
        shape=zlib.crc32(f"{kind} {role} {n_digits or length_bucket}".encode()),
        kind=zlib.crc32(kind.encode()),
        word=zlib.crc32(text.lower().encode()) if text.isalpha() else 0,
        digits=n_digits,
        over_255=n_digits > 3 or (n_digits == 3 and int(text) > 255),
        sign_bit=sign_bit,
    )
