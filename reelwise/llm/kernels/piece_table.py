"""Merge-free SentencePiece BPE encoding, using a table of the last token of every text prefix.

Two tokens are *compatible* if BPE-encoding their concatenation yields exactly those two tokens. A
token sequence is the encoding of its text if and only if all adjacent pairs are compatible. So, of
the pieces that end at a given position, exactly one is compatible with the last token of the
preceding prefix, and backtracking through those last tokens from the end yields the encoding.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelwise.llm.kernels.ragged import (
    to_string_array,
    lengths_to_bounds,
    to_byte_buffer,
)
from reelwise.llm.kernels.segments import convert_segments

# Sentinel for the start of a text, and for a byte of an out-of-vocabulary character.
NO_PIECE = -1
# Segments up to this length are vectorised, one byte per step; longer ones use a scalar loop.
_MAX_SHORT_BYTES = 48


class AhoCorasickAutomaton:
    """A byte-level Aho-Corasick automaton over the vocabulary pieces."""

    def __init__(self, pieces: dict[bytes, int], vocab_size: int):
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        states = {
            prefix: state for state, prefix in enumerate(sorted(prefixes, key=len))
        }
        self.step = np.zeros((len(states), 256), dtype=np.min_scalar_type(len(states)))
        # The longest piece ending in each state, and each piece's next longest suffix match.
        self.longest = np.full(len(states), NO_PIECE, dtype=np.int32)
        self.shorter = np.full(vocab_size, NO_PIECE, dtype=np.int32)

        nodes = [
            (len(p), states[p[:-1]], p[-1], pieces.get(p, NO_PIECE))
            for p in states
            if p
        ]
        depths, parents, labels, piece_ids = np.array([(0, 0, 0, NO_PIECE), *nodes]).T
        for depth in range(1, depths[-1] + 1):
            level = np.flatnonzero(depths == depth)
            fallback = self.step[parents[level], labels[level]]
            self.step[parents[level], labels[level]] = level
            self.step[level] = self.step[fallback]
            is_piece = piece_ids[level] != NO_PIECE
            self.longest[level] = np.where(
                is_piece, piece_ids[level], self.longest[fallback]
            )
            self.shorter[piece_ids[level][is_piece]] = self.longest[fallback][is_piece]


class MergeHistories:
    """The BPE merge sequence of each piece, used to check whether two pieces are compatible."""

    def __init__(self, ids: dict[str, int], scores: list[float]):
        self._n_ids = len(scores)
        self._stride = max(map(len, ids))
        # For each merge step of a piece: its score, and the first and last symbols before it.
        self._scores = np.full(self._n_ids * self._stride, -np.inf, dtype=np.float32)
        self._firsts, self._lasts = np.zeros((2, len(self._scores)), dtype=np.int32)
        self.reachable: dict[str, int] = {}
        score_by_piece = {piece: scores[token] for piece, token in ids.items()}
        for piece, token in ids.items():
            symbols = list(piece)
            for slot in range(token * self._stride, (token + 1) * self._stride):
                self._firsts[slot], self._lasts[slot] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                merge_scores = [
                    score_by_piece.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                    break
                self._scores[slot], pos = best_score, merge_scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            if len(symbols) == 1:
                self.reachable[piece] = token

        merge_rules = sorted(
            (ids[piece[:split]] * self._n_ids + ids[piece[split:]], score)
            for piece, score in score_by_piece.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        self._join_keys, rule_scores = map(
            np.array, zip(*merge_rules, (self._n_ids**2, 0))
        )
        self._join_scores = rule_scores.astype(np.float32)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token pair is compatible.

        Replays both merge histories in score order and rejects the pair if a merge across the
        token boundary would be applied first.
        """
        encoded = pa.array(
            left.astype(np.int64) * self._n_ids + right
        ).dictionary_encode()
        left_slots, right_slots = (
            self._stride * ids
            for ids in np.divmod(np.asarray(encoded.dictionary), self._n_ids)
        )
        is_compatible = np.ones(len(left_slots), dtype=bool)
        pending = np.arange(len(left_slots))
        while len(pending):
            keys = (
                self._lasts[left_slots].astype(np.int64) * self._n_ids
                + self._firsts[right_slots]
            )
            rule_idx = np.searchsorted(self._join_keys, keys)
            cross_scores = np.where(
                self._join_keys[rule_idx] == keys, self._join_scores[rule_idx], -np.inf
            )
            left_scores = self._scores[left_slots]
            right_scores = self._scores[right_slots]
            # Score ties are broken in favour of the leftmost merge.
            is_merged = (cross_scores > left_scores) & (cross_scores >= right_scores)
            is_compatible[pending[is_merged]] = False
            is_active = ~is_merged & (np.maximum(left_scores, right_scores) > -np.inf)
            left_slots = left_slots + (left_scores >= right_scores)
            right_slots = right_slots + (left_scores < right_scores)
            left_slots = left_slots[is_active]
            right_slots = right_slots[is_active]
            pending = pending[is_active]
        return is_compatible[np.asarray(encoded.indices)]


class PieceEncoder:
    """Encodes normalised texts in which a space represents the word boundary marker."""

    def __init__(self, histories: MergeHistories, byte_ids: list[int], vocab_size: int):
        pieces = {piece.encode(): token for piece, token in histories.reachable.items()}
        self._histories = histories
        self._automaton = AhoCorasickAutomaton(pieces, vocab_size)
        self._byte_ids = np.array(byte_ids, dtype=np.int32)
        # The extra last entry is the length of NO_PIECE.
        self._lengths = np.ones(vocab_size + 1, dtype=np.int64)
        self._lengths[list(pieces.values())] = [len(piece) for piece in pieces]
        self._is_divisible = np.ones(1 << 16, dtype=bool)
        self._is_divisible[
            [a << 8 | b for piece in pieces for a, b in pairwise(piece)]
        ] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, pre-splitting at byte pairs that occur in no piece."""
        data, bounds = to_byte_buffer(texts)
        can_split = np.ones(len(data), dtype=bool)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        can_split[1:] = self._is_divisible[byte_pairs] & (data[1:] & 0xC0 != 0x80)
        ids, bounds = convert_segments(data, bounds, can_split, self._encode_segments)
        return pa.ListArray.from_arrays(bounds // 4, ids.view(np.int32))

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        data, bounds = to_byte_buffer(segments)
        starts, ends = bounds[:-1], bounds[1:]
        # Entry i is the last token of the prefix that ends with byte i.
        table = np.empty(len(data), dtype=np.int32)
        is_short = ends - starts <= _MAX_SHORT_BYTES
        self._fill_together(table, data, starts[is_short], ends[is_short])
        compatibility_cache: dict[tuple[int, int], bool] = {}
        for start, end in zip(starts[~is_short], ends[~is_short]):
            table[start:end] = self._last_tokens(data[start:end], compatibility_cache)

        is_token_end = np.zeros(len(data), dtype=bool)
        while len(ends):
            is_token_end[ends - 1] = True
            ends = ends - self._lengths[table[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        tokens = table[is_token_end]
        tokens = np.where(
            tokens == NO_PIECE, self._byte_ids[data[is_token_end]], tokens
        )
        return to_string_array(
            tokens, 4 * lengths_to_bounds(is_token_end)[bounds], pa.binary()
        )

    def _fill_together(
        self, table: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        positions = starts
        states = np.zeros(len(starts), dtype=np.int64)
        prefix_length = 1
        while len(positions):
            states = self._automaton.step[states, data[positions]]
            pending = positions
            tokens = self._automaton.longest[states]
            while len(pending):
                table[pending], token_lengths = tokens, self._lengths[tokens]
                prev_tokens = np.where(
                    token_lengths < prefix_length,
                    table[pending - token_lengths],
                    NO_PIECE,
                )
                to_check = np.flatnonzero(
                    (tokens != NO_PIECE) & (prev_tokens != NO_PIECE)
                )
                failed = to_check[
                    ~self._histories.compatible(prev_tokens[to_check], tokens[to_check])
                ]
                pending = pending[failed]
                tokens = self._automaton.shorter[tokens[failed]]
            is_active = positions + 1 < ends
            positions = positions[is_active] + 1
            states = states[is_active]
            ends = ends[is_active]
            prefix_length += 1

    def _last_tokens(
        self, segment: np.ndarray, compatibility_cache: dict[tuple[int, int], bool]
    ) -> list[int]:
        table, state = [NO_PIECE], 0
        for byte in segment.tolist():
            state = self._automaton.step.item(state, byte)
            token = self._automaton.longest.item(state)
            while NO_PIECE not in (pair := (table[-self._lengths.item(token)], token)):
                if pair not in compatibility_cache:
                    compatibility_cache[pair] = self._histories.compatible(
                        *np.array([pair]).T
                    )[0]
                if compatibility_cache[pair]:
                    break
                token = self._automaton.shorter.item(token)
            table.append(token)
        return table[1:]
