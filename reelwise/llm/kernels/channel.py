"""Deobfuscate leetspeak, spacing and repetition with a noisy channel and a character n-gram model."""

from __future__ import annotations

import sys
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.llm.kernels.ragged import (
    to_string_array,
    lengths_to_bounds,
    is_run_start,
    iter_chunks,
    concat_ranges,
    to_byte_buffer,
)
from reelwise.llm.kernels.segments import convert_segments
from reelwise.llm.kernels.words import NON_WHITESPACE_TABLE

# The model predicts each symbol from the previous three. Symbol 0 is the word boundary, 1 to 26 are
# a to z, and all other letters are bucketed into the remaining symbols.
ORDER = 4
SYMBOLS = 32
CONTEXTS = SYMBOLS ** (ORDER - 1)

# Characters substituted for letters: digits, punctuation, and Cyrillic and Greek homoglyphs.
STAND_INS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "£": "l",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "ο": "o",
}
# Separator characters inserted between the letters of a word.
SPACERS = " \t.-_*,/~'\u00a0\u00ad\u200b\u200c\u200d"

# Edit costs of the channel model, as negative log probabilities.
STAND_IN_COST = 2.0
SPACER_COST = 1.5
DOUBLING_COST = 6.0
STRETCHING_COST = 0.5
# Cost of reading a substitute character literally when a letter a to z follows in the same word.
MIXING_COST = 3.0
# Cost of whitespace inside a word, unless it separates two isolated characters.
SPLITTING_COST = 6.0

_DROPPED = sys.maxunicode
_IS_BLANK = np.frombuffer(NON_WHITESPACE_TABLE, np.uint8) == 0
_IS_CLOSING = np.isin(np.arange(256), list(b".,;:!?\"')"))
_STEPS_BETWEEN_TRACES = 256
# Viterbi paths through a table of numbers take 400 bytes per character, so decode in small chunks.
_DECODED_AT_ONCE = 1 << 18


def build_symbol_table() -> np.ndarray:
    """Build the lookup table from code point to model symbol, for lowercase text."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    symbols = np.where(
        np.strings.isalpha(code_points.view("U1")), 27 + code_points % (SYMBOLS - 27), 0
    )
    symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return symbols.astype(np.uint8)


def count_ngrams(texts: pa.Array, symbol_table: np.ndarray) -> np.ndarray:
    """Count the occurrences of each n-gram of ``ORDER`` symbols in the texts."""
    code_points, _ = _to_code_points(texts)
    padded_symbols = np.concatenate(
        [np.zeros(ORDER - 1, np.uint8), symbol_table[code_points]]
    )
    ngram_ids = np.zeros(len(code_points), dtype=np.int32)
    for shift in range(ORDER):
        ngram_ids = (
            ngram_ids * SYMBOLS + padded_symbols[shift : shift + len(code_points)]
        )
    return np.bincount(ngram_ids, minlength=CONTEXTS * SYMBOLS)


def compute_symbol_costs(counts: np.ndarray) -> np.ndarray:
    """Compute each symbol's cost given each within-word context, using Witten-Bell interpolation."""
    counts = counts.astype(float).reshape((SYMBOLS,) * ORDER)
    counts[..., 0, 0] = 0
    for n_truncated in range(1, ORDER - 1):
        # Truncate contexts at the start of the word.
        word_start_counts = counts.reshape(SYMBOLS**n_truncated, SYMBOLS, -1)[:, 0]
        word_start_counts[0], word_start_counts[1:] = word_start_counts.sum(axis=0), 0
    probs = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        order_counts = counts.sum(axis=tuple(range(ORDER - order)))
        n_types = np.maximum(np.count_nonzero(order_counts, axis=-1, keepdims=True), 1)
        lower_order_probs = probs
        probs = (order_counts + n_types * lower_order_probs) / (
            order_counts.sum(axis=-1, keepdims=True) + n_types
        )
        if order > 2:
            # Smoothing word starts again would make it cheaper to merge unknown words with others.
            probs[:, 0] = lower_order_probs[0]
    costs = -np.log(probs).astype(np.float32).reshape(CONTEXTS, SYMBOLS)
    costs[0, 0] = 0
    return costs


class NoisyChannelDecoder:
    """Decodes obfuscated texts to their most probable plain form."""

    def __init__(self, costs: np.ndarray):
        self._costs = costs
        self._symbols = build_symbol_table()
        self._letters = np.zeros((2, sys.maxunicode + 1), dtype=np.uint8)
        for substitute, letters in STAND_INS.items():
            self._letters[: len(letters), ord(substitute)] = list(letters.encode())
        self._meant = np.where(
            self._letters[0], self._symbols[self._letters[0]], self._symbols
        )
        self._is_spacer = np.zeros(sys.maxunicode + 1, dtype=bool)
        self._is_spacer[[ord(spacer) for spacer in SPACERS]] = True

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase and deobfuscate the texts, replacing non-ASCII non-letters with spaces."""
        data, bounds = to_byte_buffer(texts)
        is_start = np.zeros(len(data), dtype=bool)
        if len(data):
            is_start[data & 0xC0 != 0x80] = self._lattice_starts(texts)
        return to_string_array(*convert_segments(data, bounds, is_start, self._restore))

    def _lattice_starts(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the characters that start a lattice.

        Each word starts one unless it may continue the previous word. This is checked both on the
        raw text and with substitutions reversed and repeated characters collapsed.
        """
        code_points, bounds = _to_code_points(texts)
        gap_starts, gap_ends, can_join = _gaps(code_points, bounds)
        is_start = np.zeros(len(code_points), dtype=bool)
        is_outside_gap = np.ones(len(code_points), dtype=bool)
        (
            is_start[gap_ends],
            is_outside_gap[concat_ranges(gap_starts, gap_ends - gap_starts)],
        ) = (True, False)
        for symbol_table, keep_mask in (
            (self._symbols, is_outside_gap),
            (self._meant, is_outside_gap & is_run_start(code_points)),
        ):
            gains = self._joining_gains(
                symbol_table[code_points][keep_mask],
                np.flatnonzero(is_start[keep_mask]),
            )
            can_join |= gains > SPLITTING_COST
        is_start[gap_ends[can_join]] = False
        return np.delete(is_start, bounds[1:] - 1)

    def _joining_gains(
        self, symbols: np.ndarray, word_starts: np.ndarray
    ) -> np.ndarray:
        """Return the maximum cost reduction from removing the boundary at each of ``word_starts``.

        Only ``ORDER - 1`` symbols on either side affect the result. Other word starts in that range
        are evaluated both with and without a boundary.
        """
        context_size = ORDER - 1
        symbols, word_starts = np.pad(symbols, context_size), word_starts + context_size
        is_word_start = np.zeros(len(symbols), dtype=bool)
        is_word_start[word_starts] = True
        sizes = range(1, ORDER)
        costs = self._costs.ravel()
        left_options = [
            (size, is_word_start[word_starts - size] | (size == context_size))
            for size in sizes
        ]
        right_options = [
            (size, is_word_start[word_starts + size] | (size == context_size))
            for size in sizes
        ]
        gains = np.zeros(len(word_starts), dtype=np.float32)
        for (left_size, can_start), (right_size, can_end) in product(
            left_options, right_options
        ):
            candidates = np.flatnonzero(can_start & can_end)
            positions = word_starts[candidates]
            joined_context = split_context = np.zeros(len(positions), dtype=np.int32)
            for offset in range(-left_size, 0):
                joined_context = _extend_contexts(
                    joined_context, symbols[positions + offset]
                )
            gain = costs[joined_context * SYMBOLS]
            for offset in range(context_size):
                symbol = symbols[positions + offset] * (offset < right_size)
                gain += (
                    costs[split_context * SYMBOLS + symbol]
                    - costs[joined_context * SYMBOLS + symbol]
                )
                joined_context = _extend_contexts(joined_context, symbol)
                split_context = _extend_contexts(split_context, symbol)
            gains[candidates] = np.maximum(gains[candidates], gain)
        return gains

    def _restore(self, segments: pa.Array) -> pa.Array:
        chunks = iter_chunks(
            [pa.record_batch({"text": segments})], limit=_DECODED_AT_ONCE
        )
        return pa.concat_arrays([self._decode(chunk["text"]) for chunk in chunks])

    def _decode(self, segments: pa.Array) -> pa.Array:
        code_points, bounds = _to_code_points(segments)
        deletion_costs = self._dropping_costs(code_points, bounds)
        is_ambiguous = (self._letters[0, code_points] > 0) | np.isfinite(deletion_costs)
        ambiguous_segments = np.flatnonzero(
            np.logical_or.reduceat(is_ambiguous, bounds[:-1])
        )
        decoded = np.where(
            (code_points > 127) & (self._symbols[code_points] == 0),
            ord(" "),
            code_points,
        )
        self._viterbi(
            code_points,
            deletion_costs,
            bounds[ambiguous_segments],
            bounds[ambiguous_segments + 1],
            decoded,
        )

        decoded[bounds[1:] - 1] = _DROPPED
        keep_mask = decoded != _DROPPED
        data = np.frombuffer(
            decoded[keep_mask].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        return to_string_array(data, byte_offsets[lengths_to_bounds(keep_mask)[bounds]])

    def _dropping_costs(
        self, code_points: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the cost of deleting each character as noise, or infinity where that is not allowed."""
        is_word_char = (self._symbols[code_points] > 0) | (
            self._letters[0, code_points] > 0
        )
        is_repeat = ~is_run_start(code_points) & is_word_char
        is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
        is_inside_word = (np.roll(is_word_char, 1) | np.roll(is_word_char, 2)) & (
            np.roll(is_word_char, -1) | np.roll(is_word_char, -2)
        )
        costs = np.full(len(code_points), np.inf, dtype=np.float32)
        costs[self._is_spacer[code_points] & is_inside_word] = SPACER_COST
        gap_starts, gap_ends, is_spaced_out = _gaps(code_points, bounds)
        split_positions = concat_ranges(
            gap_starts[~is_spaced_out], (gap_ends - gap_starts)[~is_spaced_out]
        )
        costs[split_positions] = np.maximum(costs[split_positions], SPLITTING_COST)
        costs[np.concatenate([bounds[:-1], bounds[1:] - 1, bounds[1:] - 2])] = np.inf
        costs[is_repeat] = DOUBLING_COST
        costs[is_elongated] = STRETCHING_COST
        return costs

    def _viterbi(
        self,
        code_points: np.ndarray,
        deletion_costs: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        decoded: np.ndarray,
    ) -> None:
        """Decode many lattices in lockstep and write each lowest-cost path into ``decoded``.

        Each character has up to four arcs: keep it, substitute either of two letters, or delete it.
        """
        is_last = np.zeros(len(code_points), dtype=bool)
        is_last[ends - 1] = True
        is_latin = (code_points >= ord("a")) & (code_points <= ord("z"))
        stop_positions = np.where(
            is_latin | is_last, np.arange(len(code_points)), len(code_points) - 1
        )
        is_before_letter = is_latin[np.minimum.accumulate(stop_positions[::-1])[::-1]]
        positions = starts
        backpointers = np.arange(len(starts))
        contexts = np.zeros(len(starts), np.int64)
        path_costs = np.zeros(len(starts))
        steps = []
        n_unresolved = 0
        while len(positions):
            letters = self._letters[:, code_points[positions]]
            arc_outputs = np.vstack(
                [
                    decoded[positions],
                    letters,
                    np.full(len(positions), _DROPPED, np.uint32),
                ]
            )
            substitution_costs = np.where(letters > 0, STAND_IN_COST, np.inf)
            literal_costs = MIXING_COST * (
                (letters[0] > 0) & is_before_letter[positions]
            )
            edit_costs = np.vstack(
                [literal_costs, substitution_costs, deletion_costs[positions]]
            )
            path, arc = np.nonzero(np.isfinite(edit_costs).T)
            output = arc_outputs[arc, path]
            prev_context = contexts[path]
            symbol = self._symbols[output]
            is_deleted = output == _DROPPED
            next_context = np.where(
                is_deleted, prev_context, _extend_contexts(prev_context, symbol)
            )
            total_cost = (
                path_costs[path]
                + edit_costs[arc, path]
                + self._costs[prev_context, symbol] * ~is_deleted
            )

            best = _argmin_by_state(
                positions[path] * CONTEXTS + next_context, total_cost
            )
            positions = positions[path[best]]
            steps.append((positions, output[best], backpointers[path[best]]))
            backpointers = np.flatnonzero(~is_last[positions])
            positions = positions[backpointers] + 1
            contexts = next_context[best[backpointers]]
            path_costs = total_cost[best[backpointers]]
            if (
                not len(positions)
                or len(steps) >= 2 * n_unresolved + _STEPS_BETWEEN_TRACES
            ):
                n_unresolved = _backtrack(steps, backpointers, is_last, decoded)
                del steps[: len(steps) - n_unresolved]


def _backtrack(
    steps: list[tuple],
    active_states: np.ndarray,
    is_last: np.ndarray,
    decoded: np.ndarray,
) -> int:
    """Write finished and active paths into ``decoded`` and return the number of unresolved steps.

    All paths of a lattice agree before those steps, so a long lattice can discard the earlier ones.
    """
    n_unresolved = 0
    for positions, outputs, backpointers in reversed(steps):
        is_on_path = is_last[positions]
        is_on_path[active_states] = True
        decoded[positions[is_on_path]] = outputs[is_on_path]
        n_unresolved += not is_run_start(positions[is_on_path]).all()
        active_states = backpointers[is_on_path]
    return n_unresolved


def _extend_contexts(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Append one symbol to each context, resetting it at a word boundary."""
    return (contexts * SYMBOLS + symbols) % CONTEXTS * (symbols > 0)


def _argmin_by_state(states: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each state."""
    order = np.argsort(states, kind="stable")
    is_first = is_run_start(states[order])
    min_costs = np.minimum.reduceat(costs[order], np.flatnonzero(is_first))
    order = order[costs[order] == min_costs[np.cumsum(is_first) - 1]]
    return order[is_run_start(states[order])]


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased, space-terminated texts, and their offsets."""
    terminated = pc.binary_join_element_wise(pc.utf8_lower(texts), "", " ")
    code_points = np.frombuffer(
        to_byte_buffer(terminated)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_bounds(np.asarray(pc.utf8_length(terminated)))


def _gaps(
    code_points: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end of each gap between words, and whether both are isolated characters.

    An isolated character may be repeated or followed by closing punctuation.
    """
    is_whitespace = _IS_BLANK.take(code_points, mode="clip")
    word_starts, word_ends = (
        np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T
    )
    next_positions = word_starts + 1
    repeat_words = np.flatnonzero(
        code_points[next_positions] == code_points[word_starts]
    )
    is_new_run = is_run_start(code_points)
    repeat_ends = np.flatnonzero(is_new_run[1:] & ~is_new_run[:-1]) + 1
    next_positions[repeat_words] = repeat_ends[
        np.searchsorted(repeat_ends, next_positions[repeat_words])
    ]
    is_isolated = (next_positions == word_ends) | _IS_CLOSING.take(
        code_points[next_positions], mode="clip"
    )
    is_first_word = np.zeros(len(word_starts) + 1, dtype=bool)
    is_first_word[np.searchsorted(word_starts, bounds)] = True
    right_words = np.flatnonzero(~is_first_word)
    return (
        word_ends[right_words - 1],
        word_starts[right_words],
        is_isolated[right_words - 1] & is_isolated[right_words],
    )
