"""Byte-level BPE tokenization for a chunk of texts."""

from __future__ import annotations

import json
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from reelwise.llm.kernels.ragged import (
    to_string_array,
    lengths_to_bounds,
    to_byte_buffer,
)
from reelwise.llm.kernels.segments import convert_segments

TOKEN_ID_DTYPE = np.dtype("<u4")

# The regex that byte-level tokenizers use to split text before applying BPE merges.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of all characters that the pre-tokenizer pattern treats as whitespace.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x09, 0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_LETTERS = string.ascii_letters.encode()
# Matches a short word with no special token, in scripts classified the same by all Unicode versions.
_SIMPLE_SEGMENT_PATTERN = r"^ [!-;=-~\x{C0}-\x{52F}][\x00-;=-\x{52F}]{0,62}$"


def validate_tokenizer(tokenizer_json: str) -> None:
    """Raise ``ValueError`` unless the tokenizer pre-tokenizes text as this module assumes."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        config["model"]["type"] == "BPE"
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch(r"<\S*>", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "Only plain byte-level BPE tokenizers without a normalizer are supported."
        )


class ByteBpeTokenizer:
    """Produces the same token IDs as ``Tokenizer.encode`` with ``add_special_tokens=False``.

    There is always a token boundary before a space that starts a word, and before a comma or period
    that ends one, so each distinct word is encoded only once. Simple words take a fast path through
    tiktoken, which applies the same vocabulary's merges several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        char_to_byte = _byte_alphabet()
        ranks = {
            token.translate(char_to_byte).encode("latin-1"): rank
            for token, rank in self._tokenizer.get_vocab().items()
            if rank not in added_tokens
        }
        self._merger = tiktoken.Encoding(
            "", pat_str=_PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        data, bounds = to_byte_buffer(texts)
        can_split = np.zeros(len(data), dtype=bool)
        can_split[:-1] = (data[:-1] == ord(" ")) & ~_isin_bytes(
            data[1:], _WHITESPACE_LEAD_BYTES
        )
        can_split[bounds[bounds > 0] - 1] = False
        can_split[1:-1] |= (
            _isin_bytes(data[:-2], _LETTERS)
            & _isin_bytes(data[1:-1], b",.")
            & can_split[2:]
        )
        ids, bounds = convert_segments(data, bounds, can_split, self._encode_words)
        return ids.view(TOKEN_ID_DTYPE), bounds // TOKEN_ID_DTYPE.itemsize

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_simple = np.asarray(pc.match_substring_regex(words, _SIMPLE_SEGMENT_PATTERN))
        word_bytes, word_bounds = to_byte_buffer(words.filter(is_simple))
        ids = np.array(
            self._merger.encode_ordinary(word_bytes.tobytes().decode()),
            dtype=TOKEN_ID_DTYPE,
        )
        id_bounds = TOKEN_ID_DTYPE.itemsize * np.searchsorted(
            lengths_to_bounds(self._token_bytes[ids]), word_bounds
        )
        fallback_ids = map(self._encode_any, words.filter(~is_simple).to_pylist())
        encoded = [
            to_string_array(ids, id_bounds, pa.binary()),
            pa.array(list(fallback_ids), pa.binary()),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(~is_simple, kind="stable"))
        )

    def _encode_any(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        ).tobytes()


def _isin_bytes(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(b in byte_values for b in range(256))), bool
    )


def _byte_alphabet() -> dict[int, int]:
    """Map code points from U+0100 on to the unprintable bytes they represent in a vocabulary."""
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, start=256))
