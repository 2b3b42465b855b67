"""Test that both tokenizers match their reference libraries and that packing loses no tokens."""

import random
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelwise.llm.corpus import get_tokenizer_path
from reelwise.llm.cutting_stock import TOLERANCE, plan_patterns, solve_relaxation
from reelwise.llm.jobs import BYTE_BPE_FILENAME, PIECE_BPE_FILENAME
from reelwise.llm.kernels.byte_bpe import TOKEN_ID_DTYPE, ByteBpeTokenizer
from reelwise.llm.packing import assemble_sequences, pack_documents
from reelwise.llm.sentence_pieces import load_piece_model
from reelwise.sources.literals import literal_table
from tests.llm.corpora import edge_case_rows, documents, random_text, canonicalize_rows

FRAGMENTS = [
    *" \t\n\r.,'!-=<>01aest\x00\x1c\u0085 \u0301 ▁\u3000\ufffdéßж漢\U0001f600\U0010fffd",
    *[
        "  ",
        " " * 17,
        "'s",
        "'ll",
        "the",
        "ing",
        "tion",
        "====",
        "<s>",
        "<0x41>",
        "<|endoftext|>",
    ],
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=3)), max_size=30
).map("".join)


def random_texts(count):
    rng = random.Random(5)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(count)]


@pytest.fixture(scope="module")
def byte_library():
    return Tokenizer.from_file(str(get_tokenizer_path(BYTE_BPE_FILENAME)))


@pytest.fixture(scope="module")
def byte_bpe():
    return ByteBpeTokenizer(
        get_tokenizer_path(BYTE_BPE_FILENAME).read_text(encoding="utf-8")
    )


@pytest.fixture(scope="module")
def piece_library():
    return SentencePieceProcessor(
        model_file=str(get_tokenizer_path(PIECE_BPE_FILENAME))
    )


@pytest.fixture(scope="module")
def piece_model():
    return load_piece_model(get_tokenizer_path(PIECE_BPE_FILENAME))


@settings(deadline=None, max_examples=200, database=None)
@given(texts=st.lists(TEXTS, max_size=6))
def test_byte_bpe_ids_match_reference(byte_bpe, byte_library, texts):
    ids, offsets = byte_bpe.encode(pa.array(texts, pa.string()))
    for text, actual in zip(texts, np.split(ids, offsets[1:])):
        assert (
            actual.tolist() == byte_library.encode(text, add_special_tokens=False).ids
        )


def test_byte_bpe_merges_match_reference_on_every_token_and_character(
    byte_bpe, byte_library
):
    tokens = byte_library.decode_batch(
        [[token] for token in range(byte_library.get_vocab_size())]
    )
    text = " ".join(
        [*tokens, *(f"a{chr(c)}a {chr(c)}1{chr(c)}!" for c in range(0x600))]
    )
    assert (
        byte_bpe.encode(pa.array([text]))[0].tolist() == byte_library.encode(text).ids
    )


def test_sentencepiece_round_trip_matches_reference(spark, piece_model, piece_library):
    rng = random.Random(2)
    decoded_texts = [
        piece_library.decode(rng.choices(range(32_000), k=200)) for _ in range(100)
    ]
    decoded_texts += [text.replace(" ", "") for text in decoded_texts]
    char_runs = [char * length for char in " =a" for length in range(1, 70)]
    rows = [
        *enumerate(random_texts(500) + decoded_texts + char_runs + ["tion" * 40 + "é"]),
        *edge_case_rows(),
    ]
    expected = [
        (doc_id, ids, piece_library.decode(ids))
        for doc_id, text in rows
        for ids in [piece_library.encode(text or "")]
    ]
    actual = piece_model.encode(documents(spark, rows), round_trip=True).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(expected)


def test_sentencepiece_decoding_of_arbitrary_ids_matches_reference(
    spark, piece_model, piece_library
):
    rng = random.Random(4)
    id_pool = [
        *range(300),
        *[0, 1, 2, piece_library.piece_to_id("▁")] * 20,
        *range(1000, 1100),
    ]
    rows = [
        (doc_id, rng.choices(id_pool, k=rng.randrange(8))) for doc_id in range(2000)
    ]
    encoded_df = literal_table(
        spark, [*rows, (-1, None), (-2, [None])], "doc_id long, ids array<int>"
    )
    expected = {doc_id: piece_library.decode(ids) for doc_id, ids in rows} | {
        -1: "",
        -2: "",
    }
    assert dict(piece_model.decode(encoded_df).collect()) == expected


def test_column_generation_reaches_optimum_over_all_patterns():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    capacity = 100
    basis, amounts = solve_relaxation(sizes, demand, capacity)
    assert np.allclose(amounts @ basis, demand) and (basis @ sizes <= capacity).all()
    dual_prices = dict(zip(sizes, np.linalg.solve(basis, np.ones(len(sizes)))))
    patterns = [p for n in range(1, 8) for p in combinations_with_replacement(sizes, n)]
    assert (
        max(sum(map(dual_prices.get, p)) for p in patterns if sum(p) <= capacity)
        <= 1 + TOLERANCE
    )
    assert amounts.sum() == pytest.approx(452.25)


@pytest.mark.parametrize("capacity", [1024, 1001])
def test_rounded_patterns_fit_capacity_and_use_nearly_all_chunks(capacity):
    rng = random.Random(capacity)
    histogram = Counter(
        int(rng.expovariate(1 / 500)) % (capacity - 1) + 1 for _ in range(20_000)
    )
    used, num_sequences = Counter(), 0
    for pattern in plan_patterns(histogram, capacity):
        assert (
            sum(length * count for length, count in pattern.pieces.items()) <= capacity
        )
        used.update(
            {
                length: count * pattern.sequences
                for length, count in pattern.pieces.items()
            }
        )
        num_sequences += pattern.sequences
    assert used <= histogram and used.total() > 0.99 * histogram.total()
    assert sum(used.elements()) > 0.99 * capacity * num_sequences


@pytest.mark.parametrize("hot_words", [0, 150], ids=["varied", "one_unpackable_length"])
def test_packing_includes_every_token_once_without_gaps(spark, byte_library, hot_words):
    rng = random.Random(6)
    texts = [random_text(rng, rng.randrange(400)) for _ in range(300)] + [
        random_text(rng, hot_words)
    ] * 600
    rows = [
        *enumerate(texts + random_texts(50) + [" a" * 1023, " a" * 1024]),
        *edge_case_rows(),
    ]
    packed_df = pack_documents(
        documents(spark, rows), get_tokenizer_path(BYTE_BPE_FILENAME)
    )

    actual, sequences = Counter(), defaultdict(bytes)
    for chunk in packed_df.orderBy("offset").collect():
        ids = np.frombuffer(chunk.ids, TOKEN_ID_DTYPE).tolist()
        assert len(ids) == chunk.length > 0 and 4 * chunk.offset == len(
            sequences[chunk.sequence_id]
        )
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *item)
            for item in enumerate(ids, chunk.start)
        )
        sequences[chunk.sequence_id] += chunk.ids
    expected = Counter()
    for doc_id, text in rows:
        ids = [*byte_library.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update((doc_id, len(ids), *item) for item in enumerate(ids))
    assert actual == expected
    lengths = sorted(len(ids) // 4 for ids in sequences.values())
    assert 0.98 * 1024 <= lengths[1] and lengths[-1] <= 1024
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_packing_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(documents(spark, []), get_tokenizer_path("word_bpe_49k.json"))


def test_empty_input_returns_no_token_ids(spark, piece_model):
    assert (
        pack_documents(
            documents(spark, []), get_tokenizer_path(BYTE_BPE_FILENAME)
        ).collect()
        == []
    )
    assert piece_model.encode(documents(spark, [])).collect() == []
