"""Test the accuracy of the quality and toxicity classifiers on held-out documents."""

import random
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from reelwise.llm import jobs
from reelwise.llm.corpus import sample_labelled_texts
from reelwise.llm.kernels import channel
from reelwise.llm.network import fit_temperature
from reelwise.llm.noisy_or import fit_noisy_or
from reelwise.llm.quality import fit_quality, fit_word_vectors
from reelwise.llm.toxicity import fit_toxicity
from reelwise.sources.literals import literal_table
from tests.llm.corpora import edge_case_rows, documents, random_text, canonicalize_rows

# Mild insults mapped to synthetic obfuscated spellings.
OBFUSCATED_VARIANTS = {
    "idiot": ["1d10t", "i d i o t", "IDIIIOOOT", "i.d.!.o.t", "idіоt", "id\u200biot"],
    "stupid": ["$tup1d", "s t u p i d", "stuuuupid", "5-7-u-p-i-d"],
    "loser": ["l0s3r", "looooser", "1 o 5 e r"],
}


def labels(spark, rows):
    return literal_table(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def costs():
    rng = random.Random(1)
    text = " ".join(
        [random_text(rng, 5000), *[*OBFUSCATED_VARIANTS, "a", "you", "good"] * 30]
    )
    return channel.compute_symbol_costs(
        channel.count_ngrams(pa.array([text]), channel.build_symbol_table())
    )


def test_decoder_reverses_obfuscation_and_preserves_plain_text(costs):
    cases = {
        f"you {variant}, ka": f"you {word}, ka"
        for word in OBFUSCATED_VARIANTS
        for variant in OBFUSCATED_VARIANTS[word]
    }
    cases |= {"a s t u p i d": "a stupid", "“Idiot”": " idiot "}
    cases |= {
        text: text
        for text in ["", " ", "a good kalo!!", "mine$$$ | 555-1234\n", "vé" * 300]
    }
    assert channel.NoisyChannelDecoder(costs).restore(
        pa.array(list(cases))
    ).to_pylist() == list(cases.values())


def test_decoder_joins_word_fragments_of_any_length(costs):
    # Synthetic obfuscated spellings.
    cases = {
        "id iot": "idiot",
        "i d i ooo t": "idiot",
        "1d 10t": "idiot",
        "lo ser": "loser",
    }
    cases |= dict.fromkeys(
        ["st upid", "s tupid", "stupi d", "st up id", "stuuuu pid"], "stupid"
    )
    restored = channel.NoisyChannelDecoder(costs).restore(
        pa.array([f"you {variant} kalo" for variant in cases])
    )
    assert restored.to_pylist() == [f"you {word} kalo" for word in cases.values()]


def test_decoder_restores_long_letter_spaced_passage(costs):
    # Shift a synthetic passage so that an insult straddles every offset.
    texts = [f"{'# ' * shift}{'s t u p i d ' * 60}" for shift in range(6)]
    restored = channel.NoisyChannelDecoder(costs).restore(pa.array(texts)).to_pylist()
    assert restored == [f"{'# ' * shift}{'stupid ' * 60}" for shift in range(6)]


def test_viterbi_finds_minimum_cost_decoding(costs):
    symbol_table = channel.build_symbol_table()
    rng = random.Random(2)

    def compute_cost(candidate, observed):
        total = context = 0
        for position, (decoded_char, observed_char) in enumerate(
            zip(candidate, observed)
        ):
            if decoded_char != observed_char:
                total += channel.STAND_IN_COST
            elif observed_char in channel.STAND_INS and any(
                map(str.isalpha, observed[position:])
            ):
                total += channel.MIXING_COST
        for symbol in symbol_table[[ord(char) for char in f"{candidate} "]].tolist():
            total += costs[context, symbol]
            context = (
                (context * channel.SYMBOLS + symbol) % channel.CONTEXTS if symbol else 0
            )
        return total

    words = ["".join(rng.sample("k4l0m1n3$7!@r", 6)) for _ in range(200)]
    for word, restored in zip(
        words, channel.NoisyChannelDecoder(costs).restore(pa.array(words)).to_pylist()
    ):
        candidates = product(*(char + channel.STAND_INS.get(char, "") for char in word))
        min_cost = min(
            compute_cost("".join(candidate), word) for candidate in candidates
        )
        assert compute_cost(restored, word) == pytest.approx(min_cost, abs=1e-4)


def test_chunked_decoding_of_numeric_text_matches_single_pass_in_bounded_memory(
    costs, monkeypatch
):
    texts = pa.array(
        [" ".join(map(str, range(100_000, 130_000))) + " 1d10t", "", "s t u p i d"]
    )
    decoder = channel.NoisyChannelDecoder(costs)
    single_pass = decoder.restore(texts)
    monkeypatch.setattr(channel, "_DECODED_AT_ONCE", 10_000)
    tracemalloc.start()
    chunked, (_, peak_bytes) = decoder.restore(texts), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert chunked == single_pass and peak_bytes < 50 * texts.nbytes


def test_noisy_or_learns_cooccurring_cue_but_ignores_words_of_duplicated_text():
    rows_by_cue = [
        range(0, 20),
        range(20, 40),
        range(14, 26),
        range(0, 10),
        range(5, 35),
    ]
    positives = [
        [
            {"cue": cue, "count": 1}
            for cue, rows in enumerate(rows_by_cue)
            if row in rows
        ]
        for row in range(40)
    ]
    probabilities, leak = fit_noisy_or(
        pa.chunked_array([positives]), np.array([0, 0, 0, 0, 300]), 400
    )
    assert (probabilities > 0.5).tolist() == [
        True,
        True,
        True,
        False,
        False,
    ] and leak < 0.01


def test_toxicity_model_trained_on_plain_insults_detects_obfuscated_variants(spark):
    rng = random.Random(3)
    insults = [
        rng.choice(list(OBFUSCATED_VARIANTS)) if i % 5 == 0 else "" for i in range(300)
    ]
    held_out = [
        variant for variants in OBFUSCATED_VARIANTS.values() for variant in variants
    ]
    texts = [
        f"{random_text(rng, 20)} {word} {random_text(rng, 20)}"
        for word in insults + held_out
    ]
    rows = [
        *enumerate(texts),
        (8000, random_text(rng, 30_000) + " 1d10t"),
        *edge_case_rows(),
    ]
    label_rows = [
        *((n, int(bool(word))) for n, word in enumerate(insults)),
        (9001, 0),
        (9002, None),
    ]
    docs = documents(spark, rows)
    scores = (
        fit_toxicity(docs, labels(spark, [*label_rows, (None, 1), (0, 0)]))
        .score(docs)
        .collect()
    )
    toxic_ids = {doc_id for doc_id, word in enumerate(insults + held_out) if word} | {
        8000
    }
    assert canonicalize_rows(
        (row.doc_id, row.score >= 0.5) for row in scores
    ) == canonicalize_rows((doc_id, doc_id in toxic_ids) for doc_id, _ in rows)
    assert dict(row[:2] for row in scores)[9001] == min(row.score for row in scores) > 0


def test_toxicity_model_learns_insults_despite_near_duplicates_of_long_toxic_text(
    spark,
):
    # A synthetic text of random words; each near-duplicate omits a different word.
    rng = random.Random(6)
    rare_words = ["".join(rng.sample("bcfghjqwxz", 10)) for _ in range(3000)]
    near_duplicates = [
        " ".join(rare_words[:i] + rare_words[i + 1 :]) for i in range(30)
    ]
    toxic_texts = near_duplicates + [
        f"{random_text(rng, 20)} {word}"
        for word in OBFUSCATED_VARIANTS
        for _ in range(15)
    ]
    texts = toxic_texts + [random_text(rng, 40) for _ in range(300)]
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
    )
    model = fit_toxicity(documents(spark, list(enumerate(texts))), labels_df)
    held_out = [f"{random_text(rng, 20)} {word}" for word in [*OBFUSCATED_VARIANTS, ""]]
    scores = sorted(model.score(documents(spark, list(enumerate(held_out)))).collect())
    assert [row.score >= 0.5 for row in scores] == [True, True, True, False]


def test_quality_model_detects_low_quality_text_and_scores_edge_case_rows(spark):
    rng = random.Random(4)
    corruptions = [
        lambda text: text.replace(" ", " | "),
        lambda text: f"{text.split()[0]} " * 80,
    ]
    texts = [random_text(rng, rng.randrange(40, 200)) for _ in range(400)]
    texts = [
        text if n % 3 else rng.choice(corruptions)(text) for n, text in enumerate(texts)
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    docs = documents(spark, rows)
    labels_df = labels(
        spark, [*((n, int(n % 3 > 0)) for n in range(300)), (9001, None), (None, 0)]
    )
    scored_rows = fit_quality(docs, labels_df).score(docs).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert all((scores[n] >= 0.5) == (n % 3 > 0) for n in range(300, 400))
    assert scores[9001] == scores[9002] == scores[9003] == 0
    assert len({row.score for row in scored_rows if row.doc_id == 9006}) == 1


def test_word_vectors_do_not_depend_on_partitioning(spark):
    vectors = [
        fit_word_vectors(documents(spark, edge_case_rows(), num_partitions))
        for num_partitions in (1, 5)
    ]
    assert np.array_equal(*vectors) and vectors[0].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(5)
    logits = rng.normal(0, 2, 20_000)
    outcomes = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.1)


def test_training_sample_respects_size_limit(spark):
    docs = documents(spark, [(i % 20, f"text {i}") for i in range(100)])
    assert (
        sample_labelled_texts(
            docs, labels(spark, [(n, n % 2) for n in range(20)] * 2), 7
        ).count()
        == 7
    )


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_models_trained_on_empty_input_can_score(spark, fit):
    model = fit(documents(spark, []), labels(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert 0 < model.score(documents(spark, [(1, "some words")])).first().score <= 0.5


@pytest.mark.parametrize(
    ("job", "column", "least"),
    [(jobs.quality, "quality", 0.98), (jobs.toxicity, "toxic", 0.93)],
)
def test_held_out_accuracy_on_realistic_documents(
    spark, larger_dir, job, column, least
):
    labels_df = spark.read.parquet(f"{larger_dir}/labels.parquet")
    held_out = (
        job(spark, larger_dir).where("held_out").join(labels_df, "doc_id").collect()
    )
    assert np.mean([row.predicted == row[column] for row in held_out]) >= least
