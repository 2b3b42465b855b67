"""Test PII detection with regex patterns and the span model. All identifiers are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm.kernels.candidates import (
    MAX_ENTITY_TOKENS,
    EntityCandidates,
    Segments,
)
from reelwise.llm.kernels.identifiers import find_pattern_spans
from reelwise.llm.made_up_identifiers import generate_annotated_examples
from reelwise.llm.personal_data import (
    default_span_model,
    find_personal_data,
    find_spans,
    fit_span_model,
    mask_personal_data,
)
from reelwise.llm.semi_crf import SemiCrf
from reelwise.sources.literals import literal_table
from tests.llm.corpora import edge_case_rows, documents, canonicalize_rows

PII_FRAGMENTS = [
    *"019.@+-() a_é\n",
    "255",
    "256",
    "0004",
    "4111 1111 1111 1111",
    "a@b.c",
    "1.2.3.4",
    "+49 ",
]


def reference_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def passes_luhn(digits):
        return (
            sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def make_span_finder(model):
    return lambda text: find_spans([text], model)[0]


@pytest.fixture(scope="module")
def find():
    return make_span_finder(default_span_model())


@settings(deadline=None, max_examples=400, database=None)
@given(text=st.lists(st.sampled_from(PII_FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_and_are_always_included(find, text):
    assert find_pattern_spans(text) == reference_spans(text)
    assert set(find(text)) >= set(reference_spans(text))


def test_long_character_runs_take_linear_time(find):
    assert not find("a" * 300_000 + "@ " + "7" * 300_000 + ".1.1.1")


@pytest.mark.parametrize(
    ("text", "kind", "entity"),
    [
        (
            "Write to jane.doe [at] example [dot] org today",
            "mailbox",
            "jane.doe [at] example [dot] org",
        ),
        ("ring me on (555) 010-4477, please", "telephone", "(555) 010-4477"),
        ("paid with 4111111111111112 again", "account", "4111111111111112"),
        ("filed under 078-05-1120.", "ssn", "078-05-1120"),
        ('so TOKEN = "' + "0A1B" * 10 + '"!! AND', "secret", "0A1B" * 10),
        ("ask Dr. Jane Doe about it", "person", "Jane Doe"),
        ("from 2001:db8::8a2e:73f4 on", "host", "2001:db8::8a2e:73f4"),
    ],
)
def test_model_detects_entities_missed_by_patterns(find, text, kind, entity):
    assert [
        (actual_kind, text[start:end]) for actual_kind, start, end in find(text)
    ] == [(kind, entity)]


@pytest.mark.parametrize(
    ("before", "kind", "entity"),
    # These credentials and addresses are synthetic test data.
    [
        ("api_key=", "secret", "qWxZrTvBnMkLpHgFdSaJcYeU"),
        ("token: ", "secret", "zzkqwpfmvbxhtrdlgnsc"),
        ("Authorization: Bearer ", "secret", "RtYuPlKjHgFdSaZxCvBnMqWeIo"),
        ("SECRET KEY     = ", "secret", "pLmKnJbHvGcFxDzSaQwErT"),
        ("PASSWORD=", "secret", "hunter"),
        ("", "mailbox", "jane [AT] example [DOT] org"),
    ],
)
def test_masks_entities_without_digits_using_case_insensitive_cues(
    spark, before, kind, entity
):
    masked_df = mask_personal_data(
        documents(spark, [(1, f"please use {before}{entity} today")], 1)
    )
    assert masked_df.first().text == f"please use {before}<{kind.upper()}> today"


def test_ignores_cue_words_in_prose(find):
    assert not find(
        "The key point is a secret. Then the bearer of a token gift fed a monkey, too."
    )


def test_candidates_exclude_prose_and_respect_max_entity_length():
    def extract_candidates(text):
        candidates = EntityCandidates([text])
        return [
            text[start:end]
            for segments in candidates.segments()
            for _, start, end in candidates.locate(segments.starts, segments.ends)
        ]

    actual = extract_candidates("In 1999 they sold 12 345 Fiats, 7 a day.\n8\n9")
    assert actual == ["1999", "12", "345", "12 345", "7", "8", "9"]
    assert (
        max(len(candidate.split()) for candidate in extract_candidates("5 " * 40))
        == MAX_ENTITY_TOKENS
    )


def test_ignores_non_pii_numbers(find):
    text = "Version 2.0.\nOn 2024-03-01 at 12:30:00, 1,250,000.00 for 42."
    assert find(f"Licensed under the License, {text}") == []


def test_exact_span_precision_and_recall_on_held_out_entities(find):
    num_correct = num_expected = num_predicted = 0
    for text, spans in generate_annotated_examples(400, seed=99):
        expected = {span[1:] for span in spans}
        predicted = {span[1:] for span in find(text)}
        num_correct = num_correct + len(expected & predicted)
        num_expected = num_expected + len(expected)
        num_predicted = num_predicted + len(predicted)
    assert num_correct / num_expected > 0.93 and num_correct / num_predicted > 0.93


def test_spans_do_not_depend_on_batching(find):
    batch = [text for text, _ in generate_annotated_examples(600, seed=5)] + [
        "",
        "Dr.",
        "Doe 7",
        "\0",
        "1",
    ]
    assert len(list(EntityCandidates(batch).segments())) > 1
    assert find_spans(batch, default_span_model()) == list(map(find, batch))


@pytest.mark.parametrize(("share", "bias"), [(1, 0), (1, -2), (0.3, 0), (0.3, 2)])
def test_decoding_finds_highest_scoring_segmentation(share, bias):
    rng, n_tokens = np.random.default_rng(1), 6
    all_spans = [
        (a, b) for b in range(1, n_tokens + 1) for a in range(max(0, b - 3), b)
    ]

    def enumerate_paths(spans, start):
        if start == n_tokens:
            yield []
            return
        entities = [
            (a, b, label) for (a, b), label in product(spans, (1, 2)) if a == start
        ]
        for segment in [(start, start + 1, 0), *entities]:
            yield from ([segment, *rest] for rest in enumerate_paths(spans, segment[1]))

    def score_path(model, spans, path):
        labels = [0, *(label for _, _, label in path), 0]
        emission_score = sum(
            model.weights[spans.index((a, b)), label] for a, b, label in path if label
        )
        return emission_score + model.transitions[labels[:-1], labels[1:]].sum()

    for _ in range(20):
        spans = [span for span in all_spans if rng.random() < share] or all_spans
        features = np.arange(1, len(spans) + 1)
        model = SemiCrf(
            features, rng.normal(bias, size=(len(spans), 3)), rng.normal(size=(3, 3))
        )
        _, best_path = max(
            (score_path(model, spans, path), path) for path in enumerate_paths(spans, 0)
        )
        lattice = [Segments(*np.array(spans).T, features[None])]
        assert model.decode(lattice) == [segment for segment in best_path if segment[2]]


def test_model_learns_new_format_from_annotations(spark, find):
    rng = random.Random(2)
    spans = [{"kind": "account", "start": 11, "end": 17}]
    rows = [
        (f"the member {rng.randrange(10**5, 10**6)} left", spans) for _ in range(60)
    ]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    trained_finder = make_span_finder(
        fit_span_model(literal_table(spark, [*rows, (None, None)], schema))
    )
    assert find("a member 123456 came") == []
    assert trained_finder("a member 123456 came") == [("account", 9, 15)]


def test_span_offsets_count_code_points_from_document_start(spark):
    rows = [
        (1, "\U0001f600é a@b.co 10.0.0.1"),
        (2, "word " * 50_000 + "+49 30 1234567"),
        *edge_case_rows(),
    ]
    expected = {1: [("email", 3, 9), ("ip", 10, 18)], 2: [("phone", 250_000, 250_014)]}
    actual = find_personal_data(documents(spark, rows)).collect()
    assert canonicalize_rows(
        (row.doc_id, [tuple(span) for span in row.spans]) for row in actual
    ) == canonicalize_rows((doc_id, expected.get(doc_id, [])) for doc_id, _ in rows)
    assert find_personal_data(documents(spark, [])).collect() == []


def test_scans_every_chunk_of_large_partition(spark):
    filler = {doc_id: "é word " * (3000 + doc_id) for doc_id in range(150)}
    docs = documents(
        spark, [(doc_id, f"{text}a@b.co") for doc_id, text in filler.items()], 1
    )
    actual = {
        row.doc_id: [span.start for span in row.spans]
        for row in find_personal_data(docs).collect()
    }
    assert actual == {doc_id: [len(text)] for doc_id, text in filler.items()}
    masked_rows = mask_personal_data(docs).select("doc_id", "text").collect()
    assert all(text == f"{filler[doc_id]}<EMAIL>" for doc_id, text in masked_rows)


def test_masking_replaces_overlapping_spans_once(spark):
    docs = documents(
        spark,
        [(1, "é 10.0.0.1@b.co, or 4111 1111 1111 1111."), (2, None), (3, "v 2.0")],
    )
    masked_df = mask_personal_data(docs)
    assert masked_df.columns == docs.columns
    assert dict(masked_df.select("doc_id", "text").collect()) == {
        1: "é <EMAIL>, or <CARD>.",
        2: "",
        3: "v 2.0",
    }
