"""Detect and mask personal data (PII) with validated patterns and a semi-Markov CRF.

The patterns match and validate email addresses, IPv4 addresses, card numbers and international
phone numbers, and their spans are always kept. The CRF covers entities that patterns cannot
express: it scores whole candidate spans by their shape and context, and predicts boundaries and
entity kinds jointly. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.corpus import sanitized_text, select_texts
from reelwise.llm.kernels.candidates import TRIGGER_PATTERN, EntityCandidates, Segments
from reelwise.llm.kernels.identifiers import PATTERNS, Span, find_pattern_spans
from reelwise.llm.kernels.ragged import iter_chunks
from reelwise.llm.made_up_identifiers import (
    ENTITY_TEMPLATES,
    generate_annotated_examples,
)
from reelwise.llm.semi_crf import SemiCrf, fit_semi_crf

PATTERN_KINDS = tuple(PATTERNS)
MODEL_KINDS = tuple(ENTITY_TEMPLATES)
NUM_SYNTHETIC_EXAMPLES = 1500
MAX_TRAINING_DOCS = 2000

_LABELS = ("", *MODEL_KINDS)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def fit_span_model(
    annotated: DataFrame | None = None,
    max_training_docs: int = MAX_TRAINING_DOCS,
    seed: int = 42,
) -> SemiCrf:
    """Train on synthetic examples, plus a bounded sample of ``annotated`` texts if provided.

    ``annotated`` has ``text`` and ``spans`` columns. Spans use the format returned by
    ``find_personal_data``, and their kinds must be in ``MODEL_KINDS``.
    """
    examples = list(generate_annotated_examples(NUM_SYNTHETIC_EXAMPLES, seed))
    if annotated is not None:
        sample = annotated.select(sanitized_text().alias("text"), "spans").orderBy(
            F.xxhash64("text")
        )
        examples += sample.limit(max_training_docs).collect()

    def iter_lattices() -> Iterator[tuple[Segments, list[int]]]:
        for text, spans in examples:
            candidates = EntityCandidates([text])
            labels = {
                (0, start, end): _LABELS.index(kind) for kind, start, end in spans or []
            }
            for segments in candidates.segments():
                locations = candidates.locate(segments.starts, segments.ends)
                yield segments, [labels.get(location, 0) for location in locations]

    return fit_semi_crf(iter_lattices(), len(_LABELS), seed)


@cache
def default_span_model() -> SemiCrf:
    """Return the model trained on synthetic examples only. The first call takes a few seconds."""
    return fit_span_model()


def find_personal_data(docs: DataFrame, model: SemiCrf | None = None) -> DataFrame:
    """Return ``doc_id`` and the personal data ``spans`` detected in each text.

    Each span has a ``kind``, and a ``start`` and exclusive ``end`` in code points. Spans are sorted
    by start and then by kind. Model spans use different kinds from pattern spans, and are dropped
    when fully covered by pattern spans.

    Each row is searched in full and independently, so null ids and duplicate rows pass through. A
    null or empty text has no spans. Other columns are ignored, and empty input returns an empty
    result.
    """
    model = model or default_span_model()

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            spans = pa.array(find_spans(_prefilter_texts(chunk), model), _SPANS_TYPE)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "spans": spans})

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return select_texts(docs).mapInArrow(search_batches, schema)


def mask_personal_data(docs: DataFrame, model: SemiCrf | None = None) -> DataFrame:
    """Replace each detected span in ``text`` with a tag like ``<IP>``, keeping all rows and columns.

    Overlapping spans are merged under the first span's tag. A null text becomes an empty string.
    """
    model = model or default_span_model()

    def mask_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            masked = map(
                _mask_spans,
                chunk["text"].to_pylist(),
                find_spans(_prefilter_texts(chunk), model),
            )
            masked = pa.array(masked, chunk["text"].type)
            yield chunk.set_column(chunk.schema.get_field_index("text"), "text", masked)

    sanitized_docs = docs.withColumn("text", sanitized_text())
    return sanitized_docs.mapInArrow(mask_batches, sanitized_docs.schema)


def find_spans(texts: Sequence[str], model: SemiCrf) -> list[list[Span]]:
    """Return all spans of each text. Results do not depend on the other texts in the batch."""
    candidates = EntityCandidates(texts)
    predictions = [[] for _ in texts]
    entities = np.array(model.decode(candidates.segments()), dtype=np.int64)
    starts, ends, labels = entities.reshape(-1, 3).T
    for (row, start, end), label in zip(candidates.locate(starts, ends), labels):
        predictions[row].append((_LABELS[label], start, end))
    return [
        _merge_pattern_spans(text, spans) if text else []
        for text, spans in zip(texts, predictions)
    ]


def _merge_pattern_spans(text: str, model_spans: list[Span]) -> list[Span]:
    spans = find_pattern_spans(text)
    is_matched = bytearray(len(text))
    kinds = PATTERN_KINDS + MODEL_KINDS
    for _, start, end in spans:
        is_matched[start:end] = b"\1" * (end - start)
    spans += [
        (kind, start, end)
        for kind, start, end in model_spans
        if not all(is_matched[start:end])
    ]
    return sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))


def _prefilter_texts(chunk: pa.RecordBatch) -> list[str]:
    """Return the texts, replacing those that do not match ``TRIGGER_PATTERN`` with empty strings."""
    has_trigger = pc.match_substring_regex(chunk["text"], TRIGGER_PATTERN)
    return pc.if_else(has_trigger, chunk["text"], "").to_pylist()


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
