"""Toxicity scoring that is robust to leetspeak, spaced-out letters and repetition.

A character language model is fitted on the whole corpus. Each text is Viterbi-decoded under that
model and a noisy channel (``kernels.channel``), and the decoded text is scored by a noisy-OR model:
every occurrence of a learnt feature (a *cue*), either a word or a word prefix, makes the text toxic
with some probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.corpus import sample_labelled_texts, select_texts
from reelwise.llm.kernels.channel import (
    CONTEXTS,
    SYMBOLS,
    NoisyChannelDecoder,
    count_ngrams,
    compute_symbol_costs,
    build_symbol_table,
)
from reelwise.llm.kernels.ragged import (
    to_list_array,
    lengths_to_bounds,
    iter_chunks,
    concat_ranges,
)
from reelwise.llm.kernels.words import LETTER_TABLE, Words, hash_spans, mix64
from reelwise.llm.noisy_or import fit_noisy_or
from reelwise.sources.workspace import materialize, scratch_scope

MAX_TRAINING_DOCS = 20_000
PREFIX_BYTES = range(4, 10)

_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR toxicity classifier.

    ``costs`` is the character model, ``cues`` the feature hashes and ``chances`` their
    probabilities. ``leak`` is the probability that a text with no features is toxic.
    """

    costs: np.ndarray
    cues: np.ndarray
    chances: np.ndarray
    leak: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the toxicity probability ``score`` and the feature count ``n_cues``.

        Rows are scored independently and in full, so null ids and duplicate rows pass through and
        identical texts get the same score. A null or empty text has no features and gets the lowest
        score. Other columns are ignored, and empty input gives an empty result.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            decoder = NoisyChannelDecoder(self.costs)
            for chunk in iter_chunks(batches, limit=_CHUNK_BYTES):
                rows, feature_idx = _find_feature_occurrences(
                    decoder.restore(chunk["text"]), self.cues
                )
                log_prob_clean = np.bincount(
                    rows, np.log1p(-self.chances)[feature_idx], len(chunk)
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "score": 1 - (1 - self.leak) * np.exp(log_prob_clean),
                        "n_cues": np.bincount(rows, minlength=len(chunk)),
                    }
                )

        return select_texts(docs).mapInArrow(
            score_batches, "doc_id long, score double, n_cues long"
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_docs: int = MAX_TRAINING_DOCS
) -> ToxicityModel:
    """Fit the character model on all ``docs``, and learn features from a sample of the ``labels``.

    ``labels`` has ``doc_id`` and ``label``, which is 1 for toxic texts; null labels are ignored.
    """
    costs = fit_character_model(docs)
    with scratch_scope(docs.sparkSession):
        sample = materialize(
            deobfuscate(sample_labelled_texts(docs, labels, max_training_docs), costs)
        )
        label_counts = dict(sample.groupBy("label").count().collect())
        candidates = _find_candidate_features(
            sample, label_counts.get(1, 0), label_counts.get(0, 0)
        )
        features = np.asarray(candidates["cue"])

        def count_doc_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                rows, feature_idx = _find_feature_occurrences(chunk["text"], features)
                entries, counts = np.unique(
                    rows * len(features) + feature_idx, return_counts=True
                )
                rows, feature_idx = np.divmod(entries, max(1, len(features)))
                feature_idx = feature_idx.astype(np.int32)
                counts = counts.astype(np.int32)
                entries = pa.StructArray.from_arrays(
                    [feature_idx, counts], ["cue", "count"]
                )
                yield pa.record_batch(
                    {"cues": to_list_array(entries, rows, len(chunk))}
                )

        toxic_docs = sample.where("label = 1")
        toxic_docs = toxic_docs.mapInArrow(
            count_doc_features, "cues array<struct<cue: int, count: int>>"
        ).toArrow()
    probs, leak = fit_noisy_or(
        toxic_docs["cues"], np.asarray(candidates["clean"]), label_counts.get(0, 0)
    )
    return ToxicityModel(costs, features[probs > 0], probs[probs > 0], leak)


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character n-gram model on all texts and return its costs; the alphabet bounds its size."""

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        symbol_table = build_symbol_table()
        counts = np.zeros(CONTEXTS * SYMBOLS, dtype=np.int64)
        for chunk in iter_chunks(batches):
            counts += count_ngrams(chunk["text"], symbol_table)
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    ngram_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_partition_ngrams, "gram long, count long")
    )
    totals = ngram_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    return compute_symbol_costs(
        np.bincount(totals["gram"], totals["count"], CONTEXTS * SYMBOLS)
    )


def deobfuscate(df: DataFrame, costs: np.ndarray) -> DataFrame:
    """Decode the ``text`` column under a character model; nulls become empty strings."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = NoisyChannelDecoder(costs)
        for chunk in iter_chunks(batches, limit=_CHUNK_BYTES):
            decoded = decoder.restore(chunk["text"].fill_null(""))
            yield chunk.set_column(
                chunk.schema.get_field_index("text"), "text", decoded
            )

    return df.mapInArrow(decode_batches, df.schema)


def _extract_word_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's row and vocabulary id, and the zero-padded feature hashes of each id."""
    words = Words.of(texts, LETTER_TABLE)
    encoded = pa.array(words.hashes()).dictionary_encode()
    word_ids = np.asarray(encoded.indices)
    example_idx = np.zeros(len(encoded.dictionary), dtype=np.int64)
    example_idx[word_ids] = np.arange(len(word_ids))
    starts = words.starts[example_idx]
    lengths = words.ends[example_idx] - words.starts[example_idx]
    prefix_hashes = [
        hash_spans(words.data, starts, np.minimum(lengths, size)) * (lengths >= size)
        for size in PREFIX_BYTES
    ]
    word_features = np.column_stack(
        [mix64(np.asarray(encoded.dictionary)), *prefix_hashes]
    )
    return words.owners(), word_ids, word_features.view(np.int64)


def _find_feature_occurrences(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and feature index of every occurrence of one of the ``features``."""
    rows, word_ids, word_features = _extract_word_features(texts)
    feature_idx = np.asarray(
        pc.index_in(word_features.ravel(), pa.array(features)).fill_null(-1)
    )
    counts = (feature_idx >= 0).reshape(word_features.shape).sum(axis=1)
    hits = np.flatnonzero(counts[word_ids])
    rows, word_ids = rows[hits], word_ids[hits]
    positions = concat_ranges(lengths_to_bounds(counts)[word_ids], counts[word_ids])
    return np.repeat(rows, counts[word_ids]), feature_idx[feature_idx >= 0][positions]


def _find_candidate_features(sample: DataFrame, n_toxic: int, n_clean: int) -> pa.Table:
    """Return features associated with toxicity, strongest first, with their ``clean`` text counts.

    Features with the same count in each toxic text and across the clean texts are indistinguishable
    to the model, so they are deduplicated. They share a 64-bit fingerprint: ``low`` and ``high``,
    the two halves of the toxic text's hash, each summed over the feature's occurrences.
    """

    def compute_feature_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            rows, word_ids, word_features = _extract_word_features(chunk["text"])
            is_toxic = np.asarray(chunk["label"])[rows] == 1
            distinct_pairs = np.asarray(
                pc.unique((rows * len(word_features) + word_ids)[is_toxic])
            )
            toxic_count = np.bincount(
                distinct_pairs % max(1, len(word_features)),
                minlength=len(word_features),
            )
            clean_count = np.bincount(word_ids[~is_toxic], minlength=len(word_features))
            hash_halves = (
                np.asarray(chunk["hash"]).view(np.int32).reshape(-1, 2).astype(np.int64)
            )
            hash_sums = np.zeros((len(word_features), 2), dtype=np.int64)
            np.add.at(hash_sums, word_ids[is_toxic], hash_halves[rows[is_toxic]])
            word_idx, feature_type = np.nonzero(word_features)
            stats = [
                column[word_idx] for column in (toxic_count, clean_count, *hash_sums.T)
            ]
            yield pa.record_batch(
                [word_features[word_idx, feature_type], *stats], ["cue", *stat_cols]
            )

    stat_cols = ["toxic", "clean", "low", "high"]
    schema = ", ".join(f"{name} long" for name in ["cue", *stat_cols])
    feature_stats = sample.withColumn("hash", F.xxhash64("text")).mapInArrow(
        compute_feature_stats, schema
    )
    feature_stats = feature_stats.groupBy("cue").agg(
        *(F.sum(name).alias(name) for name in stat_cols)
    )
    base_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    rate = (toxic_count + base_rate) / (toxic_count + clean_count + 1)
    log_likelihood_ratio = toxic_count * F.log(rate / base_rate) + clean_count * F.log(
        (1 - rate) / (1 - base_rate)
    )
    predictive = feature_stats.where(
        (toxic_count > 1) & (rate > (1 + 2 * base_rate) / 3)
    )
    deduplicated = predictive.groupBy(*stat_cols).agg(F.min("cue").alias("cue"))
    candidates = deduplicated.select(
        "cue", "clean", log_likelihood_ratio.alias("evidence")
    ).toArrow()
    return candidates.sort_by([("evidence", "descending"), ("cue", "ascending")])
