"""Text quality classifier: a small MLP over random-indexing word vectors pooled per text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.kernels.arrays import to_lists
from reelwise.llm.corpus import sample_labelled_texts, sanitized_text, select_texts
from reelwise.llm.kernels.ragged import iter_chunks, flatten
from reelwise.llm.kernels.random_indexing import (
    DIMENSIONS,
    NUM_FEATURES,
    NUM_HASH_BUCKETS,
    accumulate_contexts,
    pool_word_vectors,
    compute_word_vectors,
)
from reelwise.llm.network import MlpClassifier, fit_mlp
from reelwise.session import freeing_shuffles
from reelwise.sources.workspace import scratch_scope

MAX_TRAINING_DOCS = 20_000


@dataclass(frozen=True)
class QualityModel:
    """Word ``vectors`` (8 MB regardless of corpus size) and the ``network`` trained on them."""

    vectors: np.ndarray
    network: MlpClassifier

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the calibrated probability that the text is high quality.

        Each row is scored in full and independently, so null ids and duplicate rows pass through
        and identical texts get the same score. A null, empty or blank text scores 0. Other columns
        are ignored, and empty input returns an empty result.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                scores = self._rate(chunk["text"])
                yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

        return select_texts(docs).mapInArrow(score_batches, "doc_id long, score double")

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter ``docs`` to rows that score at least ``threshold``, keeping all columns."""

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                yield chunk.filter(self._rate(chunk["text"]) >= threshold)

        sanitized_docs = docs.withColumn("text", sanitized_text())
        return sanitized_docs.mapInArrow(filter_batches, sanitized_docs.schema)

    def _rate(self, texts: pa.Array) -> np.ndarray:
        features = pool_word_vectors(texts, self.vectors)
        has_words = features[:, -1] > 0
        return np.round(self.network.probabilities(features) * has_words, 9)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = MAX_TRAINING_DOCS,
    seed: int = 42,
) -> QualityModel:
    """Fit word vectors on all ``docs``, then train the network on a labelled sample.

    ``labels`` has ``doc_id`` and ``label``, which is 1 for high-quality texts; null labels are
    ignored. With no labels, every text that contains words scores 0.5.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            features = to_lists(pool_word_vectors(chunk["text"], vectors))
            yield chunk.drop_columns("text").append_column("features", features)

    with freeing_shuffles(docs.sparkSession), scratch_scope(docs.sparkSession):
        vectors = fit_word_vectors(docs)
        sample = sample_labelled_texts(docs, labels, max_training_docs)
        sample = sample.select(
            F.xxhash64("text").alias("lot"), F.col("label").cast("int"), "text"
        )
        examples = sample.mapInArrow(
            extract_features, "lot long, label int, features array<double>"
        )
        examples = examples.toArrow().sort_by("lot")
    inputs = np.asarray(flatten(examples["features"])[0]).reshape(-1, NUM_FEATURES)
    return QualityModel(vectors, fit_mlp(inputs, np.asarray(examples["label"]), seed))


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Compute one word vector per hash bucket from integer sums pre-aggregated per partition."""
    sum_columns = [f"sum_{i}" for i in range(DIMENSIONS + 1)]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((NUM_HASH_BUCKETS, len(sum_columns)), dtype=np.int64)
        for chunk in iter_chunks(batches):
            accumulate_contexts(sums, chunk["text"])
        used_buckets = np.flatnonzero(sums[:, -1])
        yield pa.record_batch(
            [used_buckets, *sums[used_buckets].T], ["slot", *sum_columns]
        )

    schema = ", ".join(f"{name} long" for name in ["slot", *sum_columns])
    partial_sums = (
        select_texts(docs).select("text").mapInArrow(aggregate_partition, schema)
    )
    totals = partial_sums.groupBy("slot").sum(*sum_columns).toArrow()
    sums = np.zeros((NUM_HASH_BUCKETS, len(sum_columns)), dtype=np.int64)
    sums[np.asarray(totals["slot"])] = np.column_stack(totals.columns[1:])
    return compute_word_vectors(sums)
