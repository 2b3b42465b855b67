"""Deduplicate long passages with a sparse suffix array.

Only suffixes at minimiser positions are sampled. Identical word windows select the same position,
so no duplicate is missed. Each sampled suffix is shuffled, along with the words of the windows that
selected it, to a bucket keyed by its leading words (the seed). Within each bucket, suffixes are
sorted, neighbours are compared word by word, and matches are extended in both directions.

Very frequent seeds are salted across multiple buckets to avoid skew. The first occurrences found in
each of those buckets are then compared in a second pass, using 128-bit fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.anchors import find_repeated_anchors, filter_by_repeated_seeds
from reelwise.llm.corpus import (
    ROW_KEY_COLUMNS,
    ROW_KEY_DDL,
    join_on_row_key,
    select_keyed_texts,
)
from reelwise.llm.grouping import group_round_robin
from reelwise.llm.kernels.ragged import (
    to_string_array,
    lengths_to_bounds,
    is_run_start,
    iter_chunks,
    flatten,
    find_runs,
    to_byte_buffer,
)
from reelwise.llm.kernels.spans import SPANS_DDL, coverage_mask, mask_to_spans
from reelwise.llm.kernels.suffix_array import find_duplicate_windows
from reelwise.llm.kernels.words import PhraseHasher, Words
from reelwise.operators.joins import prepare_skew_join_lookup
from reelwise.session import core_count, freeing_shuffles
from reelwise.sources.workspace import materialize, scratch_scope

SUFFIXES_PER_BUCKET = 10_000
# Limit each seed to a small fraction of a bucket so that hash partitioning stays balanced.
SEEDS_PER_BUCKET = 32

_RANGE_COLUMNS = (*ROW_KEY_COLUMNS, "start", "end")
_RANGE_DDL = f"{ROW_KEY_DDL}, start long, end long"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, bucket_suffixes: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Find repeated passages of at least ``min_words`` words and keep only the first occurrence.

    Words are split on ASCII whitespace and compared without normalisation. The first occurrence is
    the one with the smallest id, then position. Returns one row per row of ``docs``: ``doc_id``,
    ``n_words``, ``repeats`` (maximal word ranges in repeated passages, end exclusive),
    ``n_repeated`` (words in those ranges), ``n_removed`` (words in later occurrences) and ``text``,
    with the removed words and their trailing whitespace deleted but otherwise unchanged.

    A null text is treated as empty, a text shorter than ``min_words`` is unchanged, and long texts
    are searched in full. Null ids sort last, and rows that share an id are separate documents.
    Exact duplicate rows count as later occurrences of each other, so deduplicate them first to keep
    one. Other columns are ignored, and empty input returns an empty result.
    """
    if min_words < 2:
        raise ValueError("A passage has at least two words.")
    spark = docs.sparkSession
    keyed_docs = select_keyed_texts(docs)
    with freeing_shuffles(spark), scratch_scope(spark) as persist_result:
        suffixes = filter_by_repeated_seeds(keyed_docs, min_words).mapInArrow(
            partial(_sample_suffixes, min_words),
            f"{_RANGE_DDL}, seed long, count long, lead long, context string",
        )
        suffixes = materialize(suffixes)
        matches = _find_repeated_ranges(
            suffixes.where("seed IS NOT NULL"), min_words, bucket_suffixes
        )
        periodic_repeats = suffixes.where("seed IS NULL").select(
            *_RANGE_COLUMNS, F.lit(True).alias("is_later")
        )
        grouped = matches.unionByName(periodic_repeats).groupBy(*ROW_KEY_COLUMNS)
        ranges = F.collect_set(F.struct("start", "end", "is_later"))
        ranges_by_doc = persist_result(grouped.agg(ranges.alias("found")))
    return join_on_row_key(keyed_docs, ranges_by_doc, "left").mapInArrow(
        _remove_ranges,
        "doc_id long, n_words long, n_repeated long, n_removed long, "
        f"repeats {SPANS_DDL}, text string",
    )


def _find_repeated_ranges(
    suffixes: DataFrame, window: int, bucket_suffixes: int
) -> DataFrame:
    """Return the repeated word ranges, with ``is_later`` set on all but the first occurrence."""
    n_buckets = max(
        math.ceil(suffixes.count() / bucket_suffixes), core_count(suffixes.sparkSession)
    )
    n_salts = F.ceil(F.col("count") / max(1, bucket_suffixes // SEEDS_PER_BUCKET))
    salt = F.pmod(F.xxhash64("row_key", "start"), n_salts)
    bucketed = suffixes.withColumns(
        {"group": F.pmod(F.xxhash64("seed", salt), n_buckets), "is_salted": n_salts > 1}
    )
    bucket_ranges = group_round_robin(
        bucketed.drop("seed", "count", "end"), n_buckets
    ).applyInArrow(
        lambda bucket: _find_repeats_in_bucket(bucket, window),
        f"{_RANGE_DDL}, is_repeated boolean, is_later boolean, head long, tail long",
    )
    bucket_ranges = materialize(bucket_ranges)

    unresolved = bucket_ranges.where("head IS NOT NULL")
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), *ROW_KEY_COLUMNS, "start")
    fingerprints = unresolved.groupBy("head", "tail")
    fingerprints = fingerprints.agg(
        F.min(sort_key).alias("earliest"), F.count("*").alias("count")
    )
    resolved = unresolved.join(
        prepare_skew_join_lookup(fingerprints.where("count > 1")), ["head", "tail"]
    )
    resolved = resolved.select(
        *_RANGE_COLUMNS, (sort_key != F.col("earliest")).alias("is_later")
    )
    return (
        bucket_ranges.where("is_repeated")
        .select(*_RANGE_COLUMNS, "is_later")
        .unionByName(resolved)
    )


def _sample_suffixes(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes at repeated seeds, with the words of their windows as ``context``.

    In periodic text, only the first two periods are sampled. The rest are emitted as ranges with a
    null seed and empty context.
    """
    for chunk in iter_chunks(batches):
        words, anchors, counts = find_repeated_anchors(chunk, window)
        is_periodic = anchors.echo > 1
        ends = anchors.first_window + anchors.n_windows
        gaps = ends - np.cumsum(anchors.n_windows)
        run_starts, run_lengths = find_runs(
            is_run_start(anchors.row, gaps, is_periodic) | ~is_periodic
        )
        sampled, is_periodic = anchors.where(run_starts), is_periodic[run_starts]
        n_words = ends[run_starts + run_lengths - 1] - sampled.first_window + window - 1
        starts = sampled.first_window - words.bounds[sampled.row]
        yield pa.record_batch(
            {name: chunk[name].take(sampled.row) for name in ROW_KEY_COLUMNS}
            | {
                "start": starts,
                "end": starts + n_words,
                "seed": pa.array(sampled.seed, mask=is_periodic),
                "count": counts[run_starts],
                "lead": sampled.position - sampled.first_window,
                "context": words.excerpts(
                    sampled.first_window, np.where(is_periodic, 0, n_words)
                ),
            }
        )


def _find_repeats_in_bucket(bucket: pa.Table, window: int) -> pa.Table:
    """Return the bucket's repeated ranges, plus one row per window needing a cross-bucket check."""
    bucket = bucket.sort_by(
        [(name, "ascending") for name in (*ROW_KEY_COLUMNS, "start")]
    )
    words = Words.of(bucket["context"].combine_chunks())
    seed_offsets = np.asarray(bucket["lead"])
    rows, window_starts, is_repeated, is_later = find_duplicate_windows(
        words, seed_offsets, window
    )
    is_unresolved = np.asarray(bucket["is_salted"])[rows] & ~is_later
    run_starts, run_lengths = find_runs(
        is_run_start(rows, is_repeated, is_later) | is_unresolved
    )
    keep_mask = (is_repeated | is_unresolved)[run_starts]
    run_starts = run_starts[keep_mask]
    run_lengths = run_lengths[keep_mask]

    rows, window_starts, is_resolved = (
        rows[run_starts],
        window_starts[run_starts],
        ~is_unresolved[run_starts],
    )
    starts = np.asarray(bucket["start"])[rows] + window_starts - words.bounds[rows]
    hasher = PhraseHasher(words)
    half_window = window // 2
    return pa.table(
        {name: bucket[name].take(rows) for name in ROW_KEY_COLUMNS}
        | {
            "start": starts,
            "end": starts + run_lengths + window - 1,
            "is_repeated": is_repeated[run_starts],
            "is_later": is_later[run_starts],
            "head": pa.array(hasher.at(window_starts, half_window), mask=is_resolved),
            "tail": pa.array(
                hasher.at(window_starts + half_window, window - half_window),
                mask=is_resolved,
            ),
        }
    )


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        ranges, rows = flatten(chunk["found"])
        starts, ends = (
            words.bounds[rows] + np.asarray(ranges.field(name))
            for name in ("start", "end")
        )
        is_later = np.asarray(ranges.field("is_later"))
        repeats, n_repeated = mask_to_spans(
            coverage_mask(starts, ends, len(words.starts)), words.bounds
        )
        starts, ends, rows = starts[is_later], ends[is_later], rows[is_later]
        _, n_removed = mask_to_spans(
            coverage_mask(starts, ends, len(words.starts)), words.bounds
        )

        data, bounds = to_byte_buffer(chunk["text"])
        byte_ends = np.minimum(
            np.append(words.starts, len(data))[ends], bounds[rows + 1]
        )
        keep_mask = ~coverage_mask(words.starts[starts], byte_ends, len(data))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_repeated": n_repeated,
                "n_removed": n_removed,
                "repeats": repeats,
                "text": to_string_array(
                    data[keep_mask], lengths_to_bounds(keep_mask)[bounds]
                ),
            }
        )
