"""Find the minimiser seeds that occur more than once in a corpus.

A word window can only repeat if its seed does, and there is about one seed per twelve words.
Counting seeds first keeps texts without repeats out of the expensive shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.corpus import ROW_KEY_COLUMNS, ROW_KEY_DDL, join_with_bitmap_filter
from reelwise.llm.kernels.minimisers import Anchors, find_anchors
from reelwise.llm.kernels.ragged import to_list_array, iter_chunks, flatten
from reelwise.llm.kernels.words import Words, combine_hashes
from reelwise.operators.joins import prepare_skew_join_lookup
from reelwise.sources.workspace import materialize


def filter_by_repeated_seeds(keyed_texts: DataFrame, window: int) -> DataFrame:
    """Keep the texts that contain a repeated seed.

    Adds a ``seeds`` column with each text's repeated seeds and their corpus-wide counts.
    """
    seed_lists = keyed_texts.mapInArrow(
        partial(_extract_seeds, window), f"{ROW_KEY_DDL}, seeds array<long>"
    )
    seeds = materialize(seed_lists).select(
        *ROW_KEY_COLUMNS, F.explode("seeds").alias("seed")
    )
    repeated = prepare_skew_join_lookup(
        seeds.groupBy("seed").count().where("count > 1")
    )
    by_row = seeds.join(repeated, "seed").groupBy(*ROW_KEY_COLUMNS)
    row_seeds = materialize(
        by_row.agg(F.collect_set(F.struct("seed", "count")).alias("seeds"))
    )
    return join_with_bitmap_filter(keyed_texts, row_seeds)


def find_repeated_anchors(
    chunk: pa.RecordBatch, window: int
) -> tuple[Words, Anchors, np.ndarray]:
    """Return a chunk's words, the anchors of its repeated seeds, and each anchor's seed count.

    ``chunk`` holds rows produced by ``filter_by_repeated_seeds``.
    """
    words = Words.of(chunk["text"])
    anchors = find_anchors(words, window)
    seeds, row_idx = flatten(chunk["seeds"])
    repeated_keys = pa.array(combine_hashes(row_idx, np.asarray(seeds.field("seed"))))
    match_idx = pc.index_in(combine_hashes(anchors.row, anchors.seed), repeated_keys)
    counts = seeds.field("count").take(match_idx.drop_null())
    return words, anchors.where(np.asarray(match_idx.is_valid())), np.asarray(counts)


def _extract_seeds(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        anchors = find_anchors(Words.of(chunk["text"]), window)
        # Two occurrences are enough to detect a repeat, so repetitive texts need not emit more.
        anchors = anchors.where(anchors.echo < 2)
        seeds = to_list_array(anchors.seed, anchors.row, len(chunk))
        yield chunk.select(ROW_KEY_COLUMNS).append_column("seeds", seeds)
