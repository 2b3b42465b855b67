"""Substring deduplication with a prefix-partitioned suffix tree.

The tree holds the corpus's word-level suffixes, truncated to one window. Deeper edges span more
words, and each edge is encoded as one 64-bit symbol. No task builds the whole tree:

1. Prefixes are counted, and extended for as long as too many suffixes share them.
2. The subtrees below the resulting prefixes are packed into groups that fit in a task's memory, and
   each group is built top-down.
3. An internal node at full depth is a repeated window. Consecutive leaves of such nodes form the
   maximal repeats of a text.

Suffixes with a unique minimiser seed end in a leaf above that depth and are never inserted.
Identical passages are inserted once, weighted by their count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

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
from reelwise.llm.kernels.ragged import is_run_start, iter_chunks, flatten, find_runs
from reelwise.llm.kernels.spans import SPANS_DDL, coverage_mask, mask_to_spans
from reelwise.llm.kernels.words import PhraseHasher, Words, combine_hashes
from reelwise.operators.joins import prepare_skew_join_lookup
from reelwise.session import core_count, freeing_shuffles
from reelwise.sources.workspace import materialize, scratch_scope

TREE_LEVELS = 4
SUFFIXES_PER_GROUP = 250_000
# Keep subtrees much smaller than a group so that hash partitioning balances the groups.
SUBTREES_PER_GROUP = 8
# Maximum number of prefixes extended per level; each one costs 8 bytes in every task.
MAX_FREQUENT_PREFIXES = 4_000_000

_MASK_BITS = 64


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, group_suffixes: int = SUFFIXES_PER_GROUP
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including those within the same text. Returns one row per row of ``docs``: ``doc_id``,
    ``n_words``, ``n_removed``, ``repeats`` (the maximal removed word ranges, end exclusive) and
    ``text`` (the remaining words, joined by single spaces).

    A null or empty text has no words, a text shorter than the window keeps all its words, and long
    texts are not truncated. Rows with a null or duplicate id are treated as ordinary documents, so
    duplicate rows match each other. Other columns are ignored; empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    with freeing_shuffles(spark), scratch_scope(spark) as persist:
        occurrences, passages = _find_candidate_passages(texts, window)
        repeated_suffixes = _find_repeated_suffixes(
            passages.drop("digest"), window, group_suffixes
        )
        repeat_masks = persist(
            _build_repeat_masks(repeated_suffixes, passages, occurrences)
        )
    return join_on_row_key(texts, repeat_masks, "left").mapInArrow(
        partial(_remove_marked, window),
        f"doc_id long, n_words long, n_removed long, repeats {SPANS_DDL}, text string",
    )


@dataclass(frozen=True)
class PrefixPartitioner:
    """Partitions suffixes into subtrees by variable-length prefix.

    ``crowded`` holds, for each level, the sorted prefixes that are too frequent for one subtree.
    """

    window: int
    crowded: tuple[np.ndarray, ...] = ()

    @classmethod
    def of(cls, passages: DataFrame, window: int, limit: int) -> PrefixPartitioner:
        """Extend prefixes shared by more than ``limit`` suffixes, with one aggregation per level."""
        partition = cls(window)
        for _ in partition.depths:
            counts = passages.select("text").mapInArrow(
                partition._count, "prefix long, count long"
            )
            totals = counts.groupBy("prefix").agg(F.sum("count").alias("count"))
            frequent = totals.where(F.col("count") > limit).toArrow()["prefix"]
            if not len(frequent):
                break
            partition = replace(
                partition, crowded=(*partition.crowded, np.sort(frequent))
            )
        return partition

    @property
    def depths(self) -> list[int]:
        """The depths in words at which the tree branches: 1, 3, 11 and 35 for a window of 35."""
        return sorted(
            {round(depth) for depth in np.geomspace(1, self.window, TREE_LEVELS)}
        )

    def spell(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return the row, offset and per-level symbols of each suffix at least one window long."""
        words = Words.of(texts)
        hasher = PhraseHasher(words)
        starts, rows = words.windows(self.window)
        edges = pairwise([0, *self.depths])
        symbols = [
            hasher.at(starts + parent_depth, depth - parent_depth)
            for parent_depth, depth in edges
        ]
        return rows, starts - words.bounds[rows], symbols

    def descend(self, symbols: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's prefix, and the indices of those frequent at every counted level."""
        prefixes = symbols[0].copy()
        unresolved = np.arange(len(symbols[0]))
        for level, frequent in enumerate(self.crowded, start=1):
            current = prefixes[unresolved]
            unresolved = unresolved[
                frequent.take(frequent.searchsorted(current), mode="clip") == current
            ]
            if level < len(symbols):
                extended = combine_hashes(
                    prefixes[unresolved], symbols[level][unresolved]
                )
                prefixes[unresolved] = extended.view(np.int64)
        return prefixes, unresolved

    def _count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, limit=4 << 20):
            prefixes, unresolved = self.descend(self.spell(chunk["text"])[2])
            counts = np.unique(prefixes[unresolved], return_counts=True)
            yield pa.record_batch(list(counts), ["prefix", "count"])


def _find_candidate_passages(
    texts: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return occurrences of passages with repeated seeds, and distinct passages with id and count."""
    with scratch_scope(texts.sparkSession) as persist:
        occurrences = filter_by_repeated_seeds(texts, window).mapInArrow(
            partial(_extract_passages, window),
            f"{ROW_KEY_DDL}, start long, n_windows long, text string",
        )
        occurrences = materialize(
            occurrences.withColumn("digest", F.unhex(F.sha2("text", 256)))
        )
        passages = occurrences.groupBy("digest", "n_windows", "text").count()
        passages = passages.withColumn("passage", F.monotonically_increasing_id())
        return persist(
            occurrences.select(*ROW_KEY_COLUMNS, "start", "digest")
        ), persist(passages)


def _find_repeated_suffixes(
    passages: DataFrame, window: int, group_suffixes: int
) -> DataFrame:
    """Return the ``passage`` and ``offset`` of each suffix below a full-depth internal node."""
    n_suffixes = passages.agg(F.sum("n_windows")).first()[0] or 0
    limit = max(
        1, group_suffixes // SUBTREES_PER_GROUP, n_suffixes // MAX_FREQUENT_PREFIXES
    )
    partition = PrefixPartitioner.of(passages, window, limit)
    groups = max(
        math.ceil(n_suffixes / group_suffixes), core_count(passages.sparkSession)
    )
    serialized = passages.mapInArrow(
        partial(_partition_suffixes, partition, groups), "group long, suffixes binary"
    )
    n_levels = len(partition.depths)
    return group_round_robin(serialized, groups).applyInArrow(
        lambda group: _build_subtrees(group, n_levels), "passage long, offset long"
    )


def _build_repeat_masks(
    suffixes: DataFrame, passages: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Return ``marks`` per row: bitmasks of repeat start positions, relative to word ``first``."""
    bit = F.expr(f"shiftleft(1L, int(offset % {_MASK_BITS}))")
    block = (F.col("offset") - F.col("offset") % _MASK_BITS).alias("block")
    masks = suffixes.groupBy("passage", block).agg(F.bit_or(bit).alias("mask"))
    masks = prepare_skew_join_lookup(
        masks.join(passages.select("passage", "digest"), "passage")
    )
    mask_struct = F.struct((F.col("start") + F.col("block")).alias("first"), "mask")
    return (
        occurrences.join(masks, "digest")
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.collect_set(mask_struct).alias("marks"))
    )


def _extract_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the maximal text spans in which every window has a repeated seed."""
    for chunk in iter_chunks(batches):
        words, anchors, _ = find_repeated_anchors(chunk, window)
        ends = anchors.first_window + anchors.n_windows
        run_starts, run_lengths = find_runs(
            is_run_start(anchors.row, ends - np.cumsum(anchors.n_windows))
        )
        rows, starts = anchors.row[run_starts], anchors.first_window[run_starts]
        n_windows = ends[run_starts + run_lengths - 1] - starts
        yield pa.record_batch(
            {name: chunk[name].take(rows) for name in ROW_KEY_COLUMNS}
            | {
                "start": starts - words.bounds[rows],
                "n_windows": n_windows,
                "text": words.excerpts(starts, n_windows + window - 1),
            }
        )


def _partition_suffixes(
    partition: PrefixPartitioner, groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialise a matrix per group with one column per suffix: passage, offset, weight, symbols."""
    for chunk in iter_chunks(batches):
        rows, offsets, symbols = partition.spell(chunk["text"])
        passage_ids, weights = (
            np.asarray(chunk[name])[rows] for name in ("passage", "count")
        )
        prefixes, unresolved = partition.descend(symbols)
        if len(partition.crowded) == len(symbols):
            # A prefix still frequent at full depth is a known repeat, so its suffixes can go to any group.
            prefixes[unresolved] = combine_hashes(
                passage_ids[unresolved], offsets[unresolved]
            ).view(np.int64)
            weights[unresolved] += 1
        order = np.argsort(prefixes % groups, kind="stable")
        group_ids = prefixes[order] % groups
        group_starts = np.flatnonzero(is_run_start(group_ids))
        suffixes = np.vstack([passage_ids, offsets, weights, *symbols]).take(
            order, axis=1
        )
        buffers = [matrix.tobytes() for matrix in np.hsplit(suffixes, group_starts[1:])]
        yield pa.record_batch({"group": group_ids[group_starts], "suffixes": buffers})


def _build_subtrees(group: pa.Table, n_levels: int) -> pa.Table:
    """Expand the group's subtrees level by level; return the suffixes that never become a leaf."""
    arrays = (
        np.frombuffer(buffer, np.int64) for buffer in group["suffixes"].to_pylist()
    )
    passage_ids, offsets, weights, *symbols = np.hstack(
        [arr.reshape(3 + n_levels, -1) for arr in arrays]
    )
    active = np.arange(len(passage_ids))
    nodes = np.zeros(len(passage_ids), dtype=np.int64)
    for edges in symbols:
        order = np.lexsort((edges[active], nodes))
        active = active[order]
        children = np.cumsum(is_run_start(nodes[order], edges[active]))
        is_internal = (np.bincount(children, weights[active]) > 1)[children]
        active = active[is_internal]
        nodes = children[is_internal]
    active.sort()
    return pa.table({"passage": passage_ids[active], "offset": offsets[active]})


def _remove_marked(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        mask_structs, rows = flatten(chunk["marks"])
        mask_bytes = np.asarray(mask_structs.field("mask")).astype("<i8").view(np.uint8)
        mask_idx, bit_idx = np.divmod(
            np.flatnonzero(np.unpackbits(mask_bytes, bitorder="little")), _MASK_BITS
        )
        starts = (words.bounds[rows] + np.asarray(mask_structs.field("first")))[
            mask_idx
        ] + bit_idx
        is_removed = coverage_mask(starts, starts + window, len(words.starts))
        repeats, n_removed = mask_to_spans(is_removed, words.bounds)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "repeats": repeats,
                "text": words.joined(~is_removed),
            }
        )
