"""A size-aware exact Jaccard similarity join over word shingles.

With shingles sorted rarest first, two similar sets share one shingle in a short prefix, and two in
a slightly longer prefix. Small sets use all shingle pairs in that prefix as signatures, which are
highly selective. Large sets would generate too many pairs, so they use an inverted index of single
shingles. The size boundary between the two is chosen to minimise the estimated total cost.

Sets that share a signature are never expanded into candidate pairs. Instead they are grouped under
their smallest member (the *leader*), each leader's *neighbourhood* is compared in bounded tiles,
and each tile emits a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.components import connected_components
from reelwise.llm.corpus import (
    ROW_KEY_COLUMNS,
    ROW_KEY_DDL,
    join_with_bitmap_filter,
    select_keyed_texts,
)
from reelwise.llm.grouping import group_round_robin
from reelwise.llm.kernels.ragged import lengths_to_bounds, iter_chunks, concat_ranges
from reelwise.llm.kernels.shingles import find_links_in_tile, build_shingle_sets
from reelwise.llm.kernels.words import mix64
from reelwise.operators.joins import prepare_skew_join_lookup
from reelwise.session import core_count, freeing_shuffles
from reelwise.sources.workspace import materialize, scratch_scope

SLICE_SETS = 400
SLICE_SHINGLES = 400_000
# Shuffling one row costs about as much as scanning this many posting list entries inside a tile.
ROW_COST = 50

_SIZE_CLASS_RATIO = 1.1
_SLICES_PER_TASK = 3
_SETS_DDL = f"{ROW_KEY_DDL}, set_key long, size long, shingles array<long>"


def find_near_duplicates(
    docs: DataFrame, n: int = 5, percent: int = 80, size_boundary: int | None = None
) -> DataFrame:
    """Cluster documents whose ``n``-word shingle sets have Jaccard similarity >= ``percent``.

    Text is ASCII-lowercased and split on ASCII whitespace; a text of fewer than ``n`` words is a
    single shingle. Sets below ``size_boundary`` are treated as small. It is chosen by a cost model
    unless given, and never affects the result. Returns one row per row of ``docs`` with ``doc_id``,
    ``row_key``, ``n_shingles``, ``component_id`` (the smallest id in the connected component),
    ``component_size``, and ``kept``, which marks the row with that id.

    Null, empty and blank texts match nothing, and long texts are not truncated. Rows with a null or
    duplicate id are separate documents; a component with only null ids has a null ``component_id``.
    Duplicate rows are each returned. Other columns are ignored, and empty input gives an empty
    result.
    """
    if n < 1 or not 50 < percent <= 100:
        raise ValueError(
            "Shingles need a word, and the similarity must lie in (50, 100] percent."
        )
    spark = docs.sparkSession
    keyed_texts = select_keyed_texts(docs)
    with freeing_shuffles(spark), scratch_scope(spark) as keep:
        members, candidates = _prefilter_sets(keyed_texts, n, percent)
        sets = _sort_shingles_by_frequency(
            join_with_bitmap_filter(keyed_texts, candidates), n, percent
        )
        if size_boundary is None:
            size_boundary = choose_size_boundary(sets, percent)
        neighbours = _build_neighbourhoods(
            _build_signatures(sets, percent, size_boundary)
        )
        return keep(
            _label_components(members, _find_components(neighbours, sets, percent))
        )


def choose_size_boundary(sets: DataFrame, percent: int) -> int:
    """Return the set size from which scanning posting lists is cheaper than enumerating pairs."""
    num_sets = max(1, sets.count())
    frequencies = _filter_prefix("holders", percent, 2)
    num_postings = F.aggregate(
        frequencies, F.lit(0.0), lambda total, count: total + count - 1
    )
    num_pairs = F.size(frequencies).cast("double") * (F.size(frequencies) - 1) / 2
    costs = sets.groupBy(
        F.floor(F.log(_SIZE_CLASS_RATIO, "size")).alias("size_class")
    ).agg(
        F.max("size").alias("largest"),
        F.sum(
            ROW_COST * num_pairs + num_postings * num_postings / (2 * num_sets)
        ).alias("as_small"),
        F.sum(ROW_COST * (F.size(frequencies) - 1) + num_postings).alias("as_large"),
    )
    size_classes = sorted(costs.collect())
    savings = np.cumsum([0, *(row.as_large - row.as_small for row in size_classes)])
    return [0, *(row.largest + 1 for row in size_classes)][savings.argmax()]


def _max_missing_shingles(percent: int) -> Column:
    """Return the maximum number of a set's shingles that a matching set can lack."""
    return F.floor(F.col("size") * (100 - percent) / 100)


def _filter_prefix(column: str, percent: int, shared: int) -> Column:
    """Return the prefix of ``column`` that has at least ``shared`` shingles of any matching set."""
    num_unique = F.col("size") - F.size(column)
    return F.slice(
        column, 1, (_max_missing_shingles(percent) + shared - num_unique).cast("int")
    )


def _prefilter_sets(
    keyed_texts: DataFrame, n: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their ``set_key`` and ``size``, and one row per set that may match.

    Under any global shingle order, the first few shingles that two matching sets share fall in the
    prefixes of both. This pass therefore counts only prefix shingles, and prunes sets whose prefix
    shares too few.
    """
    with scratch_scope(keyed_texts.sparkSession) as keep:
        prefixes = materialize(
            keyed_texts.mapInArrow(
                partial(_extract_prefixes, n, percent), f"{_SETS_DDL}, spare long"
            )
        )
        postings = prefixes.select("set_key", F.explode("shingles").alias("shingle"))
        postings = postings.groupBy("shingle").agg(
            F.min("set_key").alias("set_key"), F.max("set_key").alias("last_key")
        )
        unique_counts = postings.where("set_key = last_key").groupBy("set_key").count()
        sets = prefixes.where("size > 1").groupBy("set_key", "spare")
        sets = sets.agg(F.min(F.struct(*ROW_KEY_COLUMNS)).alias("row")).join(
            unique_counts, "set_key", "left"
        )
        candidates = sets.where("coalesce(count, 0) <= spare").select("row.*")
        return keep(prefixes.drop("shingles")), keep(candidates)


def _sort_shingles_by_frequency(
    keyed_texts: DataFrame, n: int, percent: int
) -> DataFrame:
    """Return each set's shared ``shingles``, rarest first, and their frequencies (``holders``)."""
    with scratch_scope(keyed_texts.sparkSession) as keep:
        sets = materialize(
            keyed_texts.mapInArrow(partial(_compute_shingle_sets, n), _SETS_DDL).drop(
                *ROW_KEY_COLUMNS
            )
        )
        postings = sets.select(
            "set_key", "size", F.explode("shingles").alias("shingle")
        )
        shared = materialize(postings.groupBy("shingle").count().where("count > 1"))
        ranked = F.sort_array(F.collect_list(F.struct("count", "shingle")))
        sets = (
            postings.join(shared, "shingle")
            .groupBy("set_key", "size")
            .agg(ranked.alias("ranked"))
        )
        sets = sets.where(
            F.col("size") - F.size("ranked") <= _max_missing_shingles(percent)
        )
        columns = (
            "set_key",
            "size",
            "ranked.shingle AS shingles",
            "ranked.count AS holders",
        )
        return keep(sets.selectExpr(*columns))


def _build_signatures(sets: DataFrame, percent: int, size_boundary: int) -> DataFrame:
    """Emit shingle pairs for small sets, and shingles for large sets and their possible matches."""
    is_small = F.col("size") < size_boundary
    prefix = F.col("rarest")

    def hash_pairs(first: Column, index: Column) -> Column:
        return F.transform(
            F.slice(prefix, 1, index), lambda second: F.xxhash64(first, second)
        )

    small_sets = sets.where(is_small).withColumn(
        "rarest", _filter_prefix("shingles", percent, 2)
    )
    pairs = F.explode(F.flatten(F.transform(prefix, hash_pairs)))
    indexed_sets = sets.where(100 * F.col("size") >= percent * size_boundary)
    postings = indexed_sets.select(
        "set_key", "size", F.explode(_filter_prefix("shingles", percent, 1)), ~is_small
    )
    signatures = small_sets.select("set_key", "size", pairs, F.lit(True)).union(
        postings
    )
    return signatures.toDF("set_key", "size", "signature", "seeks")


def _build_neighbourhoods(signatures: DataFrame) -> DataFrame:
    """Return distinct ``leader`` and ``set_key`` pairs, with each leader's number of ``slices``."""
    blocks = signatures.groupBy("signature").agg(
        F.min("set_key").alias("leader"),
        ((F.count("*") > 1) & F.bool_or("seeks")).alias("matters"),
    )
    weight = F.greatest(
        F.lit(1 / SLICE_SETS), F.least(F.col("size") / SLICE_SHINGLES, F.lit(1))
    )
    neighbours = signatures.join(
        prepare_skew_join_lookup(blocks.where("matters")), "signature"
    )
    neighbours = neighbours.select(
        "leader", "set_key", weight.alias("weight")
    ).distinct()
    neighbours = materialize(neighbours)
    slice_counts = neighbours.groupBy("leader").agg(
        F.ceil(F.sum("weight")).alias("slices")
    )
    return materialize(
        neighbours.join(prepare_skew_join_lookup(slice_counts), "leader")
    )


def _find_components(neighbours: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the connected components of the sets as ``node`` and ``root``.

    A neighbourhood too large for one tile is hash-partitioned into slices twice, which connects a
    large cluster of near duplicates with linear work. Only the sets outside its largest component
    are then compared with all the others.
    """

    def find_edges(assignments: DataFrame) -> DataFrame:
        total_weight = assignments.agg(F.sum("weight")).first()[0] or 0
        num_groups = max(
            math.ceil(total_weight / _SLICES_PER_TASK),
            core_count(assignments.sparkSession),
        )
        assignments = assignments.select("leader", "tile", "set_key").hint("merge")
        tiles = assignments.join(sets.drop("holders"), "set_key")
        tiles = tiles.withColumn(
            "group", F.pmod(F.xxhash64("leader", "tile"), F.lit(num_groups))
        )
        forests = group_round_robin(tiles, num_groups, "leader", "tile").applyInArrow(
            lambda tile: find_links_in_tile(tile, percent), "node long, root long"
        )
        return materialize(forests)

    pass_id = F.explode(F.sequence(F.lit(1), F.least(F.col("slices"), F.lit(2))))
    tile_id = F.array("deal", F.pmod(F.xxhash64("deal", "set_key"), "slices"))
    tiled = neighbours.withColumn("deal", pass_id).withColumn("tile", tile_id)
    roots = connected_components(find_edges(tiled))
    oversized = neighbours.where("slices > 1")
    if oversized.isEmpty():
        return roots
    return connected_components(
        roots.unionByName(
            find_edges(_tile_unmatched_sets(_with_roots(oversized, roots)))
        )
    )


def _tile_unmatched_sets(crowded: DataFrame) -> DataFrame:
    """Build tiles that pair each slice of unmatched sets with every slice of its neighbourhood.

    A set is unmatched if it lies outside the neighbourhood's largest component (``core``).
    """
    component_weights = crowded.groupBy("leader", "root").agg(
        F.sum("weight").alias("weight")
    )
    slice_counts = component_weights.groupBy("leader").agg(
        F.max_by("root", F.struct("weight", "root")).alias("core"),
        F.ceil(F.max("weight")).alias("core_slices"),
        F.ceil(F.sum("weight") - F.max("weight")).alias("stray_slices"),
    )
    assignments = crowded.join(
        materialize(slice_counts.where("stray_slices > 0")), "leader"
    )
    unmatched_slices = F.col("stray_slices")
    in_core = F.col("root") == F.col("core")
    set_hash = F.xxhash64("set_key")
    slice_id = F.when(
        in_core, unmatched_slices + F.pmod(set_hash, "core_slices")
    ).otherwise(F.pmod(set_hash, unmatched_slices))
    num_tiles = F.when(in_core, unmatched_slices).otherwise(
        unmatched_slices + F.col("core_slices")
    )
    assignments = assignments.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    return assignments.withColumn("tile", F.sort_array(F.array(slice_id, "other")))


def _with_roots(sets: DataFrame, roots: DataFrame) -> DataFrame:
    joined = sets.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
    return joined.withColumn("root", F.coalesce("root", "set_key"))


def _label_components(members: DataFrame, roots: DataFrame) -> DataFrame:
    node_key = F.when(F.col("size") == 0, F.col("row_key")).otherwise(F.col("set_key"))
    members = _with_roots(members.withColumn("set_key", node_key), roots)
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), *ROW_KEY_COLUMNS)
    components = members.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("rows")
    )
    return members.join(prepare_skew_join_lookup(components), "root").select(
        *ROW_KEY_COLUMNS,
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        F.col("rows").alias("component_size"),
        (sort_key == F.col("first")).alias("kept"),
    )


def _compute_shingle_sets(
    n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each row's shingle set with its fingerprint (``set_key``) and size."""
    for chunk in iter_chunks(batches):
        shingles, row_idx = build_shingle_sets(chunk["text"], n)
        bounds = np.searchsorted(row_idx, np.arange(len(chunk) + 1))
        yield pa.record_batch(
            {name: chunk[name] for name in ROW_KEY_COLUMNS}
            | {
                "set_key": np.diff(
                    lengths_to_bounds(mix64(shingles).view(np.int64))[bounds]
                ),
                "size": np.diff(bounds),
                "shingles": pa.ListArray.from_arrays(bounds, shingles),
            }
        )


def _extract_prefixes(
    n: int, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set's prefix, and how many of its shingles may be unshared (``spare``)."""

    def max_missing(sizes: np.ndarray) -> np.ndarray:
        return sizes * (100 - percent) // 100

    def prefix_overlap(sizes: np.ndarray) -> np.ndarray:
        return 1 + max_missing(sizes) // 2

    for sets in _compute_shingle_sets(n, batches):
        sizes = np.asarray(sets["size"])
        lengths = np.minimum(sizes, max_missing(sizes) + prefix_overlap(sizes))
        prefixes = sets["shingles"].values.take(
            concat_ranges(lengths_to_bounds(sizes)[:-1], lengths)
        )
        sets = sets.drop_columns("shingles")
        sets = sets.append_column(
            "shingles", pa.ListArray.from_arrays(lengths_to_bounds(lengths), prefixes)
        )
        yield sets.append_column(
            "spare", pa.array(lengths - prefix_overlap(sizes - max_missing(sizes)))
        )
