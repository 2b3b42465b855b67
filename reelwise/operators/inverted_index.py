"""Top-N dot products between two sets of sparse vectors stored as ``id, feature, weight`` rows.

Vector pairs are never materialized as rows. An inverted index maps each feature to its candidate
vectors (``holders``) and is partitioned into *shards* of bounded size. Each task takes one *block*
of query vectors (``askers``), scores it against one shard at a time, and emits only the top matches
per query. Blocks and shards are written once and cross joined. For a very large index, each block
instead receives only the posting lists of its own features. Blocks and shards contain whole
vectors, so oversized vectors are scored with joins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelwise.functions.numeric import (
    RANKING_SCALE,
    dot,
    hash_bucket,
    round_for_ranking,
)
from reelwise.kernels.sparse import (
    MATCHES,
    PACKED,
    top_k_in_index,
    best_in_shards,
    pack_lists,
)
from reelwise.operators.joins import distinct_keys, prepare_skew_join_lookup
from reelwise.operators.ranking import top_n
from reelwise.session import core_count, set_small_arrow_batches
from reelwise.sources.workspace import materialize

# Approximate maximum number of index entries that a task keeps in memory at a time.
TILE_ENTRIES = 1_000_000

# Vectors with more entries than this are never loaded into a single task.
LONG_VECTOR_ENTRIES = 2_000_000

# Approximate maximum number of matches requested by the queries in one block.
BLOCK_MATCHES = 2_000_000

# Approximate maximum number of shards scanned by one task.
SHARDS_PER_TASK = 32

# Up to this many tiles, all queries share the same index shards, which allows large blocks.
SMALL_INDEX_TILES = 512

# For larger indexes, each tile is sized to fit at least this many queries.
_ASKERS_PER_TILE = 16


def find_oversized_vector_ids(entries: DataFrame, size: int) -> list[int]:
    """Collect the few ids with too many entries for one task, given at most ``size`` input rows."""
    if size <= LONG_VECTOR_ENTRIES:
        return []
    lengths = entries.groupBy("id").count()
    return [row.id for row in lengths.where(f"count > {LONG_VECTOR_ENTRIES}").collect()]


def top_dot_products(
    queries: DataFrame,
    candidates: DataFrame,
    n: int,
    size: int,
    n_hubs: int = 0,
    asker_rows: int | None = None,
    n_queries: int | None = None,
    long_askers: Sequence[int] = (),
    long_holders: Sequence[int] = (),
) -> DataFrame:
    """Return the top ``n`` candidates per query and task that share a feature and score >= 0.

    Args:
        queries, candidates: Sparse vectors as ``id, feature, weight`` rows.
        n: Matches to keep. Scores are compared at nine decimals, and ties go to the smaller id.
        size: Upper bound on the row count of either side.
        n_hubs: Number of dense (hub) features. If nonzero, each row also has a ``hubs`` column with
            the dense part of its vector, or null if that part is zero. Dense features contribute
            to scores but do not generate candidate pairs.
        asker_rows: Row count of ``queries``, if it may be much smaller than ``size``.
        n_queries: Number of query vectors. Estimated if omitted.
        long_askers, long_holders: Oversized query and candidate ids, as returned by
            ``find_oversized_vector_ids``.

    Returns:
        ``id, match_id, score, shared``, where ``shared`` is the number of common features.
    """
    results = []
    if long_askers:
        is_oversized = F.col("id").isin(*long_askers)
        results.append(
            _score_by_joins(queries.where(is_oversized), candidates, n, n_hubs)
        )
        queries = queries.where(~is_oversized)
    if long_holders:
        is_oversized = F.col("id").isin(*long_holders)
        results.append(
            _score_by_joins(queries, candidates.where(is_oversized), n, n_hubs)
        )
        candidates = candidates.where(~is_oversized)
    results.append(
        _score_by_tiles(queries, candidates, n, size, n_hubs, asker_rows, n_queries)
    )
    return reduce(DataFrame.unionByName, results)


def _score_by_joins(
    queries: DataFrame, candidates: DataFrame, n: int, n_hubs: int
) -> DataFrame:
    """Join on feature and sum the weight products per pair. One side must have few vectors."""
    postings = candidates.selectExpr(
        "id AS match_id", "feature", "weight AS their_weight"
    )
    pairs = (
        queries.join(postings, "feature")
        .groupBy("id", "match_id")
        .agg(
            F.expr("sum(weight * their_weight) AS score"), F.count("*").alias("shared")
        )
    )
    if n_hubs:
        for side, key, name in (
            (queries, "id", "own"),
            (candidates, "match_id", "theirs"),
        ):
            hubs = side.where("hubs IS NOT NULL").selectExpr(
                f"id AS {key}", f"hubs AS {name}"
            )
            pairs = pairs.join(distinct_keys(hubs, key, name), key, "left")
        n_shared = F.expr(
            "array_size(filter(own, (weight, hub) -> weight * theirs[hub] != 0))"
        )
        hub_terms = {"score": dot("own", "theirs", n_hubs), "shared": n_shared}
        pairs = pairs.withColumns(
            {
                name: F.col(name) + F.coalesce(term, F.lit(0))
                for name, term in hub_terms.items()
            }
        )
    scored = pairs.where("score >= 0 AND NOT isnan(score)")
    return top_n(
        scored, ["id"], [round_for_ranking("score").desc(), "match_id"], n
    ).select(MATCHES.names)


def _score_by_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    n: int,
    size: int,
    n_hubs: int,
    asker_rows: int | None,
    n_queries: int | None,
) -> DataFrame:
    cores = core_count(queries.sparkSession)
    tiles = max(1, math.ceil(size / TILE_ENTRIES))
    if tiles <= SMALL_INDEX_TILES:
        asker_rows = size if asker_rows is None else asker_rows
        if n_queries is None:
            n_queries = queries.select(F.approx_count_distinct("id")).first()[0]
        min_blocks = max(asker_rows / TILE_ENTRIES, n_queries * n / BLOCK_MATCHES)
        blocks = cores * max(1, math.ceil(min(min_blocks, n_queries) / cores))
        return _scan_shards(queries, candidates, blocks, tiles, n, n_hubs)

    shard_counts = _estimate_shard_counts(queries, candidates)
    buckets = shard_counts.groupBy("shards").agg(F.sum("entries"), F.count("*"))
    scans = [queries.sparkSession.createDataFrame(MATCHES.empty_table())]
    for shards, entries, n_queries in buckets.collect():
        bucket_queries = queries.join(
            shard_counts.where(f"shards = {shards}"), "id", "left_semi"
        )
        postings = candidates.join(
            distinct_keys(bucket_queries, "feature"), "feature", "left_semi"
        )
        min_blocks = max(
            cores / shards,
            entries / TILE_ENTRIES / shards,
            n_queries * n / BLOCK_MATCHES,
        )
        blocks = min(n_queries, math.ceil(min_blocks))
        scans.append(_scan(bucket_queries, postings, blocks, shards, n, n_hubs))
    return reduce(DataFrame.unionByName, scans)


def _scan_shards(
    queries: DataFrame,
    candidates: DataFrame,
    blocks: int,
    shards: int,
    n: int,
    n_hubs: int,
) -> DataFrame:
    """Cross join blocks with shards. Each is packed into one row, and no copies are shuffled."""

    def pack_partitions(df: DataFrame, n_partitions: int) -> DataFrame:
        partition_id = hash_bucket(n_partitions, "id").alias("part")
        bucketed = df.select(
            partition_id, "id", "feature", "weight", *(["hubs"] if n_hubs else [])
        )
        return (
            bucketed.repartitionById(n_partitions, "part")
            .sortWithinPartitions("id")
            .mapInArrow(
                lambda batches: pack_lists(batches, n_hubs), from_arrow_schema(PACKED)
            )
        )

    if shards > 1:
        set_small_arrow_batches(candidates.sparkSession)
    index = materialize(
        pack_partitions(candidates, shards).selectExpr("lists AS holders")
    )
    query_blocks = (
        pack_partitions(queries, blocks)
        .toDF("block", "askers")
        .repartitionById(blocks, "block")
    )
    # The join streams the left side and buffers the right, which is a single block per task.
    tiles = index.coalesce(math.ceil(shards / SHARDS_PER_TASK)).crossJoin(
        query_blocks.hint("shuffle_replicate_nl")
    )
    # Each task needs its block only once. The low 33 bits of this id are the row index in the task.
    is_first = F.monotonically_increasing_id() % 2**33 == 0
    return tiles.withColumn("askers", F.when(is_first, F.col("askers"))).mapInArrow(
        lambda batches: best_in_shards(batches, n, RANKING_SCALE),
        from_arrow_schema(MATCHES),
    )


def _estimate_shard_counts(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute how many index ``entries`` each query reads and how many ``shards`` they require.

    Shard counts are powers of 8, so there are only a few distinct values at any index size.
    """
    posting_lengths = prepare_skew_join_lookup(candidates.groupBy("feature").count())
    entry_counts = (
        queries.join(posting_lengths, "feature")
        .groupBy("id")
        .agg(F.sum("count").alias("entries"))
    )
    min_shards = f"greatest(entries * {_ASKERS_PER_TILE} / {TILE_ENTRIES}, 1)"
    return materialize(
        entry_counts.withColumn(
            "shards", F.expr(f"int(pow(8, ceil(log(8, {min_shards}))))")
        )
    )


def _scan(
    queries: DataFrame,
    candidates: DataFrame,
    blocks: int,
    shards: int,
    n: int,
    n_hubs: int,
) -> DataFrame:
    def build_postings(
        df: DataFrame, n_buckets: int, bucket_col: str, list_col: str
    ) -> DataFrame:
        entry = F.struct("id", "weight", *(["hubs"] if n_hubs else []))
        # Repartition first, since partial aggregation into lists would not shrink the shuffle.
        bucketed = df.withColumn(bucket_col, hash_bucket(n_buckets, "id")).repartition(
            "feature", bucket_col
        )
        return bucketed.groupBy("feature", bucket_col).agg(
            F.collect_list(entry).alias(list_col)
        )

    joined = build_postings(queries, blocks, "block", "askers").join(
        build_postings(candidates, shards, "shard", "holders"), "feature"
    )
    tiles = joined.selectExpr(f"block * {shards} + shard AS tile", "askers", "holders")
    return (
        tiles.repartitionById(blocks * shards, "tile")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: top_k_in_index(tile, n, n_hubs, RANKING_SCALE),
            from_arrow_schema(MATCHES),
        )
    )
