"""Exact top-k search by integer inner product, using pivot tables.

Query blocks are cross-joined with candidate tiles. Each tile precomputes its distances to a set of
pivots, which give an upper bound on every score. A query scores candidates in order of that bound
and stops once no remaining candidate can enter its top k. A tile emits only ``k`` rows per query.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.llm.grouping import group_round_robin
from reelwise.llm.kernels.pivots import search_tile
from reelwise.sources.workspace import materialize

NUM_PIVOTS = 32
TILE_ROWS = 8192
QUERIES_PER_BLOCK = 8192
# Below this squared norm, no score or squared distance between two vectors overflows 64 bits.
MAX_SQUARED_LENGTH = 2.0**60


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each x of ``embedding`` mapped to ``floor(scale * x)``.

    A row is dropped if its id or vector is null, if a component is null or not finite, or if its
    norm is too large for 64-bit scores. Rows are deduplicated by id, keeping the lexicographically
    greatest vector. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = embeddings.where(
        F.col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_LENGTH)
    )
    vector = F.max(F.transform(scaled, lambda x: F.floor(x))).alias("vector")
    return materialize(
        valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(vector)
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    n_pivots: int = NUM_PIVOTS,
    tile_rows: int = TILE_ROWS,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs must be in the format returned by ``quantize``. Self-matches are excluded, and ties
    are broken by the smaller id. Shorter or empty vectors are treated as zero-padded. A query with
    fewer than ``k`` candidates gets fewer rows, and empty input gives an empty result.
    """
    if min(k, n_pivots) < 1:
        raise ValueError("A search needs at least one result and one pivot.")
    n_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    n_tiles = max(1, math.ceil(candidates.count() / tile_rows))

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        return df.select(
            "vec_id",
            "vector",
            F.lit(bucket_col == "block").alias("is_query"),
            F.pmod(F.hash("vec_id"), F.lit(n_buckets)).alias(bucket_col),
            F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_col),
        )

    grid = bucket_and_replicate(
        queries, "block", n_blocks, "tile", n_tiles
    ).unionByName(bucket_and_replicate(candidates, "tile", n_tiles, "block", n_blocks))
    keyed_grid = grid.withColumn(
        "group", F.col("block").cast("long") * n_tiles + F.col("tile")
    )
    tile_top_k = group_round_robin(keyed_grid, n_blocks * n_tiles).applyInArrow(
        lambda group: search_tile(group, k, n_pivots),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
