"""Exact top-k search by dot product, where neither queries nor items fit in one task.

Items are partitioned into *tiles* of bounded size. Each tile's queries are hash-partitioned into
*lanes* of bounded size. Each task scores one lane against one tile and emits only the top matches.

A dot product is at most the product of the two norms, so tiles are ordered by descending item norm
(Teflioudi, Gemulla and Mykytiuk, 2015). The first tile gives each query a ``floor``, a lower bound
on its k-th best score, and tiles that cannot reach that bound are pruned for the query.
Planning collects only two numbers per tile to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelwise.functions.numeric import (
    RANKING_SCALE,
    hash_bucket,
    is_zero,
    norm,
    round_for_ranking,
)
from reelwise.kernels.dense import WINNERS, top_k_in_tile
from reelwise.operators.joins import prepare_skew_join_lookup
from reelwise.operators.ranking import top_n
from reelwise.operators.unseen import top_unseen_items
from reelwise.session import core_count
from reelwise.sources.literals import literal_table
from reelwise.sources.workspace import materialize

TILE_ITEMS = 131_072
LANE_QUERIES = 131_072

_MIN_LANE_QUERIES = 512
_NO_FLOOR = -math.inf


def top_k_by_dot_product(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame | None = None,
    at_nine_decimals: bool = False,
) -> DataFrame:
    """Return each query's top ``wanted`` items by dot product, breaking ties by smaller id.

    Args:
        queries: ``query_id, features, wanted``; read several times.
        items: ``item_id, features``, or the output of ``tile_items_by_norm``; read several times.
        excluded: ``query_id, item_id`` pairs to exclude; duplicates are allowed.
        at_nine_decimals: treat scores that are equal to nine decimal places as ties.

    Returns:
        ``query_id, place, item_id, score``
    """
    queries = queries.where("wanted > 0").withColumn("wanted", F.expr("bigint(wanted)"))
    n_queries, max_k, n_zero_queries, n_items = queries.agg(
        F.count("*"),
        F.max("wanted"),
        F.count_if(is_zero("features")),
        items.groupBy().count().scalar(),
    ).first()
    search = _TiledSearch(excluded, max_k, RANKING_SCALE if at_nine_decimals else None)
    if n_items <= TILE_ITEMS or not n_queries:
        top_matches = search.first_tile(
            queries, items.withColumn("tile", F.lit(0)), n_queries
        )
    else:
        top_matches = search.all_tiles(
            queries.where(~is_zero("features")), items, n_queries
        )
        if n_zero_queries:
            top_matches = top_matches.unionByName(
                search.by_id(queries.where(is_zero("features")), items)
            )
    return top_matches.select("query_id", "place", "item_id", "score")


def tile_items_by_norm(items: DataFrame) -> DataFrame:
    """Range-partition items by descending norm, adding ``length`` (the norm) and ``tile``.

    Tile boundaries are based on sampling, so materialize the result to keep them stable.
    """
    items = materialize(
        items.select("item_id", "features", norm("features").alias("length"))
    )
    n_tiles = max(1, math.ceil(items.count() / TILE_ITEMS))
    partitioned = items.repartitionByRange(n_tiles, F.desc("length"), "item_id")
    return partitioned.withColumn("tile", F.spark_partition_id())


@dataclass(frozen=True)
class _TiledSearch:
    """Top-k search over tiles. A *probe* is a query with a ``floor``, routed to one ``tile``."""

    excluded: DataFrame | None
    longest: int
    scale: float | None

    def first_tile(
        self, queries: DataFrame, tiled_items: DataFrame, n_queries: int
    ) -> DataFrame:
        """Return each query's top matches in tile 0."""
        probes = queries.withColumns({"tile": F.lit(0), "floor": F.lit(_NO_FLOOR)})
        return self._scan(
            probes, tiled_items.where("tile = 0"), self.excluded, {0: n_queries}
        )

    def all_tiles(
        self, queries: DataFrame, items: DataFrame, n_queries: int
    ) -> DataFrame:
        """Scan the first tile for a lower bound per query, then the tiles that can reach it."""
        tiled_items = self._by_length(items)
        first_tile_matches = materialize(
            self.first_tile(queries, tiled_items, n_queries)
        )

        margin = 2 / self.scale if self.scale else 0.0
        lower_bounds = first_tile_matches.where("place = wanted").select(
            "query_id", F.col("score") - margin
        )
        bounded_queries = queries.join(
            lower_bounds.toDF("query_id", "floor"), "query_id", "left"
        )
        routed_queries = materialize(
            _with_last_tile(bounded_queries.fillna({"floor": _NO_FLOOR}), tiled_items)
        )
        probes = routed_queries.withColumn("tile", F.expr("explode(sequence(1, last))"))
        last_tile_counts = dict(routed_queries.groupBy("last").count().collect())
        tiles_desc = range(max(last_tile_counts, default=0), 0, -1)
        probe_counts = dict(
            zip(
                tiles_desc,
                accumulate(last_tile_counts.get(tile, 0) for tile in tiles_desc),
            )
        )
        if not probe_counts:
            return first_tile_matches
        excluded = self.excluded
        if excluded is not None:
            excluded = excluded.join(routed_queries, "query_id", "left_semi")
        matches = first_tile_matches.unionByName(
            self._scan(probes, tiled_items, excluded, probe_counts)
        )

        score = round_for_ranking("score") if self.scale else F.col("score")
        ranked = top_n(matches, ["query_id"], [score.desc(), "item_id"], self.longest)
        return ranked.where("place <= wanted")

    def by_id(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Rank items by id for zero-vector queries, which tie on every item and prune no tiles."""
        excluded = self.excluded
        if excluded is None:
            excluded = literal_table(
                queries.sparkSession, [], "query_id long, item_id long"
            )
        matches = top_unseen_items(
            queries.drop("features"), items.select("item_id"), excluded
        )
        return matches.withColumn("score", F.lit(0.0))

    def _by_length(self, items: DataFrame) -> DataFrame:
        """Materialize the items with their ``length`` and ``tile``, unless already tiled."""
        if "tile" in items.columns:
            return items
        if self.excluded is None:
            # Among duplicate vectors, only those with the smallest ids can reach the top k.
            items = top_n(items, ["features"], ["item_id"], self.longest)
        return materialize(tile_items_by_norm(items))

    def _scan(
        self,
        probes: DataFrame,
        tiled_items: DataFrame,
        excluded: DataFrame | None,
        probe_counts: Mapping[int, int],
    ) -> DataFrame:
        """Score probes against their tiles, allocating lanes in proportion to ``probe_counts``."""
        probes_per_core = math.ceil(
            sum(probe_counts.values()) / core_count(probes.sparkSession)
        )
        lane_size = min(LANE_QUERIES, max(_MIN_LANE_QUERIES, probes_per_core))
        lanes_per_tile = (
            math.ceil(probe_counts.get(tile, 0) / lane_size)
            for tile in range(max(probe_counts) + 1)
        )
        lane_offsets = list(accumulate(lanes_per_tile, initial=0))
        n_lanes = max(lane_offsets[-1], 1)
        offsets_col = F.expr(f"array({', '.join(map(str, lane_offsets))})")
        start_lane = F.get(offsets_col, "tile")
        end_lane = F.get(offsets_col, F.col("tile") + 1)

        probe_lane = (
            start_lane + hash_bucket(end_lane - start_lane, "query_id")
        ).alias("lane")
        # The first tile has few ids, so broadcast them to avoid shuffling all excluded pairs.
        ids = tiled_items.select("item_id", "tile")
        ids = prepare_skew_join_lookup(ids) if max(probe_counts) else F.broadcast(ids)
        lane_probes = _with_excluded_items(probes, ids, excluded).select(
            probe_lane, *probes.columns, "barred"
        )
        # Repartition before exploding so that no single task has to replicate an entire tile.
        repartitioned_items = tiled_items.where(end_lane > start_lane).repartition(
            n_lanes, "item_id"
        )
        item_lanes = F.explode(F.sequence(start_lane, end_lane - 1)).alias("lane")
        replicated_items = repartitioned_items.select(item_lanes, "item_id", "features")
        left, right = (
            df.repartitionById(n_lanes, "lane").groupBy("lane")
            for df in (lane_probes, replicated_items)
        )
        scale = self.scale
        return left.cogroup(right).applyInArrow(
            lambda lane, tile: top_k_in_tile(lane, tile, scale),
            from_arrow_schema(WINNERS),
        )


def _with_excluded_items(
    probes: DataFrame, ids: DataFrame, excluded: DataFrame | None
) -> DataFrame:
    """Add ``barred``, the probe's excluded items in its tile; the tile size bounds each array."""
    if excluded is None:
        return probes.withColumn("barred", F.lit(None).cast("array<long>"))
    excluded_with_tile = excluded.join(ids, "item_id")
    exclusion_lists = excluded_with_tile.groupBy("query_id", "tile").agg(
        F.collect_set("item_id").alias("barred")
    )
    return probes.join(exclusion_lists, ["query_id", "tile"], "left")


def _with_last_tile(queries: DataFrame, tiled_items: DataFrame) -> DataFrame:
    """Keep queries whose ``floor`` a later tile might reach, adding the ``last`` such tile."""
    max_norms_df = tiled_items.groupBy("tile").agg(F.max("length").alias("radius"))
    tiles, max_norms = (
        column.to_numpy() for column in max_norms_df.toArrow().sort_by("tile").columns
    )

    @F.arrow_udf("int")
    def find_last_tile(required_norms: pa.Array) -> pa.Array:
        n_eligible_tiles = np.searchsorted(
            -max_norms * (1 + 1e-12), -required_norms.to_numpy(), side="right"
        )
        return pa.array(tiles[np.maximum(n_eligible_tiles, 1) - 1])

    routed_queries = queries.withColumn(
        "last", find_last_tile(F.try_divide("floor", norm("features")))
    )
    return routed_queries.where("last > 0")
