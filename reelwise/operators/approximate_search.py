"""Approximate cosine nearest-neighbor search over an index with truncated posting lists."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.numeric import hash_fraction
from reelwise.operators.cosine_search import (
    choose_hubs,
    compute_vector_stats,
    rank_neighbors,
    normalize_cells,
)
from reelwise.operators.inverted_index import top_dot_products
from reelwise.operators.joins import distinct_keys
from reelwise.operators.ranking import top_n
from reelwise.sources.workspace import materialize

_log = logging.getLogger(__name__)

# Approximate number of vectors that are also searched exactly, to estimate result quality.
_AUDIT_SAMPLE_SIZE = 500


def find_approximate_neighbors(
    cells: DataFrame, n: int, depth: int, min_quality: float = 0.95
) -> DataFrame:
    """Find each vector's approximate ``n`` nearest neighbors, with exact similarities.

    ``cells`` should be materialized. Each feature's posting list is truncated to the ``depth``
    vectors with the highest weight, which makes the cost linear in the number of cells. The depth
    increases until the total similarity found for a random sample reaches ``min_quality`` times
    the exact total.

    Returns ``id, neighbor_id, similarity, place``.
    """
    feature_counts = materialize(cells.groupBy("feature").count())
    n_cells, max_postings = (
        feature_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    hubs = choose_hubs(feature_counts)
    vectors = compute_vector_stats(cells, hubs)
    normalized = normalize_cells(cells, vectors)
    is_sampled = hash_fraction("id") < _AUDIT_SAMPLE_SIZE / max(1, vectors.count())
    sample = normalized.where(is_sampled)
    sample_index = normalized.join(
        distinct_keys(sample, "feature"), "feature", "left_semi"
    )
    exact_total = _sum_similarity(
        _search_index(sample, sample_index, n, n_cells, asker_rows=sample.count())
    )
    while True:
        frequent_features = feature_counts.where(f"count > {depth}")
        neighbors = materialize(
            _search_truncated_lists(
                normalized, frequent_features, hubs, n, n_cells, depth
            )
        )
        approx_total = _sum_similarity(neighbors.where(is_sampled))
        _log.info(
            "At depth %d the audit finds %.1f of %.1f", depth, approx_total, exact_total
        )
        if depth >= max_postings or approx_total >= min_quality * exact_total:
            return neighbors
        depth *= 4


def _search_truncated_lists(
    normalized: DataFrame,
    frequent_features: DataFrame,
    hubs: Sequence[int],
    n: int,
    n_cells: int,
    depth: int,
) -> DataFrame:
    """Select candidates using the truncated index and hubs, then rescore with the pruned cells."""
    frequent_cells = normalized.join(frequent_features, "feature", "left_semi")
    top_postings = top_n(frequent_cells, ["feature"], [F.desc("weight"), "id"], depth)
    cutoffs = top_postings.where(f"place = {depth}").selectExpr(
        "feature", "weight least", "id last_id"
    )
    with_cutoffs = normalized.join(materialize(cutoffs), "feature", "left")
    is_indexed = F.expr(
        "least IS NULL OR weight > least OR (weight = least AND id <= last_id)"
    )

    # Each vector already carries its hub weights, so hub postings only generate candidate pairs.
    is_hub = F.col("feature").isin(hubs)
    index = with_cutoffs.where(is_indexed).withColumn(
        "weight", F.when(is_hub, 0.0).otherwise(normalized.weight)
    )
    candidates = materialize(
        _search_index(normalized, index, n, n_cells, len(hubs)).drop("place")
    )

    truncated_feature_cells = with_cutoffs.where(F.col("least").isNotNull() & ~is_hub)
    pruned_cells = truncated_feature_cells.where(~is_indexed).selectExpr(
        "id neighbor_id", "feature", "weight their_weight"
    )
    missing_terms = candidates.join(pruned_cells, "neighbor_id").join(
        truncated_feature_cells, ["id", "feature"]
    )
    partial_scores = candidates.union(
        missing_terms.selectExpr("id", "neighbor_id", "weight * their_weight")
    )
    similarities = partial_scores.groupBy("id", "neighbor_id").agg(
        F.sum("similarity").alias("similarity")
    )
    return rank_neighbors(similarities, n)


def _search_index(
    queries: DataFrame,
    index: DataFrame,
    n: int,
    n_cells: int,
    n_hubs: int = 0,
    asker_rows: int | None = None,
) -> DataFrame:
    matches = top_dot_products(queries, index, n + 1, n_cells, n_hubs, asker_rows)
    return rank_neighbors(
        matches.selectExpr("id", "match_id neighbor_id", "score similarity"), n
    )


def _sum_similarity(neighbors: DataFrame) -> float:
    return neighbors.agg(F.sum("similarity")).first()[0] or 0.0
