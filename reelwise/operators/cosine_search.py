"""Cosine nearest-neighbor search over sparse, positive vectors in ``id, feature, value`` cells.

Results have the columns ``id, neighbor_id, similarity, shared, place``, where ``shared`` counts
common features. Similarities are compared at nine decimal places; ties are broken by smaller id.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.numeric import round_for_ranking
from reelwise.operators.dot_search import top_k_by_dot_product
from reelwise.operators.inverted_index import (
    top_dot_products,
    find_oversized_vector_ids,
)
from reelwise.operators.joins import distinct_keys, prepare_skew_join_lookup
from reelwise.operators.ranking import top_n
from reelwise.sources.workspace import materialize

# Hubs are only considered when some feature occurs in more than this many vectors.
HUB_HOLDERS = 25_000
MAX_HUBS = 32

# Relative overhead that each hub adds to the products still computed through the index.
_COST_PER_HUB = 0.1

_MATCH = ("id", "neighbor_id", "similarity", "shared")


class CosineSearch:
    """Exact nearest-neighbor search over the vectors in ``cells``, a materialized table.

    Scanning a feature's posting list once per vector in it is quadratic in the list length. *Hubs*,
    features frequent enough to dominate the cost, are therefore excluded from the inverted index.
    Each vector carries its hub weights in a small array, so pairs that match on another feature
    still get their full score. Pairs that share only hubs are found by a pruned dense search over
    the hub weights.
    """

    def __init__(self, cells: DataFrame):
        feature_counts = cells.groupBy("feature").count()
        self._size, max_postings = (
            feature_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
        )
        self._hubs = (
            choose_hubs(materialize(feature_counts))
            if max_postings > HUB_HOLDERS
            else []
        )
        self._vectors = compute_vector_stats(cells, self._hubs)
        self._cells = cells.where(~F.col("feature").isin(self._hubs))
        self._long = find_oversized_vector_ids(self._cells, self._size)

    def overlapping(
        self, n: int, of: DataFrame | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return up to ``n`` nearest neighbors per vector, among those sharing a feature with it.

        ``of`` and ``among`` are tables of ``id`` that restrict the query vectors and the candidate
        vectors, respectively.
        """
        query_vectors = self._only(of)
        candidate_vectors = self._only(among)
        query_cells = normalize_cells(self._cells, query_vectors)
        index_cells = self._cells
        n_query_rows = None
        if of is not None:
            index_cells = index_cells.join(
                distinct_keys(query_cells, "feature"), "feature", "left_semi"
            )
            n_query_rows = query_cells.count()
        index = normalize_cells(index_cells, candidate_vectors)
        matches = top_dot_products(
            query_cells,
            index,
            n + 1,
            self._size,
            len(self._hubs),
            n_query_rows,
            query_vectors.count(),
            long_askers=self._long,
            long_holders=self._long,
        ).toDF(*_MATCH)
        if self._hubs:
            # For a pair found by both searches, take the max: the index has the full score.
            matches = (
                rank_neighbors(matches, n)
                .select(*_MATCH)
                .union(_find_hub_matches(query_vectors, candidate_vectors, n + 1))
                .groupBy("id", "neighbor_id")
                .agg(
                    F.max("similarity").alias("similarity"),
                    F.max("shared").alias("shared"),
                )
            )
        return rank_neighbors(matches, n)

    def nearest(self, n: int, of: DataFrame | None = None) -> DataFrame:
        """Return each vector's ``n`` nearest neighbors, padded with zero-similarity vectors."""
        return self.filled(self.overlapping(n, of), n, of)

    def filled(
        self, lists: DataFrame, n: int, of: DataFrame | None = None
    ) -> DataFrame:
        """Pad ``lists`` to ``n`` neighbors per vector with zero-similarity entries.

        Ties at 0 are broken by id, so only the n + 1 smallest ids are needed.
        """
        smallest_ids = [
            row.id for row in self._vectors.select("id").orderBy("id").head(n + 1)
        ]
        entry = F.struct(
            (1 - round_for_ranking("similarity")).alias("gap"), *_MATCH[1:]
        )
        grouped = lists.groupBy("id").agg(F.collect_list(entry).alias("found"))
        matches = F.coalesce("found", F.array().cast(grouped.schema["found"].dataType))
        padding_ids = F.array_except(
            F.lit(smallest_ids).cast("array<long>"),
            F.array_append(matches["neighbor_id"], F.col("id")),
        )
        padding = F.expr(
            "transform(strangers, s -> struct(1D gap, s neighbor_id, 0D similarity, 0L shared))"
        )
        return (
            self._only(of)
            .join(grouped, "id", "left")
            .withColumn("strangers", padding_ids)
            .select(
                "id",
                F.posexplode(F.slice(F.sort_array(F.concat(matches, padding)), 1, n)),
            )
            .selectExpr(
                "id",
                "col.neighbor_id",
                "col.similarity",
                "col.shared",
                "pos + 1L place",
            )
        )

    def _only(self, ids: DataFrame | None) -> DataFrame:
        return (
            self._vectors
            if ids is None
            else prepare_skew_join_lookup(self._vectors.join(ids, "id", "left_semi"))
        )


def rank_neighbors(matches: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` matches per ``id`` with their ``place``, excluding self-matches."""
    non_self_matches = matches.where("id != neighbor_id")
    clamped = non_self_matches.withColumn(
        "similarity", F.least("similarity", F.lit(1.0))
    )
    return top_n(
        clamped, ["id"], [round_for_ranking("similarity").desc(), "neighbor_id"], n
    )


def choose_hubs(feature_counts: DataFrame) -> list[int]:
    """Select the most frequent features as hubs, as many as minimizes the estimated search cost."""
    top_features = feature_counts.orderBy(F.desc("count"), "feature").head(MAX_HUBS)
    total_products = feature_counts.selectExpr("sum(pow(count, 2))").first()[0] or 0
    savings = accumulate((count**2 for _, count in top_features), initial=0)
    costs = [
        (total_products - saved) * (1 + hubs * _COST_PER_HUB)
        for hubs, saved in enumerate(savings)
    ]
    return [feature for feature, _ in top_features[: costs.index(min(costs))]]


def compute_vector_stats(cells: DataFrame, hubs: Sequence[int] = ()) -> DataFrame:
    """Materialize each vector's ``norm`` and ``hubs`` weights (null if it has no hub features)."""
    norm = "sqrt(sum(value * value))"
    agg_cols = [F.expr(norm).alias("norm")]
    if hubs:
        values = (f"sum(if(feature = {hub}, value, 0))" for hub in hubs)
        weights = (
            F.expr(f"coalesce(try_divide({value}, {norm}), 0)") for value in values
        )
        has_hubs = F.bool_or(F.col("feature").isin(hubs))
        agg_cols.append(F.when(has_hubs, F.array(*weights)).alias("hubs"))
    return materialize(cells.groupBy("id").agg(*agg_cols))


def normalize_cells(cells: DataFrame, vector_stats: DataFrame) -> DataFrame:
    """Return the cells of the vectors in ``vector_stats`` with their L2-normalized ``weight``."""
    weight = F.expr("coalesce(try_divide(value, norm), 0)")
    return (
        cells.join(vector_stats, "id")
        .withColumn("weight", weight)
        .drop("value", "norm")
    )


def _find_hub_matches(
    query_vectors: DataFrame, candidate_vectors: DataFrame, n: int
) -> DataFrame:
    """Return each query vector's top matches using only hub weights.

    If a candidate shares only hubs with the query, any vector that outranks it here also outranks
    it on the full score. This therefore finds every true neighbor that the index cannot.
    """
    queries = query_vectors.where("hubs IS NOT NULL").selectExpr(
        "id AS query_id", "hubs AS features"
    )
    items = candidate_vectors.where("hubs IS NOT NULL").selectExpr(
        "id AS item_id", "hubs AS features"
    )
    matches = top_k_by_dot_product(
        queries.withColumn("wanted", F.lit(n)), items, at_nine_decimals=True
    )
    shared_count = (
        "bigint(size(filter(own, (weight, hub) -> weight > 0 AND features[hub] > 0)))"
    )
    return (
        matches.where("score > 0")
        .join(queries.withColumnRenamed("features", "own"), "query_id")
        .join(items, "item_id")
        .selectExpr("query_id", "item_id", "score", shared_count)
    )
