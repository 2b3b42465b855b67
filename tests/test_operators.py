"""Test operators on small inputs against hand-computed or brute-force results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwise.functions.errors import ERROR_REPORT_METRICS, error_metrics
from reelwise.functions.numeric import dot
from reelwise.functions.ratings import cap_at_max_rating
from reelwise.models.user_knn import UserKnn, weighted_neighbor_rating
from reelwise.operators import dot_search, inverted_index, ranking
from reelwise.operators.joins import prepare_skew_join_lookup
from reelwise.operators.split import balanced_split, compute_split_balance
from reelwise.plans.common_sql import VALID_RATINGS, USER_NEIGHBORS
from reelwise.session import apply_defaults
from reelwise.sources.literals import literal_table
from reelwise.sources.tables import TableReader
from tests.comparing import assert_matches_sql, to_rows

RATINGS_SCHEMA = "user_id long, movie_id long, rating double"


def approx_rows(*rows):
    return [pytest.approx(row, abs=1e-6) for row in rows]


def test_rating_cap_preserves_low_null_and_nan_scores(spark):
    scores_df = literal_table(
        spark, zip([5.7, 0.0, -1.0, None, math.nan]), "score double"
    )
    values = [value for value, in to_rows(scores_df.select(cap_at_max_rating("score")))]
    assert values[:4] == [5.0, 0.0, -1.0, None] and math.isnan(values[4])


def test_error_equal_to_threshold_is_not_significant(spark):
    rows = [(4.0, 4.5), (5.0, 5.0), (1.0, 3.0), (5.0, 3.0), (3.0, 1.5), (2.0, None)]
    predictions_df = literal_table(spark, rows, "rating double, prediction double")
    report = to_rows(predictions_df.agg(*error_metrics(*ERROR_REPORT_METRICS)))
    assert report == approx_rows((5, 6.0, 1.2, math.sqrt(2.1), 2, 1, 1, 3, 0.6))


@pytest.mark.parametrize("length", [3, 200])
def test_dot_product_supports_short_and_long_vectors(spark, length):
    vectors_df = spark.sql(f"SELECT array_repeat(0.5F, {length}) AS x")
    assert vectors_df.select(dot("x", "x", length)).first()[0] == length / 4


def test_split_assigns_remainder_to_train_regardless_of_partitioning(spark):
    expected_sizes = {
        1: (1, 0),
        2: (1, 1),
        3: (2, 1),
        47: (24, 23),
        135: (68, 67),
        232: (116, 116),
    }
    rows = [(size, movie % 40, 3.0) for size in expected_sizes for movie in range(size)]
    split = balanced_split(literal_table(spark, rows, RATINGS_SCHEMA))
    assert {
        row[0]: row[1:3] for row in to_rows(compute_split_balance(split))
    } == expected_sizes

    shuffled_df = literal_table(spark, rows[::-1], RATINGS_SCHEMA).repartition(5)
    assert set(to_rows(balanced_split(shuffled_df).tallies)) == set(
        to_rows(split.tallies)
    )
    assert set(to_rows(balanced_split(shuffled_df, seed=1).tallies)) != set(
        to_rows(split.tallies)
    )


def test_user_knn_matches_hand_computed_values(spark):
    matrix = {1: {1: 5, 2: 3}, 2: {1: 4, 2: 2, 3: 5}, 3: {2: 4, 3: 1, 4: 2}, 4: {4: 3}}
    rows = [
        (user, *entry) for user, ratings in matrix.items() for entry in ratings.items()
    ]
    first_user_df = literal_table(spark, [[1]], "user_id long")
    model = UserKnn.fit(literal_table(spark, rows, RATINGS_SCHEMA), users=first_user_df)
    neighbors = sorted(to_rows(model.neighbors.drop("user_id")))
    assert neighbors == approx_rows(
        (1, 2, 0.664703, 2, 1), (2, 3, 0.449089, 1, 0.664703), (3, 4, 0, 0, 0.449089)
    )

    pairs_df = literal_table(
        spark, [(1, 3), (1, 4), (1, 9)], "user_id long, movie_id long"
    )
    predictions_df = model.poll(
        pairs_df,
        [weighted_neighbor_rating("shifted"), weighted_neighbor_rating("aligned")],
    ).drop("user_id")
    assert sorted(to_rows(predictions_df)) == approx_rows(
        (3, 2, 3.402831, 3.387172), (4, 2, 2.403207, 2.0), (9, 0, 0, 0)
    )
    estimates_df = model.recommend_by_estimate(weighting="aligned").drop("user_id")
    assert sorted(to_rows(estimates_df)) == approx_rows(
        (1, 3, 3.387172), (2, 4, 0.806414)
    )


@pytest.mark.parametrize(
    "small_index_tiles", [0, 100], ids=["shards_by_need", "even_shards"]
)
def test_neighbors_are_exact_with_hubs_and_shards(
    spark, odd_dir, tiny_limits, monkeypatch, small_index_tiles
):
    monkeypatch.setattr(inverted_index, "SMALL_INDEX_TILES", small_index_tiles)
    query = f"""WITH {VALID_RATINGS}, rated AS (FROM usable), {USER_NEIGHBORS}
                SELECT * RENAME (shifted AS shifted_weight) FROM neighbors WHERE place <= 4"""
    model = UserKnn.fit(TableReader(spark, odd_dir).usable_ratings, n=4)
    assert_matches_sql(model.neighbors, query, odd_dir)


def test_top_k_by_dot_product_is_exact_across_tiles(spark, tiny_limits):
    rng = np.random.default_rng(3)
    queries = rng.integers(-1, 3, (60, 3)) / 2
    items = rng.integers(-1, 4, (120, 3)) / 2
    queries[:2] = 0
    limits = rng.choice([1, 3, 40], 60)
    seen = rng.random((60, 120)) < rng.choice([0, 0.1, 0.95], (60, 1))

    actual_df = dot_search.top_k_by_dot_product(
        literal_table(
            spark,
            zip(range(60), queries, limits),
            "query_id long, features array<double>, wanted long",
        ),
        literal_table(spark, enumerate(items), "item_id long, features array<double>"),
        literal_table(spark, np.argwhere(seen), "query_id long, item_id long"),
    )
    expected = []
    for query, scores in enumerate(queries @ items.T):
        ranked = sorted((-scores[item], item) for item in np.flatnonzero(~seen[query]))
        expected += [
            (query, rank, item, -s)
            for rank, (s, item) in enumerate(ranked[: limits[query]], 1)
        ]
    assert sorted(to_rows(actual_df)) == expected


def test_row_numbers_are_consecutive_for_skewed_keys_including_null(spark, tiny_limits):
    rows = [
        (None if n % 3 == 0 else 1 if n % 3 == 1 else n, n * 37 % 301)
        for n in range(301)
    ]
    df = literal_table(spark, rows, "key long, value long")
    _, skewed_df = ranking.split_skewed_groups(df, ["key"])
    assert {key for key, _ in to_rows(skewed_df)} == {None, 1}

    actual = to_rows(ranking.add_row_numbers(df, ["key"], place=[F.desc("value")]))
    expected = [
        (key, value, sum(k == key and v >= value for k, v in rows))
        for key, value in rows
    ]
    assert sorted(actual, key=lambda row: row[1]) == sorted(
        expected, key=lambda row: row[1]
    )


def test_repeat_rows_distributes_large_expansion_across_partitions(spark):
    repeated_df = ranking.repeat_rows(
        spark.sql("SELECT 1 AS key, 200000L AS times"), "times", "copy"
    )
    partition_stats = (
        repeated_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("copy"))
        .collect()
    )
    assert sum(row[2] for row in partition_stats) == 200_000 * 200_001 // 2
    assert max(row[1] for row in partition_stats) < 200_000 / 3


def test_skewed_key_is_split_when_joined_to_aggregate(spark):
    session = apply_defaults(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 90_000, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, 0, id) key"
    )
    joined_df = df.join(
        prepare_skew_join_lookup(df.groupBy("key").count()), "key", "left"
    )
    partition_ids = (
        joined_df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .to_numpy()
    )
    assert len(partition_ids) == 90_000 and np.bincount(partition_ids).max() < 30_000


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    TableReader(spark, sample_dir).listed_ratings.select("user_id").explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(rating,0.0), LessThanOrEqual(rating,5.0)" in plan
    assert "rated_at" not in plan and "title" not in plan
