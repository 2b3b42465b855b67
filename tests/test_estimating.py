"""Test that approximate jobs stay within their error bounds relative to the exact results."""

import math
from collections import defaultdict

import pytest

from reelwise.models import shortlist
from reelwise.plans import estimating, neighbors_sql
from reelwise.plans.common_sql import (
    SCORE,
    UNSEEN_SCORES,
    VALID_RATINGS,
    USER_NEIGHBORS,
)
from tests.comparing import to_rows, run_sql


@pytest.fixture(params=["larger_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_ranked_lists(rows):
    """Group ``(id, score)`` entries by user, asserting unique IDs, gapless ranks and sort order."""
    lists_by_user = defaultdict(list)
    for user, rank, candidate_id, score in sorted(rows):
        assert rank == len(lists_by_user[user]) + 1 and candidate_id not in dict(
            lists_by_user[user]
        )
        lists_by_user[user].append((candidate_id, score))
    for entries in lists_by_user.values():
        assert entries == sorted(
            entries, key=lambda entry: (-round(entry[1], 9), entry[0])
        )
    return lists_by_user


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
        WITH {VALID_RATINGS},
        dated AS (SELECT *, coalesce(strftime(rated_at, '%Y'), 'unknown') AS y FROM usable)
        SELECT coalesce(y, 'all'), count(*), count(DISTINCT user_id), count(DISTINCT movie_id),
               count(DISTINCT (user_id, movie_id))
        FROM dated GROUP BY ROLLUP (y) HAVING count(*) > 0"""
    estimates = sorted(to_rows(estimating.approx_sparsity(spark, data_dir)))
    for actual, expected in zip(
        estimates, sorted(to_rows(run_sql(exact_sql, data_dir))), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:5] == pytest.approx(expected[2:], rel=0.03)
        assert actual[5] == pytest.approx(1 - actual[1] / (actual[2] * actual[3]))


def test_approx_error_quantiles_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
        WITH {VALID_RATINGS}
        SELECT ceil(rating), list_sort(list(abs(least({SCORE}, 5) - rating)))
        FROM usable JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)
        GROUP BY ALL ORDER BY 1"""
    estimates = sorted(to_rows(estimating.approx_error_quantiles(spark, data_dir)))
    for actual, (stars, errors) in zip(
        estimates, to_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        n = len(errors)
        assert (*actual[:2], actual[-1]) == (stars, n, errors[-1])
        for probability, quantile in zip((0.25, 0.5, 0.75, 0.99), actual[2:]):
            low = math.floor((probability - 0.005) * n)
            high = math.ceil((probability + 0.005) * n) + 1
            assert errors[max(low, 1) - 1] <= quantile <= errors[min(high, n) - 1]


@pytest.mark.parametrize(
    ("data_dir", "depth"),
    [
        ("larger_dir", 256),
        ("larger_dir", 20),
        ("odd_dir", 256),
        ("odd_dir", 2),
        ("empty_dir", 256),
    ],
    indirect=["data_dir"],
)
def test_approx_neighbors_are_near_optimal_with_exact_similarities(
    spark, data_dir, depth
):
    exact_sql = f"""
        WITH {VALID_RATINGS}, rated AS (FROM usable), {USER_NEIGHBORS}
        SELECT user_id, neighbor_id, similarity, place FROM neighbors WHERE similarity > 0"""
    exact_pairs = to_rows(run_sql(exact_sql, data_dir))
    cosine = {
        (user, neighbor): similarity for user, neighbor, similarity, _ in exact_pairs
    }
    actual = to_rows(estimating.approx_user_neighbors(spark, data_dir, depth=depth))

    assert set(group_ranked_lists(actual)) == {user for user, _ in cosine}
    assert all(
        rank <= 19 and math.isclose(sim, cosine[user, neighbor])
        for user, rank, neighbor, sim in actual
    )
    assert sum(row[3] for row in actual) >= 0.95 * sum(
        row[2] for row in exact_pairs if row[3] <= 19
    )


def test_approx_recommendations_are_near_optimal(spark, data_dir, monkeypatch):
    monkeypatch.setattr(shortlist, "FIRST_SCOUTS", 20)
    exact_sql = (
        f"WITH {UNSEEN_SCORES} SELECT user_id, place, movie_id, score FROM ranked"
    )
    ranked = to_rows(run_sql(exact_sql, data_dir))
    exact_scores = {(user, movie): score for user, _, movie, score in ranked}
    exact_top_k = [row for row in ranked if row[1] <= 5]
    actual = to_rows(estimating.approx_recommend_all(spark, data_dir))

    exact_lists = group_ranked_lists(exact_top_k)
    approx_lists = group_ranked_lists(actual)
    assert {user: len(rows) for user, rows in approx_lists.items()} == {
        user: len(rows) for user, rows in exact_lists.items()
    }
    assert all(score == exact_scores[user, movie] for user, _, movie, score in actual)
    assert sum(
        score >= exact_lists[user][-1][1] for user, *_, score in actual
    ) >= 0.9 * len(actual)
    assert sum(row[3] for row in actual) >= 0.98 * sum(row[3] for row in exact_top_k)


def test_sampled_knn_rmse_is_within_tolerance(spark, data_dir):
    exact_sql = f"SELECT n_predictions, rmse FROM ({neighbors_sql.KNN_GLOBAL_ERRORS})"
    [(n_test, rmse)] = to_rows(run_sql(exact_sql, data_dir))
    estimate = estimating.approx_knn_rmse(spark, data_dir, sample_size=400).first()
    assert estimate.n_test == n_test
    assert estimate.estimated_rmse == (
        pytest.approx(rmse, rel=0.05) if n_test else None
    )
