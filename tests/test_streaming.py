"""Tests that streaming results do not depend on micro-batch boundaries or restarts."""

from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from reelwise.models.factors import FactorModel
from reelwise.plans.common_sql import VALID_EVENTS, VALID_RATINGS
from reelwise.sources import files, workspace
from reelwise.streaming import answering, ingesting, retraining, tracking
from tests import plain_als
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    to_rows,
    run_sql,
    get_reference_sql,
)
from tests.odd_tables import (
    BASE_TIME,
    build_edge_case_tables,
    write_parquet_file,
    write_tables,
)

STREAMING_TABLES = ("rating_feed", "rating_lines", "score_requests", "list_requests")


def write_incremental_batches(data_dir, n_batches):
    """Write the static tables, then append a batch to each streaming table before every yield."""
    tables = build_edge_case_tables()
    write_tables(
        data_dir,
        **{name: rows for name, rows in tables.items() if name not in STREAMING_TABLES},
    )
    for batch_index in range(n_batches):
        for name in STREAMING_TABLES:
            path = data_dir / f"{name}.parquet" / f"part-{batch_index}.parquet"
            write_parquet_file(path, name, tables[name][batch_index::n_batches])
        yield str(data_dir)


@contextmanager
def stopped_before_committing(table):
    """Inject a failure between writing and committing ``table``, and expect the stream to fail."""
    original_commit = files.commit

    def commit_or_fail(spark, path):
        if f"/{table}/" in path:
            raise InterruptedError(path)
        original_commit(spark, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "commit", commit_or_fail)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            yield


def run_with_restart(spark, job, input_dir, output_dir, last_table):
    """Run ``job`` on three batches, failing the second mid-write, and return the final result."""
    for batch_index, data_dir in enumerate(write_incremental_batches(input_dir, 3)):
        if batch_index == 1:
            with stopped_before_committing(last_table):
                job(spark, data_dir, output_dir)
        else:
            result_df = job(spark, data_dir, output_dir)
    return result_df


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        (tracking.stream_upsert_ratings, "current_ratings"),
        (tracking.stream_user_top_rated, "top_rated"),
        (tracking.stream_sparsity, "first_seen"),
        (tracking.stream_daily_errors, "daily_errors"),
        (answering.stream_recommend_requests, "answers"),
        (answering.stream_request_outcomes, "outcomes"),
    ],
)
def test_result_matches_reference_after_restart(spark, tmp_path, out, job, last_table):
    result_df = run_with_restart(spark, job, tmp_path, out, last_table)
    assert_matches_sql(result_df, get_reference_sql(job), tmp_path)


def test_csv_files_are_loaded_incrementally(spark, tmp_path, out):
    landing_dir = tmp_path / "ratings.csv"
    landing_dir.mkdir()
    for name, text in (
        ("day 1.csv", "userId,movieId,rating,timestamp\n1,2,4.0,\nbroken\n"),
        ("100%.csv", "rating,userId,movieId\n7,1,3\n2,1,4"),
    ):
        (landing_dir / name).write_text(text)
        file_stats_df = ingesting.stream_load_ratings_csv(spark, str(tmp_path), out)
    assert sorted(to_rows(file_stats_df)) == [
        ("100%.csv", 1, 1, 0, 2.0),
        ("day 1.csv", 1, 0, 1, 4.0),
    ]


def test_every_event_is_ingested_or_rejected_exactly_once(spark, tmp_path, out):
    job = ingesting.stream_ingest_ratings
    ingested_df = run_with_restart(spark, job, tmp_path, out, "rejected_events")
    assert_matches_sql(ingested_df, get_reference_sql(job), tmp_path)
    rejected_df = spark.read.parquet(f"{out}/rejected_events").where(
        "fault IS NOT NULL"
    )
    event_ids_df = ingested_df.select("event_id").union(rejected_df.select("event_id"))
    assert_matches_sql(
        event_ids_df, "SELECT DISTINCT event_id FROM rating_feed", tmp_path
    )


def test_split_stays_balanced_and_assignments_are_stable(spark, tmp_path, out):
    assigned_rows = set()
    for data_dir in write_incremental_batches(tmp_path, 3):
        if assigned_rows:
            with stopped_before_committing("user_counts"):
                ingesting.stream_balanced_split(spark, data_dir, out)
        rows = to_rows(ingesting.stream_balanced_split(spark, data_dir, out))
        events_sql = f"WITH {VALID_EVENTS} SELECT event_id, user_id, movie_id, rating FROM usable_events"
        assert_same_rows(
            [row[:4] for row in rows], to_rows(run_sql(events_sql, data_dir))
        )
        counts = Counter((user, split_label) for _, user, _, _, split_label in rows)
        assert all(
            counts[user, "train"] - counts[user, "test"] in (0, 1) for user, _ in counts
        )
        assert assigned_rows < set(rows)
        assigned_rows = set(rows)


def test_each_batch_atomically_publishes_model_with_lower_rmse(spark, tmp_path, out):
    model_store = retraining.VersionedModelStore(spark, out)
    batches = write_incremental_batches(tmp_path, 2)
    retraining.stream_retrain_model(spark, next(batches), out)
    first_version_users = sorted(to_rows(model_store.read().users))

    data_dir = next(batches)
    with stopped_before_committing("movies"):
        retraining.stream_retrain_model(spark, data_dir, out)
    assert sorted(to_rows(model_store.read().users)) == first_version_users

    versions = sorted(retraining.stream_retrain_model(spark, data_dir, out).collect())
    select_clause = "SELECT user_id, movie_id, rating"
    events = to_rows(
        run_sql(f"WITH {VALID_EVENTS} {select_clause} FROM usable_events", data_dir)
    )
    assert [row.version for row in versions] == [1, 2]
    assert sum(row.n_events for row in versions) == len(events)
    assert all(row.rmse_after < row.rmse_before for row in versions)

    saved_users, _ = plain_als.collect_factors(FactorModel.load(spark, data_dir))
    users, movies = plain_als.collect_factors(model_store.read())
    active_users = {user for user, _, _ in events}
    assert set(users) == set(saved_users) | active_users
    assert all(
        (users[user] == saved_users[user]).all() for user in set(users) - active_users
    )
    history = events + to_rows(
        run_sql(f"WITH {VALID_RATINGS} {select_clause} FROM usable", data_dir)
    )
    expected_movies = plain_als.fit_movies(
        [row for row in history if row[0] in users], users, 0.1
    )
    most_rated_movie = Counter(movie for _, movie, _ in events).most_common(1)[0][0]
    assert movies[most_rated_movie] == pytest.approx(
        expected_movies[most_rated_movie], abs=1e-5
    )


def test_single_event_materializes_only_rows_of_affected_ids(
    spark, tmp_path, out, monkeypatch
):
    ids = range(100)
    data_dir = write_tables(
        tmp_path,
        ratings=[
            (user, (user + offset) % 100, 3.0, None)
            for user in ids
            for offset in range(4)
        ],
        user_factors=[(user, [1.0, 0.5]) for user in ids],
        movie_factors=[(movie, [0.5, 1.0]) for movie in ids],
        rating_feed=[(0, 1, 50, 5.0, None, BASE_TIME)],
    )
    row_counts, original_store = [], workspace._store

    def store_and_count(*args):
        stored_df = original_store(*args)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(workspace, "_store", store_and_count)
    assert retraining.stream_retrain_model(spark, data_dir, out).first()[1:4] == (
        1,
        1,
        1,
    )
    assert max(row_counts) == 5


def test_stream_without_input_files_returns_empty_result(spark, tmp_path):
    (tmp_path / "rating_feed.parquet").mkdir()
    assert tracking.stream_upsert_ratings(spark, str(tmp_path)).isEmpty()
