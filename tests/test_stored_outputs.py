"""Tests for batch job outputs, including their behavior on reruns and failures."""

import statistics
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelwise.models import experiment
from reelwise.operators import split
from reelwise.plans import loading, neighbors, preparing
from reelwise.sources.sinks import read_user_rows
from reelwise.sources.tables import TableReader
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    to_rows,
    get_reference_sql,
)
from tests.odd_tables import GUEST_USER_ID, write_tables


@pytest.mark.parametrize(
    ("job", "table", "quarantine"),
    [
        (loading.load_ratings_csv, "ratings", "rejected_rating_lines"),
        (loading.load_movies_csv, "movies", "rejected_movie_lines"),
    ],
)
def test_reload_overwrites_table_and_quarantine(
    spark, odd_dir, out, job, table, quarantine
):
    job(spark, odd_dir, out)
    lines_df = job(spark, odd_dir, out)
    loaded_df = TableReader(spark, out).read(table)
    assert_same_rows(
        to_rows(loaded_df),
        to_rows(lines_df.where("status = 'ok'").select(loaded_df.columns)),
    )
    source_table = quarantine.removeprefix("rejected_")
    assert_matches_sql(
        spark.read.parquet(f"{out}/{quarantine}"),
        f"""SELECT l.*, status FROM {source_table} l JOIN ({get_reference_sql(job)}) USING (line_id)
            WHERE status IN ('malformed', 'out_of_range')""",
        odd_dir,
    )


def test_invalid_ratings_are_quarantined_with_rejection_reason(spark, odd_dir, out):
    report_df = preparing.ratings_quality_report(spark, odd_dir, out)
    violations_df = report_df.where("finding NOT IN ('first_rating', 'repeated_pair')")
    rejected_counts_df = (
        spark.read.parquet(f"{out}/rejected_ratings").groupBy("finding").count()
    )
    assert_same_rows(
        to_rows(rejected_counts_df), to_rows(violations_df.select("finding", "n_rows"))
    )


def test_unbalanced_split_raises_with_user_id_and_is_not_published(
    spark, odd_dir, out, monkeypatch
):
    def make_unbalanced_split(ratings, catalog):
        split_label = F.when(F.col("user_id") == GUEST_USER_ID, "train").otherwise(
            F.col("half")
        )
        rating_counts_df = split.balanced_split(ratings, catalog=catalog).tallies
        return split.Split(rating_counts_df.withColumn("half", split_label))

    monkeypatch.setattr(experiment, "balanced_split", make_unbalanced_split)
    with pytest.raises(
        split.UnbalancedSplitError, match=rf": {GUEST_USER_ID} \(190 train, 0 test\)"
    ):
        preparing.split_balance_check(spark, odd_dir)
    with pytest.raises(split.UnbalancedSplitError):
        preparing.prepare_train_test(spark, odd_dir, out)
    assert not Path(out, "train").exists() and not Path(out, "test").exists()


def test_downstream_jobs_reuse_stored_split_and_neighbors(
    spark, odd_dir, out, monkeypatch
):
    preparing.prepare_train_test(spark, odd_dir, out)
    monkeypatch.setattr(
        experiment, "balanced_split", lambda *_: pytest.fail("split again")
    )
    neighbors.knn_user_neighbors(spark, odd_dir, out)
    monkeypatch.setattr(
        experiment, "nearest_users", lambda *_: pytest.fail("searched again")
    )
    job = neighbors.knn_recommend_by_sum
    expected_sql = f"FROM ({get_reference_sql(job)}) WHERE user_id = 43 AND place <= 3"
    assert_matches_sql(job(spark, odd_dir, out, n=3, user_id=43), expected_sql, odd_dir)


def test_single_user_query_skips_full_neighbor_search(spark, odd_dir, out):
    job = neighbors.knn_recommend_by_estimate
    expected_sql = f"FROM ({get_reference_sql(job)}) WHERE user_id = 7"
    assert_matches_sql(job(spark, odd_dir, out, user_id=7), expected_sql, odd_dir)
    known_user_df = neighbors.knn_one_user(
        spark, odd_dir, out, user_id=7, movie_ids=[10, 11, 11]
    )
    all_movies_sql = get_reference_sql(neighbors.knn_one_user).replace(
        "1::BIGINT", "7::BIGINT"
    )
    assert_matches_sql(
        known_user_df, f"FROM ({all_movies_sql}) WHERE movie_id IN (10, 11)", odd_dir
    )
    unknown_user_df = neighbors.knn_one_user(
        spark, odd_dir, out, user_id=777, movie_ids=[888]
    )
    assert to_rows(unknown_user_df) == [(777, 888, None, False, 0, 0, 0)]
    assert not list(Path(out).glob("stages/*/neighbors-*"))


def test_user_history_read_uses_partition_pruning(spark, odd_dir, out, capsys):
    histories = to_rows(preparing.user_rating_history(spark, odd_dir, out))
    user_history_df = read_user_rows(spark, f"{out}/histories", GUEST_USER_ID)
    assert_same_rows(
        to_rows(user_history_df), [row for row in histories if row[0] == GUEST_USER_ID]
    )
    user_history_df.explain()
    assert "PartitionFilters: [isnotnull(user_bucket" in capsys.readouterr().out


def test_pivot_writes_column_mapping_and_pads_missing_movies(spark, tmp_path, out):
    ratings = [(1, 20, 4.0, None), (2, 20, 3.0, None), (3, 10, 5.0, None)]
    data_dir = write_tables(
        tmp_path, ratings=ratings, movies=[(10, "A", None), (20, "B", None)]
    )
    pivot_df = preparing.user_movie_pivot(spark, data_dir, out, n=3)
    assert sorted(to_rows(pivot_df)) == [(1, 4, 0, 0), (2, 3, 0, 0), (3, 0, 5, 0)]
    assert dict(to_rows(spark.read.parquet(f"{out}/pivot_columns"))) == {
        "top_1": 20,
        "top_2": 10,
    }
