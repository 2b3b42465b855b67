"""Tests for reading CSV files, versioned tables, saved models and the shared workspace."""

from pathlib import Path

import pytest
from pyspark.ml.recommendation import ALS

from reelwise import cli
from reelwise.models.factors import FactorModel
from reelwise.models.registry import ModelRegistry
from reelwise.sources import csv_lines, files, workspace
from reelwise.sources.sinks import read_csv_export
from tests.comparing import to_rows
from tests.odd_tables import write_tables


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "a.csv": [f"line {n}\r" for n in range(300)],
        "b.csv": ["header", "", "last"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    expected = [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]
    actual = sorted(to_rows(csv_lines.read_lines(session, str(tmp_path))))
    assert actual == [
        (line_id, *line) for line_id, line in enumerate(expected, start=1)
    ]


def test_cli_runs_job_on_csv_files(spark, tmp_path, capsys):
    (tmp_path / "movies.csv").write_text(
        'movieId,title,genres\n1,"Cellar, The",Drama\n2,Mist,\n'
    )
    (tmp_path / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\n7,1,4.5,0\n8,2,2.0,0\n8,3,5.0,0\nbroken\n"
    )
    cli.main(
        ["user_top_rated", str(tmp_path), "--n", "1", "--save", f"{tmp_path}/top.csv"]
    )
    schema = "user_id long, place long, movie_id long, title string, rating double"
    saved_df = read_csv_export(spark, f"{tmp_path}/top.csv", schema)
    assert sorted(to_rows(saved_df)) == [
        (7, 1, 1, "Cellar, The", 4.5),
        (8, 1, 2, "Mist", 2.0),
    ]

    cli.main(["ratings_with_titles", str(tmp_path), "--show", "1"])
    stdout = capsys.readouterr().out
    assert "Cellar, The" in stdout and "Mist" not in stdout


def test_cli_displays_four_decimals_and_saves_full_precision(spark, tmp_path, capsys):
    ratings = [(user, 10, rating, None) for user, rating in enumerate([1.0, 2.0, 2.0])]
    data_dir = write_tables(tmp_path, ratings=ratings, movies=[(10, "A", None)])
    cli.main(["movie_rating_stats", data_dir])
    assert "1.6667|" in capsys.readouterr().out
    cli.main(["movie_rating_stats", data_dir, "--save", f"{tmp_path}/saved"])
    assert spark.read.parquet(f"{tmp_path}/saved").first().mean_rating == 5 / 3


def test_cli_help_lists_every_job():
    usage = cli.build_parser().format_help()
    assert all(name in usage for name in cli.JOBS)


def test_model_can_be_overwritten_in_place_and_survives_failed_save(
    spark, odd_dir, out
):
    saved_model = FactorModel.load(spark, odd_dir).save(out)
    user_factors = sorted(to_rows(saved_model.users))
    assert sorted(to_rows(FactorModel.load(spark, out).save(out).users)) == user_factors
    failing_df = saved_model.movies.where(
        "assert_true(movie_id < 0, 'stopped') IS NULL"
    )
    with pytest.raises(Exception, match="stopped"):
        FactorModel(saved_model.users.limit(1), failing_df).save(out)
    assert sorted(to_rows(FactorModel.load(spark, out).users)) == user_factors


def test_loaded_spark_ml_model_gives_same_scores(spark, out):
    ratings_df = spark.sql(
        "SELECT id % 5 user_id, id % 7 movie_id, 1D + id % 4 rating FROM range(30)"
    )
    estimator = ALS(userCol="user_id", itemCol="movie_id", rank=3, maxIter=1, seed=1)
    als_model = estimator.setNumBlocks(1).fit(ratings_df)
    als_model.save(out)
    key_cols = ["user_id", "movie_id"]
    actual = sorted(
        to_rows(
            FactorModel.load(spark, out).score(ratings_df).select(*key_cols, "score")
        )
    )
    expected = sorted(
        to_rows(als_model.transform(ratings_df).select(*key_cols, "prediction"))
    )
    assert actual == [pytest.approx(row, rel=1e-5) for row in expected]


def test_partially_saved_model_is_not_loaded_or_published(spark, out):
    files.write_json(spark, f"{out}/model-0000000001/model.json", {"complete": False})
    registry = ModelRegistry(spark, out)
    with pytest.raises(ValueError, match="not saved to the end"):
        registry.publish()
    assert registry.current() is None


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_data(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    unscoped_df = workspace.materialize(session.range(3))
    with workspace.scratch_scope(session):
        assert workspace.materialize(session.range(2)).count() == 2
        assert len(list(tmp_path.glob("reelwise/*"))) == 2
    assert len(list(tmp_path.glob("reelwise/*"))) == 1
    assert unscoped_df.count() == 3
