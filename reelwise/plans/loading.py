"""Jobs that ingest raw CSV data into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.ratings import fault
from reelwise.sources import csv_lines, csv_records, schemas
from reelwise.sources.sinks import write_table
from reelwise.sources.tables import TableReader
from reelwise.sources.workspace import resolve_output_dir


def load_ratings_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw rating lines and return the status and parsed values of each.

    Writes valid rows to ``ratings.parquet`` and rejected rows to ``rejected_rating_lines``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "load_ratings_csv")
    parsed = csv_lines.parse_ratings(TableReader(spark, data_dir).read("rating_lines"))
    write_table(
        csv_lines.get_valid_rows(parsed, *schemas.RATINGS.names),
        f"{output_dir}/ratings.parquet",
    )
    write_table(
        csv_lines.get_rejected_rows(parsed), f"{output_dir}/rejected_rating_lines"
    )
    return parsed.select("line_id", "file_name", "status", *schemas.RATINGS.names)


def load_movies_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw movie lines and return the status and parsed values of each.

    Writes the latest record for each movie to ``movies.parquet`` and malformed rows to
    ``rejected_movie_lines``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "load_movies_csv")
    parsed = csv_lines.parse_movies(TableReader(spark, data_dir).read("movie_lines"))
    write_table(
        csv_lines.get_valid_rows(parsed, *schemas.MOVIES.names),
        f"{output_dir}/movies.parquet",
    )
    write_table(
        csv_lines.get_rejected_rows(parsed), f"{output_dir}/rejected_movie_lines"
    )
    return parsed.select("line_id", "status", *schemas.MOVIES.names)


def import_csv_by_header(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ratings_path: str | None = None,
    movies_path: str | None = None,
) -> DataFrame:
    """Import CSV files with any column order and return valid ratings joined with movie metadata.

    Each path is a file or a directory of files with mixed layouts; the defaults are ``ratings.csv``
    and ``movies.csv`` in ``data_dir``. Columns are resolved by header name, and the job fails if a
    file is missing a required column. Writes rejected rows, with the rejection reason, to
    ``rejected_ratings`` and ``rejected_movies``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "import_csv_by_header")
    input_dir = TableReader(spark, data_dir).folder
    movies = csv_records.read_movies(spark, movies_path or f"{input_dir}/movies.csv")
    ratings = csv_records.read_ratings(
        spark, ratings_path or f"{input_dir}/ratings.csv"
    )
    write_table(movies.where("reason IS NOT NULL"), f"{output_dir}/rejected_movies")

    catalog = movies.where("reason IS NULL").selectExpr(
        *schemas.MOVIES.names, "true AS is_listed"
    )
    reason = F.coalesce("reason", fault(F.isnotnull("is_listed")))
    validated = ratings.join(catalog, "movie_id", "left").withColumn("reason", reason)
    rejected = validated.where("reason IS NOT NULL").select(*ratings.columns)
    write_table(rejected, f"{output_dir}/rejected_ratings")
    return validated.where("reason IS NULL").select(
        *schemas.RATINGS.names, "title", "genres"
    )
