"""Streaming jobs that ingest ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.ratings import is_valid_rating, rating_day
from reelwise.operators.catalog import with_rejection_reason
from reelwise.operators.split import assign_split_incrementally
from reelwise.sources import csv_lines, schemas
from reelwise.sources.tables import TableReader
from reelwise.sources.versioned import AppendTable, KeyedTable
from reelwise.sources.workspace import materialize, resolve_output_dir
from reelwise.streaming.batches import (
    read_deduplicated_events,
    process_available_batches,
)

FILE_ACCOUNTS = (
    "file_name string, n_ok long, n_out_of_range long, n_malformed long, stars double"
)
INGESTED_RATINGS = (
    "event_id long, user_id long, movie_id long, title string, rating double, "
    "rated_at timestamp, rating_day date"
)
HALVES = "event_id long, user_id long, movie_id long, rating double, half string"


def stream_load_ratings_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally load rating CSV lines and track load statistics per file.

    Reads ``rating_lines``, or the CSV files landing in a ``ratings.csv`` directory. Appends to
    ``ratings`` and ``rejected_rating_lines``, and updates ``file_accounts``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "stream_load_ratings_csv")
    ratings_table = AppendTable(spark, f"{output_dir}/ratings", schemas.RATINGS.toDDL())
    rejected_schema = f"{schemas.LINES.toDDL()}, status string"
    rejected_table = AppendTable(
        spark, f"{output_dir}/rejected_rating_lines", rejected_schema
    )
    file_stats_table = KeyedTable(
        spark, f"{output_dir}/file_accounts", FILE_ACCOUNTS, ["file_name"]
    )

    def load_lines(lines_df: DataFrame, batch_id: int) -> None:
        parsed_df = csv_lines.parse_ratings(lines_df)
        ratings_table.append(
            csv_lines.get_valid_rows(parsed_df, *schemas.RATINGS.names), batch_id
        )
        rejected_table.append(csv_lines.get_rejected_rows(parsed_df), batch_id)
        # Headers add to no count, but including them gives header-only files a statistics row.
        with_headers_df = parsed_df.unionByName(
            lines_df.where("line_no = 1"), allowMissingColumns=True
        )
        statuses = (csv_lines.OK, csv_lines.OUT_OF_RANGE, csv_lines.MALFORMED)
        batch_stats_df = with_headers_df.groupBy("file_name").agg(
            *(
                F.count_if(F.col("status") == status).alias(f"n_{status}")
                for status in statuses
            ),
            F.sum(F.when(F.col("status") == csv_lines.OK, F.col("rating"))).alias(
                "stars"
            ),
        )
        file_stats_table.add(batch_stats_df, batch_id)

    def load_files(paths_df: DataFrame, batch_id: int) -> None:
        if paths := [row.path for row in paths_df.collect()]:
            load_lines(csv_lines.read_lines(spark, paths, schemas.RATINGS), batch_id)

    tables = TableReader(spark, data_dir)
    if tables.is_csv("rating_lines"):
        process_available_batches(
            tables.stream_paths("rating_lines"), output_dir, load_files
        )
    else:
        process_available_batches(tables.stream("rating_lines"), output_dir, load_lines)
    return (
        file_stats_table.read()
        .withColumn("mean_rating", F.try_divide("stars", "n_ok"))
        .drop("stars")
    )


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and validate the rating feed, and enrich it with movie titles.

    Appends valid events to ``ratings``, partitioned by day, and the rest to ``rejected_events``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "stream_ingest_ratings")
    tables = TableReader(spark, data_dir)
    ratings_table = AppendTable(
        spark, f"{output_dir}/ratings", INGESTED_RATINGS, partition_by="rating_day"
    )
    rejected_schema = f"{schemas.RATING_FEED.toDDL()}, fault string"
    rejected_table = AppendTable(
        spark, f"{output_dir}/rejected_events", rejected_schema
    )

    def ingest_batch(events_df: DataFrame, batch_id: int) -> None:
        validated_df = with_rejection_reason(events_df, tables.movies).withColumn(
            "rating_day", rating_day()
        )
        ratings_table.append(
            validated_df.where("fault IS NULL").hint("rebalance", "rating_day"),
            batch_id,
        )
        rejected_table.append(validated_df.where("fault IS NOT NULL"), batch_id)

    process_available_batches(
        read_deduplicated_events(tables), output_dir, ingest_batch
    )
    return ratings_table.read()


def stream_balanced_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each user's incoming ratings alternately to train and test for a balanced split.

    Appends to ``halves``; ``user_counts`` carries the alternation across micro-batches.
    """
    output_dir = resolve_output_dir(spark, out_dir, "stream_balanced_split")
    splits_table = AppendTable(
        spark, f"{output_dir}/halves", HALVES, partition_by="half"
    )
    counts_table = KeyedTable(
        spark, f"{output_dir}/user_counts", "user_id long, n_ratings long", ["user_id"]
    )

    def split_batch(events_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = events_df.groupBy("user_id").agg(
            F.count("*").alias("n_ratings")
        )
        prior_counts_df = materialize(
            counts_table.read(batch_id - 1, only=batch_counts_df.select("user_id"))
        )
        splits_table.append(
            assign_split_incrementally(
                events_df, prior_counts_df, ["received_at", "event_id"]
            ),
            batch_id,
        )
        grouped_counts = prior_counts_df.union(batch_counts_df).groupBy("user_id")
        counts_table.upsert(
            grouped_counts.agg(F.sum("n_ratings").alias("n_ratings")), batch_id
        )

    process_available_batches(
        read_deduplicated_events(TableReader(spark, data_dir)).where(is_valid_rating()),
        output_dir,
        split_batch,
    )
    return splits_table.read()
