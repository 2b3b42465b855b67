"""Batch and streaming readers for the input tables in a data directory."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelwise.functions.ratings import is_valid_rating
from reelwise.session import apply_defaults
from reelwise.sources import csv_lines, csv_records, files, schemas
from reelwise.sources.workspace import resolve_output_dir

_log = logging.getLogger(__name__)

# CSV file (with header), or directory of such files, to read when the Parquet table is missing.
_CSV_FALLBACKS = {
    "ratings": "ratings.csv",
    "rating_lines": "ratings.csv",
    "movies": "movies.csv",
    "movie_lines": "movies.csv",
}
_RECORD_READERS = {
    "ratings": csv_records.read_ratings,
    "movies": csv_records.read_movies,
}
_LINE_SCHEMAS = {"rating_lines": schemas.RATINGS, "movie_lines": schemas.MOVIES}
_FACTOR_TABLES = ("user_factors", "movie_factors")
_MODEL_PREFIX = "model-"
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

FILES_PER_BATCH = 1000


def get_latest_model_dir(spark: SparkSession, base_dir: str) -> str | None:
    """Return the directory of the latest published model in ``base_dir``, or None."""
    dir_names = files.list_committed_subdirs(spark, base_dir, _MODEL_PREFIX)
    return f"{base_dir}/{dir_names[-1]}" if dir_names else None


def get_next_model_dir(spark: SparkSession, base_dir: str) -> str:
    """Return the directory for the next model version; committing it publishes the model."""
    latest_dir = get_latest_model_dir(spark, base_dir)
    return f"{base_dir}/{_MODEL_PREFIX}{int(latest_dir.rpartition('-')[2]) + 1 if latest_dir else 1:010d}"


class TableReader:
    """Reads ``<data_dir>/<table>.parquet``, a file or directory, with its declared schema.

    Factor tables from the latest published model take precedence over the top-level ones.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_defaults(spark)
        self.folder = str(data_dir).rstrip("/")

    @cached_property
    def movies(self) -> DataFrame:
        """The movie catalog."""
        return self.read("movies")

    @cached_property
    def usable_ratings(self) -> DataFrame:
        """The rating history, excluding null ids and out-of-range ratings; not deduplicated."""
        return self.read("ratings").where(is_valid_rating())

    @property
    def listed_ratings(self) -> DataFrame:
        """The valid ratings of movies in the catalog."""
        matched_df = self.usable_ratings.join(self.movies, "movie_id", "left_semi")
        return matched_df.select(*schemas.RATINGS.names)

    @property
    def usable_events(self) -> DataFrame:
        """The valid rating feed events, deduplicated by ``event_id``."""
        return (
            self.read("rating_feed")
            .where(is_valid_rating())
            .dropDuplicates(["event_id"])
        )

    def path(self, table: str) -> str:
        """Resolve the source path of ``table``."""
        model_dir = (
            get_latest_model_dir(self.spark, self.folder)
            if table in _FACTOR_TABLES
            else None
        )
        parquet_path = f"{model_dir or self.folder}/{table}.parquet"
        if table in _CSV_FALLBACKS and not files.exists(self.spark, parquet_path):
            csv_path = f"{self.folder}/{_CSV_FALLBACKS[table]}"
            if files.exists(self.spark, csv_path):
                return csv_path
        return parquet_path

    def is_csv(self, table: str) -> bool:
        """Return whether ``table`` is read from its CSV fallback."""
        return self.path(table).endswith(".csv")

    def read(self, table: str, out_dir: str | None = None) -> DataFrame:
        """Read ``table`` as a batch DataFrame.

        Unparseable CSV records are counted in a warning and quarantined in ``unreadable_<table>``,
        under ``out_dir`` if given or a new directory otherwise.
        """
        path = self.path(table)
        schema = schemas.SCHEMAS_BY_TABLE[table]
        if not path.endswith(".csv"):
            return self.spark.read.schema(schema).parquet(path)
        if table in _LINE_SCHEMAS:
            return csv_lines.read_lines(self.spark, path, _LINE_SCHEMAS[table])
        records_df = _RECORD_READERS[table](self.spark, path)
        rejected_df = records_df.where("reason IS NOT NULL")
        if num_rejected := rejected_df.count():
            quarantine_dir = f"{resolve_output_dir(self.spark, out_dir, 'quarantine')}/unreadable_{table}"
            rejected_df.write.parquet(quarantine_dir, mode="overwrite")
            _log.warning(
                "Set aside %d records of %s in %s", num_rejected, path, quarantine_dir
            )
        return records_df.where("reason IS NULL").select(*schema.names)

    def stream(self, table: str) -> DataFrame:
        """Read the Parquet files of ``table`` as a stream."""
        return self._arrivals(
            f"{self.folder}/{table}.parquet", "parquet", schemas.SCHEMAS_BY_TABLE[table]
        )

    def stream_paths(self, table: str) -> DataFrame:
        """Stream the ``path`` of each new file in ``table`` without reading its contents."""
        return self._arrivals(
            self.path(table), "binaryFile", _FILE_LISTING_SCHEMA
        ).select("path")

    def _arrivals(
        self, path: str, file_format: str, schema: StructType | str
    ) -> DataFrame:
        if not files.exists(self.spark, path):
            raise FileNotFoundError(path)
        if not files.is_directory(self.spark, path):
            # The streaming file source only accepts a single file as a glob pattern.
            parent_dir, _, file_name = path.rpartition("/")
            path = f"{parent_dir}/{{{file_name}}}"
        return self.spark.readStream.load(
            path, file_format, schema, maxFilesPerTrigger=FILES_PER_BATCH
        )
