"""CSV readers that support any column order and multiline records.

Column positions come from each file's header. Every record is returned with its ``file_name`` and
either its typed values or its raw ``record`` text and a rejection ``reason``.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructType, TimestampType

from reelwise.operators.joins import prepare_skew_join_lookup
from reelwise.sources import schemas
from reelwise.sources.csv_lines import MALFORMED, SUPERSEDED
from reelwise.sources.headers import file_name, locate_columns
from reelwise.sources.literals import literal_table
from reelwise.sources.workspace import materialize

# Epoch seconds beyond this are past the year 5000, and most likely milliseconds.
_MAX_EPOCH_SECONDS = 10**11


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings from ``path``, rejecting malformed records but not null or out-of-range values."""
    # Disabling multiline mode keeps large files splittable.
    return _read_csv(spark, path, schemas.RATINGS, multi_line=False).drop("place")


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read movies from ``path``, marking all but the last record per movie as superseded."""
    records = _read_csv(spark, path, schemas.MOVIES, multi_line=True)
    last_positions = prepare_skew_join_lookup(
        records.groupBy("movie_id").agg(F.max("place").alias("last"))
    )
    rejection_reason = F.when(F.isnull("movie_id"), "missing_id").when(
        F.expr("place != last"), SUPERSEDED
    )
    validated = records.join(last_positions, "movie_id", "left").withColumn(
        "reason", F.coalesce("reason", rejection_reason)
    )
    return validated.select(*records.columns).drop("place")


def _read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool
) -> DataFrame:
    dfs = [
        literal_table(
            spark,
            [],
            f"file_name string, {schema.toDDL()}, record string, reason string, "
            "place struct<file: string, serial: long>",
        )
    ]
    for header, names_by_url in _group_files_by_header(spark, path).items():
        num_fields, field_indices = locate_columns(
            header, schema, min(names_by_url.values())
        )
        field_names = [f"field_{index}" for index in range(num_fields)]
        raw_df = spark.read.csv(
            path,
            ", ".join(f"{name} string" for name in [*field_names, "broken"]),
            header=True,
            escape='"',
            multiLine=multi_line,
            columnNameOfCorruptRecord="broken",
        )
        raw_df = raw_df.withColumn("file", F.col("_metadata.file_path"))
        dfs.append(
            _cast_to_schema(
                raw_df.where(F.col("file").isin(*names_by_url)),
                field_names,
                field_indices,
                schema,
            )
        )
    return materialize(reduce(DataFrame.unionByName, dfs))


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, dict[str, str]]:
    """Map each distinct header to ``{url: file name}``. Collects one row per file to the driver."""
    lines = spark.read.text(path).where(
        "_metadata.file_block_start = 0 AND trim(value) != ''"
    )
    lines = lines.selectExpr(
        "_metadata.file_path file", "value", "monotonically_increasing_id() n"
    )
    headers = lines.groupBy("file").agg(file_name("file"), F.min_by("value", "n"))
    files_by_header = defaultdict(dict)
    for url, name, header in headers.collect():
        files_by_header[header][url] = name
    return files_by_header


def _cast_to_schema(
    raw_df: DataFrame, field_names: list[str], field_indices: list, schema: StructType
) -> DataFrame:
    raw_values = [
        F.lit(None).cast("string") if index is None else F.col(field_names[index])
        for index in field_indices
    ]
    values = [
        _parse_field(text, column.dataType) for text, column in zip(raw_values, schema)
    ]
    cast_failures = (
        (F.trim(text) != "") & value.isNull() for text, value in zip(raw_values, values)
    )
    is_malformed = reduce(
        Column.__or__, cast_failures, F.isnotnull("broken")
    ).eqNullSafe(True)
    record = F.coalesce("broken", F.to_csv(F.struct(*field_names), {"escape": '"'}))
    return raw_df.select(
        file_name("file").alias("file_name"),
        *(
            F.when(~is_malformed, value).alias(name)
            for name, value in zip(schema.names, values)
        ),
        F.when(is_malformed, record).alias("record"),
        F.when(is_malformed, MALFORMED).alias("reason"),
        F.struct("file", F.monotonically_increasing_id().alias("serial")).alias(
            "place"
        ),
    )


def _parse_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return F.nullif(text, F.lit(""))
    if isinstance(data_type, TimestampType):
        seconds = text.try_cast(LongType())
        return F.when(
            seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
            F.timestamp_seconds(seconds),
        )
    return text.try_cast(data_type)
