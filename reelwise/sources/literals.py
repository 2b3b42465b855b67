"""Helpers for building small DataFrames from values on the driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a local relation from ``rows``, which needs no Python worker and has a known size."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def add_missing_labels(
    report: DataFrame, column: str, labels: Iterable[str]
) -> DataFrame:
    """Left-join ``labels`` to ``report`` on ``column``, so each missing label gets a row of nulls."""
    labels_df = literal_table(report.sparkSession, zip(labels), f"{column} string")
    return labels_df.join(report, column, "left")


def single_user_table(spark: SparkSession, user_id: int | None) -> DataFrame | None:
    """Return a single-row DataFrame of ``user_id``, or None if it is None (meaning all users)."""
    return (
        None if user_id is None else literal_table(spark, [[user_id]], "user_id long")
    )
