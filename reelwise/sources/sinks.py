"""Table and CSV sinks that overwrite their output on rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwise.functions.numeric import hash_bucket
from reelwise.session import get_shuffle_partitions
from reelwise.sources import files

# Double quotes and preserve whitespace and empty strings so that titles survive a round trip.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_partitioned_by_user(df: DataFrame, path: str, *sort_cols: str) -> DataFrame:
    """Write a table partitioned by user hash bucket so ``read_user_rows`` scans one partition.

    Range partitioning spreads a hot user's rows across several files instead of one huge file.
    """
    spark = df.sparkSession
    num_buckets = get_shuffle_partitions(spark)
    range_cols = ["user_bucket", "user_id", *sort_cols]
    bucketed_df = df.withColumn("user_bucket", hash_bucket(num_buckets, "user_id"))
    sorted_df = bucketed_df.repartitionByRange(*range_cols).sortWithinPartitions(
        *range_cols
    )
    stored_df = write_table(sorted_df, path, partition_by="user_bucket")
    files.write_json(spark, f"{path}/_layout.json", {"user_buckets": num_buckets})
    return stored_df.drop("user_bucket")


def read_user_rows(spark: SparkSession, path: str, user_id: int) -> DataFrame:
    """Read one user's rows from a table written by ``write_partitioned_by_user``."""
    num_buckets = files.read_json(spark, f"{path}/_layout.json")["user_buckets"]
    bucket_filter = F.col("user_bucket") == hash_bucket(
        num_buckets, F.lit(user_id).cast("long")
    )
    user_df = spark.read.parquet(path).where(
        bucket_filter & (F.col("user_id") == user_id)
    )
    return user_df.drop("user_bucket")


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write spreadsheet-compatible CSV files with headers, overwriting by default."""
    json_cols = {
        name: F.to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")
    }
    df.withColumns(json_cols).write.options(**_CSV_OPTIONS).csv(path, mode=mode)


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read files written by ``export_csv`` using an explicit schema."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    # Unquoted empty fields are always null. Override nullValue so quoted empty strings are not.
    return reader.csv(path, multiLine=True, nullValue="\0")
