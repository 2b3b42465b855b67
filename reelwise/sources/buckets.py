"""Tables partitioned by a key's hash bucket, so lookups scan only the matching partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwise.functions.numeric import hash_bucket
from reelwise.session import get_shuffle_partitions
from reelwise.sources import files

_BUCKET_COLUMN = "key_bucket"


@dataclass(frozen=True)
class BucketedTable:
    """A hash-bucketed table at ``path``, with one bucket per shuffle partition at write time."""

    spark: SparkSession
    path: str

    def write(self, df: DataFrame, key: str) -> None:
        """Write ``df`` bucketed by ``key``. Skewed buckets are split across multiple tasks."""
        layout = {
            "key": key,
            "buckets": get_shuffle_partitions(self.spark),
            "schema": df.schema.toDDL(),
        }
        bucketed_df = df.withColumn(_BUCKET_COLUMN, hash_bucket(layout["buckets"], key))
        sorted_df = bucketed_df.hint("rebalance", _BUCKET_COLUMN).sortWithinPartitions(
            _BUCKET_COLUMN, key
        )
        sorted_df.write.parquet(self.path, mode="overwrite", partitionBy=_BUCKET_COLUMN)
        files.write_json(self.spark, f"{self.path}/_layout.json", layout)

    def exists(self) -> bool:
        """Return whether a bucketed table exists at ``path``."""
        return files.exists(self.spark, f"{self.path}/_layout.json")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered by a semi join on all columns of ``only``."""
        layout = files.read_json(self.spark, f"{self.path}/_layout.json")
        schema = StructType.fromDDL(layout["schema"])
        df = self.spark.read.schema(
            f"{layout['schema']}, {_BUCKET_COLUMN} int"
        ).parquet(self.path)
        if only is not None:
            if layout["key"] in only.columns:
                bucket_ids = only.select(
                    hash_bucket(layout["buckets"], layout["key"])
                ).distinct()
                df = df.where(
                    F.col(_BUCKET_COLUMN).isin(
                        [bucket for bucket, in bucket_ids.collect()]
                    )
                )
            df = df.join(only, only.columns, "left_semi")
        return df.select(*schema.names)
