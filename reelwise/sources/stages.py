"""Persisted stage outputs that let a restarted job skip completed stages."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelwise.sources import files
from reelwise.sources.buckets import BucketedTable
from reelwise.sources.sinks import write_table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageStore:
    """Stores each stage's output in its own directory, committed when the stage completes."""

    spark: SparkSession
    path: str

    @classmethod
    def for_inputs(
        cls,
        spark: SparkSession,
        out_dir: str,
        input_paths: Sequence[str],
        *settings: object,
    ) -> StageStore:
        """Return a store keyed by a fingerprint of the input file metadata and ``settings``."""
        files_df = spark.read.load(
            list(input_paths), format="binaryFile", recursiveFileLookup=True
        )
        files_hash = files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
        fingerprint = hashlib.sha256(repr((files_hash, settings)).encode()).hexdigest()[
            :16
        ]
        return cls(spark, f"{out_dir}/stages/{fingerprint}")

    def is_finished(self, name: str) -> bool:
        """Return whether this run or an earlier one has committed the stage."""
        return files.is_committed(self.spark, f"{self.path}/{name}")

    def folder(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Return the stage directory, populating it with ``write_fn`` unless already committed."""
        stage_dir = f"{self.path}/{name}"
        if self.is_finished(name):
            _log.info("Reusing finished stage %s", name)
        else:
            write_fn(stage_dir)
            files.commit(self.spark, stage_dir)
        return stage_dir

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the persisted result of ``build_fn()``, computing it only if needed."""

        def write_stage(stage_dir: str) -> None:
            schema = write_table(build_fn(), stage_dir).schema
            files.write_json(
                self.spark, f"{stage_dir}/_schema.json", schema.jsonValue()
            )

        stage_dir = self.folder(name, write_stage)
        schema = StructType.fromJson(
            files.read_json(self.spark, f"{stage_dir}/_schema.json")
        )
        return self.spark.read.schema(schema).parquet(stage_dir)

    def bucketed(self, name: str, df: DataFrame, key: str) -> BucketedTable:
        """Return ``df`` as a table bucketed for lookups by ``key``, writing it only if needed."""
        stage_dir = self.folder(
            name, lambda path: BucketedTable(self.spark, path).write(df, key)
        )
        return BucketedTable(self.spark, stage_dir)

    def save_value(self, name: str, value: Any) -> None:
        """Commit a stage whose output is a small JSON-serializable ``value``."""
        self.folder(
            name, lambda path: files.write_json(self.spark, f"{path}/value.json", value)
        )

    def load_value(self, name: str) -> Any:
        """Load the value stored by ``save_value``."""
        return files.read_json(self.spark, f"{self.path}/{name}/value.json")
