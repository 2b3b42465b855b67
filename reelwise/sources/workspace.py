"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage, and tells the optimiser its true size, so
that a later join broadcasts it only while it is small.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelwise.session import is_local
from reelwise.sources import files

_log = logging.getLogger(__name__)
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors; it must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelwise-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique directory for this run of ``job``."""
    folder = out_dir.rstrip("/") if out_dir else _new_unique_dir(spark, job)
    _log.info("%s writes to %s", job, folder)
    return folder


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to scratch storage and read it back with ``spark`` or its own session.

    The files are deleted when the enclosing ``scratch_scope`` exits, or on application exit if
    there is none.
    """
    return _store(frame, spark or frame.sparkSession, _scope.get())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Store tables materialized in the block in a temporary directory that is deleted on exit.

    Yields a function that materializes a DataFrame in the parent scope so it outlives the block.
    """
    folder = _new_unique_dir(spark, "scratch")
    fs, hadoop_path = files.locate(spark, folder)
    fs.mkdirs(hadoop_path)
    parent_scope = _scope.get()
    token = _scope.set(folder)
    try:
        yield lambda df: _store(df, spark, parent_scope)
    finally:
        _scope.reset(token)
        fs.delete(hadoop_path, True)


class IterationCheckpoint:
    """Checkpoints a DataFrame across loop iterations, keeping only the latest version on disk.

    ``options`` are passed to the Parquet writer.
    """

    def __init__(self, spark: SparkSession, **options: str):
        self._spark, self._options = spark, options
        self._scope = _scope.get()
        self._latest: str | None = None

    def replace(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame``, which may read the previous version, then delete that version."""
        folder = _new_scratch_dir(self._spark, self._scope)
        stored_df = _store(frame, self._spark, self._scope, folder, **self._options)
        if self._latest:
            fs, hadoop_path = files.locate(self._spark, self._latest)
            fs.delete(hadoop_path, True)
        self._latest = folder
        return stored_df


def _store(
    frame: DataFrame,
    spark: SparkSession,
    scope: str | None,
    folder: str | None = None,
    **options: str,
) -> DataFrame:
    folder = folder or _new_scratch_dir(spark, scope)
    # Disabling dictionary encoding speeds up writes and makes file size a better size estimate.
    frame.write.option("parquet.enable.dictionary", "false").options(**options).parquet(
        folder
    )
    if not scope:
        fs, hadoop_path = files.locate(spark, folder)
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(frame.schema).parquet(folder)


def _new_scratch_dir(spark: SparkSession, scope: str | None) -> str:
    return f"{scope}/{uuid.uuid4().hex}" if scope else _new_unique_dir(spark, "scratch")


def _new_unique_dir(spark: SparkSession, purpose: str) -> str:
    return f"{get_shared_dir(spark)}/reelwise/{purpose}-{uuid.uuid4().hex}"
