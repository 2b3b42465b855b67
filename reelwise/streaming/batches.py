"""Helpers for processing the available input files in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelwise.sources.tables import TableReader
from reelwise.sources.workspace import materialize, scratch_scope


def read_deduplicated_events(tables: TableReader) -> DataFrame:
    """Read the rating feed as a stream, deduplicated by ``event_id``.

    Duplicates can arrive arbitrarily late, so no watermark is set: the state store keeps one small
    key per event on disk.
    """
    return tables.stream("rating_feed").dropDuplicates(["event_id"])


def process_available_batches(
    stream_df: DataFrame,
    output_dir: str,
    batch_fn: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> None:
    """Call ``batch_fn(batch_df, batch_id)`` for each available micro-batch, then stop.

    After a failure the last batch is replayed with the same id, so ``batch_fn`` must write
    idempotently. Each batch is materialized first, which updates streaming state exactly once and
    lets ``batch_fn`` reread it with adaptive query execution, which streaming queries lack.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            batch_fn(materialize(batch_df, spark), batch_id)

    query = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
