"""Skew-tolerant ranking, row numbering and running totals within groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.session import get_shuffle_partitions
from reelwise.sources.workspace import materialize

Order = Sequence[Column | str]

# Groups with more rows than this are sorted in range slices rather than by a single task.
HOT_GROUP_ROWS = 50_000

# Maximum number of copies generated from one row in a single explode.
REPEAT_CHUNK = 4096


def top_n(frame: DataFrame, by: Sequence[str], order: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``place``.

    Below its window group limit threshold, Spark trims each group to ``n`` rows per task before the
    shuffle, so skew is harmless. For larger ``n``, skewed groups are numbered in slices.
    """
    threshold = frame.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n < int(threshold):
        window = Window.partitionBy(*by).orderBy(*order)
        ranked = frame.withColumn("_place", F.row_number().over(window))
    else:
        ranked = add_row_numbers(materialize(frame), by, _place=order)
    top_rows = ranked.where(f"_place <= {n}")
    return top_rows.withColumn("place", F.col("_place").cast("long")).drop("_place")


def first_n_rows(frame: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by all columns, with a 1-based rank in ``place``."""
    head = frame.orderBy(*frame.columns).limit(n)
    rows = head.agg(
        F.sort_array(F.collect_list(F.struct(*frame.columns))).alias("rows")
    )
    return rows.select(F.posexplode("rows")).selectExpr(
        "bigint(pos + 1) AS place", "col.*"
    )


def add_row_numbers(frame: DataFrame, by: Sequence[str], **orders: Order) -> DataFrame:
    """Add a 1-based row number per group for each named ordering; see ``running_total``."""

    def number_rows(df: DataFrame, total_fn: Callable[..., DataFrame]) -> DataFrame:
        for name, order in orders.items():
            totals = total_fn(df, by, order, F.lit(1))
            df = totals.withColumnRenamed("running_total", name).drop("group_total")
        return df

    return _apply_with_skew_handling(frame, by, number_rows)


def running_total(
    frame: DataFrame, by: Sequence[str], order: Order, weight: Column
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative ``weight`` per group, and ``group_total``.

    Regular groups use ``windowed_total`` and skewed groups use ``sliced_total``. If ``by`` is
    empty, the whole table is treated as one skewed group. ``frame`` is read more than once.
    """
    return _apply_with_skew_handling(
        frame, by, lambda df, total_fn: total_fn(df, by, order, weight)
    )


def split_skewed_groups(
    frame: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of regular groups and of skewed groups, the latter None if there are none.

    Only the largest groups count as skewed, at most as many as there are shuffle partitions. Any
    other group fits in an average-sized task.
    """
    group_hash = F.xxhash64(*by)
    sizes = frame.groupBy(group_hash).count().where(f"count > {HOT_GROUP_ROWS}")
    largest = sizes.orderBy(F.desc("count")).head(
        get_shuffle_partitions(frame.sparkSession)
    )
    if not largest:
        return frame, None
    is_skewed = group_hash.isin([key for key, _ in largest])
    return frame.where(~is_skewed), frame.where(is_skewed)


def windowed_total(
    frame: DataFrame, by: Sequence[str], order: Order, weight: Column
) -> DataFrame:
    """Compute ``running_total`` with window functions, for groups that each fit in one task."""
    window = Window.partitionBy(*by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return frame.withColumns(
        {
            "running_total": F.sum(weight).over(running_window),
            "group_total": F.sum(weight).over(full_window),
        }
    )


def sliced_total(
    frame: DataFrame,
    by: Sequence[str],
    order: Order,
    weight: Column,
    slices: Column | None = None,
) -> DataFrame:
    """Compute ``running_total`` as a distributed prefix sum, for groups of any size.

    Groups are split into slices, summed within each slice, and offset by the totals of the
    preceding slices. ``slices`` must ascend with ``order`` and defaults to sampled range
    partitions. Rows that tie on ``order`` share a slice, so aggregate duplicates into ``weight``
    first.
    """
    frame = frame.withColumn("_group", F.struct(F.lit(0), *by))
    if slices is None:
        partitioned = frame.repartitionByRange(
            get_shuffle_partitions(frame.sparkSession), *by, *order
        )
        # Resampling could change the range boundaries, so materialize before reading twice.
        frame = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    else:
        frame = frame.withColumn("_slice", slices)
    slice_keys = ["_group", "_slice"]
    slice_totals = frame.groupBy(*slice_keys).agg(F.sum(weight).alias("_size"))
    offsets = windowed_total(
        slice_totals, ["_group"], ["_slice"], F.col("_size")
    ).selectExpr(*slice_keys, "running_total - _size AS _shift", "group_total")
    return (
        windowed_total(frame, slice_keys, order, weight)
        .drop("group_total")
        .join(offsets, slice_keys)
        .withColumn("running_total", F.expr("running_total + _shift"))
        .drop(*slice_keys, "_shift")
    )


def repeat_rows(
    frame: DataFrame, count_col: str, number: str | None = None
) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column.

    If given, ``number`` names a column for the 1-based index of each copy. Large counts are split
    into chunks and repartitioned before they are exploded. Other rows are not shuffled.
    """
    output_cols = [name for name in frame.columns if name != count_col]
    chunk_starts = F.expr(f"sequence(1L, {count_col}, {REPEAT_CHUNK}L)")
    chunks = frame.where(f"{count_col} > {REPEAT_CHUNK}").withColumn(
        "_start", F.explode(chunk_starts)
    )
    shuffled = chunks.repartition(
        get_shuffle_partitions(frame.sparkSession), *output_cols, "_start"
    )
    unshuffled = frame.where(f"{count_col} BETWEEN 1 AND {REPEAT_CHUNK}").withColumn(
        "_start", F.lit(1)
    )
    indices = F.expr(
        f"sequence(_start, least(_start + {REPEAT_CHUNK - 1}, {count_col}))"
    )
    copies = unshuffled.union(shuffled).select(
        *output_cols, F.explode(indices).alias("_copy")
    )
    return copies.withColumnRenamed("_copy", number) if number else copies.drop("_copy")


def _apply_with_skew_handling(
    frame: DataFrame, by: Sequence[str], func: Callable[..., DataFrame]
) -> DataFrame:
    if not by:
        return func(frame, sliced_total)
    regular, skewed = split_skewed_groups(frame, by)
    result = func(regular, windowed_total)
    return result if skewed is None else result.unionByName(func(skewed, sliced_total))
