"""Exact deduplication by skew-safe aggregation, using only DataFrame functions.

Identical texts are aggregated in three stages, each grouping by both the digest and the full
content: within each input partition, then per digest and salt, then across salts. Only hot digests
are salted, so every other text is shuffled once and is final after the second stage. Rows with a
hot digest get their group's winner through a broadcast join, so they are never shuffled to one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.corpus import select_keyed_texts
from reelwise.operators.joins import prepare_skew_join_lookup
from reelwise.session import freeing_shuffles
from reelwise.sources.workspace import materialize

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
# A digest is hot if it covers more than 1 / MAX_HOT_DIGESTS of all rows, which bounds their number.
MAX_HOT_DIGESTS = 50_000
NUM_SALTS = 16


def sha256(content: Column) -> Column:
    """Return the binary SHA-256 digest of a string column."""
    return F.unhex(F.sha2(content, 256))


def find_exact_duplicates(
    docs: DataFrame,
    num_salts: int = NUM_SALTS,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group texts that are identical after removing all ASCII whitespace.

    Returns one row per row of ``docs`` with ``doc_id``, ``row_key``, the ``digest`` of the
    normalised text, ``group_size``, ``keep_id`` and ``kept``. The last two identify the retained
    row: the one with the most code points, with ties broken by the smallest id. Equality is decided
    by content, so digest collisions do not affect the groups.

    Null, empty and blank texts form one group, and texts are never truncated. Null ids sort last in
    ties. Duplicate rows are each counted and returned; if one is ``kept``, all are. Other columns
    are ignored, and empty input gives an empty result.
    """
    content = F.col("text")
    for char in ASCII_WHITESPACE:
        content = F.replace(content, F.lit(char))
    sort_key = F.struct(
        (-F.length("text")).alias("shortness"),
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
        "row_key",
    )
    df = select_keyed_texts(docs).select(
        "doc_id", "row_key", content.alias("content"), sort_key.alias("winner")
    )
    df = df.withColumns({"digest": digest(F.col("content")), "group_size": F.lit(1)})

    with freeing_shuffles(docs.sparkSession):
        row_digests = materialize(df.select("doc_id", "row_key", "digest"))
        groups = materialize(
            _aggregate_by_content(df, _find_hot_digests(row_digests), num_salts)
        )
        matched = _assign_groups(row_digests, df, groups)
    has_winner_id = F.col("doc_id").eqNullSafe(F.col("winner.doc_id"))
    return matched.select(
        "doc_id",
        "row_key",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (has_winner_id & (F.col("row_key") == F.col("winner.row_key"))).alias("kept"),
        "digest",
    )


def _find_hot_digests(row_digests: DataFrame) -> DataFrame:
    threshold = max(1, row_digests.count() // MAX_HOT_DIGESTS)
    return row_digests.groupBy("digest").count().where(F.col("count") > threshold)


def _merge_groups(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy("digest", *keys, "content").agg(
        F.min("winner").alias("winner"), F.sum("group_size").alias("group_size")
    )


def _aggregate_by_content(
    df: DataFrame, hot_digests: DataFrame, num_salts: int
) -> DataFrame:
    """Return ``digest``, ``winner``, ``group_size`` and ``is_hot`` for each distinct content."""
    salt = F.when(F.col("count").isNotNull(), F.pmod("row_key", F.lit(num_salts)))
    salted = df.join(F.broadcast(hot_digests), "digest", "left").withColumn(
        "salt", salt
    )
    # The map side of this aggregation is the per-partition stage; the reduce side is the salted one.
    merged = _merge_groups(salted, "salt")
    is_salted = F.col("salt").isNotNull()
    merged = materialize(
        merged.withColumn("content", F.when(is_salted, F.col("content")))
    )
    hot_groups = _merge_groups(merged.where(is_salted)).withColumn(
        "is_hot", F.lit(True)
    )
    cold_groups = merged.where(~is_salted).withColumn("is_hot", F.lit(False))
    return hot_groups.unionByName(cold_groups.drop("salt")).drop("content")


def _assign_groups(
    row_digests: DataFrame, df: DataFrame, groups: DataFrame
) -> DataFrame:
    """Join each row to its group by digest, falling back to content on digest collisions."""
    collisions = materialize(groups.groupBy("digest").count().where("count > 1"))
    if collisions.isEmpty():
        return _join_by_digest(row_digests, groups)
    matched_by_digest = _join_by_digest(
        row_digests, groups.join(collisions, "digest", "left_anti")
    )
    colliding_rows = df.join(collisions, "digest", "left_semi")
    matched_by_content = colliding_rows.drop("winner", "group_size").join(
        prepare_skew_join_lookup(_merge_groups(colliding_rows)), ["digest", "content"]
    )
    return matched_by_digest.unionByName(matched_by_content.drop("content"))


def _join_by_digest(row_digests: DataFrame, groups: DataFrame) -> DataFrame:
    """Join to groups with unique digests, broadcasting the hot ones (under ``MAX_HOT_DIGESTS``)."""
    hot_groups = F.broadcast(groups.where("is_hot"))
    cold_rows = row_digests.join(hot_groups, "digest", "left_anti").join(
        groups.where("NOT is_hot"), "digest"
    )
    return cold_rows.unionByName(row_digests.join(hot_groups, "digest")).drop("is_hot")
