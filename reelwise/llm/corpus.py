"""Corpus table readers, and shared handling of invalid text and null or duplicate ids."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.session import apply_defaults, core_count
from reelwise.sources import files
from reelwise.sources.workspace import materialize

ROW_KEY_COLUMNS = ("doc_id", "row_key")
ROW_KEY_DDL = "doc_id long, row_key long"

_MIN_SPLIT_BYTES = 4 << 20
_BITMAP_FILTER_WORDS = 1 << 20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning across all cores if too small for Spark to split."""
    docs = read_table(spark, data_dir, "documents")
    cores = core_count(spark)
    if files.size(spark, f"{data_dir}/documents.parquet") < cores * _MIN_SPLIT_BYTES:
        return docs.repartition(cores, "doc_id")
    return docs


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def row_key() -> Column:
    """Return a hash of id and text that distinguishes rows with a null or duplicate ``doc_id``."""
    return F.xxhash64(F.col("doc_id").cast("long"), sanitized_text())


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Like ``select_texts``, plus the ``row_key`` used to join results back to their rows."""
    return select_texts(docs).select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text"
    )


def join_on_row_key(df: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id`` (null-safe) and ``row_key``."""
    renamed = results.withColumnsRenamed({"doc_id": "found_id", "row_key": "found_key"})
    condition = F.col("doc_id").eqNullSafe(F.col("found_id")) & (
        F.col("row_key") == F.col("found_key")
    )
    return df.join(renamed, condition, how).drop("found_id", "found_key")


def join_with_bitmap_filter(df: DataFrame, results: DataFrame) -> DataFrame:
    """Run an inner ``join_on_row_key`` with materialized results that match a minority of rows.

    A bitmap of the result keys, broadcast as at most ``_BITMAP_FILTER_WORDS`` rows, filters out
    most non-matching texts before the shuffle. Saturating it only raises the false positive rate.
    The results themselves grow with the corpus, so they are never broadcast.
    """
    word_idx = F.pmod(F.shiftright("row_key", 6), F.lit(_BITMAP_FILTER_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(row_key & 63))")
    bitmap = results.groupBy(word_idx.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    candidates = df.withColumn("word", word_idx).join(F.broadcast(bitmap), "word")
    candidates = candidates.where(bit_mask.bitwiseAND(F.col("bits")) != 0).select(
        *df.columns
    )
    return join_on_row_key(candidates, results.hint("merge"), "inner")


def filter_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` listed in ``keys``, with all their columns.

    ``keys`` must have one ``doc_id`` and ``row_key`` entry per selected row. Rows that share both
    are deduplicated, keeping the one whose JSON representation sorts first.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("row"), "doc_id", row_key().alias("row_key")
    )
    keys = materialize(keys.groupBy(*ROW_KEY_COLUMNS).count())
    unique_docs = join_on_row_key(
        keyed_docs, keys.where("count = 1"), "left_semi"
    ).select("row.*")
    if keys.where("count > 1").isEmpty():
        return unique_docs
    duplicates = join_on_row_key(
        keyed_docs, keys.where("count > 1"), "left_semi"
    ).groupBy(*ROW_KEY_COLUMNS)
    return unique_docs.union(
        duplicates.agg(F.min_by("row", F.to_json("row")).alias("row")).select("row.*")
    )


def sample_labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct texts with their ``label``, deterministically by id hash.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and conflicts
    resolve to 1.
    """
    max_label = F.max("label").alias("label")
    valid_labels = (
        labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(max_label)
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    sample = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    sample = sample.groupBy("doc_id").agg(F.max("text").alias("text"), max_label)
    return materialize(sample.groupBy("text").agg(max_label))
