"""Preprocessing pipeline from raw documents to packed training sequences.

Each stage reads the previous stage's output, which is checkpointed to Parquet, so losing an
executor only recomputes part of one stage. All stages but the last preserve the input columns,
regardless of their names or nulls, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.corpus import filter_by_row_keys, read_documents, get_tokenizer_path
from reelwise.llm.exact_dedup import find_exact_duplicates
from reelwise.llm.jaccard_join import find_near_duplicates
from reelwise.llm.jobs import BYTE_BPE_FILENAME, read_training_labels
from reelwise.llm.packing import pack_documents
from reelwise.llm.personal_data import mask_personal_data
from reelwise.llm.quality import fit_quality
from reelwise.session import freeing_shuffles
from reelwise.sources.workspace import IterationCheckpoint, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or fail a classifier trained on the ``sf_dir`` labels."""
    return fit_quality(docs, read_training_labels(spark, sf_dir, "quality")).keep_good(
        docs
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest (ties go to the smallest id)."""
    return filter_by_row_keys(docs, find_exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% Jaccard on five-word shingles)."""
    return filter_by_row_keys(
        docs, find_near_duplicates(docs, n=5, percent=80).where("kept")
    )


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and update ``n_chars``. Keeps all rows; null text becomes empty."""
    masked_df = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the segments with their checksums."""
    return pack_documents(docs, get_tokenizer_path(BYTE_BPE_FILENAME)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", mask_identifiers),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    checkpoint = IterationCheckpoint(spark)
    for _, stage in STAGES:
        with freeing_shuffles(spark), scratch_scope(spark):
            docs = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs
