"""Jobs that run each corpus operator on a full table in a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.corpus import read_documents, read_table, get_tokenizer_path
from reelwise.llm.exact_dedup import find_exact_duplicates
from reelwise.llm.jaccard_join import find_near_duplicates
from reelwise.llm.packing import pack_documents
from reelwise.llm.personal_data import PATTERN_KINDS, find_personal_data
from reelwise.llm.quality import fit_quality
from reelwise.llm.sentence_pieces import load_piece_model
from reelwise.llm.sparse_suffixes import remove_repeated_passages
from reelwise.llm.suffix_trees import remove_repeated_windows
from reelwise.llm.top_k import quantize, top_inner_products
from reelwise.llm.toxicity import fit_toxicity

BYTE_BPE_FILENAME = "byte_bpe_50k.json"
PIECE_BPE_FILENAME = "piece_bpe_32k.model"
# Maps each label column to (number of folds, index of the fold held out from training).
HELD_OUT_FOLDS = {"toxic": (5, 0), "quality": (3, 1)}


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one of five label folds from training."""
    docs_df = read_documents(spark, data_dir)
    model = fit_toxicity(docs_df, read_training_labels(spark, data_dir, "toxic"))
    return _to_predictions(model.score(docs_df), "toxic")


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    pieces_df = pack_documents(
        read_documents(spark, data_dir),
        get_tokenizer_path(BYTE_BPE_FILENAME, tokenizer_dir),
    )
    return pieces_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeated passages of at least 50 words and remove all but their first occurrence."""
    return remove_repeated_passages(read_documents(spark, data_dir), min_words=50)


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out one of three label folds from training."""
    docs_df = read_documents(spark, data_dir)
    model = fit_quality(docs_df, read_training_labels(spark, data_dir, "quality"))
    return _to_predictions(model.score(docs_df), "quality")


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its IDs and decoded text."""
    model = load_piece_model(get_tokenizer_path(PIECE_BPE_FILENAME, tokenizer_dir))
    return model.encode(read_documents(spark, data_dir), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other embeddings by inner product for each ID that is a multiple of 50."""
    vectors_df = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(vectors_df.where("vec_id % 50 = 0"), vectors_df, k=5)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, ignoring whitespace."""
    duplicates_df = find_exact_duplicates(read_documents(spark, data_dir))
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return duplicates_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word windows and return word counts and a digest of the rest."""
    cleaned_df = remove_repeated_windows(read_documents(spark, data_dir), window=35)
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_words", "n_removed", digest)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 85% on 4-word shingles."""
    components_df = find_near_duplicates(
        read_documents(spark, data_dir), n=4, percent=85
    )
    return components_df.drop("row_key")


JOBS = {
    job.__name__: job
    for job in (
        personal_data,
        toxicity,
        packing,
        suffix_array_dedup,
        quality,
        sentence_pieces,
        top_k_search,
        exact_dedup,
        substring_dedup,
        jaccard_join,
    )
}


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``), excluding the held-out fold."""
    labels_df = read_table(spark, data_dir, "labels").where(~_is_held_out(label_col))
    return labels_df.select("doc_id", F.col(label_col).alias("label"))


def _is_held_out(label_col: str) -> Column:
    n_folds, held_out_fold = HELD_OUT_FOLDS[label_col]
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(held_out_fold)


def _to_predictions(scores_df: DataFrame, label_col: str) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", _is_held_out(label_col).alias("held_out"), "score", predicted
    )
