"""Pack tokenized documents into training sequences by solving a cutting-stock problem.

Each document is split into full-length sequences and one shorter tail. Only the histogram of tail
lengths is collected to the driver, where column generation turns it into cutting patterns. Each
tail is assigned a pattern slot by its rank among tails of the same length. The few tails left over
by rounding, and those that no pattern packs well, are concatenated and split at sequence
boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.llm.corpus import select_texts
from reelwise.llm.cutting_stock import CuttingPattern, plan_patterns
from reelwise.llm.kernels.byte_bpe import (
    TOKEN_ID_DTYPE,
    ByteBpeTokenizer,
    validate_tokenizer,
)
from reelwise.llm.kernels.ragged import to_string_array, iter_chunks, concat_ranges
from reelwise.llm.kernels.segments import SEGMENT_CHUNK_BYTES
from reelwise.session import get_shuffle_partitions
from reelwise.sources.literals import literal_table
from reelwise.sources.workspace import materialize

# Target size of each salted (length, salt) group, as a fraction of a shuffle partition.
_SALT_SHARE = 0.25
_SLOTS_DDL = (
    "length long, first_rank long, end_rank long, per_sequence long, origin long"
)
_PIECE_COLUMNS = ("doc_id", "start", "length", "ids", "doc_tokens")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the tokens into sequences of ``capacity``.

    At most one sequence has a padding fraction above ``max_padding``. Returns one row per piece:
    ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids`` (little-endian
    uint32), ``doc_tokens``, ``sequence_id`` (unique, not consecutive) and ``offset`` in the
    sequence.

    A null or empty text yields only ``end_id``, and a long text spans multiple sequences. Every row
    is packed, including duplicates and rows with a null id. Tails of equal length are ranked by a
    hash and then by id. Other columns are ignored, and empty input returns an empty result.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    validate_tokenizer(definition)
    pieces = select_texts(docs).mapInArrow(
        partial(_tokenize_and_split, definition, capacity, end_id),
        "doc_id long, start long, length long, ids binary, doc_tokens long",
    )
    pieces = materialize(pieces.withColumn("serial", F.monotonically_increasing_id()))
    tails = pieces.where(F.col("length") < capacity)
    histogram = dict(tails.groupBy("length").count().collect())

    patterns = [
        pattern
        for pattern in plan_patterns(histogram, capacity)
        if sum(length * n for length, n in pattern.pieces.items())
        >= (1 - max_padding) * capacity
    ]
    slots = literal_table(
        docs.sparkSession, _assign_slots(patterns, histogram, capacity), _SLOTS_DDL
    )
    packed_tails = _place(_rank_tails(tails, histogram), slots, capacity)
    # A full-length piece fills its own sequence, so it needs no shuffle.
    full_pieces = pieces.where(F.col("length") == capacity).select(
        *_PIECE_COLUMNS,
        (F.col("serial") + sum(histogram.values())).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    return packed_tails.unionByName(full_pieces)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into ``sequence_id``, ``n_tokens`` and unpadded ``ids``."""
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    ids = F.aggregate(ordered_ids, F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), ids.alias("ids")
    )


def _assign_slots(
    patterns: list[CuttingPattern], histogram: dict[int, int], capacity: int
) -> Iterator[tuple]:
    """Yield slot rows that map rank ranges of each tail length to output positions.

    ``origin`` is a global token offset across all padded sequences.
    """
    n_assigned, sequence_id = Counter(), 0
    for pattern in patterns:
        origin = sequence_id * capacity
        for length, per_sequence in pattern.pieces.items():
            end_rank = n_assigned[length] + per_sequence * pattern.sequences
            yield length, n_assigned[length], end_rank, per_sequence, origin
            n_assigned[length] = end_rank
            origin += length * per_sequence
        sequence_id += pattern.sequences
    origin = sequence_id * capacity
    for length, count in sorted(histogram.items()):
        if remaining := count - n_assigned[length]:
            yield length, n_assigned[length], count, remaining, origin
            origin += length * remaining


def _rank_tails(tails: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Rank the tails of each length from 0, using salted windows offset by cumulative counts."""
    spark = tails.sparkSession
    rows_per_salt = max(
        1, int(_SALT_SHARE * sum(histogram.values()) / get_shuffle_partitions(spark))
    )
    salt_counts = [
        (length, -(-count // rows_per_salt)) for length, count in histogram.items()
    ]
    salt_lookup = literal_table(spark, salt_counts, "length long, salts long")
    tails = tails.join(F.broadcast(salt_lookup), "length")
    tails = tails.withColumn("salt", F.pmod(F.xxhash64("serial"), "salts"))

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    offsets = (
        tails.groupBy("length", "salt")
        .count()
        .withColumn("shift", running_total - F.col("count"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "serial")
    )
    return tails.join(offsets, ["length", "salt"]).withColumn(
        "rank", F.col("shift") + local_rank - 1
    )


def _place(ranked_tails: DataFrame, slots: DataFrame, capacity: int) -> DataFrame:
    """Assign each tail its slot position, splitting it if it crosses a sequence boundary."""
    # Safe to broadcast: there are at most a few patterns for each length below the capacity.
    placed = ranked_tails.join(F.broadcast(slots), "length")
    placed = placed.where("first_rank <= rank AND rank < end_rank")
    position = F.expr(
        f"origin + (rank - first_rank) div per_sequence * {capacity}"
        " + (rank - first_rank) % per_sequence * length"
    )
    sequence_ids = F.expr(
        f"sequence(position div {capacity}, (position + length - 1) div {capacity})"
    )
    placed = placed.withColumn("position", position).withColumn(
        "sequence_id", F.explode(sequence_ids)
    )
    sequence_start = F.col("sequence_id") * capacity
    piece_start = F.greatest("position", sequence_start)
    length = (
        F.least(F.col("position") + F.col("length"), sequence_start + capacity)
        - piece_start
    )
    n_skipped = piece_start - F.col("position")
    return placed.select(
        "doc_id",
        (F.col("start") + n_skipped).alias("start"),
        length.alias("length"),
        F.substr(
            "ids",
            n_skipped * TOKEN_ID_DTYPE.itemsize + 1,
            length * TOKEN_ID_DTYPE.itemsize,
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
    )


def _tokenize_and_split(
    definition: str, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = ByteBpeTokenizer(definition)
    for chunk in iter_chunks(batches, limit=SEGMENT_CHUNK_BYTES):
        ids, bounds = tokenizer.encode(chunk["text"])
        ids = np.insert(ids, bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
        token_counts = np.diff(bounds)
        piece_counts = -(-token_counts // capacity)
        rows = np.repeat(np.arange(len(chunk)), piece_counts)
        starts = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_bounds = np.append(bounds[rows] + starts, len(ids))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "start": starts,
                "length": np.diff(piece_bounds),
                "ids": to_string_array(
                    ids, TOKEN_ID_DTYPE.itemsize * piece_bounds, pa.binary()
                ),
                "doc_tokens": token_counts[rows],
            }
        )
