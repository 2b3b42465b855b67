"""Blocked least squares: fit one side's vectors to their ratings with the other side's fixed.

Rating counts are partitioned into blocks of bounded size by the id being fitted. Each task receives
the fixed vectors it needs once, up to a size limit, and then solves its blocks sequentially. Tasks
that need mostly the same vectors form a task group (``teams``): the group's vectors are written to
the shuffle once, and each task filters them by its slot (``seats``). A hot id, which has too many
ratings for one block, is salted across several; its partial moments, each a small square matrix,
are summed before it is solved.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from reelwise.functions.numeric import hash_bucket
from reelwise.kernels.arrays import list_lengths, to_matrix
from reelwise.kernels.parcels import PACKED_VECTORS_SCHEMA, VectorLookup, pack_vectors
from reelwise.kernels.regression import (
    FIT_SCHEMA,
    RidgeSpec,
    fit_block,
    fit_from_moments,
)
from reelwise.session import core_count
from reelwise.sources.workspace import IterationCheckpoint, materialize

# Approximate limits per block: number of rows, and total elements in those rows' fixed vectors.
BLOCK_ROWS = 1_000_000
BLOCK_NUMBERS = 64_000_000

# Approximate maximum bytes of fixed vectors that a task keeps in memory for all its blocks.
HELD_BYTES = 512 * 2**20

# Ids with more rows than this are salted across several blocks.
HOT_ID_ROWS = 50_000

# Below this size, a block's startup overhead exceeds the cost of solving it.
_MIN_BLOCK_ROWS = 10_000

# Maximum tasks per group, and maximum read amplification (vectors read per vector needed).
_MAX_SEATS = 6
_MAX_READ_PER_NEEDED = 2

_PACKED_AT_ONCE = 10_000

_ROUTED = FIT_SCHEMA.append(pa.field("blocks", pa.list_(pa.int32())))


def min_block_count(n_rows: int, length: int) -> int:
    """Return the minimum number of blocks for ``n_rows`` rows with vectors of this ``length``."""
    return max(1, math.ceil(n_rows / min(BLOCK_ROWS, BLOCK_NUMBERS / length)))


@dataclass(frozen=True)
class RatingCountStats:
    """Row count and skew statistics for a table of rating counts.

    Attributes:
        total: Total number of rows.
        largest: Per id column, the maximum number of rows for a single id.
        classes: Per id column, a histogram of ids by row count, as (id count, mean rows) buckets.
    """

    total: int
    largest: dict[str, int]
    classes: dict[str, list[tuple[int, float]]] = field(
        default_factory=dict, compare=False
    )

    @classmethod
    def of(cls, rating_counts: DataFrame, *keys: str) -> RatingCountStats:
        """Compute the statistics for all ``keys`` in a single pass."""
        ids = rating_counts.select(F.posexplode(F.array(*keys)).alias("side", "id"))
        buckets = (
            ids.groupBy("side", "id").count().groupBy("side", F.floor(F.log2("count")))
        )
        bucket_stats = buckets.agg(
            F.count("*"), F.sum("count"), F.max("count")
        ).collect()
        total = 0
        largest = dict.fromkeys(keys, 0)
        histograms = {key: [] for key in keys}
        for side, _, n_ids, n_rows, max_rows in sorted(bucket_stats):
            total += n_rows
            largest[keys[side]] = max_rows
            histograms[keys[side]].append((n_ids, n_rows / n_ids))
        return cls(total // len(keys), largest, histograms)

    def ids_per_part(self, key: str, n_partitions: int) -> float:
        """Estimate the distinct ``key`` ids per partition if rows are distributed randomly."""
        return sum(
            n_ids * (1 - (1 - 1 / n_partitions) ** mean)
            for n_ids, mean in self.classes[key]
        )


@dataclass(frozen=True)
class TaskAssignment:
    """One side's task layout: ``teams`` groups of ``seats`` tasks, each solving ``rounds`` blocks.

    Blocks are assigned to tasks round-robin, as are tasks to groups, so both tasks and groups are
    identified by the index of their first block.
    """

    teams: int
    seats: int
    rounds: int

    @property
    def tasks(self) -> int:
        """The total number of tasks across all groups."""
        return self.teams * self.seats

    @classmethod
    def of(
        cls,
        stats: RatingCountStats,
        other: str,
        length: int,
        number_bytes: int,
        cores: int,
    ) -> TaskAssignment:
        """Plan one task per core, adding more until the vectors of ``other`` fit in memory."""
        blocks = min_block_count(stats.total, length)
        cores = min(cores, max(blocks, 1 + stats.total // _MIN_BLOCK_ROWS))
        # Task groups materialize their vectors, which does not pay off if all blocks fit one group.
        if blocks <= max(cores, _MAX_SEATS):
            return cls(max(cores, blocks), 1, 1)
        # Spark may redistribute a single partition, which would separate blocks from their vectors.
        tasks, vectors_needed = max(cores, 2), partial(stats.ids_per_part, other)
        while vectors_needed(tasks) * length * number_bytes > HELD_BYTES:
            tasks += cores
        group_size = max(
            size
            for size in range(1, min(_MAX_SEATS, tasks // 2) + 1)
            if tasks % size == 0
            and vectors_needed(tasks // size)
            <= _MAX_READ_PER_NEEDED * vectors_needed(tasks)
        )
        return cls(tasks // group_size, group_size, math.ceil(blocks / tasks))


class LeastSquares:
    """Solver that fits the vectors of ``key`` against the fixed vectors of ``other``.

    The materialized ``rating_counts`` are partitioned into blocks once. Each vector x >= 0 of the
    given ``length`` minimises the sum over its rows of ``weight`` (``rating`` - x.y)^2, plus a
    penalty for each of their ``copies``. Without a ``weight`` column, ``copies`` is the weight.
    Small inputs are distributed over ``core_fraction`` of the cluster's cores. Both sides of a
    model can share the same ``stats``. ``number_bytes`` is the maximum size of one element of a
    fixed vector.
    """

    def __init__(
        self,
        rating_counts: DataFrame,
        key: str,
        other: str,
        length: int,
        core_fraction: float = 1.0,
        stats: RatingCountStats | None = None,
        number_bytes: int = 8,
    ):
        self._tallies = rating_counts
        self._key = key
        self._other = other
        spark = rating_counts.sparkSession
        stats = stats or RatingCountStats.of(rating_counts, key, other)
        cores = math.ceil(core_count(spark) * core_fraction)
        self._seating = TaskAssignment.of(stats, other, length, number_bytes, cores)
        self._hot_ids = None
        if stats.largest[key] > HOT_ID_ROWS:
            n_salts = F.ceil(F.count("*") / HOT_ID_ROWS).alias("pieces")
            self._hot_ids = materialize(
                rating_counts.groupBy(key).agg(n_salts).where("pieces > 1")
            )
        # The default codec only compresses repeats, which are rare in float exponents and routes.
        self._fits, self._routed = (
            IterationCheckpoint(spark, compression="zstd") for _ in range(2)
        )
        self._reply_seating = TaskAssignment(teams=1, seats=1, rounds=1)

    @contextmanager
    def facing(self, opposite: LeastSquares) -> Iterator[None]:
        """Cache both sides' blocks on the executors so that ``solve`` shuffles only vectors.

        Each row records its task on the opposite side, so fitted vectors are routed there directly.
        Lost blocks are recomputed from the materialized rating counts.
        """
        cached = []
        try:
            for side, other_side in ((self, opposite), (opposite, self)):
                routed = other_side._placed(side._tallies).withColumn(
                    "reply", other_side._first_block
                )
                side._rows = [
                    df.persist() for df in side._laid_out(routed.drop("pieces"))
                ]
                side._reply_seating = other_side._seating
                cached += side._rows
            # The planner only sees a cache's partitioning once the cache is populated.
            reduce(DataFrame.union, cached).count()
            yield
        finally:
            for df in cached:
                df.unpersist()

    def routed_ids(self) -> DataFrame:
        """Return the key and ``blocks`` columns of ``solve`` without a shuffle.

        Only valid inside ``facing``. A hot id has one row for each block it is salted across.
        """
        target_blocks = F.collect_set("reply").alias("blocks")
        routes = (df.groupBy("block", "id").agg(target_blocks) for df in self._rows)
        return reduce(DataFrame.union, routes).selectExpr(
            f"id AS {self._key}", "blocks"
        )

    @property
    def stores_vectors(self) -> bool:
        """Whether fitted ``vectors`` are read from a checkpoint, which truncates their lineage."""
        return self._hot_ids is not None or self._reply_seating.seats > 1

    def shareable(self, vectors: DataFrame) -> DataFrame:
        """Checkpoint ``vectors`` until the next fit if each opposite slot would recompute them."""
        return self._fits.replace(vectors) if self._reply_seating.seats > 1 else vectors

    def solve(
        self,
        held: DataFrame,
        layout: Sequence[RidgeSpec],
        with_losses: bool = True,
        precision: str = "double",
    ) -> DataFrame:
        """Fit every vector against ``held``, the fixed ids and features, which must cover all rows.

        ``features`` concatenates the vectors of all models in ``layout``. The result has the key,
        ``n_ratings``, ``features``, and the loss terms ``squared_error``, ``own_penalty`` and
        ``held_penalty``, the equivalent penalty on each rating's fixed vector. The loss terms may
        be null unless ``with_losses`` is set. Keeping the ``blocks`` column when passing the result
        as ``held`` saves the opposite side a join. The result is valid until the next call.
        """
        features = F.col("features").cast(f"array<{precision}>")
        fit = partial(_fit_block_with_routing, layout=layout, with_losses=with_losses)
        fits = _apply_per_block(self._meeting(held), fit, _ROUTED).withColumn(
            "features", features
        )
        if self._hot_ids is not None:
            fits = self._fits.replace(fits)
            hot_fits = _solve_from_partial_moments(
                fits.where("moments IS NOT NULL"), layout
            )
            hot_fits = hot_fits.withColumn("features", features)
            fits = fits.where("moments IS NULL").drop("moments").unionByName(hot_fits)
        return fits.drop("moments").withColumnRenamed("id", self._key)

    def vectors(
        self, held: DataFrame, layout: Sequence[RidgeSpec], precision: str
    ) -> DataFrame:
        """Solve and return the key, ``features`` and ``blocks``, in "float" or "double" precision."""
        fits = self.solve(held, layout, with_losses=False, precision=precision)
        vectors = fits.select(self._key, "features", "blocks")
        return self.shareable(vectors) if self._hot_ids is None else vectors

    def relay(
        self, held: DataFrame, layout: Sequence[RidgeSpec], precision: str
    ) -> DataFrame:
        """Return the fitted ``vectors`` in a format usable only as the opposite side's ``held``.

        Only valid inside ``facing``. Vectors are packed by the task that fits them, unless they
        must be checkpointed first.
        """
        if self.stores_vectors:
            return self.vectors(held, layout, precision)
        n_groups = self._reply_seating.teams

        def fit_and_pack(block: pa.Table, lookup: VectorLookup) -> pa.Table:
            fits = _fit_block_with_routing(block, lookup, layout, with_losses=False)
            features = fits["features"].cast(pa.list_(pa.type_for_alias(precision)))
            routed = pa.table(
                {"other": fits["id"], "features": features, "blocks": fits["blocks"]}
            )
            packed_vectors = pack_vectors(routed.to_batches(_PACKED_AT_ONCE), n_groups)
            return pa.Table.from_batches(packed_vectors, PACKED_VECTORS_SCHEMA)

        return _apply_per_block(
            self._meeting(held), fit_and_pack, PACKED_VECTORS_SCHEMA
        )

    def products(self, key_vectors: DataFrame, held: DataFrame) -> DataFrame:
        """Return the rows with a vector in both inputs, adding the dot product as ``score``.

        Both inputs must have unique ids and ``features`` of equal length. Vectors are never
        shuffled once per rating: ``key_vectors`` are sent to their blocks, and ``held`` vectors are
        routed as they are for a fit.
        """
        assigned = self._placed(self._tallies.dropna(subset=[self._key, self._other]))
        all_salts = F.expr("explode(sequence(0, int(pieces) - 1))")
        key_vectors = self._placed(key_vectors.select(self._key, "features"), all_salts)
        # Spark converts a long run of empty lists to Arrow much faster than a run of nulls.
        rows = assigned.withColumn(
            "features", F.array().cast(key_vectors.schema["features"].dataType)
        )
        rows = rows.unionByName(key_vectors, allowMissingColumns=True).drop("pieces")
        cogroups = self._delivered(
            self._with_routes(held, assigned, self._other), self._by_seat(rows)
        )
        input_schema = to_arrow_schema(rows.select(*self._tallies.columns).schema)
        score_fn = partial(
            _score_block, key=self._key, other=self._other, columns=input_schema.names
        )
        return _apply_per_block(
            cogroups, score_fn, input_schema.append(pa.field("score", pa.float64()))
        )

    def _meeting(self, held: DataFrame) -> list[PandasCogroupedOps]:
        """Cogroup each slot's blocks with the packed vectors they need, which arrive first."""
        if held.columns != PACKED_VECTORS_SCHEMA.names and "blocks" not in held.columns:
            held = self._with_routes(held, reduce(DataFrame.union, self._rows), "other")
        return self._delivered(held, self._rows)

    def _with_routes(
        self, held: DataFrame, assigned: DataFrame, other: str
    ) -> DataFrame:
        """Add ``blocks``, the tasks whose ``assigned`` rows reference the vector in ``other``."""
        routes = assigned.groupBy(other).agg(F.collect_set(self._first_block))
        held = held.join(routes.toDF(self._other, "blocks"), self._other)
        return self._routed.replace(held) if self._seating.seats > 1 else held

    def _delivered(
        self, held: DataFrame, slot_dfs: list[DataFrame]
    ) -> list[PandasCogroupedOps]:
        """Shuffle routed or already packed vectors and cogroup them with each slot's blocks."""
        n_groups = self._seating.teams
        if held.columns != PACKED_VECTORS_SCHEMA.names:
            routed = held.selectExpr(f"{self._other} other", "features", "blocks")
            held = routed.mapInArrow(
                lambda batches: pack_vectors(batches, n_groups),
                from_arrow_schema(PACKED_VECTORS_SCHEMA),
            )
        # Packed vectors arrive in chunks, keyed by lower block ids that map to the same partition.
        chunk_key = F.col("block") - n_groups * hash_bucket(self._seating.rounds, "ids")
        shuffled = held.withColumn("block", chunk_key).repartitionById(
            n_groups, "block"
        )
        # A filter on an exploded column is not pushed below the shuffle, so all slots reuse it.
        exploded = shuffled.withColumn("seats", F.explode("seats"))
        return [
            df.groupBy("block").cogroup(
                exploded.where(f"seats = {slot}").groupBy("block")
            )
            for slot, df in enumerate(slot_dfs)
        ]

    @cached_property
    def _rows(self) -> list[DataFrame]:
        """The blocks of each slot when this side is solved on its own, without ``facing``."""
        return self._laid_out(
            self._tallies.withColumn("reply", F.lit(None).cast("int"))
        )

    @property
    def _first_block(self) -> Column:
        """The id of the task that solves a row's ``block``."""
        return F.col("block") % self._seating.tasks

    def _placed(self, df: DataFrame, salt: Column | None = None) -> DataFrame:
        """Add ``pieces``, the id's salt count, and ``block``, hashed from the id and ``salt``."""
        if self._hot_ids is None:
            df = df.withColumn("pieces", F.lit(1))
        else:
            df = df.join(self._hot_ids, self._key, "left").fillna({"pieces": 1})
        if salt is None:
            salt = hash_bucket(F.col("pieces"), self._other)
        block = hash_bucket(
            self._seating.tasks * self._seating.rounds, self._key, "piece"
        )
        return df.withColumn("piece", salt).withColumn("block", block).drop("piece")

    def _laid_out(self, rating_counts: DataFrame) -> list[DataFrame]:
        """Assign rows to blocks, select the columns needed for a fit, and split them by slot."""
        weight_col = "weight" if "weight" in rating_counts.columns else "copies"
        renamed_cols = (
            f"{self._key} AS id",
            f"{self._other} AS other",
            f"double({weight_col}) AS weight",
        )
        passthrough_cols = ("rating", "copies", "pieces", "reply", "block")
        return self._by_seat(
            self._placed(rating_counts).selectExpr(*renamed_cols, *passthrough_cols)
        )

    def _by_seat(self, df: DataFrame) -> list[DataFrame]:
        """Split ``df`` by slot, with one partition per task group, sorted by block."""
        n_groups = self._seating.teams
        row_slot = F.floor(self._first_block / n_groups)
        slot_dfs = (df.where(row_slot == slot) for slot in range(self._seating.seats))
        return [
            slot_df.repartitionById(n_groups, "block").sortWithinPartitions("block")
            for slot_df in slot_dfs
        ]


def gram_matrix(vectors: DataFrame) -> np.ndarray:
    """Compute the sum of y y' over all ``features``. Tasks emit only small square matrices."""

    def compute_partial_gram(batch: pa.RecordBatch) -> pa.RecordBatch:
        matrix = to_matrix(batch["features"])
        cells = (matrix.T @ matrix).ravel()
        return pa.record_batch({"cell": np.arange(len(cells)), "value": cells})

    partial_sums = vectors.select("features").mapInArrow(
        lambda batches: map(compute_partial_gram, batches), "cell long, value double"
    )
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    rank = math.isqrt(len(cells))
    return cells["value"].to_numpy().reshape(rank, rank)


def _apply_per_block(
    cogroups: list[PandasCogroupedOps],
    func: Callable[[pa.Table, VectorLookup], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each block and the vector lookup of its task."""
    lookup = VectorLookup()

    # Each task gets its own empty copy of ``lookup`` and processes its keys in ascending order.
    def process_cogroup(block: pa.Table, packed_vectors: pa.Table) -> pa.Table:
        lookup.receive(packed_vectors)
        return func(block, lookup) if len(block) else schema.empty_table()

    results = (
        cogroup.applyInArrow(process_cogroup, from_arrow_schema(schema))
        for cogroup in cogroups
    )
    return reduce(DataFrame.union, results)


def _score_block(
    block: pa.Table, held: VectorLookup, key: str, other: str, columns: list[str]
) -> pa.Table:
    """Score a block's rating rows. Rows with non-empty ``features`` are the vectors of ``key``."""
    is_vector = list_lengths(block["features"]) > 0
    key_vectors = block.filter(is_vector)
    ratings = block.select(columns).filter(~is_vector)
    key_indices = pc.index_in(ratings[key], key_vectors[key]).fill_null(-1).to_numpy()
    has_vectors = (key_indices >= 0) & held.holds(ratings[other].to_numpy())
    ratings = ratings.filter(has_vectors)
    key_indices = key_indices[has_vectors]
    scores = np.zeros(has_vectors.sum())
    if len(ratings):
        other_vectors, other_indices = held.look_up(ratings[other].to_numpy())
        # Accumulate left to right in double precision to match ``dot``.
        for left, right in zip(
            to_matrix(key_vectors["features"], dtype=None).T, other_vectors.T
        ):
            scores += left.astype(np.float64)[key_indices] * right.take(other_indices)
    return ratings.append_column("score", pa.array(scores))


def _fit_block_with_routing(
    block: pa.Table, held: VectorLookup, layout: Sequence[RidgeSpec], with_losses: bool
) -> pa.Table:
    """Fit a block and add the opposite side's ``blocks`` that contain each id's ratings."""
    fits = fit_block(
        block, *held.look_up(block["other"].to_numpy()), layout, with_losses
    )
    routes = block.group_by("id", use_threads=False).aggregate([("reply", "distinct")])
    route_indices = pc.index_in(fits["id"], routes["id"])
    return fits.append_column("blocks", routes["reply_distinct"].take(route_indices))


def _solve_from_partial_moments(
    pieces: DataFrame, layout: Sequence[RidgeSpec]
) -> DataFrame:
    """Solve hot ids, summing partial moments per cell so no task receives all of an id's data."""

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from fit_from_moments(pa.table(batch), layout).to_batches()

    cells = pieces.select(
        "id", "n_ratings", F.posexplode("moments").alias("cell", "value")
    )
    cell_sums = cells.groupBy("id", "cell").agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum("value").alias("value")
    )
    ordered_values = F.sort_array(F.collect_list(F.struct("cell", "value")))["value"]
    moments = cell_sums.groupBy("id", "n_ratings").agg(ordered_values.alias("moments"))
    routes = pieces.select("id", F.explode_outer("blocks").alias("block")).groupBy("id")
    schema = from_arrow_schema(FIT_SCHEMA.remove(FIT_SCHEMA.get_field_index("moments")))
    solved = moments.mapInArrow(solve_batches, schema)
    return solved.join(routes.agg(F.collect_set("block").alias("blocks")), "id")
