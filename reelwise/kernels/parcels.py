"""Lossless packing of vectors by destination block.

With one row per vector, each vector has a row header, and Spark sorts it and copies it element by
element. A packed row holds many vectors instead. Its floats are split into byte planes, one per
byte position. The last plane holds the signs and exponents, which vary little, so it is compressed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from reelwise.kernels.arrays import list_lengths, to_lists, to_matrix

PACKED_VECTORS_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "seats": pa.list_(pa.int32()),
        "length": pa.int32(),
        "number_bytes": pa.int32(),
        "ids": pa.binary(),
        "digits": pa.binary(),
        "exponents": pa.binary(),
    }
)

_UNPACK_BATCH_SIZE = 16


def pack_vectors(
    batches: Iterable[pa.RecordBatch], teams: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Pack each batch of ``other, features, blocks`` into one row per destination block.

    If ``teams`` (the number of block groups) is set, block b maps to slot b // teams of group
    b % teams. Each vector is then packed once per group, together with the other vectors needed by
    the same slots, which are listed in ``seats``.
    """
    for batch in filter(len, batches):
        ids = np.asarray(batch["other"], np.int64)
        vectors = to_matrix(batch["features"], dtype=None)
        byte_planes = (
            vectors.view(np.uint8).reshape(*vectors.shape, -1).transpose(2, 0, 1).copy()
        )
        for block, slots, row_idx in _group_by_destination(batch["blocks"], teams):
            packed_row = {
                "block": block,
                "seats": slots,
                "length": vectors.shape[1],
                "number_bytes": vectors.itemsize,
                "ids": ids[row_idx].tobytes(),
                "digits": byte_planes[:-1].take(row_idx, axis=1).tobytes(),
                "exponents": pa.compress(
                    byte_planes[-1].take(row_idx, axis=0), "zstd", asbytes=True
                ),
            }
            yield pa.RecordBatch.from_pylist([packed_row], PACKED_VECTORS_SCHEMA)


def unpack_vectors(packed: pa.Table) -> pa.Table:
    """Unpack one or more packed rows into a table of ``other, features``."""
    dim = packed["length"][0].as_py()
    itemsize = packed["number_bytes"][0].as_py()
    ids = [np.frombuffer(id_bytes.as_buffer(), np.int64) for id_bytes in packed["ids"]]
    end_offsets = np.cumsum([len(chunk) * dim for chunk in ids])
    value_bytes = np.empty((end_offsets[-1], itemsize), np.uint8)
    chunks = np.split(value_bytes, end_offsets[:-1])
    for chunk, low_bytes, exponents in zip(
        chunks, packed["digits"], packed["exponents"]
    ):
        byte_planes = np.frombuffer(low_bytes.as_buffer(), np.uint8).reshape(
            -1, len(chunk)
        )
        exponent_plane = np.frombuffer(
            pa.decompress(exponents.as_buffer(), len(chunk), "zstd"), np.uint8
        )
        for byte_idx, plane in enumerate([*byte_planes, exponent_plane]):
            chunk[:, byte_idx] = plane
    vectors = value_bytes.view(f"f{itemsize}").reshape(-1, dim)
    return pa.table({"other": np.concatenate(ids), "features": to_lists(vectors)})


class VectorLookup:
    """Per-task index of vectors by id. All vectors must be added before the first lookup."""

    def __init__(self):
        # Bytearrays grow in place, whereas concatenating arrays would double peak memory.
        self._ids = bytearray()
        self._numbers = bytearray()
        self._vector_type = self._order = None

    def receive(self, packed: pa.Table) -> None:
        """Unpack and add the vectors from any number of packed rows."""
        for batch in filter(len, packed.to_batches(_UNPACK_BATCH_SIZE)):
            unpacked = unpack_vectors(pa.table(batch))
            vectors = to_matrix(unpacked["features"], dtype=None)
            self._vector_type = np.dtype((vectors.dtype, vectors.shape[1:]))
            self._ids += unpacked["other"].to_numpy().data
            self._numbers += vectors.data

    def holds(self, lookup_ids: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ``lookup_ids`` that have a vector in the index."""
        return np.isin(lookup_ids, np.frombuffer(self._ids, np.int64))

    def look_up(self, lookup_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the matrix of all vectors and the row index for each of ``lookup_ids``."""
        ids = np.frombuffer(self._ids, np.int64)
        if self._order is None:
            self._order = np.argsort(ids)
            ids.sort()
        unique_ids, inverse = np.unique(lookup_ids, return_inverse=True)
        positions = ids.searchsorted(unique_ids)
        if positions[-1] == len(ids) or (ids[positions] != unique_ids).any():
            raise ValueError("The held vectors do not cover all tallies.")
        return (
            np.frombuffer(self._numbers, self._vector_type),
            self._order[positions][inverse],
        )


def _group_by_destination(
    destinations: pa.Array, teams: int | None
) -> Iterator[tuple[int, list[int], np.ndarray]]:
    """Yield (block group, slots, row indices) for the rows sent to exactly those slots."""
    blocks = destinations.flatten().to_numpy().astype(np.int64)
    slot, group = np.divmod(blocks, teams) if teams else (np.zeros_like(blocks), blocks)
    rows = np.repeat(np.arange(len(destinations)), list_lengths(destinations))
    group_row_keys, inverse = np.unique(
        group * len(destinations) + rows, return_inverse=True
    )
    group, rows = np.divmod(group_row_keys, len(destinations))
    n_slots = slot.max(initial=0) + 1
    routing_keys = group << n_slots
    np.bitwise_or.at(routing_keys, inverse, 1 << slot)
    order = np.argsort(routing_keys, kind="stable")
    unique_keys, starts = np.unique(routing_keys[order], return_index=True)
    for key, row_idx in zip(unique_keys, np.split(rows[order], starts[1:])):
        yield key >> n_slots, [bit for bit in range(n_slots) if key >> bit & 1], row_idx
