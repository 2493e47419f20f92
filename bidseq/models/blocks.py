"""Feature vectors packed into blocks that every training pass reads as matrices.

Vectors of padded sequences end alike. A block holds one common vector and each
row's values up to the last column in which it differs, so short sequences take a
fraction of their full width. No value is changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_ROWS = 256
#: Columns that are stored together for all rows that reach into them.
BAND = 256


@dataclass(frozen=True)
class Padding:
    """How vectors that end early go on: ``step`` over and over, up to ``width`` values.

    Most sequences are short, so their vectors are stored, joined and sent without it.
    """

    step: tuple[float, ...]
    width: int

    def vector(self) -> np.ndarray:
        return np.resize(self.step, self.width)

    def extend(self, vector: str | Column, length: int | Column | None = None) -> Column:
        """A vector of whole steps filled up to ``length`` values, by default to the full width."""
        vector = F.col(vector) if isinstance(vector, str) else vector
        missing = (F.lit(self.width) if length is None else length) - F.size(vector)
        steps = F.array_repeat(F.array(*map(F.lit, self.step)), (missing / len(self.step)).cast("int"))
        return F.concat(vector, F.flatten(steps))


def dense(vectors: pa.Array, padding: Padding | None = None) -> np.ndarray:
    """An Arrow column of arrays as a matrix; without ``padding`` they are equally long."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    if padding is None:
        return values.reshape(len(vectors), -1)
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.repeat(padding.vector()[None], len(vectors), axis=0)
    out[np.arange(padding.width) < lengths[:, None]] = values
    return out


class Block:
    """A matrix of feature vectors, its rows from the longest to the shortest, with some values per row."""

    def __init__(self, packed: pa.Scalar):
        cells = np.frombuffer(packed.as_buffer(), "<f8")
        rows, width, columns = (int(v) for v in cells[:3])
        bands = -(-width // BAND)
        reached = cells[3 : 3 + bands].astype(int)
        at = 3 + bands
        self.values = cells[at : at + rows * columns].reshape(columns, rows)
        at += rows * columns
        self.common = cells[at : at + width]
        at += width
        self.bands = []
        for band, n in enumerate(reached):
            start, end = band * BAND, min(width, (band + 1) * BAND)
            self.bands.append((n, start, end, cells[at : at + n * (end - start)].reshape(n, end - start)))
            at += n * (end - start)

    def __len__(self) -> int:
        return self.values.shape[1]

    def times(self, right: np.ndarray) -> np.ndarray:
        """The matrix times a vector or a thin matrix."""
        out = np.zeros((len(self), *right.shape[1:]))
        for n, start, end, cells in self.bands:
            out[:n] += cells @ right[start:end]
            out[n:] += self.common[start:end] @ right[start:end]
        return out

    def turned_times(self, right: np.ndarray) -> np.ndarray:
        """The transposed matrix times a vector or a thin matrix of one row per vector."""
        out = np.empty((len(self.common), *right.shape[1:]))
        for n, start, end, cells in self.bands:
            out[start:end] = cells.T @ right[:n] + np.multiply.outer(self.common[start:end], right[n:].sum(axis=0))
        return out

    def matrix(self) -> np.ndarray:
        out = np.repeat(self.common[None], len(self), axis=0)
        for n, start, end, cells in self.bands:
            out[:n, start:end] = cells
        return out


def pack(vectors: np.ndarray, *values: np.ndarray) -> bytes:
    """What :class:`Block` reads: the vectors, and ``values`` with one number per vector."""
    few = np.sort(vectors[:31], axis=0)
    common = few[len(few) // 2]
    differs = vectors != common
    reach = np.where(differs.any(axis=1), vectors.shape[1] - differs[:, ::-1].argmax(axis=1), 0)
    order = np.argsort(-reach, kind="stable")
    starts = np.arange(0, vectors.shape[1], BAND)
    reached = (reach[:, None] > starts).sum(axis=0)
    bands = [vectors[order[:n], s : s + BAND].ravel() for n, s in zip(reached, starts)]
    head = [*vectors.shape, len(values), *reached]
    return np.concatenate([head, *[v[order] for v in values], common, *bands]).astype("<f8").tobytes()


def pack_rows(keys: list[str], values: list[str], padding: Padding | None = None):
    """A function for ``mapInArrow``: rows with ``features`` become rows of ``keys``, ``width`` and ``block``.

    Blocks follow the order of the rows in their partition, not the batches in which they arrive.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[tuple, list[np.ndarray]] = {}

        def packed(key: tuple, rows: np.ndarray) -> pa.RecordBatch:
            block = pack(rows[:, len(values) :], *rows[:, : len(values)].T)
            columns = {name: [part] for name, part in zip(keys, key)}
            return pa.RecordBatch.from_pydict(columns | {"width": pa.array([rows.shape[1] - len(values)], pa.int32()), "block": [block]})

        for batch in batches:
            places: dict[tuple, list[int]] = {}
            for place, key in enumerate(zip(*[batch[name].to_pylist() for name in keys]) if keys else [()] * len(batch)):
                places.setdefault(key, []).append(place)
            for key, own in places.items():
                for start in range(0, len(own), BLOCK_ROWS):
                    some = batch.take(pa.array(own[start : start + BLOCK_ROWS]))
                    new = np.column_stack([*[some[name].to_numpy(zero_copy_only=False) for name in values], dense(some["features"], padding)])
                    rows = np.concatenate([waiting[key], new]) if key in waiting else new
                    while len(rows) >= BLOCK_ROWS:
                        yield packed(key, rows[:BLOCK_ROWS])
                        rows = rows[BLOCK_ROWS:]
                    waiting[key] = rows.copy()
        for key, rows in waiting.items():
            if len(rows):
                yield packed(key, rows)

    return run
