"""Packing tokenised documents into fixed training windows by best-fit decreasing.

Documents longer than a window are cut into full windows first. What remains of
every document is placed, longest first, into the open window with the least
room that still holds it. Each task packs the documents it reads, a pool of
``pool_tokens`` at a time, so memory is bounded, nothing is shuffled, and a task
that runs again gives the same windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidseq.llm.tokens import END_OF_TEXT, encoder, utf8

WINDOW = 4096
POOL_TOKENS = 8_000_000
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
#: Sequence ids of one task's partition start at its number times this.
SEQUENCES_PER_TASK = 1 << 40


class OpenWindows:
    """Windows by the room they have left, in a segment tree over 0 to ``size``."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.below = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.below[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.by_room[room].append(window)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of ``length`` or more, and that room."""
        node = self.leaves + length
        if not self.below[node]:
            while node > 1 and (node & 1 or not self.below[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.below[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return self.by_room[room].pop(), room


def best_fit(lengths: list[int], size: int = WINDOW) -> list[tuple[int, int]]:
    """The window number and the offset in it of each piece; no piece is longer than ``size``."""
    tree, windows = OpenWindows(size), 0
    places = [(0, 0)] * len(lengths)
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = tree.take(lengths[piece])
        if found is None:
            found, windows = (windows, size), windows + 1
        window, room = found
        places[piece] = (window, size - room)
        tree.put(window, room - lengths[piece])
    return places


def pack(docs: DataFrame, vocabulary: str, size: int = WINDOW, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """One row per piece of the token sequences made from ``docs(doc_id, text)``.

    A document's ids are those of its text and the end-of-text id 2; a null or
    empty text has that id alone. ``start`` is the piece's first id within the
    document, ``offset`` its place in sequence ``sequence_id``; ``tokens`` has
    its ids as little-endian unsigned 32-bit integers. Every id lies in exactly
    one piece and no sequence exceeds ``size``. Repeated rows are packed as
    often as they occur, a null ``doc_id`` stays null, other columns are
    ignored, no rows give no pieces.
    """

    def run(batches):
        from pyspark import TaskContext

        encode = encoder(vocabulary).encode
        end = END_OF_TEXT.to_bytes(4, "little")
        next_id = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        pool: list[tuple] = []
        held = 0

        def close():
            nonlocal next_id, pool, held
            places = best_fit([len(p[3]) // 4 for p in pool], size)
            rows = [(*p, next_id + window, offset) for p, (window, offset) in zip(pool, places)]
            next_id += 1 + max((window for window, _ in places), default=-1)
            pool, held = [], 0
            return _pieces(rows)

        for batch in batches:
            full: list[tuple] = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                ids = encode(text) + end
                total, cut = len(ids) // 4, len(ids) // 4 // size * size
                for start in range(0, cut, size):
                    full.append((doc, start, total, ids[4 * start : 4 * (start + size)], next_id, 0))
                    next_id += 1
                if cut < total:
                    pool.append((doc, cut, total, ids[4 * cut :]))
                    held += total - cut
                if held >= pool_tokens:
                    yield close()
            yield _pieces(full)
        yield close()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def _pieces(rows: list[tuple]):
    import pyarrow as pa

    doc, start, total, ids, sequence, offset = zip(*rows) if rows else ((),) * 6
    longs = [doc, start, [len(i) // 4 for i in ids], total, sequence, offset]
    return pa.record_batch(
        [*(pa.array(c, pa.int64()) for c in longs), pa.array(ids, pa.binary())],
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"],
    )
