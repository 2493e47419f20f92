"""Token sequences in length-delimited binary files with an offset index.

A record frames one document: its payload's length (8 bytes), that length's
masked checksum (4), the payload, and the payload's masked checksum (4). The
payload is the document id (8 bytes), the bytes used per token id (1) and the
ids. Everything is little-endian. Beside each ``.rec`` file an ``.idx`` file
holds every record's position (8 bytes each), so a reader can take records in
any order without scanning.

Documents are dealt out by ranges of their id, so the files in order of their
first record hold them in ascending order. Tasks write to names of their own
and report them when done: a task that is lost or runs twice leaves at most a
file that no reader is told of.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidseq.llm.tokens import END_OF_TEXT, encoder, utf8

HEAD = "<qB"
#: A null document id in a record.
NO_ID = -(1 << 63)
MASK_DELTA = 0xA282EAD8
FILES = "path string, first_doc long, records long, ids long"
BATCH_BYTES = 16 << 20


def masked_checksum(data: bytes) -> int:
    """CRC-32 turned right by 15 bits plus a constant, so that data which holds its own checksum still checks."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join(
        (length, struct.pack("<I", masked_checksum(length)), payload, struct.pack("<I", masked_checksum(payload)))
    )


def read_frame(stream) -> bytes | None:
    """The next record's payload, or None at the end; damaged records raise ValueError."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or masked_checksum(head[:8]) != int.from_bytes(head[8:], "little"):
        raise ValueError("damaged record length")
    size = int.from_bytes(head[:8], "little")
    body = stream.read(size + 4)
    if len(body) < size + 4 or masked_checksum(body[:size]) != int.from_bytes(body[size:], "little"):
        raise ValueError("damaged record")
    return body[:size]


def open_folder(url: str):
    """The file system and path that a Hadoop-style folder address names."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(url.replace("file:/", "file:///", 1) if url.startswith("file:/") and url[6:7] != "/" else url)


def read_record(url: str, number: int) -> tuple[int | None, np.ndarray]:
    """One record of a file, found through its index."""
    files, path = open_folder(url)
    with files.open_input_file(path[: -len(".rec")] + ".idx") as index:
        index.seek(8 * number)
        at = int.from_bytes(index.read(8), "little")
    with files.open_input_file(path) as stream:
        stream.seek(at)
        return _parse(read_frame(stream))


def _parse(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc, width = struct.unpack_from(HEAD, payload)
    return None if doc == NO_ID else doc, np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(HEAD))


def write_records(docs: DataFrame, folder: str, vocabulary: str) -> list:
    """Write ``docs(doc_id, text)`` under ``folder`` and return its files in order.

    ``folder`` must be reachable from every executor. Each document's ids end
    with id 2; null and empty texts have that id alone. Rows with a null id come
    first, repeated ids follow one another. Other columns are ignored; no rows
    give no files. The result has one row per file: path, first_doc, records, ids.
    """

    def run(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        encode = encoder(vocabulary).encode
        end = END_OF_TEXT.to_bytes(4, "little")
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        places, ids, at, first, out = [], 0, 0, None, None
        files, root = open_folder(folder)
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                if out is None:
                    files.create_dir(root, recursive=True)
                    out, first = files.open_output_stream(f"{root}/{name}.rec"), doc
                tokens = np.frombuffer(encode(text) + end, "<u4")
                short = tokens.astype("<u2") if tokens.max() < 1 << 16 else tokens
                record = frame(struct.pack(HEAD, NO_ID if doc is None else doc, short.itemsize) + short.tobytes())
                out.write(record)
                places.append(at)
                at += len(record)
                ids += len(tokens)
        if out is not None:
            out.close()
            with files.open_output_stream(f"{root}/{name}.idx") as index:
                index.write(np.array(places, "<u8").tobytes())
            row = [[f"{folder}/{name}.rec"], [first], [len(places)], [ids]]
            types = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(v, t) for v, t in zip(row, types)], ["path", "first_doc", "records", "ids"])

    dealt = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = dealt.mapInArrow(run, FILES).collect()
    return sorted(files, key=lambda f: (f.first_doc is not None, f.first_doc))


def read_records(spark: SparkSession, files: list) -> DataFrame:
    """``doc_id, start, tokens`` of every record of ``files``, as ``write_records`` returned them.

    ``start`` counts the ids of all records before it, over all files;
    ``tokens`` has the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches):
        import pyarrow as pa

        def out(rows):
            doc, start, tokens = zip(*rows)
            return pa.record_batch(
                [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(tokens, pa.binary())],
                ["doc_id", "start", "tokens"],
            )

        for url, start in _listed(batches):
            system, path = open_folder(url)
            rows, held = [], 0
            with system.open_input_stream(path, buffer_size=1 << 20) as stream:
                while (payload := read_frame(stream)) is not None:
                    doc, ids = _parse(payload)
                    rows.append((doc, start, ids.astype("<u4").tobytes()))
                    start += len(ids)
                    held += 4 * len(ids)
                    if held > BATCH_BYTES:
                        yield out(rows)
                        rows, held = [], 0
            if rows:
                yield out(rows)

    starts = np.cumsum([0, *(f.ids for f in files)]).tolist()
    listed = spark.createDataFrame([(f.path, s) for f, s in zip(files, starts)], "path string, start long")
    return listed.repartition(max(1, len(files))).mapInArrow(run, "doc_id long, start long, tokens binary")


def _listed(batches) -> Iterator[tuple[str, int]]:
    for batch in batches:
        yield from zip(batch.column("path").to_pylist(), batch.column("start").to_pylist())
