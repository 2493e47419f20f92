"""SimHash near-duplicate groups, found through Golay-code keys.

A document's 64-bit fingerprint holds, per bit, the majority among the hashes
of its word shingles. Documents whose fingerprints differ in at most two bits
are linked, and linked documents form groups.

Finding close fingerprints without comparing all of them:

* A fingerprint is cut into segments of 23, 23 and 18 bits. Two differing bits
  leave at least one segment unchanged, and at most two errors in the next one.
* The binary Golay code of length 23 puts every word within three bits of
  exactly one codeword. The codewords nearest to a segment and to its one-bit
  neighbours are one or six in number, and two segments that differ in at most
  two bits share one of them: the word halfway between both is next to either.
* So each fingerprint gets a key per segment and codeword: the unchanged
  segment with a codeword index of the segment after it. Fingerprints that
  share a key are compared bit by bit.

Where a key holds many different fingerprints (a large family of edited
copies), comparing them in pairs would grow with the square of the family.
There, each fingerprint is listed under itself and its 64 one-bit neighbours
instead: two fingerprints differ in at most two bits exactly if they share such
an entry, an entry never holds more than 65 of them, and all of those are
linked to one another.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidseq.llm.components import connected_components
from bidseq.llm.tokens import utf8
from bidseq.sources.store import checkpoint_dir, workspace, write_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: First bit and width of each segment; the last is shorter than the code.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Generator polynomial of the binary Golay code (23, 12).
GOLAY_GENERATOR = 0b101011100011
#: Fingerprints under one key up to which they are compared in pairs.
PAIRED_MEMBERS = 32
CHUNK = 1 << 16


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit majority fingerprint of a UTF-8 text; 0 without any word."""
    from xxhash import xxh64_intdigest

    tokens = text.lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        return xxh64_intdigest(b" ".join(tokens), HASH_SEED)
    total = len(tokens) - words + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, CHUNK):
        part = tokens[at : at + CHUNK + words - 1]
        shingles = zip(*(part[k:] for k in range(words)))
        hashes = np.array([xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (signed 64 bits) of every row; a null text counts as empty."""

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            values = [fingerprint(t, words) for t in utf8(batch.column("text"))]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(np.array(values, "u8").view("i8"))], ["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


@cache
def _golay_tables() -> tuple[list[np.ndarray], np.ndarray]:
    """Remainders of each byte of a 23-bit word, and the error pattern of each remainder."""

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY_GENERATOR << (bit - 11)
        return word

    by_byte = [np.array([remainder(b << shift & (1 << 23) - 1) for b in range(256)]) for shift in (0, 8, 16)]
    errors = np.zeros(2048, np.int64)
    ones = [1 << i for i in range(23)]
    patterns = {a | b | c for a in ones for b in ones for c in ones}
    for pattern in patterns:
        errors[remainder(pattern)] = pattern
    return by_byte, errors


def nearest_codewords(segment: np.ndarray) -> np.ndarray:
    """The 12-bit index of the Golay codeword nearest to each 23-bit word."""
    (low, middle, high), errors = _golay_tables()
    rest = low[segment & 255] ^ middle[segment >> 8 & 255] ^ high[segment >> 16]
    return (segment ^ errors[rest]) >> 11


def fuzzy_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys of an array of unsigned fingerprints."""
    parts = [(values >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    rows, keys = [], []
    for k, same in enumerate(parts):
        following = (k + 1) % len(parts)
        near = parts[following][:, None] ^ np.array([0, *(1 << b for b in range(SEGMENTS[following][1]))])
        codes = np.sort(nearest_codewords(near), axis=1)
        row, column = np.nonzero(np.diff(codes, axis=1, prepend=-1))
        rows.append(row)
        keys.append((k << 35) | (same[row] << 12) | codes[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _with_keys(nodes: DataFrame) -> DataFrame:
    def run(batches):
        import pyarrow as pa

        for batch in batches:
            rows, keys = fuzzy_keys(batch.column("fingerprint").to_numpy().view("u8"))
            taken = batch.take(pa.array(rows))
            yield pa.record_batch([pa.array(keys), taken.column("fingerprint"), taken.column("node")], ["key", "fingerprint", "node"])

    return nodes.mapInArrow(run, "key long, fingerprint long, node long")


def close_links(nodes: DataFrame, max_bits: int = MAX_BITS, paired: int = PAIRED_MEMBERS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``max_bits`` (0 to 2) apart.

    ``nodes`` has one row per different ``fingerprint`` with its ``node``. Keys
    with up to ``paired`` fingerprints give every close pair; fuller ones give
    links from the smallest node of each set of mutually close fingerprints.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the Golay keys find fingerprints up to two bits apart")
    checkpoint_dir(nodes.sparkSession)
    keyed = _with_keys(nodes)
    # Counted apart and stored, so that Spark can split a key with very many fingerprints in the join.
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = keyed.join(write_table(sizes, workspace(nodes.sparkSession, "key-sizes")), "key").checkpoint()
    few = shared.where(F.col("members") <= paired)
    left = few.select("key", F.col("fingerprint").alias("x"), F.col("node").alias("a"))
    right = few.select("key", F.col("fingerprint").alias("y"), F.col("node").alias("b"))
    close = F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_bits
    pairs = left.join(right, (left["key"] == right["key"]) & (F.col("a") < F.col("b")) & close).select("a", "b")

    many = shared.where(F.col("members") > paired).select("fingerprint", "node").distinct()
    if max_bits < 2:
        # Sharing a one-bit neighbour allows two bits; one bit is sharing one of the two themselves.
        own = many.select(F.col("fingerprint").alias("at"), F.col("node").alias("a"))
        flips = many.select(F.explode(_neighbours(max_bits)).alias("at"), F.col("node").alias("b"))
        return pairs.union(own.join(flips, "at").select("a", "b")).distinct()
    entries = many.select(F.explode(_neighbours(1)).alias("at"), "node").groupBy("at")
    stars = entries.agg(F.min("node").alias("a"), F.collect_set("node").alias("close")).where(F.size("close") > 1)
    return pairs.union(stars.select("a", F.explode("close").alias("b")).where("a <> b")).distinct()


def _neighbours(bits: int) -> Column:
    own = F.col("fingerprint")
    flipped = [own.bitwiseXOR(F.lit(1 << b if b < 63 else -(1 << 63))) for b in range(64)] if bits else []
    return F.array(own, *flipped)


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the
    smallest ``doc_id`` reachable over links of at most ``max_bits`` differing
    bits, the document itself included. Null and wordless texts have
    fingerprint zero and are linked like any other. Rows with a null
    ``doc_id`` keep a null id and take their fingerprint's component. Repeated
    rows stay repeated, other columns are ignored, no rows give no rows.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, words).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null")
    components = connected_components(close_links(nodes, max_bits))
    classes = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(classes, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
