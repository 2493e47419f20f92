"""Drawing documents that look like a target set, by importance weights over hashed word runs.

Words are found by an untrained pre-tokeniser, which gives each with its offsets.
A document's features are its runs of one to ``longest`` words. They fall into
buckets by checksum. A bucket's gain is the log ratio of its shares in the target
and in the documents; a document's weight is the sum over its features. Gumbel
noise from a checksum of the id turns the highest scores into a sample drawn in
proportion to the weights.

Texts are read once: their buckets are stored, two bytes per feature, for the
histogram and then for the weights.
"""

from __future__ import annotations

from math import floor, log
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidseq.llm.tokens import utf8
from bidseq.operators.indexing import index_within
from bidseq.sources.store import workspace, write_table

#: Runs of letters and digits; all beyond ASCII count as letters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: Distinct features whose buckets a worker remembers.
CACHE_FEATURES = 500_000


class Buckets:
    """The feature buckets of texts."""

    def __init__(self, longest: int, buckets: int):
        from tokenizers import Regex, pre_tokenizers

        self.split = pre_tokenizers.Split(Regex(WORD), "removed", invert=True).pre_tokenize_str
        self.longest, self.buckets = longest, buckets
        self.known: dict[str, int] = {}

    def of(self, text: bytes) -> tuple[int, np.ndarray]:
        """The number of words of a UTF-8 text and the buckets of its features."""
        words = self.split(text.lower().decode())  # lower() changes A-Z only in bytes
        runs = [word for word, _ in words]
        if self.longest > 1:
            runs += self._longer_runs(words)
        known = self.known
        if len(known) > CACHE_FEATURES:
            known.clear()
        try:
            found = [known[run] for run in runs]
        except KeyError:
            for run in runs:
                if run not in known:
                    known[run] = crc32(run.encode()) % self.buckets
            found = [known[run] for run in runs]
        return len(words), np.array(found, "<u2")

    def _longer_runs(self, words) -> list[str]:
        """Runs of two and more words: windows between two words' offsets once all lie one space apart."""
        text = " ".join([word for word, _ in words])
        ends = np.cumsum([end - start + 1 for _, (start, end) in words]).tolist()
        starts = [0, *ends[:-1]]
        return [text[a : b - 1] for n in range(1, self.longest) for a, b in zip(starts, ends[n:])]


def _features(rows: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``doc_id, n_words, features`` of rows with ``doc_id, text``, the buckets packed in two bytes each."""
    if not 0 < buckets <= 1 << 16:
        raise ValueError("buckets must fit in two bytes")

    def run(batches):
        import pyarrow as pa

        reader = Buckets(longest, buckets)
        for batch in batches:
            found = [reader.of(text) for text in utf8(batch.column("text"))]
            packed = pa.array([values.tobytes() for _, values in found], pa.binary())
            yield pa.record_batch([batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), packed], ["doc_id", "n_words", "features"])

    return rows.mapInArrow(run, "doc_id long, n_words long, features binary")


def _histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket holds; the driver receives one row per bucket."""

    def run(batches):
        import pyarrow as pa

        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column("features"):
                counts += np.bincount(np.frombuffer(packed.as_buffer(), "<u2"), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in features.select("features").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    buckets, s, t = len(documents), int(documents.sum()), int(target.sum())
    ratios = [(b + 1) * (s + buckets) / ((a + 1) * (t + buckets)) for a, b in zip(documents.tolist(), target.tolist())]
    return np.array([floor(1000 * log(ratio)) for ratio in ratios], np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``docs(doc_id, text)``.

    ``percent`` of the documents with ``least_words`` words or more are drawn, those
    with the highest scores, the smaller ``doc_id`` first among equals; they have
    a ``rank`` from 1, all others none. ``target`` has a ``text`` column. Null and
    empty texts have no features and weight 0. Repeated rows are drawn each for itself;
    a null id draws its noise as an empty one and comes first among equals. Other columns are
    ignored, no rows give no rows.
    """
    spark = docs.sparkSession
    own = _features(docs.select(F.col("doc_id").cast("long"), "text"), longest, buckets)
    own = write_table(own, workspace(spark, "document-features"))
    wanted = _features(target.select(F.lit(0).cast("long").alias("doc_id"), "text"), longest, buckets)
    gain = gains(_histogram(own, buckets), _histogram(wanted, buckets))

    def weigh(batches):
        import pyarrow as pa

        for batch in batches:
            found = [np.frombuffer(packed.as_buffer(), "<u2") for packed in batch.column("features")]
            columns = [batch.column("doc_id"), batch.column("n_words"), pa.array([len(f) for f in found], pa.int64())]
            yield pa.record_batch([*columns, pa.array([int(gain[f].sum()) for f in found], pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    weighed = own.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    noise = F.conv(F.left(F.sha2(name, 256), F.lit(8)), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296)))
    scored = weighed.withColumn("score", F.col("weight") + noise)
    # Documents that may be drawn come first, by falling score; row numbers set repeated rows apart.
    ordered = scored.select(
        "*",
        (F.col("n_words") < least_words).cast("int").alias("short"),
        (-F.col("score")).alias("falling"),
        F.monotonically_increasing_id().alias("row"),
        F.lit(1).alias("one"),
    )
    placed = index_within(ordered, [], ["short", "falling", "doc_id", "row"], "place", weight="one")
    drawn = percent * own.where(F.col("n_words") >= least_words).count() // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
