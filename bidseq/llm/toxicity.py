"""Toxicity by compression distance between two Zstandard dictionaries.

One dictionary is trained on wording of toxic text, one on wording of ordinary
text. A text is read in windows of one word each; a window that the toxic
dictionary shortens more than the ordinary one is a sign of toxicity. Numbers of
signs at several strengths, and their share of the text, give a score by a
logistic rule calibrated on the labelled texts, so that 0.5 divides the classes.

Zstandard finds no match in the last bytes of its input and needs some bytes
before packing pays, so every window ends in the same known text, and a wide gap
between words makes a match that begins with a word worth more than one inside.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts to learn from, at most; those with the lowest hash of their id are taken, longer ones than
#: MAX_LETTERS teach nothing, so that the sample's size is bounded too.
MAX_TOXIC = 1000
MAX_ORDINARY = 3000
MAX_LETTERS = 50_000
#: How many times more often wording must occur in lines of toxic texts than in others, and in how many lines.
EXCESS = 10
LEAST_LINES = 3
TOXIC_BYTES = 32 << 10
ORDINARY_BYTES = 64 << 10
LEVEL = 5
GAP = b"    "
ENDING = b"0123456789abcdefghijklmnopqrstuvwxyz~"
MARKS = b".,!?\"()#*$%&|"
#: Bytes that a window must gain for each of the counts.
STRENGTHS = range(2, 8)
CACHE_WORDS = 400_000


def _new_lines(texts: list[str], seen: set[int]) -> Iterator[set[bytes]]:
    """The words of each line not seen before; copies share lines, which then count once."""
    for text in texts:
        for line in text.lower().encode().split(b"\n"):
            words = {w.strip(MARKS) for w in line.split()}
            key = hash(frozenset(words))
            if key not in seen:
                seen.add(key)
                yield words


def _parts(word: bytes) -> set[bytes]:
    """The word, its beginnings and its runs of six bytes, with its limits."""
    own = b" " + word + b" "
    return {own, *(own[:n] for n in range(5, min(11, len(own) + 1))), *(own[i : i + 6] for i in range(len(own) - 5))}


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """Dictionary texts of toxic and of ordinary wording, the most frequent words last, where matches cost least."""
    seen: set[int] = set()
    plain_lines = sum(1 for _ in _new_lines(ordinary, seen))
    words: Counter = Counter()
    parts: Counter = Counter()
    harsh_lines = 0
    for line in _new_lines(toxic, seen):
        harsh_lines += 1
        words.update(line)
        parts.update(set().union(*map(_parts, line)))
    parts = Counter({p: n for p, n in parts.items() if n >= LEAST_LINES})
    common: Counter = Counter()
    in_plain: Counter = Counter()
    shared: dict[bytes, frozenset[bytes]] = {}
    for line in _new_lines(ordinary, set()):
        common.update(line)
        for word in line:
            if word not in shared:
                shared[word] = frozenset(p for p in _parts(word) if p in parts)
        in_plain.update(set().union(*filter(None, map(shared.__getitem__, line))))
    share = EXCESS * harsh_lines / max(1, plain_lines)
    telling = {p for p, n in parts.items() if n >= share * (in_plain[p] + 1)}
    telling_words = {w: n for w, n in words.items() if not telling.isdisjoint(_parts(w))}

    def joined(counts: dict[bytes, int], least: int, size: int) -> bytes:
        return GAP.join(sorted((w for w in counts if counts[w] >= least), key=lambda w: (counts[w], w)))[-size:]

    return joined(telling_words, 2, TOXIC_BYTES), joined(
        {w: n for w, n in common.items() if w not in telling_words}, 1, ORDINARY_BYTES
    )


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    mean: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None
    _gains: dict[bytes, int] = field(default_factory=dict, repr=False)
    _compressors: tuple | None = field(default=None, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "_gains": {}, "_compressors": None}

    def _gain(self, word: bytes) -> int:
        """Bytes by which the toxic dictionary beats the ordinary one on a window."""
        if self._compressors is None:
            import zstandard as zstd

            settings = zstd.ZstdCompressionParameters.from_level(
                LEVEL, format=zstd.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False
            )
            self._compressors = tuple(
                zstd.ZstdCompressor(
                    dict_data=zstd.ZstdCompressionDict(GAP + text + GAP + ENDING, dict_type=zstd.DICT_TYPE_RAWCONTENT),
                    compression_params=settings,
                )
                for text in (self.ordinary, self.toxic)
            )
        window = GAP + word.strip(MARKS) + GAP + ENDING
        ordinary, toxic = (len(c.compress(window)) for c in self._compressors)
        return max(0, min(ordinary - toxic, STRENGTHS[-1]))

    def features(self, text: str) -> np.ndarray:
        words, gains = text.lower().encode().split(), self._gains
        if len(gains) > CACHE_WORDS:
            gains.clear()
        for word in set(words):
            if word not in gains:
                gains[word] = self._gain(word)
        counts = np.bincount(np.fromiter(map(gains.__getitem__, words), np.int64, len(words)), minlength=STRENGTHS[-1] + 1)
        signs = counts[::-1].cumsum()[::-1][STRENGTHS[0] :]
        return np.concatenate([np.log1p(signs), 20 * signs / (50 + len(words)), [np.log1p(len(words)), 1.0]])

    def calibrate(self, texts: list[str], toxic: list[bool]) -> None:
        """Fit the logistic rule by Newton's method."""
        rows, truth = np.array([self.features(t) for t in texts]), np.array(toxic, float)
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-9
        self.mean[-1], self.scale[-1] = 0, 1
        rows = (rows - self.mean) / self.scale
        weights = np.zeros(rows.shape[1])
        for _ in range(30):
            chance = _logistic(rows @ weights)
            curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + np.eye(len(weights))
            weights -= np.linalg.solve(curve, rows.T @ (chance - truth) + weights)
        self.weights = weights

    def score(self, text: str) -> float:
        if self.weights is None:
            return 0.0
        return float(_logistic((self.features(text) - self.mean) / self.scale @ self.weights))


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs(doc_id, text)`` labelled by ``labels(doc_id, toxic)``.

    Takes at most ``MAX_TOXIC`` ids with label 1 and ``MAX_ORDINARY`` with 0, of
    those that ``docs`` has a text for, so a small part of a labelled corpus
    teaches as much as it can. Rows with a null id, text or label teach nothing,
    repeated rows teach once, of different texts with one id the first in order
    of letters teaches; other columns are ignored. Without texts of both labels,
    as with empty tables, the model scores every text 0.
    """
    order = F.xxhash64("doc_id")
    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("doc_id is not null").distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(F.length("text") <= MAX_LETTERS)
    present = known.join(texts.select("doc_id"), "doc_id", "left_semi")
    chosen = present.where("toxic = 1").orderBy(order).limit(MAX_TOXIC).union(
        present.where("toxic = 0").orderBy(order).limit(MAX_ORDINARY)
    )
    single = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    rows = single.orderBy("doc_id", "toxic").collect()
    toxic, ordinary = ([r.text for r in rows if r.toxic == label] for label in (1, 0))
    if not toxic or not ordinary:
        return ToxicityModel(b"", b"")
    model = ToxicityModel(*train_dictionaries(toxic, ordinary))
    model.calibrate([r.text for r in rows], [r.toxic == 1 for r in rows])
    return model


def toxicity(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Each whole text's score from 0 to 1, label 1 being likelier above 0.5; null counts as empty."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t or "") for t in texts.to_pylist()], pa.float64())

    return F.arrow_udf(run, "double")(text)
