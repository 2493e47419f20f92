"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One linear classifier per bit reads the
text's letter n-grams and says how sure it is of a 1 or a 0. A text gets the
language whose codeword loses least against those answers, each bit weighted by
how reliable it was in training, so a few wrong bits do no harm. Texts for which
the second codeword is nearly as close are marked ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts per language to learn from, at most; those with the lowest hash of their id are taken.
MAX_TEXTS = 400
FEATURES = 1 << 13
UNKNOWN = "und"
#: Chance that the chosen language must have over the others together.
CLEAR = 0.8
_SCALES = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language.

    Up to five languages get every way to divide them in two. More get random
    bits, the widest apart of 50 draws from a fixed seed.
    """
    if languages <= 5:
        bits = range(1, 1 << max(0, languages - 1))
        return np.array([[1 if b >> k & 1 else -1 for b in bits] for k in range(languages)]).reshape(languages, len(bits))
    draw, length = np.random.default_rng(5), 15 * int(np.ceil(np.log2(languages)))
    codes = [draw.choice([-1, 1], (languages, length)) for _ in range(50)]
    codes = [c[:, np.abs(c.sum(axis=0)) < languages] for c in codes]
    return max(codes, key=lambda c: -np.max(c @ c.T - 2 * length * np.eye(languages)))


def features(text: str) -> np.ndarray | None:
    """Shares of hashed runs of one to three bytes in the lower-case text; None without any letter."""
    if not any(map(str.isalpha, text)):
        return None
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    counts = np.zeros(FEATURES)
    mixed = np.zeros(len(raw), np.uint32)
    for size, scale in enumerate(_SCALES):
        mixed = (mixed[: len(raw) - size] + raw[size:] + np.uint32(1)) * scale
        mixed ^= mixed >> np.uint32(15)
        counts += np.bincount(mixed % FEATURES, minlength=FEATURES)
    return np.sqrt(counts / (3 * len(raw)))


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, chance and whether another one is nearly as likely."""
        found = features(text) if self.languages else None
        if found is None:
            return UNKNOWN, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        answers = np.append(found, 1.0) @ self.weights
        chances = np.exp(-_distances(answers, self.codes, self.trust))
        chances /= chances.sum()
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] < CLEAR)


def _distances(answers: np.ndarray, codes: np.ndarray, trust: np.ndarray) -> np.ndarray:
    """Weighted logistic loss of each codeword against the answers, less the smallest."""
    loss = np.logaddexp(0, -codes * answers) @ trust
    return loss - loss.min()


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Train one classifier per bit on labelled texts; texts without letters are left out."""
    pairs = [(f, lang) for f, lang in zip(map(features, texts), languages) if f is not None]
    names = sorted({lang for _, lang in pairs})
    codes = codewords(len(names))
    if len(names) < 2:
        return LanguageModel(names, codes, np.zeros((FEATURES + 1, 0)), np.zeros(0))
    rows = np.array([np.append(f, 1.0) for f, _ in pairs])
    number = {name: k for k, name in enumerate(names)}
    truth = codes[[number[lang] for _, lang in pairs]].astype(float)
    # Regularised least squares in its dual form: as many unknowns as texts.
    dual = np.linalg.solve(rows @ rows.T + 0.01 * np.eye(len(rows)), truth)
    fitted = rows @ (rows.T @ dual)
    trust = np.clip(1 - 2 * np.mean(fitted * truth < 0, axis=0), 0.05, 1)
    # Answers of about 1 become odds of about 50 to 1.
    return LanguageModel(names, codes, 4 * (rows.T @ dual), trust)


def learn(docs: DataFrame) -> LanguageModel:
    """Learn from ``docs(doc_id, text, lang)``, at most ``MAX_TEXTS`` per language; null texts and languages teach nothing."""
    from pyspark.sql import Window

    known = docs.select("doc_id", "lang").where("lang is not null and text is not null")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = known.withColumn("rank", rank).where(F.col("rank") <= MAX_TEXTS).select("doc_id", "lang").distinct()
    rows = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).orderBy("doc_id", "text").collect()
    return fit([r.text or "" for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` for every row of ``docs(doc_id, text)``.

    Null texts and texts without a letter get ``und`` with score 0, as does every
    text if the model has learned no language. Repeated rows are answered one by
    one, other columns are ignored, no rows give no rows.
    """

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            found = [model.predict(t or "") for t in batch.column("text").to_pylist()]
            names, scores, unclear = zip(*found) if found else ((), (), ())
            columns = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(unclear, pa.bool_())]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "lang_pred", "score", "ambiguous"])

    kind = "doc_id long, lang_pred string, score double, ambiguous boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, kind)
