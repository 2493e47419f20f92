"""Quality rules on how a public vocabulary splits a text.

Ordinary prose of a language is cut into tokens at a steady rate. Text in
capitals, tables, symbol noise or endless repetition is cut into shorter tokens,
falls back to bytes or uses few different tokens. Several vocabularies each give
three measures, which are compared with what is usual for the text's language:
characters per token, share of tokens that are only parts of characters, and
token entropy against the highest possible for the text's length. A vocabulary
made for one language and one made for many disagree on which texts are odd, so
a text must look usual to all. A rule on plain word counts goes first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidseq.llm.tokens import RankVocabulary, rank_vocabulary
from bidseq.sources.store import checkpoint_dir

MEASURES = ("chars_per_token", "byte_share", "entropy")
#: The least interquartile range taken for a measure; bands are multiples of that range around the median.
LEAST_RANGE = {"chars_per_token": 0.05, "byte_share": 0.01, "entropy": 0.01}
#: Texts with fewer tokens than this scatter more; their bands widen with the root of what is missing.
STEADY_TOKENS = 1000
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more, the first occurrence included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, which, counts = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    twice = counts[which] > 1
    covered = np.zeros(len(ids), bool)
    for step in range(3):
        covered[step : step + len(twice)] |= twice
    return int(covered.sum())


def count_words(text: bytes) -> tuple[int, ...]:
    """The word counts of one text, in the order of COUNTS."""
    words = text.split()
    raw = np.frombuffer(text, np.uint8)
    starts = raw[(raw & 0xC0) != 0x80]
    blank = (starts == 32) | ((starts >= 9) & (starts <= 13))
    symbols = sum(text.count(c) for c in (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">"))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(words), int(len(starts) - blank.sum()), symbols, len(lines) - len(set(lines)), repeated_words(words)


def measure(text: str, chars: int, vocabulary: RankVocabulary) -> tuple:
    """Number of tokens and the MEASURES of a text with ``chars`` characters in words; no measures without tokens."""
    ids = vocabulary.encode(text)
    if not len(ids):
        return 0, None, None, None
    shares = np.unique(ids, return_counts=True)[1] / len(ids)
    entropy = float(-(shares * np.log(shares)).sum() / np.log(max(2, len(ids))))
    return len(ids), chars / len(ids), float(vocabulary.partial[ids].mean()), entropy


def measures(docs: DataFrame, vocabularies: Sequence[str]) -> DataFrame:
    """Word counts of every row of ``docs(doc_id, text, lang)``, with tokens and measures numbered by vocabulary."""
    numbered = [f"{name}_{k}" for k in range(len(vocabularies)) for name in ("n_tokens", *MEASURES)]
    kinds = [f"{name} {'long' if name.startswith('n_') else 'double'}" for name in numbered]

    def run(batches):
        import pyarrow as pa

        loaded = [rank_vocabulary(path) for path in vocabularies]
        types = [pa.int64()] * len(COUNTS) + [pa.int64(), *[pa.float64()] * len(MEASURES)] * len(loaded)
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                counts = count_words((text or "").encode())
                rows.append(sum((measure(text or "", counts[1], v) for v in loaded), counts))
            columns = list(zip(*rows)) if rows else [()] * len(types)
            kept = [batch.column("doc_id"), batch.column("lang")]
            yield pa.record_batch(
                [*kept, *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", "lang", *COUNTS, *numbered]
            )

    kind = ", ".join(["doc_id long, lang string", *(f"{c} long" for c in COUNTS), *kinds])
    return docs.select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string")).mapInArrow(run, kind)


def judge(docs: DataFrame, vocabularies: Mapping[str, float]) -> DataFrame:
    """Word counts, ``base_failed``, ``kept`` and measures for every row of ``docs(doc_id, text, lang)``.

    ``vocabularies``: paths of the rank files to measure with, and the half width
    of each one's rejection bands in interquartile ranges. ``base_failed``: under
    50 words, or over half of the words in repeated three-word windows.
    Bands are set per language by the quartiles of all texts that pass that rule;
    a null language is a group of its own. Texts that fail the rule are not kept,
    others are kept while each measure of each vocabulary lies in its band. Null
    texts count as empty. Repeated rows are judged one by one, other columns are
    ignored, no rows give no rows.
    """
    checkpoint_dir(docs.sparkSession)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = measures(docs, list(vocabularies)).withColumn("base_failed", failed).checkpoint()
    bands = list(vocabularies.values())
    numbered = [(name, k) for k in range(len(vocabularies)) for name in MEASURES]
    quartiles = [F.percentile_approx(f"{m}_{k}", [0.25, 0.5, 0.75], 1000).alias(f"{m}_{k}_usual") for m, k in numbered]
    usual = measured.where(~F.col("base_failed")).groupBy(F.col("lang").alias("of")).agg(*quartiles)

    def inside(name: str, k: int) -> Column:
        low, middle, high = (F.col(f"{name}_{k}_usual")[n] for n in range(3))
        slack = F.sqrt(STEADY_TOKENS / F.least(F.greatest(F.col(f"n_tokens_{k}"), F.lit(1)), F.lit(STEADY_TOKENS)))
        width = bands[k] * slack * F.greatest(high - low, F.lit(LEAST_RANGE[name]))
        return F.abs(F.col(f"{name}_{k}") - middle) <= width

    fits = reduce(and_, [inside(name, k) for name, k in numbered])
    kept = ~F.col("base_failed") & F.coalesce(fits, F.lit(False))
    judged = measured.join(usual, F.col("lang").eqNullSafe(F.col("of")), "left").withColumn("kept", kept)
    found = [f"{name}_{k}" for k in range(len(vocabularies)) for name in ("n_tokens", *MEASURES)]
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", *found)
