"""Language-model scores of documents by stupid backoff over token trigrams.

The score of a token after two others is the share of that trigram among those
with the same first two tokens. Trigrams seen once give way to the bigram at a
factor of 0.4, bigrams seen once to the single token at the same factor again.

Texts are tokenised into blocks of documents. A block explodes into its
different trigrams and bigrams with their counts, and sends them to the parts of
one count table, dealt by a hash of the whole n-gram. No n-gram, however common, is
more than one entry per block there, so parts stay equal and their number grows
with the corpus. Parts sum up and answer each block with the totals of its n-grams,
which are joined to the block's tokens and summed per document.

Hashes are one to one and parts are ranges of them, so a block's n-grams travel as
the gaps between sorted hashes, four bytes each. Counts of single tokens, one per
vocabulary entry, go to every task.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidseq.llm.tokens import encoder, forget_words, utf8
from bidseq.sources.store import checkpoint_dir

FACTOR = 0.4
LEAST_COUNT = 2
BLOCK_TOKENS = 1_500_000
PART_TOKENS = 4_000_000
#: Stand before the first token of a text, after the last, and in front of a bigram.
START, END, PAIR = 0xFFFF, 0xFFFE, 0xFFFD
SPAN = 1 << 48
SPREAD = np.uint64(0x9E3779B97F4B)


def token_blocks(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``block, docs, lengths, tokens``: documents in blocks, as packed arrays."""

    def run(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        encode = encoder(vocabulary).encode
        end = np.array([END], "<u2").tobytes()
        number = TaskContext.get().partitionId() << 32
        ids, texts, held = [], [], 0

        def block():
            sizes = np.array([len(t) // 2 for t in texts], "<i8").tobytes()
            known = np.array([i is not None for i in ids])
            values = np.array([i or 0 for i in ids], "<i8").tobytes()
            row = [[number], [values], [known.tobytes()], [sizes], [b"".join(texts)]]
            types = [pa.int64(), *[pa.binary()] * 4]
            return pa.record_batch([pa.array(v, t) for v, t in zip(row, types)], ["block", "docs", "known", "lengths", "tokens"])

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                tokens = np.frombuffer(encode(text), "<u4")
                if len(tokens) and tokens.max() >= PAIR:
                    raise ValueError("the vocabulary has too many entries for 16 bits")
                ids.append(doc)
                texts.append(tokens.astype("<u2").tobytes() + end)
                held += len(tokens) + 1
                if held >= BLOCK_TOKENS:
                    yield block()
                    number, ids, texts, held = number + 1, [], [], 0
        if ids:
            yield block()

    kind = "block long, docs binary, known binary, lengths binary, tokens binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, kind)


def ngrams(tokens: bytes, lengths: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token, hashes of the trigrams and then of the bigrams that end with each, and where documents begin."""
    ids = np.frombuffer(tokens, "<u2").astype(np.uint64)
    starts = np.concatenate([[0], np.cumsum(np.frombuffer(lengths, "<i8"))[:-1]])
    before = np.concatenate([ids[:1], ids[:-1]])
    before[starts] = START
    earlier = np.concatenate([ids[:1], before[:-1]])
    earlier[starts] = START
    pairs = before << np.uint64(16) | ids
    grams = np.concatenate([earlier << np.uint64(32) | pairs, np.uint64(PAIR << 32) | pairs])
    return ids.astype(np.int64), grams * SPREAD & np.uint64(SPAN - 1), starts


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in as few bytes each as the largest needs, first bytes first: most others are zero and compress."""
    return values.astype(np.min_scalar_type(int(values.max()))).view("u1").reshape(len(values), -1).T.tobytes()


def unpack(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(packed, "u1").reshape(-1, n).T.copy().view(f"<u{len(packed) // n}").ravel()


def backoff_scores(ids: np.ndarray, totals: np.ndarray, starts: np.ndarray, single: np.ndarray) -> np.ndarray:
    """Natural log scores of a block's tokens from the totals of their trigrams and bigrams."""
    three, two = totals.reshape(2, -1).astype(float)
    context, before = np.roll(two, 1), np.roll(ids, 1)
    context[starts], before[starts] = single[END], START
    every = single.sum() - single[START]
    shorter = np.where(two >= LEAST_COUNT, FACTOR * two / single[before], FACTOR**2 * single[ids] / every)
    return np.log(np.where(three >= LEAST_COUNT, three / context, shorter))


def score(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, log_score, mean_log_score`` of every row of ``docs(doc_id, text)``.

    ``log_score`` is the sum of the natural logs of all token scores, the end of
    the text included, so a null or empty text has one token. All documents are
    counted. Repeated rows count and are scored each time, a null id stays null,
    other columns are ignored, no rows give no rows.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/token-blocks-{uuid.uuid4().hex}"
    token_blocks(docs, vocabulary).write.option("compression", "zstd").parquet(folder)
    blocks = spark.read.parquet(folder)

    def count_tokens(batches):
        import pyarrow as pa

        forget_words()
        counts = np.zeros(START, np.int64)
        for batch in batches:
            for tokens in batch.column("tokens").to_pylist():
                counts += np.bincount(np.frombuffer(tokens, "<u2"), minlength=START)
        seen = np.nonzero(counts)[0]
        yield pa.record_batch([pa.array(seen), pa.array(counts[seen])], ["token", "n"])

    single = np.zeros(START + 1)
    tokens = blocks.select("tokens").mapInArrow(count_tokens, "token long, n long").groupBy("token").agg(F.sum("n"))
    for token, n in tokens.collect():  # a row per vocabulary entry
        single[token] = n
    parts = math.ceil(single.sum() / PART_TOKENS) or 1
    single[START] = single[END]  # as many texts begin as end

    def edges() -> np.ndarray:
        return np.array([SPAN * part // parts for part in range(parts)], np.uint64)

    def ask(batches):
        import pyarrow as pa

        forget_words()
        lows = edges()
        for batch in batches:
            for row in batch.to_pylist():
                grams, counts = np.unique(ngrams(row["tokens"], row["lengths"])[1], return_counts=True)
                used, cuts = np.unique(np.searchsorted(lows, grams, "right") - 1, return_index=True)
                rows = [
                    (part, row["block"], b - a, pack(np.diff(grams[a:b], prepend=lows[part])), pack(counts[a:b]))
                    for part, a, b in zip(used, cuts, [*cuts[1:], len(grams)])
                ]
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["part", "block", "n", "gaps", "counts"])

    def answer(table):
        import pyarrow as pa

        forget_words()
        asked = table.to_pylist()
        low = edges()[asked[0]["part"]]
        grams = np.concatenate([low + np.cumsum(unpack(r["gaps"], r["n"]), dtype=np.uint64) for r in asked])
        counts = np.concatenate([unpack(r["counts"], r["n"]) for r in asked])
        _, which = np.unique(grams, return_inverse=True)
        totals = np.bincount(which, counts).astype(np.int64)[which]
        answers = [pack(t) for t in np.split(totals, np.cumsum([r["n"] for r in asked])[:-1])]
        return pa.table({"part": table["part"], "block": table["block"], "n": table["n"], "totals": pa.array(answers, pa.binary())})

    def add_up(block, answers):
        import pyarrow as pa

        forget_words()
        row = block.to_pylist()[0]
        ids, grams, starts = ngrams(row["tokens"], row["lengths"])
        _, which = np.unique(grams, return_inverse=True)
        ordered = sorted(answers.to_pylist(), key=lambda r: r["part"])  # parts are ranges of sorted hashes
        totals = np.concatenate([unpack(r["totals"], r["n"]) for r in ordered])[which]
        sums = np.add.reduceat(backoff_scores(ids, totals, starts, single), starts)
        lengths = np.frombuffer(row["lengths"], "<i8")
        names = pa.array(np.frombuffer(row["docs"], "<i8"), mask=~np.frombuffer(row["known"], bool))
        return pa.table({"doc_id": names, "n_tokens": lengths, "log_score": sums, "mean_log_score": sums / lengths})

    questions = blocks.select("block", "lengths", "tokens").mapInArrow(ask, "part long, block long, n long, gaps binary, counts binary")
    answers = questions.groupBy("part").applyInArrow(answer, "part long, block long, n long, totals binary")
    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(add_up, "doc_id long, n_tokens long, log_score double, mean_log_score double")
    )
