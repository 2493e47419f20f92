"""Finding benchmark items, exact or edited, inside training documents.

Seeds are runs of four words of an item, or the whole item if it has three. A first pass counts in how many
documents each seed occurs; phrases that are far more common than the rest of
their item are no evidence and are dropped. A second pass joins documents to
items over the remaining seeds and aligns each candidate passage with the item
by Smith-Waterman over words, which bridges replaced, added and missing words.

Items are taken in blocks of bounded size, each sent to all tasks, so any number
of items works and documents are never shuffled.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED_WORDS = 4
#: A seed is common if it is in over this many times the documents of its item's median seed.
COMMON_FACTOR = 20
COMMON_LEAST = 50
#: Share of an item's words that an alignment must be worth.
LEAST_SCORE = 0.5
BLOCK_BYTES = 16 << 20
LEAKS = "doc_id long, item_id long, score double, first_word long, last_word long"
#: Items of fewer words are in too many texts to tell anything.
LEAST_WORDS = 3
#: Scripts written without spaces, whose characters count as words: Thai to Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


class Items:
    """A block of items with the seeds that lead to them."""

    def __init__(self, items: list[tuple[int, str]], seed_words: int = SEED_WORDS):
        self.seed_words = seed_words
        self.vocabulary: dict[str, int] = {}
        self.ids, self.words = [], []
        for item, text in items:
            words = words_of(text or "")
            if len(words) >= min(LEAST_WORDS, seed_words):
                self.ids.append(item)
                self.words.append(np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]))
        self.sizes = sorted({min(len(w), seed_words) for w in self.words})
        seeds = [self.seeds(w, min(len(w), seed_words))[1] for w in self.words]
        self.of_item = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        self.at_word = np.concatenate([np.arange(len(s)) for s in seeds]) if seeds else np.zeros(0, int)
        hashes = np.concatenate(seeds) if seeds else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.of_item, self.at_word = self.of_item[order], self.at_word[order]
        self.hashes, self.first, self.uses = np.unique(hashes[order], return_index=True, return_counts=True)

    def seeds(self, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the runs of ``n`` known words."""
        if len(words) < n:
            return np.zeros(0, int), np.zeros(0, np.uint64)
        known = np.concatenate([[0], np.cumsum(words >= 0)])
        places = np.nonzero(known[n:] - known[:-n] == n)[0]
        hashes = np.full(len(places), self.seed_words - n, np.uint64)
        for step in range(n):
            hashes = (hashes ^ (words[places + step].astype(np.uint64) + np.uint64(1))) * _MIX
            hashes ^= hashes >> np.uint64(29)
        return places, hashes

    def numbers(self, text: str) -> np.ndarray:
        """A text's words by their number among the items' words, -1 for others."""
        get = self.vocabulary.get
        return np.array([get(w, -1) for w in words_of(text)], np.int64)

    def found(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a text at which a seed begins, and the seeds' numbers."""
        if not len(self.hashes):
            return np.zeros(0, int), np.zeros(0, int)
        places, hashes = map(np.concatenate, zip(*[self.seeds(words, n) for n in self.sizes]))
        seeds = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        hit = self.hashes[seeds] == hashes
        return places[hit], seeds[hit]

    def rare(self, documents: np.ndarray) -> np.ndarray:
        """Which uses of seeds count as evidence, from each seed's number of documents."""
        per_use = np.repeat(documents, self.uses)
        keep = np.zeros(len(per_use), bool)
        order = np.argsort(self.of_item, kind="stable")
        for uses in np.split(order, np.nonzero(np.diff(self.of_item[order]))[0] + 1):
            keep[uses] = per_use[uses] <= max(COMMON_LEAST, COMMON_FACTOR * np.median(per_use[uses])) if len(uses) else False
        return keep


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The best local alignment's value and last place in ``passage``: words that agree count 1, others and gaps -1."""
    steps = np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        above = row - 1
        above[1:] = np.maximum(above[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(np.maximum(above, 0) + steps) - steps
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax()) - 1
    return best, end


def passages(items: Items, keep: np.ndarray, words: np.ndarray, least: float) -> list[tuple[int, float, int, int]]:
    """``item, score, first, last`` of the best passage per item that a text holds."""
    places, seeds = items.found(words)
    if not len(places):
        return []
    uses = [np.arange(items.first[s], items.first[s] + items.uses[s]) for s in seeds]
    at = np.repeat(places, [len(u) for u in uses])
    uses = np.concatenate(uses)
    at, uses = at[keep[uses]], uses[keep[uses]]
    starts = at - items.at_word[uses]
    out = []
    for item in np.unique(items.of_item[uses]):
        own = items.words[item]
        slack = len(own) // 2 + 1
        near = np.unique(starts[items.of_item[uses] == item])
        best = (0, 0)
        for group in np.split(near, np.nonzero(np.diff(near) > slack)[0] + 1):
            low = max(0, int(group[0]) - slack)
            value, last = align(own, words[low : int(group[-1]) + len(own) + slack])
            best = max(best, (value, low + last))
            if value == len(own):
                break
        if best[0] >= least * len(own):
            out.append((items.ids[item], best[0] / len(own), max(0, best[1] - len(own) + 1), best[1]))
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SCORE, seed_words: int = SEED_WORDS) -> DataFrame:
    """``doc_id, item_id, score, first_word, last_word``: the items that each document holds.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``; other
    columns are ignored. ``score`` is 1 for an exact copy and at least ``least``;
    the two places, in words from 0, are about where the passage lies. Case and
    punctuation don't count. Null and empty texts hold nothing. Items of three words are
    found where they stand whole, items of fewer never, as they would be everywhere.
    In scripts without spaces each character is a word. Repeated
    rows are reported one by one, repeated items once per row of theirs; empty
    tables give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    wanted = benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = wanted.agg(F.sum(F.octet_length("text") + F.lit(16))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = []
    for number in range(blocks):
        rows = [tuple(r) for r in wanted.where(block == number).orderBy("item_id", "text").collect()]
        found.append(_in_block(texts, Items(rows, seed_words), least))
    return reduce(DataFrame.union, found)


def _in_block(texts: DataFrame, items: Items, least: float) -> DataFrame:
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(items)

    def count(batches):
        import pyarrow as pa

        known = shared.value
        documents = np.zeros(len(known.hashes), np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                documents[np.unique(known.found(known.numbers(text))[1])] += 1
        seen = np.nonzero(documents)[0]
        yield pa.record_batch([pa.array(seen), pa.array(documents[seen])], ["seed", "documents"])

    counts = np.zeros(len(items.hashes), np.int64)
    summed = texts.select("text").mapInArrow(count, "seed long, documents long").groupBy("seed").agg(F.sum("documents"))
    for seed, documents in summed.collect():  # a row per seed of this block at most
        counts[seed] = documents
    keep = context.broadcast(items.rare(counts))

    def search(batches):
        import pyarrow as pa

        known = shared.value
        for batch in batches:
            rows = [
                (doc, *passage)
                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                for passage in passages(known, keep.value, known.numbers(text), least)
            ]
            columns = zip(*rows) if rows else ((),) * 5
            types = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            names = ["doc_id", "item_id", "score", "first_word", "last_word"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    return texts.mapInArrow(search, LEAKS)
