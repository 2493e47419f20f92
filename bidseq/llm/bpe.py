"""Byte-pair encoding of whole texts, and decoding, under a tokeniser file.

A word starts as one part per letter. Its adjacent parts have ranks, held side
by side: the place of their merge in the vocabulary. The boundary with the least
rank, the first of equals, is deleted and the ranks of its neighbours are
refreshed, until no adjacent parts can merge. Words of one length are done
together, one matrix row each. Words of more than ``LONG`` letters keep their
boundaries in a heap instead, as looking through all of them each time would
take the square of their length.

Words repeat far more often than texts do. Each Python worker keeps the ids of
the words it has met, up to ``CACHE_WORDS``.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import cache

import numpy as np
from pyspark.sql import DataFrame

CACHE_WORDS = 500_000
LONG = 48
#: Bytes of text whose new words are encoded together.
SLICE = 4_000_000
#: The rank of parts that don't merge.
NEVER = np.int32(2**31 - 1)


class RankedMerges:
    """Texts to token ids and back, for vocabularies that drop white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter, self.decoder = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.decoder
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, added = spec["model"], spec["added_tokens"]
        ending = model["end_of_word_suffix"] or ""
        ids = model["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right, merged = (np.array(c, np.int64) for c in zip(*[(ids[a], ids[b], ids[a + b]) for a, b in merges]))
        self.width = np.int64(max(ids.values()) + 1)
        pairs = left * self.width + right
        self.order = np.argsort(pairs, kind="stable").astype(np.int32)
        self.pairs, self.merged = pairs[self.order], merged.astype(np.int32)

        letters = [token for token in ids if len(token) == 1]
        self.letters = np.full((2, ord(max(letters)) + 2), -1, np.int32)  # the last column stands for unknown letters
        for letter in letters:
            self.letters[:, ord(letter)] = ids[letter], ids.get(letter + ending, -1)

        self.special = {t["content"]: t["id"] for t in added}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.find_special = re.compile("|".join(map(re.escape, longest_first)) or r"(?!)")
        self.tokens = {i: t for t, i in [*ids.items(), *self.special.items()]}
        self.known: dict[bytes, bytes] = {}
        if self._pieces("a b") != self._pieces("a") + self._pieces("b"):
            raise ValueError("the vocabulary keeps white space, so texts can't be encoded word by word")

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of UTF-8 texts."""
        split = [text.split() for text in texts]
        new = {word for words in split for word in words if word not in self.known}
        if new:
            if len(self.known) + len(new) > CACHE_WORDS:
                self.known = {}
                new = {word for words in split for word in words}
            words = list(new)
            self.known.update(zip(words, self._encode_words([w.decode() for w in words])))
        known = self.known
        return [np.frombuffer(b"".join([known[word] for word in words]), "<i4") for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; without a decoder in the file, tokens joined by spaces."""
        tokens = [self.tokens[i] for i in ids]
        return self.decoder.decode(tokens) if self.decoder else " ".join(tokens)

    def _pieces(self, text: str) -> list[str]:
        """What merges can't cross: a text's parts in the letters of the vocabulary."""
        normal = self.normalizer.normalize_str(text) if self.normalizer else text
        return [piece for piece, _ in self.splitter.pre_tokenize_str(normal)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words that have no ASCII white space."""
        # Words are normalised and split in one go, and told apart again by where their parts lie. Words with
        # special tokens or other white space inside would blur that and are taken one at a time.
        plain = [n for n, word in enumerate(words) if word.split() == [word] and not self.find_special.search(word)]
        owners, pieces = self._split_plain([words[n] for n in plain])
        owners = [plain[o] for o in owners]
        marks = {}
        for n in set(range(len(words))) - set(plain):
            at = 0
            for found in [*self.find_special.finditer(words[n]), None]:
                parts = self._pieces(words[n][at : found.start() if found else None])
                owners += [n] * len(parts)
                pieces += parts
                if found:
                    marks[len(pieces)] = self.special[found.group()]
                    owners.append(n)
                    pieces.append("")
                    at = found.end()
        different = list(dict.fromkeys(pieces))
        ids = dict(zip(different, self.merge(different)))
        out = [[] for _ in words]
        for at, (owner, piece) in enumerate(zip(owners, pieces)):
            out[owner].append(np.int32(marks[at]).tobytes() if at in marks else ids[piece])
        return [b"".join(parts) for parts in out]

    def _split_plain(self, words: list[str]) -> tuple[list[int], list[str]]:
        text = " ".join(words)
        normal = self.normalizer.normalize_str(text) if self.normalizer else text
        ends = np.cumsum([len(word) + 1 for word in normal.split(" ")])
        found = self.splitter.pre_tokenize_str(normal)
        owners = np.searchsorted(ends, [start for _, (start, _) in found], "right")
        return owners.tolist(), [piece for piece, _ in found]

    def merge(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces, as packed integers."""
        out = [b""] * len(pieces)
        sizes = np.array([len(piece) for piece in pieces])
        for size in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == size)
            letters = np.frombuffer("".join([pieces[n] for n in rows]).encode("utf-32-le"), "<u4").reshape(len(rows), size)
            letters = np.minimum(letters, self.letters.shape[1] - 1)
            parts = self.letters[0, letters]
            parts[:, -1] = self.letters[1, letters[:, -1]]
            merge = self._merge_rows if size <= LONG and (parts >= 0).all() else self._merge_long
            for row, ids in merge(parts):
                out[rows[row]] = ids.tobytes()
        return out

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of adjacent parts."""
        pairs = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.order[at], NEVER)

    def _merge_rows(self, parts: np.ndarray):
        """Merge the rows of a matrix, one boundary each at a time; gives rows as they are done."""
        rows, ranks = np.arange(len(parts)), self._ranks(parts[:, :-1], parts[:, 1:])
        while parts.shape[1] > 1 and len(rows):
            at = ranks.argmin(1)
            least = ranks[np.arange(len(rows)), at]
            done = least == NEVER
            yield from zip(rows[done], parts[done])
            rows, parts, ranks, at, least = rows[~done], parts[~done], ranks[~done], at[~done], least[~done]
            row, size = np.arange(len(rows)), parts.shape[1] - 1
            parts[row, at] = self.merged[least]
            parts = parts[np.arange(size + 1) != at[:, None] + 1].reshape(len(rows), size)
            ranks = ranks[np.arange(size) != at[:, None]].reshape(len(rows), size - 1)
            before, after = at > 0, at < size - 1
            for row, boundary in ((row[before], at[before] - 1), (row[after], at[after])):
                ranks[row, boundary] = self._ranks(parts[row, boundary], parts[row, boundary + 1])
        yield from zip(rows, parts)

    def _merge_long(self, parts: np.ndarray):
        """Merge rows of any length, letters outside the vocabulary left out, with boundaries in a heap."""
        for row, letters in enumerate(parts):
            ids = letters[letters >= 0]
            if not len(ids):
                yield row, ids
                continue
            ranks = self._ranks(ids[:-1], ids[1:])
            heap = [(rank, at) for at, rank in enumerate(ranks.tolist()) if rank != NEVER]
            heapq.heapify(heap)
            ids = ids.tolist()
            follows, leads = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
            current = dict((at, rank) for rank, at in heap)
            while heap:
                rank, at = heapq.heappop(heap)
                if current.get(at) != rank:
                    continue  # one of the parts has changed since
                gone = follows[at]
                ids[at], ids[gone] = int(self.merged[rank]), -1
                current.pop(gone, None)
                follows[at] = follows[gone]
                if follows[at] < len(ids):
                    leads[follows[at]] = at
                for left in (leads[at], at):
                    current.pop(left, None)
                    if left >= 0 and follows[left] < len(ids):
                        new = self._rank(ids[left], ids[follows[left]])
                        if new != NEVER:
                            current[left] = new
                            heapq.heappush(heap, (new, left))
            yield row, np.array([i for i in ids if i >= 0], np.int32)

    def _rank(self, left: int, right: int) -> int:
        pair = left * int(self.width) + right
        at = int(np.searchsorted(self.pairs, pair))
        return int(self.order[at]) if at < len(self.pairs) and self.pairs[at] == pair else int(NEVER)


@cache
def merges(path: str) -> RankedMerges:
    """The worker's merges of a tokeniser file, loaded once per Python process."""
    return RankedMerges(path)


def recode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, tokens, decoded``: ids of every row of ``docs(doc_id, text)``, and the text that they decode to.

    Strings of special tokens in a text become those tokens. A null, empty or
    blank text has no tokens and decodes to an empty one. Repeated rows and null ids
    stay as they are, other columns are ignored, no rows give no rows.
    """

    def run(batches):
        import pyarrow as pa

        codec = merges(vocabulary)

        def finish(ids, texts):
            tokens = codec.encode(texts)
            ends = np.cumsum([0, *map(len, tokens)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(tokens), pa.int32()))
            return pa.record_batch([pa.array(ids, pa.int64()), lists, pa.array([codec.decode(t.tolist()) for t in tokens])], ["doc_id", "tokens", "decoded"])

        for batch in batches:
            ids, texts, held = [], [], 0
            for doc, text in zip(batch.column("doc_id"), batch.column("text").cast(pa.binary())):
                ids.append(doc.as_py())
                texts.append(text.as_py() or b"")
                held += len(texts[-1])
                if held > SLICE:
                    yield finish(ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield finish(ids, texts)

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(run, "doc_id long, tokens array<int>, decoded string")
