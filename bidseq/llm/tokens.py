"""Tokenising whole texts with public vocabularies, word by word.

The vocabularies used here never merge across white space, so a text's ids are
the ids of its words in order. Words repeat far more often than texts do: each
Python worker keeps the ids of the words it has met, up to ``CACHE_WORDS``, and
asks the tokeniser only for new ones.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Callable

import numpy as np

CACHE_WORDS = 400_000
END_OF_TEXT = 2

Encode = Callable[[list[str]], list[list[int]]]


def default_tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Closing marks, which are tokens of their own after a word of letters.
CLOSING = ".,;:!?%$#*&"
#: Words on which the direct way must agree with the whole tokeniser before it is used.
PROBES = ["The", "worthlessness", "Größe", "été", "ñandú", "end.", "really?!", "Noise***", "Übermaß,"]


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies use for each byte: printable ones stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


def _load_word_bpe(path: str) -> Encode:
    """Encode words with a tokeniser file.

    Most words are Latin letters with closing marks at most. Their parts go
    straight to the tokeniser's model, which takes a third of the time of the
    whole tokeniser; all other words take the whole way.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    model, letters, marks = tokenizer.model, _byte_letters(), {}
    stems: dict[str, list[int]] = {}

    def whole(words: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def direct(word: str) -> list[int] | None:
        stem = word.rstrip(CLOSING)
        if not stem.isalpha() or max(stem) > "\xff":
            return None
        tail = word[len(stem) :]
        if tail and tail not in marks:
            marks[tail] = whole([tail])[0]
        stem = stem.lower()
        if stem not in stems:
            if len(stems) >= CACHE_WORDS:
                stems.clear()
            stems[stem] = [t.id for t in model.tokenize(stem.encode().decode("latin-1").translate(letters))]
        return stems[stem] + marks[tail] if tail else stems[stem]

    def encode(words: list[str]) -> list[list[int]]:
        found = [direct(w) for w in words]
        rest = iter(whole([w for w, ids in zip(words, found) if ids is None]))
        return [next(rest) if ids is None else ids for ids in found]

    return encode if encode(PROBES) == whole(PROBES) else whole


class WordEncoder:
    """Ids of whole texts as little-endian unsigned integers of one width."""

    def __init__(self, path: str):
        self.encode_words = _load_word_bpe(path)
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text, four bytes each."""
        words = text.split()
        known = self.known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            self._learn(words)
            return b"".join([self.known[w] for w in words])

    def _learn(self, words: list[bytes]) -> None:
        new = list({w for w in words if w not in self.known})
        if len(self.known) + len(new) > CACHE_WORDS:
            self.known = {}
            new = list(set(words))
        for word, ids in zip(new, self.encode_words([w.decode() for w in new])):
            self.known[word] = np.array(ids, "<u4").tobytes()


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, loaded once per Python process."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def forget_words() -> None:
    """Free the memory of the worker's encoders, for stages that need it for something else."""
    _encoders.clear()


#: How byte-level rank vocabularies cut a text before merging.
RANK_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _is_partial(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return True
    return False


class RankVocabulary:
    """A byte-level vocabulary from a file of ranks, for statistics of whole texts.

    ``partial`` tells for each id whether the token is only a part of a
    character, which is how such a vocabulary spells what it doesn't know.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = Encoding(os.path.basename(path), pat_str=RANK_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.partial = np.zeros(max(ranks.values()) + 1, bool)
        self.partial[[rank for token, rank in ranks.items() if _is_partial(token)]] = True

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text's words, each gap between them taken as one space."""
        return np.array(self.encoding.encode_ordinary(" ".join(text.split())), np.int64)


_rank_vocabularies: dict[str, RankVocabulary] = {}


def rank_vocabulary(path: str) -> RankVocabulary:
    """The worker's copy of a rank vocabulary, loaded once per Python process."""
    if path not in _rank_vocabularies:
        _rank_vocabularies[path] = RankVocabulary(path)
    return _rank_vocabularies[path]


def utf8(column) -> list[bytes]:
    """An Arrow string column as UTF-8 bytes, nulls as empty texts."""
    import pyarrow as pa

    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]
