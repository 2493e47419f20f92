"""Byte-pair codes, importance resampling and conversation repair against plain versions, on rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from math import floor, log
from zlib import crc32

import pytest
import regex

from bidseq.llm import conversations, resampling
from bidseq.llm.bpe import RankedMerges, recode
from bidseq.llm.tokens import default_tokenizer

SCHEMA = "doc_id long, text string, tokens int, rank string"
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def texts():
    """Words of many scripts with odd white space, special tokens, one very long word and one very long text."""
    draw = random.Random(4)
    letters = "etaoinshr" * 4 + "ABCΣσςİıßÉé́'’.,!?;%<|>09½中文漢кошка 　\u0085\u001c \t\n" + " " * 8
    made = ["".join(draw.choice(letters) for _ in range(draw.randrange(300))) for _ in range(300)]
    made += ["a<|endoftext|>b <|startoftext|><|endoftext|>", "x" * 90, "".join(draw.choice("etaoinshr") for _ in range(9000))]
    return [*made, " ".join(made), None, "", " \n", made[0], "one", "two three"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, t, 1, "x") for n, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", 1, "x")], SCHEMA).repartition(3)


@needs_tokenizers
def test_codes_equal_the_tokenizers_library(spark, docs, texts):
    from tokenizers import Tokenizer

    path = default_tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = recode(docs, path).collect()
    assert Counter(r.doc_id for r in rows) == Counter([*range(len(texts)), 3, None])
    for row in rows:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.tokens == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert recode(spark.createDataFrame([], SCHEMA), path).count() == 0


@needs_tokenizers
def test_vocabularies_that_keep_white_space_are_refused():
    with pytest.raises((ValueError, KeyError)):
        RankedMerges(default_tokenizer("byte_bpe_50k.json"))


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_matches_a_plain_count(spark, docs, texts, longest):
    target = [texts[1], texts[2], None, "One TWO three"]
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, longest=longest)

    def features(text):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = regex.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(run.encode()) % 10_000 for run in runs]

    own = [(n, *features(t)) for n, t in enumerate(texts)] + [(3, *features(texts[3])), (None, *features("no id"))]
    s, t = Counter(b for *_, f in own for b in f), Counter(b for text in target for b in features(text)[1])
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    wanted = []
    for doc, words, runs in own:
        weight = sum(floor(1000 * log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in runs)
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        wanted.append((doc, len(runs), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), words))
    able = sorted((r for r in wanted if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = [(*r[:4], n) for n, r in enumerate(able[: 30 * len(able) // 100], 1)]
    rows = list(map(tuple, found.collect()))
    assert sorted((r for r in rows if r[4]), key=lambda r: r[4]) == ranks
    assert Counter(r[:4] for r in rows) == Counter(r[:4] for r in wanted)


def test_resampling_without_rows(spark, docs):
    nothing = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(nothing, docs).count() == 0
    assert resampling.resample(docs, nothing).where("rank IS NULL").count() > 0


def test_conversations_are_repaired_message_by_message(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"), (1, 2, "assistant", "Hi!"), (1, 3, "user", "How is it"),
        (2, 0, "assistant", "Good day."), (2, 1, "user", "Thanks."),
        (3, 0, "user", " "), (3, 1, None, None),
        (None, None, "system", "Be brief."),
    ]
    table = spark.createDataFrame([(*r, "other") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    left = {}
    for row in sorted(conversations.repair(table).collect(), key=lambda r: r.position):
        left.setdefault(row.conv_id, []).append((row.edit, row.role, row.text))
    assert left == {
        1: [("K", "user", "Hello there."), ("K", "assistant", "Hi!")],
        2: [("I", "user", ""), ("K", "assistant", "Good day."), ("K", "user", "Thanks."), ("I", "assistant", "")],
    }
    report = {r.conv_id: r for r in conversations.describe_repairs(table).collect()}
    assert (report[1].audit, report[1].cost, report[1].duplicate, report[1].truncated) == ("KKDD", 8, 1, 1)
    assert (report[3].audit, report[3].blank, report[3].repaired_sha256) == ("DD", 2, hashlib.sha256(b"").hexdigest())
    assert conversations.repair(table.limit(0)).count() == conversations.describe_repairs(table.limit(0)).count() == 0


def test_long_conversations_are_planned_in_blocks():
    draw = random.Random(8)
    codes = "".join(draw.choice("suaoUAbd") for _ in range(3000))
    rows = [{"conv_id": 1, "turn": n, "role": "r", "opening": "", "digest": "", "code": c} for n, c in enumerate(codes)]
    blocks = sorted(conversations._checkpoints(reversed(rows)), key=lambda b: b["part"])
    assert "".join(b["codes"] for b in blocks) == codes
    assert 5 < len(blocks) < 15
    state, cut = conversations.NOTHING, []
    for block in blocks:
        plan = conversations.plan_block(block["codes"], tuple(block["after"]), state)
        for code, done in zip(block["codes"], plan):
            for kind in done:
                cut.append(kind)
                state = conversations.TAKES[state, code.lower()] if kind == "K" else state if kind == "D" else conversations.ADDS[state]
    whole = [kind for done in conversations.plan_block(codes, conversations.END, conversations.NOTHING) for kind in done]
    assert cut == whole
