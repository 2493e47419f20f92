"""Text-corpus operators against brute-force versions and exact round trips, on rows made up here."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from itertools import pairwise
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bidseq.llm import backoff, decontaminate, fertility, language, packing, records, ring, simhash, style_tree, toxicity
from bidseq.llm.components import connected_components
from bidseq.llm.tokens import default_tokenizer, rank_vocabulary
from bidseq.sources.store import checkpoint_dir

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

SCHEMA = "doc_id long, text string, lang string, fingerprint int, score string"
WORDS = "river stone walks over green fields while seven quiet birds watch the old mill turn in morning light".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", "ed"]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary texts with null, empty, wordless, very long, repeated and special ones, and columns whose names clash."""
    texts = [prose(n, 20 + 7 * n) for n in range(30)]
    texts += [None, "", " \n\t ", prose(99, 30_000), texts[3], texts[3] + " end", "<|endoftext|> ÉTÉ ß", "a b", "42 !!"]
    rows = [(n * 3, t, "en" if n % 5 else None, 1, "x") for n, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ids(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer("word_bpe_49k.json"))
    return {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs.collect()}


def packed(values) -> bytes:
    return np.array(values, "<u4").tobytes()


def test_components_match_union_find(spark):
    draw = random.Random(3)
    links = [(draw.randrange(200), draw.randrange(200)) for _ in range(120)] + [(n, n + 1) for n in range(300, 340)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    root = {n: n for pair in links for n in pair}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        root[high] = low
    assert all(found.get(n, n) == top(n) for n in root)


def test_golay_keys_are_shared_within_two_bits():
    draw = random.Random(1)
    values = [draw.getrandbits(64) for _ in range(300)]
    near = [v ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for v in values]
    rows, keys = simhash.fuzzy_keys(np.array(values + near, "u8"))
    by_row = {}
    for row, key in zip(rows.tolist(), keys.tolist()):
        by_row.setdefault(row, set()).add(key)
    assert all(by_row[n] & by_row[n + 300] for n in range(300))
    assert max(map(len, by_row.values())) <= 18


@pytest.mark.parametrize("paired", [2, 32])
def test_close_links_connect_what_all_pairs_connect(spark, paired):
    draw = random.Random(5)
    centre = draw.getrandbits(64)
    family = {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(5))) for _ in range(150)}
    values = sorted(family | {draw.getrandbits(64) for _ in range(50)})
    rows = [(n, v - (1 << 64) if v >> 63 else v) for n, v in enumerate(values)]
    links = simhash.close_links(spark.createDataFrame(rows, "node long, fingerprint long"), paired=paired)
    assert all((values[r.a] ^ values[r.b]).bit_count() <= 2 for r in links.collect())
    every = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 2]
    wanted = connected_components(spark.createDataFrame(every, "a long, b long")).collect()
    assert sorted(connected_components(links).collect()) == sorted(wanted)


def test_near_duplicates_on_odd_rows(docs, empty):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert found[34 * 3].component_id == 9  # an exact copy of document 9
    assert {found[n * 3].fingerprint for n in (30, 31, 32)} == {"0" * 16}
    assert {found[n * 3].component_id for n in (30, 31, 32)} == {90}
    assert simhash.near_duplicates(empty).count() == 0


def test_records_round_trip(spark, docs, ids, empty):
    folder = f"{checkpoint_dir(spark)}/records-test"
    files = records.write_records(docs, folder, default_tokenizer("word_bpe_49k.json"))
    rows = sorted(records.read_records(spark, files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted([*ids, 12])
    assert all(bytes(r.tokens) == packed(ids[r.doc_id]) for r in rows)
    assert all(a.start + len(a.tokens) // 4 == b.start for a, b in pairwise(rows))
    doc, last = records.read_record(files[0].path, files[0].records - 1)
    assert last.tolist() == ids[doc]
    assert records.write_records(empty, folder, default_tokenizer("word_bpe_49k.json")) == []


def test_packing_keeps_every_id_once(docs, ids, empty):
    pieces = packing.pack(docs, default_tokenizer("word_bpe_49k.json"), size=512).collect()
    assert Counter(p.doc_id for p in pieces)[12] == 2  # a repeated row is packed twice
    for doc, own in ids.items():
        parts = sorted({(p.start, bytes(p.tokens)) for p in pieces if p.doc_id == doc})
        assert b"".join(t for _, t in parts) == packed(own)
    used = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used[p.sequence_id]
        used[p.sequence_id] += p.length
    assert max(used.values()) <= 512
    assert packing.pack(empty, default_tokenizer("word_bpe_49k.json")).count() == 0


def test_best_fit_takes_the_tightest_window():
    assert packing.best_fit([60, 50, 40, 45], 100) == [(0, 0), (1, 0), (0, 60), (1, 50)]


def test_ring_balances_and_moves_little(spark, docs, empty):
    many = spark.range(3001).selectExpr("id AS doc_id", "'t' AS text")
    eight, nine = ({r.doc_id: r for r in ring.deal_to_shards(many, n, cells=512).collect()} for n in (8, 9))
    counts = Counter(r.shard for r in eight.values())
    assert max(counts.values()) - min(counts.values()) <= 1 and len(counts) == 8
    assert {(r.shard, r.slot) for r in eight.values()} == {(s, k) for s in counts for k in range(counts[s])}
    assert sum(eight[d].shard != nine[d].shard for d in eight) < 0.5 * len(eight)
    odd = {r.doc_id: r for r in ring.deal_to_shards(docs, 4, cells=64).collect()}
    assert odd[90].size == 1 and odd[108].text_crc32 == zlib.crc32("<|endoftext|> ÉTÉ ß".encode())
    assert ring.deal_to_shards(empty).count() == 0


def test_backoff_matches_a_plain_count(docs, ids, empty):
    found = backoff.score(docs, default_tokenizer("word_bpe_49k.json")).collect()
    texts = [[-1, -1, *ids[r.doc_id]] for r in docs.select("doc_id").collect()]
    grams = [g for t in texts for g in zip(t, t[1:], t[2:])]
    three, two, one = Counter(grams), Counter(g[1:] for g in grams), Counter(g[2] for g in grams)
    first_two, middle = Counter(g[:2] for g in grams), Counter(g[1] for g in grams)

    def chance(g):
        if three[g] > 1:
            return three[g] / first_two[g[:2]]
        return 0.4 * two[g[1:]] / middle[g[1]] if two[g[1:]] > 1 else 0.16 * one[g[2]] / len(grams)

    for row in found:
        text = [-1, -1, *ids[row.doc_id]]
        assert row.log_score == pytest.approx(sum(log(chance(g)) for g in zip(text, text[1:], text[2:])), rel=1e-4)
    assert len(found) == len(texts) and backoff.score(empty, default_tokenizer("word_bpe_49k.json")).count() == 0


def test_leaks_are_found_exact_and_edited(spark, docs, empty):
    item = "seven small kettles boiled near a wooden bridge before dawn when nobody in town was awake to drink"
    edited = item.replace("small", "little").replace("wooden ", "").replace("town", "the town")
    texts = [prose(1, 200) + " " + item.upper() + "! " + prose(2, 50), prose(3, 100) + " " + edited, prose(4, 300), None, ""]
    found = decontaminate.find_leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(7, item), (8, "was awake"), (9, None)], "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 7), (1, 7)}
    assert {r.doc_id: r.score for r in found}[0] == 1
    assert decontaminate.find_leaks(empty, spark.createDataFrame([(7, item)], "item_id long, text string")).count() == 0
    assert decontaminate.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_quality_rules_keep_prose_and_reject_noise(spark, docs, empty):
    path = {default_tokenizer("byte_bpe_50k.tiktoken"): 4.0, default_tokenizer("byte_bpe_multi_50k.tiktoken"): 2.0}
    noisy = [(1000 + n, prose(n, 150).upper().replace(" ", "%%% "), "en") for n in range(3)]
    clean = [(n, prose(n, 150 + n), "en") for n in range(60)]
    verdicts = {r.doc_id: r.kept for r in fertility.judge(spark.createDataFrame(clean + noisy, "doc_id long, text string, lang string"), path).collect()}
    assert all(verdicts[n] == (n < 1000) for n in verdicts)
    assert fertility.repeated_words(b"a b c x a b c a b".split()) == 6
    odd = {r.doc_id: r for r in fertility.judge(docs, path).collect()}
    assert odd[90].n_words == 0 and odd[90].base_failed and not odd[90].kept
    assert fertility.judge(empty, path).count() == 0


def test_tokeniser_measures_of_odd_texts():
    vocabulary = rank_vocabulary(default_tokenizer("byte_bpe_50k.tiktoken"))
    assert fertility.measure(" \n" * 500_000, 0, vocabulary) == (0, None, None, None)
    assert fertility.measure("the the the", 9, vocabulary)[0] == 3
    tokens, chars_per_token, byte_share, entropy = fertility.measure("\u1202\u1203", 2, vocabulary)  # spelled in bytes
    assert byte_share == 1 and chars_per_token == 2 / tokens and 0 < entropy <= 1
    draw = random.Random(4)
    for _ in range(300):
        text = "".join(draw.choice("ab #|\n\t\u00e9\u3000") for _ in range(draw.randrange(60)))
        words = [w for w in text.translate({10: " ", 9: " "}).split(" ") if w]
        lines = [line for line in text.split("\n") if line.strip(" \t")]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {n + k for n in range(len(words) - 2) if windows[tuple(words[n : n + 3])] > 1 for k in range(3)}
        copies = sum(line in lines[:n] for n, line in enumerate(lines))
        assert fertility.count_words(text.encode()) == (
            len(words), sum(map(len, words)), text.count("#") + text.count("|"), copies, len(repeated)
        )


def test_languages_by_codewords(docs, empty):
    # Made-up words in the manner of three languages.
    styles = {"en": ["the", "with", "thing", "ought"], "es": ["ción", "los", "mente", "año"], "de": ["über", "schaft", "und", "keit"]}
    draw = random.Random(2)
    def make(name):
        return " ".join(draw.choice(styles[name]) for _ in range(30))

    names = [n for n in styles for _ in range(20)]
    model = language.fit([make(n) for n in names], names)
    assert all(model.predict(make(n))[0] == n for n in names)
    assert model.predict("123 ... !")[0] == language.UNKNOWN
    assert language.identify(docs, model).where("doc_id in (90, 93) and lang_pred = 'und'").count() == 2
    assert language.identify(empty, language.learn(empty)).count() == 0
    many = language.codewords(12)
    assert min((many[a] != many[b]).sum() for a in range(12) for b in range(a)) >= 15


def test_toxicity_on_unseen_texts(spark, docs, empty, monkeypatch):
    # "grumblefark" and the like are invented stand-ins for insults.
    insults = ["grumblefark", "zvotnik", "plinkhead"]
    texts = [(n, prose(n, 60) + (f"\n{prose(n + 500, 9)} {insults[n % 3]} {prose(n, 5)} {insults[(n + 1) % 3]}" if n % 2 else "")) for n in range(200)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(120)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in table.select("doc_id", toxicity.toxicity(toxicity.learn(table, labels)).alias("score")).collect()}
    assert sum((scores[n] >= 0.5) == n % 2 for n in range(120, 200)) >= 76
    few = table.where("doc_id between 40 and 99")  # most labels have no text here
    monkeypatch.setattr(toxicity, "MAX_TOXIC", 30)
    monkeypatch.setattr(toxicity, "MAX_ORDINARY", 30)
    learned = toxicity.learn(few.union(few).withColumn("toxic", F.lit("clash")), labels)
    once = toxicity.learn(few, labels)
    assert (learned.toxic, learned.ordinary) == (once.toxic, once.ordinary) and learned.toxic
    assert sum((learned.score(text) >= 0.5) == n % 2 for n, text in texts[120:]) >= 70
    nothing = toxicity.learn(empty, labels)
    assert docs.select(toxicity.toxicity(nothing).alias("s")).where("s = 0").count() == docs.count()


def test_main_text_without_boilerplate(spark):
    def page(n, body):
        return f"""<html><head><title>T{n}</title><script>var a = "<p>no</p>";</script></head><body><nav><a>Home</a></nav>
        <div class="x7">Read our other site</div><div class="c3"><p>Story {n} &amp; more
        text<p>Second {body}</div><footer>&copy; us</footer></body></html>"""

    rows = [(n, f"http://a.example/{n}", page(n, prose(n, 8))) for n in range(40)]
    rows += [(40, None, None), (41, "odd", ""), (42, "http://b.example/", "<article><h1>Hi</h1>One<br>two<div class='comments'>No</div>")]
    found = {r.page_id: r for r in style_tree.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[n].text == f"Story {n} & more text\nSecond {prose(n, 8)}" for n in range(40))
    assert (found[40].text, found[41].n_chars, found[42].text) == ("", 0, "Hi\nOne two")


def test_main_text_in_elements_named_like_boilerplate(spark):
    text = prose(1, 60)
    article = f"<article><p>{text}</p></article>"
    bodies = [
        f"<body class='no-sidebar'><nav>Home</nav>{article}<footer>us</footer>",
        f"<body><nav>Home</nav><div id='content-sidebar-wrap'><main>{article}</main></div><footer>us</footer>",
        f"<body><main><div class='has-header'><nav>Home</nav><p>{text}</p></div></main><div class='comments'><article>Nice</article></div>",
        f"<body><form><nav>Home</nav><div class='has-header'><p>{text}</p></div><footer>us</footer></form>",
    ]
    rows = [(n, f"http://{n}.example/", f"<html>{body}</body></html>") for n, body in enumerate(bodies)]
    rows += [(10 + n, f"http://many.example/{n}", rows[n % 4][2].replace(text, prose(n, 60))) for n in range(40)]
    found = {r.page_id: r.text for r in style_tree.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {n: text for n in range(4)} | {10 + n: prose(n, 60) for n in range(40)}


def test_filters_judge_rows_not_ids(spark, tmp_path):
    def kept(stage, rows):
        table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        out = stage(spark, table, str(tmp_path))
        assert out.columns == table.columns
        return Counter(map(tuple, out.collect()))

    clean = [(n, prose(n, 150 + n), "en") for n in range(60)]
    assert kept(corpus_pipeline.drop_low_quality, [*clean, (None, "too short", "en"), (5, "short too", "en")]) == Counter(clean)

    few = clean[:5]
    copies = [few[1], (None, few[2][1], "en"), (3, prose(70, 90), "en"), (None, prose(71, 90), "en"), (None, prose(71, 90), "en")]
    assert kept(corpus_pipeline.drop_near_duplicates, [*copies, *few]) == Counter([*few, copies[2], copies[3]])

    item = "seven small kettles boiled near a wooden bridge before dawn when nobody in town was awake to drink"
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert kept(corpus_pipeline.drop_benchmark_leaks, [*few, (None, item, "en"), (3, f"{few[0][1]} {item}", "en")]) == Counter(few)


def test_short_and_unspaced_items_are_found(spark):
    chinese = "\u6c34\u5728\u6807\u51c6\u5927\u6c14\u538b\u4e0b\u6cb8\u817e"
    texts = [f"{prose(1, 40)} What is aspirin? {prose(2, 40)}", f"{prose(3, 20)} {chinese}{chinese[::-1]}", f"what {prose(4, 60)} is aspirin", None]
    found = decontaminate.find_leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(1, "What is aspirin?"), (2, f"{chinese}\u3002"), (3, prose(9, 20) + " zinc")], "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id, r.score) for r in found.collect()} == {(0, 1, 1.0), (1, 2, 1.0)}


def test_main_text_keeps_words_and_branches_apart(spark):
    text = prose(5, 40)
    html = f"<body><div class='w-1 notice'>Mind the gap</div><div class='w-1/2'><p>{text} super<wbr>cali<img src='x'>fragile<hr>end</p></div></body>"
    rows = [(n, f"http://a.example/{n}", html.replace("end", f"end {n}")) for n in range(12)]
    found = {r.page_id: r.text for r in style_tree.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {n: f"{text} supercalifragile\nend {n}" for n in range(12)}


def test_main_text_of_elements_that_never_close():
    from time import process_time

    begin = process_time()
    page = style_tree.Page("".join(f"<div class='c{n}'>word {n}" for n in range(5000)))
    style_tree.branches(page.blocks, style_tree.marked(page.blocks), page.children)
    assert [text for _, text in page.blocks] == [f"word {n}" for n in range(5000)]
    assert process_time() - begin < 10  # some 1,000 times as long if each block looked at all elements around it


def test_signs_are_no_language():
    assert language.features("\u00bd \u00b2 42") is None and language.features("\u00bd a") is not None


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    # Invented insults mark the toxic documents.
    insults = " grumblefark zvotnik" * 6
    kept = [(n, f"{prose(n, 150 + n)}.", "en") for n in range(60)]
    toxic = [(100 + n, prose(100 + n, 120) + insults, "en") for n in range(30)]
    item = "seven small kettles boiled near a wooden bridge before dawn when nobody in town was awake to drink"
    others = [(200, kept[7][1], "en"), (201, f"{prose(201, 140)} {item}", "en"), (202, "short", "en"), (203, None, None)]
    rows = [(*row, "web", 5) for row in [*kept, *toxic, *others]]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, _row string, row int"),
        "labels": ([(r[0], 1, int(100 <= r[0] < 200)) for r in rows], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (values, kind) in tables.items():
        spark.createDataFrame(values, kind).write.parquet(str(tmp_path / f"{name}.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == {doc for doc, *_ in kept}
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.drop_low_quality(spark, docs, str(tmp_path)).columns == docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
