"""Hand-worked cases on small rows built here, including odd ones."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidseq.functions.arrays import flatten_steps, unflatten
from bidseq.operators import encoding, features, ordering, prepare, profile, roster, scores, sequences
from bidseq.schema import BIDS_SCHEMA

BID_ROWS = [
    (1, "A", "x", "books", "p1", 100, "us", "1.1.1.1", "u1"),
    (2, "A", "x", "books", "p1", 103, None, "1.1.1.1", "u1"),
    (3, "A", "y", "books", "p2", 103, "us", "1.1.1.2", "u2"),
    (4, "A", "y", "books", "p2", 110, "in", "1.1.1.2", "u2"),
    (5, "B", "y", "toys", "p2", 105, "in", "2.2.2.2", "u3"),
    (6, "T", "w", "toys", "p0", 90, "de", "3.3.3.3", "u4"),
]


@pytest.fixture()
def golden(spark):
    bids = spark.createDataFrame(BID_ROWS, BIDS_SCHEMA)
    train = spark.createDataFrame([("A", 1.0), ("B", 0.0), ("C", 0.0)], "bidder_id string, outcome double")
    test = spark.createDataFrame([("T",), ("Z",)], "bidder_id string")
    return bids, train, test


def test_golden_sequences(spark, golden):
    bids, train, _ = golden
    labels = roster.labelled_bidders(train)
    dictionary = encoding.fit_labelled_dictionary(bids, labels)
    codes = {(r["column_name"], r["value"]): r["code"] for r in dictionary.collect()}
    assert codes[("device", "p1")] == 0 and codes[("device", "p2")] == 1
    assert codes[("country", "in")] == 0 and codes[("country", "unknown")] == 1 and codes[("country", "us")] == 2
    seqs = {r["bidder_id"]: r for r in sequences.labelled_sequences(bids, labels, dictionary, 3).collect()}
    assert set(seqs) == {"A", "B"}
    assert seqs["A"]["label"] == 1.0 and seqs["A"]["seq_len"] == 3
    assert seqs["A"]["seq"] == [
        [100, 0, 0, 2, 0, 0, 0, 0],
        [103, 3, 0, 1, 0, 0, 1, 1],
        [103, 0, 1, 2, 1, 0, 0, 0],
    ]
    assert seqs["B"]["seq"] == [[105, 0, 1, 0, 1, 1, 0, 0], [0] * 8, [0] * 8]


def test_scoring_sequences_saved_and_refit(spark, golden):
    bids, train, test = golden
    labels = roster.labelled_bidders(train)
    saved = encoding.fit_labelled_dictionary(bids, labels)
    got = {r["bidder_id"]: r for r in sequences.scoring_sequences(bids, test, saved, 3).collect()}
    assert got["T"]["seq"][0] == [90, 0, 2, 3, 2, 1, 0, 0]
    assert got["Z"]["seq_len"] == 0 and got["Z"]["seq"] == [[0.0] * 8] * 3
    refit = encoding.fit_dictionary(bids)
    got = {r["bidder_id"]: r for r in sequences.scoring_sequences(bids, test, refit, 3).collect()}
    assert got["T"]["seq"][0] == [90, 0, 0, 0, 0, 1, 0, 0]


def test_scaler_over_padded_steps(spark, golden):
    bids, train, _ = golden
    labels = roster.labelled_bidders(train)
    dictionary = encoding.fit_labelled_dictionary(bids, labels)
    seqs = sequences.labelled_sequences(bids, labels, dictionary, 3)
    stats = {r["feature"]: r for r in prepare.fit_scaler(seqs).collect()}
    assert stats["time"]["mean"] == pytest.approx(68.5)
    assert stats["time"]["std"] == pytest.approx(48.458745, rel=1e-7)
    assert stats["time_diff"]["mean"] == pytest.approx(0.5)
    assert stats["time_diff"]["std"] == pytest.approx(1.118034, rel=1e-6)
    real = {r["feature"]: r for r in prepare.fit_scaler(seqs, include_padding=False).collect()}
    assert real["time"]["mean"] == pytest.approx((100 + 103 + 103 + 105) / 4)


def test_dirty_table_profile(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None)], "k int, v string")
    dup = profile.duplicate_rows({"t": df}).first()
    assert dup["duplicate_rows"] == 2
    miss = {r["column_name"]: r for r in profile.missing_profile({"t": df}).collect()}
    assert miss["v"]["missing"] == 2 and miss["v"]["percent"] == pytest.approx(50.0)
    assert miss["*"]["missing"] == 2 and miss["*"]["percent"] == pytest.approx(25.0)


def test_describe_interpolates(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "x bigint")
    r = profile.describe_column("t", df, "x").first()
    assert r["mean"] == 2.5 and r["std"] == pytest.approx(1.290994, rel=1e-6)
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 3.25)


def test_code_point_order(spark):
    bids = spark.createDataFrame(
        [(i, "A", a, "m", "d", i, "c", "ip", "u") for i, a in enumerate(["a2", "a10", "a1", "Z", "décor"])], BIDS_SCHEMA
    )
    d = encoding.fit_dictionary(bids).where("column_name = 'auction'").orderBy("code")
    assert [r["value"] for r in d.collect()] == ["Z", "a1", "a10", "a2", "décor"]


def test_large_times_are_exact(spark):
    bids = spark.createDataFrame(
        [(1, "A", "x", "m", "d", 9007199254740993, "c", "i", "u"), (2, "A", "x", "m", "d", 9007199254740994, "c", "i", "u")],
        BIDS_SCHEMA,
    )
    got = [r["time_diff"] for r in features.bid_features(bids).orderBy("pos").collect()]
    assert got == [0, 1]


def test_null_categories_compare_equal_in_flags(spark):
    bids = spark.createDataFrame(
        [(1, "A", "x", "m", None, 1, "c", "i", "u"), (2, "A", "x", "m", None, 2, "c", "i", "u"),
         (3, "A", "x", "m", "nan", 3, "c", "i", "u")],
        BIDS_SCHEMA,
    )
    got = [r["same_device_flag"] for r in features.bid_features(bids).orderBy("pos").collect()]
    assert got == [0, 1, 0]


def test_split_quotas():
    assert prepare.split_quotas({1.0: 103, 0.0: 1881}, 0.2) == {1.0: 21, 0.0: 376}


def test_stratified_split_counts_and_stability(spark):
    rows = [(f"b{i:04d}", 1.0 if i < 103 else 0.0) for i in range(1984)]
    df = spark.createDataFrame(rows, "bidder_id string, label double")
    a = prepare.stratified_split(df, 0.2, 42)
    counts = {(r["split"], r["label"]): r["count"] for r in a.groupBy("split", "label").count().collect()}
    assert counts == {("test", 1.0): 21, ("test", 0.0): 376, ("train", 1.0): 82, ("train", 0.0): 1505}
    b = prepare.stratified_split(df.repartition(7).orderBy(F.rand(3)), 0.2, 42)
    assert sorted(a.collect()) == sorted(b.collect())


def test_smote_interpolates_between_bots(spark):
    rows = [("b1", 1.0, [0.0, 0.0]), ("b2", 1.0, [2.0, 2.0])] + [(f"h{i}", 0.0, [5.0, 5.0]) for i in range(4)]
    train = spark.createDataFrame(rows, "bidder_id string, label double, features array<double>")
    out = prepare.smote(train, k=1, seed=42)
    synth = [r for r in out.collect() if r["synthetic"]]
    assert len(synth) == 2
    for r in synth:
        v = r["features"]
        assert r["bidder_id"] is None and r["label"] == 1.0
        assert v[0] == pytest.approx(v[1]) and 0.0 <= v[0] <= 2.0
    with pytest.raises(ValueError):
        prepare.smote(train, k=2, seed=42)


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(0)
    pts = rng.standard_normal((40, 6))
    df = spark.createDataFrame([(f"p{i:02d}", list(map(float, v))) for i, v in enumerate(pts)], "id string, vec array<double>")
    got = prepare.nearest_neighbours(df, 3, block_rows=7).collect()
    by = {}
    for r in got:
        by.setdefault(r["bidder_id"], []).append((r["rank"], r["neighbour_id"], r["distance"]))
    for i, v in enumerate(pts):
        d = np.sqrt(((pts - v) ** 2).sum(axis=1))
        order = [j for j in np.argsort(d, kind="stable") if j != i][:3]
        mine = sorted(by[f"p{i:02d}"])
        assert [n for _, n, _ in mine] == [f"p{j:02d}" for j in order]
        assert [x for _, _, x in mine] == pytest.approx([d[j] for j in order])


def test_threshold_sweep_example(spark):
    rows = [
        (i, "r", "classifier", f"b{i}", "test", y, s, None)
        for i, (y, s) in enumerate([(1.0, 0.9), (1.0, 0.4), (0.0, 0.6), (0.0, 0.1)])
    ]
    log = spark.createDataFrame(
        rows, "score_id long, run_id string, model string, bidder_id string, split string, label double, score double, scored_at timestamp_ntz"
    )
    got = {r["threshold"]: r for r in scores.threshold_sweep(log, thresholds=(0.3, 0.4, 0.9)).collect()}
    assert got[0.3]["precision"] == pytest.approx(2 / 3) and got[0.3]["recall"] == 1.0 and got[0.3]["f1"] == pytest.approx(0.8)
    assert (got[0.4]["precision"], got[0.4]["recall"], got[0.4]["f1"]) == (0.5, 0.5, 0.5)
    assert (got[0.9]["precision"], got[0.9]["recall"], got[0.9]["f1"]) == (0.0, 0.0, 0.0)


def test_nan_scores_predict_human(spark):
    rows = [(1, "r", "classifier", "a", "test", 1.0, float("nan"), None), (2, "r", "classifier", "b", "test", 0.0, None, None)]
    log = spark.createDataFrame(
        rows, "score_id long, run_id string, model string, bidder_id string, split string, label double, score double, scored_at timestamp_ntz"
    )
    assert [r["predicted"] for r in scores.apply_threshold(log).collect()] == [0, 0]


def test_flatten_round_trip(spark):
    df = spark.createDataFrame([([[1.0, 2.0], [3.0, 4.0], [0.0, 0.0]],)], "seq array<array<double>>")
    r = df.select(flatten_steps(F.col("seq")).alias("f")).select("f", unflatten(F.col("f"), 2).alias("back")).first()
    assert r["f"] == [1.0, 2.0, 3.0, 4.0, 0.0, 0.0] and r["back"] == [[1.0, 2.0], [3.0, 4.0], [0.0, 0.0]]


def test_first_n_bids_plans_a_group_limit(spark, golden):
    bids, _, _ = golden
    plan = features.first_n_bids(bids, 2)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_hot_bidder_split_matches_plain_window(spark):
    # One bidder holds most bids, with tied times and repeated deliveries.
    rng = np.random.default_rng(5)
    rows = []
    for i in range(3000):
        bidder = "hot" if i % 3 else f"c{i % 17}"
        t = int(rng.integers(0, 400)) * 50
        rows.append((i, bidder, f"a{int(rng.integers(0, 3))}", "m", None if i % 11 == 0 else f"d{i % 2}", t, "c", "ip", "u"))
    rows += rows[:40]
    bids = spark.createDataFrame(rows, BIDS_SCHEMA)
    plain = features.bid_features(bids, hot_rows=10**9).collect()
    split = features.bid_features(bids, hot_rows=100, chunk_rows=50).collect()
    def key(r):
        return (r["bidder_id"], r["pos"])

    assert sorted(plain, key=key) == sorted(split, key=key)
    pos = [r["pos"] for r in split if r["bidder_id"] == "hot"]
    assert sorted(pos) == list(range(1, len(pos) + 1))


def test_results_survive_repartitioning(spark, golden):
    bids, train, _ = golden
    a = features.behaviour_by_class(bids, train).collect()
    b = features.behaviour_by_class(bids.repartition(5), train.repartition(3)).collect()
    assert sorted(a) == sorted(b)


def test_late_bids_brute_force(spark):
    rng = np.random.default_rng(9)
    times = [int(x) for x in rng.integers(0, 10_000, 500)]
    rows = [(i, f"b{i % 5}", "a", "m", "d", t, "c", "ip", "u") for i, t in enumerate(times)]
    bids = spark.createDataFrame(rows, BIDS_SCHEMA)
    from bidseq.operators.quality import late_bids

    got = {r["bid_id"]: r["lateness"] for r in late_bids(bids, allowed_lateness=2_000, buckets=6).collect()}
    want = {}
    running = None
    for i, t in enumerate(times):
        if running is not None and running - t > 2_000:
            want[i] = running - t
        running = t if running is None else max(running, t)
    assert got == want


def test_dedup_fails_on_conflicting_copies(spark):
    from bidseq.operators.quality import dedup_bids

    rows = [(1, "A", "x", "m", "d", 1, "c", "i", "u"), (1, "A", "y", "m", "d", 1, "c", "i", "u")]
    dedup, _ = dedup_bids(spark.createDataFrame(rows, BIDS_SCHEMA))
    with pytest.raises(Exception):
        dedup.collect()


def test_approx_neighbours_recall_against_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 20)) * 5
    pts = np.vstack([c + rng.standard_normal((40, 20)) * 0.5 for c in centres])
    df = spark.createDataFrame([(f"p{i:03d}", list(map(float, v))) for i, v in enumerate(pts)], "id string, vec array<double>")
    got = prepare.approx_neighbours(df, 5).collect()
    by = {}
    for r in got:
        assert r["neighbour_id"] != r["bidder_id"] and 1 <= r["rank"] <= 5
        by.setdefault(r["bidder_id"], set()).add(r["neighbour_id"])
    hits = 0
    for i, v in enumerate(pts):
        d = np.sqrt(((pts - v) ** 2).sum(axis=1))
        true = {f"p{j:03d}" for j in np.argsort(d, kind="stable") if j != i}
        true = set(sorted(true, key=lambda n: d[int(n[1:])])[:5])
        hits += len(true & by.get(f"p{i:03d}", set()))
    assert hits / (5 * len(pts)) > 0.8


@pytest.mark.parametrize("n", [1200, 6000])
def test_approx_neighbours_recall_does_not_fall_with_size(spark, n):
    rng = np.random.default_rng(2)
    pts = (rng.standard_normal((6, 20)) * 5)[np.arange(n) % 6] + rng.standard_normal((n, 20)) * 0.5
    df = spark.createDataFrame([(str(i), v.tolist()) for i, v in enumerate(pts)], "id string, vec array<double>")
    by = {}
    for r in prepare.approx_neighbours(df, 5).collect():
        by.setdefault(int(r["bidder_id"]), set()).add(int(r["neighbour_id"]))
    assert len(by) == n and all(len(found) == 5 for found in by.values())
    hits = 0
    for i in range(0, n, 10):
        d = ((pts - pts[i]) ** 2).sum(axis=1)
        d[i] = np.inf
        hits += len(by[i] & set(np.argsort(d)[:5].tolist()))
    assert hits >= 0.9 * 5 * len(range(0, n, 10))


def test_smote_with_approximate_neighbours(spark):
    rows = [(f"b{i}", 1.0, [float(i), float(i)]) for i in range(8)] + [(f"h{i}", 0.0, [50.0, 50.0]) for i in range(20)]
    train = spark.createDataFrame(rows, "bidder_id string, label double, features array<double>")
    out = prepare.smote(train, k=3, seed=42, approximate=True).collect()
    synth = [r for r in out if r["synthetic"]]
    assert len(synth) == 12
    assert all(0.0 <= r["features"][0] <= 7.0 and r["features"][0] == pytest.approx(r["features"][1]) for r in synth)


def test_mean_of_whole_numbers_is_rounded_once(spark):
    numbers = spark.createDataFrame([(1,), (1,), (2,)], "x long")
    assert profile.describe_column("t", numbers, "x").first()["mean"] == 4 / 3
