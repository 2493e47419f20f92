"""Streaming jobs resume after a stop and end equal to the batch answer."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest

from bidseq.operators import encoding, features, roster, sequences
from bidseq.schema import BIDS_SCHEMA
from bidseq.streaming import bid_stream, scoring_stream


def _bid_rows():
    # Arrival order is bid_id order; some bids arrive late (earlier times),
    # a few are delivered twice and one device is missing.
    rng = np.random.default_rng(11)
    rows = []
    for i in range(240):
        t = 1_000_000 + i * 1_000_000_000 - (int(rng.integers(1, 50)) * 1_000_000_000 if i % 17 == 0 else 0)
        rows.append((i, f"b{i % 7}", f"a{int(rng.integers(0, 3))}", "m", None if i % 29 == 0 else f"d{i % 2}", t, "c", "ip", "u"))
    rows += [rows[5], rows[77]]
    return rows


@pytest.fixture()
def arrivals(spark):
    rows = _bid_rows()
    folder = tempfile.mkdtemp(prefix="bidseq-arrivals-")
    chunks = [rows[:80], rows[80:160], rows[160:]]

    def deliver(i: int) -> None:
        spark.createDataFrame(chunks[i], BIDS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)

    return spark.createDataFrame(rows, BIDS_SCHEMA), folder, deliver


def _sorted(rows, key):
    return sorted((tuple(r[c] for c in key), tuple(r)) for r in rows)


def test_bid_features_stream_resumes(spark, arrivals):
    all_bids, folder, deliver = arrivals
    root = tempfile.mkdtemp(prefix="bidseq-stream-")
    deliver(0)
    deliver(1)
    bid_stream.stream_bid_features(spark, folder, root)
    deliver(2)
    got = bid_stream.stream_bid_features(spark, folder, root)
    want = features.bid_features(all_bids)
    cols = want.columns
    assert _sorted(got.select(*cols).collect(), ["bidder_id", "pos"]) == _sorted(want.collect(), ["bidder_id", "pos"])


def test_bidder_summary_stream_counts_each_row_once(spark, arrivals):
    all_bids, folder, deliver = arrivals
    root = tempfile.mkdtemp(prefix="bidseq-stream-")
    deliver(0)
    bid_stream.stream_bidder_summary(spark, folder, root)
    deliver(1)
    deliver(2)
    got = {r["bidder_id"]: r for r in bid_stream.stream_bidder_summary(spark, folder, root).collect()}
    from pyspark.sql import functions as F

    want = all_bids.groupBy("bidder_id").agg(
        F.count(F.lit(1)).alias("bids"),
        F.count_distinct("device").alias("devices"),
        F.count_distinct("auction").alias("auctions"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    for r in want.collect():
        g = got[r["bidder_id"]]
        assert (g["bids"], g["devices"], g["auctions"], g["first_time"], g["last_time"]) == tuple(r)[1:]


def test_window_counts_are_combined_without_a_join(spark, arrivals):
    from pyspark.sql import functions as F

    all_bids, folder, deliver = arrivals
    for i in range(3):
        deliver(i)
    got = bid_stream.stream_window_counts(spark, folder, tempfile.mkdtemp(prefix="bidseq-stream-"))
    keyed = all_bids.withColumn("window_start", bid_stream.window_start())
    want = keyed.groupBy("bidder_id", "window_start").agg(F.count("*").alias("bids"), F.count_distinct("auction").alias("auctions"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert "Join" not in got._jdf.queryExecution().executedPlan().toString()


def test_incremental_scoring_sequences_equal_full_rebuild(spark, arrivals):
    all_bids, folder, deliver = arrivals
    train = spark.createDataFrame([("b0", 1.0), ("b1", 0.0), ("b2", 0.0)], "bidder_id string, outcome double")
    test = spark.createDataFrame([("b3",), ("b4",), ("b4",), ("zz",)], "bidder_id string")
    dictionary = encoding.fit_labelled_dictionary(all_bids, roster.labelled_bidders(train))
    root = tempfile.mkdtemp(prefix="bidseq-stream-")
    deliver(0)
    scoring_stream.incremental_scoring_sequences(spark, folder, root, test, dictionary, max_len=20)
    deliver(1)
    deliver(2)
    got = scoring_stream.incremental_scoring_sequences(spark, folder, root, test, dictionary, max_len=20)
    want = sequences.scoring_sequences(all_bids, test, dictionary, 20)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    frontier = bid_stream.committed_frontier(spark, root).first()
    assert frontier["frontier"] == 239 and frontier["bids"] == 242
    assert os.path.isdir(os.path.join(root, "checkpoint"))


def test_watermark_drops_bids_later_than_allowed(spark):
    hour = 3_600_000_000_000
    minute = 60_000_000_000
    base = 100 * hour
    folder = tempfile.mkdtemp(prefix="bidseq-arrivals-")
    root = tempfile.mkdtemp(prefix="bidseq-stream-")

    def deliver(rows):
        spark.createDataFrame(rows, BIDS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)

    deliver([(1, "a", "x", "m", "d", base, "c", "ip", "u")])
    deliver([(2, "a", "x", "m", "d", base + minute, "c", "ip", "u")])
    # Arrives two hours behind the newest time seen, beyond the one-hour
    # allowance; Spark filters late rows with the previous batch's watermark.
    deliver([(3, "a", "x", "m", "d", base - 2 * hour, "c", "ip", "u"),
             (4, "a", "x", "m", "d", base - 30 * minute, "c", "ip", "u")])
    # A much later bid moves the watermark past every window above.
    deliver([(5, "a", "x", "m", "d", base + 5 * hour, "c", "ip", "u")])
    got = {r["window_start"]: r["bids"] for r in bid_stream.stream_watermark_counts(spark, folder, root).collect()}
    assert got.get(base - 2 * hour) is None
    assert got[base - 30 * minute] == 1
    assert got[base] == 1 and got[base + minute] == 1
