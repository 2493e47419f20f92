"""Rules that must hold for tables of any size, shown on small ones."""

from __future__ import annotations

import gzip
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from bidseq.models.blocks import Block, pack
from bidseq.operators import encoding, features, prepare, sequences
from bidseq.operators.ordering import with_previous
from bidseq.plans import training
from bidseq.schema import BIDS_SCHEMA, TRAIN_ROSTER_SCHEMA
from bidseq.sources import csv_ingest, store
from tests.frames import assert_frames_equal


def test_mean_gap_beyond_64_bit_sums(spark):
    gap = 5 * 10**18
    rows = [(2 * b + k, f"b{b}", "a", "m", "d", k * gap, "us", "1", "u") for b in range(4) for k in range(2)]
    bids = spark.createDataFrame(
        rows, "bid_id long, bidder_id string, auction string, merchandise string, device string, time long, country string, ip string, url string"
    )
    roster = spark.createDataFrame([(f"b{b}", "p", "a", 0.0) for b in range(4)], "bidder_id string, payment_account string, address string, outcome double")
    # Four gaps of 5e18 add up to 2e19, past what a long holds; half of the eight bids have none.
    assert features.time_diff_stats(bids, roster).first()["mean_time_diff"] == pytest.approx(gap / 2)


def test_approximate_neighbours_are_complete_on_many_partitions(spark):
    points = spark.createDataFrame([(f"p{i:02d}", [float(i), float(i * i % 7)]) for i in range(20)], "id string, vec array<double>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        found = prepare.approx_neighbours(points, 5).groupBy("bidder_id").count().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == 20 and {r["count"] for r in found} == {5}


def test_chunks_follow_the_size_of_a_hot_key(spark):
    rows = spark.range(2000).selectExpr("'hot' AS bidder_id", "id * 7 AS time", "id AS bid_id")
    split = with_previous(rows, hot_rows=10, chunk_rows=5).orderBy("pos").collect()
    assert [r["pos"] for r in split] == list(range(1, 2001))
    assert [r["prev_time"] for r in split] == [None, *(7 * i for i in range(1999))]


def test_a_returned_table_outlives_the_next_write(spark):
    path = store.workspace(spark, "versions_test")
    first = store.write_table(spark.range(3), path)
    second = store.write_table(spark.range(5), path)
    assert (first.count(), second.count(), store.read_latest(spark, path).count()) == (3, 5, 5)


def test_comparison_sees_a_difference_of_one():
    big = pd.DataFrame({"time": [9763200000000000000 // 2]})
    with pytest.raises(AssertionError):
        assert_frames_equal(big, big + 1)


def _padded(n: int, steps: int = 500) -> np.ndarray:
    """Vectors of up to 50 steps of eight values, padded alike."""
    draw = np.random.default_rng(3)
    rows = np.tile(draw.standard_normal(8), (n, steps))
    for row in rows:
        row[: 8 * draw.integers(0, 50)] = draw.standard_normal()
    return rows


def test_padding_takes_no_room_in_training_blocks():
    rows, places = _padded(200), np.arange(200.0)
    packed = pack(rows, places)
    assert len(packed) < rows.nbytes / 6
    block = Block(pa.scalar(packed))
    order = block.values[0].astype(int)
    assert (block.matrix() == rows[order]).all()
    right = np.random.default_rng(4).standard_normal((4000, 2))
    assert np.allclose(block.times(right), rows[order] @ right)
    assert np.allclose(block.turned_times(places[order]), rows.T @ places)


def test_neighbours_are_searched_in_packed_blocks(spark):
    rows = _padded(60)
    rows[30:] = rows[:30]  # every point has a copy, mostly in another block
    points = spark.createDataFrame([(f"p{i:02d}", row.tolist()) for i, row in enumerate(rows)], "id string, vec array<double>")
    found = prepare.nearest_neighbours(points, 1, block_rows=8)
    assert "vecs" in found._jdf.queryExecution().analyzed().toString()
    nearest = {r["bidder_id"]: (r["neighbour_id"], r["distance"]) for r in found.collect()}
    gaps = np.sqrt(((rows[:, None] - rows) ** 2).sum(axis=2))
    np.fill_diagonal(gaps, np.inf)
    assert nearest == {f"p{i:02d}": (f"p{row.argmin():02d}", 0.0) for i, row in enumerate(gaps)}


def test_headers_need_only_the_start_of_a_file(spark, tmp_path):
    # Made up for the test: the end of the file is missing, so reading all of it fails.
    cells = np.random.default_rng(3).integers(0, 1 << 62, 300_000)
    packed = gzip.compress(("bid_id,time\n" + "\n".join(f"{a},1" for a in cells)).encode())
    (tmp_path / "bids 1.csv.gz").write_bytes(packed[: len(packed) - 1000])
    assert list(csv_ingest._headers(spark, str(tmp_path))) == ["bid_id,time"]


def _bids(spark, rows: int = 6):
    return spark.createDataFrame([(i, f"b{i % 3}", "a", "m", "d", i, "us", "1", "u") for i in range(rows)], BIDS_SCHEMA)


def _plan(df, name: str = "optimizedPlan") -> str:
    return getattr(df._jdf.queryExecution(), name)().toString()


def test_unseen_values_of_few_bidders_are_counted_without_bidders(spark):
    bids = _bids(spark)
    dictionary = encoding.fit_dictionary(bids.where("bid_id < 0"))
    found = encoding.unseen_category_rate(bids, bids.where("bidder_id <> 'b0'").select("bidder_id"), dictionary)
    assert {(r["column_name"], r["bids"], r["unseen_bids"], r["unseen_values"]) for r in found.collect()} == {
        (c, 4, 4, 1) for c in ("device", "country", "auction", "merchandise")
    }
    groups = [line for line in _plan(found).splitlines() if "Aggregate [" in line and "_n" in line]
    assert groups and not any("bidder_id" in line for line in groups)


def test_sequences_are_padded_after_their_join(spark):
    bids = _bids(spark)
    found = sequences.scoring_sequences(bids, bids.select("bidder_id"), encoding.fit_dictionary(bids), 50)
    above, below = _plan(found).split("Join", 1)
    assert "array_repeat" in above and "array_repeat" not in below


def test_stored_sequences_hold_no_padding(spark):
    bids, path = _bids(spark), store.workspace(spark, "stored_test")
    built = sequences.build_sequences(bids, encoding.fit_dictionary(bids), 50)
    read = sequences.stored(built, path, 50)
    assert_frames_equal(read.toPandas(), built.toPandas())
    assert {len(r["seq"]) for r in store.read_latest(spark, path).collect()} == {2}


def test_a_restored_model_is_checked_on_the_vectors_it_was_trained_on(spark, tmp_path, monkeypatch):
    rows = [(10 * b + i, f"b{b:02d}", f"a{(b * i) % 7}", "m", f"d{i % 3}", b * 100 + i * (b + 1), "us", "1", "u") for b in range(40) for i in range(4)]
    spark.createDataFrame(rows, BIDS_SCHEMA).write.parquet(str(tmp_path / "bids.parquet"))
    roster = [(f"b{b:02d}", "p", "a", float(b % 3 == 0)) for b in range(40)]
    spark.createDataFrame(roster, TRAIN_ROSTER_SCHEMA).write.parquet(str(tmp_path / "train_roster.parquet"))
    prepared, prepare_sets = [], training.prepare_sets
    monkeypatch.setattr(training, "prepare_sets", lambda *a, **k: prepared.append(prepare_sets(*a, **k)) or prepared[-1])
    found = {r["item"]: r["value"] for r in training.model_bundle(spark, str(tmp_path)).collect()}
    assert len(prepared) == 1 and found["max_score_change_after_restore"] == "0.0"
