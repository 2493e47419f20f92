"""Delivered-CSV ingest and model bundles: exact round trips on rows built here."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from bidseq.operators import encoding, prepare, roster, sequences
from bidseq.schema import BIDS_SCHEMA
from bidseq.sources.csv_ingest import read_delivered_csv


def _write_csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="bidseq-csv-")
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_csv_binds_by_header_and_quarantines(spark):
    # Columns in a different order plus an extra one; values made up for the test.
    text = (
        "time,url,bidder_id,extra,auction,merchandise,device,country,ip,bid_id\n"
        "100,u1,A,zz,x,Möbel,p1,us,1.1.1.1,1\n"
        "101,u2,A,zz,x, books ,NA,,1.1.1.1,2\n"
        "abc,u3,B,zz,y,toys,p2,in,2.2.2.2,3\n"
        "102,null,B,zz,y,toys,N/A,nan,2.2.2.2,4\n"
    )
    got = read_delivered_csv(spark, _write_csv(text), BIDS_SCHEMA)
    rows = {r["bid_id"]: r for r in got.rows.collect()}
    assert got.rows.columns == [f.name for f in BIDS_SCHEMA.fields]
    assert set(rows) == {1, 2, 4}
    assert rows[1]["merchandise"] == "Möbel" and rows[1]["time"] == 100
    assert rows[2]["merchandise"] == " books " and rows[2]["device"] is None and rows[2]["country"] is None
    assert rows[4]["url"] is None and rows[4]["device"] is None and rows[4]["country"] is None
    bad = got.quarantine.collect()
    assert len(bad) == 1 and bad[0]["reason"] == "time" and bad[0]["bidder_id"] == "B"


def test_csv_rows_that_do_not_fit_are_quarantined(spark):
    # Two files with different column orders; damaged rows made up for the test.
    folder = _write_csv("bid_id,bidder_id,time\n1,A,100\nNA,B,101\n3,C\n4,D,103,x\n5,N/A,\n")
    with open(os.path.join(folder, "part-1.csv"), "w", encoding="utf-8") as f:
        f.write("time,bidder_id,bid_id\n200,E,6\nN/A,F,7\n")
    fields = [BIDS_SCHEMA[c] for c in ("bid_id", "bidder_id", "time")]
    got = read_delivered_csv(spark, folder, type(BIDS_SCHEMA)(fields))
    assert {tuple(r) for r in got.rows.collect()} == {(1, "A", 100), (5, None, None), (6, "E", 200)}
    reasons = {r.bidder_id: r.reason for r in got.quarantine.collect()}
    assert reasons == {"B": "bid_id", "C": "malformed row", "D": "malformed row", "F": "time"}
    assert (got.rows.count(), got.quarantine.count()) == (3, 4)


def test_csv_missing_declared_column_fails(spark):
    with pytest.raises(ValueError):
        read_delivered_csv(spark, _write_csv("bid_id,bidder_id\n1,A\n"), BIDS_SCHEMA)


@pytest.fixture()
def small_set(spark):
    rng = np.random.default_rng(3)
    rows = [
        (i, f"b{i % 6}", f"a{int(rng.integers(0, 4))}", "m", f"d{i % 3}", 1_000 * i, "c", "ip", "u")
        for i in range(120)
    ]
    bids = spark.createDataFrame(rows, BIDS_SCHEMA)
    train = spark.createDataFrame([("b0", 1.0), ("b1", 0.0), ("b2", 0.0)], "bidder_id string, outcome double")
    dictionary = encoding.fit_labelled_dictionary(bids, roster.labelled_bidders(train))
    seqs = sequences.labelled_sequences(bids, roster.labelled_bidders(train), dictionary, 16)
    return bids, dictionary, prepare.fit_scaler(seqs)


def test_csv_paths_are_taken_literally_and_required_values_checked(spark, tmp_path):
    # Rows made up for the test; the names hold characters with a meaning in addresses and patterns.
    folder = tmp_path / "new bids 100%"
    folder.mkdir()
    (folder / "a b%20[1].csv").write_text("bidder_id,bid_id,time\nA,1,100\n ,2,\nNaN,3,300\n", encoding="utf-8")
    (folder / "c+{d}.csv").write_text("time,bid_id,bidder_id\n400,,B\n500,5,B\n", encoding="utf-8")
    fields = [BIDS_SCHEMA[c] for c in ("bid_id", "bidder_id", "time")]
    got = read_delivered_csv(spark, str(folder), type(BIDS_SCHEMA)(fields), required=["bid_id", "bidder_id", "time"])
    assert {tuple(r) for r in got.rows.collect()} == {(1, "A", 100), (5, "B", 500)}
    assert sorted(r.reason for r in got.quarantine.collect()) == ["bid_id", "bidder_id", "time"]
