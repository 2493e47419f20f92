"""From delivered files to evaluated models, on bids made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from bidseq.plans import training
from bidseq.sources.catalogue import ingest_delivery, latest_tables
from bidseq.sources.tables import read_table


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    """CSV files of 12 bots that bid in short bursts on one auction, 40 humans, and 6 bidders to score, one without bids."""
    draw, folder = random.Random(6), tmp_path_factory.mktemp("new delivery")
    bots, humans, others = ([f"{kind}{n}" for n in range(count)] for kind, count in (("bot", 12), ("man", 40), ("new", 6)))
    rows = []
    for bidder in [*bots, *humans, *others[1:]]:
        bot, time = bidder.startswith("bot") or bidder in others[:3], draw.randrange(10**6)
        for _ in range(draw.randrange(5, 25)):
            time += draw.randrange(10) if bot else draw.randrange(10**6)
            auction = "a0" if bot else f"a{draw.randrange(30)}"
            rows.append([len(rows), bidder, auction, "toys", f"d{draw.randrange(1 if bot else 9)}", time, "us", "1.1", "u"])
    names = ["bid_id", "bidder_id", "auction", "merchandise", "device", "time", "country", "ip", "url"]
    files = {name: folder / name for name in ("bids", "train_roster", "test_roster")}
    for path in files.values():
        path.mkdir()
    for part in (0, 1):  # two files of different column order; the first also has a row without a bidder
        order = names[::-1] if part else names
        lines = [",".join(str(dict(zip(names, row))[name]) for name in order) for row in rows[part::2]]
        extra = [] if part else ["9999,null,a1,toys,d1,5,us,1.1,u"]
        (files["bids"] / f"part {part}.csv").write_text("\n".join([",".join(order), *lines, *extra]))
    labelled = [f"{b},p,q,{float(b in bots)}" for b in [*bots, *humans]]
    (files["train_roster"] / "a.csv").write_text("\n".join(["bidder_id,payment_account,address,outcome", *labelled]))
    (files["test_roster"] / "a.csv").write_text("\n".join(["address,bidder_id,payment_account", *[f"q,{b},p" for b in others]]))
    return {name: str(path) for name, path in files.items()}


@pytest.fixture(scope="module")
def tables(spark, delivered, tmp_path_factory):
    catalogue = str(tmp_path_factory.mktemp("catalogue"))
    folder = ingest_delivery(spark, delivered, catalogue)
    assert latest_tables(spark, catalogue) == folder
    return folder


def test_predictions_from_delivered_files(spark, delivered, tables, tmp_path):
    catalogue = str(tmp_path / "catalogue")
    found = {r.bidder_id: r for r in training.score_delivery(spark, delivered, catalogue).collect()}
    assert sorted(found) == [f"new{n}" for n in range(6)]
    assert found["new0"].seq_len == 0 and all(0 <= r.prediction <= 1 for r in found.values())
    assert read_table(spark, latest_tables(spark, catalogue) + "/quarantine", "bids").first().reason == "bidder_id"
    again = {r.bidder_id: r.prediction for r in training.batch_bot_scoring(spark, tables).collect()}
    assert again == {bidder: r.prediction for bidder, r in found.items()}
