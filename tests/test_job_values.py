"""Values of training and profiling jobs, worked out anew from the tables."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from bidseq.operators import encoding
from bidseq.plans import profiling, sequence_jobs, training


@pytest.fixture(scope="module")
def split(spark, sf001):
    return {r.bidder_id: (r.split, r.label) for r in training.stratified_split(spark, sf001).collect()}


def test_split_covers_the_bidders_with_sequences(spark, sf001, split):
    built = sequence_jobs.labelled_sequences(spark, sf001).select("bidder_id", "label").collect()
    assert {r.bidder_id: r.label for r in built} == {bidder: label for bidder, (_, label) in split.items()}


def test_class_weights_are_humans_per_bot(spark, sf001, split):
    train = Counter(label for part, label in split.values() if part == "train")
    found = {r.label: (r["count"], r.weight) for r in training.class_weights(spark, sf001).collect()}
    assert found == {0.0: (train[0.0], 1.0), 1.0: (train[1.0], pytest.approx(train[0.0] / train[1.0]))}


def test_training_sets_hold_the_train_split(spark, sf001, split):
    sequences = {r.bidder_id: r.seq for r in sequence_jobs.labelled_sequences(spark, sf001).collect()}
    humans = {r.bidder_id: r.seq for r in training.human_training_set(spark, sf001).collect()}
    assert humans == {b: sequences[b] for b, (part, label) in split.items() if (part, label) == ("train", 0.0)}
    copied = training.random_oversample(spark, sf001, target=60).collect()
    assert Counter(r.bidder_id for r in copied if not r.copy) == Counter(b for b, (part, _) in split.items() if part == "train")
    assert sum(r.label == 1.0 for r in copied) == 60
    assert all(r.label == 1.0 and r.seq == sequences[r.bidder_id] for r in copied if r.copy)


def test_class_balance_before_and_after_oversampling(spark, sf001, split):
    found = {(r.stage, r.split, r.label): (r["count"], r.share) for r in training.split_class_balance(spark, sf001).collect()}
    sizes = Counter(split.values())
    for (part, label), n in sizes.items():
        assert found["split", part, label] == (n, pytest.approx(n / (sizes[part, 0.0] + sizes[part, 1.0])))
    assert found["oversampled", "train", 1.0] == found["oversampled", "train", 0.0] == (sizes["train", 0.0], 0.5)
    assert found["oversampled", "test", 1.0] == found["split", "test", 1.0]


def test_reconstruction_equals_a_whole_decomposition(spark, sf001, split):
    """The fitted errors are near those of an exact principal component analysis of the human train rows."""
    prepared = training.prepare_sets(spark, sf001)
    rows = {r.bidder_id: np.array(r.features) for r in prepared.flat.collect()}
    humans = np.stack([rows[b] for b, (part, label) in sorted(split.items()) if (part, label) == ("train", 0.0)])
    mean = humans.mean(axis=0)
    axes = np.linalg.svd(humans - mean, full_matrices=False)[2][:32]
    found = {r.bidder_id: r.error for r in training.train_anomaly_detector(spark, sf001).collect()}
    wanted = {}
    for bidder, x in rows.items():
        off = ((x - mean) @ axes.T @ axes + mean - x) ** 2
        counted = np.abs(x).reshape(-1, 8).sum(axis=1) != 0
        wanted[bidder] = off.reshape(-1, 8).sum(axis=1)[counted].sum() / (8 * counted.sum() + 1e-8)
    assert found.keys() == wanted.keys()
    assert np.corrcoef([found[b] for b in found], [wanted[b] for b in found])[0, 1] > 0.99


def test_reports_of_types_and_missing_values(spark, sf001, duck_tables):
    types = {(r.table_name, r.column_name): r.data_type for r in profiling.dtype_profile(spark, sf001).collect()}
    bids = {f.name: f.dataType.simpleString() for f in spark.read.parquet(f"{sf001}/bids.parquet").schema}
    assert {column: kind for (table, column), kind in types.items() if table == "bids"} == bids
    report = {(r.table_name, r.check, r.column_name, r.metric): r.value for r in profiling.validation_report(spark, sf001).collect()}
    rows, missing, mean = duck_tables(sf001).execute("SELECT count(*), count(*) - count(country), avg(bid_id) FROM bids").fetchone()
    assert report["bids", "missing", "country", "count"] == missing
    assert report["bids", "missing", "country", "percent"] == pytest.approx(100 * missing / rows)
    assert report["bids", "stats", "bid_id", "mean"] == pytest.approx(mean, rel=1e-12)


def test_approximate_counts_are_near_the_exact_ones(spark, sf001, duck_tables):
    exact = duck_tables(sf001).execute("SELECT count(DISTINCT auction), count(DISTINCT device) FROM bids").fetchone()
    row = {r[0]: r[1] for r in profiling.approx_category_cardinality(spark, sf001).collect()}
    assert (row["auction"], row["device"]) == pytest.approx(exact, rel=0.1)


def test_only_large_columns_are_encoded_by_a_shuffle(spark):
    names = ["merchandise", "country", "auction"]
    rows = spark.createDataFrame([("m", "c", "a")], [*names])
    codes = spark.createDataFrame([(n, n[0], 0) for n in names], "column_name string, value string, code int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        encoded = encoding.encode(rows, codes, names, {"merchandise": 10, "country": 200, "auction": 10**6})
        plan = encoded._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (2, 1)
    assert tuple(encoded.first()[n] for n in names) == (0, 0, 0)
