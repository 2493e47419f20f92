"""Jobs that prepare training sets, fit the two models and score with them.

The order is leakage-free: split labelled bidders first, fit the scaler on
train-split steps only, scale both splits with it, and oversample train bots
only. Test rows are scored but never enter fitted state.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidseq.functions.arrays import flatten_steps
from bidseq.models.blocks import Padding
from bidseq.models.bundle import Bundle, load_bundle, save_bundle
from bidseq.models.linear import fit_logistic
from bidseq.models.reconstruction import fit_reconstruction
from bidseq.operators import prepare, roster, scores, sequences
from bidseq.plans.sequence_jobs import (
    LABELLED_SEQUENCES_SQL,
    SCORING_SEQUENCES_SQL,
    SEQUENCE_STEPS_SQL,
    dataset_key,
    labelled_set,
)
from bidseq.schema import ANOMALY_THRESHOLD, CLASSIFIER_THRESHOLD, DEFAULT_MAX_LEN, FEATURES
from bidseq.sources import catalogue, store
from bidseq.sources.tables import read_bids, read_test_roster, read_train_roster

SEED = 42
SMOTE_K = 5
KNN_K = 5
BOTTLENECK = 32
EPOCHS = 30


def bundle_path(spark: SparkSession, tables_dir: str, kind: str) -> str:
    """Where the models trained on a dataset folder are saved."""
    return store.workspace(spark, "bundles", dataset_key(tables_dir), kind)


@dataclass
class Prepared:
    """Labelled sequences split and scaled with a train-split scaler."""

    sequences: DataFrame  # bidder_id, seq_len, seq, label, split (unscaled); only the splits train and test are learned from and measured
    short: DataFrame  # bidder_id, label, split, seq_len, features (scaled, flat, without padding)
    padding: Padding
    scaler: DataFrame
    dictionary: DataFrame

    @property
    def flat(self) -> DataFrame:
        """``short`` with vectors of full width."""
        return self.short.withColumn("features", self.padding.extend("features"))


def prepare_sets(spark: SparkSession, tables_dir: str, seed: int = SEED, out_dir: str | None = None) -> Prepared:
    out_dir = out_dir or store.workspace(spark, "prepared", dataset_key(tables_dir))
    built = labelled_set(spark, tables_dir)
    seqs = built.sequences
    split = prepare.stratified_split(seqs.select("bidder_id", "label"), 0.2, seed)
    with_split = roster.join_few(seqs, split.select("bidder_id", "split"))
    return scale_split(spark, with_split, built.dictionary, out_dir)


def scale_split(spark: SparkSession, with_split: DataFrame, dictionary: DataFrame, out_dir: str) -> Prepared:
    """Write split sequences and scale them all by their train split."""
    with_split = sequences.stored(with_split, os.path.join(out_dir, "split_sequences"))
    scaler = prepare.fit_scaler(with_split.where(F.col("split") == "train"))
    means, stds = prepare.scaler_arrays(scaler)
    scaler = spark.createDataFrame(
        [(f, i + 1, means[i], stds[i]) for i, f in enumerate(FEATURES)],
        "feature string, position int, mean double, std double",
    )
    short = with_split.select("bidder_id", "label", "split", "seq_len", prepare.scaled_vector(means, stds).alias("features"))
    short = store.write_table(short, os.path.join(out_dir, "vectors"))
    return Prepared(with_split, short, prepare.scaled_padding(means, stds), scaler, dictionary)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact bidder-level 80/20 split keeping the bot/human ratio (seed 42).

    The labelled bidders are those with bids; no sequence is built to find them.
    """
    labels = roster.labelled_bidders(read_train_roster(spark, tables_dir))
    seen = roster.prefilter_by_keys(read_bids(spark, tables_dir), labels.select("bidder_id")).select("bidder_id").distinct()
    return prepare.stratified_split(labels.join(seen, "bidder_id"), 0.2, SEED)


def fit_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-feature mean and population std over all labelled sequence steps.

    The fitted scaler is persisted with the model bundles of this dataset.
    """
    built = labelled_set(spark, tables_dir)
    scaler = prepare.fit_scaler(built.sequences, include_padding=True)
    return store.write_table(scaler, os.path.join(bundle_path(spark, tables_dir, "scaler"), "all_labelled"), 1)


FIT_SCALER_SQL = f"""
WITH s AS ({SEQUENCE_STEPS_SQL}),
f AS ({" UNION ALL ".join(
    f"SELECT '{name}' AS feature, {i + 1} AS position, avg({name}) AS mean, stddev_pop({name}) AS std FROM s"
    for i, name in enumerate(FEATURES))})
SELECT feature, position, mean, CASE WHEN std = 0 THEN 1.0 ELSE std END AS std FROM f
"""


def _scaled_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    built = labelled_set(spark, tables_dir)
    means, stds = prepare.scaler_arrays(prepare.fit_scaler(built.sequences))
    return prepare.apply_scaler(built.sequences, means, stds)


_SCALER_VALUES = f"""WITH sc AS ({FIT_SCALER_SQL}),
sv AS (SELECT list(mean ORDER BY position) AS sm, list(std ORDER BY position) AS ss FROM sc)"""
_SCALED_SEQ = "list_transform(seq, lambda st: list_transform(st, lambda x, i: (x - sm[i]) / ss[i]))"

SCORING_SCALED_SQL = f"""
{_SCALER_VALUES}
SELECT bidder_id, seq_len, {_SCALED_SEQ} AS seq
FROM ({SCORING_SEQUENCES_SQL}), sv
"""


def apply_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled sequence standardised with the scaler fitted on all of them.

    Reports the overall mean and std of the scaled cells as a check.
    """
    scaled = store.write_table(_scaled_all(spark, tables_dir), store.workspace(spark, "apply_scaler"))
    check = prepare.scaled_value_check(scaled).first()
    store.report("scaled values: mean %.6f, std %.6f", check["mean"] or 0.0, check["std"] or 0.0)
    return scaled.select("bidder_id", "label", "seq_len", "seq")


APPLY_SCALER_SQL = f"""
{_SCALER_VALUES}
SELECT bidder_id, label, seq_len, {_SCALED_SEQ} AS seq
FROM ({LABELLED_SEQUENCES_SQL}), sv
"""


def minority_knn(spark: SparkSession, tables_dir: str, k: int = KNN_K) -> DataFrame:
    """The k nearest other bots of each bot by distance of flat scaled sequences."""
    bots = _scaled_all(spark, tables_dir).where(F.col("label") == 1.0)
    points = bots.select(F.col("bidder_id").alias("id"), flatten_steps(F.col("seq")).alias("vec"))
    return prepare.nearest_neighbours(points, k)


MINORITY_KNN_SQL = f"""
{_SCALER_VALUES},
b AS (SELECT bidder_id, flatten({_SCALED_SEQ}) AS v
      FROM ({LABELLED_SEQUENCES_SQL}), sv WHERE label = 1.0),
p AS (SELECT x.bidder_id, y.bidder_id AS neighbour_id, list_distance(x.v, y.v) AS distance
      FROM b x JOIN b y ON x.bidder_id <> y.bidder_id),
r AS (SELECT *, row_number() OVER (PARTITION BY bidder_id ORDER BY distance, neighbour_id) AS rank FROM p)
SELECT bidder_id, CAST(rank AS INTEGER) AS rank, neighbour_id, distance FROM r WHERE rank <= {KNN_K}
"""


def fixed_weight_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score scaled sequences with a fixed stand-in linear model.

    ``z = -1 + mean over real steps of the step's mean scaled feature``;
    ``score = sigmoid(z)``. It exercises the scoring path without training.
    """
    scaled = _scaled_all(spark, tables_dir)
    width = float(len(FEATURES))
    real = F.slice("seq", F.lit(1), F.col("seq_len"))
    step_means = F.transform(
        real, lambda st: F.aggregate(st, F.lit(0.0), lambda a, x: a + x) / F.lit(width)
    )
    total = F.aggregate(step_means, F.lit(0.0), lambda a, x: a + x)
    z = F.lit(-1.0) + total / F.col("seq_len")
    return scaled.select("bidder_id", "label", (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("score"))


FIXED_WEIGHT_SCORING_SQL = f"""
{_SCALER_VALUES},
s AS (SELECT bidder_id, label, seq_len, {_SCALED_SEQ} AS seq
      FROM ({LABELLED_SEQUENCES_SQL}), sv),
z AS (SELECT bidder_id, label,
             -1.0 + list_sum(list_transform(seq[1:seq_len], lambda st: list_sum(st) / 8.0)) / seq_len AS z
      FROM s)
SELECT bidder_id, label, 1.0 / (1.0 + exp(-z)) AS score FROM z
"""


def _train_rows(p: Prepared) -> DataFrame:
    return p.flat.where(F.col("split") == "train").select("bidder_id", "label", "features")


def _short_train_rows(p: Prepared) -> DataFrame:
    return p.short.where(F.col("split") == "train").select("bidder_id", "label", "features")


def smote_oversample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train split plus synthetic bots interpolated between near train bots."""
    p = prepare_sets(spark, tables_dir)
    return prepare.smote(_train_rows(p), SMOTE_K, SEED)


def random_oversample(spark: SparkSession, tables_dir: str, target: int = 500) -> DataFrame:
    """Train split plus copies of train bots up to ``target`` bots."""
    p = prepare_sets(spark, tables_dir)
    train = p.sequences.where(F.col("split") == "train").select("bidder_id", "label", "seq_len", "seq")
    return prepare.random_oversample(train, target, SEED)


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss weight per class from train-split counts; bots get humans per bot."""
    return prepare.class_weights(stratified_split(spark, tables_dir))


def human_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unscaled human sequences of the train split: the anomaly model's input."""
    p = prepare_sets(spark, tables_dir)
    return p.sequences.where((F.col("split") == "train") & (F.col("label") == 0.0)).select(
        "bidder_id", "seq_len", "seq", "label"
    )


def split_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bidders per split and label, after the split and after oversampling."""
    p = prepare_sets(spark, tables_dir)
    split_rows = p.sequences.select("split", "label").withColumn("stage", F.lit("split"))
    over = prepare.smote(_short_train_rows(p), SMOTE_K, SEED, padding=p.padding).select(F.lit("train").alias("split"), "label")
    test_rows = p.sequences.where(F.col("split") == "test").select("split", "label")
    over_rows = over.unionByName(test_rows).withColumn("stage", F.lit("oversampled"))
    counts = split_rows.unionByName(over_rows).groupBy("stage", "split", "label").agg(
        F.count(F.lit(1)).alias("count")
    )
    total = F.sum("count").over(Window.partitionBy("stage", "split"))
    return counts.withColumn("share", F.col("count") / total)


def _meta(kind: str, threshold: float) -> dict:
    return {"kind": kind, "threshold": threshold, "features": FEATURES, "shape": [DEFAULT_MAX_LEN, len(FEATURES)], "seed": SEED}


def fit_classifier(spark: SparkSession, p: Prepared, out: str) -> tuple[DataFrame, Bundle]:
    """The classifier of a prepared set, not yet saved, and its score of every bidder."""
    train = prepare.smote(_short_train_rows(p), SMOTE_K, SEED, padding=p.padding)
    train = store.write_table(train, os.path.join(out, "oversampled"))
    test = p.short.where(F.col("split") == "test").select("bidder_id", "label", "features")
    model = fit_logistic(train, test, epochs=EPOCHS, padding=p.padding)
    scored = model.score_column(p.short, padding=p.padding).select("bidder_id", "split", "label", "score")
    scored = store.write_table(scored, os.path.join(out, "scores"))
    history = spark.createDataFrame(
        [(h["epoch"], h["train_loss"], h.get("test_loss")) for h in model.history],
        "epoch int, train_loss double, test_loss double",
    )
    last = model.history[-1]
    meta = _meta("classifier", CLASSIFIER_THRESHOLD)
    meta["metrics"] = {"train_loss": last["train_loss"], "test_loss": last.get("test_loss")}
    return scored, Bundle(meta, model, p.scaler, p.dictionary, history)


def fit_anomaly_model(p: Prepared, out: str) -> tuple[DataFrame, Bundle]:
    """The anomaly model of a prepared set, not yet saved, and its error on every bidder."""
    humans = p.short.where((F.col("split") == "train") & (F.col("label") == 0.0))
    model = fit_reconstruction(humans, k=BOTTLENECK, seed=SEED, padding=p.padding)
    errors = model.errors(p.short, len(FEATURES), padding=p.padding).select("bidder_id", "split", "label", "error")
    errors = store.write_table(errors, os.path.join(out, "errors"))
    return errors, Bundle(_meta("anomaly", ANOMALY_THRESHOLD) | {"bottleneck": BOTTLENECK}, model, p.scaler, p.dictionary)


def _fit_classifier(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, Prepared]:
    """Scores, losses per pass and the prepared set of a classifier that is now saved."""
    out = store.workspace(spark, "train_bot_classifier", dataset_key(tables_dir))
    prepared = prepare_sets(spark, tables_dir, out_dir=out)
    scored, bundle = fit_classifier(spark, prepared, out)
    save_bundle(spark, bundle_path(spark, tables_dir, "classifier"), bundle)
    return scored, bundle.history, prepared


def train_bot_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split, scale, oversample train bots, fit the classifier and score both splits.

    Saves the bundle (model, threshold 0.4, features, 500x8 shape, scaler,
    dictionary, per-pass losses) for batch scoring.
    """
    scored, _, _ = _fit_classifier(spark, tables_dir)
    return scored


def classifier_loss_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and test loss of the classifier after each pass over the train split."""
    _, history, _ = _fit_classifier(spark, tables_dir)
    return history


def train_anomaly_detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a 32-wide reconstruction on human train sequences; score every labelled bidder."""
    out = store.workspace(spark, "train_anomaly_detector", dataset_key(tables_dir))
    errors, bundle = fit_anomaly_model(prepare_sets(spark, tables_dir, out_dir=out), out)
    save_bundle(spark, bundle_path(spark, tables_dir, "anomaly"), bundle)
    return errors


def reconstruction_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked reconstruction error of every labelled sequence under the saved anomaly bundle."""
    bundle = _load_or_train(spark, tables_dir, "anomaly")
    built = labelled_set(spark, tables_dir)
    means, stds = prepare.scaler_arrays(bundle.scaler)
    short = built.sequences.select("bidder_id", "label", "seq_len", prepare.scaled_vector(means, stds).alias("features"))
    return bundle.model.errors(short, len(FEATURES), padding=prepare.scaled_padding(means, stds)).select(
        "bidder_id", "label", "seq_len", "error",
        (F.col("error") > F.lit(bundle.meta["threshold"])).cast("int").alias("predicted"),
    )


def _load_or_train(spark: SparkSession, tables_dir: str, kind: str) -> Bundle:
    """The saved bundle of this dataset, training it first when there is none."""
    path = bundle_path(spark, tables_dir, kind)
    try:
        return load_bundle(spark, path)
    except AnalysisException:
        if kind == "classifier":
            _fit_classifier(spark, tables_dir)
        else:
            train_anomaly_detector(spark, tables_dir)
        return load_bundle(spark, path)


def model_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the classifier bundle, restore it and report what came back.

    One row per restored item with whether scoring after the restore gives
    the same scores as the model that was saved.
    """
    scored, _, p = _fit_classifier(spark, tables_dir)
    bundle = load_bundle(spark, bundle_path(spark, tables_dir, "classifier"))
    rescored = bundle.model.score_column(p.short, padding=p.padding).select("bidder_id", F.col("score").alias("_restored"))
    diff = scored.join(rescored, "bidder_id").agg(F.max(F.abs(F.col("score") - F.col("_restored")))).first()[0]
    rows = [
        ("kind", str(bundle.meta["kind"])),
        ("threshold", str(bundle.meta["threshold"])),
        ("features", ",".join(bundle.meta["features"])),
        ("shape", "x".join(str(s) for s in bundle.meta["shape"])),
        ("scaler_rows", str(bundle.scaler.count())),
        ("dictionary_rows", str(bundle.dictionary.count())),
        ("history_rows", str(bundle.history.count() if bundle.history is not None else 0)),
        ("max_score_change_after_restore", repr(float(diff or 0.0))),
    ]
    return spark.createDataFrame(rows, "item string, value string")


def approx_minority_knn(spark: SparkSession, tables_dir: str, k: int = KNN_K) -> DataFrame:
    """Approximate nearest bots for large minorities: exact search in the nearest cells."""
    bots = _scaled_all(spark, tables_dir).where(F.col("label") == 1.0)
    points = bots.select(F.col("bidder_id").alias("id"), flatten_steps(F.col("seq")).alias("vec"))
    return prepare.approx_neighbours(points, k, seed=SEED)


def score_roster(spark: SparkSession, tables_dir: str, bundle: Bundle, out: str) -> DataFrame:
    """``bidder_id, seq_len, prediction`` of every scoring-roster bidder under a classifier bundle.

    Encodes with the bundle's dictionary, scales with its scaler, writes
    ``bidder_id,prediction`` as CSV under ``out`` (taking the place of earlier
    output) and prints the summary at the bundle's threshold.
    """
    seqs = sequences.scoring_sequences(read_bids(spark, tables_dir), read_test_roster(spark, tables_dir), bundle.dictionary)
    means, stds = prepare.scaler_arrays(bundle.scaler)
    short = seqs.select("bidder_id", "seq_len", prepare.scaled_vector(means, stds).alias("features"))
    preds = bundle.model.score_column(short, out="prediction", padding=prepare.scaled_padding(means, stds)).select("bidder_id", "seq_len", "prediction")
    table = store.write_table(preds, os.path.join(out, "table"))
    store.write_csv(table.select("bidder_id", "prediction"), os.path.join(out, "csv"))
    t = float(bundle.meta["threshold"])
    s = scores.summarize_predictions(table, [], t).first()
    store.report(
        "predictions: total %s, above %s %s, at or below %s %s, mean %s, max %s, min %s",
        s["total"], t, s["above"], t, s["at_or_below"], s["mean_score"], s["max_score"], s["min_score"],
    )
    return table


def batch_bot_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every scoring-roster bidder with the saved classifier bundle, training it first if there is none."""
    bundle = _load_or_train(spark, tables_dir, "classifier")
    out = store.workspace(spark, "batch_bot_scoring", dataset_key(tables_dir))
    return score_roster(spark, tables_dir, bundle, out).select("bidder_id", "prediction")


def score_delivery(spark: SparkSession, delivered: Mapping[str, str], catalogue_dir: str) -> DataFrame:
    """From delivered CSV files to predictions: ingest, train, build sequences, score.

    ``delivered`` gives the files of ``bids``, ``train_roster`` and ``test_roster``;
    the tables they form become the newest of the catalogue, and the predictions are
    written beside them. See :func:`score_roster` for the result.
    """
    tables_dir = catalogue.ingest_delivery(spark, delivered, catalogue_dir)
    return score_roster(spark, tables_dir, _load_or_train(spark, tables_dir, "classifier"), os.path.join(catalogue_dir, "predictions"))
