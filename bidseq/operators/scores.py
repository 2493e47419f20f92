"""Evaluation and monitoring over a log of written model scores.

A score log has one row per written score: ``(score_id, run_id, model,
bidder_id, split, label, score, scored_at)``. A retried write repeats a score
with a new id and a later time, so every report first collapses the log to
one row per ``(run_id, model, bidder_id)``. Collapsing is an aggregate with
``min_by``, which combines map-side, never a window over a whole run.

Decisions are strict: a score predicts a bot when it is greater than the
threshold. A null or NaN score predicts a human (Spark orders NaN above every
number, so it is guarded explicitly).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidseq.functions.losses import binary_cross_entropy, focal_loss, safe_ratio
from bidseq.schema import ANOMALY_THRESHOLD, CLASSIFIER_THRESHOLD

LOG_COLUMNS = ["score_id", "run_id", "model", "bidder_id", "split", "label", "score", "scored_at"]
SWEEP_THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7)
ERROR_SWEEP_THRESHOLDS = (0.5, 0.7, 0.9, 1.1, 1.3, 1.5)


def model_threshold(model: Column | None = None) -> Column:
    model = F.col("model") if model is None else model
    return (
        F.when(model == F.lit("classifier"), F.lit(CLASSIFIER_THRESHOLD))
        .when(model == F.lit("anomaly"), F.lit(ANOMALY_THRESHOLD))
        .cast("double")
    )


def valid_score(score: Column | None = None) -> Column:
    score = F.col("score") if score is None else score
    return score.isNotNull() & ~F.isnan(score)


def decide(score: Column, threshold: Column) -> Column:
    """1 when the score is valid and strictly above the threshold, else 0."""
    return F.when(valid_score(score) & (score > threshold), F.lit(1)).otherwise(F.lit(0))


def latest_scores(log: DataFrame) -> DataFrame:
    """One row per (run_id, model, bidder_id): the earliest write, then the smallest id."""
    first = F.min_by(
        F.struct(*[F.col(c) for c in ["score_id", "split", "label", "score", "scored_at"]]),
        F.struct("scored_at", "score_id"),
    )
    return (
        log.groupBy("run_id", "model", "bidder_id")
        .agg(first.alias("_w"), F.count(F.lit(1)).cast("int").alias("writes"))
        .select(
            "run_id",
            "model",
            "bidder_id",
            "_w.score_id",
            "_w.split",
            "_w.label",
            "_w.score",
            "_w.scored_at",
            "writes",
        )
    )


def collapse_retries(log: DataFrame) -> DataFrame:
    """One row per (run_id, model, bidder_id) with its split, label and score."""
    return latest_scores(log).select("run_id", "model", "bidder_id", "split", "label", "score")


def apply_threshold(log: DataFrame) -> DataFrame:
    scores = collapse_retries(log).withColumn("threshold", model_threshold())
    return scores.withColumn("predicted", decide(F.col("score"), F.col("threshold")))


def _classifier_rows(log: DataFrame, splits: Sequence[str]) -> DataFrame:
    return collapse_retries(
        log.where((F.col("model") == "classifier") & F.col("split").isin(*splits))
    )


def log_loss(log: DataFrame) -> DataFrame:
    rows = _classifier_rows(log, ["train", "test"]).where(
        valid_score() & F.col("label").isNotNull()
    )
    return rows.groupBy("run_id", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(binary_cross_entropy(F.col("score"), F.col("label"))).alias("log_loss"),
    )


def focal_loss_by_split(log: DataFrame, alpha: float = 0.75, gamma: float = 2.0) -> DataFrame:
    rows = _classifier_rows(log, ["train", "test"]).where(
        valid_score() & F.col("label").isNotNull()
    )
    return rows.groupBy("run_id", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(focal_loss(F.col("score"), F.col("label"), alpha, gamma)).alias("focal_loss"),
    )


def accuracy(log: DataFrame, threshold: float = 0.5) -> DataFrame:
    rows = _classifier_rows(log, ["train", "test"]).where(F.col("label").isNotNull())
    pred = decide(F.col("score"), F.lit(threshold))
    return rows.groupBy("run_id", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((pred.cast("double") == F.col("label")).cast("double")).alias("accuracy"),
    )


def overfit_gap(log: DataFrame) -> DataFrame:
    """Train and test focal loss per run, their gap and a verdict."""
    losses = focal_loss_by_split(log)
    runs = log.select("run_id").distinct()
    per_run = losses.groupBy("run_id").agg(
        F.max(F.when(F.col("split") == "train", F.col("focal_loss"))).alias("train_loss"),
        F.max(F.when(F.col("split") == "test", F.col("focal_loss"))).alias("test_loss"),
    )
    gap = F.abs(F.col("train_loss") - F.col("test_loss"))
    return (
        runs.join(per_run, "run_id", "left")
        .withColumn("gap", gap)
        .withColumn(
            "verdict",
            F.when(F.col("gap").isNull(), F.lit(None).cast("string"))
            .when(F.col("gap") < 0.05, F.lit("none"))
            .when(F.col("gap") < 0.15, F.lit("slight"))
            .otherwise(F.lit("overfit")),
        )
        .select("run_id", "train_loss", "test_loss", "gap", "verdict")
    )


def confusion_counts(scored: DataFrame, group_cols: Sequence[str], pred: Column) -> DataFrame:
    """tp, fp, fn, tn and support per group, bots (label 1.0) positive."""
    is_bot = F.col("label") == F.lit(1.0)
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("support"),
        F.count_if((pred == 1) & is_bot).alias("tp"),
        F.count_if((pred == 1) & ~is_bot).alias("fp"),
        F.count_if((pred == 0) & is_bot).alias("fn"),
        F.count_if((pred == 0) & ~is_bot).alias("tn"),
    )


def with_bot_metrics(counts: DataFrame) -> DataFrame:
    p = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return (
        counts.withColumn("precision", p)
        .withColumn("recall", r)
        .withColumn("f1", safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    )


def threshold_sweep(
    log: DataFrame,
    model: str = "classifier",
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Bot precision, recall and F1 of test-split scores at each threshold."""
    rows = collapse_retries(log.where((F.col("model") == model) & (F.col("split") == "test")))
    grid = F.explode(F.array(*[F.lit(t).cast("double") for t in thresholds]))
    swept = rows.select("run_id", "label", "score", grid.alias("threshold"))
    counts = confusion_counts(swept, ["run_id", "threshold"], decide(F.col("score"), F.col("threshold")))
    return with_bot_metrics(counts).select(
        "run_id", "threshold", "tp", "fp", "fn", "precision", "recall", "f1"
    )


def model_comparison(log: DataFrame) -> DataFrame:
    """Bot metrics and accuracy of each model and run on the test split."""
    rows = apply_threshold(log.where(F.col("split") == "test"))
    counts = confusion_counts(rows, ["run_id", "model", "threshold"], F.col("predicted"))
    return with_bot_metrics(counts).select(
        "run_id",
        "model",
        "threshold",
        "support",
        "tp",
        "fp",
        "fn",
        "precision",
        "recall",
        "f1",
        safe_ratio(F.col("tp") + F.col("tn"), F.col("support")).alias("accuracy"),
    )


def classification_report(log: DataFrame) -> DataFrame:
    """Per-class rows, accuracy, macro and weighted means per run and model."""
    rows = apply_threshold(log.where(F.col("split") == "test"))
    c = confusion_counts(rows, ["run_id", "model"], F.col("predicted"))
    bot_p = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    bot_r = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    hum_p = safe_ratio(F.col("tn"), F.col("tn") + F.col("fn"))
    hum_r = safe_ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    m = (
        c.withColumn("bot_p", bot_p)
        .withColumn("bot_r", bot_r)
        .withColumn("bot_f", safe_ratio(2 * F.col("bot_p") * F.col("bot_r"), F.col("bot_p") + F.col("bot_r")))
        .withColumn("hum_p", hum_p)
        .withColumn("hum_r", hum_r)
        .withColumn("hum_f", safe_ratio(2 * F.col("hum_p") * F.col("hum_r"), F.col("hum_p") + F.col("hum_r")))
        .withColumn("n_bot", F.col("tp") + F.col("fn"))
        .withColumn("n_hum", F.col("tn") + F.col("fp"))
    )

    def weighted(h: str, b: str) -> Column:
        return safe_ratio(F.col(h) * F.col("n_hum") + F.col(b) * F.col("n_bot"), F.col("support"))

    def row(name: str, p: Column, r: Column, f: Column, support: Column) -> Column:
        return F.struct(
            F.lit(name).alias("row_name"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    none = F.lit(None).cast("double")
    report = F.array(
        row("Human", F.col("hum_p"), F.col("hum_r"), F.col("hum_f"), F.col("n_hum")),
        row("Bot", F.col("bot_p"), F.col("bot_r"), F.col("bot_f"), F.col("n_bot")),
        row("accuracy", none, none, safe_ratio(F.col("tp") + F.col("tn"), F.col("support")), F.col("support")),
        row(
            "macro avg",
            (F.col("hum_p") + F.col("bot_p")) / 2,
            (F.col("hum_r") + F.col("bot_r")) / 2,
            (F.col("hum_f") + F.col("bot_f")) / 2,
            F.col("support"),
        ),
        row(
            "weighted avg",
            weighted("hum_p", "bot_p"),
            weighted("hum_r", "bot_r"),
            weighted("hum_f", "bot_f"),
            F.col("support"),
        ),
    )
    return m.select("run_id", "model", F.explode(report).alias("_r")).select(
        "run_id", "model", "_r.*"
    )


def _anomaly_test_errors(log: DataFrame) -> DataFrame:
    rows = collapse_retries(log.where((F.col("model") == "anomaly") & (F.col("split") == "test")))
    return rows.where(valid_score() & F.col("label").isNotNull())


def error_separation(log: DataFrame) -> DataFrame:
    """Mean and population std of anomaly errors per class; bot/human ratio."""
    per_class = _anomaly_test_errors(log).groupBy("run_id", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("mean_error"),
        F.stddev_pop("score").alias("std_error"),
    )
    human_mean = F.max(F.when(F.col("label") == 0.0, F.col("mean_error"))).over(
        Window.partitionBy("run_id")
    )
    return per_class.withColumn(
        "ratio",
        F.when(human_mean != 0, F.col("mean_error") / human_mean),
    )


def error_histogram(log: DataFrame, bins: int = 50) -> DataFrame:
    """``bins`` equal-width bins of anomaly error per class over its own range."""
    errors = _anomaly_test_errors(log)
    ranges = errors.groupBy("run_id", "label").agg(
        F.min("score").alias("_lo0"), F.max("score").alias("_hi0")
    )
    degenerate = F.col("_lo0") == F.col("_hi0")
    ranges = ranges.select(
        "run_id",
        "label",
        F.when(degenerate, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(degenerate, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))
    # One row per (run, class); adaptive execution broadcasts it when it is small.
    binned = errors.join(ranges, ["run_id", "label"]).select(
        "run_id",
        "label",
        F.least(
            F.floor((F.col("score") - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins)
        ).alias("bin"),
    )
    counts = binned.groupBy("run_id", "label", "bin").count()
    grid = ranges.select(
        "run_id", "label", "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    return grid.join(counts, ["run_id", "label", "bin"], "left").select(
        "run_id",
        "label",
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce("count", F.lit(0).cast("long")).alias("count"),
    )


def prediction_summary(log: DataFrame, threshold: float = CLASSIFIER_THRESHOLD) -> DataFrame:
    """Served classifier predictions per run: above, at-or-below, invalid, mean, max, min."""
    rows = collapse_retries(
        log.where((F.col("model") == "classifier") & (F.col("split") == "serve"))
    )
    return summarize_predictions(rows.withColumnRenamed("score", "prediction"), ["run_id"], threshold)


def summarize_predictions(preds: DataFrame, group_cols: Sequence[str], threshold: float) -> DataFrame:
    ok = valid_score(F.col("prediction"))
    valid = F.when(ok, F.col("prediction"))
    grouped = preds.groupBy(*group_cols) if group_cols else preds.groupBy()
    return grouped.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~ok).alias("invalid"),
        F.count_if(ok & (F.col("prediction") > threshold)).alias("above"),
        F.count_if(ok & (F.col("prediction") <= threshold)).alias("at_or_below"),
        F.avg(valid).alias("mean_score"),
        F.max(valid).alias("max_score"),
        F.min(valid).alias("min_score"),
    )


def score_run_drift(log: DataFrame, old_run: str = "run-2026-11", new_run: str = "run-2026-12") -> DataFrame:
    """Score change and decision flips between two runs, per model."""
    rows = collapse_retries(log.where(F.col("run_id").isin(old_run, new_run))).where(valid_score())
    paired = rows.groupBy("model", "bidder_id").agg(
        F.max(F.when(F.col("run_id") == old_run, F.col("score"))).alias("_old"),
        F.max(F.when(F.col("run_id") == new_run, F.col("score"))).alias("_new"),
    ).where(F.col("_old").isNotNull() & F.col("_new").isNotNull())
    t = model_threshold()
    return paired.groupBy("model").agg(
        F.count(F.lit(1)).alias("bidders"),
        F.avg(F.abs(F.col("_new") - F.col("_old"))).alias("mean_abs_change"),
        F.avg(F.col("_new") - F.col("_old")).alias("mean_change"),
        F.count_if((F.col("_old") > t) != (F.col("_new") > t)).alias("flipped"),
    )


def run_predictions(log: DataFrame, roster: DataFrame, run_id: str) -> DataFrame:
    """One run's served classifier score for each distinct roster bidder (null if none)."""
    served = (
        log.where(
            (F.col("run_id") == run_id)
            & (F.col("model") == "classifier")
            & (F.col("split") == "serve")
        )
        .groupBy("bidder_id")
        .agg(F.min_by("score", F.struct("scored_at", "score_id")).alias("prediction"))
    )
    ids = roster.select("bidder_id").distinct()
    return ids.join(served, "bidder_id", "left")


def labelling_queue(log: DataFrame, run_id: str, k: int) -> DataFrame:
    """The ``k`` served classifier scores of a run that lie closest to the decision threshold."""
    served = (F.col("run_id") == run_id) & (F.col("model") == "classifier")
    rows = latest_scores(log.where(served)).where((F.col("split") == "serve") & valid_score())
    doubtful = rows.select("bidder_id", "score", F.abs(F.col("score") - F.lit(CLASSIFIER_THRESHOLD)).alias("doubt"))
    first = doubtful.orderBy("doubt", "bidder_id").limit(k)
    rank = F.row_number().over(Window.orderBy("doubt", "bidder_id"))  # over k rows
    return first.select(rank.alias("rank"), "bidder_id", "score", "doubt")
