"""Jobs over the score log: decisions, losses, sweeps, reports and drift.

Each job takes a Spark session and the folder holding the tables. The SQL
constants state the same results in portable SQL over views named after the
tables; the test suite checks the jobs against them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidseq.operators import scores
from bidseq.sources import store
from bidseq.sources.tables import read_score_log, read_test_roster


def latest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One logged score per run, model and bidder; retried writes dropped."""
    return scores.latest_scores(read_score_log(spark, tables_dir))


LATEST_SCORES_SQL = """
SELECT run_id, model, bidder_id,
       arg_min(score_id, (scored_at, score_id)) AS score_id,
       arg_min(split, (scored_at, score_id)) AS split,
       arg_min(label, (scored_at, score_id)) AS label,
       arg_min(score, (scored_at, score_id)) AS score,
       min(scored_at) AS scored_at,
       CAST(count(*) AS INTEGER) AS writes
FROM score_log GROUP BY run_id, model, bidder_id
"""


def apply_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bot/human decision for each logged score at its model's threshold."""
    return scores.apply_threshold(read_score_log(spark, tables_dir))


_COLLAPSED = "(SELECT DISTINCT run_id, model, bidder_id, split, label, score FROM score_log)"
_THRESHOLD = "CAST(CASE model WHEN 'classifier' THEN 0.4 WHEN 'anomaly' THEN 0.7 END AS DOUBLE)"
_VALID = "(score IS NOT NULL AND NOT isnan(score))"

APPLY_THRESHOLD_SQL = f"""
SELECT run_id, model, bidder_id, split, label, score, {_THRESHOLD} AS threshold,
       CAST(CASE WHEN {_VALID} AND score > {_THRESHOLD} THEN 1 ELSE 0 END AS INTEGER) AS predicted
FROM {_COLLAPSED}
"""


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean binary cross-entropy of classifier scores per run and split."""
    return scores.log_loss(read_score_log(spark, tables_dir))


_BCE = (
    "-(label * greatest(ln(score), -100) + (1 - label) * greatest(ln(1 - score), -100))"
)
_CLASSIFIER_ROWS = f"""
(SELECT * FROM {_COLLAPSED}
 WHERE model = 'classifier' AND split IN ('train', 'test')
   AND {_VALID} AND label IS NOT NULL)
"""

LOG_LOSS_SQL = f"""
SELECT run_id, split, count(*) AS n, avg({_BCE}) AS log_loss
FROM {_CLASSIFIER_ROWS} GROUP BY run_id, split
"""


def focal_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean focal loss (alpha 0.75, gamma 2) of classifier scores per run and split."""
    return scores.focal_loss_by_split(read_score_log(spark, tables_dir))


FOCAL_LOSS_SQL = f"""
SELECT run_id, split, count(*) AS n,
       avg(0.75 * pow(1 - exp(-({_BCE})), 2) * ({_BCE})) AS focal_loss
FROM {_CLASSIFIER_ROWS} GROUP BY run_id, split
"""


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of labelled bidders whose score above 0.5 matches the label."""
    return scores.accuracy(read_score_log(spark, tables_dir))


ACCURACY_SQL = f"""
SELECT run_id, split, count(*) AS n,
       avg(CASE WHEN (CASE WHEN {_VALID} AND score > 0.5 THEN 1.0 ELSE 0.0 END) = label
                THEN 1.0 ELSE 0.0 END) AS accuracy
FROM {_COLLAPSED}
WHERE model = 'classifier' AND split IN ('train', 'test') AND label IS NOT NULL
GROUP BY run_id, split
"""


def overfit_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test focal-loss gap per run with a verdict."""
    return scores.overfit_gap(read_score_log(spark, tables_dir))


OVERFIT_GAP_SQL = f"""
WITH f AS ({FOCAL_LOSS_SQL}),
runs AS (SELECT DISTINCT run_id FROM score_log),
p AS (SELECT r.run_id,
             max(CASE WHEN f.split = 'train' THEN f.focal_loss END) AS train_loss,
             max(CASE WHEN f.split = 'test' THEN f.focal_loss END) AS test_loss
      FROM runs r LEFT JOIN f ON r.run_id = f.run_id GROUP BY r.run_id)
SELECT run_id, train_loss, test_loss, abs(train_loss - test_loss) AS gap,
       CASE WHEN abs(train_loss - test_loss) IS NULL THEN NULL
            WHEN abs(train_loss - test_loss) < 0.05 THEN 'none'
            WHEN abs(train_loss - test_loss) < 0.15 THEN 'slight'
            ELSE 'overfit' END AS verdict
FROM p
"""


def _sweep_sql(model: str, thresholds: str) -> str:
    return f"""
WITH r AS (SELECT * FROM {_COLLAPSED} WHERE model = '{model}' AND split = 'test'),
g AS (SELECT r.*, t.threshold FROM r, (SELECT unnest([{thresholds}]) AS threshold) t),
c AS (SELECT run_id, threshold,
             count(*) FILTER (WHERE {_VALID} AND score > threshold AND label = 1.0) AS tp,
             count(*) FILTER (WHERE {_VALID} AND score > threshold AND label IS DISTINCT FROM 1.0) AS fp,
             count(*) FILTER (WHERE NOT ({_VALID} AND score > threshold) AND label = 1.0) AS fn
      FROM g GROUP BY run_id, threshold),
m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
                CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT run_id, threshold, tp, fp, fn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bot precision, recall and F1 of test classifier scores at 0.3 to 0.7."""
    return scores.threshold_sweep(read_score_log(spark, tables_dir))


THRESHOLD_SWEEP_SQL = _sweep_sql("classifier", "0.3::DOUBLE, 0.4, 0.5, 0.6, 0.7")


def error_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bot precision, recall and F1 of test anomaly errors at 0.5 to 1.5."""
    return scores.threshold_sweep(
        read_score_log(spark, tables_dir), "anomaly", scores.ERROR_SWEEP_THRESHOLDS
    )


ERROR_THRESHOLD_SWEEP_SQL = _sweep_sql("anomaly", "0.5::DOUBLE, 0.7, 0.9, 1.1, 1.3, 1.5")


def model_comparison_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split bot metrics and accuracy per model and run at each model's threshold."""
    return scores.model_comparison(read_score_log(spark, tables_dir))


_DECIDED = f"""
(SELECT *, {_THRESHOLD} AS threshold,
        CASE WHEN {_VALID} AND score > {_THRESHOLD} THEN 1 ELSE 0 END AS predicted
 FROM {_COLLAPSED} WHERE split = 'test')
"""
_CONFUSION = f"""
(SELECT run_id, model, threshold, count(*) AS support,
        count(*) FILTER (WHERE predicted = 1 AND label = 1.0) AS tp,
        count(*) FILTER (WHERE predicted = 1 AND label IS DISTINCT FROM 1.0) AS fp,
        count(*) FILTER (WHERE predicted = 0 AND label = 1.0) AS fn,
        count(*) FILTER (WHERE predicted = 0 AND label IS DISTINCT FROM 1.0) AS tn
 FROM {_DECIDED} GROUP BY run_id, model, threshold)
"""

MODEL_COMPARISON_REPORT_SQL = f"""
WITH c AS {_CONFUSION},
m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
                CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT run_id, model, threshold, support, tp, fp, fn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       CASE WHEN support = 0 THEN 0.0 ELSE (tp + tn) / support END AS accuracy
FROM m
"""


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    return scores.classification_report(read_score_log(spark, tables_dir))


CLASSIFICATION_REPORT_SQL = f"""
WITH c AS {_CONFUSION},
m AS (SELECT *,
        CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS bp,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS br,
        CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS hp,
        CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS hr,
        tp + fn AS nb, tn + fp AS nh FROM c),
f AS (SELECT *,
        CASE WHEN bp + br = 0 THEN 0.0 ELSE 2 * bp * br / (bp + br) END AS bf,
        CASE WHEN hp + hr = 0 THEN 0.0 ELSE 2 * hp * hr / (hp + hr) END AS hf FROM m)
SELECT run_id, model, 'Human' AS row_name, hp AS precision, hr AS recall, hf AS f1, nh AS support FROM f
UNION ALL SELECT run_id, model, 'Bot', bp, br, bf, nb FROM f
UNION ALL SELECT run_id, model, 'accuracy', NULL, NULL,
       CASE WHEN support = 0 THEN 0.0 ELSE (tp + tn) / support END, support FROM f
UNION ALL SELECT run_id, model, 'macro avg', (hp + bp) / 2, (hr + br) / 2, (hf + bf) / 2, support FROM f
UNION ALL SELECT run_id, model, 'weighted avg',
       CASE WHEN support = 0 THEN 0.0 ELSE (hp * nh + bp * nb) / support END,
       CASE WHEN support = 0 THEN 0.0 ELSE (hr * nh + br * nb) / support END,
       CASE WHEN support = 0 THEN 0.0 ELSE (hf * nh + bf * nb) / support END, support FROM f
"""


def error_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population std of test anomaly errors per class; bot/human ratio."""
    return scores.error_separation(read_score_log(spark, tables_dir))


_ERRORS = f"""
(SELECT * FROM {_COLLAPSED}
 WHERE model = 'anomaly' AND split = 'test' AND {_VALID} AND label IS NOT NULL)
"""

ERROR_SEPARATION_SQL = f"""
WITH c AS (SELECT run_id, label, count(*) AS n, avg(score) AS mean_error,
                  stddev_pop(score) AS std_error
           FROM {_ERRORS} GROUP BY run_id, label),
h AS (SELECT run_id, mean_error AS hm FROM c WHERE label = 0.0)
SELECT c.run_id, c.label, c.n, c.mean_error, c.std_error,
       CASE WHEN h.hm IS NULL OR h.hm = 0 THEN NULL ELSE c.mean_error / h.hm END AS ratio
FROM c LEFT JOIN h ON c.run_id = h.run_id
"""


def error_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty equal-width bins of test anomaly error per class over its own range."""
    return scores.error_histogram(read_score_log(spark, tables_dir))


ERROR_HISTOGRAM_SQL = f"""
WITH e AS {_ERRORS},
r0 AS (SELECT run_id, label, min(score) AS lo0, max(score) AS hi0 FROM e GROUP BY run_id, label),
r AS (SELECT run_id, label,
             CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
w AS (SELECT *, (hi - lo) / 50 AS w FROM r),
b AS (SELECT e.run_id, e.label,
             least(CAST(floor((e.score - w.lo) / w.w) AS INTEGER) + 1, 50) AS bin
      FROM e JOIN w ON e.run_id = w.run_id AND e.label = w.label),
cnt AS (SELECT run_id, label, bin, count(*) AS c FROM b GROUP BY ALL),
grid AS (SELECT w.*, CAST(g.bin AS INTEGER) AS bin FROM w, range(1, 51) g(bin))
SELECT grid.run_id, grid.label, grid.bin,
       grid.lo + (grid.bin - 1) * grid.w AS lower, grid.lo + grid.bin * grid.w AS upper,
       coalesce(cnt.c, 0) AS count
FROM grid LEFT JOIN cnt ON grid.run_id = cnt.run_id AND grid.label = cnt.label AND grid.bin = cnt.bin
"""


def prediction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served classifier predictions per run: counts around 0.4, mean, max, min."""
    return scores.prediction_summary(read_score_log(spark, tables_dir))


PREDICTION_SUMMARY_SQL = f"""
SELECT run_id, count(*) AS total,
       count(*) FILTER (WHERE NOT {_VALID}) AS invalid,
       count(*) FILTER (WHERE {_VALID} AND score > 0.4) AS above,
       count(*) FILTER (WHERE {_VALID} AND score <= 0.4) AS at_or_below,
       avg(CASE WHEN {_VALID} THEN score END) AS mean_score,
       max(CASE WHEN {_VALID} THEN score END) AS max_score,
       min(CASE WHEN {_VALID} THEN score END) AS min_score
FROM {_COLLAPSED} WHERE model = 'classifier' AND split = 'serve'
GROUP BY run_id
"""


def score_run_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score change and decision flips between the two runs, per model."""
    return scores.score_run_drift(read_score_log(spark, tables_dir))


SCORE_RUN_DRIFT_SQL = f"""
WITH v AS (SELECT * FROM {_COLLAPSED} WHERE {_VALID} AND run_id IN ('run-2026-11', 'run-2026-12')),
p AS (SELECT model, bidder_id,
             max(CASE WHEN run_id = 'run-2026-11' THEN score END) AS o,
             max(CASE WHEN run_id = 'run-2026-12' THEN score END) AS nw
      FROM v GROUP BY model, bidder_id)
SELECT model, count(*) AS bidders, avg(abs(nw - o)) AS mean_abs_change, avg(nw - o) AS mean_change,
       count(*) FILTER (WHERE (o > {_THRESHOLD}) <> (nw > {_THRESHOLD})) AS flipped
FROM p WHERE o IS NOT NULL AND nw IS NOT NULL GROUP BY model
"""


def prediction_export(spark: SparkSession, tables_dir: str, run_id: str = "run-2026-12") -> DataFrame:
    """Export one run's served predictions for the scoring roster as CSV.

    Writes ``bidder_id,prediction`` with a header (replacing earlier output),
    prints the summary at the 0.4 threshold and returns the written rows.
    """
    preds = scores.run_predictions(
        read_score_log(spark, tables_dir), read_test_roster(spark, tables_dir), run_id
    )
    out = store.workspace(spark, "prediction_export", run_id)
    table = store.write_table(preds, os.path.join(out, "table"))
    store.write_csv(table, os.path.join(out, "csv"))
    s = scores.summarize_predictions(table, [], 0.4).first()
    store.report(
        "predictions: total %s, above 0.4 %s, at or below 0.4 %s, invalid %s, mean %s, max %s, min %s",
        s["total"], s["above"], s["at_or_below"], s["invalid"], s["mean_score"], s["max_score"], s["min_score"],
    )
    return table.select("bidder_id", F.col("prediction").cast("double").alias("prediction"))


PREDICTION_EXPORT_SQL = """
WITH ids AS (SELECT DISTINCT bidder_id FROM test_roster),
s AS (SELECT bidder_id, arg_min(score, (scored_at, score_id)) AS prediction
      FROM score_log WHERE run_id = 'run-2026-12' AND model = 'classifier' AND split = 'serve'
      GROUP BY bidder_id)
SELECT ids.bidder_id, s.prediction FROM ids LEFT JOIN s ON ids.bidder_id = s.bidder_id
"""


def labelling_queue(spark: SparkSession, tables_dir: str, run_id: str = "run-2026-12", k: int = 500) -> DataFrame:
    """The unlabelled bidders that the classifier is least sure about, to be labelled by hand next."""
    return scores.labelling_queue(read_score_log(spark, tables_dir), run_id, k)


LABELLING_QUEUE_SQL = f"""
WITH w AS ({LATEST_SCORES_SQL}),
d AS (SELECT bidder_id, score, abs(score - 0.4::DOUBLE) AS doubt FROM w
      WHERE run_id = 'run-2026-12' AND model = 'classifier' AND split = 'serve' AND {_VALID})
SELECT CAST(row_number() OVER (ORDER BY doubt, bidder_id) AS INTEGER) AS rank, bidder_id, score, doubt
FROM d ORDER BY rank LIMIT 500
"""
