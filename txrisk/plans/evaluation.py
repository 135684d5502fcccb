"""Evaluation jobs over the score log: hard-label metrics, per-step scores and curves.

Each job reads the score log, the feature table and the label table from one folder,
keeps the latest non-null score per (model, level, run, txId), pairs it with the
transaction's label and step, and reports per run (or per model and level). The
``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions import f1_expr, ratio
from txrisk.operators import curves, metrics, prepare, scores
from txrisk.operators.materialize import materialize
from txrisk.operators.ordering import null_safe_on
from txrisk.plans import common
from txrisk.plans.sql_views import EVALUATED_SQL, with_views
from txrisk.sources import sinks

RUN = scores.RUN_COLS

_STEPS = "steps AS (SELECT CAST(range AS INTEGER) AS time_step FROM range(35, 50))"

_STEP_COUNTS = """
sc AS (
  SELECT model, level, run, time_step, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp,
         COUNT(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
         COUNT(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn,
         COUNT(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn
  FROM ev WHERE time_step BETWEEN 35 AND 49 GROUP BY model, level, run, time_step
)"""

_SAME_RUN = "a.model = b.model AND a.level IS NOT DISTINCT FROM b.level AND a.run = b.run"


def score_per_step(spark: SparkSession, path: str) -> DataFrame:
    """Precision, recall, illicit F1 and hard-label AUC of every run in each test step 35..49."""
    t = common.tables(spark, path)
    return metrics.score_per_step(common.evaluated(t), common.runs(t))


SCORE_PER_STEP_SQL = with_views(EVALUATED_SQL + "," + _STEPS + "," + _STEP_COUNTS, f"""
SELECT a.model, a.level, a.run, s.time_step, COALESCE(b.n, 0) AS n, COALESCE(b.tp + b.fn, 0) AS n_illicit,
  CASE WHEN b.n IS NULL THEN NULL WHEN b.tp + b.fp = 0 THEN 0 ELSE b.tp / (b.tp + b.fp) END AS precision,
  CASE WHEN b.n IS NULL THEN NULL WHEN b.tp + b.fn = 0 THEN 0 ELSE b.tp / (b.tp + b.fn) END AS recall,
  CASE WHEN b.n IS NULL THEN NULL WHEN 2 * b.tp + b.fp + b.fn = 0 THEN 0
       ELSE 2 * b.tp / (2 * b.tp + b.fp + b.fn) END AS f1,
  CASE WHEN b.n IS NULL OR b.tp + b.fn = 0 OR b.tn + b.fp = 0 THEN NULL
       ELSE (b.tp / (b.tp + b.fn) + b.tn / (b.tn + b.fp)) / 2 END AS roc_auc
FROM runs a CROSS JOIN steps s
LEFT JOIN sc b ON {_SAME_RUN} AND b.time_step = s.time_step
""")


def align_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Every current score of a labelled transaction with its label and step."""
    t = common.tables(spark, path)
    return common.evaluated(t).select(*RUN, "txId", "time_step", "label", "score")


ALIGN_PREDICTIONS_SQL = with_views(EVALUATED_SQL, "SELECT model, level, run, txId, time_step, label, score FROM ev")


def apply_threshold(spark: SparkSession, path: str, threshold: float = 0.5, inclusive: bool = True) -> DataFrame:
    """Hard predictions of every current score at a threshold (inclusive by default)."""
    t = common.tables(spark, path)
    cur = common.current(t).select(*RUN, "txId", "score")
    return scores.apply_threshold(cur, threshold, inclusive)


APPLY_THRESHOLD_SQL = with_views(EVALUATED_SQL, """
SELECT model, level, run, txId, score, CAST(score >= 0.5 AS INTEGER) AS prediction FROM cur
""")


def argmax_label(spark: SparkSession, path: str) -> DataFrame:
    """Most probable class of ``[1 - score, score]`` per current score; class 0 wins a tie."""
    t = common.tables(spark, path)
    cur = common.current(t).select(*RUN, "txId", scores.two_class_probability().alias("probability"))
    return cur.withColumn("prediction", scores.argmax_label("probability"))


ARGMAX_LABEL_SQL = with_views(EVALUATED_SQL, """
SELECT model, level, run, txId, [1 - score, score] AS probability,
       CASE WHEN score > 1 - score THEN 1 ELSE 0 END AS prediction
FROM cur
""")


def model_scores(spark: SparkSession, path: str) -> DataFrame:
    """Accuracy, precision, recall, F1, micro/macro F1 and hard-label AUC of each run."""
    t = common.tables(spark, path)
    return metrics.model_scores(common.evaluated(t))


MODEL_SCORES_SQL = with_views(EVALUATED_SQL, """
SELECT model, level, run, n,
  (tp + tn) / n AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
  (tp + tn) / n AS micro_f1,
  ((CASE WHEN tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END)
   + (CASE WHEN tn + fp + fn > 0 THEN 2 * tn / (2 * tn + fp + fn) ELSE 0 END))
   / NULLIF((CASE WHEN tp + fp + fn > 0 THEN 1 ELSE 0 END) + (CASE WHEN tn + fp + fn > 0 THEN 1 ELSE 0 END), 0)
   AS macro_f1,
  CASE WHEN tp + fn = 0 OR tn + fp = 0 THEN NULL ELSE (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS roc_auc
FROM cnt
""")


def confusion_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Zero-filled confusion cells of each run at 0.5, with shares of each true class."""
    t = common.tables(spark, path)
    return metrics.confusion_matrix(common.evaluated(t))


CONFUSION_MATRIX_SQL = with_views(EVALUATED_SQL, """
SELECT model, level, run, label, prediction, n,
       CASE WHEN support = 0 THEN NULL ELSE n / support END AS share
FROM (
  SELECT model, level, run, 0 AS label, 0 AS prediction, tn AS n, tn + fp AS support FROM cnt
  UNION ALL SELECT model, level, run, 0, 1, fp, tn + fp FROM cnt
  UNION ALL SELECT model, level, run, 1, 0, fn, tp + fn FROM cnt
  UNION ALL SELECT model, level, run, 1, 1, tp, tp + fn FROM cnt
)
""")


def per_class_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Precision, recall, F1 and support of each class taken as positive, per run."""
    t = common.tables(spark, path)
    return metrics.per_class_metrics(common.evaluated(t))


PER_CLASS_METRICS_SQL = with_views(EVALUATED_SQL, """
SELECT model, level, run, 1 AS class,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
  tp + fn AS support
FROM cnt
UNION ALL
SELECT model, level, run, 0,
  CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END,
  CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END,
  CASE WHEN 2 * tn + fp + fn = 0 THEN 0 ELSE 2 * tn / (2 * tn + fp + fn) END,
  tn + fp
FROM cnt
""")


def _table(t) -> DataFrame:
    return curves.threshold_table(common.evaluated(t))


def roc_auc(spark: SparkSession, path: str) -> DataFrame:
    """Exact ROC AUC of each run's scores, ties counting one half."""
    t = common.tables(spark, path)
    return curves.roc_auc(_table(t))


ROC_AUC_SQL = with_views(EVALUATED_SQL, """
SELECT model, level, run, MAX(P) AS n_pos, MAX(N) AS n_neg,
  CASE WHEN MAX(P) = 0 OR MAX(N) = 0 THEN NULL
       ELSE SUM(neg * (tp - pos + pos / 2.0)) / (MAX(P) * MAX(N)) END AS roc_auc
FROM curve GROUP BY model, level, run
""")


def average_precision(spark: SparkSession, path: str) -> DataFrame:
    """Average precision of each run's scores (step sum of precision over recall gains)."""
    t = common.tables(spark, path)
    return curves.average_precision(_table(t))


AVERAGE_PRECISION_SQL = with_views(EVALUATED_SQL, """
SELECT model, level, run,
  CASE WHEN MAX(P) = 0 THEN NULL ELSE SUM(pos * tp / (tp + fp)) / MAX(P) END AS average_precision
FROM curve GROUP BY model, level, run
""")


def metrics_at_threshold(spark: SparkSession, path: str, threshold: float = 0.5) -> DataFrame:
    """Score AUC plus recall, precision, F1 and micro-F1 at a fixed threshold, per run."""
    t = common.tables(spark, path)
    # Both branches read the evaluated rows; clean the tables and join them once.
    ev = materialize(common.evaluated(t))
    hard = metrics.model_scores(ev, threshold=threshold)
    auc = curves.roc_auc(curves.threshold_table(ev)).select(
        *[F.col(k).alias("_a_" + k) for k in RUN], "roc_auc")
    cond = F.lit(True)
    for k in RUN:
        cond = cond & F.col(k).eqNullSafe(F.col("_a_" + k))
    j = hard.drop("roc_auc").join(auc, cond)
    return j.select(*RUN, F.lit(threshold).alias("threshold"), "roc_auc", "recall", "precision", "f1", "micro_f1")


METRICS_AT_THRESHOLD_SQL = with_views(EVALUATED_SQL + """,
auc AS (
  SELECT model, level, run,
    CASE WHEN MAX(P) = 0 OR MAX(N) = 0 THEN NULL
         ELSE SUM(neg * (tp - pos + pos / 2.0)) / (MAX(P) * MAX(N)) END AS roc_auc
  FROM curve GROUP BY model, level, run
)""", f"""
SELECT a.model, a.level, a.run, 0.5 AS threshold, b.roc_auc,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
  (tp + tn) / n AS micro_f1
FROM cnt a JOIN auc b ON {_SAME_RUN}
""")


def pr_curve(spark: SparkSession, path: str) -> DataFrame:
    """Precision, recall and F1 at every distinct score of each run."""
    t = common.tables(spark, path)
    return curves.pr_curve(_table(t))


PR_CURVE_SQL = with_views(EVALUATED_SQL, """
SELECT model, level, run, threshold, tp, fp, tp / (tp + fp) AS precision,
  CASE WHEN P = 0 THEN NULL ELSE tp / P END AS recall,
  CASE WHEN tp = 0 THEN 0 ELSE 2 * tp / (tp + fp + P) END AS f1
FROM curve
""")


def roc_curve(spark: SparkSession, path: str) -> DataFrame:
    """False and true positive rates at every distinct score, from the origin."""
    t = common.tables(spark, path)
    return curves.roc_curve(_table(t))


ROC_CURVE_SQL = with_views(EVALUATED_SQL, """
SELECT DISTINCT model, level, run, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM curve
UNION ALL
SELECT model, level, run, threshold, CASE WHEN N = 0 THEN NULL ELSE fp / N END,
       CASE WHEN P = 0 THEN NULL ELSE tp / P END FROM curve
""")


def best_threshold(spark: SparkSession, path: str) -> DataFrame:
    """Threshold with the highest illicit F1 per run; the lowest threshold wins a tie."""
    t = common.tables(spark, path)
    return curves.best_threshold(_table(t)).select(*RUN, "threshold", "f1", "precision", "recall")


_BEST = """,
f1s AS (SELECT *, CASE WHEN tp = 0 THEN 0 ELSE 2 * tp / (tp + fp + P) END AS f1 FROM curve),
best AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY model, level, run ORDER BY f1 DESC, threshold ASC) AS rk FROM f1s
  ) WHERE rk = 1
)"""

BEST_THRESHOLD_SQL = with_views(EVALUATED_SQL + _BEST, """
SELECT model, level, run, threshold, f1, tp / (tp + fp) AS precision,
       CASE WHEN P = 0 THEN NULL ELSE tp / P END AS recall
FROM best
""")


def tuned_evaluation(spark: SparkSession, path: str) -> DataFrame:
    """Metrics and confusion counts of each run at its best-F1 threshold."""
    t = common.tables(spark, path)
    return curves.tuned_evaluation(_table(t))


TUNED_EVALUATION_SQL = with_views(EVALUATED_SQL + _BEST + """,
auc AS (
  SELECT model, level, run,
    CASE WHEN MAX(P) = 0 OR MAX(N) = 0 THEN NULL
         ELSE SUM(neg * (tp - pos + pos / 2.0)) / (MAX(P) * MAX(N)) END AS roc_auc
  FROM curve GROUP BY model, level, run
)""", f"""
SELECT a.model, a.level, a.run, a.threshold, b.roc_auc, a.tp / (a.tp + a.fp) AS precision,
  CASE WHEN a.P = 0 THEN 0 ELSE a.tp / a.P END AS recall, a.f1,
  (a.tp + a.N - a.fp) / (a.P + a.N) AS micro_f1,
  a.tp, a.fp, a.P - a.tp AS fn, a.N - a.fp AS tn
FROM best a JOIN auc b ON {_SAME_RUN}
""")


def log_loss(spark: SparkSession, path: str) -> DataFrame:
    """Mean negative log-likelihood of the true label per run."""
    t = common.tables(spark, path)
    return metrics.log_loss(common.evaluated(t))


LOG_LOSS_SQL = with_views(EVALUATED_SQL, """
SELECT model, level, run, COUNT(*) AS n,
  AVG(-ln(LEAST(GREATEST(CASE WHEN label = 1 THEN score ELSE 1 - score END, 1e-15), 1 - 1e-15))) AS log_loss
FROM ev GROUP BY model, level, run
""")


def focal_loss(spark: SparkSession, path: str) -> DataFrame:
    """Mean focal loss (alpha 0.25, gamma 2) and mean cross-entropy per run."""
    t = common.tables(spark, path)
    return metrics.focal_loss(common.evaluated(t))


FOCAL_LOSS_SQL = with_views(EVALUATED_SQL + """,
pt AS (
  SELECT model, level, run, label,
         LEAST(GREATEST(CASE WHEN label = 1 THEN score ELSE 1 - score END, 1e-15), 1.0) AS p,
         CASE WHEN label = 1 THEN 0.25 ELSE 0.75 END AS a
  FROM ev
)""", """
SELECT model, level, run, COUNT(*) AS n, AVG(-a * pow(1 - p, 2) * ln(p)) AS focal_loss,
       AVG(-ln(p)) AS cross_entropy
FROM pt GROUP BY model, level, run
""")


def classification_report(spark: SparkSession, path: str) -> DataFrame:
    """Per-class, accuracy, macro and weighted rows per run, on argmax predictions."""
    t = common.tables(spark, path)
    return metrics.classification_report(common.evaluated(t))


CLASSIFICATION_REPORT_SQL = with_views(EVALUATED_SQL + """,
c2 AS (
  SELECT model, level, run, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE label = 1 AND score > 0.5) AS tp,
         COUNT(*) FILTER (WHERE label = 0 AND score > 0.5) AS fp,
         COUNT(*) FILTER (WHERE label = 1 AND score <= 0.5) AS fn,
         COUNT(*) FILTER (WHERE label = 0 AND score <= 0.5) AS tn
  FROM ev GROUP BY model, level, run
),
pc AS (
  SELECT model, level, run, n,
    CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
    CASE WHEN 2 * tn + fp + fn = 0 THEN 0 ELSE 2 * tn / (2 * tn + fp + fn) END AS f0,
    tn + fp AS s0,
    CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
    tp + fn AS s1, (tp + tn) / n AS acc
  FROM c2
)""", """
SELECT model, level, run, '0' AS row, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM pc
UNION ALL SELECT model, level, run, '1', p1, r1, f1, s1 FROM pc
UNION ALL SELECT model, level, run, 'accuracy', NULL, NULL, acc, n FROM pc
UNION ALL SELECT model, level, run, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM pc
UNION ALL SELECT model, level, run, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f0 * s0 + f1 * s1) / n, n FROM pc
""")


def score_mean_std_per_step(spark: SparkSession, path: str) -> DataFrame:
    """Mean and population std of per-run illicit F1 in each test step, per model and level."""
    t = common.tables(spark, path)
    return metrics.score_mean_std_per_step(common.evaluated(t), common.runs(t))


_F1_RUN_STEP = """,
rs AS (
  SELECT model, level, run, time_step,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
  FROM sc
),
band AS (
  SELECT model, level, time_step, COUNT(*) AS n_runs, AVG(f1) AS f1_mean, stddev_pop(f1) AS f1_std
  FROM rs GROUP BY model, level, time_step
),
groups AS (SELECT DISTINCT model, level FROM runs)"""

SCORE_MEAN_STD_PER_STEP_SQL = with_views(EVALUATED_SQL + "," + _STEPS + "," + _STEP_COUNTS + _F1_RUN_STEP, """
SELECT g.model, g.level, s.time_step, COALESCE(b.n_runs, 0) AS n_runs, b.f1_mean, b.f1_std
FROM groups g CROSS JOIN steps s
LEFT JOIN band b ON b.model = g.model AND b.level IS NOT DISTINCT FROM g.level AND b.time_step = s.time_step
""")


def performance_vs_volume(spark: SparkSession, path: str) -> DataFrame:
    """Mean F1 ± std across runs per model and test step, beside the step's illicit count."""
    t = common.tables(spark, path)
    # The labelled rows feed both the evaluated scores and the illicit counts; clean them once.
    lab = materialize(common.labelled(t))
    return metrics.performance_vs_volume(scores.evaluated_rows(common.current(t), lab), common.runs(t), lab)


PERFORMANCE_VS_VOLUME_SQL = with_views(EVALUATED_SQL + "," + _STEPS + "," + _STEP_COUNTS + _F1_RUN_STEP + """,
ill AS (SELECT time_step, COUNT(*) AS n_illicit FROM labelled WHERE label = 1 GROUP BY time_step)""", """
SELECT g.model, g.level, s.time_step, b.f1_mean, b.f1_std, b.f1_mean - b.f1_std AS lower,
       b.f1_mean + b.f1_std AS upper, COALESCE(i.n_illicit, 0) AS n_illicit
FROM groups g CROSS JOIN steps s
LEFT JOIN band b ON b.model = g.model AND b.level IS NOT DISTINCT FROM g.level AND b.time_step = s.time_step
LEFT JOIN ill i ON i.time_step = s.time_step
""")


def score_by_contamination(spark: SparkSession, path: str) -> DataFrame:
    """Illicit F1 per test step for each contamination level of the outlier model."""
    t = common.tables(spark, path)
    return metrics.score_by_contamination(common.evaluated(t), common.runs(t))


SCORE_BY_CONTAMINATION_SQL = with_views(EVALUATED_SQL + "," + _STEPS + """,
lv AS (SELECT DISTINCT level, model FROM runs WHERE model = 'outlier'),
oc AS (
  SELECT level, model, time_step, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp,
         COUNT(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
         COUNT(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn
  FROM ev WHERE model = 'outlier' AND time_step BETWEEN 35 AND 49 GROUP BY level, model, time_step
)""", """
SELECT l.level, l.model, s.time_step, COALESCE(o.n, 0) AS n,
  CASE WHEN o.n IS NULL THEN NULL WHEN o.tp + o.fp = 0 THEN 0 ELSE o.tp / (o.tp + o.fp) END AS precision,
  CASE WHEN o.n IS NULL THEN NULL WHEN o.tp + o.fn = 0 THEN 0 ELSE o.tp / (o.tp + o.fn) END AS recall,
  CASE WHEN o.n IS NULL THEN NULL WHEN 2 * o.tp + o.fp + o.fn = 0 THEN 0
       ELSE 2 * o.tp / (2 * o.tp + o.fp + o.fn) END AS f1
FROM lv l CROSS JOIN steps s
LEFT JOIN oc o ON o.level IS NOT DISTINCT FROM l.level AND o.model = l.model AND o.time_step = s.time_step
""")


def cv_summary(spark: SparkSession, path: str) -> DataFrame:
    """Mean and population std of illicit F1 and accuracy across each model's runs."""
    t = common.tables(spark, path)
    return metrics.cv_summary(common.evaluated(t))


CV_SUMMARY_SQL = with_views(EVALUATED_SQL + """,
pr AS (
  SELECT model, level, run,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
    (tp + tn) / n AS acc
  FROM cnt
)""", """
SELECT model, level, COUNT(*) AS n_runs, AVG(f1) AS f1_mean, stddev_pop(f1) AS f1_std,
       AVG(acc) AS accuracy_mean, stddev_pop(acc) AS accuracy_std
FROM pr GROUP BY model, level
""")


def multi_run_pr_summary(spark: SparkSession, path: str) -> DataFrame:
    """Mean average precision and mean best F1 across each model's runs."""
    t = common.tables(spark, path)
    return curves.multi_run_pr_summary(_table(t))


MULTI_RUN_PR_SUMMARY_SQL = with_views(EVALUATED_SQL + _BEST + """,
ap AS (
  SELECT model, level, run,
    CASE WHEN MAX(P) = 0 THEN NULL ELSE SUM(pos * tp / (tp + fp)) / MAX(P) END AS average_precision
  FROM curve GROUP BY model, level, run
)""", f"""
SELECT a.model, a.level, COUNT(*) AS n_runs, AVG(a.average_precision) AS ap_mean, AVG(b.f1) AS best_f1_mean
FROM ap a JOIN best b ON {_SAME_RUN}
GROUP BY a.model, a.level
""")


def per_class_curves(spark: SparkSession, path: str) -> DataFrame:
    """Per-class and micro-averaged PR/ROC points, plus the interpolated macro ROC."""
    t = common.tables(spark, path)
    return curves.per_class_report(common.evaluated(t))


def _report_json(evaluated: DataFrame) -> DataFrame:
    """Per run: log loss and the report, from one aggregation of the evaluated rows."""
    c = metrics.confusion_counts(scores.apply_threshold(evaluated, 0.5, inclusive=False), RUN,
                                 extra=[metrics.mean_log_loss().alias("log_loss")])
    col = F.col
    p0, r0 = ratio(col("tn"), col("tn") + col("fn")), ratio(col("tn"), col("tn") + col("fp"))
    p1, r1 = ratio(col("tp"), col("tp") + col("fp")), ratio(col("tp"), col("tp") + col("fn"))
    f0, f1 = f1_expr("tn", "fn", "fp"), f1_expr("tp", "fp", "fn")
    s0, s1, n = col("tn") + col("fp"), col("tp") + col("fn"), col("n")

    def entry(p, r, f, s):
        return F.struct(p.alias("precision"), r.alias("recall"), f.alias("f1-score"), s.alias("support"))

    def wavg(a, b):
        return (a * s0 + b * s1) / n

    report = F.struct(
        entry(p0, r0, f0, s0).alias("0"), entry(p1, r1, f1, s1).alias("1"),
        ((col("tp") + col("tn")) / n).alias("accuracy"),
        entry((p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n).alias("macro avg"),
        entry(wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n).alias("weighted avg"))
    return c.select(*RUN, "log_loss", F.to_json(report).alias("report"))


def run_reports(spark: SparkSession, path: str) -> DataFrame:
    """Per run: log loss and the classification report as a JSON document."""
    t = common.tables(spark, path)
    return _report_json(common.evaluated(t))


def write_report(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Write one JSON report file per run (a new version of ``folder``) and return the reports.

    Without ``folder`` the reports go under the shared checkpoint folder, one folder per
    input folder.
    """
    reports = run_reports(spark, path)
    if folder is None:
        tag = hashlib.sha1(path.encode()).hexdigest()[:12]
        folder = sinks.shared_folder(spark, f"txrisk/reports/{tag}")
    sinks.write_reports_json(reports, folder)
    return reports


def roc_auc_approx(spark: SparkSession, path: str) -> DataFrame:
    """Each run's ROC AUC from a histogram of its scores, within 0.2% of the exact value.
    Positive and negative counts are exact."""
    t = common.tables(spark, path)
    return curves.approximate_roc_auc(materialize(common.evaluated(t)))


def score_quantiles_approx(spark: SparkSession, path: str, accuracy: int = 10_000) -> DataFrame:
    """Deciles of each run's current scores by a mergeable quantile sketch.

    Each returned score occurs among the run's scores; its rank is within ``1/accuracy``
    of the target share.
    """
    t = common.tables(spark, path)
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    cur = common.current(t)
    agg = cur.groupBy(*RUN).agg(F.percentile_approx("score", qs, accuracy).alias("_qv"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_qv").alias("score"))
    return agg.select(*RUN, F.explode(pairs).alias("p")).select(*RUN, F.col("p.q").alias("q"),
                                                                F.col("p.score").alias("score"))


def threshold_backtest(spark: SparkSession, path: str) -> DataFrame:
    """How each run would have done with thresholds tuned on what was known at the time.

    Before every test step but the first, the threshold with the best illicit F1 on the
    earlier test steps is chosen, then measured on that step. Metrics are null for a step
    without rows or without earlier ones.
    """
    first, last = prepare.TRAIN_LAST_STEP + 1, prepare.TEST_LAST_STEP
    rows = materialize(common.in_steps(common.evaluated(common.tables(spark, path)), first, last))
    chosen = materialize(curves.thresholds_so_far(rows, range(first + 1, last + 1)))
    # One row per run and step.
    now = chosen.select(*[F.col(k).alias("_c_" + k) for k in [*RUN, "time_step"]], "threshold")
    judged = rows.join(F.broadcast(now), null_safe_on([*RUN, "time_step"], "_c_")).withColumn(
        "prediction", (F.col("score") >= F.col("threshold")).cast("int"))
    counts = metrics.confusion_counts(judged, [*RUN, "time_step"], extra=[F.count_if(F.col("label") == 1).alias("n_illicit")])
    counts = counts.select(*[F.col(k).alias("_n_" + k) for k in [*RUN, "time_step"]], "n", "n_illicit", "tp", "fp", "fn", "tn")
    every = chosen.join(counts, null_safe_on([*RUN, "time_step"], "_n_"), "left").na.fill(
        0, ["n", "n_illicit", "tp", "fp", "fn", "tn"])
    known = lambda name: F.when(F.col("threshold").isNotNull(), F.col(name)).alias(name)
    return metrics.binary_metrics(every, null_when_empty=True).select(
        *RUN, "time_step", "threshold", "n", "n_illicit", known("precision"), known("recall"), known("f1"))


THRESHOLD_BACKTEST_SQL = with_views(EVALUATED_SQL + """,
late AS (SELECT * FROM ev WHERE time_step BETWEEN 35 AND 49),
spine AS (SELECT * FROM (SELECT DISTINCT model, level, run FROM late), (SELECT unnest(range(36, 50))::INT AS s)),
points AS (SELECT model, level, run, s, score, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) AS k
           FROM late JOIN (SELECT unnest(range(36, 50))::INT AS s) ON time_step < s GROUP BY ALL),
sums AS (SELECT *, SUM(pos) OVER (r ORDER BY score DESC) AS hits, SUM(k) OVER (r ORDER BY score DESC) AS flagged,
                SUM(pos) OVER r AS illicit FROM points WINDOW r AS (PARTITION BY model, level, run, s)),
chosen AS (SELECT model, level, run, s, score AS threshold FROM sums
           QUALIFY ROW_NUMBER() OVER (PARTITION BY model, level, run, s ORDER BY 2 * hits / (flagged + illicit) DESC, score) = 1),
judged AS (
  SELECT a.model, a.level, a.run, a.s AS time_step, ANY_VALUE(c.threshold) AS threshold, COUNT(e.txId) AS n,
         COUNT(*) FILTER (WHERE e.label = 1) AS n_illicit,
         COUNT(*) FILTER (WHERE e.score >= c.threshold) AS flagged,
         COUNT(*) FILTER (WHERE e.label = 1 AND e.score >= c.threshold) AS hits
  FROM spine a
  LEFT JOIN chosen c ON c.model = a.model AND c.level IS NOT DISTINCT FROM a.level AND c.run = a.run AND c.s = a.s
  LEFT JOIN late e ON e.model = a.model AND e.level IS NOT DISTINCT FROM a.level AND e.run = a.run AND e.time_step = a.s
  GROUP BY a.model, a.level, a.run, a.s)""", """
SELECT model, level, run, time_step, threshold, n, n_illicit,
       CASE WHEN n > 0 AND threshold IS NOT NULL THEN COALESCE(hits / NULLIF(flagged, 0), 0) END AS precision,
       CASE WHEN n > 0 AND threshold IS NOT NULL THEN COALESCE(hits / NULLIF(n_illicit, 0), 0) END AS recall,
       CASE WHEN n > 0 AND threshold IS NOT NULL THEN COALESCE(2 * hits / NULLIF(flagged + n_illicit, 0), 0) END AS f1
FROM judged
""")
