"""Classification metrics as grouped aggregations.

Every metric here is computed from the four confusion counts of a group, so one
``groupBy(...).agg`` of four ``count_if`` gives all of them, with map-side partial
aggregation; groups can be runs, folds, steps or any mix (``by``). The positive class is
1 (illicit); a zero denominator gives 0 unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions import f1_expr, ratio
from txrisk.operators.scores import RUN_COLS, apply_threshold

TEST_STEPS = (35, 49)


def confusion_counts(df: DataFrame, by: Sequence[str], label_col: str = "label",
                     pred_col: str = "prediction", extra: Sequence[Column] = ()) -> DataFrame:
    """``n, tp, fp, fn, tn`` per group of ``by``, plus any ``extra`` aggregates of the same rows."""
    y, p = F.col(label_col), F.col(pred_col)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        *extra,
    )


def _c(name: str) -> Column:
    return F.col(name)


def hard_auc() -> Column:
    """ROC AUC of hard labels, ``(TPR + TNR) / 2``; null if a class is absent."""
    pos, neg = _c("tp") + _c("fn"), _c("tn") + _c("fp")
    return F.when((pos == 0) | (neg == 0), F.lit(None).cast("double")).otherwise(
        (_c("tp") / pos + _c("tn") / neg) / 2.0)


def macro_f1() -> Column:
    """Mean F1 over the classes that occur in labels or predictions."""
    f1_1 = f1_expr(_c("tp"), _c("fp"), _c("fn"))
    f1_0 = f1_expr(_c("tn"), _c("fn"), _c("fp"))
    has1 = ((_c("tp") + _c("fn") + _c("fp")) > 0).cast("int")
    has0 = ((_c("tn") + _c("fp") + _c("fn")) > 0).cast("int")
    total = f1_1 * has1 + f1_0 * has0
    return ratio(total, has1 + has0)


def binary_metrics(counts: DataFrame, null_when_empty: bool = False) -> DataFrame:
    """Add precision, recall, f1, accuracy (micro-F1), macro-F1 and hard-label AUC."""
    def guard(c: Column) -> Column:
        if not null_when_empty:
            return c
        return F.when(_c("n") == 0, F.lit(None).cast("double")).otherwise(c)

    return counts.select(
        "*",
        guard(ratio(_c("tp"), _c("tp") + _c("fp"))).alias("precision"),
        guard(ratio(_c("tp"), _c("tp") + _c("fn"))).alias("recall"),
        guard(f1_expr("tp", "fp", "fn")).alias("f1"),
        guard(ratio(_c("tp") + _c("tn"), _c("n"))).alias("accuracy"),
        guard(macro_f1()).alias("macro_f1"),
        hard_auc().alias("roc_auc"),
    )


def with_prediction(evaluated: DataFrame, threshold: float = 0.5, inclusive: bool = True) -> DataFrame:
    return apply_threshold(evaluated, threshold, inclusive)


def model_scores(evaluated: DataFrame, by: Sequence[str] = RUN_COLS, threshold: float = 0.5) -> DataFrame:
    """Overall metrics of each group's hard predictions at ``score >= threshold``."""
    m = binary_metrics(confusion_counts(with_prediction(evaluated, threshold), by))
    return m.select(*by, "n", "accuracy", "precision", "recall", "f1",
                    F.col("accuracy").alias("micro_f1"), "macro_f1", "roc_auc")


def confusion_matrix(evaluated: DataFrame, by: Sequence[str] = RUN_COLS, threshold: float = 0.5) -> DataFrame:
    """Four zero-filled cells per group: (label, prediction), count and share of the label's rows."""
    c = confusion_counts(with_prediction(evaluated, threshold), by)
    cells = F.array(
        F.struct(F.lit(0).alias("label"), F.lit(0).alias("prediction"), _c("tn").alias("n")),
        F.struct(F.lit(0).alias("label"), F.lit(1).alias("prediction"), _c("fp").alias("n")),
        F.struct(F.lit(1).alias("label"), F.lit(0).alias("prediction"), _c("fn").alias("n")),
        F.struct(F.lit(1).alias("label"), F.lit(1).alias("prediction"), _c("tp").alias("n")),
    )
    out = c.select(*by, (_c("tn") + _c("fp")).alias("_neg"), (_c("tp") + _c("fn")).alias("_pos"),
                   F.explode(cells).alias("cell"))
    support = F.when(_c("cell.label") == 1, _c("_pos")).otherwise(_c("_neg"))
    return out.select(*by, _c("cell.label").alias("label"), _c("cell.prediction").alias("prediction"),
                      _c("cell.n").alias("n"), ratio(_c("cell.n"), support, zero=None).alias("share"))


def _class_rows(c: DataFrame, by: Sequence[str]) -> DataFrame:
    rows = F.array(
        F.struct(F.lit(0).alias("class"), ratio(_c("tn"), _c("tn") + _c("fn")).alias("precision"),
                 ratio(_c("tn"), _c("tn") + _c("fp")).alias("recall"),
                 f1_expr("tn", "fn", "fp").alias("f1"), (_c("tn") + _c("fp")).alias("support")),
        F.struct(F.lit(1).alias("class"), ratio(_c("tp"), _c("tp") + _c("fp")).alias("precision"),
                 ratio(_c("tp"), _c("tp") + _c("fn")).alias("recall"),
                 f1_expr("tp", "fp", "fn").alias("f1"), (_c("tp") + _c("fn")).alias("support")),
    )
    return c.select(*by, F.explode(rows).alias("r")).select(*by, "r.*")


def per_class_metrics(evaluated: DataFrame, by: Sequence[str] = RUN_COLS, threshold: float = 0.5) -> DataFrame:
    """Precision, recall, F1 and support of classes 0 and 1, each taken as positive."""
    return _class_rows(confusion_counts(with_prediction(evaluated, threshold), by), by)


def classification_report(evaluated: DataFrame, by: Sequence[str] = RUN_COLS) -> DataFrame:
    """Per-class rows '0' and '1', then 'accuracy', 'macro avg' and 'weighted avg'.

    Predictions are the argmax of ``[1 - score, score]`` with class 0 on a tie, that is
    ``score > 0.5``.
    """
    c = confusion_counts(apply_threshold(evaluated, 0.5, inclusive=False), by)
    p0, r0, f0 = ratio(_c("tn"), _c("tn") + _c("fn")), ratio(_c("tn"), _c("tn") + _c("fp")), f1_expr("tn", "fn", "fp")
    p1, r1, f1 = ratio(_c("tp"), _c("tp") + _c("fp")), ratio(_c("tp"), _c("tp") + _c("fn")), f1_expr("tp", "fp", "fn")
    s0, s1 = _c("tn") + _c("fp"), _c("tp") + _c("fn")
    null = F.lit(None).cast("double")

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))

    def wavg(a, b):
        return ratio(a * s0 + b * s1, _c("n"))

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", null, null, ratio(_c("tp") + _c("tn"), _c("n")), _c("n")),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, _c("n")),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), _c("n")),
    )
    return c.select(*by, F.explode(rows).alias("r")).select(*by, "r.*")


def _true_probability(clip_hi: float) -> Column:
    p = F.when(_c("label") == 1, _c("score")).otherwise(1.0 - _c("score"))
    return F.least(F.greatest(p, F.lit(1e-15)), F.lit(clip_hi))


def log_loss(evaluated: DataFrame, by: Sequence[str] = RUN_COLS) -> DataFrame:
    """Mean ``-ln p(true label)`` with p clipped to [1e-15, 1 - 1e-15]."""
    return evaluated.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), mean_log_loss().alias("log_loss"))


def mean_log_loss() -> Column:
    """Aggregate: mean ``-ln p(true label)`` of ``score`` and ``label``, p clipped as in ``log_loss``."""
    return F.avg(-F.log(_true_probability(1 - 1e-15)))


def focal_loss(evaluated: DataFrame, by: Sequence[str] = RUN_COLS, alpha: float = 0.25,
               gamma: float = 2.0) -> DataFrame:
    """Mean focal loss ``-α_t (1 - p_t)^γ ln p_t`` and mean cross-entropy ``-ln p_t``.

    ``p_t`` is clipped to [1e-15, 1]; ``α_t`` is ``alpha`` for label 1, ``1 - alpha`` for 0.
    """
    pt = _true_probability(1.0)
    at = F.when(_c("label") == 1, F.lit(alpha)).otherwise(F.lit(1.0 - alpha))
    return evaluated.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(-at * F.pow(1.0 - pt, gamma) * F.log(pt)).alias("focal_loss"),
        F.avg(-F.log(pt)).alias("cross_entropy"),
    )


def step_spine(groups: DataFrame, first: int = TEST_STEPS[0], last: int = TEST_STEPS[1],
               step_col: str = "time_step") -> DataFrame:
    """Every group crossed with steps first..last, generated by ``explode`` (no join)."""
    return groups.withColumn(step_col, F.explode(F.sequence(F.lit(first), F.lit(last))))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    r = right.select(*[F.col(k).alias("_r_" + k) for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col("_r_" + k))
    return left.join(r, cond, how).drop(*["_r_" + k for k in keys])


def score_per_step(evaluated: DataFrame, runs: DataFrame, by: Sequence[str] = RUN_COLS,
                   first: int = TEST_STEPS[0], last: int = TEST_STEPS[1], threshold: float = 0.5) -> DataFrame:
    """Per run and every step first..last: n, n_illicit, precision, recall, f1, hard AUC.

    ``runs`` lists the groups to report (one row each). Steps without rows have n = 0
    and null metrics.
    """
    in_range = evaluated.filter(F.col("time_step").between(first, last))
    counts = binary_metrics(confusion_counts(with_prediction(in_range, threshold), list(by) + ["time_step"]),
                            null_when_empty=True)
    spine = step_spine(runs.select(*by).distinct(), first, last)
    out = _null_safe_join(spine, counts, list(by) + ["time_step"])
    return out.select(*by, "time_step",
                      F.coalesce(_c("n"), F.lit(0)).alias("n"),
                      F.coalesce(_c("tp") + _c("fn"), F.lit(0)).alias("n_illicit"),
                      "precision", "recall", "f1", "roc_auc")


def f1_per_run_step(evaluated: DataFrame, by: Sequence[str] = RUN_COLS, first: int = TEST_STEPS[0],
                    last: int = TEST_STEPS[1], threshold: float = 0.5) -> DataFrame:
    in_range = evaluated.filter(F.col("time_step").between(first, last))
    c = confusion_counts(with_prediction(in_range, threshold), list(by) + ["time_step"])
    return c.select(*by, "time_step", f1_expr("tp", "fp", "fn").alias("f1"))


def score_mean_std_per_step(evaluated: DataFrame, runs: DataFrame, group: Sequence[str] = ("model", "level"),
                            first: int = TEST_STEPS[0], last: int = TEST_STEPS[1]) -> DataFrame:
    """Mean and population std of per-run F1 in each step, across a group's runs."""
    g = list(group)
    per = f1_per_run_step(evaluated, RUN_COLS, first, last)
    agg = per.groupBy(*g, "time_step").agg(F.count(F.lit(1)).alias("n_runs"),
                                           F.avg("f1").alias("f1_mean"),
                                           F.stddev_pop("f1").alias("f1_std"))
    spine = step_spine(runs.select(*g).distinct(), first, last)
    out = _null_safe_join(spine, agg, g + ["time_step"])
    return out.select(*g, "time_step", F.coalesce(_c("n_runs"), F.lit(0)).alias("n_runs"), "f1_mean", "f1_std")


def performance_vs_volume(evaluated: DataFrame, runs: DataFrame, labelled: DataFrame,
                          group: Sequence[str] = ("model", "level"), first: int = TEST_STEPS[0],
                          last: int = TEST_STEPS[1]) -> DataFrame:
    """Mean F1 ± population std across runs per step, beside the step's illicit count."""
    band = score_mean_std_per_step(evaluated, runs, group, first, last)
    illicit = (labelled.filter(F.col("time_step").between(first, last) & (F.col("label") == 1))
               .groupBy("time_step").agg(F.count(F.lit(1)).alias("n_illicit")))
    # One row per step of the test period: a table of at most (last - first + 1) rows.
    out = band.join(F.broadcast(illicit), "time_step", "left")
    return out.select(*group, "time_step", "f1_mean", "f1_std",
                      (_c("f1_mean") - _c("f1_std")).alias("lower"),
                      (_c("f1_mean") + _c("f1_std")).alias("upper"),
                      F.coalesce(_c("n_illicit"), F.lit(0)).alias("n_illicit"))


def score_by_contamination(evaluated: DataFrame, runs: DataFrame, model: str = "outlier",
                           levels: Sequence[float] | None = None, first: int = TEST_STEPS[0],
                           last: int = TEST_STEPS[1]) -> DataFrame:
    """Per contamination level of a hard-label model: n, precision, recall, f1 per step."""
    keep = F.col("model") == model
    if levels is not None:
        keep = keep & F.col("level").isin(*levels)
    rows = evaluated.filter(keep & F.col("time_step").between(first, last))
    by = ["level", "model", "time_step"]
    m = binary_metrics(confusion_counts(with_prediction(rows), by), null_when_empty=True)
    spine = step_spine(runs.filter(keep).select("level", "model").distinct(), first, last)
    out = _null_safe_join(spine, m, by)
    return out.select(*by, F.coalesce(_c("n"), F.lit(0)).alias("n"), "precision", "recall", "f1")


def cv_summary(evaluated: DataFrame, group: Sequence[str] = ("model", "level"), threshold: float = 0.5) -> DataFrame:
    """Mean and population std of F1 and accuracy across each group's runs."""
    per = binary_metrics(confusion_counts(with_prediction(evaluated, threshold), RUN_COLS))
    return per.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("f1").alias("f1_mean"), F.stddev_pop("f1").alias("f1_std"),
        F.avg("accuracy").alias("accuracy_mean"), F.stddev_pop("accuracy").alias("accuracy_std"),
    )
