"""The score log: current scores, evaluated rows and hard predictions.

A model run is ``(model, level, run)``; ``level`` is null except for contamination runs
of the outlier model, and null matches null in every grouping and join here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_COLS = ["model", "level", "run"]
SCORE_KEY = RUN_COLS + ["txId"]


def current_scores(scores: DataFrame) -> DataFrame:
    """Per (model, level, run, txId), the latest non-null score and its time.

    A null score never replaces a real one. ``max_by`` keeps a fixed-width buffer, so
    this is a hash aggregation with map-side combining.
    """
    return (scores.filter(F.col("score").isNotNull())
            .groupBy(*SCORE_KEY)
            .agg(F.max_by("score", "scored_at").alias("score"),
                 F.max("scored_at").alias("scored_at")))


def evaluated_rows(current: DataFrame, labelled: DataFrame) -> DataFrame:
    """Current scores of transactions labelled 0 or 1, with their label and time step.

    ``labelled`` has one row per transaction (``id``, ``time_step``, ``label``).
    """
    lab = labelled.select(F.col("id").alias("txId"), "time_step", "label")
    return current.select(*SCORE_KEY, "score").join(lab, "txId")


def apply_threshold(scored: DataFrame, threshold: float = 0.5, inclusive: bool = True,
                    score_col: str = "score", name: str = "prediction") -> DataFrame:
    """Hard 0/1 prediction: ``score >= threshold`` (``>`` when not inclusive)."""
    s = F.col(score_col)
    hit = s >= threshold if inclusive else s > threshold
    return scored.withColumn(name, hit.cast("int"))


def two_class_probability(score_col: str = "score"):
    """``[1 - score, score]``: probabilities of classes 0 and 1."""
    s = F.col(score_col)
    return F.array(1.0 - s, s)


def argmax_label(prob_col: str = "probability"):
    """0-based index of the largest element; the lowest index wins a tie."""
    p = F.col(prob_col)
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")
