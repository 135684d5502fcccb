"""Shared inputs of the jobs: cleaned transactions, labels and evaluated score rows.

Every job takes a SparkSession and the folder holding the tables, builds one lazy plan
and returns it; nothing is collected. Instead of a folder, ``stored:<name>`` names tables
that ``txrisk.sources.store`` keeps in the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import prepare, scores
from txrisk.sources.tables import StoredTables, Tables

STORED = "stored:"


def tables(spark: SparkSession, path: str) -> Tables:
    return StoredTables(spark, path.removeprefix(STORED)) if path.startswith(STORED) else Tables(spark, path)


def transactions(t: Tables, columns=None) -> DataFrame:
    """Cleaned transactions; ``columns`` names the few columns a job needs (all by default)."""
    return prepare.transactions(t.features(), keep=list(columns) if columns else None, by_id=t.by_id)


def prepared(t: Tables, columns=("id", "time_step")) -> DataFrame:
    """Transactions with ``class`` (0, 1, 2 or null)."""
    return prepare.attach_labels(transactions(t, columns), t.classes())


def labelled(t: Tables, columns=("id", "time_step")) -> DataFrame:
    """Transactions labelled 0 or 1: ``label`` plus ``columns``."""
    return prepare.labeled_only(prepared(t, columns))


def current(t: Tables) -> DataFrame:
    return scores.current_scores(t.scores())


def evaluated(t: Tables) -> DataFrame:
    """Current scores of labelled transactions: run keys, txId, score, time_step, label."""
    return scores.evaluated_rows(current(t), labelled(t))


def runs(t: Tables) -> DataFrame:
    """The runs of the score log that have at least one current score."""
    return current(t).select(*scores.RUN_COLS).distinct()


def model_matrix_rows(t: Tables) -> DataFrame:
    """Labelled transactions with all feature columns, for model fitting."""
    return prepare.labeled_only(prepare.attach_labels(transactions(t), t.classes()))


def in_steps(df: DataFrame, first: int, last: int) -> DataFrame:
    return df.filter(F.col("time_step").between(first, last))
