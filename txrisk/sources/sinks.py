"""Sinks: importance tables as CSV, classification reports as JSON, and the run store.

Writers never delete: each write of a versioned output goes to a new
``version=<n>`` folder under the given folder, and readers take the highest complete
version, so a rewrite replaces what readers see while earlier files stay untouched.
The run store is an idempotent append-only table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession, name: str) -> str:
    """A folder that later sessions find again: under ``spark.checkpoint.dir``, else next to
    the session's own checkpoint folder, else under the warehouse folder.

    Spark makes a new subfolder for the checkpoints of every session, so stored state must
    not go there.
    """
    session = spark.sparkContext.getCheckpointDir()
    base = (spark.conf.get("spark.checkpoint.dir", None) or (session and os.path.dirname(session.rstrip("/")))
            or spark.conf.get("spark.sql.warehouse.dir", None))
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{base.rstrip('/')}/{name}"


def _hadoop_fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` holds anything that readers see."""
    fs, path = _hadoop_fs(spark, folder)
    return fs.exists(path) and any(st.getPath().getName()[0] not in "_." for st in fs.listStatus(path))


def _versions(spark: SparkSession, folder: str) -> list[int]:
    fs, path = _hadoop_fs(spark, folder)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        done = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
        if name.startswith("version=") and name[8:].isdigit() and done:
            out.append(int(name[8:]))
    return sorted(out)


def _next_version(spark: SparkSession, folder: str) -> str:
    fs, path = _hadoop_fs(spark, folder)
    taken = []
    if fs.exists(path):
        taken = [int(st.getPath().getName()[8:]) for st in fs.listStatus(path)
                 if st.getPath().getName().startswith("version=") and st.getPath().getName()[8:].isdigit()]
    return os.path.join(folder, f"version={max(taken, default=0) + 1}")


def latest_version(spark: SparkSession, folder: str) -> str | None:
    v = _versions(spark, folder)
    return os.path.join(folder, f"version={v[-1]}") if v else None


def write_version(table: DataFrame, folder: str) -> str:
    """Parquet, as a new version of ``folder``."""
    target = _next_version(table.sparkSession, folder)
    table.write.mode("errorifexists").parquet(target)
    return target


def write_importance_csv(table: DataFrame, folder: str) -> str:
    """CSV with a header, one folder per ``model_id``, as a new version of ``folder``."""
    target = _next_version(table.sparkSession, folder)
    (table.repartition("model_id").write.mode("errorifexists").partitionBy("model_id")
     .option("header", True).csv(target))
    return target


def read_importance_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The latest version written by ``write_importance_csv``."""
    return spark.read.schema(schema).option("header", True).csv(latest_version(spark, folder))


def save_model_once(spark: SparkSession, folder: str, fit) -> None:
    """Save the model that ``fit()`` returns, unless ``folder`` has one. It is written beside
    the folder and then renamed, so a half-written model is never found."""
    fs, target = _hadoop_fs(spark, folder)
    if not fs.exists(target):
        _, part = _hadoop_fs(spark, f"{folder}-{uuid.uuid4().hex}")
        fit().write().save(part.toString())
        fs.rename(part, target)


def write_reports_json(reports: DataFrame, folder: str, key_cols=("model", "level", "run")) -> str:
    """One JSON document file per run key, as a new version of ``folder``."""
    keyed = reports.withColumn(
        "run_key", F.concat_ws("_", *[F.coalesce(F.col(k).cast("string"), F.lit("none")) for k in key_cols]))
    target = _next_version(reports.sparkSession, folder)
    keyed.repartition("run_key").write.mode("errorifexists").partitionBy("run_key").json(target)
    return target


def append_runs(runs: DataFrame, store: str) -> None:
    """Append run records to an append-only store partitioned by experiment.

    Records whose (experiment, run_id) is already stored are skipped, so logging the same
    runs again adds nothing.
    """
    spark = runs.sparkSession
    if exists(spark, store):
        runs = runs.join(spark.read.parquet(store).select("experiment", "run_id"), ["experiment", "run_id"], "left_anti")
    runs.write.mode("append").partitionBy("experiment").parquet(store)


def read_runs(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store)
