"""Loading the original comma-separated files into the tables that every other job reads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from txrisk.plans import common, preparation
from txrisk.sources import sinks, source_lines
from txrisk.sources.store import store_tables

COLUMNS = ["line_id", "file", "status", "id", "time_step", "features", "class", "txId2"]


def load_lines(lines: DataFrame, target: str) -> DataFrame:
    """Write the tables of ``lines`` (``line_id, file, text``) to the new folder ``target``.

    Other jobs can take ``target`` as their folder of tables. Its ``malformed`` folder holds
    damaged lines with their full text. Each line is parsed once; the tables come from the
    parsed rows in ``lines``. Returns one row per line.
    """
    spark = lines.sparkSession
    source_lines.parse_lines(lines).write.partitionBy("status").parquet(f"{target}/lines")
    parsed = spark.read.parquet(f"{target}/lines")
    for name, table in source_lines.as_tables(parsed).items():
        table.write.parquet(f"{target}/{name}.parquet")
    parsed.where("status = 'malformed'").select("line_id", "file", "text").write.parquet(f"{target}/malformed")
    return parsed.select(*COLUMNS)


def load_source_files(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Load a delivery whose lines are stored in the table ``raw_lines``."""
    lines = spark.read.parquet(f"{path}/raw_lines.parquet").select("line_id", "file", "text")
    return load_lines(lines, target or sinks.shared_folder(spark, f"txrisk/loads/{uuid.uuid4()}"))


def load_text_files(spark: SparkSession, features: str, classes: str, edges: str, target: str) -> DataFrame:
    """Load the three files themselves; each argument is a file or a folder of its parts."""
    return load_lines(source_lines.read_lines(spark, features, classes, edges), target)


def prepare_stored(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Store a delivery's tables by transaction id and prepare the labelled dataset from them.

    The rows are those of ``preparation.prepare_dataset``, but no step after the storing
    shuffles features. Every other job gains the same from ``stored:<store>`` as its folder.
    Without ``store`` the tables get a new name.
    """
    store = store or f"delivery_{uuid.uuid4().hex}"
    store_tables(spark, path, store)
    return preparation.prepare_dataset(spark, common.STORED + store)


LOAD_SOURCE_FILES_SQL = f"""
WITH f AS (
  SELECT *, string_split(text, ',') AS p FROM raw_lines
  WHERE NOT (file = 'classes' AND text = 'txId,class') AND NOT (file = 'edges' AND text = 'txId1,txId2')
),
v AS (
  SELECT *, TRY_CAST(p[1] AS BIGINT) AS v1, TRY_CAST(NULLIF(p[2], '') AS BIGINT) AS v2,
         list_transform(p[3:], lambda x: TRY_CAST(NULLIF(x, '') AS DOUBLE)) AS fs
  FROM f
),
j AS (
  SELECT *, regexp_full_match(p[1], '{source_lines.INTEGER}') AND v1 IS NOT NULL
    AND NOT regexp_matches(text, '["\\r\\n]') AND CASE file
      WHEN 'features' THEN len(p) = {2 + source_lines.N_FEATURES}
        AND (p[2] = '' OR regexp_full_match(p[2], '{source_lines.INTEGER}') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL)
        AND len(list_filter(p[3:], lambda x: x <> '' AND NOT (regexp_full_match(x, '{source_lines.NUMBER}')
                                           AND COALESCE(isfinite(TRY_CAST(x AS DOUBLE)), FALSE)))) = 0
      WHEN 'classes' THEN len(p) = 2
      WHEN 'edges' THEN len(p) = 2 AND (p[2] = '' OR regexp_full_match(p[2], '{source_lines.INTEGER}') AND v2 IS NOT NULL)
      ELSE FALSE END AS ok
  FROM v
)
SELECT line_id, file, CASE WHEN ok THEN 'loaded' ELSE 'malformed' END AS status, CASE WHEN ok THEN v1 END AS id,
       CASE WHEN ok AND file = 'features' THEN v2 END::INTEGER AS time_step,
       CASE WHEN ok AND file = 'features' THEN fs END AS features,
       CASE WHEN ok AND file = 'classes' THEN NULLIF(p[2], '') END AS class,
       CASE WHEN ok AND file = 'edges' THEN v2 END AS txId2
FROM j
"""
