"""The original comma-separated files as text lines, parsed without stopping at a bad one.

There are three files: ``features`` has no header and 167 fields (id, time step, features),
``classes`` has ``txId,class`` and ``edges`` has ``txId1,txId2``. Every comma separates, as none
of them quotes its fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.sources.tables import CLASSES_SCHEMA, EDGES_SCHEMA, feature_names

HEADERS = {"classes": "txId,class", "edges": "txId1,txId2"}
FILES = ("features", "classes", "edges")
N_FEATURES = len(feature_names())
INTEGER = r"-?[0-9]+"
NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# What a whole line of each file looks like. An id is never empty; any other field may be.
LINES = {"features": rf"\A{INTEGER},(?:{INTEGER})?(?:,(?:{NUMBER})?){{{N_FEATURES}}}\z",
         "classes": rf'\A{INTEGER},[^,"\r\n]*\z',
         "edges": rf"\A{INTEGER},(?:{INTEGER})?\z"}


def read_lines(spark: SparkSession, features: str, classes: str, edges: str) -> DataFrame:
    """The lines of text files or folders of them: ``line_id, file, text``. Each file's lines
    have ascending ids."""
    texts = [spark.read.text(path, lineSep="\n").select(F.lit(name).alias("file"), F.col("value").alias("text"))
             for name, path in zip(FILES, (features, classes, edges))]
    lines = texts[0].unionByName(texts[1]).unionByName(texts[2])
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "file", "text")


def parse_lines(lines: DataFrame) -> DataFrame:
    """One row per line other than headers: ``line_id, file, status``, the values of a loaded
    line, and the ``text`` of a malformed one.

    A line is malformed if it doesn't look like a line of its file, or if a number exceeds
    its type. Empty fields are null.
    """
    is_header = F.coalesce(F.create_map(*[F.lit(x) for pair in HEADERS.items() for x in pair])[F.col("file")]
                           == F.col("text"), F.lit(False))
    well_formed = F.lit(False)
    for name, pattern in LINES.items():
        well_formed = well_formed | ((F.col("file") == name) & F.col("text").rlike(pattern))
    fields = F.when(well_formed, F.split("text", ","))

    is_file = {name: F.col("file") == name for name in FILES}
    second = F.get("fields", F.lit(1))
    rows = (lines.where(~is_header).select("line_id", "file", "text", fields.alias("fields"))
            .select("line_id", "file", "text", "fields", F.get("fields", F.lit(0)).try_cast("long").alias("id"),
                    F.when(is_file["features"], second.try_cast("int")).alias("time_step"),
                    F.when(is_file["features"], F.transform(F.slice("fields", 3, N_FEATURES),
                                                            lambda x: x.try_cast("double"))).alias("features"),
                    F.when(is_file["classes"] & (second != ""), second).alias("class"),
                    F.when(is_file["edges"], second.try_cast("long")).alias("txId2")))
    lost = F.when(is_file["features"], F.col("time_step").isNull()).when(is_file["edges"], F.col("txId2").isNull())
    too_large = (F.coalesce(lost, F.lit(False)) & (second != "")) | F.coalesce(
        F.exists("features", lambda x: F.abs(x) == float("inf")), F.lit(False))
    loaded = F.col("fields").isNotNull() & F.col("id").isNotNull() & ~too_large
    judged = rows.withColumn("loaded", F.coalesce(loaded, F.lit(False)))
    kept = lambda c: F.when(F.col("loaded"), F.col(c)).alias(c)
    return judged.select("line_id", "file", F.when(F.col("loaded"), "loaded").otherwise("malformed").alias("status"),
                         *map(kept, ("id", "time_step", "features", "class", "txId2")),
                         F.when(~F.col("loaded"), F.col("text")).alias("text"))


def as_tables(parsed: DataFrame) -> dict[str, DataFrame]:
    """The loaded lines as the tables ``tx_features``, ``tx_classes`` and ``tx_edges``."""
    loaded = parsed.where("status = 'loaded'")
    columns = [F.col("features")[n].alias(name) for n, name in enumerate(feature_names())]
    (tx, label), (source, target) = CLASSES_SCHEMA.fieldNames(), EDGES_SCHEMA.fieldNames()
    return {"tx_features": loaded.where("file = 'features'").select("id", "time_step", *columns),
            "tx_classes": loaded.where("file = 'classes'").select(F.col("id").alias(tx), F.col("class").alias(label)),
            "tx_edges": loaded.where("file = 'edges'").select(F.col("id").alias(source), F.col("txId2").alias(target))}
