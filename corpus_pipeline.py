"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step
before it kept, and the folder of tables. All but the last return documents with the columns
they were given. ``run`` stores every step's result, so a failure repeats one step at most.

Rows that share an id are judged together, apart from equal texts, of which one row stays.
Null texts count as empty. Columns that the steps don't know pass through unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm import exact_dedup, near_dedup, packing, quality, secret_scan
from txrisk.llm.queries import GOOD, quality_model, tokenizer_file
from txrisk.sources.sinks import shared_folder


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_model(spark, docs, folder)
    return docs.where(quality.score(F.col("text"), model) >= GOOD)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of equal texts."""
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                "abcdefghijklmnopqrstuvwxyz"), 256)
    rows = docs.withColumn("_digest", digest)
    kept = (exact_dedup.exact_duplicates(docs).where("kept")
            .select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_kept")).distinct())
    one = Window.partitionBy("doc_id", "_digest").orderBy(F.lit(0))
    return (rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_kept")), "left_semi")
            .withColumn("_row", F.row_number().over(one)).where("_row = 1").drop("_digest", "_row"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_dedup.near_duplicates(docs, shingle_words=4, max_bits=4)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by a mark and update the number of characters."""
    spans = secret_scan.secret_spans(F.col("text"), secret_scan.dismissal_limits(docs))
    clean = docs.withColumn("_spans", spans).withColumn("text", secret_scan.redacted(F.col("text"), F.col("_spans")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", F.when(F.size("_spans") > 0, length).otherwise(F.col("n_chars")))
    return clean.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of at most 2048."""
    return packing.pack_texts(docs, tokenizer_file(), end_id=1).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("secret scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents. Results go to a new folder under the one
    that ``spark.checkpoint.dir`` names."""
    store = shared_folder(spark, f"corpus-{uuid.uuid4()}")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        target = f"{store}/{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
