"""Corpus jobs over a folder of tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import (bpe, collocations, exact_dedup, near_dedup, packing, quality, repeated_passages, secret_scan,
                        token_alignment, toxicity)
from txrisk.operators.materialize import materialize

GOOD = 0.3  # the least quality score of a document worth keeping


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    found = near_dedup.near_duplicates(read(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and the one row that stays."""
    return exact_dedup.exact_duplicates(read(spark, folder, "documents"))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document belongs to the fifth whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.Discriminant:
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.fit(docs, labels.where(~held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, learnt from the labels outside a held-out fifth."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_documents(docs, quality_model(spark, docs, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of at most 2048 tokens."""
    pieces = packing.pack_texts(read(spark, folder, "documents"), tokenizer_file(), end_id=1)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    encoded = bpe.encode_texts(read(spark, folder, "documents"), tokenizer_file())
    decoded = bpe.decode_ids(encoded, tokenizer_file())
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The spans of credentials in each document."""
    docs = read(spark, folder, "documents")
    limits = secret_scan.dismissal_limits(docs)
    spans = docs.select("doc_id", secret_scan.secret_spans(F.col("text"), limits).alias("spans"))
    kinds = [k for k, *_ in secret_scan.PATTERNS]
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < len(kinds))
    return spans.select("doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(kinds)],
                        F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("spans")).alias("spans"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of each document without passages of earlier ones."""
    found = repeated_passages.without_repeats(read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, learnt from the labels outside a held-out fifth."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    measured = materialize(toxicity.with_measures(docs, toxicity.learn_stems(docs, labels)).drop("text"))
    scored = toxicity.score_documents(measured, toxicity.fit(measured, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in each document."""
    return token_alignment.alignment_scores(read(spark, folder, "documents"), tokenizer_file(),
                                            tokenizer_file("piece_bpe_32k.model"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.collocations(read(spark, folder, "documents")).withColumnRenamed("language", "lang")
