"""The corpus pipeline, stage by stage, over made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORDS = ["the", "rain", "falls", "over", "hills.", "And", "then", "river", "stone", "bridge", "morning", "light,", "a", "house"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(4)
    good = lambda n=80: " ".join(draw.choices(WORDS, k=n))
    rows = [(n, good() if n % 2 else " ".join(w + "###$" for w in good().upper().split())) for n in range(400)]
    long = good(3000)
    # Made-up copies, near copies and a credential.
    rows += [(1001, rows[1][1].upper().lower()), (1002, rows[1][1].lower()), (1003, long), (1004, long + " rain"),
             (1005, good() + " password = Zx81KqP0vLm3TtYw and more")]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").select(
        "*", F.lit("en").alias("lang"), F.length("text").cast("long").alias("n_chars"))
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = spark.createDataFrame([(n, n % 2, 0) for n in range(300)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_does_its_part(spark, folder, tokenizer):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    after, kept = {}, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, kept, folder).toArrow())
        assert kept.columns == docs.columns
        after[name] = {r["doc_id"]: r for r in kept.collect()}
        assert len(after[name]) == kept.count()
    odd = {n for n in range(400) if n % 2}
    assert set(after["quality classifier"]) == odd | set(range(1001, 1006))
    assert set(after["exact dedup"]) == odd - {1} | {1002, 1003, 1004, 1005}
    assert set(after["near dedup"]) == set(after["exact dedup"]) - {1004}
    clean = after["secret scan"]
    assert clean[1005]["text"].endswith(" [SECRET] and more") and clean[1005]["n_chars"] == len(clean[1005]["text"])
    assert all(clean[n] == after["near dedup"][n] for n in clean if n != 1005)

    pieces = corpus_pipeline.run(spark, folder).toPandas()
    assert set(pieces["doc_id"]) == set(clean)
    library = Tokenizer.from_file(tokenizer)
    for n in (3, 1003, 1005):
        ids = b"".join(pieces[pieces["doc_id"] == n].sort_values("start")["ids"])
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(clean[n]["text"], add_special_tokens=False).ids + [1]
