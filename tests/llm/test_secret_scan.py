"""Secret scans: pattern spans against Python's regular expressions, and how well randomness
tests tell keys from ordinary strings. All credentials are made up."""

from __future__ import annotations

import random
import re
import string
import time

from pyspark.sql import functions as F

from txrisk.llm import secret_scan

PARTS = ["password", "Secret", "TOKEN", "api_key", "apikey", '"', "'", " ", "  ", ":", "=", "AKIA", "AKIA1234567890ABCD", "deadbeef",
         "0123456789abcdef", "é", "🙂", "\n", "value", "XYZ", ".", "/", "-", "0a1b2c3d"]


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    return sorted((m.start(), m.end(), kind) for kind, (_, pattern, group, least) in enumerate(secret_scan.PATTERNS)
                  for m in re.finditer(pattern, text) if len(m[group]) >= least)


def test_pattern_spans_equal_pythons(docs):
    draw = random.Random(9)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 40))) for _ in range(2000)] + ["token=abcdefghijkl " * 700]
    spans = F.transform(secret_scan.pattern_spans(F.col("text")), lambda s: F.struct(s["start"], s["end"], s["kind"]))
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in docs(enumerate(texts)).select("doc_id", spans.alias("spans")).collect()}
    assert [got[n] for n in range(len(texts))] == [plain_spans(t) for t in texts]


def test_redacted_text_keeps_everything_between_spans(docs):
    draw = random.Random(3)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 900))) for _ in range(60)]
    table = docs(enumerate(texts)).withColumn("spans", secret_scan.secret_spans(F.col("text"), {})).select(
        "doc_id", "spans", secret_scan.redacted(F.col("text"), F.col("spans")).alias("clean"))
    for row in table.collect():
        text, out, reach = texts[row["doc_id"]], [], 0
        for s in row["spans"]:
            if s["start"] >= reach:
                out += [text[reach:s["start"]], "[SECRET]"]
            reach = max(reach, s["end"])
        assert row["clean"] == "".join(out) + text[reach:]


def test_keys_are_reported_and_ordinary_strings_dismissed(docs):
    draw = random.Random(7)
    symbols = string.ascii_letters + string.digits
    words = ["order", "history", "customer", "table", "section", "report", "index", "value", "total", "page"]
    keys = ["k1" + "".join(draw.choices(symbols, k=40)) for _ in range(300)]
    names = ["_".join(draw.choices(words, k=6)) + f"_{draw.randint(0, 9)}" for _ in range(3000)]
    table = docs(enumerate(keys + names))
    limits = secret_scan.dismissal_limits(table)
    found = {r["doc_id"] for r in table.where(F.size(secret_scan.secret_spans(F.col("text"), limits)) > 0).collect()}
    assert sum(n < 300 for n in found) >= 285 and sum(n >= 300 for n in found) <= 300


def test_time_grows_with_the_number_of_matches(docs):
    draw, seconds = random.Random(1), []
    for n in (3000, 3000, 12000):
        text = " ".join("".join(draw.choices("0123456789abcdef", k=40)) for _ in range(n))
        start = time.monotonic()
        assert docs([(0, text)]).select(F.size(secret_scan.secret_spans(F.col("text"), {}))).first()[0] == n
        seconds.append(time.monotonic() - start)
    assert seconds[2] < 8 * seconds[1]  # 16 if it grew with the square
