"""Collocations against a plain version that counts every phrase of every piece."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.llm import collocations


def plain(rows: list[tuple[str | None, str | None]], least: int, longest: int, first: int) -> list[tuple]:
    count, total = Counter(), Counter()
    for language, text in rows:
        language = "und" if language is None else language
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[language] += len(words)
            for length in range(1, longest + 1):
                count.update((language, *words[at:at + length]) for at in range(len(words) - length + 1))
    candidates = [p for p, a in count.items() if a >= least and len(p) > 2]
    inner = {(p[0], *p[s:e]) for p in candidates for s in range(1, len(p)) for e in range(s + 1, len(p) + 1)
             if e - s < len(p) - 1 and count[p] >= count[(p[0], *p[s:e])]}
    found = []
    for p in set(candidates) - inner:
        cut = min((1000 * count[p] * total[p[0]] // (count[p[:k + 1]] * count[(p[0], *p[k + 1:])]), k)
                  for k in range(1, len(p) - 1))
        found.append((p[0], -cut[0], -count[p], " ".join(p[1:]).encode(), count[p[:cut[1] + 1]],
                      count[(p[0], *p[cut[1] + 1:])], total[p[0]]))
    ranked, place = [], Counter()
    for language, score, a, phrase, left, right, n in sorted(found):
        place[language] += 1
        if place[language] <= first:
            ranked.append((language, place[language], phrase.decode(), -a, left, right, n, -score))
    return ranked


def made_up_rows() -> list[tuple[str | None, str | None]]:
    draw = random.Random(2)
    words = ["new", "York", "city", "hall", "the", "a", "É", "é", "x y", "of", "state", "\x1f"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "!"]
    text = lambda: "".join(draw.choice(["new york city hall", draw.choice(words), draw.choice(words)]) + draw.choice(ends)
                           for _ in range(draw.randint(0, 60)))
    rows = [(draw.choice(["en", "de", None, "und", ""]), text()) for _ in range(300)]
    return rows + [(None, None), ("en", ""), ("fr", "only once"), ("en", "the the the the the the the " * 50), rows[0]]


@pytest.mark.parametrize("head_units", [1 << 20, 5, 0])
def test_collocations_equal_the_plain_version(spark, head_units):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit("kept out")).repartition(3)
    got = collocations.collocations(table, least_count=7, longest=5, first=40, head_units=head_units).collect()
    assert sorted(map(tuple, got)) == plain(rows, 7, 5, 40)


def test_dense_and_sparse_tiles_count_alike():
    draw = np.random.default_rng(1)
    left, right = (np.concatenate((draw.integers(0, 600, 200_000), draw.integers(0, 1 << 20, 5000)))
                   for _ in range(2))
    keys, counts = collocations.count_pairs(left, right)
    assert len(set(keys.tolist())) == len(keys)
    assert dict(zip(keys.tolist(), counts.tolist())) == Counter((left << 31 | right).tolist())


def test_scores_past_64_bits_are_exact(spark):
    n, a, left, right = 9 * 10 ** 15, 10 ** 14 + 1, 3 * 10 ** 14 + 7, 2 * 10 ** 14 + 9
    phrases = spark.createDataFrame([("en", "a b", a, [left], [right])],
                                    "language string, phrase string, n long, begins array<long>, ends array<long>")
    totals = spark.createDataFrame([("en", n)], "language string, total long")
    assert collocations._scored(phrases, totals).first()["cut"]["score"] == 1000 * a * n // (left * right)


def test_a_table_without_frequent_phrases_has_no_rows(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(empty).count() == 0
    assert collocations.collocations(spark.createDataFrame([("en", "a b c")], empty.schema)).count() == 0
