"""Jobs for reviewers: capacity counts against a plain sort, contributions that add up to the
model's log-odds, and reports that cover every test step."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import data_path, duck_for
from txrisk.operators import capacity
from txrisk.plans import modeling, reviewing
from txrisk.plans.sql_views import TRANSACTIONS_SQL, with_views
from txrisk.sources import sinks

SMALL = "importance"  # the boosting preset with five rounds
STEPS_SQL = with_views(TRANSACTIONS_SQL, """
SELECT s.time_step, COUNT(l.id) AS n, COUNT(*) FILTER (WHERE l.label = 1) AS n_illicit
FROM (SELECT unnest(range(35, 50)) AS time_step) s LEFT JOIN labelled l USING (time_step) GROUP BY ALL ORDER BY 1""")


@pytest.fixture(scope="module")
def path():
    return data_path("odd")


@pytest.fixture(scope="module")
def sizes(path):
    return duck_for(path).execute(STEPS_SQL).df()


def test_reviewers_find_what_a_plain_sort_finds(spark):
    rng = random.Random(5)
    # Sizes around multiples of ten, with many equal scores in some groups.
    rows = [(g, i, rng.randint(0, 1), rng.choice([rng.random(), 0.5, 0.9]) if g % 2 else rng.random())
            for g, n in enumerate([1, 9, 10, 11, 21, 500, 3000, 3001]) for i in range(n)]
    got = capacity.reviewed(spark.createDataFrame(rows, "g int, id bigint, label int, score double"), ["g"]).collect()
    assert len(got) == 8
    for r in got:
        group = sorted((x for x in rows if x[0] == r["g"]), key=lambda x: (-x[3], x[1]))
        k = math.ceil(len(group) / 10)
        assert (r["n"], r["n_reviewed"]) == (len(group), k)
        assert r["n_illicit"] == sum(x[2] for x in group) and r["n_found"] == sum(x[2] for x in group[:k])


def test_boosting_follows_the_callers_metric(spark, path, sizes, tmp_path):
    asked = []

    def lowest_at_round_two(scored, by):
        asked.append(sorted(scored.columns))
        return scored.groupBy(*by).agg((-F.abs(F.first("round") - 2) + 0 * F.sum(F.col("weight") * F.col("score"))).alias("value"))

    got = reviewing.boost_for_review(spark, path, lowest_at_round_two, SMALL, home=str(tmp_path)).toPandas()
    assert asked == [["id", "label", "round", "score", "weight"]] * 2
    history = spark.read.parquet(sinks.latest_version(spark, str(tmp_path))).toPandas()
    for _, part in history.groupby("part"):
        assert part.sort_values("round")["value"].tolist() == [-1, 0, -1, -2, -3]
    got = got.sort_values("time_step").reset_index(drop=True)
    assert got[["time_step", "n", "n_illicit"]].astype(int).equals(sizes.astype(int))
    assert (got["n_reviewed"] == np.ceil(got["n"] / 10)).all()
    assert (got["n_found"] <= got[["n_reviewed", "n_illicit"]].min(axis=1)).all()
    assert (got["recall"].isna() == (got["n_illicit"] == 0)).all()


def test_contributions_add_up_to_the_log_odds(spark, path):
    got = reviewing.explain_flags(spark, path, SMALL, threshold=0.2).toPandas()
    assert got["base"].nunique() == 1 and len(got) > 0
    for _, rows in got.groupby("id"):
        assert sorted(rows["feature"]) == sorted(modeling.FEATURES)
        p = rows["probability"].iloc[0]
        assert rows["base"].iloc[0] + rows["contribution"].sum() == pytest.approx(math.log(p / (1 - p)), abs=1e-9)
    assert (got.groupby("feature")["contribution"].apply(lambda c: (c == 0).all())).any()
    late = duck_for(path).execute(with_views(TRANSACTIONS_SQL, "SELECT id FROM tx WHERE time_step BETWEEN 35 AND 49")).df()
    assert set(got["id"]) <= set(late["id"]) and got["contribution"].abs().max() > 0


def test_smaller_models_are_measured_on_the_same_rows(spark, path, sizes, tmp_path):
    got = reviewing.select_features(spark, path, n_trees=3, maxDepth=5, home=str(tmp_path)).toPandas()
    assert sorted(set(got["n_features"])) == [20, 30, 166]
    for _, rows in got.groupby("n_features"):
        rows = rows.sort_values("time_step").reset_index(drop=True)
        assert rows[["time_step", "n", "n_illicit"]].astype(int).equals(sizes.astype(int))
        assert (rows["f1"].isna() == (rows["n"] == 0)).all()
    ranking = spark.read.parquet(sinks.latest_version(spark, str(tmp_path))).toPandas().sort_values("rank")
    assert sorted(ranking["feature"]) == sorted(modeling.FEATURES)
    assert ranking["rank"].tolist() == list(range(1, 167)) and ranking["importance"].is_monotonic_decreasing
