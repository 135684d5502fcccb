"""Jobs on deliveries, drift, outliers and the payment graph, beyond what their SQL covers."""

from __future__ import annotations

import math

import pytest

from helpers import data_path, duck_for
from txrisk.operators import graph, ordering
from txrisk.plans import modeling
from txrisk.sources import sinks


def _walk(payments, sources):
    """Hops and nearest origin of everything reachable, one origin at a time."""
    found = {}
    for origin in sorted(sources):
        frontier, hops, seen = {origin}, 0, {origin}
        while frontier:
            for i in frontier:
                found[i] = min(found.get(i, (math.inf, 0)), (hops, origin))
            frontier = {b for a, b in payments if a in frontier} - seen
            seen |= frontier
            hops += 1
    return found


@pytest.mark.parametrize("payments,sources", [
    ([(1, 2), (2, 3), (5, 3), (4, 2)], {1, 5}),
    ([(1, 2), (2, 1), (2, 2), (2, None), (1, 2), (3, 2), (2, 4), (4, 5), (5, 1)] + [(1, n) for n in range(9, 60)], {3, 1}),
    ([], {7}),
    ([(1, 2)], set()),
], ids=["two origins", "cycle and hub", "no payments", "no origins"])
def test_money_is_traced_to_the_nearest_origin(spark, payments, sources):
    edges = spark.createDataFrame(payments, "txId1 bigint, txId2 bigint")
    got = graph.reached(edges, spark.createDataFrame([(s,) for s in sources], "id bigint")).collect()
    known = [p for p in payments if None not in p]
    assert {r["id"]: (r["hops"], r["origin"]) for r in got} == _walk(known, sources) and len(got) == len(
        _walk(known, sources))


@pytest.mark.parametrize("links", [
    [],
    [(5, 5), (1, None)],
    [(n, n + 1) for n in range(60)] + [(100, 200), (200, 100), (200, 100)],
    [(500, n) for n in range(200)] + [(700, n) for n in range(600, 650)] + [(649, 900), (900, 901)],
], ids=["none", "no partners", "chain and repeats", "hubs"])
def test_linked_ids_are_grouped_under_the_lowest(spark, links):
    root = {i: i for pair in links for i in pair if None not in pair and pair[0] != pair[1]}
    for _ in root:
        for a, b in links:
            if a in root and b in root:
                root[a] = root[b] = min(root[a], root[b])
    got = graph.groups(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted((r["id"], r["root"]) for r in got) == sorted(root.items())


def test_ranks_run_through_all_ranges(spark):
    rows = spark.createDataFrame([(n % 3, float(n * 7919 % 1009) / 7) for n in range(900)], "part int, x double")
    got = ordering.ranks(rows, ["part"], [rows["x"].desc()]).collect()
    for part in range(3):
        ordered = sorted((r for r in got if r["part"] == part), key=lambda r: -r["x"])
        assert [r["position"] for r in ordered] == list(range(1, 301))


def test_explained_folds_form_trees_and_record_every_feature(spark, tmp_path):
    nodes = modeling.explain_walk_forward(spark, data_path("odd"), "importance", home=str(tmp_path)).toPandas()
    by_node = nodes.set_index(["fold", "tree", "node"])["n_rows"].to_dict()
    for r in nodes[nodes["left_child"] >= 0].itertuples():
        assert by_node[r.fold, r.tree, r.left_child] + by_node[r.fold, r.tree, r.right_child] == r.n_rows
    children = nodes["left_child"].ge(0).sum() * 2
    assert children == (nodes["node"] > 0).sum()
    table = spark.read.parquet(sinks.latest_version(spark, f"{tmp_path}/importances")).toPandas()
    assert len(table) == 166 and table.filter(like="fold_").sum().sum() == nodes["feature"].notna().sum()
    held = spark.read.parquet(sinks.latest_version(spark, f"{tmp_path}/validation")).toPandas()
    folds, mean = held[held["fold"].notna()], held[held["fold"].isna()].iloc[0]
    assert len(folds) == 5
    assert mean["f1"] == pytest.approx(folds["f1"].mean()) and mean["micro_f1"] == pytest.approx(folds["micro_f1"].mean())


def test_rolling_models_start_from_the_frozen_one(spark):
    got = modeling.rolling_retrain(spark, data_path("odd"), n_trees=2, maxDepth=4).toPandas().sort_values("time_step")
    assert got["time_step"].tolist() == list(range(35, 50))
    assert got["f1"].iloc[0] == got["frozen_f1"].iloc[0]
    assert (got["n_train"].diff().iloc[1:] == got["n"].iloc[:-1].tolist()).all()
    assert (got["f1"].isna() == (got["n"] == 0)).all()


def test_search_winner_is_measured_per_step_and_overall(spark):
    folder = data_path("odd")
    got = modeling.evaluate_search_winner(spark, folder).toPandas()
    best = duck_for(folder).execute("SELECT search_id, trial FROM search_trials WHERE model = 'forest' AND loss IS NOT NULL "
                                    "ORDER BY loss, search_id, trial LIMIT 1").fetchone()
    assert set(zip(got["search_id"], got["trial"])) == {best}
    steps, total = got[got["time_step"].notna()], got[got["time_step"].isna()].iloc[0]
    assert len(steps) == 15 and steps["n"].sum() == total["n"] and steps["n_illicit"].sum() == total["n_illicit"]
    assert (steps["accuracy"].fillna(0) * steps["n"]).sum() == pytest.approx(total["accuracy"] * total["n"])
