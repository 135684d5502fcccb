"""Loading the original files: against SQL, from text files, and damaged lines made up for the test."""

from __future__ import annotations

import os

import pytest
from helpers import assert_same_rows, data_path, duck_for

from txrisk.plans import loading, preparation
from txrisk.sources import source_lines, tables


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_loaded_lines_equal_the_statement(spark, tmp_path, folder):
    got = loading.load_source_files(spark, data_path(folder), str(tmp_path / "tables"))
    assert_same_rows(got, duck_for(data_path(folder)).execute(loading.LOAD_SOURCE_FILES_SQL).df())


def test_damaged_lines_are_set_aside(spark):
    numbers = ",".join(["0.5"] * 164)
    lines = [("classes", "txId,class"), ("edges", "txId,class"), ("classes", "5,"), ("classes", "5.0,1"), ("classes", ",1"),
             ("classes", '5,"1"'), ("classes", "5,1\r"), ("classes", "5, unknown "), ("edges", "1,"), ("edges", "1,2,3"),
             ("edges", "1,9223372036854775808"), ("edges", "1,-9223372036854775808"), ("other", "1,2"), ("edges", ""),
             ("features", f"7,1,-1e-3,{numbers}"), ("features", f"7,,,{numbers}"), ("features", f"7,1,1e999,{numbers}"),
             ("features", f"7,3000000000,1,{numbers}"), ("features", f"7,1,NaN,{numbers}"), ("features", f"7,1,{numbers}"),
             ("features", f"7,1,.5,{numbers}"), ("features", f"7,1,٣,{numbers}"), ("features", f"7,1,1\n,{numbers}")]
    table = spark.createDataFrame([(n, *line) for n, line in enumerate(lines)], "line_id long, file string, text string")
    rows = {r["line_id"]: r for r in source_lines.parse_lines(table).collect()}
    assert set(rows) == set(range(1, len(lines)))
    assert {n for n, r in rows.items() if r["status"] == "loaded"} == {2, 7, 8, 11, 14, 15}
    assert all(rows[n]["text"] == lines[n][1] for n in rows if rows[n]["status"] == "malformed")
    assert rows[2]["class"] is None and rows[7]["class"] == " unknown " and rows[14]["features"][0] == -0.001
    assert rows[15]["time_step"] is None and rows[15]["features"][:2] == [None, 0.5]


def test_text_files_give_the_tables_that_jobs_read(spark, tmp_path):
    given = spark.read.parquet(os.path.join(data_path("sf0.01"), "raw_lines.parquet"))
    for name in source_lines.FILES:
        given.where(f"file = '{name}'").select("text").write.text(str(tmp_path / name))
    got = loading.load_text_files(spark, *[str(tmp_path / name) for name in source_lines.FILES], str(tmp_path / "tables"))
    stored = loading.load_source_files(spark, data_path("sf0.01"), str(tmp_path / "stored"))
    columns = got.columns[1:]
    assert got.select(columns).exceptAll(stored.select(columns)).count() == 0 and got.count() == stored.count()
    bad = spark.read.parquet(str(tmp_path / "tables" / "malformed"))
    assert bad.count() == got.where("status = 'malformed'").count() > 0 and bad.where("text is null").count() == 0
    loaded = preparation.read_features(spark, str(tmp_path / "tables"))
    assert loaded.columns == tables.features_schema().fieldNames()
    assert loaded.count() == got.where("status = 'loaded' and file = 'features'").count()
    assert preparation.attach_labels(spark, str(tmp_path / "tables")).count() > 0
