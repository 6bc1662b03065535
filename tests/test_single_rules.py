"""Single rules on small inputs made up for the test, with expected values written by hand."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from terrasift.functions.geometry import geometry_any_vertex_in_box, to_geojson
from terrasift.functions.text import email_slug
from terrasift.plans import select
from terrasift.sources.landed import encoding_of, split_header_line
from terrasift.jobs import files
from terrasift.jobs.common import load
from terrasift.sources import sinks


def values(spark, rows, column):
    return [r[0] for r in spark.createDataFrame([(x,) for x in rows], ["v"]).coalesce(1).select(column).collect()]


def test_global_rank_keeps_every_row(spark):
    n = 3_000_000
    # A third of the rows has one value.
    rows = spark.range(0, n, 1, 16).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.xxhash64("id") % 1000).alias("v"))
    ranked = select.global_rank(rows, [F.col("v"), F.col("id")], "id")
    total = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(total) == (n, n, 1, n)
    first = rows.orderBy("v", "id").limit(1000).collect()
    assert [(r.id, r.v) for r in ranked.filter("rank <= 1000").orderBy("rank").collect()] == [(r.id, r.v) for r in first]


def test_global_rank_of_nothing(spark):
    assert select.global_rank(spark.range(0), [F.col("id")], "id").collect() == []


def test_bytes_that_start_no_character_are_not_cut(spark):
    tails = [b"\xff", b"\xc0", b"\xe0\x80", b"\xed\xa0", b"\xf0\x80", b"\xf4\x90\x80", b"\xf5", b"\xc3", b"\xe0\xa0", b"\xed\x9f", b"\xe2\x82", b"\xf0\x9f\x98", b"\xf4\x8f"]
    found = values(spark, [*[bytearray(b"caf" + t) for t in tails], bytearray(b"")], encoding_of(F.col("v")))
    assert found == ["cp1252"] * 7 + ["utf-8"] * 7


def test_numbers_of_any_length_are_sorted_by_value(spark, tmp_path):
    # In order; numbers of one value follow by row.
    column = ["-9007199254740993", "-9007199254740992.5", "-10", "-9.55", "-9.5", "-0.01", "-0", "0.0", "+.5", "0.50", "1.", "9", "010.1", "9007199254740992",
              "9007199254740993", "e", "é", "f", None]
    rows = [(1, n, {"v": v}) for n, v in enumerate(column)]
    spark.createDataFrame(rows[::-1], "file_id long, row_no long, record map<string,string>").write.parquet(str(tmp_path / "cells.parquet"))
    spark.createDataFrame([(1, 0, "v")], "file_id long, pos int, header string").write.parquet(str(tmp_path / "file_headers.parquet"))
    os.symlink(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "communes.parquet"), tmp_path / "communes.parquet")
    found = files.sort_rows_mixed(spark, str(tmp_path), 1, "v").orderBy("rank").collect()
    assert [r.value for r in found] == column


def test_listed_files_give_the_order_of_columns(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "file_id long, dataset_id string").write.parquet(str(tmp_path / "landed_files.parquet"))
    spark.createDataFrame([(1, 0, "x"), (1, 1, "y"), (2, 0, "z"), (2, 1, "y"), (3, 0, "w")], "file_id long, pos int, header string").write.parquet(str(tmp_path / "file_headers.parquet"))
    spark.createDataFrame([(1, 0, {"x": "1"}), (2, 0, {"z": "2", "y": None}), (3, 0, {})], "file_id long, row_no long, record map<string,string>").write.parquet(str(tmp_path / "cells.parquet"))
    os.symlink(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "communes.parquet"), tmp_path / "communes.parquet")
    found = files.union_ragged(spark, str(tmp_path), [2, 1]).orderBy("file_id", "col_pos").collect()
    assert [(r.file_id, r.column, r.value) for r in found] == [(1, "z", ""), (1, "y", ""), (1, "x", "1"), (2, "z", "2"), (2, "y", ""), (2, "x", "")]


def test_one_bad_geometry_spoils_no_collection(spark):
    cells = ['{"type":"Point","coordinates":[1,2]}', '{"type":"Point","coordinates":[1,', "POINT(+0.1 48.)", None]
    rows = spark.createDataFrame([(1, i, {"n": str(i)}, c) for i, c in enumerate(cells)], "file_id long, row_no long, properties map<string,string>, g string")
    for geometry in (F.col("g"), to_geojson(F.col("g"))):
        [made] = sinks.geojson_collections(rows.withColumn("geometry", geometry)).collect()
        assert [f["properties"]["n"] for f in json.loads(made.text)["features"]] == ["0", "1", "2", "3"]
    assert json.loads(made.text)["features"][2]["geometry"]["coordinates"] == [0.1, 48]


def test_mark_before_a_quoted_header(spark):
    assert values(spark, ['﻿"code";"nom"'], split_header_line(F.col("v"), F.lit(";"))) == [["code", "nom"]]


def test_any_punctuation_becomes_a_hyphen(spark):
    assert values(spark, ["L’Atelier – Sud", "–", None, "École"], email_slug(F.col("v"))) == ["l-atelier-sud", "contact", "contact", "ecole"]


def test_collections_of_geometries(spark, odd_dir):
    _, terr = load(spark, odd_dir)
    inside = '{"type":"GeometryCollection","geometries":[{"type":"Point","coordinates":[9,9]},{"type":"Point","coordinates":[0.0,48.5]}]}'
    outside = inside.replace("48.5", "8.5")
    feature = f'{{"type":"Feature","geometry":{inside}}}'
    assert values(spark, [inside, outside, feature], geometry_any_vertex_in_box(F.col("v"), terr)) == [True, False, True]


def test_geometry_text_becomes_geojson(spark):
    cells = {
        "POINT (1.5 48)": ("Point", [1.5, 48]),
        "POINT (-.5 007.50)": ("Point", [-0.5, 7.5]),
        "LINESTRING(1e+2 -0, 00 1.0)": ("LineString", [[100, 0], [0, 1]]),
        "48.5;-0.2": ("Point", [-0.2, 48.5]),
        " 48.5, 1 ": ("Point", [1, 48.5]),
        "[-0.2, 48.5]": ("Point", [-0.2, 48.5]),
        "LINESTRING(1 2, 3 4)": ("LineString", [[1, 2], [3, 4]]),
        "Polygon((0 0, 1 0, 1 1, 0 0),(0.1 0.1, 0.2 0.1, 0.1 0.1))": ("Polygon", [[[0, 0], [1, 0], [1, 1], [0, 0]], [[0.1, 0.1], [0.2, 0.1], [0.1, 0.1]]]),
        "MULTIPOINT((1 2),(3 4))": ("MultiPoint", [[1, 2], [3, 4]]),
        "MULTIPOINT(1 2, 3 4)": ("MultiPoint", [[1, 2], [3, 4]]),
        "MULTIPOLYGON Z (((0 0 5, 1 0 5, 0 0 5)))": ("MultiPolygon", [[[[0, 0], [1, 0], [0, 0]]]]),
        '{"type":"Feature","geometry":{"type":"Point","coordinates":[1,2]}}': ("Point", [1, 2]),
        "somewhere": None, "": None, "{cut": None,
    }
    for cell, found in zip(cells, values(spark, list(cells), to_geojson(F.col("v")))):
        read = json.loads(found) if found else None
        assert (read and (read["type"], read["coordinates"])) == cells[cell], cell
    collections = ["GEOMETRYCOLLECTION(POINT(1 2),LINESTRING(0 0,1 1))", "GEOMETRYCOLLECTION(POINT(1 2),POINT(x))", "GEOMETRYCOLLECTION EMPTY"]
    first, *others = values(spark, collections, to_geojson(F.col("v")))
    assert [g["coordinates"] for g in json.loads(first)["geometries"]] == [[1, 2], [[0, 0], [1, 1]]] and others == [None, None]
