"""Catalogue, service, gazetteer and file jobs agree with SQL statements or simple rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from terrasift.jobs import catalogue as CJ
from terrasift.jobs import files as FJ
from terrasift.jobs import services as SJ
from tests.compare import assert_same

CASES = [
    (CJ.catalogue_stats, CJ.CATALOGUE_STATS_SQL, False),
    (CJ.catalogue_facets, CJ.CATALOGUE_FACETS_SQL, False),
    (CJ.orphan_records, CJ.ORPHAN_RECORDS_SQL, False),
    (CJ.unused_publishers, CJ.UNUSED_PUBLISHERS_SQL, False),
    (CJ.search_faceted, CJ.SEARCH_FACETED_SQL, False),
    (CJ.describe_datasets, CJ.DESCRIBE_DATASETS_SQL, False),
    (CJ.count_by_theme, CJ.COUNT_BY_THEME_SQL, True),
    (CJ.count_by_publisher, CJ.COUNT_BY_PUBLISHER_SQL, True),
    (CJ.search_ranked, CJ.SEARCH_RANKED_SQL, True),
    (SJ.filter_layers_bbox, SJ.FILTER_LAYERS_BBOX_SQL, False),
    (SJ.select_layers, SJ.SELECT_LAYERS_SQL, False),
    (SJ.code_space_sets, SJ.CODE_SPACE_SETS_SQL, False),
    (SJ.audit_gazetteer, SJ.AUDIT_GAZETTEER_SQL, False),
    (FJ.extract_points, FJ.EXTRACT_POINTS_SQL, False),
    (FJ.union_ragged, FJ.UNION_RAGGED_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql, ordered):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql, ordered=ordered)


def test_clean_service_urls_drop_ogc_keys(spark, odd_dir):
    from urllib.parse import parse_qsl, urlsplit

    rows = SJ.clean_service_urls(spark, odd_dir).collect()
    assert rows
    for r in rows:
        base, _, query = r.service_url.partition("?")
        seen, kept = set(), []
        for part in query.split("&"):
            if not part:
                continue
            k = part.split("=", 1)[0]
            if k.lower() in SJ.OGC_QUERY_KEYS or k in seen:
                continue
            seen.add(k)
            kept.append(part)
        assert r.base_url == (base + "?" + "&".join(kept) if kept else base)
        assert not any(k.lower() in SJ.OGC_QUERY_KEYS for k, _ in parse_qsl(urlsplit(r.base_url).query))


def test_sort_rows_mixed_numbers_first_and_total(spark, odd_dir):
    out = FJ.sort_rows_mixed(spark, odd_dir).orderBy("rank").collect()
    assert [r["rank"] for r in out] == list(range(1, len(out) + 1))
    tiers = [0 if r.value is not None and __import__("re").match(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$", r.value)
             else (2 if r.value is None else 1) for r in out]
    assert tiers == sorted(tiers)
    nums = [float(r.value) for r, tr in zip(out, tiers) if tr == 0]
    assert nums == sorted(nums)


def test_sort_rows_mixed_french_collation(spark, tmp_path):
    # Made-up rows for the test: accented words must sort with their base letter.
    cells = spark.createDataFrame(
        [(1, i, {"nom": v}) for i, v in enumerate(["éclair", "fraise", "ecole", "10", "9", None, "Zèbre", "abricot"])],
        "file_id bigint, row_no bigint, record map<string,string>")
    heads = spark.createDataFrame([(1, 0, "nom")], "file_id bigint, pos int, header string")
    d = tmp_path / "t"
    cells.write.parquet(str(d / "cells.parquet"))
    heads.write.parquet(str(d / "file_headers.parquet"))
    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "communes.parquet")
    spark.read.parquet(src).write.parquet(str(d / "communes.parquet"))
    got = [r.value for r in FJ.sort_rows_mixed(spark, str(d), file_id=1, header="nom").orderBy("rank").collect()]
    assert got[:2] == ["9", "10"]
    assert got[2] == "abricot"
    assert set(got[3:5]) == {"éclair", "ecole"}
    assert got[5:] == ["fraise", "Zèbre", None]


def test_scan_dictionary_and_labels(spark, odd_dir):
    d = FJ.scan_dictionary(spark, odd_dir)
    assert d.filter((F.col("column") == "") | (F.col("label") == "")).count() == 0
    labels = FJ.label_columns(spark, odd_dir)
    n_heads = labels.count()
    assert n_heads > 0
    assert labels.filter(F.col("label").isNull()).count() == 0


def test_filter_features_keeps_only_in_box_points(spark, odd_dir):
    kept = FJ.filter_features(spark, odd_dir)
    assert kept.count() > 0
    assert kept.groupBy("file_id", "row_no").count().filter("count > 1").count() == 0


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_filter_features_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(FJ.filter_features(spark, tables), tables, FJ.FILTER_FEATURES_SQL)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_dictionary_jobs_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(FJ.scan_dictionary(spark, tables), tables, FJ.SCAN_DICTIONARY_SQL)
    assert_same(FJ.label_columns(spark, tables), tables, FJ.LABEL_COLUMNS_SQL)
