"""Harvest, profile and manifest jobs agree with their SQL statements and with plain Python."""

from __future__ import annotations

import codecs
import csv
import io

import pytest

from terrasift.jobs import harvest as HJ
from terrasift.jobs import landed as LJ
from tests.compare import assert_same, duck_rows

CASES = [
    (HJ.harvest_territory_rows, HJ.HARVEST_TERRITORY_ROWS_SQL),
    (HJ.profile_coverage, HJ.PROFILE_COVERAGE_SQL),
    (HJ.harvest_flows, HJ.HARVEST_FLOWS_SQL),
    (HJ.harvest_buildings, HJ.HARVEST_BUILDINGS_SQL),
    (HJ.resolve_columns, HJ.RESOLVE_COLUMNS_SQL),
    (HJ.pick_best_member, HJ.PICK_BEST_MEMBER_SQL),
    (HJ.profile_datasets, HJ.PROFILE_DATASETS_SQL),
    (LJ.screen_payloads, LJ.SCREEN_PAYLOADS_SQL),
    (HJ.retype_code_role, HJ.RETYPE_CODE_ROLE_SQL),
    (LJ.sniff_delimiter, LJ.SNIFF_DELIMITER_SQL),
    (LJ.sniff_encoding, LJ.SNIFF_ENCODING_SQL),
    (LJ.preview_rows, LJ.PREVIEW_ROWS_SQL),
    (LJ.audit_encoding, LJ.AUDIT_ENCODING_SQL),
    (LJ.inventory_files, LJ.INVENTORY_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def test_harvest_is_not_empty(spark, odd_dir):
    assert HJ.harvest_territory_rows(spark, odd_dir).count() > 0


def test_profile_count_equals_harvest_count(spark, odd_dir):
    cov = {r.file_id: r.matched for r in HJ.profile_coverage(spark, odd_dir).collect()}
    got = {}
    for r in HJ.harvest_territory_rows(spark, odd_dir).groupBy("file_id").count().collect():
        got[r.file_id] = r["count"]
    assert {k: v for k, v in cov.items() if v} == got


def _python_encoding(sample: bytes) -> str:
    if not sample:
        return "utf-8"
    dec = codecs.getincrementaldecoder("utf-8")("strict")
    try:
        dec.decode(sample, final=False)
    except UnicodeDecodeError:
        return "cp1252"
    return "utf-8-sig" if sample.startswith(b"\xef\xbb\xbf") else "utf-8"


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_sniff_encoding_matches_python_decoder(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {r.file_id: r.encoding for r in LJ.sniff_encoding(spark, tables).collect()}
    want = {r[0]: _python_encoding(r[1] or b"") for r in duck_rows(tables, "SELECT file_id, prefix FROM landed_files")}
    assert got == want


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_scan_headers_matches_csv_module(spark, request, folder):
    tables = request.getfixturevalue(folder)
    delim = {r.file_id: r.delimiter for r in LJ.sniff_delimiter(spark, tables).collect()}
    got = {}
    for r in LJ.scan_headers(spark, tables).collect():
        got.setdefault(r.file_id, {})[r.pos] = r.header
    want = {}
    for fid, line in duck_rows(tables, "SELECT file_id, first_line FROM landed_files WHERE first_line IS NOT NULL"):
        names = next(csv.reader(io.StringIO(line.lstrip("\ufeff")), delimiter=delim[fid]))
        want[fid] = dict(enumerate(names))
    assert got == want


def test_screen_payloads_kinds(spark, sf_small):
    kinds = {r.file_id: r.kind for r in LJ.screen_payloads(spark, sf_small).collect()}
    prefixes = dict(duck_rows(sf_small, "SELECT file_id, prefix FROM landed_files"))
    for fid, kind in kinds.items():
        p = prefixes[fid] or b""
        if p.startswith((b"PK\x03\x04", b"\x1f\x8b", b"BZh", b"PAR1", b"%PDF")):
            assert kind == "binary"
        elif p.decode("utf-8", "replace").lstrip(" \t\r\n\ufeff").lower().startswith(("<!doctype html", "<html")):
            assert kind == "html"
        else:
            assert kind in ("dictionary", "data")


def test_scan_parquet_pushes_guard(spark, sf_small):
    from tests.compare import assert_same

    df = LJ.scan_parquet(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(commune_code" in plan or "PushedFilters: [IsNotNull(commune_code), In(commune_code" in plan
    assert_same(df, sf_small, LJ.SCAN_PARQUET_SQL)


def test_scan_features_reads_back_sink(spark, odd_dir):
    from terrasift.jobs import files as FJ
    from terrasift.jobs import output as OJ

    feats = OJ.scan_features(spark, odd_dir)
    assert feats.count() == FJ.filter_features(spark, odd_dir).count() > 0


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_output_jobs_match_sql(spark, request, folder):
    from terrasift.jobs import output as OJ

    tables = request.getfixturevalue(folder)
    assert_same(OJ.harvest_services(spark, tables), tables, OJ.HARVEST_SERVICES_SQL)
    assert_same(OJ.sink_json(spark, tables), tables, OJ.SINK_JSON_SQL)
    assert_same(OJ.sink_csv(spark, tables), tables, OJ.SINK_CSV_SQL)
