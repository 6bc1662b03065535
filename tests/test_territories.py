"""Profiles of communes, the unaided harvest, and one run for all groups of communes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from terrasift.jobs import communes, delivery, harvest, territories
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_profiles_match_sql_and_add_up(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same(communes.profile_communes(spark, tables), tables, communes.PROFILE_COMMUNES_SQL)
    total = communes.profile_communes(spark, tables).agg(F.sum("rows")).first()[0]
    assert total == harvest.harvest_territory_rows(spark, tables).count()


def _as_rows(frame):
    return sorted((r.dataset_id, r.resource_id, r.file_id, r.row_no, sorted(r.record.items(), key=str)) for r in frame.collect())


def made_up_harvest(spark, folder, given):
    """Tables with every kind of value that a role can meet. All rows are made up for the test."""
    from pyspark.sql import Row

    places = spark.read.parquet(f"{given}/communes.parquet").collect()
    codes, postal = {c.code for c in places}, {p for c in places for p in c.postal_codes}
    chosen = places[::9] + [c for c in places if c.code in postal][:25] + [c for c in places if codes & set(c.postal_codes)][:25]
    values = [x for c in chosen for x in (c.code, c.postal_codes[0], c.code + "0101", c.name.upper(), c.code[2:])] + sorted({c.epci for c in places}) + ["", " ", None, "99999", "Elsewhere"]
    towns = [None, "", *(c.name + " CEDEX 2" for c in chosen[:6])]
    roles = {"code": {"code": "c"}, "coded-town": {"code": "c", "town": "t"}, "both": {"postal": "p", "town": "t"}, "town": {"town": "t"}, "postal": {"postal": "c"}, "department": {"department": "d"}}
    cells, files = [], []
    for i, name in enumerate(roles):
        files.append((i, f"d{i}", f"r{i}", None))
        for n, value in enumerate(values):
            near = chosen[n // 5 % len(chosen)]
            town = {"coded-town": towns[n % len(towns)] if n % 2 else near.name, "town": value}.get(name, near.name)
            cells.append((i, n, {"c": value, "t": town, "p": near.postal_codes[0] if n % 3 else "61000", "d": ["61", "061", "44", ""][n % 4], **({"dep": "61"} if n % 2 else {})}))
    spark.createDataFrame(cells + cells[:40], "file_id long, row_no long, record map<string,string>").write.parquet(f"{folder}/cells.parquet")
    spark.createDataFrame(files, "file_id long, dataset_id string, resource_id string, member string").write.parquet(f"{folder}/landed_files.parquet")
    spark.createDataFrame([(i, f"d{i}", " Accept ", r) for i, r in enumerate(roles.values())], "event_id long, dataset_id string, decision string, roles map<string,string>").withColumn(
        "ts", F.lit("2026-01-01").cast("timestamp")).write.parquet(f"{folder}/triage_log.parquet")
    return [Row(**c.asDict()) for c in places]


def test_each_group_gets_the_rows_of_its_own_harvest(spark, sf_small, tmp_path):
    places = made_up_harvest(spark, str(tmp_path), sf_small)
    schema = spark.read.parquet(f"{sf_small}/communes.parquet").schema
    groups = sorted({c.epci for c in places})
    expected = {}
    for group in groups[:4]:
        folder = tmp_path / group
        folder.mkdir()
        for name in ("cells", "landed_files", "triage_log"):
            os.symlink(tmp_path / f"{name}.parquet", folder / f"{name}.parquet")
        spark.createDataFrame([tuple({**c.asDict(), "in_territory": c.epci == group}.values()) for c in places], schema).write.parquet(str(folder / "communes.parquet"))
        expected[group] = _as_rows(harvest.harvest_territory_rows(spark, str(folder)))
    found = territories.harvest_every_territory(spark, str(folder)).cache()
    for group, rows in expected.items():
        assert rows and _as_rows(found.filter(F.col("epci") == group)) == rows
    paths = territories.write_territories(spark, str(folder), str(tmp_path / "out"))
    counts = spark.read.parquet(paths["counts"])
    assert counts.count() == 6 * len(groups) and counts.agg(F.sum("kept_rows")).first()[0] == found.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_own_territory_gets_the_harvest(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    own = territories.harvest_every_territory(spark, tables).filter("epci = '246100417'")
    assert _as_rows(own) == _as_rows(harvest.harvest_territory_rows(spark, tables))


def made_up_delivery(spark, folder, given):
    """One CSV file for each way to decide, each with a row inside and a row outside. Made up for the test."""
    members = spark.read.parquet(f"{given}/communes.parquet").collect()
    postal = {p for c in members for p in c.postal_codes}
    own = next(c for c in members if c.in_territory and c.code not in postal)
    other = next(c for c in members if not c.in_territory and c.code not in postal and not set(c.postal_codes) & {p for m in members if m.in_territory for p in m.postal_codes})
    texts = {
        "filter_by_code": f"code_region;Code INSEE;Nom commune;pop;note\n1;{own.code};{own.name};1,5;x\n1;{own.code};{own.name};2;\n1;{other.code};{other.name};3;4\n",
        "filter_by_name_postal": f"CP;ville;pop\n{own.postal_codes[0]};{own.name};7\n{other.postal_codes[0]};{own.name};1\n",
        "filter_by_name": f"nom com;pop;Pop\n{own.name.upper()};x;1e5\n{own.name};-3;4\n{other.name};3;3\n",
        "filter_by_postal": f"code postal;pop\n{own.postal_codes[0]};1\n{other.postal_codes[0]};1\n",
        "filter_by_intercommunal": f"code_epci;pop\n{own.epci};1\n{other.epci};1\n",
        "filter_by_address": f"Adresse;pop\n1 rue x {own.postal_codes[0]} Y;1\n1 rue x {other.postal_codes[0]} Y;1\n",
        "filter_by_latlon": "lat;lon\n48.5;0\n47;0\n", "filter_by_geometry": 'geo_point\n"48.5,0"\n"47,0"\n',
        "filter_by_constituency": "circo;pop\n06101;1\n04401;1\n", "filter_by_department": "dep;pop\n61;1\n44;1\n", None: "x;y\n61001;1\n"}
    rows = [(i, f"d{i}", f"r{i}", bytearray(t.encode())) for i, t in enumerate(texts.values())]
    spark.createDataFrame([*rows, (99, "d99", "r99", None)], "body_id long, dataset_id string, resource_id string, body binary").write.parquet(f"{folder}/file_bodies.parquet")
    for name in ("communes", "establishments"):
        os.symlink(f"{given}/{name}.parquet", f"{folder}/{name}.parquet")
    return own, list(texts)


def test_tables_are_decided_by_their_headers(spark, sf_small, tmp_path):
    own, ways = made_up_delivery(spark, str(tmp_path), sf_small)
    found = sorted((r.body_id, r.row_no, r.decided_by) for r in delivery.harvest_delivery(spark, str(tmp_path)).collect())
    kept = {"filter_by_code": [0, 1], "filter_by_name": [0, 1], None: []}
    assert found == [(i, n, way) for i, way in enumerate(ways) for n in kept.get(way, [0])]
    figures = {(r.body_id, r.header): tuple(r)[5:] for r in delivery.commune_indicators(spark, str(tmp_path)).collect() if r.code == own.code}
    assert figures == {(0, "code_region"): (2, 0, 2, 1, 1), (0, "pop"): (2, 0, 3.5, 1.5, 2), (1, "pop"): (1, 0, 7, 7, 7), (2, "pop"): (1, 1, -3, -3, -3), (2, "Pop"): (1, 1, 4, 4, 4)}
    paths = delivery.write_delivery(spark, str(tmp_path), str(tmp_path / "out"))
    counts = {r.resource_id: (r.total_rows, r.kept_rows) for r in spark.read.parquet(paths["counts"]).collect()}
    assert counts == {f"r{i}": (3 if way in ("filter_by_code", "filter_by_name") else 1 if way is None else 2, len(kept.get(way, [0]))) for i, way in enumerate(ways)}
    assert [r.body_id for r in spark.read.parquet(paths["unreadable"]).collect()] == [99]
