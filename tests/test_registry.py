"""Layers and contacts of map services. All documents are made up for the tests."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from terrasift.jobs import registry
from terrasift.sources.capabilities import read_document

WMS_130 = """<?xml version="1.0" encoding="ISO-8859-1"?>
<w:WMS_Capabilities xmlns:w="http://www.opengis.net/wms" version="1.3.0"><w:Service><w:Name>WMS</w:Name><w:ContactInformation>
<w:ContactPersonPrimary><w:ContactPerson> </w:ContactPerson><w:ContactOrganization> Mairie </w:ContactOrganization></w:ContactPersonPrimary>
<w:ContactElectronicMailAddress> geo[at]ville.example </w:ContactElectronicMailAddress></w:ContactInformation></w:Service>
<w:Capability><w:Layer><w:Title>Root</w:Title><w:EX_GeographicBoundingBox><w:westBoundLongitude>0</w:westBoundLongitude></w:EX_GeographicBoundingBox>
<w:Layer><w:Name> a:é </w:Name><w:Title> One </w:Title><w:Style><w:Name>style</w:Name></w:Style><w:EX_GeographicBoundingBox>
<w:westBoundLongitude>-0.1</w:westBoundLongitude><w:eastBoundLongitude>0.1</w:eastBoundLongitude><w:southBoundLatitude>48.3</w:southBoundLatitude>
<w:northBoundLatitude>48.4</w:northBoundLatitude></w:EX_GeographicBoundingBox><w:Layer><w:Name>inner</w:Name><w:Title> </w:Title></w:Layer></w:Layer>
<w:Layer><w:Name>a:é</w:Name><w:Title>Again</w:Title></w:Layer><w:Layer><w:Name> </w:Name></w:Layer></w:Layer></w:Capability></w:WMS_Capabilities>"""
WMS_111 = """<WMT_MS_Capabilities version="1.1.1"><Capability><Layer><Name>all</Name><LatLonBoundingBox minx="-5" miny="41" maxx="9" maxy="x"/>
</Layer></Capability></WMT_MS_Capabilities>"""
WFS = """<WFS_Capabilities xmlns="http://www.opengis.net/wfs/2.0" xmlns:ows="http://www.opengis.net/ows/1.1"><ows:ServiceProvider><ows:ServiceContact>
<ows:IndividualName>Ann &amp; Bob</ows:IndividualName><ows:ContactInfo><ows:Address><ows:ElectronicMailAddress>a@b.example</ows:ElectronicMailAddress></ows:Address>
</ows:ContactInfo></ows:ServiceContact></ows:ServiceProvider><FeatureTypeList><FeatureType><Name>t</Name><ows:WGS84BoundingBox/></FeatureType></FeatureTypeList></WFS_Capabilities>"""
COLLECTIONS = json.dumps({"links": [], "collections": [
    {"id": "c1", "title": " ", "extent": {"spatial": {"bbox": [[0, 48, 5, 1, 49, 9], [7, 7, 7, 7]]}}}, {"id": "c2", "title": "Two", "extent": {}}, {"id": ""}, 3]})
NONE = (None,) * 4


@pytest.mark.parametrize("body,found", [
    (WMS_130, ("wms", [("a:é", "One", -0.1, 48.3, 0.1, 48.4), ("inner", None, *NONE)], "Mairie", "geo[at]ville.example")),
    (WMS_111, ("wms", [("all", None, -5, 41, 9, None)], "", "")),
    (WFS, ("wfs", [("t", None, *NONE)], "Ann & Bob", "a@b.example")),
    (COLLECTIONS, ("ogcapi", [("c1", "c1", 0, 48, 1, 49), ("c2", "Two", *NONE)], "", "")),
    *((bad, None) for bad in (None, "", WFS[:-20], COLLECTIONS[:-3], "<html><body>503</body></html>", '{"collections": {}}', "[]", "<ServiceExceptionReport/>")),
])
def test_documents_of_each_version(body, found):
    assert read_document(body) == found


@pytest.fixture
def made_up_tables(spark, tmp_path, sf_small):
    """Documents and hits beside the given gazetteer."""
    os.symlink(os.path.join(sf_small, "communes.parquet"), tmp_path / "communes.parquet")
    documents = [
        (1, "d1", "r1", 1, WMS_130, ["inner"]), (2, "d1", "r1", 0, WFS, ["t"]), (3, "d2", "r2", 5, WFS, None), (4, "d2", "r2", 5, WFS[:-1], ["t"]),
        (5, "d3", "r3", 1, WMS_111, None), (6, "d4", "r4", 1, COLLECTIONS, ["c2"]), (7, "d5", "r5", 1, COLLECTIONS, ["c1"])]
    spark.createDataFrame(documents, "doc_id long, dataset_id string, resource_id string, at long, body string, probed_layers array<string>").selectExpr(
        "*", "timestamp_seconds(at) as fetched_at").write.parquet(str(tmp_path / "service_documents.parquet"))
    hits = [(1, "d1", 1, "Ville", []), (2, "d3", 1, "Région Ü", [("x", "nobody", None)]), (3, "d3", 0, "Old", [("Old", "o@old.example", None)]),
            (4, "d4", 1, "Org", [(" ", "p (at) org.example", ("Office",))])]
    spark.createDataFrame(hits, "hit_id long, dataset_id string, at long, o string, "
                          "contact_points array<struct<name string, email string, organization struct<name string>>>").selectExpr(
        "*", "timestamp_seconds(at) as fetched_at", "struct(o as name) as organization").write.parquet(str(tmp_path / "new_hits.parquet"))
    return str(tmp_path)


def test_selected_layers_and_report(spark, made_up_tables, tmp_path):
    found = {(r.resource_id, r.layer_name, r.reason) for r in registry.register_map_services(spark, made_up_tables).collect()}
    assert found == {("r1", "a:é", "bbox"), ("r1", "inner", "probe"), ("r4", "c1", "bbox"), ("r4", "c2", "probe"), ("r5", "c1", "bbox")}
    paths = registry.write_registry(spark, made_up_tables, str(tmp_path / "out"))
    assert spark.read.parquet(paths["layers"]).count() == len(found)
    assert {tuple(r) for r in spark.read.parquet(paths["report"]).collect()} == {
        ("r1", "selected", 2, 2), ("r2", "unreadable", 0, 0), ("r3", "excluded", 1, 0), ("r4", "selected", 2, 2), ("r5", "selected", 2, 1)}


def test_contacts(spark, made_up_tables):
    assert {tuple(r) for r in registry.resolve_service_contacts(spark, made_up_tables).collect()} == {
        ("r1", "Mairie", "geo@ville.example", "document"), ("r3", "Région Ü", "region-u@example.org", "fallback"),
        ("r4", "Office", "p@org.example", "dataset"), ("r5", "Contact", "contact@example.org", "fallback")}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_given_documents(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    latest = {}
    for resource, _, _, body in duckdb.sql(f"SELECT resource_id, fetched_at, doc_id, body FROM '{tables}/service_documents.parquet' ORDER BY ALL").fetchall():
        latest[resource] = read_document(body)
    readable = {k for k, v in latest.items() if v}
    contacts = registry.resolve_service_contacts(spark, tables).collect()
    assert len(contacts) == len(readable) and {r.resource_id for r in contacts} == readable
    assert all(r.contact_name.strip() and r.email.count("@") == 1 for r in contacts)
    layers = registry.register_map_services(spark, tables).collect()
    assert len({(r.resource_id, r.layer_name) for r in layers}) == len(layers)
    for r in layers:
        assert (r.layer_name, r.layer_title, r.west, r.south, r.east, r.north) in latest[r.resource_id][1]
