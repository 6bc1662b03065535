"""Role inference from headers: synonym and fallback matching, and the cascade."""

from __future__ import annotations
from terrasift.operators import roles as RO


def _detect(spark, files):
    rows = [(fid, pos, h) for fid, heads in files.items() for pos, h in enumerate(heads)]
    df = spark.createDataFrame(rows, "file_id bigint, pos int, header string")
    got = {}
    for r in RO.detect_roles(RO.match_column_roles(df)).collect():
        got.setdefault(r.file_id, {})[r.role] = r.header
    return got


def test_cascade_keeps_reliable_roles(spark):
    files = {
        1: ["code_postal", "commune", "valeur"],
        2: ["code_insee", "adresse", "siret"],
        3: ["adresse", "valeur"],
        4: ["siret", "valeur"],
        5: ["latitude", "longitude", "valeur"],
        6: ["code_circonscription", "valeur"],
        7: ["foo", "bar"],
        8: ["Code Postal", "Ville", " dep "],
        9: ["dep", "code_commune", "libelle"],
        10: ["geo_point_2d", "lat", "lon"],
        11: ["latitude", "valeur"],
        12: ["  Département ", "x"],
    }
    got = _detect(spark, files)
    assert got[1] == {"postal": "code_postal", "town": "commune"}
    assert got[2] == {"code": "code_insee"}
    assert got[3] == {"address": "adresse"}
    assert got[4] == {"company": "siret"}
    assert got[5] == {"lat": "latitude", "lon": "longitude"}
    assert got[6] == {"constituency": "code_circonscription"}
    assert 7 not in got
    assert got[8] == {"postal": "Code Postal", "town": "Ville"}
    assert got[9] == {"code": "code_commune", "town": "libelle", "department": "dep"}
    assert got[10] == {"lat": "geo_point_2d"}
    assert 11 not in got
    assert got[12] == {"department": "  Département "}


def test_postal_header_never_takes_code_role(spark):
    got = _detect(spark, {1: ["code_postal_insee", "valeur"], 2: ["cp", "insee_postal"]})
    assert "code" not in got.get(1, {})
    assert "code" not in got.get(2, {})


def test_more_explicit_header_wins(spark):
    # Two words speak for "code commune", one for "insee", whatever the column order.
    got = _detect(spark, {1: ["INSEE", "Code-Commune"]})
    assert got[1]["code"] == "Code-Commune"
