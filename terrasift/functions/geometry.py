"""Coordinates and geometry text, tested against the territory's bounding box.

Geometry stays text: points are pulled out with regular expressions, so no geometry
library and no Python evaluation is needed, whatever the nesting depth.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrasift.functions.text import strip_ws
from terrasift.territory import Territory

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_FLOAT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_JSON_NUM = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def parse_decimal(value: Column) -> Column:
    """A cell as a double: trimmed, one decimal comma allowed, plain decimal with optional sign.

    Anything else (NaN, `0.1d`, blank, exponents) is null.
    """
    v = strip_ws(value)
    v = F.regexp_replace(v, r"^([^,]*),", "$1.")
    return F.when(v.rlike(_DECIMAL), v.try_cast("double"))


def _parse_float(value: Column) -> Column:
    v = strip_ws(value)
    return F.when(v.rlike(_FLOAT), v.try_cast("double"))


def point_in_box(lat: Column, lon: Column, terr: Territory) -> Column:
    return terr.in_bbox(lat, lon)


def _any_pair_in_box(lons: Column, lats: Column, terr: Territory) -> Column:
    pairs = F.arrays_zip(lons.alias("lon"), lats.alias("lat"))
    return F.exists(
        pairs,
        lambda p: terr.in_bbox(p["lat"].try_cast("double"), p["lon"].try_cast("double")),
    )


def geojson_coordinates(text: Column) -> Column:
    """Coordinates of a GeoJSON geometry or of a Feature's geometry, as text; a collection gives its geometries."""
    of = lambda path: F.coalesce(F.get_json_object(text, f"{path}.coordinates"), F.get_json_object(text, f"{path}.geometries"))
    return F.when(F.get_json_object(text, "$.geometry").startswith("{"), of("$.geometry")).otherwise(of("$"))


def geojson_type(text: Column) -> Column:
    geom = F.get_json_object(text, "$.geometry")
    return F.when(geom.startswith("{"), F.get_json_object(text, "$.geometry.type")).otherwise(
        F.get_json_object(text, "$.type")
    )


def _coordinate_lists(coords: Column) -> tuple[Column, Column]:
    pair = rf"\[\s*({_JSON_NUM})\s*,\s*({_JSON_NUM})"
    return F.regexp_extract_all(coords, F.lit(pair), 1), F.regexp_extract_all(coords, F.lit(pair), 2)


_WKT_POINT = r"(?i)^POINT\s*\(\s*(-?[0-9]+\.?[0-9]*)\s+(-?[0-9]+\.?[0-9]*)\s*\)$"
_WKT_PAIR = r"(-?[0-9]+\.[0-9]+)\s+(-?[0-9]+\.[0-9]+)"


def geometry_any_vertex_in_box(value: Column, terr: Territory) -> Column:
    """True when any vertex of a geometry cell lies in the box.

    GeoJSON (`{...}`): every (lon, lat) pair at any depth; a bare array (`[...]`) gives
    no point. `POINT(lon lat)`: that point. Text starting with POL, MUL, LIN or GEO:
    every `lon lat` pair whose numbers both have a decimal point. Otherwise `lat,lon`
    or `lat;lon`. Blank or malformed text is false.
    """
    t = F.coalesce(strip_ws(value), F.lit(""))
    lons, lats = _coordinate_lists(geojson_coordinates(t))
    head = F.upper(F.substring(t, 1, 3))
    parts = F.split(F.translate(t, ";", ","), ",")
    lat0 = _parse_float(F.try_element_at(parts, F.lit(1)))
    lon0 = _parse_float(F.try_element_at(parts, F.lit(2)))
    result = (
        F.when(t == "", F.lit(False))
        .when(t.startswith("{"), F.coalesce(_any_pair_in_box(lons, lats, terr), F.lit(False)))
        .when(t.startswith("["), F.lit(False))
        .when(t.rlike(_WKT_POINT), terr.in_bbox(
            F.regexp_extract(t, _WKT_POINT, 2).try_cast("double"),
            F.regexp_extract(t, _WKT_POINT, 1).try_cast("double")))
        .when(head.isin("POL", "MUL", "LIN", "GEO"), _any_pair_in_box(
            F.regexp_extract_all(t, F.lit(_WKT_PAIR), 1), F.regexp_extract_all(t, F.lit(_WKT_PAIR), 2), terr))
        .when(F.size(parts) < 2, F.lit(False))
        .otherwise(terr.in_bbox(lat0, lon0))
    )
    return F.coalesce(result, F.lit(False))


def geometry_first_vertex_in_box(value: Column, terr: Territory) -> Column:
    """True when the first vertex of a GeoJSON geometry cell lies in the box."""
    t = F.coalesce(strip_ws(value), F.lit(""))
    lons, lats = _coordinate_lists(geojson_coordinates(t))
    lon = F.try_element_at(lons, F.lit(1)).try_cast("double")
    lat = F.try_element_at(lats, F.lit(1)).try_cast("double")
    return F.coalesce(terr.in_bbox(lat, lon), F.lit(False))


def is_point_geometry(value: Column) -> Column:
    t = F.coalesce(strip_ws(value), F.lit(""))
    return (t.startswith("{") & (F.coalesce(geojson_type(t), F.lit("")) == "Point")) | t.rlike(r"(?i)^POINT\s*\(")


def point_geometry_in_box(value: Column, terr: Territory) -> Column:
    """For a Point geometry (GeoJSON or WKT), whether the point lies in the box."""
    t = F.coalesce(strip_ws(value), F.lit(""))
    return F.when(t.startswith("{"), geometry_first_vertex_in_box(t, terr)).otherwise(
        geometry_any_vertex_in_box(t, terr)
    )


# Geometry types as WKT and GeoJSON write them.
_WKT_TYPES = {name.upper(): name for name in ("Point", "LineString", "Polygon", "MultiPoint", "MultiLineString", "MultiPolygon")}
_WKT = r"(?i)^(" + "|".join(_WKT_TYPES) + r")\s*(?:z\s*)?(\(.*\))$"
_WKT_COLLECTION = r"(?i)^GEOMETRYCOLLECTION\s*(?:z\s*)?\((.*)\)$"
_WKT_MEMBER = r"(?i)(?:" + "|".join(_WKT_TYPES) + r")\s*(?:z\s*)?\([-+0-9.eE,()\s]*\)"
_WKT_POSITION = r"([-+0-9.eE]+)\s+([-+0-9.eE]+)(?:\s+[-+0-9.eE]+)?"


def _json_numbers(text: Column) -> Column:
    """Numbers as JSON writes them: no plus sign, no leading zeros, digits on both sides of the point."""
    for pattern, new in ((r"(?<![0-9eE.])\+", ""), (r"(?<![0-9])\.(?=[0-9])", "0."), (r"(?<=[0-9])\.(?![0-9])", ""), (r"(?<![0-9.eE+-]|[eE][+-])(-?)0+(?=[0-9])", "$1")):
        text = F.regexp_replace(text, pattern, new)
    return text


def _wkt_geometry(text: Column) -> Column:
    """One plain WKT geometry as GeoJSON; heights are dropped."""
    kind, body = F.upper(F.regexp_extract(text, _WKT, 1)), _json_numbers(F.regexp_extract(text, _WKT, 2))
    # Points of a MULTIPOINT may stand in brackets of their own.
    body = F.when(kind == "MULTIPOINT", F.regexp_replace(body, rf"\(\s*({_WKT_POSITION})\s*\)", "$1")).otherwise(body)
    body = F.when((kind == "MULTIPOINT") & ~body.startswith("("), F.concat(F.lit("("), body, F.lit(")"))).otherwise(body)
    lists = F.translate(F.regexp_replace(body, _WKT_POSITION, "[$1,$2]"), "() ", "[]")
    lists = F.when(kind == "POINT", F.substring(lists, F.lit(2), F.length(lists) - 2)).otherwise(lists)
    names = F.create_map(*[F.lit(x) for pair in _WKT_TYPES.items() for x in pair])
    found = F.concat(F.lit('{"type":"'), F.try_element_at(names, kind), F.lit('","coordinates":'), lists, F.lit("}"))
    return F.when(F.try_parse_json(found).isNotNull(), found)


def to_geojson(value: Column) -> Column:
    """A geometry cell as GeoJSON text: GeoJSON itself (of a Feature its geometry),
    WKT, `[lon, lat]`, `lat,lon` or `lat;lon`.

    Null where no valid geometry can be read; so is a WKT collection if one of its members can't.
    """
    t = F.coalesce(strip_ws(value), F.lit(""))
    inside = F.regexp_extract(t, _WKT_COLLECTION, 1)
    members = F.transform(F.regexp_extract_all(inside, F.lit(_WKT_MEMBER), 0), _wkt_geometry)
    whole = F.regexp_replace(inside, _WKT_MEMBER, "").rlike(r"^[,\s]*$")
    collection = F.when(whole & (F.size(members) > 0) & ~F.exists(members, lambda m: m.isNull()), F.concat(
        F.lit('{"type":"GeometryCollection","geometries":['), F.array_join(members, ","), F.lit("]}")))
    parts = F.split(F.translate(t, ";", ","), ",")
    lat, lon = (_parse_float(F.try_element_at(parts, F.lit(i))) for i in (1, 2))
    point = F.when((F.size(parts) == 2) & lat.isNotNull() & lon.isNotNull(),
                   F.to_json(F.struct(F.lit("Point").alias("type"), F.array(lon, lat).alias("coordinates"))))
    pair = F.when(t.rlike(rf"^\[\s*{_JSON_NUM}\s*,\s*{_JSON_NUM}\s*\]$"), F.concat(F.lit('{"type":"Point","coordinates":'), t, F.lit("}")))
    own = F.coalesce(F.get_json_object(t, "$.geometry"), F.when(F.get_json_object(t, "$.type").isNotNull(), t))
    return (F.when(t.startswith("{"), F.when(F.try_parse_json(t).isNotNull(), own)).when(t.rlike(_WKT_COLLECTION), collection)
            .when(t.rlike(_WKT), _wkt_geometry(t)).otherwise(F.coalesce(pair, point)))
