"""Layers and contacts in the capability documents of map services (WMS, WFS, OGC collections)."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from typing import Any
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

LAYER = pa.struct([("layer_name", pa.string()), ("layer_title", pa.string()), *((side, pa.float64()) for side in ("west", "south", "east", "north"))])
SERVICE = pa.schema([("doc_id", pa.int64()), ("service_type", pa.string()), ("layers", pa.list_(LAYER)), ("document_name", pa.string()), ("document_email", pa.string())])
_LAYER_DDL = "struct<layer_name:string, layer_title:string, west:double, south:double, east:double, north:double>"

#: Where each kind of XML document names its contact: the element around it, its names in order, its address.
CONTACTS = {
    "wms": ("ContactInformation", ("ContactPerson", "ContactOrganization"), "ContactElectronicMailAddress"),
    "wfs": ("ServiceContact", ("IndividualName",), "ElectronicMailAddress"),
}
ROOTS = {"WMS_Capabilities": "wms", "WMT_MS_Capabilities": "wms", "WFS_Capabilities": "wfs"}
#: The sides of a box as child elements or attributes of a WMS layer: west, south, east, north.
BOXES = {
    "EX_GeographicBoundingBox": ("westBoundLongitude", "southBoundLatitude", "eastBoundLongitude", "northBoundLatitude"),
    "LatLonBoundingBox": ("minx", "miny", "maxx", "maxy"),
}


def _name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2] if isinstance(element.tag, str) else ""


def _text(parent: ElementTree.Element | None, name: str, deep: bool = False) -> str:
    """Trimmed text of the first child (or descendant) of that name, else ""."""
    if parent is None:
        return ""
    found = next((e for e in (parent.iter() if deep else parent) if _name(e) == name), None)
    return "" if found is None else "".join(found.itertext()).strip()


def _number(value: Any) -> float | None:
    try:
        number = float(value)
    except (TypeError, ValueError):
        return None
    return number if math.isfinite(number) else None


def _own_box(layer: ElementTree.Element) -> list[float | None]:
    for name, sides in BOXES.items():
        for box in layer:
            if _name(box) == name:
                return [_number(box.get(s) or _text(box, s)) for s in sides]
    return [None] * 4


def _collection(value: dict[str, Any]) -> tuple:
    name = str(value.get("id") or "").strip()
    extent = value.get("extent")
    spatial = extent.get("spatial") if isinstance(extent, dict) else None
    boxes = spatial.get("bbox") if isinstance(spatial, dict) else None
    box = boxes[0] if isinstance(boxes, list) and boxes and isinstance(boxes[0], list) else []
    # A box of six numbers has heights in third and sixth place.
    box = box[:2] + box[3:5] if len(box) == 6 else box[:4]
    return name, str(value.get("title") or "").strip() or name, *(_number(x) for x in box), *[None] * (4 - len(box))


def read_document(body: str | None) -> tuple[str, list[tuple], str, str] | None:
    """(type, layers, contact name, contact address) of a document, or None if it is none.

    A layer is (name, title or None, west, south, east, north). Names listed twice count once.
    """
    text = (body or "").lstrip("﻿ \t\r\n")
    name = email = ""
    if text.startswith("{"):
        try:
            found = json.loads(text).get("collections")
        except ValueError:
            return None
        if not isinstance(found, list):
            return None
        kind, layers = "ogcapi", [_collection(c) for c in found if isinstance(c, dict)]
    else:
        try:
            root = ElementTree.fromstring(text)
        except ElementTree.ParseError:
            return None
        kind = ROOTS.get(_name(root), "")
        if not kind:
            return None
        element, boxed = ("Layer", True) if kind == "wms" else ("FeatureType", False)
        layers = [(_text(e, "Name"), _text(e, "Title") or None, *(_own_box(e) if boxed else [None] * 4)) for e in root.iter() if _name(e) == element]
        around, names, address = CONTACTS[kind]
        contact = next((e for e in root.iter() if _name(e) == around), None)
        name = next(filter(None, (_text(contact, n, deep=True) for n in names)), "")
        email = _text(contact, address, deep=True)
    first: dict[str, tuple] = {}
    for layer in layers:
        if layer[0]:
            first.setdefault(layer[0], layer)
    return kind, list(first.values()), name, email


def scan_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, service_type, layers, document_name, document_email) per document; all but the ID are null if it can't be read."""
    names = [f.name for f in LAYER]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            rows = []
            for doc_id, body in zip(*(part.column(c).to_pylist() for c in ("doc_id", "body"))):
                kind, layers, name, email = read_document(body) or (None, None, None, None)
                rows.append((doc_id, kind, None if layers is None else [dict(zip(names, x)) for x in layers], name, email))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SERVICE)], schema=SERVICE)

    return documents.select("doc_id", "body").mapInArrow(
        run, f"doc_id bigint, service_type string, layers array<{_LAYER_DDL}>, document_name string, document_email string")
