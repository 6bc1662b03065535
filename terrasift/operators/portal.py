"""Operators over portal search hits: one row per hit, the dataset nested inside it.

A dataset appears in many hits (several queries and pages, several fetches). The
current view of a dataset is its latest hit; its resources are exploded with their
array position so "first" always has an explicit ordinal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.functions.text import strip_ws
from terrasift.plans.select import first_per_key

DATA_FORMATS = ("zip", "gz", "bz2", "parquet", "xlsx", "csv")


def latest_hits(portal_hits: DataFrame) -> DataFrame:
    """The current view of each dataset: its hit with the latest fetched_at (ties: larger hit_id)."""
    return first_per_key(portal_hits, ["dataset_id"], [F.col("fetched_at").desc(), F.col("hit_id").desc()])


def resources(hits: DataFrame) -> DataFrame:
    """One row per resource of each hit, with its 0-based position and the hit's order keys."""
    return hits.select(
        "dataset_id", "hit_id", "fetched_at",
        F.posexplode("resources").alias("position", "r"),
    ).select("dataset_id", "hit_id", "fetched_at", "position", F.col("r.id").alias("resource_id"),
             F.col("r.title").alias("title"), F.col("r.format").alias("format"), F.col("r.url").alias("url"),
             F.col("r.last_modified").alias("last_modified"), F.col("r.filesize").alias("filesize"),
             F.col("r.description").alias("description"))


def latest_resources(portal_hits: DataFrame) -> DataFrame:
    """Each distinct (dataset, resource) as given by the latest hit that lists it."""
    return first_per_key(resources(portal_hits), ["dataset_id", "resource_id"],
                         [F.col("fetched_at").desc(), F.col("hit_id").desc()])


def analysable_format(fmt: Column, url: Column) -> Column:
    """wms, wfs, gz, bz2, csv, xlsx, zip, geojson or parquet, from the declared format and URL."""
    f = F.lower(strip_ws(fmt))
    u = F.lower(url)
    out = None
    for name in ("wms", "wfs"):
        cond = F.coalesce(f == name, F.lit(False)) | F.coalesce(u.contains(f"service={name}"), F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    for name in ("gz", "bz2", "csv", "xlsx", "zip", "geojson", "parquet"):
        cond = F.coalesce(f == name, F.lit(False)) | F.coalesce(u.endswith(f".{name}"), F.lit(False))
        out = out.when(cond, F.lit(name))
    return out


# A department range in a resource title, such as 'dpts 57 à 976' or 'départements 1 a 19'.
TITLE_RANGE_RE = r"(?iu)(?:dpts?|départements?)\s*([0-9]+)\s*(?:à|a)\s*([0-9]+)"


def excludes_department(title: Column, department: int) -> Column:
    """True when the title announces a department range that does not hold `department`."""
    a = F.regexp_extract(title, TITLE_RANGE_RE, 1).try_cast("int")
    b = F.regexp_extract(title, TITLE_RANGE_RE, 2).try_cast("int")
    has = F.coalesce(title.rlike(TITLE_RANGE_RE), F.lit(False))
    return F.coalesce(has & a.isNotNull() & b.isNotNull() & ~F.lit(department).between(a, b), F.lit(False))


def route(title: Column, fmt: Column, url: Column, department: int) -> Column:
    f = F.lower(strip_ws(fmt))
    return (F.when(F.coalesce(F.lower(title).contains("dictionnaire"), F.lit(False)), "dictionary")
            .when(F.coalesce(f == "pdf", F.lit(False)), "pdf")
            .when(excludes_department(title, department), "skipped")
            .when(F.coalesce(analysable_format(fmt, url).isin(*DATA_FORMATS), F.lit(False)), "data")
            .otherwise("other"))


def is_plain_json(fmt: Column, url: Column) -> Column:
    return F.coalesce((F.lower(strip_ws(fmt)) == "json") & ~F.lower(url).endswith("geojson"), F.lit(False))


def zone_covers(zone: Column, region_zone: str, department: str, epci: str, commune_codes) -> Column:
    codes = sorted(commune_codes)
    return (zone.startswith("country")
            | zone.isin(region_zone, f"fr:departement:{department}", f"fr:epci:{epci}")
            | (zone.startswith("fr:commune:") & F.substring(zone, F.lit(12), F.length(zone)).isin(codes)))
