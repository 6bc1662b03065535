"""Settings and territory loading shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from terrasift.tables import Tables
from terrasift.territory import Territory


@dataclass(frozen=True)
class Settings:
    """Territory settings that are not in the gazetteer."""

    # Constituencies (DDD-CC) covering the territory.
    constituencies: tuple[str, ...] = ("061-01", "061-02", "061-03", "061-04", "061-05", "061-06")
    # Filter box: lon_min, lat_min, lon_max, lat_max.
    bbox: tuple[float, float, float, float] = (-0.40, 48.20, 0.30, 48.75)
    # Region zone that covers the territory.
    region_zone: str = "fr:region:53"
    # Zone label used in media names and generated text.
    zone: str = "valmorin"
    zone_title: str = "Valmorin Métropole"
    # Words that mark a publisher or title as the territory's own department, region or
    # group of communes (in slugs or normalised names).
    department_markers: tuple[str, ...] = ("61", "orvelle")
    region_markers: tuple[str, ...] = ("armorique",)
    metro_markers: tuple[str, ...] = ("valmorin",)


SETTINGS = Settings()
_TERRITORIES: dict[str, Territory] = {}


def load(spark: SparkSession, tables_dir: str) -> tuple[Tables, Territory]:
    """Tables of a folder and the territory of its gazetteer (read once per folder)."""
    t = Tables(spark, tables_dir)
    terr = _TERRITORIES.get(tables_dir)
    if terr is None:
        terr = Territory.from_gazetteer(
            t.communes,
            constituencies=SETTINGS.constituencies,
            bbox=SETTINGS.bbox,
            region_zone=SETTINGS.region_zone,
        )
        _TERRITORIES[tables_dir] = terr
    return t, terr
