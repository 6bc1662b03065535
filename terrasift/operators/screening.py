"""Screens of portal datasets: foreign publishers, foreign titles, geographic markers.

What counts as a local body is learned from the hits themselves: where "Ville de X" is
one of the territory's own publishers, "Ville de Y" serves another place. Places are
judged by the gazetteer and the territory's own names, and columns by their roles.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.functions.text import name_norm
from terrasift.operators import roles as RO
from terrasift.territory import Territory

# The regions of France.
REGIONS = ("Auvergne-Rhône-Alpes", "Bourgogne-Franche-Comté", "Bretagne", "Centre-Val de Loire", "Corse", "Grand Est",
           "Guadeloupe", "Guyane", "Hauts-de-France", "Île-de-France", "La Réunion", "Martinique", "Mayotte",
           "Normandie", "Nouvelle-Aquitaine", "Occitanie", "Pays de la Loire", "Provence-Alpes-Côte d'Azur")

# A kind of body and its place, in normalised text: "ville de x", "departement de l'y".
BODY_OF_PLACE = r"^([a-z]+) (?:de la |de l'|des |du |de |d')(.+)$"
# How the portal's descriptions announce figures for each commune.
PER_COMMUNE = "par commune"


def _plain(text: str) -> str:
    """Like `name_norm`, for literals."""
    apart = unicodedata.normalize("NFD", text.lower().replace("-", " "))
    return "".join(c for c in apart if not unicodedata.combining(c))


def _names(text: Column, phrases: Iterable[str]) -> Column:
    return F.coalesce(text.rlike(r"\b(?:" + "|".join(re.escape(_plain(p)) for p in phrases) + r")\b"), F.lit(False))


def _title_head(title: Column) -> Column:
    """The part of a title before its colon, which may name whom the dataset is about."""
    return F.regexp_extract(F.coalesce(name_norm(title), F.lit("")), r"^([^:]+?)\s*:", 1)


def _is_own_place(place: Column, terr: Territory, markers: Iterable[str]) -> Column:
    return terr.is_member_name(place) | _names(place, markers)


def local_bodies(hits: DataFrame, terr: Territory, markers: Iterable[str]) -> DataFrame:
    """(body): kinds of bodies of which the territory has one, from publishers and the heads of titles."""
    texts = hits.select(F.explode(F.array(name_norm("organization.name"), _title_head(F.col("title")))).alias("text")).distinct()
    return texts.filter(_is_own_place(F.regexp_extract("text", BODY_OF_PLACE, 2), terr, markers)).select(
        F.regexp_extract("text", BODY_OF_PLACE, 1).alias("body")).distinct()


def with_foreign_flags(hits: DataFrame, terr: Territory, markers: Iterable[str]) -> DataFrame:
    """Add `foreign_publisher` and `foreign_title` to hits.

    A publisher is foreign if it is the other place's body of a kind that the territory
    has too, if its name or slug ends with another department's number, or if it names a
    region without one of the territory's names. A title is foreign if it begins with such a body,
    names a region, or ends with a town that the gazetteer knows outside the territory.
    """
    markers = list(markers)
    name, head = F.coalesce(name_norm("organization.name"), F.lit("")), _title_head(F.col("title"))
    bodies = local_bodies(hits, terr, markers)
    rows = hits.withColumn("_publisher", name).withColumn("_head", head)
    for column in ("_publisher", "_head"):
        known = bodies.select(F.col("body").alias(f"{column}_body"))
        rows = rows.join(known, F.regexp_extract(column, BODY_OF_PLACE, 1) == F.col(f"{column}_body"), "left")

    def elsewhere(column: str) -> Column:
        return F.col(f"{column}_body").isNotNull() & ~_is_own_place(F.regexp_extract(column, BODY_OF_PLACE, 2), terr, markers)

    both = F.concat_ws(" ", "_publisher", name_norm("organization.slug"))
    numbers = F.array(*[F.regexp_extract(c, r"(?:^|[ -])([0-9]{2,3})$", 1) for c in (F.col("_publisher"), F.coalesce("organization.slug", F.lit("")))])
    other_number = F.exists(numbers, lambda n: (n != "") & (n.cast("int") != F.lit(terr.department).cast("int")))
    title = F.coalesce(name_norm("title"), F.lit(""))
    last = F.coalesce(name_norm(F.element_at(F.split("title", r"\s+-\s+"), -1)), F.lit(""))
    other_town = F.coalesce(terr.code_of_name(last).isNotNull() & ~terr.is_member_name(last), F.lit(False))
    return rows.select(
        *hits.columns, (elsewhere("_publisher") | other_number | (_names(both, REGIONS) & ~_names(both, markers))).alias("foreign_publisher"),
        (elsewhere("_head") | other_town | _names(title, REGIONS)).alias("foreign_title"))


def tells_communes(description: Column) -> Column:
    """Whether a description announces figures for each commune."""
    return F.coalesce(name_norm(description), F.lit("")).contains(PER_COMMUNE)


def names_territory(title: Column, description: Column, terr: Territory, markers: Iterable[str]) -> Column:
    """Whether a text names the territory or a member commune, or announces figures for each commune."""
    text = F.concat_ws(" ", name_norm(title), name_norm(description))
    return _names(text, [*markers, *sorted(n for n in terr.member_names if n)]) | tells_communes(description)


def is_marker_header(header: Column) -> Column:
    """Whether a header has a geographic role."""
    return RO.role_of(RO.header_words(header)).isNotNull()
