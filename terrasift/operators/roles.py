"""Which columns of a file carry geography, told from the words of their headers.

A header is split into words. Most roles have words of their own (`siret`, `epci`); for
communes, a second kind of word tells whether the column holds codes or names (`code
commune`, `nom commune`). Every header gets one role at most, and of several headers with
one role the most explicit one is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.functions.text import name_norm

# Words that settle a role alone; the first role that fits is taken.
ROLE_WORDS = {
    "epci": ("epci", "intercommunalite"),
    "postal": ("postal", "cp", "zip"),
    "company": ("siren", "siret"),
    "constituency": ("circonscription", "circo"),
    "address": ("adresse", "voie"),
    "lat": ("latitude", "lat"),
    "lon": ("longitude", "lon"),
    "geo_point": ("geom", "geometry", "point", "shape"),
}
COMMUNE_WORDS = ("commune", "com", "ville", "geo")
DEPARTMENT_WORDS = ("departement", "dep")
# Codes of the official geography of statistics, which include the commune's.
STATISTICS_WORDS = ("insee", "iris")
CODE_WORDS = ("code", "cod", "num", "numero")
NAME_WORDS = ("nom", "libelle", "lib")

ROLES = ("postal", "town", "code", "department", "epci", "address", "company", "geo_point", "lat", "lon",
         "constituency")


def header_words(header: Column) -> Column:
    """The header's words, in lower case and without accents; `CODGEO` gives `cod` and `geo`."""
    prefixes = "|".join(sorted(CODE_WORDS + NAME_WORDS, key=len, reverse=True))
    parts = "|".join(COMMUNE_WORDS + DEPARTMENT_WORDS + STATISTICS_WORDS + ("epci", "postal"))
    apart = F.regexp_replace(name_norm(header), rf"\b({prefixes})({parts})\b", "$1 $2")
    return F.filter(F.split(apart, "[^a-z0-9]+"), lambda w: w != "")


def _has(words: Column, some: tuple[str, ...]) -> Column:
    return F.arrays_overlap(words, F.array(*[F.lit(w) for w in some]))


def role_of(words: Column) -> Column:
    """The role of a header with these words, or null."""
    named, coded = _has(words, NAME_WORDS), _has(words, CODE_WORDS)
    role = None
    for name, own in ROLE_WORDS.items():
        role = F.when(_has(words, own), name) if role is None else role.when(_has(words, own), name)
    return (role.when(_has(words, STATISTICS_WORDS), F.when(~named, "code"))
            .when(_has(words, ("commune", "com", "ville")) | (_has(words, ("geo",)) & (named | coded)),
                  F.when(coded | (~named & _has(words, ("com",))), "code").otherwise("town"))
            .when(_has(words, DEPARTMENT_WORDS), F.when(~named, "department"))
            .when(words == F.array(F.lit("libelle")), "town"))


def match_column_roles(file_headers: DataFrame) -> DataFrame:
    """Per file and role, the most explicit header: `file_id, role, header, by`.

    `by` is `exact` if all words of the header speak for a role, else `partial`. Exact headers
    come first, then those with more such words, then earlier columns. `geo_point` is a combined
    coordinate column; `lat` and `lon` are matched separately.
    """
    telling = sorted({*COMMUNE_WORDS, *DEPARTMENT_WORDS, *STATISTICS_WORDS, *CODE_WORDS, *NAME_WORDS,
                      *[w for words in ROLE_WORDS.values() for w in words]})
    h = file_headers.select("file_id", "pos", "header", header_words(F.col("header")).alias("words"))
    known = F.size(F.array_intersect("words", F.array(*[F.lit(w) for w in telling])))
    h = h.select("file_id", "header", role_of(F.col("words")).alias("role"), F.struct(
        (known < F.size("words")).alias("partial"), (-known).alias("known"), "pos").alias("order"))
    best = h.filter("role is not null").groupBy("file_id", "role").agg(
        F.min_by("header", "order").alias("header"), F.min("order").alias("order"))
    return best.select("file_id", "role", "header", F.when(F.col("order.partial"), "partial").otherwise("exact").alias("by"))


def detect_roles(matches: DataFrame) -> DataFrame:
    """Keep the most reliable roles per file (`file_id, role, header`).

    Postal, town and code stand on their own. Without them, the first of epci,
    address, company, coordinates (a combined column, else latitude and longitude
    together) and constituency is kept. Department is kept next to a code column, or
    alone when nothing else was found.
    """
    wide = matches.groupBy("file_id").agg(
        *[F.max(F.when(F.col("role") == r, F.col("header"))).alias(r) for r in ROLES])
    c = F.col
    base = c("postal").isNotNull() | c("town").isNotNull() | c("code").isNotNull()
    epci = F.when(~base, c("epci"))
    address = F.when(~base & epci.isNull(), c("address"))
    company = F.when(~base & epci.isNull() & address.isNull(), c("company"))
    later = ~base & epci.isNull() & address.isNull() & company.isNull()
    both = c("lat").isNotNull() & c("lon").isNotNull()
    lat = F.when(later, F.coalesce(c("geo_point"), F.when(both, c("lat"))))
    lon = F.when(later & c("geo_point").isNull() & both, c("lon"))
    constituency = F.when(later & lat.isNull(), c("constituency"))
    nothing = ~base & epci.isNull() & address.isNull() & company.isNull() & lat.isNull() & constituency.isNull()
    department = F.when(c("code").isNotNull() | nothing, c("department"))
    kept = {"postal": c("postal"), "town": c("town"), "code": c("code"), "department": department, "epci": epci,
            "address": address, "company": company, "lat": lat, "lon": lon, "constituency": constituency}
    out = wide.select("file_id", F.explode(F.array(*[
        F.struct(F.lit(r).alias("role"), e.alias("header")) for r, e in kept.items()])).alias("m"))
    return out.select("file_id", "m.role", "m.header").filter(F.col("header").isNotNull())


def roles_map(detected: DataFrame) -> DataFrame:
    """(file_id, roles map) from detected (file_id, role, header) rows."""
    return detected.groupBy("file_id").agg(
        F.map_from_entries(F.collect_list(F.struct("role", "header"))).alias("roles"))
