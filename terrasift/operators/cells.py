"""Row filters over landed data in long form.

`cells` holds one row per data row of any landed file: `file_id`, `row_no` and
`record`, a map from header to raw cell text. Rows equal in (file_id, row_no) are
copies. Every filter applies its predicate first and removes copies afterwards,
so the de-duplicating shuffle only carries the rows that are kept.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.functions.codes import (
    company_siren, constituency_code, is_department, keep_class, with_code_class,
)
from terrasift.functions.geometry import geometry_any_vertex_in_box, parse_decimal
from terrasift.functions.text import name_norm, strip_ws
from terrasift.plans.joins import sized_join
from terrasift.plans.select import distinct_rows
from terrasift.territory import Territory

def _rec() -> Column:
    return F.col("record")


def cell(key) -> Column:
    """Value of a record key (a name or a Column); null when the key is absent."""
    k = key if isinstance(key, Column) else F.lit(key)
    return F.try_element_at(_rec(), k)


def has_key(key) -> Column:
    k = key if isinstance(key, Column) else F.lit(key)
    return F.coalesce(F.array_contains(F.map_keys(_rec()), k), F.lit(False))


def first_key(pred) -> Column:
    """First record key (in record order) for which `pred(key)` holds, else null."""
    return F.try_element_at(F.filter(F.map_keys(_rec()), pred), F.lit(1))


def first_present(*names: str) -> Column:
    """First of `names` that is a key of the record, else null."""
    return F.coalesce(*[F.when(has_key(n), F.lit(n)) for n in names])


def not_blank(v: Column) -> Column:
    return F.coalesce(strip_ws(v) != "", F.lit(False))


def _keep(cells: DataFrame, pred: Column, *extra: Column) -> DataFrame:
    cols = [F.col("file_id"), F.col("row_no"), *extra, _rec()]
    return distinct_rows(cells.filter(pred).select(*cols))


# ---------------------------------------------------------------------------
# Single-predicate filters


def place_name(v: Column, terr: Territory) -> Column:
    """`name_norm` of a trimmed value, to share between tests of that value.

    Null for values without a letter, which most figures and codes are: no member commune
    is called so, unless the gazetteer has names without letters.
    """
    lettered = all(any(ch.isalpha() for ch in name) for name in terr.member_names)
    return F.when(v.rlike(r"\p{L}"), name_norm(v)) if lettered else name_norm(v)


def is_member_town(v: Column, terr: Territory, name: Column | None = None) -> Column:
    """Whether a cell names a member commune; `name` is the `place_name` of a trimmed `v`, if at hand."""
    if name is not None:
        return terr.is_member_name(name) & (v != "")
    return not_blank(v) & terr.is_member_name(name_norm(v))


def filter_by_name(cells: DataFrame, terr: Territory, key: str = "commune") -> DataFrame:
    """Rows whose town cell names a member commune, ignoring case, accents and separators."""
    return _keep(cells, is_member_town(cell(key), terr))


def is_member_name_postal(town: Column, postal: Column, terr: Territory) -> Column:
    return not_blank(town) & terr.is_member_name_postal(name_norm(town), strip_ws(postal))


def filter_by_name_postal(cells: DataFrame, terr: Territory, town_key: str = "commune",
                          postal_key: str = "code_postal") -> DataFrame:
    """Rows whose town and postal code belong to the same member commune."""
    return _keep(cells, has_key(town_key) & has_key(postal_key)
                 & is_member_name_postal(cell(town_key), cell(postal_key), terr))


def is_member_postal(v: Column, terr: Territory, trimmed: bool = False) -> Column:
    return terr.is_member_postal(v if trimmed else strip_ws(v))


def filter_by_postal(cells: DataFrame, terr: Territory, key: str = "code_postal") -> DataFrame:
    """Rows whose trimmed postal code is a member postal code (no other cleaning)."""
    return _keep(cells, is_member_postal(cell(key), terr))


def is_member_district(v: Column, terr: Territory) -> Column:
    s = strip_ws(v)
    return F.coalesce((s == terr.epci) | terr.is_member_code(F.substring(s, 1, 5)), F.lit(False)) & not_blank(v)


def filter_by_district(cells: DataFrame, terr: Territory, key: str = "IRIS") -> DataFrame:
    """Rows whose district code is the EPCI code or starts with a member commune code."""
    return _keep(cells, is_member_district(cell(key), terr))


def is_epci(v: Column, terr: Territory, trimmed: bool = False) -> Column:
    return F.coalesce((v if trimmed else strip_ws(v)) == terr.epci, F.lit(False))


def epci_key() -> Column:
    return first_key(lambda k: F.lower(k).contains("epci"))


def filter_by_intercommunal(cells: DataFrame, terr: Territory, key: str | None = None) -> DataFrame:
    """Rows whose EPCI cell, trimmed, equals the territory's EPCI code."""
    k = F.lit(key) if key else epci_key()
    return _keep(cells, is_epci(cell(k), terr))


def filter_by_department(cells: DataFrame, terr: Territory, key: str | None = None) -> DataFrame:
    """Rows whose department code is the territory's, whatever its zero padding."""
    k = F.lit(key) if key else first_present("dep", "departement")
    return _keep(cells, F.coalesce(is_department(cell(k), terr), F.lit(False)))


def constituency_key() -> Column:
    return first_key(lambda k: F.lower(k).contains("circonscription") | F.lower(k).startswith("circo"))


def filter_by_constituency(cells: DataFrame, terr: Territory, key: str | None = None) -> DataFrame:
    """Rows whose constituency, normalised to DDD-CC, is one of the territory's."""
    k = F.lit(key) if key else constituency_key()
    code = constituency_code(cell(k))
    return _keep(cells, F.coalesce(terr.is_in(code, terr.constituencies), F.lit(False)),
                 code.alias("constituency"))


def address_key() -> Column:
    return first_key(lambda k: F.lower(k).contains("adresse"))


def is_address_in(v: Column, terr: Territory, whole_words: bool = False, name: Column | None = None) -> Column:
    """A member postal code as a whole 5-digit run, or a member name inside the normalised text.

    Both tests are single compiled expressions (a regex extraction meeting a literal
    array, and one regex alternation of the names), so they stay in generated code.
    `name` is the `place_name` of a trimmed `v`, if at hand.
    """
    text = F.coalesce(v, F.lit(""))
    run = r"(?<![0-9])([0-9]{5})(?![0-9])"
    runs = F.regexp_extract_all(text, F.lit(run), 1)
    postal = sorted(terr.member_postal)
    # Few texts have such a run; only theirs are compared.
    by_code = (text.rlike(run) & F.coalesce(F.arrays_overlap(runs, F.array(*terr._lits(terr.member_postal))), F.lit(False))
               if postal else F.lit(False))
    names = sorted(n for n in terr.member_names if n)
    if not names:
        by_name = F.lit(False)
    else:
        # Where no name begins, the names are not tried one by one.
        first = "".join(re.escape(c) for c in sorted({n[0] for n in names}))
        alt = f"(?=[{first}])(?:{'|'.join(re.escape(n) for n in names)})"
        pattern = rf"(?<!\p{{L}}){alt}(?!\p{{L}})" if whole_words else alt
        by_name = F.coalesce((name_norm(text) if name is None else name).rlike(pattern), F.lit(False))
    return (not_blank(v) if name is None else v != "") & (by_code | by_name)


def filter_by_address(cells: DataFrame, terr: Territory, key: str | None = None,
                      whole_words: bool = False) -> DataFrame:
    """Rows whose address holds a member postal code as a word or a member name as a substring."""
    k = F.lit(key) if key else address_key()
    return _keep(cells, is_address_in(cell(k), terr, whole_words))


def filter_by_latlon(cells: DataFrame, terr: Territory, lat_key: str | None = None,
                     lon_key: str | None = None) -> DataFrame:
    """Rows whose latitude and longitude cells parse and fall inside the box, bounds included."""
    lk = F.lit(lat_key) if lat_key else first_present("latitude", "lat", "Y")
    ok = F.lit(lon_key) if lon_key else first_present("longitude", "lon", "X")
    lat, lon = parse_decimal(cell(lk)), parse_decimal(cell(ok))
    kept = cells.filter(terr.in_bbox(lat, lon)).select("file_id", "row_no", lat.alias("lat"), lon.alias("lon"))
    return distinct_rows(kept)


def geometry_key() -> Column:
    return first_key(lambda k: k.contains("geo"))


def filter_by_geometry(cells: DataFrame, terr: Territory, key: str | None = None) -> DataFrame:
    """Rows whose geometry text has any vertex inside the box."""
    k = F.lit(key) if key else geometry_key()
    return _keep(cells, geometry_any_vertex_in_box(cell(k), terr))


# ---------------------------------------------------------------------------
# Code classification and nature vote


def department_key() -> Column:
    return first_present("dep", "departement")


def classify_codes(cells: DataFrame, terr: Territory, code_key: str = "code_insee",
                   town_key: str | None = "commune") -> DataFrame:
    """Every row with a code cell, labelled rm, hors_rm, amb_insee or amb_cp."""
    town = cell(town_key) if town_key else F.lit(None).cast("string")
    rows = distinct_rows(cells.filter(has_key(code_key)).select("file_id", "row_no", cell(code_key).alias("_cell"), town.alias("_town")))
    rows = with_code_class(rows, F.col("_cell"), terr, F.col("_town") if town_key else None)
    return rows.select("file_id", "row_no", F.col("_code").alias("code"), "code_class")


def nature_votes(rows: DataFrame, value: Column, terr: Territory, group: list[str] | None = None) -> DataFrame:
    """Per file (or per `group`): rows holding only commune codes or only postal codes, and the verdict.

    `rows` must already be free of copies. insee when i >= 3 max(p, 1); cp when
    p >= 3 max(i, 1); else inconnue.
    """
    group = group or ["file_id"]
    v = F.coalesce(strip_ws(value), F.lit(""))
    only_code = terr.is_any_code(v) & ~terr.is_any_postal(v)
    only_postal = terr.is_any_postal(v) & ~terr.is_any_code(v)
    agg = rows.groupBy(*group).agg(
        F.count_if(only_code).alias("only_code"), F.count_if(only_postal).alias("only_postal")
    )
    i, p = F.col("only_code"), F.col("only_postal")
    return agg.withColumn(
        "nature",
        F.when(i >= 3 * F.greatest(p, F.lit(1)), "insee")
        .when(p >= 3 * F.greatest(i, F.lit(1)), "cp")
        .otherwise("inconnue"),
    )


def _verdict(i: Column, p: Column) -> Column:
    return (F.when(i >= 3 * F.greatest(p, F.lit(1)), "insee")
            .when(p >= 3 * F.greatest(i, F.lit(1)), "cp").otherwise("inconnue"))


def nature_votes_pair(rows: DataFrame, a: Column, b: Column, terr: Territory) -> DataFrame:
    """Natures of two code columns of the same files, voted separately in one aggregation."""
    def counts(value):
        v = F.coalesce(strip_ws(value), F.lit(""))
        return (terr.is_any_code(v) & ~terr.is_any_postal(v), terr.is_any_postal(v) & ~terr.is_any_code(v))

    (ia, pa), (ib, pb) = counts(a), counts(b)
    agg = rows.groupBy("file_id").agg(F.count_if(ia).alias("_ia"), F.count_if(pa).alias("_pa"),
                                      F.count_if(ib).alias("_ib"), F.count_if(pb).alias("_pb"))
    return agg.select("file_id", _verdict(F.col("_ia"), F.col("_pa")).alias("nature_a"),
                      _verdict(F.col("_ib"), F.col("_pb")).alias("nature_b"))


def infer_code_nature(cells: DataFrame, terr: Territory, code_key: str = "code_insee") -> DataFrame:
    """Per file with a code column: counts of commune-only and postal-only values and the nature."""
    rows = distinct_rows(cells.filter(has_key(code_key)).select("file_id", "row_no", cell(code_key).alias("v")))
    return nature_votes(rows, F.col("v"), terr)


def filter_by_code(cells: DataFrame, terr: Territory, code_key: str = "code_insee",
                   town_key: str | None = "commune", file_count: int | None = None) -> DataFrame:
    """Rows whose code lies in the territory, collisions settled by class and file nature.

    The class is computed before the join to the per-file natures, and the filter that
    needs both sits above that join, so the class expression is evaluated once per row.
    """
    natures = infer_code_nature(cells, terr, code_key).select("file_id", "nature")
    rows = cells.filter(has_key(code_key) & not_blank(cell(code_key)))
    dep = F.when(department_key().isNotNull(), cell(department_key()))
    rows = with_code_class(rows, cell(code_key), terr, cell(town_key) if town_key else None, dep, out="_class")
    rows = sized_join(rows, natures, "file_id", "left", bound=file_count)
    kept = rows.filter(keep_class(F.col("_class"), F.col("nature")))
    return distinct_rows(kept.select("file_id", "row_no", "record"))


# ---------------------------------------------------------------------------
# Company registry


def build_registry(establishments: DataFrame, terr: Territory, territory_only: bool = True) -> DataFrame:
    """Distinct valid 9-digit company IDs (white space removed) of an establishment export."""
    siren = F.regexp_replace(F.coalesce(F.col("siren"), F.lit("")), r"(?U)\s", "")
    df = establishments
    if territory_only:
        df = df.filter(terr.is_member_code(strip_ws(F.col("commune_code"))))
    return df.select(siren.alias("siren")).filter(F.col("siren").rlike(r"^[0-9]{9}$")).distinct()


def company_key() -> Column:
    return first_key(lambda k: F.lower(k).startswith("siren") | F.lower(k).startswith("siret"))


def semi_join_registry(cells: DataFrame, registry: DataFrame, key: str | None = None) -> DataFrame:
    """Rows whose company ID (9 or 14 digits) starts with a registry SIREN; each row at most once."""
    k = F.lit(key) if key else company_key()
    rows = cells.select("file_id", "row_no", company_siren(cell(k)).alias("siren")).filter(F.col("siren").isNotNull())
    return distinct_rows(rows.join(registry, "siren", "left_semi")).select("file_id", "row_no", "siren")


# ---------------------------------------------------------------------------
# Other row filters


def filter_multilevel(cells: DataFrame, terr: Territory, level_key: str = "echelle_territoire",
                      code_key: str = "code_territoire") -> DataFrame:
    """Indicator rows of member communes (any level) and EPCI-level rows of the territory."""
    v = F.coalesce(strip_ws(cell(code_key)), F.lit(""))
    level = F.upper(F.coalesce(strip_ws(cell(level_key)), F.lit("")))
    pred = has_key(level_key) & has_key(code_key) & (
        terr.is_member_code(v) | ((level == "EPCI") & (v == terr.epci)))
    return _keep(cells, pred)


def filter_dictionary_rows(cells: DataFrame, var_key: str = "COD_VAR", mod_key: str = "COD_MOD") -> DataFrame:
    """Variable rows of code dictionaries: the modality cell is absent or blank."""
    pred = has_key(var_key) & ~not_blank(cell(mod_key))
    return _keep(cells, pred)


def search_rows(cells: DataFrame, file_id: int | None, text: str) -> DataFrame:
    """Rows (of one file, or of all files when `file_id` is None) where some cell contains
    the text, ignoring case; accents are not folded and an empty text keeps every row."""
    q = text.lower()
    rows = cells if file_id is None else cells.filter(F.col("file_id") == file_id)
    if q:
        rows = rows.filter(F.exists(F.map_values(_rec()), lambda v: F.coalesce(F.instr(F.lower(v), q) > 0, F.lit(False))))
    return distinct_rows(rows.select("file_id", "row_no"))
