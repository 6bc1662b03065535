"""Jobs that filter landed data rows by one territorial predicate.

Each job reads `cells` (and the gazetteer) from a folder of tables and returns the
kept rows. The `*_SQL` constants state the same results in DuckDB over the same
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.functions.text import name_norm, town_norm
from terrasift.jobs import sql as Q
from terrasift.jobs.common import load
from terrasift.operators import cells as C
from terrasift.plans.joins import sized_join
from terrasift.plans.select import distinct_rows


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Town-like cells of every row with their comparison forms (name_norm, town_norm).

    The town-like key of a row is the first header of its file (by position) that contains
    commune, ville or lib and that the row has; keys without a header position come last.
    """
    t, _ = load(spark, tables_dir)
    like = lambda k: F.lower(k).contains("commune") | F.lower(k).contains("ville") | F.lower(k).contains("lib")
    keys = (
        t.file_headers.filter(like(F.col("header")))
        .groupBy("file_id").agg(F.sort_array(F.collect_set(F.struct("pos", "header")))["header"].alias("_keys"))
    )
    own = C.first_key(like)
    rows = sized_join(t.cells.filter(own.isNotNull()), keys, "file_id", "left", bound=t.file_count)
    listed = F.filter("_keys", lambda k: F.array_contains(F.map_keys("record"), k))
    v = C.cell(F.coalesce(F.try_element_at(listed, F.lit(1)), own))
    out = rows.select("file_id", "row_no", v.alias("value"), name_norm(v).alias("name_norm"),
                      town_norm(v).alias("town_norm"))
    return distinct_rows(out)


NORMALIZE_NAMES_SQL = f"""
WITH keys AS (
  SELECT file_id, list(header ORDER BY pos) AS ks FROM file_headers
  WHERE regexp_matches(lower(header), 'commune|ville|lib')
  GROUP BY file_id),
r AS (
  SELECT c.file_id, c.row_no, c.record, coalesce(
    list_filter(ks, lambda x: map_contains(c.record, x))[1],
    list_filter(map_keys(c.record), lambda x: regexp_matches(lower(x), 'commune|ville|lib'))[1]) AS k
  FROM {Q.dedup_cells()} c LEFT JOIN keys USING (file_id))
SELECT file_id, row_no, record[k] AS value, {Q.name_norm('record[k]')} AS name_norm, {Q.town_norm('record[k]')} AS town_norm
FROM r WHERE k IS NOT NULL
"""


def filter_by_name(spark, tables_dir):
    """Rows whose town cell is a member commune."""
    t, terr = load(spark, tables_dir)
    return C.filter_by_name(t.cells, terr)


FILTER_BY_NAME_SQL = f"""
SELECT file_id, row_no, record FROM {Q.dedup_cells("map_contains(record, 'commune')")}
WHERE {Q.name_norm("record['commune']")} IN (SELECT {Q.name_norm('name')} FROM communes WHERE in_territory)
"""


def filter_by_name_postal(spark, tables_dir):
    """Rows whose town and postal code belong to the same member commune."""
    t, terr = load(spark, tables_dir)
    return C.filter_by_name_postal(t.cells, terr)


FILTER_BY_NAME_POSTAL_SQL = f"""
SELECT file_id, row_no, record
FROM {Q.dedup_cells("map_contains(record, 'commune') AND map_contains(record, 'code_postal')")} c
WHERE EXISTS (SELECT 1 FROM communes m WHERE m.in_territory
  AND {Q.name_norm('m.name')} = {Q.name_norm("c.record['commune']")}
  AND list_contains(m.postal_codes, {Q.trim("c.record['code_postal']")}))
"""


def filter_by_postal(spark, tables_dir):
    """Rows whose postal code is a member postal code."""
    t, terr = load(spark, tables_dir)
    return C.filter_by_postal(t.cells, terr)


FILTER_BY_POSTAL_SQL = f"""
SELECT file_id, row_no, record FROM {Q.dedup_cells("map_contains(record, 'code_postal')")}
WHERE {Q.trim("record['code_postal']")} IN {Q.MEMBER_POSTAL}
"""


def filter_by_district(spark, tables_dir):
    """Rows whose district code is the EPCI code or starts with a member code."""
    t, terr = load(spark, tables_dir)
    return C.filter_by_district(t.cells, terr)


FILTER_BY_DISTRICT_SQL = f"""
SELECT file_id, row_no, record FROM {Q.dedup_cells("map_contains(record, 'IRIS')")}
WHERE {Q.trim("record['IRIS']")} = '{Q.EPCI}'
   OR substr({Q.trim("record['IRIS']")}, 1, 5) IN {Q.MEMBER_CODES}
"""


def classify_codes(spark, tables_dir):
    """Every code cell labelled rm, hors_rm, amb_insee or amb_cp."""
    t, terr = load(spark, tables_dir)
    return C.classify_codes(t.cells, terr)


def _class_sql(v: str, town: str) -> str:
    """The ordered classification rules over a trimmed code `v` and a raw town cell."""
    tn = Q.town_norm(town)
    g = f"(SELECT code, postal_codes, in_territory FROM communes WHERE {Q.name_norm('name')} = {tn} LIMIT 1)"
    return f"""CASE
  WHEN {v} = '{Q.EPCI}' THEN 'rm'
  WHEN length({v}) > 5 AND regexp_matches({v}, '^[0-9]{{5}}')
    THEN CASE WHEN substr({v}, 1, 5) IN {Q.MEMBER_CODES} THEN 'rm' ELSE 'hors_rm' END
  WHEN NOT regexp_matches({v}, '^[0-9]{{5}}$')
    THEN CASE WHEN {Q.name_norm(v)} IN (SELECT {Q.name_norm('name')} FROM communes WHERE in_territory)
         THEN 'rm' ELSE 'hors_rm' END
  WHEN {v} NOT IN {Q.MEMBER_CODES} AND {v} NOT IN {Q.MEMBER_POSTAL} THEN 'hors_rm'
  WHEN {v} IN {Q.MEMBER_CODES} AND {v} IN {Q.MEMBER_POSTAL} THEN 'rm'
  WHEN coalesce({Q.trim(town)}, '') <> '' AND EXISTS {g.replace('LIMIT 1', '')} AND
       NOT (SELECT bool_or(in_territory) FROM communes WHERE {Q.name_norm('name')} = {tn}) THEN 'hors_rm'
  WHEN coalesce({Q.trim(town)}, '') <> '' AND EXISTS (SELECT 1 FROM communes WHERE in_territory
       AND {Q.name_norm('name')} = {tn} AND (code = {v} OR list_contains(postal_codes, {v}))) THEN 'rm'
  WHEN {v} IN {Q.MEMBER_CODES} THEN CASE WHEN {v} IN {Q.ALL_POSTAL} THEN 'amb_insee' ELSE 'rm' END
  ELSE CASE WHEN {v} IN {Q.ALL_CODES} THEN 'amb_cp' ELSE 'rm' END
END"""


CLASSIFY_CODES_SQL = f"""
WITH rows AS (
  SELECT file_id, row_no, coalesce({Q.trim("record['code_insee']")}, '') AS v, record['commune'] AS town
  FROM {Q.dedup_cells("map_contains(record, 'code_insee')")})
SELECT file_id, row_no, v AS code, {_class_sql('v', 'town')} AS code_class FROM rows
"""


def infer_code_nature(spark, tables_dir):
    """Per-file vote: does the code column hold commune codes or postal codes?"""
    t, terr = load(spark, tables_dir)
    return C.infer_code_nature(t.cells, terr)


def _nature_sql(value: str, where: str) -> str:
    return f"""
SELECT file_id, only_code, only_postal,
  CASE WHEN only_code >= 3 * greatest(only_postal, 1) THEN 'insee'
       WHEN only_postal >= 3 * greatest(only_code, 1) THEN 'cp' ELSE 'inconnue' END AS nature
FROM (
  SELECT file_id,
    count(*) FILTER (WHERE v IN {Q.ALL_CODES} AND v NOT IN {Q.ALL_POSTAL}) AS only_code,
    count(*) FILTER (WHERE v IN {Q.ALL_POSTAL} AND v NOT IN {Q.ALL_CODES}) AS only_postal
  FROM (SELECT file_id, row_no, {Q.trim(value)} AS v FROM {Q.dedup_cells(where)})
  GROUP BY file_id)
"""


INFER_CODE_NATURE_SQL = _nature_sql("record['code_insee']", "map_contains(record, 'code_insee')")


def filter_by_code(spark, tables_dir):
    """Rows whose code is in the territory once collisions are settled."""
    t, terr = load(spark, tables_dir)
    return C.filter_by_code(t.cells, terr, file_count=t.file_count)


def _rebuilt_code_sql(code: str, dep: str) -> str:
    c = f"coalesce({Q.trim(code)}, '')"
    d = f"coalesce(nullif(ltrim(coalesce({Q.trim(dep)}, ''), '0'), ''), '0')"
    d2 = f"CASE WHEN length({d}) < 2 THEN lpad({d}, 2, '0') ELSE {d} END"
    c3 = f"CASE WHEN length({c}) < 3 THEN lpad({c}, 3, '0') ELSE {c} END"
    return f"CASE WHEN length({c}) < 5 AND {c} <> '' AND {dep} IS NOT NULL THEN {d2} || {c3} ELSE {c} END"


FILTER_BY_CODE_SQL = f"""
WITH rows AS (
  SELECT file_id, row_no, record,
    {_rebuilt_code_sql("record['code_insee']",
                       "CASE WHEN map_contains(record, 'dep') THEN record['dep'] ELSE record['departement'] END")} AS v,
    record['commune'] AS town
  FROM {Q.dedup_cells("map_contains(record, 'code_insee')")}),
nat AS ({INFER_CODE_NATURE_SQL}),
classed AS (SELECT r.*, {_class_sql('v', 'town')} AS cls, n.nature FROM rows r LEFT JOIN nat n USING (file_id)
            WHERE v <> '')
SELECT file_id, row_no, record FROM classed
WHERE cls = 'rm' OR (cls = 'amb_insee' AND coalesce(nature, '') <> 'cp') OR (cls = 'amb_cp' AND nature = 'cp')
"""


def filter_by_intercommunal(spark, tables_dir):
    """Rows whose EPCI cell is the territory's EPCI."""
    t, terr = load(spark, tables_dir)
    return C.filter_by_intercommunal(t.cells, terr)


def _first_key_sql(cond: str) -> str:
    return f"list_filter(map_keys(record), lambda k: {cond})[1]"


FILTER_BY_INTERCOMMUNAL_SQL = f"""
SELECT file_id, row_no, record FROM {Q.dedup_cells()}
WHERE {Q.trim(f"record[{_first_key_sql('lower(k) LIKE $$%epci%$$')}]")} = '{Q.EPCI}'
"""


def filter_by_department(spark, tables_dir):
    """Rows whose department is the territory's department."""
    t, terr = load(spark, tables_dir)
    return C.filter_by_department(t.cells, terr)


def _dep3_sql(x: str) -> str:
    v = f"ltrim(coalesce({Q.trim(x)}, ''), '0')"
    return f"CASE WHEN length({v}) < 3 THEN lpad({v}, 3, '0') ELSE {v} END"


FILTER_BY_DEPARTMENT_SQL = f"""
SELECT file_id, row_no, record
FROM {Q.dedup_cells("map_contains(record, 'dep') OR map_contains(record, 'departement')")}
WHERE {_dep3_sql("CASE WHEN map_contains(record, 'dep') THEN record['dep'] ELSE record['departement'] END")}
      = '{Q.DEPARTMENT3}'
"""


def filter_by_constituency(spark, tables_dir):
    """Rows whose constituency is one of the territory's."""
    t, terr = load(spark, tables_dir)
    return C.filter_by_constituency(t.cells, terr)


def _constituency_sql(x: str) -> str:
    d = f"regexp_replace(coalesce({x}, ''), '[^0-9]', '', 'g')"
    head = f"coalesce(nullif(ltrim(substr({d}, 1, length({d}) - 2), '0'), ''), '0')"
    head3 = f"CASE WHEN length({head}) < 3 THEN lpad({head}, 3, '0') ELSE {head} END"
    return f"CASE WHEN length({d}) >= 3 THEN {head3} || '-' || right({d}, 2) END"


FILTER_BY_CONSTITUENCY_SQL = f"""
SELECT file_id, row_no, c AS constituency, record FROM (
  SELECT file_id, row_no, record,
    {_constituency_sql("record[" + _first_key_sql("lower(k) LIKE $$%circonscription%$$ OR lower(k) LIKE $$circo%$$") + "]")} AS c
  FROM {Q.dedup_cells()})
WHERE {Q.in_list('c', Q.CONSTITUENCIES)}
"""


def filter_by_address(spark, tables_dir):
    """Rows whose address names a member postal code or commune."""
    t, terr = load(spark, tables_dir)
    return C.filter_by_address(t.cells, terr)


FILTER_BY_ADDRESS_SQL = f"""
WITH rows AS (
  SELECT file_id, row_no, record, record[{_first_key_sql("lower(k) LIKE '%adresse%'")}] AS a FROM {Q.dedup_cells()})
SELECT file_id, row_no, record FROM rows
WHERE coalesce({Q.trim('a')}, '') <> '' AND (
  list_has_any(list_filter(string_split_regex(a, '[^0-9]+'), lambda x: length(x) = 5),
               (SELECT list(p) FROM (SELECT unnest(postal_codes) AS p FROM communes WHERE in_territory)))
  OR EXISTS (SELECT 1 FROM communes WHERE in_territory AND contains({Q.name_norm('a')}, {Q.name_norm('name')})))
"""


def filter_by_latlon(spark, tables_dir):
    """Rows whose coordinates fall in the territory box."""
    t, terr = load(spark, tables_dir)
    return C.filter_by_latlon(t.cells, terr)


def _decimal_sql(x: str) -> str:
    v = f"regexp_replace({Q.trim(x)}, '^([^,]*),', '\\1.')"
    return f"CASE WHEN regexp_matches({v}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN TRY_CAST({v} AS DOUBLE) END"


def _first_present_sql(*names: str) -> str:
    return "coalesce(" + ", ".join(f"CASE WHEN map_contains(record, '{n}') THEN '{n}' END" for n in names) + ")"


FILTER_BY_LATLON_SQL = f"""
SELECT file_id, row_no, lat, lon FROM (
  SELECT file_id, row_no,
    {_decimal_sql("record[" + _first_present_sql('latitude', 'lat', 'Y') + "]")} AS lat,
    {_decimal_sql("record[" + _first_present_sql('longitude', 'lon', 'X') + "]")} AS lon
  FROM {Q.dedup_cells()})
WHERE lat BETWEEN {Q.BBOX['lat_min']} AND {Q.BBOX['lat_max']} AND lon BETWEEN {Q.BBOX['lon_min']} AND {Q.BBOX['lon_max']}
"""


def filter_by_geometry(spark, tables_dir):
    """Rows whose geometry has a vertex in the territory box."""
    t, terr = load(spark, tables_dir)
    return C.filter_by_geometry(t.cells, terr)


_NUM = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_IN_BOX = (f"lat BETWEEN {Q.BBOX['lat_min']} AND {Q.BBOX['lat_max']} "
           f"AND lon BETWEEN {Q.BBOX['lon_min']} AND {Q.BBOX['lon_max']}")


def _any_pair_sql(lons: str, lats: str) -> str:
    return (f"len(list_filter(list_zip({lons}, {lats}), lambda p: TRY_CAST(p[2] AS DOUBLE) BETWEEN "
            f"{Q.BBOX['lat_min']} AND {Q.BBOX['lat_max']} AND TRY_CAST(p[1] AS DOUBLE) BETWEEN "
            f"{Q.BBOX['lon_min']} AND {Q.BBOX['lon_max']})) > 0")


def _geometry_sql(t: str) -> str:
    of = lambda path: f"coalesce(json_extract({t}, '{path}.coordinates'), json_extract({t}, '{path}.geometries'))::VARCHAR"
    coords = f"CASE WHEN json_type({t}, '$.geometry') = 'OBJECT' THEN {of('$.geometry')} ELSE {of('$')} END"
    pair = f"'\\[\\s*({_NUM})\\s*,\\s*({_NUM})'"
    wkt_point = r"'(?i)^POINT\s*\(\s*(-?[0-9]+\.?[0-9]*)\s+(-?[0-9]+\.?[0-9]*)\s*\)$'"
    wkt_pair = r"'(-?[0-9]+\.[0-9]+)\s+(-?[0-9]+\.[0-9]+)'"
    parts = f"string_split(replace({t}, ';', ','), ',')"
    num = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
    lat0 = f"CASE WHEN regexp_matches({Q.trim(parts + '[1]')}, {num}) THEN TRY_CAST({Q.trim(parts + '[1]')} AS DOUBLE) END"
    lon0 = f"CASE WHEN regexp_matches({Q.trim(parts + '[2]')}, {num}) THEN TRY_CAST({Q.trim(parts + '[2]')} AS DOUBLE) END"
    return f"""coalesce(CASE
  WHEN {t} = '' THEN false
  WHEN starts_with({t}, '{{') THEN CASE WHEN json_valid({t}) THEN
      {_any_pair_sql(f"regexp_extract_all({coords}, {pair}, 1)", f"regexp_extract_all({coords}, {pair}, 2)")} END
  WHEN starts_with({t}, '[') THEN false
  WHEN regexp_matches({t}, {wkt_point}) THEN
      TRY_CAST(regexp_extract({t}, {wkt_point}, 2) AS DOUBLE) BETWEEN {Q.BBOX['lat_min']} AND {Q.BBOX['lat_max']}
      AND TRY_CAST(regexp_extract({t}, {wkt_point}, 1) AS DOUBLE) BETWEEN {Q.BBOX['lon_min']} AND {Q.BBOX['lon_max']}
  WHEN upper(substr({t}, 1, 3)) IN ('POL', 'MUL', 'LIN', 'GEO') THEN
      {_any_pair_sql(f"regexp_extract_all({t}, {wkt_pair}, 1)", f"regexp_extract_all({t}, {wkt_pair}, 2)")}
  WHEN len({parts}) < 2 THEN false
  ELSE ({lat0}) BETWEEN {Q.BBOX['lat_min']} AND {Q.BBOX['lat_max']}
       AND ({lon0}) BETWEEN {Q.BBOX['lon_min']} AND {Q.BBOX['lon_max']}
END, false)"""


FILTER_BY_GEOMETRY_SQL = f"""
SELECT file_id, row_no, record FROM (
  SELECT file_id, row_no, record, coalesce({Q.trim("record[" + _first_key_sql("contains(k, 'geo')") + "]")}, '') AS t
  FROM {Q.dedup_cells()})
WHERE {_geometry_sql('t')}
"""


def filter_multilevel(spark, tables_dir):
    """Commune-level rows of members and EPCI-level rows of the territory."""
    t, terr = load(spark, tables_dir)
    return C.filter_multilevel(t.cells, terr)


FILTER_MULTILEVEL_SQL = f"""
SELECT file_id, row_no, record
FROM {Q.dedup_cells("map_contains(record, 'echelle_territoire') AND map_contains(record, 'code_territoire')")}
WHERE coalesce({Q.trim("record['code_territoire']")}, '') IN {Q.MEMBER_CODES}
   OR (upper(coalesce({Q.trim("record['echelle_territoire']")}, '')) = 'EPCI'
       AND {Q.trim("record['code_territoire']")} = '{Q.EPCI}')
"""


def filter_dictionary_rows(spark, tables_dir):
    """Variable rows of code dictionaries."""
    t, _ = load(spark, tables_dir)
    return C.filter_dictionary_rows(t.cells)


FILTER_DICTIONARY_ROWS_SQL = f"""
SELECT file_id, row_no, record FROM {Q.dedup_cells("map_contains(record, 'COD_VAR')")}
WHERE coalesce({Q.trim("record['COD_MOD']")}, '') = ''
"""


def build_registry(spark, tables_dir):
    """Valid 9-digit company IDs of establishments located in member communes."""
    t, terr = load(spark, tables_dir)
    return C.build_registry(t.establishments, terr)


BUILD_REGISTRY_SQL = f"""
SELECT DISTINCT regexp_replace(siren, '{Q.WS}', '', 'g') AS siren FROM establishments
WHERE commune_code IN {Q.MEMBER_CODES}
  AND regexp_matches(regexp_replace(siren, '{Q.WS}', '', 'g'), '^[0-9]{{9}}$')
"""


def semi_join_registry(spark, tables_dir):
    """Rows whose company ID belongs to a territory company."""
    t, terr = load(spark, tables_dir)
    return C.semi_join_registry(t.cells, C.build_registry(t.establishments, terr))


SEMI_JOIN_REGISTRY_SQL = f"""
WITH rows AS (
  SELECT file_id, row_no,
    regexp_replace(coalesce(record[{_first_key_sql("lower(k) LIKE 'siren%' OR lower(k) LIKE 'siret%'")}], ''),
                   '{Q.WS}', '', 'g') AS v
  FROM {Q.dedup_cells()})
SELECT file_id, row_no, substr(v, 1, 9) AS siren FROM rows
WHERE regexp_matches(v, '^([0-9]{{9}}|[0-9]{{14}})$') AND substr(v, 1, 9) IN ({BUILD_REGISTRY_SQL})
"""


def search_rows(spark, tables_dir, file_id: int | None = None, text: str = "valmorin"):
    """Rows where any cell contains a text, ignoring case: of one file, or of every file."""
    t, _ = load(spark, tables_dir)
    return C.search_rows(t.cells, file_id, text)


SEARCH_ROWS_SQL = """
SELECT DISTINCT file_id, row_no FROM cells
WHERE len(list_filter(map_values(record), lambda x: contains(lower(x), 'valmorin'))) > 0
"""
