"""Jobs that read landed files through their headers: dictionaries, labels, points,
features, ragged unions and mixed-type sorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.functions.geometry import is_point_geometry, parse_decimal, point_geometry_in_box
from terrasift.functions.text import strip_ws
from terrasift.jobs import sql as Q
from terrasift.jobs.common import load
from terrasift.jobs.rows import _decimal_sql
from terrasift.operators import cells as C
from terrasift.plans.joins import sized_join
from terrasift.plans.stored import stored
from terrasift.plans.select import distinct_rows, first_per_key, global_rank

DICTIONARY_KEY_HEADERS = ("colonne", "column", "champ", "field", "variable")
# Columns that a ragged union drops (row numbers, scores and ids added by export tools).
RAGGED_DROPPED = ("_i", "_rand", "_score", "_id")


def _headers(t) -> DataFrame:
    return t.file_headers.dropDuplicates(["file_id", "pos"])


def _dictionary_files(t) -> DataFrame:
    """Dictionary files of both layouts with the headers that hold their columns and labels."""
    h = _headers(t)
    first = first_per_key(h.filter(F.col("pos") == 0), ["file_id"], [F.col("header")]).select(
        "file_id", F.col("header").alias("_h0"))
    lower = F.lower(strip_ws(F.col("header")))
    label_h = h.groupBy("file_id").agg(
        F.min_by("header", F.when(lower == "description fr", F.col("pos"))).alias("_fr"),
        F.min_by("header", F.when(lower.contains("description"), F.col("pos"))).alias("_desc"),
        F.min_by("header", F.when(F.col("pos") == 1, F.col("pos"))).alias("_p1"),
        F.bool_or(F.col("header") == "COD_VAR").alias("_codvar"))
    files = first.join(label_h, "file_id").withColumn(
        "_layout2", F.lower(strip_ws(F.col("_h0"))).isin(*DICTIONARY_KEY_HEADERS))
    return files.filter(F.col("_codvar") | F.col("_layout2")).withColumn(
        "_label_h", F.coalesce("_fr", "_desc", "_p1"))


def _dictionary_entries(t) -> DataFrame:
    """(file_id, row_no, column, label) from dictionary files, values trimmed; copies of rows go."""
    rows = sized_join(t.cells, _dictionary_files(t), "file_id", bound=t.file_count)
    long_label = strip_ws(C.cell("LIB_VAR_LONG"))
    col1 = strip_ws(C.cell("COD_VAR"))
    lab1 = F.when(F.coalesce(long_label, F.lit("")) != "", long_label).otherwise(strip_ws(C.cell("LIB_VAR")))
    col2 = strip_ws(C.cell(F.col("_h0")))
    lab2 = strip_ws(C.cell(F.col("_label_h")))
    out = rows.select("file_id", "row_no",
                      F.when(F.col("_codvar"), col1).otherwise(col2).alias("column"),
                      F.when(F.col("_codvar"), lab1).otherwise(lab2).alias("label"))
    return distinct_rows(out.filter((F.coalesce("column", F.lit("")) != "") & (F.coalesce("label", F.lit("")) != "")))


_DICT_FILES_SQL = f"""
WITH h AS (SELECT DISTINCT file_id, pos, header FROM file_headers),
fl AS (SELECT file_id,
         min(header) FILTER (WHERE pos = 0) AS h0,
         arg_min(header, pos) FILTER (WHERE lower({Q.trim('header')}) = 'description fr') AS h_fr,
         arg_min(header, pos) FILTER (WHERE contains(lower({Q.trim('header')}), 'description')) AS h_desc,
         arg_min(header, pos) FILTER (WHERE pos = 1) AS h_p1,
         bool_or(header = 'COD_VAR') AS codvar
       FROM h GROUP BY file_id),
files AS (SELECT *, coalesce(h_fr, h_desc, h_p1) AS label_h FROM fl
          WHERE codvar OR lower({Q.trim('h0')}) IN ('colonne', 'column', 'champ', 'field', 'variable'))"""

_DICT_ENTRIES_SQL = f"""{_DICT_FILES_SQL},
e AS (SELECT c.file_id, c.row_no,
        CASE WHEN f.codvar THEN {Q.trim("c.record['COD_VAR']")} ELSE {Q.trim("c.record[f.h0]")} END AS "column",
        CASE WHEN f.codvar THEN CASE WHEN coalesce({Q.trim("c.record['LIB_VAR_LONG']")}, '') <> ''
                                     THEN {Q.trim("c.record['LIB_VAR_LONG']")} ELSE {Q.trim("c.record['LIB_VAR']")} END
             ELSE {Q.trim("c.record[f.label_h]")} END AS label
      FROM {Q.dedup_cells()} c JOIN files f USING (file_id))
SELECT * FROM e WHERE coalesce("column", '') <> '' AND coalesce(label, '') <> ''
"""

SCAN_DICTIONARY_SQL = f'SELECT DISTINCT file_id, "column", label FROM ({_DICT_ENTRIES_SQL})'

LABEL_COLUMNS_SQL = f"""
WITH e AS (SELECT d.*, l.dataset_id FROM ({_DICT_ENTRIES_SQL}) d JOIN landed_files l USING (file_id)),
firsts AS (SELECT dataset_id, "column" AS header, arg_min(label, (file_id, row_no)) AS label FROM e
           GROUP BY dataset_id, "column"),
heads AS (SELECT DISTINCT h.file_id, h.pos, h.header, l.dataset_id FROM file_headers h JOIN landed_files l USING (file_id)
          WHERE h.file_id NOT IN (SELECT file_id FROM ({_DICT_FILES_SQL} SELECT file_id FROM files)))
SELECT h.file_id, h.pos, h.header, coalesce(f.label, h.header) AS label
FROM heads h LEFT JOIN firsts f ON f.dataset_id = h.dataset_id AND f.header = h.header
"""


def scan_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(column, label) pairs of every dictionary file, once per file."""
    t, _ = load(spark, tables_dir)
    return _dictionary_entries(t).select("file_id", "column", "label").distinct()


def label_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header of a non-dictionary file with the label its dataset's dictionaries give it
    (first definition wins), else the header itself."""
    t, _ = load(spark, tables_dir)
    files = t.landed_files.select("file_id", "dataset_id")
    entries = _dictionary_entries(t).join(files, "file_id")
    first = entries.groupBy("dataset_id", F.col("column").alias("header")).agg(
        F.min_by("label", F.struct("file_id", "row_no")).alias("_label"))
    heads = _headers(t).join(_dictionary_files(t).select("file_id"), "file_id", "left_anti").join(files, "file_id")
    return heads.join(first, ["dataset_id", "header"], "left").select(
        "file_id", "pos", "header", F.coalesce("_label", "header").alias("label"))


def extract_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of files with latitude and longitude columns as points with their other non-blank cells."""
    t, _ = load(spark, tables_dir)
    h = _headers(t)
    lat_h = h.filter(F.col("header").rlike(r"(?i)\b(lat|latitude)\b")).groupBy("file_id").agg(
        F.min_by("header", "pos").alias("_lat"))
    lon_h = h.filter(F.col("header").rlike(r"(?i)\b(lon|lng|longitude)\b")).groupBy("file_id").agg(
        F.min_by("header", "pos").alias("_lon"))
    files = lat_h.join(lon_h, "file_id")
    rows = sized_join(t.cells, files, "file_id", bound=t.file_count)
    lat, lon = parse_decimal(C.cell(F.col("_lat"))), parse_decimal(C.cell(F.col("_lon")))
    props = F.map_filter("record", lambda k, v: (k != F.col("_lat")) & (k != F.col("_lon"))
                         & (F.coalesce(strip_ws(v), F.lit("")) != ""))
    out = rows.select("file_id", "row_no", lat.alias("lat"), lon.alias("lon"), props.alias("props"))
    return distinct_rows(out.filter(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)))


EXTRACT_POINTS_SQL = f"""
WITH h AS (SELECT DISTINCT file_id, pos, header FROM file_headers),
la AS (SELECT file_id, arg_min(header, pos) AS lat_h FROM h WHERE regexp_matches(header, '(?i)\\b(lat|latitude)\\b') GROUP BY file_id),
lo AS (SELECT file_id, arg_min(header, pos) AS lon_h FROM h WHERE regexp_matches(header, '(?i)\\b(lon|lng|longitude)\\b') GROUP BY file_id),
r AS (SELECT c.*, lat_h, lon_h FROM {Q.dedup_cells()} c JOIN la USING (file_id) JOIN lo USING (file_id)),
p AS (SELECT file_id, row_no, record, lat_h, lon_h,
        {_decimal_sql('record[lat_h]')} AS lat,
        {_decimal_sql('record[lon_h]')} AS lon FROM r)
SELECT file_id, row_no, lat, lon,
  map_from_entries(list_filter(map_entries(record), lambda e: e.key <> lat_h AND e.key <> lon_h
                               AND coalesce({Q.trim('e.value')}, '') <> '')) AS props
FROM p WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
"""


def filter_features(spark: SparkSession, tables_dir: str, prop: str | None = None) -> DataFrame:
    """Feature rows (files with a geo column) that concern the territory.

    With a property, its trimmed value must be a member commune code. Without one,
    a point geometry must lie in the box and any other non-blank geometry is kept.
    """
    t, terr = load(spark, tables_dir)
    key = C.first_key(lambda k: k.contains("geo"))
    rows = t.cells.filter(key.isNotNull())
    if prop is not None:
        keep = terr.is_member_code(strip_ws(C.cell(prop)))
    else:
        g = C.cell(key)
        blank = F.coalesce(strip_ws(g), F.lit("")) == ""
        keep = ~blank & F.when(is_point_geometry(g), point_geometry_in_box(g, terr)).otherwise(F.lit(True))
    return distinct_rows(rows.filter(F.coalesce(keep, F.lit(False))).select("file_id", "row_no"))


def _filter_features_sql() -> str:
    from terrasift.jobs.rows import _first_key_sql, _geometry_sql

    t = "t"
    gtype = (f"CASE WHEN json_valid({t}) THEN CASE WHEN json_type({t}, '$.geometry') = 'OBJECT' "
             f"THEN json_extract_string({t}, '$.geometry.type') ELSE json_extract_string({t}, '$.type') END END")
    coords = (f"CASE WHEN json_type({t}, '$.geometry') = 'OBJECT' THEN json_extract({t}, '$.geometry.coordinates')::VARCHAR "
              f"ELSE json_extract({t}, '$.coordinates')::VARCHAR END")
    num = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    pair = f"'\\[\\s*({num})\\s*,\\s*({num})'"
    first_in_box = (f"coalesce(TRY_CAST(regexp_extract({coords}, {pair}, 2) AS DOUBLE) BETWEEN {Q.BBOX['lat_min']} AND "
                    f"{Q.BBOX['lat_max']} AND TRY_CAST(regexp_extract({coords}, {pair}, 1) AS DOUBLE) BETWEEN "
                    f"{Q.BBOX['lon_min']} AND {Q.BBOX['lon_max']}, false)")
    is_point = f"((starts_with({t}, '{{') AND coalesce({gtype}, '') = 'Point') OR regexp_matches({t}, '(?i)^POINT\\s*\\('))"
    return f"""
SELECT DISTINCT file_id, row_no FROM (
  SELECT file_id, row_no, coalesce({Q.trim("record[" + _first_key_sql("contains(k, 'geo')") + "]")}, '') AS t
  FROM cells WHERE len(list_filter(map_keys(record), lambda k: contains(k, 'geo'))) > 0)
WHERE t <> '' AND (NOT {is_point} OR (CASE WHEN starts_with(t, '{{') THEN CASE WHEN json_valid(t) THEN {first_in_box}
                                                                              ELSE false END
                                          ELSE {_geometry_sql('t')} END))
"""


FILTER_FEATURES_SQL = _filter_features_sql()


def union_ragged(spark: SparkSession, tables_dir: str, file_ids: Sequence[int] | None = None) -> DataFrame:
    """Rows of the listed files as one table in long form; by default those of each dataset, by file id.

    Columns are the headers in order of first appearance (files as listed, then header
    position), minus export helper columns; a row lacking a column gets an empty
    value. Every input row is kept, repeats included.
    """
    t, _ = load(spark, tables_dir)
    files = t.landed_files.select("file_id", "dataset_id", F.col("file_id").alias("place"))
    if file_ids is not None:
        listed = spark.createDataFrame(list(enumerate(dict.fromkeys(file_ids))), "place bigint, file_id bigint")
        files = t.landed_files.select("file_id", F.lit("").alias("dataset_id")).join(listed, "file_id")
    h = _headers(t).join(files, "file_id").filter(~F.col("header").isin(*RAGGED_DROPPED))
    first = h.groupBy("dataset_id", "header").agg(F.min(F.struct("place", "pos")).alias("_first"))
    cols = first.groupBy("dataset_id").agg(F.sort_array(F.collect_list(F.struct("_first", "header"))).alias("_c"))
    cols = cols.select("dataset_id", F.transform("_c", lambda x: x["header"]).alias("_cols"))
    rows = sized_join(t.cells, files.join(cols, "dataset_id"), "file_id", bound=t.file_count)
    out = rows.select("file_id", "row_no", "record", F.posexplode("_cols").alias("col_pos", "column"))
    return out.select("file_id", "row_no", "column", F.col("col_pos").cast("int"),
                      F.coalesce(C.cell(F.col("column")), F.lit("")).alias("value"))


UNION_RAGGED_SQL = """
WITH h AS (SELECT DISTINCT f.file_id, f.pos, f.header, l.dataset_id FROM file_headers f JOIN landed_files l USING (file_id)
           WHERE f.header NOT IN ('_i', '_rand', '_score', '_id')),
firsts AS (SELECT dataset_id, header, min((file_id, pos)) AS fp FROM h GROUP BY dataset_id, header),
cols AS (SELECT dataset_id, header, (row_number() OVER (PARTITION BY dataset_id ORDER BY fp) - 1)::INTEGER AS col_pos FROM firsts)
SELECT c.file_id, c.row_no, cols.header AS "column", cols.col_pos, coalesce(c.record[cols.header], '') AS value
FROM cells c JOIN landed_files l USING (file_id) JOIN cols ON cols.dataset_id = l.dataset_id
"""


def sort_rows_mixed(spark: SparkSession, tables_dir: str, file_id: int | None = None,
                    header: str | None = None) -> DataFrame:
    """Rows of one file sorted on one column: plain numbers first (numeric order), then other
    text in French collation, then nulls; ties by row_no; `rank` from 1.

    By default the file with the most rows and its first column. The rank comes from a
    distributed sort (see `plans.select.global_rank`), not a single-partition window.
    """
    t, _ = load(spark, tables_dir)
    if file_id is None:
        file_id = t.cells.groupBy("file_id").count().orderBy(F.desc("count"), "file_id").first()[0]
    if header is None:
        header = (_headers(t).filter((F.col("file_id") == file_id) & (F.col("pos") == 0)).first() or [None] * 3)[2]
    rows = distinct_rows(t.cells.filter(F.col("file_id") == file_id)).select(
        "row_no", C.cell(header).alias("value"))
    numeric = F.col("value").rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
    tier = F.when(F.col("value").isNull(), 2).when(numeric, 0).otherwise(1)
    text = F.when(~numeric, F.collate(F.col("value"), "fr"))
    return global_rank(stored(rows, "column"), [tier, *[F.when(numeric, k) for k in _number_order(F.col("value"))], text, F.col("row_no")], "row_no")


def _number_order(value: F.Column) -> list[F.Column]:
    """Keys that order plain decimals of any length by value: sign, digits before the point, and all digits.

    For negative numbers both turn round: lengths are negative and digits are exchanged,
    with an end mark, as the longer one of two equal beginnings is the smaller number.
    """
    whole = F.regexp_extract(value, r"^[+-]?0*([0-9]*)", 1)
    digits = F.concat(whole, F.regexp_extract(value, r"\.([0-9]*?)0*$", 1))
    negative = value.startswith("-") & digits.rlike("[1-9]")
    length = F.when(digits.rlike("[1-9]"), F.length(whole)).otherwise(0)
    return [(~negative).cast("int"), F.when(negative, -length).otherwise(length),
            F.when(negative, F.concat(F.translate(digits, "0123456789", "9876543210"), F.lit("~"))).when(digits.rlike("[1-9]"), digits).otherwise("")]
