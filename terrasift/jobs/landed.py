"""Jobs over the manifest of landed files: encodings, delimiters, payload kinds, headers,
previews, inventories and encoding damage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.jobs import sql as Q
from terrasift.jobs.common import load
from terrasift.operators import harvest as H
from terrasift.plans.joins import sized_join
from terrasift.plans.select import distinct_rows, first_per_key
from terrasift.sources import landed as L


def sniff_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """utf-8-sig, utf-8 or cp1252 per landed file, from its first bytes."""
    t, _ = load(spark, tables_dir)
    return L.sniff_encoding(t.landed_files)


SNIFF_ENCODING_SQL = f"""
WITH h AS (SELECT file_id, regexp_replace(hex(prefix), '{L._CUT_TAIL}', '') AS x FROM landed_files)
SELECT file_id, CASE WHEN x = '' THEN 'utf-8'
                     WHEN try(decode(unhex(x))) IS NOT NULL AND starts_with(x, 'EFBBBF') THEN 'utf-8-sig'
                     WHEN try(decode(unhex(x))) IS NOT NULL THEN 'utf-8' ELSE 'cp1252' END AS encoding
FROM h
"""


def sniff_delimiter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The field delimiter of every file with a header line."""
    t, _ = load(spark, tables_dir)
    return L.sniff_delimiter(t.landed_files)


SNIFF_DELIMITER_SQL = """
WITH c AS (
  SELECT file_id, regexp_replace(first_line, '"[^"]*"', '', 'g') AS b FROM landed_files WHERE first_line IS NOT NULL),
n AS (SELECT file_id, [length(b) - length(replace(b, ';', '')), length(b) - length(replace(b, chr(9), '')),
                       length(b) - length(replace(b, '|', '')), length(b) - length(replace(b, ',', ''))] AS k FROM c)
SELECT file_id, CASE WHEN list_max(k) = 0 THEN ','
  ELSE [';', chr(9), '|', ','][list_position(k, list_max(k))] END AS delimiter FROM n
"""


def screen_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """binary, html, dictionary or data per landed file."""
    t, _ = load(spark, tables_dir)
    return L.screen_payloads(t.landed_files, t.file_headers)


def _ci_hex(word: str) -> str:
    """Hex pattern of an ASCII word in any letter case."""
    out = []
    for ch in word:
        if ch.isalpha():
            out.append(f"(?:{ord(ch.upper()):02X}|{ord(ch.lower()):02X})")
        else:
            out.append(f"{ord(ch):02X}")
    return "".join(out)


_HTML_HEX = ("^(?:20|09|0A|0B|0C|0D|EFBBBF)*(?:" + _ci_hex("<!doctype html") + "|" + _ci_hex("<html") + ")")

SCREEN_PAYLOADS_SQL = f"""
WITH first AS (SELECT file_id, lower({Q.trim('min(header)')}) AS h0 FROM file_headers WHERE pos = 0 GROUP BY file_id)
SELECT l.file_id,
  CASE WHEN starts_with(hex(l.prefix), '504B0304') OR starts_with(hex(l.prefix), '1F8B')
            OR starts_with(hex(l.prefix), '425A68') OR starts_with(hex(l.prefix), '50415231')
            OR starts_with(hex(l.prefix), '25504446') THEN 'binary'
       WHEN regexp_matches(hex(l.prefix), '{_HTML_HEX}') THEN 'html'
       WHEN f.h0 IN ('colonne', 'column', 'champ', 'field', 'variable', 'nom', 'libelle') THEN 'dictionary'
       ELSE 'data' END AS kind
FROM landed_files l LEFT JOIN first f USING (file_id)
"""


def scan_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered column names split from each file's header line."""
    t, _ = load(spark, tables_dir)
    return L.scan_headers(t.landed_files)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5, max_chars: int = 200) -> DataFrame:
    """The first `n` distinct rows of each file, cells cut to `max_chars`, with the file's total.

    Row numbers alone tell where a file's first rows end and how many it has: they are
    gathered as bits, 64 neighbours in one long. Whole records are read once that is
    known, so only those of first rows are ever sorted or shuffled.
    """
    t, _ = load(spark, tables_dir)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("row_no").bitwiseAND(63).cast("int"))
    words = t.cells.groupBy("file_id", F.shiftright("row_no", 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    totals = words.groupBy("file_id").agg(F.sum(F.coalesce(F.bit_count("_bits"), F.lit(1))).alias("total"))
    places = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit("_bits", i) == 1)
    # A missing row number counts as one row, before all others.
    numbers = F.coalesce(F.transform(places, lambda i: F.shiftleft("_word", 6) + i), F.array(F.lit(None).cast("bigint")))
    first = F.slice(F.sort_array(F.flatten(F.collect_list("_numbers"))), 1, n)
    ends = first_per_key(words, ["file_id"], [F.col("_word")], n).withColumn("_numbers", numbers).groupBy("file_id").agg(
        F.array_max(first).alias("_end"))
    rows = sized_join(t.cells, totals.join(ends, "file_id"), "file_id", bound=t.file_count)
    kept = distinct_rows(rows.filter(F.col("row_no").isNull() | (F.col("row_no") <= F.col("_end"))))
    cut = F.transform_values("record", lambda k, v: F.substring(v, 1, max_chars))
    return kept.select("file_id", "row_no", cut.alias("record"), "total", (F.col("total") > n).alias("truncated"))


PREVIEW_ROWS_SQL = f"""
WITH d AS {Q.dedup_cells()},
tot AS (SELECT file_id, count(*) AS total FROM d GROUP BY file_id)
SELECT file_id, row_no, map_from_entries(list_transform(map_entries(record),
         lambda e: {{'key': e.key, 'value': substr(e.value, 1, 200)}})) AS record, total, total > 5 AS truncated
FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY row_no) AS rn FROM d) JOIN tot USING (file_id)
WHERE rn <= 5
"""


def inventory_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file (archive junk skipped): format, bytes and parsed record count."""
    t, _ = load(spark, tables_dir)
    counts = distinct_rows(t.cells.select("file_id", "row_no")).groupBy("file_id").agg(F.count("*").alias("records"))
    files = t.landed_files.filter(~H.is_archive_junk(F.col("member")))
    ext = F.lower(F.regexp_extract(F.regexp_replace("url", r"[?#].*$", ""), r"\.([A-Za-z0-9]+)$", 1))
    fmt = F.coalesce(F.lower(F.col("declared_format")), F.when(ext != "", ext))
    return files.join(counts, "file_id", "left").select(
        "file_id", "dataset_id", fmt.alias("format"), "bytes", F.coalesce("records", F.lit(0)).alias("records"))


INVENTORY_FILES_SQL = f"""
WITH counts AS (SELECT file_id, count(*) AS records FROM {Q.dedup_cells()} GROUP BY file_id)
SELECT l.file_id, l.dataset_id,
  coalesce(lower(l.declared_format),
           nullif(lower(regexp_extract(regexp_replace(l.url, '[?#].*$', ''), '\\.([A-Za-z0-9]+)$', 1)), '')) AS format,
  l.bytes, coalesce(c.records, 0) AS records
FROM landed_files l LEFT JOIN counts c USING (file_id)
WHERE l.member IS NULL OR NOT contains(l.member, '__MACOSX')
"""


def audit_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: files, files with U+FFFD characters, and their total count.

    Counted over header names and cell values of distinct rows; a partial
    aggregation per file, then a join to the per-file manifest.
    """
    t, _ = load(spark, tables_dir)
    text = F.concat_ws("", F.array_join(F.map_keys("record"), ""), F.array_join(F.map_values("record"), ""))
    rows = distinct_rows(t.cells.select("file_id", "row_no", F.regexp_count(text, F.lit("\ufffd")).alias("bad")))
    per_file = rows.groupBy("file_id").agg(F.sum("bad").alias("bad"))
    files = t.landed_files.select("file_id", "dataset_id").join(per_file, "file_id", "left")
    bad = F.coalesce(F.col("bad"), F.lit(0))
    return files.groupBy("dataset_id").agg(
        F.count("*").alias("files"), F.count_if(bad > 0).alias("bad_files"), F.sum(bad).cast("bigint").alias("bad_chars"))


AUDIT_ENCODING_SQL = f"""
WITH per_file AS (
  SELECT file_id, sum(length(array_to_string(map_keys(record), '') || coalesce(array_to_string(map_values(record), ''), ''))
    - length(replace(array_to_string(map_keys(record), '') || coalesce(array_to_string(map_values(record), ''), ''),
                     chr(65533), ''))) AS bad
  FROM {Q.dedup_cells()} GROUP BY file_id)
SELECT dataset_id, count(*) AS files, count(*) FILTER (WHERE coalesce(bad, 0) > 0) AS bad_files,
       sum(coalesce(bad, 0))::BIGINT AS bad_chars
FROM landed_files LEFT JOIN per_file USING (file_id) GROUP BY dataset_id
"""


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The establishment export read as all-string columns, cut to member communes by a
    guard that Spark pushes into the Parquet scan (its commune codes are clean)."""
    from terrasift.sources.readers import scan_parquet as read

    t, terr = load(spark, tables_dir)
    return read(spark, f"{t.folder}/establishments.parquet", guard_column="commune_code",
                guard_values=terr.member_codes)


SCAN_PARQUET_SQL = f"""
SELECT coalesce(siret, '') AS siret, coalesce(siren, '') AS siren, coalesce(name, '') AS name,
       coalesce(commune_code, '') AS commune_code, coalesce(postal_code, '') AS postal_code,
       coalesce(town, '') AS town, coalesce(status, '') AS status, coalesce(CAST(created_on AS VARCHAR), '') AS created_on
FROM establishments WHERE commune_code IN {Q.MEMBER_CODES}
"""
