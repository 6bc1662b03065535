"""Sniffing and screening of landed files before any parsing.

`landed_files` holds one row per downloaded file or archive member, with its first
bytes (`prefix`) and its first text line. Everything here is a column expression
over that manifest (one row per file), so it scales with the number of files and
never opens the files themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.functions.text import strip_ws
from terrasift.plans.select import first_per_key

# Field delimiters in tie-break order.
DELIMITERS = (";", "\t", "|", ",")

# File signatures (hex) of formats that are not text tables: ZIP, gzip, bzip2, Parquet, PDF.
BINARY_SIGNATURES = ("504B0304", "1F8B", "425A68", "50415231", "25504446")

# First headers that mark a column dictionary rather than data.
DICTIONARY_FIRST_HEADERS = ("colonne", "column", "champ", "field", "variable", "nom", "libelle")

_UTF8_BOM = "EFBBBF"
# A UTF-8 sequence cut at the end of a sample (hex, anchored at the end): a lone lead byte, or the
# first two or three bytes of a character. After E0, ED, F0 and F4, not every second byte begins one.
_FIRST_TWO_OF_FOUR = "F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]"
_CUT_TAIL = (r"(?:C[2-9A-F]|D[0-9A-F]|E[0-9A-F]|F[0-4]|E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]"
             f"|(?:{_FIRST_TWO_OF_FOUR})(?:[89AB][0-9A-F])?)$")


def encoding_of(prefix: Column) -> Column:
    """utf-8-sig, utf-8 or cp1252 for a byte sample, once a cut trailing character is dropped."""
    h = F.regexp_replace(F.hex(prefix), _CUT_TAIL, "")
    valid = F.is_valid_utf8(F.unhex(h).cast("string"))
    return (F.when(h == "", F.lit("utf-8"))
            .when(valid & h.startswith(_UTF8_BOM), F.lit("utf-8-sig"))
            .when(valid, F.lit("utf-8"))
            .otherwise(F.lit("cp1252")))


def sniff_encoding(landed_files: DataFrame) -> DataFrame:
    return landed_files.select("file_id", encoding_of(F.col("prefix")).alias("encoding"))


def delimiter_of(first_line: Column) -> Column:
    """Most frequent of ; tab | , outside double quotes; ties by that order; none -> comma."""
    bare = F.regexp_replace(first_line, r'"[^"]*"', "")
    counts = [
        F.struct((F.length(bare) - F.length(F.replace(bare, F.lit(d), F.lit("")))).alias("n"),
                 F.lit(-i).alias("rank"), F.lit(d).alias("d"))
        for i, d in enumerate(DELIMITERS)
    ]
    best = F.array_max(F.array(*counts))
    return F.when(best["n"] > 0, best["d"]).otherwise(F.lit(","))


def sniff_delimiter(landed_files: DataFrame) -> DataFrame:
    return (landed_files.filter(F.col("first_line").isNotNull())
            .select("file_id", delimiter_of(F.col("first_line")).alias("delimiter")))


def split_header_line(line: Column, delimiter: Column) -> Column:
    """Names of a header line: split on the delimiter outside double quotes, quotes and BOM removed."""
    outside = r'(?=(?:[^"]*"[^"]*")*[^"]*$)'
    line, parts = F.regexp_replace(line, r"^\x{feff}", ""), None
    for d in DELIMITERS:
        pattern = ("\\t" if d == "\t" else "\\" + d if d in "|" else d) + outside
        expr = F.split(line, pattern)
        parts = F.when(delimiter == d, expr) if parts is None else parts.when(delimiter == d, expr)
    return F.transform(parts, lambda h: F.regexp_replace(h, r'^"(.*)"$', "$1"))


def scan_headers(landed_files: DataFrame) -> DataFrame:
    """(file_id, pos, header) for every file with a first line."""
    files = landed_files.filter(F.col("first_line").isNotNull()).select(
        "file_id", "first_line", delimiter_of(F.col("first_line")).alias("delimiter"))
    return files.select("file_id", F.posexplode(split_header_line(F.col("first_line"), F.col("delimiter")))
                        .alias("pos", "header"))


def is_html(prefix: Column) -> Column:
    text = prefix.cast("string")
    return F.coalesce(text.rlike(r"^[\s\x{feff}]*(?i)(<!doctype html|<html)"), F.lit(False))


def is_binary(prefix: Column) -> Column:
    h = F.hex(prefix)
    return F.coalesce(F.exists(F.array(*[F.lit(s) for s in BINARY_SIGNATURES]), lambda s: h.startswith(s)),
                      F.lit(False))


def screen_payloads(landed_files: DataFrame, file_headers: DataFrame) -> DataFrame:
    """binary, html, dictionary or data for every landed file (members judged by their own bytes)."""
    first = first_per_key(file_headers.filter(F.col("pos") == 0), ["file_id"], [F.col("header")])
    first = first.select("file_id", F.lower(strip_ws(F.col("header"))).alias("_h0"))
    files = landed_files.select("file_id", "prefix").join(first, "file_id", "left")
    kind = (F.when(is_binary(F.col("prefix")), "binary")
            .when(is_html(F.col("prefix")), "html")
            .when(F.coalesce(F.col("_h0").isin(*DICTIONARY_FIRST_HEADERS), F.lit(False)), "dictionary")
            .otherwise("data"))
    return files.select("file_id", kind.alias("kind"))
