"""Sinks for kept rows: CSV in two dialects, JSON lines, and GeoJSON feature collections.

Kept rows are in long form (file_id, row_no, record map); each file keeps its own
header order, taken from `file_headers`. Writers partition output by resource id, so
two resources with the same title never overwrite each other, and no resource is
gathered into one task: each output folder is a directory of part files. Writers
take a new folder and fail if it exists; they never delete anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.plans.joins import sized_join

# The two CSV dialects written: comma, and semicolon (written with a BOM by tools that want one).
DIALECTS = {"comma": ",", "semicolon": ";"}


def csv_field(v: Column, sep: str) -> Column:
    """A cell as a CSV field: quoted (quotes doubled) when it holds the separator, a quote or a line break."""
    v = F.coalesce(v, F.lit(""))
    needs = v.contains(sep) | v.contains('"') | v.contains("\n") | v.contains("\r")
    return F.when(needs, F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)


def header_orders(file_headers: DataFrame) -> DataFrame:
    """(file_id, headers array) in position order; a per-file table."""
    h = file_headers.dropDuplicates(["file_id", "pos"])
    return h.groupBy("file_id").agg(F.sort_array(F.collect_list(F.struct("pos", "header"))).alias("_h")).select(
        "file_id", F.transform("_h", lambda x: x["header"]).alias("headers"))


def csv_lines(kept: DataFrame, file_headers: DataFrame, dialect: str = "comma",
              rows_per_part: int = 1_000_000, file_count: int | None = None) -> DataFrame:
    """CSV text lines of kept rows (`resource_id, file_id, part, line_no, line`).

    Cells follow the file's header order. A file's rows are cut into parts of at most
    `rows_per_part` rows, each part starting with the header line (line_no -1), so a
    very large file is written by several tasks as several part files.
    """
    sep = DIALECTS[dialect]
    heads = header_orders(file_headers)
    rows = sized_join(kept, heads, "file_id", bound=file_count)
    line = F.array_join(F.transform("headers", lambda h: csv_field(F.try_element_at(F.col("record"), h), sep)), sep)
    part = (F.col("row_no") / F.lit(rows_per_part)).cast("long")
    body = rows.select("resource_id", "file_id", part.alias("part"), F.col("row_no").alias("line_no"),
                       line.alias("line"))
    parts = body.select("resource_id", "file_id", "part").distinct().join(heads, "file_id")
    head = parts.select("resource_id", "file_id", "part", F.lit(-1).cast("bigint").alias("line_no"),
                        F.array_join(F.transform("headers", lambda h: csv_field(h, sep)), sep).alias("line"))
    return head.unionByName(body)


def write_csv(lines: DataFrame, out_dir: str) -> None:
    """One folder per resource, file and part; each part file starts with the header line."""
    (lines.repartition("resource_id", "file_id", "part")
     .sortWithinPartitions("resource_id", "file_id", "part", "line_no")
     .select("resource_id", "file_id", "part", "line").write.mode("errorifexists")
     .partitionBy("resource_id", "file_id", "part").text(out_dir))


def json_lines(kept: DataFrame) -> DataFrame:
    """Kept rows as JSON objects (`resource_id, value`), one per line."""
    return kept.select("resource_id", F.to_json(F.col("record")).alias("value"))


def write_json(lines: DataFrame, out_dir: str) -> None:
    lines.write.mode("errorifexists").partitionBy("resource_id").text(out_dir)


def geojson_collections(features: DataFrame, layer: str = "file_id", chunk_size: int = 50_000) -> DataFrame:
    """FeatureCollections (`layer, chunk, text`) from feature rows.

    `features` has the layer column, `row_no`, `properties` (map) and `geometry` (GeoJSON
    text, kept as is; null if it is no valid JSON, so that one cell never spoils a collection). Features are grouped in chunks of at most `chunk_size`, in row
    order, so a huge layer becomes several collections instead of one task's memory.
    """
    geom = F.coalesce(F.when(F.try_parse_json("geometry").isNotNull(), F.col("geometry")), F.lit("null"))
    feature = F.concat(F.lit('{"type":"Feature","properties":'), F.to_json(F.col("properties")),
                       F.lit(',"geometry":'), geom, F.lit("}"))
    f = features.select(F.col(layer).alias("layer"), (F.col("row_no") / F.lit(chunk_size)).cast("long").alias("chunk"),
                        "row_no", feature.alias("f"))
    g = f.groupBy("layer", "chunk").agg(F.sort_array(F.collect_list(F.struct("row_no", "f"))).alias("_fs"))
    text = F.concat(F.lit('{"type":"FeatureCollection","features":['),
                    F.array_join(F.transform("_fs", lambda x: x["f"]), ","), F.lit("]}"))
    return g.select("layer", "chunk", text.alias("text"))


def write_geojson(collections: DataFrame, out_dir: str) -> None:
    collections.select("layer", "text").write.mode("errorifexists").partitionBy("layer").text(out_dir)
