"""Map-service layers and the gazetteer: box screens, layer selection, URL cleaning, code spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.functions.text import name_norm
from terrasift.jobs import sql as Q
from terrasift.jobs.common import SETTINGS, load

# OGC request keys that are dropped from a service URL to get its base address.
OGC_QUERY_KEYS = ("service", "request", "version", "typename", "typenames", "layers", "outputformat", "bbox",
                  "srsname", "crs", "count", "maxfeatures")

# A layer box larger than this many territory boxes is not trusted without a probe.
MAX_BOX_RATIO = 10


def _box_missing() -> F.Column:
    b = F.col("bbox")
    return b.isNull() | b["west"].isNull() | b["east"].isNull() | b["south"].isNull() | b["north"].isNull()


def _overlaps() -> F.Column:
    lon_min, lat_min, lon_max, lat_max = SETTINGS.bbox
    b = F.col("bbox")
    return (b["west"] <= lon_max) & (b["east"] >= lon_min) & (b["south"] <= lat_max) & (b["north"] >= lat_min)


def filter_layers_bbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layers whose box overlaps the territory box (touching counts); a missing box passes."""
    t, _ = load(spark, tables_dir)
    return (t.service_layers.filter(_box_missing() | _overlaps())
            .select("layer_row_id", _box_missing().alias("bbox_missing")))


_BOX = Q.BBOX
FILTER_LAYERS_BBOX_SQL = f"""
SELECT layer_row_id, bbox_missing FROM (
  SELECT layer_row_id, (bbox IS NULL OR bbox.west IS NULL OR bbox.east IS NULL OR bbox.south IS NULL
                        OR bbox.north IS NULL) AS bbox_missing, bbox FROM service_layers)
WHERE bbox_missing OR (bbox.west <= {_BOX['lon_max']} AND bbox.east >= {_BOX['lon_min']}
                       AND bbox.south <= {_BOX['lat_max']} AND bbox.north >= {_BOX['lat_min']})
"""


def concerning_layers(layers: DataFrame) -> DataFrame:
    """Layers that concern the territory, with the `reason`, judged by `bbox` and `probe_has_data`.

    An overlapping box up to ten territory boxes is trusted; a larger or missing box needs a positive probe.
    """
    lon_min, lat_min, lon_max, lat_max = SETTINGS.bbox
    area_limit = MAX_BOX_RATIO * (lon_max - lon_min) * (lat_max - lat_min)
    b = F.col("bbox")
    area = (b["east"] - b["west"]) * (b["north"] - b["south"])
    reason = (F.when(~_box_missing() & (area <= area_limit), "bbox")
              .when(F.coalesce(F.col("probe_has_data"), F.lit(False)), "probe"))
    return layers.filter(_box_missing() | _overlaps()).withColumn("reason", reason).filter("reason is not null")


def select_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layers that concern the territory. Services left with no layer do not appear."""
    t, _ = load(spark, tables_dir)
    return concerning_layers(t.service_layers).select("service_url", "layer_row_id", "layer_name", "reason")


SELECT_LAYERS_SQL = f"""
SELECT service_url, layer_row_id, layer_name, reason FROM (
  SELECT s.*, CASE WHEN NOT f.bbox_missing AND (bbox.east - bbox.west) * (bbox.north - bbox.south)
                        <= {MAX_BOX_RATIO} * ({_BOX['lon_max']} - ({_BOX['lon_min']})) * ({_BOX['lat_max']} - {_BOX['lat_min']})
                   THEN 'bbox' WHEN coalesce(probe_has_data, false) THEN 'probe' END AS reason
  FROM service_layers s JOIN ({FILTER_LAYERS_BBOX_SQL}) f USING (layer_row_id))
WHERE reason IS NOT NULL
"""


def _query_key(p: F.Column) -> F.Column:
    return F.substring_index(p, "=", 1)


def base_url(url: F.Column) -> F.Column:
    """A service URL without OGC request keys (any case); other keys keep their first value, in order."""
    base = F.substring_index(url, "?", 1)
    rest = F.when(F.instr(url, "?") > 0, F.substring(url, F.instr(url, "?") + 1, F.length(url)))
    params = F.filter(F.split(F.coalesce(rest, F.lit("")), "&"), lambda p: p != "")
    kept = F.filter(params, lambda p: ~F.lower(_query_key(p)).isin(*OGC_QUERY_KEYS))
    first = F.filter(kept, lambda p, i: ~F.exists(F.slice(kept, 1, i), lambda q: _query_key(q) == _query_key(p)))
    return F.when(F.size(first) > 0, F.concat(base, F.lit("?"), F.array_join(first, "&"))).otherwise(base)


def clean_service_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct service URL and its base address."""
    t, _ = load(spark, tables_dir)
    return t.service_layers.select("service_url").distinct().select("service_url",
                                                                     base_url(F.col("service_url")).alias("base_url"))


def code_space_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 5-digit gazetteer value: commune code only, postal code only, or both; and whether
    it is a member commune's code or postal code."""
    t, _ = load(spark, tables_dir)
    c = t.communes
    codes = c.select(F.col("code").alias("value"), F.lit(True).alias("_c"), F.lit(False).alias("_p"),
                     F.col("in_territory").alias("_mc"), F.lit(False).alias("_mp"))
    postal = c.select(F.explode("postal_codes").alias("value"), F.lit(False).alias("_c"), F.lit(True).alias("_p"),
                      F.lit(False).alias("_mc"), F.col("in_territory").alias("_mp"))
    g = codes.unionByName(postal).groupBy("value").agg(
        F.bool_or("_c").alias("c"), F.bool_or("_p").alias("p"), F.bool_or("_mc").alias("member_code"),
        F.bool_or("_mp").alias("member_postal"))
    space = F.when(F.col("c") & F.col("p"), "both").when(F.col("c"), "code_only").otherwise("postal_only")
    return g.select("value", space.alias("space"), "member_code", "member_postal")


CODE_SPACE_SETS_SQL = """
WITH v AS (SELECT code AS value, true AS c, false AS p, in_territory AS mc, false AS mp FROM communes
           UNION ALL SELECT unnest(postal_codes), false, true, false, in_territory FROM communes)
SELECT value, CASE WHEN bool_or(c) AND bool_or(p) THEN 'both' WHEN bool_or(c) THEN 'code_only' ELSE 'postal_only' END AS space,
       bool_or(mc) AS member_code, bool_or(mp) AS member_postal
FROM v GROUP BY value
"""


def audit_gazetteer(spark: SparkSession, tables_dir: str, expected_size: int = 340,
                    territory_codes: list[str] | None = None) -> DataFrame:
    """Violations of the gazetteer: wrong size, missing territory codes, repeated normalised names."""
    t, _ = load(spark, tables_dir)
    c = t.communes
    size = c.agg(F.count("*").alias("n")).filter(F.col("n") != expected_size).select(
        F.lit("size").alias("kind"), F.col("n").cast("string").alias("detail"))
    if territory_codes is None:
        wanted = c.filter("in_territory").select(F.col("code").alias("detail"))
    else:
        wanted = spark.createDataFrame([(x,) for x in territory_codes], "detail string")
    missing = wanted.join(c.select(F.col("code").alias("detail")), "detail", "left_anti").select(
        F.lit("missing_code").alias("kind"), "detail")
    dup = (c.groupBy(name_norm(F.col("name")).alias("detail")).count().filter(F.col("count") >= 2)
           .select(F.lit("duplicate_name").alias("kind"), "detail"))
    return size.unionByName(missing).unionByName(dup)


AUDIT_GAZETTEER_SQL = f"""
SELECT 'size' AS kind, CAST(count(*) AS VARCHAR) AS detail FROM communes HAVING count(*) <> 340
UNION ALL
SELECT 'duplicate_name', {Q.name_norm('name')} FROM communes GROUP BY {Q.name_norm('name')} HAVING count(*) >= 2
"""
