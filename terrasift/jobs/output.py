"""Output jobs: what the sinks write for a harvest, and the geo-service harvest plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.functions.text import layer_slug
from terrasift.jobs.services import SELECT_LAYERS_SQL
from terrasift.jobs.state import CHANGED_LAYER_SETS_SQL
from terrasift.jobs import harvest as HJ
from terrasift.jobs.common import load
from terrasift.jobs.files import filter_features
from terrasift.jobs.services import select_layers
from terrasift.jobs.state import changed_layer_sets
from terrasift.functions.geometry import to_geojson
from terrasift.operators import cells as C
from terrasift.sources import sinks as K


def sink_csv(spark: SparkSession, tables_dir: str, dialect: str = "comma") -> DataFrame:
    """The CSV lines a harvest writes: per resource and file, header first, original column order.

    Write them with `sources.sinks.write_csv`.
    """
    t, _ = load(spark, tables_dir)
    kept = HJ.harvest_territory_rows(spark, tables_dir)
    return K.csv_lines(kept, t.file_headers, dialect, file_count=t.file_count)


def sink_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON lines a harvest writes, one object per kept row, per resource."""
    return K.json_lines(HJ.harvest_territory_rows(spark, tables_dir))


def sink_geojson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FeatureCollections of the feature rows that concern the territory, one or more per layer file."""
    t, _ = load(spark, tables_dir)
    kept = filter_features(spark, tables_dir)
    geo_key = C.first_key(lambda k: k.contains("geo"))
    feats = t.cells.join(kept, ["file_id", "row_no"], "left_semi").dropDuplicates(["file_id", "row_no"])
    feats = feats.select("file_id", "row_no", C.cell(geo_key).alias("_g"),
                         F.map_filter("record", lambda k, v: ~k.contains("geo")).alias("properties"))
    return K.geojson_collections(feats.withColumn("geometry", to_geojson(F.col("_g"))), layer="file_id")


def harvest_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geo harvest plan: every selected layer with the file it is written to, fetched
    unless its service is unchanged since the previous capabilities fetch."""
    status = changed_layer_sets(spark, tables_dir).select("service_url", F.col("status").alias("service_status"))
    sel = select_layers(spark, tables_dir)
    plan = sel.join(status, "service_url", "left")
    action = F.when(F.col("service_status") == "unchanged", "skip").otherwise("fetch")
    return plan.select("service_url", "layer_row_id", "layer_name", "reason", "service_status",
                       F.concat(layer_slug(F.col("layer_name")), F.lit(".geojson")).alias("file"),
                       action.alias("action"))


def scan_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows parsed back from the FeatureCollections the geo sink writes."""
    from terrasift.sources.readers import features_from_collections

    return features_from_collections(sink_geojson(spark, tables_dir))


HARVEST_SERVICES_SQL = f"""
SELECT s.service_url, s.layer_row_id, s.layer_name, s.reason, c.status AS service_status,
  regexp_replace(regexp_replace(s.layer_name, '^.*:', ''), '[^A-Za-z0-9_.-]', '_', 'g') || '.geojson' AS file,
  CASE WHEN c.status = 'unchanged' THEN 'skip' ELSE 'fetch' END AS action
FROM ({SELECT_LAYERS_SQL}) s LEFT JOIN ({CHANGED_LAYER_SETS_SQL}) c USING (service_url)
"""


def _sink_json_sql() -> str:
    from terrasift.jobs.harvest import HARVEST_TERRITORY_ROWS_SQL

    return f"SELECT resource_id, to_json(record)::VARCHAR AS value FROM ({HARVEST_TERRITORY_ROWS_SQL})"


SINK_JSON_SQL = _sink_json_sql()


def _csv_field_sql(v: str) -> str:
    v = f"coalesce({v}, '')"
    return (f"CASE WHEN contains({v}, ',') OR contains({v}, '\"') OR contains({v}, chr(10)) OR contains({v}, chr(13)) "
            f"THEN '\"' || replace({v}, '\"', '\"\"') || '\"' ELSE {v} END")


def _sink_csv_sql() -> str:
    from terrasift.jobs.harvest import HARVEST_TERRITORY_ROWS_SQL

    return f"""
WITH kept AS ({HARVEST_TERRITORY_ROWS_SQL}),
heads AS (SELECT file_id, list(header ORDER BY pos) AS headers
          FROM (SELECT DISTINCT file_id, pos, header FROM file_headers) GROUP BY file_id),
body AS (SELECT k.resource_id, k.file_id, (k.row_no // 1000000)::BIGINT AS part, k.row_no AS line_no,
           array_to_string(list_transform(h.headers, lambda x: {_csv_field_sql('k.record[x]')}), ',') AS line
         FROM kept k JOIN heads h USING (file_id))
SELECT DISTINCT b.resource_id, b.file_id, b.part, -1::BIGINT AS line_no,
       array_to_string(list_transform(h.headers, lambda x: {_csv_field_sql('x')}), ',') AS line
FROM body b JOIN heads h USING (file_id)
UNION ALL
SELECT resource_id, file_id, part, line_no, line FROM body
"""


SINK_CSV_SQL = _sink_csv_sql()
