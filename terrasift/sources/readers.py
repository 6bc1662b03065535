"""Readers of Parquet exports, feature collections and paged API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_parquet(spark: SparkSession, path: str, guard_column: str | None = None, guard_values=(),
                 columns: list[str] | None = None) -> DataFrame:
    """A Parquet table as all-string columns (null as empty text).

    When the caller declares a column clean, `guard_values` become an `IN` filter on it
    that Spark pushes into the Parquet scan, so row groups whose statistics exclude
    every value are skipped. The guard is only exact on clean columns: it compares
    raw values, so callers with padded or dirty codes must leave it off.
    """
    df = spark.read.parquet(path)
    if columns is not None:
        df = df.select(*columns)
    if guard_column is not None:
        df = df.filter(F.col(guard_column).isin(*sorted(guard_values)))
    return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns])


FEATURE_COLLECTION = ("struct<type:string, features:array<struct<type:string, properties:map<string,string>, "
                      "geometry:string>>>")


def features_from_collections(collections: DataFrame, text: str = "text", layer: str = "layer") -> DataFrame:
    """Feature rows (`layer, position, properties, geometry_type, geometry`) from GeoJSON
    FeatureCollection texts. Geometry stays JSON text, whatever its nesting."""
    fc = collections.select(F.col(layer).alias("layer"), F.from_json(F.col(text), FEATURE_COLLECTION).alias("fc"))
    f = fc.select("layer", F.posexplode("fc.features").alias("position", "f"))
    return f.select("layer", "position", F.col("f.properties").alias("properties"),
                    F.get_json_object("f.geometry", "$.type").alias("geometry_type"),
                    F.col("f.geometry").alias("geometry"))


def flatten_api_pages(pages: DataFrame, item_schema: str) -> DataFrame:
    """Items of paged API responses (`query, page, body`): the list under `data` or `results`,
    with the reported `total`, each item parsed with `item_schema`, position kept."""
    env = F.from_json("body", "struct<total:bigint, data:array<string>, results:array<string>>")
    p = pages.select("query", "page", env.alias("e"))
    items = p.select("query", "page", F.col("e.total").alias("total_reported"),
                     F.posexplode(F.coalesce("e.data", "e.results")).alias("pos", "item"))
    return items.select("query", "page", "pos", "total_reported", F.from_json("item", item_schema).alias("d")).select(
        "query", "page", "pos", "total_reported", "d.*")
