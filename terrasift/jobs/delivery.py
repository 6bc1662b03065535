"""The latest delivery harvested unaided: columns found by their headers, rows about the territory, and their figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.functions.geometry import parse_decimal
from terrasift.functions.text import name_norm, strip_ws
from terrasift.jobs.common import load
from terrasift.operators import cells as C
from terrasift.operators import harvest as H
from terrasift.plans.joins import sized_join
from terrasift.plans.stored import stored
from terrasift.sources.bodies import scan_bodies


def _first(headers: Column, fits) -> Column:
    """The first header whose normalised name fits."""
    return F.try_element_at(F.filter(headers, lambda h: fits(name_norm(h))), F.lit(1))


def _is_code(name: Column) -> Column:
    return (name.rlike("iris|insee") & ~name.rlike("lib|reg|dep|arr")) | name.isin("codgeo", "depcom", "code commune")


def _is_postal(name: Column) -> Column:
    return name.contains("postal") | (name == "cp")


def _is_town(name: Column) -> Column:
    return (name.rlike("commune|ville|libgeo") | (name == "nom com")) & ~name.rlike("insee|dep") & ~name.startswith("code")


def table_roles(rows: DataFrame) -> DataFrame:
    """(file_id, decided_by, roles, named) per table: the query that decides its rows, the columns that it
    reads, and the code, postal and town columns found. `record` of a table's first row has its headers."""
    headers = F.map_keys("record")
    found = rows.filter("row_no = 0").select(
        "file_id", "record", _first(headers, _is_code).alias("code"), _first(headers, _is_postal).alias("postal"), _first(headers, _is_town).alias("town"))
    latitude, longitude = C.first_present("latitude", "lat", "Y"), C.first_present("longitude", "lon", "X")
    # In order: the query, whether it applies, and the roles that it reads.
    choices = [
        ("filter_by_code", F.col("code").isNotNull(), {"code": F.col("code"), "town": F.col("town")}),
        ("filter_by_name_postal", F.col("postal").isNotNull() & F.col("town").isNotNull(), {"postal": F.col("postal"), "town": F.col("town")}),
        ("filter_by_name", F.col("town").isNotNull(), {"town": F.col("town")}),
        ("filter_by_postal", F.col("postal").isNotNull(), {"postal": F.col("postal")}),
        ("filter_by_intercommunal", C.epci_key().isNotNull(), {"epci": C.epci_key()}),
        ("filter_by_address", C.address_key().isNotNull(), {"address": C.address_key()}),
        ("semi_join_registry", C.company_key().isNotNull(), {"company": C.company_key()}),
        ("filter_by_geometry", C.geometry_key().isNotNull(), {"lat": C.geometry_key()}),
        ("filter_by_latlon", latitude.isNotNull() & longitude.isNotNull(), {"lat": latitude, "lon": longitude}),
        ("filter_by_constituency", C.constituency_key().isNotNull(), {"constituency": C.constituency_key()}),
        ("filter_by_department", C.department_key().isNotNull(), {"department": C.department_key()}),
    ]
    decided = F.coalesce(*[F.when(applies, F.struct(F.lit(name).alias("decided_by"), F.map_filter(
        F.create_map(*[x for role, header in roles.items() for x in (F.lit(role), header)]), lambda _, h: h.isNotNull()).alias("roles"))) for name, applies, roles in choices])
    named = F.array_compact(F.array("code", "postal", "town"))
    return found.select("file_id", named.alias("named"), decided.alias("decided")).filter("decided is not null").select("file_id", "decided.*", "named")


def delivered_rows(bodies: DataFrame) -> DataFrame:
    """All rows of all tables, written once so that no later step decodes the files again; `file_id` is the table."""
    rows = scan_bodies(bodies, carry=("dataset_id", "resource_id")).filter("problem is null").drop("problem")
    return stored(rows.withColumn("file_id", F.struct("body_id", "member")), "delivered-rows")


def kept_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the delivery that lie in the territory, with `decided_by`, `named` and the `commune` that decided."""
    t, terr = load(spark, tables_dir)
    rows = delivered_rows(t.file_bodies)
    tables = stored(table_roles(rows), "table-roles")
    return H.kept_rows(sized_join(rows, tables, "file_id"), terr, H.FULL_ORDER, registry=C.build_registry(t.establishments, terr), tied=True)


def harvest_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the downloaded tables that lies in the territory, and the query that decided it."""
    return kept_delivery(spark, tables_dir).select("dataset_id", "resource_id", "body_id", "member", "row_no", "decided_by", "record")


def write_delivery(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the kept rows by resource, the roles found per table, counts per resource and the unreadable files; returns the paths."""
    t, terr = load(spark, tables_dir)
    out = out_dir.rstrip("/")
    paths = {name: f"{out}/{name}" for name in ("scanned", "roles", "rows", "counts", "unreadable")}
    scan_bodies(t.file_bodies, carry=("dataset_id", "resource_id")).withColumn("file_id", F.struct("body_id", "member")).write.mode("errorifexists").parquet(paths["scanned"])
    scanned = spark.read.parquet(paths["scanned"])
    scanned.filter("problem is not null").select("body_id", F.col("problem").alias("reason")).write.mode("errorifexists").parquet(paths["unreadable"])
    rows = scanned.filter("problem is null").drop("problem")
    table_roles(rows).select("file_id.*", "decided_by", "roles", "named").write.mode("errorifexists").parquet(paths["roles"])
    tables = spark.read.parquet(paths["roles"]).select(F.struct("body_id", "member").alias("file_id"), "decided_by", "roles")
    kept = H.kept_rows(sized_join(rows, tables, "file_id"), terr, H.FULL_ORDER, registry=C.build_registry(t.establishments, terr))
    # Large tables are dealt out in blocks of rows.
    (kept.select("dataset_id", "resource_id", "body_id", "member", "row_no", "decided_by", "record")
     .repartition("resource_id", "body_id", F.floor(F.col("row_no") / H.WRITTEN_ROWS)).write.mode("errorifexists").partitionBy("resource_id").parquet(paths["rows"]))
    total = rows.groupBy("dataset_id", "resource_id").agg(F.count("*").alias("total_rows"))
    some = spark.read.parquet(paths["rows"]).groupBy("resource_id").agg(F.count("*").alias("kept_rows"))
    total.join(some, "resource_id", "left").withColumn("kept_rows", F.coalesce("kept_rows", F.lit(0))).write.mode("errorifexists").parquet(paths["counts"])
    return paths


def commune_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All figures of the delivery in one long table: per commune, table and column, how many numbers, their sum and range.

    Columns that name the place are no figures. Tables are never added up, even under one header.
    """
    rows = kept_delivery(spark, tables_dir).filter("commune is not null")
    cells = rows.select(F.col("commune").alias("code"), "dataset_id", "body_id", "member", "named", F.explode("record").alias("header", "cell")).filter(
        "not array_contains(named, header)")
    number = parse_decimal(F.col("cell"))
    figures = cells.withColumn("number", number).groupBy("code", "dataset_id", "body_id", "member", "header").agg(
        F.count("number").alias("numbers"), F.count_if(F.col("number").isNull() & (strip_ws("cell") != "")).alias("others"),
        F.sum("number").alias("total"), F.min("number").alias("smallest"), F.max("number").alias("largest"))
    return figures.filter("numbers > 0")
