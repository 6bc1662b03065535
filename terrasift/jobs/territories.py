"""One harvest for all groups of communes in the gazetteer at once.

Each row's place is looked up once, in small tables made from the gazetteer, and gives the
groups that keep the row. So the landed rows are read once, however many groups there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.functions.codes import department_code, rebuild_short_code, town_code_of
from terrasift.functions.text import name_norm, strip_ws
from terrasift.jobs.common import load
from terrasift.operators import harvest as H
from terrasift.operators.cells import cell, not_blank
from terrasift.plans.joins import sized_join
from terrasift.territory import Territory


def _key(kind: str, *parts: Column) -> Column:
    return F.concat_ws("|", F.lit(kind), *parts)


def _places(communes: DataFrame) -> DataFrame:
    """(place, groups, by_code): the groups of communes that a value names.

    A 5-digit code may be a commune's code, some communes' postal code, or both; `by_code` is
    the group of the commune with that code, and `by_postal` those with that postal code.
    """
    name, postal = name_norm(F.col("name")), F.explode("postal_codes").alias("postal")
    each = communes.select("epci", "code", name.alias("name"), "department")
    posted = communes.select("epci", name.alias("name"), postal)
    keys = [
        each.select(_key("start", F.col("code")).alias("place"), "epci"), each.select(_key("name", F.col("name")), "epci"),
        each.select(_key("department", department_code(F.col("department"))), "epci"), each.select(_key("group", F.col("epci")), "epci"),
        posted.select(_key("postal", F.col("postal")), "epci"), posted.select(_key("town", F.col("name"), F.col("postal")), "epci")]
    plain = keys[0]
    for more in keys[1:]:
        plain = plain.union(more)
    plain = plain.groupBy("place").agg(F.collect_set("epci").alias("groups"))
    five = each.select("code", "epci", F.lit(True).alias("own")).union(posted.select("postal", "epci", F.lit(False))).groupBy(_key("code", F.col("code")).alias("place")).agg(
        F.collect_set("epci").alias("groups"), F.max(F.when(F.col("own"), F.col("epci"))).alias("by_code"), F.collect_set(F.when(~F.col("own"), F.col("epci"))).alias("by_postal"))
    return plain.unionByName(five, allowMissingColumns=True)


def _keeps_code(group: Column) -> Column:
    """Whether a group of communes keeps a row with a 5-digit code, as for a single territory."""
    as_code, as_postal = F.coalesce(group == F.col("by_code"), F.lit(False)), F.array_contains("by_postal", group)
    town_known = F.col("town_code").isNotNull()
    same_town = (F.col("value") == F.col("town_code")) | F.array_contains("town_postal", F.col("value"))
    is_postal = F.coalesce(F.col("nature"), F.lit("")) == "cp"
    return (F.when(as_code & as_postal, True)
            .when(town_known & (group != F.col("town_group")), False)
            .when(town_known & same_town, True)
            .when(as_code, (F.size("by_postal") == 0) | ~is_postal)
            .otherwise(F.col("by_code").isNull() | is_postal))


def rows_by_territory(rows: DataFrame, communes: DataFrame, terr: Territory, file_count: int | None = None) -> DataFrame:
    """`rows` (with a `roles` map) once per group of communes that keeps them, with its `epci`."""
    columns = rows.columns
    tagged = rows.withColumn("role", H.chosen_role(H.HARVEST_ORDER)).filter("role is not null")
    coded = F.col("role") == "code"
    town, postal, code = cell(H.role("town")), cell(H.role("postal")), cell(H.role("code"))
    value = F.when(coded & not_blank(code), rebuild_short_code(code, H._department_cell()))
    tagged = tagged.withColumn("value", value).withColumn("town_code", F.when(coded, town_code_of(H._town_cell(), terr)))
    v, department = F.col("value"), cell(H.role("department"))
    long = (F.length(v) > 5) & v.rlike("^[0-9]{5}")
    place = (F.when(coded, F.when(v.rlike("^[0-9]{5}$"), _key("code", v)).when(long, _key("start", F.substring(v, 1, 5))).when(v != "", _key("name", name_norm(v))))
             .when((F.col("role") == "postal+town") & not_blank(town), _key("town", name_norm(town), strip_ws(postal)))
             .when((F.col("role") == "town") & not_blank(town), _key("name", name_norm(town)))
             .when(F.col("role") == "postal", _key("postal", strip_ws(postal)))
             .when((F.col("role") == "department") & not_blank(department), _key("department", department_code(department))))
    # A long code may also be that of a group.
    tagged = tagged.withColumn("place", place).withColumn("group_place", F.when(coded & long, _key("group", v)))
    places = _places(communes)
    towns = communes.select(F.col("code").alias("town_code"), F.col("epci").alias("town_group"), F.col("postal_codes").alias("town_postal"))
    groups = places.filter("place like 'group|%'").select(F.col("place").alias("group_place"), F.col("groups").alias("whole_group"))
    found = sized_join(sized_join(sized_join(tagged, places, "place", "left"), towns, "town_code", "left"), groups, "group_place", "left")
    found = sized_join(found, H.code_natures(rows, terr), "file_id", "left", bound=file_count)
    none = F.array().cast("array<string>")
    kept = F.when(F.col("place").startswith("code|"), F.filter("groups", _keeps_code)).otherwise(
        F.array_union(F.coalesce("groups", none), F.coalesce("whole_group", none)))
    return found.withColumn("kept_by", kept).filter(F.size("kept_by") > 0).select(*columns, F.explode("kept_by").alias("epci"))


def harvest_every_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row of an accepted dataset, once for each group of communes whose territory holds it."""
    t, terr = load(spark, tables_dir)
    rows = H.file_rows(t.cells, H.harvest_files(t.landed_files, H.accepted_roles(t.triage_log)), t.file_count)
    kept = rows_by_territory(rows, t.communes, terr, t.file_count)
    return kept.select("epci", "dataset_id", "resource_id", "file_id", "row_no", "record").dropDuplicates(["epci", "file_id", "row_no"])


def write_territories(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write one folder per group and resource, and the kept rows of each pair, zeros included; returns both paths."""
    t, _ = load(spark, tables_dir)
    out = out_dir.rstrip("/")
    (harvest_every_territory(spark, tables_dir).repartition("epci", "resource_id", F.floor(F.col("row_no") / H.WRITTEN_ROWS))
     .write.mode("errorifexists").partitionBy("epci", "resource_id").parquet(f"{out}/rows"))
    counts = spark.read.parquet(f"{out}/rows").groupBy(F.col("epci").cast("string").alias("epci"), "resource_id").agg(F.count("*").alias("kept_rows"))
    groups = [r.epci for r in t.communes.select("epci").distinct().collect()]
    pairs = H.harvest_files(t.landed_files, H.accepted_roles(t.triage_log)).select("resource_id").distinct().select(
        F.explode(F.array(*map(F.lit, sorted(groups)))).alias("epci"), "resource_id")
    pairs.join(counts, ["epci", "resource_id"], "left").withColumn("kept_rows", F.coalesce("kept_rows", F.lit(0))).write.mode("errorifexists").parquet(f"{out}/counts")
    return {"rows": f"{out}/rows", "counts": f"{out}/counts"}
