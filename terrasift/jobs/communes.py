"""What the harvest holds on each commune of the territory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.functions.text import strip_ws
from terrasift.jobs import sql as Q
from terrasift.jobs.common import load
from terrasift.jobs.harvest import HARVEST_KEPT_SQL
from terrasift.operators import harvest as H
from terrasift.plans.select import distinct_rows


def profile_communes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvested rows, their datasets and registered companies of each member commune.

    The role that decided a row ties it to a commune; rows tied to none are counted in one
    row without a code. So the rows add up to those of the harvest.
    """
    t, terr = load(spark, tables_dir)
    rows = H.file_rows(t.cells, H.harvest_files(t.landed_files, H.accepted_roles(t.triage_log)), t.file_count)
    kept = H.kept_rows(rows, terr, H.HARVEST_ORDER, file_count=t.file_count, tied=True)
    tied = distinct_rows(kept.select("file_id", "row_no", "dataset_id", "commune"))
    # First per dataset: a commune with a third of all rows is a few records per task.
    counts = tied.groupBy("commune", "dataset_id").agg(F.count("*").alias("rows")).groupBy(F.col("commune").alias("_code")).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("datasets"))
    siren = F.regexp_replace(F.coalesce("siren", F.lit("")), r"(?U)\s", "")
    companies = t.establishments.select(strip_ws("commune_code").alias("code"), siren.alias("siren")).filter(
        F.col("siren").rlike("^[0-9]{9}$") & terr.is_member_code(F.col("code"))).distinct().groupBy("code").agg(F.count("*").alias("companies"))
    members = t.communes.filter("in_territory").select("code", "name").unionByName(spark.createDataFrame([(None, None)], "code string, name string"))
    found = members.join(counts, F.col("code").eqNullSafe(F.col("_code")), "left").join(companies, "code", "left")
    return found.select("code", "name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "datasets", "companies")])


PROFILE_COMMUNES_SQL = f"""
WITH members AS (SELECT code, name, {Q.name_norm('name')} AS norm FROM communes WHERE in_territory),
names AS (SELECT norm, min(code) AS code FROM members GROUP BY norm),
tied AS (
  SELECT dataset_id, CASE WHEN role = 'code' AND coalesce(nature, '') <> 'cp' THEN m.code
                          WHEN role IN ('town', 'postal+town') THEN n.code END AS code
  FROM ({HARVEST_KEPT_SQL}) LEFT JOIN members m ON m.code = substr(v, 1, 5)
  LEFT JOIN names n ON n.norm = {Q.name_norm("record[roles['town']]")}),
counts AS (SELECT code, count(*) AS rows, count(DISTINCT dataset_id) AS datasets FROM tied GROUP BY code),
companies AS (
  SELECT {Q.trim('commune_code')} AS code, count(DISTINCT regexp_replace(siren, '{Q.WS}', '', 'g')) AS companies
  FROM establishments WHERE regexp_matches(regexp_replace(siren, '{Q.WS}', '', 'g'), '^[0-9]{{9}}$') GROUP BY ALL)
SELECT a.code, a.name, coalesce(rows, 0)::BIGINT AS rows, coalesce(datasets, 0) AS datasets, coalesce(companies, 0) AS companies
FROM (SELECT code, name FROM members UNION ALL SELECT NULL, NULL) a
LEFT JOIN counts c ON c.code IS NOT DISTINCT FROM a.code LEFT JOIN companies b ON b.code = a.code
"""
