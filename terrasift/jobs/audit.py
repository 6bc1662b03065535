"""Jobs that act on an audit of past output, and totals over harvested flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.functions.geometry import parse_decimal
from terrasift.functions.text import strip_ws
from terrasift.jobs import sql as Q
from terrasift.jobs.common import load
from terrasift.jobs.harvest import HARVEST_FLOWS_SQL, audit_false_positives, audited_files, harvest_flows
from terrasift.jobs.rows import _decimal_sql
from terrasift.operators import cells as C
from terrasift.operators import harvest as H
from terrasift.operators import state as S
from terrasift.plans.select import distinct_rows, first_per_key

# Rows that one audit may remove in all.
MIN_REMOVED, MAX_REMOVED = 0, 120_000
FLOW_WEIGHT = "NBFLUX_C20_ACTOCC15P"


def commuting_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons and flow rows per pair of home and work commune, for flows that touch the territory.

    Codes stay as written, trimmed; a missing one is empty. Weights that are no numbers add
    nothing. They are added as decimals, so the order of rows doesn't matter.
    """
    code = lambda header: F.coalesce(strip_ws(C.cell(header)), F.lit(""))
    flows = distinct_rows(harvest_flows(spark, tables_dir).select(
        "file_id", "row_no", code("COMMUNE").alias("origin"), code("DCLT").alias("destination"),
        parse_decimal(C.cell(FLOW_WEIGHT)).cast("decimal(28,12)").alias("weight")))
    return flows.groupBy("origin", "destination").agg(
        F.coalesce(F.sum("weight").cast("double"), F.lit(0.0)).alias("persons"), F.count("*").alias("rows"))


COMMUTING_MATRIX_SQL = f"""
WITH flows AS (
  SELECT DISTINCT file_id, row_no, coalesce({Q.trim("record['COMMUNE']")}, '') AS origin,
         coalesce({Q.trim("record['DCLT']")}, '') AS destination,
         TRY_CAST({_decimal_sql(f"record['{FLOW_WEIGHT}']")} AS DECIMAL(28, 12)) AS weight
  FROM ({HARVEST_FLOWS_SQL}))
SELECT origin, destination, coalesce(sum(weight)::DOUBLE, 0) AS persons, count(*) AS rows
FROM flows GROUP BY origin, destination
"""


def apply_audit_verdicts(spark: SparkSession, tables_dir: str, min_removed: int = MIN_REMOVED,
                         max_removed: int = MAX_REMOVED) -> DataFrame:
    """The harvest state after the false-positive audit: one row per (source, key) that is left.

    Modified datasets get their new row count and wait for publication again; datasets to
    retype lose their row, so the next harvest reads them afresh. If the audit would
    remove fewer or more rows than allowed, nothing changes. `write_audit` also writes the data.
    """
    t, _ = load(spark, tables_dir)
    return _state_after(t, audit_false_positives(spark, tables_dir, min_removed, max_removed).filter("guard_ok"))


def _state_after(t, audit: DataFrame) -> DataFrame:
    state = first_per_key(t.harvest_state, ["source", "key"],
                          [F.col("saved_at").desc_nulls_last(), F.col("matched_rows").desc_nulls_last()])
    verdicts = audit.select(
        F.lit("portal").alias("source"), F.col("dataset_id").alias("key"), "rows_after", "verdict")
    rows = state.join(verdicts, ["source", "key"], "left").filter("not verdict <=> 'retype'")
    modified = F.col("verdict").eqNullSafe("modified")
    return rows.select(
        "source", "key", "last_modified", F.when(modified, F.col("rows_after")).otherwise(F.col("matched_rows")).alias("matched_rows"),
        F.when(modified, False).otherwise(F.col("published")).alias("published"),
        F.when(modified, "modified").otherwise("kept").alias("action"))


def write_audit(spark: SparkSession, tables_dir: str, out_dir: str, state_root: str, run_id: str | None = None,
                min_removed: int = MIN_REMOVED, max_removed: int = MAX_REMOVED) -> dict | None:
    """Carry out the audit: kept rows of modified datasets, roles of retyped ones, and a new state snapshot.

    Returns the written paths, or None if the audit is outside its limits; nothing is written then.
    """
    t, terr = load(spark, tables_dir)
    audit = audit_false_positives(spark, tables_dir, min_removed, max_removed).filter("guard_ok")
    verdicts = audit.select("dataset_id", "verdict")
    if verdicts.isEmpty():
        return None
    files = audited_files(t).join(verdicts, "dataset_id")
    kept = H.kept_rows(H.file_rows(t.cells, files.filter("verdict = 'modified'").drop("verdict"), t.file_count), terr, ("code",), file_count=t.file_count)
    rows = f"{out_dir.rstrip('/')}/rows"
    H.write_by_resource(distinct_rows(kept), rows, fmt="parquet")
    roles = H.accepted_roles(t.triage_log).join(verdicts.filter("verdict = 'retype'"), "dataset_id", "left_semi")
    postal = F.coalesce(F.try_element_at("roles", F.lit("postal")), F.try_element_at("roles", F.lit("code")))
    others = F.map_filter("roles", lambda k, v: ~k.isin("code", "postal"))
    retyped = f"{out_dir.rstrip('/')}/roles"
    roles.withColumn("roles", F.map_concat(others, F.create_map(F.lit("postal"), postal))).write.mode("errorifexists").parquet(retyped)
    state = _state_after(t, audit).withColumn("saved_at", F.current_timestamp())
    return {"rows": rows, "roles": retyped, "state": S.write_snapshot(state, state_root, run_id)}
