"""A whole harvest run: keep the territory's rows, write them, and save the new state.

This is the job a scheduler starts. Each step writes its result before the next one
reads it, so the lineage is cut at every written table and an executor lost late in
the run only recomputes the current step:

1. the kept rows are written as one folder per resource id;
2. per-resource counts are computed from what was written (not from a recomputation);
3. the new state (failed datasets keep their old row) is written as a new snapshot,
   never over the snapshot being read.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from terrasift.jobs import state as ST
from terrasift.jobs.common import load
from terrasift.operators import harvest as H
from terrasift.operators import state as S


def harvest_run(spark: SparkSession, tables_dir: str, out_dir: str, state_root: str,
                run_id: str | None = None) -> dict:
    """Run the harvest and write rows, counts and state; returns the written paths."""
    t, terr = load(spark, tables_dir)
    files = H.harvest_files(t.landed_files, H.accepted_roles(t.triage_log))
    kept = H.harvest_rows(t.cells, t.landed_files, t.triage_log, terr, t.file_count)
    rows_dir = f"{out_dir.rstrip('/')}/rows"
    H.write_by_resource(kept, rows_dir, fmt="parquet")
    written = spark.read.parquet(rows_dir)
    counts = H.resource_counts(files, t.cells, written.select("dataset_id", "resource_id", "file_id", "row_no"),
                               t.file_count)
    counts_dir = f"{out_dir.rstrip('/')}/resource_counts"
    counts.write.mode("errorifexists").parquet(counts_dir)
    new_state = ST.next_state(spark, tables_dir).withColumn("saved_at", F.current_timestamp())
    snapshot = S.write_snapshot(new_state, state_root, run_id)
    return {"rows": rows_dir, "resource_counts": counts_dir, "state": snapshot}
