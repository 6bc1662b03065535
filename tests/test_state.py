"""State jobs agree with SQL statements; plans are stable when nothing changed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terrasift.jobs import state as ST
from tests.compare import assert_same, duck_rows

CASES = [
    (ST.changed_datasets, ST.CHANGED_DATASETS_SQL),
    (ST.refresh_harvest, ST.REFRESH_HARVEST_SQL),
    (ST.diff_resources, ST.DIFF_RESOURCES_SQL),
    (ST.changed_signatures, ST.CHANGED_SIGNATURES_SQL),
    (ST.union_state_index, ST.UNION_STATE_INDEX_SQL),
    (ST.track_failures, ST.TRACK_FAILURES_SQL),
    (ST.apply_review_decisions, ST.APPLY_REVIEW_DECISIONS_SQL),
    (ST.publish_queue, ST.PUBLISH_QUEUE_SQL),
    (ST.changed_layer_sets, ST.CHANGED_LAYER_SETS_SQL),
    (ST.summarize_state, ST.SUMMARIZE_STATE_SQL),
    (ST.backfill_synopses, ST.BACKFILL_SYNOPSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_state_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_build_catalogue_order_and_rows(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(ST.build_catalogue(spark, tables), tables, ST.BUILD_CATALOGUE_SQL, ordered=True)


def test_second_refresh_plans_no_work(spark, odd_dir, tmp_path):
    """Saving the state a harvest would write, then planning again, serves every dataset from cache."""
    from terrasift.jobs.common import load
    from terrasift.operators import portal as P

    t, _ = load(spark, odd_dir)
    hits = P.latest_hits(t.portal_hits)
    res = P.resources(hits).groupBy("dataset_id").agg(F.map_from_entries(F.collect_list(F.struct(
        "resource_id", F.struct("last_modified", F.lit(1).cast("bigint").alias("matched_rows"))))).alias("resources"))
    state = hits.select("dataset_id", "last_modified").join(res, "dataset_id", "left").select(
        F.lit("portal").alias("source"), F.col("dataset_id").alias("key"), F.lit("f").alias("folder"),
        "last_modified", F.lit(1).cast("bigint").alias("matched_rows"), F.lit(True).alias("published"),
        "resources", F.current_timestamp().alias("saved_at"))
    work = tmp_path / "tables"
    work.mkdir()
    for name in ("portal_hits", "communes", "triage_log"):
        t[name].write.parquet(str(work / f"{name}.parquet"))
    state.write.parquet(str(work / "harvest_state.parquet"))
    plan = ST.refresh_harvest(spark, str(work))
    actions = {r.dataset_action for r in plan.select("dataset_action").distinct().collect()}
    assert actions == {"cache"}
    assert plan.filter(F.col("resource_status").isin("new", "modified", "gone")).count() == 0


def test_summaries_run(spark, odd_dir):
    run = {r.outcome: r.datasets for r in ST.summarize_run(spark, odd_dir).collect()}
    n_acc = duck_rows(odd_dir, "SELECT count(DISTINCT dataset_id) FROM triage_log WHERE lower(trim(decision)) = 'accept'")[0][0]
    assert sum(run.values()) == n_acc
    st = {r.source: r for r in ST.summarize_state(spark, odd_dir).collect()}
    assert "triage" in st and st["triage"].entries > 0
    new_state = ST.next_state(spark, odd_dir)
    assert new_state.groupBy("source", "key").count().filter("count > 1").count() == 0
    assert ST.changed_layer_sets(spark, odd_dir).count() > 0
    assert ST.backfill_synopses(spark, odd_dir).filter(~F.col("changed")).count() == 0
