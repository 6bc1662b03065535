"""Incremental-state jobs: what changed since the saved state, what to do next, the new state.

Every stateful step is `(old state, input) -> new state` over tables; the saved
state is the newest complete Parquet snapshot (see `operators.state`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.functions.text import folder_name, strip_ws
from terrasift.functions.text import summarize_text as synopsis_of
from terrasift.jobs import sql as Q
from terrasift.jobs.common import load
from terrasift.operators import harvest as H
from terrasift.operators import portal as P
from terrasift.operators import state as S
from terrasift.plans.select import distinct_rows, first_per_key

_LATEST_STATE_SQL = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, key ORDER BY saved_at DESC NULLS LAST) AS _rn
  FROM harvest_state) WHERE _rn = 1)"""
_LATEST_HITS_SQL = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY fetched_at DESC, hit_id DESC) AS _rn
  FROM portal_hits) WHERE _rn = 1)"""


def _portal_state(t) -> DataFrame:
    return S.latest_state(t.harvest_state).filter(F.col("source") == "portal")


def changed_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets that are new, or whose last_modified differs (in any direction) from the saved one."""
    t, _ = load(spark, tables_dir)
    cur = P.latest_hits(t.portal_hits).select("dataset_id", "last_modified")
    st = _portal_state(t).select(F.col("key").alias("dataset_id"), F.col("last_modified").alias("_s"),
                                 F.lit(True).alias("_in"))
    j = cur.join(st, "dataset_id", "left")
    reason = F.when(F.col("_in").isNull(), "new").when(~F.col("last_modified").eqNullSafe(F.col("_s")), "modified")
    return j.select("dataset_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


CHANGED_DATASETS_SQL = f"""
SELECT h.dataset_id, CASE WHEN s.key IS NULL THEN 'new' ELSE 'modified' END AS reason
FROM {_LATEST_HITS_SQL} h LEFT JOIN (SELECT * FROM {_LATEST_STATE_SQL} WHERE source = 'portal') s ON s.key = h.dataset_id
WHERE s.key IS NULL OR h.last_modified IS DISTINCT FROM s.last_modified
"""


def _resource_plan(t) -> DataFrame:
    """Current resources (latest hit) full-outer-joined to the saved ones, with statuses and actions."""
    hits = P.latest_hits(t.portal_hits)
    cur_ds = hits.select("dataset_id", F.col("last_modified").alias("_cur_lm"), F.lit(True).alias("_in_cur"))
    cur = first_per_key(P.resources(hits), ["dataset_id", "resource_id"], [F.col("position")]).select(
        "dataset_id", "resource_id", F.col("last_modified").alias("_r_lm"), F.lit(True).alias("_r_cur"))
    st = _portal_state(t)
    st_ds = st.select(F.col("key").alias("dataset_id"), F.col("last_modified").alias("_st_lm"),
                      F.col("matched_rows").alias("_st_rows"), F.lit(True).alias("_in_st"))
    st_res = st.select(F.col("key").alias("dataset_id"), F.explode("resources").alias("resource_id", "s")).select(
        "dataset_id", "resource_id", F.col("s.last_modified").alias("_s_lm"),
        F.col("s.matched_rows").alias("_s_rows"), F.lit(True).alias("_r_st"))
    res = cur.join(st_res, ["dataset_id", "resource_id"], "full")
    res = res.join(cur_ds, "dataset_id", "left").join(st_ds, "dataset_id", "left")
    status = (F.when(F.col("_r_cur").isNull(), "gone")
              .when(F.col("_r_st").isNull(), "new")
              .when(~F.col("_s_lm").eqNullSafe(F.col("_r_lm")), "modified")
              .when(F.coalesce(F.col("_s_rows"), F.lit(0)) > 0, "unchanged_with_rows")
              .otherwise("unchanged_empty"))
    return res.withColumn("resource_status", status)


def _actions(res: DataFrame) -> DataFrame:
    per_ds = res.groupBy("dataset_id").agg(
        F.bool_or(F.col("resource_status").isin("new", "modified")).alias("_any_change"))
    res = res.join(per_ds, "dataset_id")
    ds_changed = F.col("_in_st").isNull() | ~F.col("_cur_lm").eqNullSafe(F.col("_st_lm"))
    dataset_action = F.when(ds_changed, "process").when(~F.col("_any_change"), "cache").otherwise("process")
    resource_action = (F.when(F.col("resource_status") == "gone", "drop")
                       .when((F.col("resource_status") == "unchanged_empty")
                             & (F.coalesce(F.col("_st_rows"), F.lit(0)) > 0), "skip")
                       .otherwise("read"))
    return res.select("dataset_id", "resource_id", "resource_status", dataset_action.alias("dataset_action"),
                      resource_action.alias("resource_action"))


def refresh_harvest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (dataset, resource): its status against the saved state and what the next run does.

    A second run over unchanged input plans no work (every dataset is served from
    cache); resources gone from the portal are reported with the action drop.
    """
    t, _ = load(spark, tables_dir)
    return _actions(_resource_plan(t))


_PLAN_SQL = f"""
WITH h AS {_LATEST_HITS_SQL},
cur AS (SELECT dataset_id, r.id AS resource_id, arg_min(r.last_modified, pos) AS r_lm FROM (
          SELECT h.dataset_id, u.r, u.pos FROM h,
          LATERAL (SELECT unnest(h.resources) AS r, generate_subscripts(h.resources, 1) AS pos) u)
        GROUP BY dataset_id, r.id),
st AS (SELECT * FROM {_LATEST_STATE_SQL} WHERE source = 'portal'),
st_res AS (SELECT st.key AS dataset_id, e.key AS resource_id, e.value.last_modified AS s_lm,
                  e.value.matched_rows AS s_rows
           FROM st, LATERAL (SELECT unnest(map_entries(st.resources)) AS e)),
res AS (
  SELECT coalesce(c.dataset_id, s.dataset_id) AS dataset_id, coalesce(c.resource_id, s.resource_id) AS resource_id,
    CASE WHEN c.dataset_id IS NULL THEN 'gone' WHEN s.dataset_id IS NULL THEN 'new'
         WHEN s.s_lm IS DISTINCT FROM c.r_lm THEN 'modified'
         WHEN coalesce(s.s_rows, 0) > 0 THEN 'unchanged_with_rows' ELSE 'unchanged_empty' END AS resource_status
  FROM cur c FULL OUTER JOIN st_res s ON c.dataset_id = s.dataset_id AND c.resource_id = s.resource_id),
ds AS (SELECT dataset_id, bool_or(resource_status IN ('new', 'modified')) AS any_change FROM res GROUP BY dataset_id)
SELECT res.dataset_id, res.resource_id, res.resource_status,
  CASE WHEN st.key IS NULL OR h.last_modified IS DISTINCT FROM st.last_modified THEN 'process'
       WHEN NOT ds.any_change THEN 'cache' ELSE 'process' END AS dataset_action,
  CASE WHEN resource_status = 'gone' THEN 'drop'
       WHEN resource_status = 'unchanged_empty' AND coalesce(st.matched_rows, 0) > 0 THEN 'skip'
       ELSE 'read' END AS resource_action,
  h.dataset_id IS NOT NULL AND st.key IS NOT NULL AS in_both
FROM res JOIN ds USING (dataset_id) LEFT JOIN h USING (dataset_id) LEFT JOIN st ON st.key = res.dataset_id
"""

REFRESH_HARVEST_SQL = f"""
SELECT dataset_id, resource_id, resource_status, dataset_action, resource_action FROM ({_PLAN_SQL})
"""


def diff_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five-way resource diff for datasets present both in the current hits and the state."""
    t, _ = load(spark, tables_dir)
    res = _resource_plan(t).filter(F.col("_in_cur") & F.col("_in_st"))
    return res.select("dataset_id", "resource_id", F.col("resource_status").alias("status"))


DIFF_RESOURCES_SQL = f"""
SELECT dataset_id, resource_id, resource_status AS status FROM ({_PLAN_SQL}) WHERE in_both
"""


def changed_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (resource, member): is its latest download the same as the previous one?

    Same when ETag, HTTP date and size are each equal or both missing, and at least
    one of them is present and equal. A single download is new.
    """
    t, _ = load(spark, tables_dir)
    last2 = first_per_key(t.landed_files, ["resource_id", "member"],
                          [F.col("fetched_at").desc(), F.col("file_id").desc()], n=2)
    order = F.struct("fetched_at", "file_id")
    sig = F.struct("etag", "http_last_modified", "bytes")
    g = last2.groupBy("resource_id", "member").agg(
        F.count("*").alias("n"), F.max_by(sig, order).alias("a"), F.min_by(sig, order).alias("b"))
    fields = ("etag", "http_last_modified", "bytes")
    same_each = None
    any_equal = None
    for f in fields:
        a, b = F.col(f"a.{f}"), F.col(f"b.{f}")
        same = a.eqNullSafe(b)
        eq = F.coalesce(a == b, F.lit(False))
        same_each = same if same_each is None else same_each & same
        any_equal = eq if any_equal is None else any_equal | eq
    status = F.when(F.col("n") < 2, "new").when(same_each & any_equal, "unchanged").otherwise("changed")
    return g.select("resource_id", "member", status.alias("status"))


CHANGED_SIGNATURES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY resource_id, member ORDER BY fetched_at DESC, file_id DESC) AS rn,
                  count(*) OVER (PARTITION BY resource_id, member) AS n FROM landed_files),
a AS (SELECT * FROM r WHERE rn = 1), b AS (SELECT * FROM r WHERE rn = 2)
SELECT a.resource_id, a.member,
  CASE WHEN a.n < 2 THEN 'new'
       WHEN a.etag IS NOT DISTINCT FROM b.etag AND a.http_last_modified IS NOT DISTINCT FROM b.http_last_modified
            AND a.bytes IS NOT DISTINCT FROM b.bytes
            AND (a.etag = b.etag OR a.http_last_modified = b.http_last_modified OR a.bytes = b.bytes)
       THEN 'unchanged' ELSE 'changed' END AS status
FROM a LEFT JOIN b ON a.resource_id = b.resource_id AND a.member IS NOT DISTINCT FROM b.member
"""


def changed_layer_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service: changed, unchanged or new, comparing its two latest fetches' title and sorted layers."""
    t, _ = load(spark, tables_dir)
    fetches = t.service_layers.groupBy("service_url", "fetched_at").agg(
        F.min("service_title").alias("title"),
        F.sort_array(F.collect_list(F.struct("layer_name", "layer_title", "bbox"))).alias("layers_sig"),
        F.count("*").alias("layers"))
    last2 = first_per_key(fetches, ["service_url"], [F.col("fetched_at").desc()], n=2)
    sig = F.struct("title", "layers_sig", "layers")
    g = last2.groupBy("service_url").agg(F.count("*").alias("n"), F.max_by(sig, "fetched_at").alias("a"),
                                         F.min_by(sig, "fetched_at").alias("b"))
    # Null-safe on the whole sorted list: a layer without a title or box is equal to itself.
    same = F.col("a.title").eqNullSafe(F.col("b.title")) & F.col("a.layers_sig").eqNullSafe(F.col("b.layers_sig"))
    status = F.when(F.col("n") < 2, "new").when(same, "unchanged").otherwise("changed")
    return g.select("service_url", status.alias("status"), F.col("a.layers").alias("layers"))


CHANGED_LAYER_SETS_SQL = """
WITH f AS (SELECT service_url, fetched_at, min(service_title) AS title,
                  list_sort(list({'n': layer_name, 't': layer_title, 'b': bbox})) AS sig, count(*) AS layers
           FROM service_layers GROUP BY service_url, fetched_at),
r AS (SELECT *, row_number() OVER (PARTITION BY service_url ORDER BY fetched_at DESC) AS rn,
             count(*) OVER (PARTITION BY service_url) AS n FROM f)
SELECT a.service_url,
  CASE WHEN a.n < 2 THEN 'new'
       WHEN a.title IS NOT DISTINCT FROM b.title AND a.sig IS NOT DISTINCT FROM b.sig THEN 'unchanged'
       ELSE 'changed' END AS status,
  a.layers
FROM r a LEFT JOIN r b ON a.service_url = b.service_url AND b.rn = 2 WHERE a.rn = 1
"""


def union_state_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output folder -> (source, key) over every saved state; the later save, then the later source, wins."""
    t, _ = load(spark, tables_dir)
    return S.folder_index(t.harvest_state).select("folder", "source", "key")


_SOURCE_RANK_SQL = ("CASE source WHEN 'portal' THEN 0 WHEN 'statistics' THEN 1 WHEN 'environment' THEN 2 "
                    "WHEN 'buildings' THEN 3 WHEN 'geo' THEN 4 ELSE 5 END")



def _folder_index_sql(states: str, where: str = "true") -> str:
    return f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY folder
  ORDER BY saved_at DESC NULLS LAST, {_SOURCE_RANK_SQL} DESC) AS _fr FROM {states} WHERE folder IS NOT NULL AND {where})
  WHERE _fr = 1)"""


UNION_STATE_INDEX_SQL = f"SELECT folder, source, key FROM {_folder_index_sql('harvest_state')}"


# ---------------------------------------------------------------------------
# Triage log: failures and review decisions


def _triage(t) -> DataFrame:
    return t.triage_log.dropDuplicates(["event_id"])


def _decision() -> F.Column:
    return F.lower(strip_ws(F.col("decision")))


def _last_decisions(t) -> DataFrame:
    d = _triage(t).filter(F.col("decision").isNotNull())
    return d.groupBy("dataset_id").agg(F.max_by(_decision(), F.struct("ts", "event_id")).alias("last_decision"))


def track_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset with attempts: failures since its last success; three or more recommends exclusion."""
    t, _ = load(spark, tables_dir)
    att = _triage(t).filter(F.col("kind") == "attempt")
    order = F.struct("ts", "event_id")
    last_ok = att.filter(F.col("outcome") == "ok").groupBy("dataset_id").agg(F.max(order).alias("_ok"))
    a = att.join(last_ok, "dataset_id", "left")
    after = F.col("_ok").isNull() | (order > F.col("_ok"))
    per = a.groupBy("dataset_id").agg(F.count_if((F.col("outcome") == "fail") & after).alias("failures"))
    excluded = _last_decisions(t).filter(F.col("last_decision") == "exclude")
    return per.join(excluded, "dataset_id", "left_anti").select(
        "dataset_id", "failures", (F.col("failures") >= 3).alias("recommend_exclude"))


TRACK_FAILURES_SQL = f"""
WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM triage_log) WHERE rn = 1),
att AS (SELECT * FROM t WHERE kind = 'attempt'),
ok AS (SELECT dataset_id, max((ts, event_id)) AS last_ok FROM att WHERE outcome = 'ok' GROUP BY dataset_id),
dec AS (SELECT dataset_id, arg_max(lower({Q.trim('decision')}), (ts, event_id)) AS d FROM t
        WHERE decision IS NOT NULL GROUP BY dataset_id)
SELECT dataset_id, count(*) FILTER (WHERE outcome = 'fail' AND (last_ok IS NULL OR (ts, event_id) > last_ok)) AS failures,
       count(*) FILTER (WHERE outcome = 'fail' AND (last_ok IS NULL OR (ts, event_id) > last_ok)) >= 3 AS recommend_exclude
FROM att LEFT JOIN ok USING (dataset_id)
WHERE dataset_id NOT IN (SELECT dataset_id FROM dec WHERE d = 'exclude')
GROUP BY dataset_id
"""


_STATUS_OF = {"exclude": "excluded", "ignore": "ignored", "accept": "candidate", "add_service": "service",
              "reopen": "backlog"}


def review_status(triage_log: DataFrame) -> DataFrame:
    """Fold each dataset's decisions (time order) into status, roles, rejected count and last applied ts.

    An accept whose roles are null, empty or only a department is rejected and leaves
    the status as it was. Roles are set by an applied accept and cleared by reopen,
    so the final roles are those of the last applied accept unless a reopen follows it.
    The fold is expressed as aggregations (last applied event, last accept, last
    reopen), which Spark combines partially before the shuffle.
    """
    d = triage_log.dropDuplicates(["event_id"]).filter(F.col("decision").isNotNull())
    d = d.withColumn("_d", _decision()).filter(F.col("_d").isin(*_STATUS_OF))
    keys = F.map_keys(F.coalesce(F.col("roles"), F.create_map().cast("map<string,string>")))
    bad_roles = (F.size(keys) == 0) | ((F.size(keys) == 1) & (keys[0] == "department"))
    rejected = (F.col("_d") == "accept") & bad_roles
    order = F.struct("ts", "event_id")
    applied = d.filter(~rejected)
    status_map = F.create_map(*[x for k, v in _STATUS_OF.items() for x in (F.lit(k), F.lit(v))])
    agg = d.groupBy("dataset_id").agg(F.count_if(rejected).alias("rejected"))
    app = applied.groupBy("dataset_id").agg(
        F.max_by(F.struct("_d", "ts"), order).alias("_last"),
        F.max(F.when(F.col("_d") == "reopen", order)).alias("_last_reopen"),
        F.max_by(F.when(F.col("_d") == "accept", F.struct(order.alias("o"), F.col("roles").alias("r"))),
                 F.when(F.col("_d") == "accept", order)).alias("_last_accept"))
    out = agg.join(app, "dataset_id", "left")
    roles_live = F.col("_last_accept").isNotNull() & (
        F.col("_last_reopen").isNull() | (F.col("_last_accept.o") > F.col("_last_reopen")))
    return out.select(
        "dataset_id",
        F.coalesce(F.element_at(status_map, F.col("_last._d")), F.lit("backlog")).alias("status"),
        F.when(roles_live, F.col("_last_accept.r")).alias("roles"),
        F.col("rejected"),
        F.col("_last.ts").alias("last_decision_ts"))


def apply_review_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final review status and accepted roles of every dataset with decisions."""
    t, _ = load(spark, tables_dir)
    return review_status(t.triage_log)


APPLY_REVIEW_DECISIONS_SQL = f"""
WITH d AS (SELECT *, lower({Q.trim('decision')}) AS dd FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn
           FROM triage_log) WHERE rn = 1 AND decision IS NOT NULL
           AND lower({Q.trim('decision')}) IN ('exclude', 'ignore', 'accept', 'add_service', 'reopen')),
f AS (SELECT *, dd = 'accept' AND (roles IS NULL OR cardinality(roles) = 0
              OR (cardinality(roles) = 1 AND map_keys(roles)[1] = 'department')) AS rej FROM d),
ap AS (SELECT dataset_id, arg_max(dd, (ts, event_id)) AS last_d, arg_max(ts, (ts, event_id)) AS last_ts,
              max((ts, event_id)) FILTER (WHERE dd = 'reopen') AS last_reopen,
              max((ts, event_id)) FILTER (WHERE dd = 'accept') AS last_accept,
              arg_max(roles, (ts, event_id)) FILTER (WHERE dd = 'accept') AS acc_roles
       FROM f WHERE NOT rej GROUP BY dataset_id),
rj AS (SELECT dataset_id, count(*) FILTER (WHERE rej) AS rejected FROM f GROUP BY dataset_id)
SELECT dataset_id,
  CASE last_d WHEN 'exclude' THEN 'excluded' WHEN 'ignore' THEN 'ignored' WHEN 'accept' THEN 'candidate'
              WHEN 'add_service' THEN 'service' WHEN 'reopen' THEN 'backlog' ELSE 'backlog' END AS status,
  CASE WHEN last_accept IS NOT NULL AND (last_reopen IS NULL OR last_accept > last_reopen) THEN acc_roles END AS roles,
  rejected, last_ts AS last_decision_ts
FROM rj LEFT JOIN ap USING (dataset_id)
"""


def summarize_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, published keys and keys with rows per saved source, plus a triage row."""
    t, _ = load(spark, tables_dir)
    st = S.latest_state(t.harvest_state).groupBy("source").agg(
        F.count("*").alias("entries"), F.count_if(F.coalesce(F.col("published"), F.lit(False))).alias("published"),
        F.count_if(F.coalesce(F.col("matched_rows"), F.lit(0)) > 0).alias("with_rows"))
    datasets = t.triage_log.select("dataset_id").distinct()
    cand = review_status(t.triage_log).filter(F.col("status") == "candidate").select(
        "dataset_id", F.lit(True).alias("_cand"))
    rec = track_failures(spark, tables_dir).filter("recommend_exclude").select("dataset_id", F.lit(True).alias("_rec"))
    tri = datasets.join(cand, "dataset_id", "left").join(rec, "dataset_id", "left").agg(
        F.count("*").alias("entries"), F.count_if(F.coalesce("_cand", F.lit(False))).alias("published"),
        F.count_if(F.coalesce("_rec", F.lit(False))).alias("with_rows"))
    return st.unionByName(tri.select(F.lit("triage").alias("source"), "entries", "published", "with_rows"))


SUMMARIZE_STATE_SQL = f"""
WITH st AS {_LATEST_STATE_SQL}
SELECT source, count(*) AS entries, count(*) FILTER (WHERE coalesce(published, false)) AS published,
       count(*) FILTER (WHERE coalesce(matched_rows, 0) > 0) AS with_rows
FROM st GROUP BY source
UNION ALL
SELECT 'triage', (SELECT count(DISTINCT dataset_id) FROM triage_log),
       (SELECT count(*) FROM ({APPLY_REVIEW_DECISIONS_SQL}) WHERE status = 'candidate'),
       (SELECT count(*) FROM ({TRACK_FAILURES_SQL}) WHERE recommend_exclude)
"""


def publish_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folders whose winning state is unpublished with rows (pending), and keys with no folder."""
    t, _ = load(spark, tables_dir)
    idx = S.folder_index(S.latest_state(t.harvest_state))
    pending = idx.filter(~F.coalesce(F.col("published"), F.lit(False)) & (F.coalesce(F.col("matched_rows"), F.lit(0)) > 0))
    pending = pending.select("folder", "key", F.lit("pending").alias("status"))
    no_folder = (S.latest_state(t.harvest_state).filter(F.col("folder").isNull())
                 .select(F.lit(None).cast("string").alias("folder"), "key", F.lit("no_folder").alias("status"))
                 .dropDuplicates(["key"]))
    return pending.unionByName(no_folder)


PUBLISH_QUEUE_SQL = f"""
SELECT folder, key, 'pending' AS status FROM {_folder_index_sql(_LATEST_STATE_SQL)}
WHERE NOT coalesce(published, false) AND coalesce(matched_rows, 0) > 0
UNION ALL
SELECT DISTINCT NULL AS folder, key, 'no_folder' AS status FROM {_LATEST_STATE_SQL} WHERE folder IS NULL
"""


def build_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One entry per folder whose current state holds rows: title, connector, file count, date; newest first.

    `write_catalogue` writes it as JSON lines.
    """
    t, _ = load(spark, tables_dir)
    idx = S.folder_index(S.latest_state(t.harvest_state).filter(F.col("matched_rows") > 0))
    titles = P.latest_hits(t.portal_hits).select(F.col("dataset_id").alias("key"), F.col("title").alias("_t"))
    n_files = F.size(F.filter(F.map_values("resources"), lambda r: F.coalesce(r["matched_rows"], F.lit(0)) > 0))
    out = idx.join(titles, "key", "left").select(
        "folder", "key", "source", F.coalesce(F.col("_t"), F.col("folder")).alias("title"),
        F.when(F.col("source") == "portal", "portal").otherwise(F.col("source")).alias("connector"),
        F.coalesce(n_files, F.lit(0)).cast("bigint").alias("n_files"), "matched_rows",
        F.col("last_modified").alias("updated"))
    return out.orderBy(F.col("updated").desc_nulls_last(), F.col("folder"))


def write_catalogue(entries: DataFrame, folder: str) -> None:
    """Write the catalogue as JSON lines, in order, into a new folder."""
    entries.write.mode("errorifexists").json(folder)


BUILD_CATALOGUE_SQL = f"""
WITH idx AS (SELECT * FROM {_folder_index_sql(_LATEST_STATE_SQL, 'matched_rows > 0')})
SELECT idx.folder, idx.key, idx.source, coalesce(h.title, idx.folder) AS title,
  CASE WHEN idx.source = 'portal' THEN 'portal' ELSE idx.source END AS connector,
  coalesce(len(list_filter(map_values(idx.resources), lambda r: coalesce(r.matched_rows, 0) > 0)), 0)::BIGINT AS n_files,
  idx.matched_rows, idx.last_modified AS updated
FROM idx LEFT JOIN {_LATEST_HITS_SQL} h ON h.dataset_id = idx.key
ORDER BY updated DESC NULLS LAST, folder
"""


def backfill_synopses(spark: SparkSession, tables_dir: str, old: DataFrame | None = None) -> DataFrame:
    """Recomputed synopses of portal states; changed ones lose their published flag.

    `old` holds the synopses currently published (`key`, `synopsis`); without it every
    row counts as changed. Running twice with the first output as `old` changes nothing.
    """
    t, _ = load(spark, tables_dir)
    st = _portal_state(t).select("key", "published")
    h = P.latest_hits(t.portal_hits).select(F.col("dataset_id").alias("key"),
                                             synopsis_of(F.col("description"), F.col("title")).alias("synopsis"))
    j = st.join(h, "key")
    if old is not None:
        j = j.join(old.select("key", F.col("synopsis").alias("_old")), "key", "left")
        changed = ~F.col("synopsis").eqNullSafe(F.col("_old"))
    else:
        changed = F.lit(True)
    return j.select("key", "synopsis", changed.alias("changed"),
                    F.when(changed, F.lit(False)).otherwise(F.col("published")).alias("published"))


def _backfill_synopses_sql() -> str:
    from terrasift.jobs.discovery import synopsis_sql

    return f"""
SELECT s.key, {synopsis_sql('h.description', 'h.title')} AS synopsis, true AS changed, false AS published
FROM (SELECT * FROM {_LATEST_STATE_SQL} WHERE source = 'portal') s JOIN {_LATEST_HITS_SQL} h ON h.dataset_id = s.key
"""


BACKFILL_SYNOPSES_SQL = _backfill_synopses_sql()


# ---------------------------------------------------------------------------
# Harvest state update and run summary


def _harvest_outcome(spark, tables_dir, t, terr):
    files = H.harvest_files(t.landed_files, H.accepted_roles(t.triage_log))
    kept = H.kept_rows(H.file_rows(t.cells, files, t.file_count), terr, H.HARVEST_ORDER, file_count=t.file_count)
    kept = distinct_rows(kept.select("dataset_id", "resource_id", "file_id", "row_no"))
    return files, kept


def update_harvest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version, counts and published flag of every (source, key) after a harvest (see `next_state`)."""
    return next_state(spark, tables_dir).drop("resources")


def next_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new state after a harvest, counts per resource included: one row per (source, key).

    Harvested portal datasets get their new version, kept-row count and per-resource
    counts; their published flag stays only if neither the count nor the version
    changed. Datasets with an unreadable file keep their old row. Other rows are
    carried over. Write it with `operators.state.write_snapshot` (a new folder; the
    snapshot being read is never overwritten).
    """
    t, terr = load(spark, tables_dir)
    old = S.latest_state(t.harvest_state)
    files, kept = _harvest_outcome(spark, tables_dir, t, terr)
    failed = H.failed_datasets(files, t.cells)
    per_res = kept.groupBy("dataset_id", "resource_id").agg(F.count("*").alias("rows"))
    hits = P.latest_hits(t.portal_hits)
    res_lm = first_per_key(P.resources(hits), ["dataset_id", "resource_id"], [F.col("position")]).select(
        "dataset_id", "resource_id", F.col("last_modified").alias("res_lm"))
    res = (files.select("dataset_id", "resource_id").distinct()
           .join(per_res, ["dataset_id", "resource_id"], "left").join(res_lm, ["dataset_id", "resource_id"], "left"))
    per_ds = res.groupBy("dataset_id").agg(
        F.sum(F.coalesce("rows", F.lit(0))).cast("bigint").alias("matched_rows"),
        F.map_from_entries(F.collect_list(F.struct(
            "resource_id", F.struct(F.col("res_lm").alias("last_modified"),
                                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("matched_rows"))))).alias(
            "resources"))
    new = (per_ds.join(failed, "dataset_id", "left_anti")
           .join(hits.select("dataset_id", "last_modified"), "dataset_id", "left")
           .join(old.filter(F.col("source") == "portal").select(
               F.col("key").alias("dataset_id"), F.col("last_modified").alias("_old_lm"),
               F.col("matched_rows").alias("_old_rows"), F.col("published").alias("_old_pub")), "dataset_id", "left"))
    unchanged = F.col("_old_lm").eqNullSafe(F.col("last_modified")) & F.col("_old_rows").eqNullSafe(
        F.col("matched_rows"))
    new = new.select(
        F.lit("portal").alias("source"), F.col("dataset_id").alias("key"),
        folder_name(F.col("dataset_id")).alias("folder"), "last_modified", "matched_rows",
        F.when(unchanged, F.coalesce(F.col("_old_pub"), F.lit(False))).otherwise(F.lit(False)).alias("published"),
        "resources")
    renewed = files.select("dataset_id").distinct().join(failed, "dataset_id", "left_anti").select(F.lit("portal").alias("source"), F.col("dataset_id").alias("key"))
    carried = old.join(renewed, ["source", "key"], "left_anti").select(
        "source", "key", "folder", "last_modified", "matched_rows", "published", "resources")
    return new.unionByName(carried)


def summarize_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted datasets per outcome: cache, failed, empty_missing_column, empty_no_match or ok."""
    t, terr = load(spark, tables_dir)
    files, kept = _harvest_outcome(spark, tables_dir, t, terr)
    roles = H.accepted_roles(t.triage_log)
    plan = refresh_harvest(spark, tables_dir).select("dataset_id", "dataset_action").distinct()
    cache = plan.filter(F.col("dataset_action") == "cache").select("dataset_id").distinct().withColumn("_cache", F.lit(True))
    failed = H.failed_datasets(files, t.cells).withColumn("_failed", F.lit(True))
    headers = t.file_headers.join(files.select("file_id", "dataset_id"), "file_id").select(
        "dataset_id", "header").distinct()
    wanted = roles.select("dataset_id", F.explode("roles").alias("role", "header"))
    missing = (wanted.join(headers, ["dataset_id", "header"], "left_anti").select("dataset_id").distinct()
               .withColumn("_missing", F.lit(True)))
    counts = kept.groupBy("dataset_id").agg(F.count("*").alias("_kept"))
    ds = (roles.select("dataset_id").join(cache, "dataset_id", "left").join(failed, "dataset_id", "left")
          .join(missing, "dataset_id", "left").join(counts, "dataset_id", "left"))
    outcome = (F.when(F.col("_cache"), "cache").when(F.col("_failed"), "failed")
               .when(F.col("_missing"), "empty_missing_column")
               .when(F.coalesce(F.col("_kept"), F.lit(0)) == 0, "empty_no_match").otherwise("ok"))
    return ds.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("datasets"))
