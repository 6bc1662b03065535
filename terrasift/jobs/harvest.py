"""Whole-harvest jobs: keep every accepted dataset's rows that lie in the territory.

The roles of a dataset come from its latest accept decision in the triage log.
Each job here reads the landed long form (`cells`) once, joins it to small per-file
tables (roles, natures) by broadcast, and shuffles only on (file_id, row_no) to
drop copies, so a file holding a large share of all rows is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasift.functions.codes import keep_class, with_code_class
from terrasift.functions.text import strip_ws
from terrasift.jobs import sql as Q
from terrasift.jobs.common import load
from terrasift.operators import cells as C
from terrasift.operators import harvest as H
from terrasift.plans.joins import sized_join
from terrasift.plans.select import distinct_rows, first_per_key
from terrasift.plans.stored import stored
from terrasift.sources import landed as L


def harvest_territory_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row of an accepted dataset that lies in the territory (copies once).

    Write the result with `operators.harvest.write_by_resource` for one folder per
    resource; `operators.harvest.resource_counts` gives the counts kept in state.
    """
    t, terr = load(spark, tables_dir)
    return H.harvest_rows(t.cells, t.landed_files, t.triage_log, terr, t.file_count)


_ACCEPTED_SQL = f"""
SELECT dataset_id, roles FROM (
  SELECT dataset_id, roles, row_number() OVER (PARTITION BY dataset_id ORDER BY ts DESC, event_id DESC) AS rn
  FROM triage_log WHERE lower({Q.trim('decision')}) = 'accept') WHERE rn = 1
"""

_HARVEST_FILES_SQL = f"""
SELECT l.file_id, l.dataset_id, l.resource_id, a.roles
FROM landed_files l JOIN ({_ACCEPTED_SQL}) a USING (dataset_id)
WHERE l.member IS NULL OR NOT contains(l.member, '__MACOSX')
"""

_DEP_CELL = ("record[coalesce(roles['department'], CASE WHEN map_contains(record, 'dep') THEN 'dep' "
             "WHEN map_contains(record, 'departement') THEN 'departement' END)]")


def _predicate_sql(role: str) -> str:
    from terrasift.jobs.rows import _dep3_sql

    town = "record[roles['town']]"
    postal = "record[roles['postal']]"
    dep = "record[roles['department']]"
    if role == "code":
        return ("(v <> '' AND (cls = 'rm' OR (cls = 'amb_insee' AND coalesce(nature, '') <> 'cp') "
                "OR (cls = 'amb_cp' AND nature = 'cp')))")
    if role == "postal+town":
        return (f"EXISTS (SELECT 1 FROM communes m WHERE m.in_territory AND {Q.name_norm('m.name')} = "
                f"{Q.name_norm(town)} AND list_contains(m.postal_codes, {Q.trim(postal)}))")
    if role == "town":
        return f"{Q.name_norm(town)} IN (SELECT {Q.name_norm('name')} FROM communes WHERE in_territory)"
    if role == "postal":
        return f"{Q.trim(postal)} IN {Q.MEMBER_POSTAL}"
    if role == "department":
        return f"{_dep3_sql(dep)} = '{Q.DEPARTMENT3}'"
    raise ValueError(role)


def _harvest_sql() -> str:
    from terrasift.jobs.rows import _class_sql, _rebuilt_code_sql

    role_case = ("CASE WHEN roles['code'] IS NOT NULL THEN 'code' "
                 "WHEN roles['postal'] IS NOT NULL AND roles['town'] IS NOT NULL THEN 'postal+town' "
                 "WHEN roles['town'] IS NOT NULL THEN 'town' WHEN roles['postal'] IS NOT NULL THEN 'postal' "
                 "WHEN roles['department'] IS NOT NULL THEN 'department' END")
    code_cell = "record[roles['code']]"
    return f"""
WITH files AS ({_HARVEST_FILES_SQL}),
rows AS (SELECT c.file_id, c.row_no, c.record, f.dataset_id, f.resource_id, f.roles
         FROM {Q.dedup_cells()} c JOIN files f USING (file_id)),
nat AS (
  SELECT file_id, CASE WHEN i >= 3 * greatest(p, 1) THEN 'insee' WHEN p >= 3 * greatest(i, 1) THEN 'cp'
                       ELSE 'inconnue' END AS nature
  FROM (SELECT file_id,
          count(*) FILTER (WHERE v IN {Q.ALL_CODES} AND v NOT IN {Q.ALL_POSTAL}) AS i,
          count(*) FILTER (WHERE v IN {Q.ALL_POSTAL} AND v NOT IN {Q.ALL_CODES}) AS p
        FROM (SELECT file_id, {Q.trim(code_cell)} AS v FROM rows WHERE roles['code'] IS NOT NULL)
        GROUP BY file_id)),
tagged AS (
  SELECT r.*, {role_case} AS role,
    CASE WHEN roles['code'] IS NOT NULL AND coalesce({Q.trim(code_cell)}, '') <> ''
         THEN {_rebuilt_code_sql(code_cell, _DEP_CELL)} ELSE '' END AS v,
    record[coalesce(roles['town'], 'commune')] AS town, n.nature
  FROM rows r LEFT JOIN nat n USING (file_id)),
classed AS (SELECT *, CASE WHEN role = 'code' THEN {_class_sql('v', 'town')} END AS cls FROM tagged)
SELECT dataset_id, resource_id, file_id, row_no, record, role, roles, v, nature FROM classed
WHERE (role = 'code' AND {_predicate_sql('code')})
   OR (role = 'postal+town' AND {_predicate_sql('postal+town')})
   OR (role = 'town' AND {_predicate_sql('town')})
   OR (role = 'postal' AND {_predicate_sql('postal')})
   OR (role = 'department' AND {_predicate_sql('department')})
"""


HARVEST_KEPT_SQL = _harvest_sql()

HARVEST_TERRITORY_ROWS_SQL = f"""
SELECT dataset_id, resource_id, file_id, row_no, record FROM ({HARVEST_KEPT_SQL})
"""


def profile_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file with accepted roles: distinct rows, rows in the territory, code nature."""
    t, terr = load(spark, tables_dir)
    rows = H.file_rows(t.cells, H.harvest_files(t.landed_files, H.accepted_roles(t.triage_log)), t.file_count)
    return H.coverage(rows, terr, H.HARVEST_ORDER, file_count=t.file_count)


PROFILE_COVERAGE_SQL = f"""
WITH files AS ({_HARVEST_FILES_SQL}),
tot AS (SELECT file_id, count(*) AS total FROM {Q.dedup_cells()} c JOIN files f USING (file_id) GROUP BY file_id),
kept AS (SELECT file_id, count(*) AS matched FROM ({HARVEST_KEPT_SQL}) GROUP BY file_id),
nat AS (
  SELECT file_id, CASE WHEN i >= 3 * greatest(p, 1) THEN 'insee' WHEN p >= 3 * greatest(i, 1) THEN 'cp'
                       ELSE 'inconnue' END AS nature
  FROM (SELECT file_id,
          count(*) FILTER (WHERE v IN {Q.ALL_CODES} AND v NOT IN {Q.ALL_POSTAL}) AS i,
          count(*) FILTER (WHERE v IN {Q.ALL_POSTAL} AND v NOT IN {Q.ALL_CODES}) AS p
        FROM (SELECT file_id, {Q.trim("record[roles['code']]")} AS v
              FROM {Q.dedup_cells()} c JOIN files f USING (file_id) WHERE roles['code'] IS NOT NULL)
        GROUP BY file_id))
SELECT file_id, total, coalesce(matched, 0) AS matched, nature
FROM tot LEFT JOIN kept USING (file_id) LEFT JOIN nat USING (file_id)
"""


def filter_territory(spark: SparkSession, tables_dir: str, roles: DataFrame | None = None) -> DataFrame:
    """Kept rows and the deciding role, with the full role priority.

    `roles` is a per-file table (`file_id`, `roles` map); by default every landed
    file takes the roles of its dataset's latest accept decision.
    """
    t, terr = load(spark, tables_dir)
    if roles is None:
        files = H.harvest_files(t.landed_files, H.accepted_roles(t.triage_log))
    else:
        files = roles.select("file_id", "roles")
    rows = H.file_rows(t.cells, files, t.file_count)
    registry = C.build_registry(t.establishments, terr)
    kept = H.kept_rows(rows, terr, H.FULL_ORDER, registry=registry, file_count=t.file_count)
    return distinct_rows(kept.select("file_id", "row_no", "role"))


def harvest_flows(spark: SparkSession, tables_dir: str, plain_or: bool = False) -> DataFrame:
    """Flow rows whose origin (COMMUNE) or destination (DCLT) commune is in the territory.

    Each end is judged with the nature voted over its own column. Rows matched by the
    origin keep their repeats; rows matched only by the destination are kept once
    (or, with `plain_or`, every row matching either end with its repeats).
    """
    t, terr = load(spark, tables_dir)
    rows = t.cells.filter(C.has_key("COMMUNE") & C.has_key("DCLT"))
    ends = distinct_rows(rows.select("file_id", "row_no", C.cell("COMMUNE").alias("a"), C.cell("DCLT").alias("b")))
    natures = C.nature_votes_pair(ends, F.col("a"), F.col("b"), terr)
    rows = with_code_class(rows, C.cell("COMMUNE"), terr, out="_cls_a").withColumnRenamed("_code", "_code_a")
    rows = with_code_class(rows, C.cell("DCLT"), terr, out="_cls_b").withColumnRenamed("_code", "_code_b")
    rows = sized_join(rows, natures, "file_id", "left", bound=t.file_count)
    a = (F.col("_code_a") != "") & keep_class(F.col("_cls_a"), F.col("nature_a"))
    b = (F.col("_code_b") != "") & keep_class(F.col("_cls_b"), F.col("nature_b"))
    kept = rows.filter(a | b).select("file_id", "row_no", "record", a.alias("_a"))
    side = F.when(F.col("_a"), "origin").otherwise("destination_only")
    if plain_or:
        return kept.select("file_id", "row_no", side.alias("side"), "record")
    # Destination-only rows are kept once: rank the copies of each row; origin rows keep them all.
    w = Window.partitionBy("file_id", "row_no").orderBy(F.col("_a").desc())
    kept = kept.withColumn("_copy", F.row_number().over(w))
    return kept.filter(F.col("_a") | (F.col("_copy") == 1)).select("file_id", "row_no", side.alias("side"), "record")


def _flows_sql() -> str:
    from terrasift.jobs.rows import _class_sql

    def nat(col):
        return f"""(SELECT file_id, CASE WHEN i >= 3 * greatest(p, 1) THEN 'insee'
                 WHEN p >= 3 * greatest(i, 1) THEN 'cp' ELSE 'inconnue' END AS nature
          FROM (SELECT file_id,
                  count(*) FILTER (WHERE v IN {Q.ALL_CODES} AND v NOT IN {Q.ALL_POSTAL}) AS i,
                  count(*) FILTER (WHERE v IN {Q.ALL_POSTAL} AND v NOT IN {Q.ALL_CODES}) AS p
                FROM (SELECT file_id, {Q.trim(f"record['{col}']")} AS v
                      FROM {Q.dedup_cells("map_contains(record, 'COMMUNE') AND map_contains(record, 'DCLT')")})
                GROUP BY file_id))"""

    keep = ("({v} <> '' AND ({c} = 'rm' OR ({c} = 'amb_insee' AND coalesce({n}, '') <> 'cp') "
            "OR ({c} = 'amb_cp' AND {n} = 'cp')))")
    return f"""
WITH rows AS (
  SELECT c.file_id, c.row_no, c.record, coalesce({Q.trim("record['COMMUNE']")}, '') AS va,
         coalesce({Q.trim("record['DCLT']")}, '') AS vb, na.nature AS nat_a, nb.nature AS nat_b
  FROM cells c LEFT JOIN {nat('COMMUNE')} na USING (file_id) LEFT JOIN {nat('DCLT')} nb USING (file_id)
  WHERE map_contains(c.record, 'COMMUNE') AND map_contains(c.record, 'DCLT')),
classed AS (SELECT *, {_class_sql('va', 'NULL')} AS ca, {_class_sql('vb', 'NULL')} AS cb FROM rows),
flagged AS (SELECT file_id, row_no, record, {keep.format(v='va', c='ca', n='nat_a')} AS a,
                   {keep.format(v='vb', c='cb', n='nat_b')} AS b FROM classed)
SELECT file_id, row_no, 'origin' AS side, record FROM flagged WHERE a
UNION ALL
SELECT DISTINCT file_id, row_no, 'destination_only' AS side, record FROM flagged WHERE NOT a AND b
"""


HARVEST_FLOWS_SQL = _flows_sql()


def harvest_buildings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Building groups of member communes and the child rows that refer to them.

    Parent rows (files with batiment_groupe_id and code_commune_insee) are kept when
    their commune code is a member code; child rows (batiment_groupe_id without a
    commune code) are cut to the kept parents' IDs by a semi-join. Geometry columns
    (keys starting with geom) are dropped from every record. Write with
    `write_buildings` for one output per child table.
    """
    t, terr = load(spark, tables_dir)
    has_id = C.has_key("batiment_groupe_id")
    no_geom = F.map_filter("record", lambda k, v: ~k.startswith("geom"))
    parents = t.cells.filter(has_id & C.has_key("code_commune_insee")).filter(
        terr.is_member_code(strip_ws(C.cell("code_commune_insee"))))
    parents = distinct_rows(parents.select(
        "file_id", "row_no", F.lit("parent").alias("role"),
        C.cell("batiment_groupe_id").alias("batiment_groupe_id"), no_geom.alias("record")))
    ids = parents.select("batiment_groupe_id").filter(F.col("batiment_groupe_id").isNotNull()).distinct()
    children = t.cells.filter(has_id & ~C.has_key("code_commune_insee")).select(
        "file_id", "row_no", F.lit("child").alias("role"),
        C.cell("batiment_groupe_id").alias("batiment_groupe_id"), no_geom.alias("record"))
    children = distinct_rows(children.filter(F.col("batiment_groupe_id").isNotNull())
                             .join(ids, "batiment_groupe_id", "left_semi"))
    return parents.unionByName(children)


HARVEST_BUILDINGS_SQL = f"""
WITH parents AS (
  SELECT file_id, row_no, 'parent' AS role, record['batiment_groupe_id'] AS batiment_groupe_id,
         map_from_entries(list_filter(map_entries(record), lambda e: NOT starts_with(e.key, 'geom'))) AS record
  FROM {Q.dedup_cells("map_contains(record, 'batiment_groupe_id') AND map_contains(record, 'code_commune_insee')")}
  WHERE {Q.trim("record['code_commune_insee']")} IN {Q.MEMBER_CODES})
SELECT * FROM parents
UNION ALL
SELECT file_id, row_no, 'child' AS role, record['batiment_groupe_id'] AS batiment_groupe_id,
       map_from_entries(list_filter(map_entries(record), lambda e: NOT starts_with(e.key, 'geom'))) AS record
FROM {Q.dedup_cells("map_contains(record, 'batiment_groupe_id') AND NOT map_contains(record, 'code_commune_insee')")}
WHERE record['batiment_groupe_id'] IN (SELECT batiment_groupe_id FROM parents)
"""


def write_buildings(kept: DataFrame, out_dir: str) -> None:
    """One output folder per parent or child table (`file_id=<id>/`)."""
    kept.write.mode("errorifexists").partitionBy("file_id").json(out_dir)


def audited_files(t) -> DataFrame:
    """Files of datasets whose accepted roles include a code, with the roles that settle collisions."""
    files = H.harvest_files(t.landed_files, H.accepted_roles(t.triage_log)).filter(H.role("code").isNotNull())
    return files.withColumn("roles", F.map_filter("roles", lambda k, v: k.isin("code", "town", "department") & v.isNotNull()))


def audit_false_positives(spark: SparkSession, tables_dir: str, min_removed: int = 50_000,
                          max_removed: int = 120_000) -> DataFrame:
    """Re-filter the files of code-role datasets with the collision rules; a verdict per dataset.

    Verdicts, first that fits: retype (some file votes cp and none insee), unchanged
    (nothing removed), doubtful (no file votes insee or cp), zero (nothing left),
    modified. `guard_ok` says whether the rows removed from modified datasets fall in
    [min_removed, max_removed]; outside that range an audit run applies nothing.
    """
    t, terr = load(spark, tables_dir)
    files = audited_files(t)
    rows = H.file_rows(t.cells, files, t.file_count)
    cov = H.coverage(rows, terr, ("code",), file_count=t.file_count)
    per_file = cov.join(files.select("file_id", "dataset_id"), "file_id")
    ds = per_file.groupBy("dataset_id").agg(
        F.sum("total").alias("rows_before"), F.sum("matched").alias("rows_after"),
        F.count_if(F.col("nature") == "cp").alias("_cp"), F.count_if(F.col("nature") == "insee").alias("_insee"))
    removed = F.col("rows_before") - F.col("rows_after")
    verdict = (F.when((F.col("_cp") > 0) & (F.col("_insee") == 0), "retype")
               .when(removed == 0, "unchanged")
               .when((F.col("_cp") == 0) & (F.col("_insee") == 0), "doubtful")
               .when(F.col("rows_after") == 0, "zero")
               .otherwise("modified"))
    ds = ds.select("dataset_id", F.col("rows_before").cast("bigint"), F.col("rows_after").cast("bigint"),
                   removed.cast("bigint").alias("rows_removed"), verdict.alias("verdict"))
    # Written once: one row per dataset, of which the total is one row.
    ds = stored(ds, "audit")
    total = ds.filter("verdict = 'modified'").agg(F.sum("rows_removed")).first()[0] or 0
    return ds.withColumn("guard_ok", F.lit(min_removed <= total <= max_removed))


def pick_best_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive resource: the first member with territory matches, else the first readable one.

    Members are ordered CSV, then GeoJSON, then others, then by name.
    """
    t, terr = load(spark, tables_dir)
    cov = profile_coverage(spark, tables_dir).select("file_id", "matched")
    members = t.landed_files.filter(F.col("member").isNotNull()).filter(~H.is_archive_junk(F.col("member")))
    members = members.join(cov, "file_id", "left")
    ext = F.lower(F.regexp_extract("member", r"\.([A-Za-z0-9]+)$", 1))
    kind = F.when(ext == "csv", 0).when(ext == "geojson", 1).otherwise(2)
    has = F.coalesce(F.col("matched"), F.lit(0)) > 0
    best = first_per_key(members.withColumn("has_match", has), ["resource_id"],
                         [F.col("has_match").desc(), kind, F.col("member"), F.col("file_id")])
    return best.select("resource_id", "file_id", "member", "has_match")


PICK_BEST_MEMBER_SQL = f"""
WITH cov AS ({PROFILE_COVERAGE_SQL}),
m AS (SELECT l.resource_id, l.file_id, l.member, coalesce(c.matched, 0) > 0 AS has_match,
        CASE lower(regexp_extract(l.member, '\\.([A-Za-z0-9]+)$', 1)) WHEN 'csv' THEN 0 WHEN 'geojson' THEN 1
             ELSE 2 END AS kind
      FROM landed_files l LEFT JOIN cov c USING (file_id)
      WHERE l.member IS NOT NULL AND NOT contains(l.member, '__MACOSX'))
SELECT resource_id, file_id, member, has_match FROM (
  SELECT *, row_number() OVER (PARTITION BY resource_id ORDER BY has_match DESC, kind, member, file_id) AS rn FROM m)
WHERE rn = 1
"""


def profile_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: matches summed over its non-dictionary files; the best file and its total."""
    t, _ = load(spark, tables_dir)
    cov = profile_coverage(spark, tables_dir)
    kinds = L.screen_payloads(t.landed_files, t.file_headers).filter(F.col("kind") == "dictionary")
    files = t.landed_files.select("file_id", "dataset_id")
    cov = cov.join(kinds, "file_id", "left_anti").join(files, "file_id")
    return cov.groupBy("dataset_id").agg(
        F.sum("matched").cast("bigint").alias("matched"),
        F.min_by("file_id", F.struct(-F.col("matched"), F.col("file_id"))).alias("best_file_id"),
        F.min_by("total", F.struct(-F.col("matched"), F.col("file_id"))).alias("total"),
    )


def _profile_datasets_sql() -> str:
    from terrasift.jobs.landed import SCREEN_PAYLOADS_SQL

    return f"""
WITH cov AS ({PROFILE_COVERAGE_SQL}),
kinds AS ({SCREEN_PAYLOADS_SQL}),
f AS (SELECT c.*, l.dataset_id FROM cov c JOIN landed_files l USING (file_id)
      WHERE c.file_id NOT IN (SELECT file_id FROM kinds WHERE kind = 'dictionary'))
SELECT dataset_id, sum(matched)::BIGINT AS matched, arg_min(file_id, (-matched, file_id)) AS best_file_id,
       arg_min(total, (-matched, file_id)) AS total
FROM f GROUP BY dataset_id
"""


PROFILE_DATASETS_SQL = _profile_datasets_sql()


def resolve_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured role headers mapped to each file's real headers.

    Exact match first; else the last header (highest position) with the same
    normalised name; else the configured name unchanged (`found` false).
    """
    from terrasift.functions.text import name_norm

    t, _ = load(spark, tables_dir)
    files = H.harvest_files(t.landed_files, H.accepted_roles(t.triage_log))
    pairs = files.select("file_id", F.explode("roles").alias("role", "name"))
    heads = t.file_headers.dropDuplicates(["file_id", "pos"])
    exact = pairs.join(heads.select("file_id", F.col("header").alias("name"), F.lit(True).alias("_exact")),
                       ["file_id", "name"], "left").dropDuplicates(["file_id", "role"])
    norm = heads.select("file_id", "pos", "header", name_norm(F.col("header")).alias("_n"))
    by_norm = (exact.withColumn("_n", name_norm(F.col("name"))).join(norm, ["file_id", "_n"], "left")
               .groupBy("file_id", "role", "name", "_exact").agg(F.max_by("header", "pos").alias("_norm_hit")))
    resolved = F.when(F.col("_exact"), F.col("name")).otherwise(F.coalesce("_norm_hit", "name"))
    return by_norm.select("file_id", "role", "name", resolved.alias("resolved"),
                          (F.coalesce(F.col("_exact"), F.lit(False)) | F.col("_norm_hit").isNotNull()).alias("found"))


RESOLVE_COLUMNS_SQL = f"""
WITH files AS ({_HARVEST_FILES_SQL}),
pairs AS (SELECT file_id, e.key AS role, e.value AS name FROM files, LATERAL (SELECT unnest(map_entries(roles)) AS e)),
h AS (SELECT DISTINCT file_id, pos, header FROM file_headers),
j AS (
  SELECT p.file_id, p.role, p.name,
    EXISTS (SELECT 1 FROM h WHERE h.file_id = p.file_id AND h.header = p.name) AS exact,
    (SELECT arg_max(h.header, h.pos) FROM h WHERE h.file_id = p.file_id
       AND {Q.name_norm('h.header')} = {Q.name_norm('p.name')}) AS by_norm
  FROM pairs p)
SELECT file_id, role, name, CASE WHEN exact THEN name ELSE coalesce(by_norm, name) END AS resolved,
       exact OR by_norm IS NOT NULL AS found
FROM j
"""


def retype_code_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roles per file after moving a code column voted postal to the postal role.

    For such files the code role is removed, its header becomes the postal role unless
    one is set, and the department role is cleared.
    """
    t, terr = load(spark, tables_dir)
    files = H.harvest_files(t.landed_files, H.accepted_roles(t.triage_log))
    rows = H.file_rows(t.cells, files.filter(H.role("code").isNotNull()), t.file_count)
    natures = H.code_natures(rows, terr)
    f = sized_join(files, natures, "file_id", "left", bound=t.file_count)
    cp = H.role("code").isNotNull() & (F.coalesce(F.col("nature"), F.lit("")) == "cp")
    moved = F.map_filter(
        F.map_concat(F.map_filter("roles", lambda k, v: ~k.isin("code", "department", "postal")),
                     F.create_map(F.lit("postal"), F.coalesce(H.role("postal"), H.role("code")))),
        lambda k, v: v.isNotNull())
    f = f.withColumn("roles", F.when(cp, moved).otherwise(F.col("roles")))
    return f.select("file_id", F.explode("roles").alias("role", "header"))


RETYPE_CODE_ROLE_SQL = f"""
WITH files AS ({_HARVEST_FILES_SQL}),
nat AS (
  SELECT file_id, CASE WHEN i >= 3 * greatest(p, 1) THEN 'insee' WHEN p >= 3 * greatest(i, 1) THEN 'cp'
                       ELSE 'inconnue' END AS nature
  FROM (SELECT file_id,
          count(*) FILTER (WHERE v IN {Q.ALL_CODES} AND v NOT IN {Q.ALL_POSTAL}) AS i,
          count(*) FILTER (WHERE v IN {Q.ALL_POSTAL} AND v NOT IN {Q.ALL_CODES}) AS p
        FROM (SELECT file_id, {Q.trim("record[roles['code']]")} AS v
              FROM {Q.dedup_cells()} c JOIN files f USING (file_id) WHERE roles['code'] IS NOT NULL)
        GROUP BY file_id)),
entries AS (SELECT f.file_id, e.key AS role, e.value AS header, n.nature, f.roles
            FROM files f LEFT JOIN nat n USING (file_id), LATERAL (SELECT unnest(map_entries(f.roles)) AS e))
SELECT file_id, role, header FROM entries
WHERE NOT (roles['code'] IS NOT NULL AND coalesce(nature, '') = 'cp')
UNION ALL
SELECT DISTINCT file_id, role, header FROM entries
WHERE roles['code'] IS NOT NULL AND coalesce(nature, '') = 'cp' AND role NOT IN ('code', 'department', 'postal')
UNION ALL
SELECT DISTINCT file_id, 'postal', coalesce(roles['postal'], roles['code']) FROM entries
WHERE roles['code'] IS NOT NULL AND coalesce(nature, '') = 'cp'
"""
