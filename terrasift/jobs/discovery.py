"""Discovery jobs over portal search hits: de-duplicate, screen, route and describe datasets.

Per-dataset "latest" and "first" picks are windows ranked with `row_number`, or
`min_by` aggregations, which Spark evaluates partially before the shuffle, so a
dataset returned by every query costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.functions.dates import midnight_utc
from terrasift.functions.ids import uuid5
from terrasift.functions.text import (
    clean_publisher_name, deobfuscate_email, fallback_email, folder_name, is_valid_email, name_norm, slugify,
    strip_ws,
)
from terrasift.functions.text import summarize_text as synopsis_of
from terrasift.jobs import sql as Q
from terrasift.jobs.common import SETTINGS, load
from terrasift.operators import portal as P
from terrasift.plans.select import first_per_key

DATASET_PAGE = "https://www.data.gouv.fr/datasets/"


def _latest_hits_sql(cols: str = "*") -> str:
    return (f"(SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY dataset_id "
            "ORDER BY fetched_at DESC, hit_id DESC) AS _rn FROM portal_hits) WHERE _rn = 1)")


def _latest_resources_sql() -> str:
    return """(SELECT * FROM (
  SELECT h.dataset_id, h.hit_id, h.fetched_at, u.pos - 1 AS position, u.r.id AS resource_id, u.r.title AS title,
         u.r.format AS format, u.r.url AS url, u.r.last_modified AS last_modified,
         row_number() OVER (PARTITION BY h.dataset_id, u.r.id ORDER BY h.fetched_at DESC, h.hit_id DESC) AS _rn
  FROM portal_hits h, LATERAL (SELECT unnest(h.resources) AS r, generate_subscripts(h.resources, 1) AS pos) u)
WHERE _rn = 1)"""


# ---------------------------------------------------------------------------
# De-duplication and the seen filter


def union_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per dataset: the hit with the smallest (query, page, pos, hit_id) and the hit count."""
    t, _ = load(spark, tables_dir)
    order = F.struct("query", "page", "pos", "hit_id")
    best = F.min_by(F.struct("hit_id", "query", "title", "last_modified"), order)
    return t.portal_hits.groupBy("dataset_id").agg(best.alias("b"), F.count("*").alias("hits")).select(
        "dataset_id", "b.hit_id", "b.query", "b.title", "b.last_modified", "hits")


UNION_SEARCH_RESULTS_SQL = """
SELECT dataset_id, arg_min(hit_id, (query, page, pos, hit_id)) AS hit_id,
       arg_min(query, (query, page, pos, hit_id)) AS query, arg_min(title, (query, page, pos, hit_id)) AS title,
       arg_min(last_modified, (query, page, pos, hit_id)) AS last_modified, count(*) AS hits
FROM portal_hits GROUP BY dataset_id
"""


def _seen_ids(t) -> DataFrame:
    return t.harvest_state.select(F.col("key").alias("dataset_id")).unionByName(
        t.triage_log.select("dataset_id")).distinct()


def anti_join_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search results minus datasets already in a saved state or in the triage log."""
    t, _ = load(spark, tables_dir)
    return union_search_results(spark, tables_dir).select("dataset_id").join(_seen_ids(t), "dataset_id", "left_anti")


ANTI_JOIN_SEEN_SQL = """
SELECT DISTINCT dataset_id FROM portal_hits
WHERE dataset_id NOT IN (SELECT key FROM harvest_state WHERE key IS NOT NULL)
  AND dataset_id NOT IN (SELECT dataset_id FROM triage_log)
"""


def filter_spatial_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets (latest hit) with no zones or a zone covering the territory."""
    t, terr = load(spark, tables_dir)
    h = P.latest_hits(t.portal_hits)
    zones = F.col("spatial.zones")
    covers = F.exists(zones, lambda z: P.zone_covers(z, SETTINGS.region_zone, terr.department, terr.epci,
                                                      terr.all_codes))
    keep = F.col("spatial").isNull() | zones.isNull() | (F.size(zones) == 0) | F.coalesce(covers, F.lit(False))
    return h.filter(keep).select("dataset_id")


FILTER_SPATIAL_ZONES_SQL = f"""
SELECT dataset_id FROM {_latest_hits_sql()}
WHERE spatial IS NULL OR spatial.zones IS NULL OR len(spatial.zones) = 0
   OR len(list_filter(spatial.zones, lambda z: starts_with(z, 'country')
        OR z IN ('fr:region:53', 'fr:departement:61', 'fr:epci:{Q.EPCI}'))) > 0
   OR list_has_any(spatial.zones, (SELECT list('fr:commune:' || code) FROM communes))
"""


def filter_deny_terms(spark: SparkSession, tables_dir: str, slugs=(), terms=()) -> DataFrame:
    """Datasets (latest hit) whose publisher slug holds no denied slug and whose normalised
    title and publisher name hold no denied term."""
    t, _ = load(spark, tables_dir)
    h = P.latest_hits(t.portal_hits)
    drop = F.lit(False)
    for s in slugs:
        drop = drop | F.coalesce(F.col("organization.slug").contains(s), F.lit(False))
    title_n, org_n = name_norm(F.col("title")), name_norm(F.col("organization.name"))
    for term in terms:
        tn = name_norm(F.lit(term))
        drop = drop | F.coalesce(title_n.contains(tn), F.lit(False)) | F.coalesce(
            F.col("organization").isNotNull() & org_n.contains(tn), F.lit(False))
    return h.filter(~drop).select("dataset_id")


FILTER_DENY_TERMS_SQL = "SELECT DISTINCT dataset_id FROM portal_hits"


def search_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per query: reported total, hits fetched, datasets kept by the zone and seen screens, datasets seen."""
    t, _ = load(spark, tables_dir)
    zone_ok = filter_spatial_zones(spark, tables_dir).withColumn("_zone_ok", F.lit(True))
    seen = _seen_ids(t).withColumn("_seen", F.lit(True))
    hits = (t.portal_hits.select("query", "dataset_id", "total_reported")
            .join(zone_ok, "dataset_id", "left").join(seen, "dataset_id", "left"))
    is_seen = F.coalesce(F.col("_seen"), F.lit(False))
    kept = F.when(~is_seen & F.coalesce(F.col("_zone_ok"), F.lit(False)), F.col("dataset_id"))
    return hits.groupBy("query").agg(
        F.max("total_reported").alias("reported"), F.count("*").alias("fetched"),
        F.count_distinct(kept).alias("kept"), F.count_distinct(F.when(is_seen, F.col("dataset_id"))).alias("seen"))


SEARCH_YIELD_SQL = f"""
WITH seen AS (SELECT key AS dataset_id FROM harvest_state UNION SELECT dataset_id FROM triage_log),
zone_ok AS ({FILTER_SPATIAL_ZONES_SQL})
SELECT query, max(total_reported) AS reported, count(*) AS fetched,
  count(DISTINCT CASE WHEN dataset_id NOT IN (SELECT dataset_id FROM seen WHERE dataset_id IS NOT NULL)
                       AND dataset_id IN (SELECT dataset_id FROM zone_ok) THEN dataset_id END) AS kept,
  count(DISTINCT CASE WHEN dataset_id IN (SELECT dataset_id FROM seen) THEN dataset_id END) AS seen
FROM portal_hits GROUP BY query
"""


# ---------------------------------------------------------------------------
# Resources: formats, routes, ranges, primary pick


def classify_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysable format of every distinct resource (latest hit), or null."""
    t, _ = load(spark, tables_dir)
    r = P.latest_resources(t.portal_hits)
    return r.select("dataset_id", "resource_id", P.analysable_format(F.col("format"), F.col("url")).alias("format"))


def _format_sql(f: str, u: str) -> str:
    f = f"lower({Q.trim(f)})"
    u = f"lower({u})"
    parts = [f"WHEN {f} = '{n}' OR contains({u}, 'service={n}') THEN '{n}'" for n in ("wms", "wfs")]
    parts += [f"WHEN {f} = '{n}' OR ends_with({u}, '.{n}') THEN '{n}'"
              for n in ("gz", "bz2", "csv", "xlsx", "zip", "geojson", "parquet")]
    return "CASE " + " ".join(parts) + " END"


CLASSIFY_FORMATS_SQL = f"""
SELECT dataset_id, resource_id, {_format_sql('format', 'url')} AS format FROM {_latest_resources_sql()}
"""


def filter_title_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per resource: whether its title announces a department range without the territory's."""
    t, terr = load(spark, tables_dir)
    r = P.latest_resources(t.portal_hits)
    return r.select("dataset_id", "resource_id", P.excludes_department(F.col("title"), int(terr.department))
                    .alias("skip"))


_RANGE_SQL = "'(?i)(?:dpts?|départements?)\\s*([0-9]+)\\s*(?:à|a)\\s*([0-9]+)'"


def _skip_sql(title: str) -> str:
    a = f"TRY_CAST(regexp_extract({title}, {_RANGE_SQL}, 1) AS INTEGER)"
    b = f"TRY_CAST(regexp_extract({title}, {_RANGE_SQL}, 2) AS INTEGER)"
    return (f"coalesce(regexp_matches({title}, {_RANGE_SQL}) AND {a} IS NOT NULL AND {b} IS NOT NULL "
            f"AND NOT (61 BETWEEN {a} AND {b}), false)")


FILTER_TITLE_RANGES_SQL = f"""
SELECT dataset_id, resource_id, {_skip_sql('title')} AS skip FROM {_latest_resources_sql()}
"""


def route_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dictionary, pdf, skipped, data or other per resource; a dataset with no data
    resource takes its first plain JSON resource as data, whatever its route was."""
    t, terr = load(spark, tables_dir)
    r = P.latest_resources(t.portal_hits)
    r = r.withColumn("route", P.route(F.col("title"), F.col("format"), F.col("url"), int(terr.department)))
    has_data = r.groupBy("dataset_id").agg(F.bool_or(F.col("route") == "data").alias("_has_data"))
    json_pick = first_per_key(
        r.filter(P.is_plain_json(F.col("format"), F.col("url"))),
        ["dataset_id"], [F.col("position"), F.col("resource_id")]).select(
        "dataset_id", F.col("resource_id").alias("_json_id"))
    r = r.join(has_data, "dataset_id").join(json_pick, "dataset_id", "left")
    promoted = ~F.col("_has_data") & (F.col("resource_id") == F.col("_json_id"))
    return r.select("dataset_id", "resource_id",
                    F.when(F.coalesce(promoted, F.lit(False)), "data").otherwise(F.col("route")).alias("route"))


ROUTE_RESOURCES_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN contains(lower(title), 'dictionnaire') THEN 'dictionary'
                 WHEN lower({Q.trim('format')}) = 'pdf' THEN 'pdf'
                 WHEN {_skip_sql('title')} THEN 'skipped'
                 WHEN {_format_sql('format', 'url')} IN ('zip', 'gz', 'bz2', 'parquet', 'xlsx', 'csv') THEN 'data'
                 ELSE 'other' END AS route
  FROM {_latest_resources_sql()}),
pick AS (
  SELECT dataset_id, arg_min(resource_id, (position, resource_id)) AS jid FROM r
  WHERE lower({Q.trim('format')}) = 'json' AND NOT ends_with(lower(url), 'geojson')
  GROUP BY dataset_id),
has AS (SELECT dataset_id, bool_or(route = 'data') AS has_data FROM r GROUP BY dataset_id)
SELECT dataset_id, resource_id,
  CASE WHEN NOT has_data AND resource_id = jid THEN 'data' ELSE route END AS route
FROM r JOIN has USING (dataset_id) LEFT JOIN pick USING (dataset_id)
"""


def pick_primary_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset (latest hit): its first CSV resource, else its first plain JSON one, else null."""
    t, _ = load(spark, tables_dir)
    h = P.latest_hits(t.portal_hits)
    r = P.resources(h)
    f = F.lower(strip_ws(F.col("format")))
    tier = F.when(f == "csv", 0).when(P.is_plain_json(F.col("format"), F.col("url")), 1)
    best = r.filter(tier.isNotNull()).groupBy("dataset_id").agg(
        F.min_by(F.struct("resource_id", "position"), F.struct(tier, F.col("position"))).alias("b"))
    return h.select("dataset_id").join(best, "dataset_id", "left").select(
        "dataset_id", F.col("b.resource_id").alias("resource_id"), F.col("b.position").alias("position"))


PICK_PRIMARY_RESOURCE_SQL = f"""
WITH h AS {_latest_hits_sql()},
r AS (SELECT h.dataset_id, u.pos - 1 AS position, u.r.id AS resource_id,
        CASE WHEN lower({Q.trim('u.r.format')}) = 'csv' THEN 0
             WHEN lower({Q.trim('u.r.format')}) = 'json' AND NOT ends_with(lower(u.r.url), 'geojson') THEN 1 END AS tier
      FROM h, LATERAL (SELECT unnest(h.resources) AS r, generate_subscripts(h.resources, 1) AS pos) u),
best AS (SELECT dataset_id, arg_min(resource_id, (tier, position)) AS resource_id,
                arg_min(position, (tier, position)) AS position FROM r WHERE tier IS NOT NULL GROUP BY dataset_id)
SELECT h.dataset_id, best.resource_id, best.position::INTEGER AS position FROM h LEFT JOIN best USING (dataset_id)
"""


# ---------------------------------------------------------------------------
# Names, contacts, dates and stable IDs


def slugify_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File slug of every resource title and the output folder of its dataset."""
    t, _ = load(spark, tables_dir)
    r = P.latest_resources(t.portal_hits)
    return r.select("dataset_id", "resource_id", slugify(F.col("title")).alias("slug"),
                    folder_name(F.col("dataset_id")).alias("folder"))


def _slug_sql(title: str) -> str:
    v = f"regexp_replace({title}, '\\.[A-Za-z0-9]{{1,5}}$', '')"
    v = f"regexp_replace(regexp_replace({Q.name_norm(v)}, '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g')"
    v = f"regexp_replace(substr({v}, 1, 50), '-+$', '')"
    return f"CASE WHEN coalesce({v}, '') = '' THEN 'fichier' ELSE {v} END"


SLUGIFY_TITLES_SQL = f"""
SELECT dataset_id, resource_id, {_slug_sql('title')} AS slug, replace(substr(dataset_id, 1, 30), '-', '_') AS folder
FROM {_latest_resources_sql()}
"""


def clean_publisher_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct publisher name of the hits and the notes, with its cleaned form."""
    t, _ = load(spark, tables_dir)
    names = (t.portal_hits.select(F.col("organization.name").alias("name"))
             .unionByName(t.publisher_notes.select("name")).filter(F.col("name").isNotNull()).distinct())
    return names.select("name", clean_publisher_name(F.col("name")).alias("clean"))


CLEAN_PUBLISHER_NAMES_SQL = f"""
SELECT name, {Q.trim(f"regexp_replace(regexp_replace(regexp_replace(name, '(?i)^{Q.WS}*fournisseur{Q.WS}*/{Q.WS}*', ''), '{Q.WS}*\\([A-Z0-9-]+\\){Q.WS}*$', ''), '{Q.WS}+', ' ', 'g')")} AS clean
FROM (SELECT organization.name AS name FROM portal_hits UNION SELECT name FROM publisher_notes) WHERE name IS NOT NULL
"""


def _contacts(hits: DataFrame) -> DataFrame:
    h = P.latest_hits(hits)
    return h.select("dataset_id", F.col("organization.name").alias("org_name"),
                    F.posexplode("contact_points").alias("position", "c"))


def _contact_name(c) -> F.Column:
    own = strip_ws(c["name"])
    org = strip_ws(c["organization"]["name"])
    return F.coalesce(F.when(own != "", own), F.when(org != "", org))


def clean_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact point of the latest hits: de-obfuscated e-mail, or a generated one when invalid."""
    t, _ = load(spark, tables_dir)
    c = _contacts(t.portal_hits)
    e = deobfuscate_email(F.col("c.email"))
    valid = is_valid_email(e)
    return c.select("dataset_id", "position",
                    F.when(valid, e).otherwise(fallback_email(_contact_name(F.col("c")))).alias("email"),
                    valid.alias("valid"))


def resolve_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: the first contact with a valid e-mail and a name, else a publisher fallback."""
    t, _ = load(spark, tables_dir)
    return dataset_contacts(t.portal_hits)


def dataset_contacts(hits: DataFrame) -> DataFrame:
    """(dataset_id, contact_name, email, fallback) from the latest hit of each dataset."""
    c = _contacts(hits)
    e = deobfuscate_email(F.col("c.email"))
    name = _contact_name(F.col("c"))
    good = c.filter(is_valid_email(e) & name.isNotNull()).groupBy("dataset_id").agg(
        F.min_by(F.struct(name.alias("n"), e.alias("e")), F.col("position")).alias("g"))
    h = P.latest_hits(hits).select("dataset_id", F.col("organization.name").alias("org_name"))
    fb_name = F.coalesce(F.when(strip_ws(F.col("org_name")) != "", F.col("org_name")), F.lit("Contact"))
    return h.join(good, "dataset_id", "left").select(
        "dataset_id",
        F.coalesce(F.col("g.n"), fb_name).alias("contact_name"),
        F.coalesce(F.col("g.e"), fallback_email(fb_name)).alias("email"),
        F.col("g").isNull().alias("fallback"))


def normalize_dates(spark: SparkSession, tables_dir: str, as_of: str = "2027-01-01") -> DataFrame:
    """Every distinct last_modified value and its midnight-UTC form."""
    t, _ = load(spark, tables_dir)
    v = t.portal_hits.select(F.col("last_modified").alias("value")).distinct()
    return v.select("value", midnight_utc(F.col("value"), as_of).alias("normalized"))


NORMALIZE_DATES_SQL = f"""
WITH v AS (SELECT DISTINCT last_modified AS value FROM portal_hits),
d AS (SELECT value, {Q.trim('value')} AS t FROM v)
SELECT value, CASE WHEN coalesce(t, '') = '' THEN NULL ELSE strftime(coalesce(
    TRY_CAST(TRY_STRPTIME(regexp_extract(t, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '%Y-%m-%d') AS DATE),
    TRY_CAST(TRY_STRPTIME(regexp_extract(t, '([0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}})', 1), '%d %b %Y') AS DATE),
    DATE '2027-01-01'), '%Y-%m-%d') || 'T00:00:00Z' END AS normalized
FROM d
"""


def stable_ids(spark: SparkSession, tables_dir: str, zone: str | None = None) -> DataFrame:
    """UUIDv5 of each dataset page URL and of each of its filtered files."""
    t, _ = load(spark, tables_dir)
    zone = zone or SETTINGS.zone
    r = P.latest_resources(t.portal_hits)
    name = F.concat(F.lit(DATASET_PAGE), F.col("dataset_id"))
    media = F.concat(name, F.lit(f"/filtered/{zone}/"), slugify(F.col("title")))
    return r.select("dataset_id", "resource_id", uuid5(name).alias("local_id"), uuid5(media).alias("media_id"))


def _uuid5_sql(name: str) -> str:
    from terrasift.functions.ids import URL_NAMESPACE_HEX

    h = f"sha1(unhex('{URL_NAMESPACE_HEX}') || encode({name}))"
    return (f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-5' || substr({h}, 14, 3) || '-' || "
            f"translate(substr({h}, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr({h}, 18, 3) || '-' || "
            f"substr({h}, 21, 12)")


STABLE_IDS_SQL = f"""
WITH n AS (SELECT dataset_id, resource_id, '{DATASET_PAGE}' || dataset_id AS name, {_slug_sql('title')} AS slug
           FROM {_latest_resources_sql()})
SELECT dataset_id, resource_id, {_uuid5_sql('name')} AS local_id,
       {_uuid5_sql("name || '/filtered/" + SETTINGS.zone + "/' || slug")} AS media_id
FROM n
"""


def summarize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset (latest hit): a short synopsis of its description, or its title."""
    t, _ = load(spark, tables_dir)
    h = P.latest_hits(t.portal_hits)
    return h.select("dataset_id", synopsis_of(F.col("description"), F.col("title")).alias("synopsis"))


def synopsis_sql(description: str, title: str) -> str:
    """The synopsis rule in DuckDB: title when nearly empty, else cleaned and cut at a word."""
    t = Q.trim(f"coalesce({description}, '')")
    v = f"regexp_replace({t}, '\\[([^\\]]*)\\]\\([^)]*\\)', '\\1', 'g')"
    v = f"regexp_replace({v}, '[*_#`]', '', 'g')"
    v = Q.trim(f"regexp_replace({v}, '{Q.WS}+', ' ', 'g')")
    head = f"substr({v}, 1, 150)"
    cut = f"CASE WHEN contains({head}, ' ') THEN regexp_extract({head}, '^(.*) ', 1) ELSE {head} END"
    cut = f"regexp_replace({cut}, '[,;:. ]+$', '')"
    return (f"CASE WHEN length({t}) < 40 THEN {title} WHEN length({v}) > 150 THEN {cut} || '…' "
            f"ELSE {v} END")


SUMMARIZE_TEXT_SQL = f"""
SELECT dataset_id, {synopsis_sql('description', 'title')} AS synopsis FROM {_latest_hits_sql()}
"""

_EMAIL_SQL = Q.trim("regexp_replace(c.email, '(?i)\\s*(\\[@\\]|\\[at\\]|\\(at\\))\\s*', '@', 'g')")
_VALID_SQL = f"coalesce(regexp_matches({_EMAIL_SQL}, '^[^@\\s]+@[^@\\s]+\\.[^@\\s.]+$'), false)"


def _slug_email_sql(name: str) -> str:
    v = f"strip_accents(coalesce({name}, ''))"
    v = f"lower(regexp_replace(regexp_replace({v}, '[^A-Za-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g'))"
    v = f"substr({v}, 1, 64)"
    return f"(CASE WHEN {v} = '' THEN 'contact' ELSE {v} END || '@example.org')"


_CONTACT_NAME_SQL = (f"coalesce(nullif({Q.trim('c.name')}, ''), nullif({Q.trim('c.organization.name')}, ''))")

CLEAN_EMAILS_SQL = f"""
WITH h AS {_latest_hits_sql()},
cp AS (SELECT h.dataset_id, u.pos - 1 AS position, u.c
       FROM h, LATERAL (SELECT unnest(h.contact_points) AS c, generate_subscripts(h.contact_points, 1) AS pos) u)
SELECT dataset_id, position::INTEGER AS position,
  CASE WHEN {_VALID_SQL.replace('c.email', 'cp.c.email')} THEN {_EMAIL_SQL.replace('c.email', 'cp.c.email')}
       ELSE {_slug_email_sql(_CONTACT_NAME_SQL.replace('c.', 'cp.c.'))} END AS email,
  {_VALID_SQL.replace('c.email', 'cp.c.email')} AS valid
FROM cp
"""

RESOLVE_CONTACTS_SQL = f"""
WITH h AS {_latest_hits_sql()},
cp AS (SELECT h.dataset_id, u.pos AS position, u.c
       FROM h, LATERAL (SELECT unnest(h.contact_points) AS c, generate_subscripts(h.contact_points, 1) AS pos) u),
good AS (SELECT dataset_id, arg_min({_CONTACT_NAME_SQL.replace('c.', 'cp.c.')}, position) AS n,
                arg_min({_EMAIL_SQL.replace('c.email', 'cp.c.email')}, position) AS e
         FROM cp WHERE {_VALID_SQL.replace('c.email', 'cp.c.email')}
           AND {_CONTACT_NAME_SQL.replace('c.', 'cp.c.')} IS NOT NULL GROUP BY dataset_id)
SELECT h.dataset_id,
  coalesce(g.n, CASE WHEN {Q.trim('h.organization.name')} <> '' THEN h.organization.name ELSE 'Contact' END) AS contact_name,
  coalesce(g.e, {_slug_email_sql("CASE WHEN " + Q.trim('h.organization.name') + " <> '' THEN h.organization.name ELSE 'Contact' END")}) AS email,
  g.dataset_id IS NULL AS fallback
FROM h LEFT JOIN good g USING (dataset_id)
"""
