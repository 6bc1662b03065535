"""Discovery screens and triage: which datasets may concern the territory, and what to do next.

The chain runs cheap checks first, as columns over one row per dataset: publisher,
title, zones, deny terms and the seen filter; then geographic markers in the text,
formats and the landed headers; then a profile of the landed rows with the roles the
headers suggest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.functions.text import name_norm, strip_ws
from terrasift.jobs.common import SETTINGS, load
from terrasift.jobs.delivery import kept_delivery
from terrasift.jobs.registry import register_map_services
from terrasift.jobs.state import review_status
from terrasift.operators import harvest as H
from terrasift.operators import portal as P
from terrasift.operators import roles as RO
from terrasift.operators import screening as SC
from terrasift.operators import state as S
from terrasift.plans.select import first_per_key
from terrasift.sources.bodies import scan_body_headers


MARKERS = (*SETTINGS.department_markers, *SETTINGS.region_markers, *SETTINGS.metro_markers)
GEO_FORMATS = ("geojson", "ogcapi", "wfs", "wms")
SERVICE_FORMATS = ("ogcapi", "wfs", "wms")


def _has_format(formats: tuple[str, ...]) -> F.Column:
    return F.coalesce(F.exists("resources", lambda r: F.lower(strip_ws(F.coalesce(r["format"], F.lit("")))).isin(*formats)), F.lit(False))


def filter_foreign_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets (latest hit) whose publisher is not a local authority of another area."""
    t, terr = load(spark, tables_dir)
    hits = SC.with_foreign_flags(P.latest_hits(t.portal_hits), terr, MARKERS)
    return hits.filter("not foreign_publisher").select("dataset_id", F.col("organization.name").alias("publisher"))


def _title_passes() -> F.Column:
    return ~F.col("foreign_title") | SC.tells_communes(F.col("description"))


def filter_foreign_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets (latest hit) whose title names no foreign town or region, or whose
    description announces figures for each commune."""
    t, terr = load(spark, tables_dir)
    return SC.with_foreign_flags(P.latest_hits(t.portal_hits), terr, MARKERS).filter(_title_passes()).select("dataset_id", "title")


def _marker_headers(t) -> DataFrame:
    """Datasets with a landed or newly downloaded table that has a geographic column."""
    landed = t.landed_files.select("file_id", "dataset_id").join(t.file_headers, "file_id").select("dataset_id", "header")
    bodies = t.file_bodies.select("body_id", "dataset_id").join(scan_body_headers(t.file_bodies), "body_id").select("dataset_id", "header")
    return landed.union(bodies).distinct().filter(SC.is_marker_header(F.col("header"))).select("dataset_id").distinct()


def geo_markers(t, terr, hits: DataFrame) -> DataFrame:
    """(dataset_id, marker): the first kind of geographic marker of each given hit, else null."""
    h = hits.join(_marker_headers(t).withColumn("_h", F.lit(True)), "dataset_id", "left")
    marker = (F.when(SC.names_territory(F.col("title"), F.col("description"), terr, MARKERS), "text")
              .when(_has_format(GEO_FORMATS), "format")
              .when(F.coalesce(F.col("_h"), F.lit(False)), "headers"))
    return h.select("dataset_id", marker.alias("marker"))


def filter_geo_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets that name the territory, have a geographic resource format, or have a geographic column."""
    t, terr = load(spark, tables_dir)
    return geo_markers(t, terr, P.latest_hits(t.portal_hits)).filter(F.col("marker").isNotNull())


def _all_hits(t) -> DataFrame:
    """Hits of earlier searches and of the latest one."""
    return t.portal_hits.unionByName(t.new_hits)


def screened_hits(t, terr, deny_slugs=(), deny_terms=()) -> DataFrame:
    """The latest hit of every dataset that passes the publisher, zone, title, deny-term
    and seen screens."""
    h = SC.with_foreign_flags(P.latest_hits(_all_hits(t)), terr, MARKERS)
    zones = F.col("spatial.zones")
    covers = F.exists(zones, lambda z: P.zone_covers(z, SETTINGS.region_zone, terr.department, terr.epci,
                                                      terr.all_codes))
    zone_ok = F.col("spatial").isNull() | zones.isNull() | (F.size(zones) == 0) | F.coalesce(covers, F.lit(False))
    denied = F.lit(False)
    for s in deny_slugs:
        denied = denied | F.coalesce(F.col("organization.slug").contains(s), F.lit(False))
    for term in deny_terms:
        for text in ("title", "organization.name"):
            denied = denied | F.coalesce(name_norm(F.col(text)).contains(name_norm(F.lit(term))), F.lit(False))
    kept = h.filter(~denied & ~F.col("foreign_publisher") & zone_ok & _title_passes())
    seen = t.harvest_state.select(F.col("key").alias("dataset_id")).unionByName(
        t.triage_log.select("dataset_id")).distinct()
    return kept.join(seen, "dataset_id", "left_anti")


def screen_datasets(spark: SparkSession, tables_dir: str, deny_slugs=(), deny_terms=()) -> DataFrame:
    """Datasets left after every screen: publisher, zone, title, deny terms, already seen."""
    t, terr = load(spark, tables_dir)
    return screened_hits(t, terr, deny_slugs, deny_terms).select("dataset_id", "title")


def _detected_profile(t, terr, datasets: DataFrame) -> DataFrame:
    """Per dataset: rows in the territory with the roles its headers suggest, and readability."""
    files = t.landed_files.filter(~H.is_archive_junk(F.col("member"))).select("file_id", "dataset_id").join(
        datasets.select("dataset_id"), "dataset_id", "left_semi")
    heads = t.file_headers.join(files.select("file_id"), "file_id", "left_semi")
    roles = RO.roles_map(RO.detect_roles(RO.match_column_roles(heads)))
    rows = H.file_rows(t.cells, files.join(roles, "file_id"), t.file_count)
    cov = H.coverage(rows, terr, H.HARVEST_ORDER, file_count=t.file_count)
    read = H.file_rows(t.cells.select("file_id"), files, t.file_count)
    readable = read.select("file_id", "dataset_id").distinct().groupBy("dataset_id").agg(
        F.count("*").alias("readable_files"))
    per_ds = cov.join(files, "file_id").groupBy("dataset_id").agg(F.sum("matched").cast("bigint").alias("matched"))
    return (datasets.select("dataset_id").join(per_ds, "dataset_id", "left").join(readable, "dataset_id", "left")
            .select("dataset_id", F.coalesce("matched", F.lit(0)).alias("matched"),
                    (F.coalesce("readable_files", F.lit(0)) > 0).alias("readable")))


def _delivered_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dataset_id, matched): rows of the latest delivery that lie in the territory."""
    return kept_delivery(spark, tables_dir).groupBy("dataset_id").agg(F.count("*").alias("matched"))


def _triage(spark: SparkSession, tables_dir: str, hits: DataFrame) -> DataFrame:
    t, terr = load(spark, tables_dir)
    markers = geo_markers(t, terr, hits)
    landed = _detected_profile(t, terr, markers.filter(F.col("marker").isNotNull())).select("dataset_id", F.col("matched").alias("landed"))
    layers = register_map_services(spark, tables_dir).join(t.service_documents.select("resource_id", "dataset_id").distinct(), "resource_id").groupBy("dataset_id").agg(
        F.count("*").alias("layers"))
    d = (hits.select("dataset_id", "title", _has_format(SERVICE_FORMATS).alias("is_service")).join(markers, "dataset_id")
         .join(landed, "dataset_id", "left").join(_delivered_profile(spark, tables_dir), "dataset_id", "left").join(layers, "dataset_id", "left"))
    rows, found = F.coalesce("landed", F.lit(0)) + F.coalesce("matched", F.lit(0)), F.coalesce("layers", F.lit(0))
    status = (F.when(F.col("marker").isNull(), "seen").when(rows > 0, "candidate").when(found > 0, "service")
              .when(F.col("is_service"), "excluded").otherwise("backlog"))
    return d.select("dataset_id", "title", status.alias("status"), "marker", rows.alias("rows"), found.alias("layers"))


def triage_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to do with each screened dataset, and why.

    seen: nothing geographic about it. candidate: downloaded rows lie in the territory.
    service: map layers concern it. excluded: a map service without such layers.
    backlog: geographic, but no row matches yet.
    """
    t, terr = load(spark, tables_dir)
    return _triage(spark, tables_dir, screened_hits(t, terr)).drop("title")


def discover_candidates(spark: SparkSession, tables_dir: str, decided: DataFrame | None = None) -> DataFrame:
    """The whole discovery over all search hits: screened and sorted, with the title and the query that found the dataset first.

    Datasets in `decided` (dataset_id) are left alone.
    """
    t, terr = load(spark, tables_dir)
    hits = screened_hits(t, terr)
    if decided is not None:
        hits = hits.join(decided.select("dataset_id").distinct(), "dataset_id", "left_anti")
    first = first_per_key(_all_hits(t), ["dataset_id"], [F.col("fetched_at"), F.col("hit_id")]).select("dataset_id", "query")
    return _triage(spark, tables_dir, hits).join(first, "dataset_id")


def write_discovery(spark: SparkSession, tables_dir: str, state_root: str, run_id: str | None = None) -> str:
    """Fold new datasets into the saved decisions and write them as a new snapshot; returns its path.

    Saved decisions stay, so a second run over the same hits adds nothing.
    """
    saved = S.latest_snapshot(spark, state_root)
    found = discover_candidates(spark, tables_dir, saved)
    return S.write_snapshot(found if saved is None else saved.unionByName(found), state_root, run_id)


def retriage_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backlog datasets and candidates without roles, profiled again with the roles their
    headers suggest: matches promote to candidate (with those roles), a map service
    without matches is excluded, the rest stays in the backlog."""
    t, terr = load(spark, tables_dir)
    st = review_status(t.triage_log)
    todo = st.filter((F.col("status") == "backlog")
                     | ((F.col("status") == "candidate") & (F.col("roles").isNull() | (F.size("roles") == 0))))
    prof = _detected_profile(t, terr, todo)
    hits = P.latest_hits(t.portal_hits).select(
        "dataset_id", F.exists("resources", lambda r: F.lower(F.coalesce(r["format"], F.lit(""))) == "wms")
        .alias("_wms"))
    d = todo.select("dataset_id", F.col("status").alias("old_status")).join(prof, "dataset_id", "left").join(
        hits, "dataset_id", "left")
    new = (F.when(F.coalesce("matched", F.lit(0)) > 0, "candidate")
           .when(F.coalesce("_wms", F.lit(False)), "excluded").otherwise("backlog"))
    return d.select("dataset_id", "old_status", new.alias("new_status"),
                    F.coalesce("matched", F.lit(0)).alias("matched"))


# A link to a statistics archive on a page, and the markers of historical archives.
ZIP_LINK_RE = r"""(?i)href\s*=\s*["']([^"'<>\s]*\.zip)["']"""


def pick_download_link(spark: SparkSession, tables_dir: str, path_pattern: str = r".*") -> DataFrame:
    """Per web page: the ZIP link to download. Links must match `path_pattern`; historical
    archives (_histo, histo.) are dropped; a `_csv.zip` is preferred; else the first link."""
    t, _ = load(spark, tables_dir)
    links = t.pages.select("page_id", "url", F.posexplode(F.regexp_extract_all("html", F.lit(ZIP_LINK_RE), 1))
                           .alias("position", "link"))
    low = F.lower(F.col("link"))
    links = links.filter(F.col("link").rlike(path_pattern) & ~low.contains("_histo") & ~low.contains("histo."))
    pref = F.when(low.contains("_csv.zip"), 0).otherwise(1)
    best = first_per_key(links.withColumn("_pref", pref), ["page_id"], [F.col("_pref"), F.col("position")])
    return best.select("page_id", "url", "link", (F.col("_pref") == 0).alias("is_csv"))
