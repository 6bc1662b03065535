"""Record jobs: map portal datasets, services and bulk sources to the target record,
generate missing text, and merge records into the catalogue-node snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.functions.dates import midnight_utc
from terrasift.functions.ids import uuid5
from terrasift.functions.text import (
    GENERATED_MARKER, clean_publisher_name, layer_slug, name_norm, slugify, strip_preamble as preamble_cut,
    strip_ws,
)
from terrasift.functions.text import summarize_text as synopsis_of
from terrasift.jobs import discovery as D
from terrasift.jobs.common import SETTINGS, load
from terrasift.jobs.services import base_url, select_layers
from terrasift.operators import portal as P
from terrasift.operators import records as R
from terrasift.operators import state as S
from terrasift.plans.select import first_per_key

PORTAL_SOURCE = "data.gouv.fr"
FALLBACK_CAPTION = "Fournisseur de données du territoire"
NEARLY_EMPTY = 40
DEFAULT_CRS = "EPSG:4326"


def _corpus():
    return R.theme_corpus(F.col("title"), F.col("description"), F.col("description_short"), tags=F.col("tags"))


def classify_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset (latest hit): the theme with the most keyword occurrences, and its score."""
    t, _ = load(spark, tables_dir)
    h = R.with_theme(P.latest_hits(t.portal_hits), _corpus())
    return h.select("dataset_id", "theme", F.col("theme_score").alias("score"))


def _classify_themes_sql() -> str:
    signs = R.SIGNS.replace("'", "''")
    corpus = ("' ' || translate(strip_accents(lower(concat_ws(' ', coalesce(title, ''), coalesce(description, ''), "
              f"coalesce(description_short, ''), coalesce(array_to_string(tags, ' '), '')))), '{signs}', '{' ' * len(R.SIGNS)}') || ' '")
    parts = []
    for rank, (theme, (_, words)) in enumerate(R.THEMES.items()):
        score = " + ".join(f"(length(c) - length(replace(c, ' {w}', ''))) // {len(w) + 1}" for w in words)
        parts.append(f"{{'s': {score}, 'r': {-rank}, 't': '{theme}'}}")
    best = f"list_sort([{', '.join(parts)}], 'DESC')[1]"
    return f"""
SELECT dataset_id, CASE WHEN b.s > 0 THEN b.t ELSE '{R.DEFAULT_THEME}' END AS theme, b.s::BIGINT AS score
FROM (SELECT dataset_id, {best} AS b FROM (SELECT dataset_id, {corpus} AS c FROM {D._latest_hits_sql()}))
"""


CLASSIFY_THEMES_SQL = _classify_themes_sql()


def strip_preamble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: the descriptive part of its description (after a first source line,
    before any generated text)."""
    t, _ = load(spark, tables_dir)
    h = P.latest_hits(t.portal_hits)
    return h.select("dataset_id", preamble_cut(F.col("description")).alias("text"))


def _columns_per_dataset(t) -> DataFrame:
    """Different header names of each dataset's landed data files, in order of first appearance."""
    files = t.landed_files.filter(F.col("first_line").isNotNull()).select("dataset_id", "file_id")
    heads = t.file_headers.join(files, "file_id").groupBy("dataset_id", "header").agg(F.min(F.struct("file_id", "pos")).alias("at"))
    return heads.groupBy("dataset_id").agg(F.sort_array(F.collect_list(F.struct("at", "header"))).alias("_h")).select(
        "dataset_id", F.transform("_h", lambda x: x["header"]).alias("columns"))


def generate_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: the generated sentences on theme, publisher and zone, with its column
    names (or keywords)."""
    t, _ = load(spark, tables_dir)
    h = R.with_theme(P.latest_hits(t.portal_hits), _corpus()).select(
        "dataset_id", "tags", F.col("organization.name").alias("producer"), "theme")
    h = h.join(_columns_per_dataset(t), "dataset_id", "left")
    return h.select("dataset_id", R.generated_description(F.col("theme"), F.col("producer"), SETTINGS.zone_title,
                                                          columns=F.col("columns"), keywords=F.col("tags"))
                    .alias("description"))


def enrich_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caption and summary of every publisher: from its note, else a factual fallback.

    Names vary in case, accents and spacing, so notes are found by normalised name, first
    as written, then cleaned; of several notes under one name, one with text comes first.
    A note of kind title without a title, or of kind fallback, forces the fallback.
    """
    t, _ = load(spark, tables_dir)
    orgs = P.latest_hits(t.portal_hits).select(F.col("organization.name").alias("name"), F.col("organization.page").alias("page"))
    names = orgs.unionByName(t.publisher_notes.select("name", F.lit(None).cast("string").alias("page"))).filter(
        F.col("name").isNotNull()).groupBy("name").agg(F.max("page").alias("page"))
    usable = ((F.col("kind") == "manual") | ((F.col("kind") == "title") & F.col("title").isNotNull())) & F.coalesce("caption", "summary").isNotNull()
    notes = first_per_key(
        t.publisher_notes.select(_publisher_key(F.col("name")).alias("key"), F.coalesce(usable, F.lit(False)).alias("usable"), "caption", "summary", "name"),
        ["key"], [F.desc("usable"), F.col("name")]).select("key", F.struct("usable", "caption", "summary").alias("note"))
    found = names.withColumn("own", _publisher_key(F.col("name"))).withColumn("clean", _publisher_key(clean_publisher_name(F.col("name")))).join(
        notes.select(F.col("key").alias("own"), F.col("note").alias("own_note")), "own", "left").join(
        notes.select(F.col("key").alias("clean"), F.col("note").alias("clean_note")), "clean", "left")
    note = F.coalesce("own_note", "clean_note")
    told = F.coalesce(note["usable"], F.lit(False))
    factual = F.concat(F.lit(f"Ses données viennent de {PORTAL_SOURCE}."), F.coalesce(F.concat(F.lit(" Voir "), F.col("page")), F.lit("")))
    return found.select("name", F.when(told, note["caption"]).otherwise(F.lit(FALLBACK_CAPTION)).alias("caption"),
                        F.when(told, note["summary"]).otherwise(factual).alias("summary"), F.when(told, "note").otherwise("fallback").alias("source"))


def _publisher_key(name: F.Column) -> F.Column:
    return F.regexp_replace(name_norm(name), r"\s+", " ")


def _contacts(spark, tables_dir) -> DataFrame:
    c = D.resolve_contacts(spark, tables_dir)
    return c.select("dataset_id", F.array(F.struct(F.col("contact_name"), F.col("email"),
                                                   F.lit("contact").alias("role"))).alias("contacts"))


def _common_record(h: DataFrame, zone_title: str) -> DataFrame:
    """Columns of the record that every portal dataset has, from its latest hit."""
    name = F.concat(F.lit(D.DATASET_PAGE), F.col("dataset_id"))
    h = R.with_theme(h, _corpus(), "_theme").withColumn("_desc", preamble_cut(F.col("description")))
    description = F.col("_desc")
    theme = F.col("_theme")
    generated = R.generated_description(theme, F.col("organization.name"), zone_title, keywords=F.col("tags"))
    nearly_empty = F.length(strip_ws(description)) < NEARLY_EMPTY
    keywords = F.array_distinct(F.concat(F.coalesce("tags", F.array().cast("array<string>")), F.array(F.lit(zone_title))))
    return h.select(
        "dataset_id", "resources", "license", "organization", "created_at", "last_modified",
        uuid5(name).alias("local_id"),
        R.cut_title(F.concat(F.coalesce("title", F.lit("")), F.lit(f" — {zone_title}"))).alias("resource_title"),
        theme.alias("theme"), keywords.alias("keywords"),
        R.text_list(synopsis_of(F.col("description"), F.col("title"))).alias("synopsis"),
        R.text_list(F.when(nearly_empty, F.concat_ws("\n\n", description, generated)).otherwise(description))
        .alias("summary"),
        name.alias("_page"))


def assemble_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The common part of every record: cut title, de-duplicated keywords, synopsis and
    summary, default licence and contact, dates."""
    t, _ = load(spark, tables_dir)
    h = _common_record(P.latest_hits(t.portal_hits), SETTINGS.zone_title)
    h = h.join(_contacts(spark, tables_dir), "dataset_id", "left")
    return h.select(
        "local_id", "resource_title", "theme", "keywords", F.lit("online").alias("storage_status"), "synopsis",
        "summary", "contacts",
        F.struct(midnight_utc(F.col("created_at")).alias("created"),
                 midnight_utc(F.col("last_modified")).alias("updated")).alias("dataset_dates"),
        F.struct(R.licence_struct(F.col("license")).alias("licence"),
                 F.struct(F.lit(False).alias("restricted_access"), F.lit(False).alias("gdpr_sensitive"))
                 .alias("confidentiality")).alias("access_condition"))


def _dataset_media(t, terr, zone: str) -> DataFrame:
    """Media of each dataset in order: filtered data files, dictionaries, PDFs, then the
    source dataset and its metadata page (SERVICE)."""
    hits = P.latest_hits(t.portal_hits)
    r = P.resources(hits)
    r = r.withColumn("route", P.route(F.col("title"), F.col("format"), F.col("url"), int(terr.department)))
    page = F.concat(F.lit(D.DATASET_PAGE), F.col("dataset_id"))
    slug = slugify(F.col("title"))
    order = F.when(F.col("route") == "data", 0).when(F.col("route") == "dictionary", 1).when(
        F.col("route") == "pdf", 2)
    file_name = F.when(F.col("route") == "data", F.concat(slug, F.lit(".csv"))).otherwise(
        F.coalesce(F.col("title"), slug))
    media_name = F.when(F.col("route") == "data", page).otherwise(F.col("url"))
    mid = uuid5(F.concat(page, F.lit(f"/filtered/{zone}/"), slug))
    m = R.media(F.when(F.col("route") == "data", mid).otherwise(uuid5(F.concat(page, F.lit("/"), F.col("url")))),
                "FILE", file_name, F.coalesce(F.col("description"), F.col("title")), media_name, "FILE")
    files = r.filter(order.isNotNull()).select("dataset_id", F.struct(order.alias("o"), F.col("position").alias("p"),
                                                                       m.alias("m")).alias("x"))
    per = files.groupBy("dataset_id").agg(F.sort_array(F.collect_list("x")).alias("_x"))
    services = hits.select("dataset_id", F.array(
        R.media(uuid5(F.concat(page, F.lit("#source-data"))), "SERVICE", F.lit("source-data"),
                F.lit(f"Données non réduites, chez {PORTAL_SOURCE}"), page, "URL"),
        R.media(uuid5(F.concat(page, F.lit("#source-metadata"))), "SERVICE", F.lit("source-metadata"),
                F.lit(f"Description d'origine, chez {PORTAL_SOURCE}"), page, "URL"),
    ).alias("_s"))
    out = services.join(per, "dataset_id", "left")
    return out.select("dataset_id", F.concat(F.transform(F.coalesce("_x", F.array().cast(per.schema["_x"].dataType)),
                                                         lambda x: x["m"]), F.col("_s")).alias("available_formats"))


def map_dataset_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every portal dataset (latest hit) as a target record: theme, licence, keywords,
    contacts, publisher text and ordered media (FILE before SERVICE)."""
    t, terr = load(spark, tables_dir)
    h = _common_record(P.latest_hits(t.portal_hits), SETTINGS.zone_title)
    h = h.join(_contacts(spark, tables_dir), "dataset_id", "left")
    h = h.join(_dataset_media(t, terr, SETTINGS.zone), "dataset_id", "left")
    pubs = enrich_publishers(spark, tables_dir).select(F.col("name").alias("_org"), "caption", F.col("summary").alias(
        "_org_summary"))
    h = h.withColumn("_org", F.col("organization.name")).join(pubs, "_org", "left")
    return h.select(
        "dataset_id", "local_id", "resource_title", "theme", "keywords", F.lit("online").alias("storage_status"),
        "synopsis", "summary",
        F.struct(F.col("_org").alias("organization_name"), F.col("caption").alias("organization_caption"),
                 F.col("_org_summary").alias("organization_summary")).alias("producer"),
        "contacts", "available_formats",
        F.struct(midnight_utc(F.col("created_at")).alias("created"),
                 midnight_utc(F.col("last_modified")).alias("updated")).alias("dataset_dates"),
        F.struct(R.licence_struct(F.col("license")).alias("licence"),
                 F.struct(F.lit(False).alias("restricted_access"), F.lit(False).alias("gdpr_sensitive"))
                 .alias("confidentiality")).alias("access_condition"),
        R.bbox_struct(terr.bbox).alias("geography"),
        F.struct(F.col("_page").alias("metadata_source"),
                 F.struct(F.col("created_at").alias("created"), F.col("last_modified").alias("updated"))
                 .alias("metadata_dates")).alias("metadata_info"))


def map_service_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per map service with selected layers in its latest fetch: a FILE media per layer
    first, then the service itself; connector parameters only for WMS and WFS."""
    t, terr = load(spark, tables_dir)
    sel = select_layers(spark, tables_dir).select("layer_row_id")
    latest = t.service_layers.groupBy("service_url").agg(F.max("fetched_at").alias("fetched_at"))
    lay = first_per_key(t.service_layers.join(latest, ["service_url", "fetched_at"]).join(sel, "layer_row_id"),
                        ["service_url", "layer_name"], [F.col("layer_row_id")])
    name = F.concat(F.lit("geo:"), F.col("service_url"))
    file_name = F.concat(layer_slug(F.col("layer_name")), F.lit(".geojson"))
    layer_media = R.media(uuid5(F.concat(name, F.lit(":file:"), file_name)), "FILE", file_name,
                          F.coalesce("layer_title", "layer_name"), F.col("service_url"), "FILE")
    per = lay.groupBy("service_url").agg(
        F.min("service_title").alias("title"), F.min("service_type").alias("type"),
        F.sort_array(F.collect_list(F.struct(F.col("layer_name"), layer_media.alias("m")))).alias("_l"),
        F.sort_array(F.collect_set("layer_name")).alias("_names"))
    params = F.when(F.col("type").isin("wms", "wfs"), F.array(
        F.struct(F.lit("versions").alias("key"), F.when(F.col("type") == "wms", "1.3.0").otherwise("2.0.0")
                 .alias("value")),
        F.struct(F.lit("layer").alias("key"), F.array_join("_names", ",").alias("value")),
        F.struct(F.lit("default_crs").alias("key"), F.lit(DEFAULT_CRS).alias("value")),
        F.struct(F.lit("formats").alias("key"), F.when(F.col("type") == "wms", "image/png")
                 .otherwise("application/json").alias("value")))).otherwise(
        F.array().cast("array<struct<key:string,value:string>>"))
    service = R.media(uuid5(F.concat(name, F.lit(":service"))), "SERVICE", F.col("type"), F.col("title"),
                      base_url(F.col("service_url")), F.col("type"), params)
    per = R.with_theme(per, R.theme_corpus(F.col("title"), F.concat_ws(" ", "_names")), "_theme")
    theme = F.col("_theme")
    return per.select(
        "service_url", uuid5(name).alias("local_id"),
        R.cut_title(F.concat(F.col("title"), F.lit(f" — {SETTINGS.zone_title}"))).alias("resource_title"),
        theme.alias("theme"),
        F.concat(F.transform("_l", lambda x: x["m"]), F.array(service)).alias("available_formats"),
        R.text_list(R.generated_description(theme, F.lit(None).cast("string"), SETTINGS.zone_title,
                                            layers=F.transform("_l", lambda x: x["layer_name"]))).alias("summary"),
        R.bbox_struct(terr.bbox).alias("geography"))


# Name templates of the bulk sources for stable IDs.
BULK_NAMES = {"statistics": "insee:{}", "buildings": "bdnb/{}", "environment": "{}"}
BULK_TITLES = {"statistics": "Statistiques", "buildings": "Bâtiments", "environment": "Environnement"}


def map_bulk_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the statistics, environment and building sources (latest state rows),
    each with its own ID template and text."""
    t, terr = load(spark, tables_dir)
    st = S.latest_state(t.harvest_state).filter(F.col("source").isin(*BULK_NAMES))
    name = None
    title = None
    for src, tmpl in BULK_NAMES.items():
        pre, post = tmpl.split("{}")
        n = F.concat(F.lit(pre), F.col("key"), F.lit(post))
        name = F.when(F.col("source") == src, n) if name is None else name.when(F.col("source") == src, n)
        tt = F.concat(F.lit(BULK_TITLES[src] + " "), F.col("key"), F.lit(f" — {SETTINGS.zone_title}"))
        title = F.when(F.col("source") == src, tt) if title is None else title.when(F.col("source") == src, tt)
    theme = F.when(F.col("source") == "buildings", "housing").when(F.col("source") == "environment",
                                                                   "environment").otherwise("society")
    return st.select(
        "source", "key", uuid5(name).alias("local_id"), R.cut_title(title).alias("resource_title"),
        theme.alias("theme"),
        R.text_list(R.generated_description(theme, F.lit(None).cast("string"), SETTINGS.zone_title,
                                            columns=F.map_keys("resources"))).alias("summary"),
        F.struct(midnight_utc(F.col("last_modified")).alias("updated")).alias("dataset_dates"),
        F.col("matched_rows"))


def _record_sources(records: DataFrame, datasets: DataFrame) -> DataFrame:
    """(local_id, dataset_id): the dataset whose ID gives the record's local_id, else the only one
    whose ID ends with the six characters in brackets at the end of the record's title."""
    ids = datasets.select("dataset_id").distinct().select(
        "dataset_id", uuid5(F.concat(F.lit(D.DATASET_PAGE), F.col("dataset_id"))).alias("own_id"), F.substring("dataset_id", -6, 6).alias("suffix"))
    endings = ids.groupBy("suffix").agg(F.count("*").alias("n"), F.min("dataset_id").alias("ending_so")).filter("n = 1")
    suffix = F.substring(F.regexp_extract("resource_title", r"\(([^()]*)\)\s*$", 1), -6, 6)
    rows = records.select("local_id", suffix.alias("suffix")).join(ids.select("own_id", "dataset_id"), F.col("local_id") == F.col("own_id"), "left")
    return rows.join(endings, "suffix", "left").select("local_id", F.coalesce("dataset_id", "ending_so").alias("dataset_id")).filter("dataset_id is not null")


def backfill_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published records whose source dataset has a nearly empty description get a generated sentence
    appended to it; the state row behind each changed record loses its published flag. Descriptions
    with generated text are left alone, so a second run changes nothing."""
    t, _ = load(spark, tables_dir)
    states = S.latest_state(t.harvest_state).select(F.col("key").alias("dataset_id"))
    hits = P.latest_hits(t.portal_hits).select("dataset_id", F.col("description").alias("told"))
    told = strip_ws(F.coalesce("told", F.lit("")))
    rows = t.published_records.join(_record_sources(t.published_records, states), "local_id").join(hits, "dataset_id", "left")
    short = rows.filter((F.length(told) < NEARLY_EMPTY) & ~told.contains(GENERATED_MARKER))
    sentence = R.generated_description(F.col("theme"), F.col("producer_name"), SETTINGS.zone_title, keywords=F.col("keywords"))
    return short.select("local_id", F.col("dataset_id").alias("key"), strip_ws(F.concat_ws("\n\n", told, sentence)).alias("description"),
                        F.lit(False).alias("published"))


def backfill_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published records whose contact is missing or generated get the contact resolved from their source dataset."""
    t, _ = load(spark, tables_dir)
    generic = F.forall(F.coalesce("contact_emails", F.array().cast("array<string>")),
                       lambda e: e.endswith("@example.org") | (strip_ws(e) == ""))
    contacts = D.resolve_contacts(spark, tables_dir).filter(~F.col("fallback"))
    sources = _record_sources(t.published_records.filter(generic), t.portal_hits)
    return sources.join(contacts, "dataset_id").select("local_id", "dataset_id", "contact_name", "email")
