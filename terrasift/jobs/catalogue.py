"""Catalogue jobs over the snapshot of published records: counts, facets, search, upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.functions.text import WS, strip_accents, strip_ws
from terrasift.jobs import sql as Q
from terrasift.jobs.common import load

UNKNOWN_PUBLISHER = "(inconnu)"


def count_by_theme(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published records per theme (null theme included), largest first."""
    t, _ = load(spark, tables_dir)
    return (t.published_records.groupBy("theme").agg(F.count("*").alias("datasets"))
            .orderBy(F.desc("datasets"), F.asc_nulls_last("theme")))


COUNT_BY_THEME_SQL = """
SELECT theme, count(*) AS datasets FROM published_records GROUP BY theme ORDER BY datasets DESC, theme ASC NULLS LAST
"""


def count_by_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published records per publisher, a blank publisher shown as (inconnu), largest first."""
    t, _ = load(spark, tables_dir)
    name = F.when(F.coalesce(strip_ws(F.col("producer_name")), F.lit("")) == "", F.lit(UNKNOWN_PUBLISHER)).otherwise(
        F.col("producer_name"))
    return (t.published_records.groupBy(name.alias("publisher")).agg(F.count("*").alias("datasets"))
            .orderBy(F.desc("datasets"), "publisher"))


COUNT_BY_PUBLISHER_SQL = f"""
SELECT CASE WHEN coalesce({Q.trim('producer_name')}, '') = '' THEN '(inconnu)' ELSE producer_name END AS publisher,
       count(*) AS datasets
FROM published_records GROUP BY 1 ORDER BY datasets DESC, publisher
"""


def catalogue_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct publishers per theme, plus one total row (theme null, is_total true)."""
    t, _ = load(spark, tables_dir)
    g = t.published_records.rollup("theme").agg(
        F.grouping("theme").alias("_g"), F.count("*").alias("datasets"),
        F.count_distinct("producer_name").alias("publishers"))
    return g.select("theme", (F.col("_g") == 1).alias("is_total"), "datasets", "publishers")


CATALOGUE_STATS_SQL = """
SELECT theme, false AS is_total, count(*) AS datasets, count(DISTINCT producer_name) AS publishers
FROM published_records GROUP BY theme
UNION ALL
SELECT NULL, true, count(*), count(DISTINCT producer_name) FROM published_records
"""


def catalogue_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct values of the format, theme and publisher facets.

    Each facet is a distinct aggregation (partial before the shuffle) whose small
    result is then sorted into one array.
    """
    t, _ = load(spark, tables_dir)
    pr = t.published_records
    formats = pr.select(F.explode("media.media_type").alias("v")).select(F.lit("format").alias("facet"), "v")
    themes = pr.select(F.lit("theme").alias("facet"), F.col("theme").alias("v"))
    pubs = pr.select(F.lit("publisher").alias("facet"), F.col("producer_name").alias("v"))
    vals = formats.unionByName(themes).unionByName(pubs).filter(F.col("v").isNotNull()).distinct()
    got = vals.groupBy("facet").agg(F.sort_array(F.collect_list("v")).alias("values"))
    facets = spark.createDataFrame([("format",), ("theme",), ("publisher",)], "facet string")
    return facets.join(got, "facet", "left").select(
        "facet", F.coalesce("values", F.array().cast("array<string>")).alias("values"))


CATALOGUE_FACETS_SQL = """
SELECT 'format' AS facet, coalesce(list_sort(list_distinct(flatten(list(list_transform(media, lambda m: m.media_type))))), []) AS "values"
FROM published_records
UNION ALL SELECT 'theme', coalesce(list_sort(list(DISTINCT theme) FILTER (WHERE theme IS NOT NULL)), []) FROM published_records
UNION ALL SELECT 'publisher', coalesce(list_sort(list(DISTINCT producer_name) FILTER (WHERE producer_name IS NOT NULL)), [])
FROM published_records
"""


def orphan_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published records whose title suffix (last six characters in the closing brackets)
    ends no saved state key; records without such a suffix are orphans too.

    "Ends with" is an equi-join: each state key is expanded to its suffixes of one to
    six characters, so no record is compared with every key.
    """
    t, _ = load(spark, tables_dir)
    inner = F.regexp_extract(F.col("resource_title"), r"\(([^()]*)\)\s*$", 1)
    rec = t.published_records.select("local_id", "resource_title", F.substring(inner, -6, 6).alias("suffix"))
    keys = t.harvest_state.select("key").filter(F.col("key").isNotNull()).distinct()
    sufs = keys.select(F.explode(F.transform(F.sequence(F.lit(1), F.least(F.length("key"), F.lit(6))),
                                             lambda n: F.substring("key", -1 * n, n))).alias("suffix")).distinct()
    matched = rec.filter(F.col("suffix") != "").join(sufs, "suffix", "left_semi")
    return rec.join(matched.select("local_id"), "local_id", "left_anti").select("local_id", "resource_title")


ORPHAN_RECORDS_SQL = """
WITH r AS (SELECT local_id, resource_title,
             right(regexp_extract(resource_title, '\\(([^()]*)\\)\\s*$', 1), 6) AS suffix FROM published_records)
SELECT local_id, resource_title FROM r
WHERE suffix = '' OR NOT EXISTS (SELECT 1 FROM harvest_state s WHERE ends_with(s.key, r.suffix))
"""


def unused_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared publishers that no published record names (exact comparison)."""
    t, _ = load(spark, tables_dir)
    used = t.published_records.select(F.col("producer_name").alias("name")).filter(F.col("name").isNotNull())
    return t.publisher_notes.select("name", "kind").join(used.distinct(), "name", "left_anti")


UNUSED_PUBLISHERS_SQL = """
SELECT name, kind FROM publisher_notes
WHERE name NOT IN (SELECT producer_name FROM published_records WHERE producer_name IS NOT NULL)
"""


def _fold(c):
    return F.lower(strip_accents(c))


def search_ranked(spark: SparkSession, tables_dir: str, q: str = "bus parking", theme: str | None = None,
                  publisher: str | None = None, k: int = 15) -> DataFrame:
    """Top `k` records by the number of query terms found in their folded title, theme,
    publisher or keywords (ties by local_id); records with no term are dropped.

    The top-k is an `orderBy(...).limit(k)`, which Spark runs as a per-partition
    top-k followed by a merge of k rows per partition.
    """
    t, _ = load(spark, tables_dir)
    pr = t.published_records
    if theme is not None:
        pr = pr.filter(F.col("theme") == theme)
    if publisher is not None:
        pr = pr.filter(F.lower(F.col("producer_name")).contains(publisher.lower()))
    terms = F.split(strip_ws(_fold(F.lit(q))), f"{WS}+")
    fields = F.concat(F.array(_fold(F.col("resource_title")), _fold(F.col("theme")), _fold(F.col("producer_name"))),
                      F.transform(F.coalesce("keywords", F.array().cast("array<string>")), _fold))
    hits = F.filter(terms, lambda term: (term != "") & F.exists(
        fields, lambda f: F.coalesce(f.contains(term), F.lit(False))))
    scored = pr.select("local_id", F.size(hits).cast("bigint").alias("score")).filter(F.col("score") > 0)
    return scored.orderBy(F.desc("score"), "local_id").limit(k)


SEARCH_RANKED_SQL = """
WITH r AS (
  SELECT local_id, list_concat([lower(strip_accents(resource_title)), lower(strip_accents(theme)),
           lower(strip_accents(producer_name))], list_transform(coalesce(keywords, []), lambda k: lower(strip_accents(k)))) AS f
  FROM published_records),
s AS (SELECT local_id, (CASE WHEN len(list_filter(f, lambda x: contains(x, 'bus'))) > 0 THEN 1 ELSE 0 END)
                     + (CASE WHEN len(list_filter(f, lambda x: contains(x, 'parking'))) > 0 THEN 1 ELSE 0 END) AS score
      FROM r)
SELECT local_id, score::BIGINT AS score FROM s WHERE score > 0 ORDER BY score DESC, local_id LIMIT 15
"""


def search_faceted(spark: SparkSession, tables_dir: str, q: str = "données", theme: str | None = None,
                   page: int = 1, page_size: int = 50) -> DataFrame:
    """Records holding every term of `q` (lower-cased, accents kept), sorted by title, one page."""
    from pyspark.sql import Window

    t, _ = load(spark, tables_dir)
    pr = t.published_records
    if theme is not None:
        pr = pr.filter(F.col("theme") == theme)
    text = F.lower(F.concat_ws(" ", F.col("resource_title"), F.col("producer_name"), F.col("theme"),
                               F.array_join(F.coalesce("keywords", F.array().cast("array<string>")), " ")))
    terms = [w for w in q.lower().split() if w]
    cond = F.lit(True)
    for w in terms:
        cond = cond & text.contains(w)
    found = pr.filter(cond).select("local_id", "resource_title")
    lo, hi = (page - 1) * page_size, page * page_size
    top = found.orderBy("resource_title", "local_id").limit(hi)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("resource_title", "local_id")))
    return ranked.filter(F.col("rank") > lo).select("local_id", F.col("rank").cast("bigint").alias("rank"))


SEARCH_FACETED_SQL = """
SELECT local_id, rank FROM (
  SELECT local_id, row_number() OVER (ORDER BY resource_title, local_id) AS rank FROM published_records
  WHERE contains(lower(concat_ws(' ', resource_title, producer_name, theme, array_to_string(keywords, ' '))), 'données'))
WHERE rank BETWEEN 1 AND 50
"""


def describe_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary view of every record: title, theme, publisher, file names, media count."""
    t, _ = load(spark, tables_dir)
    files = F.transform(F.filter("media", lambda m: m["media_type"] == "FILE"), lambda m: m["media_name"])
    return t.published_records.select(
        "local_id", F.col("resource_title").alias("title"), "theme", F.col("producer_name").alias("publisher"),
        files.alias("files"), F.size("media").alias("n_media"))


DESCRIBE_DATASETS_SQL = """
SELECT local_id, resource_title AS title, theme, producer_name AS publisher,
  list_transform(list_filter(media, lambda m: m.media_type = 'FILE'), lambda m: m.media_name) AS files,
  len(media)::INTEGER AS n_media
FROM published_records
"""
