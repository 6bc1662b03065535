"""URL rules by hashed expressions.

Each URL is expanded into its host suffixes joined with its path prefixes; a rule applies
where its own host and path equal one of them. Expressions and rules are joined by a short
hash prefix alone; among the few rules of one prefix the full digest is then confirmed, and
of several rules that apply the longest decides.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.llm.stored import stored

#: host, path, verdict. A rule covers its host, all subdomains, and paths that start with its path.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Verdict of URLs that no rule covers.
DEFAULT = "allow"
HASH_PREFIX = 8


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without `://`."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def expressions(host: Column, path: Column, labels: Sequence[int], lengths: Sequence[int]) -> Column:
    """Suffixes of the host with so many labels, each with the path's prefixes of these lengths."""
    parts = F.split(host, r"\.")
    hosts = F.transform(
        F.filter(F.array(*[F.lit(n) for n in labels]), lambda n: n <= F.size(parts)),
        lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."))
    paths = F.transform(F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) per row; `rule` is null where none applies.

    `rules` has host, path and verdict; of rules with one host and path, the smallest
    verdict counts. Rules are looked up once for each different host and path.
    """
    rules = rules.groupBy(F.concat("host", "path").alias("rule"), F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).agg(F.min("verdict").alias("ruling"))
    # The few shapes that rules have bound how many expressions a long URL gives.
    shapes = rules.agg(F.sort_array(F.collect_set("labels")), F.sort_array(F.collect_set("length"))).first()
    host, path = split_url(F.col(url_column))
    urls = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    if not shapes[0]:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    asked = urls.select("host", "path").distinct().select("host", "path", F.explode(expressions(F.col("host"), F.col("path"), *shapes)).alias("expression"))
    hashed = asked.withColumn("digest", F.sha2("expression", 256)).withColumn("short", F.substring("digest", 1, HASH_PREFIX))
    # Different rules seldom share a prefix, so the lists are short.
    listed = rules.withColumn("full", F.sha2("rule", 256)).groupBy(F.substring("full", 1, HASH_PREFIX).alias("key")).agg(
        F.collect_list(F.struct("full", "rule", "length", "ruling")).alias("listed"))
    near = hashed.join(listed, F.col("short") == F.col("key")).select("host", "path", "digest", F.explode("listed").alias("found"))
    hits = near.filter("digest = found.full").select("host", "path", "found.*")
    # Written, so that Spark can split the join of a very common host and path.
    best = hits.groupBy(F.col("host").alias("of_host"), F.col("path").alias("of_path")).agg(F.max(F.struct(F.length("rule").alias("size"), F.length("rule") - F.col("length"), "rule", "ruling")).alias("best"))
    best = stored(best, "rulings")
    found = urls.join(best, (F.col("host") == F.col("of_host")) & (F.col("path") == F.col("of_path")), "left")
    return found.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.ruling", F.lit(default)).alias("verdict"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of all pages."""
    rules = spark.createDataFrame(list(RULES), "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)
