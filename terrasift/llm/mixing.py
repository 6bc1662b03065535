"""Mixing of documents to target weights of domains they belong to in part.

A naive Bayes classifier, learned from rows whose domain is known, gives every document a
probability for each domain. Rates of at least zero are then fitted to the documents so
that the expected tokens of every domain match their targets: least squares by projected
gradient steps, in which Spark updates the rates and adds up the domains' tokens, and only
these few sums reach the driver. All of it is DataFrame expressions.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasift.llm.samples import sample_each_by_hash
from terrasift.llm.stored import stored

#: Labelled documents of each domain that the classifier learns from, about, and words of each at most.
TRAINING_DOCUMENTS = 5_000
VOCABULARY = 2_000
#: Every domain counts as having this many more words, spread as in the mean of all domains.
SMOOTHING_WORDS = 1_000
#: Words whose evidence counts in full; more words don't make a membership surer.
EVIDENCE_WORDS = 30
#: Targets without given weights: domain sizes to this power, which lifts small domains.
FLATTEN = 0.5
#: Shares of all tokens: the fit is that exact, and a larger gap that no rates can close is logged.
PRECISION = 1e-5
TOLERANCE = 1e-3
#: The fit ends when this many steps together close less than this part of the squared gaps.
PATIENCE = 20
PROGRESS = 1e-3
LONGEST_STEP = 1e5
#: Steps between two writes of the rates, so that plans stay short.
STEPS_TOGETHER = 10

_log = logging.getLogger(__name__)


def _words(text: Column) -> Column:
    return F.split(F.translate(F.coalesce(text, F.lit("")), "\t\n\v\f\r", "     "), " ")


def learn_domains(docs: DataFrame, domain: str, id_column: str = "doc_id", text_column: str = "text") -> tuple[list[str], list[float], DataFrame]:
    """Domains by name, their log shares, and a table (word, evidence: log probability per domain).

    Domains and shares come from all labelled rows. Words are learned from a sample of each
    domain, and each has its own most frequent words in the table, so a rare domain is
    known as well as a large one.
    """
    labelled = docs.select(F.col(id_column).alias("id"), F.col(domain).cast("string").alias("domain"), F.col(text_column).alias("text")).filter("domain is not null and text is not null")
    # The rest of the corpus is scored, not learned from.
    sizes, sample = sample_each_by_hash(labelled, "domain", ["id", "text"], TRAINING_DOCUMENTS)
    shares = {r.domain: r.n for r in sizes.collect()}
    domains = sorted(shares)
    if not domains:
        return [], [], docs.sparkSession.createDataFrame([], "word string, evidence array<double>")
    words = sample.select("domain", F.explode(_words(F.col("text"))).alias("word")).filter("word <> ''")
    counts = stored(words.groupBy("domain", "word").agg(F.count("*").alias("n")), "word-counts")
    rank = F.row_number().over(Window.partitionBy("domain").orderBy(F.desc("n"), "word"))
    chosen = counts.withColumn("rank", rank).filter(F.col("rank") <= VOCABULARY).select(F.col("word").alias("chosen")).distinct()
    common = stored(counts.join(F.broadcast(chosen), F.col("word") == F.col("chosen")).groupBy("word").agg(
        *[F.coalesce(F.sum(F.when(F.col("domain") == d, F.col("n"))), F.lit(0)).alias(f"n{i}") for i, d in enumerate(domains)]), "vocabulary")
    totals = [n or 0 for n in common.agg(*[F.sum(f"n{i}") for i in range(len(domains))]).first()]
    mean = sum((F.col(f"n{i}") / F.lit(max(n, 1)) for i, n in enumerate(totals)), F.lit(0.0)) / len(domains)
    evidence = F.array(*[F.log((F.col(f"n{i}") + SMOOTHING_WORDS * mean) / F.lit(float(n + SMOOTHING_WORDS))) for i, n in enumerate(totals)])
    whole = sum(shares.values())
    return domains, [math.log(shares[d] / whole) for d in domains], common.select("word", evidence.alias("evidence"))


def memberships(docs: DataFrame, domains: Sequence[str], shares: Sequence[float], evidence: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, tokens, membership): words of each document and its probability per domain.

    Rows of one doc_id count as one document. Without known words the domains' shares hold.
    """
    words = docs.select(F.col(id_column).alias("doc_id"), F.explode(_words(F.col(text_column))).alias("word"))
    # The vocabulary has VOCABULARY rows per domain at most.
    known = words.join(F.broadcast(evidence.withColumnRenamed("word", "known")), F.col("word") == F.col("known"), "left")
    sums = known.groupBy("doc_id").agg(
        F.count(F.when(F.col("word") != "", 1)).alias("tokens"), F.count("known").alias("seen"),
        *[F.coalesce(F.sum(F.col("evidence")[i]), F.lit(0.0)).alias(f"s{i}") for i in range(len(domains))])
    weight = F.least(F.lit(1.0), F.lit(float(EVIDENCE_WORDS)) / F.greatest(F.col("seen"), F.lit(1)))
    logs = sums.select("doc_id", "tokens", F.array(*[F.col(f"s{i}") * weight + F.lit(s) for i, s in enumerate(shares)]).alias("logs"))
    powers = logs.select("doc_id", "tokens", F.transform("logs", lambda x: F.exp(x - F.array_max("logs"))).alias("powers"))
    return powers.select("doc_id", "tokens", F.transform("powers", lambda x: x / F.aggregate("powers", F.lit(0.0), lambda a, b: a + b)).alias("membership"))


def _stepped(rated: DataFrame, pulls: Sequence[float]) -> DataFrame:
    """The rates after one gradient step, cut at zero; `before` is the rate that a document had."""
    along = F.aggregate(F.zip_with(F.array(*[F.lit(float(x)) for x in pulls]), F.col("membership"), lambda g, p: g * p), F.lit(0.0), lambda a, b: a + b)
    return rated.withColumn("before", F.col("rate")).withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") - along))


def _add_up(rated: DataFrame, n: int) -> tuple[np.ndarray, float]:
    """Each domain's expected tokens under the rates, and how far the last step moved them."""
    taken = F.col("tokens") * F.col("rate")
    moved = F.col("rate") - F.col("before")
    *sums, way = rated.agg(*[F.sum(taken * F.col("membership")[i]) for i in range(n)], F.sum(F.col("tokens") * moved * moved)).first()
    return np.array([x or 0.0 for x in sums]), way or 0.0


def _products(members: DataFrame, n: int) -> np.ndarray:
    """Tokens times the products of memberships in two domains, summed over all documents."""
    shares = members.select("tokens", "membership", F.posexplode("membership").alias("domain", "share"))
    part = F.col("tokens") * F.col("share")
    found = np.zeros((n, n))
    for row in shares.groupBy("domain").agg(*[F.sum(part * F.col("membership")[i]) for i in range(n)]).collect():
        found[row[0]] = row[1:]
    return found


def fit_rates(members: DataFrame, domains: Sequence[str], weights: Mapping[str, float] | None = None) -> DataFrame:
    """Add `rate`: how often each document is taken so that domains get their weights.

    The total of tokens stays. Rates minimise the squared gaps between expected and target
    tokens, each divided by the domain's size. They start at 1 and follow the projected
    gradient: a step moves every document's rate along its memberships, and rates below zero
    become zero. A step's length comes from how the gradient changed with the one before
    (Barzilai and Borwein). Steps end when the gaps are closed or have stopped shrinking;
    gaps that no rates can close are logged. Domains missing in `weights` get nothing.
    """
    n = len(domains)
    rated = best = members.withColumn("rate", F.lit(1.0)).withColumn("before", F.lit(1.0))
    now, _ = _add_up(rated, n)
    sizes, whole = now, float(now.sum())
    if not whole:
        return rated.drop("before")
    wanted = np.array([float(weights.get(d, 0)) if weights else size ** FLATTEN for d, size in zip(domains, sizes)])
    targets = wanted / (wanted.sum() or 1) * whole
    scale = np.maximum(sizes, whole * 1e-12)
    gap = lambda sums: float(((sums - targets) ** 2 / scale).sum()) / whole
    products = _products(members, n)
    # With gaps divided by sizes, a step of length 1 never overshoots.
    slope, length, steps = (now - targets) / scale, 1.0, 0
    least, reached, since, mark = gap(now), now, 0, gap(now)
    while least > PRECISION ** 2 and since < PATIENCE:
        rated, steps = _stepped(rated, length * slope), steps + 1
        if steps % STEPS_TOGETHER == 0:
            rated = stored(rated, "rates")
        found, way = _add_up(rated, n)
        if not way:
            break
        turn = (found - targets) / scale - slope
        along, across = float((found - now) @ turn), float(turn @ products @ turn)
        length = LONGEST_STEP
        if along > 0 and across > 0:
            length = min(LONGEST_STEP, max(1.0, along / across if steps % 2 else way / along))
        now, slope = found, slope + turn
        if gap(now) < least:
            best, least, reached = rated, gap(now), now
        since += 1
        if least < mark * (1 - PROGRESS):
            mark, since = least, 0
    if np.abs(reached - targets).sum() > TOLERANCE * whole:
        _log.warning("No rates reach these targets; shares of tokens reached and wanted: %s", {d: (round(a / whole, 4), round(t / whole, 4)) for d, a, t in zip(domains, reached, targets)})
    return best.drop("before")


def copies(rate: str = "rate", id_column: str = "doc_id") -> Column:
    """Whole copies for a rate: its fraction decides by the ID's hash, the same on every run."""
    draw = F.pmod(F.xxhash64(F.lit("mix"), F.col(id_column)), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor(F.col(rate)) + F.when(draw < F.col(rate) - F.floor(F.col(rate)), 1).otherwise(0)).cast("int")


def mix(docs: DataFrame, domain: str = "lang", weights: Mapping[str, float] | None = None) -> DataFrame:
    """(doc_id, tokens, membership: domain to probability, rate, copies), one row per doc_id."""
    domains, shares, evidence = learn_domains(docs, domain)
    if not domains:
        domains, shares = ["unknown"], [0.0]
    members = stored(memberships(docs, domains, shares, evidence), "memberships")
    names = F.array(*[F.lit(d) for d in domains])
    fitted = fit_rates(members, domains, weights)
    return fitted.select("doc_id", "tokens", F.map_from_arrays(names, "membership").alias("membership"), "rate", copies().alias("copies"))


def resample(docs: DataFrame, domain: str = "lang", weights: Mapping[str, float] | None = None) -> DataFrame:
    """The documents, each as often as the mix takes it; all columns stay."""
    taken = mix(docs, domain, weights).filter("copies > 0").select(F.col("doc_id").alias("_taken"), F.col("copies").alias("_copies"))
    joined = docs.join(taken, docs["doc_id"].eqNullSafe(taken["_taken"]))
    repeated = joined.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), taken["_copies"])).alias("_copy_no"))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates and copies of all documents for a flatter mix of languages."""
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet"))
