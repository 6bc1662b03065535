"""From raw documents to packed training sequences: each stage is written before the next reads it.

STAGES lists (name, function); a function takes (spark, docs, tables_dir) and returns a
DataFrame. All but the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.llm import line_quality, mixing, packing, repeats, simhash
from terrasift.llm.stored import stored

#: Fewer than packing alone remembers: the same workers have served the other stages.
REMEMBERED_WORDS = 500_000


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the line model doesn't reject."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = line_quality.quality_model(docs, labels)
    return line_quality.score(docs, model, "_quality", least=line_quality.KEEP_SCORE).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near duplicates: with the smallest doc_id, or without one if no row has any."""
    # Written once, as numbers of rows may differ between two runs of a plan.
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    groups = simhash.near_duplicates(rows.select(key.alias("key"), "doc.text"), "key")
    copies = groups.filter("doc_id.row <> component_id.row").select(F.col("doc_id.row").alias("copy"))
    return rows.join(copies, rows["row"] == copies["copy"], "left_anti").select("doc.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more stay in one document only."""
    return repeats.drop_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as a flatter mix of languages takes them."""
    return mixing.resample(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.tokenize(docs, path, remembered_words=REMEMBERED_WORDS))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of `tables_dir`."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
