"""The corpus pipeline on a small corpus: what each stage must leave and drop."""

from __future__ import annotations

import corpus_pipeline
from terrasift.llm.stored import stored


def test_stages_pass_documents_on(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_small}/labels.parquet").collect()}
    columns, before = docs.columns, {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_small), "stage")
        ids = [r.doc_id for r in docs.collect()]
        assert docs.columns == columns and set(ids) <= before
        if name == "quality classifier":
            good = {d for d, q in labels.items() if q == 1 and d in before}
            assert len(good - set(ids)) <= 0.05 * len(good)
        if name != "mixing":
            assert len(ids) == len(set(ids))
        before = set(ids)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert packed.filter("piece = 0").count() == docs.count()
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).filter("`sum(length)` > 4096").count() == 0


def test_one_row_of_each_group_stays(spark):
    # Made-up texts: repeated rows, copies without an ID, and two texts under one ID.
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(1, one), (1, one), (2, one), (None, two), (None, two), (3, three), (5, three), (5, four), (None, four)]
    docs = spark.createDataFrame([(*r, 77) for r in rows], "doc_id long, text string, row int")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [(1, one, 77), (None, two, 77), (3, three, 77), (5, four, 77)]


def test_no_documents(spark, sf_small, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
