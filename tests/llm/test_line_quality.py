"""Marginals against all label sequences, and accuracy on held-out labels."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from terrasift.llm import line_quality as q


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    counts = np.array([3, 0, 1, 5])
    features = rng.normal(size=(9, 31))
    model = q.LineModel(rng.normal(size=31), rng.normal(size=(2, 2)), 0.5)
    found, pairs = model.marginals(features, counts)
    expected, expected_pairs, at = [], np.zeros((2, 2)), 0
    for n in counts:
        own = features[at:at + n] @ model.weights
        at += n
        total, good, moves = 0.0, np.zeros(n), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(sum(u * y for u, y in zip(own, labels)) + sum(model.pairs[a, b] for a, b in itertools.pairwise(labels)))
            total += weight
            good += weight * np.array(labels, float)
            for a, b in itertools.pairwise(labels):
                moves[a, b] += weight
        expected += list(good / total)
        expected_pairs += moves / total
    assert found == pytest.approx(np.array(expected)) and pairs == pytest.approx(expected_pairs)


def test_held_out_accuracy(spark, sf_mid):
    found = q.score_documents(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id").filter("held_out").collect()
    good = [r.predicted for r in found if r.quality == 1]
    bad = [r.predicted for r in found if r.quality == 0]
    assert sum(good) / len(good) > 0.97 and sum(bad) / len(bad) < 0.25


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, "", "x"), (None, "a\n\n\nb", "x"), (2, "word\n" * 5_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    none = spark.createDataFrame([], "doc_id long, label int")
    found = q.score(docs, q.train(docs, none), "quality").collect()
    assert [r.quality for r in found] == [0.5] * 4 and found[0].score == "x"
    assert q.score(docs.limit(0), q.train(docs, none), "quality").collect() == []
    assert len(q.score(docs, q.train(docs, none), "quality", least=0.6).collect()) == 0
