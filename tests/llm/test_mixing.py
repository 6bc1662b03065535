"""Mixing rates against targets and held-out labels."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from terrasift.llm.mixing import fit_rates, mix, resample

WORDS = {"a": "the of and to in is".split(), "b": "der die und das ist von".split(), "c": "le la et les des est".split()}


def made_up_documents(n=600):
    rng = random.Random(2)
    rows = []
    for i in range(n):
        domain = rng.choices("abc", (8, 3, 1))[0]
        words = [rng.choice(WORDS[domain]) if rng.random() < 0.7 else f"x{rng.randrange(500)}" for _ in range(rng.randrange(5, 200))]
        rows.append((i, " ".join(words), domain if i % 4 else None, domain))
    return rows


def test_expected_tokens_meet_targets(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, rate string")
    weights = {"a": 0.2, "b": 0.3, "c": 0.5}
    found = mix(docs, weights=weights).collect()
    assert len(found) == len(rows)
    whole = sum(r.tokens for r in found)
    assert whole == sum(len(t.split()) for _, t, _, _ in rows)
    for domain, weight in weights.items():
        assert sum(r.tokens * r.rate * r.membership[domain] for r in found) / whole == pytest.approx(weight, abs=0.002)
    truth = {i: d for i, _, _, d in rows}
    unlabelled = [r for r in found if r.doc_id % 4 == 0]
    right = sum(max(r.membership, key=r.membership.get) == truth[r.doc_id] for r in unlabelled)
    assert right / len(unlabelled) > 0.95
    assert all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in found)
    # Copies drawn by hash come near the fitted rates.
    drawn = resample(docs, weights=weights)
    assert drawn.columns == docs.columns
    tokens = sum(len(r.text.split()) for r in drawn.collect() if truth[r.doc_id] == "c")
    assert tokens / whole == pytest.approx(0.5, abs=0.12)


def test_rare_domains_are_known_and_get_their_weight(spark):
    # Made-up texts: three in 12,000 are of a domain with words of its own.
    rng = random.Random(5)
    common = [f"w{i}" for i in range(3000)]
    rows = [(i, " ".join(rng.choices(common, k=12)), "large") for i in range(12_000)]
    for i in (17, 5_000, 11_000):
        rows[i] = (i, " ".join(f"r{rng.randrange(8)}" for _ in range(12)), "rare")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = mix(docs, weights={"large": 0.99, "rare": 0.01}).collect()
    assert set(found[0].membership) == {"large", "rare"}
    assert {r.doc_id for r in found if r.membership["rare"] > 0.5} == {17, 5_000, 11_000}
    whole = sum(r.tokens for r in found)
    assert sum(r.tokens * r.rate * r.membership["rare"] for r in found) / whole == pytest.approx(0.01, abs=0.001)


def test_targets_are_met_where_texts_hardly_tell_domains_apart(spark):
    rng = random.Random(6)
    rows = []
    for i in range(2_000):
        parts = [rng.gammavariate(10, 1) for _ in "abc"]
        rows.append((i, rng.randrange(5, 500), [x / sum(parts) for x in parts]))
    members = spark.createDataFrame(rows, "doc_id long, tokens long, membership array<double>")
    weights = {"a": 0.45, "b": 0.3, "c": 0.25}
    found = fit_rates(members, "abc", weights).collect()
    whole = sum(r.tokens for r in found)
    for i, weight in enumerate(weights.values()):
        assert sum(r.tokens * r.rate * r.membership[i] for r in found) / whole == pytest.approx(weight, abs=0.001)


def direct_fit(memberships, tokens, targets, steps=20_000):
    """Domain tokens of the rates that leave the least squared gaps, by accelerated gradient steps over all documents."""
    sizes = memberships.T @ tokens
    parts = memberships * np.sqrt(tokens)[:, None] / np.sqrt(sizes)
    wanted, length = targets / np.sqrt(sizes), np.linalg.eigvalsh(parts.T @ parts)[-1]
    now = ahead = np.sqrt(tokens)
    speed = 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead - parts @ (parts.T @ ahead - wanted) / length)
        faster = (1 + math.sqrt(1 + 4 * speed ** 2)) / 2
        now, ahead, speed = new, new + (speed - 1) / faster * (new - now), faster
    return parts.T @ now * np.sqrt(sizes)


@pytest.mark.parametrize("weights", [(0.5, 0.3, 0.2), (0.8, 0.1, 0.1)])
def test_rates_fit_as_well_as_a_direct_solver(spark, weights):
    """The second targets are out of reach for these documents."""
    rng = np.random.default_rng(3)
    memberships, tokens = rng.dirichlet([10, 10, 10], 500), rng.integers(5, 500, 500)
    rows = [(i, int(n), m.tolist()) for i, (n, m) in enumerate(zip(tokens, memberships))]
    found = fit_rates(spark.createDataFrame(rows, "doc_id long, tokens long, membership array<double>"), "abc", dict(zip("abc", weights))).orderBy("doc_id").collect()
    reached = memberships.T @ (tokens * np.array([r.rate for r in found]))
    targets = np.array(weights) * tokens.sum()
    best = direct_fit(memberships, tokens.astype(float), targets)
    sizes = memberships.T @ tokens
    gap = lambda sums: float(((sums - targets) ** 2 / sizes).sum() / tokens.sum())
    assert gap(reached) <= gap(best) + 1e-4


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, tokens int"
    rows = [(1, None, "a", 0), (2, "", None, 0), (None, "x y", None, 0), (3, "x " * 50_000, "b", 0), (3, "x " * 50_000, "b", 0)]
    docs = spark.createDataFrame(rows, schema)
    found = {r.doc_id: r.tokens for r in mix(docs).collect()}
    assert found == {1: 0, 2: 0, None: 2, 3: 100_000}
    assert mix(docs.limit(0)).collect() == [] and resample(docs.limit(0)).collect() == []
    assert len(mix(docs.withColumn("lang", docs["lang"].substr(9, 1)), weights={"": 1}).collect()) == 4
    assert {r.rate for r in mix(docs.filter("lang is null")).collect()} == {1.0}
