"""Measures, failure bits and ablations against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from terrasift.llm import quality_rules as q


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    marked = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(marked)


def made_up_texts():
    rng = random.Random(4)
    texts = [None, "", " \r\n\n", "a b  c\x1cd é", "# x\n# x\n\n \n# x\r", "w " * 7, "w " * 9, "A B C D E F G H A B C D E F G H"]
    for _ in range(60):
        size = rng.choice([1, 2, 3, 50])
        texts.append("".join(f"{rng.randrange(size)}{rng.choice([' ', ' ', chr(10), '  '])}" for _ in range(rng.randrange(120))))
    return texts


def test_measures(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in q.measure(docs).collect()}
    assert found == {i: plain(t) for i, t in enumerate(texts)}
    assert q.measure(docs.limit(0)).collect() == []


def test_policies_and_ablations(spark):
    rules = (q.Rule("short", "n < 5"), q.Rule("odd", "n % 2 = 1"), q.Rule("large", "n > 90"))
    both, all_ = q.Policy("v1", ("short", "odd")), q.Policy("v2", ("large", "odd", "short"))
    ledger = q.record_failures(spark.range(100).withColumnRenamed("id", "n"), rules)
    kept = {r.n for r in ledger.filter(q.passes(both, rules)).collect()}
    assert kept == {n for n in range(100) if n >= 5 and n % 2 == 0}
    found = {(r.policy, r.rule): (r.failed, r.failed_only_this) for r in q.ablations(ledger, (both, all_), rules).collect()}
    assert found == {
        ("v1", "short"): (5, 3), ("v1", "odd"): (50, 48), ("v2", "short"): (5, 3), ("v2", "odd"): (50, 43), ("v2", "large"): (9, 4)}


def test_small_vocabularies_fail_at_every_length(spark):
    rng = random.Random(7)
    few, many = [f"word{i}" for i in range(60)], [f"word{i}" for i in range(5_000)]
    rows = [(f"{name} {n}", " ".join(rng.choices(words, k=n))) for name, words in (("few", few), ("many", many)) for n in (1_999, 2_000, 50_000)]
    ledger = q.record_failures(q.measure(spark.createDataFrame(rows, "doc_id string, text string")))
    failed = {r.doc_id for r in ledger.filter(~q.passes(q.Policy("", ("small_vocabulary",)))).collect()}
    assert failed == {"few 1999", "few 2000", "few 50000"}
