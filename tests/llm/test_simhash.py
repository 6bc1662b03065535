"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from terrasift.llm import simhash
from terrasift.llm.components import connected_components


def plain_fingerprint(text):
    words = []
    for word in (text or "").translate({9: " ", 10: " ", 11: " ", 12: " ", 13: " "}).split(" "):
        if word:
            words.append("".join(c.lower() if "A" <= c <= "Z" else c for c in word))
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, most=4):
    root = {k: k for k in prints}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if ((prints[a] ^ prints[b]) % 2**64).bit_count() <= most:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in keys}


def made_up_texts():
    rng = random.Random(5)
    vocabulary = [f"Wort{i}é" if i % 3 else f"tok{i} x" for i in range(300)]
    texts = ["", None, " \n\t", "one", "ONE", "one two three", "same text here again now"]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(400)]
        texts.append(" ".join(base))
        for edits in (0, 1, 1, 2, 3, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(400)] = "edit"
            texts.append("\n".join(copy))
    return texts


def test_groups_equal_all_pairs(spark):
    texts = made_up_texts()
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string").repartition(3)
    found = simhash.near_duplicates(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fp % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == plain_groups(prints)


def test_full_buckets_are_dealt_out_in_blocks(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) - 2**63 for _ in range(40)}
    for fp in list(prints)[:6]:
        for _ in range(60):
            near = fp
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                near ^= 1 << bit if bit < 63 else -1 << 63
            prints.add(near)
    frame = spark.createDataFrame([(fp,) for fp in prints], "fp long")
    for block in (7, 20_000):
        roots = {r.node: r.root for r in connected_components(simhash.near_links(frame, block=block)).collect()}
        assert {k: roots.get(k, k) for k in prints} == plain_groups({k: k for k in prints})


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = [(2, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, "quite another text of more words")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [("2", "2"), ("2", "2"), ("None", "2"), ("None", "None")]


@pytest.mark.parametrize("edges,roots", [
    ([], {}),
    ([(i, i + 1) for i in range(60)], {i: 0 for i in range(61)}),
    ([(9, i) for i in range(10, 40)] + [(39, 3), (50, 51), (51, 51)], {**{i: 3 for i in [3, *range(9, 40)]}, 50: 50, 51: 50}),
])
def test_components(spark, edges, roots):
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == roots
