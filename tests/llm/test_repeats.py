"""Repeated passages against a comparison of all 50-word stretches."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa

from terrasift.llm.repeats import PASSAGE, _with_equal_neighbours, drop_repeats, repeated_passages


def plain(docs):
    places = defaultdict(set)
    for doc_id, text in docs:
        words = (text or "").split()
        for i in range(len(words) - PASSAGE + 1):
            places[tuple(words[i:i + PASSAGE])].add((doc_id, i))
    return {(d, i): min(found)[0] for found in places.values() if len({d for d, _ in found}) > 1 for d, i in found}


def made_up_documents():
    rng = random.Random(11)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared = [fresh(n) for n in (49, 50, 51, 80, 200, 30)]
    docs = []
    for i in range(40):
        words = fresh(rng.randrange(80))
        for _ in range(rng.randrange(4)):
            passage = rng.choice(shared)
            cut = rng.randrange(12)
            words += passage[cut:] if rng.random() < 0.5 else passage[:len(passage) - cut]
            words += fresh(rng.randrange(30))
        docs.append((i, rng.choice([" ", "\n", " \t"]).join(words)))
    docs += [(50, None), (51, ""), (52, "same " * 300), (53, "same " * 60), (54, docs[3][1]), (54, docs[3][1])]
    return docs


def test_passages_equal_all_stretches(spark):
    docs = made_up_documents()
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, place int").repartition(3)
    rows = repeated_passages(frame).collect()
    found = {(r.doc_id, i): r.is_copy for r in rows for i in range(r.start_word, r.start_word + r.n_words - PASSAGE + 1)}
    expected = plain(docs)
    assert expected and found == {k: first < k[0] for k, first in expected.items()}


def test_sorted_suffixes_are_compared_with_their_neighbours():
    heads, docs = [1, 2, 3, 3, 4, 4, 4, 5, 6], [7, 7, 8, 8, 1, 1, 2, 3, 4]
    columns = {"doc_id": docs, "place": list(range(9)), "head": heads, "around": heads}
    kept = lambda *batches: [p for b in _with_equal_neighbours(batches) for p in b.column("place").to_pylist()]
    whole = pa.RecordBatch.from_pydict(columns)
    # The first and the last head may go on in other slices.
    assert kept(whole) == [0, 4, 5, 6, 8]
    assert kept(whole.slice(0, 6), whole.slice(6), whole.slice(0, 0)) == [0, 4, 5, 6, 8]


def test_each_passage_stays_once(spark):
    docs = made_up_documents()[:-1]
    frame = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, _cuts string")
    left = [(r.doc_id, r.text) for r in drop_repeats(frame).collect()]
    before = {w for _, t in docs for w in (t or "").split()}
    assert {w for _, t in left for w in (t or "").split()} == before
    assert {50, 51} <= {d for d, _ in left}
    kept = dict(left)
    firsts = {first for first in plain(docs).values()}
    original = dict(docs)
    copies = {d for (d, _), first in plain(docs).items() if first < d}
    assert all(kept[d] == original[d] for d in firsts - copies)
    assert all(kept.get(d) != original[d] for d in copies)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages(empty).collect() == [] and drop_repeats(empty).collect() == []
