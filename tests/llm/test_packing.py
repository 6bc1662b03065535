"""Packing against the tokenizer's own IDs and a plain best fit."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from terrasift.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_fit(lengths, capacity):
    gaps = []
    for n in sorted(lengths, reverse=True):
        fitting = [i for i, g in enumerate(gaps) if g >= n]
        if fitting:
            gaps[min(fitting, key=gaps.__getitem__)] -= n
        else:
            gaps.append(capacity - n)
    return len(gaps)


def check_places(rows, capacity):
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(places)


def test_ids_of_texts(spark):
    texts = ["", None, " \n", "Hello, WORLD's  a b c", "é é ß ΑΣ ΑΣ. ́x", "don't 12345 <|endoftext|> x<|endoftext|>y", "İstanbul 😀😀 ﬁ\tx", "word " * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(PATH)
    expected = {}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 4096)):
            own = ids[at:at + 4096]
            expected[i, piece] = (at, len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
    found = packing.pack(packing.tokenize(docs, PATH)).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == expected
    check_places(found, 4096)


def test_as_few_sequences_as_plain_best_fit(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", 50)
    rng = random.Random(3)
    for trial in range(3):
        lengths = [rng.choice([rng.randint(1, 100), 7, 33]) for _ in range(rng.choice([1, 90, 400]))]
        pieces = spark.createDataFrame([(i // 2, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
        rows = packing.pack(pieces, 100).collect()
        assert sorted(r.length for r in rows) == sorted(lengths)
        assert check_places(rows, 100) == best_fit(lengths, 100)


def test_empty_table(spark):
    assert packing.pack(packing.tokenize(spark.createDataFrame([], "doc_id long, text string"), PATH)).collect() == []


def test_extra_columns_and_missing_ids(spark):
    # Made-up columns with names that the plan of sequences uses too.
    rows = [(None, 0, 60, 1, 2, 3), (None, 0, 60, 1, 2, 3), (1, 0, 40, 1, 2, 3)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, low int, first int, of int")
    found = packing.pack(pieces, 100).collect()
    assert sorted((r.doc_id or 0, r.length, r.low, r.first, r.of) for r in found) == [(0, 60, 1, 2, 3), (0, 60, 1, 2, 3), (1, 40, 1, 2, 3)]
    assert len({r.sequence_id for r in found}) == 2 and len({(r.sequence_id, r.offset) for r in found}) == 3
