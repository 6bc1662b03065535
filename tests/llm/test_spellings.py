"""Near words, forms and roots against a comparison of all pairs."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest

from terrasift.llm import spellings as S


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(counts):
    form, rows = {}, {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if is_near(word, other))
        rows[word] = [len(near)]
        if near and -near[0][0] >= 2 * n:
            form[word] = near[0][1]
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        rows[word] = (form.get(word), root, counts[word], rows[word][0], counts.get(form.get(word)))
    return rows


def found_groups(frame):
    rows = S.group_variants(frame).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("range_letters", [40, 2_000_000])
def test_equals_all_pairs(spark, monkeypatch, range_letters):
    monkeypatch.setattr(S, "RANGE_LETTERS", range_letters)
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 7))) for _ in range(150)} | {"aaaaa", "aaaaaa", "aaaaaaa", "abcde" * 40, "abcde" * 39 + "abce", "ÿÿÿÿÿ", "zÿÿÿÿ"}
    counts = {w: rng.choice([3, 3, 4, 9, 20, 41, 900]) for w in words}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    assert found_groups(frame) == plain_groups(counts)


def test_long_chains_and_no_words(spark):
    counts = {"a" * i: 2 ** i for i in range(5, 40)}
    assert found_groups(spark.createDataFrame(list(counts.items()), "word string, n long")) == plain_groups(counts)
    assert found_groups(spark.createDataFrame([], "word string, n long")) == {}


def test_counts_runs_of_letters(spark):
    texts = ["Straße straße STRASSE, l'été ÉTÉTÉ x" * 3, None, "", "Wörter-wörter\nabcd abcde1abcde", "tokens " * 200, "tokens " * 200]
    ids = [1, 2, None, None, 5, 5]
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts)], "doc_id long, text string, n int")
    for every in (None, 2):
        want = Counter()
        for i, text in zip(ids, texts):
            run = ""
            for letter in (text or "") + " ":
                if "A" <= letter <= "Z" or "a" <= letter <= "z" or "À" <= letter <= "ÿ":
                    run += letter.lower() if letter <= "Z" else letter
                    continue
                mark = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
                if run and every and mark % every == 0:
                    run = run[:mark % len(run)] + run[mark % len(run) + 1:]
                if len(run) >= 5:
                    want[run] += 1
                run = ""
        assert {r.word: r.n for r in S.count_words(docs, every).collect()} == want
