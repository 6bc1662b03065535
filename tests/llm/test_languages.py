"""Likelihoods against an enumeration of all segmentations, and predictions on held-out texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from terrasift.llm import languages as L

PIECES = ["▁", "a", "b", "é", "ab", "ba", "aba", "▁a", "▁ab", "éb"]


def segmentations(word, pieces):
    """Every way to cut a word into pieces; a letter without a piece is "?"."""
    if not word:
        return [[]]
    heads = {p for p in pieces if word.startswith(p)} | ({word[0]} if word[0] not in pieces else set())
    return [[h if h in pieces else "?", *rest] for h in heads for rest in segmentations(word[len(h):], pieces)]


def test_sums_over_all_segmentations():
    rng = random.Random(3)
    words = ["a", "x", *("".join(rng.choice("abéx") for _ in range(rng.randint(1, 8))) for _ in range(60))]
    pieces = L.Pieces.of(PIECES)
    number = {p: int(pieces.find(np.array([L._hash_text(p)], np.uint64))[0]) for p in PIECES} | {"?": 1}
    assert sorted(number.values()) == list(range(1, len(pieces)))
    chances = np.random.default_rng(3).random((len(pieces), 2))
    weights = np.arange(1.0, len(words) + 1)
    likely, counts = np.zeros((len(words), 2)), np.zeros(len(pieces))
    for i, word in enumerate(words):
        cuts = [[number[p] for p in cut] for cut in segmentations("▁" + word, set(PIECES))]
        each = np.array([chances[cut].prod(axis=0) for cut in cuts])
        likely[i] = each.sum(axis=0)
        for cut, share in zip(cuts, each[:, 0] / likely[i, 0]):
            np.add.at(counts, cut, share * weights[i])
    found = L.Segmentations.of(words, pieces)
    assert np.allclose(found.likelihoods(chances), likely)
    assert np.allclose(found.expected(chances[:, 0], weights), counts)


def test_long_runs_of_letters_stay_above_zero():
    model = L.LanguageModel(["x"], L.Pieces.of(PIECES), np.full((len(PIECES) + 2, 1), L.LEAST), np.ones(1))
    names, scores = model.scorer()(["ж" * 100_000, "", "12 - 7"])
    assert names == ["x", "und", "und"] and scores.tolist() == [1, 0, 0]


#: Made-up languages: each has its own syllables beside shared ones.
SYLLABLES = {"aa": ["ka", "to", "mi", "ra", "lo"], "bb": ["schu", "to", "ge", "ra", "ün"]}


def made_up_text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def pieces():
    return L.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_predicts_languages_of_new_texts(spark, pieces):
    rng = random.Random(8)
    rows = [(lang, made_up_text(rng, lang, rng.randint(1, 60))) for lang in SYLLABLES for _ in range(150)]
    rows += [(None, "unlabelled"), ("aa", None), ("aa", ""), ("bb", "12 %")]
    model = L.learn_languages(spark.createDataFrame(rows, "lang string, text string").repartition(3), pieces)
    assert model.languages == ["aa", "bb"] and np.allclose(model.chances.sum(axis=0), 1, atol=1e-3)
    new = [(i, lang, made_up_text(rng, lang, 12), 0.5) for i, lang in enumerate([*SYLLABLES] * 40)]
    odd = [(None, "und", None, 0.5), (None, "und", None, 0.5), (7, "und", "", None), (7, "und", "3.14 !", None)]
    docs = spark.createDataFrame(new + odd, "doc_id long, lang string, text string, score double")
    found = L.identify(docs, model).collect()
    assert len(found) == len(new) + len(odd)
    assert all(r.lang == r.lang_pred and (r.score > 0.5 if r.lang_pred != "und" else r.score == 0) for r in found)
    assert L.identify(docs, model, carry=["doc_id"]).columns == ["doc_id", "lang_pred", "score"]


def test_without_labelled_texts_every_language_is_unknown(spark, pieces):
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    model = L.learn_languages(empty, pieces)
    assert L.identify(empty, model).collect() == []
    found = L.identify(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), model).first()
    assert (found.lang_pred, found.score) == ("und", 0.0)
