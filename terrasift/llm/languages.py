"""Language identification with unigram models over the pieces of a public vocabulary.

Each language gives every piece of the vocabulary a probability. A word has many
segmentations into pieces; its likelihood in a language is the sum over all of them, which
a forward pass computes letter by letter. Words are independent, so a text's likelihood
is the product of its words'. The probabilities are learned by expectation maximisation:
a backward pass tells how often each piece is expected in the words of each language.

Texts are read as runs of letters in lower case; a run of over MAX_LETTERS letters counts
as several words. The learning covers every labelled text: Spark counts the words of each
language, and later passes see distinct words only.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from terrasift.llm.batches import slices, texts
from terrasift.llm.stored import stored

UNKNOWN = "und"
#: Keeps the smallest product of probabilities of a word within double precision.
MAX_LETTERS = 32
LETTERS = re.compile(r"[^\W\d_]{1,%d}" % MAX_LETTERS)
START = "▁"
#: Passes of expectation maximisation.
PASSES = 3
#: Each language's counts are smoothed by this many pieces, dealt as over all languages.
SMOOTHING = 200.0
LEAST = 1e-9
#: Distinct words whose likelihoods or counts a worker holds, and those it segments at once.
REMEMBERED_WORDS = 400_000
WORDS_AT_ONCE = 20_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(path: str) -> list[str]:
    """Pieces of a sentencepiece vocabulary that lower-case words can hold."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if re.fullmatch(START + r"?[^\W\d_]*", p) and p and p == p.lower() and len(p) <= MAX_LETTERS})


@dataclass(frozen=True)
class Pieces:
    """The vocabulary as sorted hashes. Number 0 is no piece, 1 a letter without a piece of its own."""

    hashes: np.ndarray
    numbers: np.ndarray
    seen: np.ndarray
    longest: int

    @staticmethod
    def of(pieces: Sequence[str]) -> Pieces:
        hashes = np.array([_hash_text(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        seen = np.zeros(1 << 20, bool)
        seen[hashes >> np.uint64(44)] = True
        return Pieces(hashes[order], order + 2, seen, max(map(len, pieces), default=1))

    def __len__(self) -> int:
        return len(self.hashes) + 2

    def find(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), np.int32)
        some = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[some]), len(self.hashes) - 1)
        hit = self.hashes[place] == hashes[some]
        found[some[hit]] = self.numbers[place[hit]]
        return found


def _hash_text(text: str) -> int:
    value = 0
    for letter in text:
        value = (value + ord(letter) + 1) * int(_FACTOR) % 2**64
    return value


@dataclass(frozen=True)
class Segmentations:
    """All pieces in a list of words: `steps[end]` has (length, words, pieces) for each piece length."""

    sizes: np.ndarray
    steps: list[list[tuple[int, np.ndarray, np.ndarray]]]

    @staticmethod
    def of(words: Sequence[str], pieces: Pieces) -> Segmentations:
        sizes = np.array([len(w) + 1 for w in words], np.int64)
        width = int(sizes.max(initial=1))
        letters = np.zeros((len(words), width), np.uint64)
        letters[np.arange(width) < sizes[:, None]] = np.frombuffer((START + START.join(words)).encode("utf-32-le"), "<u4") + np.uint64(1)
        hashes = np.zeros_like(letters)
        steps: list[list[tuple[int, np.ndarray, np.ndarray]]] = [[] for _ in range(width + 1)]
        for length in range(1, min(pieces.longest, width) + 1):
            # Column i holds the hash of the `length` letters from i on.
            hashes = (hashes[:, :width - length + 1] + letters[:, length - 1:]) * _FACTOR
            for start in range(width - length + 1):
                inside = np.flatnonzero(sizes >= start + length)
                found = pieces.find(hashes[inside, start])
                if length == 1:
                    found[found == 0] = 1
                some = found > 0
                if some.any():
                    steps[start + length].append((length, inside[some], found[some]))
        return Segmentations(sizes, steps)

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """ahead[end, word]: the summed probability of all segmentations of a word's first `end` letters.

        `chances` has a row per piece; with several columns, so has the result.
        """
        ahead = np.zeros((len(self.steps), len(self.sizes), *chances.shape[1:]))
        ahead[0] = 1
        for end, step in enumerate(self.steps):
            for length, words, found in step:
                ahead[end, words] += ahead[end - length, words] * chances[found]
        return ahead

    def likelihoods(self, chances: np.ndarray) -> np.ndarray:
        return self.forward(chances)[self.sizes, np.arange(len(self.sizes))]

    def expected(self, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, each counted `weights` times."""
        ahead = self.forward(chances)
        word = np.arange(len(self.sizes))
        back = np.zeros_like(ahead)
        back[self.sizes, word] = weights / ahead[self.sizes, word]
        counts = np.zeros(len(chances))
        for end in range(len(self.steps) - 1, 0, -1):
            for length, words, found in self.steps[end]:
                onward = chances[found] * back[end, words]
                counts += np.bincount(found, ahead[end - length, words] * onward, len(chances))
                back[end - length, words] += onward
        return counts


@dataclass(frozen=True)
class LanguageModel:
    """Probabilities of the pieces (rows) in the languages (columns), and the languages' shares of texts."""

    languages: list[str]
    pieces: Pieces
    chances: np.ndarray
    shares: np.ndarray

    def scorer(self):
        """A function from texts to (language, probability); it remembers words."""
        numbers: dict[str, int] = {}
        known = np.empty((0, len(self.languages)))

        def predict(values: Sequence[str]) -> tuple[list[str], np.ndarray]:
            nonlocal known
            found = [LETTERS.findall(v.lower()) for v in values]
            if len(numbers) > REMEMBERED_WORDS:
                numbers.clear()
                known = known[:0]
            new = [w for w in dict.fromkeys(w for words in found for w in words) if w not in numbers]
            numbers.update(zip(new, range(len(numbers), len(numbers) + len(new))))
            parts = [np.log(Segmentations.of(new[i:i + WORDS_AT_ONCE], self.pieces).likelihoods(self.chances)) for i in range(0, len(new), WORDS_AT_ONCE)]
            known = np.concatenate((known, *parts))
            languages, scores = [], np.zeros(len(values))
            for i, words in enumerate(found):
                if not words or not self.languages:
                    languages.append(UNKNOWN)
                    continue
                total = known[[numbers[w] for w in words]].sum(axis=0) + np.log(self.shares)
                best = int(total.argmax())
                languages.append(self.languages[best])
                scores[i] = 1 / np.exp(total - total[best]).sum()
            return languages, scores

        return predict


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, n) over all rows of (lang, text); the word "" counts the texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def rows() -> pa.RecordBatch:
            flat = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*flat), (pa.string(), pa.string(), pa.int64()))], ["lang", "word", "n"])

        for part in slices(batches, "text"):
            for lang, text in zip(part.column("lang").to_pylist(), texts(part.column("text"))):
                own = counts.setdefault(lang, Counter())
                own.update(LETTERS.findall(text.lower()))
                own[""] += 1
            if sum(map(len, counts.values())) > REMEMBERED_WORDS:
                yield rows()
        if counts:
            yield rows()

    return docs.select("lang", "text").mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _expected_pieces(words: DataFrame, model: LanguageModel) -> np.ndarray:
    """Expected counts of all pieces in all languages; each task sends one small row per language."""
    column = {lang: i for i, lang in enumerate(model.languages)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(model.chances.shape[::-1])
        for batch in batches:
            langs = np.array([column[x] for x in batch.column("lang").to_pylist()], np.int64)
            for i in np.unique(langs):
                part = batch.filter(pa.array(langs == i))
                for at in range(0, part.num_rows, WORDS_AT_ONCE):
                    some = part.slice(at, WORDS_AT_ONCE)
                    counts[i] += Segmentations.of(some.column("word").to_pylist(), model.pieces).expected(
                        model.chances[:, i], some.column("n").to_numpy())
        lang, piece = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(piece), pa.array(counts[lang, piece])], ["lang", "piece", "n"])

    # At most one row per language and piece of the vocabulary.
    total = words.mapInArrow(run, "lang long, piece long, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(model.chances.shape)
    counts[total["piece"].to_numpy(np.int64), total["lang"].to_numpy(np.int64)] = total["n"]
    return counts


def learn_languages(docs: DataFrame, pieces: Sequence[str], passes: int = PASSES) -> LanguageModel:
    """Learn from all rows of (lang, text) whose `lang` isn't null; without any, every text is "und"."""
    words = stored(count_words(docs.filter("lang is not null")), "language-words")
    sizes = sorted((r.lang, r.n) for r in words.filter("word = ''").collect())
    words = words.filter("word <> ''")
    known = Pieces.of(pieces)
    shares = np.array([n for _, n in sizes], float)
    model = LanguageModel([lang for lang, _ in sizes], known, np.full((len(known), len(sizes)), 1 / len(known)), shares / max(shares.sum(), 1))
    for _ in range(passes if sizes else 0):
        counts = _expected_pieces(words, model)
        common = counts.sum(axis=1, keepdims=True) + 0.1
        smooth = counts + SMOOTHING * common / common.sum()
        model = replace(model, chances=np.maximum(smooth / smooth.sum(axis=0), LEAST))
    return model


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text", carry: Sequence[str] | None = None) -> DataFrame:
    """Add `lang_pred` and `score` (its probability) to the columns `carry`, all by default.

    Columns of these two names are replaced. Null texts and texts without letters get "und" and 0. Nothing is joined, so
    repeated rows and null IDs pass like any other row.
    """
    kept = [c for c in (docs.columns if carry is None else carry) if c not in ("lang_pred", "score")]
    source = docs.select(*[F.col(c) for c in kept], F.col(text_column).alias("_read_text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = model.scorer()
        for part in slices(batches, len(kept)):
            languages, scores = predict(texts(part.column(len(kept))))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(languages, pa.string()), pa.array(scores)], [*kept, "lang_pred", "score"])

    schema = source.drop("_read_text").schema.add("lang_pred", StringType()).add("score", DoubleType())
    return source.mapInArrow(run, schema)


def is_unseen(doc_id: str = "doc_id"):
    """A third of the IDs, by checksum, whose languages no model sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Predicted language of all documents, learned from two thirds of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = read_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = learn_languages(docs.filter(~is_unseen()), pieces)
    return identify(docs, model, carry=["doc_id"]).select("doc_id", is_unseen().alias("held_out"), "lang_pred", "score")
