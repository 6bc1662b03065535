"""Document quality from a linear-chain conditional random field over lines.

The model labels every line good or bad from its own features, those of its neighbours and
the labels beside it. A document's score is the mean probability of "good" over its lines,
weighted by their length. Labels are known for documents only; in training each line
takes its document's label.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from terrasift.llm.batches import slices, texts
from terrasift.llm.samples import sample_by_hash

#: Labelled documents that training uses, about, and lines that such a document may have.
TRAINING_DOCUMENTS = 3_000
TRAINING_LINES = 2_000
STEPS = 250
KEEP_SCORE = 0.3

# Byte classes: 1 capitals, 2 digits, 3 sentence punctuation, 4 other ASCII signs, 0 the rest.
_CLASS = np.zeros(256, np.uint8)
_CLASS[list(range(33, 48)) + list(range(58, 65)) + list(range(91, 97)) + list(range(123, 127))] = 4
_CLASS[list(b".,;:?'\"()-")] = 3
_CLASS[list(b"0123456789")] = 2
_CLASS[65:91] = 1
FEATURES = 10


def line_features(values: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines per text, bytes per line, and each line's features beside those of both neighbours.

    Lines without a word are left out, so a text may have none.
    """
    counts, lines, extra = np.zeros(len(values), np.int64), [], []
    for i, value in enumerate(values):
        seen: set[bytes] = set()
        for line in value.encode().split(b"\n"):
            words = line.split()
            if words:
                counts[i] += 1
                extra.append((len(words), len(set(words)), line in seen))
                seen.add(line)
                lines.append(line)
    if not lines:
        return counts, np.empty(0), np.empty((0, 3 * FEATURES + 1), np.float32)
    size = np.array([len(x) for x in lines], np.int64)
    ends = np.cumsum(size)
    kinds = _CLASS[np.frombuffer(b"".join(lines), np.uint8)]
    share = [np.add.reduceat(kinds == k, ends - size, dtype=np.int64) / size for k in (1, 2, 3, 4)]
    words, distinct, repeated = np.array(extra, np.float64).T
    own = np.column_stack((
        share[0], share[2], share[3], np.minimum(share[3], 0.05) * 20, np.log1p(size) / 5, np.minimum(size / words, 40) / 10, distinct / words,
        np.log1p(words) * (1 - distinct / words), repeated, np.ones(len(size)))).astype(np.float32)
    last = np.cumsum(counts[counts > 0]) - 1
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[np.concatenate(([0], last[:-1] + 1))] = 0
    after[last] = 0
    return counts, size, np.hstack((own, before, after, np.ones((len(size), 1), np.float32)))


@dataclass(frozen=True)
class LineModel:
    """Weights of the line features, log weights of label pairs, and the share of good documents."""

    weights: np.ndarray
    pairs: np.ndarray
    prior: float

    def marginals(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of "good" per line, and the summed probabilities of neighbouring label pairs.

        Forward and backward messages move through all texts at once, line by line.
        """
        good = 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))
        local, move = np.column_stack((1 - good, good)), np.exp(self.pairs)
        order = np.argsort(-counts, kind="stable")
        starts, sizes = (np.cumsum(counts) - counts)[order], counts[order]
        active = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(int(sizes[0]) if len(sizes) else 0)]
        ahead, back = local.copy(), np.ones_like(local)
        for t, n in enumerate(active):
            at = starts[:n] + t
            if t:
                ahead[at] *= ahead[at - 1] @ move
            ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            at = starts[:active[t]] + t
            message = local[at] * back[at]
            joint = ahead[at - 1][:, :, None] * move * message[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back[at - 1] = message @ move.T
            back[at - 1] /= back[at - 1].sum(axis=1, keepdims=True)
        both = ahead * back
        return both[:, 1] / both.sum(axis=1), pairs

    def scores(self, values: Sequence[str]) -> np.ndarray:
        """Quality of each text from 0 to 1; a text without words gets the prior."""
        counts, size, features = line_features(values)
        line, _ = self.marginals(features, counts)
        text = np.repeat(np.arange(len(counts)), counts)
        weight = np.bincount(text, size, len(counts))
        total = np.bincount(text, size * line, len(counts))
        return np.clip(np.where(weight > 0, total / np.maximum(weight, 1), self.prior), 0, 1)


def fit(features: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = STEPS) -> LineModel:
    """Maximum likelihood with a small quadratic penalty, by gradient steps with moments."""
    model = LineModel(np.zeros(3 * FEATURES + 1), np.zeros((2, 2)), float(labels.mean()) if len(labels) else 0.5)
    if not len(features):
        return model
    line_labels = np.repeat(labels, counts)
    moves = np.maximum(counts - 1, 0)
    seen = np.diag([float(moves[labels == 0].sum()), float(moves[labels == 1].sum())])
    # Each document weighs the same, however long it is.
    now, first, second = np.zeros(len(model.weights) + 4), 0.0, 0.0
    for step in range(1, steps + 1):
        model = LineModel(now[:-4], now[-4:].reshape(2, 2), model.prior)
        line, pairs = model.marginals(features, counts)
        slope = np.concatenate((features.T @ (line_labels - line), (seen - pairs).ravel())) / len(features) - 1e-4 * now
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        now = now + 0.15 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(now[:-4], now[-4:].reshape(2, 2), model.prior)


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit on about `documents` rows of `labels` (doc_id, label 0 or 1), chosen by hash.

    Features are computed on the executors. Texts of over TRAINING_LINES lines are not
    trained on, which bounds what reaches the driver. Without labelled texts every
    line is as likely good as bad.
    """
    chosen = sample_by_hash(labels.filter("doc_id is not null and label in (0, 1)"), ["doc_id"], documents)
    rows = docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen), F.col("id") == F.col("doc_id")).select("text", F.col("label").cast("int").alias("label"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            counts, _, features = line_features(texts(part.column("text")))
            ends = np.cumsum(counts)
            some = [i for i, n in enumerate(counts.tolist()) if 0 < n <= TRAINING_LINES]
            yield pa.RecordBatch.from_arrays([
                part.column("label").take(pa.array(some, pa.int64())),
                pa.array([features[ends[i] - counts[i]:ends[i]].tobytes() for i in some], pa.binary())], ["label", "features"])

    found = sorted(rows.mapInArrow(run, "label int, features binary").collect())
    arrays = [np.frombuffer(bytes(r.features), np.float32).reshape(-1, 3 * FEATURES + 1) for r in found]
    counts = np.array([len(a) for a in arrays], np.int64)
    return fit(np.concatenate([*arrays, np.empty((0, 3 * FEATURES + 1), np.float32)]), counts, np.array([r.label for r in found], np.int64))


def score(docs: DataFrame, model: LineModel, name: str = "score", text_column: str = "text", carry: Sequence[str] | None = None, least: float | None = None) -> DataFrame:
    """Add each row's quality as column `name`, keeping the columns `carry` (all by default).

    With `least`, rows of a lower quality go. Nothing is joined, so repeated rows and
    null IDs pass like any other row.
    """
    kept = list(docs.columns if carry is None else carry)
    source = docs.select(*[F.col(c) for c in kept], F.col(text_column).alias("_scored_text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, len(kept)):
            found = pa.array(model.scores(texts(part.column(len(kept)))))
            out = pa.RecordBatch.from_arrays([*part.columns[:-1], found], [*kept, name])
            yield out if least is None else out.filter(pa.compute.greater_equal(found, least))

    return source.mapInArrow(run, StructType([*source.schema.fields[:-1]]).add(name, DoubleType()))


def is_held_out(doc_id: str = "doc_id"):
    """A fifth of the IDs, by checksum, whose labels no model sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> LineModel:
    """The model trained on `labels.quality` outside the held-out fifth."""
    return train(docs, labels.filter(~is_held_out()).select("doc_id", F.col("quality").alias("label")))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score(docs, model, carry=["doc_id"]).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
