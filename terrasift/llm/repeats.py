"""Passages of 50 words or more that several documents share, by sparse suffixes.

A suffix is kept only where the hash of its first 26 words is the smallest among 25
neighbouring places. Any two equal passages of 50 words select the same suffix, though only
one word in thirteen starts one. Spark sorts the suffixes by the hashes of their words, first
those of their heads, and each is compared with its neighbours: one whose head no neighbour
in another document has is dropped. Each suffix stands for the 50-word stretches, 25 at most, that
selected it. Suffixes whose surroundings are equal as far as these stretches reach are
settled together; for one of each kind, the match is extended left and right by comparing
the stretches themselves. Stretches that follow each other join to the longest repeated
passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasift.llm.batches import slices, texts
from terrasift.llm.stored import stored

PASSAGE = 50
HEAD = 26
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
WORD = re.compile(r"[^ \t\n\v\f\r]+")


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """64-bit polynomial hash of each run of `size` words; there must be that many."""
    n = len(words)
    up, down = np.full(n, _BASE, np.uint64), np.full(n - size + 1, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    np.cumprod(up, out=up)
    np.cumprod(down, out=down)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * up, out=sums[1:])
    mixed = (sums[size:] - sums[:-size]) * down
    return mixed ^ (mixed >> np.uint64(29))


def stretches(values: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every 50-word stretch of the texts: text number, first word, its suffix's head, its hash."""
    known = _Hashes()
    flat = [np.fromiter(map(known.__getitem__, w), np.uint64, len(w)) for w in (v.encode().split() for v in values)]
    counts = np.array([len(x) for x in flat], np.int64)
    words = np.concatenate([*flat, np.empty(0, np.uint64)])
    if len(words) < PASSAGE:
        none = np.empty(0, np.int64)
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    least, width, wanted = _runs(words, HEAD), 1, PASSAGE - HEAD + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:len(words) - PASSAGE + 1], least[wanted - width:])
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    whole = np.flatnonzero(text[:len(least)] == text[PASSAGE - 1:])
    return text[whole], place[whole], least[whole], _runs(words, PASSAGE)[whole]


def kept_suffixes(text: np.ndarray, head: np.ndarray, full: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Successive stretches that selected one suffix: first stretch, their number, hash of all their words.

    They overlap, so the hashes of the first and the last one cover every word.
    """
    new = np.concatenate(([True], (head[1:] != head[:-1]) | (text[1:] != text[:-1])))
    first = np.flatnonzero(new)
    since = np.arange(len(head)) - np.repeat(first, np.diff(np.append(first, len(head))))
    starts = np.flatnonzero(since % (PASSAGE - HEAD + 1) == 0)
    n = np.diff(np.append(starts, len(head)))
    mixed = (full[starts] * np.uint64(_BASE) + full[starts + n - 1]) * np.uint64(_BASE) + n.astype(np.uint64)
    return starts, n, mixed ^ (mixed >> np.uint64(32))


def _suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        text, place, head, full = stretches(texts(part.column("text")))
        if len(text):
            starts, _, around = kept_suffixes(text, head, full)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(text[starts])), *[pa.array(x[starts].view(np.int64)) for x in (place, head)], pa.array(around.view(np.int64))],
                ["doc_id", "place", "head", "around"])


def _with_equal_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted suffixes, those whose head stands in several documents.

    A batch is a slice of the order. Its first and its last head may go on in the next slice, so they
    stay without a comparison; what they let through falls out when whole stretches are compared.
    """
    for batch in batches:
        head, doc = batch.column("head").to_numpy(), batch.column("doc_id")
        if not len(head):
            continue
        same = head[1:] == head[:-1]
        met = same & pc.not_equal(doc[1:], doc[:-1]).to_numpy(zero_copy_only=False)
        run = np.concatenate(([0], np.cumsum(~same)))
        several = np.bincount(run[1:], met, run[-1] + 1) > 0
        several[[0, -1]] = True
        yield batch.select(["doc_id", "place", "around"]).filter(pa.array(several[run]))


def _extended(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single stretches of the suffixes that are wanted from each text."""
    for part in slices(batches, "text"):
        text, _, head, full = stretches(texts(part.column("text")))
        if len(text):
            starts, n, around = kept_suffixes(text, head, full)
            known, low, high = part.column("wanted").flatten().flatten()
            _, own, asked = np.intersect1d(around, known.to_numpy().view(np.uint64), return_indices=True)
            n, ends = n[own], np.cumsum(n[own])
            step = np.arange(n.sum()) - np.repeat(ends - n, n)
            asked = pa.array(np.repeat(asked, n))
            yield pa.RecordBatch.from_arrays(
                [known.take(asked), pa.array(step), pa.array(full[np.repeat(starts[own], n) + step].view(np.int64)), low.take(asked), high.take(asked)],
                ["around", "step", "full", "low", "high"])


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, start_word, n_words, first_doc_id, is_copy): passages also found in other documents.

    Words are runs without ASCII white space, compared exactly. `first_doc_id` is the
    smallest document that holds any stretch of the passage, and `is_copy` tells whether
    a smaller document has it, so that dropping the copies leaves each passage once.
    Rows of one doc_id count as one document; null texts have no words; rows without an
    ID are left out.
    """
    keyed = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).filter("doc_id is not null and text is not null")
    kind = keyed.schema["doc_id"].dataType.simpleString()
    kept = stored(keyed.mapInArrow(_suffixes, f"doc_id {kind}, place long, head long, around long"), "suffixes")
    bounds = [F.min("doc_id").alias("low"), F.max("doc_id").alias("high")]
    order = ["head", "around", "doc_id", "place"]
    # Ranges of all these columns: a very common head, or passage, spreads over many tasks.
    ranked = kept.repartitionByRange(*order).sortWithinPartitions(*order)
    met = stored(ranked.mapInArrow(_with_equal_neighbours, f"doc_id {kind}, place long, around long"), "shared-suffixes")

    # One document tells for all in which a suffix has the same surroundings.
    asked = met.groupBy("around").agg(*bounds).groupBy(F.col("low").alias("of")).agg(F.collect_list(F.struct("around", "low", "high")).alias("wanted"))
    texts_asked = keyed.join(asked, keyed["doc_id"] == asked["of"]).select("text", "wanted")
    # What joins common stretches back is written first: Spark can then split this join.
    single = stored(texts_asked.mapInArrow(_extended, f"around long, step long, full long, low {kind}, high {kind}"), "stretches")
    found = stored(single.groupBy("full").agg(F.min("low").alias("first_id"), F.max("high").alias("last_id")).filter("first_id < last_id").select(
        F.col("full").alias("same"), "first_id"), "shared-stretches")
    hits = single.join(found, single["full"] == found["same"]).select("around", "step", "first_id")
    # Stretches that follow each other keep their distance from their rank.
    run = F.col("step") - F.dense_rank().over(Window.partitionBy("around", "first_id").orderBy("step"))
    spans = hits.withColumn("run", run).groupBy("around", "first_id", "run").agg(F.min("step").alias("first"), F.max("step").alias("last"))

    placed = met.join(spans.withColumnRenamed("around", "_around"), F.col("around") == F.col("_around")).select(
        "doc_id", (F.col("first_id") < F.col("doc_id")).alias("is_copy"), "first_id", (F.col("place") + F.col("first")).alias("start"), (F.col("place") + F.col("last")).alias("end"))
    by_start = Window.partitionBy("doc_id", "is_copy").orderBy("start", "end")
    gap = F.col("start") > F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)) + 1
    passages = placed.withColumn("gap", gap.cast("int")).withColumn("passage", F.sum("gap").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return passages.groupBy("doc_id", "is_copy", F.coalesce("passage", F.lit(0)).alias("passage")).agg(
        F.min("start").alias("start_word"), (F.max("end") - F.min("start") + PASSAGE).alias("n_words"), F.min("first_id").alias("first_doc_id"),
    ).select("doc_id", "start_word", "n_words", "first_doc_id", "is_copy")


def without(text: str, spans: Sequence[tuple[int, int]]) -> str:
    """The text without the words of the spans (first word, words) and the white space after them."""
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for first, n in sorted(spans):
        start, end = starts[first], starts[min(first + n, len(starts) - 1)]
        kept.append(text[at:max(at, start)])
        at = max(at, end)
    return "".join(kept) + text[at:]


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents with every repeated passage cut except in the smallest doc_id that holds it.

    Needs the columns doc_id and text and keeps all columns. Documents of which nothing
    is left go; those that had no words before stay.
    """
    copies = repeated_passages(docs).filter("is_copy").groupBy(F.col("doc_id").alias("_cut_id")).agg(
        F.collect_list(F.struct("start_word", "n_words")).alias("_cuts"))
    columns = docs.columns
    joined = docs.join(copies, docs["doc_id"] == copies["_cut_id"], "left").select(*[docs[c] for c in columns], copies["_cuts"].alias("_all_cuts"))
    at = columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, at):
            cuts = part.column(len(columns)).to_pylist()
            old = part.column(at).to_pylist()
            new = [without(t, [(c["start_word"], c["n_words"]) for c in cut]) if cut else t for t, cut in zip(old, cuts)]
            kept = pa.array([not cut or bool(WORD.search(t)) for t, cut in zip(new, cuts)])
            arrays = [pa.array(new, pa.string()) if i == at else part.column(i) for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays(arrays, columns).filter(kept)

    return joined.mapInArrow(run, docs.schema)


def find_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
