"""Packing of tokenized documents into training sequences of a fixed length, by best fit.

A sequence holds at most `capacity` tokens, so documents and gaps have at most `capacity`
different lengths. Documents of one length are interchangeable, and so are sequences with
one gap left. The matching therefore moves whole runs: round by round, from the longest
documents down, the documents of one length go to the smallest gaps that hold them, in the
order of their rank, the gaps shrink, and what finds no gap opens new sequences. This is
best-fit decreasing, at a cost that doesn't depend on the number of documents. Spark
tokenizes, counts and ranks the documents and looks up each one's place.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasift.llm.batches import slices, texts
from terrasift.llm.stored import stored

CAPACITY = 4096
END_ID = 1
#: Distinct words whose IDs a worker remembers.
REMEMBERED_WORDS = 800_000
#: Documents of one length that one task ranks.
RANKED_TOGETHER = 100_000


class WordTokenizer:
    """Token IDs of whole texts from remembered IDs of their words.

    For tokenizers that never join characters across white space; the IDs then equal
    those of encoding the whole text.
    """

    def __init__(self, path: str, remembered_words: int = REMEMBERED_WORDS):
        from tokenizers import Tokenizer

        self._most = remembered_words
        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[bytes, int] = defaultdict(count().__next__)
        #: The IDs of word i are those from _ends[i] to _ends[i + 1].
        self._ids, self._ends = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def encode(self, values: Sequence[str]) -> list[np.ndarray]:
        if len(self._numbers) > self._most:
            self._forget()
        split = [v.encode().split() for v in values]
        number = self._numbers.__getitem__
        words = np.concatenate([np.empty(0, np.int64), *[np.fromiter(map(number, w), np.int64, len(w)) for w in split]])
        self._learn(list(islice(self._numbers, len(self._ends) - 1, None)))
        starts = self._ends[words]
        sizes = self._ends[words + 1] - starts
        ends = np.append(0, np.cumsum(sizes))
        ids = self._ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return np.split(ids, ends[np.cumsum([len(w) for w in split])[:-1]]) if split else []

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words, some at a time as one text, and cut the IDs where words end."""
        ids, ends = [self._ids], [self._ends]
        for at in range(0, len(words), 200):
            found = [w.decode() for w in words[at:at + 200]]
            encoding = self._tokenizer.encode(" ".join(found), add_special_tokens=False)
            begins = np.array([s for s, _ in encoding.offsets], np.int64)
            ids.append(np.array(encoding.ids, "<u4"))
            ends.append(ends[-1][-1] + np.searchsorted(begins, np.cumsum([len(w) + 1 for w in found])))
        self._ids, self._ends = np.concatenate(ids), np.concatenate(ends)


@cache
def _tokenizer(path: str, remembered_words: int) -> WordTokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path, remembered_words)


def tokenize(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text", remembered_words: int = REMEMBERED_WORDS) -> DataFrame:
    """Pieces of at most `capacity` tokens: doc_id, piece, start, length, ids_crc32.

    Workers that remember fewer words need less memory and more time; the result is the same.
    Each document ends with END_ID, so a null or empty text has one token.
    """
    keyed = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_ID], "<u4")
        for part in slices(batches, "text"):
            rows = []
            for i, ids in enumerate(_tokenizer(tokenizer, remembered_words).encode(texts(part.column("text")))):
                ids = np.append(ids, end)
                for piece, at in enumerate(range(0, len(ids), capacity)):
                    own = ids[at:at + capacity]
                    rows.append((i, piece, at, len(own), zlib.crc32(own)))
            index, *columns = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(index)), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = keyed.schema["doc_id"].dataType.simpleString()
    return keyed.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit for `counts` documents per length.

    Returns runs (length, first rank, last rank + 1, first sequence, documents per
    sequence, offset): the run's documents fill its sequences one after another.
    """
    gaps: list[int] = []
    open_: dict[int, list[tuple[int, int]]] = {}
    runs, sequences = [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in open_:
                bisect.insort(gaps, gap)
            open_.setdefault(gap, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, n = open_[gap].pop()
                if not open_[gap]:
                    del open_[gap], gaps[at]
            else:
                gap, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            # Placing one leaves the smallest gap that fits, so a sequence takes all it holds.
            each = min(gap // length, left)
            used = min(n, left // each)
            runs.append((length, rank, rank + used * each, first, each, capacity - gap))
            leave(gap - each * length, first, used)
            leave(gap, first + used, n - used)
            rank, left = rank + used * each, left - used * each
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have a `length` of 1 to `capacity`.

    Ranks among pieces of one length are taken in shares of bounded size, so one frequent
    length is no single task's work. Repeated rows are packed one by one; so are rows without a doc_id.
    """
    pieces = stored(pieces, "pieces")
    shares = max(1, pieces.count() // RANKED_TOGETHER)
    dealt = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    counts = dealt.groupBy("length", "_share").agg(F.count("*").alias("n"))
    lengths = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = pieces.sparkSession.createDataFrame(plan(lengths, capacity), "of long, low long, high long, first long, each long, at long")
    runs = runs.select(F.struct("*").alias("_run"))
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    ahead = counts.select(F.col("length").alias("_length"), F.col("_share").alias("_of"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_ahead"))
    own = F.row_number().over(Window.partitionBy("length", "_share").orderBy("doc_id", "piece")) - 1
    ranked = dealt.withColumn("_own", own).join(ahead, (F.col("length") == F.col("_length")) & (F.col("_share") == F.col("_of"))).withColumn("_rank", F.col("_own") + F.col("_ahead"))
    # The plan has a few runs for each possible length, whatever the number of documents.
    placed = ranked.join(F.broadcast(runs), (F.col("length") == F.col("_run.of")) & (F.col("_rank") >= F.col("_run.low")) & (F.col("_rank") < F.col("_run.high")))
    index = F.col("_rank") - F.col("_run.low")
    return placed.select(*pieces.columns, (F.col("_run.first") + F.floor(index / F.col("_run.each"))).cast("long").alias("sequence_id"), (F.col("_run.at") + index % F.col("_run.each") * F.col("length")).alias("offset"))


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as pieces with their places in sequences of 4096 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(tokenize(spark.read.parquet(f"{tables_dir}/documents.parquet"), path))
