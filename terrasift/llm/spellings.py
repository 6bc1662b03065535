"""Groups of spelling variants: words that differ by one inserted, deleted or replaced letter.

The nodes of two tries, over the words and over the reversed words, are numbered. A word
without its letter i is then a pair of integers: the node of the letters before i and the
node of the letters after it. Words that share such a pair differ in letter i only; a word
whose own letters split into that pair is the one without letter i. So one grouping by
pairs finds all near words exactly, without comparing words. The words of one pair differ
in a single letter, so the alphabet bounds their number.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.llm.batches import slices, texts
from terrasift.llm.samples import sample_by_hash
from terrasift.llm.stored import stored

#: Words of at least this many letters are compared; shorter runs are skipped while reading.
LEAST_LETTERS = 5
LEAST_COUNT = 3
LETTERS = "A-Za-zÀ-ÿ"
#: A word's form has at least this many times its count.
MORE_FREQUENT = 2
#: Distinct words that a task counts before it sends them on.
COUNTED_WORDS = 300_000
#: Letters of words whose trie nodes one task numbers, and the most ranges of words.
RANGE_LETTERS = 2_000_000
MAX_RANGES = 4_000
#: Letters of a word that decide its range; any text can part two ranges.
BOUND_LETTERS = 64


def count_words(docs: DataFrame, typo_every: int | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(word, n): runs of letters of all texts, A-Z in lower case, with at least LEAST_LETTERS letters.

    `typo_every` drops one letter of about one in so many words, chosen by checksum of
    the document's ID and the word, to measure how well variants are found. Without an ID
    the checksum is that of the word after a colon.
    """
    runs = re.compile(f"[{LETTERS}]{{{LEAST_LETTERS},}}")
    lower = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for part in slices(batches, "text"):
            for doc_id, text in zip(part.column("id").to_pylist(), texts(part.column("text"))):
                words = runs.findall(text.translate(lower))
                if typo_every:
                    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                    for i, word in enumerate(words):
                        mark = zlib.crc32(word.encode(), start)
                        if mark % typo_every == 0:
                            at = mark % len(word)
                            words[i] = word[:at] + word[at + 1:]
                counts.update(words)
            if len(counts) > COUNTED_WORDS:
                yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                counts.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.length("word") >= LEAST_LETTERS)


def _common(a: str, b: str) -> int:
    """Length of the common start."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most
    return next(i for i in range(most) if a[i] != b[i])


def trie_nodes(words: DataFrame, column: str, ranges: int) -> DataFrame:
    """(id, nodes): numbers of the trie nodes on each word's way, from the root to its end, in `column`'s trie.

    Sorted words meet a node in one run, so a task numbers the nodes of a range of words
    by comparing neighbours. A node whose run crosses ranges starts a boundary between
    them; the first such boundary and the depth give its number in every range.
    """
    sample = sample_by_hash(words.select(F.substring(column, 1, BOUND_LETTERS).alias("word")), ["word"], 20 * ranges)
    sampled = sorted(r.word for r in sample.collect())
    bounds = sorted({sampled[len(sampled) * i // ranges] for i in range(1, ranges)}) if sampled else []
    # first[i][d]: the first boundary that starts with the first d letters of boundary i.
    first: list[list[int]] = []
    for i, bound in enumerate(bounds):
        shared = _common(bounds[i - 1], bound) + 1 if i else 0
        first.append(first[i - 1][:shared] + [i] * (len(bound) + 1 - shared) if i else [0] * (len(bound) + 1))

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, nodes, made = None, "", [], 0
        for batch in batches:
            found = []
            for now, word in zip(batch.column("part").to_pylist(), batch.column("word").to_pylist()):
                if now != part:
                    part, before, nodes, made = now, "", [0], 0
                    edges = [i for i in (now - 1, now) if 0 <= i < len(bounds)]
                shared = _common(before, word)
                known = [(_common(bounds[i], word), first[i]) for i in edges]
                nodes = nodes[:shared + 1]
                for depth in range(len(nodes), len(word) + 1):
                    edge = next((starts[depth] for common, starts in known if depth <= common), None)
                    if edge is None:
                        made += 1
                        nodes.append((now + 1) << 36 | made)
                    else:
                        nodes.append(-((edge + 1) << 36 | depth))
                before = word
                found.append(nodes)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.int64()))], ["id", "nodes"])

    if bounds:
        limits = F.array(*map(F.lit, bounds))
        part = F.size(F.filter(limits, lambda b: b <= F.col(column)))
    else:
        part = F.lit(0)
    dealt = words.select("id", F.col(column).alias("word"), part.cast("long").alias("part")).repartition(max(ranges, 1), "part").sortWithinPartitions("part", "word")
    return dealt.mapInArrow(number, "id long, nodes array<long>")


def near_words(counted: DataFrame) -> DataFrame:
    """(id, word, n, n_near, best) for distinct words with counts; `best` is (-n, id) of the most frequent near word.

    Among equally frequent ones that with the smallest ID counts; IDs follow the order of code points.
    """
    # Sorted, then numbered in that order, and written once so that the numbers stay.
    words = stored(counted.select("word", "n").orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    ranges = min(MAX_RANGES, letters // RANGE_LETTERS + 1)
    starts = trie_nodes(words, "word", ranges).select("id", F.col("nodes").alias("starts"))
    ends = trie_nodes(words.withColumn("reversed", F.reverse("word")), "reversed", ranges).select(
        F.col("id").alias("end_id"), F.reverse("nodes").alias("ends"))
    ways = words.join(starts, "id").join(ends, F.col("id") == F.col("end_id"))
    # A word without either of two equal neighbouring letters is the same word: only the first of them counts.
    split = F.split("word", "")
    skips = ways.select("id", "n", F.posexplode(F.transform(F.slice("starts", 1, F.length("word")), lambda node, i: F.struct(
        node.alias("start"), F.get("ends", i + 1).alias("end"), ((i == 0) | (F.get(split, i) != F.get(split, i - 1))).alias("linked"))))).select(
            F.col("col.start"), F.col("col.end"), F.struct((-F.col("n")).alias("n"), "id", F.lit(False).alias("whole"), F.col("col.linked")).alias("member"))
    wholes = ways.select("id", "n", F.explode(F.arrays_zip("starts", "ends"))).select(
        F.col("col.starts").alias("start"), F.col("col.ends").alias("end"),
        F.struct((-F.col("n")).alias("n"), "id", F.lit(True).alias("whole"), F.lit(True).alias("linked")).alias("member"))
    # At most one member per letter of the alphabet, and the word without that letter.
    groups = skips.union(wholes).groupBy("start", "end").agg(F.sort_array(F.collect_list("member")).alias("members")).filter(F.size("members") > 1)
    near = groups.select("members", F.explode("members").alias("own")).select(F.col("own.id").alias("near_id"), F.filter("members", lambda m: (
        m["id"] != F.col("own.id")) & ((m["whole"] == F.col("own.whole")) | (m["linked"] & F.col("own.linked")))).alias("others"))
    best = near.filter(F.size("others") > 0).groupBy("near_id").agg(
        F.sum(F.size("others")).alias("n_near"), F.min(F.struct(F.col("others")[0]["n"].alias("n"), F.col("others")[0]["id"].alias("id"))).alias("best"))
    return words.join(best, words.id == best.near_id, "left").select("id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "best")


def group_variants(counted: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for distinct words with their counts `n`.

    A word's form is its most frequent near word if that is MORE_FREQUENT times as
    frequent; the root is the end of the chain of forms. Counts at least double along a
    chain, so a few joins, each of which doubles the steps taken, reach all roots.
    """
    near = near_words(counted)
    form = F.when(-F.col("best.n") >= MORE_FREQUENT * F.col("n"), F.col("best.id"))
    words = stored(near.select("id", "word", "n", "n_near", form.alias("form_id"), F.when(form.isNotNull(), -F.col("best.n")).alias("form_n")), "near-words")
    steps = stored(words.filter("form_id is not null").select("id", F.col("form_id").alias("root_id")), "forms")
    while True:
        onward = steps.select(F.col("id").alias("at"), F.col("root_id").alias("next"))
        moved = stored(steps.join(onward, steps.root_id == onward["at"], "left").select(
            "id", F.coalesce("next", "root_id").alias("root_id"), F.col("next").isNotNull().alias("moved")), "forms")
        steps = moved.select("id", "root_id")
        if moved.filter("moved").isEmpty():
            break
    roots = steps.select(F.col("id").alias("of"), "root_id")
    named = words.join(roots, words.id == roots["of"], "left")
    forms = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"))
    ends = words.select(F.col("id").alias("root_id"), F.col("word").alias("root"))
    return named.join(forms, "form_id", "left").join(ends, "root_id", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_document_words(spark: SparkSession, tables_dir: str, typo_every: int = 97) -> DataFrame:
    """Variants among the words of all documents that occur LEAST_COUNT times or more, with letters dropped at a known rate."""
    words = count_words(spark.read.parquet(f"{tables_dir}/documents.parquet"), typo_every)
    return group_variants(words.filter(F.col("n") >= LEAST_COUNT))
