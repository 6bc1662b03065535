"""Near-duplicate detection by SimHash fingerprints and multi-index hashing.

Fingerprints of 64 bits that differ in at most four bits differ in at most two bits of
one half or in at most one bit of the other. So every distinct fingerprint is filed under
all values within one bit of each half: two fingerprints within two bits of a half
meet in at least one bucket. Complete distances are then verified inside the buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.llm.batches import slices, texts
from terrasift.llm.components import connected_components
from terrasift.llm.stored import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
HALF = 32
#: Fingerprints that one task compares with each other; larger buckets are dealt out as pairs of blocks.
BLOCK = 20_000


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of each run of `words` words, A-Z in lower case; a shorter text is one shingle."""
    parts = text.encode().lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    last = ends[words - 1:] if len(parts) >= words else ends[-1:]
    starts = np.concatenate(([0], ends[: len(last) - 1] + 1))
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[s:e], SEED) for s, e in zip(starts.tolist(), last.tolist())), np.uint64, len(last))


def simhash(hashes: np.ndarray) -> int:
    """The bits set in more than half of the hashes, as a signed 64-bit number; 0 without hashes."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        block = hashes[at:at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp): one fingerprint per row."""
    keyed = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            fps = [simhash(shingle_hashes(t, words)) for t in texts(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    return keyed.mapInArrow(run, f"doc_id {keyed.schema['doc_id'].dataType.simpleString()}, fp long")


def differing_bits(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """Counted on unsigned numbers: for a negative one, numpy counts the bits of its absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def links_within(left: np.ndarray, right: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest that connects what pairs of the two lists within `most` bits connect.

    Breadth first: each reached fingerprint is compared with those not reached yet, so a
    tight group costs one comparison per member, and each member gives one link.
    """
    values = np.unique(np.concatenate((left, right)))
    in_left, in_right = np.isin(values, left), np.isin(values, right)
    open_, a, b = np.arange(len(values)), [], []
    while len(open_):
        reached, open_ = [open_[0]], open_[1:]
        while reached and len(open_):
            at = reached.pop()
            near = differing_bits(values[open_], values[at]) <= most
            near &= (in_left[at] & in_right[open_]) | (in_right[at] & in_left[open_])
            found = open_[near]
            a.append(np.full(len(found), values[at]))
            b.append(values[found])
            reached.extend(found.tolist())
            open_ = open_[~near]
    return (np.concatenate(a), np.concatenate(b)) if a else (values[:0], values[:0])


def _link_buckets(most: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket; a bucket may run over several batches."""
        rest = None
        for part in batches:
            now = [part.column(i).to_numpy() for i in range(4)]
            now = now if rest is None else [np.concatenate(x) for x in zip(rest, now)]
            bucket, pair, side, fp = now
            starts = np.concatenate(([0], np.flatnonzero((bucket[1:] != bucket[:-1]) | (pair[1:] != pair[:-1])) + 1))
            rest = [x[starts[-1]:].copy() for x in now]
            yield from _links(starts, side, fp, most)
        if rest is not None:
            yield from _links(np.array([0, len(rest[0])]), rest[2], rest[3], most)

    return run


def _links(starts: np.ndarray, side: np.ndarray, fp: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Links of the buckets between the starts."""
    sizes = np.diff(starts)
    two = starts[:-1][sizes == 2]
    close = two[differing_bits(fp[two], fp[two + 1]) <= most]
    found = [(fp[close], fp[close + 1])]
    for s, n in zip(starts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        members, sides = fp[s:s + n], side[s:s + n]
        found.append(links_within(members[sides != 1], members[sides != 0], most))
    a, b = (np.concatenate(x) for x in zip(*found))
    if len(a):
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def near_links(distinct: DataFrame, most: int = MAX_DISTANCE, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all fingerprints `fp` within `most` bits (5 at most) of each other.

    Buckets of more than `block` fingerprints are split into blocks, and each pair of
    blocks is compared in a group of its own.
    """
    if most > 5:
        raise ValueError("balls of one bit around both halves find pairs of up to five differing bits")
    low, high = F.expr(f"fp & {(1 << HALF) - 1}L"), F.expr(f"shiftrightunsigned(fp, {HALF})")
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i).cast("long") for i in range(HALF)])
    # Dealt out first, as each fingerprint becomes 66 rows.
    dealt_out = distinct.select("fp").repartition(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    balls = dealt_out.select("fp", F.explode(F.concat(
        F.transform(flips, lambda x: low.bitwiseXOR(x)), F.transform(flips, lambda x: high.bitwiseXOR(x) + F.lit(1 << HALF)))).alias("bucket"))
    full = balls.groupBy("bucket").agg(F.count("*").alias("n")).filter(F.col("n") > block).select(
        F.col("bucket").alias("full"), F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    full = stored(full, "full-buckets")
    member = balls.join(full, balls.bucket == full.full, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    # side 0 or 1: in the first or second block of a pair; 2: a pair of a block with itself.
    dealt = member.withColumn("own", own).select("bucket", "fp", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "bucket", F.expr("least(own, other) * 1000000L + greatest(own, other)").alias("pair"),
        F.expr("case when own = other then 2 when own < other then 0 else 1 end").alias("side"), "fp")
    return dealt.repartition("bucket", "pair").sortWithinPartitions("bucket", "pair").mapInArrow(_link_buckets(most), "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = SHINGLE_WORDS, most: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fp, component_id): the group's smallest doc_id, over any chain of near texts.

    One row per input row. Null and empty texts share fingerprint zero. Rows without a
    doc_id take part; their group's ID is null only if no member has one.
    """
    prints = stored(fingerprints(docs, id_column, text_column, words), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(near_links(distinct.select("fp"), most))
    grouped = distinct.join(roots, distinct.fp == roots.node, "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    # Written, so that Spark can split the join of a very large group.
    first = stored(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")), "group-names")
    named = grouped.join(first, "root").select(F.col("fp").alias("member"), "component_id")
    return prints.join(named, prints.fp == named.member).select("doc_id", "fp", "component_id")


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of all documents."""
    groups = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
