"""Prefix trie of conversations: which opening turns they share, and what sharing them saves.

A node is a distinct sequence of first turns. Conversations are first grouped by whole
blocks of BLOCK turns: a block's digest covers all turns up to its end, so equal digests
mean equal openings. Where all conversations go on from a block with the same next one,
its turns are nodes as they are. Only where they part are the turns inside the blocks
compared one by one, once per distinct block, however many conversations share it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasift.llm.stored import stored

BLOCK = 4
#: Rows that a task holds before it sends them on.
ROWS = 10_000
ROOT = b""
_BLOCKS = "conv_id long, parent binary, key binary, start long, keys array<binary>, sizes array<long>, last boolean"


def cut_blocks(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row per block of each conversation: its digest `key`, that of the block before, and those after each turn.

    Texts are reduced to digests before the shuffle, and a task reads a conversation turn
    by turn, so its length doesn't matter for memory.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        F.length(text).cast("long").alias("size"))
    if conversations is not None:
        # A row without a digest stands for a conversation that may have no turns.
        rows = rows.unionByName(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in _BLOCKS.split(", ")]
        types = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.bool_()]
        out: list[tuple] = []
        conv, parent, start, keys, sizes = None, ROOT, 0, [], []

        def close(last: bool) -> None:
            # A conversation's last block may be empty: then it ends where the block before does.
            out.append((conv, parent, keys[-1] if keys else parent, start, keys, sizes, last))

        for batch in batches:
            for now, digest, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "size"))):
                if now != conv:
                    if conv is not None:
                        close(True)
                    conv, parent, start, keys, sizes = now, ROOT, 0, [], []
                if digest is None:
                    continue
                if len(keys) == block:
                    close(False)
                    parent, start, keys, sizes = keys[-1], start + block, [], []
                keys.append(hashlib.sha256((keys[-1] if keys else parent) + digest).digest()[:16])
                sizes.append(size)
            if len(out) > ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                out = []
        if conv is not None:
            close(True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    # Equal turns of one number are ordered by their digests.
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest").mapInArrow(run, _BLOCKS)


def trie_nodes(blocks: DataFrame) -> DataFrame:
    """(key, parent, depth, size, n_convs, conv_id): all nodes below the root, from blocks of conversations."""
    distinct = stored(blocks.filter(F.size("keys") > 0).groupBy("key").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        *[F.any_value(c).alias(c) for c in ("parent", "start", "keys", "sizes")]), "blocks")
    siblings = stored(distinct.groupBy("parent").agg((F.count("*") > 1).alias("parted")).withColumnRenamed("parent", "of"), "siblings")
    turns = distinct.join(siblings, distinct.parent == siblings["of"]).select(
        "parted", "n_convs", "conv_id", F.posexplode("keys").alias("at", "node"), "parent", "start", "keys", "sizes").select(
            F.col("node").alias("key"), F.when(F.col("at") == 0, F.col("parent")).otherwise(F.get("keys", F.col("at") - 1)).alias("parent"),
            (F.col("start") + F.col("at") + 1).alias("depth"), F.get("sizes", "at").alias("size"), "n_convs", "conv_id", "parted")
    turns = stored(turns, "turns")
    refined = turns.filter("parted").groupBy("key").agg(
        *[F.any_value(c).alias(c) for c in ("parent", "depth", "size")], F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return turns.filter("not parted").select(refined.columns).union(refined)


def digest_ends(blocks: DataFrame) -> DataFrame:
    """(end, ends_sha256): per node at which conversations end, the digest of their IDs in ascending order, joined by commas.

    The digest is sequential, so one task reads all IDs of a node, but holds only its state.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, state, found = None, None, []
        for batch in batches:
            for key, conv in zip(batch.column("end").to_pylist(), batch.column("conv_id").to_pylist()):
                if key != end:
                    if state:
                        found.append((end, state.hexdigest()))
                    end, state = key, hashlib.sha256(str(conv).encode())
                else:
                    state.update(f",{conv}".encode())
            if len(found) > ROWS:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), ["end", "ends_sha256"])
                found = []
        if state:
            found.append((end, state.hexdigest()))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), ["end", "ends_sha256"])

    ends = blocks.filter("last").select(F.col("key").alias("end"), "conv_id")
    return ends.repartition("end").sortWithinPartitions("end", "conv_id").mapInArrow(run, "end binary, ends_sha256 string")


def sum_subtrees(nodes: DataFrame, columns: list[str]) -> DataFrame:
    """(of, *columns): each node's own values plus those of all nodes below it.

    In pass k each node hands what it has gathered to the node 2^k levels above, so the
    number of passes is the logarithm of the depth.
    """
    step = 1
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    now = nodes.select("key", "depth", F.when(F.col("depth") > 0, F.col("parent")).alias("above"), *columns)
    while step <= deepest:
        gained = now.filter("above is not null").groupBy(F.col("above").alias("of")).agg(*[F.sum(c).alias(f"more_{c}") for c in columns])
        jumps = now.filter(F.col("depth") >= 2 * step).select("key", "above")
        targets = now.filter(F.col("depth") >= step).select(F.col("key").alias("at"), F.col("above").alias("next"))
        jumps = stored(jumps.join(targets, jumps.above == targets["at"]).select(F.col("key").alias("from"), "next"), "jumps") if 2 * step <= deepest else None
        added = now.join(stored(gained, "gained"), F.col("key") == F.col("of"), "left").select(
            "key", "depth", *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in columns])
        if jumps is None:
            added = added.withColumn("above", F.lit(None).cast("binary"))
        else:
            added = added.join(jumps, F.col("key") == F.col("from"), "left").withColumnRenamed("next", "above")
        now = stored(added.select("key", "depth", "above", *columns), "subtrees")
        step *= 2
    return now.select(F.col("key").alias("of"), *columns)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row per distinct sequence of first turns (role, text), from the empty one on.

    turns: (conv_id, turn, role, text); `conversations` adds the IDs of those without turns.
    Null roles and texts are empty, null turn numbers come first, and rows without a
    conv_id belong to no conversation. Without conversations there is no node.

    conv_id, n_convs: the smallest of the conversations that start so, and their number.
    depth, parent_conv_id: number of turns, and the conv_id of the node one turn shorter.
    n_children, n_leaves: nodes one turn longer, and childless nodes from here on down.
    saved_tokens: letters of last turns that need not be stored again, from here on down.
    ends_sha256: digest of the IDs of the conversations that end here.
    """
    blocks = stored(cut_blocks(turns, conversations, block), "conversation-blocks")
    root = blocks.filter("start = 0").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).filter("n_convs > 0").select(
        F.lit(ROOT).alias("key"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"), "n_convs", "conv_id")
    nodes = stored(trie_nodes(blocks).union(root), "nodes")
    children = stored(nodes.filter("depth > 0").groupBy(F.col("parent").alias("of")).agg(F.count("*").alias("n_children")), "children")
    nodes = stored(nodes.join(children, nodes.key == children["of"], "left").select(
        *nodes.columns, F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children")), "nodes")
    values = nodes.select("key", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    sums = sum_subtrees(values, ["n_leaves", "saved_tokens"])
    above = nodes.select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(above, nodes.parent == above.above, "left").join(sums, nodes.key == sums["of"]).join(digest_ends(blocks), nodes.key == F.col("end"), "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
