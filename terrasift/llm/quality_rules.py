"""Quality rules as a ledger of failure bits.

Every text is measured once and every rule is evaluated once per document; the outcome
is one integer whose bit i says that rule i failed. Policies are versioned sets of rules,
so accepting documents, comparing policies and finding out what a single rule costs are
bitwise operations on the ledger, without a second look at the texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.llm.batches import batch, slices, texts

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
#: Words in a window; a window found twice in a text marks its words as repeated.
WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_distinct_words")


@dataclass(frozen=True)
class Rule:
    """A named condition, as SQL over the measures, under which a document fails."""

    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules: a document is kept if none of them failed."""

    version: str
    rules: tuple[str, ...]


#: Bit i of the ledger belongs to rule i: append new rules, never reorder.
RULES = (
    Rule("few_words", "n_words < 20"),
    Rule("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("capitals", "2 * n_capitals > word_chars"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    # Texts repeat more words the longer they are: from 2,000 words on, the least number grows with the square root.
    Rule("small_vocabulary", "100 * n_distinct_words < 15 * n_words and n_distinct_words * n_distinct_words < 45 * n_words"),
)
BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard-1", tuple(r.name for r in RULES))


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def repeated_words(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a window of eight words found at least twice in it.

    `words` numbers the words of all texts one after another, `counts` has the words of
    each text. Windows get exact ranks by doubling: ranks of one, two, four, eight words.
    A window across a text's end holds words of both texts in a split of its own, so it
    never equals another one.
    """
    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= WINDOW:
        text = np.repeat(np.arange(len(counts)), counts)
        ranks = _ranks(text * (int(words.max()) + 1) + words)
        for step in (1, 2):
            ranks = _ranks(ranks[:-step] * (len(words) + 1) + ranks[step:])
        keys = ranks[:-4] * (len(words) + 1) + ranks[4:]
        _, inverse, found = np.unique(keys, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(found[inverse] > 1)
        np.add.at(covered, starts, 1)
        np.subtract.at(covered, starts + WINDOW, 1)
    marked = np.concatenate(([0], np.cumsum(np.cumsum(covered[:-1]) > 0)))
    ends = np.cumsum(counts)
    return marked[ends] - marked[ends - counts]


def measure_texts(values: Sequence[str]) -> list[np.ndarray]:
    """The MEASURES of each text."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    flat, rows = [], []
    for value in values:
        raw = value.encode()
        words = raw.split()
        ids = list(map(numbers.__getitem__, words))
        flat.append(np.array(ids, np.int64))
        lines = [x for x in value.split("\n") if x.strip(WHITE_SPACE)]
        letters = np.frombuffer(raw, np.uint8)
        rows.append((
            len(words), len(value) - sum(map(value.count, WHITE_SPACE)), sum(map(value.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), int(np.count_nonzero((letters >= 65) & (letters <= 90))), len(set(ids)),
        ))
    n_words, word_chars, n_symbols, n_lines, n_dup, capitals, distinct = np.array(rows, np.int64).reshape(-1, 7).T
    repeats = repeated_words(np.concatenate([*flat, np.empty(0, np.int64)]), n_words)
    return [n_words, word_chars, n_symbols, n_lines, n_dup, repeats, capitals, distinct]


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its ID and MEASURES. Words are runs without ASCII white space."""
    keyed = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    fields = ", ".join(f"{m} long" for m in MEASURES)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            columns = [part.column("doc_id"), *map(pa.array, measure_texts(texts(part.column("text"))))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *MEASURES])

    return keyed.mapInArrow(run, f"doc_id {keyed.schema['doc_id'].dataType.simpleString()}, {fields}")


def record_failures(measures: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The ledger: the measures and `failures`, in which bit i is set if rule i failed."""
    bits = [F.when(F.expr(r.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, r in enumerate(rules)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measures.withColumn("failures", total)


def mask(policy: Policy, rules: Sequence[Rule] = RULES) -> int:
    names = [r.name for r in rules]
    return sum(1 << names.index(name) for name in set(policy.rules))


def passes(policy: Policy, rules: Sequence[Rule] = RULES):
    """Whether a ledger row passes the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy, rules))) == 0


def ablations(ledger: DataFrame, policies: Sequence[Policy], rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per policy and rule: documents that fail the rule, and those that only this rule rejects.

    The second count is what dropping the rule from the policy would bring back. The
    ledger is reduced to counts per distinct bit pattern before anything else.
    """
    patterns = ledger.groupBy("failures").agg(F.count("*").alias("n"))
    entries = [(p.version, name, mask(p, rules), mask(Policy("", (name,)), rules)) for p in policies for name in p.rules]
    listed = F.explode(F.array(*[
        F.struct(F.lit(v).alias("policy"), F.lit(n).alias("rule"), F.lit(m).cast("long").alias("mask"), F.lit(b).cast("long").alias("bit"))
        for v, n, m, b in entries]))
    failed = F.col("failures").bitwiseAND(F.col("e.mask"))
    return patterns.withColumn("e", listed).groupBy(F.col("e.policy").alias("policy"), F.col("e.rule").alias("rule")).agg(
        F.sum(F.when(failed.bitwiseAND(F.col("e.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(failed == F.col("e.bit"), F.col("n")).otherwise(0)).alias("failed_only_this"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures, failure bits and verdicts of all documents.

    `base_failed` holds the two base rules, `kept` the standard policy. A null or empty
    text has no words and fails; repeated rows are judged one by one.
    """
    ledger = record_failures(measure(spark.read.parquet(f"{tables_dir}/documents.parquet")))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(STANDARD).alias("kept"),
        "failures", "n_lines", "n_capitals", "n_distinct_words")
