"""Document fingerprints from prefix polynomial hashes.

For each text, arrays of hashes of all its prefixes are kept, modulo two primes. From them
the hash of any span follows in one step, so spans compare at once, and the longest common
extension of two places is found by binary search. A fingerprint holds the hash of the
whole text and the smallest hashes of its 24-character spans: equal texts have equal
fingerprints, and the share of spans that two texts have in common can be estimated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from terrasift.llm.batches import slices, texts

PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_245, 1_566_083_941)
SPAN = 24
SAMPLE = 32


class _Powers:
    """Powers of a base modulo a prime, as far as the longest text needed them."""

    def __init__(self, base: int, prime: int):
        self.base, self.prime, self.values = base, np.uint64(prime), np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = np.uint64(pow(self.base, len(self.values), int(self.prime)))
            self.values = np.concatenate((self.values, self.values * step % self.prime))
        return self.values[:n]


_UP = [_Powers(b, p) for b, p in zip(BASES, PRIMES)]
_DOWN = [_Powers(pow(b, -1, p), p) for b, p in zip(BASES, PRIMES)]


class PrefixHashes:
    """Hashes of all prefixes of a text; positions are code points."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(points)
        self._prefix = []
        for powers in _UP:
            sums = np.zeros(self.length + 1, np.uint64)
            np.cumsum(points * powers.upto(self.length) % powers.prime, out=sums[1:])
            self._prefix.append(sums)

    def span(self, start: int, end: int) -> int:
        """62-bit hash of text[start:end], the same wherever the span lies."""
        found = 0
        for sums, powers in zip(self._prefix, _DOWN):
            part = int(sums[end] - sums[start]) * int(powers.upto(start + 1)[start]) % int(powers.prime)
            found = found << 31 | part
        return found

    def spans(self, size: int) -> np.ndarray:
        """31-bit hashes of all spans of `size` code points, in order."""
        sums, powers = self._prefix[0], _DOWN[0]
        n = self.length - size + 1
        return (sums[size:] - sums[:n]) % powers.prime * powers.upto(n) % powers.prime

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest equal spans that begin at both places."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            half = (low + high + 1) // 2
            if self.span(start, start + half) == other.span(other_start, other_start + half):
                low = half
            else:
                high = half - 1
        return low


def _smallest(hashes: np.ndarray, n: int) -> np.ndarray:
    """The n smallest different hashes."""
    most = 4 * n
    while True:
        found = np.unique(np.partition(hashes, most)[:most] if len(hashes) > most else hashes)
        if len(found) >= n or len(hashes) <= most:
            return found[:n]
        most *= 8


def fingerprint(hashes: PrefixHashes) -> str:
    """Hex digits: 16 for the whole text, then 8 for each sampled span (none for an empty text)."""
    whole = f"{hashes.span(0, hashes.length):016x}"
    if not hashes.length:
        return whole
    # A bijection on 32 bits that parts the order of samples from the order of hashes.
    mixed = hashes.spans(min(SPAN, hashes.length)) * np.uint64(2_654_435_761) & np.uint64(0xFFFFFFFF)
    return whole + "".join(f"{x:08x}" for x in _smallest(mixed, SAMPLE).tolist())


def likeness(a: str, b: str) -> float:
    """Estimated share of spans that two texts have in common, from their fingerprints: 0 to 1."""
    if a == b:
        return 1.0
    left, right = ({x[i:i + 8] for i in range(16, len(x), 8)} for x in (a, b))
    union = sorted(left | right)[:SAMPLE]
    return sum(x in left and x in right for x in union) / len(union) if union else 0.0


@lru_cache(maxsize=4)
def _hashed(text: str) -> tuple[PrefixHashes, str]:
    hashes = PrefixHashes(text)
    return hashes, fingerprint(hashes)


def compare(df: DataFrame, text_column: str, others: Mapping[str, str], carry: Sequence[str]) -> DataFrame:
    """Fingerprint a text column and compare it with other text columns of the same row.

    Returns the columns `carry`, `n_chars`, `fingerprint`, and for each entry name: column
    of `others` the columns `<name>_fingerprint`, `near_<name>` and `<name>_common_start`
    (equal code points from the start on). Null texts are empty.
    """
    columns = [text_column, *others.values()]
    source = df.select(*[F.col(c) for c in carry], *[F.col(c).alias(f"_text{i}") for i, c in enumerate(columns)])
    schema = StructType(source.schema.fields[:len(carry)]).add("n_chars", LongType()).add("fingerprint", StringType())
    for name in others:
        schema = schema.add(f"{name}_fingerprint", StringType()).add(f"near_{name}", DoubleType()).add(f"{name}_common_start", LongType())
    added = schema.names[len(carry):]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, len(carry)):
            rows = []
            for own, *rest in zip(*[texts(c) for c in part.columns[len(carry):]]):
                hashes, print_ = _hashed(own)
                row = [hashes.length, print_]
                for other in rest:
                    more, other_print = _hashed(other)
                    row += [other_print, likeness(print_, other_print), hashes.common_extension(0, more, 0)]
                rows.append(row)
            yield pa.RecordBatch.from_arrays([*part.columns[:len(carry)], *map(pa.array, zip(*rows))], [*carry, *added])

    return source.mapInArrow(run, schema)
