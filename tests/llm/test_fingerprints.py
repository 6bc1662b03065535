"""Prefix hashes against direct comparison of the texts."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from terrasift.llm.fingerprints import SPAN, PrefixHashes, compare, fingerprint, likeness

TEXTS = st.text(alphabet="ab\n€😀", max_size=60)


@settings(deadline=None, max_examples=150)
@given(TEXTS, TEXTS, st.data())
def test_spans_and_extensions(a, b, data):
    x, y = PrefixHashes(a), PrefixHashes(b)
    i, j = data.draw(st.integers(0, len(a))), data.draw(st.integers(0, len(b)))
    common = 0
    while i + common < len(a) and j + common < len(b) and a[i + common] == b[j + common]:
        common += 1
    assert x.common_extension(i, y, j) == common
    for n in range(min(len(a) - i, len(b) - j) + 1):
        assert (x.span(i, i + n) == y.span(j, j + n)) == (a[i:i + n] == b[j:j + n])
    assert (fingerprint(x) == fingerprint(y)) == (a == b)


def test_likeness_follows_shared_spans():
    a = "".join(f"word{i * 7919 % 10007} " for i in range(3000))
    b = "".join(f"other{i * 104729 % 10007} " for i in range(3000))
    half = a[:len(a) // 2] + b[:len(a) // 2]
    spans = [{t[i:i + SPAN] for i in range(len(t) - SPAN + 1)} for t in (a, half)]
    share = len(spans[0] & spans[1]) / len(spans[0] | spans[1])
    prints = [fingerprint(PrefixHashes(t)) for t in (a, half, b)]
    assert abs(likeness(prints[0], prints[1]) - share) < 0.25
    assert likeness(prints[0], prints[2]) == 0
    assert likeness(prints[0], prints[0]) == 1


def test_rows_with_nulls_and_repeats(spark):
    rows = [(1, None, ""), (1, None, ""), (None, "x" * 200_000, "x" * 199_999 + "y"), (3, "short", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = {r.doc_id: r for r in compare(df, "text", {"other": "fingerprint"}, ["doc_id"]).collect()}
    assert found[1].near_other == 1 and found[1].n_chars == 0
    assert found[None].other_common_start == 199_999
    assert found[3].near_other == 0
    assert compare(df.limit(0), "text", {"other": "fingerprint"}, ["doc_id"]).collect() == []
