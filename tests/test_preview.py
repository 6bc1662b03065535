"""Previews of landed files: the first rows, and what is sorted to find them."""

from __future__ import annotations

from terrasift.jobs.landed import preview_rows
from tests.tables import write_tables


def _nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def test_first_rows_of_sparse_numbers_and_copies(spark, tmp_path):
    numbers = {1: [700, 3, 3, 64, 63, 5000, 128], 2: [9], 3: [-1, -70, 0, 2**40]}
    cells = [(f, n, {"a": f"{n}" * 3}) for f, rows in numbers.items() for n in rows]
    tables = write_tables(spark, tmp_path, cells)
    got = {}
    for r in preview_rows(spark, tables, n=3, max_chars=4).collect():
        assert r.record == {"a": (f"{r.row_no}" * 3)[:4]}
        got.setdefault((r.file_id, r.total, r.truncated), []).append(r.row_no)
    assert {k: sorted(v) for k, v in got.items()} == {
        (1, 6, True): [3, 63, 64], (2, 1, False): [9], (3, 4, True): [-70, -1, 0]}


def test_ranks_row_numbers_without_their_records(spark, tmp_path):
    tables = write_tables(spark, tmp_path, [(1, 0, {"a": "x"})])
    plan = preview_rows(spark, tables)._jdf.queryExecution().optimizedPlan()
    ranked = [n.output().toString() for n in _nodes(plan) if n.nodeName().startswith("Window")]
    assert ranked and not any("record" in columns for columns in ranked)
