"""Applying an audit to past output, and the matrix of commuting flows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terrasift.jobs import audit as A
from terrasift.jobs.harvest import audit_false_positives, harvest_flows
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_commuting_matrix(spark, request, folder):
    tables = request.getfixturevalue(folder)
    found = A.commuting_matrix(spark, tables)
    assert_same(found, tables, A.COMMUTING_MATRIX_SQL)
    assert (found.agg(F.sum("rows")).first()[0] or 0) == harvest_flows(spark, tables).select("file_id", "row_no").distinct().count()


def test_refused_audit_changes_nothing(spark, odd_dir, tmp_path):
    assert A.apply_audit_verdicts(spark, odd_dir, 10**9, 10**9).filter("action <> 'kept'").count() == 0
    assert A.write_audit(spark, odd_dir, str(tmp_path / "out"), str(tmp_path / "state"), min_removed=10**9, max_removed=10**9) is None
    assert not list(tmp_path.iterdir())
