"""Row filters over the long form agree with their SQL statements on the test tables."""

from __future__ import annotations

import pytest

from terrasift.jobs import rows as R
from tests.compare import assert_same

CASES = [
    (R.normalize_names, R.NORMALIZE_NAMES_SQL),
    (R.filter_by_name, R.FILTER_BY_NAME_SQL),
    (R.filter_by_name_postal, R.FILTER_BY_NAME_POSTAL_SQL),
    (R.filter_by_postal, R.FILTER_BY_POSTAL_SQL),
    (R.filter_by_district, R.FILTER_BY_DISTRICT_SQL),
    (R.classify_codes, R.CLASSIFY_CODES_SQL),
    (R.infer_code_nature, R.INFER_CODE_NATURE_SQL),
    (R.filter_by_code, R.FILTER_BY_CODE_SQL),
    (R.filter_by_intercommunal, R.FILTER_BY_INTERCOMMUNAL_SQL),
    (R.filter_by_department, R.FILTER_BY_DEPARTMENT_SQL),
    (R.filter_by_constituency, R.FILTER_BY_CONSTITUENCY_SQL),
    (R.filter_by_address, R.FILTER_BY_ADDRESS_SQL),
    (R.filter_by_latlon, R.FILTER_BY_LATLON_SQL),
    (R.filter_by_geometry, R.FILTER_BY_GEOMETRY_SQL),
    (R.filter_multilevel, R.FILTER_MULTILEVEL_SQL),
    (R.filter_dictionary_rows, R.FILTER_DICTIONARY_ROWS_SQL),
    (R.build_registry, R.BUILD_REGISTRY_SQL),
    (R.semi_join_registry, R.SEMI_JOIN_REGISTRY_SQL),
    (R.search_rows, R.SEARCH_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_row_filter_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)
