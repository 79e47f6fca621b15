"""Single-operator queries against their reference SQL."""

from __future__ import annotations

import pytest

from sluice.plans import operator_sql as sql
from sluice.queries import operators as q
from sluice.queries import overview

from conftest import assert_same_rows

CASES = [
    ("scan_table", q.scan_table, sql.SCAN_TABLE_SQL),
    ("filter_rows", q.filter_rows, sql.FILTER_ROWS_SQL),
    ("project_rename", q.project_rename, sql.PROJECT_RENAME_SQL),
    ("pii_split", q.pii_split, sql.PII_SPLIT_SQL),
    ("parse_number", q.parse_number_profile, sql.PARSE_NUMBER_PROFILE_SQL),
    ("parse_date", q.parse_date_profile, sql.PARSE_DATE_PROFILE_SQL),
    ("quarantine_summary", overview.quarantine_summary, sql.QUARANTINE_SUMMARY_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name,query,ref", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, tables, name, query, ref):
    d = request.getfixturevalue(tables)
    assert_same_rows(query(spark, d), ref, d)
