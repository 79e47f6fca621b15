"""Finance queries against their reference SQL, on the scaled and the odd tables."""

from __future__ import annotations

import pytest

from sluice.plans import finance_sql as sql
from sluice.queries import finance as q

from conftest import assert_same_rows, duck_rows

CASES = [
    ("erp_invoice_raw", q.erp_invoice_raw, sql.ERP_INVOICE_RAW_SQL),
    ("contractor_a_raw", q.contractor_a_raw, sql.CONTRACTOR_A_RAW_SQL),
    ("contractor_b_raw", q.contractor_b_raw, sql.CONTRACTOR_B_RAW_SQL),
    ("contractor_c_raw", q.contractor_c_raw, sql.CONTRACTOR_C_RAW_SQL),
    ("invoice_exploded", q.invoice_exploded, sql.INVOICE_EXPLODED_SQL),
    ("invoice_header", q.invoice_header, sql.INVOICE_HEADER_SQL),
    ("invoice_line_item", q.invoice_line_item, sql.INVOICE_LINE_ITEM_SQL),
    ("dim_vendor", q.dim_vendor, sql.DIM_VENDOR_SQL),
    ("contractor_reconciled", q.contractor_reconciled, sql.CONTRACTOR_RECONCILED_SQL),
    ("contractor_workorder", q.contractor_workorder, sql.CONTRACTOR_WORKORDER_SQL),
    ("erp_spend_by_zone_project", q.erp_spend_by_zone_project, sql.ERP_SPEND_BY_ZONE_PROJECT_SQL),
    ("contractor_spend_by_zone", q.contractor_spend_by_zone, sql.CONTRACTOR_SPEND_BY_ZONE_SQL),
    ("fct_spend", q.fct_spend, sql.FCT_SPEND_SQL),
    ("invoice_line_enriched", q.invoice_line_enriched, sql.INVOICE_LINE_ENRICHED_SQL),
    ("invoice_header_latest", q.invoice_header_latest, sql.INVOICE_HEADER_LATEST_SQL),
    ("erp_spend_deduplicated", q.erp_spend_deduplicated, sql.ERP_SPEND_DEDUPLICATED_SQL),
    ("top_contractor_by_zone", q.top_contractor_by_zone, sql.TOP_CONTRACTOR_BY_ZONE_SQL),
    ("zone_spend_reconciliation", q.zone_spend_reconciliation, sql.ZONE_SPEND_RECONCILIATION_SQL),
    ("erp_spend_by_vendor", q.erp_spend_by_vendor, sql.ERP_SPEND_BY_VENDOR_SQL),
    ("erp_spend_by_currency", q.erp_spend_by_currency, sql.ERP_SPEND_BY_CURRENCY_SQL),
    ("workorder_monthly_spend", q.workorder_monthly_spend, sql.WORKORDER_MONTHLY_SPEND_SQL),
    ("workorder_duplicate_ids", q.workorder_duplicate_ids, sql.WORKORDER_DUPLICATE_IDS_SQL),
    ("invoice_replays", q.invoice_replays, sql.INVOICE_REPLAYS_SQL),
    ("invoices_without_lines", q.invoices_without_lines, sql.INVOICES_WITHOUT_LINES_SQL),
    ("vendor_name_conflicts", q.vendor_name_conflicts, sql.VENDOR_NAME_CONFLICTS_SQL),
    ("invoice_currency_profile", q.invoice_currency_profile, sql.INVOICE_CURRENCY_PROFILE_SQL),
    ("contractor_cost_extraction_audit", q.contractor_cost_extraction_audit, sql.CONTRACTOR_COST_EXTRACTION_AUDIT_SQL),
    ("zone_coverage", q.zone_coverage, sql.ZONE_COVERAGE_SQL),
    ("invoice_line_duplicates", q.invoice_line_duplicates, sql.INVOICE_LINE_DUPLICATES_SQL),
    ("contractor_workorder_corrected", q.contractor_workorder_corrected, sql.CONTRACTOR_WORKORDER_CORRECTED_SQL),
]


@pytest.mark.parametrize("name,query,ref", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, ref):
    assert_same_rows(query(spark, sf001), ref, sf001)


@pytest.mark.parametrize("name,query,ref", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, query, ref):
    assert_same_rows(query(spark, odd), ref, odd)


def test_rejects_partition_inputs(spark, sf001):
    exploded = q.invoice_exploded(spark, sf001).count()
    assert q.invoice_header(spark, sf001).count() + q.reject_invoice(spark, sf001).count() == exploded
    reconciled = q.contractor_reconciled(spark, sf001).count()
    assert (
        q.contractor_workorder(spark, sf001).count() + q.reject_contractor_workorder(spark, sf001).count()
        == reconciled
    )


def test_reject_rows_match_reference(spark, sf001):
    ref = "WITH " + sql.FINANCE_CTE + """
        SELECT cost_center, vendor_id, vendor_name, site_zone, invoice_date, project_code, _dq_reason,
               _source_file, _ingest_ts FROM invoice_exploded WHERE _dq_reason IS NOT NULL"""
    assert_same_rows(q.reject_invoice(spark, sf001), ref, sf001, drop=("_rejected_at",))
    ref = "WITH " + sql.FINANCE_CTE + """
        SELECT zone, description, contractor_id, _dq_reason, _source_file, _ingest_ts
        FROM contractor_reconciled WHERE _dq_reason IS NOT NULL"""
    assert_same_rows(q.reject_contractor_workorder(spark, sf001), ref, sf001, drop=("_rejected_at",))


def _brute_force_components(rows):
    """Union-find over (vendor_id, normalized name) pairs, in plain Python."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = {}
    for vid, name in rows:
        parent.setdefault(vid, vid)
        key = name.strip().lower()
        if key:
            by_name.setdefault(key, []).append(vid)
    for ids in by_name.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {v: find(v) for v in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {v: (c, sizes[c]) for v, c in comp.items()}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_vendor_components_match_brute_force(spark, request, tables):
    d = request.getfixturevalue(tables)
    rows = duck_rows(
        "WITH " + sql.FINANCE_CTE + """SELECT vendor_id, vendor_name FROM invoice_exploded
        WHERE _dq_reason IS NULL AND vendor_id IS NOT NULL AND vendor_name IS NOT NULL""",
        d,
    )[1]
    expected = _brute_force_components(rows)
    got = {r.vendor_id: (r.component_id, r.component_size) for r in q.vendor_identity_components(spark, d).collect()}
    assert got == expected


def test_vendor_components_on_built_rows(spark):
    from sluice.operators import components_by_shared_key

    # Chain a-b via "x", b-c via " Y", c-d via "y"; e is alone; f has a blank name.
    edges = spark.createDataFrame(
        [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", "y"), ("e", "z"), ("f", None)],
        "vendor_id string, k string",
    )
    out = components_by_shared_key(edges, "vendor_id", "k", nodes=edges.select("vendor_id"))
    got = {r.vendor_id: (r.component_id, r.component_size) for r in out.collect()}
    assert got == {
        "a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "e": ("e", 1), "f": ("f", 1)
    }
