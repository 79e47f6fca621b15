"""Both jobs end to end on small landed files built by the test."""

from __future__ import annotations

import json
import os
import threading

from pyspark.sql import functions as F

from sluice.jobs.billing import BillingLayout, read_billing_table, refresh_billing
from sluice.jobs.finance import FinanceLayout, refresh_finance
from sluice.plans.finance import WORK_ORDER_FEEDS, WorkOrderFeed
from sluice.sources.tables import Warehouse


def _write(path: str, text: str, mtime: float) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    os.utime(path, (mtime, mtime))


def test_billing_job_on_built_files(spark, tmp_dir):
    land = f"{tmp_dir}/landing"
    # Made-up extract rows; the second file re-bills A1 and reorders the header.
    _write(f"{land}/billing/e1.csv",
           "account_id,billing_period,service_zone,amount_billed,payment_status,consumption_value,consumption_unit,customer_name,address,contact_number,meter_id\n"
           "A1,2024-01,North,10.00,paid,1500,L,Ann,1 Road,81234567,M1\n"
           "A2,2024-01,North,5.00,,-3,m3,Bo,2 Road,12,M2\n"
           ",2024-01,South,9.00,PAID,1,m3,Cy,3 Road,,M3\n"
           "A3,,South,9.00,PAID,1,m3,Di,4 Road,80000000,M4\n", 1_700_000_000)
    _write(f"{land}/billing/e2.csv",
           "meter_id,tariff,account_id,billing_period,service_zone,amount_billed,payment_status,consumption_value,consumption_unit,customer_name,address,contact_number\n"
           "M9,BULK,A1,2024-01,North,12.50,Pend,2000,L,Ann,9 Road,89999999\n", 1_700_000_100)
    layout = BillingLayout(land, f"{tmp_dir}/wh", f"{tmp_dir}/ck")
    fct = {(r.service_zone, r.billing_period): r for r in refresh_billing(spark, layout).collect()}
    assert set(fct) == {("North", "2024-01")}
    north = fct[("North", "2024-01")]
    assert (north.total_accounts, north.overdue_accounts, north.suspect_reading_count) == (2, 1, 1)
    assert north.total_billed == 17.5 and north.total_consumption_m3 == -1.0

    def table(layer, name):
        return read_billing_table(spark, layout, layer, name)

    dim = {r.account_id: (r.meter_id, r.service_zone) for r in table("silver", "dim_customer_account").collect()}
    assert dim == {"A1": ("M9", "North"), "A2": ("M2", "North"), "A3": ("M4", "South")}
    pii = {r.account_id: r.address for r in table("silver", "pii_customer").collect()}
    assert pii == {"A1": "9 Road", "A2": "2 Road", "A3": "4 Road"}
    rejects = sorted((r.account_id, r._dq_reason) for r in table("silver", "reject_billing_transaction").collect())
    assert rejects == [("A1", "duplicate_account_period"), ("A3", "missing_billing_period")]
    assert [r._dq_reason for r in table("silver", "reject_customer_raw").collect()] == ["missing_account_id"]
    assert "tariff" not in table("silver", "billing_transaction").columns
    for layer, name in (("bronze", "billing_raw"), ("silver", "billing_transaction"), ("gold", "fct_consumption_billing")):
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {layer}.{name}").collect()}
        assert props.get("quality") == layer
    assert spark.table("gold.fct_consumption_billing").count() == 1
    assert spark.table("bronze.billing_raw").count() == 5
    assert "tariff" in spark.table("bronze.billing_raw").columns


def test_finance_job_takes_a_fourth_feed_from_its_description(spark, tmp_dir):
    land = f"{tmp_dir}/landing"
    # Made-up invoice page and work orders; feed D is a fourth contractor.
    page = {"meta": {"page": 1}, "data": [
        {"invoice_id": "I1", "vendor": {"id": "V1", "name": "Vee"}, "site_zone": "North", "currency": "",
         "project_code": "P1", "line_items": [{"line_no": 1, "qty": 2, "unit_cost": 10.0}]},
        {"invoice_id": None, "site_zone": "North", "project_code": "P1", "line_items": []},
    ]}
    _write(f"{land}/erp/run1/page_001.json", json.dumps(page), 1_700_000_000)
    _write(f"{land}/contractor_a/a.csv", "work_order_id,site_location,work_description,date_completed,cost_sgd\nWA1,North,pipe,2024-03-05,100\n", 1_700_000_000)
    _write(f"{land}/contractor_b/b.csv", "WO_Number,Location,Desc,CompletionDate,Amount\n00000000001,North,valve,5/3/2024,50\n", 1_700_000_000)
    _write(f"{land}/contractor_c/c.csv", "id,loc_id,notes,completed_on,charge\n7,South,meter,2024/03/05,\"SGD 1,250.00\"\n", 1_700_000_000)
    _write(f"{land}/contractor_d/d.csv", "ref,area,text,finished,price\nD-1,North,survey,05.03.2024,12.5\n", 1_700_000_000)
    feed_d = WorkOrderFeed("D", "contractor_d_workorders", "ref", "area", "text", "finished", "dd.MM.yyyy", "price",
                           "number", landing_dir="contractor_d")
    layout = FinanceLayout(land, f"{tmp_dir}/wh", f"{tmp_dir}/ck", feeds=WORK_ORDER_FEEDS + (feed_d,))
    fct = sorted(
        (r.zone, r.project_code, r.erp_spend, r.contractor_id, r.contractor_spend, r.workorder_count)
        for r in refresh_finance(spark, layout).collect()
    )
    assert fct == [
        ("North", "P1", 20.0, "A", 100.0, 1),
        ("North", "P1", 20.0, "D", 12.5, 1),
        ("South", None, None, "C", 1.0, 1),
    ]
    wh = Warehouse(spark, layout.warehouse_root)
    rejected = {(r.contractor_id, r._dq_reason) for r in wh.read("silver", "reject_contractor_workorder").collect()}
    assert rejected == {("B", "unparseable_completion_date")}
    header = wh.read("silver", "invoice_header").collect()
    assert [(r.currency, r.currency_is_inferred) for r in header] == [("SGD", True)]
    assert wh.read("silver", "reject_invoice").count() == 1


def test_refreshes_before_anything_has_landed(spark, tmp_dir):
    billing = BillingLayout(f"{tmp_dir}/landing", f"{tmp_dir}/wh", f"{tmp_dir}/ck")
    finance = FinanceLayout(f"{tmp_dir}/landing", f"{tmp_dir}/wh", f"{tmp_dir}/ck")
    assert refresh_billing(spark, billing).count() == refresh_finance(spark, finance).count() == 0
    _write(f"{tmp_dir}/landing/billing/e.csv", "account_id,billing_period,service_zone,amount_billed\nA1,2024-01,North,10\n", 1_700_000_000)
    assert [r.total_billed for r in refresh_billing(spark, billing).collect()] == [10.0]
    assert spark.table("gold.fct_consumption_billing").count() == 1


def test_a_table_is_readable_by_name_while_it_is_replaced(spark, tmp_dir):
    wh = Warehouse(spark, tmp_dir, {"gold": "gold_replaced"})
    rows = lambda version: spark.range(100).selectExpr("id", f"{version} as version")
    wh.write_snapshot(rows(0), "gold", "numbers", "Numbers.")
    seen, stop = [], threading.Event()

    def read():
        while not stop.is_set():
            seen.append(spark.table("gold_replaced.numbers").agg({"version": "min", "id": "count"}).first())

    reader = threading.Thread(target=read)
    reader.start()
    try:
        for version in range(1, 6):
            wh.write_snapshot(rows(version) if version < 4 else rows(version).withColumn("more", F.lit("x")), "gold", "numbers", "Numbers.")
    finally:
        stop.set()
        reader.join()
    versions = [r["min(version)"] for r in seen]
    assert versions and all(r["count(id)"] == 100 for r in seen) and versions == sorted(versions)
    now = spark.table("gold_replaced.numbers")
    assert now.columns == ["id", "version", "more"] and now.where("version = 5 and more = 'x'").count() == 100
